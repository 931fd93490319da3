"""Reconcile the feeds with the stored tables to find what a sync would change or miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.joins import lookup
from runledger.operators.merge import INSERT, KEEP, UPDATE
from runledger.operators.ordered import after, sort_within_groups
from runledger.operators.rows import union_by_name
from runledger.plans.progress import get_loaded_runs
from runledger.schemas import ACTIVITY_FEED, Feed
from runledger.sources.feeds import get_latest_activity_runs
from runledger.sources.service import TimeWindow

_ACTIVITY_KEY = list(ACTIVITY_FEED.key)


def count_rows_by_window_position(feed_df: DataFrame, window: TimeWindow) -> DataFrame:
    """Return one row with the feed's row counts before, inside and after an extraction window."""
    last_updated = F.col("last_updated")
    is_before = last_updated < times.timestamp_lit(window.start)
    is_after = ~is_before & (last_updated > times.timestamp_lit(window.end))
    return feed_df.agg(
        *alias_all(
            rows_before=F.count_if(is_before),
            rows_inside=F.count_if(window.holds()),
            rows_after=F.count_if(is_after),
        )
    )


def match_changes(feed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each key's ``action`` in a full merge and whether status or duration ``changed``."""
    compared_fields = F.struct("status", "duration_in_ms")
    old, new = F.col("stored"), F.col("incoming")
    return (
        get_latest_activity_runs(feed_df, incoming=compared_fields)
        .join(
            stored_df.select(*_ACTIVITY_KEY, compared_fields.alias("stored")),
            _ACTIVITY_KEY,
            "full",
        )
        .select(
            *_ACTIVITY_KEY,
            *alias_all(
                action=F.when(old.isNull(), INSERT)
                .when(new.isNull(), KEEP)
                .otherwise(UPDATE),
                stored_status=old["status"],
                feed_status=new["status"],
                changed=new.isNotNull() & ~new.eqNullSafe(old),
            ),
        )
    )


def find_missed_updates(
    feed_df: DataFrame,
    stored_runs: DataFrame,
    stored_activities: DataFrame,
    window: TimeWindow,
) -> DataFrame:
    """Find activities whose latest status isn't stored and won't be loaded by the next sync.

    ``reason`` says why: the parent run isn't stored (``no_parent``), the run isn't queued
    (``not_queued``), or the record is older than the window (``before_window``).
    """
    stored_statuses = stored_activities.select(
        *_ACTIVITY_KEY, F.struct("status").alias("stored")
    )
    pending_updates = (
        get_latest_activity_runs(feed_df, "status")
        .join(stored_statuses, _ACTIVITY_KEY, "left")
        .where(~F.col("stored").eqNullSafe(F.struct("status")))
    )
    runs = stored_runs.join(
        get_loaded_runs(stored_activities), "run_id", "left"
    ).select(
        *alias_all(
            pipeline_run_id="run_id", is_queued=F.coalesce("is_open", F.lit(True))
        )
    )
    reason = (
        F.when(F.isnull("is_queued"), "no_parent")
        .when(~F.col("is_queued"), "not_queued")
        .when(
            F.col("last_updated") < times.timestamp_lit(window.start), "before_window"
        )
    )
    return (
        lookup(pending_updates, runs, ["pipeline_run_id"])
        .select(
            *_ACTIVITY_KEY,
            *alias_all(
                reason=reason, feed_status="status", stored_status="stored.status"
            ),
            "last_updated",
        )
        .where(F.isnotnull("reason"))
    )


def find_orphan_runs(activity_feed: DataFrame, *known_runs: DataFrame) -> DataFrame:
    """Find runs that have activity records but no matching ``run_id`` in ``known_runs``."""
    referenced_runs = (
        activity_feed.where(F.isnotnull("pipeline_run_id"))
        .groupBy("pipeline_run_id")
        .agg(
            *alias_all(
                factory_name=F.min("factory_name"),
                activities=F.count_distinct("activity_run_id"),
                first_updated=F.min("last_updated"),
                last_updated=F.max("last_updated"),
            )
        )
    )
    known_run_ids = union_by_name(
        runs.select("run_id") for runs in known_runs
    ).distinct()
    return referenced_runs.join(
        known_run_ids, F.col("pipeline_run_id") == F.col("run_id"), "left_anti"
    )


def compute_arrival_lag(feeds: dict[Feed, DataFrame]) -> DataFrame:
    """Summarize the lag from ``last_updated`` to ``fetched_at`` per feed and arrival date.

    ``overtaken`` counts out-of-order records, which arrived after a newer version of their key.
    """
    group_cols = ["feed", "key"]
    timestamp_cols = ["last_updated", "fetched_at"]
    arrivals = union_by_name(
        records.select(
            *alias_all(feed=F.lit(feed.name), key=F.array(*feed.key)),
            *timestamp_cols,
            "record_id",
        )
        for feed, records in feeds.items()
    ).distinct()
    # With this sort order, any following row that arrived earlier must be a newer version.
    sorted_arrivals = sort_within_groups(
        arrivals, group_cols, [*timestamp_cols, "record_id"]
    )
    arrivals = sorted_arrivals.with_totals(
        first_of_later=after(F.min, "fetched_at")
    ).rows

    has_key = ~F.exists("key", lambda part: part.isNull())
    lag = F.col("fetched_at") - F.col("last_updated")
    return arrivals.groupBy(
        "feed", times.date_of("fetched_at").alias("fetch_date")
    ).agg(
        *alias_all(
            records=F.count("*"),
            over_hour=F.count_if(lag > F.lit(times.HOUR)),
            over_day=F.count_if(lag > F.lit(times.DAY)),
            max_lag_seconds=F.max(
                times.elapsed("last_updated", "fetched_at", times.SECOND)
            ),
            overtaken=F.count_if(
                has_key & (F.col("first_of_later") < F.col("fetched_at"))
            ),
        )
    )
