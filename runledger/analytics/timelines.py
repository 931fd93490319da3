"""Timeline reports: status history, outages, overlapping runs, peak concurrency and idle time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes, times
from runledger.functions.basics import alias_all, coalesce_zero, make_struct
from runledger.operators.ordered import after, before, sort_within_groups
from runledger.schemas import (
    ACTIVITY_FEED,
    CONTAINER_ACTIVITY_TYPES,
    IN_PROGRESS,
    INT,
    LINKED_SERVICE_KEY,
    TEXT,
    UTC_TIME,
    VERSION_ORDER,
    WORKFLOW_KEY,
    columns,
)
from runledger.sources.feeds import (
    drop_null_keys,
    get_latest_activity_runs,
    get_latest_workflow_runs,
)
from runledger.warehouse.tables import Table

STATUS_HISTORY = Table(
    "activity_status_history",
    columns(
        pipeline_run_id=TEXT,
        activity_run_id=TEXT,
        version_no=INT,
        status=TEXT,
        valid_from=UTC_TIME,
        valid_to=UTC_TIME,
    ),
)


def build_status_history(activity_feed: DataFrame) -> DataFrame:
    """Build each activity run's SCD Type 2 status history; current rows have null ``valid_to``."""
    key_cols = ACTIVITY_FEED.key
    versions = (
        drop_null_keys(activity_feed, ACTIVITY_FEED)
        .select(*key_cols, *VERSION_ORDER, "status")
        .distinct()
    )
    is_status_change = F.isnull("previous") | ~F.col("previous.status").eqNullSafe(
        F.col("status")
    )
    status_changes = (
        sort_within_groups(versions, key_cols, VERSION_ORDER)
        .with_totals(previous=before(F.max, F.struct(*VERSION_ORDER, "status")))
        .where(is_status_change)
        .with_totals(
            earlier=before(F.sum, F.lit(1)), valid_to=after(F.min, "last_updated")
        )
    )
    return status_changes.rows.select(
        *key_cols,
        (coalesce_zero("earlier") + 1).cast("int").alias("version_no"),
        "status",
        F.col("last_updated").alias("valid_from"),
        "valid_to",
    )


def _get_started_runs(workflow_feed: DataFrame, *extra_cols: str) -> DataFrame:
    runs = get_latest_workflow_runs(
        workflow_feed,
        *WORKFLOW_KEY,
        "status",
        *extra_cols,
        started_at=times.parse("run_start"),
    )
    return runs.dropna(subset=["pipeline_name", "started_at"])


def find_outages(workflow_feed: DataFrame) -> DataFrame:
    """Return each workflow's failure streaks and the time until the next successful run started.

    Open and cancelled runs neither extend nor end a streak.
    """
    run_sort_key = F.struct("started_at", "run_id")
    finished_runs = _get_started_runs(workflow_feed).where(outcomes.is_finished())
    sorted_runs = sort_within_groups(
        finished_runs, WORKFLOW_KEY, ["started_at", "run_id"]
    ).with_totals(
        next_success=after(F.min, F.when(outcomes.is_succeeded(), run_sort_key))
    )
    # Failures with the same next successful run belong to the same streak.
    streaks = (
        sorted_runs.rows.where(outcomes.failed())
        .groupBy(*WORKFLOW_KEY, "next_success")
        .agg(*alias_all(first=F.min(run_sort_key), failures=F.count("*")))
    )
    failed_from = F.col("first.started_at")
    recovered_at = F.col("next_success.started_at")
    return streaks.select(
        F.col("first.run_id").alias("first_run_id"),
        *WORKFLOW_KEY,
        *alias_all(
            failed_from=failed_from,
            failures="failures",
            recovered_at=recovered_at,
            outage_seconds=times.elapsed(failed_from, recovered_at, times.SECOND),
        ),
    )


def _explode_interval_events(start_col: str, end_col: str) -> Column:
    """Explode an interval into two ``(at, step)`` events: +1 at its start and -1 at its end."""
    return F.inline(
        F.array(
            make_struct(at=start_col, step=F.lit(1)),
            make_struct(at=end_col, step=F.lit(-1)),
        )
    )


def find_overlapping_runs(workflow_feed: DataFrame) -> DataFrame:
    """Return runs that overlap earlier runs of their workflow, with the count and oldest of those.

    Uses a sweep line over start and end events to avoid a self-join. At each start, the running
    sum of preceding steps is the number of active runs, and the oldest is the earliest-started
    run with a later end event.
    """
    is_open_ended = F.isnull("run_end") & outcomes.has_status(IN_PROGRESS)
    max_timestamp = times.timestamp_lit(times.MAX_TIMESTAMP)
    ended_at = F.when(is_open_ended, max_timestamp).otherwise(times.parse("run_end"))
    runs = _get_started_runs(workflow_feed, "run_end").withColumn("ended_at", ended_at)
    events = runs.where(F.isnotnull("ended_at")).select(
        *WORKFLOW_KEY,
        "run_id",
        "started_at",
        (F.col("ended_at") > F.col("started_at")).alias("lasts"),
        _explode_interval_events("started_at", "ended_at"),
    )
    is_start = F.col("step") == 1
    sorted_events = sort_within_groups(
        events, WORKFLOW_KEY, ["at", "step", "run_id"]
    ).with_totals(
        still_running=before(F.sum, F.when(F.col("lasts"), F.col("step"))),
        oldest=after(
            F.min, F.when(F.col("lasts") & ~is_start, F.struct("started_at", "run_id"))
        ),
    )
    return sorted_events.rows.where(is_start & (F.col("still_running") > 0)).select(
        "run_id",
        *WORKFLOW_KEY,
        "started_at",
        "still_running",
        F.col("oldest.run_id").alias("oldest_run_id"),
    )


def _get_activity_intervals(activity_feed: DataFrame, *extra_cols: str) -> DataFrame:
    start, end = map(times.parse, ACTIVITY_FEED.times)
    return get_latest_activity_runs(activity_feed, *extra_cols, start=start, end=end)


def compute_peak_concurrency(activity_feed: DataFrame) -> DataFrame:
    """Compute peak activity concurrency per linked service and when it was first reached.

    Intervals are half-open, so an activity that starts exactly when another ends doesn't overlap.
    """
    deltas = (
        _get_activity_intervals(activity_feed, *LINKED_SERVICE_KEY)
        .where((F.col("linked_service_name") != "") & (F.col("end") > F.col("start")))
        .select(*LINKED_SERVICE_KEY, _explode_interval_events("start", "end"))
        .groupBy(*LINKED_SERVICE_KEY, "at")
        .agg(*alias_all(change=F.sum("step"), starts=F.count_if(F.col("step") == 1)))
    )
    running_totals = (
        sort_within_groups(deltas, LINKED_SERVICE_KEY, ["at"])
        .with_totals(earlier=before(F.sum, "change"))
        .rows
    )
    concurrency = coalesce_zero("earlier") + F.col("change")
    return running_totals.groupBy(*LINKED_SERVICE_KEY).agg(
        *alias_all(
            activities=F.sum("starts"),
            peak=F.max(concurrency),
            peak_at=F.min_by("at", F.struct(-concurrency, "at")),
        )
    )


def compute_idle_time(activity_feed: DataFrame) -> DataFrame:
    """Split each run's time span into busy and idle time, in microseconds.

    Container activities are excluded because they would hide the gaps between their children.
    """
    intervals = (
        _get_activity_intervals(activity_feed, "activity_type")
        .where(
            (F.col("end") >= F.col("start"))
            & outcomes.activity_type_not_in(*CONTAINER_ACTIVITY_TYPES)
        )
        .groupBy("pipeline_run_id", "start")
        .agg(*alias_all(end=F.max("end"), activities=F.count("*")))
    )
    sorted_intervals = sort_within_groups(intervals, ["pipeline_run_id"], ["start"])
    with_busy_until = sorted_intervals.with_totals(busy_until=before(F.max, "end")).rows
    gap = F.greatest(times.elapsed("busy_until", "start"), F.lit(0))
    span = times.elapsed(F.min("start"), F.max("end"))
    return with_busy_until.groupBy("pipeline_run_id").agg(
        *alias_all(
            activities=F.sum("activities"),
            span_us=span,
            busy_us=span - F.sum(gap),
            idle_us=F.sum(gap),
            longest_gap_us=F.max(gap),
        )
    )
