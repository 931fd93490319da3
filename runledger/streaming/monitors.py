"""Streaming monitors for failure rates, trigger runs that started no workflow, and failure bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import outcomes, payloads, times
from runledger.functions.basics import alias_all, make_struct
from runledger.operators.joins import lookup
from runledger.operators.rows import union_by_name, conform_to_schema
from runledger.schemas import (
    ACTIVITY_FEED,
    DOUBLE,
    LONG,
    LINKED_SERVICE_KEY,
    TEXT,
    UTC_TIME,
    columns,
)
from runledger.sources.feeds import drop_null_keys
from runledger.streaming.jobs import StreamJob, get_batch_name, dated_batch
from runledger.warehouse.store import Warehouse, rebalance_by_day
from runledger.warehouse.tables import Table

HOURLY_FAILURES = Table(
    "hourly_failures",
    columns(
        factory_name=TEXT,
        hour_start=UTC_TIME,
        finished=LONG,
        failed=LONG,
        failure_rate=DOUBLE,
    ),
    ("factory_name", "hour_start"),
    by_day_of="hour_start",
)

_TRIGGER_RUN_SCHEMA = columns(factory_name=TEXT, trigger_run_id=TEXT, fired_at=UTC_TIME)
UNSTARTED_TRIGGER_RUNS = Table(
    "unstarted_firings",
    _TRIGGER_RUN_SCHEMA,
    tuple(_TRIGGER_RUN_SCHEMA.names),
    by_day_of="fired_at",
)

_LINKED_SERVICE_SCHEMA = columns(factory_name=TEXT, linked_service_name=TEXT)
SERVICE_FAILURES = Table(
    "service_failures",
    columns(
        _LINKED_SERVICE_SCHEMA,
        pipeline_run_id=TEXT,
        activity_run_id=TEXT,
        last_updated=UTC_TIME,
    ),
    by_day_of="last_updated",
)
FAILURE_BURSTS = Table(
    "failure_bursts",
    columns(
        _LINKED_SERVICE_SCHEMA,
        burst_start=UTC_TIME,
        burst_end=UTC_TIME,
        failures=LONG,
        runs=LONG,
    ),
    (*LINKED_SERVICE_KEY, "burst_start"),
    by_day_of="burst_end",
)


def hourly_failures(warehouse: Warehouse, activity_feed: DataFrame) -> StreamJob:
    """Maintain ``hourly_failures``: finished and failed activity counts per factory and UTC hour.

    Redelivered or refetched records are counted once, and late records update their hour. Streaming
    state is used only to identify new events. It is built with an aggregation because that reduces
    duplicates before the shuffle, which streaming ``distinct`` does not.
    """
    group_keys = HOURLY_FAILURES.key
    # current_timestamp() is constant within a micro-batch, including any retry of it.
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    events = (
        drop_null_keys(activity_feed, ACTIVITY_FEED)
        .where(outcomes.is_finished())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("factory_name", *ACTIVITY_FEED.key, "status", "last_updated")
        .agg(is_new)
        .withColumn("hour_start", times.hour_of("last_updated"))
    )
    count_exprs = {"finished": F.count("*"), "failed": F.count_if(outcomes.failed())}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(warehouse, HOURLY_FAILURES.name, batch_id)
        increments = (
            batch.where("is_new").groupBy(*group_keys).agg(*alias_all(**count_exprs))
        )
        with dated_batch(warehouse, increments, "hour_start") as (new_counts, days):
            if days and warehouse.last_note(HOURLY_FAILURES) != batch_name:
                totals = (
                    union_by_name([warehouse.read(HOURLY_FAILURES, days), new_counts])
                    .groupBy(*group_keys)
                    .agg(*(F.sum(name).alias(name) for name in count_exprs))
                    .withColumn("failure_rate", F.col("failed") / F.col("finished"))
                )
                totals = rebalance_by_day(HOURLY_FAILURES, totals)
                warehouse.add_to_days(HOURLY_FAILURES, totals, days, note=batch_name)

    return StreamJob(warehouse, HOURLY_FAILURES.name, events, process_batch)


def unstarted_firings(
    warehouse: Warehouse,
    trigger_feed: DataFrame,
    workflow_feed: DataFrame,
    patience: timedelta = timedelta(minutes=15),
) -> StreamJob:
    """Maintain ``unstarted_firings``: trigger runs that started no workflow within ``patience``.

    Time is divided into buckets of that length. A trigger run is matched if the last workflow start
    in its bucket is at or after its fire time, or the first start in the next bucket meets the
    deadline. This keeps the state to two timestamps per trigger run ID and bucket, and avoids
    joining trigger runs to individual workflow runs.
    """
    trigger_run_keys = list(UNSTARTED_TRIGGER_RUNS.key)
    bucket_keys = ["trigger_run_id", "slot"]
    trigger_bucket = times.time_bucket_index("fired_at", patience).alias("slot")
    trigger_runs = (
        trigger_feed.withColumn("fired_at", times.parse("trigger_run_timestamp"))
        .select(trigger_run_keys)
        .dropna()
    )

    start, null_lit = F.col("start"), F.lit(None)
    bucket = times.time_bucket_index(start, patience)
    bucket_entries = F.array(
        make_struct(slot=bucket, own=start, following=null_lit),
        make_struct(slot=bucket - 1, own=null_lit, following=start),
    )
    # The generator blocks filter pushdown, which would otherwise parse the payload twice.
    invoker_id = F.explode(
        F.array(payloads.text_at(payloads.parse_json_value("invoked_by"), "id"))
    )
    workflow_starts = (
        workflow_feed.select(
            *alias_all(trigger_run_id=invoker_id, start=times.parse("run_start"))
        )
        .dropna()
        .select("trigger_run_id", F.inline(bucket_entries))
    )
    # A trigger run also updates its bucket, so a workflow start that arrived first is re-emitted.
    buckets = (
        union_by_name(
            [workflow_starts, trigger_runs.select("trigger_run_id", trigger_bucket)]
        )
        .groupBy(bucket_keys)
        .agg(*alias_all(last_own=F.max("own"), first_following=F.min("following")))
    )

    fired_at = F.col("fired_at")
    deadline = F.col("fired_at") + F.lit(patience)
    is_matched = (F.col("last_own") >= fired_at) | (
        F.col("first_following") <= deadline
    )

    # Every trigger run and workflow start in a batch updates the bucket that holds its alerts.
    bucket_start = times.timestamp_lit(times.EPOCH) + F.col("slot") * F.lit(patience)
    offsets = [
        *(times.DAY * n for n in range(patience.days + 1)),
        patience - times.MICROSECOND,
    ]

    def process_batch(batch: DataFrame, _: int) -> None:
        timestamps = (F.try_add(bucket_start, F.lit(offset)) for offset in offsets)
        with dated_batch(warehouse, batch, *timestamps) as (batch_df, days):
            new_trigger_runs = batch_df.where(F.isnull("slot")).select(trigger_run_keys)
            updated_buckets = batch_df.where(F.isnotnull("slot")).select(
                *buckets.columns
            )
            alerts = union_by_name(
                [warehouse.read(UNSTARTED_TRIGGER_RUNS, days), new_trigger_runs]
            ).distinct()
            joined_df = alerts.select("*", trigger_bucket).join(
                updated_buckets, bucket_keys, "left"
            )
            open_alerts = rebalance_by_day(
                UNSTARTED_TRIGGER_RUNS, joined_df.where(~is_matched.eqNullSafe(True))
            )
            warehouse.add_to_days(UNSTARTED_TRIGGER_RUNS, open_alerts, days)

    return StreamJob(
        warehouse,
        UNSTARTED_TRIGGER_RUNS.name,
        union_by_name([buckets, trigger_runs]),
        process_batch,
    )


def find_bursts(failures: DataFrame, gap: timedelta, min_failures: int) -> DataFrame:
    """Sessionize each service's distinct ``failures`` into bursts, splitting on gaps over ``gap``.

    All failures in a time bucket of that length belong to the same burst. The window function can
    therefore run over buckets: a few dozen per service per day, regardless of failure volume.
    """
    bucket_keys = [*LINKED_SERVICE_KEY, "slot"]
    failures = failures.withColumn("slot", times.time_bucket_index("last_updated", gap))
    service_window = Window.partitionBy(*LINKED_SERVICE_KEY).orderBy("slot")
    buckets = (
        failures.groupBy(bucket_keys)
        .agg(*alias_all(first=F.min("last_updated"), last=F.max("last_updated")))
        .withColumn(
            "after_gap",
            F.col("first") - F.lag("last").over(service_window) > F.lit(gap),
        )
        .select(
            *bucket_keys, F.count_if("after_gap").over(service_window).alias("burst")
        )
    )
    return (
        lookup(failures, buckets, bucket_keys)
        .groupBy(*LINKED_SERVICE_KEY, "burst")
        .agg(
            *alias_all(
                burst_start=F.min("last_updated"),
                burst_end=F.max("last_updated"),
                failures=F.count("*"),
                runs=F.count_distinct("pipeline_run_id"),
            )
        )
        .where(F.col("failures") >= min_failures)
        .drop("burst")
    )


def failure_bursts(
    warehouse: Warehouse,
    activity_feed: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    min_failures: int = 3,
) -> StreamJob:
    """Maintain ``failure_bursts``: likely linked service outages. A late failure can merge bursts.

    Each batch recomputes its services' bursts over the time range it can affect: its own range,
    padded to cover any sequence too short to be stored and extended to any overlapping stored burst.
    Only the failure partitions in that range are read, and only affected burst partitions rewritten.
    """
    is_service_failure = outcomes.failed() & (F.col("linked_service_name") != "")
    failures = conform_to_schema(
        drop_null_keys(activity_feed, ACTIVITY_FEED).where(is_service_failure),
        SERVICE_FAILURES.schema,
    )
    since = F.col("since")
    until = F.col("until")
    failed_at = F.col("last_updated")
    lower_bound, upper_bound = (
        failed_at + F.lit(sign * gap * min_failures) for sign in (-1, 1)
    )

    def get_service_ranges(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.groupBy(*LINKED_SERVICE_KEY).agg(
            *alias_all(since=F.min(start), until=F.max(end))
        )

    def read_between(
        table: Table, first_day: str, last_day: str = "9999-12-31"
    ) -> DataFrame:
        days = [day for day in warehouse.parts(table) if first_day <= day <= last_day]
        return warehouse.read(table, days)

    def recompute_bursts(
        batch_ranges: DataFrame, affected_bursts: DataFrame, affected_days: set[str]
    ) -> None:
        bounds = F.least(since, "burst_start"), F.greatest(until, "burst_end")
        extended_ranges = get_service_ranges(
            union_by_name([batch_ranges, affected_bursts]), *bounds
        )
        with dated_batch(warehouse, extended_ranges, since, until) as (ranges_df, days):
            candidate_failures = read_between(
                SERVICE_FAILURES, min(days), max(days)
            ).distinct()
            failures_in_range = lookup(
                candidate_failures, ranges_df, LINKED_SERVICE_KEY
            ).where(failed_at.between(since, until))
            bursts = find_bursts(failures_in_range, gap, min_failures)
            warehouse.replace_keys(
                FAILURE_BURSTS, bursts, affected_bursts, affected_days
            )

    def process_batch(batch: DataFrame, _: int) -> None:
        with dated_batch(warehouse, batch, lower_bound) as (batch_df, days):
            if not days:
                return
            # A retried batch appends its failures again, but they are always deduplicated on read.
            warehouse.add_to_days(
                SERVICE_FAILURES, rebalance_by_day(SERVICE_FAILURES, batch_df)
            )
            batch_ranges = get_service_ranges(batch_df, lower_bound, upper_bound)
            stored_bursts = lookup(
                read_between(FAILURE_BURSTS, min(days)),
                batch_ranges,
                LINKED_SERVICE_KEY,
            )
            is_overlapping = (F.col("burst_end") >= since) & (
                F.col("burst_start") <= until
            )
            with dated_batch(
                warehouse, stored_bursts.where(is_overlapping), "burst_end"
            ) as affected:
                recompute_bursts(batch_ranges, *affected)

    return StreamJob(warehouse, FAILURE_BURSTS.name, failures, process_batch)
