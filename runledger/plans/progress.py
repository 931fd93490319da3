"""High-water marks and pending runs for incremental loads, derived from the tables without extra state."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.functions.basics import floor_div
from runledger.operators.ordered import with_global_row_number
from runledger.operators.rows import union_by_name
from runledger.schemas import IN_PROGRESS
from runledger.session import materialize
from runledger.sources.service import CALLS_PER_MINUTE, TimeWindow

DEFAULT_LOOKBACK = timedelta(days=1)
OPEN_STATUSES = (IN_PROGRESS,)
NEVER_LOADED = "never_loaded"
STILL_OPEN = "in_progress"

# Largest limit for which the top N runs are selected and numbered in a single task.
_MAX_TOP_N_LIMIT = 100_000


def get_high_water_mark(target_df: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the time of the last all-factory load, or ``now`` if the table is empty."""
    candidates = [F.max("etl_update_ts")]
    if "narrowed" in target_df.columns:
        all_factories_ts = F.when(
            ~F.col("narrowed").eqNullSafe(True), F.col("etl_update_ts")
        )
        candidates = [F.max(all_factories_ts), F.min("etl_insert_ts")]
    return target_df.agg(
        F.coalesce(*candidates, times.timestamp_lit(now)).alias("high_water_mark")
    )


def get_next_window(
    target_df: DataFrame, now: datetime, lookback: timedelta = DEFAULT_LOOKBACK
) -> TimeWindow:
    """Return the window from ``lookback`` before the high-water mark to ``now``.

    The overlap captures late data. Bounds are collected for pushdown to the scan or service.
    """
    high_water_mark = get_high_water_mark(target_df, now).first()["high_water_mark"]
    return TimeWindow(
        high_water_mark - min(lookback, high_water_mark - times.START_SENTINEL), now
    )


def get_factory_windows(
    target_df: DataFrame, now: datetime, factories_df: DataFrame
) -> tuple[TimeWindow, DataFrame]:
    """Add each factory's window start as ``since``.

    The start is ``lookback_days`` before the last load that included the factory. Returns the
    overall window spanning all factories, along with the updated DataFrame.
    """
    global_mark = get_high_water_mark(target_df, now).first()["high_water_mark"]
    factory_marks_df = target_df.groupBy("factory_name").agg(
        F.max("etl_update_ts").alias("own_mark")
    )
    lookback_days = F.least(
        "lookback_days", F.lit((global_mark - times.START_SENTINEL).days)
    )
    offset_micros = -F.round(lookback_days * (times.DAY / times.MICROSECOND)).cast(
        "bigint"
    )
    since = F.timestamp_add(
        "MICROSECOND",
        offset_micros,
        F.greatest("own_mark", times.timestamp_lit(global_mark)),
    )
    factories_df = factories_df.join(
        factory_marks_df, "factory_name", "left"
    ).withColumn("since", since)
    observation = Observation()
    factories_df = materialize(
        factories_df.observe(observation, F.min("since").alias("since"))
    )
    return TimeWindow(observation.get["since"] or now, now), factories_df


def get_runs_without_activities(
    runs_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    """Return the runs that have no matching activities."""
    run_ids_df = activities_df.select(
        F.col("pipeline_run_id").alias("run_id")
    ).distinct()
    return runs_df.join(run_ids_df, "run_id", "left_anti")


def left_join_activities(
    runs_df: DataFrame, activities_df: DataFrame, activity_filter: Column | str = "true"
) -> DataFrame:
    """Join runs to activities matching ``activity_filter``, and add runs with no activities at all.

    Spark can split a skewed key in an inner join, but not on the right side of a left join.
    """
    filtered_df = activities_df.where(activity_filter).withColumnRenamed(
        "pipeline_run_id", "run_id"
    )
    return union_by_name(
        [
            runs_df.join(filtered_df, "run_id"),
            get_runs_without_activities(runs_df, activities_df),
        ]
    )


def get_loaded_runs(
    activities_df: DataFrame, open_statuses: Collection[str] = OPEN_STATUSES
) -> DataFrame:
    """Return one row per ``run_id`` with stored activities; ``is_open`` is true if any is open."""
    is_open = F.count_if(F.col("status").isin(*open_statuses)) > 0
    return activities_df.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        is_open.alias("is_open")
    )


def get_pending_runs(
    runs_df: DataFrame,
    activities_df: DataFrame,
    open_statuses: Collection[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return runs with no stored activities or with an open one; ``reason`` indicates which.

    Activities are aggregated to one row per run before the join to avoid fan-out on skewed runs.
    """
    reason = F.when(F.isnull("is_open"), NEVER_LOADED).when(
        F.col("is_open"), STILL_OPEN
    )
    run_cols = [
        name
        for name in ("run_id", "etl_update_ts", "factory_name")
        if name in runs_df.columns
    ]
    return (
        runs_df.join(get_loaded_runs(activities_df, open_statuses), "run_id", "left")
        .select(*run_cols, reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def queue_order() -> list[Column]:
    """Return the FIFO sort order: oldest load time first, with ``run_id`` as the tiebreaker."""
    return [F.asc_nulls_last("etl_update_ts"), F.asc("run_id")]


def assign_slices(runs_df: DataFrame, slice_size: int) -> DataFrame:
    """Add ``slice_no``, batching runs oldest first into slices of ``slice_size`` (at least 1)."""
    slice_no = floor_div(F.col("queue_position") - 1, max(slice_size, 1)) + 1
    return with_global_row_number(runs_df, queue_order(), "queue_position").withColumn(
        "slice_no", slice_no
    )


def get_oldest_runs(runs_df: DataFrame, limit: int = CALLS_PER_MINUTE) -> DataFrame:
    """Return the ``limit`` oldest runs with their ``queue_position``."""
    if limit > _MAX_TOP_N_LIMIT:
        queue_df = with_global_row_number(runs_df, queue_order(), "queue_position")
        return queue_df.where(F.col("queue_position") <= limit)
    oldest_df = runs_df.orderBy(*queue_order()).limit(limit)
    return oldest_df.withColumn(
        "queue_position", F.row_number().over(Window.orderBy(*queue_order()))
    )
