"""Capacity planning models: copy time regression and factory load forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.analytics.activities import get_copy_metrics
from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.schemas import ACTIVITY_FEED, LINKED_SERVICE_KEY
from runledger.session import materialize
from runledger.sources.feeds import drop_null_keys
from runledger.warehouse.reports import record_metrics
from runledger.warehouse.store import Warehouse

# Pseudo-count that shrinks each weekday factor towards 1 (30 factories over 3 weeks).
_SMOOTHING_DAYS = 90


def fit_copy_time_regressions(
    activity_feed: DataFrame, min_copies: int = 10
) -> DataFrame:
    """Fit a least-squares regression of copy duration on megabytes read per linked service.

    A service needs at least ``min_copies`` copies and two distinct copy sizes. ``r_squared`` is
    null if all durations are equal.
    """
    megabytes = F.col("bytes_read") / 1e6
    duration = F.col("duration_in_ms")
    return (
        get_copy_metrics(activity_feed)
        .groupBy(*LINKED_SERVICE_KEY)
        .agg(
            *alias_all(
                copies=F.count("*"),
                overhead_ms=F.regr_intercept(duration, megabytes),
                ms_per_mb=F.regr_slope(duration, megabytes),
                r_squared=F.when(
                    F.min(duration) < F.max(duration), F.regr_r2(duration, megabytes)
                ),
                sizes_differ=F.min("bytes_read") < F.max("bytes_read"),
            )
        )
        .where((F.col("copies") >= min_copies) & F.col("sizes_differ"))
        .drop("sizes_differ")
    )


def _count_daily_activity_runs(
    activity_feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count activity runs started per factory and ``day`` in the range, zero-filling gaps."""
    run_starts = (
        drop_null_keys(activity_feed, ACTIVITY_FEED)
        .groupBy("factory_name", *ACTIVITY_FEED.key)
        .agg(times.date_of(F.min("last_updated")).alias("day"))
        .where(F.col("day").between(first_day, last_day))
    )
    # The map is bounded: at most one entry per day in the range.
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("day", "count")))
    return (
        run_starts.groupBy("factory_name", "day")
        .count()
        .groupBy("factory_name")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .select(
            "factory_name",
            "day",
            F.coalesce(F.col("by_day")[F.col("day")], F.lit(0)).alias("actual"),
        )
    )


def forecast_load(
    warehouse: Warehouse,
    activity_feed: DataFrame,
    first_day: date,
    last_day: date,
    horizon: int = 7,
) -> DataFrame:
    """Forecast each factory's activity runs for the ``horizon`` days after ``last_day``.

    A factory's level is the average of its mean and median, which dampens one-off spikes of
    reruns. A few weeks of data are too few to estimate weekly seasonality per factory, so the
    weekday factors are pooled across all factories with equal weight.

    Records the mean absolute error of the forecast and of a mean-only baseline in ``job_metrics``.
    """
    daily_load = materialize(
        _count_daily_activity_runs(
            activity_feed, first_day, last_day + timedelta(days=horizon)
        )
    )
    is_train = F.col("day") <= last_day
    actual = F.col("actual")
    factory_stats = (
        daily_load.where(is_train)
        .groupBy("factory_name")
        .agg(*alias_all(mean=F.avg(actual), median=F.median(actual)))
    )
    active_factories = factory_stats.where(F.col("mean") > 0)
    daily_load = daily_load.join(active_factories, "factory_name").withColumn(
        "weekday", F.weekday("day")
    )

    factor = (F.sum(actual / F.col("mean")) + _SMOOTHING_DAYS) / (
        F.count("*") + _SMOOTHING_DAYS
    )
    weekday_factors = (
        daily_load.where(is_train).groupBy("weekday").agg(factor.alias("factor"))
    )
    forecasts = materialize(
        daily_load.where(~is_train)
        .join(F.broadcast(weekday_factors), "weekday", "left")
        .withColumn(
            "forecast",
            (F.col("mean") + F.col("median")) / 2 * F.coalesce("factor", F.lit(1)),
        )
    )

    error_aggs = alias_all(
        error=F.avg(F.abs(F.col("forecast") - actual)),
        baseline_error=F.avg(F.abs(F.col("mean") - actual)),
    )
    record_metrics(
        warehouse, "forecast_load", **forecasts.agg(*error_aggs).first().asDict()
    )
    return forecasts.select(
        "factory_name", F.col("day").alias("forecast_date"), "actual", "forecast"
    )
