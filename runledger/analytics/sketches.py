"""Approximate metrics across all factories, computed with bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes, times
from runledger.functions.basics import alias_all
from runledger.sources.feeds import get_latest_activity_runs

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def estimate_duration_quantiles(
    activity_feed: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate duration quantiles of successful runs per activity type, by date and for ``all``."""
    period = F.explode(
        F.array(times.date_of("last_updated").cast("string"), F.lit("all"))
    )
    estimates = F.percentile_approx(
        "duration_in_ms", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        get_latest_activity_runs(
            activity_feed, "activity_type", "status", "duration_in_ms"
        )
        .where(outcomes.is_succeeded() & (F.col("duration_in_ms") >= 0))
        .select("activity_type", "duration_in_ms", period.alias("period"))
        .groupBy("activity_type", "period")
        .agg(
            F.count("*").alias("activities"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_runs(activity_feed: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct active runs and workflows per date and per rolling 7-day window.

    A single scan of the feed builds daily HyperLogLog sketches of ``2 ** precision`` registers,
    which are unioned for the 7-day estimates. The default precision has a standard error of 0.8%.
    """

    def build_hll_sketch(*scope_cols: str, id_col: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.isnotnull(id_col), F.xxhash64(*scope_cols, id_col)), precision
        )

    sketches = {
        "runs": build_hll_sketch(id_col="pipeline_run_id"),
        "workflows": build_hll_sketch("factory_name", id_col="pipeline_name"),
    }
    daily_sketches = activity_feed.groupBy(
        times.date_of("last_updated").alias("day")
    ).agg(*alias_all(feed_rows=F.count("*"), **sketches))
    is_same_day = F.col("days_later") == 0
    daily_estimates = {
        name: F.max(F.when(is_same_day, F.hll_sketch_estimate(name)))
        for name in sketches
    }
    weekly_estimates = {
        f"{name}_7d": F.hll_sketch_estimate(F.hll_union_agg(name)) for name in sketches
    }
    return (
        daily_sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "days_later").alias("activity_date"))
        .agg(
            *alias_all(
                feed_rows=F.max(F.when(is_same_day, F.col("feed_rows"))),
                **daily_estimates,
                **weekly_estimates,
            )
        )
        .where(F.isnotnull("feed_rows"))
    )


def find_heavy_hitter_runs(
    activity_feed: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every run with at least ``min_share`` of a date's feed rows, and none below half that.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the rows. It is sized
    for an error of ``min_share / 8``, and the threshold is set to ``0.75 * min_share``.
    """
    threshold = 0.75 * min_share
    candidates = F.call_function(
        "approx_top_k",
        F.col("pipeline_run_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(28 / min_share)),
    )
    return (
        activity_feed.where(F.isnotnull("pipeline_run_id"))
        .groupBy(times.date_of("last_updated").alias("activity_date"))
        .agg(*alias_all(day_rows=F.count("*"), candidates=candidates))
        .select(
            "activity_date",
            F.inline("candidates").alias("pipeline_run_id", "estimated_rows"),
            "day_rows",
        )
        .where(F.col("estimated_rows") >= F.col("day_rows") * threshold)
    )
