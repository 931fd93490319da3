"""Activity duration, error, throughput and cost reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import messages, outcomes, payloads, times
from runledger.functions.basics import (
    bind,
    alias_all,
    coalesce_zero,
    make_struct,
    floor_div,
)
from runledger.operators.joins import lookup
from runledger.operators.ordered import values_at_ranks
from runledger.operators.rows import top_n_per_group
from runledger.schemas import (
    ACTIVITY_KEY,
    ACTIVITY_FEED,
    EXECUTE_PIPELINE_ACTIVITY_TYPE,
    CONTAINER_ACTIVITY_TYPES,
    COPY_ACTIVITY_TYPE,
    LINKED_SERVICE_KEY,
    WORKFLOW_KEY,
)
from runledger.session import materialize
from runledger.sources.feeds import get_latest_activity_runs


def rank_slowest_activities(activity_feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each factory's ``top_n`` activities by total duration, with their share of its total.

    Container and execute-pipeline activities are excluded: they only wait on other activities,
    whose durations would be double-counted.
    """
    activity_totals = (
        get_latest_activity_runs(
            activity_feed, *ACTIVITY_KEY, "activity_type", "duration_in_ms"
        )
        .where(
            (F.col("duration_in_ms") > 0)
            & outcomes.activity_type_not_in(
                *CONTAINER_ACTIVITY_TYPES, EXECUTE_PIPELINE_ACTIVITY_TYPE
            )
        )
        .groupBy(*ACTIVITY_KEY)
        .agg(*alias_all(executions=F.count("*"), total_ms=F.sum("duration_in_ms")))
    )
    sort_order = [
        F.desc("total_ms"),
        F.asc_nulls_last("pipeline_name"),
        F.asc_nulls_last("activity_name"),
    ]
    slowest = top_n_per_group(
        activity_totals, ["factory_name"], sort_order, top_n, "time_rank"
    )
    factory_totals = activity_totals.groupBy("factory_name").agg(
        F.sum("total_ms").alias("factory_ms")
    )
    return lookup(slowest, factory_totals, ["factory_name"]).select(
        "factory_name",
        "time_rank",
        "pipeline_name",
        "activity_name",
        "executions",
        "total_ms",
        (F.col("total_ms") / F.col("factory_ms")).alias("share"),
    )


def failures(activity_feed: DataFrame) -> DataFrame:
    """Return failed activity runs with their ``error_code`` and error message ``signature``."""

    def extract_error_details(error: Column) -> Column:
        signature = messages.signature(payloads.text_at(error, "message"))
        return make_struct(
            error_code=payloads.text_at(error, "errorCode"), signature=signature
        )

    error_details = F.when(
        outcomes.failed(),
        bind(payloads.parse_json_value("error"), extract_error_details),
    )
    return (
        get_latest_activity_runs(activity_feed, "factory_name", fault=error_details)
        .where(F.isnotnull("fault"))
        .select(*ACTIVITY_FEED.key, "factory_name", "last_updated", "fault.*")
    )


def summarize_error_signatures(activity_feed: DataFrame) -> DataFrame:
    """Count failures, runs and factories per error code and signature, with first and last seen."""
    return (
        failures(activity_feed)
        .groupBy("error_code", "signature")
        .agg(
            *alias_all(
                failures=F.count("*"),
                runs=F.count_distinct("pipeline_run_id"),
                factories=F.count_distinct("factory_name"),
                first_seen=F.min("last_updated"),
                last_seen=F.max("last_updated"),
            )
        )
    )


def get_copy_metrics(activity_feed: DataFrame) -> DataFrame:
    """Return metrics for successful copies with a positive duration and non-null ``bytes_read``."""

    def extract_metrics(output: Column) -> Column:
        return make_struct(
            bytes_read=payloads.integer_at(output, "dataRead"),
            rows_copied=payloads.integer_at(output, "rowsCopied"),
            rows_skipped=payloads.integer_at(output, "rowsSkipped"),
        )

    is_valid_copy = (
        (F.col("activity_type") == COPY_ACTIVITY_TYPE)
        & outcomes.is_succeeded()
        & (F.col("duration_in_ms") > 0)
    )
    metrics = F.when(
        is_valid_copy, bind(payloads.parse_json_value("output"), extract_metrics)
    )
    return (
        get_latest_activity_runs(
            activity_feed, *LINKED_SERVICE_KEY, "duration_in_ms", volume=metrics
        )
        .select(*LINKED_SERVICE_KEY, "last_updated", "duration_in_ms", "volume.*")
        .where(F.isnotnull("bytes_read"))
    )


def compute_copy_throughput(activity_feed: DataFrame) -> DataFrame:
    """Compute rows copied, bytes read and throughput per linked service and day."""
    return (
        get_copy_metrics(activity_feed)
        .groupBy(*LINKED_SERVICE_KEY, times.date_of("last_updated").alias("copy_date"))
        .agg(
            *alias_all(
                copies=F.count("*"),
                bytes_read=F.sum("bytes_read"),
                rows_copied=F.sum(coalesce_zero("rows_copied")),
                rows_skipped=F.sum(coalesce_zero("rows_skipped")),
                bytes_per_second=F.sum("bytes_read") * 1000.0 / F.sum("duration_in_ms"),
            )
        )
    )


def rollup_billed_usage(activity_feed: DataFrame) -> DataFrame:
    """Roll up billed minutes by meter, with workflow and factory subtotals and a grand total."""

    def parse_billing_entry(entry: Column) -> Column:
        return make_struct(
            meter_type=payloads.text_at(entry, "meterType"),
            minutes=payloads.integer_at(entry, "minutes"),
        )

    billing = F.transform(
        payloads.array_at(payloads.parse_json_value("output"), "billing"),
        parse_billing_entry,
    )
    meter_key = (*WORKFLOW_KEY, "meter_type")
    measures = {
        "entries": F.count("*"),
        "minutes": F.sum("minutes"),
        "failed_minutes": F.sum(
            F.when(outcomes.failed(), F.col("minutes")).otherwise(0)
        ),
    }
    rollup_levels = F.lit(["meter", "workflow", "factory", "total"])
    return (
        get_latest_activity_runs(
            activity_feed, *WORKFLOW_KEY, "status", billing=billing
        )
        .select(*WORKFLOW_KEY, "status", F.inline("billing"))
        .where(F.isnotnull("minutes"))
        # Pre-aggregate by meter, because rollup duplicates each input row for every level.
        .groupBy(*meter_key)
        .agg(*alias_all(**measures))
        .rollup(*meter_key)
        .agg(
            rollup_levels[F.bit_count(F.grouping_id())].alias("level"),
            *(F.sum(m).alias(m) for m in measures),
        )
        .select("level", *meter_key, *measures)
    )


def summarize_retries(activity_feed: DataFrame) -> DataFrame:
    """Summarise attempts, recoveries and time spent on failures for each retried activity."""
    attempt = payloads.integer_at(
        payloads.parse_json_value("additional_properties"), "retryAttempt"
    )
    is_retry = F.col("attempt") > 0
    return (
        get_latest_activity_runs(
            activity_feed, *ACTIVITY_KEY, "status", "duration_in_ms", attempt=attempt
        )
        .groupBy(*ACTIVITY_KEY)
        .agg(
            *alias_all(
                attempts=F.count("*"),
                retries=F.count_if(is_retry),
                recovered=F.count_if(is_retry & outcomes.is_succeeded()),
                max_attempt=F.max("attempt"),
                failed_ms=coalesce_zero(
                    F.sum(F.when(outcomes.failed(), outcomes.non_negative_duration()))
                ),
            )
        )
        .where(F.col("retries") > 0)
    )


def _median_per_activity(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    middle_values = values_at_ranks(
        df.select(*ACTIVITY_KEY, value.alias("value")),
        ACTIVITY_KEY,
        "value",
        lower=lambda size: floor_div(size + 1, 2),
        upper=lambda size: floor_div(size, 2) + 1,
    )
    return middle_values.select(
        *ACTIVITY_KEY,
        "size",
        (F.col("lower") / 2 + F.col("upper") / 2).alias(output_col),
    )


def detect_duration_anomalies(
    activity_feed: DataFrame, min_score: float = 10, min_runs: int = 10
) -> DataFrame:
    """Return successful runs more than ``min_score`` MADs above their activity's median duration.

    The median and median absolute deviation (MAD) are exact and, unlike the mean and variance,
    robust to the outliers being detected.
    """
    duration = F.col("duration_in_ms")
    successful_runs = materialize(
        get_latest_activity_runs(
            activity_feed, *ACTIVITY_KEY, "status", "duration_in_ms"
        )
        .where(outcomes.is_succeeded() & (duration >= 0))
        .select(*ACTIVITY_FEED.key, *ACTIVITY_KEY, duration)
    )
    medians = _median_per_activity(successful_runs, duration, "median_ms")
    medians = materialize(medians.where(F.col("size") >= min_runs).drop("size"))
    runs_with_median = lookup(successful_runs, medians, ACTIVITY_KEY, "inner")
    deviation = duration - F.col("median_ms")
    mads = _median_per_activity(runs_with_median, F.abs(deviation), "mad_ms")
    baselines = materialize(lookup(medians, mads, ACTIVITY_KEY))
    return (
        lookup(successful_runs, baselines, ACTIVITY_KEY, "inner")
        .select(*ACTIVITY_FEED.key, duration, "median_ms", "mad_ms")
        .withColumn("score", F.try_divide(deviation, "mad_ms"))
        .where(F.col("score") > min_score)
    )
