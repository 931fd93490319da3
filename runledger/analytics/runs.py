"""Workflow run health, duration and outcome reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import outcomes, payloads, times
from runledger.functions.basics import alias_all, coalesce_zero, floor_div
from runledger.operators.ordered import values_at_ranks
from runledger.schemas import CANCELLED, IN_PROGRESS, WORKFLOW_KEY
from runledger.sources.feeds import get_latest_activity_runs, get_latest_workflow_runs


def _start_or_update_time() -> Column:
    """Return the run's start time, falling back to ``last_updated`` if missing or unparseable."""
    return F.coalesce(times.parse("run_start"), F.col("last_updated"))


def _aggregate_per_run(activities: DataFrame, /, **aggregations: Column) -> DataFrame:
    return activities.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        *alias_all(**aggregations)
    )


def summarize_run_activities(
    workflow_feed: DataFrame, activity_feed: DataFrame
) -> DataFrame:
    """Return each run's activity counts by status, total activity time and first failure."""
    metrics = {
        "activities": F.count("*"),
        "succeeded": F.count_if(outcomes.is_succeeded()),
        "failed": F.count_if(outcomes.failed()),
        "in_progress": F.count_if(outcomes.has_status(IN_PROGRESS)),
        "activity_ms": F.sum(outcomes.non_negative_duration()),
    }
    failure_sort_key = F.when(
        outcomes.failed(), F.struct("last_updated", "activity_run_id")
    )
    activity_stats = _aggregate_per_run(
        get_latest_activity_runs(
            activity_feed, "status", "duration_in_ms", "activity_name"
        ),
        **metrics,
        first_failed_activity=F.min_by("activity_name", failure_sort_key),
    )
    runs = get_latest_workflow_runs(workflow_feed, *WORKFLOW_KEY, "status").select(
        "run_id", *WORKFLOW_KEY, "status"
    )
    return runs.join(activity_stats, "run_id", "left").fillna(0, list(metrics))


def compute_daily_health(workflow_feed: DataFrame) -> DataFrame:
    """Count runs by status per workflow and day, with daily and rolling 7-day success rates."""
    daily_counts = (
        get_latest_workflow_runs(
            workflow_feed,
            *WORKFLOW_KEY,
            "status",
            run_date=times.date_of(_start_or_update_time()),
        )
        .groupBy(*WORKFLOW_KEY, "run_date")
        .agg(
            *alias_all(
                runs=F.count("*"),
                succeeded=F.count_if(outcomes.is_succeeded()),
                failed=F.count_if(outcomes.failed()),
                cancelled=F.count_if(outcomes.has_status(CANCELLED)),
            )
        )
    )
    # Window partitions stay small: one row per day, regardless of how often the workflow runs.
    window_7d = (
        Window.partitionBy(*WORKFLOW_KEY)
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-6, 0)
    )
    finished_count = F.col("succeeded") + F.col("failed")
    return daily_counts.withColumns(
        {
            "success_rate": F.try_divide("succeeded", finished_count),
            "success_rate_7d": F.try_divide(
                F.sum("succeeded").over(window_7d),
                F.sum(finished_count).over(window_7d),
            ),
        }
    )


def compute_duration_percentiles(workflow_feed: DataFrame) -> DataFrame:
    """Compute exact nearest-rank p50, p95 and max durations of each workflow's successful runs."""
    successful_runs = get_latest_workflow_runs(
        workflow_feed, *WORKFLOW_KEY, "status", "duration_in_ms"
    ).where(outcomes.is_succeeded() & (F.col("duration_in_ms") >= 0))
    percentiles = values_at_ranks(
        successful_runs,
        WORKFLOW_KEY,
        "duration_in_ms",
        p50_ms=lambda size: floor_div(size * 50 + 99, 100),
        p95_ms=lambda size: floor_div(size * 95 + 99, 100),
        max_ms=lambda size: size,
    )
    percentiles = percentiles.withColumn("p95_hh_mi_ss", times.duration_text("p95_ms"))
    return percentiles.withColumnRenamed("size", "runs")


def summarize_rerun_outcomes(workflow_feed: DataFrame) -> DataFrame:
    """Return the attempt count, first and final status, and time span of each rerun group.

    ``flags_agree`` is true if the service sets ``is_latest`` on the last attempt and no other.
    """
    runs = get_latest_workflow_runs(
        workflow_feed,
        "status",
        "is_latest",
        run_group_id=F.coalesce("run_group_id", "run_id"),
        began=_start_or_update_time(),
    )
    attempt = F.struct("began", "run_id", "status", "is_latest")
    first_attempt = F.min(attempt)
    last_attempt = F.max(attempt)
    return (
        runs.groupBy("run_group_id")
        .agg(
            *alias_all(
                attempts=F.count("*"),
                first_status=first_attempt["status"],
                final_run_id=last_attempt["run_id"],
                final_status=last_attempt["status"],
                span_seconds=times.elapsed(
                    first_attempt["began"], last_attempt["began"], times.SECOND
                ),
                flags_agree=last_attempt["is_latest"].eqNullSafe(True)
                & (F.count_if("is_latest") == 1),
            )
        )
        .where(F.col("attempts") >= 2)
    )


def format_parameter_value(value: Column) -> Column:
    """Format a parameter value as text: strings unquoted, nulls as null, anything else as JSON."""
    return F.coalesce(payloads.text_at(value), F.to_json(payloads.unless_null(value)))


def summarize_parameter_outcomes(workflow_feed: DataFrame) -> DataFrame:
    """Compute failure rate and mean successful run duration per factory, parameter and value."""
    parameters = payloads.parse_json_value("parameters", "map<string, variant>")
    failure_count = F.count_if(outcomes.failed())
    return (
        get_latest_workflow_runs(
            workflow_feed, "factory_name", "status", "duration_in_ms", "parameters"
        )
        .where(outcomes.is_finished())
        .select("*", F.explode(parameters).alias("parameter", "value"))
        .groupBy(
            "factory_name",
            "parameter",
            format_parameter_value(F.col("value")).alias("parameter_value"),
        )
        .agg(
            *alias_all(
                runs=F.count("*"),
                failed=failure_count,
                failure_rate=failure_count / F.count("*"),
                mean_ms=outcomes.mean_success_duration(),
            )
        )
    )


def find_stuck_runs(
    workflow_feed: DataFrame,
    activity_feed: DataFrame,
    now: datetime,
    inactivity_timeout: timedelta = times.DAY,
) -> DataFrame:
    """Return open runs with no run or activity update within ``inactivity_timeout``."""
    activity_stats = _aggregate_per_run(
        get_latest_activity_runs(activity_feed, "status"),
        last_activity=F.max("last_updated"),
        open_activities=F.count_if(outcomes.is_open()),
    )
    last_active_at = F.greatest("last_updated", "last_activity")
    return (
        get_latest_workflow_runs(workflow_feed, *WORKFLOW_KEY, "status")
        .where(outcomes.is_open())
        .join(activity_stats, "run_id", "left")
        .where(last_active_at < times.timestamp_lit(now - inactivity_timeout))
        .select(
            "run_id",
            *WORKFLOW_KEY,
            "status",
            *alias_all(
                last_sign=last_active_at,
                silent_hours=times.elapsed(
                    last_active_at, times.timestamp_lit(now), times.HOUR
                ),
                open_activities=coalesce_zero("open_activities"),
            ),
        )
    )
