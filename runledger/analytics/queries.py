"""Run history reports exposed as named queries over a landing directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import activities, calls, runs, sketches, timelines, triggers
from runledger.defaults import AS_OF
from runledger.schemas import TRIGGERS_API
from runledger.sources.landing import LandingZone
from runledger.warehouse.store import Warehouse


def run_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each workflow run's activities, including the first one that failed."""
    landing = LandingZone(spark, data_dir)
    return runs.summarize_run_activities(
        landing.workflow_feed(), landing.activity_feed()
    )


def workflow_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workflow's runs per day, with daily and rolling 7-day success rates."""
    return runs.compute_daily_health(LandingZone(spark, data_dir).workflow_feed())


def workflow_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workflow's exact median, p95 and maximum duration for SLA reporting."""
    return runs.compute_duration_percentiles(
        LandingZone(spark, data_dir).workflow_feed()
    )


def rerun_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the attempts and final status of each run that was rerun."""
    return runs.summarize_rerun_outcomes(LandingZone(spark, data_dir).workflow_feed())


def run_parameter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which parameter values are associated with failed or slow runs."""
    return runs.summarize_parameter_outcomes(
        LandingZone(spark, data_dir).workflow_feed()
    )


def stuck_runs(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """List open runs with no run or activity update for more than a day."""
    landing = LandingZone(spark, data_dir)
    return runs.find_stuck_runs(landing.workflow_feed(), landing.activity_feed(), now)


def slowest_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each factory's top ten activities by total duration."""
    return activities.rank_slowest_activities(
        LandingZone(spark, data_dir).activity_feed()
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error code and masked message to find recurring or widespread errors."""
    return activities.summarize_error_signatures(
        LandingZone(spark, data_dir).activity_feed()
    )


def copy_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rows copied, bytes read and throughput per linked service and day."""
    return activities.compute_copy_throughput(
        LandingZone(spark, data_dir).activity_feed()
    )


def billed_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and failed billed minutes by factory, workflow and meter for chargeback."""
    return activities.rollup_billed_usage(LandingZone(spark, data_dir).activity_feed())


def activity_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries and successful retries per activity to identify flaky activities."""
    return activities.summarize_retries(LandingZone(spark, data_dir).activity_feed())


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag activity runs whose duration is far above the median for that activity."""
    return activities.detect_duration_anomalies(
        LandingZone(spark, data_dir).activity_feed()
    )


def activity_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of activity run statuses, which merges would overwrite."""
    warehouse = Warehouse.scratch(spark)
    table = timelines.STATUS_HISTORY
    warehouse.replace(
        table,
        timelines.build_status_history(LandingZone(spark, data_dir).activity_feed()),
    )
    return warehouse.read(table)


def workflow_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each workflow's streaks of consecutive failures and the time to recovery."""
    return timelines.find_outages(LandingZone(spark, data_dir).workflow_feed())


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while an earlier run of the same workflow was still running."""
    return timelines.find_overlapping_runs(LandingZone(spark, data_dir).workflow_feed())


def service_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak activity concurrency per linked service for capacity planning."""
    return timelines.compute_peak_concurrency(
        LandingZone(spark, data_dir).activity_feed()
    )


def run_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's elapsed time into busy time and idle time between activities."""
    return timelines.compute_idle_time(LandingZone(spark, data_dir).activity_feed())


def trigger_run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trigger run to the workflow runs it started, with their latency and status."""
    landing = LandingZone(spark, data_dir)
    return triggers.compute_run_latency(landing.trigger_feed(), landing.workflow_feed())


def trigger_reliability(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count runs and failures per trigger, and flag started triggers with no run in a week."""
    landing = LandingZone(spark, data_dir)
    trigger_definitions = landing.listings().definitions(TRIGGERS_API)
    return triggers.summarize_reliability(
        trigger_definitions, landing.trigger_feed(), now - timedelta(weeks=1)
    )


def tumbling_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that a tumbling window trigger never processed, for backfilling."""
    return triggers.find_window_gaps(LandingZone(spark, data_dir).trigger_feed())


def run_call_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's root run and compute the size of its call tree."""
    return calls.build_call_tree(LandingZone(spark, data_dir).workflow_feed())


def failure_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failed run through its child runs to the root cause activity."""
    landing = LandingZone(spark, data_dir)
    return calls.find_root_causes(landing.workflow_feed(), landing.activity_feed())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per activity type across all factories, by day and overall."""
    return sketches.estimate_duration_quantiles(
        LandingZone(spark, data_dir).activity_feed()
    )


def approx_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active runs and workflows per day and per rolling 7-day window."""
    return sketches.estimate_active_runs(LandingZone(spark, data_dir).activity_feed())


def approx_heavy_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with at least 1% of a day's activity records, to detect runaway loops."""
    return sketches.find_heavy_hitter_runs(LandingZone(spark, data_dir).activity_feed())
