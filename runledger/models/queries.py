"""Named queries that run the models against a landing folder.

Predictive queries hold out the last days before ``now`` so that their results can be used for
evaluation. Models and reports are written to a scratch warehouse in the shared folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics.activities import failures
from runledger.defaults import AS_OF
from runledger.models import capacity, causes, predictions, profiles
from runledger.sources.landing import LandingZone
from runledger.warehouse.store import Warehouse

HOLDOUT_PERIOD = timedelta(days=9)
FORECAST_DAYS = 7
TRAINING_DAYS = 22


def predict_run_failure(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Train the run failure model and score the runs of the last nine days."""
    workflow_feed = LandingZone(spark, data_dir).workflow_feed()
    return predictions.predict_failures(
        Warehouse.scratch(spark), workflow_feed, now - HOLDOUT_PERIOD
    )


def predict_activity_duration(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Train the activity duration model and score the activities of the last nine days."""
    landing = LandingZone(spark, data_dir)
    return predictions.predict_durations(
        Warehouse.scratch(spark),
        landing.activity_feed(),
        landing.workflow_feed(),
        now - HOLDOUT_PERIOD,
    )


def fit_copy_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each linked service's copy time as a fixed overhead plus a cost per megabyte."""
    return capacity.fit_copy_time_regressions(
        LandingZone(spark, data_dir).activity_feed()
    )


def forecast_factory_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Forecast each factory's daily activity runs for the last week, alongside actual counts."""
    last_day = now.date() - timedelta(days=FORECAST_DAYS + 1)
    first_day = last_day - timedelta(days=TRAINING_DAYS - 1)
    activity_feed = LandingZone(spark, data_dir).activity_feed()
    return capacity.forecast_load(
        Warehouse.scratch(spark), activity_feed, first_day, last_day, FORECAST_DAYS
    )


def cluster_workflow_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workflows into monitoring tiers by frequency, duration and failure rate."""
    return profiles.cluster_workflows(
        Warehouse.scratch(spark), LandingZone(spark, data_dir).workflow_feed()
    )


def group_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failure messages by root cause so that each incident is triaged once."""
    return causes.group_failures_by_cause(
        failures(LandingZone(spark, data_dir).activity_feed())
    )
