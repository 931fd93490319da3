"""Named queries that run the definition reports over a landing folder."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger.defaults import AS_OF
from runledger.definitions import audits, history, lineage, schedules, workflows
from runledger.schemas import (
    DATASETS_API,
    LINKED_SERVICES_API,
    LISTING_APIS,
    TRIGGERS_API,
    WORKFLOWS_API,
)
from runledger.session import run_concurrently
from runledger.sources.landing import LandingZone
from runledger.warehouse.store import Warehouse


def _load_definitions(landing: LandingZone, *api_names: str) -> list[DataFrame]:
    listings = landing.listings()
    return run_concurrently(
        landing.spark, [partial(listings.definitions, name) for name in api_names]
    )


def definition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of added, changed and removed definitions from consecutive listings."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        history.CHANGE_LOG,
        history.build_change_log(LandingZone(spark, data_dir).listings()),
    )
    return warehouse.read(history.CHANGE_LOG)


def dataset_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dataset columns that were added, dropped or retyped between listings."""
    return history.detect_schema_drift(LandingZone(spark, data_dir).listings())


def runs_by_definition_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure counts and mean run duration across the versions of each workflow."""
    landing = LandingZone(spark, data_dir)
    return history.summarize_runs_by_version(
        landing.listings(), landing.workflow_feed()
    )


def activity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten workflow definitions into one row per activity, at any depth of nesting."""
    return workflows.build_activity_catalog(
        *_load_definitions(LandingZone(spark, data_dir), WORKFLOWS_API)
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each successful run's critical path, its slowest chain of dependent activities."""
    landing = LandingZone(spark, data_dir)
    return workflows.compute_critical_paths(
        *_load_definitions(landing, WORKFLOWS_API),
        landing.workflow_feed(),
        landing.activity_feed(),
    )


def dataset_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lineage declared in workflows with the lineage observed in copy activity runs."""
    landing = LandingZone(spark, data_dir)
    return lineage.build_lineage_edges(
        *_load_definitions(landing, WORKFLOWS_API), landing.activity_feed()
    )


def dataset_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Flag stale datasets that were read in the last week but last written before it."""
    landing = LandingZone(spark, data_dir)
    return lineage.compute_freshness(
        *_load_definitions(landing, DATASETS_API),
        landing.activity_feed(),
        now - timedelta(weeks=1),
    )


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream datasets affected by a change to each dataset, with their hop counts."""
    return lineage.compute_downstream_impact(
        *_load_definitions(LandingZone(spark, data_dir), WORKFLOWS_API)
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group data locations into connected components that must be migrated or recovered together."""
    return lineage.find_location_components(
        *_load_definitions(LandingZone(spark, data_dir), DATASETS_API, WORKFLOWS_API)
    )


def trigger_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order tumbling triggers for a backfill, and find those blocked by a dependency cycle."""
    return lineage.compute_trigger_levels(
        *_load_definitions(LandingZone(spark, data_dir), TRIGGERS_API)
    )


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused definitions and references to undefined resources."""
    return audits.find_unused_and_missing(
        LandingZone(spark, data_dir).listings().definitions(*LISTING_APIS)
    )


def service_credential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag linked services with inline secrets and report their usage."""
    landing = LandingZone(spark, data_dir)
    return audits.audit_credentials(
        *_load_definitions(landing, LINKED_SERVICES_API, DATASETS_API),
        landing.activity_feed(),
    )


def missed_schedule_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missed firings of schedule triggers, and the triggers that can't be audited."""
    landing = LandingZone(spark, data_dir)
    trigger_feed = landing.trigger_feed()
    return schedules.find_missed_firings(
        landing.listings(), trigger_feed, schedules.get_recorded_period(trigger_feed)
    )
