"""Data quality checks exposed as named queries over a landing directory."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.defaults import AS_OF
from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.rows import union_by_name
from runledger.plans import progress
from runledger.quality import coverage, quarantine, shapes
from runledger.schemas import FEEDS
from runledger.session import run_concurrently
from runledger.sources.feeds import get_latest_activity_runs
from runledger.sources.landing import LandingZone
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import (
    ACTIVITY_RUNS,
    RUN_TABLES,
    WORKFLOW_RUNS,
    RunTable,
)


def quarantine_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the three run feeds into valid and rejected records and return the reject reasons."""
    landing = LandingZone(spark, data_dir)
    feeds = {table: landing.feed(table.feed) for table in RUN_TABLES}
    return quarantine.split_run_records(Warehouse.scratch(spark), feeds)


def quarantine_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid listing page and malformed element with its reject reason."""
    pages = LandingZone(spark, data_dir).pages()
    return quarantine.check_listing_pages(Warehouse.scratch(spark), pages).drop("text")


def lookback_window(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report each run table's high-water mark, next window and feed row counts relative to it."""
    landing = LandingZone(spark, data_dir)

    def summarize_window(table: RunTable) -> DataFrame:
        window = progress.get_next_window(landing.stored(table), now)
        bounds = alias_all(
            table_name=F.lit(table.name),
            high_water_mark=times.timestamp_lit(
                window.start + progress.DEFAULT_LOOKBACK
            ),
            window_start=times.timestamp_lit(window.start),
            window_end=times.timestamp_lit(window.end),
        )
        return coverage.count_rows_by_window_position(
            landing.feed(table.feed), window
        ).select(*bounds, "*")

    return union_by_name(
        run_concurrently(
            spark, [partial(summarize_window, table) for table in RUN_TABLES]
        )
    )


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge of the full activity feed, returning each key's action and change flag."""
    landing = LandingZone(spark, data_dir)
    return coverage.match_changes(
        landing.activity_feed(), landing.stored(ACTIVITY_RUNS)
    )


def missed_activity_updates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find the activity status updates that the next sync won't load, with the reason for each."""
    landing = LandingZone(spark, data_dir)
    stored_activities = landing.stored(ACTIVITY_RUNS)
    window = progress.get_next_window(stored_activities, now)
    return coverage.find_missed_updates(
        landing.activity_feed(),
        landing.stored(WORKFLOW_RUNS),
        stored_activities,
        window,
    )


def orphan_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that have activity records but no run record, so they can be refetched."""
    landing = LandingZone(spark, data_dir)
    return coverage.find_orphan_runs(
        landing.activity_feed(), landing.workflow_feed(), landing.stored(WORKFLOW_RUNS)
    )


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's arrival lag, to help choose a lookback that covers all late records."""
    landing = LandingZone(spark, data_dir)
    return coverage.compute_arrival_lag({feed: landing.feed(feed) for feed in FEEDS})


def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types that occur in the payloads of each activity type."""
    payload_cols = ("input", "output", "error")
    activities = get_latest_activity_runs(
        LandingZone(spark, data_dir).activity_feed(), "activity_type", *payload_cols
    )
    profile = shapes.profile_json_paths(activities, "activity_type", payload_cols)
    return profile.withColumnRenamed("records", "activities")
