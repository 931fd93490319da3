"""Named queries that run the streaming jobs over a landing folder.

Each replays the landed data into a new warehouse in several batches and returns the final table.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.defaults import AS_OF, make_loader_stamp
from runledger.plans.sync import take_over
from runledger.schemas import (
    ACTIVITY_FEED,
    PAGES_SCHEMA,
    TRIGGER_FEED,
    WORKFLOW_FEED,
    Feed,
)
from runledger.session import run_concurrently
from runledger.sources.landing import PAGES_TABLE, LandingZone
from runledger.streaming import monitors
from runledger.streaming.jobs import StreamJob
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import (
    ACTIVITY_RUNS,
    TRIGGER_RUNS,
    WORKFLOW_RUNS,
    RunTable,
    Table,
)


def _replay_feeds(landing: LandingZone, *feeds: Feed) -> list[DataFrame]:
    return run_concurrently(
        landing.spark,
        [partial(landing.replay, feed.name, feed.schema) for feed in feeds],
    )


def _replay_activity_events(landing: LandingZone) -> DataFrame:
    """Replay the activity feed without its payload columns, which might otherwise be copied."""
    fields = [
        field
        for field in ACTIVITY_FEED.schema
        if field.name not in ACTIVITY_FEED.payloads
    ]
    return landing.replay(ACTIVITY_FEED.name, StructType(fields))


def _read_final_table(job: StreamJob, table: Table) -> DataFrame:
    job.catch_up()
    return table.as_text(job.warehouse.read(table))


def stream_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of finished and failed activities, ignoring duplicate records."""
    events = _replay_activity_events(LandingZone(spark, data_dir))
    return _read_final_table(
        monitors.hourly_failures(Warehouse.scratch(spark), events),
        monitors.HOURLY_FAILURES,
    )


def stream_unstarted_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trigger runs that started no workflow in 15 minutes; late data can clear the alert."""
    feeds = _replay_feeds(LandingZone(spark, data_dir), TRIGGER_FEED, WORKFLOW_FEED)
    return _read_final_table(
        monitors.unstarted_firings(Warehouse.scratch(spark), *feeds),
        monitors.UNSTARTED_TRIGGER_RUNS,
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely linked service outages from bursts of failures."""
    events = _replay_activity_events(LandingZone(spark, data_dir))
    return _read_final_table(
        monitors.failure_bursts(Warehouse.scratch(spark), events),
        monitors.FAILURE_BURSTS,
    )
