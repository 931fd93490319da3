"""Individual load steps, exposed as named queries over a landing folder.

Use these to inspect each step's output when debugging unexpected data in a table.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.defaults import AS_OF, make_loader_stamp
from runledger.functions import payloads, times
from runledger.functions.basics import alias_all
from runledger.operators.merge import AUDIT_SCHEMA, with_audit_columns, upsert
from runledger.operators.rows import union_by_name, conform_to_schema
from runledger.plans import cleaning, fetch, progress, sync
from runledger.schemas import (
    ACTIVITY_FEED,
    FEEDS,
    LISTING_APIS,
    ELEMENT_ORDER,
    TEXT,
    VARIANT,
    columns,
)
from runledger.sources import listings
from runledger.sources.landing import LandingZone
from runledger.sources.service import TimeWindow
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import (
    ACTIVITY_RUNS,
    RESOURCE_SCHEMA,
    RUN_TABLES,
    WORKFLOW_RUNS,
    Table,
)

DEFINITIONS = Table(
    "definitions",
    columns(factory_name=TEXT, api_name=TEXT, name=TEXT, properties=VARIANT),
)

_RECORD_COLUMNS = ("record_id", *ACTIVITY_FEED.key, "status", "last_updated")
_ELEMENT_KEY = ("listing_id", *ELEMENT_ORDER)


def _read_listing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.flatten_pages(
        listings.deduplicate_pages(LandingZone(spark, data_dir).pages())
    )


def _validate_activities(landing: LandingZone) -> DataFrame:
    return cleaning.with_reject_reason(landing.activity_feed(), ACTIVITY_FEED)


def _get_valid_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validate_activities(LandingZone(spark, data_dir)).where(
        ~cleaning.is_rejected()
    )


def _get_pending_queue(landing: LandingZone) -> DataFrame:
    return progress.get_pending_runs(
        landing.stored(WORKFLOW_RUNS), landing.stored(ACTIVITY_RUNS)
    )


def _read_stored_statuses(landing: LandingZone) -> list[DataFrame]:
    return [
        landing.stored(table).select(*table.key, F.col("status").alias(name))
        for table, name in (
            (WORKFLOW_RUNS, "run_status"),
            (ACTIVITY_RUNS, "activity_status"),
        )
    ]


def _get_next_window(landing: LandingZone, now: datetime) -> TimeWindow:
    return progress.get_next_window(landing.stored(ACTIVITY_RUNS), now)


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's next link, element count and, for error responses, the error code."""
    pages = listings.deduplicate_pages(LandingZone(spark, data_dir).pages())
    return pages.withColumn("page", payloads.parse_json_value("body")).select(
        *listings.PAGE_KEY,
        *alias_all(
            next_link=payloads.text_at("page", "nextLink"),
            elements=F.array_size(payloads.array_at("page", "value")),
            error_code=payloads.text_at("page", "error.code"),
        ),
    )


def page_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed pages that are within their listing's page limit."""
    landed = LandingZone(spark, data_dir).listings()
    capped_pages = listings.get_first_pages(
        landed.pages, fetch.with_page_limit(landed.passes), "page_limit"
    )
    return capped_pages.select(*listings.PAGE_KEY, "page_limit")


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all pages into one row per element, with its id and reject reason, if any."""
    return _read_listing_elements(spark, data_dir).select(*_ELEMENT_KEY, "id", "reason")


def project_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five resource fields for every resource across all pages."""
    resources = _read_listing_elements(spark, data_dir).where(listings.is_resource())
    return resources.select(*_ELEMENT_KEY, *RESOURCE_SCHEMA.names).withColumn(
        "properties", F.to_json("properties")
    )


def stamp_audit(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Add a load's audit columns to every resource across all pages."""
    resources = _read_listing_elements(spark, data_dir).where(listings.is_resource())
    return with_audit_columns(
        resources.select(*_ELEMENT_KEY, "id"), make_loader_stamp(now)
    )


def replace_sink(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite a table of two-week-old definitions with the current ones, and read it back."""
    warehouse = Warehouse.scratch(spark)
    current = LandingZone(spark, data_dir).listings()
    earlier = current.passes.where(
        F.col("listed_at") <= times.timestamp_lit(now - timedelta(weeks=2))
    )
    for snapshot in (replace(current, passes=earlier), current):
        warehouse.replace(DEFINITIONS, snapshot.definitions(*LISTING_APIS))
    return DEFINITIONS.as_text(warehouse.read(DEFINITIONS))


def high_water_mark(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the high-water mark (last load time) of each stored run table."""
    landing = LandingZone(spark, data_dir)
    return union_by_name(
        progress.get_high_water_mark(landing.stored(table), now).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in RUN_TABLES
    )


def runs_with_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stored runs to their stored activities; a run without any appears once."""
    return progress.left_join_activities(
        *_read_stored_statuses(LandingZone(spark, data_dir))
    )


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show why each queued run is pending: it has open activities, or no activities at all."""
    is_open = F.col("activity_status").isin(*progress.OPEN_STATUSES)
    return progress.left_join_activities(
        *_read_stored_statuses(LandingZone(spark, data_dir)), is_open
    )


def distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full pending queue, with one row per run."""
    return _get_pending_queue(LandingZone(spark, data_dir))


def runs_never_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored runs without any stored activity."""
    return (
        distinct_runs(spark, data_dir)
        .where(F.col("reason") == progress.NEVER_LOADED)
        .drop("reason")
    )


def runs_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored runs with a stored activity that is still in progress."""
    return (
        distinct_runs(spark, data_dir)
        .where(F.col("reason") == progress.STILL_OPEN)
        .drop("reason")
    )


def oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the oldest queued runs that fit within the per-minute API rate limit."""
    return progress.get_oldest_runs(distinct_runs(spark, data_dir))


def filter_updated_window(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List the activity records inside the next sync's window."""
    landing = LandingZone(spark, data_dir)
    return (
        landing.activity_feed()
        .where(_get_next_window(landing, now).holds())
        .select(*_RECORD_COLUMNS)
    )


def activities_for_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List the activity records the next sync will fetch: those of queued runs within its window."""
    landing = LandingZone(spark, data_dir)
    source = landing.activity_source()
    return source(_get_pending_queue(landing), _get_next_window(landing, now)).select(
        *_RECORD_COLUMNS
    )


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected activity records in each fetched batch."""
    is_rejected = cleaning.is_rejected()
    return (
        _validate_activities(LandingZone(spark, data_dir))
        .groupBy("fetched_at")
        .agg(
            *alias_all(valid=F.count_if(~is_rejected), rejected=F.count_if(is_rejected))
        )
    )


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all three feeds into one status log, including duplicates."""
    landing = LandingZone(spark, data_dir)
    return union_by_name(
        landing.feed(feed).select(
            F.lit(feed.name).alias("feed"),
            "record_id",
            "status",
            "last_updated",
            *feed.key,
        )
        for feed in FEEDS
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored activity runs to the raw archive's schema."""
    stored = LandingZone(spark, data_dir).stored(ACTIVITY_RUNS)
    iso_cols = {name: times.iso_text(name) for name in ACTIVITY_FEED.times}
    return conform_to_schema(stored.withColumns(iso_cols), ACTIVITY_FEED.schema)


def promote_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each activity record's payloads and return the JSON types of the valid ones."""
    parsed_cols = {
        name: payloads.parse_json_value(name) for name in ACTIVITY_FEED.payloads
    }
    records = LandingZone(spark, data_dir).activity_feed().withColumns(parsed_cols)
    return records.select(
        "record_id", *(payloads.type_of(name).alias(name) for name in parsed_cols)
    )


def serialize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each activity record's payloads as compact JSON with sorted keys."""
    json_cols = {name: payloads.canonical(name) for name in ACTIVITY_FEED.payloads}
    return (
        LandingZone(spark, data_dir)
        .activity_feed()
        .select("record_id", *alias_all(**json_cols))
    )


def clean_json_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null fields with ``"None"`` in each valid activity record's payloads."""
    json_cols = {
        name: payloads.canonical(payloads.fill_null_members(name))
        for name in ACTIVITY_FEED.payloads
    }
    return _get_valid_activities(spark, data_dir).select(
        "record_id", *alias_all(**json_cols)
    )


def default_empty_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default each valid activity record's missing or empty payloads to ``{}``."""
    json_cols = {
        name: F.to_json(payloads.coalesce_empty_object(payloads.parse_json_value(name)))
        for name in ACTIVITY_FEED.payloads
    }
    return _get_valid_activities(spark, data_dir).select(
        "record_id", *alias_all(**json_cols)
    )


def normalize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each activity record's start and end to UTC; null if missing or unparseable."""
    timestamp_cols = {name: times.parse(name) for name in ACTIVITY_FEED.times}
    return (
        LandingZone(spark, data_dir)
        .activity_feed()
        .select("record_id", *alias_all(**timestamp_cols))
    )


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each activity record's duration as hours, minutes and seconds."""
    duration_col = times.duration_text("duration_in_ms").alias("duration_hh_mi_ss")
    return (
        LandingZone(spark, data_dir)
        .activity_feed()
        .select("record_id", "duration_in_ms", duration_col)
    )


def format_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored workflow run's start and end as ISO-8601 strings."""
    iso_cols = {name: times.iso_text(name) for name in WORKFLOW_RUNS.period}
    return (
        LandingZone(spark, data_dir)
        .stored(WORKFLOW_RUNS)
        .select("run_id", *alias_all(**iso_cols))
    )


def project_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every valid activity record to a cleaned row, keeping duplicates and old versions."""
    return ACTIVITY_RUNS.as_text(
        cleaning.project_to_table(_get_valid_activities(spark, data_dir), ACTIVITY_RUNS)
    )


def fill_open_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid activity record's period, with open bounds defaulting to 1900 and 2999."""
    return project_activity_runs(spark, data_dir).select(
        *ACTIVITY_RUNS.key, *ACTIVITY_RUNS.period
    )


def distinct_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rows, ignoring JSON whitespace, key order and time zone."""
    return project_activity_runs(spark, data_dir).distinct()


def stage_batch(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Stage the next activity sync without merging it, and read the staging table back."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    window = _get_next_window(landing, now)
    records = landing.activity_source()(_get_pending_queue(landing), window)
    sync.stage(warehouse, ACTIVITY_RUNS, records, window)
    return ACTIVITY_RUNS.as_text(warehouse.read(ACTIVITY_RUNS.staging))


def merge_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Preview how upserting all valid activity records would change statuses and audit columns."""
    landing = LandingZone(spark, data_dir)
    preview_cols = (*ACTIVITY_RUNS.key, "status", "duration_in_ms")
    batch = cleaning.get_latest_valid_records(
        _validate_activities(landing), ACTIVITY_RUNS
    ).select(*preview_cols)
    stored = landing.stored(ACTIVITY_RUNS).select(*preview_cols, *AUDIT_SCHEMA.names)
    return upsert(stored, batch, ACTIVITY_RUNS.key, make_loader_stamp(now))
