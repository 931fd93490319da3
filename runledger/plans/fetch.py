"""Fetch listing pages and the activities of pending runs, and write them to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero
from runledger.operators.joins import lookup
from runledger.operators.rows import observe_counts
from runledger.plans.progress import assign_slices
from runledger.schemas import ACTIVITY_FEED, INT, LONG, PAGES_SCHEMA, TEXT, columns
from runledger.session import materialize, materialized
from runledger.sources.listings import (
    outcome_at_page_limit,
    get_first_pages,
    check_pagination,
    with_page_state,
)
from runledger.sources.service import (
    CALLS_PER_MINUTE,
    ActivitySource,
    PageSource,
    TimeWindow,
)
from runledger.warehouse.reports import record_metrics
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import Table

DEFAULT_PAGE_LIMIT = 500

SCANNED_PAGES = Table("scanned_pages", columns(PAGES_SCHEMA, elements=INT))
FETCHED_ACTIVITIES = Table("fetched_activities", ACTIVITY_FEED.schema)
FETCHED_RUNS = Table("fetched_runs", columns(run_id=TEXT, slice_no=LONG, records=LONG))


def with_page_limit(listings_df: DataFrame) -> DataFrame:
    """Add ``page_limit``, the maximum number of pages to read. The first page is always attempted."""
    page_limit = F.greatest(
        F.coalesce("api_limit", F.lit(DEFAULT_PAGE_LIMIT)), F.lit(1)
    )
    return listings_df.withColumn("page_limit", page_limit)


def scan_pages(
    warehouse: Warehouse, listings_df: DataFrame, source: PageSource
) -> DataFrame:
    """Read each listing up to its page limit into ``scanned_pages``; return one row per listing.

    ``outcome`` is ``complete``, ``truncated`` if a next-page link remained at the limit,
    or ``broken`` if a required page was missing or invalid.
    """
    listings_df = with_page_limit(listings_df)
    limits_df = listings_df.select("listing_id", "page_limit")
    limited_pages_df = get_first_pages(source(listings_df), limits_df, "page_limit")
    with materialized(warehouse.spark, with_page_state(limited_pages_df)) as pages_df:
        outcomes_df = materialize(
            limits_df.join(check_pagination(pages_df), "listing_id", "left").select(
                "listing_id",
                *alias_all(
                    outcome=outcome_at_page_limit(), pages_read=coalesce_zero("pages")
                ),
            )
        )
        is_page_read = F.col("page_no") <= F.col("pages_read")
        warehouse.replace(
            SCANNED_PAGES,
            lookup(pages_df, outcomes_df, ["listing_id"]).where(is_page_read),
        )

    scanned_df = warehouse.read(SCANNED_PAGES)
    element_counts_df = scanned_df.groupBy("listing_id").agg(
        F.sum("elements").alias("elements")
    )
    return outcomes_df.join(element_counts_df, "listing_id", "left").fillna(
        0, ["elements"]
    )


def fetch_activities(
    warehouse: Warehouse,
    queue_df: DataFrame,
    source: ActivitySource,
    window: TimeWindow,
    slice_size: int = CALLS_PER_MINUTE,
) -> DataFrame:
    """Stage the activities of each queued run in ``fetched_activities``, including duplicates.

    The whole queue is fetched, oldest first, in slices sized to the per-minute rate limit. Returns
    each run's ``slice_no`` and ``records`` count. Runs with no records are counted in the metrics,
    because they remain at the head of the queue.
    """
    queue_df = assign_slices(queue_df, slice_size)
    staged_count = warehouse.replace(FETCHED_ACTIVITIES, source(queue_df, window, None))

    record_counts_df = (
        warehouse.read(FETCHED_ACTIVITIES)
        .groupBy(F.col("pipeline_run_id").alias("run_id"))
        .agg(F.count("*").alias("records"))
    )
    runs_df, observation = observe_counts(
        queue_df.join(record_counts_df, "run_id", "left"), barren=F.isnull("records")
    )
    run_count = warehouse.replace(FETCHED_RUNS, runs_df.fillna(0, ["records"]))
    record_metrics(
        warehouse,
        "fetch_activities",
        runs=run_count,
        records=staged_count,
        runs_without_records=observation.get["barren"],
    )
    return warehouse.read(FETCHED_RUNS)
