"""Validate all landed data, whether or not a load would read it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.rows import union_by_name, observe_counts
from runledger.plans.cleaning import is_rejected, with_reject_reason
from runledger.plans.snapshots import REJECTED_ELEMENT_SCHEMA
from runledger.plans.sync import quarantine
from runledger.session import run_concurrently
from runledger.sources.listings import flatten_pages, is_resource, deduplicate_pages
from runledger.warehouse.reports import record_metrics
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import RunTable, Table

LISTING_REJECTS = Table("listing_rejects", REJECTED_ELEMENT_SCHEMA)

_FULL_FEED_BATCH = "whole-feed"


def get_valid_records_table(table: RunTable) -> Table:
    return Table(f"{table.feed.name}_valid", table.feed.schema)


def split_run_records(
    warehouse: Warehouse, feeds: Mapping[RunTable, DataFrame]
) -> DataFrame:
    """Write each feed's valid and rejected records, unchanged, to separate tables.

    Returns one row per rejected record, with the reason and the number of ``copies`` that landed.
    """
    write_jobs = {}
    for table, records in feeds.items():
        checked_df = with_reject_reason(records, table.feed)
        feed_name = table.feed.name
        valid_df = checked_df.where(~is_rejected())
        write_jobs[f"{feed_name}.valid"] = partial(
            warehouse.replace, get_valid_records_table(table), valid_df
        )
        write_jobs[f"{feed_name}.rejected"] = partial(
            quarantine, warehouse, table, checked_df, _FULL_FEED_BATCH
        )
    counts = run_concurrently(warehouse.spark, write_jobs.values())
    record_metrics(warehouse, "split_run_records", **dict(zip(write_jobs, counts)))

    reject_cols = ("record_id", "reason", "bad_column")
    rejected_df = union_by_name(
        warehouse.read(table.rejects, [_FULL_FEED_BATCH]).select(
            F.lit(table.feed.name).alias("feed"), *reject_cols
        )
        for table in feeds
    )
    return rejected_df.groupBy("feed", *reject_cols).agg(F.count("*").alias("copies"))


def check_listing_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Write every invalid page and malformed element, with its text, to ``listing_rejects``."""
    elements, counts = observe_counts(
        flatten_pages(deduplicate_pages(pages)),
        resources=is_resource(),
        unsound_pages=F.col("element_no") == 0,
    )
    rejected_count = warehouse.replace(LISTING_REJECTS, elements.where(~is_resource()))
    record_metrics(
        warehouse,
        "check_listing_pages",
        valid_elements=counts.get["resources"],
        rejected_elements=rejected_count - counts.get["unsound_pages"],
        rejected_pages=counts.get["unsound_pages"],
    )
    return warehouse.read(LISTING_REJECTS)
