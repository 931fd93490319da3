"""Read the current state of each run directly from a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from runledger.functions.basics import alias_all
from runledger.operators.rows import last_per_key
from runledger.schemas import (
    ACTIVITY_FEED,
    TRIGGER_FEED,
    VERSION_ORDER,
    WORKFLOW_FEED,
    Feed,
)


def drop_null_keys(records: DataFrame, feed: Feed) -> DataFrame:
    """Drop records that have a null in any key column."""
    return records.where(" and ".join(f"{name} is not null" for name in feed.key))


def get_latest_records(
    records: DataFrame, feed: Feed, *cols: str, **derived_cols: Column
) -> DataFrame:
    """Return the key, version and requested columns of the latest record for each non-null key.

    ``derived_cols`` are computed before the shuffle, so only the extracted fields are shuffled
    rather than the full payloads.
    """
    projected_df = drop_null_keys(records, feed).select(
        *feed.key, *VERSION_ORDER, *cols, *alias_all(**derived_cols)
    )
    return last_per_key(projected_df, feed.key, VERSION_ORDER)


def get_latest_activity_runs(
    records: DataFrame, *cols: str, **derived_cols: Column
) -> DataFrame:
    return get_latest_records(records, ACTIVITY_FEED, *cols, **derived_cols)


def get_latest_workflow_runs(
    records: DataFrame, *cols: str, **derived_cols: Column
) -> DataFrame:
    return get_latest_records(records, WORKFLOW_FEED, *cols, **derived_cols)


def get_latest_trigger_runs(
    records: DataFrame, *cols: str, **derived_cols: Column
) -> DataFrame:
    return get_latest_records(records, TRIGGER_FEED, *cols, **derived_cols)
