"""Validate feed records and transform the valid ones into run table rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import payloads, times
from runledger.functions.basics import make_struct
from runledger.operators.places import ROW_LOCATION_COL, split_by_row_location
from runledger.operators.rows import conform_to_schema, last_per_key
from runledger.schemas import VERSION_ORDER, Feed
from runledger.warehouse.tables import RunTable


def with_reject_reason(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the first validation error as ``reason`` and ``bad_column``; both are null if valid.

    Checks apply in order: null keys, unparseable timestamps, invalid JSON. Unexpected statuses
    and durations are not errors, because they reflect what the service reported.
    """
    checks = [
        *(("null_key", name, F.isnull(name)) for name in feed.key),
        *(("bad_time", name, times.is_unreadable(name)) for name in feed.times),
        *(("bad_json", name, payloads.is_invalid(name)) for name in feed.payloads),
    ]
    errors = [
        F.when(is_invalid, make_struct(reason=F.lit(reason), bad_column=F.lit(name)))
        for reason, name, is_invalid in checks
    ]
    return records_df.withColumn("_fault", F.coalesce(*errors)).select(
        *records_df.columns, "_fault.*"
    )


def is_rejected() -> Column:
    return F.col("reason").isNotNull()


def project_to_table(records_df: DataFrame, table: RunTable) -> DataFrame:
    """Project valid records to the staging schema, normalizing payloads, UTC times and durations."""
    column_exprs = {
        name: payloads.normalize_payload(name) for name in table.feed.payloads
    }
    column_exprs |= {name: times.parse(name) for name in table.feed.times}
    column_exprs |= {
        "source_version": F.struct(*VERSION_ORDER),
        "first_seen": F.col("last_updated"),
    }
    if table.period:
        start_col, end_col = table.period
        column_exprs[start_col] = times.coalesce_start(column_exprs[start_col])
        column_exprs[end_col] = times.coalesce_end(column_exprs[end_col])
        column_exprs["duration_hh_mi_ss"] = times.duration_text("duration_in_ms")
    return conform_to_schema(records_df.withColumns(column_exprs), table.staging.schema)


def get_latest_valid_records(checked_df: DataFrame, table: RunTable) -> DataFrame:
    """Return the latest valid record for each key, projected to the staging schema."""
    valid_df = checked_df.where(~is_rejected()).select(*_required_columns(table))
    return project_to_table(last_per_key(valid_df, table.key, VERSION_ORDER), table)


def get_latest_by_row_location(
    valid_df: DataFrame,
    table: RunTable,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like :func:`get_latest_valid_records`, but uses ``ROW_LOCATION_COL`` to avoid shuffling payloads."""
    latest_df = last_per_key(
        valid_df.select(*table.key, *VERSION_ORDER, ROW_LOCATION_COL),
        table.key,
        VERSION_ORDER,
    )
    return project_to_table(
        split_by_row_location(valid_df, latest_df, materialize_fn).chosen.select(
            *_required_columns(table)
        ),
        table,
    )


def _required_columns(table: RunTable) -> tuple[str, ...]:
    return (*table.feed.attributes.names, *VERSION_ORDER, "factory_name")
