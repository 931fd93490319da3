"""Archive, deduplicate and export run data for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions import payloads, times
from runledger.operators.rows import deduplicate_with_counts, create_small_df
from runledger.schemas import (
    DATE,
    LONG,
    TEXT,
    UTC_TIME,
    Feed,
    columns,
    with_column_types,
)
from runledger.session import materialized
from runledger.sources.json_lines import read_json_lines, write_json_lines
from runledger.warehouse.reports import record_metrics
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import RunTable, Table


def get_archive_table(feed: Feed) -> Table:
    return Table(f"{feed.name}_archive", feed.schema)


def get_archive_log_table(feed: Feed) -> Table:
    schema = columns(week_start=DATE, appended=LONG, rows_after=LONG)
    return Table(f"{feed.name}_archive_log", schema)


def get_deduplicated_table(feed: Feed) -> Table:
    return Table(f"{feed.name}_distinct", columns(feed.schema, copies=LONG))


def archive_by_week(
    warehouse: Warehouse, feed: Feed, records_df: DataFrame
) -> DataFrame:
    """Append records to the feed's archive in weekly batches by fetch date, oldest first.

    The input is scanned once and partitioned by week, regardless of its file layout.

    Returns the archive log: each batch's week start (Monday), appended rows and cumulative rows.
    """
    archive_table = get_archive_table(feed)
    log_table = get_archive_log_table(feed)
    fetch_date = times.date_of("fetched_at")
    records_df = records_df.withColumn(
        "week", F.date_sub(fetch_date, F.weekday(fetch_date))
    )
    total_count = warehouse.read(archive_table).count()
    log_entries = []
    with materialized(
        warehouse.spark, records_df, partition_by=["week"]
    ) as partitioned_df:
        for (week_start,) in sorted(partitioned_df.select("week").distinct().collect()):
            appended_count = warehouse.append(
                archive_table, partitioned_df.where(F.col("week") == week_start)
            )
            total_count += appended_count
            log_entries.append((week_start, appended_count, total_count))
    warehouse.append(
        log_table, create_small_df(warehouse.spark, log_entries, log_table.schema)
    )
    return warehouse.read(log_table)


def deduplicate(warehouse: Warehouse, feed: Feed, records_df: DataFrame) -> DataFrame:
    """Write the earliest record of each set of duplicates, with the set's size as ``copies``.

    Only the service's attributes are compared, so a refetched version is also a duplicate.
    """
    table = get_deduplicated_table(feed)
    deduplicated_df = deduplicate_with_counts(
        records_df.select(*feed.schema.names), feed.attributes.names, ["record_id"]
    )
    rows_after = warehouse.replace(table, deduplicated_df)
    written_df = warehouse.read(table)
    rows_before = written_df.agg(F.sum("copies")).first()[0] or 0
    record_metrics(
        warehouse, "deduplicate", rows_before=rows_before, rows_after=rows_after
    )
    return written_df


def _time_columns(table: RunTable) -> list[str]:
    return [field.name for field in table.schema if field.dataType == UTC_TIME]


def export(df: DataFrame, table: RunTable, path: str) -> None:
    """Export a run table as JSON Lines partitioned by load date, for non-Spark consumers.

    Payloads are written as nested JSON, even if ``df`` stores them as strings; invalid JSON
    becomes null. Timestamps are ISO-8601 with an explicit offset.
    """
    column_exprs = {name: times.iso_text(name) for name in _time_columns(table)}
    column_exprs |= {
        name: payloads.parse_json_value(name)
        for name in table.payloads
        if df.schema[name].dataType == TEXT
    }
    export_df = df.select(*table.schema.names).withColumns(column_exprs)
    write_json_lines(export_df, path, load_date=F.substring("etl_update_ts", 1, 10))


def read_export(spark: SparkSession, table: RunTable, path: str) -> DataFrame:
    """Read an export, with timestamps as the exported strings and payloads as variants."""
    export_df = read_json_lines(
        spark, path, with_column_types(table.schema, _time_columns(table), TEXT)
    )
    return export_df.withColumns(
        {name: payloads.unless_null(name) for name in table.payloads}
    )
