"""Run user-supplied SQL against the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import LOADED_TABLES, Table


def read_warehouse_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the current snapshot of each of the ten tables, keyed by table name."""
    return {
        table.name: warehouse.read(table).select(table.schema.names)
        for table in LOADED_TABLES
    }


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views in the session and run a SQL statement.

    ``params`` are bound to the ``:name`` markers as values, never interpolated into the SQL text.
    An invalid statement raises, and the result is not collected to the driver.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(params or {}))


def publish_view(warehouse: Warehouse, table: Table, namespace: str) -> None:
    """Publish a table as a catalog view for readers that don't use this library.

    The view is pinned to the current snapshot until the table is published again.
    """
    spark = warehouse.spark
    if warehouse.read(table).isEmpty():
        null_columns = [
            f"NULL::{field.dataType.simpleString()} `{field.name}`"
            for field in table.schema
        ]
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    else:
        quoted_names = [f"`{name}`" for name in table.schema.names]
        pattern = warehouse.path_pattern(table).replace("`", "``")
        query = f"SELECT {', '.join(quoted_names)} FROM parquet.`{pattern}`"
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER(?) AS {query}",
        [f"{namespace}.{table.name}"],
    )
