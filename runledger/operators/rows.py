"""DataFrame helpers for schema alignment, unions, row counts and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.functions.basics import alias_all


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from local rows without starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Extra columns are dropped; missing ones are null."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def conform_column(name: str) -> Column | str:
        target_type = schema[name].dataType
        if source_types.get(name) == target_type:
            return name
        return (
            (F.col(name) if name in source_types else F.lit(None))
            .cast(target_type)
            .alias(name)
        )

    return rows.select(*map(conform_column, schema.names))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a few DataFrames by column name. Duplicates are kept; missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Count the rows matching each condition during the next action, without an extra pass.

    The observation also includes the total row count as ``rows``.
    """
    observation = Observation()
    count_exprs = {
        name: F.count_if(condition) for name, condition in conditions.items()
    }
    return (
        rows.observe(observation, *alias_all(rows=F.count("*"), **count_exprs)),
        observation,
    )


def last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``.

    This uses an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        rows.groupBy(*key_cols)
        .agg(last_row.alias("_last"))
        .select(*key_cols, "_last.*")
    )


def deduplicate_with_counts(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_cols``, with the key's row count as ``copies``."""
    value_cols = [name for name in rows.columns if name not in key_cols]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        rows.groupBy(*key_cols)
        .agg(*alias_all(_first=first_row, copies=F.count("*")))
        .select(*key_cols, "_first.*", "copies")
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies limits of up to 1,000 in each task before the shuffle, avoiding a full-group shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
