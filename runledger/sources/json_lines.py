"""Read and write date-partitioned JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.schemas import TEXT, columns

UNPARSED_LINE_COL = "unparsed_line"

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(df: DataFrame, path: str, **partition_cols: Column) -> None:
    """Write one line per row, including null fields. ``path`` must not exist yet."""
    writer = df.withColumns(partition_cols).write.partitionBy(*partition_cols)
    writer.option("timestampNTZFormat", _TIME_FORMAT).json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema, keeping corrupt records in ``unparsed_line``."""
    schema = columns(schema, **{UNPARSED_LINE_COL: TEXT})
    df = spark.read.json(
        path,
        schema,
        columnNameOfCorruptRecord=UNPARSED_LINE_COL,
        allowSingleQuotes=False,
    )
    return df.select(*schema.names)
