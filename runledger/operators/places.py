"""Late materialization for Parquet scans: filter wide rows while shuffling only their keys.

A join or ranking that only filters rows needs few columns. It can run on those columns plus each
row's location (file path and row index), and the selected rows are then read from the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, floor_div
from runledger.session import materialize

ROW_LOCATION_COL = "_place"

_WORD_BITS, _BLOCK_WORDS = 64, 16


class RowSplit(NamedTuple):
    chosen: DataFrame
    others: DataFrame


def with_row_location(scan_df: DataFrame) -> DataFrame:
    """Add the file path and row index as ``ROW_LOCATION_COL``. The scan may be filtered, but not joined."""
    return scan_df.withColumn(
        ROW_LOCATION_COL, F.struct("_metadata.file_path", "_metadata.row_index")
    )


def split_by_row_location(
    df: DataFrame,
    locations_df: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    keep_place: bool = False,
) -> RowSplit:
    """Split the output of :func:`with_row_location` into rows in ``locations_df`` and the rest.

    Locations are packed into bitmaps with one bit per row. ``materialize_fn`` stores the bitmaps so
    that Spark knows their size and can broadcast them for tens of millions of rows. Beyond that,
    the join is distributed evenly by row block, regardless of key skew. Set ``keep_place`` to
    retain the location column so that either side can be split again.
    """
    row_index = F.col(ROW_LOCATION_COL)["row_index"]
    block_key = {
        "_file": F.col(ROW_LOCATION_COL)["file_path"],
        "_block": floor_div(row_index, _WORD_BITS * _BLOCK_WORDS),
    }
    word_index = (floor_div(row_index, _WORD_BITS) % _BLOCK_WORDS).cast("int")
    bit_index = (row_index % _WORD_BITS).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words = [F.bit_or(F.when(word_index == i, bit_mask)) for i in range(_BLOCK_WORDS)]
    bitmaps_df = materialize_fn(
        locations_df.groupBy(*alias_all(**block_key)).agg(
            F.array(*words).alias("_words")
        )
    )

    join_conditions = [expr == F.col(name) for name, expr in block_key.items()]
    join_conditions.append(F.getbit(F.get("_words", word_index), bit_index) == 1)
    split_dfs = (
        df.join(bitmaps_df, join_conditions, how) for how in ("left_semi", "left_anti")
    )
    return RowSplit(
        *(
            split_df if keep_place else split_df.drop(ROW_LOCATION_COL)
            for split_df in split_dfs
        )
    )
