"""Skew-tolerant running totals, row numbers and exact quantiles.

A regular window sorts each group in one task, which fails when one workflow or long-running run
holds a third of the data. Here rows are range-partitioned by the group and order columns, so a
large group is spread over multiple slices. Windows are evaluated within each slice, and one
summary row per slice propagates the aggregates across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from runledger.functions.basics import ColumnOrName, alias_all, coalesce_zero, floor_div
from runledger.operators.joins import lookup
from runledger.operators.rows import create_small_df
from runledger.schemas import LONG, columns
from runledger.session import materialize

Aggregate = Callable[[ColumnOrName], Column]

_SLICE_COL = "_slice"
_POSITION_COL = "_position"

# Slices are hash-partitioned across tasks, which is only balanced if each task gets several.
_SLICES_PER_PARTITION = 8

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# Null-safe functions for merging two partial results of each aggregate.
_COMBINERS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
}


@dataclass(frozen=True)
class WindowAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` over a window frame; null if the frame is empty."""

    aggregate: Aggregate
    value: ColumnOrName
    direction: Callable[[str], Column] | None

    def over(
        self, value: ColumnOrName, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols)
        if self.direction:
            window = window.orderBy(self.direction(order_col))
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(value).over(window)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        if self.direction:
            return _COMBINERS[self.aggregate](within_slice, across_slices)
        return F.coalesce(across_slices, within_slice)


def before(aggregate: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Aggregate over the preceding rows in the group, excluding the current row."""
    return WindowAggregate(aggregate, value, F.asc)


def after(aggregate: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Aggregate over the following rows in the group, excluding the current row."""
    return WindowAggregate(aggregate, value, F.desc)


def overall(aggregate: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Aggregate over all rows in the group."""
    return WindowAggregate(aggregate, value, None)


def _sort_into_slices(df: DataFrame, order_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows and assign each a slice ID and a position within that slice.

    The number of slices depends on the number of shuffle partitions, not on the data.
    """
    observation = Observation()
    position = F.col(_POSITION_COL)
    # Range bounds are sampled, so materialize once to give all consumers the same partitions.
    sorted_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_SLICE_COL, F.spark_partition_id() * _SLICES_PER_PARTITION)
        .withColumn(
            _POSITION_COL, F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
        .observe(observation, coalesce_zero(F.max(position)).alias("last"))
    )
    slice_size = observation.get["last"] // _SLICES_PER_PARTITION + 1
    return sorted_df.withColumns(
        {
            _SLICE_COL: F.col(_SLICE_COL) + floor_div(position, slice_size),
            _POSITION_COL: position % slice_size,
        }
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups. Created by :func:`sort_within_groups`."""

    _slices: DataFrame
    _cut_groups: DataFrame
    _group: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self._slices.drop(_SLICE_COL, _POSITION_COL)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, _slices=self._slices.where(condition))

    def with_totals(self, **aggregates: WindowAggregate) -> OrderedGroups:
        """Add a column for each named window aggregate."""
        slice_key = [*self._group, _SLICE_COL]
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        within_slice_df = self._slices.withColumns(
            {
                name: agg.over(agg.value, slice_key, _POSITION_COL)
                for name, agg in aggregates.items()
            }
        )
        # Small enough to broadcast: at most two rows per slice.
        across_slices_df = F.broadcast(
            self._across_cuts(aggregates).withColumnsRenamed(carry_cols)
        )
        combined_df = lookup(within_slice_df, across_slices_df, slice_key).withColumns(
            {
                name: aggregates[name].combine(F.col(name), F.col(carry_cols[name]))
                for name in aggregates
            }
        )
        return replace(self, _slices=combined_df.drop(*carry_cols.values()))

    def _across_cuts(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute cross-slice aggregates for each slice of a group that may span several."""
        partials_df = (
            lookup(
                self._slices, F.broadcast(self._cut_groups), self._group, "left_semi"
            )
            .groupBy(*self._group, _SLICE_COL)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        return partials_df.withColumns(
            {
                name: agg.over(name, self._group, _SLICE_COL)
                for name, agg in aggregates.items()
            }
        )


def sort_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Sort the rows of ``df`` within each group.

    Rows that tie on ``order_cols`` stay in one partition, so pre-aggregate if there can be many.
    """
    sliced_df = _sort_into_slices(df, [*group_cols, *order_cols])
    # Only a group that starts a slice can span a slice boundary, so this has one row per slice.
    boundary_groups_df = sliced_df.where(F.col(_POSITION_COL) == 0).select(*group_cols)
    return OrderedGroups(sliced_df, boundary_groups_df, tuple(group_cols))


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition."""
    sliced_df = _sort_into_slices(df, order_cols)
    slice_sizes = dict(sorted(sliced_df.groupBy(_SLICE_COL).count().collect()))
    offsets = zip(slice_sizes, accumulate(slice_sizes.values(), initial=1))
    offsets_df = create_small_df(
        df.sparkSession, offsets, columns(**{_SLICE_COL: LONG, output_col: LONG})
    )
    joined_df = sliced_df.join(F.broadcast(offsets_df), _SLICE_COL)
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.col(_POSITION_COL)
    ).drop(_SLICE_COL, _POSITION_COL)


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Compute exact order statistics: each group's ``size`` and its value at each given rank.

    Each function maps the group size to a 1-based ascending rank. Ties take consecutive ranks.
    """
    histogram_df = df.groupBy(*group_cols, value).count()
    ranked = sort_within_groups(histogram_df, group_cols, [value]).with_totals(
        smaller=before(F.sum, "count"), size=overall(F.sum, "count")
    )
    rank_exprs = {
        name: F.max(
            F.when(coalesce_zero("smaller") < rank_fn(F.col("size")), F.col(value))
        )
        for name, rank_fn in rank_fns.items()
    }
    return ranked.rows.groupBy(*group_cols).agg(
        *alias_all(size=F.max("size"), **rank_exprs)
    )
