"""Traverse arbitrarily nested values within a row, using a single column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.basics import flat_map


def traverse_breadth_first(
    roots: Column, get_children: Callable[[Column], Column], max_depth: Column
) -> Column:
    """Return the nodes in the ``roots`` array and all their descendants, in breadth-first order.

    ``get_children`` returns an array of a node's children, or null. ``max_depth`` must be at least
    the number of levels below the roots. Keep it tight, as Spark copies the accumulator at each step.
    The whole tree is in one row, so this needs neither a shuffle nor a Spark job per level.
    """

    def append_next_level(levels: Column, _: Column) -> Column:
        return F.concat(
            levels, F.array(flat_map(F.element_at(levels, -1), get_children))
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), max_depth),
        F.array(roots),
        append_next_level,
        F.flatten,
    )
