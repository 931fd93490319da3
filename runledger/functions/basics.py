"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_all(**expressions: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        to_column(expression).alias(name) for name, expression in expressions.items()
    ]


def make_struct(**fields: ColumnOrName) -> Column:
    return F.struct(alias_all(**fields))


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once.

    Spark doesn't eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the floor of ``dividend / divisor``, using exact integer arithmetic."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def coalesce_empty_array(values: ColumnOrName) -> Column:
    return F.coalesce(values, F.array())


def flat_map(values: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and flatten the results. Null arrays are treated as empty."""
    return F.flatten(
        F.transform(
            coalesce_empty_array(values),
            lambda value: coalesce_empty_array(func(value)),
        )
    )
