"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup table ``facts``, which has few rows per key, on null-safe keys.

    Adaptive query execution (AQE) splits a skewed key across tasks only if the join has its own
    shuffles. A plain equi-join shares them with any upstream or downstream aggregation on the same
    key, so all rows of a hot key end up in one task. Null-safe keys hash differently from grouping
    keys, which lets AQE split the partition, or broadcast ``facts`` if it is small. Two lookups on
    the same key do share their shuffles, so materialize the first result before the second lookup.
    """
    key_aliases = {name: f"_fact_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(facts.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
