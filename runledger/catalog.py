"""Registry of named queries and their reference SQL, where available."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import queries as analytics
from runledger.definitions import queries as definitions
from runledger.models import queries as models
from runledger.plans import queries as loads
from runledger.plans import steps
from runledger.quality import queries as quality
from runledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (loads, steps, quality, analytics, definitions, models, streaming)


def get_named_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql() -> dict[str, str]:
    """Map query names to equivalent DuckDB statements over the input tables.

    The statements favour clarity over performance, and the tests use them for expected results.
    """
    shared_sql = (files("runledger.sources") / "sql" / "shared_terms.sql").read_text(
        "utf-8"
    )
    statements = {}
    for name, query in get_named_queries().items():
        sql_file = files(query.__module__.rpartition(".")[0]) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            statements[name] = (
                f"{shared_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
            )
    return statements
