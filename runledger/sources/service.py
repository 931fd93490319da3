"""The source interfaces used by the loads, and implementations backed by landed records.

A source takes a request and returns a DataFrame of the matching records. Records stored in Parquet
files may include ``ROW_LOCATION_COL``, which lets a sync avoid making a working copy of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.operators.joins import lookup
from runledger.operators.places import split_by_row_location, with_row_location
from runledger.schemas import Feed
from runledger.sources.listings import Listings

# Stay under the service's rate limit of 1,000 calls per minute.
CALLS_PER_MINUTE = 999


@dataclass(frozen=True)
class TimeWindow:
    """The UTC time range of record versions to load, from ``start`` to ``end`` inclusive."""

    start: datetime
    end: datetime

    def holds(self, timestamp_col: str = "last_updated") -> Column:
        return F.col(timestamp_col).between(
            times.timestamp_lit(self.start), times.timestamp_lit(self.end)
        )


# Takes listings, each with a ``page_limit``, and returns their pages.
PageSource = Callable[[DataFrame], DataFrame]

# Returns the workflow or trigger records within a time window. The optional last argument filters
# by ``factory_name``, with a ``since`` timestamp as the lower bound for each factory.
RunSource = Callable[[TimeWindow, DataFrame | None], DataFrame]

# Like ``RunSource``, but returns the activity records of the given runs, identified by ``run_id``.
ActivitySource = Callable[[DataFrame, TimeWindow, DataFrame | None], DataFrame]


class Service(Protocol):
    """The sources for all ten tables: a landing folder, a replay of one, or the live service."""

    # The ``factory_name`` and ``resource_group`` of all factories, or None to use those that landed.
    factories: DataFrame | None

    def list_resources(
        self, api_name: str, factories: DataFrame | None, now: datetime
    ) -> Listings:
        """Return listings for ``factories``, each fetched at least up to its ``page_limit``."""

    def run_source(self, feed: Feed) -> RunSource: ...

    def activity_source(self) -> ActivitySource: ...


def landed_page_source(pages: DataFrame) -> PageSource:
    return lambda listings: pages


def landed_run_source(records: DataFrame) -> RunSource:
    def source(window: TimeWindow, factories: DataFrame | None = None) -> DataFrame:
        in_window_df = records.where(window.holds())
        if factories is None:
            return in_window_df
        matched_df = lookup(
            in_window_df,
            factories.select("factory_name", "since"),
            ["factory_name"],
            "inner",
        )
        return matched_df.where(F.col("last_updated") >= F.col("since")).drop("since")

    return source


def landed_activity_source(
    records: DataFrame, same: Sequence[str] = ()
) -> ActivitySource:
    """Match activity records to runs by run ID and any additional join keys in ``same``."""

    def source(
        runs: DataFrame, window: TimeWindow, factories: DataFrame | None = None
    ) -> DataFrame:
        run_keys = runs.select(F.col("run_id").alias("pipeline_run_id"), *same).dropna()
        return lookup(
            landed_run_source(records)(window, factories),
            run_keys,
            run_keys.columns,
            "left_semi",
        )

    return source


def parquet_activity_source(
    scan: DataFrame, same: Sequence[str] = ()
) -> ActivitySource:
    """Like :func:`landed_activity_source` for a Parquet scan, keeping payloads out of the join."""

    def source(
        runs: DataFrame, window: TimeWindow, factories: DataFrame | None = None
    ) -> DataFrame:
        records = with_row_location(scan.where(window.holds()))
        matched_df = landed_activity_source(records, same)(runs, window, factories)
        return split_by_row_location(records, matched_df, keep_place=True).chosen

    return source
