"""Sources that call the live service API.

They run a user-supplied fetch function on the executors, so authentication and the choice of client
are left to the caller. A failed call is retried individually, without repeating completed calls.
Results are materialized immediately so that downstream steps never trigger the calls again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from runledger import schemas
from runledger.functions import times
from runledger.operators.joins import lookup
from runledger.operators.rows import conform_to_schema
from runledger.schemas import (
    LONG,
    PAGES_SCHEMA,
    TEXT,
    UTC_TIME,
    VARIANT,
    Feed,
    columns,
    with_column_types,
)
from runledger.session import materialize
from runledger.sources.listings import Listings
from runledger.sources.service import (
    CALLS_PER_MINUTE,
    ActivitySource,
    PageSource,
    RunSource,
    TimeWindow,
)

T = TypeVar("T")

_API_NAMES = {
    schemas.WORKFLOW_FEED: schemas.WORKFLOW_RUNS_API,
    schemas.ACTIVITY_FEED: schemas.ACTIVITY_RUNS_API,
    schemas.TRIGGER_FEED: schemas.TRIGGER_RUNS_API,
}
_FACTORY_SCHEMA = columns(resource_group=TEXT, factory_name=TEXT, since=UTC_TIME)
_RUN_SCHEMA = columns(
    run_id=TEXT, factory_name=TEXT, slice_no=LONG, etl_update_ts=UTC_TIME
)
_RESPONSE_SCHEMA = columns(asked=TEXT, line=TEXT, error=TEXT)


class RequestScope(NamedTuple):
    """The scope of a request for run records. Only activity requests have a ``run_id``.

    The resource group and factory are None only for a run that was imported without its factory.
    """

    api_name: str
    resource_group: str | None
    factory_name: str | None
    run_id: str | None


# ``fetch(listing, next_link)`` returns the body of a page. The link is ``None`` for page 1, and the
# listing provides the ``api_name``, ``resource_group`` and ``factory_name``.
FetchPage = Callable[[Mapping, str | None], str | None]

# ``fetch(scope, window, token)`` returns one response: its records, as attribute-to-value mappings,
# and a continuation token. The token is ``None`` in the first request and in the last response.
FetchRecords = Callable[
    [RequestScope, TimeWindow, str | None], tuple[Iterable[Mapping], str | None]
]


@dataclass(frozen=True)
class RateLimit:
    """A limit on calls per minute, split evenly across a fixed number of tasks.

    Each call is tried up to ``attempts`` times, with exponential backoff from ``pause_seconds``.
    """

    calls_per_minute: int = CALLS_PER_MINUTE
    tasks: int = 9
    attempts: int = 5
    pause_seconds: float = 2.0
    slice_seconds: float = 60.0

    def __post_init__(self) -> None:
        if not 1 <= self.tasks <= self.calls_per_minute:
            raise ValueError("Each task needs at least one call per minute.")

    def turns(self) -> Iterator[None]:
        """Yield each time the rate limit allows this task to make another call."""
        interval_seconds = 60 / (self.calls_per_minute // self.tasks)
        while True:
            called_at = time.monotonic()
            yield
            time.sleep(max(0.0, called_at + interval_seconds - time.monotonic()))

    def paced(self, fetch: Callable[..., T]) -> Callable[..., T]:
        """Wrap ``fetch`` with per-task throttling and retries. Only the last attempt can raise."""
        permits = self.turns()

        def fetch_with_retries(*args) -> T:
            for attempt in range(self.attempts - 1):
                next(permits)
                try:
                    return fetch(*args)
                except Exception:
                    time.sleep(self.pause_seconds * 2**attempt)
            next(permits)
            return fetch(*args)

        return fetch_with_retries


class PartialFetchError(Exception):
    """Retries ran out for the ``failed`` factories. ``records`` holds all other factories' data."""

    def __init__(self, message: str, records: DataFrame, failed: DataFrame):
        super().__init__(message)
        self.records, self.failed = records, failed


@dataclass(frozen=True)
class LiveService:
    """Live API sources for all ten tables, scoped to ``factories(resource_group, factory_name)``."""

    factories: DataFrame
    fetch_page: FetchPage
    fetch_records: FetchRecords
    quota: RateLimit = RateLimit()
    _calling: Lock = field(default_factory=Lock, init=False)

    def list_resources(
        self, api_name: str, factories: DataFrame, now: datetime
    ) -> Listings:
        metadata_cols = {
            "api_name": F.lit(api_name),
            "listed_at": times.timestamp_lit(now),
        }
        listings = factories.withColumns(metadata_cols).withColumn(
            "listing_id", F.xxhash64("factory_name", *metadata_cols)
        )
        pages = self._in_turn(live_page_source(self.fetch_page, self.quota))(listings)
        return Listings(conform_to_schema(listings, schemas.LISTINGS_SCHEMA), pages)

    def run_source(self, feed: Feed) -> RunSource:
        return self._in_turn(
            live_run_source(feed, self.factories, self.fetch_records, self.quota)
        )

    def activity_source(self) -> ActivitySource:
        return self._in_turn(
            live_activity_source(self.factories, self.fetch_records, self.quota)
        )

    def _in_turn(self, source: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        """Guard ``source`` with a lock: loads are concurrent, but each source uses the full quota."""

        def locked_source(*args) -> DataFrame:
            with self._calling:
                return source(*args)

        return locked_source


def live_page_source(
    fetch: FetchPage, rate_limit: RateLimit = RateLimit()
) -> PageSource:
    """Paginate through each listing. Pages are fetched sequentially, and listings in parallel.

    A page that exhausts its retries is stored as an error body, so only that listing fails.
    """

    def fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        throttled_fetch = rate_limit.paced(fetch)
        schema = to_arrow_schema(PAGES_SCHEMA)
        for listing in _records(batches):
            next_link = None
            for page_no in range(1, listing["page_limit"] + 1):
                try:
                    body = throttled_fetch(listing, next_link)
                except Exception as error:
                    body = json.dumps(
                        {"error": {"code": "CallFailed", "message": repr(error)}}
                    )
                yield pa.record_batch(
                    [[listing["listing_id"]], [page_no], [body]], schema
                )
                if (next_link := _parse_next_link(body)) is None:
                    break

    return lambda listings: materialize(
        listings.repartition(rate_limit.tasks).mapInArrow(fetch_pages, PAGES_SCHEMA)
    )


def live_run_source(
    feed: Feed,
    factories: DataFrame,
    fetch: FetchRecords,
    rate_limit: RateLimit = RateLimit(),
) -> RunSource:
    """Fetch the workflow or trigger runs for each of ``factories(resource_group, factory_name)``.

    If a factory exhausts its retries, the others are still fetched before
    :class:`PartialFetchError` is raised.
    """

    def source(
        window: TimeWindow, factory_filter: DataFrame | None = None
    ) -> DataFrame:
        target_factories = conform_to_schema(
            factories if factory_filter is None else factory_filter, _FACTORY_SCHEMA
        ).distinct()
        return _fetch_run_records(
            target_factories.repartition(rate_limit.tasks),
            feed,
            fetch,
            window,
            rate_limit,
        )

    return source


def live_activity_source(
    factories: DataFrame, fetch: FetchRecords, rate_limit: RateLimit = RateLimit()
) -> ActivitySource:
    """Fetch each run's activities, oldest run first. Handles errors like :func:`live_run_source`."""

    def source(
        runs: DataFrame, window: TimeWindow, factory_filter: DataFrame | None = None
    ) -> DataFrame:
        target_factories = conform_to_schema(
            factories if factory_filter is None else factory_filter, _FACTORY_SCHEMA
        ).distinct()
        queue = lookup(
            conform_to_schema(runs, _RUN_SCHEMA), target_factories, ["factory_name"]
        )
        if factory_filter is not None:
            queue = queue.where(F.isnotnull("since") | F.isnull("factory_name"))
        queue = queue.repartition(rate_limit.tasks, "run_id")
        queue = queue.sortWithinPartitions("slice_no", "etl_update_ts", "run_id")
        return _fetch_run_records(
            queue, schemas.ACTIVITY_FEED, fetch, window, rate_limit
        )

    return source


def _fetch_run_records(
    requests_df: DataFrame,
    feed: Feed,
    fetch: FetchRecords,
    window: TimeWindow,
    rate_limit: RateLimit,
) -> DataFrame:
    api_name = _API_NAMES[feed]
    schema = to_arrow_schema(_RESPONSE_SCHEMA)

    def paginate(throttled_fetch: FetchRecords, row: dict) -> Iterator[list[dict]]:
        scope = RequestScope(
            api_name, row["resource_group"], row["factory_name"], row.get("run_id")
        )
        token = None
        request_window = TimeWindow(row["since"] or window.start, window.end)
        while True:
            records, token = throttled_fetch(scope, request_window, token)
            lines = (
                json.dumps(record, default=datetime.isoformat) for record in records
            )
            yield [{"asked": scope.factory_name, "line": line} for line in lines]
            if token is None:
                return

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        throttled_fetch = rate_limit.paced(fetch)
        started_at = time.monotonic()
        failed_factories = set()
        for row in (
            row
            for row in _records(batches)
            if row["factory_name"] not in failed_factories
        ):
            scheduled_at = (
                started_at + ((row.get("slice_no") or 1) - 1) * rate_limit.slice_seconds
            )
            time.sleep(max(0.0, scheduled_at - time.monotonic()))
            try:
                for response_rows in paginate(throttled_fetch, row):
                    yield pa.RecordBatch.from_pylist(response_rows, schema)
            except Exception as error:
                failed_factories.add(row["factory_name"])
                failure = {"asked": row["factory_name"], "error": repr(error)}
                yield pa.RecordBatch.from_pylist([failure], schema)

    responses = materialize(requests_df.mapInArrow(fetch_partition, _RESPONSE_SCHEMA))
    failures = responses.where(F.isnotnull("error"))
    if (failure := failures.first()) is None:
        return _to_feed_records(responses, feed, window.end)
    raise PartialFetchError(
        f"{api_name} failed for factory {failure['asked']}: {failure['error']}",
        _to_feed_records(
            lookup(responses, failures, ["asked"], "left_anti"), feed, window.end
        ),
        failures.select(F.col("asked").alias("factory_name")).distinct(),
    )


def _to_feed_records(responses: DataFrame, feed: Feed, now: datetime) -> DataFrame:
    """Parse raw responses into the feed's schema.

    A missing ``last_updated`` defaults to ``now``. A missing ``record_id`` defaults to a hash of the
    record's content, so IDs are stable across fetches and differ between records.
    """
    attribute_schema = with_column_types(feed.attributes, feed.payloads, VARIANT)
    schema = columns(
        attribute_schema, record_id=LONG, last_updated=TEXT, factory_name=TEXT
    )
    record = F.inline(F.array(F.from_json("line", schema)))
    parsed_df = responses.select("asked", "line", record).withColumns(
        {
            "record_id": F.coalesce("record_id", F.xxhash64("asked", "line")),
            "last_updated": F.coalesce(
                times.parse("last_updated"), times.timestamp_lit(now)
            ),
            "factory_name": F.coalesce("asked", "factory_name"),
            "fetched_at": times.timestamp_lit(now),
            **{name: F.to_json(name) for name in feed.payloads},
        }
    )
    return conform_to_schema(parsed_df, feed.schema)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _parse_next_link(body: str | None) -> str | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return page.get("nextLink") if isinstance(page, dict) else None
