"""Tests for the live sources, using a stubbed API, and for the SQL source."""

import json
import time
from collections import Counter, defaultdict
from datetime import timezone
from itertools import islice

import pytest
from pyspark.errors import AnalysisException

from runledger import schemas
from runledger.operators.merge import Stamp
from runledger.plans import fetch, requests, sync
from runledger.plans.snapshots import load_snapshots
from runledger.sources.listings import Listings
from runledger.sources.live import (
    LiveService,
    PartialFetchError,
    RateLimit,
    live_activity_source,
    live_page_source,
    live_run_source,
)
from runledger.sources.service import TimeWindow
from runledger.sources.sql import run_sql, read_warehouse_tables
from runledger.warehouse.reports import JOB_METRICS
from runledger.warehouse.tables import (
    ACTIVITY_RUNS,
    DATASETS,
    LOADED_TABLES,
    RUN_TABLES,
    WORKFLOW_RUNS,
)
from tests import brute_force
from tests.support import make_df, march, make_page_body, make_resource, collect_tuples

UNTHROTTLED_QUOTA = RateLimit(
    calls_per_minute=600_000, tasks=2, attempts=3, pause_seconds=0, slice_seconds=0
)
WINDOW = TimeWindow(march(1), march(2))


def serve_page(listing, link):
    """Serve three pages with 2, 0 and 1 resources. Factory 'down' fails on the second page."""
    if link is None:
        return make_page_body(make_resource("a"), make_resource("b"), more=True)
    if link == "next":
        return (
            "Service Unavailable"
            if listing["factory_name"] == "down"
            else '{"value": [], "nextLink": "3"}'
        )
    return make_page_body(make_resource("c"))


def serve_activities(subject, window, token):
    """Serve two pages with one activity each, or an empty response for run 'quiet'."""
    if subject.run_id == "quiet":
        return [], None
    record = {
        "pipeline_run_id": subject.run_id,
        "activity_run_id": token or "first",
        "status": "Succeeded",
        "activity_run_start": window.start.replace(tzinfo=timezone.utc),
        "input": {"filter": None},
        "error": "None",
        "unknown": 1,
    }
    return [record], None if token else "second"


@pytest.fixture
def factories(spark):
    rows = [("group", "a"), ("group", "b"), ("group", "a")]
    return make_df(spark, "resource_group string, factory_name string", rows)


@pytest.fixture
def queue(spark):
    runs = [("r2", march(1)), ("r1", march(1)), ("r0", march(2)), ("quiet", march(3))]
    return make_df(spark, "run_id string, etl_update_ts timestamp_ntz", runs)


def test_live_page_source_paginates_up_to_page_limit(spark, warehouse):
    cases = [("fx", None), ("fx", 3), ("fx", 2), ("fx", 0), ("down", None)]
    rows = [
        (i, schemas.DATASETS_API, "group", *case, march(1))
        for i, case in enumerate(cases)
    ]
    listings_df = make_df(spark, schemas.LISTINGS_SCHEMA, rows)
    outcomes_df = fetch.scan_pages(
        warehouse, listings_df, live_page_source(serve_page, UNTHROTTLED_QUOTA)
    )
    assert collect_tuples(outcomes_df) == [
        (0, "complete", 3, 3),
        (1, "complete", 3, 3),
        (2, "truncated", 2, 2),
        (3, "truncated", 1, 2),
        (4, "broken", 1, 2),
    ]
    scanned = Listings(listings_df, warehouse.read(fetch.SCANNED_PAGES))
    assert scanned.pages.count() == 10
    load_snapshots(warehouse, scanned, [DATASETS], Stamp(march(2), "me"))
    assert collect_tuples(warehouse.read(DATASETS), "name") == [("a",), ("b",), ("c",)]


def test_live_activity_source_fetches_all_pages_in_slices(warehouse, factories, queue):
    source = live_activity_source(factories, serve_activities, UNTHROTTLED_QUOTA)
    fetched_df = fetch.fetch_activities(warehouse, queue, source, WINDOW, slice_size=2)
    assert collect_tuples(fetched_df) == [
        ("quiet", 2, 0),
        ("r0", 2, 2),
        ("r1", 1, 2),
        ("r2", 1, 2),
    ]
    metrics = dict(collect_tuples(warehouse.read(JOB_METRICS), "metric", "value"))
    assert metrics == {"runs": 4, "records": 6, "runs_without_records": 1}


def test_synced_activities_are_queryable_with_sql(spark, warehouse, factories, queue):
    job = sync.ActivitySync(
        warehouse, live_activity_source(factories, serve_activities, UNTHROTTLED_QUOTA)
    )
    assert job.run(Stamp(march(2), "me"), queue).inserted == 6
    query = """
        SELECT activity_run_start, input:filter::string, to_json(error), to_json(output)
        FROM activity_runs WHERE pipeline_run_id = :run AND activity_run_id = 'first'
    """
    tables = read_warehouse_tables(warehouse)
    assert tables["activity_runs"].columns == ACTIVITY_RUNS.schema.names
    assert collect_tuples(run_sql(spark, query, tables, {"run": "r1"})) == [
        (march(1), "None", "{}", "{}")
    ]
    assert collect_tuples(run_sql(spark, query, tables, {"run": "' OR ''='"})) == []
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT nothing FROM activity_runs", tables)


def test_workflow_runs_are_synced_per_factory(warehouse, factories):
    def serve_runs(subject, window, token):
        status, last_updated = (
            ("InProgress", window.start) if token else ("Succeeded", window.end)
        )
        record = {"status": status, "last_updated": last_updated, "is_latest": True}
        return [record | {"run_id": subject.factory_name}], None if token else "older"

    source = live_run_source(
        schemas.WORKFLOW_FEED, factories, serve_runs, UNTHROTTLED_QUOTA
    )
    assert (
        sync.sync_runs(warehouse, WORKFLOW_RUNS, source, Stamp(march(2), "me")).inserted
        == 2
    )
    stored_rows = collect_tuples(
        warehouse.read(WORKFLOW_RUNS), "run_id", "status", "last_updated", "is_latest"
    )
    assert stored_rows == [(name, "Succeeded", march(2), True) for name in "ab"]


def test_failed_api_call_raises_instead_of_returning_empty_result(factories, queue):
    def raise_connection_error(*_):
        raise ConnectionError("no route")

    with pytest.raises(PartialFetchError, match="no route"):
        live_activity_source(factories, raise_connection_error, UNTHROTTLED_QUOTA)(
            queue, WINDOW
        )


def test_records_keep_factory_and_stable_unique_id_across_fetches(factories):
    def serve_runs(subject, window, token):
        return [{"run_id": "always"}, {"run_id": str(window.end)}], None

    source = live_run_source(
        schemas.WORKFLOW_FEED, factories, serve_runs, UNTHROTTLED_QUOTA
    )
    fetched_df = source(WINDOW).union(source(TimeWindow(march(2), march(3))))
    records = set(collect_tuples(fetched_df, "record_id", "factory_name", "run_id"))
    assert len(records) == len({record_id for record_id, *_ in records}) == 6
    assert Counter(factory for _, factory, _ in records) == {"a": 3, "b": 3}


def test_unavailable_factory_fails_only_its_own_requests(spark, warehouse, factories):
    def serve_runs(subject, window, token):
        if token and subject.factory_name == "down":
            raise ConnectionError("no route")
        return [{"run_id": f"{subject.factory_name} {token}"}], (
            None if token else "more"
        )

    bodies = [
        json.dumps(
            {"api_name": api_name, "resource_group": "group", "factory_name": factory}
        )
        for api_name in (schemas.WORKFLOW_RUNS_API, schemas.DATASETS_API)
        for factory in ("a", "down")
    ]
    requests_df = make_df(
        spark,
        schemas.REQUESTS_SCHEMA,
        [(i, march(1), body) for i, body in enumerate(bodies)],
    )
    service = LiveService(factories, serve_page, serve_runs, UNTHROTTLED_QUOTA)
    requests.process_requests(warehouse, service, requests_df, Stamp(march(2), "me"))
    outcomes_df = warehouse.read(requests.REQUEST_OUTCOMES)
    assert collect_tuples(
        outcomes_df, "request_id", "status_code", "impacted_rows"
    ) == [
        (0, 200, 2),
        (1, 500, 0),
        (2, 200, 3),
        (3, 500, 0),
    ]
    assert collect_tuples(warehouse.read(WORKFLOW_RUNS), "factory_name") == [
        ("a",),
        ("a",),
    ]


class FlakyFakeService:
    """Fake API that serves a landing folder's valid records. Each call succeeds only on attempt 2."""

    def __init__(self, folder, now):
        landing = brute_force.LandingTables(folder)
        self._calls = Counter()
        pages = landing.table("listing_pages")
        listings = landing.table("listings")
        self._bodies = {
            (row["listing_id"], row["page_no"]): row["body"] for row in pages
        }
        sorted_listings = sorted(
            listings, key=lambda row: (row["listed_at"], row["listing_id"])
        )
        self._latest = {
            (row["api_name"], row["factory_name"]): row["listing_id"]
            for row in sorted_listings
            if row["listed_at"] <= now
        }
        self._records = defaultdict(list)
        for table in RUN_TABLES:
            for record in landing.feed(table):
                if record["fetched_at"] <= now and brute_force.is_valid(table, record):
                    key = record["factory_name"], record.get("pipeline_run_id")
                    payloads = {
                        name: json.loads(record[name] or "null")
                        for name in table.payloads
                    }
                    self._records[brute_force.RUN_APIS[table.name], *key].append(
                        record | payloads
                    )

    def _answer_only_the_second(self, *call_key):
        self._calls[call_key] += 1
        if self._calls[call_key] != 2:
            raise ConnectionError("too many calls")

    def page(self, listing, link):
        self._answer_only_the_second(listing["listing_id"], link)
        self._calls[listing["listing_id"]] += 1
        latest_listing_id = self._latest[listing["api_name"], listing["factory_name"]]
        return self._bodies.get((latest_listing_id, self._calls[listing["listing_id"]]))

    def records(self, subject, window, token):
        self._answer_only_the_second(subject, token)
        assert subject.resource_group
        subject_records = self._records[
            subject.api_name, subject.factory_name, subject.run_id
        ]
        remaining = [
            record
            for record in subject_records
            if window.start <= record["last_updated"] <= window.end
        ]
        remaining = remaining[-int(token or 0) :]
        return remaining[:50], str(len(remaining) - 50) if len(remaining) > 50 else None


def test_rate_limit_throttles_each_task_to_its_share_of_the_quota():
    start_time = time.monotonic()
    list(islice(RateLimit(calls_per_minute=2400, tasks=2).turns(), 5))
    assert time.monotonic() - start_time >= 4 * 0.05
    with pytest.raises(ValueError):
        RateLimit(calls_per_minute=3, tasks=4)
