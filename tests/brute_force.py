"""Brute-force expected results for queries with no plain SQL equivalent, computed in Python.

Each public method of :class:`ExpectedResults` is named after the query it verifies.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from functools import cache, cached_property
from graphlib import CycleError, TopologicalSorter
from itertools import product

import pyarrow.parquet as pq

from runledger import schemas
from runledger.warehouse import tables
from runledger.warehouse.tables import ACTIVITY_RUNS, TRIGGER_RUNS, WORKFLOW_RUNS

NOW = datetime(2024, 3, 31)
OPEN_PERIOD = (datetime(1900, 1, 1), datetime(2999, 1, 1))
AUDIT_COLUMNS = ("etl_insert_ts", "etl_update_ts", "etl_insert_id", "etl_update_id")
RESOURCE_FIELDS = ("id", "name", "type", "properties", "etag")
RUN_APIS = {
    "workflow_runs": "GetPipelineRuns",
    "activity_runs": "GetActivityRuns",
    "trigger_runs": "GetTriggerRuns",
}
INVALID = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    object: "invalid",
}


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def dumps(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def get(value, path, expected_type=None):
    """Return the value at a dotted path, or None if it is missing or has the wrong type."""
    for key in filter(None, path.split(".")):
        value = value.get(key) if isinstance(value, dict) else None
    return value if expected_type in (None, type(value)) else None


def get_json_at_path(value, path):
    return None if get(value, path) is None else dumps(get(value, path))


def get_names_at_path(value, path, field):
    return {get(item, field, str) for item in get(value, path, list) or []} - {None}


def parse_utc_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", text or ""
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(tzinfo=None) - (parsed.utcoffset() or timedelta())


def clock(milliseconds):
    seconds = (milliseconds or 0) // 1000
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def fill_nulls(value):
    if isinstance(value, dict):
        return {
            key: "None" if item is None else fill_nulls(item)
            for key, item in value.items()
        }
    return [fill_nulls(item) for item in value] if isinstance(value, list) else value


def default_to_empty_object(value):
    return {} if value is None or value is INVALID or value == "None" else value


def stamp(now=NOW):
    return dict(zip(AUDIT_COLUMNS, (now, now, "loader", "loader")))


def select_columns(rows, *names):
    return [{name: row.get(name) for name in names} for row in rows]


def get_row_key(table, row):
    return tuple(row[name] for name in table.key)


def get_latest_records(table, records):
    ordered = sorted(
        records, key=lambda record: (record["last_updated"], record["record_id"])
    )
    by_key = {get_row_key(table, record): record for record in ordered}
    return [record for key, record in by_key.items() if None not in key]


def is_valid(table, record):
    return (
        None not in get_row_key(table, record)
        and all(
            record[name] is None or parse_utc_timestamp(record[name])
            for name in table.feed.times
        )
        and all(
            record[name] is None or try_parse_json(record[name]) is not INVALID
            for name in table.payloads
        )
    )


def clean_record(table, record):
    row = record | {
        name: parse_utc_timestamp(record[name]) for name in table.feed.times
    }
    row |= {
        name: dumps(default_to_empty_object(fill_nulls(try_parse_json(record[name]))))
        for name in table.payloads
    }
    row |= {
        name: row[name] or default for name, default in zip(table.period, OPEN_PERIOD)
    }
    row["duration_hh_mi_ss"] = clock(record.get("duration_in_ms"))
    return {
        name: row[name]
        for name in (*table.schema.names, "factory_name")
        if name not in AUDIT_COLUMNS
    }


def get_latest_clean_records(table, records):
    valid_records = [record for record in records if is_valid(table, record)]
    return [
        clean_record(table, record)
        for record in get_latest_records(table, valid_records)
    ]


def upsert_records(table, stored_rows, records, now=NOW):
    rows = {get_row_key(table, row): row | {"action": "keep"} for row in stored_rows}
    for row in get_latest_clean_records(table, records):
        key = get_row_key(table, row)
        if key in rows:
            rows[key] |= row | {"etl_update_ts": now, "action": "update"}
        else:
            rows[key] = row | stamp(now) | {"action": "insert"}
    return list(rows.values())


def filter_to_lookback_window(stored_rows, records, now=NOW, days=1):
    start = max((row["etl_update_ts"] for row in stored_rows), default=now) - timedelta(
        days=days
    )
    return [record for record in records if start <= record["last_updated"] <= now]


def get_queued_run_ids(runs, stored_rows):
    loaded_ids = {row["pipeline_run_id"] for row in stored_rows}
    in_progress_ids = {
        row["pipeline_run_id"] for row in stored_rows if row["status"] == "InProgress"
    }
    return {run["run_id"] for run in runs} - (loaded_ids - in_progress_ids) - {None}


def filter_to_queued_runs(runs, stored_rows, records):
    queued_ids = get_queued_run_ids(runs, stored_rows)
    return [record for record in records if record["pipeline_run_id"] in queued_ids]


def get_valid_requests(requests, api_name):
    """Yield the factory name, limit and lookback days of each valid request for this API."""
    for body in (try_parse_json(request["body"]) for request in requests):
        limit = get(body, "api_limit")
        days = get(body, "watermark_offset")
        limit = (999 if api_name.endswith("Runs") else 500) if limit is None else limit
        days = 1 if days is None else days
        has_target = get(body, "resource_group", str) and get(body, "factory_name", str)
        has_valid_bounds = (
            type(limit) is int and type(days) in (int, float) and min(limit, days) >= 0
        )
        if get(body, "api_name") == api_name and has_target and has_valid_bounds:
            yield body["factory_name"], limit, days


def report(table, actions, rejected):
    counts = {
        "inserted": actions["insert"],
        "updated": actions["update"],
        "kept": actions["keep"],
    }
    return counts | {
        "table_name": table.name,
        "rejected": rejected,
        "rows_after": actions.total(),
    }


def format_output_rows(table, rows):
    """Select the table's columns present in each row, formatting period columns as strings."""

    def format_value(row, name):
        return (
            row[name].isoformat(" ", "microseconds")
            if name in table.period
            else row[name]
        )

    return [
        {name: format_value(row, name) for name in table.schema.names if name in row}
        for row in rows
    ]


def to_utc_isoformat(timestamp):
    return timestamp.replace(tzinfo=timezone.utc).isoformat()


def is_resource(element):
    return isinstance(element, dict) and all(
        field in element for field in RESOURCE_FIELDS
    )


def resource_row(element):
    return {name: get(element, name, str) for name in RESOURCE_FIELDS} | {
        "properties": get_json_at_path(element, "properties")
    }


def trigger_row(element):
    """Build a row with the columns of all four trigger tables and an invalid-timestamp flag."""
    properties = element["properties"]
    row = resource_row(element) | {"type": get(properties, "kind", str)}
    string_fields = [
        "description",
        "runtime_state",
        "scope",
        "frequency",
        "time_zone",
        "delay",
    ]
    string_fields += ["blob_path_begins_with", "blob_path_ends_with"]
    row |= {name: get(properties, name, str) for name in string_fields}
    row |= {
        name: get(properties, name, int) for name in ("interval", "max_concurrency")
    }
    json_fields = (
        "additional_properties",
        "annotations",
        "pipelines_and_params",
        "depends_on",
    )
    for path in (
        *json_fields,
        "schedule.month_days",
        "schedule.monthly_occurrences",
        "retry_policy.properties",
    ):
        row[path.replace(".", "_")] = get_json_at_path(properties, path)
    for path in ("retry_policy.count", "retry_policy.interval_in_seconds"):
        row[path.replace(".", "_")] = get(properties, path, int)
    for path in ("events", "schedule.week_days"):
        items = get(properties, path, list)
        row[path.replace(".", "_")] = items and [get(item, "", str) for item in items]
    row["ignore_empty_blobs"] = get(properties, "ignore_empty_blobs", bool)

    hours = get(properties, "schedule.hours", list)
    minutes = get(properties, "schedule.minutes", list)
    row["schedule_times"] = None
    if hours is not None and minutes is not None:
        pairs = [
            (h, m) for h in hours for m in minutes if type(h) is int and type(m) is int
        ]
        row["schedule_times"] = sorted(
            {f"{hour:02d}:{minute:02d}" for hour, minute in pairs}
        )

    period = {name: get(properties, name, str) for name in ("start_time", "end_time")}
    row |= {
        name: parse_utc_timestamp(period[name]) or default
        for name, default in zip(period, OPEN_PERIOD)
    }
    return row | {
        "is_refused": any(
            text is not None and not parse_utc_timestamp(text)
            for text in period.values()
        )
    }


def iter_typed_paths(value, path="$"):
    yield path, JSON_TYPES[type(value)]
    if isinstance(value, dict):
        for key, item in value.items():
            yield from iter_typed_paths(item, f"{path}.{key}")
    elif isinstance(value, list):
        for item in value:
            yield from iter_typed_paths(item, f"{path}[]")


def flatten_activities(activities):
    for activity in activities or []:
        yield activity
        yield from flatten_activities(get(activity, "typeProperties.activities", list))


def compute_shortest_distances(neighbours, start):
    """Return the minimum hop count (at least one) to each node reachable from ``start``."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            neighbour for node in frontier for neighbour in neighbours.get(node, ())
        } - set(distances)
        distances |= dict.fromkeys(frontier, hops)
    return distances


def compute_critical_path_length(dependencies, weights):
    finish_times = {}
    try:
        for node in TopologicalSorter(dependencies).static_order():
            finish_times[node] = weights[node] + max(
                (finish_times[dep] for dep in dependencies[node]), default=0
            )
    except CycleError:
        return None
    return max(finish_times.values())


class LandingTables:
    """Reads the tables in a landing folder as lists of dicts."""

    def __init__(self, folder):
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def pages(self):
        raw_pages = self.table("listing_pages")
        return {
            (page["listing_id"], page["page_no"]): try_parse_json(page["body"])
            for page in raw_pages
        }

    def feed(self, table):
        return self.table(table.feed.name)

    def stored(self, table):
        return self.table(f"stored_{table.name}")

    def complete(self, api_name):
        """Return complete listings by factory, oldest first, with ``elements`` and ``pages``."""
        by_factory = defaultdict(list)
        for listing in sorted(
            self.table("listings"),
            key=lambda row: (row["listed_at"], row["listing_id"]),
        ):
            if listing["api_name"] == api_name and (
                contents := self._chain(listing["listing_id"])
            ):
                by_factory[listing["factory_name"]].append(listing | contents)
        return by_factory

    def _chain(self, listing_id):
        elements, page_no = [], 1
        while (
            get(page := self.pages.get((listing_id, page_no)), "value", list)
            is not None
        ):
            elements = elements + page["value"]
            page_no = page_no + 1
            if page.get("nextLink") is None:
                return {"elements": elements, "pages": page_no - 1}
        return None

    def latest_elements(self, api_name):
        latest = (listings[-1] for listings in self.complete(api_name).values())
        return [element for listing in latest for element in listing["elements"]]

    def read_latest(self, api_name, factory, limit=None, now=datetime.max):
        """Paginate a factory's latest listing; return the outcome and, if complete, its elements."""
        candidates = (
            (row["listed_at"], row["listing_id"])
            for row in self.table("listings")
            if (row["api_name"], row["factory_name"]) == (api_name, factory)
            if row["listed_at"] <= now
        )
        (_, listing_id), page_no = max(candidates, default=(None, None)), 1
        while (
            get(page := self.pages.get((listing_id, page_no)), "value", list)
            is not None
        ):
            if page.get("nextLink") is None:
                return "complete", self._chain(listing_id)["elements"]
            if limit is not None and page_no >= limit:
                return "truncated", []
            page_no += 1
        return "broken", []

    def definitions(self, api_name):
        """Return the current properties of each resource, keyed by factory and then by name."""
        return {
            factory: {
                name: item["properties"]
                for name, item in deduplicate_resources_by(listings[-1], "name").items()
            }
            for factory, listings in self.complete(api_name).items()
        }


def deduplicate_resources_by(listing, key_field):
    resources = filter(is_resource, listing["elements"])
    return {
        item[key_field]: item for item in resources if isinstance(item[key_field], str)
    }


class ExpectedResults:
    def __init__(self, folder):
        self._landed = LandingTables(folder)
        self._activities = self._landed.feed(ACTIVITY_RUNS)
        self._stored = self._landed.stored(ACTIVITY_RUNS)
        self._valid = [
            record for record in self._activities if is_valid(ACTIVITY_RUNS, record)
        ]

    def _snapshot(self, table, elements=None):
        """Return a snapshot table's rows and the number of rejected elements."""
        if elements is None:
            elements = self._landed.latest_elements(table.api_name)
        build_row = (
            trigger_row if table.api_name == schemas.TRIGGERS_API else resource_row
        )
        rows = [
            build_row(element) | stamp() for element in elements if is_resource(element)
        ]
        if table.name.endswith("_triggers"):
            elements = [row for row in rows if f"{row['type']}_triggers" == table.name]
            rows = [row for row in elements if not (table.period and row["is_refused"])]
        return format_output_rows(table, rows), len(elements) - len(rows)

    def load_datasets(self):
        return self._snapshot(tables.DATASETS)[0]

    def load_workflows(self):
        return self._snapshot(tables.WORKFLOWS)[0]

    def load_linked_services(self):
        return self._snapshot(tables.LINKED_SERVICES)[0]

    def load_trigger_master(self):
        return self._snapshot(tables.TRIGGER_MASTER)[0]

    def load_event_triggers(self):
        return self._snapshot(tables.EVENT_TRIGGERS)[0]

    def load_schedule_triggers(self):
        return self._snapshot(tables.SCHEDULE_TRIGGERS)[0]

    def load_tumbling_triggers(self):
        return self._snapshot(tables.TUMBLING_TRIGGERS)[0]

    def _batch(self, table, runs=None, days=1):
        records = filter_to_lookback_window(
            self._landed.stored(table), self._landed.feed(table), days=days
        )
        if table is not ACTIVITY_RUNS:
            return records
        runs = runs or self._landed.stored(WORKFLOW_RUNS)
        return filter_to_queued_runs(runs, self._stored, records)

    def _merged(self, table, records):
        return upsert_records(table, self._landed.stored(table), records)

    def sync_workflow_runs(self):
        return format_output_rows(
            WORKFLOW_RUNS, self._merged(WORKFLOW_RUNS, self._batch(WORKFLOW_RUNS))
        )

    def sync_trigger_runs(self):
        return format_output_rows(
            TRIGGER_RUNS, self._merged(TRIGGER_RUNS, self._batch(TRIGGER_RUNS))
        )

    def sync_activity_runs(self):
        return format_output_rows(
            ACTIVITY_RUNS, self._merged(ACTIVITY_RUNS, self._batch(ACTIVITY_RUNS))
        )

    def _snapshot_report(self, table, elements=None):
        rows, rejected = self._snapshot(table, elements)
        return report(table, Counter(insert=len(rows)), rejected)

    def _merge_report(self, table, batch):
        actions = Counter(row["action"] for row in self._merged(table, batch))
        return report(
            table, actions, sum(not is_valid(table, record) for record in batch)
        )

    def refresh_warehouse(self):
        yield from map(self._snapshot_report, tables.SNAPSHOT_TABLES)
        for table in tables.RUN_TABLES:
            yield self._merge_report(
                table, self._batch(table, runs=self.sync_workflow_runs())
            )

    def _asked(self, api_name):
        """Return the maximum limit and lookback requested from this API, keyed by factory."""
        max_bounds = defaultdict(lambda: (0, 0))
        for factory, *bounds in get_valid_requests(
            self._landed.table("load_requests"), api_name
        ):
            max_bounds[factory] = tuple(map(max, max_bounds[factory], bounds))
        return max_bounds

    def _requested_listings(self, table):
        read_latest = self._landed.read_latest
        api_name = table.api_name
        return {
            name: read_latest(api_name, name, limit)
            for name, (limit, _) in self._asked(api_name).items()
        }

    def _requested_records(self, table):
        runs = self._runs_after_requests() if table is ACTIVITY_RUNS else None
        return {
            name: [
                record
                for record in self._batch(table, runs, days)
                if record["factory_name"] == name
            ]
            for name, (_, days) in self._asked(RUN_APIS[table.name]).items()
        }

    def _runs_after_requests(self):
        return self._merged(
            WORKFLOW_RUNS, sum(self._requested_records(WORKFLOW_RUNS).values(), [])
        )

    def load_report(self):
        zero_counts = {"truncated": 0, "broken": 0, "waiting": 0}
        for table in tables.SNAPSHOT_TABLES:
            if listings := self._requested_listings(table):
                outcomes, elements = zip(*listings.values())
                incomplete_counts = {name: outcomes.count(name) for name in zero_counts}
                yield self._snapshot_report(
                    table, sum(elements, [])
                ) | incomplete_counts
        for table in tables.RUN_TABLES:
            if batches := self._requested_records(table):
                batch, incomplete_counts = sum(batches.values(), []), zero_counts
                if table is ACTIVITY_RUNS:
                    queued_ids = get_queued_run_ids(
                        self._runs_after_requests(), self._stored
                    )
                    fetched_ids = {record["pipeline_run_id"] for record in batch}
                    incomplete_counts = incomplete_counts | {
                        "waiting": len(queued_ids - fetched_ids)
                    }
                yield self._merge_report(table, batch) | incomplete_counts

    def request_outcomes(self):
        outcomes = {}
        impacted = Counter()
        rejected = Counter()
        load_ids = {}
        for table in tables.SNAPSHOT_TABLES:
            for factory, (outcome, elements) in self._requested_listings(table).items():
                load_key = (table.api_name, factory)
                counts = self._snapshot_report(table, elements)
                outcomes[load_key] = outcome
                impacted[load_key] += counts["inserted"]
                rejected[load_key] += counts["rejected"]
        for table in tables.RUN_TABLES:
            api_name, batch = RUN_APIS[table.name], sum(
                self._requested_records(table).values(), []
            )
            impacted.update(
                (api_name, row["factory_name"])
                for row in get_latest_clean_records(table, batch)
            )
            rejected.update(
                (api_name, r["factory_name"]) for r in batch if not is_valid(table, r)
            )

        detail_columns = (
            "api_name",
            "factory_name",
            "load_id",
            "impacted_rows",
            "rejected",
        )
        status_codes = {
            "complete": 200,
            "truncated": 200,
            "bad_body": 400,
            "unknown_api": 400,
        }
        for request in sorted(
            self._landed.table("load_requests"), key=lambda r: r["request_id"]
        ):
            body = try_parse_json(request["body"])
            request_id = request["request_id"]
            details = [None] * 5
            if not isinstance(body, dict):
                outcome = "bad_body"
            elif body.get("api_name") not in (
                *schemas.LISTING_APIS,
                *RUN_APIS.values(),
            ):
                outcome = "unknown_api"
            elif not any(get_valid_requests([request], body["api_name"])):
                outcome = "bad_argument"
            else:
                load_key = (body["api_name"], body["factory_name"])
                outcome = outcomes.get(load_key, "complete")
                details = [
                    *load_key,
                    load_ids.setdefault(load_key, request_id),
                    impacted[load_key],
                    rejected[load_key],
                ]
            response = {
                "outcome": outcome,
                "status_code": status_codes.get(outcome, 500),
            }
            yield {"request_id": request_id} | response | dict(
                zip(detail_columns, details)
            )

    def refresh_from_service(self):
        resource_groups = defaultdict(set)
        stale = set()
        table_rows = defaultdict(list)
        for listing in self._landed.table("listings"):
            resource_groups[listing["factory_name"]].add(listing["resource_group"])
        for now, days in ((datetime(2024, 3, 15), 40_000), (NOW, 1)):
            for table, factory in product(tables.SNAPSHOT_TABLES, resource_groups):
                outcome, elements = self._landed.read_latest(
                    table.api_name, factory, now=now
                )
                if outcome == "complete":
                    audit_rows = [{"factory_name": factory} | stamp(now)]
                    other_rows = [
                        row
                        for row in table_rows[table]
                        if row["factory_name"] != factory
                    ]
                    table_rows[table] = other_rows + audit_rows * len(
                        self._snapshot(table, elements)[0]
                    )
                elif now == NOW:
                    stale.add((table, factory))
            for table in (WORKFLOW_RUNS, ACTIVITY_RUNS, TRIGGER_RUNS):
                batch = filter_to_lookback_window(
                    table_rows[table], self._landed.feed(table), now, days
                )
                batch = [
                    r
                    for r in batch
                    if r["fetched_at"] <= now and r["factory_name"] in resource_groups
                ]
                if table is ACTIVITY_RUNS:
                    factory_by_run = {
                        run["run_id"]: run["factory_name"]
                        for run in table_rows[WORKFLOW_RUNS]
                    }
                    batch = filter_to_queued_runs(
                        table_rows[WORKFLOW_RUNS], table_rows[table], batch
                    )
                    batch = [
                        r
                        for r in batch
                        if factory_by_run[r["pipeline_run_id"]] == r["factory_name"]
                    ]
                table_rows[table] = upsert_records(table, table_rows[table], batch, now)

        for table, factory in product(tables.LOADED_TABLES, resource_groups):
            update_times = [
                row["etl_update_ts"]
                for row in table_rows[table]
                if row["factory_name"] == factory
            ]
            yield {
                "factory_name": factory,
                "table_name": table.name,
                "resource_group": min(resource_groups[factory]),
                "rows_after": len(update_times),
                "refreshed": update_times.count(NOW),
                "stale": (table, factory) in stale,
            }

    def archive_closed_runs(self):
        def is_closed(row):
            is_terminal = row["status"] in (
                "Succeeded",
                "Failed",
                "Cancelled",
                "Skipped",
            )
            return is_terminal and row["etl_update_ts"] < datetime(2024, 3, 1)

        archived_ids = {
            run["run_id"]
            for run in self._landed.stored(WORKFLOW_RUNS)
            if is_closed(run)
        }
        archived_ids &= {row["pipeline_run_id"] for row in self._stored}
        archived_ids -= {
            row["pipeline_run_id"] for row in self._stored if not is_closed(row)
        }
        for table in tables.RUN_TABLES:
            for row in self._landed.stored(table):
                run_id = row[table.key[0]]
                archived = (
                    is_closed(row) if table is TRIGGER_RUNS else run_id in archived_ids
                )
                (values,) = select_columns(
                    [row], "activity_run_id", "status", "etl_update_ts"
                )
                yield values | {
                    "table_name": table.name,
                    "run_id": run_id,
                    "archived": archived,
                }

    def backfill_activity_runs(self):
        return format_output_rows(
            ACTIVITY_RUNS, upsert_records(ACTIVITY_RUNS, [], self._activities)
        )

    def catch_up_activity_runs(self):
        rows = self._stored
        for now in (datetime(2024, 3, day) for day in (10, 17, 24, 31)):
            runs = [
                run
                for run in self._landed.feed(WORKFLOW_RUNS)
                if run["fetched_at"] <= now
            ]
            records = [
                record for record in self._activities if record["fetched_at"] <= now
            ]
            batch = filter_to_queued_runs(
                runs, rows, filter_to_lookback_window(rows, records, now)
            )
            rows = upsert_records(ACTIVITY_RUNS, rows, batch, now)
        return select_columns(
            rows, *ACTIVITY_RUNS.key, "status", "duration_in_ms", *AUDIT_COLUMNS[:2]
        )

    def export_activity_runs(self):
        timestamp_columns = (*ACTIVITY_RUNS.period, "etl_update_ts")
        rows = [
            row | {name: to_utc_isoformat(row[name]) for name in timestamp_columns}
            for row in self._stored
        ]
        return select_columns(
            rows,
            *ACTIVITY_RUNS.key,
            *timestamp_columns,
            "status",
            "duration_in_ms",
            "output",
        )

    def stream_activity_upsert(self):
        return format_output_rows(
            ACTIVITY_RUNS, self._merged(ACTIVITY_RUNS, self._activities)
        )

    def stream_trigger_run_upsert(self):
        return format_output_rows(
            TRIGGER_RUNS, self._merged(TRIGGER_RUNS, self._landed.feed(TRIGGER_RUNS))
        )

    def stream_workflow_run_upsert(self):
        stored_update_times = {
            row["run_id"]: row["last_updated"]
            for row in self._landed.stored(WORKFLOW_RUNS)
        }
        feed = self._landed.feed(WORKFLOW_RUNS)
        fresh_runs = [
            run
            for run in feed
            if run["last_updated"]
            >= stored_update_times.get(run["run_id"], datetime.min)
        ]
        return format_output_rows(
            WORKFLOW_RUNS, self._merged(WORKFLOW_RUNS, fresh_runs)
        )

    def payload_path_profile(self):
        occurrences, record_counts = Counter(), Counter()
        for record in get_latest_records(ACTIVITY_RUNS, self._activities):
            path_keys = [
                (record["activity_type"], payload, *typed_path)
                for payload in ("input", "output", "error")
                if record[payload] is not None
                for typed_path in iter_typed_paths(try_parse_json(record[payload]))
            ]
            occurrences.update(path_keys)
            record_counts.update(set(path_keys))
        columns = (
            "activity_type",
            "payload",
            "path",
            "json_type",
            "occurrences",
            "activities",
        )
        return [
            dict(zip(columns, (*key, count, record_counts[key])))
            for key, count in occurrences.items()
        ]

    def definition_history(self):
        for api_name in schemas.LISTING_APIS:
            for listings in self._landed.complete(api_name).values():
                snapshots = [{}] + [
                    deduplicate_resources_by(listing, "id") for listing in listings
                ]
                for listing, old, new in zip(listings, snapshots, snapshots[1:]):
                    (metadata,) = select_columns(
                        [listing], "listing_id", "factory_name", "api_name", "listed_at"
                    )
                    for resource_id in old | new:
                        change = (
                            "added"
                            if resource_id not in old
                            else "removed" if resource_id not in new else "changed"
                        )
                        before = old.get(resource_id)
                        after = new.get(resource_id)
                        if change != "changed" or get_json_at_path(
                            before, "properties"
                        ) != get_json_at_path(after, "properties"):
                            etags = {
                                "old_etag": get(before, "etag", str),
                                "new_etag": get(after, "etag", str),
                            }
                            yield metadata | {
                                "id": resource_id,
                                "change": change,
                            } | etags

    def run_critical_path(self):
        durations_by_run = defaultdict(Counter)
        for record in get_latest_records(ACTIVITY_RUNS, self._activities):
            durations_by_run[record["pipeline_run_id"]][record["activity_name"]] += max(
                record["duration_in_ms"] or 0, 0
            )
        workflows = self._landed.definitions(schemas.WORKFLOWS_API)
        for run in get_latest_records(WORKFLOW_RUNS, self._landed.feed(WORKFLOW_RUNS)):
            workflow = workflows.get(run["factory_name"], {}).get(run["pipeline_name"])
            dependencies = {
                name: set()
                for name in get_names_at_path(workflow, "activities", "name")
            }
            for activity in get(workflow, "activities", list) or []:
                if get(activity, "name", str) in dependencies:
                    dependencies[activity["name"]] |= get_names_at_path(
                        activity, "dependsOn", "activity"
                    ) & set(dependencies)
            if dependencies and run["status"] == "Succeeded":
                durations = durations_by_run[run["run_id"]]
                totals = {
                    "total_ms": sum(durations[name] for name in dependencies),
                    "critical_ms": compute_critical_path_length(
                        dependencies, durations
                    ),
                }
                yield select_columns([run], "run_id", *schemas.WORKFLOW_KEY)[0] | totals

    def downstream_impact(self):
        for factory, workflows in self._landed.definitions(
            schemas.WORKFLOWS_API
        ).items():
            lineage_graph = defaultdict(set)
            for workflow in workflows.values():
                for activity in flatten_activities(get(workflow, "activities", list)):
                    for source in get_names_at_path(
                        activity, "inputs", "referenceName"
                    ):
                        lineage_graph[source] |= get_names_at_path(
                            activity, "outputs", "referenceName"
                        )
            for source in lineage_graph:
                for sink, hops in compute_shortest_distances(
                    lineage_graph, source
                ).items():
                    if sink != source:
                        yield {
                            "factory_name": factory,
                            "dataset_name": source,
                            "downstream_name": sink,
                            "hops": hops,
                        }

    def trigger_dependency_levels(self):
        for factory, triggers in self._landed.definitions(schemas.TRIGGERS_API).items():
            declared_deps = {
                name: get_names_at_path(trigger, "depends_on", "trigger") - {name}
                for name, trigger in triggers.items()
                if get(trigger, "kind") == "tumbling"
            }
            resolved_deps = {
                name: names & set(declared_deps)
                for name, names in declared_deps.items()
            }
            for name in resolved_deps:
                reachable = {name, *compute_shortest_distances(resolved_deps, name)}
                path_length = compute_critical_path_length(
                    {node: resolved_deps[node] for node in reachable},
                    Counter(reachable),
                )
                yield {
                    "factory_name": factory,
                    "trigger_name": name,
                    "level": path_length and path_length - 1,
                    "upstream": len(reachable) - 1,
                    "missing_needs": len(declared_deps[name] - resolved_deps[name]),
                }

    def _placed_elements(self):
        for (listing_id, page_no), page in self._landed.pages.items():
            for element_no, element in enumerate(get(page, "value", list) or [], 1):
                yield (
                    {
                        "listing_id": listing_id,
                        "page_no": page_no,
                        "element_no": element_no,
                    },
                    element,
                )

    def flatten_pages(self):
        for (listing_id, page_no), page in self._landed.pages.items():
            if get(page, "value", list) is None:
                reason = "bad_json" if page is INVALID else "no_value"
                yield {
                    "listing_id": listing_id,
                    "page_no": page_no,
                    "element_no": 0,
                    "id": None,
                    "reason": reason,
                }
        for position, element in self._placed_elements():
            reject_reason = (
                "missing_member" if isinstance(element, dict) else "not_object"
            )
            reason = None if is_resource(element) else reject_reason
            yield position | {"id": get(element, "id", str), "reason": reason}

    def project_resources(self):
        return [
            position | resource_row(item)
            for position, item in self._placed_elements()
            if is_resource(item)
        ]

    def stamp_audit(self):
        return [
            row | stamp()
            for row in select_columns(
                self.project_resources(), "listing_id", *schemas.ELEMENT_ORDER, "id"
            )
        ]

    def replace_sink(self):
        return [
            {
                "factory_name": factory,
                "api_name": api_name,
                "name": name,
                "properties": get_json_at_path(properties, ""),
            }
            for api_name in schemas.LISTING_APIS
            for factory, definitions in self._landed.definitions(api_name).items()
            for name, properties in definitions.items()
        ]

    def batch_count(self):
        total_counts, valid_counts = (
            Counter(record["fetched_at"] for record in rows)
            for rows in (self._activities, self._valid)
        )
        return [
            {
                "fetched_at": ts,
                "valid": valid_counts[ts],
                "rejected": total_counts[ts] - valid_counts[ts],
            }
            for ts in total_counts
        ]

    def conform_schema(self):
        rows = [
            row | {name: to_utc_isoformat(row[name]) for name in ACTIVITY_RUNS.period}
            for row in self._stored
        ]
        return select_columns(rows, *schemas.ACTIVITY_FEED.schema.names)

    def _payloads(self, records, transform, default=None):
        def transform_payload(text):
            return (
                default
                if try_parse_json(text) is INVALID
                else transform(try_parse_json(text))
            )

        return [
            {"record_id": record["record_id"]}
            | {name: transform_payload(record[name]) for name in ACTIVITY_RUNS.payloads}
            for record in records
        ]

    def promote_variant(self):
        return self._payloads(self._activities, lambda value: JSON_TYPES[type(value)])

    def serialize_json(self):
        return self._payloads(self._activities, dumps)

    def clean_json_nulls(self):
        return self._payloads(self._valid, lambda value: dumps(fill_nulls(value)))

    def default_empty_object(self):
        return self._payloads(
            self._valid, lambda value: dumps(default_to_empty_object(value)), "{}"
        )

    def format_duration(self):
        rows = select_columns(self._activities, "record_id", "duration_in_ms")
        return [
            row | {"duration_hh_mi_ss": clock(row["duration_in_ms"])} for row in rows
        ]

    def format_iso_timestamp(self):
        rows = self._landed.stored(WORKFLOW_RUNS)
        return [
            {"run_id": row["run_id"]}
            | {name: to_utc_isoformat(row[name]) for name in WORKFLOW_RUNS.period}
            for row in rows
        ]

    def project_activity_runs(self):
        return format_output_rows(
            ACTIVITY_RUNS,
            [clean_record(ACTIVITY_RUNS, record) for record in self._valid],
        )

    def fill_open_interval(self):
        return select_columns(
            self.project_activity_runs(), *ACTIVITY_RUNS.key, *ACTIVITY_RUNS.period
        )

    def distinct_staged(self):
        return {
            tuple(row.values()): row for row in self.project_activity_runs()
        }.values()

    def stage_batch(self):
        return format_output_rows(
            ACTIVITY_RUNS,
            get_latest_clean_records(ACTIVITY_RUNS, self._batch(ACTIVITY_RUNS)),
        )

    def merge_upsert(self):
        rows = self._merged(ACTIVITY_RUNS, self._activities)
        return select_columns(
            rows,
            *ACTIVITY_RUNS.key,
            "status",
            "duration_in_ms",
            *AUDIT_COLUMNS,
            "action",
        )
