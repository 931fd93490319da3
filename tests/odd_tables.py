"""Generate small landing tables with a high rate of data quality issues.

All data is synthetic, including the credentials and the corrupted text. Values are drawn from
small pools, so ties, duplicates, dangling references and cycles occur frequently.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from runledger import schemas
from runledger.warehouse.tables import RUN_TABLES
from tests import brute_force
from tests.support import make_arrow_table, march

SCHEMAS = {
    **{feed.name: feed.schema for feed in schemas.FEEDS},
    **{f"stored_{table.name}": table.text_schema for table in RUN_TABLES},
    "listings": schemas.LISTINGS_SCHEMA,
    "listing_pages": schemas.PAGES_SCHEMA,
    "load_requests": schemas.REQUESTS_SCHEMA,
}

FACTORIES = ["fx-a", "fx-a", "fx-a", "fx-b", "Fx-é"]
WORKFLOWS = ["wf_load", "wf_load", "wf_load", "WF_load", "wf_größe", "wf.dot"]
ACTIVITY_NAMES = ["Copy", "Copy", "Copy", "copy", "Check", "在庫", "Notify", ""]
DATASETS = [f"ds_{number}" for number in range(14)] + ["DS_1", "ds_🚧"]
LINKED_SERVICES = ["ls_sql", "ls_sql", "ls_blob", "LS_sql"]
TRIGGERS = [f"tr_{number}" for number in range(9)]
ACTIVITY_TYPES = (
    ["Copy"] * 6 + ["ExecutePipeline"] * 3 + ["Lookup", "ForEach", "Until", "copy"]
)
STATUSES = ["Succeeded"] * 9 + ["Failed"] * 6 + ["InProgress"] * 2
STATUSES += ["Queued", "Cancelled", "inprogress", "Failed ", None]
DURATIONS = [
    None,
    -1000,
    -1,
    0,
    900,
    999,
    1000,
    1000,
    1100,
    1200,
    1300,
    59_999,
    360_000_000,
]
NOTES = [None, "", 'a "key":null', "back\\slash\\", "line\nbreak", "🚧 é", "None"]
ERROR_MESSAGES = [
    "File 'a1' NOT  found",
    "File 'b' not found ",
    "it's 0x1F,\tÄ9b\n",
    "3 行目",
    "'' '",
    "",
]
WRONG_TYPE_VALUES = [None, 7, 2.5, "7", True, [], [None], {}, {"a": None}]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30T08:00:00Z",
    "2024-03-12T25:61:00Z",
    "2024-03-12 08:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-03-12",
    " 2024-03-12T08:00:00",
    "2024-03-12T08:00:00+0200",
    "2024-03-12T08:00:00Z\n",
]
EMPTY_PAYLOADS = [None, "null", ' "None" ', "[]", "7"]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "{'a': None}",
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "1, 2",
    '{"a": 1}]',
]


def write_landing_tables(folder, **tables):
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed):
    generator = _TableGenerator(seed)
    tables = {
        "activity_run_feed": generator.feed(generator.activity, 1200),
        "workflow_run_feed": generator.feed(generator.run, 350),
        "trigger_run_feed": generator.feed(generator.firing, 350),
        "load_requests": [generator.request(request_id) for request_id in range(150)],
    }
    for table in RUN_TABLES:
        tables[f"stored_{table.name}"] = generator.stored(
            table, tables[table.feed.name]
        )
    tables["listings"], tables["listing_pages"] = generator.listings()
    return tables


class _TableGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def often(self, values):
        return None if self.chance(0.04) else self.choice(values)

    def some(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def identifier(self, prefix, cardinality):
        return None if self.chance(0.03) else f"{prefix}{self.randrange(cardinality)}"

    def moment(self):
        """Return a timestamp near the DST gap or a cutoff, usually on a 15-minute boundary."""
        day = march(self.choice([2, 9, 10, 10, 10, 17, 22, 24, 30, 31]))
        jitter_micros = self.choice([0] * 6 + [1, -1, 500_000])
        return day + timedelta(
            minutes=15 * self.randint(-3, 14), microseconds=jitter_micros
        )

    def time_text(self, timestamp):
        if self.chance(0.1):
            return self.choice([None] * 9 + INVALID_TIMESTAMPS)
        tz_suffix, offset_minutes = self.choice(
            [("Z", 0), ("Z", 0), ("", 0), ("+05:30", 330), ("-08:00", -480)]
        )
        extra_digit = "9" if timestamp.microsecond and self.chance(0.3) else ""
        return (
            (timestamp + timedelta(minutes=offset_minutes)).isoformat()
            + extra_digit
            + tz_suffix
        )

    def period(self):
        start = self.moment()
        end = start + timedelta(minutes=15 * self.choice([-1, 0, 1, 1, 1, 2, 3, 9]))
        return self.time_text(start), self.time_text(end)

    def mangled(self, value):
        """Recursively shuffle object keys, occasionally dropping a key or changing a type."""
        if self.chance(0.015):
            return self.choice(WRONG_TYPE_VALUES)
        if isinstance(value, list):
            return [self.mangled(item) for item in value]
        if isinstance(value, dict):
            entries = self.sample(list(value.items()), len(value))
            return {
                key: self.mangled(item)
                for key, item in entries
                if not self.chance(0.015)
            }
        return value

    def json_text(self, value):
        text = json.dumps(
            self.mangled(value),
            ensure_ascii=self.chance(0.5),
            indent=self.choice([None, None, 1]),
        )
        if self.chance(0.04):
            return self.choice([text[:-1], *MALFORMED_PAYLOADS])
        return self.choice(EMPTY_PAYLOADS) if self.chance(0.04) else text

    def feed(self, make_attributes, count):
        records = []
        for record_id in self.sample(range(10**10, 10**10 + count), count):
            if records and self.chance(0.1):
                record = dict(self.choice(records))
            else:
                record = make_attributes() | {
                    "status": self.choice(STATUSES),
                    "last_updated": self.moment(),
                    "factory_name": self.choice(FACTORIES),
                }
            lag = timedelta(hours=self.choice([-0.01, 0, 0.25, 1, 2, 24, 200]))
            record |= {
                "record_id": record_id,
                "fetched_at": record["last_updated"] + lag,
            }
            records += [record] * self.choice([1] * 9 + [2, 3])
        self.shuffle(records)
        return records

    def activity(self):
        start, end = self.period()
        is_hot_key = self.chance(0.33)
        output = {
            "dataRead": self.randrange(5) * 1_500_000,
            "rowsCopied": self.randrange(100),
            "rowsSkipped": self.choice([None, 2]),
            "pipelineRunId": self.identifier("run", 60),
            "billing": [
                {"meterType": meter, "minutes": self.randrange(9)}
                for meter in self.some(["A", "b", None], 2)
            ],
            "deep": self.choice([0.25, [[None, {"": {"a.b": None}}], []]]),
        }
        source = {"dataset": self.often(DATASETS), "filter": self.choice(NOTES)}
        return {
            "additional_properties": self.json_text(
                {"retryAttempt": self.choice([None, None, -1, 0, 1, 3])}
            ),
            "pipeline_name": self.often(WORKFLOWS),
            "pipeline_run_id": "run0" if is_hot_key else self.identifier("run", 130),
            "activity_name": self.often(ACTIVITY_NAMES),
            "activity_type": self.often(ACTIVITY_TYPES),
            "activity_run_id": self.identifier("step", 200 if is_hot_key else 6),
            "linked_service_name": self.often(LINKED_SERVICES + [""]),
            "activity_run_start": start,
            "activity_run_end": end,
            "duration_in_ms": self.choice(DURATIONS),
            "input": self.json_text(
                {"source": source, "sink": {"dataset": self.often(DATASETS)}}
            ),
            "output": self.json_text(output),
            "error": self.json_text(
                {
                    "errorCode": self.often(["E1", "e1", ""]),
                    "message": self.often(ERROR_MESSAGES),
                }
            ),
        }

    def run(self):
        start, end = self.period()
        invoked_by = {
            "id": self.identifier("firing", 12),
            "pipelineRunId": self.identifier("run", 150),
        }
        return {
            "additional_properties": self.json_text({"note": self.choice(NOTES)}),
            "run_id": self.identifier("run", 150),
            "run_group_id": self.identifier("run", 60),
            "is_latest": self.often([True, False]),
            "pipeline_name": self.often(WORKFLOWS),
            "parameters": self.json_text(
                {"mode": self.choice(["full", "7", "true"]), "note": self.choice(NOTES)}
            ),
            "run_dimensions": self.json_text({"lane": None}),
            "invoked_by": self.json_text(invoked_by),
            "run_start": start,
            "run_end": None if self.chance(0.2) else end,
            "duration_in_ms": self.choice(DURATIONS),
            "message": self.choice(NOTES),
        }

    def firing(self):
        start, end = self.period()
        trigger_type = self.often(["tumbling", "tumbling", "schedule", "Tumbling"])
        properties = (
            {"scheduleTime": start}
            if trigger_type == "schedule"
            else {"windowStart": start, "windowEnd": end}
        )
        triggered_runs = {
            name: self.identifier("run", 170) for name in self.some(WORKFLOWS, 3)
        }
        return {
            "additional_properties": self.json_text({}),
            "trigger_run_id": self.identifier("firing", self.choice([12, 400, 400])),
            "trigger_name": self.often(
                TRIGGERS if trigger_type == "schedule" else TRIGGERS[:2]
            ),
            "trigger_type": trigger_type,
            "trigger_run_timestamp": self.time_text(self.moment()),
            "properties": self.json_text(properties),
            "triggered_pipelines": self.json_text(triggered_runs),
            "run_dimension": self.json_text({"lane": [None]}),
            "dependency_status": self.json_text({"tr_0": {"detail": None}}),
        }

    def request(self, request_id):
        body = {
            "api_name": self.often(
                [
                    *schemas.LISTING_APIS,
                    *schemas.RUN_APIS,
                    "getdatasets",
                    "GetTriggers ",
                ]
            ),
            "resource_group": self.often(["group"] * 9 + [""]),
            "factory_name": self.often(FACTORIES),
            "api_limit": self.choice([None, None, 0, 1, 100, 2**40, -1, 2.5, "100"]),
            "watermark_offset": self.choice([None, None, 0, 2, 0.5, 7, -0.5, "1"]),
        }
        return {
            "request_id": request_id,
            "received_at": self.moment(),
            "body": self.json_text(body),
        }

    def stored(self, table, feed):
        rows = brute_force.get_latest_clean_records(
            table, self.sample(feed, len(feed) // 2)
        )
        for row in rows:
            load_times = sorted(
                self.choices([march(1), march(10, 2, 30), march(11, 2, 30)], k=2)
            )
            row |= dict(
                zip(brute_force.AUDIT_COLUMNS, [*load_times, "first", "second"])
            )
        return rows

    def names(self, key, pool, max_count):
        return [{key: name} for name in self.some([*pool, None], max_count)]

    def defined_activities(self, depth):
        return [
            {
                "name": name,
                "type": self.choice(ACTIVITY_TYPES),
                "policy": {"retry": self.randrange(3)},
                "dependsOn": self.names(
                    "activity",
                    (
                        ACTIVITY_NAMES
                        if self.chance(0.1)
                        else ACTIVITY_NAMES[: ACTIVITY_NAMES.index(name)]
                    ),
                    3,
                ),
                "inputs": self.names("referenceName", DATASETS, self.choice([0, 1, 2])),
                "outputs": self.names(
                    "referenceName", DATASETS, self.choice([0, 1, 2])
                ),
                "linkedServiceName": {
                    "referenceName": self.choice([None] * 20 + LINKED_SERVICES)
                },
                "typeProperties": {
                    "pipeline": {"referenceName": self.choice([None] * 40 + WORKFLOWS)},
                    "activities": (
                        self.defined_activities(depth + 1) if self.chance(0.4) else []
                    ),
                },
            }
            for name in self.some(ACTIVITY_NAMES, 7 if depth == 0 else 3)
        ]

    def defined_trigger(self):
        schedule = {
            "hours": self.choice([None, [], [2], [23, 0, 23], [1, 2]]),
            "minutes": self.choice([None, [], [30], [45, 0]]),
            "week_days": self.choice([None, ["Sunday", "Monday"]]),
            "month_days": self.choice([None, [10, -2]]),
            "monthly_occurrences": self.choice(
                [None, [{"day": "Sunday", "occurrence": self.choice([2, -2, None])}]]
            ),
        }
        return {
            "kind": self.choice(
                ["tumbling"] * 5 + ["schedule"] * 3 + ["event", "Event"]
            ),
            "additional_properties": self.choice([None, {"team": None}]),
            "description": self.choice(NOTES),
            "runtime_state": self.choice(["Started"] * 4 + ["Stopped", "started"]),
            "annotations": self.choice([None, ["gold", None]]),
            "pipelines_and_params": self.names("pipeline", WORKFLOWS[:4], 1),
            "blob_path_begins_with": "/drop/",
            "ignore_empty_blobs": self.choice([True, False, None, "true"]),
            "events": self.choice([None, [], ["Deleted", "Created", "Deleted"]]),
            "frequency": self.choice(["Minute", "Hour", "Day", "Week", "Month"]),
            "interval": self.choice([None, 1, 2, 3, 700]),
            "start_time": self.time_text(
                self.moment() - timedelta(days=self.choice([0, 9, 61]))
            ),
            "end_time": self.choice([None, None, self.time_text(self.moment())]),
            "time_zone": self.choice(
                [None, "UTC", "America/New_York", "Asia/Kolkata", "Nowhere"]
            ),
            "schedule": schedule,
            "retry_policy": self.choice(
                [None, {"count": 3, "properties": {"jitter": None}}]
            ),
            "depends_on": self.names("trigger", TRIGGERS, 4),
        }

    def defined(self, api_name):
        """Return an API's resource names and a function that generates a resource's properties."""
        if api_name == schemas.TRIGGERS_API:
            return TRIGGERS, self.defined_trigger
        if api_name == schemas.WORKFLOWS_API:
            return WORKFLOWS[2:], lambda: {"activities": self.defined_activities(0)}
        if api_name == schemas.LINKED_SERVICES_API:
            credential_types = ["PlainText", "SecureString", "VaultSecret", "plaintext"]
            return LINKED_SERVICES[1:], lambda: {
                "type": "Database",
                "typeProperties": {
                    "credential": {
                        "type": self.often(credential_types),
                        "value": "made-up",
                    }
                },
            }
        return DATASETS, lambda: {
            "linkedServiceName": {"referenceName": self.often(LINKED_SERVICES[:3])},
            "schema": [
                {"name": name, "type": self.often(["Int", "int"])}
                for name in self.some(["a", "A", "b", None], 4)
            ],
            "typeProperties": {"location": self.identifier(self.choice("aB🚧Ａ"), 10)},
        }

    def listings(self):
        listings, pages = [], []
        listing_ids = iter(self.sample(range(1000), 1000))
        for factory in FACTORIES[2:]:
            for api_name in schemas.LISTING_APIS:
                names, make_properties = self.defined(api_name)
                baseline = {name: make_properties() for name in names}
                for day in self.choices([1, 10, 10, 22, 30], k=6):
                    listing_id = next(listing_ids)
                    limit = self.choice([None, -1, 0, 1, 2, 100])
                    listings.append(
                        (listing_id, api_name, "group", factory, limit, march(day, 2))
                    )
                    resources = [
                        {
                            "id": f"/{factory}/{name}",
                            "name": name,
                            "type": "any",
                            "properties": (
                                make_properties()
                                if self.chance(0.3)
                                else baseline[name]
                            ),
                            "etag": self.identifier("etag", 4),
                        }
                        for name in self.sample(names, len(names) - 1)
                        + self.some(names, 2)
                    ]
                    pages += self.pages(
                        listing_id, [] if self.chance(0.05) else resources
                    )
        self.shuffle(pages)
        return listings, pages + self.pages(next(listing_ids), [])

    def pages(self, listing_id, resources):
        last_page = self.randint(1, 3)
        assigned_pages = [self.randint(1, last_page) for _ in resources]
        pages = []
        for page_no in [
            *range(1, last_page + 1),
            *self.sample([0, last_page + 1, last_page + 2], self.choice([0, 0, 1])),
        ]:
            page_items = [
                resource
                for resource, assigned_page in zip(resources, assigned_pages)
                if assigned_page == page_no or not 0 < page_no <= last_page
            ]
            link = (
                {"nextLink": "next"}
                if page_no < last_page
                else self.choice([{}, {"nextLink": None}])
            )
            body = self.json_text(
                {"error": {"code": "Busy"}}
                if self.chance(0.02)
                else {"value": page_items} | link
            )
            pages += [(listing_id, page_no, body)] * self.choice([1] * 25 + [0, 2, 2])
        return pages
