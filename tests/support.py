"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.sources.listings import Listings
from runledger.warehouse.store import Warehouse


def march(day, hour=0, minute=0, second=0, microsecond=0):
    return datetime(2024, 3, day, hour, minute, second, microsecond)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_landing_records(*records):
    """Add sequential record IDs and default ingestion metadata to feed records."""
    return [
        {
            "record_id": record_id,
            "factory_name": "fx",
            "fetched_at": record["last_updated"],
        }
        | record
        for record_id, record in enumerate(records)
    ]


def activity(run, name, status, last_updated, **attributes):
    key = {"pipeline_run_id": run, "activity_run_id": name}
    return key | {"status": status, "last_updated": last_updated} | attributes


def make_resource(name, **properties):
    return {
        "id": f"/{name}",
        "name": name,
        "type": "any",
        "properties": properties,
        "etag": "e",
    }


def make_page_body(*resources, more=False):
    return json.dumps({"value": resources} | ({"nextLink": "next"} if more else {}))


def make_listings_df(spark, api_name, *listings):
    """Build ``Listings`` from ``(factory, listed_at, page_bodies)`` tuples."""
    listing_rows, page_rows = [], []
    for listing_id, (factory, listed_at, page_bodies) in enumerate(listings):
        listing_rows.append((listing_id, api_name, "group", factory, None, listed_at))
        page_rows += [
            (listing_id, page_no, body) for page_no, body in enumerate(page_bodies, 1)
        ]
    return Listings(
        make_df(spark, schemas.LISTINGS_SCHEMA, listing_rows),
        make_df(spark, schemas.PAGES_SCHEMA, page_rows),
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(actual_df, expected):
    """Assert that ``actual_df`` contains exactly the ``expected`` dicts, in any order."""
    assert all(set(row) == set(actual_df.columns) for row in expected)

    def sort_key(row):
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    expected_rows = sorted(
        ([row[name] for name in actual_df.columns] for row in expected), key=sort_key
    )
    actual_rows = sorted(map(list, actual_df.collect()), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that raises ``OSError`` instead of writing when ``should_fail(table)`` is true."""

    def __init__(self, spark, root, should_fail):
        super().__init__(spark, root)
        self._stops_at = should_fail

    def _write(self, table, *args):
        if self._stops_at(table):
            raise OSError("stopped on purpose")
        return super()._write(table, *args)


class RecordingWarehouse(Warehouse):
    """Warehouse that tracks partitions read (days or batches) and row counts written per table."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.parts_read = defaultdict(set)
        self.rows_written = Counter()

    def read(self, table, only=None):
        partitions = self.parts(table)
        self.parts_read[table.name] |= (
            partitions if only is None else partitions.intersection(only)
        )
        return super().read(table, only)

    def _write(self, table, *args):
        row_count = super()._write(table, *args)
        self.rows_written[table.name] += row_count
        return row_count
