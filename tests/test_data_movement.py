"""Tests for how much data jobs move when the key set is too large to broadcast.

IDs and payloads are synthetic and derived from hashes so that they compress poorly.
"""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.merge import Stamp
from runledger.operators.rows import conform_to_schema
from runledger.plans import requests, sync
from runledger.schemas import ACTIVITY_FEED, DATASETS_API
from runledger.sources.landing import LandingZone
from runledger.warehouse.tables import ACTIVITY_RUNS, DATASETS
from tests.support import march, collect_tuples

STAMP = Stamp(march(10, 12), "me")
RECORDS, FILLER_BYTES = 6000, 2048
PAYLOAD_BYTES = RECORDS * FILLER_BYTES


@pytest.fixture
def shuffled_by(spark, configure, monkeypatch):
    """Provide a function that runs a job and returns its result and shuffle bytes written."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    local_dir = Path(spark.conf.get("spark.local.dir"))
    original_write = DataFrameWriter.parquet
    file_sizes = {}

    def record_shuffle_sizes():
        for file in local_dir.glob("blockmgr-*/*/shuffle_*.data"):
            try:
                file_sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sum(file_sizes.values())

    def write_and_record(*args, **options):
        original_write(*args, **options)
        record_shuffle_sizes()

    def run_job(job, *args):
        bytes_before = record_shuffle_sizes()
        return job(*args), record_shuffle_sizes() - bytes_before

    # Measure after each write, as Spark may clean up its shuffle files at any time afterwards.
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return run_job


@pytest.fixture
def written_by(monkeypatch):
    """Provide a function that runs a job and returns its result and Parquet bytes written.

    The byte count includes intermediate files.
    """
    original_write = DataFrameWriter.parquet
    file_sizes = []

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        file_sizes.extend(
            file.stat().st_size for file in Path(urlparse(path).path).rglob("*.parquet")
        )

    def run_job(job, *args):
        file_sizes.clear()
        return job(*args), sum(file_sizes)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return run_job


def make_filler_column():
    hash_inputs = (F.concat_ws("-", "id", F.lit(i)) for i in range(FILLER_BYTES // 128))
    return F.concat(*(F.sha2(hash_input, 512) for hash_input in hash_inputs))


def write_landing_table(landing, name, schema, num_rows, **columns):
    df = landing.spark.range(num_rows, numPartitions=3).select(*alias_all(**columns))
    conform_to_schema(df, schema).write.parquet(landing.path(name))


@pytest.fixture
def landing(spark, tmp_path):
    """Create a landing zone containing 5,000 runs with one activity each.

    The first 1,000 runs have a second record in a different file.
    """
    landing = LandingZone(spark, str(tmp_path))
    id_col = F.col("id")
    write_landing_table(
        landing,
        ACTIVITY_FEED.name,
        ACTIVITY_FEED.schema,
        RECORDS,
        record_id=id_col,
        pipeline_run_id=F.sha2((id_col % 5000).cast("string"), 256),
        activity_run_id=F.lit("a"),
        output=F.to_json(F.struct(make_filler_column().alias("text"))),
        last_updated=times.timestamp_lit(march(10)),
        factory_name=F.lit("fx"),
    )
    return landing


def test_stages_landing_records_without_intermediate_copy(
    spark, warehouse, landing, written_by
):
    # Append a newer version of ten activities with a deliberately truncated JSON payload.
    overrides = {
        "record_id": F.col("record_id") + RECORDS,
        "output": F.lit('{"text": '),
    }
    malformed_df = (
        landing.activity_feed().where("record_id < 10").withColumns(overrides)
    )
    malformed_df.write.parquet(landing.path(ACTIVITY_FEED.name), mode="append")

    runs_df = (
        landing.activity_feed()
        .select(F.col("pipeline_run_id").alias("run_id"))
        .distinct()
    )
    runs_df = runs_df.union(spark.range(1).select(F.lit("silent")))
    job = sync.ActivitySync(warehouse, landing.activity_source())
    result, bytes_written = written_by(job.stage, STAMP.now, runs_df)
    assert (result.rows, result.rejected, result.waiting) == (5000, 10, 1)
    staged_ids = collect_tuples(
        warehouse.read(ACTIVITY_RUNS.staging), "source_version.record_id"
    )
    assert staged_ids == [(record_id,) for record_id in range(1000, 6000)]
    rejects = collect_tuples(
        warehouse.read(ACTIVITY_RUNS.rejects), "record_id", "reason"
    )
    assert rejects == [(RECORDS + i, "bad_json") for i in range(10)]
    assert 0 < bytes_written < 0.6 * PAYLOAD_BYTES
