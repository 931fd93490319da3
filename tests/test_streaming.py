"""Tests for streaming jobs: late-arriving records and recovery from a failure at each write."""

import json
import random
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from runledger.schemas import ACTIVITY_FEED, DATASETS_API, TRIGGER_FEED, WORKFLOW_FEED
from runledger.sources.landing import LandingZone
from runledger.streaming import monitors
from runledger.streaming.jobs import StreamJob
from tests.support import (
    FaultInjectingWarehouse,
    RecordingWarehouse,
    activity,
    make_arrow_table,
    make_landing_records,
    march,
    collect_tuples,
)


class FakeStreamSource:
    """File source in which each ``deliver`` call produces one micro-batch of ``stream``."""

    def __init__(self, spark, folder, name, schema):
        self._folder = folder / f"{name}.parquet"
        self._schema = schema
        self._numbers = count()
        self._folder.mkdir()
        self.stream = LandingZone(spark, str(folder)).stream(
            name, schema, files_per_batch=1
        )

    def deliver(self, *rows):
        rows = (
            make_landing_records(*rows) if "record_id" in self._schema.names else rows
        )
        pq.write_table(
            make_arrow_table(self._schema, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )


@pytest.fixture
def activities(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, ACTIVITY_FEED.name, ACTIVITY_FEED.schema)


@pytest.fixture
def runs(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path, WORKFLOW_FEED.name, WORKFLOW_FEED.schema)


def catch_up_with_injected_failures(make_job, warehouse):
    """Fail the batch before its first write, then its second, and so on until it succeeds."""
    for fail_at in count():
        write_counter = count()
        failing_warehouse = FaultInjectingWarehouse(
            warehouse.spark, warehouse.root, lambda _: next(write_counter) == fail_at
        )
        try:
            make_job(failing_warehouse).catch_up()
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
        else:
            assert fail_at > 0
            return


def test_replay_delivers_each_row_once_in_three_batches(spark, samples, warehouse):
    landing = LandingZone(spark, str(samples / "sf0.001"))
    batch_sizes = []
    stream_df = landing.replay(ACTIVITY_FEED.name, ACTIVITY_FEED.schema)
    StreamJob(
        warehouse,
        "sizes",
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).catch_up()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == landing.activity_feed().count()


def run_next_batch(make_job, warehouse):
    """Process pending data, assert no temp directories leak, and return the recording warehouse."""
    checkpoint_dir = Path(warehouse.spark.conf.get("spark.checkpoint.dir"))
    recorder = RecordingWarehouse(warehouse.spark, warehouse.root)
    paths_before = set(checkpoint_dir.iterdir())
    make_job(recorder).catch_up()
    assert set(checkpoint_dir.iterdir()) == paths_before
    return recorder


def test_late_record_updates_hourly_aggregate(spark, warehouse, activities):
    def make_job(target):
        return monitors.hourly_failures(target, activities.stream)

    first_record = activity("r", "a", "Succeeded", march(10, 2, 59))
    activities.deliver(first_record, activity("r", "b", "Failed", march(30)))
    make_job(warehouse).catch_up()
    activities.deliver(activity("r", "c", "Failed", march(10, 2)), first_record)
    catch_up_with_injected_failures(make_job, warehouse)

    def apply_then_fail(batch_df, batch_id):
        make_job(warehouse).apply(batch_df, batch_id)
        raise OSError("stopped on purpose")

    activities.deliver(*[activity("r", "d", "Succeeded", march(30))] * 2)
    with pytest.raises(StreamingQueryException):
        replace(make_job(warehouse), apply=apply_then_fail).catch_up()
    make_job(warehouse).catch_up()
    hourly_rows = collect_tuples(warehouse.read(monitors.HOURLY_FAILURES))
    assert hourly_rows == [
        ("fx", march(10, 2), 2, 1, 0.5),
        ("fx", march(30), 2, 1, 0.5),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_workflow_run_matches_trigger_run_regardless_of_arrival_order(
    spark, warehouse, runs, tmp_path
):
    trigger_runs = FakeStreamSource(
        spark, tmp_path, TRIGGER_FEED.name, TRIGGER_FEED.schema
    )

    def make_job(target):
        return monitors.unstarted_firings(target, trigger_runs.stream, runs.stream)

    def make_trigger_run(name, day=1):
        return {
            "trigger_run_id": name,
            "trigger_run_timestamp": march(day, 0, 10).isoformat(),
            "last_updated": march(1),
        }

    def make_workflow_run(name, start_time):
        return {
            "invoked_by": json.dumps({"id": name}),
            "run_start": f"2024-03-01T{start_time}",
            "last_updated": march(1),
        }

    def read_unstarted_ids():
        return [
            name
            for (name,) in collect_tuples(
                warehouse.read(monitors.UNSTARTED_TRIGGER_RUNS), "trigger_run_id"
            )
        ]

    trigger_runs.deliver(
        make_trigger_run("just in time"),
        make_trigger_run("too late"),
        make_trigger_run("too soon"),
    )
    runs.deliver(
        make_workflow_run("answered first", "00:10:00"),
        make_workflow_run("too soon", "00:09:59.999999"),
    )
    make_job(warehouse).catch_up()
    assert read_unstarted_ids() == ["just in time", "too late", "too soon"]

    trigger_runs.deliver(
        make_trigger_run("answered first"),
        make_trigger_run("too late"),
        make_trigger_run("another day", 5),
    )
    runs.deliver(
        make_workflow_run("just in time", "00:25:00"),
        make_workflow_run("too late", "00:25:00.000001"),
    )
    catch_up_with_injected_failures(make_job, warehouse)
    assert read_unstarted_ids() == ["another day", "too late", "too soon"]

    runs.deliver(make_workflow_run("too soon", "00:16:00"))
    recorder = run_next_batch(make_job, warehouse)
    assert recorder.parts_read == {"unstarted_firings": {"2024-03-01"}}
    assert recorder.rows_written.total() == 1 and read_unstarted_ids() == [
        "another day",
        "too late",
    ]


def failure(minutes, service="ls"):
    failed_at = march(1) + timedelta(minutes=minutes)
    return activity(
        f"run{minutes % 7}", "a", "Failed", failed_at, linked_service_name=service
    )


def test_late_failure_merges_adjacent_bursts(warehouse, activities):
    def make_job(target):
        return monitors.failure_bursts(target, activities.stream)

    def read_bursts():
        return collect_tuples(
            warehouse.read(monitors.FAILURE_BURSTS), "burst_start", "failures"
        )

    activities.deliver(
        *map(failure, [0, 30, 60, 90, 120, 180, 181, 182, 213, 600, 630])
    )
    make_job(warehouse).catch_up()
    assert read_bursts() == [(march(1), 5), (march(1, 3), 3)]
    activities.deliver(failure(660))
    make_job(warehouse).catch_up()
    activities.deliver(failure(150), failure(180))
    catch_up_with_injected_failures(make_job, warehouse)
    assert read_bursts() == [(march(1), 9), (march(1, 10), 3)]


def test_late_failure_touches_only_partitions_of_its_burst(warehouse, activities):
    def make_job(target):
        return monitors.failure_bursts(target, activities.stream)

    activities.deliver(
        *(failure(day * 1440 + offset) for day in range(9) for offset in (-20, -10, 10))
    )
    make_job(warehouse).catch_up()
    activities.deliver(failure(4 * 1440 + 20))
    recorder = run_next_batch(make_job, warehouse)
    assert recorder.parts_read["service_failures"] == {"2024-03-04", "2024-03-05"}
    assert recorder.rows_written == {"service_failures": 1, "failure_bursts": 1}
    assert collect_tuples(warehouse.read(monitors.FAILURE_BURSTS), "failures") == [
        (3,)
    ] * 8 + [(4,)]


def test_incremental_bursts_match_full_recompute(warehouse, activities):
    rng = random.Random(3)
    for _ in range(4):
        activities.deliver(
            *(
                failure(rng.randrange(0, 600, 15), str(rng.randrange(40)))
                for _ in range(150)
            )
        )
    monitors.failure_bursts(warehouse, activities.stream).catch_up()
    expected_df = monitors.find_bursts(
        warehouse.read(monitors.SERVICE_FAILURES).distinct(),
        march(1, 0, 30) - march(1),
        3,
    )
    assert (
        collect_tuples(warehouse.read(monitors.FAILURE_BURSTS))
        == collect_tuples(expected_df)
        != []
    )
