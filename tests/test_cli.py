"""End-to-end CLI tests, from importing existing tables to querying them."""

import pyarrow.parquet as pq

from runledger.catalog import get_named_queries
from runledger.cli import main
from runledger.schemas import TRIGGER_FEED
from runledger.sources.json_lines import write_json_lines
from runledger.sources.landing import LandingZone
from runledger.streaming.monitors import UNSTARTED_TRIGGER_RUNS
from runledger.warehouse.tables import TRIGGER_RUNS
from tests.brute_force import ExpectedResults
from tests.support import assert_same_rows, collect_tuples

NOW_ARGS = ["--now", "2024-03-31T02:00:00+02:00"]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries()) and all(
        descriptions.values()
    )


def test_query_respects_now_option(spark, samples, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "lookback_window",
            "--data",
            str(samples / "sf0.001"),
            "--now",
            "2024-03-20",
            "--output",
            output_path,
        ]
    )
    assert {str(end) for end in pq.read_table(output_path)["window_end"]} == {
        "2024-03-20 00:00:00"
    }


def test_refreshed_table_can_be_exported_queried_and_published(
    spark, samples, warehouse, tmp_path, capsys
):
    data_dir = str(samples / "sf0.001")
    warehouse_args = ["--warehouse", warehouse.root]
    main(["take-over", "--data", data_dir, *warehouse_args])
    main(
        [
            "refresh",
            "--data",
            data_dir,
            *warehouse_args,
            "--api",
            "GetTriggerRuns",
            *NOW_ARGS,
        ]
    )
    expected = ExpectedResults(data_dir).sync_trigger_runs()
    assert_same_rows(TRIGGER_RUNS.as_text(warehouse.read(TRIGGER_RUNS)), expected)

    main(["export", "trigger_runs", str(tmp_path / "export"), *warehouse_args])
    assert spark.read.text(str(tmp_path / "export")).count() == len(expected)
    main(
        [
            "sql",
            "SELECT :label || count(*) FROM trigger_runs",
            "--bind",
            "label",
            "n=",
            *warehouse_args,
        ]
    )
    assert f"n={len(expected)}|" in capsys.readouterr().out

    main(["publish", "default", *warehouse_args])
    assert_same_rows(
        TRIGGER_RUNS.as_text(spark.table("default.trigger_runs")), expected
    )
    assert spark.table("default.schedule_triggers").count() == 0
    main(["unused", *warehouse_args])
    assert capsys.readouterr().out.split() == warehouse.unused_paths(TRIGGER_RUNS) != []


def test_stream_and_backfill_produce_same_table(spark, samples, warehouse, tmp_path):
    feed_df = LandingZone(spark, str(samples / "sf0.001")).trigger_feed()
    warehouse_args = ["--warehouse", warehouse.root]
    feed_df.repartition(2).write.parquet(
        LandingZone(spark, str(tmp_path)).path(TRIGGER_FEED.name)
    )
    main(
        [
            "stream",
            "trigger_runs",
            "--data",
            str(tmp_path),
            "--files-per-batch",
            "1",
            *warehouse_args,
            *NOW_ARGS,
        ]
    )
    streamed_rows = collect_tuples(TRIGGER_RUNS.as_text(warehouse.read(TRIGGER_RUNS)))

    write_json_lines(feed_df, str(tmp_path / "lines"))
    main(
        [
            "backfill",
            "trigger_runs",
            str(tmp_path / "lines"),
            *warehouse_args,
            *NOW_ARGS,
        ]
    )
    assert (
        collect_tuples(TRIGGER_RUNS.as_text(warehouse.read(TRIGGER_RUNS)))
        == streamed_rows
        != []
    )


def test_monitor_streams_from_single_file_sources(spark, samples, warehouse):
    data_dir = str(samples / "sf0.001")
    main(
        [
            "stream",
            UNSTARTED_TRIGGER_RUNS.name,
            "--data",
            data_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    replayed_df = get_named_queries()["stream_unstarted_firings"](spark, data_dir)
    assert (
        collect_tuples(warehouse.read(UNSTARTED_TRIGGER_RUNS))
        == collect_tuples(replayed_df)
        != []
    )
