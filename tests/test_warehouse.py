"""Tests for file-based warehouse tables and the shared directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from runledger.folders import Folder
from runledger.schemas import INT, UTC_TIME, columns
from runledger.session import (
    materialize,
    materialized,
    get_shared_dir,
    run_concurrently,
)
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import Table
from tests.support import make_df, march, collect_tuples

SCHEMA = columns(key=INT, at=UTC_TIME)
UNPARTITIONED_TABLE = Table("plain", SCHEMA, ("key",))
DAILY_PARTITIONED_TABLE = Table("daily", SCHEMA, ("key",), by_day_of="at")
parametrize_tables = pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, DAILY_PARTITIONED_TABLE],
    ids=lambda table: table.name,
)


@pytest.fixture
def rows(spark):
    return lambda *keys, day=None: make_df(
        spark, SCHEMA, [(key, march(day or key)) for key in keys]
    )


def read_keys(warehouse, table):
    return [key for (key,) in collect_tuples(warehouse.read(table), "key")]


@parametrize_tables
def test_replace_overwrites_table_even_with_empty_dataframe(warehouse, rows, table):
    assert not warehouse.exists(table) and read_keys(warehouse, table) == []
    assert warehouse.replace(table, rows(1, 2)) == 2
    snapshot_df = warehouse.read(table)
    assert warehouse.replace(table, rows()) == 0
    assert warehouse.exists(table) and read_keys(warehouse, table) == []
    assert snapshot_df.count() == 2


@parametrize_tables
def test_failed_write_raises_and_leaves_table_unchanged(warehouse, rows, table):
    warehouse.replace(table, rows(1))
    failing_df = (
        rows(2, 3).repartition(2).withColumn("key", F.raise_error(F.lit("disk full")))
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        warehouse.replace(table, failing_df)
    assert read_keys(warehouse, table) == [1]
    warehouse.replace(table, rows(4))
    assert read_keys(warehouse, table) == [4]


def test_read_ignores_files_without_success_marker(warehouse, rows):
    warehouse.replace(UNPARTITIONED_TABLE, rows(1))
    uncommitted_path = warehouse.path("plain/000002-all")
    writer = rows(2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(uncommitted_path)
    assert read_keys(
        Warehouse(warehouse.spark, warehouse.root), UNPARTITIONED_TABLE
    ) == [1]
    assert warehouse.unused_paths(UNPARTITIONED_TABLE) == [uncommitted_path]


def test_read_sees_new_commits_from_another_writer(warehouse, rows):
    warehouse.replace(DAILY_PARTITIONED_TABLE, rows(1))
    assert read_keys(warehouse, DAILY_PARTITIONED_TABLE) == [1]
    Warehouse(warehouse.spark, warehouse.root).replace_days(
        DAILY_PARTITIONED_TABLE, rows(2, 3, day=1)
    )
    assert read_keys(warehouse, DAILY_PARTITIONED_TABLE) == [2, 3]


def test_append_is_idempotent_only_with_batch_id(warehouse, rows):
    for batch_id in ("a", "a", 0, None, None):
        assert warehouse.append(UNPARTITIONED_TABLE, rows(1), batch_id) == 1
    assert read_keys(warehouse, UNPARTITIONED_TABLE) == [1] * 4
    assert warehouse.read(UNPARTITIONED_TABLE, ["0"]).count() == 1
    with pytest.raises(ValueError):
        warehouse.append(UNPARTITIONED_TABLE, rows(1), "../elsewhere")


@parametrize_tables
def test_replace_keys_updates_inserts_and_deletes_rows(warehouse, rows, table):
    warehouse.replace(table, rows(1, 2, 3))
    warehouse.replace_keys(table, rows(2, 4, day=9), keys=rows(1, 2))
    assert collect_tuples(warehouse.read(table)) == [
        (2, march(9)),
        (3, march(3)),
        (4, march(9)),
    ]


def test_unaffected_partitions_are_not_rewritten(warehouse, rows):
    warehouse.replace(DAILY_PARTITIONED_TABLE, rows(1, 2, 3))
    warehouse.replace_keys(DAILY_PARTITIONED_TABLE, rows(2), keys=rows(2))
    commit_by_partition = {
        Path(file).parent.name: Path(file).parents[1].name
        for file in warehouse.read(DAILY_PARTITIONED_TABLE).inputFiles()
    }
    assert [commit_by_partition[f"day=2024-03-0{day}"] for day in (1, 2, 3)] == [
        "000001-all",
        "000002-adds",
        "000001-all",
    ]


def test_partition_overwrite_and_compaction_leave_old_paths_unused(warehouse, rows):
    warehouse.replace(DAILY_PARTITIONED_TABLE, rows(1, 2))
    warehouse.replace_days(DAILY_PARTITIONED_TABLE, rows(2))
    warehouse.replace_days(DAILY_PARTITIONED_TABLE, rows(2))
    superseded_paths = ["daily/000001-all/day=2024-03-02", "daily/000002-days"]
    assert warehouse.unused_paths(DAILY_PARTITIONED_TABLE) == list(
        map(warehouse.path, superseded_paths)
    )
    assert warehouse.compact(DAILY_PARTITIONED_TABLE) == 2
    assert len(warehouse.unused_paths(DAILY_PARTITIONED_TABLE)) == 3


def test_fragmented_partition_is_compacted_once_inactive(warehouse, rows):
    def get_commit_dirs(day):
        return {
            Path(file).parts[-3]
            for file in warehouse.read(DAILY_PARTITIONED_TABLE, [day]).inputFiles()
        }

    for key in (1, 2, 3):
        warehouse.add_to_days(DAILY_PARTITIONED_TABLE, rows(key, day=1))
        warehouse.compact_quiet_days(DAILY_PARTITIONED_TABLE, max_folders=2)
    assert len(get_commit_dirs("2024-03-01")) == 3

    warehouse.add_to_days(DAILY_PARTITIONED_TABLE, rows(4, day=2), note="fourth")
    warehouse.compact_quiet_days(DAILY_PARTITIONED_TABLE, max_folders=2)
    assert get_commit_dirs("2024-03-01") == {"000005-adds"}
    assert get_commit_dirs("2024-03-02") == {"000004-adds"}
    assert (
        read_keys(warehouse, DAILY_PARTITIONED_TABLE) == [1, 2, 3, 4]
        and warehouse.last_note(DAILY_PARTITIONED_TABLE) == "fourth"
    )


def test_folder_lists_names_with_special_characters_and_reports_usage(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    names = ["a, b", "c%20d", "day=é"]
    assert folder.names() == [] and folder.names("absent") == []
    for name in names:
        (tmp_path / name).write_bytes(b"12")
    assert folder.names() == names and folder.usage() == (3, 6)


def test_partitions_are_appended_and_truncated_and_release_deletes_only_own_paths(
    warehouse, rows
):
    Warehouse(warehouse.spark, warehouse.root).replace(
        DAILY_PARTITIONED_TABLE, rows(1, 2)
    )
    warehouse.add_to_days(
        DAILY_PARTITIONED_TABLE, rows(3, day=1).union(rows(4, day=2)), note="second"
    )
    warehouse.add_to_days(DAILY_PARTITIONED_TABLE, rows(), emptied=["2024-03-02"])
    assert len(warehouse.unused_paths(DAILY_PARTITIONED_TABLE)) == 2
    warehouse.release(DAILY_PARTITIONED_TABLE)
    assert warehouse.unused_paths(DAILY_PARTITIONED_TABLE) == [
        warehouse.path("daily/000001-all/day=2024-03-02")
    ]
    reader = Warehouse(warehouse.spark, warehouse.root)
    assert (
        read_keys(reader, DAILY_PARTITIONED_TABLE) == [1, 3]
        and reader.last_note(DAILY_PARTITIONED_TABLE) == "second"
    )


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialized_batch_is_deleted_on_exit(spark, rows):
    with materialized(spark, rows(1)) as batch_df:
        batch_dir = Path(urlparse(batch_df.inputFiles()[0]).path).parent
        assert batch_dir.exists() and batch_df.count() == 1
    assert not batch_dir.exists() and batch_dir.parent.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
