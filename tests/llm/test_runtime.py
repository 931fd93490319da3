"""Test when an input table is repartitioned to use all cores."""

import pytest

from runledger.llm import runtime
from tests.support import collect_tuples


@pytest.mark.parametrize(
    ("least_bytes", "row_group_bytes", "is_dealt_out"),
    [(100, 1 << 20, True), (1 << 20, 1 << 20, False), (100, 1, False)],
    ids=["one lump", "tiny", "large"],
)
def test_repartitions_only_tables_that_would_leave_cores_idle(
    spark, tmp_path, monkeypatch, least_bytes, row_group_bytes, is_dealt_out
):
    monkeypatch.setattr(runtime, "SLICE_BYTES", least_bytes)
    monkeypatch.setattr(runtime, "_ROW_GROUP_BYTES", row_group_bytes)
    source_df = spark.range(1000)
    path = str(tmp_path / "numbers.parquet")
    source_df.toPandas().to_parquet(path)
    result = runtime.read_with_min_parallelism(spark, path)
    expected_partitions = spark.sparkContext.defaultParallelism if is_dealt_out else 1
    assert result.rdd.getNumPartitions() == expected_partitions and collect_tuples(
        result
    ) == collect_tuples(source_df)
