"""Test physical plan properties that don't affect results but matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from runledger.analytics import queries as analytics
from runledger.operators.rows import conform_to_schema
from runledger.plans import queries as loads
from runledger.plans import steps
from runledger.sources.landing import LandingZone
from runledger.sources.listings import flatten_pages, is_resource
from runledger.warehouse.tables import ACTIVITY_RUNS, WORKFLOW_RUNS
from tests.support import get_executed_plan


@pytest.fixture
def folder(samples, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )
    return str(samples / "sf0.001")


def test_time_window_filter_is_pushed_down_to_scan(spark, folder):
    plan = get_executed_plan(steps.activities_for_runs(spark, folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(last_updated.*LessThanOrEqual\(last_updated",
        plan,
    )


def test_pending_runs_prunes_payload_columns_and_uses_top_k_sort(spark, folder):
    plan = get_executed_plan(loads.pending_runs(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "run_id:string,etl_update_ts:timestamp_ntz",
        "pipeline_run_id:string,status:string",
    }


def test_flatten_pages_parses_once_without_shuffle_or_python_udf(spark, folder):
    plan = get_executed_plan(
        flatten_pages(LandingZone(spark, folder).pages()).where(is_resource())
    )
    assert plan.count("$[0]") == 1
    assert not re.search("Exchange|Python", plan)


def test_payload_is_parsed_once_and_not_shuffled(spark, folder):
    plan = get_executed_plan(analytics.copy_throughput(spark, folder))
    after_shuffle, _, before_shuffle = plan.rpartition(
        "Exchange hashpartitioning(pipeline_run_id"
    )
    assert before_shuffle.count("parseJson") == 1 and "partial_max_by" in before_shuffle
    assert "output#" not in after_shuffle


def test_rank_limit_is_applied_before_shuffle(spark, folder):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(analytics.slowest_activities(spark, folder)),
    )


def test_run_with_many_activities_triggers_skew_join(spark, tmp_path, configure):
    row_id = F.col("id")
    activity_run_id = F.md5(F.col("id").cast("string"))
    runs_df = spark.range(3000).select(row_id.alias("run_id"))
    activities_df = spark.range(60_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 2000).alias("pipeline_run_id"),
        activity_run_id.alias("activity_run_id"),
        F.lit("InProgress").alias("status"),
    )
    for table, df in ((WORKFLOW_RUNS, runs_df), (ACTIVITY_RUNS, activities_df)):
        conform_to_schema(df, table.text_schema).write.parquet(
            f"{tmp_path}/stored_{table.name}.parquet"
        )
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    for query in (steps.runs_with_activities, steps.filter_pending):
        assert "skew=true" in get_executed_plan(query(spark, str(tmp_path)))
