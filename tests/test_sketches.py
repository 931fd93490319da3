"""Test that the approximate queries stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from runledger.analytics import queries
from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.rows import conform_to_schema
from runledger.schemas import ACTIVITY_FEED
from runledger.warehouse.tables import ACTIVITY_RUNS
from tests.brute_force import LandingTables, get_latest_records
from tests.support import march


def check_quantiles(spark, folder, records):
    durations_by_group = defaultdict(list)
    for record in get_latest_records(ACTIVITY_RUNS, records):
        duration = record["duration_in_ms"]
        if record["status"] == "Succeeded" and duration is not None and duration >= 0:
            for period in ("all", str(record["last_updated"].date())):
                durations_by_group[record["activity_type"], period].append(duration)
    rows = queries.approx_duration_quantiles(spark, folder).collect()
    assert len(rows) == len(durations_by_group)
    for activity_type, period, size, *estimates in rows:
        durations = sorted(durations_by_group[activity_type, period])
        assert size == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            assert (
                durations[min_rank - 1]
                <= estimate
                <= durations[math.ceil((quantile + 0.005) * size) - 1]
            )


def check_distinct_counts(spark, folder, records):
    daily_counts = Counter()
    runs_by_day = defaultdict(set)
    workflows_by_day = defaultdict(set)
    for record in records:
        day = record["last_updated"].date()
        daily_counts[day] += 1
        runs_by_day[day] |= {record["pipeline_run_id"]} - {None}
        if record["pipeline_name"] is not None:
            workflows_by_day[day].add((record["factory_name"], record["pipeline_name"]))
    rows = queries.approx_distinct_runs(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_counts.items())
    for day, _, *estimates in rows:
        trailing_week = [day - timedelta(days=offset) for offset in range(7)]
        exact_sets = [
            set().union(*(keys_by_day[window_day] for window_day in window_days))
            for window_days in ([day], trailing_week)
            for keys_by_day in (runs_by_day, workflows_by_day)
        ]
        for estimate, exact_count in zip(estimates, map(len, exact_sets), strict=True):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def check_heavy_runs(spark, folder, records):
    keys = [
        (record["last_updated"].date(), record["pipeline_run_id"]) for record in records
    ]
    exact_counts = Counter(key for key in keys if key[1] is not None)
    daily_counts = Counter(day for day, _ in exact_counts.elements())
    rows = queries.approx_heavy_runs(spark, folder).collect()
    assert {row[:2] for row in rows} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_counts[key[0]]
    }
    for day, run_id, estimate, daily_count in rows:
        assert (
            daily_count == daily_counts[day]
            and exact_counts[day, run_id] >= 0.005 * daily_count
        )
        assert abs(estimate - exact_counts[day, run_id]) <= 0.005 * daily_count


parametrize_checks = pytest.mark.parametrize(
    "check", [check_quantiles, check_distinct_counts, check_heavy_runs]
)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write a high-cardinality feed with far more runs per day than a sketch has counters.

    Individual runs account for varying shares of the records, up to 5%.
    """
    hash_bucket = F.pmod(F.hash("id"), F.lit(10_000))
    folder = str(tmp_path_factory.mktemp("crowded"))
    feed_df = spark.range(90_000, numPartitions=8).select(
        *alias_all(
            record_id="id",
            pipeline_run_id=F.when(
                hash_bucket < 3000, -F.floor(F.sqrt(hash_bucket / 20))
            ).otherwise(F.col("id")),
            activity_run_id="id",
            factory_name=F.col("id") % 300,
            pipeline_name=hash_bucket % 70,
            status=F.lit("Succeeded"),
            duration_in_ms=hash_bucket * hash_bucket,
            last_updated=F.timestamp_add(
                "DAY", F.col("id") % 3 * 4, times.timestamp_lit(march(1))
            ),
        )
    )
    conform_to_schema(feed_df, ACTIVITY_FEED.schema).write.parquet(
        f"{folder}/{ACTIVITY_FEED.name}.parquet"
    )
    return folder, LandingTables(folder).feed(ACTIVITY_RUNS)


@parametrize_checks
def test_error_bounds_on_landing_data(spark, data_dir, check):
    check(spark, data_dir, LandingTables(data_dir).feed(ACTIVITY_RUNS))


@parametrize_checks
def test_error_bounds_when_sketch_capacity_is_exceeded(spark, crowded, check):
    check(spark, *crowded)
