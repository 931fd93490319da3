"""Test model accuracy on held-out rows. The error messages used here are synthetic."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from runledger.analytics.activities import failures
from runledger.models import capacity, predictions, profiles, queries
from runledger.models.causes import group_failures_by_cause
from runledger.models.grouped import GroupedModel
from runledger.schemas import ACTIVITY_FEED, WORKFLOW_FEED
from runledger.warehouse.reports import JOB_METRICS
from runledger.warehouse.tables import ACTIVITY_RUNS, WORKFLOW_RUNS
from tests.brute_force import (
    LandingTables,
    parse_utc_timestamp,
    get_row_key,
    get_latest_records,
)
from tests.support import activity, make_df, make_landing_records, march, collect_tuples

CUTOFF = march(22)


def area_under_roc(scored_rows):
    probabilities = [
        np.array([row.probability for row in scored_rows if row.failed == failed])
        for failed in (True, False)
    ]
    return (np.sign(np.subtract.outer(*probabilities)).mean() + 1) / 2


def log_error(scored_rows, baseline_ms=None):
    return np.mean(
        [
            abs(math.log((baseline_ms or row.predicted_ms) / row.duration_in_ms))
            for row in scored_rows
        ]
    )


def compute_unexplained_variance_ratio(clustered_rows):
    points = np.array(
        [[row.log_runs, row.log_duration, row.failure_rate] for row in clustered_rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row.cluster for row in clustered_rows])
    clusters = (points[labels == label] for label in set(labels))
    return (
        sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)
        / (points**2).sum()
    )


def read_job_metrics(warehouse):
    return dict(collect_tuples(warehouse.read(JOB_METRICS), "metric", "value"))


def get_successful_activity_timings(data_dir):
    """Return (start time, (*key, duration)) for each successful activity."""
    return [
        (start, (*get_row_key(ACTIVITY_RUNS, record), record["duration_in_ms"]))
        for record in get_latest_records(
            ACTIVITY_RUNS, LandingTables(data_dir).feed(ACTIVITY_RUNS)
        )
        if record["status"] == "Succeeded" and (record["duration_in_ms"] or 0) > 0
        if (start := parse_utc_timestamp(record["activity_run_start"]))
    ]


def compute_daily_load(data_dir):
    first_seen_dates = {}
    for record in sorted(
        LandingTables(data_dir).feed(ACTIVITY_RUNS),
        key=lambda record: record["last_updated"],
    ):
        first_seen_dates.setdefault(
            (record["factory_name"], *get_row_key(ACTIVITY_RUNS, record)),
            record["last_updated"].date(),
        )
    return Counter(
        (key[0], day) for key, day in first_seen_dates.items() if None not in key
    )


def make_synthetic_history():
    """Generate runs with one activity each.

    Failure rate and duration vary by workflow, and full loads increase both.
    """
    rng, runs, activities = random.Random(7), [], []
    for i in range(3000):
        workflow = rng.randrange(30)
        is_full_load = rng.random() < 0.3
        start = march(1) + timedelta(days=rng.uniform(0, 30))
        common_fields = {"pipeline_name": f"w{workflow}", "last_updated": start}
        failure_rate = (0.2 if workflow % 3 == 0 else 0.03) * (4 if is_full_load else 1)
        runs.append(
            common_fields
            | {
                "run_id": str(i),
                "run_start": start.isoformat(),
                "parameters": json.dumps(
                    {
                        "mode": "full" if is_full_load else "delta",
                        "day": str(start.date()),
                    }
                ),
                "status": "Failed" if rng.random() < failure_rate else "Succeeded",
            }
        )
        duration = int(
            1000
            * 1.2**workflow
            * (3 if is_full_load else 1)
            * rng.lognormvariate(0, 0.1)
        )
        timing = {"activity_run_start": start.isoformat(), "duration_in_ms": duration}
        activities.append(
            activity(str(i), "a", "Succeeded", start, **timing) | common_fields
        )
    return runs, activities


def test_failure_model_is_accurate_and_persisted_without_label_leakage(
    spark, warehouse
):
    runs, _ = make_synthetic_history()
    scored_df = predictions.predict_failures(
        warehouse,
        make_df(spark, WORKFLOW_FEED.schema, make_landing_records(*runs)),
        CUTOFF,
    )
    auc = area_under_roc(scored_df.collect())
    assert auc > 0.8 and read_job_metrics(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    probabilities = dict(collect_tuples(scored_df, "run_id", "probability"))

    loaded_model = GroupedModel.load(warehouse, predictions.FAILURE_MODEL)
    in_progress_runs = [
        run | {"status": "InProgress"} for run in runs if run["run_id"] in probabilities
    ]
    rescored_df = loaded_model.predict(
        predictions.build_run_examples(
            make_df(
                spark, WORKFLOW_FEED.schema, make_landing_records(*in_progress_runs)
            )
        )
    )
    assert dict(collect_tuples(rescored_df, "run_id", "prediction")) == pytest.approx(
        probabilities
    )

    relabeled_runs = [
        run | {"status": "Failed"} if run["run_id"] in probabilities else run
        for run in runs
    ]
    relabeled_scored_df = predictions.predict_failures(
        warehouse,
        make_df(spark, WORKFLOW_FEED.schema, make_landing_records(*relabeled_runs)),
        CUTOFF,
    )
    assert dict(
        collect_tuples(relabeled_scored_df, "run_id", "probability")
    ) == pytest.approx(probabilities)


def test_duration_model_error_is_near_noise_floor(spark, warehouse):
    runs, activities = make_synthetic_history()
    feed_dfs = (
        make_df(spark, ACTIVITY_FEED.schema, make_landing_records(*activities)),
        make_df(spark, WORKFLOW_FEED.schema, make_landing_records(*runs)),
    )
    error = log_error(
        predictions.predict_durations(warehouse, *feed_dfs, CUTOFF).collect()
    )
    assert error < 0.1 and read_job_metrics(warehouse)["log_error"] == pytest.approx(
        error
    )


def test_failure_model_learns_rare_alphanumeric_parameter_among_noisy_features(
    spark, warehouse
):
    runs, _ = make_synthetic_history()
    for i, run in enumerate(runs):
        tags = {f"tag{n}": f"v{i * (2 * n + 1) % 128}" for n in range(16)}
        run["run_dimensions"] = json.dumps(tags)
    sorted_runs = sorted(runs, key=lambda run: run["run_start"])
    for run in (*sorted_runs[:12], *sorted_runs[-12:]):
        run |= {"parameters": json.dumps({"region": "eu-west-1"}), "status": "Failed"}
    feed_df = make_df(spark, WORKFLOW_FEED.schema, make_landing_records(*runs))
    scored_rows = predictions.predict_failures(warehouse, feed_df, CUTOFF).collect()

    region_run_ids = {run["run_id"] for run in sorted_runs[-12:]}
    region_median, other_median = (
        np.median(
            [
                row.probability
                for row in scored_rows
                if (row.run_id in region_run_ids) == in_region
            ]
        )
        for in_region in (True, False)
    )
    assert region_median > 4 * other_median and area_under_roc(scored_rows) > 0.7


def test_predicts_failure_probability_for_every_held_out_run(spark, data_dir):
    expected = [
        (run["run_id"], run["status"] == "Failed")
        for run in get_latest_records(
            WORKFLOW_RUNS, LandingTables(data_dir).feed(WORKFLOW_RUNS)
        )
        if run["status"] in ("Succeeded", "Failed")
        and (parse_utc_timestamp(run["run_start"]) or march(1)) >= CUTOFF
    ]
    scored_rows = collect_tuples(queries.predict_run_failure(spark, data_dir))
    assert [row[:2] for row in scored_rows] == sorted(expected)
    assert all(0 <= row[2] <= 1 for row in scored_rows)


def test_predicts_duration_for_every_held_out_activity(spark, data_dir):
    scored_rows = collect_tuples(queries.predict_activity_duration(spark, data_dir))
    assert [row[:3] for row in scored_rows] == sorted(
        row
        for start, row in get_successful_activity_timings(data_dir)
        if start >= CUTOFF
    )
    assert all(0 < row[3] < math.inf for row in scored_rows)


def test_forecasts_one_week_for_every_active_factory(spark, data_dir):
    daily_load = compute_daily_load(data_dir)
    active_factories = {
        factory
        for factory, day in daily_load
        if date(2024, 3, 2) <= day <= date(2024, 3, 23)
    }
    forecast_days = [date(2024, 3, day) for day in range(24, 31)]
    forecasts = collect_tuples(queries.forecast_factory_load(spark, data_dir))
    assert [row[:3] for row in forecasts] == sorted(
        (name, day, daily_load[name, day])
        for name in active_factories
        for day in forecast_days
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, warehouse):
    def run_forecast(last_day):
        records = [
            activity(f"r{day}", str(i), None, march(day), factory_name=str(factory))
            for factory in range(60)
            for day in range(2, last_day + 1)
            for i in range(1 if march(day).weekday() >= 5 else 4)
        ]
        feed_df = make_df(spark, ACTIVITY_FEED.schema, make_landing_records(*records))
        return capacity.forecast_load(
            warehouse, feed_df, date(2024, 3, 2), date(2024, 3, 23)
        )

    with_future_data_df = run_forecast(30)
    assert (
        read_job_metrics(warehouse)["error"]
        < 0.6 * read_job_metrics(warehouse)["baseline_error"]
    )
    assert np.allclose(
        collect_tuples(run_forecast(23), "forecast"),
        collect_tuples(with_future_data_df, "forecast"),
    )


def test_assigns_profile_and_cluster_to_every_workflow(spark, data_dir):
    runs_by_workflow = defaultdict(list)
    for run in get_latest_records(
        WORKFLOW_RUNS, LandingTables(data_dir).feed(WORKFLOW_RUNS)
    ):
        name = run["pipeline_name"]
        duration = run["duration_in_ms"]
        if (
            run["status"] in ("Succeeded", "Failed")
            and None not in (name, duration)
            and duration >= 0
        ):
            runs_by_workflow[run["factory_name"], name].append(
                (math.log1p(duration), run["status"] == "Failed")
            )
    clustered_rows = queries.cluster_workflow_profiles(spark, data_dir).collect()
    assert len(clustered_rows) == len(runs_by_workflow)
    for factory, name, *profile, cluster in clustered_rows:
        assert profile == pytest.approx(
            [
                math.log(len(runs_by_workflow[factory, name])),
                *np.mean(runs_by_workflow[factory, name], 0),
            ]
        )
        assert cluster in range(6)


@pytest.mark.parametrize("durations, sizes", [([5], [1]), ([5, 5, 900], [1, 2])])
def test_clustering_handles_fewer_profiles_than_clusters(
    spark, warehouse, durations, sizes
):
    runs = [
        {
            "run_id": str(i),
            "pipeline_name": str(i),
            "status": "Failed",
            "duration_in_ms": duration_ms,
            "last_updated": march(1),
        }
        for i, duration_ms in enumerate(durations)
    ]
    profiles.cluster_workflows(
        warehouse,
        make_df(spark, WORKFLOW_FEED.schema, make_landing_records(*runs)),
        attempts=1,
    )
    assert collect_tuples(warehouse.read(profiles.CLUSTER_CENTRES), "workflows") == [
        (size,) for size in sizes
    ]


def test_accuracy_on_largest_sample(spark, samples):
    sample_dir = str(samples / "sf0.1")
    assert (
        area_under_roc(queries.predict_run_failure(spark, sample_dir).collect()) >= 0.65
    )
    assert (
        compute_unexplained_variance_ratio(
            queries.cluster_workflow_profiles(spark, sample_dir).collect()
        )
        <= 0.4
    )

    median_ms = np.median(
        [
            row[2]
            for start, row in get_successful_activity_timings(sample_dir)
            if start < CUTOFF
        ]
    )
    scored_rows = queries.predict_activity_duration(spark, sample_dir).collect()
    assert log_error(scored_rows) <= 0.6 * log_error(scored_rows, median_ms)

    daily_load = compute_daily_load(sample_dir)
    forecasts = queries.forecast_factory_load(spark, sample_dir).collect()
    mean_loads = {
        factory: np.mean(
            [daily_load[factory, date(2024, 3, day)] for day in range(2, 24)]
        )
        for factory, _ in daily_load
    }
    baseline_error = sum(
        abs(mean_loads[row.factory_name] - row.actual) for row in forecasts
    )
    assert (
        sum(abs(row.forecast - row.actual) for row in forecasts)
        <= 1.05 * baseline_error
    )


def test_groups_messages_without_error_code_by_cause(spark):
    causes = [
        {
            ("E1", "Invalid value in column 'a', row 7"): "code",
            ("E1", "Ungültiger Wert in Spalte 'b', Zeile 9"): "code",
            ("E1", "12 行目の値を変換できません"): "code",
            (None, "Zeile 4: Wert ungültiger Art"): "vocabulary",
            ("", "値を変換できません"): "vocabulary",
        },
        {
            ("E2", "No answer from 'x' after 30 ms"): "code",
            ("E2", "Service 'y' gave no answer in time"): "code",
            (None, "Still no answer from service 'z'"): "vocabulary",
            ("E2", None): "code",
        },
        {
            (None, f"Disk quota exceeded on {location}"): "wording"
            for location in ("scratch", "home", "home volume")
        },
        {(None, "Lost in space"): "alone"},
        {(None, None): "alone"},
    ]
    errors = [
        (cause_id, *error)
        for cause_id, cause_errors in enumerate(causes)
        for error in cause_errors.items()
    ]
    records = [
        activity(
            "r",
            str(i),
            "Failed",
            march(1, i),
            error=json.dumps({"errorCode": code, "message": message}),
        )
        for i, (_, (code, message), _) in enumerate(errors)
    ]
    grouped_df = group_failures_by_cause(
        failures(make_df(spark, ACTIVITY_FEED.schema, make_landing_records(*records)))
    )
    actual = collect_tuples(grouped_df, "first_seen", "cause", "evidence")
    assert [evidence for *_, evidence in actual] == [
        evidence for *_, evidence in errors
    ]
    assert (
        len({(row[1], error[0]) for row, error in zip(actual, errors)})
        == len({row[1] for row in actual})
        == len(causes)
    )


def test_every_failure_has_exactly_one_cause(spark, data_dir):
    failed_activities = [
        row
        for row in get_latest_records(
            ACTIVITY_RUNS, LandingTables(data_dir).feed(ACTIVITY_RUNS)
        )
        if row["status"] == "Failed"
    ]
    rows = queries.group_error_causes(spark, data_dir).collect()
    assert (
        sum(row.failures for row in rows)
        == sum({row.cause: row.cause_failures for row in rows}.values())
        == len(failed_activities)
    )


def test_long_messages_are_compared_without_truncation(spark):
    prefix = " ".join(map("".join, product("abcdefghijkl", repeat=4)))
    errors = [
        json.dumps({"message": f"{prefix} {suffix}"})
        for suffix in ("one", "two", "quite other")
    ]
    records = [
        activity("r", str(i), "Failed", march(1, i), error=error)
        for i, error in enumerate(errors)
    ]
    grouped_df = group_failures_by_cause(
        failures(make_df(spark, ACTIVITY_FEED.schema, make_landing_records(*records)))
    )
    sizes = [
        size for _, size in collect_tuples(grouped_df, "first_seen", "cause_failures")
    ]
    assert sizes == [2, 2, 1]
