"""Predict run failures and activity durations from features available at start time."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.analytics.runs import format_parameter_value
from runledger.functions import outcomes, payloads, times
from runledger.functions.basics import alias_all, coalesce_empty_array
from runledger.models.grouped import LabelFamily, GroupedModel
from runledger.operators.joins import lookup
from runledger.schemas import ACTIVITY_KEY, ACTIVITY_FEED, WORKFLOW_KEY
from runledger.session import materialize
from runledger.sources.feeds import get_latest_activity_runs, get_latest_workflow_runs
from runledger.warehouse.reports import record_metrics
from runledger.warehouse.store import Warehouse

# Names under which the models and their evaluation metrics are stored in the warehouse.
FAILURE_MODEL = "run_failure"
DURATION_MODEL = "activity_duration"

FAILURE_FAMILY = LabelFamily(
    "binomial", lambda p: F.log(p) - F.log1p(-p), prior=0.5, evidence=3
)
LOG_DURATION_FAMILY = LabelFamily(
    "gaussian", lambda mean: mean, prior=math.log(60_000), evidence=0.2
)

# The type comes first so that an unseen activity falls back to the mean offset for its type.
_TYPED_ACTIVITY_KEY = ("activity_type", *ACTIVITY_KEY)


def _key_value_features(json_col: str) -> Column:
    """Convert a JSON object to an array of ``key=value`` strings."""

    def format_entry(entry: Column) -> Column:
        return F.concat(
            entry["key"], F.lit("="), format_parameter_value(entry["value"])
        )

    entries = F.map_entries(payloads.parse_json_value(json_col, "map<string, variant>"))
    return coalesce_empty_array(F.array_compact(F.transform(entries, format_entry)))


def _weekend_or_weekday() -> Column:
    return F.when(F.weekday(times.date_of("started_at")) >= 5, "weekend").otherwise(
        "weekday"
    )


def build_run_examples(workflow_feed: DataFrame) -> DataFrame:
    """Build one example per started run, with its features in ``traits``.

    ``label`` is 1 for failed runs, 0 for successful runs and null otherwise.
    """
    invoker_type = payloads.text_at(
        payloads.parse_json_value("invoked_by"), "invokedByType"
    )
    features = F.concat(
        F.array(
            F.concat_ws("=", F.lit("invoked by"), invoker_type), _weekend_or_weekday()
        ),
        _key_value_features("parameters"),
        _key_value_features("run_dimensions"),
    )
    input_cols = ("status", "parameters", "run_dimensions", "invoked_by")
    label = F.when(outcomes.is_finished(), outcomes.failed().cast("double"))
    return (
        get_latest_workflow_runs(
            workflow_feed,
            *WORKFLOW_KEY,
            *input_cols,
            started_at=times.parse("run_start"),
        )
        .where(F.isnotnull("started_at"))
        .select(
            "run_id",
            *WORKFLOW_KEY,
            "started_at",
            *alias_all(traits=features, label=label),
        )
    )


def build_activity_examples(
    activity_feed: DataFrame, workflow_feed: DataFrame
) -> DataFrame:
    """Build one example per started activity, with its features in ``traits``.

    ``label`` is the log duration of successful activities and null otherwise. Every feature is
    crossed with the activity type: a full load slows down a copy activity but not a wait activity.
    """
    runs = get_latest_workflow_runs(
        workflow_feed, settings=_key_value_features("parameters")
    ).select(F.col("run_id").alias("pipeline_run_id"), "settings")
    activities = get_latest_activity_runs(
        activity_feed,
        *_TYPED_ACTIVITY_KEY,
        "status",
        "duration_in_ms",
        started_at=times.parse("activity_run_start"),
    )
    base_features = F.concat(
        F.array(F.lit("always"), _weekend_or_weekday()),
        coalesce_empty_array("settings"),
    )
    features = F.transform(
        base_features, lambda feature: F.concat_ws(": ", "activity_type", feature)
    )
    label = F.when(outcomes.is_succeeded(), F.log("duration_in_ms"))
    return lookup(
        activities.where(F.isnotnull("started_at")), runs, ["pipeline_run_id"]
    ).select(
        *ACTIVITY_FEED.key,
        *_TYPED_ACTIVITY_KEY,
        "started_at",
        "duration_in_ms",
        *alias_all(traits=features, label=label),
    )


def _train_test_split(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    labelled_df = materialize(examples.where(F.isnotnull("label")))
    is_train = F.col("started_at") < times.timestamp_lit(cutoff)
    return labelled_df.where(is_train), labelled_df.where(~is_train)


def predict_failures(
    warehouse: Warehouse, workflow_feed: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on finished runs that started before ``cutoff`` and score the later ones.

    Saves the model so that it can score any output of :func:`build_run_examples`, and records its
    evaluation metrics in ``job_metrics``.
    """
    train_df, test_df = _train_test_split(build_run_examples(workflow_feed), cutoff)
    GroupedModel.fit(train_df, WORKFLOW_KEY, FAILURE_FAMILY).save(
        warehouse, FAILURE_MODEL
    )
    model = GroupedModel.load(warehouse, FAILURE_MODEL)
    scored_df = materialize(
        model.predict(test_df).select("run_id", "label", "prediction")
    )

    error = F.col("prediction") - F.col("label")
    metric_aggs = alias_all(
        scored=F.count("*"), failure_rate=F.avg("label"), brier_score=F.avg(error**2)
    )
    metrics = scored_df.agg(*metric_aggs).first().asDict()
    if metrics["failure_rate"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
        metrics["area_under_roc"] = evaluator.evaluate(scored_df)
    record_metrics(warehouse, FAILURE_MODEL, **metrics)
    return scored_df.select(
        "run_id", *alias_all(failed=F.col("label") == 1, probability="prediction")
    )


def predict_durations(
    warehouse: Warehouse,
    activity_feed: DataFrame,
    workflow_feed: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Train on successful activities that started before ``cutoff`` and score the later ones.

    Saves the model so that it can score any output of :func:`build_activity_examples`. Records the
    mean absolute log error of the model and of a median baseline in ``job_metrics``.
    """
    train_df, test_df = _train_test_split(
        build_activity_examples(activity_feed, workflow_feed), cutoff
    )
    GroupedModel.fit(train_df, _TYPED_ACTIVITY_KEY, LOG_DURATION_FAMILY).save(
        warehouse, DURATION_MODEL
    )
    model = GroupedModel.load(warehouse, DURATION_MODEL)
    output_cols = (*ACTIVITY_FEED.key, "duration_in_ms")
    scored_df = materialize(
        model.predict(test_df).select(*output_cols, "label", "prediction")
    )

    median = train_df.agg(F.percentile_approx("label", 0.5)).first()[0]
    estimates = {"log_error": F.col("prediction"), "baseline_log_error": F.lit(median)}
    error_aggs = {
        name: F.avg(F.abs(estimate - F.col("label")))
        for name, estimate in estimates.items()
    }
    metrics = (
        scored_df.agg(*alias_all(scored=F.count("*"), **error_aggs)).first().asDict()
    )
    record_metrics(warehouse, DURATION_MODEL, **metrics)
    return scored_df.select(*output_cols, F.exp("prediction").alias("predicted_ms"))
