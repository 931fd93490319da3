"""Call trees and root cause analysis for parent and child runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes, payloads
from runledger.functions.basics import alias_all
from runledger.operators.graphs import chain_ends
from runledger.operators.joins import lookup
from runledger.schemas import EXECUTE_PIPELINE_ACTIVITY_TYPE, CONTAINER_ACTIVITY_TYPES
from runledger.session import materialize
from runledger.sources.feeds import get_latest_activity_runs, get_latest_workflow_runs


def _resolve_run_chains(runs: DataFrame) -> DataFrame:
    """Follow ``next_run_id`` from each run to the terminal run of its chain.

    Adds ``last_run_id`` and ``hops``, both null if the chain enters a cycle. A ``next_run_id``
    with no match in ``runs`` is set to null.
    """
    edges = runs.select(*alias_all(source="run_id", target="next_run_id"))
    edges = materialize(
        edges.join(runs, F.col("target") == F.col("run_id"), "left_semi")
    )
    terminal_runs = chain_ends(edges).toDF("run_id", "last_run_id", "hops")
    resolved_edges = edges.toDF("run_id", "next_run_id").join(
        terminal_runs, "run_id", "left"
    )
    is_terminal = F.isnull("next_run_id")
    return (
        runs.select("run_id")
        .join(resolved_edges, "run_id", "left")
        .withColumn(
            "last_run_id",
            F.when(is_terminal, F.col("run_id")).otherwise(F.col("last_run_id")),
        )
        .withColumn("hops", F.when(is_terminal, 0).otherwise(F.col("hops")).cast("int"))
    )


def build_call_tree(workflow_feed: DataFrame) -> DataFrame:
    """Return each run with its parent run, root run, depth and call tree size.

    Root, depth and size are null if the run's ancestors contain a cycle.
    """
    parent_run_id = payloads.text_at(
        payloads.parse_json_value("invoked_by"), "pipelineRunId"
    )
    runs = materialize(
        get_latest_workflow_runs(workflow_feed, next_run_id=parent_run_id).select(
            "run_id", "next_run_id"
        )
    )
    runs_with_root = materialize(
        _resolve_run_chains(runs).toDF(
            "run_id", "parent_run_id", "root_run_id", "depth"
        )
    )
    tree_sizes = (
        runs_with_root.dropna(subset="root_run_id")
        .groupBy("root_run_id")
        .agg(F.count("*").alias("tree_runs"))
    )
    return lookup(runs_with_root, tree_sizes, ["root_run_id"])


def find_root_causes(workflow_feed: DataFrame, activity_feed: DataFrame) -> DataFrame:
    """Find the root cause activity of each failed run, at any call depth.

    The search starts at the run's first failed non-container activity. If that activity invoked a
    child run that has such a failure of its own, the search continues in the child run.
    """
    child_run_id = payloads.text_at(
        payloads.parse_json_value("output"), "pipelineRunId"
    )
    candidate = F.struct(
        "last_updated",
        *alias_all(
            cause_activity_run_id="activity_run_id",
            cause_activity_name="activity_name",
            error_code=payloads.text_at(
                payloads.parse_json_value("error"), "errorCode"
            ),
            next_run_id=F.when(
                F.col("activity_type") == EXECUTE_PIPELINE_ACTIVITY_TYPE, child_run_id
            ),
        ),
    )
    is_candidate = outcomes.failed() & outcomes.activity_type_not_in(
        *CONTAINER_ACTIVITY_TYPES
    )
    first_failures = materialize(
        get_latest_activity_runs(activity_feed, suspect=F.when(is_candidate, candidate))
        .where(F.isnotnull("suspect"))
        .groupBy(F.col("pipeline_run_id").alias("run_id"))
        .agg(F.min("suspect").alias("culprit"))
        .select("run_id", "culprit.*")
    )
    cause_cols = (
        "cause_run_id",
        "cause_activity_run_id",
        "cause_activity_name",
        "error_code",
    )
    failed_runs = (
        get_latest_workflow_runs(workflow_feed, "status")
        .where(outcomes.failed())
        .join(
            _resolve_run_chains(first_failures).withColumnRenamed(
                "last_run_id", "cause_run_id"
            ),
            "run_id",
            "left",
        )
    )
    causes = first_failures.withColumnRenamed("run_id", "cause_run_id").select(
        *cause_cols
    )
    return lookup(failed_runs, causes, ["cause_run_id"]).select(
        "run_id", *cause_cols, "hops"
    )
