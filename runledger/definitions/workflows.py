"""Extract activities and their dependencies from workflow definitions.

Each array here comes from a single definition, so its size is bounded by the listing page size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes, payloads
from runledger.functions.basics import (
    bind,
    flat_map,
    alias_all,
    coalesce_empty_array,
    coalesce_zero,
    make_struct,
)
from runledger.functions.trees import traverse_breadth_first
from runledger.operators.joins import lookup
from runledger.schemas import WORKFLOW_KEY
from runledger.sources.feeds import get_latest_activity_runs, get_latest_workflow_runs


def flatten_activities(properties: Column) -> Column:
    """Flatten nested activities into an array of ``(path, parent_name, activity)`` structs."""

    def to_nodes(
        activities: Column, parent_path: Column, parent_name: Column
    ) -> Column:
        def make_node(activity: Column, index: Column) -> Column:
            path = F.concat_ws(".", parent_path, (index + 1).cast("string"))
            return make_struct(path=path, parent_name=parent_name, activity=activity)

        return F.filter(
            F.transform(activities, make_node),
            lambda node: payloads.is_object(node["activity"]),
        )

    def get_children(node: Column) -> Column:
        container = node["activity"]
        activities = payloads.array_at(container, "typeProperties.activities")
        return to_nodes(activities, node["path"], payloads.text_at(container, "name"))

    null_string = F.lit(None).cast("string")
    roots = to_nodes(
        payloads.array_at(properties, "activities"), null_string, null_string
    )
    # A child activity is nested three JSON levels deeper than its container.
    max_depth = (payloads.depth(F.to_json(properties)) / 3).cast("int")
    return traverse_breadth_first(coalesce_empty_array(roots), get_children, max_depth)


def explode_activities(workflows: DataFrame) -> DataFrame:
    """Return one row per workflow activity, with the fields of :func:`flatten_activities`."""
    activities = F.inline(flatten_activities(F.col("properties")))
    return workflows.select(
        "factory_name", F.col("name").alias("pipeline_name"), activities
    )


def called_workflow_name(activity: Column) -> Column:
    return payloads.text_at(activity, "typeProperties.pipeline.referenceName")


def build_activity_catalog(workflows: DataFrame) -> DataFrame:
    """Return one catalog row per activity. Path ``3.1`` is the third activity's first child."""
    activity = F.col("activity")
    return explode_activities(workflows).select(
        *WORKFLOW_KEY,
        "path",
        *alias_all(
            activity_name=payloads.text_at(activity, "name"),
            activity_type=payloads.text_at(activity, "type"),
            parent_name="parent_name",
            retry=payloads.integer_at(activity, "policy.retry"),
            called_workflow=called_workflow_name(activity),
            depends_on=payloads.names_at(activity, "dependsOn", "activity"),
        ),
    )


def _build_dependency_map(properties: Column) -> Column:
    """Map each top-level activity name to the top-level activities it depends on."""

    def parse_activity(activity: Column) -> Column:
        deps = payloads.names_at(activity, "dependsOn", "activity")
        return make_struct(name=payloads.text_at(activity, "name"), needs=deps)

    def group_by_name(activities: Column) -> Column:
        def get_deps(name: Column, names: Column) -> Column:
            deps = flat_map(
                activities, lambda step: F.when(step["name"] == name, step["needs"])
            )
            return F.filter(deps, lambda dep: F.array_contains(names, dep))

        return bind(
            F.array_distinct(F.array_compact(activities["name"])),
            lambda names: F.map_from_arrays(
                names, F.transform(names, lambda name: get_deps(name, names))
            ),
        )

    return bind(
        F.transform(payloads.array_at(properties, "activities"), parse_activity),
        group_by_name,
    )


def _topological_sort(dependencies: Column) -> Column:
    """Return step names in dependency order, omitting steps in or downstream of a cycle."""

    def append_ready_steps(state: Column, _: Column) -> Column:
        pending = state["waiting"]

        def next_state(ready: Column) -> Column:
            blocked = F.map_filter(pending, lambda _, unmet: F.size(unmet) > 0)
            still_pending = F.transform_values(
                blocked, lambda _, unmet: F.array_except(unmet, ready)
            )
            return make_struct(
                placed=F.concat(state["placed"], ready), waiting=still_pending
            )

        return bind(
            F.map_keys(F.map_filter(pending, lambda _, unmet: F.size(unmet) == 0)),
            next_state,
        )

    initial_state = make_struct(
        placed=F.array().cast("array<string>"), waiting=dependencies
    )
    return F.aggregate(F.map_keys(dependencies), initial_state, append_ready_steps)[
        "placed"
    ]


def _get_ordered_steps(workflows: DataFrame) -> DataFrame:
    """Return one row per top-level step, with its ``position`` in topological order.

    ``needs`` holds the positions of its dependencies. A step blocked by a cycle has position 0.
    """
    order = F.col("order")

    def make_step(entry: Column) -> Column:
        return make_struct(
            activity_name=entry["key"],
            position=F.array_position(order, entry["key"]),
            needs=F.transform(
                entry["value"], lambda dep: F.array_position(order, dep).cast("int")
            ),
        )

    return (
        workflows.withColumn("steps", _build_dependency_map(F.col("properties")))
        .withColumn("order", _topological_sort(F.col("steps")))
        .select(
            "factory_name",
            F.col("name").alias("pipeline_name"),
            F.inline(F.transform(F.map_entries("steps"), make_step)),
        )
    )


def compute_critical_paths(
    workflows: DataFrame, workflow_feed: DataFrame, activity_feed: DataFrame
) -> DataFrame:
    """Compute the total and critical path durations of each successful run's top-level steps.

    The critical path is a lower bound on the run's duration, regardless of parallelism. It is null
    if the workflow's dependencies contain a cycle. Steps are sorted once per workflow, then a
    single fold per run computes each step's earliest finish time.
    """
    durations = (
        get_latest_activity_runs(activity_feed, "activity_name", "duration_in_ms")
        .groupBy(F.col("pipeline_run_id").alias("run_id"), "activity_name")
        .agg(F.sum(outcomes.non_negative_duration()).alias("weight"))
    )
    runs = get_latest_workflow_runs(workflow_feed, *WORKFLOW_KEY, "status").where(
        outcomes.is_succeeded()
    )

    def append_finish_time(acc: Column, step: Column) -> Column:
        start = F.array_max(
            F.transform(step["needs"], lambda dep: F.element_at(acc, dep))
        )
        return F.concat(acc, F.array(coalesce_zero(start) + step["weight"]))

    finish_times = F.aggregate(
        F.sort_array("steps"), F.array().cast("array<bigint>"), append_finish_time
    )
    return (
        lookup(runs, _get_ordered_steps(workflows), WORKFLOW_KEY, "inner")
        .join(durations, ["run_id", "activity_name"], "left")
        .fillna(0, ["weight"])
        .groupBy("run_id", *WORKFLOW_KEY)
        .agg(
            *alias_all(
                total_ms=F.sum("weight"),
                is_acyclic=F.min("position") > 0,
                # One entry per step in the definition, regardless of the number of activity runs.
                steps=F.collect_list(F.struct("position", "weight", "needs")),
            )
        )
        .withColumn(
            "critical_ms", F.when(F.col("is_acyclic"), F.array_max(finish_times))
        )
        .drop("is_acyclic", "steps")
    )
