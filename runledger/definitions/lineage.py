"""Lineage and dependency graphs for datasets, physical locations and tumbling triggers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.definitions.workflows import explode_activities
from runledger.functions import outcomes, payloads, times
from runledger.functions.basics import bind, alias_all, coalesce_zero, make_struct
from runledger.operators.graphs import (
    connected_components,
    longest_path_lengths,
    shortest_paths,
)
from runledger.operators.joins import lookup
from runledger.operators.rows import union_by_name
from runledger.plans.projections import is_trigger_of_kind
from runledger.schemas import COPY_ACTIVITY_TYPE, WORKFLOW_KEY
from runledger.session import materialize
from runledger.sources.feeds import get_latest_activity_runs

_EDGE_KEYS = ["factory_name", "source", "target"]


def extract_declared_edges(workflows: DataFrame) -> DataFrame:
    """Return a ``source`` to ``target`` dataset edge for each input/output pair of an activity."""
    inputs = payloads.names_at("activity", "inputs", "referenceName")
    outputs = payloads.names_at("activity", "outputs", "referenceName")
    # Use explode_outer: a plain explode of a column adds a filter that makes Spark recompute it.
    return (
        explode_activities(workflows)
        .withColumn("outputs", outputs)
        .select(*WORKFLOW_KEY, "outputs", F.explode(inputs).alias("source"))
        .select(*WORKFLOW_KEY, "source", F.explode_outer("outputs").alias("target"))
        .where(F.isnotnull("target"))
    )


def _extract_observed_edges(activity_feed: DataFrame, condition: Column) -> DataFrame:
    """Return each activity run's ``source`` and ``target``, null if absent or ``condition`` fails."""

    def extract_endpoints(activity_input: Column) -> Column:
        source, target = (
            payloads.text_at(activity_input, f"{endpoint}.dataset")
            for endpoint in ("source", "sink")
        )
        return make_struct(source=source, target=target)

    edge = F.when(
        condition, bind(payloads.parse_json_value("input"), extract_endpoints)
    )
    return get_latest_activity_runs(activity_feed, "factory_name", flow=edge).select(
        "factory_name", "flow.*", "last_updated"
    )


def build_lineage_edges(workflows: DataFrame, activity_feed: DataFrame) -> DataFrame:
    """Return each dataset edge with its counts of declaring workflows and successful copies."""
    declared_edges = (
        extract_declared_edges(workflows)
        .groupBy(*_EDGE_KEYS)
        .agg(F.count_distinct("pipeline_name").alias("workflows"))
    )
    observed_edges = (
        _extract_observed_edges(
            activity_feed,
            outcomes.is_succeeded() & (F.col("activity_type") == COPY_ACTIVITY_TYPE),
        )
        .dropna(subset=["source", "target"])
        .groupBy(*_EDGE_KEYS)
        .agg(*alias_all(copies=F.count("*"), last_copied=F.max("last_updated")))
    )
    return (
        declared_edges.join(observed_edges, _EDGE_KEYS, "full")
        .fillna(0, ["workflows", "copies"])
        .withColumnsRenamed({"source": "source_dataset", "target": "sink_dataset"})
    )


def compute_freshness(
    datasets: DataFrame, activity_feed: DataFrame, fresh_since: datetime
) -> DataFrame:
    """Return when each dataset was last written and read.

    A dataset is ``stale`` if it was last written before ``fresh_since`` but has been read since.
    """
    accesses = F.explode(F.create_map(F.lit(False), "source", F.lit(True), "target"))
    is_write = F.col("is_write")
    usage = (
        _extract_observed_edges(activity_feed, outcomes.is_succeeded())
        .select(
            "factory_name", "last_updated", accesses.alias("is_write", "dataset_name")
        )
        .groupBy("factory_name", "dataset_name")
        .agg(
            *alias_all(
                writes=F.count_if(is_write),
                reads=F.count_if(~is_write),
                last_written=F.max(F.when(is_write, F.col("last_updated"))),
                last_read=F.max(F.when(~is_write, F.col("last_updated"))),
            )
        )
    )
    cutoff = times.timestamp_lit(fresh_since)
    return (
        datasets.select("factory_name", F.col("name").alias("dataset_name"))
        .join(usage, ["factory_name", "dataset_name"], "left")
        .withColumn(
            "stale", (F.col("last_written") < cutoff) & (F.col("last_read") >= cutoff)
        )
        .fillna({"writes": 0, "reads": 0, "stale": False})
    )


def compute_downstream_impact(workflows: DataFrame) -> DataFrame:
    """Return each dataset's downstream datasets, with the shortest path length in ``hops``."""
    return (
        shortest_paths(extract_declared_edges(workflows), ["factory_name"])
        .where(F.col("source") != F.col("target"))
        .withColumnsRenamed({"source": "dataset_name", "target": "downstream_name"})
    )


def find_location_components(datasets: DataFrame, workflows: DataFrame) -> DataFrame:
    """Assign each physical location to its connected component in the lineage graph.

    Factories share locations, so a ``component`` can span factories. Its ID is its minimum location.
    """
    location = payloads.text_at("properties", "typeProperties.location")
    dataset_locations = materialize(
        datasets.select("factory_name", "name", location.alias("location")).dropna()
    )
    declared_edges = extract_declared_edges(workflows)
    for endpoint in ("source", "target"):
        declared_edges = declared_edges.join(
            dataset_locations.toDF("factory_name", endpoint, f"{endpoint}_location"),
            ["factory_name", endpoint],
        )
    edge_dfs = [
        declared_edges.select("source_location", "target_location"),
        dataset_locations.select("location", "location"),
    ]
    components = connected_components(
        union_by_name(df.toDF("source", "target") for df in edge_dfs)
    )
    return components.withColumnRenamed("node", "location")


def compute_trigger_levels(triggers: DataFrame) -> DataFrame:
    """Compute the topological levels that determine the backfill order of tumbling triggers.

    ``level`` is the length of a trigger's longest dependency chain, or null if it depends on a
    cycle. ``upstream`` counts its transitive dependencies, and ``missing_needs`` counts declared
    dependencies that don't match a tumbling trigger in the same factory.
    """
    source_key = ["factory_name", "source"]
    target_key = ["factory_name", "target"]
    dependency_names = F.array_remove(
        payloads.names_at("properties", "depends_on", "trigger"), F.col("name")
    )
    tumbling_triggers = materialize(
        triggers.where(is_trigger_of_kind("tumbling")).select(
            "factory_name", *alias_all(source="name", needs=dependency_names)
        )
    )
    declared_dependencies = tumbling_triggers.select(
        *source_key, F.explode("needs").alias("target")
    )
    dependencies = lookup(
        declared_dependencies,
        tumbling_triggers.select(source_key).toDF(*target_key),
        target_key,
        "left_semi",
    )

    paths = shortest_paths(dependencies, ["factory_name"])
    is_self = F.col("source") == F.col("target")
    cycle_nodes = paths.where(is_self).select(
        *target_key, F.lit(True).alias("on_cycle")
    )
    upstream_stats = materialize(
        paths.join(cycle_nodes, target_key, "left")
        .groupBy(*source_key)
        .agg(
            *alias_all(
                is_blocked=F.count("on_cycle") > 0,
                upstream=F.count_if(~is_self),
                met_needs=F.count_if(F.col("hops") == 1),
            )
        )
    )
    acyclic_edges = dependencies.join(
        upstream_stats.where("is_blocked"), source_key, "left_anti"
    )
    # Heuristic: the dependency with the most upstream triggers nearly always starts the longest path.
    priorities = upstream_stats.select(*source_key, "upstream").toDF(
        *target_key, "promise"
    )
    endpoints = {
        endpoint: make_struct(factory_name="factory_name", name=endpoint)
        for endpoint in ("source", "target")
    }
    longest_paths = longest_path_lengths(
        lookup(acyclic_edges, priorities, target_key).select(
            *alias_all(**endpoints), "promise"
        )
    )
    depths = longest_paths.select("source.*", F.col("hops").cast("int")).toDF(
        *source_key, "depth"
    )
    return (
        tumbling_triggers.join(upstream_stats, source_key, "left")
        .join(depths, source_key, "left")
        .select(
            "factory_name",
            *alias_all(
                trigger_name="source",
                level=F.when(
                    ~F.col("is_blocked").eqNullSafe(True), coalesce_zero("depth")
                ),
                upstream=coalesce_zero("upstream"),
                missing_needs=F.size("needs") - coalesce_zero("met_needs"),
            ),
        )
    )
