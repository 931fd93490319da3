"""Graph algorithms implemented as iterative joins.

There is no depth limit, and a chain of n nodes takes about log n iterations. Each iteration is
checkpointed to the shared folder, so losing an executor costs at most one iteration. Only the final
result is retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero, make_struct
from runledger.operators.joins import lookup
from runledger.operators.rows import union_by_name, observe_counts
from runledger.session import materialize, passes


def chain_ends(links: DataFrame) -> DataFrame:
    """Resolve each source in ``links(source, target)`` to its terminal node by pointer jumping.

    Each source must have at most one link. Returns ``(source, target, hops)`` with the terminal
    node as the target. Sources that are on a cycle or lead into one are omitted.
    """
    with passes(links.sparkSession) as checkpoint:
        initial_cols = alias_all(hops=F.lit(1).cast("bigint"), ended=F.lit(False))
        unresolved = checkpoint(links.select("source", "target", *initial_cols))
        resolved: list[DataFrame] = []
        while True:
            successors = union_by_name([unresolved, *resolved])
            successors = successors.toDF("target", "next", "next_hops", "next_ended")
            advanced = lookup(unresolved, successors, ["target"]).select(
                "source",
                *alias_all(
                    target=F.coalesce("next", "target"),
                    hops=F.col("hops") + coalesce_zero("next_hops"),
                    ended=F.coalesce("next_ended", F.lit(True)),
                ),
            )
            advanced, observation = observe_counts(advanced, ended=F.col("ended"))
            advanced = checkpoint(advanced)
            resolved.append(advanced.where("ended"))
            unresolved = advanced.where("not ended")
            # If an iteration resolves nothing, only cycles and chains leading into them remain.
            if observation.get["ended"] in (0, observation.get["rows"]):
                return materialize(union_by_name(resolved).drop("ended"))


def shortest_paths(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return every ``(source, target)`` pair connected by a directed path, with minimum ``hops``.

    Node names are scoped to ``partition_cols``. A node on a cycle is paired with itself.

    Paths are combined with shuffle joins. They repeat a few node names and compress very well, so
    Spark's file-based size estimate would otherwise broadcast them all through the driver in every
    iteration.
    """
    # A shortest path longer than n hops is a path of exactly n hops followed by another path.
    # Extending only those of exactly n hops avoids rediscovering a path at each intermediate node.
    pair_key = [*partition_cols, "source", "target"]
    join_keys = [*partition_cols, "via"]
    hops = F.col("hops")
    layers = [
        materialize(edges.select(pair_key).distinct().withColumn("hops", F.lit(1)))
    ]
    depth = 1
    while True:
        paths = union_by_name(layers)
        frontier = (
            layers[-1]
            .where(hops == depth)
            .drop("hops")
            .withColumnRenamed("target", "via")
        )
        extended, stride = extend_paths(
            frontier, paths.withColumnRenamed("source", "via"), join_keys
        )
        candidates = union_by_name([paths, extended.withColumn("hops", hops + depth)])
        # No known path is longer than the current depth, so this filter keeps only new pairs.
        new_paths = (
            candidates.groupBy(pair_key)
            .agg(F.min(hops).alias("hops"))
            .where(hops > depth)
        )
        depth += stride
        new_paths, observation = observe_counts(new_paths, extendable=hops == depth)
        layers.append(materialize(new_paths))
        if not observation.get["extendable"]:
            return union_by_name(layers)


def extend_paths(
    heads: DataFrame,
    tails: DataFrame,
    join_keys: list[str],
    rows_per_task: int = 1_000_000,
) -> tuple[DataFrame, int]:
    """Join ``heads(source)`` to ``tails(hops)`` of up to a stride; return the join and the stride.

    The stride is the largest hop count that keeps the join within four rows per tail, and is at
    least 1. Long chains therefore double their depth in each iteration. A dense graph would reach
    each pair by many routes, so it advances one hop at a time, but needs only a few hops in total.

    A high-degree node produces the cross product of its heads and tails, a skew that adaptive query
    execution (AQE) can't detect from the small input. Its heads are salted by source to limit each
    task's output to ``rows_per_task``.
    """
    hops = F.col("hops")
    output_rows = F.col("count") * coalesce_zero("heads")
    key_counts = tails.groupBy(*join_keys, "hops").count().hint("merge")
    key_counts = key_counts.join(
        heads.groupBy(join_keys).agg(F.count("*").alias("heads")), join_keys, "left"
    )
    size_aggs = alias_all(
        tails=F.sum("count"), rows=F.sum(output_rows), most=F.max(output_rows)
    )
    hop_stats = sorted(key_counts.groupBy("hops").agg(*size_aggs).collect())
    row_budget = 4 * sum(stat.tails for stat in hop_stats)
    cumulative_rows = accumulate(stat.rows for stat in hop_stats)
    selected_stats = [
        stat
        for stat, total in zip(hop_stats, cumulative_rows)
        if stat.hops == 1 or total <= row_budget
    ]
    stride = max((stat.hops for stat in selected_stats), default=1)
    tails = tails.where(hops <= stride)
    if sum(stat.most for stat in selected_stats) <= rows_per_task:
        return heads.join(tails.hint("merge"), join_keys), stride

    salt_counts = F.ceil(F.sum(output_rows) / rows_per_task).alias("salts")
    salt_counts = materialize(
        key_counts.where(hops <= stride)
        .groupBy(join_keys)
        .agg(salt_counts)
        .where("salts > 1")
    )
    num_tasks = 1 + sum(stat.rows for stat in selected_stats) // rows_per_task

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            lookup(df, salt_counts, join_keys)
            .fillna(1, ["salts"])
            .withColumn("salt", salt)
            .drop("salts")
        )
        return df.repartition(2 * num_tasks, *join_keys, "salt")

    source_salt = F.pmod(F.xxhash64("source"), F.col("salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    joined = salt_and_repartition(heads, source_salt).join(
        salt_and_repartition(tails, all_salts), [*join_keys, "salt"]
    )
    return joined.drop("salt"), stride


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the maximum ``hops`` to a sink per ``source`` of ``edges(source, target, promise)``.

    The graph must be acyclic. To avoid building all node pairs, each source selects one outgoing
    edge, the resulting chains are measured, and sources switch to targets with longer chains until
    convergence. The initial choice is the edge with the highest ``promise``, a heuristic that only
    affects the number of iterations.
    """
    with passes(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        lengths = edges.select("source", F.lit(0).alias("hops")).limit(0)
        while True:
            candidates = lookup(edges, lengths.toDF("target", "ahead"), ["target"])
            sort_key = make_struct(
                ahead=coalesce_zero("ahead"), promise="promise", target="target"
            )
            best_edges = candidates.groupBy("source").agg(F.max(sort_key).alias("best"))
            best_edges = best_edges.join(lengths, "source", "left")
            best_edges, observation = observe_counts(
                best_edges, improved=F.col("best.ahead") >= coalesce_zero("hops")
            )
            links = checkpoint(best_edges).select("source", "best.target")
            if not observation.get["improved"]:
                return lengths
            lengths = chain_ends(links).select("source", "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of ``edges(source, target)`` with ``component`` and ``component_size``.

    Edges are treated as undirected, and a component is identified by its smallest node. To include
    an isolated node, give it a self-loop.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour, itself included, with the smallest hash. This shrinks any graph by a constant factor
    per iteration, and the neighbours of a high-degree node are only aggregated, never collected.
    """
    with passes(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("source", "target").distinct())
        leader_mappings = []
        for seed in count():
            leader_mappings.append(checkpoint(_assign_leaders(edges, seed)))
            edges, observation = observe_counts(
                _contract_edges(edges, leader_mappings[-1])
            )
            edges = checkpoint(edges)
            if not observation.get["rows"]:
                break

        leaders = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            leaders = lookup(
                mapping, leaders.toDF("leader", "final"), ["leader"]
            ).select("node", F.coalesce("final", "leader").alias("leader"))
        leaders = materialize(leaders)
    components = leaders.groupBy("leader").agg(
        *alias_all(component=F.min("node"), component_size=F.count("*"))
    )
    return lookup(leaders, components, ["leader"]).drop("leader")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("source", "target")
    ranked_nodes = [
        make_struct(rank=F.xxhash64(F.lit(seed), endpoint), node=endpoint)
        for endpoint in endpoints
    ]
    return (
        edges.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.least(*ranked_nodes).alias("offer"),
        )
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    leader_cols = ("source_leader", "target_leader")
    contracted = edges.select(
        *alias_all(source=F.least(*leader_cols), target=F.greatest(*leader_cols))
    )
    return contracted.where(F.col("source") != F.col("target")).distinct()
