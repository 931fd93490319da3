"""Test the generic operators against native window functions and pure-Python references."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runledger.folders import Folder
from runledger.operators import graphs
from runledger.operators.joins import lookup
from runledger.operators.merge import Stamp, find_matches, with_audit_columns, upsert
from runledger.operators.ordered import (
    after,
    before,
    sort_within_groups,
    with_global_row_number,
    overall,
    values_at_ranks,
)
from runledger.operators.rows import (
    union_by_name,
    conform_to_schema,
    deduplicate_with_counts,
)
from runledger.schemas import LONG, TEXT, columns
from runledger.session import materialize, get_shared_dir
from tests import brute_force
from tests.support import get_executed_plan, make_df, march, collect_tuples


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def lopsided(spark, many_slices):
    """Return skewed data with a hot key, a null key, many small groups and long runs of nulls."""
    rng = random.Random(5)
    groups = rng.choices(["hot", None, "", *"abcdefgh"], [12, 4, 1, *[1] * 8], k=600)
    rows = [
        (group, i, None if 100 < i < 400 else rng.randint(-9, 9))
        for i, group in enumerate(groups)
    ]
    return make_df(
        spark, "name string, at int, value bigint", rng.sample(rows, len(rows))
    )


def test_running_totals_match_window_functions(lopsided):
    window = Window.partitionBy("name")
    frames = {
        before: window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1),
        after: window.orderBy("at").rowsBetween(1, Window.unboundedFollowing),
        overall: window,
    }
    cases = {
        f"{frame_fn.__name__}_{agg_fn.__name__}": (frame_fn, agg_fn)
        for frame_fn in frames
        for agg_fn in (F.sum, F.min, F.max)
    }
    sorted_groups = sort_within_groups(lopsided, ["name"], ["at"]).with_totals(
        **{
            name: frame_fn(agg_fn, "value")
            for name, (frame_fn, agg_fn) in cases.items()
        }
    )
    expected_df = lopsided.withColumns(
        {
            name: agg_fn("value").over(frames[frame_fn])
            for name, (frame_fn, agg_fn) in cases.items()
        }
    )
    assert collect_tuples(sorted_groups.rows) == collect_tuples(expected_df)


def test_totals_can_be_chained_after_filter(lopsided):
    predicate = F.col("value") > 3
    sorted_groups = (
        sort_within_groups(lopsided, ["name"], ["at"])
        .with_totals(previous=before(F.max, "at"))
        .where(predicate)
    )
    actual_df = sorted_groups.with_totals(earlier=before(F.sum, F.lit(1))).rows
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("at"))
    expected_df = lopsided.where(predicate).withColumn(
        "earlier", F.nullif(row_number - 1, F.lit(0))
    )
    assert collect_tuples(actual_df, "at", "earlier") == collect_tuples(
        expected_df, "at", "earlier"
    )


def test_hot_key_is_spread_across_partitions(lopsided):
    totals_df = (
        sort_within_groups(lopsided, ["name"], ["at"])
        .with_totals(total=before(F.sum, "value"))
        .rows
    )
    rows = totals_df.withColumn("task", F.spark_partition_id()).collect()
    rows_per_partition = Counter(row.task for row in rows if row.name == "hot")
    assert max(rows_per_partition.values()) < 0.25 * rows_per_partition.total()


def test_global_row_number_spans_partitions(lopsided):
    numbered_df = with_global_row_number(lopsided, [F.desc("at")], "position")
    assert collect_tuples(numbered_df, "position", "at") == [
        (600 - i, i) for i in reversed(range(600))
    ]


def test_values_at_ranks_match_sorted_values(lopsided):
    df = lopsided.dropna(subset="value")
    values_by_name = defaultdict(list)
    for name, value in collect_tuples(df, "name", "value"):
        values_by_name[name].append(value)
    actual_df = values_at_ranks(
        df, ["name"], "value", middle=lambda n: F.ceil(n / 2), last=lambda n: n
    )
    assert set(collect_tuples(actual_df)) == {
        (name, len(v), v[(len(v) - 1) // 2], v[-1])
        for name, v in values_by_name.items()
    }


def test_lookup_allows_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), F.hash("id").alias("value")
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("most"))
    below_max_count = F.count_if(F.col("value") < F.col("most"))
    result_df = lookup(df, max_df, ["key"]).groupBy("key").agg(below_max_count)
    assert "skew=true" in get_executed_plan(result_df)
    assert dict(result_df.collect())[None] == 19_999


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    df = make_df(spark, "extra int, b int, a string", [(0, 1, "x")])
    conformed_df = conform_to_schema(df, columns(a=TEXT, b=LONG, c=TEXT))
    assert conformed_df.dtypes == [("a", "string"), ("b", "bigint"), ("c", "string")]
    assert collect_tuples(conformed_df) == [("x", 1, None)]


def test_deduplicate_with_counts_treats_nulls_as_equal(spark):
    df = make_df(spark, "id int, a string", [(3, None), (2, None), (1, "x"), (4, "X")])
    deduplicated_df = deduplicate_with_counts(union_by_name([df, df]), ["a"], ["id"])
    assert collect_tuples(deduplicated_df) == [("X", 4, 2), ("x", 1, 2), (None, 2, 4)]


OLD = Stamp(march(1), "old")
NEW = Stamp(march(2), "new")


def test_upsert_updates_audit_timestamp_on_match_and_never_deletes(spark):
    target_df = with_audit_columns(
        make_df(spark, "key int, value string", [(1, "a"), (2, "b"), (3, "c")]), OLD
    )
    batch_df = make_df(spark, "key int, value string", [(2, "b"), (3, None), (4, None)])
    assert collect_tuples(upsert(target_df, batch_df, ["key"], NEW)) == [
        (1, "a", OLD.now, OLD.now, "old", "old", "keep"),
        (2, "b", OLD.now, NEW.now, "old", "old", "update"),
        (3, None, OLD.now, NEW.now, "old", "old", "update"),
        (4, None, NEW.now, NEW.now, "new", "new", "insert"),
    ]


def test_conditional_upsert_applies_only_newer_versions(spark):
    target_df = with_audit_columns(
        make_df(spark, "key int, version int", [(1, 5), (2, 5), (3, 5), (4, None)]), OLD
    )
    batch_df = make_df(spark, "key int, version int", [(1, 4), (2, 5), (3, 6), (4, 1)])
    matches = find_matches(target_df, batch_df, ["key"], if_greater="version")
    merged_df = upsert(target_df, batch_df, ["key"], NEW, matches)
    assert collect_tuples(merged_df, "version", "action") == [
        (1, "update"),
        (5, "keep"),
        (5, "keep"),
        (6, "update"),
    ]


def make_edges_df(spark, edges):
    return make_df(spark, "source int, target int", edges)


def make_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    return neighbours


def test_chain_ends_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(500, 500), (601, 602), (602, 603), (603, 601), (604, 601)]
    ends_df = graphs.chain_ends(make_edges_df(spark, chain + cycles))
    assert collect_tuples(ends_df) == [(node, 0, node) for node in range(1, 300)]


def test_shortest_paths_match_breadth_first_search(spark):
    edges = make_random_edges(1, 40, 55) + [(node, node + 1) for node in range(39, 80)]
    neighbours = build_adjacency_list(edges)
    expected = [
        (start, *target_and_hops)
        for start in neighbours
        for target_and_hops in brute_force.compute_shortest_distances(
            neighbours, start
        ).items()
    ]
    assert collect_tuples(
        graphs.shortest_paths(make_edges_df(spark, edges), [])
    ) == sorted(expected)


def test_shortest_paths_in_dense_graph_with_long_chain(spark):
    edges = make_random_edges(3, 250, 750) + [
        (node, node + 1) for node in range(249, 280)
    ]
    neighbours = build_adjacency_list(edges)
    expected = {
        start: brute_force.compute_shortest_distances(neighbours, start)
        for start in neighbours
    }
    actual = collect_tuples(graphs.shortest_paths(make_edges_df(spark, edges), []))
    assert len(actual) == sum(map(len, expected.values())) > 40_000
    assert all(expected[source][target] == hops for source, target, hops in actual)


def test_shortest_paths_avoids_broadcast_in_every_iteration(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", capture_plan_and_materialize)
    paths_df = graphs.shortest_paths(
        make_edges_df(spark, [(node, node + 1) for node in range(5)]), []
    )
    assert collect_tuples(paths_df) == [
        (a, b, b - a) for a in range(6) for b in range(a + 1, 6)
    ]
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("length, promise", [(300, "-target"), (6, "target")])
def test_longest_paths_skip_shortcut_edges_even_with_misleading_heuristic(
    spark, length, promise
):
    edges = [
        (node, node + n)
        for node in range(length)
        for n in (1, 2, 5)
        if node + n <= length
    ]
    lengths_df = graphs.longest_path_lengths(
        make_edges_df(spark, edges).withColumn("promise", F.expr(promise))
    )
    assert collect_tuples(lengths_df) == [
        (node, length - node) for node in range(length)
    ]


def test_paths_through_hub_node_are_spread_across_partitions(spark):
    inbound_df = spark.range(300).select(
        F.col("id").alias("source"), F.lit("hub").alias("via")
    )
    outbound_df = inbound_df.toDF("target", "via").withColumn("hops", F.lit(1))
    paths_df, stride = graphs.extend_paths(
        inbound_df, outbound_df, ["via"], rows_per_task=5000
    )
    partition_sizes = [
        size for _, size in paths_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert stride == 1 and sum(partition_sizes) == paths_df.distinct().count() == 90_000
    assert max(partition_sizes) < 25_000


def test_connected_components_of_random_path_and_star_graphs(spark):
    edges = make_random_edges(2, 200, 130) + [(999, 999)]
    edges += [(node, node + 1) for node in range(300, 450)]
    edges += [(700, node) for node in range(500, 700)]
    neighbours = build_adjacency_list(
        edges + [(target, source) for source, target in edges]
    )
    reachable = {
        node: brute_force.compute_shortest_distances(neighbours, node)
        for node in neighbours
    }
    expected = sorted(
        (node, min(component), len(component)) for node, component in reachable.items()
    )
    assert (
        collect_tuples(graphs.connected_components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("search", [graphs.chain_ends, graphs.connected_components])
def test_graph_search_cleans_up_intermediate_results(spark, search):
    shared_dir = Folder(spark, get_shared_dir(spark))
    existing_names = set(shared_dir.names())
    result_df = search(make_edges_df(spark, [(node, node + 1) for node in range(8)]))
    assert result_df.count() >= 8
    assert len(set(shared_dir.names()) - existing_names) == 1
