"""Test that tiles cover each candidate pair once and connected components match a reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm import linking
from runledger.llm.runtime import workspace
from tests.llm.support import find_connected_components
from tests.support import make_df, collect_tuples

MEMBER_SCHEMA = "group long, node long, family long, weight long"


def test_bounded_tiles_cover_each_cross_family_pair_once(spark):
    families = {
        1: [n % 7 for n in range(60)],
        2: [0] * 2000 + [1, 2],
        3: [0] * 500,
        4: [0],
    }
    members = [
        (group, *member, 1)
        for group in families
        for member in enumerate(families[group])
    ]
    tiled_df = linking.assign_tiles(
        make_df(spark, MEMBER_SCHEMA, members), block_weight=10
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in tiled_df.collect():
        tiles[tuple(row[key] for key in linking.TILE_KEYS)].append(row.asDict())
    for (group, *_), rows in tiles.items():
        left, right, pair_mask = linking.split_tile(pa.Table.from_pylist(rows))
        for i, j in zip(*np.nonzero(pair_mask)):
            pair_counts[
                group, *sorted([rows[left[i]]["node"], rows[right[j]]["node"]])
            ] += 1

    assert pair_counts == Counter(
        (group, i, j)
        for group, family_ids in families.items()
        for i, j in combinations(range(len(family_ids)), 2)
        if family_ids[i] != family_ids[j]
    )
    assert max(map(len, tiles.values())) <= 40
    assert sum(len(rows) for (group, *_), rows in tiles.items() if group > 1) < 2500


def test_small_group_of_distinct_families_uses_single_tile(spark):
    members = make_df(spark, MEMBER_SCHEMA, [(1, node, node, 1) for node in range(10)])
    tiled_df = linking.assign_tiles(members, block_weight=10)
    assert collect_tuples(tiled_df, "node", *linking.TILE_KEYS) == [
        (node, 1, 0, 0) for node in range(10)
    ]


@pytest.mark.parametrize("links_per_task", [1000, 70])
def test_components_match_reference_with_single_or_multiple_tasks(
    spark, links_per_task
):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 2000), 100)
    edges = [
        *zip(chain, chain[1:]),
        *(tuple(rng.sample(range(200), 2)) for _ in range(100)),
    ]
    with workspace(spark) as scratch:
        edges_df = make_df(spark, "source long, target long", edges)
        result = linking.components(edges_df, scratch, links_per_task)
        assert dict(collect_tuples(result)) == find_connected_components(
            {n for edge in edges for n in edge}, edges
        )
