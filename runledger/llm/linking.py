"""Split candidate groups into bounded comparison tiles, and cluster the verified matches."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero
from runledger.llm.runtime import Workspace
from runledger.operators.graphs import connected_components
from runledger.operators.joins import lookup

TILE_KEYS = ["group", "first_block", "second_block"]


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign ``members(group, node, family, weight)`` to tiles for pairwise comparison.

    Any two members of a group from different families are compared in exactly one tile, without
    materializing the pairs. Each group is hash-partitioned into blocks of about ``block_weight``; a
    tile pairs two blocks, or a block with itself. A family with more than half of its group's
    weight gets dedicated blocks that are never paired with each other, so cost is linear for a
    group that is nearly all one family, and zero for a single-family group. Any other group that
    fits in one block produces a single tile.

    Returns ``node``, ``family``, ``block`` and the ``TILE_KEYS`` columns.
    """
    total_weight = F.sum("weight").alias("weight")
    heaviest_family = F.max(F.struct("weight", "family"))
    main_weight = coalesce_zero("main.weight")
    groups = (
        members.groupBy("group", "family")
        .agg(total_weight)
        .groupBy("group")
        .agg(
            total_weight,
            F.when(
                2 * heaviest_family["weight"] > F.sum("weight"), heaviest_family
            ).alias("main"),
        )
        .select(
            "group",
            *alias_all(
                main_family="main.family",
                main_blocks=F.ceil(main_weight / block_weight),
                mixed_blocks=F.ceil((F.col("weight") - main_weight) / block_weight),
            ),
        )
        .where("mixed_blocks > 0")
    )
    main_blocks = F.col("main_blocks")
    mixed_blocks = F.col("mixed_blocks")
    node_hash = F.xxhash64("node")
    in_main_family = F.col("family").eqNullSafe(F.col("main_family"))
    block = F.when(
        in_main_family, mixed_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, mixed_blocks))
    partner_blocks = F.sequence(
        F.lit(0), mixed_blocks + coalesce_zero(F.when(~in_main_family, main_blocks)) - 1
    )
    assigned_df = lookup(members, groups, ["group"], "inner").select(
        "group",
        "node",
        "family",
        *alias_all(block=block, partner=F.explode(partner_blocks)),
    )
    block_pair = ("block", "partner")
    tile_cols = {
        "first_block": F.least(*block_pair),
        "second_block": F.greatest(*block_pair),
    }
    return assigned_df.withColumns(tile_cols).drop("partner")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean mask of the pairs to compare."""
    first_idx, second_idx = (
        np.flatnonzero(pc.equal(tile["block"], tile[key])) for key in TILE_KEYS[1:]
    )
    family = tile["family"].to_numpy()
    pair_mask = family[first_idx, None] != family[second_idx]
    same_block = tile["first_block"][0] == tile["second_block"][0]
    return first_idx, second_idx, np.triu(pair_mask) if same_block else pair_mask


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def components(
    edges: DataFrame, ws: Workspace, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Compute the connected components of the materialized ``edges(source, target)``.

    Each task first contracts its partition of the edges to star graphs. If there is more than one
    task, the distributed algorithm then merges the stars.

    Returns each ``node`` with the smallest node in its component as ``component``.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
            yield pa.record_batch(
                list(local_connected_components(*endpoints)), ["node", "component"]
            )

    num_tasks = max(1, ceil(edges.count() / edges_per_task))
    partitioned_df = edges.select("source", "target").repartition(num_tasks)
    components_df = partitioned_df.mapInArrow(
        contract_partition, "node long, component long"
    )
    if num_tasks > 1:
        components_df = connected_components(
            components_df.toDF("source", "target")
        ).select("node", "component")
    return ws.table(components_df)


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_cluster_name(nodes: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``class_name``, the smallest ``name`` in each component, to ``nodes(node, name)``."""
    linked_nodes = components_df.join(nodes.select("node", "name"), "node")
    cluster_names = linked_nodes.groupBy("component").agg(
        F.min("name").alias("class_name")
    )
    named_nodes = nodes.join(
        lookup(components_df, cluster_names, ["component"]), "node", "left"
    )
    return named_nodes.withColumn("class_name", F.coalesce("class_name", "name")).drop(
        "component"
    )
