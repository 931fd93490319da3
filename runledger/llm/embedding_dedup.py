"""Find all near-duplicate embeddings using a pivot-based inverted index.

Each vector is assigned to the inverted list of its nearest pivot (reference point), its home list.
Two matching vectors with different pivots lie on opposite sides of the hyperplane bisecting those
pivots, so one of them is within half the distance threshold of it. Each vector therefore also probes
the list of every pivot whose hyperplane is that close, with no limit on the number of probes, so no
match is missed. A list's home vectors are compared with each other and with its probe vectors, tile
by tile. Each tile emits only match counts and a spanning forest.

The lists store int8-quantized vectors. Only candidates that may have a match, given the known
quantization error, are shuffled at full precision and verified by exact cosine similarity. Nearby
pivots share a list, so a vector is shuffled once for all of them. When the hyperplanes prune little,
as in dense clusters or high dimensions, the cost is quadratic in the number of vectors.

Exact duplicates are collapsed first. The vectors within half the threshold angle of a pivot form its
core. They all match by the triangle inequality, so a large group of near-duplicates is counted
without pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero, make_struct
from runledger.llm import linking
from runledger.llm.arrays import from_binary_array, to_binary_array
from runledger.llm.runtime import distribute_library, workspace
from runledger.operators.joins import lookup
from runledger.session import materialize

# A block holds this many vectors of up to this dimension, and fewer at higher dimensions.
_BLOCK_VECTORS, _BLOCK_LENGTH = 16_384, 256

# Target mean number of home vectors per list, chosen so that a list usually fits in one block.
_LONGEST_WHOLE_LIST = _BLOCK_VECTORS // 2

# Maximum number of elements in a temporary matrix.
_MAX_MATRIX_CELLS = 1 << 21

# A list's probe vectors don't need to be compared with each other, so they share one ``family``.
_VISITOR_MARKER = -1

# Keeps bounds conservative under floating-point rounding.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. They affect the cost of the search, never its result.

    The number of sampled pivots is ``pivots_per_root`` times the square root of the number of
    distinct vectors, capped at ``max_pivots``.
    """

    pivots_per_root: float = 4.0
    max_pivots: int = 16_384

    def __post_init__(self):
        if self.max_pivots > np.iinfo(np.int16).max:
            raise ValueError(
                "Pivots are numbered in two bytes, so there are 32,767 at most."
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Match rows of ``embeddings(vec_id, embedding)`` with cosine similarity >= ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own).

    Similarity is computed in double precision. A vector that is null, empty or zero, or contains a
    null or non-finite value, matches nothing, and vectors of different dimensions never match.
    Duplicate rows match each other. ``component_id`` is null only if all ids in the component are.
    """
    spark = embeddings.sparkSession
    distribute_library(spark)
    fingerprinted = embeddings.select(
        "vec_id", "embedding", _vector_fingerprint().alias("fingerprint")
    )
    with workspace(spark) as work:
        vectors, metrics = work.measured(
            fingerprinted.where(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                *alias_all(
                    name=F.min("vec_id"),
                    copies=F.count("*"),
                    embedding=F.first("embedding"),
                )
            )
            .withColumn("node", F.monotonically_increasing_id()),
            vectors=F.count("*"),
        )
        sample_size = min(
            index.max_pivots, ceil(index.pivots_per_root * sqrt(metrics["vectors"]))
        )
        sample = (
            vectors.orderBy("fingerprint")
            .limit(sample_size)
            .select("embedding")
            .toArrow()
        )
        pivots = choose_pivots(sample["embedding"].combine_chunks(), threshold)
        lists = _assign_pivots_to_lists(pivots, metrics["vectors"])
        indexed = work.table(_index_vectors(vectors, lists, threshold))
        search = _InvertedListSearch(threshold)
        verified_links = work.table(
            search.verify(work.table(search.screen(indexed)), vectors)
        )

        cores = indexed.groupBy("family").agg(
            *alias_all(root=F.min("node"), size=F.sum("copies"))
        )
        core_links = lookup(indexed, cores, ["family"]).where("size > 1")
        core_links = work.table(
            core_links.select("node", "root", (F.col("size") - 1).alias("links"))
        )
        links = verified_links.unionByName(core_links)
        edges = links.where("node != root").select(
            *alias_all(source="node", target="root")
        )
        nodes = linking.with_cluster_name(vectors, linking.components(edges, work))
        nodes = nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )

        component_id = F.coalesce("class_name", "vec_id")
        output_columns = alias_all(
            n_links=coalesce_zero("links"),
            component_id=component_id,
            kept=component_id.eqNullSafe(F.col("vec_id")),
        )
        return materialize(
            lookup(fingerprinted, nodes.drop("embedding"), ["fingerprint"]).select(
                "vec_id", *output_columns
            )
        )


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of the embedding, or null unless it is finite and non-zero."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return F.when(
        is_valid, F.array(*(F.xxhash64(F.lit(salt), "embedding") for salt in range(2)))
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert valid embeddings of the same dimension to a matrix with L2-normalized rows."""
    return _normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow when squaring.
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_rows_by_dimension(embeddings: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(embeddings).to_numpy()
    return ((int(dim), np.flatnonzero(dims == dim)) for dim in np.unique(dims))


def choose_pivots(sample: pa.Array, threshold: float) -> dict[int, np.ndarray]:
    """Select unit-norm pivots for each vector dimension, skipping any close to an earlier pivot.

    Multiple pivots within one group of near-duplicates would split it into multiple cores.
    """
    pivots = {}
    for dim, rows in _group_rows_by_dimension(sample):
        points = _to_unit_vectors(sample.take(rows))
        is_selected = np.ones(len(rows), bool)
        chunk_size = max(1, _MAX_MATRIX_CELLS // len(points))
        for start in range(0, len(points), chunk_size):
            is_close = (
                points[start : start + chunk_size] @ points.T >= 2 * threshold - 1
            )
            for row, neighbors in enumerate(is_close, start):
                is_selected[row] = not (neighbors[:row] & is_selected[:row]).any()
        pivots[dim] = points[is_selected]
    return pivots


def _chunk_rows(rows: np.ndarray, num_columns: int) -> Iterator[np.ndarray]:
    """Split rows into chunks, bounding the size of a matrix with ``num_columns`` columns."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // num_columns)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


class _InvertedLists(NamedTuple):
    """The pivots for one vector dimension, sorted by list, and the start offset of each list."""

    points: np.ndarray
    starts: np.ndarray


def _assign_pivots_to_lists(
    pivots: dict[int, np.ndarray], vectors: int
) -> dict[int, _InvertedLists]:
    """Use each dimension's first pivots as list centers and assign the rest to the nearest one."""
    lists = {}
    num_pivots = sum(map(len, pivots.values()))
    for dim, points in pivots.items():
        centers = points[
            : ceil(vectors * len(points) / (num_pivots * _LONGEST_WHOLE_LIST))
        ]
        nearest = [
            (chunk @ centers.T).argmax(axis=1)
            for chunk in _chunk_rows(points, len(centers))
        ]
        list_ids = np.concatenate(nearest)
        order = np.argsort(list_ids, kind="stable")
        lists[dim] = _InvertedLists(
            points[order], np.unique(list_ids[order], return_index=True)[1]
        )
    return lists


def _index_vectors(
    vectors: DataFrame, lists: dict[int, _InvertedLists], threshold: float
) -> DataFrame:
    """Compute each vector's ``home`` list, int8-quantized ``code`` and quantization ``error``.

    The ``lists`` column holds its home and probed lists, and ``list_bits`` is the same set as a
    bitmap. ``family`` identifies its core, or is its own node id if it isn't in a core.
    """
    broadcast_lists = vectors.sparkSession.sparkContext.broadcast(lists)
    half_angle_cosine = sqrt((1 + threshold) / 2) + _FLOAT_TOLERANCE
    half_distance = _cosine_to_distance(threshold) / 2

    def index_chunk(chunk: pa.RecordBatch, dim_lists: _InvertedLists) -> pa.RecordBatch:
        unit_vectors = _to_unit_vectors(chunk["embedding"])
        cosines = unit_vectors @ dim_lists.points.T
        pivot = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1)
        # A vector x is (x.p - x.q) / |p - q| from the hyperplane bisecting pivots p and q.
        margin = (
            half_distance
            * _cosine_to_distance(dim_lists.points[pivot] @ dim_lists.points.T)
            + _FLOAT_TOLERANCE
        )
        list_mask = np.logical_or.reduceat(
            max_cosine[:, None] - cosines <= margin, dim_lists.starts, axis=1
        )
        codes = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        return pa.record_batch(
            {
                "node": chunk["node"],
                "copies": chunk["copies"],
                "pivot": pivot.astype(np.int16),
                "home": (np.searchsorted(dim_lists.starts, pivot, "right") - 1).astype(
                    np.int16
                ),
                "lists": [np.flatnonzero(row).astype(np.int16) for row in list_mask],
                "list_bits": _rows_to_binary(
                    np.packbits(list_mask, axis=1, bitorder="little")
                ),
                "code": _rows_to_binary(codes),
                "error": np.linalg.norm(unit_vectors - _normalize_rows(codes), axis=1)
                + _FLOAT_TOLERANCE,
                "core": max_cosine >= half_angle_cosine,
            }
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows in _group_rows_by_dimension(batch["embedding"]):
                # Vectors whose dimension is too rare to appear in the sample share a single list.
                dim_lists = broadcast_lists.value.get(
                    dim, _InvertedLists(np.eye(1, dim), np.zeros(1, int))
                )
                for chunk_indices in _chunk_rows(rows, len(dim_lists.points)):
                    yield index_chunk(batch.take(chunk_indices), dim_lists)

    schema = (
        "node long, copies long, pivot short, home short, lists array<short>, list_bits binary, "
        "code binary, error double, core boolean"
    )
    indexed = vectors.select("node", "copies", "embedding").mapInArrow(
        index_batches, schema
    )
    # Pivot ids are only unique per dimension. Negating avoids collisions with node ids (>= 0).
    core_id = -(F.shiftleft(F.length("code").cast("long"), 32) + F.col("pivot"))
    family = F.when(F.col("core"), core_id).otherwise(F.col("node"))
    return indexed.withColumn("family", family).drop("core", "pivot")


def _cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors, rounded up."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0) + _FLOAT_TOLERANCE)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


@dataclass(frozen=True)
class _InvertedListSearch:
    """Two-pass search over inverted list tiles: candidate filtering, then exact verification."""

    threshold: float

    def screen(self, indexed: DataFrame) -> DataFrame:
        """Return the entries that may have a match in their tile, based on the quantized vectors."""
        is_home_list = F.col("group.list") == F.col("home")
        groups = F.transform(
            "lists", lambda list_id: make_struct(length=F.length("code"), list=list_id)
        )
        entry_columns = alias_all(
            family=F.when(is_home_list, F.col("family")).otherwise(_VISITOR_MARKER),
            weight=F.ceil(F.col("group.length") / _BLOCK_LENGTH),
        )
        members = indexed.withColumn("group", F.explode_outer(groups))
        tiled = linking.assign_tiles(
            members.select("group", "node", *entry_columns), _BLOCK_VECTORS
        )
        quantized = tiled.join(indexed.drop("family", "lists"), "node")
        quantized = quantized.withColumn(
            "list_bits", F.when(is_home_list, F.col("list_bits"))
        )

        def screen_tile(tile: pa.Table) -> pa.Table:
            unit_vectors = _normalize_rows(
                from_binary_array(tile["code"], np.int8)[0].reshape(len(tile), -1)
            )
            rounding_error = (unit_vectors.shape[1] + 2) * float(
                np.finfo(np.float32).eps
            )
            tolerance = 2 * pc.max(tile["error"]).as_py() + rounding_error
            is_candidate = np.zeros(len(tile), bool)
            for left, right in self._pairs(
                tile, unit_vectors.astype(np.float32), tolerance
            ):
                is_candidate[left] = is_candidate[right] = True
            return tile.drop_columns(["code", "error"]).take(
                np.flatnonzero(is_candidate)
            )

        schema = quantized.drop("code", "error").schema
        return quantized.groupBy(linking.TILE_KEYS).applyInArrow(screen_tile, schema)

    def verify(self, candidates: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each matched ``node``, its ``links`` count and its component ``root``, per tile."""

        def verify_tile(tile: pa.Table) -> pa.Table:
            node = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            link_counts, root = np.zeros(len(tile)), np.arange(len(tile))
            for pairs in self._pairs(
                tile, _to_unit_vectors(tile["embedding"].combine_chunks())
            ):
                link_counts += sum(
                    np.bincount(a, copies[b], len(tile))
                    for a, b in (pairs, pairs[::-1])
                )
                old_roots, new_roots = linking.local_connected_components(
                    *(root[endpoints] for endpoints in pairs)
                )
                root[old_roots] = new_roots
                root = root[root]
            rows = np.flatnonzero(link_counts)
            result = {
                "node": node[rows],
                "root": node[root[rows]],
                "links": np.int64(link_counts[rows]),
            }
            return pa.table(result)

        by_tile = candidates.join(vectors.select("node", "embedding"), "node").groupBy(
            linking.TILE_KEYS
        )
        return by_tile.applyInArrow(verify_tile, "node long, root long, links long")

    def _pairs(
        self, tile: pa.Table, unit_vectors: np.ndarray, tolerance: float = 0.0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs owned by this tile with cosine >= ``threshold - tolerance``."""
        list_id = tile["group"][0].as_py()["list"]
        home, family, block = (
            tile[name].to_numpy() for name in ("home", "family", "block")
        )
        block_pair = tuple(tile[key][0].as_py() for key in linking.TILE_KEYS[1:])
        for home_block, query_block in {block_pair, block_pair[::-1]}:
            home_rows = np.flatnonzero((block == home_block) & (home == list_id))
            if not len(home_rows):
                continue
            bits = from_binary_array(tile["list_bits"].take(home_rows), np.uint8)[0]
            bits = bits.reshape(len(home_rows), -1).T
            query_rows = np.flatnonzero(block == query_block)
            for chunk in _chunk_rows(
                query_rows[np.argsort(home[query_rows])], len(home_rows)
            ):
                # If two vectors probe each other's home lists, only the lower list counts the pair.
                query_homes, home_index = np.unique(home[chunk], return_inverse=True)
                probes = (bits[query_homes // 8] >> (query_homes % 8)[:, None]) & 1
                is_owned = (probes == 0) | (query_homes >= list_id)[:, None]
                eligible = np.flatnonzero(is_owned.any(axis=0))
                is_close = (
                    unit_vectors[chunk] @ unit_vectors[home_rows[eligible]].T
                    >= self.threshold - tolerance
                )
                row, column = np.divmod(np.flatnonzero(is_close), len(eligible))
                left = chunk[row]
                right = home_rows[eligible[column]]
                mask = is_owned[home_index[row], eligible[column]] & (
                    family[left] != family[right]
                )
                mask &= (home[left] != list_id) | (left < right)
                yield left[mask], right[mask]
