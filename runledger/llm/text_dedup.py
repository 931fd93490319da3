"""Find near-duplicate texts by weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts.
2. Compute the exact document frequency of every shingle, using packed arrays of hashes.
3. Prune texts whose unique shingles carry too much weight for them to match any other text. Compute
   signatures for the rest with improved consistent weighted sampling (ICWS) and apply LSH banding.
4. In each bucket, compare the centre (the text with the lowest mean IDF) with the other members by
   weighted Jaccard similarity. This clusters a large group of near duplicates in linear time.
5. Compare texts that share a bucket but are still in different clusters, tile by tile, unless their
   distances from the centre rule out a match. This avoids comparing a large cluster with the
   unrelated texts in its buckets.

The resulting clusters are identical to those from verifying every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero, make_struct, floor_div
from runledger.llm import frequencies, linking
from runledger.llm.arrays import (
    SLICE_BYTES,
    from_binary_array,
    lengths_to_offsets,
    iter_label_runs,
    to_binary_array,
)
from runledger.llm.runtime import Workspace, distribute_library, workspace
from runledger.llm.shingles import lsh_band_keys, extract_shingles, weighted_minhash
from runledger.operators.joins import lookup
from runledger.session import materialize

_VECTOR_SCHEMA = (
    "node long, total double, shared double, rarity double, "
    "hashes binary, weights binary, size long, buckets array<long>"
)

# Approximate number of shingles per tile block. Each text also adds a fixed overhead, which bounds
# the number of very short texts in a block.
_BLOCK_SHINGLES, _SHINGLES_PER_TEXT = 250_000, 250

# Prevents rounding errors from rejecting a similarity that equals the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A shingle is a sequence of ``shingle_words`` lowercased words. Its weight in a text is
    ``1 + log(count)`` times ``idf_floor + log(N / df) / log(N)``, where ``df`` of the ``N``
    distinct texts contain it. Without the floor, the more often a text was copied with small edits,
    the less its original words would weigh relative to those edits, so the largest groups of near
    duplicates would go undetected.

    Two texts match if their weighted Jaccard similarity is at least ``threshold``. A matching pair
    is missed with probability ``(1 - similarity ** rows_per_band) ** bands``: by default one in
    14,000 at 0.8, and one in two billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows_per_band: int = 5
    idf_floor: float = 1.0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.idf_floor > 0):
            raise ValueError(
                "The threshold must lie in (0, 1] and the floor must be positive."
            )

    def idf(self, frequency: np.ndarray, texts: int) -> np.ndarray:
        return self.idf_floor + np.log(texts / frequency) / log(max(texts, 2))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each row of ``docs(doc_id, text)``.

    A cluster is a connected component of near and exact duplicates. Its ``class_id`` is its
    smallest ``doc_id`` (nulls last), and that document is kept. A text shorter than a shingle is
    treated as one shingle. A null or blank text matches nothing and is kept. Duplicate rows get the
    same result.
    """
    return _build_clusters(docs, similarity).drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row of ``docs`` per cluster from :func:`cluster_near_duplicates`."""
    representatives = _build_clusters(docs, similarity).where("kept")
    representatives = representatives.select(
        F.struct("doc_id", "fingerprint").alias("identity")
    )
    join_key = make_struct(doc_id="doc_id", fingerprint=_text_fingerprint())
    keyed_docs = docs.select(*alias_all(identity=join_key, row=F.struct("*")))
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(representatives.distinct(), "identity")
        .select("row.*")
    )


def _text_fingerprint() -> Column:
    return F.unhex(F.sha2("text", 256))


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    distribute_library(docs.sparkSession)
    docs = docs.select("doc_id", "text", _text_fingerprint().alias("fingerprint"))
    with workspace(docs.sparkSession) as scratch:
        texts, metrics = scratch.measured(
            docs.where(F.btrim("text", F.lit(" \t\n\v\f\r")) != "")
            .groupBy("fingerprint")
            .agg(*alias_all(doc_id=F.min("doc_id"), text=F.any_value("text")))
            .withColumn("node", F.monotonically_increasing_id()),
            texts=F.count("*"),
            bytes=coalesce_zero(F.sum(F.octet_length("text"))),
        )
        vectors = _build_vectors(
            texts, metrics["texts"], metrics["bytes"], similarity, scratch
        )
        components = _cluster_similar_pairs(
            vectors, similarity.threshold - _FLOAT_TOLERANCE, scratch
        )

        doc_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint"
        )
        nodes = linking.with_cluster_name(
            texts.select("node", doc_key.alias("name")), components
        )
        clustered_docs = lookup(
            docs, nodes.select("name.fingerprint", "class_name"), ["fingerprint"]
        )
        cluster_key = F.coalesce("class_name", doc_key)
        cluster_cols = alias_all(
            class_id=cluster_key["doc_id"], kept=cluster_key == doc_key
        )
        return materialize(
            clustered_docs.select("doc_id", *cluster_cols, "fingerprint")
        )


def _build_vectors(
    texts: DataFrame,
    count: int,
    size: int,
    similarity: SimilarityConfig,
    scratch: Workspace,
) -> DataFrame:
    """Return the texts that could have a near duplicate, with shared shingles and LSH buckets."""
    num_chunks = max(1, ceil(size / SLICE_BYTES))
    chunk_id = floor_div(F.col("node"), max(1, ceil(count / num_chunks)))
    texts = texts.select(chunk_id.alias("chunk"), "node", "text")
    shingle_counts = _count_shared_shingles(
        texts, similarity.shingle_words, num_chunks, scratch
    )

    def compute_weights(chunk: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        return _compute_shingle_weights(chunk, shingle_counts, count, similarity)

    by_chunk = texts.groupBy("chunk").cogroup(shingle_counts.groupBy("sender"))
    return scratch.table(by_chunk.applyInArrow(compute_weights, _VECTOR_SCHEMA))


def _count_shared_shingles(
    texts: DataFrame, shingle_words: int, num_chunks: int, scratch: Workspace
) -> DataFrame:
    """Return, per chunk, the document frequencies of its shingles that occur in multiple texts."""
    agg_level = frequencies.AggregationLevel.of_chunks(num_chunks)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_label_runs(batch["chunk"].to_numpy()):
                shingles = extract_shingles(batch["text"][start:end], shingle_words)
                yield agg_level.chunk_requests(
                    batch["chunk"][start].as_py(), shingles.hashes
                )

    requests = texts.select("chunk", "text").mapInArrow(
        build_requests, frequencies.REQUEST_SCHEMA
    )
    return frequencies.count_repeated_hashes(requests, agg_level, scratch)


def _compute_shingle_weights(
    chunk: pa.Table, shingle_counts: pa.Table, texts: int, similarity: SimilarityConfig
) -> pa.Table:
    shingles = extract_shingles(
        chunk["text"].combine_chunks(), similarity.shingle_words
    )
    hashes, text_idx, term_freq = shingles
    unique_hashes, local_doc_freq = np.unique(hashes, return_counts=True)
    doc_freq = np.repeat(
        frequencies.totals(unique_hashes, shingle_counts), local_doc_freq
    )

    sublinear_tf = 1 + np.log(term_freq)
    weights = (sublinear_tf * similarity.idf(doc_freq, texts)).astype(np.float32)
    total_weight = np.bincount(text_idx, weights)
    shared_weight = np.bincount(text_idx, weights * (doc_freq > 1))
    mean_idf = total_weight / np.bincount(text_idx, sublinear_tf)
    is_candidate = (
        shared_weight >= (similarity.threshold - _FLOAT_TOLERANCE) * total_weight
    )

    indices = np.flatnonzero(is_candidate[text_idx])
    indices = indices[np.argsort(text_idx[indices], kind="stable")]
    signatures = np.zeros(
        (is_candidate.sum(), similarity.bands * similarity.rows_per_band), np.uint64
    )
    for row, (start, end) in zip(signatures, iter_label_runs(text_idx[indices])):
        row[:] = weighted_minhash(
            hashes[indices[start:end]], weights[indices[start:end]], len(row)
        )

    # Only shingles that also occur in another text can contribute to an intersection.
    indices = indices[doc_freq[indices] > 1]
    sizes = np.bincount(text_idx[indices], minlength=len(chunk))[is_candidate]
    return pa.table(
        {
            "node": chunk["node"].filter(is_candidate),
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "rarity": mean_idf[is_candidate],
            "hashes": to_binary_array(hashes[indices], lengths_to_offsets(sizes)),
            "weights": to_binary_array(weights[indices], lengths_to_offsets(sizes)),
            "size": sizes,
            "buckets": pa.array(
                list(lsh_band_keys(signatures, similarity.bands)), pa.list_(pa.int64())
            ),
        }
    )


def _cluster_similar_pairs(
    vectors: DataFrame, threshold: float, scratch: Workspace
) -> DataFrame:
    """Return the connected components formed by similar pairs within the LSH buckets."""
    node, centre = F.col("node"), F.col("centre")
    postings = vectors.select(
        "node",
        "total",
        "shared",
        "rarity",
        *alias_all(
            weight=F.col("size") + _SHINGLES_PER_TEXT, group=F.explode("buckets")
        ),
    )
    buckets = postings.groupBy("group").agg(
        *alias_all(
            texts=F.count("*"),
            centre=F.min(F.struct("rarity", "node"))["node"],
            least_own=F.min(F.col("total") - F.col("shared")),
        )
    )
    # The other text's unique shingles add to the union but never to the intersection.
    can_match = F.col("shared") >= threshold * (F.col("total") + F.col("least_own"))
    members = lookup(postings, buckets.where("texts > 1"), ["group"], "inner").where(
        can_match
    )
    members = scratch.table(members.select("group", "node", "weight", "centre"))

    centre_groups = members.select(
        "node", "weight", *alias_all(group=centre, family=node != centre)
    ).distinct()
    neighbours = scratch.table(
        _filter_near_centres(
            centre_groups, vectors, 2 * threshold - 1 - _FLOAT_TOLERANCE
        )
    )
    edges = neighbours.where(F.col("similarity") >= threshold).select(
        *alias_all(source=node, target=centre)
    )
    components = linking.components(edges, scratch)

    remaining = members.where(node != centre).join(
        neighbours, ["node", "centre"], "left"
    )
    ring_cols = alias_all(
        group=F.explode(_assign_distance_rings(threshold)), family="component"
    )
    remaining = scratch.table(
        linking.with_component(remaining, components).select(
            "node", "weight", *ring_cols
        )
    )
    new_edges, metrics = scratch.measured(
        _verified(remaining, vectors, threshold), links=F.count("*")
    )
    if not metrics["links"]:
        return components
    return linking.components(
        components.toDF(*new_edges.columns).union(new_edges), scratch
    )


def _assign_distance_rings(threshold: float) -> Column:
    """Return the distance rings of its bucket in which a text must be compared.

    Jaccard distance obeys the triangle inequality, so a text that matches the centre can only match
    texts within twice the distance threshold of the centre. Only those have a non-null
    ``similarity``, and they form the inner ring. The outer ring contains all texts that don't match
    the centre.
    """
    similarity = F.col("similarity")
    conditions = (
        similarity.isNotNull(),
        similarity.isNull() | (similarity < threshold),
    )
    rings = (
        F.when(cond, make_struct(bucket="group", ring=F.lit(n)))
        for n, cond in enumerate(conditions)
    )
    return F.array_compact(F.array(*rings))


def _filter_near_centres(
    centre_groups: DataFrame, vectors: DataFrame, least: float
) -> DataFrame:
    """Return each ``node`` whose ``similarity`` to its group's ``centre`` is at least ``least``."""

    def score_tile(tile: pa.Table) -> pa.Table:
        left, right, similarity = _find_similar_pairs(tile, least)
        centre = np.full(len(left), tile["group"][0].as_py())
        node = np.where(left == centre, right, left)
        return pa.table({"node": node, "centre": centre, "similarity": similarity})

    schema = "node long, centre long, similarity double"
    return _group_by_tile(centre_groups, vectors).applyInArrow(score_tile, schema)


def _verified(members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges to connect all similar members of a group whose ``family`` differs."""

    def find_edges(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_similar_pairs(tile, threshold)
        source, target = linking.local_connected_components(left, right)
        return pa.table({"source": source, "target": target}).filter(source != target)

    return _group_by_tile(members, vectors).applyInArrow(
        find_edges, "source long, target long"
    )


def _group_by_tile(members: DataFrame, vectors: DataFrame) -> GroupedData:
    tiled_members = linking.assign_tiles(members, _BLOCK_SHINGLES)
    tiled_vectors = tiled_members.join(
        vectors.select("node", "total", "hashes", "weights"), "node"
    )
    return tiled_vectors.groupBy(linking.TILE_KEYS)


def _find_similar_pairs(
    tile: pa.Table, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both nodes and the similarity of each pair in the tile scoring at least ``least``."""
    tile = tile.sort_by("block")
    first, second, pair_mask = linking.split_tile(tile)
    similarity = (
        _weighted_jaccard(tile, first, second)
        if pair_mask.any()
        else np.zeros(pair_mask.shape)
    )
    nodes, (left, right) = tile["node"].to_numpy(), np.nonzero(
        pair_mask & (similarity >= least)
    )
    return nodes[first[left]], nodes[second[right]], similarity[left, right]


def _weighted_jaccard(
    tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity between the ``first`` and ``second`` rows.

    The ``second`` rows must be the last rows of the tile.
    """
    hashes, offsets = from_binary_array(tile["hashes"], np.uint64)
    weights = from_binary_array(tile["weights"], np.float32)[0]
    total_weight = tile["total"].to_numpy()
    shingle_ids, unique_hashes = pd.factorize(hashes)
    second_slice = slice(offsets[second[0]], None)
    dense = np.zeros(len(unique_hashes), np.float32)
    intersection = np.zeros((len(first), len(second)))
    for row, sums in zip(first, intersection):
        row_slice = slice(offsets[row], offsets[row + 1])
        dense[shingle_ids[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense[shingle_ids[second_slice]], weights[second_slice]
        )
        np.add.reduceat(
            min_weights,
            offsets[second] - second_slice.start,
            dtype=np.float64,
            out=sums,
        )
        dense[shingle_ids[row_slice]] = 0
    return intersection / (
        total_weight[first, None] + total_weight[second] - intersection
    )
