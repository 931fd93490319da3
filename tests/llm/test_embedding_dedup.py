"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from runledger.llm import embedding_dedup, queries
from runledger.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import make_df, collect_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    cluster_ids = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, cluster_id, i == cluster_id)
        for i, cluster_id in sorted(cluster_ids.items())
    ]


def collect_near_duplicates(spark, vectors, **kwargs):
    df = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    return collect_tuples(find_near_duplicate_vectors(df, **kwargs))


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_near_duplicates(np.array(table["embedding"].to_pylist()))
    assert collect_tuples(queries.embedding_duplicates(spark, corpus_dir)) == expected


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(6000, 64)))
    above = make_vectors_at_cosine(originals[:3000], 0.9501, rng)
    below = make_vectors_at_cosine(originals[3000:], 0.9499, rng)
    actual = collect_near_duplicates(spark, np.concatenate([originals, above, below]))
    matched = [
        (vec_id, degree, cluster_id)
        for vec_id, degree, cluster_id, _ in actual
        if degree
    ]
    assert all(
        degree == 1 and cluster_id == vec_id % 6000 < 3000
        for vec_id, degree, cluster_id in matched
    )
    assert len(matched) / 6000 >= 0.99


@pytest.mark.parametrize("pivots, longest_list", [(4_000, 100), (16_384, 8_192)])
def test_finds_all_pairs_in_dense_cluster_with_many_pivots(
    spark, monkeypatch, pivots, longest_list
):
    monkeypatch.setattr(embedding_dedup, "_LONGEST_WHOLE_LIST", longest_list)
    rng = np.random.default_rng(3)
    background = normalize_vectors(rng.normal(size=(11_000, 64)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(background[:1], 4500, axis=0), 0.8**0.5, rng
    )
    vectors = np.concatenate(
        [
            background,
            dense_cluster,
            make_vectors_at_cosine(dense_cluster[:1500], 0.9501, rng),
        ]
    )
    edges = [
        (i, j) for i, v in enumerate(vectors) for j in np.where(vectors @ v >= 0.95)[0]
    ]
    degrees = np.bincount([i for i, _ in edges]) - 1
    cluster_ids = find_connected_components(range(len(vectors)), edges)
    actual = collect_near_duplicates(
        spark, vectors, index=PivotIndex(pivots_per_root=200, max_pivots=pivots)
    )
    assert sum(row[1] for row in actual) // 2 == degrees.sum() // 2
    assert actual == [
        (i, degrees[i], cluster_id, i == cluster_id)
        for i, cluster_id in sorted(cluster_ids.items())
    ]


def test_pairs_spanning_inverted_lists_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_LONGEST_WHOLE_LIST", 1)
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 16)
    vectors = np.random.default_rng(4).normal(size=(1500, 5))
    assert collect_near_duplicates(spark, vectors) == brute_force_near_duplicates(
        vectors
    )


@pytest.mark.parametrize(
    "longest_list", [10_000, 10], ids=["whole lists", "split lists"]
)
def test_large_clusters_and_chains_match_brute_force(spark, monkeypatch, longest_list):
    monkeypatch.setattr(embedding_dedup, "_LONGEST_WHOLE_LIST", longest_list)
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 64)
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(500, 32)))
    duplicates = np.repeat(background[:1], 250, axis=0)
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    groups = [
        duplicates,
        3 * make_vectors_at_cosine(duplicates, 0.997, rng),
        make_vectors_at_cosine(duplicates[:150], 0.972, rng),
        chain,
    ]
    vectors = rng.permutation(np.concatenate([background, *groups]))
    assert collect_near_duplicates(spark, vectors) == brute_force_near_duplicates(
        vectors
    )


def test_invalid_vectors_and_mismatched_dimensions_never_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1.1e300]),
        (None, [1e-320, 1e-320]),
    ]
    valid_rows += [
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [1.0, 1.0, 0.1]),
        (25, [2.0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, EMBEDDING_SCHEMA, [*enumerate(invalid_vectors), *valid_rows])
    )
    assert collect_tuples(
        find_near_duplicate_vectors(df, index=PivotIndex(max_pivots=2))
    ) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (25, 0, 25, True),
        (None, 3, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, EMBEDDING_SCHEMA, [])).count() == 0
    )


def test_rejects_max_pivots_that_overflows_int16():
    with pytest.raises(ValueError, match="two bytes"):
        PivotIndex(max_pivots=1 << 15)
