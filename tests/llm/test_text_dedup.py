"""Test duplicate clusters against brute force, and weighted MinHash against exact similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from runledger.llm import frequencies, linking, queries, text_dedup
from runledger.llm.shingles import weighted_minhash
from runledger.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    append_suffix_to_words,
    prose,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples


def brute_force_duplicate_classes(texts_by_id):
    """Cluster texts by all-pairs comparison and return sorted (doc ID, cluster ID, kept) tuples."""
    id_by_text = {
        text: doc_id for doc_id, text in texts_by_id.items() if split_words(text)
    }
    tf = {}
    postings = defaultdict(list)
    overlap = Counter()
    for text, doc_id in id_by_text.items():
        words = split_words(text.lower())
        shingle_counts = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        tf[doc_id] = {
            shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()
        }
        for shingle in tf[doc_id]:
            postings[shingle].append(doc_id)
    idf = {
        s: 1 + math.log(len(id_by_text) / len(ids), len(id_by_text))
        for s, ids in postings.items()
    }
    total_weight = {
        doc_id: sum(n * idf[s] for s, n in doc_tf.items())
        for doc_id, doc_tf in tf.items()
    }
    for shingle, ids in postings.items():
        for pair in combinations(ids, 2):
            overlap[pair] += idf[shingle] * min(tf[doc_id][shingle] for doc_id in pair)

    edges = [
        (a, b)
        for (a, b), n in overlap.items()
        if n >= 0.8 * (total_weight[a] + total_weight[b] - n)
    ]
    edges += [
        (doc_id, id_by_text[text])
        for doc_id, text in texts_by_id.items()
        if text in id_by_text
    ]
    return sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in find_connected_components(texts_by_id, edges).items()
    )


def test_sample_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_duplicate_classes(
        {row["doc_id"]: row["text"] for row in corpus}
    )
    assert collect_tuples(queries.text_duplicates(spark, corpus_dir)) == expected
    assert sum(is_kept for *_, is_kept in expected) < len(
        {row["text"] for row in corpus}
    )


def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(text_dedup, "SLICE_BYTES", 40_000)
    monkeypatch.setattr(text_dedup, "_BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(frequencies, "FAN_IN", 5)
    rng = random.Random(1)
    original = prose("original", 200)
    passage = prose("passage", 60)
    texts = [original] * 150 + [
        append_suffix_to_words(original, i, mark=str(i)) for i in range(100)
    ]
    # These share LSH buckets with the original but are below the similarity threshold,
    # so they can only match each other.
    texts += [
        append_suffix_to_words(original, *rng.sample(range(10, 190, 14), 6))
        for _ in range(80)
    ]
    texts += [
        append_suffix_to_words(prose("chain", 200), *range(0, 10 * step, 10))
        for step in range(0, 20, 2)
    ]
    texts += [f"{passage} {prose(seed, 40)}" for seed in range(40)]
    texts += [
        prose("long", 40_000),
        append_suffix_to_words(prose("long", 40_000), 5),
        "a b " * 100,
        "a b " * 50,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        "two words more",
        original.upper(),
    ]
    rng.shuffle(texts)
    result = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_tuples(result) == brute_force_duplicate_classes(
        dict(enumerate(texts))
    )


def test_skips_pairwise_comparison_of_large_clusters_sharing_a_bucket(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_verified = text_dedup._verified

    def spy_verified(members, *args):
        tiled_row_counts.append(
            linking.assign_tiles(members, text_dedup._BLOCK_SHINGLES).count()
        )
        return original_verified(members, *args)

    monkeypatch.setattr(text_dedup, "_verified", spy_verified)
    templates = [f"{prose('common', 130)} {prose(seed, 70)}" for seed in "ab"]
    texts = [
        append_suffix_to_words(text, i, mark=str(i))
        for text in templates
        for i in range(135, 195)
    ]
    # One MinHash value per band ensures that the clusters share some LSH buckets.
    result = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(rows_per_band=1)
    )
    assert collect_tuples(result) == brute_force_duplicate_classes(
        dict(enumerate(texts))
    )
    assert tiled_row_counts == [0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c = map(prose, "abc")
    expected = [(1, a), (2, b), (3, None), (4, None), (5, ""), (None, c)]
    duplicates = [
        (1, a),
        (2, append_suffix_to_words(a, 0)),
        (None, append_suffix_to_words(b, 0)),
        (None, a),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and collect_tuples(deduplicated_df, "doc_id", "text") == expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 2**64, 500, np.uint64)
    weights_a = rng.lognormal(0, 1, 500)
    weights_b = weights_a * rng.lognormal(0, spread, 500) * (np.arange(500) >= 30)
    collisions = weighted_minhash(hashes, weights_a, 4001) == weighted_minhash(
        hashes[30:], weights_b[30:], 4001
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)
