"""Test source mixing targets against an iterative reference and check sampling invariants."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runledger.llm import queries
from runledger.llm.mixing import build_cyclic_weights, mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_tuples


def compute_capped_allocation(sizes, weights, max_epochs=3):
    """Allocate the corpus size by weight, redistributing any excess from capped sources."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        shares = {name: scale * weights[name] for name in uncapped}
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if shares[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped
    return capped


def assert_follows_cycled_weights(report, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_allocation(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for row in report:
        rows_by_source[row.source].append(row)

    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    for source, source_rows in rows_by_source.items():
        epochs = targets[source] / (sizes[source] or 1)
        sampled_size = sum(row.taken for row in source_rows)
        max_doc_size = max(row.size for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max_doc_size / 2
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.copies * row.size <= 3 * row.size
            assert abs(row.copies - epochs) < 1 if row.size else row.copies == 0


def test_sample_corpus_mixture_meets_targets(spark, corpus_dir, corpus):
    rows = [(row["doc_id"], row["text"], None, row["source"]) for row in corpus]
    assert_follows_cycled_weights(
        queries.source_mixture(spark, corpus_dir).collect(), rows
    )


def test_caps_small_sources_and_replicates_edge_case_rows_unchanged(spark):
    sources = ["big"] * 300 + ["Z", "￿", "😀", None] * 3 + ["mid"] * 45
    rows = [(i, prose(i, 10 + i % 7), None, source) for i, source in enumerate(sources)]
    rows += [(-i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    rows += [(None, "no id", None, None), (900, None, None, "empty"), rows[300]]
    rows += [(901, prose(0, 3000), None, "big")]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = mix_sources(docs, build_cyclic_weights(docs, [1, 2, 3]))
    report = mixture.report().collect()
    assert_follows_cycled_weights(report, rows)

    docs_by_id = {row.doc_id: row for row in docs.collect()}
    expected = [docs_by_id[row.doc_id] for row in report for _ in range(row.copies)]
    assert mixture.documents().columns == docs.columns
    assert Counter(mixture.documents().collect()) == Counter(expected)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(i, "word", None, "hot") for i in range(9000)] + [
        (-1, "word", None, "unweighted")
    ]
    docs = documents(spark, rows)
    weights = make_df(spark, "source string, weight int", [("hot", 5)])
    quality = F.array(F.lit(1.0), F.lit(4.0), F.lit(None))[
        F.pmod("doc_id", F.lit(3)).cast("int")
    ]
    sample, repartitioned_sample = (
        collect_tuples(
            mix_sources(df, weights, 500, quality=quality).documents(), "doc_id"
        )
        for df in (docs, docs.repartition(5))
    )
    tier_counts = Counter(doc_id % 3 for (doc_id,) in sample)
    assert sample == repartitioned_sample and len(sample) == 500
    assert tier_counts[2] == 0 and 2.8 < tier_counts[1] / tier_counts[0] < 5.2


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    mixture = mix_sources(docs, build_cyclic_weights(docs, [1]))
    assert mixture.report().count() == mixture.documents().count() == 0
