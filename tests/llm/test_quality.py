"""Test text metrics against pure Python, and quality filtering against labels and synthetic spam."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from runledger.llm import quality, queries
from runledger.llm.quality import QualityRules, QualitySignal
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan, collect_tuples


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_text_with_markup(seed):
    return prose(seed, 60).replace(" ", "* ")


def test_rejects_only_low_quality_documents_in_sample_corpus(spark, corpus_dir, corpus):
    assessments = collect_by_id(queries.document_quality(spark, corpus_dir))
    assert [assessments[row["doc_id"]][1:7] for row in corpus] == [
        counts_of(r["text"]) for r in corpus
    ]
    for label in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist():
        row = assessments[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_computes_metrics_for_edge_case_and_long_texts_without_python_udfs(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c d b c d",
        "ab c d a bc d",
    ]
    texts += [half_repeated, prose(3, 49), prose(3, 50), f"{prose(4, 60_000)}\n" * 3]
    docs = documents(spark, enumerate(texts))
    assert [row[1:7] for row in collect_tuples(quality.assess_quality(docs))] == list(
        map(counts_of, texts)
    )
    assert "Python" not in get_executed_plan(
        quality.compute_text_metrics(docs.limit(1))
    )
    assert quality.assess_quality(docs.limit(0)).count() == 0


def test_outlier_thresholds_are_computed_per_group(spark):
    plain = [(i, prose(i, 60), "en", None) for i in range(150)]
    banner = prose("banner", 13)
    plain += [(150, f"{banner}\n{prose(150, 34)}\n{banner}", "en", None)]
    formulas = [(i, make_text_with_markup(i), None, "maths") for i in range(120)]
    duplicates = [(7, prose(7, 60), "en", "mirror")] * 600 + [
        (None, prose(8, 60), "en", "mirror")
    ]
    # These groups are too small for their own thresholds: the first row falls back to its
    # language's thresholds, the second to the corpus-wide ones.
    small_groups = [
        (1, make_text_with_markup(1), None, "small"),
        (2, prose(2, 60), "rare", "small"),
    ]
    low_quality = [
        (3, make_text_with_markup(3), "en", None),
        (None, make_text_with_markup(4), "rare", "small"),
        (4, None),
    ]
    low_quality += [(5, " ".join(chr(0x4E00 + n) for n in range(60)), "en", None)]
    low_quality += [(6, f"{prose(6, 800)} {prose(6, 240)}", "en", None)]
    docs, expected_df = (
        with_conflicting_columns(
            documents(spark, plain + formulas + duplicates + small_groups + extra_rows)
        )
        for extra_rows in (low_quality, [])
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df
    ) == collect_tuples(expected_df)


def test_zero_inflated_signal_threshold_adapts_to_group(spark):
    # Generate synthetic texts in which one phrase appears twice.
    def make_repetitive_text(seed, n_phrase_words, n_other_words):
        phrase = prose(f"phrase {seed}", n_phrase_words)
        return f"{phrase} {prose(seed, n_other_words)} {phrase}"

    repetitive_texts = {
        "news": [make_repetitive_text(i, 3, 100 + 2 * i) for i in range(120)],
        "songs": [make_repetitive_text(i, 15, 60 + i) for i in range(120)],
        "mirror": [make_repetitive_text(0, 3, 300)] * 120,
    }
    plain_texts = [prose(i, 60) for i in range(400)]
    rows = [
        (0, text, "en", source)
        for source in repetitive_texts
        for text in plain_texts + repetitive_texts[source]
    ]
    rows += [
        (i, make_repetitive_text(i, 20, 60), "en", source)
        for i, source in enumerate(repetitive_texts, 1)
    ]
    rejected_df = quality.assess_quality(documents(spark, rows)).where("not kept")
    assert [(row.doc_id, row.outliers) for row in rejected_df.collect()] == [
        (1, ["repeated_words"])
    ]


def test_merged_sketches_approximate_overall_quartiles(spark):
    rules = QualityRules(
        (QualitySignal("size", "n_words", "n_lines", 0.0, True),),
        min_words=1,
        reach=0.0,
    )
    sizes = np.random.default_rng(0).lognormal(4, 1, 600).astype(int) + 1
    metrics_df = quality.compute_text_metrics(
        documents(spark, [(i, prose(i, n)) for i, n in enumerate(sizes)])
    )
    batches = (metrics_df.where("doc_id < 200"), metrics_df.where("doc_id >= 200"))
    first, second = (quality.build_sketches(batch, rules) for batch in batches)
    (thresholds,) = collect_tuples(
        quality.compute_thresholds(first.union(second), rules), "low", "high"
    )
    exact_quartiles = np.quantile(sizes, [0.25, 0.75], method="inverted_cdf")
    assert thresholds == pytest.approx(exact_quartiles, rel=rules.accuracy)
