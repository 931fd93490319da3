"""Test language identification on held-out data and against a pure-Python reference."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from runledger.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

ALPHABETS = {"aa": "abcdeé", "bb": "cdefghß", "cc": "aehklmn"}
LABELLED_DOCUMENTS = [
    (i, prose(f"{lang}{i}", 40 + 20 * len(letters), letters), lang)
    for lang, letters in ALPHABETS.items()
    for i in range(4)
]


def extract_letter_runs(text):
    runs = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    return [run for run in runs if regex.search(r"\p{L}", run)]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def train_reference_classifier(labelled_rows):
    counts = defaultdict(Counter)
    for _, text, lang in labelled_rows:
        for order in range(6):
            for word in extract_letter_runs(text):
                counts[order, lang].update(features(word, order))
    totals = {key: counter.total() for key, counter in counts.items()}

    def log_frequency(feature, order, lang):
        unseen_frequency = 0.2 / max(
            totals[order, other_lang] for other_lang in ALPHABETS
        )
        return math.log(
            counts[order, lang][feature] / totals[order, lang] or unseen_frequency
        )

    def predict(text):
        words = extract_letter_runs(text)
        scores = dict.fromkeys(ALPHABETS, 0.0)
        n_matched = 0
        for word in words:
            for order in (0, 5, 4, 3, 2, 1):
                lang_counts = [counts[order, lang] for lang in scores]
                seen = [
                    f
                    for f in features(word, order)
                    if any(counter[f] for counter in lang_counts)
                ]
                if seen:
                    for lang in scores:
                        scores[lang] += sum(
                            log_frequency(f, order, lang) for f in seen
                        ) / len(seen)
                    n_matched += 1
                    break
        if not words:
            return "und", 0.0
        best_lang = max(scores, key=scores.get)
        normalizer = sum(
            math.exp((s - scores[best_lang]) / len(words) ** 0.5)
            for s in scores.values()
        )
        return best_lang, pytest.approx(n_matched / len(words) / normalizer, abs=1e-5)

    return predict


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (90, None, "dd"),
        (91, "12 34", "dd"),
        (92, prose(0), None),
        LABELLED_DOCUMENTS[0],
    ]
    labelled_df = with_conflicting_columns(
        documents(spark, LABELLED_DOCUMENTS + ignored_rows)
    )
    return language.train_language_model(labelled_df)


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    held_out_ids = {
        row["doc_id"] for row in corpus if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "leaked"} if row["doc_id"] in held_out_ids else row
        for row in corpus
    ]
    documents(spark, masked_rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_by_id(queries.document_languages(spark, str(tmp_path)))
    correct_ids = {
        row["doc_id"]
        for row in corpus
        if predictions[row["doc_id"]].lang_pred == row["lang"]
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert len(correct_ids & held_out_ids) >= 0.98 * len(held_out_ids)
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "leaked"
        for row in predictions.values()
    )


def test_scores_match_reference_backoff_classifier(spark, model):
    texts = [prose(seed, 1 + seed % 4, "abcdeéfghßklmnz") for seed in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "12 ?!",
        "́",
        "только кириллица",
        LABELLED_DOCUMENTS[5][1].upper()[:30],
    ]
    rows = [*enumerate(texts), *[(None, "cab-dab")] * 2]
    docs = with_conflicting_columns(documents(spark, rows))
    predict = train_reference_classifier(LABELLED_DOCUMENTS)
    actual = collect_tuples(language.identify_languages(docs, model))
    assert actual == [(doc_id, *predict(text)) for doc_id, text in rows]
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_long_text_is_not_truncated(model):
    text = f"{LABELLED_DOCUMENTS[0][1]} " * 3000 + f"{LABELLED_DOCUMENTS[4][1]} " * 4000
    assert model.predict(pa.array([text])).field("lang_pred").to_pylist() == ["bb"]


def test_filter_drops_unidentified_documents_and_preserves_columns(spark, model):
    rows = enumerate(
        [LABELLED_DOCUMENTS[0][1], prose(9, 50, ALPHABETS["cc"]), None, "42", "да"]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = language.filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_tuples(filtered_df) == collect_tuples(docs)[:2]
    )


def test_small_training_sample_covers_every_language(spark, model):
    small_model = language.train_language_model(
        documents(spark, LABELLED_DOCUMENTS), sample_bytes=30
    )
    assert small_model.languages == model.languages == tuple(ALPHABETS)
    assert len(small_model.features) < len(model.features) / 2


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words")])
    result = language.identify_languages(docs, language.train_language_model(docs))
    assert collect_tuples(result) == [(1, "und", 0.0)]
