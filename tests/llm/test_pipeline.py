"""Test each pipeline stage's output and that a full run matches running the stages in sequence."""

from collections import Counter

import corpus_pipeline
from runledger.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    append_suffix_to_words,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    clean = [(i, prose(i), "en", "large") for i in range(40)]
    clean += [(40, prose(40), None, None), (None, prose(41, 5000), "en", "large")]
    numeric_text = " ".join(map(str, range(1000, 1100)))
    unknown_language = [(50, None, "en", "large"), (51, numeric_text, "en", None)]
    # Synthetic spam and a text below the minimum length.
    low_quality = [
        (60, prose(60).replace(" ", "$$$ "), "en", "large"),
        (61, prose(61, 20), "en", "large"),
    ]
    duplicates = [
        clean[0],
        (70, clean[1][1], "en", None),
        (71, append_suffix_to_words(clean[2][1], 50), "en", "large"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + unknown_language + low_quality + duplicates)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, *intermediate_dfs, packed_df = results
    assert all(df.columns == docs.columns for df in intermediate_dfs)
    language_filtered, quality_filtered, deduplicated, mixed = (
        Counter(r[:4] for r in df.collect()) for df in intermediate_dfs
    )
    assert language_filtered == Counter(clean + low_quality + duplicates)
    assert quality_filtered == Counter(clean + duplicates)
    assert deduplicated == Counter(clean)
    assert set(mixed) < set(clean) and mixed[clean[40]] == 3

    token_counts = Counter()
    for piece in packed_df.collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        row[0]: n * (len(encode(row[1])) + 1) for row, n in mixed.items()
    }
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == collect_tuples(
        packed_df
    )


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
