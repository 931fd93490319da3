"""Word-based language identification with backoff to character n-grams.

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its longest known n-grams, backing off as far as single characters
(Jauhiainen, Lindén and Jauhiainen, 2016). The language with the highest total score is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero
from runledger.llm import arrays
from runledger.llm.arrays import DictionaryEncodedWords
from runledger.llm.runtime import distribute_library
from runledger.operators.ordered import before, sort_within_groups

UNDETERMINED = "und"

# Feature order used for whole words. Character n-grams have order n.
_WORD_FEATURE_ORDER = 0

# More labels than this can't all be languages, and would make the model too large to broadcast.
_MAX_LANGUAGES = 10_000

# Pseudocount for features unseen in a language, relative to the largest language's total count.
_SMOOTHING_COUNT = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and n-grams, stored as gains over the unseen-feature baseline.

    Entries use a CSR layout: feature ``i`` has hash ``features[i]`` and spans ``offsets[i]`` to
    ``offsets[i + 1]``, with one entry for each language in which it was observed.
    """

    languages: tuple[str, ...]
    longest_gram: int
    features: np.ndarray
    offsets: np.ndarray
    entry_language: np.ndarray
    entry_gain: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. See :func:`identify_languages`."""
        tokens, words = _tokenize(texts)
        gains, is_known = self._word_gains(words.distinct)

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return tokens.totals(words.totals(per_word.astype(np.float64)))

        word_counts = sum_per_text(np.ones(len(words.distinct)))
        language_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_words = word_counts > 0
            logits = np.array([sum_per_text(row) for row in gains])[
                :, has_words
            ] / np.sqrt(word_counts[has_words])
            language_idx[has_words] = logits.argmax(axis=0)
            confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
            score[has_words] = (
                confidence * sum_per_text(is_known)[has_words] / word_counts[has_words]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    @cached_property
    def _feature_index(self) -> pd.Index:
        return pd.Index(self.features)

    def _word_gains(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the language-by-word gain matrix and a mask of words with any known feature."""
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        is_known = np.zeros(len(words), bool)
        for order in (_WORD_FEATURE_ORDER, *range(self.longest_gram, 0, -1)):
            pending_idx = np.flatnonzero(~is_known)
            word_idx, hashes = _extract_features(words.take(pending_idx), order)
            feature_idx = self._feature_index.get_indexer(hashes)
            word_idx = pending_idx[word_idx[feature_idx >= 0]]
            feature_idx = feature_idx[feature_idx >= 0]
            match_idx, position = arrays.segment_indices(
                self.offsets[feature_idx + 1] - self.offsets[feature_idx]
            )
            entry_idx = self.offsets[feature_idx[match_idx]] + position
            entry_word_idx = word_idx[match_idx]
            contribution = (
                self.entry_gain[entry_idx]
                / np.bincount(word_idx).astype(np.float32)[entry_word_idx]
            )
            np.add.at(
                gains.reshape(-1),
                self.entry_language[entry_idx] * len(words) + entry_word_idx,
                contribution,
            )
            is_known[word_idx] = True
        return gains, is_known


def train_language_model(
    labelled_df: DataFrame, sample_bytes: int = 32 << 20, longest_gram: int = 5
) -> LanguageModel:
    """Train a model on ``labelled_df(text, lang)``, ignoring rows with a null label or no letters.

    The model is broadcast, so it is fitted on a bounded, stratified sample: whole, deduplicated
    texts are taken in hash order until each language reaches its equal share of ``sample_bytes``.
    All words and n-grams in the sample are kept. With no valid rows, the model has no languages.
    """
    distribute_library(labelled_df.sparkSession)

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for counts in _count_features(texts, longest_gram):
                    yield counts.append_column("lang", pa.repeat(language, len(counts)))

    counts = (
        _sample_training_texts(labelled_df, sample_bytes)
        .repartition(ceil(sample_bytes / arrays.SLICE_BYTES))
        .mapInArrow(
            count_by_language, "order long, feature long, count long, lang string"
        )
        .groupBy("order", "feature", "lang")
        .agg(F.sum("count").alias("count"))
    )
    return _fit_model(counts.toArrow(), longest_gram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs(doc_id, text)``.

    The score, from 0 to 1, is the predicted language's probability times the fraction of words with
    any known feature, so a text in an unknown script scores 0. Neighbouring words aren't
    independent, so summed gains are divided by the square root of the word count. Ties are broken
    by language name. A text that is null or has no letters is ``und`` with score 0, as is every
    text if the model has no languages. Null ids and duplicate rows are preserved.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("prediction")
    return docs.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows of ``docs`` with an identified language scoring >= ``min_score``."""
    prediction = _predict_language(docs.sparkSession, model)
    scored_df = docs.select(*alias_all(row=F.struct("*"), prediction=prediction))
    is_identified = F.col("prediction.lang_pred") != UNDETERMINED
    return scored_df.where(
        is_identified & (F.col("prediction.score") >= min_score)
    ).select("row.*")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    # Memory per slice grows with words x languages, so use smaller slices for more languages.
    slice_bytes = arrays.SLICE_BYTES // (1 + len(model.languages) // 100)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = [
            texts[start:end] for start, end in arrays.slice_bounds(texts, slice_bytes)
        ] or [texts]
        return pa.concat_arrays(
            [broadcast_model.value.predict(part) for part in slices]
        )

    # Mark as nondeterministic so the optimizer doesn't inline the UDF wherever its result is used.
    return predict.asNondeterministic()("text")


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    sizes = valid_df.groupBy("lang", "draw").agg(
        F.max(F.octet_length("text")).alias("size")
    )
    sorted_sizes = sort_within_groups(sizes, ["lang"], ["draw"])
    num_languages = sorted_sizes.rows.select("lang").distinct().count()
    if num_languages > _MAX_LANGUAGES:
        raise ValueError(f"{num_languages} different labels can't all be languages.")
    bytes_per_language = sample_bytes / max(1, num_languages)
    cutoffs_df = (
        sorted_sizes.with_totals(ahead=before(F.sum, "size"))
        .rows.where(coalesce_zero("ahead") < bytes_per_language)
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )
    # Safe to broadcast: one row per language, and the language count was checked above.
    sampled_df = valid_df.join(F.broadcast(cutoffs_df), "lang").where(
        "draw <= last_draw"
    )
    return sampled_df.select("lang", "text").distinct()


def _tokenize(texts: pa.Array) -> tuple[DictionaryEncodedWords, DictionaryEncodedWords]:
    """Return the space-delimited tokens and the lowercased letter sequences within them."""
    tokens = DictionaryEncodedWords.between_spaces(texts)
    words = DictionaryEncodedWords.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    )
    return tokens, words.where(pc.match_substring_regex(words.distinct, r"\pL"))


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. Words are space-padded when ``order > 1``."""
    if order == _WORD_FEATURE_ORDER:
        return np.arange(len(words)), arrays.hash_strings(words)
    padding = " " if order > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    word_idx, position = arrays.segment_indices(np.maximum(lengths - order + 1, 0))
    starts = arrays.lengths_to_offsets(lengths)[word_idx] + position
    hashes = arrays.mix64(np.full(len(starts), order, np.uint64))
    for step in range(order):
        hashes = arrays.mix64(hashes + code_points[starts + step])
    return word_idx, hashes


def _count_features(texts: pa.Array, longest_gram: int) -> Iterator[pa.RecordBatch]:
    tokens, words = _tokenize(texts)
    token_counts = np.bincount(tokens.index, minlength=len(tokens.distinct))
    word_counts = np.bincount(
        words.index, np.repeat(token_counts, np.diff(words.offsets))
    )
    for order in range(longest_gram + 1):
        word_idx, hashes = _extract_features(words.distinct, order)
        codes, features = pd.factorize(hashes)
        yield pa.record_batch(
            {
                "order": np.full(len(features), order),
                "feature": features.view(np.int64),
                "count": np.bincount(codes, word_counts[word_idx]).astype(np.int64),
            }
        )


def _fit_model(counts: pa.Table, longest_gram: int) -> LanguageModel:
    counts = counts.sort_by("feature")
    languages = counts["lang"].unique().sort()
    language_idx = pc.index_in(counts["lang"], languages).to_numpy()
    order = counts["order"].to_numpy()
    count = counts["count"].to_numpy()
    totals = np.zeros((longest_gram + 1, len(languages)), np.int64)
    np.add.at(totals, (order, language_idx), count)
    unseen_prob = _SMOOTHING_COUNT / totals.max(axis=1, initial=1)
    gain = np.log(count / totals[order, language_idx] / unseen_prob[order]).astype(
        np.float32
    )
    features, entry_counts = np.unique(counts["feature"].to_numpy(), return_counts=True)
    return LanguageModel(
        languages=tuple(languages.to_pylist()),
        longest_gram=longest_gram,
        features=features.view(np.uint64),
        offsets=arrays.lengths_to_offsets(entry_counts),
        entry_language=language_idx,
        entry_gain=gain,
    )
