"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Text metrics are computed once. The distribution of each signal is stored, per language and source,
in a sketch with logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). Sketches are merged by
summing their counts, so the quantiles do not depend on partitioning or task retries. A document is
kept if every signal lies within the interquartile range (IQR) thresholds of its group. If both
quartiles are zero, the threshold is derived from the group's non-zero values instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.basics import (
    bind,
    alias_all,
    coalesce_empty_array,
    make_struct,
)
from runledger.llm import text
from runledger.operators.joins import lookup
from runledger.session import materialize

_GROUP_KEYS = ["lang", "source"]
_IDENTITY_KEYS = ["doc_id", *_GROUP_KEYS, "text_hash"]
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WINDOW_WORDS = 3

# Minimum number of buckets between the 10th and 90th percentiles. With fewer, the values may come
# from duplicates of a single text and give no usable estimate of the spread.
_MIN_BUCKETS = 10


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics from :func:`compute_text_metrics`.

    ``padding`` is added to the denominator so that one duplicate line doesn't reject a short text.

    The spread is the IQR, floored at ``least_spread``: a group may consist mostly of duplicates of
    one text, and any deviation would otherwise be an outlier.

    If both quartiles are zero, the spread is the 90th percentile of the non-zero values, even if it
    is below ``least_spread``. Values above the default threshold implied by ``least_spread`` are
    excluded so that low-quality texts can't inflate their own threshold. The default threshold
    applies only if the whole corpus has too few remaining values for an estimate.
    """

    name: str
    count: str
    per: str
    least_spread: float
    may_be_too_low: bool = False
    padding: int = 0

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, F.col(self.per) + self.padding)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for :func:`assess_quality`.

    A text with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them in
    repeated n-grams, fails the base rules and is excluded from the sketches. Thresholds lie
    ``reach`` times the spread outside the quartiles. A group with fewer than ``min_group_size``
    texts falls back to the merged sketches of its language or, if that is also too small, of the
    corpus; the same fallback applies to its non-zero values. ``accuracy`` is the relative error of
    the quantile estimates.
    """

    signals: tuple[QualitySignal, ...] = (
        QualitySignal(
            "word_length",
            "word_chars",
            "n_words",
            least_spread=0.6,
            may_be_too_low=True,
        ),
        QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.04),
        QualitySignal(
            "duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15, padding=1
        ),
        QualitySignal(
            "repeated_words", "n_repeat_words", "n_words", least_spread=0.12, padding=50
        ),
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group_size: int = 100
    accuracy: float = 0.005


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs(doc_id, text, lang, source)``.

    Returns ``doc_id``, metrics from :func:`compute_text_metrics`, ``base_failed``, ``kept`` and
    ``outliers`` (the names of the signals outside their thresholds). A null or empty text has no
    words and therefore fails. A null language or source is treated as a regular group key.
    Duplicate rows are each counted in the statistics and each produce an output row.
    """
    return _evaluate_rules(docs, rules).select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged. Ids need not be unique."""
    rejected_keys = (
        _evaluate_rules(docs, rules)
        .where(~F.col("kept"))
        .select(_IDENTITY_KEYS)
        .distinct()
    )
    keyed_docs = docs.select(*_identity_columns(), F.struct("*").alias("row"))
    return lookup(
        keyed_docs, materialize(rejected_keys), _IDENTITY_KEYS, "left_anti"
    ).select("row.*")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the following metrics over the full text of each document:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of symbol characters;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and how many duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    """
    lines = coalesce_empty_array(
        F.filter(F.split("text", "\n"), lambda line: text.has_word(line))
    )
    parsed_df = docs.select(
        *_identity_columns(),
        *alias_all(
            words=text.split_words("text"),
            lines=lines,
            symbols=text.symbol_count("text"),
        ),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("words")),
    }
    return parsed_df.select(
        *_IDENTITY_KEYS,
        *(expr.cast("long").alias(name) for name, expr in metrics.items()),
    )


def _identity_columns() -> list[Column | str]:
    return ["doc_id", *_GROUP_KEYS, F.xxhash64("text").alias("text_hash")]


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-gram hashes makes duplicates adjacent, which keeps the cost at O(n log n).
    """

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return make_struct(content=ngram_hash, start=start)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            adjacent_hashes = (
                F.get(ngrams, index + offset)["content"] for offset in (-1, 1)
            )
            return ngram["content"].isin(*adjacent_hashes)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    last_start = F.size(words) - _WINDOW_WORDS
    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_ngram))
    return F.when(
        last_start > 0, bind(bind(ngrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def build_sketches(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``count`` of texts per ``lang``, ``source``, ``signal`` and ``bucket``.

    Sketches are mergeable: the union of several batches' sketches is a sketch of all their texts.
    """
    bucket_width = 2 * math.log1p(rules.accuracy)

    def bucketize(signal: QualitySignal) -> Column:
        centre = F.exp(F.rint(F.log(signal.value) / bucket_width) * bucket_width)
        return make_struct(
            signal=F.lit(signal.name), bucket=F.coalesce(centre, F.lit(0.0))
        )

    buckets = F.inline(F.array(*map(bucketize, rules.signals)))
    bucketed_df = metrics_df.where(~_fails_base_rules(rules)).select(
        *_GROUP_KEYS, buckets
    )
    return bucketed_df.groupBy(*_GROUP_KEYS, "signal", "bucket").count()


def compute_thresholds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``signal``."""
    stats_df = _estimate_quantiles(sketches, _GROUP_KEYS, "own", rules)
    stats_df = lookup(
        stats_df,
        _estimate_quantiles(sketches, ["lang"], "language", rules),
        ["lang", "signal"],
    )
    # The corpus-level quantiles have one row per signal, so they are safe to broadcast.
    stats_df = stats_df.join(
        F.broadcast(_estimate_quantiles(sketches, [], "corpus", rules)), "signal"
    )
    scopes = map(F.col, ("own", "language"))
    eligible_scopes = (
        F.when(scope["size"] >= rules.min_group_size, scope) for scope in scopes
    )
    quantiles = F.coalesce(*eligible_scopes, "corpus")
    tail = F.when(
        quantiles["upper"] == 0, F.coalesce("own.tail", "language.tail", "corpus.tail")
    )
    spread = F.coalesce(
        tail, F.greatest(quantiles["upper"] - quantiles["lower"], _min_spread(rules))
    )
    margin = rules.reach * spread
    is_two_sided = F.col("signal").isin(
        [s.name for s in rules.signals if s.may_be_too_low]
    )
    low = F.when(is_two_sided, quantiles["lower"] - margin)
    high = quantiles["upper"] + margin
    return stats_df.select(*_GROUP_KEYS, "signal", *alias_all(low=low, high=high))


def _min_spread(rules: QualityRules) -> Column:
    spread_by_signal = F.create_map(
        *(F.lit(x) for s in rules.signals for x in (s.name, s.least_spread))
    )
    return spread_by_signal[F.col("signal")]


def _estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], output_col: str, rules: QualityRules
) -> DataFrame:
    """Merge the sketches by ``keys`` and estimate the quantiles of each signal.

    A sketch has at most a few thousand buckets, so the window partitions stay small.

    ``tail`` is the 90th percentile of the non-zero values within the default threshold, or null if
    there are too few of them or they vary too little.
    """
    merged_df = sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy(*keys, "signal")
    bucket = F.col("bucket")

    def cumulative_fraction(count_col: str) -> Column:
        return F.sum(count_col).over(window.orderBy("bucket")) / F.sum(count_col).over(
            window
        )

    def quantile(rank_col: str, probability: float) -> Column:
        return F.min(F.when(F.col(rank_col) >= probability, bucket))

    is_small_nonzero = (bucket > 0) & (bucket <= rules.reach * _min_spread(rules))
    ranked_df = merged_df.withColumn(
        "small", F.when(is_small_nonzero, F.col("count"))
    ).withColumns(
        {
            "rank": cumulative_fraction("count"),
            "small_rank": cumulative_fraction("small"),
        }
    )
    has_enough_buckets = (
        F.count_if(F.col("small_rank").between(0.1, 0.9)) >= _MIN_BUCKETS
    )
    summary = make_struct(
        size=F.sum("count"),
        lower=quantile("rank", 0.25),
        upper=quantile("rank", 0.75),
        tail=F.when(
            has_enough_buckets & (F.sum("small") >= rules.min_group_size),
            quantile("small_rank", 0.9),
        ),
    )
    return ranked_df.groupBy(*keys, "signal").agg(summary.alias(output_col))


def _fails_base_rules(rules: QualityRules) -> Column:
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return (word_count < rules.min_words) | is_repetitive


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = materialize(compute_text_metrics(docs))
    bounds_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    thresholds_df = compute_thresholds(
        materialize(build_sketches(metrics_df, rules)), rules
    )
    thresholds_df = materialize(
        thresholds_df.groupBy(_GROUP_KEYS).agg(bounds_by_signal.alias("fences"))
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("fences")[signal.name]
        is_outlier = (signal.value < bounds["low"]) | (signal.value > bounds["high"])
        return F.when(is_outlier, F.lit(signal.name))

    outliers = F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    return (
        lookup(metrics_df, thresholds_df, _GROUP_KEYS)
        .withColumns({"base_failed": _fails_base_rules(rules), "outliers": outliers})
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )
