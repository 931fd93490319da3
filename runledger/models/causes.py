"""Group failure messages by root cause, regardless of wording or language.

Messages are normalised to signatures, and each signature is assigned by the first matching rule:

``code``
    A majority of its failures with an error code share the same code. This links translated and
    reworded messages even if they have no words in common.
``vocabulary``
    It has no majority code, but most of its words, weighted by rarity, predict the same code.
``wording``
    It differs by one word from other unassigned signatures, directly or transitively.
``alone``
    No other rule applies, so it forms its own cause.

There are no pairwise comparisons: every step is an aggregation or a lookup join. Signatures can be
arbitrarily long, so DataFrames with one row per word are keyed by a digest instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import messages
from runledger.functions.basics import bind, alias_all, coalesce_empty_array
from runledger.operators.graphs import connected_components
from runledger.operators.joins import lookup
from runledger.operators.rows import observe_counts
from runledger.session import materialize

_NO_MESSAGE = "(no message)"

# Messages that share fewer words than this have too little overlap to count as similar.
_MIN_SHARED_WORDS = 3


def _aggregate_signatures(failures: DataFrame) -> DataFrame:
    """Return each signature's ``words``, failure count, time range and majority ``code``."""
    code = F.nullif("error_code", F.lit(""))
    # Failures without a message are identified by their error code only.
    fallback_signature = F.concat_ws(" ", F.lit(_NO_MESSAGE), code)
    signature = F.coalesce(F.nullif("signature", F.lit("")), fallback_signature)
    coded_count = F.when(F.isnotnull("code"), F.col("failures"))
    majority_code = F.when(
        F.max(coded_count) * 2 > F.sum(coded_count), F.max_by("code", coded_count)
    )
    time_range_aggs = alias_all(
        first_seen=F.min("first_seen"), last_seen=F.max("last_seen")
    )
    words = F.when(
        ~F.col("signature").startswith(_NO_MESSAGE), messages.words("signature")
    )
    return (
        failures.withColumns(
            dict.fromkeys(("first_seen", "last_seen"), F.col("last_updated"))
        )
        .groupBy(*alias_all(signature=signature, code=code))
        .agg(F.count("*").alias("failures"), *time_range_aggs)
        .groupBy("signature")
        .agg(
            *alias_all(code=majority_code, failures=F.sum("failures")), *time_range_aggs
        )
        .withColumns({"digest": F.unhex(F.sha2("signature", 256)), "words": words})
    )


def _infer_error_codes(signatures: DataFrame, num_coded_signatures: int) -> DataFrame:
    """Infer a ``likely_code`` for signatures without a code by weighted majority vote of words.

    Each word votes for its most frequent code, scaled by that code's share of its occurrences.
    Rare words have the highest weight, and a word never seen with a code counts against all codes.
    """
    words = signatures.select("digest", "code", F.explode("words").alias("word"))
    vocabulary = (
        words.where(F.isnotnull("code"))
        .groupBy("word", "code")
        .count()
        .groupBy("word")
        .agg(*alias_all(seen=F.sum("count"), most=F.max(F.struct("count", "code"))))
    )
    idf_weight = F.log1p(num_coded_signatures / F.greatest("seen", F.lit(1)))
    vote = idf_weight * F.col("most.count") / F.col("seen")
    has_majority = F.max("votes") * 2 > F.sum("weight")
    return (
        lookup(words.where(F.isnull("code")), vocabulary, ["word"])
        .groupBy("digest", F.col("most.code").alias("likely_code"))
        .agg(*alias_all(weight=F.sum(idf_weight), votes=F.sum(vote)))
        .groupBy("digest")
        .agg(
            F.when(has_majority, F.max_by("likely_code", "votes")).alias("likely_code")
        )
    )


def _leave_one_out_hashes(word_hashes: Column) -> Column:
    """Return XOR hashes of the full word set and, if large enough, each leave-one-out subset."""
    full_hash = F.aggregate(
        word_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    removable_hashes = F.when(F.size(word_hashes) > _MIN_SHARED_WORDS, word_hashes)
    xor_masks = F.array_append(coalesce_empty_array(removable_hashes), 0)
    return bind(
        full_hash,
        lambda total: F.transform(xor_masks, lambda mask: total.bitwiseXOR(mask)),
    )


def _cluster_similar_signatures(signatures: DataFrame) -> DataFrame:
    """Assign a ``family`` to signatures that match after dropping at most one word from each."""
    fingerprints = bind(
        F.transform("words", lambda word: F.xxhash64(word)), _leave_one_out_hashes
    )
    candidates = signatures.where(F.size("words") >= _MIN_SHARED_WORDS)
    fingerprint_df = candidates.select(
        *alias_all(source="digest", fingerprint=F.explode(fingerprints))
    )
    # Link each signature to the smallest digest with the same fingerprint to avoid all-pairs edges.
    min_digests = fingerprint_df.groupBy("fingerprint").agg(
        F.min("source").alias("target")
    )
    edges = lookup(fingerprint_df, min_digests, ["fingerprint"]).where(
        F.col("source") != F.col("target")
    )
    return connected_components(edges).select(
        *alias_all(digest="node", family="component")
    )


def group_failures_by_cause(failures: DataFrame) -> DataFrame:
    """Return one row per failure signature with its ``cause`` and the matching rule (``evidence``).

    Each cause is named after its most frequent signature. ``cause_code`` is its error code, if any,
    and ``cause_failures`` is its total failure count, for prioritising triage.
    """
    signatures, observation = observe_counts(
        _aggregate_signatures(failures), coded=F.isnotnull("code")
    )
    signatures = materialize(signatures)
    likely_codes = _infer_error_codes(signatures, observation.get["coded"])
    signatures = materialize(signatures.join(likely_codes, "digest", "left"))
    signatures = signatures.withColumn("cause_code", F.coalesce("code", "likely_code"))

    is_unassigned = F.isnull("cause_code")
    evidence = (
        F.when(F.isnotnull("code"), "code")
        .when(F.isnotnull("likely_code"), "vocabulary")
        .when(F.isnotnull("family"), "wording")
        .otherwise("alone")
    )
    assigned_df = (
        signatures.join(
            _cluster_similar_signatures(signatures.where(is_unassigned)),
            "digest",
            "left",
        )
        .withColumn("evidence", evidence)
        .withColumn("family", F.when(is_unassigned, F.coalesce("family", "digest")))
    )

    cause_key = ["cause_code", "family"]
    top_signature = F.min_by("signature", F.struct(-F.col("failures"), "signature"))
    causes = assigned_df.groupBy(cause_key).agg(
        *alias_all(cause=top_signature, cause_failures=F.sum("failures"))
    )
    signature_cols = ("signature", "evidence", "failures", "first_seen", "last_seen")
    return lookup(assigned_df, causes, cause_key).select(
        "cause", "cause_code", "cause_failures", *signature_cols
    )
