"""Mix sources to target weights, with built-in functions alone.

A source first gives as many complete epochs as fit its target. The rest is a weighted sample
without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key divided
by its quality, and documents are taken by rising key until their sizes add up to what is missing.

The plan is one row per source, so applying it needs no join between documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import bind, alias_all, coalesce_zero, make_struct
from runledger.llm import text
from runledger.operators.joins import lookup
from runledger.operators.ordered import (
    after,
    before,
    sort_within_groups,
    with_global_row_number,
    overall,
)
from runledger.session import materialize

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class Mixture:
    """How often each document is taken. Made by :func:`mix_sources`.

    ``plan`` holds each ``source`` with its ``source_size``, ``target``, complete ``epochs`` and the
    ``last_key`` that is taken once more.
    """

    plan: DataFrame
    _draws: DataFrame
    _drawn_rows: DataFrame

    def report(self) -> DataFrame:
        """One row per document, with the number of its ``copies`` and the words ``taken``."""
        taken = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(self._draws).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken,
            "source",
            "copies",
            "quality",
        )

    def documents(self) -> DataFrame:
        """The mixed corpus: each input row, unchanged, as often as it is taken."""
        copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._with_copies(self._drawn_rows).select("row", copy).select("row.*")

    def _with_copies(self, draws: DataFrame) -> DataFrame:
        once_more = coalesce_zero((F.col("key") <= F.col("last_key")).cast("int"))
        copies = F.when(F.col("size") > 0, F.col("epochs") + once_more).otherwise(0)
        return lookup(draws, self.plan, ["source"]).withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Share a ``budget`` of words among the sources of ``docs(doc_id, text, source)``.

    The budget is by default the size of the corpus. It is shared by ``weights(source, weight)``. No
    target exceeds ``max_epochs`` times its source's size; the excess is shared again by weight.
    What a source gives misses its target by at most half of one document.

    ``quality`` is a deterministic expression over ``docs``, by default :func:`text_quality`. A
    document whose quality is null, NaN or not positive is drawn after practically all others.

    Null is a source like any other, and a source without a positive weight gives nothing. A null or
    blank text has size 0 and is never taken. Rows equal in id and text draw the same key, so they
    count as one document of their joint size. The same rows and ``seed`` give the same mixture.
    """
    drawn_rows = _assign_sampling_keys(docs, quality, seed)
    draws = materialize(drawn_rows.drop("row"))
    sizes = materialize(draws.groupBy("source").agg(F.sum("size").alias("source_size")))
    if budget is None:
        budget = sizes.agg(coalesce_zero(F.sum("source_size"))).first()[0]
    epochs = coalesce_zero(F.floor(F.try_divide("target", "source_size")))
    targets = materialize(
        _allocate_budget(sizes, weights, budget, max_epochs).withColumn(
            "epochs", epochs
        )
    )
    plan = lookup(targets, _compute_cutoff_keys(draws, targets), ["source"])
    return Mixture(materialize(plan), draws, drawn_rows)


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in the order of their names, null last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("number") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def text_quality_score(words: Column, symbols: Column) -> Column:
    """Distinct words over words and symbols: near 1 for prose, low for repetition and markup."""
    return F.try_divide(
        F.size(F.array_distinct(words)), F.size(words).cast("long") + symbols
    )


def _assign_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    def measures(words: Column) -> Column:
        given = (
            text_quality_score(words, text.symbol_count("text"))
            if quality is None
            else quality
        )
        usable = F.greatest(
            F.nanvl(given.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
        )
        return make_struct(size=F.size(words).cast("long"), quality=usable)

    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    measured = docs.select(
        "doc_id",
        "source",
        *alias_all(
            row=F.struct("*"),
            measures=bind(text.split_words("text"), measures),
            exponential=-F.log((bits + 0.5) / 2**52),
        ),
    )
    key = (F.col("exponential") / F.col("measures.quality")).alias("key")
    return measured.select("doc_id", "source", "row", "measures.*", key)


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Water-filling without iteration.

    Order the sources by the level, in words per unit of weight, at which they reach their cap.
    Supposing that all before some source are capped gives a level; the true level is the highest.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    weights = weights.where((weight > 0) & ~F.isnan(weight))
    weights = weights.groupBy("source").agg(F.max(weight).alias("weight"))
    weighted = lookup(sizes, weights, ["source"])
    weighted = weighted.withColumns(
        {"shares": weight.isNotNull(), "capped_at": cap / weight}
    )
    level = (float(budget) - coalesce_zero("capped")) / (
        weight + coalesce_zero("later_weight")
    )
    levelled = (
        sort_within_groups(weighted, ["shares"], ["capped_at", "source"])
        .with_totals(capped=before(F.sum, cap), later_weight=after(F.sum, weight))
        .with_totals(level=overall(F.max, level))
    )
    target = F.when(F.col("shares"), F.least(cap, F.col("level") * weight)).otherwise(
        0.0
    )
    return levelled.rows.select("source", "source_size", target.alias("target"))


def _compute_cutoff_keys(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the greatest key whose document lies mostly within the fractional epoch."""
    by_key = draws.groupBy("source", "key").agg(F.sum("size").alias("size"))
    summed = (
        sort_within_groups(by_key, ["source"], ["key"])
        .with_totals(ahead=before(F.sum, "size"))
        .rows
    )
    missing = F.col("target") - F.col("epochs") * F.col("source_size")
    return (
        lookup(summed, targets, ["source"])
        .where(coalesce_zero("ahead") + F.col("size") / 2 < missing)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
