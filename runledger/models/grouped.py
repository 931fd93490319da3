"""A generalised linear model with shared features and a learned offset per group.

A workflow's own history is the strongest predictor for its runs, but there are too many workflows
for a coefficient vector. Group offsets are therefore stored in a table, learned by aggregation and
applied with a join. Features are split in the same way: the most frequent are fitted jointly with
MLlib, and the effects of the rest are stored in a second table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.folders import Folder
from runledger.functions import times
from runledger.functions.basics import alias_all, coalesce_zero
from runledger.operators.joins import lookup
from runledger.operators.rows import union_by_name
from runledger.session import materialize
from runledger.warehouse.store import Warehouse

# Maximum number of jointly fitted features. Solver memory is quadratic in this number.
_MAX_SHARED_FEATURES = 512
_L2_REG_PARAM = 1e-3

# Row count at which a non-shared feature's observed effect is shrunk by half.
_FEATURE_PRIOR_WEIGHT = 5


@dataclass(frozen=True)
class LabelFamily:
    """The GLM family and smoothing settings for a label.

    ``link`` maps a mean label to the scale on which effects are additive. ``prior`` is the default
    label, added as one pseudo-observation. ``evidence`` is the row count at which a group's own
    mean gets half of the weight.
    """

    name: str
    link: Callable[[Column], Column]
    prior: float
    evidence: float


@dataclass(frozen=True)
class GroupedModel:
    """Predicts ``label`` from ``traits`` (an array of string features) and the group columns."""

    shared: PipelineModel
    offsets: DataFrame
    effects: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, group_cols: Sequence[str], family: LabelFamily
    ) -> GroupedModel:
        """Fit initial offsets, then the shared GLM, final offsets and non-shared feature effects.

        The initial offsets stop a feature from absorbing the effect of the groups it occurs in.
        ``df`` is scanned several times.
        """
        prior_cols = alias_all(label=F.lit(family.prior), traits=F.lit(["prior"]))
        with_prior = union_by_name([df, df.sparkSession.range(1).select(prior_cols)])
        global_mean = with_prior.agg(F.avg("label")).first()[0]
        initial_offsets = _compute_group_offsets(
            df.withColumn("prediction", F.lit(global_mean)), group_cols, family
        )
        with_offsets = lookup(with_prior, initial_offsets, group_cols).fillna(
            0.0, ["offset"]
        )
        train_df = materialize(with_offsets.select("label", "traits", "offset"))
        stages = [
            CountVectorizer(
                inputCol="traits",
                outputCol="features",
                vocabSize=_MAX_SHARED_FEATURES,
                binary=True,
            ),
            GeneralizedLinearRegression(
                family=family.name, offsetCol="offset", regParam=_L2_REG_PARAM, tol=1e-3
            ),
        ]
        shared_model = Pipeline(stages=stages).fit(train_df)
        shared_predictions = shared_model.transform(df.withColumn("offset", F.lit(0.0)))
        offsets = materialize(
            _compute_group_offsets(shared_predictions, group_cols, family)
        )

        exploded_df = df.withColumn(
            "trait", F.explode(_non_shared_features(shared_model))
        )
        group_predictions = shared_model.transform(
            lookup(exploded_df, offsets, group_cols)
        )
        weight = (F.count("*") / (F.count("*") + _FEATURE_PRIOR_WEIGHT)).alias("weight")
        feature_family = replace(family, evidence=_FEATURE_PRIOR_WEIGHT)
        effects = _compute_group_offsets(
            group_predictions, ["trait"], feature_family, weight
        )
        return cls(shared_model, offsets, effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the expected label as ``prediction``.

        An unseen group falls back to the smoothed mean offset of the groups with the same value in
        the first group column. Unseen features have no effect.
        """
        group_cols = self.offsets.drop("offset").columns
        mean_offset = (F.sum("offset") / (F.count("*") + 1)).alias("typical")
        fallback_offsets = self.offsets.groupBy(group_cols[0]).agg(mean_offset)
        with_offsets = lookup(
            lookup(df, self.offsets, group_cols), fallback_offsets, group_cols[:1]
        )
        non_shared = _non_shared_features(self.shared).alias("others")
        # Effects were fitted independently, so normalise by total weight to avoid double counting.
        effect = (F.sum("offset") / F.greatest(F.sum("weight"), F.lit(1))).alias(
            "effect"
        )
        features = (
            df.select(non_shared).distinct().withColumn("trait", F.explode("others"))
        )
        effects = (
            lookup(features, self.effects, ["trait"], "inner")
            .groupBy("others")
            .agg(effect)
        )
        with_offsets = lookup(with_offsets.select("*", non_shared), effects, ["others"])
        offset = F.coalesce("offset", "typical", F.lit(0.0)) + coalesce_zero("effect")
        with_offsets = with_offsets.withColumn("offset", offset)
        return self.shared.transform(with_offsets).select(*df.columns, "prediction")

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model as the latest version of ``name``, retaining earlier versions."""
        path = warehouse.path(
            f"models/{name}/{times.format_path_timestamp(times.utc_now())}"
        )
        self.shared.save(f"{path}/shared")
        self.effects.write.parquet(f"{path}/effects")
        self.offsets.write.parquet(f"{path}/offsets")

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> GroupedModel:
        """Load the latest fully written version of ``name``."""
        folder = Folder(warehouse.spark, warehouse.path(f"models/{name}"))
        versions = [
            version
            for version in folder.names()
            if folder.holds(f"{version}/offsets/_SUCCESS")
        ]
        if not versions:
            raise FileNotFoundError(f"No model has been saved in {folder.path}.")
        path = f"{folder.path}/{versions[-1]}"
        tables = (
            warehouse.spark.read.parquet(f"{path}/{name}")
            for name in ("offsets", "effects")
        )
        return cls(PipelineModel.load(f"{path}/shared"), *tables)


def _non_shared_features(shared_model: PipelineModel) -> Column:
    """Return the features of a row that have no coefficient in the shared model."""
    vocabulary = F.from_json(
        F.lit(json.dumps(shared_model.stages[0].vocabulary)), "array<string>"
    )
    return F.array_except("traits", vocabulary)


def _compute_group_offsets(
    predictions: DataFrame,
    group_cols: Sequence[str],
    family: LabelFamily,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's residual on the link scale, shrunk towards zero for small groups."""
    expected = F.avg("prediction")
    observed = (F.sum("label") + expected * family.evidence) / (
        F.count("*") + family.evidence
    )
    return predictions.groupBy(*group_cols).agg(
        (family.link(observed) - family.link(expected)).alias("offset"), *extra_aggs
    )
