"""Cluster workflows into monitoring tiers by run frequency, duration and failure rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes
from runledger.functions.basics import alias_all
from runledger.schemas import DOUBLE, INT, LONG, WORKFLOW_KEY, columns
from runledger.session import materialize, run_concurrently
from runledger.sources.feeds import get_latest_workflow_runs
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import Table

_PROFILE_SCHEMA = columns(log_runs=DOUBLE, log_duration=DOUBLE, failure_rate=DOUBLE)
CLUSTER_CENTRES = Table(
    "workflow_clusters", columns(columns(cluster=INT, workflows=LONG), _PROFILE_SCHEMA)
)


def build_workflow_profiles(workflow_feed: DataFrame) -> DataFrame:
    """Compute the log count, mean log duration and failure rate of finished runs per workflow."""
    return (
        get_latest_workflow_runs(
            workflow_feed, *WORKFLOW_KEY, "status", "duration_in_ms"
        )
        .where(
            outcomes.is_finished()
            & F.isnotnull("pipeline_name")
            & (F.col("duration_in_ms") >= 0)
        )
        .groupBy(*WORKFLOW_KEY)
        .agg(
            *alias_all(
                log_runs=F.log(F.count("*")),
                log_duration=F.avg(F.log1p("duration_in_ms")),
                failure_rate=F.avg(outcomes.failed().cast("double")),
            )
        )
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, attempts: int
) -> DataFrame:
    # MLlib's k-means fails with fewer than two distinct points.
    if len(profiles.select(*_PROFILE_SCHEMA.names).distinct().take(2)) < 2:
        return profiles.withColumn("cluster", F.lit(0))
    assembled_df = VectorAssembler(
        inputCols=_PROFILE_SCHEMA.names, outputCol="profile"
    ).transform(profiles)
    scaler = StandardScaler(inputCol="profile", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    fit_tasks = [
        partial(
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit, scaled_df
        )
        for seed in range(attempts)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df).drop("profile", "features")


def cluster_workflows(
    warehouse: Warehouse,
    workflow_feed: DataFrame,
    num_clusters: int = 6,
    attempts: int = 4,
) -> DataFrame:
    """Return each workflow's profile and ``cluster``, using k-means on standardised profiles.

    K-means can converge to a poor local optimum, so it runs ``attempts`` times and the model with
    the lowest training cost is used. Cluster sizes and centres are written to ``workflow_clusters``.
    """
    clustered_df = _assign_clusters(
        materialize(build_workflow_profiles(workflow_feed)), num_clusters, attempts
    )
    centre_aggs = {name: F.avg(name) for name in _PROFILE_SCHEMA.names}
    warehouse.replace(
        CLUSTER_CENTRES,
        clustered_df.groupBy("cluster").agg(
            *alias_all(workflows=F.count("*"), **centre_aggs)
        ),
    )
    return clustered_df
