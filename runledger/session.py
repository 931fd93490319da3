"""Helpers for materializing intermediate results and running Spark jobs concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from runledger.folders import TempFolder

T = TypeVar("T")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Payloads are read and rewritten whole, so shredding them into Parquet columns only adds overhead.
PARQUET_OPTIONS = {"spark.sql.variant.inferShreddingSchema": False}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runledger-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory. Its contents are deleted when Spark exits."""
    return f"{TempFolder(spark, get_shared_dir(spark)).path}/{label}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to the shared directory and return a scan of the result.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it really is small. The files
    are removed when the application ends.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(
        spark, rows, TempFolder(spark, get_shared_dir(spark))
    )


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Use it to share a batch across writes.

    The scan is bound to ``spark``. That matters for a micro-batch of a stateful stream, whose own
    session has adaptive query execution disabled. Filters on ``partition_by`` prune partitions.
    """
    temp_dir = TempFolder(spark, get_shared_dir(spark))
    try:
        yield _materialize_to_parquet(spark, rows, temp_dir, partition_by)
    finally:
        temp_dir.remove()


@contextmanager
def passes(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` function for loop iterations, and delete all its files on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(spark, rows))


def _materialize_to_parquet(
    spark: SparkSession,
    rows: DataFrame,
    temp_dir: TempFolder,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    writer = rows.write.options(**PARQUET_OPTIONS).mode("append")
    writer.parquet(temp_dir.path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(temp_dir.path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order.

    If a job fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
