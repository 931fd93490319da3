"""Cluster utilities for the operators: intermediate tables, shared files and code distribution."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from runledger.folders import Folder, TempFolder
from runledger.functions.basics import alias_all
from runledger.llm.arrays import SLICE_BYTES
from runledger.session import get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Typical size of a Parquet row group, the smallest split that a task can read.
_ROW_GROUP_BYTES = 128 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``path`` and the path within it. Safe to call on executors.

    A path without a scheme is treated as local. Hadoop's ``s3a`` scheme maps to Arrow's ``s3``.
    """
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raises ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.make(".")
    return folder.uri


def read_with_min_parallelism(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if the scan would leave cores idle.

    Processing text costs far more than shuffling it. Large tables are never repartitioned here.
    """
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = Folder(spark, path).usage()
    needs_repartition = (
        num_files < num_cores
        and SLICE_BYTES < total_bytes < num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if needs_repartition else df


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was already submitted as an archive.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = TempFolder(spark, get_shared_dir(spark))
        zip_name = f"{package_dir.name}-tasks.zip"
        folder.write(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)


class Workspace:
    """Checkpoints intermediate tables to shared storage.

    If an executor is lost, at most the current step has to be recomputed.
    """

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        path = next(self._paths)
        rows.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`table`, but also return the ``aggregates`` observed during the write."""
        observation = Observation()
        return (
            self.table(rows.observe(observation, *alias_all(**aggregates))),
            observation.get,
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit.

    A table's shuffle files are no longer needed once it is written, so within this context Spark
    deletes them eagerly instead of waiting for garbage collection.
    """
    temp_folder = TempFolder(spark, get_shared_dir(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield Workspace(temp_folder.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        temp_folder.remove()
