"""Helpers for running streaming queries that maintain warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger.folders import Folder
from runledger.functions import times
from runledger.functions.basics import ColumnOrName
from runledger.session import materialized
from runledger.warehouse.store import Warehouse

# State without a watermark outgrows the heap, so default to RocksDB unless the session overrides it.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``changes`` and the function that applies each micro-batch to the warehouse.

    Spark replays an interrupted batch on restart, so ``apply`` must be idempotent even after a
    partial run. The checkpoint is stored in the warehouse so it can't be separated from the tables.
    """

    warehouse: Warehouse
    name: str
    changes: DataFrame
    apply: Callable[[DataFrame, int], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it stops once caught up.

        The first start permanently fixes the number of state partitions: the session's
        ``spark.sql.shuffle.partitions`` if set, and otherwise one per core.
        """
        spark = self.changes.sparkSession
        partition_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes.writeStream.outputMode("update")
            .option(
                "checkpointLocation", _checkpoint_dir(self.warehouse, self.name).path
            )
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with _with_default_conf(spark, _ROCKSDB_STATE_STORE_CONF | partition_conf):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data and return. Raises if a batch fails."""
        self.start().awaitTermination()


def _checkpoint_dir(warehouse: Warehouse, name: str) -> Folder:
    return Folder(warehouse.spark, warehouse.path(f"stream_progress/{name}"))


def get_batch_name(warehouse: Warehouse, stream_name: str, batch_id: int) -> str:
    """Return a batch name that is stable across retries but changes if the checkpoint is reset."""
    checkpoint = _checkpoint_dir(warehouse, stream_name)
    metadata = (
        json.loads(checkpoint.read_text("metadata"))
        if checkpoint.holds("metadata")
        else {}
    )
    return f"{metadata.get('id', 'stream')}-{batch_id}"


@contextmanager
def dated_batch(
    warehouse: Warehouse, batch: DataFrame, *moments: ColumnOrName
) -> Iterator[tuple[DataFrame, set[str]]]:
    """Yield the materialized batch and the distinct dates of the timestamp columns ``moments``."""
    observation = Observation()
    days = F.concat(
        *(
            F.collect_set(times.date_of(timestamp).cast("string"))
            for timestamp in moments
        )
    )
    with materialized(
        warehouse.spark, batch.observe(observation, days.alias("days"))
    ) as df:
        yield df, set(observation.get["days"])


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming ``distinct`` shuffles every row without partial aggregation, so a heavily duplicated
    row would skew one task. To avoid that, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return events.mapInArrow(deduplicate_batches, events.schema).distinct()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any unset ``settings``. A stream copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
