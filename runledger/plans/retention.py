"""Limit the growth of the run tables by moving finished runs to archive tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from runledger.functions import outcomes, times
from runledger.functions.basics import alias_all
from runledger.operators.joins import lookup
from runledger.schemas import CANCELLED, FAILED, SKIPPED, SUCCEEDED
from runledger.session import materialized, run_concurrently
from runledger.warehouse.reports import record_metrics
from runledger.warehouse.store import Warehouse, partition_day, rebalance_by_day
from runledger.warehouse.tables import (
    ACTIVITY_RUNS,
    TRIGGER_RUNS,
    WORKFLOW_RUNS,
    RunTable,
)

FINAL_STATUSES = (SUCCEEDED, FAILED, CANCELLED, SKIPPED)


def is_closed(cutoff: datetime) -> Column:
    """Check whether a row has a final status and was last loaded before ``cutoff``. Never null."""
    is_before_cutoff = F.col("etl_update_ts") < times.timestamp_lit(cutoff)
    return (is_before_cutoff & outcomes.has_status(*FINAL_STATUSES)).eqNullSafe(True)


def archive_closed_rows(warehouse: Warehouse, cutoff: datetime) -> dict[str, int]:
    """Archive closed trigger runs, and closed workflow runs whose activities are all closed too.

    Workflow runs without activities are retained, so the pending queue doesn't change. Rows are
    copied first and deleted only once they are in the archive, runs before their activities, so
    the next call completes an interrupted one. An archived run that the service reports again is
    loaded as a new row.

    Returns the moved and kept row counts per table, which are also written to ``job_metrics``.
    """
    closed = is_closed(cutoff)
    runs = warehouse.read(WORKFLOW_RUNS)
    activities = warehouse.read(ACTIVITY_RUNS)
    archivable_runs = (
        activities.groupBy(F.col("pipeline_run_id").alias("run_id"))
        .agg(F.bool_and(closed).alias("all_closed"))
        .where("all_closed")
        .join(runs.where(closed), "run_id", "left_semi")
    )
    with materialized(warehouse.spark, archivable_runs.select("run_id")) as run_ids:
        parent_ids = run_ids.toDF("pipeline_run_id")
        to_archive = {
            TRIGGER_RUNS: warehouse.read(TRIGGER_RUNS).where(closed),
            WORKFLOW_RUNS: runs.where(closed).join(run_ids, "run_id", "left_semi"),
            ACTIVITY_RUNS: lookup(
                activities.where(closed), parent_ids, parent_ids.columns, "left_semi"
            ),
        }
        run_concurrently(
            warehouse.spark,
            [
                partial(_copy_to_archive, warehouse, *item)
                for item in to_archive.items()
            ],
        )

    counts = {}
    for table in to_archive:
        counts[f"{table.name}.moved"] = _delete_archived_rows(warehouse, table)
        counts[f"{table.name}.kept"] = warehouse.read(table).count()
    record_metrics(warehouse, "archive_closed", **counts)
    return counts


def _row_version_key(table: RunTable) -> list[str]:
    return [*table.key, "etl_update_ts"]


def _read_archived_rows(warehouse: Warehouse, table: RunTable) -> DataFrame:
    """Read the archived row version keys for the partitions still present in the live table.

    Archiving preserves a row's day partition, so no other partition can contain a duplicate.
    """
    return warehouse.read(table.archive, warehouse.parts(table)).select(
        _row_version_key(table)
    )


def _copy_to_archive(warehouse: Warehouse, table: RunTable, rows: DataFrame) -> None:
    new_rows = rows.join(
        _read_archived_rows(warehouse, table), _row_version_key(table), "left_anti"
    )
    warehouse.add_to_days(table.archive, rebalance_by_day(table, new_rows))


def _delete_archived_rows(warehouse: Warehouse, table: RunTable) -> int:
    """Delete archived rows by rewriting their day partitions, and return the number deleted.

    Superseded files are released only if this warehouse owns them.
    """
    archived = warehouse.read(table).join(
        _read_archived_rows(warehouse, table), _row_version_key(table), "left_semi"
    )
    observation, key = Observation(), list(table.key)
    archived = archived.select(*key, partition_day(table).alias("day"))
    archived = archived.observe(
        observation, *alias_all(rows=F.count("*"), days=F.collect_set("day"))
    )
    with materialized(warehouse.spark, archived) as keys_to_delete:
        if days := observation.get["days"]:
            retained = warehouse.read(table, days).join(
                keys_to_delete, key, "left_anti"
            )
            warehouse.add_to_days(
                table,
                rebalance_by_day(table, retained),
                days,
                warehouse.last_note(table),
            )
    warehouse.release(table)
    return observation.get["rows"]
