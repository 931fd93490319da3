"""Load reports and job metrics, logged and stored in the warehouse alongside the job output."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import datetime

from runledger.functions import times
from runledger.operators.merge import Stamp
from runledger.operators.rows import create_small_df
from runledger.schemas import DOUBLE, LONG, TEXT, UTC_TIME, columns
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import Table

log = logging.getLogger(__name__)

# Counts that indicate an incomplete load.
INCOMPLETE_OUTCOMES = ("truncated", "broken", "waiting")

_COUNT_COLUMNS = (
    "inserted",
    "updated",
    "kept",
    "rejected",
    *INCOMPLETE_OUTCOMES,
    "rows_after",
)
LOAD_REPORT = Table(
    "load_report",
    columns(table_name=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)),
    bookkeeping=columns(loaded_at=UTC_TIME, loaded_by=TEXT),
)
JOB_METRICS = Table(
    "job_metrics", columns(job=TEXT, metric=TEXT, value=DOUBLE, noted_at=UTC_TIME)
)


@dataclass(frozen=True)
class LoadReport:
    """Counts for one load of one table. A matched row counts as updated even if nothing changed.

    ``truncated`` and ``broken`` count the factories whose rows were left unchanged for that reason.
    ``waiting`` counts the queued runs for which the service has not yet returned any activities.
    """

    table_name: str
    inserted: int = 0
    updated: int = 0
    kept: int = 0
    rejected: int = 0
    truncated: int = 0
    broken: int = 0
    waiting: int = 0

    @property
    def rows_after(self) -> int:
        return self.inserted + self.updated + self.kept


def record_loads(
    warehouse: Warehouse,
    reports: Sequence[LoadReport],
    stamp: Stamp,
    load_id: str | None = None,
) -> None:
    """Append one load's reports to ``load_report``. A rerun overwrites the earlier reports.

    A load is identified by its first table and ``load_id``, which defaults to the load timestamp.
    """
    for report in reports:
        log.info("%s", report)
    rows = [
        (*astuple(report), report.rows_after, stamp.now, stamp.user)
        for report in reports
    ]
    batch_name = (
        f"{reports[0].table_name}-{load_id or times.format_path_timestamp(stamp.now)}"
    )
    warehouse.append(
        LOAD_REPORT,
        create_small_df(warehouse.spark, rows, LOAD_REPORT.stored_schema),
        batch_name,
    )


def is_recorded(warehouse: Warehouse, table: Table, load_id: str) -> bool:
    return f"{table.name}-{load_id}" in warehouse.parts(LOAD_REPORT)


@dataclass(frozen=True)
class MergeCommitRecord:
    """A merge's report, committed atomically with the merge so that it survives a crash."""

    load: str
    stamp: Stamp
    report: LoadReport

    @property
    def note(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat)

    def record(self, warehouse: Warehouse) -> None:
        record_loads(warehouse, [self.report], self.stamp, self.load)

    @classmethod
    def settle_last(
        cls, warehouse: Warehouse, table: Table
    ) -> MergeCommitRecord | None:
        """Return the table's last merge commit record, backfilling its report if a crash lost it."""
        if (note := warehouse.last_note(table)) is None:
            return None
        load_id, stamp, report = json.loads(note).values()
        stamp = Stamp(datetime.fromisoformat(stamp["now"]), stamp["user"])
        commit_record = cls(load_id, stamp, LoadReport(**report))
        if not is_recorded(warehouse, table, load_id):
            commit_record.record(warehouse)
        return commit_record


def record_metrics(warehouse: Warehouse, job: str, **metrics: float | None) -> None:
    """Append the metrics of a non-load job to the ``job_metrics`` table."""
    log.info("%s: %s", job, metrics)
    now = times.utc_now()
    rows = [(job, metric, value, now) for metric, value in metrics.items()]
    warehouse.append(
        JOB_METRICS, create_small_df(warehouse.spark, rows, JOB_METRICS.schema)
    )
