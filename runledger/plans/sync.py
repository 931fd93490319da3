"""Load the three run tables by migration, backfill or incremental sync.

A sync stages its batch and then merges it. The merge is atomic and is the only write to the target
table, and the next window and queue are derived from that table alone. Row counts are committed
with the merge, and each record is quarantined only once. A sync that fails at any point is
therefore safe to rerun, with the same load timestamp or a later one.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from runledger.functions import payloads, times
from runledger.functions.basics import alias_all
from runledger.operators.merge import (
    KEEP,
    UPDATE,
    Stamp,
    find_matches,
    with_audit_columns,
    upsert,
)
from runledger.operators.places import (
    ROW_LOCATION_COL,
    split_by_row_location,
    with_row_location,
)
from runledger.operators.rows import union_by_name
from runledger.plans import progress
from runledger.plans.cleaning import (
    is_rejected,
    get_latest_by_row_location,
    get_latest_valid_records,
    with_reject_reason,
)
from runledger.session import materialized, passes, run_concurrently
from runledger.sources.json_lines import UNPARSED_LINE_COL, read_json_lines
from runledger.sources.service import ActivitySource, RunSource, TimeWindow
from runledger.warehouse.reports import LoadReport, MergeCommitRecord, record_loads
from runledger.warehouse.store import Warehouse, partition_day, rebalance_by_day
from runledger.warehouse.tables import ACTIVITY_RUNS, WORKFLOW_RUNS, RunTable

_STORED_LOCATION_COL = "_stored_place"

# A key plus its row location takes about 300 bytes in memory, so this is roughly a 10 MB broadcast.
_SMALL_BATCH_MAX_KEYS = 32_000


@dataclass(frozen=True)
class StagedBatch:
    """Summary of a staged batch, including its row count and the range of its first key column.

    ``quarantined`` counts the ``rejected`` records that weren't already in quarantine.
    """

    table: RunTable
    rows: int
    rejected: int
    quarantined: int
    key_range: tuple[str, str]
    waiting: int = 0


def take_over(warehouse: Warehouse, table: RunTable, stored: DataFrame) -> None:
    """Initialize a table from a legacy loader's rows, unless the table already exists.

    Audit values are preserved. A payload that isn't valid JSON is stored as a JSON string. If
    ``stored`` has a ``factory_name``, it can be used to fetch a run's activities from the live
    service.
    """
    if warehouse.exists(table):
        return
    derived_cols = {
        name: F.coalesce(payloads.parse_json_value(name), F.col(name).cast("variant"))
        for name in table.payloads
    }
    if "last_updated" in stored.columns:
        derived_cols["source_version"] = F.struct(
            "last_updated", F.lit(None).alias("record_id")
        )
    start_time = F.col(table.feed.times[0])
    is_valid_start = start_time.between(
        times.timestamp_lit(times.EPOCH), F.col("etl_insert_ts")
    )
    derived_cols["first_seen"] = F.when(is_valid_start, start_time)
    warehouse.replace(table, stored.withColumns(derived_cols))


def quarantine(
    warehouse: Warehouse, table: RunTable, checked: DataFrame, batch: str
) -> int:
    """Write the rejects in ``checked`` to the rejects table as ``batch`` and return their count."""
    return warehouse.append(table.rejects, checked.where(is_rejected()), batch)


def _quarantine_new_rejects(
    warehouse: Warehouse, table: RunTable, checked: DataFrame, window: TimeWindow
) -> int:
    """Append rejects not quarantined by an earlier window, keeping duplicates within the batch."""
    dedup_key = F.struct("record_id", F.xxhash64(*table.feed.attributes.names)).alias(
        "identity"
    )
    existing_keys = (
        warehouse.read(table.rejects).where(window.holds()).select(dedup_key).distinct()
    )
    new_rejects = (
        checked.where(is_rejected())
        .select("*", dedup_key)
        .join(existing_keys, "identity", "left_anti")
    )
    new_rejects = new_rejects.withColumn(
        "quarantined_at", times.timestamp_lit(window.end)
    )
    return warehouse.append(table.rejects, new_rejects)


def stage(
    warehouse: Warehouse,
    table: RunTable,
    records: DataFrame,
    batch: str | TimeWindow,
    queue: DataFrame | None = None,
) -> StagedBatch:
    """Quarantine invalid records and overwrite the staging table with the valid ones, if any.

    ``batch`` is either the window the records were fetched for, which may overlap earlier windows,
    or the name of a batch that is only ever redelivered in full. Runs in ``queue`` that have no
    record are counted as waiting.

    Records that have ``ROW_LOCATION_COL`` are re-read from their source files. Others are
    materialized first, because their source may return different results on a second read.
    """
    observation = Observation()
    first_key = table.key[0]
    validated = with_reject_reason(records, table.feed).observe(
        observation,
        *alias_all(
            valid=F.count_if(~is_rejected()), rejected=F.count_if(is_rejected())
        ),
        *alias_all(least=F.min(first_key), greatest=F.max(first_key)),
    )
    has_location = ROW_LOCATION_COL in records.columns
    to_materialize = validated.where(is_rejected()) if has_location else validated
    with materialized(warehouse.spark, to_materialize) as checked:
        valid_count, rejected_count, *key_range = observation.get.values()
        fetched = records if has_location else with_row_location(checked)

        def stage_valid() -> int:
            if not valid_count:
                return 0
            with passes(warehouse.spark) as materialize:
                valid_df = fetched if has_location else fetched.where(~is_rejected())
                if has_location and rejected_count:
                    valid_df = split_by_row_location(
                        fetched, checked, materialize, keep_place=True
                    ).others
                return warehouse.replace(
                    table.staging,
                    get_latest_by_row_location(valid_df, table, materialize),
                )

        def quarantine_rejects() -> int:
            quarantine_fn = (
                quarantine if isinstance(batch, str) else _quarantine_new_rejects
            )
            return rejected_count and quarantine_fn(warehouse, table, checked, batch)

        def count_waiting() -> int:
            return (
                0
                if queue is None
                else progress.get_runs_without_activities(queue, fetched).count()
            )

        jobs = [stage_valid, quarantine_rejects, count_waiting]
        staged_count, quarantined_count, waiting_count = run_concurrently(
            warehouse.spark, jobs
        )
    return StagedBatch(
        table,
        staged_count,
        rejected_count,
        quarantined_count,
        tuple(key_range),
        waiting_count,
    )


def merge_staged_batch(
    warehouse: Warehouse,
    staged: StagedBatch,
    stamp: Stamp,
    only_newer: bool = False,
    narrowed: bool = False,
    load_name: str | None = None,
) -> LoadReport:
    """Upsert a staged batch and add its counts to ``load_report``.

    Inserts are appended as new files, and only day partitions with an updated row are rewritten.
    By default a staged row overwrites the stored one; with ``only_newer`` it must be a later
    version. A batch ``narrowed`` to some factories doesn't advance the others' high-water mark.

    Consecutive merges with the same ``load_name``, which defaults to the load timestamp, are
    treated as retries of one load. They share a report, which counts each row once.
    """
    table, load_name = staged.table, load_name or times.format_path_timestamp(stamp.now)
    last_commit = MergeCommitRecord.settle_last(warehouse, table)
    is_retry = last_commit is not None and last_commit.load == load_name
    base_report = (
        last_commit.report
        if is_retry
        else LoadReport(table.name, waiting=staged.waiting)
    )
    target = warehouse.read(table)

    def build_commit_record(
        stored: int, inserted: int = 0, updated: int = 0
    ) -> MergeCommitRecord:
        report = replace(
            base_report,
            inserted=base_report.inserted + inserted,
            updated=base_report.updated + updated,
            kept=stored - base_report.inserted - base_report.updated - updated,
            rejected=(
                base_report.rejected + staged.quarantined
                if is_retry
                else staged.rejected
            ),
        )
        return MergeCommitRecord(load_name, stamp, report)

    # count() only reads the file footers.
    commit = build_commit_record(target_count := target.count())
    if staged.rows:
        batch = with_row_location(warehouse.read(table.staging)).withColumn(
            "narrowed", F.lit(narrowed)
        )
        candidates = target.where(F.col(table.key[0]).between(*staged.key_range))
        preserved_cols = ["first_seen"]
        if target_count:
            candidates = with_row_location(candidates).withColumnRenamed(
                ROW_LOCATION_COL, _STORED_LOCATION_COL
            )
            preserved_cols.append(_STORED_LOCATION_COL)
        if min(target_count, staged.rows) > _SMALL_BATCH_MAX_KEYS:
            # Force a sort-merge join: Spark estimates size from the compressed files and would
            # broadcast far more keys than this limit.
            candidates = candidates.hint("merge")
        version_col = "source_version" if only_newer else None
        key_matches = find_matches(
            candidates,
            batch,
            table.key,
            version_col,
            preserved_cols,
            carried=[ROW_LOCATION_COL],
        )

        observation = Observation()
        is_update = F.col("action") == UPDATE
        is_already_counted = F.lit(is_retry) & (
            F.col("etl_update_ts") == times.timestamp_lit(stamp.now)
        )
        metrics = alias_all(
            matched=F.count("*"),
            updated=F.count_if(is_update & ~is_already_counted),
            days=F.collect_set(F.when(is_update, partition_day(table))),
        )
        with passes(warehouse.spark) as materialize:
            matches = materialize(key_matches.observe(observation, *metrics))
            matched_count, updated_count, days = observation.get.values()
            commit = build_commit_record(
                target_count, staged.rows - matched_count, updated_count
            )
            matched_rows, new_rows = split_by_row_location(batch, matches, materialize)
            stale_rows = unchanged_rows = warehouse.read(table, days)
            if days:
                stale_locations = matches.where(is_update).select(
                    F.col(_STORED_LOCATION_COL).alias(ROW_LOCATION_COL)
                )
                stale_rows, unchanged_rows = split_by_row_location(
                    with_row_location(stale_rows), stale_locations, materialize
                )
            matches = matches.drop(ROW_LOCATION_COL, _STORED_LOCATION_COL)
            merged = upsert(
                stale_rows,
                matched_rows,
                table.key,
                stamp,
                matches,
                new_rows,
                unchanged_rows,
            )
            is_unchanged = F.col("action") == KEEP
            output_rows = union_by_name(
                [
                    merged.where(is_unchanged),
                    rebalance_by_day(table, merged.where(~is_unchanged)),
                ]
            )
            warehouse.add_to_days(table, output_rows, days, commit.note)
    commit.record(warehouse)
    return commit.report


def _get_next_window(
    warehouse: Warehouse,
    table: RunTable,
    now: datetime,
    lookback: timedelta | DataFrame,
) -> tuple[TimeWindow, DataFrame | None]:
    loaded = warehouse.read(table)
    if warehouse.exists(table.archive) and loaded.isEmpty():
        loaded = warehouse.read(table.archive)
    if isinstance(lookback, timedelta):
        return progress.get_next_window(loaded, now, lookback), None
    return progress.get_factory_windows(loaded, now, lookback)


def sync_runs(
    warehouse: Warehouse,
    table: RunTable,
    source: RunSource,
    stamp: Stamp,
    lookback: timedelta | DataFrame = progress.DEFAULT_LOOKBACK,
) -> LoadReport:
    """Upsert all records updated since the table's high-water mark minus ``lookback``.

    If ``lookback`` is a DataFrame of ``factory_name`` and ``lookback_days``, only those factories
    are synced.
    """
    window, factories = _get_next_window(warehouse, table, stamp.now, lookback)
    staged = stage(warehouse, table, source(window, factories), window)
    return merge_staged_batch(warehouse, staged, stamp, narrowed=factories is not None)


@dataclass(frozen=True)
class ActivitySync:
    """Incremental sync of activity runs, which the service returns for one workflow run at a time.

    Queries ``source`` for runs that have no stored activities or have one in ``open_statuses``.
    ``lookback`` works as in :func:`sync_runs`.

    ``max_runs`` splits the queue into slices, oldest first, and the live service is queried for one
    slice per minute. All slices share one window and one merge. Merging only the first would
    advance the high-water mark past the other slices' records and skip them permanently.
    """

    warehouse: Warehouse
    source: ActivitySource
    lookback: timedelta | DataFrame = progress.DEFAULT_LOOKBACK
    max_runs: int | None = None
    open_statuses: Collection[str] = progress.OPEN_STATUSES

    def stage(self, now: datetime, runs: DataFrame | None = None) -> StagedBatch:
        """Fetch and stage activities for the pending ``runs`` (default: the workflow-run table)."""
        warehouse = self.warehouse
        if runs is None:
            runs = warehouse.read(WORKFLOW_RUNS)
        pending = progress.get_pending_runs(
            runs, warehouse.read(ACTIVITY_RUNS), self.open_statuses
        )
        if self.max_runs is not None:
            pending = progress.assign_slices(pending, self.max_runs)
        window, factories = _get_next_window(
            warehouse, ACTIVITY_RUNS, now, self.lookback
        )
        with materialized(warehouse.spark, pending) as queue:
            records = self.source(queue, window, factories)
            return stage(warehouse, ACTIVITY_RUNS, records, window, queue)

    def run(self, stamp: Stamp, runs: DataFrame | None = None) -> LoadReport:
        narrowed = isinstance(self.lookback, DataFrame)
        return merge_staged_batch(
            self.warehouse, self.stage(stamp.now, runs), stamp, narrowed=narrowed
        )


def backfill(
    warehouse: Warehouse, table: RunTable, folder: str, stamp: Stamp
) -> LoadReport:
    """Rebuild a table from all JSON Lines files under ``folder``, with no window or queue filter.

    The full history is too large to materialize, so valid rows and rejects are scanned separately.
    """
    checked = with_reject_reason(
        read_json_lines(warehouse.spark, folder, table.feed.schema), table.feed
    )
    is_parsed = F.isnull(UNPARSED_LINE_COL)
    checked = checked.withColumns(
        {
            "reason": F.when(is_parsed, F.col("reason")).otherwise("bad_line"),
            "bad_column": F.when(is_parsed, F.col("bad_column")),
        }
    )
    rows = rebalance_by_day(
        table, with_audit_columns(get_latest_valid_records(checked, table), stamp)
    )
    writes = [
        partial(warehouse.replace, table, rows),
        partial(quarantine, warehouse, table, checked, "backfill"),
    ]
    inserted, rejected = run_concurrently(warehouse.spark, writes)
    report = LoadReport(table.name, inserted=inserted, rejected=rejected)
    record_loads(
        warehouse, [report], stamp, f"backfill-{times.format_path_timestamp(stamp.now)}"
    )
    return report
