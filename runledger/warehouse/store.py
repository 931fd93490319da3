"""Parquet table storage with atomic writes, so a failed job never leaves a partial table.

Overwriting Parquet in place deletes the old data before writing the new, and a merge reads the
same files it would replace. Each write therefore goes to a new numbered directory, and is
committed only once Spark has written its ``_SUCCESS`` marker there::

    activity_runs/000001-all/day=2024-03-01    overwrites the whole table
    activity_runs/000002-days/day=2024-03-01   overwrites that partition
    activity_runs/000003-adds/day=2024-03-01   appends to that partition, unless marked as replaced
    activity_runs_rejects/000001-batch-7       appends rows, or overwrites an earlier batch 7

Writes never delete files, so concurrent readers are unaffected. Each table must have a single
writer.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.folders import Folder, OwnedFolder
from runledger.functions import times
from runledger.operators.rows import union_by_name, conform_to_schema, observe_counts
from runledger.session import PARQUET_OPTIONS, new_temp_path
from runledger.warehouse.tables import Table

_WRITE_DIR_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<scope>all|days|adds|batch-(?P<batch>[\w.-]+))"
)
_DAY = "day"
_REPLACES = "_replaces"
_NOTE = "_note"
_WRITE_OPTIONS = PARQUET_OPTIONS | {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # Run tables consist largely of hexadecimal IDs, which the default Snappy codec can't compress.
    "compression": "zstd",
}


def partition_day(table: Table) -> Column:
    """Return the day partition column, formatted as ``YYYY-MM-DD``."""
    return times.date_of(F.expr(table.by_day_of)).cast("string").alias(_DAY)


def collect_partition_days(table: Table, rows: DataFrame) -> set[str]:
    return {day for (day,) in rows.select(partition_day(table)).distinct().collect()}


def rebalance_by_day(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by day to avoid one file per task in every partition. Skewed days are split."""
    return rows.select("*", partition_day(table)).hint("rebalance", _DAY).drop(_DAY)


class _WriteManifest(NamedTuple):
    """A write's directories by day or batch, and the days or batches it overwrites."""

    folders: dict[str, str]
    replaced: Collection[str]


class Warehouse:
    """Table store under ``root``. Writes return their row count and raise on failure."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed writes are immutable, so cache their manifests instead of listing them again
        # for every micro-batch.
        self._finished: dict[tuple[str, str], _WriteManifest] = {}
        self._own: dict[tuple[str, str], OwnedFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared directory, kept until Spark exits."""
        return cls(spark, new_temp_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write, even an empty one."""
        return any(self._current_writes(table))

    def parts(self, table: Table) -> set[str]:
        """Return the table's day partitions, or its batch names if it is unpartitioned."""
        return {name for name, _ in self._current_folders(table)}

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current table, optionally limited to the days or batches in ``partitions``.

        Returns an empty DataFrame if the table has never been written.
        """
        paths = [
            self.path(f"{table.name}/{folder}")
            for name, folder in self._current_folders(table)
            if partitions is None or name in partitions
        ]
        if not paths:
            return conform_to_schema(
                self.spark.range(1).select(), table.stored_schema
            ).limit(0)
        return self.spark.read.schema(table.stored_schema).parquet(*paths)

    def path_pattern(self, table: Table) -> str:
        """Return a glob matching the table's current directories, for external Parquet readers."""
        folders = (folder for _, folder in self._current_folders(table))
        return f"{self.path(table.name)}/{{{','.join(folders)}}}"

    def replace(self, table: Table, rows: DataFrame, note: str | None = None) -> int:
        """Overwrite the whole table with ``rows``, even if ``rows`` is empty."""
        return self._write(table, rows, "all", (), note)

    def replace_days(
        self, table: Table, rows: DataFrame, days: Collection[str] = ()
    ) -> int:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``days``."""
        return self._write(table, rows, "days", days)

    def add_to_days(
        self,
        table: Table,
        rows: DataFrame,
        emptied: Collection[str] = (),
        note: str | None = None,
    ) -> int:
        """Atomically truncate the ``emptied`` partitions and append ``rows``."""
        return self._write(
            table, rows, "adds", self.parts(table).intersection(emptied), note
        )

    def last_note(self, table: Table) -> str | None:
        """Return the latest note. A note is committed atomically with its write."""
        folder = self._folder(table)
        note_paths = (f"{write}/{_NOTE}" for write, _ in self._current_writes(table))
        return next(map(folder.read_text, filter(folder.holds, note_paths)), None)

    def replace_keys(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame,
        days: Collection[str] | None = None,
    ) -> None:
        """Atomically delete the stored rows matching ``keys`` and insert ``rows``.

        Pass the partitions that can contain those keys as ``days`` to avoid a full table scan.
        """
        key_cols = list(table.key)
        keys = keys.select(*key_cols)
        rows = conform_to_schema(rows, table.stored_schema)
        if not table.by_day_of:
            self.replace(
                table,
                union_by_name(
                    [self.read(table).join(keys, key_cols, "left_anti"), rows]
                ),
            )
            return
        if days is None:
            days = collect_partition_days(
                table, self.read(table).join(keys, key_cols, "left_semi")
            )
        retained_df = self.read(table, days).join(keys, key_cols, "left_anti")
        self.add_to_days(
            table, rebalance_by_day(table, union_by_name([retained_df, rows])), days
        )

    def append(
        self, table: Table, rows: DataFrame, batch_id: str | int | None = None
    ) -> int:
        """Append ``rows``. Idempotent given a ``batch_id``: a retry overwrites the same batch."""
        if table.by_day_of:
            raise ValueError(
                f"{table.name} is partitioned by day; add to its days instead."
            )
        return self._write(
            table, rows, f"batch-{uuid.uuid4().hex if batch_id is None else batch_id}"
        )

    def compact(self, table: Table) -> int:
        """Compact a table's many small writes into one. Batch names are not preserved."""
        rows = (
            rebalance_by_day(table, self.read(table))
            if table.by_day_of
            else self.read(table)
        )
        return self.replace(table, rows, self.last_note(table))

    def compact_quiet_days(self, table: Table, max_folders: int) -> None:
        """Compact each day partition that is fragmented across more than ``max_folders`` writes.

        Partitions in the latest write may still be receiving data, so they are skipped until a
        later write leaves them untouched.
        """
        latest_write = islice(self._current_writes(table), 1)
        active_days = {day for _, manifest in latest_write for day in manifest.folders}
        folder_counts = Counter(
            day for day, _ in self._current_folders(table) if day not in active_days
        )
        if days := [day for day, count in folder_counts.items() if count > max_folders]:
            rows = rebalance_by_day(table, self.read(table, days))
            self.add_to_days(table, rows, days, self.last_note(table))

    def unused_paths(self, table: Table) -> list[str]:
        """List superseded and uncommitted paths, for a retention job to delete between loads."""
        return [self.path(f"{table.name}/{folder}") for folder in self._unused(table)]

    def release(self, table: Table) -> None:
        """Delete the unused directories that were written by this instance."""
        for write, _, day_dir in (
            folder.partition("/") for folder in self._unused(table)
        ):
            if owned_folder := self._own.get((table.name, write)):
                owned_folder.remove(day_dir or ".")
                if not day_dir:
                    del self._own[table.name, write]
                    self._finished.pop((table.name, write), None)

    def _unused(self, table: Table) -> list[str]:
        current = {folder for _, folder in self._current_folders(table)}
        full_writes = [
            write
            for write, _ in self._current_writes(table)
            if _parse_write_scope(write) == "all"
        ]
        unused = []
        for write in self._writes(table):
            folders = set(self._contents(table, write).folders.values())
            unused += (
                sorted(folders - current)
                if folders & current or write in full_writes
                else [write]
            )
        return unused

    def _folder(self, table: Table) -> Folder:
        return Folder(self.spark, self.path(table.name))

    def _writes(self, table: Table) -> list[str]:
        return sorted(
            filter(_WRITE_DIR_PATTERN.fullmatch, self._folder(table).names()),
            key=_parse_write_number,
        )

    def _current_writes(self, table: Table) -> Iterator[tuple[str, _WriteManifest]]:
        """Yield committed writes, newest first, up to and including the latest full overwrite."""
        folder = self._folder(table)
        for write in reversed(self._writes(table)):
            cache_key = (table.name, write)
            if cache_key not in self._finished:
                if not folder.holds(f"{write}/_SUCCESS"):
                    continue
                self._finished[cache_key] = self._contents(table, write)
            yield write, self._finished[cache_key]
            if _parse_write_scope(write) == "all":
                break

    def _contents(self, table: Table, write: str) -> _WriteManifest:
        if not table.by_day_of:
            folders = {_WRITE_DIR_PATTERN.fullmatch(write)["batch"] or "": write}
            return _WriteManifest(folders, folders)
        entries = [name.partition("=") for name in self._folder(table).names(write)]
        folders = {
            day: f"{write}/{_DAY}={day}" for prefix, _, day in entries if prefix == _DAY
        }
        replaced_days = {day for prefix, _, day in entries if prefix == _REPLACES}
        return _WriteManifest(
            folders, replaced_days if _parse_write_scope(write) == "adds" else folders
        )

    def _current_folders(self, table: Table) -> Iterator[tuple[str, str]]:
        """Yield ``(day or batch, directory)`` for each directory that has not been superseded."""
        replaced: set[str] = set()
        for _, manifest in self._current_writes(table):
            yield from (
                entry for entry in manifest.folders.items() if entry[0] not in replaced
            )
            replaced.update(manifest.replaced)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        scope: str,
        replaced_days: Collection[str] = (),
        note: str | None = None,
    ) -> int:
        write = f"{max(map(_parse_write_number, self._writes(table)), default=0) + 1:06d}-{scope}"
        if not _WRITE_DIR_PATTERN.fullmatch(write):
            raise ValueError(
                f"A batch name may hold letters, digits, '_', '.' and '-': {scope}"
            )
        folder = OwnedFolder(self.spark, self.path(f"{table.name}/{write}"))
        self._own[table.name, write] = folder
        for day in replaced_days:
            folder.make(f"{_DAY}={day}")
            folder.make(f"{_REPLACES}={day}")
        if note is not None:
            folder.write(_NOTE, note.encode())

        rows, observation = observe_counts(conform_to_schema(rows, table.stored_schema))
        if table.by_day_of:
            # Sort by key so that selective key lookups can skip most Parquet pages.
            rows = rows.select("*", partition_day(table)).sortWithinPartitions(
                _DAY, *table.key
            )
            writer = rows.write.partitionBy(_DAY)
        else:
            writer = rows.write
        writer.options(**_WRITE_OPTIONS).mode("append").parquet(folder.path)
        return observation.get["rows"]


def _parse_write_number(write: str) -> int:
    return int(_WRITE_DIR_PATTERN.fullmatch(write)["number"])


def _parse_write_scope(write: str) -> str:
    return _WRITE_DIR_PATTERN.fullmatch(write)["scope"]
