"""Warehouse table definitions: seven resource snapshot tables and three run history tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from runledger import schemas
from runledger.functions import times
from runledger.operators.merge import AUDIT_SCHEMA
from runledger.schemas import (
    BOOLEAN,
    LONG,
    TEXT,
    TEXTS,
    UTC_TIME,
    VARIANT,
    Feed,
    columns,
    with_column_types,
)


@dataclass(frozen=True)
class Table:
    """The schema, key and partitioning of a warehouse table.

    ``by_day_of`` is a SQL timestamp expression whose date partitions the table. ``period`` names
    the start and end columns, which use the sentinel years 1900 and 2999 when open-ended.
    ``bookkeeping`` holds internal metadata columns used by the loads and hidden from readers.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    by_day_of: str | None = None
    period: tuple[str, ...] = ()
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def stored_schema(self) -> StructType:
        return columns(self.schema, self.bookkeeping)

    @property
    def payloads(self) -> list[str]:
        return [column.name for column in self.schema if column.dataType == VARIANT]

    def as_text(self, df: DataFrame) -> DataFrame:
        """Select the table's columns present in ``df``, in a portable, comparable format.

        Variant payloads are serialized as compact JSON with sorted keys. Period columns are
        formatted as strings, because the year 2999 overflows clients with nanosecond timestamps.
        """
        string_cols = {name: F.to_json(name).alias(name) for name in self.payloads}
        string_cols |= {
            name: times.plain_text(name).alias(name) for name in self.period
        }
        input_cols = set(df.columns)
        return df.select(
            *(
                string_cols.get(name, name)
                for name in self.schema.names
                if name in input_cols
            )
        )


@dataclass(frozen=True, kw_only=True)
class SnapshotTable(Table):
    """A snapshot of resource definitions, overwritten by each load of ``api_name``."""

    api_name: str
    bookkeeping: StructType = field(default_factory=lambda: columns(factory_name=TEXT))


@dataclass(frozen=True, kw_only=True)
class RunTable(Table):
    """A run history table, upserted from ``feed``.

    Rows are partitioned by ``first_seen``, the source timestamp of the version that first inserted
    the row. This spreads a backfill across its historical dates, and the value is immutable, so a
    merge rewrites only a few partitions rather than the whole table. ``narrowed`` flags rows last
    written by a load filtered to a subset of factories.
    """

    feed: Feed
    by_day_of: str | None = "coalesce(first_seen, etl_insert_ts)"
    bookkeeping: StructType = field(
        default_factory=lambda: columns(
            source_version=columns(last_updated=UTC_TIME, record_id=LONG),
            first_seen=UTC_TIME,
            factory_name=TEXT,
            narrowed=BOOLEAN,
        )
    )

    @property
    def staging(self) -> Table:
        """The staging table for the cleaned batch awaiting merge."""
        data_fields = [
            column
            for column in self.stored_schema
            if column.name not in AUDIT_SCHEMA.names
        ]
        return Table(f"{self.name}_staging", StructType(data_fields), self.key)

    @property
    def rejects(self) -> Table:
        """The quarantine table for rejected records, stored unchanged with the rejection reason."""
        schema = columns(
            self.feed.schema, reason=TEXT, bad_column=TEXT, unparsed_line=TEXT
        )
        return Table(
            f"{self.name}_rejects", schema, bookkeeping=columns(quarantined_at=UTC_TIME)
        )

    @property
    def archive(self) -> Table:
        """The archive table for completed runs moved out of this table, stored unchanged."""
        return replace(self, name=f"{self.name}_archive")

    @property
    def text_schema(self) -> StructType:
        """The schema with payloads as JSON strings, as stored by loaders without a variant type."""
        return with_column_types(self.schema, self.payloads, TEXT)


RESOURCE_SCHEMA = columns(id=TEXT, name=TEXT, type=TEXT, properties=VARIANT, etag=TEXT)
_TRIGGER_SCHEMA = columns(additional_properties=VARIANT, id=TEXT, name=TEXT)
_RECURRING_TRIGGER_SCHEMA = columns(
    _TRIGGER_SCHEMA,
    frequency=TEXT,
    interval=LONG,
    start_time=UTC_TIME,
    end_time=UTC_TIME,
    time_zone=TEXT,
)


def _schema_with_audit(
    *base_schemas: StructType, **column_types: DataType
) -> StructType:
    return columns(columns(*base_schemas, **column_types), AUDIT_SCHEMA)


DATASETS = SnapshotTable(
    "datasets", _schema_with_audit(RESOURCE_SCHEMA), api_name=schemas.DATASETS_API
)
WORKFLOWS = SnapshotTable(
    "workflows", _schema_with_audit(RESOURCE_SCHEMA), api_name=schemas.WORKFLOWS_API
)
LINKED_SERVICES = SnapshotTable(
    "linked_services",
    _schema_with_audit(RESOURCE_SCHEMA),
    api_name=schemas.LINKED_SERVICES_API,
)

TRIGGER_MASTER = SnapshotTable(
    "trigger_master",
    _schema_with_audit(
        _TRIGGER_SCHEMA,
        etag=TEXT,
        type=TEXT,
        description=TEXT,
        runtime_state=TEXT,
        annotations=VARIANT,
        pipelines_and_params=VARIANT,
    ),
    api_name=schemas.TRIGGERS_API,
)

EVENT_TRIGGERS = SnapshotTable(
    "event_triggers",
    _schema_with_audit(
        _TRIGGER_SCHEMA,
        blob_path_begins_with=TEXT,
        blob_path_ends_with=TEXT,
        ignore_empty_blobs=BOOLEAN,
        events=TEXTS,
        scope=TEXT,
    ),
    api_name=schemas.TRIGGERS_API,
)

SCHEDULE_TRIGGERS = SnapshotTable(
    "schedule_triggers",
    _schema_with_audit(
        _RECURRING_TRIGGER_SCHEMA,
        schedule_times=TEXTS,
        schedule_week_days=TEXTS,
        schedule_month_days=VARIANT,
        schedule_monthly_occurrences=VARIANT,
    ),
    period=("start_time", "end_time"),
    api_name=schemas.TRIGGERS_API,
)

TUMBLING_TRIGGERS = SnapshotTable(
    "tumbling_triggers",
    _schema_with_audit(
        _RECURRING_TRIGGER_SCHEMA,
        delay=TEXT,
        max_concurrency=LONG,
        retry_policy_properties=VARIANT,
        retry_policy_count=LONG,
        retry_policy_interval_in_seconds=LONG,
        depends_on=VARIANT,
        schedule_times=TEXTS,
    ),
    period=("start_time", "end_time"),
    api_name=schemas.TRIGGERS_API,
)

ACTIVITY_RUNS = RunTable(
    "activity_runs",
    _schema_with_audit(
        additional_properties=VARIANT,
        pipeline_name=TEXT,
        pipeline_run_id=TEXT,
        activity_name=TEXT,
        activity_type=TEXT,
        activity_run_id=TEXT,
        linked_service_name=TEXT,
        status=TEXT,
        activity_run_start=UTC_TIME,
        activity_run_end=UTC_TIME,
        duration_in_ms=LONG,
        duration_hh_mi_ss=TEXT,
        input=VARIANT,
        output=VARIANT,
        error=VARIANT,
    ),
    key=schemas.ACTIVITY_FEED.key,
    period=("activity_run_start", "activity_run_end"),
    feed=schemas.ACTIVITY_FEED,
)

WORKFLOW_RUNS = RunTable(
    "workflow_runs",
    _schema_with_audit(
        additional_properties=VARIANT,
        run_id=TEXT,
        run_group_id=TEXT,
        is_latest=BOOLEAN,
        pipeline_name=TEXT,
        parameters=VARIANT,
        run_dimensions=VARIANT,
        invoked_by=VARIANT,
        last_updated=UTC_TIME,
        run_start=UTC_TIME,
        run_end=UTC_TIME,
        duration_in_ms=LONG,
        duration_hh_mi_ss=TEXT,
        status=TEXT,
        message=TEXT,
    ),
    key=schemas.WORKFLOW_FEED.key,
    period=("run_start", "run_end"),
    feed=schemas.WORKFLOW_FEED,
)

TRIGGER_RUNS = RunTable(
    "trigger_runs",
    _schema_with_audit(
        additional_properties=VARIANT,
        trigger_run_id=TEXT,
        trigger_name=TEXT,
        trigger_type=TEXT,
        trigger_run_timestamp=UTC_TIME,
        status=TEXT,
        properties=VARIANT,
        triggered_pipelines=VARIANT,
        run_dimension=VARIANT,
        dependency_status=VARIANT,
    ),
    key=schemas.TRIGGER_FEED.key,
    feed=schemas.TRIGGER_FEED,
)

SNAPSHOT_TABLES = (
    DATASETS,
    WORKFLOWS,
    LINKED_SERVICES,
    TRIGGER_MASTER,
    EVENT_TRIGGERS,
    SCHEDULE_TRIGGERS,
    TUMBLING_TRIGGERS,
)
RUN_TABLES = (ACTIVITY_RUNS, WORKFLOW_RUNS, TRIGGER_RUNS)
LOADED_TABLES = (*SNAPSHOT_TABLES, *RUN_TABLES)
