"""Projections from listed resources to snapshot table rows.

Each projection adds its table's columns to a DataFrame of resources. It may filter out resources
that belong to other tables, and rejects invalid ones by setting ``reason``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import payloads, times
from runledger.schemas import BOOLEAN, LONG, TEXT, TEXTS, VARIANT
from runledger.warehouse import tables
from runledger.warehouse.tables import RESOURCE_SCHEMA, SnapshotTable

_EXTRACTORS_BY_TYPE = {
    TEXT: payloads.text_at,
    TEXTS: payloads.texts_at,
    LONG: payloads.integer_at,
    BOOLEAN: payloads.boolean_at,
    VARIANT: payloads.value_at,
}


def _extract_properties(
    table: SnapshotTable, *names: str, **paths: str
) -> dict[str, Column]:
    """Extract columns from ``properties`` by name or path, using the types in the table schema."""
    paths = {name: name for name in ("additional_properties", *names)} | paths
    return {
        name: _EXTRACTORS_BY_TYPE[table.schema[name].dataType]("properties", path)
        for name, path in paths.items()
    }


def is_trigger_of_kind(kind: str) -> Column:
    return payloads.text_at("properties", "kind") == kind


def schedule_times(hours: Column, minutes: Column) -> Column:
    """Return all distinct ``HH:MM`` combinations in ascending order, or null if either array is null."""

    def format_times_for_hour(hour: Column) -> Column:
        return F.transform(
            minutes, lambda minute: F.format_string("%02d:%02d", hour, minute)
        )

    formatted_times = F.flatten(
        F.transform(F.array_distinct(hours), format_times_for_hour)
    )
    return F.when(minutes.isNotNull(), F.sort_array(F.array_distinct(formatted_times)))


def _recurrence_columns(table: SnapshotTable) -> dict[str, Column]:
    """Build the columns shared by schedule and tumbling triggers, rejecting unparseable timestamps."""
    raw_start, raw_end = (payloads.text_at("properties", name) for name in table.period)
    is_rejected = times.is_unreadable(raw_start) | times.is_unreadable(raw_end)
    return _extract_properties(table, "frequency", "interval", "time_zone") | {
        "start_time": times.coalesce_start(times.parse(raw_start)),
        "end_time": times.coalesce_end(times.parse(raw_end)),
        "schedule_times": schedule_times(
            payloads.integers_at("properties", "schedule.hours"),
            payloads.integers_at("properties", "schedule.minutes"),
        ),
        "reason": F.when(is_rejected, "bad_time"),
        "member": F.when(times.is_unreadable(raw_start), "start_time").when(
            is_rejected, "end_time"
        ),
        "text": F.when(
            is_rejected,
            F.to_json(F.struct(*RESOURCE_SCHEMA.names), {"ignoreNullFields": "false"}),
        ),
    }


def _project_identity(resources: DataFrame) -> DataFrame:
    return resources


def _project_trigger_master(resources: DataFrame) -> DataFrame:
    property_names = (
        "description",
        "runtime_state",
        "annotations",
        "pipelines_and_params",
    )
    return resources.withColumns(
        _extract_properties(tables.TRIGGER_MASTER, *property_names, type="kind")
    )


def _project_event_triggers(resources: DataFrame) -> DataFrame:
    property_names = (
        "blob_path_begins_with",
        "blob_path_ends_with",
        "ignore_empty_blobs",
        "events",
        "scope",
    )
    property_cols = _extract_properties(tables.EVENT_TRIGGERS, *property_names)
    return resources.where(is_trigger_of_kind("event")).withColumns(property_cols)


def _project_schedule_triggers(resources: DataFrame) -> DataFrame:
    table = tables.SCHEDULE_TRIGGERS
    property_cols = _extract_properties(
        table,
        schedule_week_days="schedule.week_days",
        schedule_month_days="schedule.month_days",
        schedule_monthly_occurrences="schedule.monthly_occurrences",
    )
    return resources.where(is_trigger_of_kind("schedule")).withColumns(
        _recurrence_columns(table) | property_cols
    )


def _project_tumbling_triggers(resources: DataFrame) -> DataFrame:
    table = tables.TUMBLING_TRIGGERS
    property_cols = _extract_properties(
        table,
        "delay",
        "max_concurrency",
        "depends_on",
        retry_policy_properties="retry_policy.properties",
        retry_policy_count="retry_policy.count",
        retry_policy_interval_in_seconds="retry_policy.interval_in_seconds",
    )
    return resources.where(is_trigger_of_kind("tumbling")).withColumns(
        _recurrence_columns(table) | property_cols
    )


PROJECTIONS: dict[SnapshotTable, Callable[[DataFrame], DataFrame]] = {
    tables.DATASETS: _project_identity,
    tables.WORKFLOWS: _project_identity,
    tables.LINKED_SERVICES: _project_identity,
    tables.TRIGGER_MASTER: _project_trigger_master,
    tables.EVENT_TRIGGERS: _project_event_triggers,
    tables.SCHEDULE_TRIGGERS: _project_schedule_triggers,
    tables.TUMBLING_TRIGGERS: _project_tumbling_triggers,
}
