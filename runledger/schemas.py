"""Constants and schemas for the orchestrator's three run feeds and its paginated listings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
VARIANT = VariantType()

# Run statuses exactly as the service returns them. Any other spelling is a different status.
QUEUED = "Queued"
IN_PROGRESS = "InProgress"
SUCCEEDED = "Succeeded"
FAILED = "Failed"
CANCELLED = "Cancelled"
SKIPPED = "Skipped"

# The only runtime state in which a trigger fires.
STARTED = "Started"

# Activity types that need special handling. Containers only wait for their nested activities.
COPY_ACTIVITY_TYPE = "Copy"
EXECUTE_PIPELINE_ACTIVITY_TYPE = "ExecutePipeline"
CONTAINER_ACTIVITY_TYPES = ("ForEach", "IfCondition", "Until")

# API names used in load requests.
DATASETS_API = "GetDatasets"
WORKFLOWS_API = "GetPipelines"
LINKED_SERVICES_API = "GetLinkedServices"
TRIGGERS_API = "GetTriggers"
WORKFLOW_RUNS_API = "GetPipelineRuns"
ACTIVITY_RUNS_API = "GetActivityRuns"
TRIGGER_RUNS_API = "GetTriggerRuns"
LISTING_APIS = (DATASETS_API, WORKFLOWS_API, LINKED_SERVICES_API, TRIGGERS_API)
RUN_APIS = (WORKFLOW_RUNS_API, ACTIVITY_RUNS_API, TRIGGER_RUNS_API)

# Natural keys. Each includes the factory because names aren't unique across factories.
WORKFLOW_KEY = ("factory_name", "pipeline_name")
ACTIVITY_KEY = (*WORKFLOW_KEY, "activity_name")
LINKED_SERVICE_KEY = ("factory_name", "linked_service_name")
TRIGGER_KEY = ("factory_name", "trigger_name")

# Sort keys for the versions of a run, the listings of a factory and the elements of a listing.
VERSION_ORDER = ("last_updated", "record_id")
LISTING_ORDER = ("listed_at", "listing_id")
ELEMENT_ORDER = ("page_no", "element_no")


def columns(*schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by the named columns."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def with_column_types(
    schema: StructType, names: Iterable[str], data_type: DataType
) -> StructType:
    """Return the schema with the named columns set to ``data_type``."""
    return columns(
        **{field.name: field.dataType for field in schema}
        | dict.fromkeys(names, data_type)
    )


@dataclass(frozen=True)
class Feed:
    """A feed of raw run records from the service, with any number of versions per key.

    ``times`` names the attributes that hold ISO-8601 strings, ``payloads`` those that hold JSON.
    """

    name: str
    attributes: StructType
    key: tuple[str, ...]
    times: tuple[str, ...]
    payloads: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The feed's attributes plus the metadata columns added at ingestion."""
        return columns(
            columns(record_id=LONG),
            self.attributes,
            last_updated=UTC_TIME,
            factory_name=TEXT,
            fetched_at=UTC_TIME,
        )


ACTIVITY_FEED = Feed(
    "activity_run_feed",
    columns(
        additional_properties=TEXT,
        pipeline_name=TEXT,
        pipeline_run_id=TEXT,
        activity_name=TEXT,
        activity_type=TEXT,
        activity_run_id=TEXT,
        linked_service_name=TEXT,
        status=TEXT,
        activity_run_start=TEXT,
        activity_run_end=TEXT,
        duration_in_ms=LONG,
        input=TEXT,
        output=TEXT,
        error=TEXT,
    ),
    key=("pipeline_run_id", "activity_run_id"),
    times=("activity_run_start", "activity_run_end"),
    payloads=("additional_properties", "input", "output", "error"),
)

WORKFLOW_FEED = Feed(
    "workflow_run_feed",
    columns(
        additional_properties=TEXT,
        run_id=TEXT,
        run_group_id=TEXT,
        is_latest=BOOLEAN,
        pipeline_name=TEXT,
        parameters=TEXT,
        run_dimensions=TEXT,
        invoked_by=TEXT,
        run_start=TEXT,
        run_end=TEXT,
        duration_in_ms=LONG,
        status=TEXT,
        message=TEXT,
    ),
    key=("run_id",),
    times=("run_start", "run_end"),
    payloads=("additional_properties", "parameters", "run_dimensions", "invoked_by"),
)

TRIGGER_FEED = Feed(
    "trigger_run_feed",
    columns(
        additional_properties=TEXT,
        trigger_run_id=TEXT,
        trigger_name=TEXT,
        trigger_type=TEXT,
        trigger_run_timestamp=TEXT,
        status=TEXT,
        properties=TEXT,
        triggered_pipelines=TEXT,
        run_dimension=TEXT,
        dependency_status=TEXT,
    ),
    key=("trigger_run_id",),
    times=("trigger_run_timestamp",),
    payloads=(
        "additional_properties",
        "properties",
        "triggered_pipelines",
        "run_dimension",
        "dependency_status",
    ),
)

FEEDS = (ACTIVITY_FEED, WORKFLOW_FEED, TRIGGER_FEED)

LISTINGS_SCHEMA = columns(
    listing_id=LONG,
    api_name=TEXT,
    resource_group=TEXT,
    factory_name=TEXT,
    api_limit=INT,
    listed_at=UTC_TIME,
)
PAGES_SCHEMA = columns(listing_id=LONG, page_no=INT, body=TEXT)
REQUESTS_SCHEMA = columns(request_id=LONG, received_at=UTC_TIME, body=TEXT)
