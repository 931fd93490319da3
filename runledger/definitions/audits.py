"""Audit definitions for unused resources, dangling references and inline secrets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.definitions.workflows import called_workflow_name, flatten_activities
from runledger.functions import payloads
from runledger.functions.basics import (
    flat_map,
    alias_all,
    coalesce_empty_array,
    make_struct,
)
from runledger.schemas import LINKED_SERVICE_KEY

DATASET = "dataset"
LINKED_SERVICE = "linked_service"
WORKFLOW = "workflow"

# Credential types that embed the secret value in the definition.
INLINE_CREDENTIALS = ("SecureString", "PlainText")


def _linked_service_name(payload: Column) -> Column:
    return payloads.text_at(payload, "linkedServiceName.referenceName")


def _build_references(kind: str, names: Column, is_definition: bool = False) -> Column:
    def build_reference(name: Column) -> Column:
        return make_struct(
            kind=F.lit(kind), name=name, is_definition=F.lit(is_definition)
        )

    return F.transform(names, build_reference)


def _extract_activity_references(node: Column) -> Column:
    activity = node["activity"]
    return F.concat(
        _build_references(
            DATASET, payloads.names_at(activity, "inputs", "referenceName")
        ),
        _build_references(
            DATASET, payloads.names_at(activity, "outputs", "referenceName")
        ),
        _build_references(LINKED_SERVICE, F.array(_linked_service_name(activity))),
        _build_references(WORKFLOW, F.array(called_workflow_name(activity))),
    )


def find_unused_and_missing(definitions: DataFrame) -> DataFrame:
    """Find names that are ``unused`` (defined, never referenced) or ``missing`` (the reverse).

    Takes the definitions of all four kinds. ``referrers`` counts the resources that use the name.
    """
    api_name = F.col("api_name")
    properties = F.col("properties")
    own_name = F.array("name")
    defined_resources = (
        F.when(
            api_name == schemas.DATASETS_API, _build_references(DATASET, own_name, True)
        )
        .when(
            api_name == schemas.LINKED_SERVICES_API,
            _build_references(LINKED_SERVICE, own_name, True),
        )
        .when(
            api_name == schemas.WORKFLOWS_API,
            _build_references(WORKFLOW, own_name, True),
        )
    )
    triggered_workflows = payloads.names_at(
        properties, "pipelines_and_params", "pipeline"
    )
    references = (
        F.when(
            api_name == schemas.DATASETS_API,
            _build_references(
                LINKED_SERVICE, F.array(_linked_service_name(properties))
            ),
        )
        .when(
            api_name == schemas.TRIGGERS_API,
            _build_references(WORKFLOW, triggered_workflows),
        )
        .when(
            api_name == schemas.WORKFLOWS_API,
            flat_map(flatten_activities(properties), _extract_activity_references),
        )
    )
    finding = F.when(~F.col("is_listed"), "missing").when(
        F.col("referrers") == 0, "unused"
    )
    return (
        definitions.select(
            "factory_name",
            F.inline(
                F.array_union(
                    coalesce_empty_array(defined_resources),
                    coalesce_empty_array(references),
                )
            ),
        )
        .where(F.isnotnull("name"))
        .groupBy("factory_name", "kind", "name")
        .agg(
            *alias_all(
                is_listed=F.bool_or("is_definition"),
                referrers=F.count_if(~F.col("is_definition")),
            )
        )
        .select("factory_name", "kind", "name", finding.alias("finding"), "referrers")
        .where(F.isnotnull("finding"))
    )


def audit_credentials(
    services: DataFrame, datasets: DataFrame, activity_feed: DataFrame
) -> DataFrame:
    """Report each linked service's credential type and usage, without reading secret values."""
    credential_type = payloads.text_at("properties", "typeProperties.credential.type")
    credentials = services.select(
        "factory_name",
        *alias_all(
            linked_service_name="name",
            service_type=payloads.text_at("properties", "type"),
            credential_type=credential_type,
            inline_secret=credential_type.isin(*INLINE_CREDENTIALS),
        ),
    )
    linked_datasets = datasets.withColumn(
        "linked_service_name", _linked_service_name(F.col("properties"))
    )
    dataset_counts = linked_datasets.groupBy(*LINKED_SERVICE_KEY).agg(
        F.count("*").alias("datasets")
    )
    usage = activity_feed.groupBy(*LINKED_SERVICE_KEY).agg(
        *alias_all(
            runs=F.count_distinct("pipeline_run_id"), last_used=F.max("last_updated")
        )
    )
    return (
        credentials.join(dataset_counts, list(LINKED_SERVICE_KEY), "left")
        .join(usage, list(LINKED_SERVICE_KEY), "left")
        .fillna({"inline_secret": False, "datasets": 0, "runs": 0})
    )
