"""Track definition changes between consecutive complete listings and their effect on runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes, payloads, times
from runledger.functions.basics import alias_all, make_struct
from runledger.operators.ordered import before, sort_within_groups
from runledger.operators.rows import union_by_name
from runledger.schemas import (
    DATASETS_API,
    LISTING_ORDER,
    LONG,
    ELEMENT_ORDER,
    TEXT,
    UTC_TIME,
    WORKFLOW_KEY,
    WORKFLOWS_API,
    columns,
)
from runledger.sources.feeds import get_latest_workflow_runs
from runledger.sources.listings import FACTORY_API_KEY, Listings, deduplicate_resources
from runledger.warehouse.tables import Table

CHANGE_LOG = Table(
    "definition_changes",
    columns(
        listing_id=LONG,
        id=TEXT,
        factory_name=TEXT,
        api_name=TEXT,
        listed_at=UTC_TIME,
        change=TEXT,
        old_etag=TEXT,
        new_etag=TEXT,
    ),
)


def _max_state_per_side(state: Column) -> list[Column]:
    """Return aggregates for the maximum ``state`` in the ``old`` and ``new`` listings."""
    return alias_all(
        old=F.max(F.when(~F.col("is_new"), state)),
        new=F.max(F.when(F.col("is_new"), state)),
    )


def _pair_consecutive_listings(
    listings: Listings, key_col: str, **compare_cols: Column
) -> DataFrame:
    """Pair each resource's ``compare_cols`` in a complete listing with those in the previous one.

    Each resource is read once and exploded into two rows: the new side of its own listing's
    comparison and the old side of the next listing's.
    """
    new_side = F.struct(F.lit(True).alias("is_new"), *LISTING_ORDER)
    old_side = F.struct(
        F.lit(False).alias("is_new"), *(f"next.{name}" for name in LISTING_ORDER)
    )
    return (
        listings.resources(listings.successions())
        .where(F.isnotnull(key_col))
        .withColumn("state", F.struct(*ELEMENT_ORDER, *alias_all(**compare_cols)))
        .select(
            *FACTORY_API_KEY, key_col, "state", F.inline(F.array(new_side, old_side))
        )
        .where(F.isnotnull("listing_id"))
        .groupBy(*FACTORY_API_KEY, *LISTING_ORDER, key_col)
        .agg(*_max_state_per_side(F.col("state")))
    )


def _classify_change(removed_label: str, changed_label: str, field: str) -> Column:
    """Return ``added``, ``removed_label``, ``changed_label`` if ``field`` differs, or else null."""
    return (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), removed_label)
        .when(~F.col("old")[field].eqNullSafe(F.col("new")[field]), changed_label)
    )


def build_change_log(listings: Listings) -> DataFrame:
    """Return the resources added, changed or removed in each complete listing.

    Properties are compared as JSON values, using a hash of their canonical text. A new etag alone
    does not count as a change.
    """
    digest = F.sha2(F.to_json("properties"), 256)
    return (
        _pair_consecutive_listings(listings, "id", etag=F.col("etag"), digest=digest)
        .withColumn("change", _classify_change("removed", "changed", "digest"))
        .withColumns({"old_etag": F.col("old.etag"), "new_etag": F.col("new.etag")})
        .where(F.isnotnull("change"))
        .select(*CHANGE_LOG.schema.names)
    )


def detect_schema_drift(listings: Listings) -> DataFrame:
    """Find added, dropped or retyped columns in datasets that have a schema in both listings."""

    def parse_column(column: Column, position: Column) -> Column:
        name = payloads.text_at(column, "name")
        data_type = payloads.text_at(column, "type")
        return make_struct(column_name=name, position=position, type=data_type)

    schema = F.transform(payloads.array_at("properties", "schema"), parse_column)
    schema_by_side = F.create_map(F.lit(False), "old.schema", F.lit(True), "new.schema")
    dataset_key = ("listing_id", "dataset_name", "factory_name")
    return (
        _pair_consecutive_listings(listings.of(DATASETS_API), "name", schema=schema)
        .where(F.col("old.schema") != F.col("new.schema"))
        .withColumnRenamed("name", "dataset_name")
        .select(*dataset_key, F.explode(schema_by_side).alias("is_new", "schema"))
        .select(*dataset_key, "is_new", F.inline("schema"))
        .where(F.isnotnull("column_name"))
        .groupBy("listing_id", "dataset_name", "column_name", "factory_name")
        .agg(*_max_state_per_side(F.struct("position", "type")))
        .withColumn("change", _classify_change("dropped", "retyped", "type"))
        .withColumns({"old_type": F.col("old.type"), "new_type": F.col("new.type")})
        .where(F.isnotnull("change"))
        .drop("old", "new")
    )


def summarize_runs_by_version(
    listings: Listings, workflow_feed: DataFrame
) -> DataFrame:
    """Aggregate the outcomes of finished runs by their workflow's ``etag`` at run start.

    The etag comes from the factory's latest complete listing at or before the start. This as-of
    join unions runs and listings into one timeline to avoid pairing each run with every listing.
    """
    complete_listings = listings.of(WORKFLOWS_API).complete()
    runs = get_latest_workflow_runs(
        workflow_feed,
        *WORKFLOW_KEY,
        "status",
        "duration_in_ms",
        at=times.parse("run_start"),
    )
    timeline = union_by_name(
        [
            runs.where(outcomes.is_finished() & F.isnotnull("at")).drop(
                "run_id", "last_updated"
            ),
            complete_listings.select(
                "factory_name",
                *alias_all(at="listed_at", listing=F.struct(*LISTING_ORDER)),
            ),
        ]
    )
    # A listing has a null record_id, so it sorts before runs that start at the same instant.
    timeline = sort_within_groups(timeline, ["factory_name"], ["at", "record_id"])
    success_ms = F.when(outcomes.is_succeeded(), outcomes.non_negative_duration())
    stats_per_listing = (
        timeline.with_totals(in_force=before(F.max, "listing"))
        .rows.where(F.isnull("listing"))
        .groupBy(*WORKFLOW_KEY, "in_force.listing_id")
        .agg(
            *alias_all(
                runs=F.count("*"),
                failed=F.count_if(outcomes.failed()),
                first_start=F.min("at"),
                timed=F.count(success_ms),
                total_ms=F.sum(success_ms.cast("double")),
            )
        )
    )
    etags = deduplicate_resources(
        listings.resources(complete_listings), ["listing_id"], "etag"
    )
    return (
        stats_per_listing.join(
            etags.withColumnRenamed("name", "pipeline_name"),
            ["listing_id", "pipeline_name"],
            "left",
        )
        .groupBy(*WORKFLOW_KEY, "etag")
        .agg(
            *alias_all(
                runs=F.sum("runs"),
                failed=F.sum("failed"),
                first_start=F.min("first_start"),
                mean_ms=F.try_divide(F.sum("total_ms"), F.sum("timed")),
            )
        )
    )
