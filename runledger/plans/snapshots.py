"""Load the seven snapshot tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.joins import lookup
from runledger.operators.merge import Stamp, with_audit_columns
from runledger.operators.rows import union_by_name, conform_to_schema, observe_counts
from runledger.plans.projections import PROJECTIONS
from runledger.schemas import INT, LONG, ELEMENT_ORDER, TEXT, UTC_TIME, columns
from runledger.session import materialize, materialized, run_concurrently
from runledger.sources.listings import (
    BROKEN,
    COMPLETE,
    TRUNCATED,
    Listings,
    outcome_at_page_limit,
    is_resource,
)
from runledger.warehouse.reports import LoadReport
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import SNAPSHOT_TABLES, SnapshotTable, Table

REJECTED_ELEMENT_SCHEMA = columns(
    listing_id=LONG, page_no=INT, element_no=INT, reason=TEXT, member=TEXT, text=TEXT
)

_FACTORY_KEY = ["factory_name"]


def get_tables_for_api(api_name: str) -> list[SnapshotTable]:
    """Return the snapshot tables populated from this API's listings."""
    return [table for table in SNAPSHOT_TABLES if table.api_name == api_name]


def get_rejects_table(table: SnapshotTable) -> Table:
    """Return the quarantine table for loads whose first target table is ``table``."""
    return Table(
        f"{table.name}_rejects",
        columns(REJECTED_ELEMENT_SCHEMA, table_name=TEXT),
        ("listing_id", *ELEMENT_ORDER, "table_name"),
        bookkeeping=columns(factory_name=TEXT, quarantined_at=UTC_TIME),
    )


def load_snapshots(
    warehouse: Warehouse,
    listings: Listings,
    tables: Sequence[SnapshotTable],
    stamp: Stamp,
) -> list[LoadReport]:
    """Overwrite one API's tables with each factory's latest complete listing.

    Listings are parsed once and shared by all tables. A factory's existing rows are retained if all
    its listings are broken, and deleted if it has no listing. Malformed elements are reported under
    the first of ``tables``.
    """
    (api_name,) = {table.api_name for table in tables}
    listings = listings.of(api_name)
    with materialized(warehouse.spark, listings.latest_complete()) as complete_listings:
        broken_factories = (
            listings.passes.select(_FACTORY_KEY)
            .distinct()
            .join(complete_listings, _FACTORY_KEY, "left_anti")
        )
        filter_retained = partial(
            lookup, facts=broken_factories, on=_FACTORY_KEY, how="left_semi"
        )
        return _load_tables(
            warehouse,
            listings.elements(complete_listings),
            tables,
            stamp,
            filter_retained,
        )


def load_latest_listings(
    warehouse: Warehouse,
    listings: Listings,
    factories: DataFrame,
    tables: Sequence[SnapshotTable],
    stamp: Stamp,
) -> tuple[list[LoadReport], DataFrame]:
    """Replace the rows of each of ``factories(factory_name, page_limit)`` with its latest listing.

    If that listing is missing, broken or over the page limit, the factory's rows are left
    unchanged, as are those of factories that weren't requested. There is no fallback to an older
    listing, because it could overwrite a newer load.

    Returns the load reports and each factory's ``outcome``.
    """
    (api_name,) = {table.api_name for table in tables}
    latest = listings.of(api_name).latest()
    requested = factories.select(*_FACTORY_KEY, "page_limit").join(
        latest.passes, _FACTORY_KEY, "left"
    )
    skip_conditions = {name: F.col("outcome") == name for name in (TRUNCATED, BROKEN)}
    # Materialize so Spark knows this side of the join is small; otherwise it shuffles every landed page.
    with materialized(warehouse.spark, requested) as requested:
        outcomes = requested.join(
            replace(latest, passes=requested).chains(), "listing_id", "left"
        )
        outcomes, counts = observe_counts(
            outcomes.withColumn("outcome", outcome_at_page_limit()), **skip_conditions
        )
        outcomes = materialize(outcomes)

    complete_listings = outcomes.where(F.col("outcome") == COMPLETE).select(
        *_FACTORY_KEY, "listing_id", "pages"
    )
    filter_retained = partial(
        lookup, facts=complete_listings, on=_FACTORY_KEY, how="left_anti"
    )
    reports = _load_tables(
        warehouse, latest.elements(complete_listings), tables, stamp, filter_retained
    )
    skip_counts = {name: counts.get[name] for name in skip_conditions}
    return [replace(report, **skip_counts) for report in reports], outcomes.select(
        *_FACTORY_KEY, "outcome"
    )


def _load_tables(
    warehouse: Warehouse,
    elements: DataFrame,
    tables: Sequence[SnapshotTable],
    stamp: Stamp,
    filter_retained: Callable[[DataFrame], DataFrame],
) -> list[LoadReport]:
    """Overwrite each table with its projected elements plus the rows ``filter_retained`` keeps."""
    with materialized(warehouse.spark, elements) as elements:
        projected = [
            (table, PROJECTIONS[table](elements.where(is_resource())))
            for table in tables
        ]
        writes = [
            partial(
                _quarantine_rejects,
                warehouse,
                [(tables[0], elements), *projected],
                stamp,
            )
        ]
        writes += [
            partial(
                _overwrite_table,
                warehouse,
                table,
                with_audit_columns(df, stamp),
                filter_retained(warehouse.read(table)),
            )
            for table, df in projected
        ]
        reject_counts, *reports = run_concurrently(warehouse.spark, writes)
    return [
        replace(report, rejected=reject_counts[report.table_name]) for report in reports
    ]


def _quarantine_rejects(
    warehouse: Warehouse,
    checked: Sequence[tuple[SnapshotTable, DataFrame]],
    stamp: Stamp,
) -> dict[str, int]:
    """Append rejects that aren't quarantined yet, and return the count of all rejects per table."""
    rejects = union_by_name(
        df.where(~is_resource()).select(
            *REJECTED_ELEMENT_SCHEMA.names,
            *_FACTORY_KEY,
            *alias_all(
                table_name=F.lit(table.name),
                quarantined_at=times.timestamp_lit(stamp.now),
            ),
        )
        for table, df in checked
    )
    table_conditions = {
        table.name: F.col("table_name") == table.name for table, _ in checked
    }
    rejects, counts = observe_counts(rejects, **table_conditions)
    rejects_table = get_rejects_table(checked[0][0])
    if not warehouse.exists(rejects_table):
        warehouse.append(rejects_table, rejects)
        return counts.get
    with materialized(warehouse.spark, rejects) as batch_rejects:
        if counts.get["rows"]:
            warehouse.append(
                rejects_table,
                batch_rejects.join(
                    warehouse.read(rejects_table), list(rejects_table.key), "left_anti"
                ),
            )
    return counts.get


def _overwrite_table(
    warehouse: Warehouse, table: SnapshotTable, projected: DataFrame, kept: DataFrame
) -> LoadReport:
    new_rows = conform_to_schema(projected.where(is_resource()), table.stored_schema)
    rows, counts = observe_counts(
        union_by_name([new_rows, kept.withColumn("kept", F.lit(True))]),
        kept=F.col("kept"),
    )
    inserted = warehouse.replace(table, rows) - counts.get["kept"]
    return LoadReport(table.name, inserted=inserted, kept=counts.get["kept"])
