"""Load jobs exposed as named queries over a landing directory.

Each query runs its job against a new warehouse in the shared directory and returns the output.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.defaults import AS_OF, make_loader_stamp
from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.rows import union_by_name
from runledger.plans import archive, fetch, progress, requests, retention, sync
from runledger.plans.factories import summarize_factory_loads
from runledger.plans.snapshots import load_snapshots
from runledger.schemas import ACTIVITY_FEED, RUN_APIS
from runledger.session import new_temp_path, run_concurrently
from runledger.sources.json_lines import write_json_lines
from runledger.sources.landing import LandingZone, PointInTimeService
from runledger.sources.listings import COMPLETE
from runledger.sources.service import landed_page_source, parquet_activity_source
from runledger.sources.sql import run_sql
from runledger.warehouse import tables
from runledger.warehouse.reports import LOAD_REPORT, INCOMPLETE_OUTCOMES, record_loads
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import (
    ACTIVITY_RUNS,
    WORKFLOW_RUNS,
    RunTable,
    SnapshotTable,
    Table,
)

STATUS_PAIRS_SQL = """
    SELECT runs.status AS run_status,
           statuses.status AS activity_status,
           count(*) AS runs,
           coalesce(sum(statuses.activities), 0) AS activities
    FROM IDENTIFIER(:runs) AS runs
    LEFT JOIN (
        SELECT pipeline_run_id, status, count(*) AS activities
        FROM IDENTIFIER(:activities)
        GROUP BY pipeline_run_id, status
    ) AS statuses ON runs.run_id = statuses.pipeline_run_id
    GROUP BY runs.status, statuses.status
"""


def _create_seeded_warehouse(landing: LandingZone, *seed_tables: RunTable) -> Warehouse:
    warehouse = Warehouse.scratch(landing.spark)
    import_jobs = [
        partial(sync.take_over, warehouse, table, landing.stored(table))
        for table in seed_tables
    ]
    run_concurrently(landing.spark, import_jobs)
    return warehouse


def _load_snapshot_table(
    landing: LandingZone, table: SnapshotTable, now: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(landing.spark)
    stamp = make_loader_stamp(now)
    record_loads(
        warehouse, load_snapshots(warehouse, landing.listings(), [table], stamp), stamp
    )
    return table.as_text(warehouse.read(table))


def _sync_run_table(landing: LandingZone, table: RunTable, now: datetime) -> DataFrame:
    warehouse = _create_seeded_warehouse(landing, table)
    stamp = make_loader_stamp(now)
    sync.sync_runs(warehouse, table, landing.run_source(table.feed), stamp)
    return table.as_text(warehouse.read(table))


def _read_table_after_requests(
    landing: LandingZone, table: Table, now: datetime
) -> DataFrame:
    warehouse = _create_seeded_warehouse(landing, *tables.RUN_TABLES)
    requests.process_requests(
        warehouse, landing, landing.requests(), make_loader_stamp(now)
    )
    return table.as_text(warehouse.read(table))


def _get_pending_queue(landing: LandingZone) -> DataFrame:
    return progress.get_pending_runs(
        landing.stored(WORKFLOW_RUNS), landing.stored(ACTIVITY_RUNS)
    )


def load_datasets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the datasets table with each factory's latest complete listing."""
    return _load_snapshot_table(LandingZone(spark, data_dir), tables.DATASETS, now)


def load_workflows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the workflows table with each factory's latest complete listing."""
    return _load_snapshot_table(LandingZone(spark, data_dir), tables.WORKFLOWS, now)


def load_linked_services(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the linked services table with each factory's latest complete listing."""
    return _load_snapshot_table(
        LandingZone(spark, data_dir), tables.LINKED_SERVICES, now
    )


def load_trigger_master(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the trigger master table with all triggers and the workflows they start."""
    return _load_snapshot_table(
        LandingZone(spark, data_dir), tables.TRIGGER_MASTER, now
    )


def load_event_triggers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the storage event triggers table, including the monitored paths and events."""
    return _load_snapshot_table(
        LandingZone(spark, data_dir), tables.EVENT_TRIGGERS, now
    )


def load_schedule_triggers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the schedule triggers table, flattening each recurrence into columns."""
    return _load_snapshot_table(
        LandingZone(spark, data_dir), tables.SCHEDULE_TRIGGERS, now
    )


def load_tumbling_triggers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the tumbling window triggers table, including retry policies and dependencies."""
    return _load_snapshot_table(
        LandingZone(spark, data_dir), tables.TUMBLING_TRIGGERS, now
    )


def sync_workflow_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the workflow runs that changed since the last load."""
    return _sync_run_table(LandingZone(spark, data_dir), WORKFLOW_RUNS, now)


def sync_trigger_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the trigger runs that changed since the last load."""
    return _sync_run_table(LandingZone(spark, data_dir), tables.TRIGGER_RUNS, now)


def sync_activity_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the recent activities of every stored run that is still pending."""
    landing = LandingZone(spark, data_dir)
    stamp = make_loader_stamp(now)
    warehouse = _create_seeded_warehouse(landing, ACTIVITY_RUNS)
    job = sync.ActivitySync(warehouse, landing.activity_source())
    job.run(stamp, landing.stored(WORKFLOW_RUNS))
    return ACTIVITY_RUNS.as_text(warehouse.read(ACTIVITY_RUNS))


def archive_closed_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Archive finished runs last loaded over 30 days ago; return all rows with an ``archived`` flag."""
    warehouse = _create_seeded_warehouse(
        LandingZone(spark, data_dir), *tables.RUN_TABLES
    )
    retention.archive_closed_rows(warehouse, now - timedelta(days=30))
    combined_df = union_by_name(
        warehouse.read(source_table).select(
            *alias_all(
                table_name=F.lit(table.name), archived=F.lit(source_table is not table)
            ),
            *alias_all(run_id=table.key[0]),
            *table.key[1:],
            "status",
            "etl_update_ts",
        )
        for table in tables.RUN_TABLES
        for source_table in (table, table.archive)
    )
    return combined_df.select(
        "table_name", "run_id", "activity_run_id", "archived", "status", "etl_update_ts"
    )


def backfill_activity_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the activity feed as JSON Lines files and backfill the table from them."""
    warehouse = Warehouse.scratch(spark)
    stamp = make_loader_stamp(now)
    feed_path = new_temp_path(spark, ACTIVITY_FEED.name)
    write_json_lines(
        LandingZone(spark, data_dir).activity_feed(),
        feed_path,
        fetch_date=times.date_of("fetched_at"),
    )
    sync.backfill(warehouse, ACTIVITY_RUNS, feed_path, stamp)
    return ACTIVITY_RUNS.as_text(warehouse.read(ACTIVITY_RUNS))


def catch_up_activity_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run four weekly catch-up syncs, each limited to the records fetched by its sync time.

    To exercise failure recovery, the second sync is abandoned after staging and then restarted.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = _create_seeded_warehouse(landing, ACTIVITY_RUNS)
    sync_times = [now - timedelta(weeks=weeks) for weeks in (3, 2, 1, 0)]
    for sync_time in sync_times:
        is_fetched = F.col("fetched_at") <= times.timestamp_lit(sync_time)
        runs_df = (
            landing.workflow_feed()
            .where(is_fetched)
            .select("run_id")
            .dropna()
            .distinct()
        )
        job = sync.ActivitySync(
            warehouse,
            parquet_activity_source(landing.activity_feed().where(is_fetched)),
        )
        if sync_time == sync_times[1]:
            job.stage(sync_time, runs_df)
        job.run(make_loader_stamp(sync_time), runs_df)
    output_cols = (
        *ACTIVITY_RUNS.key,
        "status",
        "duration_in_ms",
        "etl_insert_ts",
        "etl_update_ts",
    )
    return warehouse.read(ACTIVITY_RUNS).select(*output_cols)


def pending_runs(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the oldest runs whose activities were never loaded or are still in progress."""
    return progress.get_oldest_runs(
        _get_pending_queue(LandingZone(spark, data_dir)), limit
    )


def keyed_fetch(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Fetch and stage the activities of all pending runs, in slices that fit the API rate limit."""
    landing = LandingZone(spark, data_dir)
    window = progress.get_next_window(landing.stored(ACTIVITY_RUNS), now)
    source = landing.activity_source()
    return fetch.fetch_activities(
        Warehouse.scratch(spark), _get_pending_queue(landing), source, window
    )


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each listing up to its page limit and report it as complete, truncated or broken."""
    listings = LandingZone(spark, data_dir).listings()
    return fetch.scan_pages(
        Warehouse.scratch(spark), listings.passes, landed_page_source(listings.pages)
    )


def dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted load request and apply defaults, without running it."""
    resolved_df = requests.resolve_requests(LandingZone(spark, data_dir).requests())
    return resolved_df.drop("received_at", "resource_group")


def load_report(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Run the requested loads within their limits and return the load report."""
    return _read_table_after_requests(LandingZone(spark, data_dir), LOAD_REPORT, now)


def request_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process all requests and return each outcome: rejected, complete, truncated or failed."""
    return _read_table_after_requests(
        LandingZone(spark, data_dir), requests.REQUEST_OUTCOMES, now
    )


def sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored runs and activities by run status and activity status, using SQL."""
    landing = LandingZone(spark, data_dir)
    views = {
        table.name: landing.stored(table) for table in (WORKFLOW_RUNS, ACTIVITY_RUNS)
    }
    query_params = {"runs": WORKFLOW_RUNS.name, "activities": ACTIVITY_RUNS.name}
    return run_sql(spark, STATUS_PAIRS_SQL, views, query_params)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw activity feed to an archive in weekly batches and return their row counts."""
    records_df = LandingZone(spark, data_dir).activity_feed()
    return archive.archive_by_week(Warehouse.scratch(spark), ACTIVITY_FEED, records_df)


def dedup_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered or refetched activity records and count the copies of each."""
    records_df = LandingZone(spark, data_dir).activity_feed()
    deduplicated_df = archive.deduplicate(
        Warehouse.scratch(spark), ACTIVITY_FEED, records_df
    )
    return deduplicated_df.select("record_id", *ACTIVITY_FEED.key, "status", "copies")


def export_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored activity runs as JSON Lines and read the export back."""
    export_path = new_temp_path(spark, "export")
    archive.export(
        LandingZone(spark, data_dir).stored(ACTIVITY_RUNS), ACTIVITY_RUNS, export_path
    )
    return archive.read_export(spark, ACTIVITY_RUNS, export_path).select(
        *ACTIVITY_RUNS.key,
        "status",
        *ACTIVITY_RUNS.period,
        "duration_in_ms",
        F.to_json("output").alias("output"),
        "etl_update_ts",
    )
