"""Validate posted load requests, run the requested loads and record each request's outcome."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import payloads
from runledger.functions.basics import alias_all
from runledger.operators.joins import lookup
from runledger.operators.merge import Stamp
from runledger.operators.rows import union_by_name, conform_to_schema
from runledger.plans.factories import summarize_factory_loads
from runledger.plans.fetch import DEFAULT_PAGE_LIMIT, with_page_limit
from runledger.plans.progress import DEFAULT_LOOKBACK
from runledger.plans.refresh import API_NAMES, Load, Loaded, attempt
from runledger.schemas import INT, LONG, RUN_APIS, TEXT, UTC_TIME, columns
from runledger.session import materialized
from runledger.sources.listings import BROKEN, COMPLETE, TRUNCATED
from runledger.sources.service import CALLS_PER_MINUTE, Service
from runledger.warehouse.reports import LoadReport
from runledger.warehouse.store import Warehouse, collect_partition_days
from runledger.warehouse.tables import Table

ACCEPTED = "accepted"

# HTTP status codes for validation outcomes, followed by those for load outcomes.
STATUS_CODES = {ACCEPTED: 200, "bad_body": 400, "unknown_api": 400, "bad_argument": 500}
STATUS_CODES |= {COMPLETE: 200, TRUNCATED: 200, BROKEN: 500}

REQUEST_OUTCOMES = Table(
    "request_outcomes",
    columns(
        request_id=LONG,
        outcome=TEXT,
        status_code=INT,
        api_name=TEXT,
        factory_name=TEXT,
        load_id=LONG,
        impacted_rows=LONG,
        rejected=LONG,
    ),
    ("request_id",),
    by_day_of="received_at",
    bookkeeping=columns(received_at=UTC_TIME),
)

_LOAD_KEY = ["api_name", "factory_name"]


def _status_code() -> Column:
    code_map = F.create_map(
        *(F.lit(item) for pair in STATUS_CODES.items() for item in pair)
    )
    return code_map[F.col("outcome")].alias("status_code")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and return its outcome, status code and, if accepted, its arguments.

    ``api_limit`` counts runs for the run tables and pages otherwise; ``watermark_offset`` is the
    lookback in days. A null argument is treated as omitted, and a quoted number is invalid.
    """
    body = F.col("parsed")
    api_name = payloads.text_at(body, "api_name")
    limit = payloads.integer_at(body, "api_limit")
    offset = payloads.number_at(body, "watermark_offset")

    def is_non_empty(field: str) -> Column:
        return F.length(payloads.text_at(body, field)) > 0

    def is_absent_or_non_negative(field: str, value: Column) -> Column:
        return payloads.value_at(body, field).isNull() | (value >= 0)

    has_valid_args = (
        is_non_empty("resource_group")
        & is_non_empty("factory_name")
        & is_absent_or_non_negative("api_limit", limit)
        & is_absent_or_non_negative("watermark_offset", offset)
    )
    outcome = (
        F.when(~payloads.is_object(body), "bad_body")
        .when(
            api_name.isin(*API_NAMES),
            F.when(has_valid_args, ACCEPTED).otherwise("bad_argument"),
        )
        .otherwise("unknown_api")
    )
    default_limit = F.when(api_name.isin(*RUN_APIS), CALLS_PER_MINUTE).otherwise(
        DEFAULT_PAGE_LIMIT
    )
    arguments = {
        "api_name": api_name,
        "resource_group": payloads.text_at(body, "resource_group"),
        "factory_name": payloads.text_at(body, "factory_name"),
        "api_limit": F.coalesce(limit, default_limit),
        "watermark_offset": F.coalesce(
            offset, F.lit(DEFAULT_LOOKBACK / timedelta(days=1))
        ),
    }
    is_accepted = F.col("outcome") == ACCEPTED
    return (
        requests.withColumn("parsed", payloads.parse_json_value("body"))
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "received_at",
            "outcome",
            _status_code(),
            *(
                F.when(is_accepted, value).alias(name)
                for name, value in arguments.items()
            ),
        )
    )


def get_pending_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the requests that have no final outcome yet."""
    return requests.join(warehouse.read(REQUEST_OUTCOMES), "request_id", "left_anti")


def process_requests(
    warehouse: Warehouse, service: Service, requests: DataFrame, stamp: Stamp
) -> list[LoadReport]:
    """Run the accepted requests, then write every request's outcome to ``request_outcomes``.

    Requests for the same API and factory are combined into one load, using their minimum id and
    their maximum limit and lookback. All loads for an API run as one job. A load is ``truncated``
    if its listing exceeds the page limit, and ``broken`` if its listing is broken or if its API
    calls, its job or an upstream job fail. Truncated and broken loads report zero rows. The run
    limit only throttles the activity sync, which always processes the whole queue.

    Returns the reports of the successful jobs. Reprocessing a request overwrites its outcome.
    """
    load_aggs = alias_all(
        load_id=F.min("request_id"),
        resource_group=F.min("resource_group"),
        api_limit=F.max("api_limit"),
        lookback_days=F.max("watermark_offset"),
    )
    is_accepted = F.col("outcome") == ACCEPTED
    with materialized(warehouse.spark, resolve_requests(requests)) as resolved:
        accepted = resolved.where(is_accepted)
        combined = with_page_limit(accepted.groupBy(_LOAD_KEY).agg(*load_aggs))
        with materialized(warehouse.spark, combined) as loads:
            jobs = [
                Load(
                    name,
                    max_runs=limit,
                    factories=loads.where(F.col("api_name") == name),
                )
                for name, limit in loads.groupBy("api_name").max("api_limit").collect()
            ]
            results = attempt(warehouse, service, stamp, jobs)
            succeeded = {
                name: result
                for name, result in results.items()
                if isinstance(result, Loaded)
            }

            request_keys = accepted.select("request_id", "received_at", *_LOAD_KEY)
            accepted_outcomes = lookup(
                request_keys,
                _get_load_outcomes(warehouse, loads, succeeded, stamp),
                _LOAD_KEY,
            )
            outcomes = union_by_name([resolved.where(~is_accepted), accepted_outcomes])
            days = collect_partition_days(REQUEST_OUTCOMES, resolved)
            warehouse.replace_keys(REQUEST_OUTCOMES, outcomes, resolved, days)
    return [report for loaded in succeeded.values() for report in loaded.reports]


def _get_load_outcomes(
    warehouse: Warehouse,
    loads: DataFrame,
    succeeded: Mapping[str, Loaded],
    stamp: Stamp,
) -> DataFrame:
    """Return each load's outcome. Loads whose job isn't in ``succeeded`` are marked broken."""
    loads = loads.select(*_LOAD_KEY, "load_id")
    if succeeded:
        sums = alias_all(impacted_rows=F.sum("refreshed"), rejected=F.sum("rejected"))
        totals = (
            summarize_factory_loads(warehouse, succeeded, stamp.now)
            .groupBy(*_LOAD_KEY, "outcome")
            .agg(*sums)
        )
        loads = loads.join(totals, _LOAD_KEY, "left")
    count_cols = (
        F.when(F.col("outcome") == COMPLETE, F.col(name)).otherwise(0).alias(name)
        for name in ("impacted_rows", "rejected")
    )
    loads = conform_to_schema(loads, REQUEST_OUTCOMES.schema).fillna(
        BROKEN, ["outcome"]
    )
    return loads.select(*_LOAD_KEY, "load_id", "outcome", _status_code(), *count_cols)
