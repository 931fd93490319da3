"""Trigger latency, reliability and tumbling window gap reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import outcomes, payloads, times
from runledger.functions.basics import bind, alias_all, coalesce_zero, make_struct
from runledger.operators.joins import lookup
from runledger.operators.ordered import before, sort_within_groups
from runledger.schemas import STARTED, TRIGGER_KEY
from runledger.sources.feeds import get_latest_trigger_runs, get_latest_workflow_runs


def compute_run_latency(trigger_feed: DataFrame, workflow_feed: DataFrame) -> DataFrame:
    """Compute start and finish latency for each workflow run referenced by a trigger run."""
    triggered_runs = (
        get_latest_trigger_runs(
            trigger_feed,
            "trigger_name",
            fired_at=times.parse("trigger_run_timestamp"),
            started=payloads.parse_json_value(
                "triggered_pipelines", "map<string, variant>"
            ),
        )
        .select("*", F.explode("started").alias("pipeline_name", "value"))
        .withColumn("run_id", payloads.text_at("value"))
        .where(F.isnotnull("run_id"))
    )
    run_details = F.struct(
        "status", *alias_all(start=times.parse("run_start"), end=times.parse("run_end"))
    )
    workflow_runs = get_latest_workflow_runs(workflow_feed, run=run_details).select(
        "run_id", "run"
    )
    return lookup(triggered_runs, workflow_runs, ["run_id"]).select(
        "trigger_run_id",
        "pipeline_name",
        "trigger_name",
        "run_id",
        *alias_all(
            run_found=F.isnotnull("run"),
            run_status="run.status",
            start_delay_ms=times.elapsed("fired_at", "run.start", times.MILLISECOND),
            finish_delay_ms=times.elapsed("fired_at", "run.end", times.MILLISECOND),
        ),
    )


def summarize_reliability(
    trigger_definitions: DataFrame, trigger_feed: DataFrame, expected_since: datetime
) -> DataFrame:
    """Return run and failure counts for each defined trigger.

    ``silent`` flags started triggers that have not fired since ``expected_since``.
    """
    run_stats = (
        get_latest_trigger_runs(
            trigger_feed,
            *TRIGGER_KEY,
            "status",
            fired_at=times.parse("trigger_run_timestamp"),
        )
        .groupBy(*TRIGGER_KEY)
        .agg(
            *alias_all(
                firings=F.count("*"),
                failed=F.count_if(outcomes.failed()),
                last_fired=F.max("fired_at"),
            )
        )
    )
    triggers = trigger_definitions.select(
        "factory_name",
        F.col("name").alias("trigger_name"),
        *(
            payloads.text_at("properties", name).alias(name)
            for name in ("kind", "runtime_state")
        ),
    )
    is_overdue = F.isnull("last_fired") | (
        F.col("last_fired") < times.timestamp_lit(expected_since)
    )
    return (
        triggers.join(run_stats, list(TRIGGER_KEY), "left")
        .fillna(0, ["firings", "failed"])
        .withColumn("silent", F.col("runtime_state").eqNullSafe(STARTED) & is_overdue)
    )


def find_window_gaps(trigger_feed: DataFrame) -> DataFrame:
    """Return the gaps between each tumbling trigger's successful windows, with failure counts."""

    def parse_window_bounds(properties: Column) -> Column:
        start, end = (
            payloads.text_at(properties, name) for name in ("windowStart", "windowEnd")
        )
        return make_struct(start=bind(start, times.parse), end=bind(end, times.parse))

    window_bounds = F.when(
        F.col("trigger_type") == "tumbling",
        bind(payloads.parse_json_value("properties"), parse_window_bounds),
    )
    windows = (
        get_latest_trigger_runs(
            trigger_feed, *TRIGGER_KEY, "status", window=window_bounds
        )
        .select(*TRIGGER_KEY, "status", "window.*")
        .where(F.isnotnull("trigger_name") & (F.col("end") > F.col("start")))
        .groupBy(*TRIGGER_KEY, "start")
        .agg(
            *alias_all(
                covered_to=F.max(F.when(outcomes.is_succeeded(), F.col("end"))),
                failed=F.count_if(outcomes.failed()),
            )
        )
    )
    windows = sort_within_groups(windows, TRIGGER_KEY, ["start"]).with_totals(
        gap_start=before(F.max, "covered_to")
    )
    # Among windows starting at or after the end of prior coverage, the successful one ends the gap.
    is_success = F.isnotnull("covered_to")
    return (
        windows.rows.where(F.col("start") >= F.col("gap_start"))
        .groupBy(*TRIGGER_KEY, "gap_start")
        .agg(
            *alias_all(
                gap_end=F.max(F.when(is_success, F.col("start"))),
                failed_firings=coalesce_zero(
                    F.sum(F.when(~is_success, F.col("failed")))
                ),
            )
        )
        .where(F.col("gap_end") > F.col("gap_start"))
    )
