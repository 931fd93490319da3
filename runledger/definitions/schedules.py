"""Audit recorded firings against the recurrence rules of schedule triggers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.definitions.recurrences import explode_due_times, parse_recurrence_rule
from runledger.functions import payloads, times
from runledger.functions.basics import bind, alias_all
from runledger.operators.rows import union_by_name
from runledger.plans.projections import is_trigger_of_kind
from runledger.schemas import STARTED, TRIGGER_KEY, TRIGGERS_API
from runledger.session import materialize
from runledger.sources.listings import Listings, deduplicate_resources
from runledger.sources.service import TimeWindow


def get_recorded_period(
    trigger_feed: DataFrame, grace_period: timedelta = times.HOUR
) -> TimeWindow:
    """Return the period the feed reliably covers: first fetch to last, minus ``grace_period``."""
    first_fetch, last_fetch = trigger_feed.agg(
        F.min("fetched_at"), F.max("fetched_at")
    ).first()
    return TimeWindow(
        first_fetch or times.EPOCH, (last_fetch or times.EPOCH) - grace_period
    )


def find_missed_firings(
    listings: Listings, trigger_feed: DataFrame, period: TimeWindow
) -> DataFrame:
    """Find due times in ``period`` when a started schedule trigger didn't fire within that minute.

    A definition is in effect from its listing until the next one. A factory's first listing also
    applies retroactively. Each row has a ``finding``:

    ``missed``
        The trigger should have fired.
    ``unconfirmed``
        The trigger was due after its last firing under this definition, and the next listing shows
        it stopped, changed or removed. The time of that change is unknown, so the trigger may
        already have been inactive.
    ``bad_time``, ``bad_zone``, ``bad_rule``, ``no_start``
        The definition failed validation and can't be audited. It has one row, with a null ``due_at``.
    """
    intervals = materialize(_build_validity_intervals(listings, period))
    is_valid = F.isnull("rule.fault")
    invalid_rules = (
        intervals.where(~is_valid)
        .select("*", "rule.*")
        .withColumnRenamed("fault", "finding")
    )

    # Each window partition has at most one row per minute between two listings.
    interval_window = Window.partitionBy("listing_id", *TRIGGER_KEY)
    last_fired = F.max(F.when(F.col("fired"), F.col("due_at"))).over(interval_window)
    is_confirmed = F.col("is_settled") | (F.col("due_at") < last_fired)
    recorded_firings = _get_recorded_firings(trigger_feed).withColumn(
        "fired", F.lit(True)
    )
    missed_firings = (
        explode_due_times(
            intervals.where(is_valid & (F.col("holds_from") <= F.col("holds_until")))
        )
        .withColumn("minute", times.minute_of("due_at"))
        .join(recorded_firings, [*TRIGGER_KEY, "minute"], "left")
        .withColumn("finding", F.when(is_confirmed, "missed").otherwise("unconfirmed"))
        .where(F.isnull("fired"))
    )
    output_cols = (
        *TRIGGER_KEY,
        "due_at",
        "finding",
        "frequency",
        "time_zone",
        "listing_id",
    )
    return union_by_name([missed_firings, invalid_rules]).select(*output_cols)


def _get_recorded_firings(trigger_feed: DataFrame) -> DataFrame:
    """Return the distinct scheduled minutes for which each trigger fired.

    Any record counts as a firing. If its scheduled time is missing or unparseable, the trigger is
    assumed to have fired within the scheduled minute, so the run timestamp is used instead.
    """
    scheduled_at = bind(
        payloads.text_at(payloads.parse_json_value("properties"), "scheduleTime"),
        times.parse,
    )
    due_at = bind(
        F.coalesce(scheduled_at, times.parse("trigger_run_timestamp")), times.minute_of
    )
    is_scheduled = F.isnull("trigger_type") | (F.col("trigger_type") == "schedule")
    firings = trigger_feed.where(is_scheduled).select(
        *TRIGGER_KEY, due_at.alias("minute")
    )
    return materialize(firings.distinct())


def _extract_schedule_rules(resources: DataFrame) -> DataFrame:
    """Extract the recurrence ``rule`` of every started schedule trigger in each listing."""
    is_started = payloads.text_at("properties", "runtime_state") == STARTED
    is_active_schedule = is_trigger_of_kind("schedule") & is_started
    rule = F.when(is_active_schedule, parse_recurrence_rule(F.col("properties"))).alias(
        "rule"
    )
    return (
        deduplicate_resources(
            resources, ["listing_id"], "factory_name", "listed_at", "next", rule
        )
        .where(F.isnotnull("rule"))
        .withColumnRenamed("name", "trigger_name")
    )


def _build_validity_intervals(listings: Listings, period: TimeWindow) -> DataFrame:
    """Return the interval in which each listed rule is in effect.

    ``is_settled`` is true if the rule is known to have stayed in effect until the interval's end.
    """
    complete_listings = listings.of(TRIGGERS_API).successions()
    rules = materialize(_extract_schedule_rules(listings.resources(complete_listings)))
    next_rules = rules.select(
        "trigger_name", *alias_all(next_id="listing_id", next_rule="rule")
    )
    successors = complete_listings.select(
        "next.listing_id", F.lit(True).alias("has_earlier")
    )

    is_unchanged = F.isnull("next") | F.col("rule").eqNullSafe(F.col("next_rule"))
    effective_from = F.when(F.col("has_earlier"), F.col("listed_at"))
    effective_until = F.least("next.listed_at", "rule.end") - F.lit(times.MICROSECOND)
    interval_cols = alias_all(
        is_settled=is_unchanged,
        holds_from=F.greatest(
            effective_from, "rule.start", times.timestamp_lit(period.start)
        ),
        holds_until=F.least(effective_until, times.timestamp_lit(period.end)),
    )
    return (
        rules.withColumn("next_id", F.col("next.listing_id"))
        .join(next_rules, ["next_id", "trigger_name"], "left")
        .join(successors, "listing_id", "left")
        .select("listing_id", *TRIGGER_KEY, "rule", *interval_cols)
    )
