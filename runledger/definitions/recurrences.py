"""Parse the recurrence rules of schedule triggers and compute their due times.

Daily, weekly and monthly intervals are counted from the start time, on the calendar of the
trigger's time zone. An unspecified hour, minute or day defaults to that of the start time.
Hourly and minute frequencies use fixed intervals and are unaffected by daylight saving time.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.functions.basics import bind, flat_map, make_struct
from runledger.functions.payloads import (
    array_at,
    integer_at,
    integers_at,
    text_at,
    texts_at,
)

# Day names as used by the service, ordered to match Spark's ``weekday``.
WEEK_DAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_SUB_DAILY_FREQUENCIES = ("Minute", "Hour")


def parse_recurrence_rule(properties: Column) -> Column:
    """Parse a trigger's recurrence into a struct, with any validation error in ``fault``.

    An empty list is treated as missing. An invalid list element produces no due times.
    """

    def null_if_empty(path: str, values: Column) -> Column:
        return F.when(F.size(array_at(properties, path)) > 0, values)

    occurrences = F.transform(
        array_at(properties, "schedule.monthly_occurrences"),
        lambda item: make_struct(
            day=text_at(item, "day"), nth=integer_at(item, "occurrence")
        ),
    )
    numeric_fields = {
        name: null_if_empty(
            f"schedule.{name}", integers_at(properties, f"schedule.{name}")
        )
        for name in ("hours", "minutes", "month_days")
    }
    start = text_at(properties, "start_time")
    end = text_at(properties, "end_time")
    rule = make_struct(
        frequency=text_at(properties, "frequency"),
        every=integer_at(properties, "interval"),
        time_zone=F.coalesce(text_at(properties, "time_zone"), F.lit("UTC")),
        start=times.parse(start),
        end=times.parse(end),
        week_days=null_if_empty(
            "schedule.week_days", texts_at(properties, "schedule.week_days")
        ),
        occurrences=null_if_empty("schedule.monthly_occurrences", occurrences),
        **numeric_fields,
    )
    has_bad_time = times.is_unreadable(start) | times.is_unreadable(end)
    return bind(
        rule,
        lambda parsed: parsed.withField("fault", _validate_rule(parsed, has_bad_time)),
    )


def _validate_rule(rule: Column, has_bad_time: Column) -> Column:
    frequency = rule["frequency"]
    zone = rule["time_zone"]
    # Check against IANA zone names, because Spark also accepts offsets and abbreviations.
    iana_zones = F.split(F.lit(" ".join(sorted(available_timezones()))), " ")
    is_valid = frequency.isin(*_SUB_DAILY_FREQUENCIES, "Day", "Week", "Month") & (
        rule["every"] >= 1
    )
    needs_start = (
        frequency.isin(*_SUB_DAILY_FREQUENCIES)
        | (rule["every"] > 1)
        | rule["hours"].isNull()
        | rule["minutes"].isNull()
        | ((frequency == "Week") & rule["week_days"].isNull())
        | (
            (frequency == "Month")
            & rule["month_days"].isNull()
            & rule["occurrences"].isNull()
        )
    )
    return (
        F.when(has_bad_time, "bad_time")
        .when(
            ~(F.array_contains(iana_zones, zone) & times.is_valid_time_zone(zone)),
            "bad_zone",
        )
        .when(~is_valid.eqNullSafe(True), "bad_rule")
        .when(rule["start"].isNull() & needs_start, "no_start")
    )


def explode_due_times(intervals: DataFrame) -> DataFrame:
    """Return one row per interval and ``due_at``, from ``holds_from`` to ``holds_until`` inclusive.

    Each interval must have a valid ``rule``. Due times are generated per day, so no row holds more
    than one day's worth.
    """
    # A day in the trigger's zone can overlap the UTC days before and after it.
    days = F.sequence(times.date_of("holds_from") - 1, times.date_of("holds_until") + 1)
    is_sub_daily = F.col("frequency").isin(*_SUB_DAILY_FREQUENCIES)
    due_times = F.when(is_sub_daily, _fixed_interval_times()).when(
        _is_due_day(), _wall_clock_times()
    )
    return (
        intervals.select("*", "rule.*")
        # A valid rule without a start time doesn't depend on the anchor, so any timestamp works.
        .withColumn(
            "local_anchor",
            times.utc_to_local(F.coalesce("start", "holds_from"), "time_zone"),
        )
        .withColumn("day", F.explode(days))
        .withColumn("due_at", F.explode(F.array_distinct(due_times)))
        .where(F.col("due_at").between(F.col("holds_from"), F.col("holds_until")))
    )


def _week_day_name(day: Column) -> Column:
    return F.lit(WEEK_DAYS)[F.weekday(day)]


def _matches_month_day(day: Column, anchor_date: Column) -> Column:
    # Negative numbers count from the end of the month: -1 is its last day, or its last Friday.
    from_start = F.dayofmonth(day)
    from_end = F.datediff(day, F.last_day(day)) - 1

    def matches_occurrence(occurrence: Column) -> Column:
        nth = occurrence["nth"]
        is_nth = (nth == F.ceil(from_start / 7)) | (nth == F.floor(from_end / 7))
        return (occurrence["day"] == _week_day_name(day)) & is_nth

    return (
        F.exists(
            "month_days",
            lambda month_day: (month_day == from_start) | (month_day == from_end),
        )
        | F.exists("occurrences", matches_occurrence)
        | (
            F.isnull("month_days")
            & F.isnull("occurrences")
            & (from_start == F.dayofmonth(anchor_date))
        )
    )


def _is_due_day() -> Column:
    day = F.col("day")
    anchor_date = times.date_of("local_anchor")
    elapsed_days = F.datediff(day, anchor_date)
    elapsed_weeks = F.floor((elapsed_days + F.weekday(anchor_date)) / 7)
    elapsed_months = (
        (F.year(day) - F.year(anchor_date)) * 12 + F.month(day) - F.month(anchor_date)
    )
    week_days = F.coalesce("week_days", F.array(_week_day_name(anchor_date)))
    matches_week_day = F.array_contains(week_days, _week_day_name(day))
    frequency = F.col("frequency")
    interval = F.col("every")
    return (
        F.when(frequency == "Day", elapsed_days % interval == 0)
        .when(frequency == "Week", (elapsed_weeks % interval == 0) & matches_week_day)
        .when(
            frequency == "Month",
            (elapsed_months % interval == 0) & _matches_month_day(day, anchor_date),
        )
    )


def _wall_clock_times() -> Column:
    hours = F.coalesce("hours", F.array(F.hour("local_anchor")))
    minutes = F.coalesce("minutes", F.array(F.minute("local_anchor")))

    def expand_hour(hour: Column) -> Column:
        return F.transform(
            minutes, lambda minute: times.local_to_utc("day", hour, minute, "time_zone")
        )

    return flat_map(hours, expand_hour)


def _fixed_interval_times() -> Column:
    """Return the due times within the UTC ``day``, every N minutes or hours from the start."""
    # Cap the interval to avoid overflow. One step this long already exceeds the timestamp range.
    interval = F.least("every", F.lit(2**40))
    step_minutes = interval * F.when(F.col("frequency") == "Hour", 60).otherwise(1)
    start_offset = times.elapsed(
        F.col("day").cast("timestamp_ntz"), "start", times.MINUTE
    )
    first_minute = F.pmod(start_offset, step_minutes)
    last_minute = F.lit(24 * 60 - 1)
    minutes = F.when(
        first_minute <= last_minute, F.sequence(first_minute, last_minute, step_minutes)
    )
    return F.transform(
        minutes,
        lambda minute: F.timestamp_add("MINUTE", minute - start_offset, "start"),
    )
