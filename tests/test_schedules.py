"""Test missed schedule firings against hand-computed cases and a brute-force calendar scan."""

import calendar
import json
import random
from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

from runledger.definitions import queries
from runledger.definitions.recurrences import WEEK_DAYS
from runledger.definitions.schedules import find_missed_firings
from runledger.schemas import TRIGGER_FEED, TRIGGERS_API
from runledger.sources.listings import Listings
from runledger.sources.service import TimeWindow
from runledger.warehouse.tables import TRIGGER_RUNS
from tests.brute_force import LandingTables, get, parse_utc_timestamp, try_parse_json
from tests.support import (
    make_df,
    make_landing_records,
    make_listings_df,
    march,
    make_page_body,
    make_resource,
    collect_tuples,
)

DAILY_AT_SIX = {
    "kind": "schedule",
    "runtime_state": "Started",
    "frequency": "Day",
    "interval": 1,
    "start_time": "2024-01-01T06:00:00Z",
}


def trigger(name, **overrides):
    return make_resource(name, **DAILY_AT_SIX | overrides)


def make_trigger_run(name, scheduled_at, **overrides):
    properties = json.dumps({"scheduleTime": scheduled_at.isoformat()})
    return {
        "trigger_name": name,
        "trigger_type": "schedule",
        "properties": properties,
        "last_updated": scheduled_at,
    } | overrides


def collect_missed_firings(spark, snapshots, firings, time_window, *extra_cols):
    listings = make_listings_df(
        spark,
        TRIGGERS_API,
        *(
            ("fx", listed_at, [make_page_body(*triggers)])
            for listed_at, triggers in snapshots.items()
        ),
    )
    feed_df = make_df(spark, TRIGGER_FEED.schema, make_landing_records(*firings))
    return collect_tuples(
        find_missed_firings(listings, feed_df, time_window),
        "trigger_name",
        "due_at",
        *extra_cols,
    )


def is_due(rule, timestamp):
    """Return whether the recurrence rule fires at the given minute."""
    start = parse_utc_timestamp(rule["start_time"])
    zone = ZoneInfo(rule["time_zone"])
    schedule = rule["schedule"]
    local_time, local_start = (
        ts.replace(tzinfo=timezone.utc).astimezone(zone) for ts in (timestamp, start)
    )
    if rule["frequency"] in ("Minute", "Hour"):
        step = timedelta(
            minutes=rule["interval"] * (60 if rule["frequency"] == "Hour" else 1)
        )
        return timestamp >= start and not (timestamp - start) % step

    if timestamp < start or local_time.hour not in (
        schedule["hours"] or [local_start.hour]
    ):
        return False
    days = list(range(1, calendar.monthrange(local_time.year, local_time.month)[1] + 1))
    same_weekday_days = days[(local_time.day - 1) % 7 :: 7]
    month_days = [days[n - 1 if n > 0 else n] for n in schedule["month_days"]]
    for occurrence in schedule["monthly_occurrences"]:
        if occurrence["day"] == WEEK_DAYS[local_time.weekday()]:
            n = occurrence["occurrence"]
            month_days += [same_weekday_days[n - 1 if n > 0 else n]] if n else []
    if not schedule["month_days"] and not schedule["monthly_occurrences"]:
        month_days = [local_start.day]
    elapsed_periods, is_scheduled_day = {
        "Day": ((local_time.date() - local_start.date()).days, True),
        "Week": (
            local_time.isocalendar().week - local_start.isocalendar().week,
            WEEK_DAYS[local_time.weekday()]
            in (schedule["week_days"] or [WEEK_DAYS[local_start.weekday()]]),
        ),
        "Month": (local_time.month - local_start.month, local_time.day in month_days),
    }[rule["frequency"]]
    return (
        is_scheduled_day
        and elapsed_periods % rule["interval"] == 0
        and local_time.minute in (schedule["minutes"] or [local_start.minute])
    )


def test_due_times_match_brute_force_calendar_scan(spark):
    rng = random.Random(4)
    rules = {
        f"t{i}": {
            "frequency": rng.choice(
                ["Minute", "Hour", "Day", "Week", "Month", "Month"]
            ),
            "start_time": (
                march(1, 12)
                + timedelta(days=rng.randint(-50, 9), minutes=15 * rng.randrange(16))
            ).isoformat(),
            "time_zone": rng.choice(
                ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Kiritimati"]
            ),
            "schedule": {
                "hours": rng.choice([None, [], [0, 23], [9, 9]]),
                "minutes": rng.choice([None, [45, 0]]),
                "week_days": rng.choice([None, ["Sunday", "Monday"]]),
                "month_days": rng.choice([[], [], [1, -1]]),
                "monthly_occurrences": [
                    {"day": "Sunday", "occurrence": n}
                    for n in rng.choice([[], [], [2, -1], [None]])
                ],
            },
        }
        for i in range(80)
    }
    for rule in rules.values():
        rule["interval"] = rng.choice(
            [45, 1455] if rule["frequency"] == "Minute" else [1, 1, 2, 7]
        )
    quarter_hours = [march(1) + timedelta(minutes=15 * i) for i in range(-200, 3100)]
    expected = sorted(
        (name, ts)
        for name, rule in rules.items()
        for ts in quarter_hours
        if is_due(rule, ts)
    )

    triggers = [trigger(name, **rule) for name, rule in rules.items()]
    assert (
        collect_missed_firings(
            spark,
            {march(5): triggers, march(15): triggers},
            [],
            TimeWindow(quarter_hours[0], quarter_hours[-1]),
        )
        == expected
    )


def test_time_in_dst_gap_is_due_one_hour_later(spark):
    triggers = [
        trigger(
            "t", time_zone="America/New_York", schedule={"hours": [2], "minutes": [30]}
        )
    ]
    due_firings = collect_missed_firings(
        spark, {march(1): triggers}, [], TimeWindow(march(9), march(12))
    )
    assert due_firings == [
        ("t", march(9, 7, 30)),
        ("t", march(10, 7, 30)),
        ("t", march(11, 6, 30)),
    ]


def test_flags_unconfirmed_misses_and_invalid_definitions(spark):
    unchanged_triggers = [
        trigger("steady"),
        trigger("ended", end_time="2024-03-02T06:00:00Z"),
        trigger("unclear end", end_time="n/a"),
        trigger("no start", start_time=None, frequency="Hour", interval=48),
        trigger(
            "needs no start", start_time=None, schedule={"hours": ["6"], "minutes": [0]}
        ),
        trigger("no interval", interval=0),
        trigger("offset", time_zone="+02:00"),
        trigger(
            "seconds", start_time="2024-03-01T07:00:30Z", frequency="Hour", interval=48
        ),
        trigger("off", runtime_state="Stopped"),
        trigger("nowhere", time_zone="Middle Earth"),
        trigger("never", schedule={"hours": [25], "minutes": [2**40]}),
        trigger("other kind", kind="tumbling"),
    ]
    snapshots = {
        march(2): [*unchanged_triggers, trigger("stopped"), trigger("moved")],
        march(5): [
            *unchanged_triggers,
            trigger("stopped", runtime_state="Stopped"),
            trigger("moved", schedule={"hours": [9]}),
        ],
    }
    # The third record's payload is intentionally truncated.
    firings = [
        make_trigger_run("steady", march(1, 6)),
        make_trigger_run("steady", march(2, 6), status="Failed"),
        make_trigger_run(
            "steady",
            march(3),
            properties='{"sched',
            trigger_run_timestamp="2024-03-03T06:00:04.5Z",
        ),
        make_trigger_run("steady", march(4, 6), factory_name="another"),
        make_trigger_run("steady", march(5, 6)),
        make_trigger_run("seconds", march(3, 7, 0, 30)),
        *(
            make_trigger_run(name, march(2, 6))
            for name in ("stopped", "moved", "unclear end")
        ),
    ]
    assert collect_missed_firings(
        spark, snapshots, firings, TimeWindow(march(1), march(6)), "finding"
    ) == [
        ("ended", march(1, 6), "missed"),
        ("moved", march(1, 6), "missed"),
        ("moved", march(3, 6), "unconfirmed"),
        ("moved", march(4, 6), "unconfirmed"),
        ("moved", march(5, 9), "missed"),
        *[("no interval", None, "bad_rule")] * 2,
        *[("no start", None, "no_start")] * 2,
        *[("nowhere", None, "bad_zone")] * 2,
        *[("offset", None, "bad_zone")] * 2,
        ("seconds", march(1, 7, 0, 30), "missed"),
        ("seconds", march(5, 7, 0, 30), "missed"),
        ("steady", march(4, 6), "missed"),
        ("stopped", march(1, 6), "missed"),
        ("stopped", march(3, 6), "unconfirmed"),
        ("stopped", march(4, 6), "unconfirmed"),
        *[("unclear end", None, "bad_time")] * 2,
    ]


def test_missed_firings_are_unique_and_exclude_recorded_firings(spark, data_dir):
    recorded_firings = {
        (
            record["factory_name"],
            record["trigger_name"],
            parse_utc_timestamp(
                get(try_parse_json(record["properties"]), "scheduleTime", str)
            ),
        )
        for record in LandingTables(data_dir).feed(TRIGGER_RUNS)
        if record["trigger_type"] == "schedule"
    }
    missed_df = queries.missed_schedule_firings(spark, data_dir).where(
        "due_at is not null"
    )
    missed_firings = collect_tuples(missed_df, "factory_name", "trigger_name", "due_at")
    assert len(set(missed_firings) - recorded_firings) == len(missed_firings)


def test_due_times_match_recorded_firings_for_complex_schedules(spark, samples):
    listings_df, pages_df, feed_df = (
        spark.read.parquet(str(samples / "sf0.01" / f"schedule_{name}.parquet"))
        for name in ("listings", "listing_pages", "run_feed")
    )
    time_window = TimeWindow(march(2), march(30))
    due_df = find_missed_firings(
        Listings(listings_df, pages_df), feed_df.limit(0), time_window
    )
    due_firings = set(collect_tuples(due_df, "factory_name", "trigger_name", "due_at"))
    invalid_triggers = {row[:2] for row in due_firings if row[2] is None}
    recorded_firings = {
        (factory, name, scheduled_at)
        for factory, name, properties in collect_tuples(
            feed_df, "factory_name", "trigger_name", "properties"
        )
        if (
            scheduled_at := parse_utc_timestamp(
                get(try_parse_json(properties), "scheduleTime", str)
            )
        )
        if name
        and (factory, name) not in invalid_triggers
        and time_window.start <= scheduled_at <= time_window.end
    }
    # Triggers are edited between listings, so due and recorded firings can't match exactly.
    overlap = len(due_firings & recorded_firings)
    assert (
        invalid_triggers
        and overlap > 0.9 * len(recorded_firings)
        and overlap > 0.9 * len(due_firings)
    )
