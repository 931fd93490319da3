"""Unit tests for column expressions. All inputs, including malformed strings, are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runledger.functions import messages, payloads, times
from runledger.quality.shapes import extract_typed_paths
from tests import brute_force
from tests.support import make_df, march

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.text(':null"\\{}[], é🚧\n', max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(':nul"\\a'), children, max_size=3),
    max_leaves=8,
)
given_json_documents = given(
    st.lists(JSON_VALUES, min_size=30, max_size=30), st.sampled_from([None, 1])
)
limit_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def maps(spark):
    """Provide a function asserting that an expression maps each input to its expected output."""

    def assert_maps(expression, expected, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
        assert (
            dict(df.select("value", expression(F.col("value"))).collect()) == expected
        )

    return assert_maps


def test_valid_payload_requires_exactly_one_json_value(maps):
    valid = [None, "null", '"None"', " {} ", "[]", "0", '"end-of-document"']
    invalid = [
        "",
        " ",
        '{"a":',
        "{'a': 1}",
        "{} x",
        "{}{}",
        "1,2",
        "[1]]",
        "[1,]",
        "NaN",
        "01",
        "None",
        '1,"end-of-document"',
        '{"a":1},"end-of-document"]',
    ]
    maps(
        payloads.is_invalid, dict.fromkeys(valid, False) | dict.fromkeys(invalid, True)
    )
    maps(payloads.canonical, dict.fromkeys(invalid))


@pytest.mark.parametrize(
    "reader, readable",
    [
        (payloads.text_at, {'"7"': "7", '"true"': "true"}),
        (payloads.integer_at, {"7": 7}),
        (payloads.number_at, {"7": 7.0, "2.5": 2.5, "1e2": 100.0}),
        (payloads.boolean_at, {"true": True}),
        (payloads.texts_at, {'["a", 1, null]': ["a", None, None]}),
        (payloads.integers_at, {'["a", 1, null]': [1]}),
    ],
)
def test_field_type_mismatch_returns_null(maps, reader, readable):
    values = [
        '"7"',
        '"true"',
        "7",
        "2.5",
        "1e2",
        "true",
        "null",
        '{"a": 7}',
        '["a", 1, null]',
    ]
    expected = {f'{{"a": {value}}}': readable.get(value) for value in values}
    maps(
        lambda text: reader(payloads.parse_json_value(text), "a"),
        expected | {'{"A": 7}': None, "[7]": None},
    )


def test_normalizes_payloads(maps):
    expected = {
        None: "{}",
        "null": "{}",
        '"None"': "{}",
        '"none"': '"none"',
        "[]": "[]",
        '{"a":{"b":null}}': '{"a":{"b":"None"}}',
        '{"a":[null,{"b" :\n null}]}': '{"a":[null,{"b":"None"}]}',
        '{"a":":null","b":"x\\":null"}': '{"a":":null","b":"x\\":null"}',
        '{"b":false, "a":"\\u00e9"}': '{"a":"é","b":false}',
    }
    maps(lambda text: F.to_json(payloads.normalize_payload(text)), expected)


def test_fully_normalizes_multi_megabyte_payload(maps):
    payload = {"frames": [{"file": None, "text": '\\"' * 20}] * 30_000, "z": None}
    expected = {json.dumps(payload): brute_force.dumps(brute_force.fill_nulls(payload))}
    maps(lambda text: F.to_json(payloads.normalize_payload(text)), expected)


@limit_examples
@given_json_documents
def test_fill_null_members_matches_recursive_reference(maps, values, indent):
    expected = {
        json.dumps(value, indent=indent): brute_force.dumps(
            brute_force.fill_nulls(value)
        )
        for value in values
    }
    maps(lambda text: payloads.canonical(payloads.fill_null_members(text)), expected)


def test_extracts_deeply_nested_paths(maps):
    nested_json = '{"a":[' * 100 + "true" + "]}" * 100
    maps(
        lambda text: F.element_at(extract_typed_paths(text), -1),
        {nested_json: ("$" + ".a[]" * 100, "boolean")},
    )


def test_depth_ignores_siblings_and_brackets_in_strings(maps):
    expected = {
        "7": 0,
        '"[["': 0,
        "{}": 1,
        '[{"\\"[": [1]}, {}]': 3,
        json.dumps([{}] * 50_000): 2,
    }
    maps(payloads.depth, expected)


def test_parses_timestamps(maps):
    valid = {
        "2024-03-01T05:00:00+02:00": march(1, 3),
        "2024-03-01T05:00:00-23:59": march(2, 4, 59),
        "2024-03-10T02:30:00": march(10, 2, 30),
        "2024-11-03T06:30:00Z": datetime(2024, 11, 3, 6, 30),
        "2024-03-01T00:00:00.9999999Z": march(1, microsecond=999_999),
        "2024-03-01T00:00:00.5": march(1, microsecond=500_000),
    }
    invalid = [
        "",
        "2024-03-01",
        "2024-02-30T00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T00:00:60",
    ]
    invalid += [
        "2024-03-01 00:00:00",
        "2024-03-01T00:00:00.",
        "2024-03-01T00:00:00+01:60",
    ]
    maps(times.parse, valid | dict.fromkeys([*invalid, None]))
    maps(
        times.is_unreadable,
        dict.fromkeys([*valid, None], False) | dict.fromkeys(invalid, True),
    )


def test_formats_timestamps(maps):
    timestamps = [
        times.START_SENTINEL,
        times.END_SENTINEL,
        march(10, 2, 30),
        march(1, microsecond=500_000),
    ]
    maps(
        times.plain_text,
        {ts: ts.isoformat(" ", "microseconds") for ts in timestamps},
        "timestamp_ntz",
    )
    maps(
        times.iso_text,
        {ts: ts.isoformat() + "+00:00" for ts in timestamps},
        "timestamp_ntz",
    )


def test_elapsed_time_is_floored_and_ignores_daylight_saving(maps):
    start = times.timestamp_lit(
        datetime(2024, 3, 10, 3, tzinfo=timezone(timedelta(hours=2)))
    )
    expected = {
        march(10, 4): 10_800,
        march(10, 1, 0, 0, 999_999): 0,
        march(10, 0, 59, 59, 999_999): -1,
    }
    maps(lambda end: times.elapsed(start, end, times.SECOND), expected, "timestamp_ntz")
    maps(times.hour_of, {march(10, 2, 59): march(10, 2)}, "timestamp_ntz")


def test_formats_durations(maps):
    expected = {
        None: "00:00:00",
        999: "00:00:00",
        59_999: "00:00:59",
        3_661_000: "01:01:01",
        86_400_000: "24:00:00",
        360_000_000: "100:00:00",
        -1: "-1:59:59",
        -1000: "-1:59:59",
        2**63 - 1: "2562047788015:12:55",
    }
    maps(times.duration_text, expected, "bigint")


def test_message_signatures(maps):
    expected = {
        " File 'a 1'\t was NOT\nfound ": "file ? was not found",
        "Worker 0xAF3 at 12.5MB": "worker # at #.#",
        "it's Ä1ä": "it's Ä#ä",
        None: None,
    }
    maps(messages.signature, expected)
    maps(messages.words, {"# 行目 Größe ? größe": ["行", "目", "größe"]})
