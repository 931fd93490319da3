"""Strict JSON parsing, typed field access and run payload normalization.

Parsed values are variants. A field that is missing, has the wrong type or is part of invalid JSON
is read as null. Types are not coerced: ``"7"`` is not a number and ``7`` is not a string. Paths use
dot notation, as in ``sink.dataset``; the empty path refers to the root value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.basics import ColumnOrName, bind, to_column, make_struct

# Generated randomly per process so that input text cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(8)

# These patterns assume valid JSON. They consume whole string literals without backtracking.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NULL_MEMBER_PATTERN = (
    rf'\G((?:"{_STRING_TAIL_PATTERN}|[^":]++|:(?!\s*+null))*+):\s*+null'
)
_KEY_STRING_OR_NUMBER_PATTERN = (
    rf'("{_STRING_TAIL_PATTERN}\s*+:)|("){_STRING_TAIL_PATTERN}|[-\d][-+.\deE]*+'
)
_NON_BRACKET_PATTERN = rf'"{_STRING_TAIL_PATTERN}|[^"\[\]{{}}]++'


def _variant_get(value: ColumnOrName, path: str, target_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", target_type)


def _parse_with_sentinel(text: ColumnOrName) -> Column:
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the text in an
    # array and append a sentinel, which is the second element only if the text is exactly one value.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _is_sentinel_second(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def is_invalid(text: ColumnOrName) -> Column:
    """Return true if the text is not exactly one JSON value. Null input returns false."""
    return to_column(text).isNotNull() & ~_is_sentinel_second(
        _parse_with_sentinel(text)
    )


def parse_json_value(text: ColumnOrName, target_type: str = "variant") -> Column:
    """Parse a single JSON value as ``target_type``. Return null if parsing or casting fails."""
    return bind(
        _parse_with_sentinel(text),
        lambda wrapped: F.when(
            _is_sentinel_second(wrapped),
            F.try_variant_get(wrapped, "$[0]", target_type),
        ),
    )


def unless_null(value: ColumnOrName) -> Column:
    """Convert JSON null to SQL null, leaving other values unchanged."""
    return F.when(~F.is_variant_null(value), to_column(value))


def value_at(value: ColumnOrName, path: str) -> Column:
    """Extract a field of any type as a variant, converting JSON null to SQL null."""
    return bind(_variant_get(value, path, "variant"), unless_null)


def text_at(value: ColumnOrName, path: str = "") -> Column:
    # Every JSON type casts to string, but only a string casts to binary.
    return _variant_get(value, path, "binary").cast("string")


def texts_at(value: ColumnOrName, path: str = "") -> Column:
    """Extract an array of strings. Non-string elements become null."""
    return _variant_get(value, path, "array<binary>").cast("array<string>")


def _scalar_at(
    value: ColumnOrName, path: str, type_pattern: str, target_type: str
) -> Column:
    return bind(
        _variant_get(value, path, "variant"),
        lambda field: F.when(
            F.schema_of_variant(field).rlike(type_pattern), field.try_cast(target_type)
        ),
    )


def integer_at(value: ColumnOrName, path: str = "") -> Column:
    return _scalar_at(value, path, "^BIGINT", "bigint")


def number_at(value: ColumnOrName, path: str = "") -> Column:
    return _scalar_at(value, path, "^(BIGINT|DECIMAL|DOUBLE)", "double")


def boolean_at(value: ColumnOrName, path: str = "") -> Column:
    return _scalar_at(value, path, "^BOOLEAN", "boolean")


def array_at(value: ColumnOrName, path: str = "") -> Column:
    return _variant_get(value, path, "array<variant>")


def integers_at(value: ColumnOrName, path: str = "") -> Column:
    """Extract an array of integers, dropping non-integer elements."""
    return F.array_compact(
        F.transform(array_at(value, path), lambda item: integer_at(item))
    )


def map_at(value: ColumnOrName, path: str = "") -> Column:
    """Extract a JSON object as a map of strings to variants."""
    return _variant_get(value, path, "map<string, variant>")


def is_object(value: ColumnOrName) -> Column:
    return _variant_get(value, "", "struct<>").isNotNull()


def type_of(value: ColumnOrName) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return (
        F.when(text_at(value).isNotNull(), "string")
        .when(F.is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(_variant_get(value, "", "array<boolean>").isNotNull(), "array")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(to_column(value).isNotNull(), "number")
    )


def names_at(value: ColumnOrName, path: str, field: str) -> Column:
    """Return the sorted, distinct string values of ``field`` in an array of objects; never null."""
    names = F.transform(array_at(value, path), lambda item: text_at(item, field))
    return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(names))), F.array())


def canonical(text: ColumnOrName) -> Column:
    """Return compact JSON with sorted keys, so equal values serialize equally; null if invalid."""
    return F.to_json(parse_json_value(text))


def structure_signature(text: ColumnOrName) -> Column:
    """Mask string and number values so payloads can be compared by structure; null if invalid."""
    return F.when(
        ~is_invalid(text),
        F.regexp_replace(text, _KEY_STRING_OR_NUMBER_PATTERN, "$1$2#"),
    )


def depth(text: ColumnOrName) -> Column:
    """Return the maximum nesting depth of objects and arrays in valid JSON."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        current = acc["current"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return make_struct(current=current, deepest=F.greatest(acc["deepest"], current))

    brackets = F.split(F.regexp_replace(text, _NON_BRACKET_PATTERN, ""), "")
    initial_state = make_struct(current=F.lit(0), deepest=F.lit(0))
    return F.aggregate(brackets, initial_state, update_depth)["deepest"]


def fill_null_members(text: ColumnOrName) -> Column:
    """Replace null object members in valid JSON with ``"None"``, at any depth.

    Null array elements and string contents are unchanged.
    """
    return F.regexp_replace(text, _NULL_MEMBER_PATTERN, '$1:"None"')


def coalesce_empty_object(value: ColumnOrName) -> Column:
    """Replace a payload that is SQL null, JSON null or the string ``"None"`` with ``{}``."""

    def replace_blank(payload: Column) -> Column:
        is_blank = (
            payload.isNull() | F.is_variant_null(payload) | (text_at(payload) == "None")
        )
        return F.when(is_blank, F.parse_json(F.lit("{}"))).otherwise(payload)

    return bind(value, replace_blank)


def normalize_payload(text: ColumnOrName) -> Column:
    """Convert a valid or null run payload to the format stored in the run tables."""
    return coalesce_empty_object(F.parse_json(fill_null_members(text)))
