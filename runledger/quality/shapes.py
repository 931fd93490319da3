"""Profile the structure of schemaless JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import payloads
from runledger.functions.basics import bind, alias_all, make_struct
from runledger.functions.trees import traverse_breadth_first


def _make_node(path: Column, value: Column) -> Column:
    return make_struct(path=path, value=value)


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    object_children = F.transform(
        F.map_entries(payloads.map_at(value)),
        lambda entry: _make_node(
            F.concat(path, F.lit("."), entry["key"]), entry["value"]
        ),
    )
    array_children = F.transform(
        payloads.array_at(value),
        lambda item: _make_node(F.concat(path, F.lit("[]")), item),
    )
    return F.coalesce(object_children, array_children)


def extract_typed_paths(json_text: Column) -> Column:
    """Return the ``path`` and ``json_type`` of every value in a JSON string, at any depth.

    The root path is ``$``; an object field appends ``.key`` and an array element appends ``[]``.
    Invalid JSON counts as one value of type ``invalid``.
    """
    max_depth = F.when(payloads.is_invalid(json_text), 0).otherwise(
        payloads.depth(json_text)
    )
    nodes = traverse_breadth_first(
        F.array(_make_node(F.lit("$"), payloads.parse_json_value(json_text))),
        _child_nodes,
        max_depth,
    )

    def to_typed_path(node: Column) -> Column:
        json_type = F.coalesce(payloads.type_of(node["value"]), F.lit("invalid"))
        return make_struct(path=node["path"], json_type=json_type)

    return F.transform(nodes, to_typed_path)


def profile_json_paths(
    records: DataFrame, group_col: str, payload_cols: Sequence[str]
) -> DataFrame:
    """Count ``occurrences`` and ``records`` per ``group_col``, payload, path and JSON type.

    Most payloads differ only in their values, so one sample per structure signature is traversed
    and weighted by the number of payloads that share the signature.
    """

    def flag_first_occurrences(sorted_paths: Column) -> Column:
        return F.transform(
            sorted_paths,
            lambda entry, i: entry.withField(
                "is_first", ~entry.eqNullSafe(F.get(sorted_paths, i - 1))
            ),
        )

    # Flag each record's first occurrence of a path and type to avoid a distinct count of all values.
    typed_paths = bind(
        F.sort_array(extract_typed_paths(F.col("text"))), flag_first_occurrences
    )
    return (
        records.unpivot(group_col, list(payload_cols), "payload", "text")
        .where(F.isnotnull("text"))
        .groupBy(group_col, "payload", payloads.structure_signature("text"))
        .agg(*alias_all(text=F.any_value("text"), alike=F.count("*")))
        .select(group_col, "payload", "alike", F.inline(typed_paths))
        .groupBy(group_col, "payload", "path", "json_type")
        .agg(
            *alias_all(
                occurrences=F.sum("alike"),
                records=F.sum(F.when(F.col("is_first"), F.col("alike"))),
            )
        )
    )
