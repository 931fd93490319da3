"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two  words ",
    "no break spaces\u0085 　 here  x",
    "a\0b 😀😀 日本語 é İΣ",
    "line\nline\n\nline\r\n \nline",
    "it's <|endoftext|> 12 34 ### |",
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "node",
    "kept",
    "copies",
    "identity",
    "prediction",
    "a.b",
]


def prose(seed, words=100, letters="abcdefghijklmnop"):
    """Generate a text of random words that is very unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words)
    )


def append_suffix_to_words(text, *positions, mark="x"):
    return " ".join(
        word + mark * (i in positions) for i, word in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a documents DataFrame from tuples of ID, text and optional language and source."""
    return make_df(spark, DOCUMENT_SCHEMA, list(rows))


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
