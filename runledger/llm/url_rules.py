"""Apply allow and block rules to URLs with a sort-merge range join using built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that start with a
prefix form an interval. URLs and rule interval endpoints are sorted together and processed in one
sweep that tracks the stack of open intervals. The first sweep matches each URL to rule hosts, and
the second matches rule paths under those hosts. Neither side has to be small. Both sweeps are range
partitioned, so a skewed host with most of the URLs or rules is spread across many tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import (
    ColumnOrName,
    to_column,
    alias_all,
    coalesce_zero,
    make_struct,
)
from runledger.operators.joins import lookup
from runledger.operators.ordered import before, sort_within_groups
from runledger.operators.rows import union_by_name
from runledger.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Neither byte occurs in UTF-8. The first terminates a key's host; the second sorts after every key.
_END_OF_HOST, _END_OF_INTERVAL = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages(url)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``.

    A row of ``rules(host, path, verdict)`` matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest matching rule wins, with ties broken by the longer host
    and then in favour of block. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null rule path is treated as empty, and rules without a host or verdict are
    ignored.

    Duplicate pages are preserved. Existing columns are kept, except that the four output columns
    replace any with the same name.
    """
    parsed_pages = pages.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    best_rules = _find_best_matching_rules(
        parsed_pages.select("host", "path").distinct(), rules
    )
    keyed_pages = parsed_pages.drop("rule", "verdict").select(
        F.struct("*").alias("page"), "host", "path"
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return lookup(keyed_pages, best_rules, ["host", "path"]).select(
        "page.*", *alias_all(rule="winner.rule", verdict=verdict)
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`apply_url_rules` allows, unchanged."""
    with_verdicts = apply_url_rules(
        pages.select("url", F.struct("*").alias("row")), rules, default
    )
    return with_verdicts.where(F.col("verdict") == ALLOW).select("row.*")


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group_index), F.lit("")
    )


def _ascii_lower(host: ColumnOrName) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_key(host: ColumnOrName) -> Column:
    """Convert ``example.net`` to ``net.example.``.

    The trailing dot prevents ``net`` from matching ``network``.
    """
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(host_key: ColumnOrName, path: ColumnOrName) -> Column:
    return F.concat(host_key, F.lit(_END_OF_HOST), to_column(path).cast("binary"))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host``, ``path`` and ``winner`` for each distinct URL that matches a rule."""
    host = _ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    # Fields are ordered by precedence, so the maximum struct is the best match.
    priority = make_struct(
        size=F.length(rule_name),
        host_size=F.length(host),
        verdict="verdict",
        rule=rule_name,
    )
    rules = materialize(
        rules.where((host != "") & F.col("verdict").isNotNull())
        .groupBy(*alias_all(host_key=_host_key(host), path=path))
        .agg(F.max(priority).alias("rule"))
    )
    host_matches = _range_join(
        urls.select(*alias_all(key=_host_key("host"), point=F.struct("host", "path"))),
        rules.select(*alias_all(key="host_key", entry="host_key")).distinct(),
    )
    path_matches = _range_join(
        host_matches.select(_path_key("entry", "point.path").alias("key"), "point"),
        rules.select(*alias_all(key=_path_key("host_key", "path"), entry="rule")),
    )
    return path_matches.groupBy("point.host", "point.path").agg(
        F.max("entry").alias("winner")
    )


def _range_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``points(key, point)`` to the ``prefixes(key, entry)`` that prefix its key.

    Prefix intervals are either nested or disjoint. In key order, the stack depth is therefore a
    running sum of pushes and pops, and stack element n is the last prefix pushed at depth n.
    """
    interval_ends = prefixes.select(
        F.concat("key", F.lit(_END_OF_INTERVAL)).alias("key")
    )
    events = union_by_name(
        df.withColumns({"sweep": F.lit(0), "step": F.lit(step)})
        for df, step in ((prefixes, 1), (points, 0), (interval_ends, -1))
    )
    step = F.col("step")
    depth = coalesce_zero("depth").cast("int")
    # A push event has a null point, so it sorts before points with the same key.
    sorted_events = sort_within_groups(events, ["sweep"], ["key", "point"])
    prefix_events = sorted_events.where(step != 0).with_totals(
        depth=before(F.sum, step)
    )
    levels = [
        f"level_{n}"
        for n in range(prefix_events.rows.agg(F.max(depth)).first()[0] or 1)
    ]
    last_pushed = {
        level: before(
            F.max, F.when((step == 1) & (depth == n), F.struct("key", "entry"))
        )
        for n, level in enumerate(levels)
    }
    with_levels = (
        sorted_events.with_totals(depth=before(F.sum, step))
        .with_totals(**last_pushed)
        .rows
    )
    stack = F.slice(F.array(*(F.col(level)["entry"] for level in levels)), 1, depth)
    return with_levels.where(step == 0).select("point", F.explode(stack).alias("entry"))
