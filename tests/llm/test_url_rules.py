"""Test the URL rule range join against brute-force matching. All hosts are synthetic."""

import random
import re
from collections import Counter

import duckdb

from runledger.llm import queries
from runledger.llm.url_rules import filter_allowed_pages, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://network/",
    "http://EXAMPLE.Net/EN/",
    "http://ÄEXAMPLE.net/en/",
    "http://example.net?to=/en/",
    "http://a.b.example.net/en/#x?y",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://.net/\n/",
    "x?u=ftp://example.com/de/http://org/fr/",
    "http://org/fr/" + "😀" * 50_000,
]


def get_expected_verdict(url, rules, default="allow"):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_sample_and_edge_case_pages_match_reference_sql(spark, corpus_dir, tmp_path):
    edge_case_df = make_df(
        spark, PAGES, [(-i, url) for i, url in enumerate(EDGE_CASE_URLS, 1)]
    )
    pages = (
        queries.read_table(spark, corpus_dir, "pages")
        .select(edge_case_df.columns)
        .union(edge_case_df)
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.register("pages", pages.toArrow())
        expected = conn.sql(queries.PAGE_VERDICTS_SQL).to_arrow_table().to_pylist()
    result = queries.page_verdicts(spark, str(tmp_path))
    assert result.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert_same_rows(result, expected)


def test_deeply_nested_rules_across_partitions_with_host_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("ab/\U0010ffff", k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"http://{random_host() if i % 3 else 'a.a'}{random_path()}"
        for i in range(1500)
    ] + EDGE_CASE_URLS
    pages = [(i % 1400 or None, url) for i, url in enumerate(urls)] * 2
    result = apply_url_rules(
        make_df(spark, PAGES, pages), make_df(spark, RULES, rules), "block"
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (page_id, url, *get_expected_verdict(url, rules, "block"))
        for page_id, url in pages
    )


def test_filter_preserves_columns_and_skips_incomplete_rules(spark):
    urls = ["http://a.test", "http://b.test/x", "http://c.test/x", None]
    pages = with_conflicting_columns(
        make_df(spark, "verdict long, url string", list(enumerate(urls)))
    )
    rules = [
        ("A.test", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "", None),
    ]
    allowed_df = filter_allowed_pages(pages, make_df(spark, RULES, rules))
    assert (
        allowed_df.columns == pages.columns
        and collect_tuples(allowed_df) == collect_tuples(pages)[1:]
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages = make_df(spark, PAGES, [(1, "http://a/b")])
    rules = make_df(spark, RULES, queries.URL_RULES)
    assert collect_tuples(
        apply_url_rules(pages, rules.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(pages.limit(0), rules).count() == 0
