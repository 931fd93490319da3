"""Test WARC archives with round trips and an independent sequential reader, using synthetic pages."""

import gzip
from collections import Counter
from email.parser import BytesHeaderParser
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from runledger.llm import queries, warc
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df, march, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
EDGE_CASE_PAGES = [
    (-1, "http://a.test/", "é" * 50),
    (-2, "http://b.test/é ü\r\nWARC-Type: revisit", "é" * 50),
    (-3, None, "é" * 50),
    (-4, "", "x" * 99),
    (-5, "http://c.test/", "x" * 99),
    (-6, "http://d.test/", None),
    (-7, "http://e.test/", ""),
    (-8, "http://f.test/", FAKE_RECORD_PAYLOAD),
    (-9, "http://g.test/", prose(1, 1000) * 900),
]


def scan_record_headers(archive_dir):
    """Yield each record's headers by scanning sequentially, as a WARC reader without the index would."""
    for path in Path(archive_dir).glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                assert version == b"WARC/1.1\r\n"
                header = BytesHeaderParser().parsebytes(
                    b"".join(iter(file.readline, b"\r\n"))
                )
                assert file.read(int(header["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert file.read(4) == b"\r\n\r\n"
                yield header


def test_sample_and_edge_case_pages_match_reference_sql(spark, corpus_dir, tmp_path):
    pages = queries.read_table(spark, corpus_dir, "pages").union(
        make_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES)
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.register("pages", pages.toArrow())
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    result = queries.archived_pages(spark, str(tmp_path))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


def test_archives_are_well_formed_and_support_full_and_selective_reads(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[0],
        (None, "http://h.test/", "é" * 50),
        (None, None, "y" * 200),
    ]
    rows += [(page_id, "http://i.test/", "z" * 100) for page_id in (0, 1)]
    pages = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).coalesce(1)
    archive_dir = str(tmp_path)
    index = warc.write_archives(pages, archive_dir, march(1), file_bytes=1000)
    expected = Counter((page_id, url, html or "") for page_id, url, html in rows)
    assert (
        Counter(map(tuple, warc.read_pages(index, archive_dir).collect())) == expected
    )

    revisit_index = index.where(F.col("url").startswith("http://b.test"))
    assert collect_tuples(warc.read_pages(revisit_index, archive_dir)) == [
        EDGE_CASE_PAGES[1]
    ]
    assert collect_tuples(
        warc.read_records(revisit_index, archive_dir), "url", "refers_to", "payload"
    ) == [("http://b.test/%C3%A9%20%C3%BC%0D%0AWARC-Type:%20revisit", -3, None)]

    headers = list(scan_record_headers(archive_dir))
    response_page_ids = {
        h["WARC-Record-ID"]: h["Page-ID"]
        for h in headers
        if h["WARC-Type"] == "response"
    }
    revisited_page_ids = [
        response_page_ids[h["WARC-Refers-To"]]
        for h in headers
        if h["WARC-Type"] == "revisit"
    ]
    assert len(headers) == len(rows) and Counter(revisited_page_ids) == {
        "-3": 4,
        "0": 1,
    }
    assert index.select("file").distinct().count() > 2


def test_empty_input_writes_no_archives_and_existing_output_is_rejected(
    spark, tmp_path
):
    args = (make_df(spark, PAGE_SCHEMA, []), str(tmp_path), march(1))
    assert warc.read_records(warc.write_archives(*args), str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.gz"))
    with pytest.raises(FileExistsError):
        warc.write_archives(*args)


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (12, 20), (23, 30), (30, 48), (48, 60), (60, 200)]
    groups = list(warc.coalesce_ranges(ranges, max_gap=2, max_read=25))
    assert groups == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]


def test_rejects_payload_with_digest_mismatch():
    page = {"page_id": 1, "url": None, "record_type": "response", "payload": b"altered"}
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(
            warc.format_record(page | {"payload_digest": "0" * 64}, march(1))
        )
