"""Write web pages as indexed WARC 1.1 archives, and read records back using the index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
payload digest. Readers select index rows with ordinary filters and joins. The selected byte ranges
are sorted and nearby ranges are coalesced into one read, so archives are never scanned.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runledger.folders import Folder
from runledger.functions.basics import alias_all
from runledger.llm.runtime import (
    create_output_folder,
    resolve_file_system,
    distribute_library,
    workspace,
)
from runledger.operators.joins import lookup

RESPONSE, REVISIT = "response", "revisit"

# WARC 1.1 and HTTP format constants.
_WARC_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)

_PAGE_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_PAGE_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_PAGE_METADATA_FIELDS, ("payload", pa.binary())])
_ROW_BATCH_SIZE = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to a new, shared ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) is
    written as a response, and the others as revisits that refer to it and store no payload. Rows
    tied for the smallest id are all written as responses. ``captured_at`` is in UTC. Files roll
    over once they reach ``file_bytes``. Empty input produces no archives and an empty index.

    Each task attempt writes uniquely named files, and only those from attempts that Spark commits
    are indexed. A lost executor can therefore leave an orphaned file, but never an incorrect or
    duplicate record.

    Returns the index, as :func:`read_index` does.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    distribute_library(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        *alias_all(payload=payload, payload_digest=F.sha2(payload, 256)),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            (
                page,
                zlib.compress(
                    format_record(page, captured_at), compression_level, wbits=31
                ),
            )
            for page in _iter_rows(batches)
        )
        return _iter_record_batches(
            _write_warc_files(members, folder, file_bytes), _INDEX_SCHEMA
        )

    with workspace(spark) as scratch:
        originals = scratch.table(
            pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(*alias_all(original=F.min("page_id"), copies=F.count("*")))
            .where("copies > 1")
        )
        refers_to = F.when(
            ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
        )
        record_type = F.when(refers_to.isNull(), RESPONSE).otherwise(REVISIT)
        records = lookup(pages, originals, ["payload_digest"]).select(
            *pages.columns, *alias_all(record_type=record_type, refers_to=refers_to)
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``page_id``, ``url``, ``record_type``, ``refers_to`` and
    ``payload_digest``, plus the ``file``, ``offset`` and ``length`` of its gzip member.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Fetch one archive record for each row of ``index_rows``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload``, all read from the archives. A revisit's payload is null; see :func:`read_pages`.
    Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes. A
    corrupt record raises an error.
    """
    spark = index_rows.sparkSession
    distribute_library(spark)
    folder = Folder(spark, folder).uri

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        fs, path = resolve_file_system(folder)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{path}/{file_name}") as file:
                ranges = (
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in file_entries
                )
                for range_group in coalesce_ranges(ranges, max_gap, max_read):
                    read_start, read_end = range_group[0][0], range_group[-1][1]
                    content = memoryview(
                        file.read_at(read_end - read_start, read_start)
                    )
                    for start, end in range_group:
                        member = content[start - read_start : end - read_start]
                        yield parse_record(zlib.decompress(member, wbits=31))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(fetch_records(_iter_rows(batches)), _RECORD_SCHEMA)

    # Index rows are tiny relative to the reads they trigger, so AQE must not coalesce partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_rows.select("file", "offset", "length")
        .repartition(num_partitions, "file", F.floor(F.col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row of ``index_rows``, resolving revisits.

    Each distinct payload is fetched once, from a response that need not be in ``index_rows``.
    """
    location = F.min(F.struct("file", "offset", "length")).alias("place")
    responses = (
        read_index(index_rows.sparkSession, folder)
        .where(F.col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(location)
        .join(index_rows.select("payload_digest").distinct(), "payload_digest")
    )
    payloads = read_records(responses.select("place.*"), folder).select(
        "payload_digest", F.col("payload").cast("string").alias("html")
    )
    requested_pages = index_rows.select("page_id", "url", "payload_digest")
    return lookup(requested_pages, payloads, ["payload_digest"]).drop("payload_digest")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges so that each group can be fetched in one read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def format_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as a WARC record.

    Unprintable URL characters are percent-encoded, and a missing URL becomes ``about:blank``.
    """
    is_revisit = page["record_type"] == REVISIT
    digest = page["payload_digest"]
    http_header = (
        _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + _BLANK_LINE
    )
    block = http_header if is_revisit else http_header + page["payload"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest, captured_at),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest, captured_at)
        fields["Refers-To-Page-ID"] = page["refers_to"]
    lines = [
        _WARC_VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a record written by :func:`format_record`, validating its length and payload digest."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    payload = (
        body[:length].partition(_BLANK_LINE)[2]
        if fields["WARC-Type"] == RESPONSE
        else None
    )
    digest_matches = payload is None or hashlib.sha256(payload).hexdigest() == digest
    if version != _WARC_VERSION or body[length:] != _BLANK_LINE or not digest_matches:
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged.")
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(page_id: int | None, digest: str, captured_at: datetime) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured_at}/{page_id}/{digest}').urn}>"
    )


def _write_warc_files(
    members: Iterator[tuple[dict, bytes]], folder: str, file_bytes: int
) -> Iterator[dict]:
    fs, path = resolve_file_system(folder)
    for first_member in members:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as file:
            for page, member in chain([first_member], members):
                file.write(member)
                yield page | {
                    "file": file_name,
                    "offset": offset,
                    "length": len(member),
                }
                offset += len(member)
                if offset >= file_bytes:
                    break


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about 4 MiB, counting each row as its payload plus 1 KiB of overhead."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row["payload"] or b"")
        if buffered_bytes >= 4 << 20:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
