"""Test WARC round trips, compatibility with other writers, and corrupt record handling.

All pages and deliberately corrupted records in this file are synthetic.
"""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from landreel.llm import warc, warc_records
from landreel.llm.warc_records import compress_record, read_records
from tests.helpers import frame, collect_sorted_tuples
from tests.llm.corpus import generate_text, sha256

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCK = random.Random(1).randbytes(3000) + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, BLOCK, 0)


def read(content: bytes, max_record_bytes: int = 1 << 20) -> list:
    records = list(read_records(io.BytesIO(content), max_record_bytes))
    assert [r.offset for r in records] + [len(content)] == [0] + [
        r.offset + r.length for r in records
    ]
    return records


def corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new, 1))


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 16])
@pytest.mark.parametrize(
    ("bad", "error"),
    [
        (VALID_RECORD[:500], "damaged gzip member"),
        (VALID_RECORD[:-8] + bytes(8), "damaged gzip member"),
        (b"stray bytes", "damaged gzip member"),
        (gzip.compress(b"<html>"), "not a WARC record"),
        (gzip.compress(bytes(20_000)), "record too large"),
        (
            corrupt_record(b"Content-Length: 3", b"Content-Length: 2"),
            "content length mismatch",
        ),
        (corrupt_record(b"Content-Length", b"Other"), "content length mismatch"),
        (corrupt_record(BLOCK[:4], b"flip"), "block digest mismatch"),
        (
            corrupt_record(
                b"WARC-Type", b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Type"
            ),
            "payload digest mismatch",
        ),
    ],
    ids=[
        "cut",
        "checksum",
        "stray",
        "foreign",
        "bomb",
        "short",
        "no length",
        "block",
        "payload",
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(
    monkeypatch, read_bytes, bad, error
):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    first, *corrupt_records, last = read(VALID_RECORD + bad + VALID_RECORD, 10_000)
    assert first.payload == last.payload == BLOCK
    assert {(record.error, record.payload) for record in corrupt_records} == {
        (error, None)
    }


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 16])
@pytest.mark.parametrize(
    ("large", "error"),
    [
        (VALID_RECORD, None),
        (
            corrupt_record(b"Content-Length: 3", b"Content-Length: 2"),
            "content length mismatch",
        ),
        (
            corrupt_record(b"Content-Length: 3", b"Content-Length: 4"),
            "content length mismatch",
        ),
        (corrupt_record(BLOCK[2900:2904], b"flip"), "block digest mismatch"),
        (
            corrupt_record(
                b"WARC-Type", b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Type"
            ),
            "payload digest mismatch",
        ),
    ],
    ids=["sound", "short", "long", "block", "payload"],
)
def test_oversized_record_is_fully_validated(monkeypatch, read_bytes, large, error):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    monkeypatch.setattr(warc_records, "MIN_HEADER_BYTES", 0)
    first, last = read(large + VALID_RECORD, 500)
    assert (first.headers["warc-type"], first.payload, first.error) == (
        "resource",
        None,
        error,
    )
    assert (last.payload_bytes, last.payload_digest) == (
        len(BLOCK),
        hashlib.sha256(BLOCK).hexdigest(),
    )


def test_handles_empty_and_truncated_files():
    assert read(b"") == []
    assert [record.error for record in read(VALID_RECORD + VALID_RECORD[:40])] == [
        None,
        "damaged gzip member",
    ]


def test_parses_record_formatting_from_other_writers():
    block = b"HTTP/1.0 200 OK\nServer: x\n\nbody\r\n\r\nmore"
    digest = base64.b32encode(hashlib.sha1(b"body\r\n\r\nmore").digest())
    header_template = b"WARC/1.0\r\ncontent-type: application/http;\r\n\tmsgtype=response\r\nWARC-Payload-Digest: SHA1:%b\r\n"
    (record,) = read(
        gzip.compress(
            header_template % digest
            + b"CONTENT-LENGTH:%d\r\n\r\n%b\r\n\r\n" % (len(block), block)
        )
    )
    assert (record.error, record.payload) == (None, b"body\r\n\r\nmore")
    assert record.headers["content-type"] == "application/http; msgtype=response"


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    duplicate_html = "é" * 50
    large_html = generate_text(1, 400_000)
    responses = [
        (1, None, None),
        (2, "http://a.example/ é\r\nWARC-Type: x", ""),
        (3, "u", large_html),
        (4, "u", duplicate_html),
    ]
    responses += [
        (4, "u", duplicate_html),
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (None, "u", "\r\n\r\n\x00"),
    ]
    revisits = [(page_id, "u", duplicate_html) for page_id in (None, *range(10, 200))]
    pages_df = frame(spark, PAGE_SCHEMA, responses + revisits).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    archive_dir = tmp_path / "a b%20é"

    files_df = warc.write_archives(
        pages_df.repartition(2), str(archive_dir), file_bytes=10_000
    )

    records_df = warc.read_archives(files_df)
    assert (
        files_df.count() > 4 and sum(row.records for row in files_df.collect()) == 199
    )
    stored_payloads = sorted(
        bytes(row.payload)
        for row in records_df.filter("headers['warc-type'] = 'response'").collect()
    )
    assert stored_payloads == sorted((html or "").encode() for _, _, html in responses)
    index_df = warc.index_records(
        warc.read_archives(warc.list_archives(spark, str(archive_dir)))
    )
    expected = [
        (page_id, len((html or "").encode()), sha256(html or ""), *type_and_reference)
        for rows, type_and_reference in (
            (responses, ("response", None)),
            (revisits, ("revisit", 4)),
        )
        for page_id, _, html in rows
    ]
    actual = collect_sorted_tuples(
        index_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in archive_dir.glob("*.gz")
        )
        == 199
    )


def test_oversized_page_retains_metadata_and_revisit_references(spark, output):
    html = "é" * 1_000_000
    files_df = warc.write_archives(
        frame(spark, PAGE_SCHEMA, [(1, "u", html), (2, "u", html)]), output
    )
    index_df = warc.index_records(warc.read_archives(files_df, max_record_bytes=10_000))
    assert sorted(
        collect_sorted_tuples(
            index_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "error",
        )
    ) == [
        (1, 2_000_000, sha256(html), "response", None, None),
        (2, 2_000_000, sha256(html), "revisit", 1, None),
    ]


def test_ignores_orphan_files_from_failed_attempts(spark, output):
    files_df = warc.write_archives(
        frame(spark, PAGE_SCHEMA, [(1, "u", "page")]), output
    )
    Path(output, "part-abandoned.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:99])
    assert collect_sorted_tuples(
        warc.read_archives(files_df.union(files_df)), "payload"
    ) == [(b"page",)]


def test_empty_input_produces_no_files_or_records(spark, output):
    files_df = warc.write_archives(frame(spark, PAGE_SCHEMA, []), output)
    assert (
        files_df.isEmpty()
        and warc.index_records(warc.read_archives(files_df)).isEmpty()
    )
