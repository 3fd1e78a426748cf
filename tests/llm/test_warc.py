"""Tests for WARC I/O. All pages are synthetic and some archives are deliberately corrupted."""

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest

from caremart.llm import warc
from caremart.operators.frames import create_dataframe
from tests.compare import rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return gzip.compress(header % len(payload) + payload + b"\r\n\r\n", level)


def read_in_ranges(data: bytes, split_bytes: int, **options) -> list[bytes]:
    reader = warc.ArchiveReader(pa.BufferReader(data), "test")
    splits = (
        reader.records(start, start + split_bytes, **options)
        for start in range(0, len(data), split_bytes)
    )
    return [record["payload"] for records in splits for record in records]


def round_trip(spark, output_dir, rows, **options):
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA), "payload", "original"
    ).coalesce(2)
    warc.write_archives(pages_df, str(output_dir), **options)
    return warc.read_archives(spark, str(output_dir), split_bytes=30_000).withColumns(
        {
            "page_id": warc.parse_page_id("record_id"),
            "refers_to": warc.parse_page_id("refers_to"),
        }
    )


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10**6])
def test_reads_each_record_exactly_once_with_nested_archives(size):
    payloads = [
        b"",
        warc.GZIP_MAGIC * 5,
        member(b"inner") * 3,
        gzip.compress(b"other"),
        b"\r\n\r\n",
        member(b"last"),
    ]
    assert (
        read_in_ranges(b"".join(member(payload, level=0) for payload in payloads), size)
        == payloads
    )


def test_reads_records_larger_than_split_or_buffer():
    payloads = [
        Random(size).randbytes(size)
        for size in (10, 3 * warc.BUFFER_BYTES, 8191, 70_000, 5)
    ]
    assert read_in_ranges(b"".join(map(member, payloads)), 50_000) == payloads


@pytest.mark.parametrize("size", [30, 200, 10**6])
def test_corrupt_archive_raises_error(size):
    valid_archive = member(b"sound") * 4
    for data in (
        valid_archive + b"junk" + valid_archive,
        valid_archive[:-3],
        b"junk" + valid_archive,
    ):
        with pytest.raises(warc.CorruptArchiveError):
            read_in_ranges(data, size)


def test_skip_damaged_resumes_after_corrupt_record():
    data = member(b"before") + member(b"cut short")[:-9] + member(b"after")
    assert read_in_ranges(data, 10**6, skip_damaged=True) == [b"before", b"after"]


def test_round_trips_edge_case_long_and_duplicate_pages(spark, tmp_path, no_broadcast):
    htmls = [
        *EDGE_CASE_TEXTS,
        "x" * (2**24 + 5),
        generate_prose(40_000),
        "WARC/1.1\r\n\r\n",
        *["<p>hot</p>"] * 30,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls, -3)
    ]
    output_dir = tmp_path / "crawl 100%"
    records_df = round_trip(spark, output_dir, rows)

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(rows_of(records_df.select(*columns))) == [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None, payload)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload], None)
        )
        for page_id, payload in payloads.items()
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_round_trips_small_payloads_duplicate_or_null_ids_and_edge_case_urls(
    spark, tmp_path
):
    rows = [
        (1, None, "ab"),
        (2, "a b\r\nWARC-Type: x", "ab"),
        (4, "é", "abc"),
        (4, "é", "abc"),
        (None, "", "abc"),
    ]
    records_df = round_trip(spark, tmp_path / "crawl", rows, min_revisit_bytes=3)
    assert Counter(
        rows_of(records_df.select("page_id", "url", "record_type", "refers_to"))
    ) == {
        (1, "about:blank", "response", None): 1,
        (2, "a%20b%0D%0AWARC-Type:%20x", "response", None): 1,
        (4, "é", "response", None): 2,
        (None, "about:blank", "revisit", 4): 1,
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path / "crawl", []).isEmpty()
