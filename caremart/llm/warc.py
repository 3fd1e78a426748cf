"""Write pages to WARC 1.1 archives and read archives of any size in parallel.

By convention, each record is a separate gzip member. This makes an archive splittable without
an index: a task scans its split for the first valid member and reads every record that starts
inside the split, even if the record ends beyond it.
"""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_extract,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremart.llm.batches import as_utf8
from caremart.operators.joins import lookup, optional
from caremart.sources.files import FileSystem
from caremart.sources.scratch import Scratch

RECORD_COLUMNS = (
    "path string, offset long, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, payload binary, payload_bytes long, "
    "payload_digest string"
)

GZIP_MAGIC, GZIP_WINDOW = b"\x1f\x8b\x08", 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Deflate stores incompressible data verbatim in blocks of at most this size.
STORED_BLOCK_BYTES = 2**16
BUFFER_BYTES, FEED_BYTES = 2**20, 2**13


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member with one WARC record."""


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory of .warc.gz files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. Rows that tie for that id are
    all responses. A null html becomes an empty payload, a null url becomes about:blank, and a
    null id sorts lowest. Other columns are ignored. `captured_at` sets the record timestamp and
    defaults to now.

    Files are written through Spark's commit protocol, so a failed task leaves no partial output.
    """
    spark = pages_df.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    df = pages_df.select(
        col("page_id").cast("long"), "url", as_utf8("html").alias("payload")
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    with Scratch(spark, "revisits") as scratch:
        originals_df = scratch.keep(
            df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .where(col("copies") > 1)
        )
        df = lookup(df, optional(originals_df, "content")).drop("content", "copies")
        members_df = df.mapInArrow(
            partial(_build_gzip_members, date=date), "member binary"
        )
        # The text writer outputs bytes unchanged. Its separator supplies each member's last byte.
        lines_df = members_df.select(col("member").cast("string"))
        lines_df.write.text(output_dir, compression="none", lineSep="\0")
    fs = FileSystem(spark, output_dir)
    for path in fs.children(output_dir):
        if path.endswith(".txt"):
            fs.move(path, f"{path.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession,
    location: str,
    split_bytes: int = 2**25,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the .warc.gz files at `location` in splits of `split_bytes`, one row per record.

    The schema is `RECORD_COLUMNS`. `payload` is the record block without any HTTP headers, and
    comes with its size and unprefixed base32 SHA-1. A revisit has a null payload, and the size
    and digest of the original payload. Header names are lowercased.

    Corrupt data raises `CorruptArchiveError`. With `skip_damaged`, reading resumes at the next
    valid record, but records within 64 KiB before the corruption may also be lost. Tasks open
    the files with PyArrow, which supports shared mounts, HDFS and the common object stores.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files_df = (
        reader.option("recursiveFileLookup", True)
        .load(location)
        .where(col("length") > 0)
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits_df = files_df.select("path", explode(split_starts).alias("start"))
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            path, start = split["path"], split["start"]
            with _open(path) as file:
                rows, batch_bytes = [], 0
                for record in ArchiveReader(file, path).records(
                    start, start + split_bytes, skip_damaged
                ):
                    rows.append(record)
                    if (
                        batch_bytes := batch_bytes
                        + len(record["payload"] or b"")
                        + 1024
                    ) > 4 * BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits_df.repartitionByRange(
        max(1, splits_df.count()), "path", "start"
    ).mapInArrow(read_splits, schema)


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id written by `write_archives`; null for other ids."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


class ArchiveReader:
    """Random-access record reader for an open .warc.gz file."""

    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[dict]:
        """Yield the records whose gzip members start in the byte range [`start`, `end`)."""
        end = min(end, self._size)
        offset = self._first_member(start, end) if start else 0
        while offset < end:
            try:
                record, offset = self._member(offset)
                if record:
                    yield record
                if offset >= end:
                    # Validate past the boundary: the next split would silently skip a member
                    # followed by corruption as a false positive.
                    self._validate(offset)
            except CorruptArchiveError:
                if not skip_damaged:
                    raise
                offset = self._first_member(offset + 1, end)

    def _first_member(self, offset: int, end: int) -> int:
        while offset < end:
            magic_index = self._read(offset, FEED_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_index < 0 or offset + magic_index >= end:
                offset += FEED_BYTES
                continue
            try:
                self._validate(offset + magic_index)
                return offset + magic_index
            except CorruptArchiveError:
                offset += magic_index + 1
        return end

    def _validate(self, candidate_offset: int) -> None:
        """Check that valid members span a full stored block from the offset, or reach EOF.

        A payload may embed valid members, but they never span a full stored block.
        """
        offset = candidate_offset
        while offset < min(self._size, candidate_offset + STORED_BLOCK_BYTES):
            _, offset = self._member(offset)

    def _member(self, start: int) -> tuple[dict | None, int]:
        """Read the member at `start` and return its record (None if empty) and end offset."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        data = bytearray()
        offset = start
        try:
            while not decompressor.eof:
                if not (chunk := self._read(offset, FEED_BYTES)):
                    raise ValueError("the file ends inside a member")
                data += decompressor.decompress(chunk)
                offset += len(chunk)
                if not b"WARC/".startswith(data[:5]):
                    raise ValueError("the member holds no WARC record")
            record = (
                {"path": self._path, "offset": start, **_parse_record(bytes(data))}
                if data
                else None
            )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._path} at byte {start}: {error}"
            ) from error
        return record, offset - len(decompressor.unused_data)

    def _read(self, offset: int, size: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if offset < self._buffer_start or min(offset + size, self._size) > buffer_end:
            self._buffer, self._buffer_start = (
                self._file.read_at(BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + size
        ]


def _open(path: str) -> pa.NativeFile:
    """Open a file from the unescaped URI returned by Spark's file listing."""
    fs_uri, raw_path = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL).groups()
    fs, fs_path = arrow_fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", fs_uri) + quote(raw_path)
    )
    return fs.open_input_file(fs_path)


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    headers = _fields(header_bytes)
    length = int(headers.get("content-length", -1))
    if (
        "warc-type" not in headers
        or not 0 <= length <= len(body)
        or body[length:].strip(b"\r\n")
    ):
        raise ValueError("the record does not agree with its header")
    http_headers, payload = b"", body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload, *_ = [
            *re.split(rb"\r?\n\r?\n", payload, maxsplit=1),
            b"",
        ]
    if headers["warc-type"] == "revisit":
        raw_size = _fields(http_headers).get("content-length", "")
        payload = None
        size = int(raw_size) if re.fullmatch("[0-9]{1,18}", raw_size) else None
        digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the version or status line, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Compress each page into a gzip member, omitting the trailing zero byte."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            members = []
            for page in batch.slice(start, 256).to_pylist():
                member = zlib.compress(
                    _serialize_record(date=date, **page), 4, GZIP_WINDOW
                )
                # A member ends with the high byte of its uncompressed size. If a huge record
                # makes that nonzero, append an empty member so the last byte is still zero.
                member += zlib.compress(b"", wbits=GZIP_WINDOW) if member[-1] else b""
                members.append(member[:-1])
            yield pa.record_batch({"member": members})


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = _payload_digest(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}:{date}>",
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = (
            f"<urn:page:{original['page_id']}:{digest}:{date}>"
        )
        warc_headers["WARC-Refers-To-Target-URI"] = _sanitize_url(original["url"])
        warc_headers["WARC-Refers-To-Date"] = date
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _sanitize_url(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL stays on one header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
