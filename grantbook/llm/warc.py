"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be fetched by offset and length. Spark's built-in writers and
readers handle the I/O, so archives can be stored on any file system and task retries leave no partial files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, to_csv, when
from pyspark.sql.pandas.types import from_arrow_schema

from grantbook.llm.columns import text_or_empty
from grantbook.llm.words import BATCH_BYTES, chunks
from grantbook.operators.joins import join_lookup
from grantbook.sources import filesystem

EXTENSION = ".warc.gz"
RECORDS_PER_ARCHIVE = 5_000
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension of the part files produced by Spark's text writer, before they are renamed.
_WRITER_EXTENSION = ".txt"
_MAX_CONCURRENT_RENAMES = 16
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_READ_BYTES = 16 * 1024


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: Column | None = None,
    least_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``output_dir``, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``least_revisit_bytes``
    are deduplicated: the page with the largest id (then date, then URL) is written as a response and the others
    as revisit records. Rows that match on all of these produce identical records, and null ids sort first.

    A null URL is written as ``about:blank``; spaces, control characters and non-ASCII characters in URLs are
    percent-encoded. A missing ``fetched_at`` timestamp defaults to the Unix epoch.
    """
    payload = text_or_empty("html").cast("binary")
    timestamp = (lit(None) if fetched_at is None else fetched_at).cast("timestamp")
    utc_date = to_csv(
        struct(timestamp.alias("date")),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX"},
    )
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        when(timestamp.isNotNull(), utc_date).otherwise(UNKNOWN_DATE).alias("date"),
        coalesce(col("url").cast("string"), lit(UNKNOWN_URL)).alias("url"),
    )
    captures_df = pages_df.select(
        capture.alias("capture"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    dedup_candidates_df = captures_df.where(F.length("payload") >= least_revisit_bytes)
    content_groups_df = dedup_candidates_df.groupBy("content").agg(
        F.max("capture").alias("original"), count("*").alias("captures")
    )
    originals_df = content_groups_df.where(col("captures") > 1).drop("captures")
    records_df = (
        join_lookup(captures_df, originals_df, ["content"])
        .drop("content")
        .mapInArrow(_compress_records, "member binary")
    )

    # The text writer passes bytes through and appends the line separator, which restores each member's last byte.
    writer = records_df.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    _rename_archives(pages_df.sparkSession, output_dir)


def _rename_archives(spark: SparkSession, archive_dir: str) -> None:
    def rename(name: str) -> None:
        filesystem.rename(
            spark,
            f"{archive_dir}/{name}",
            f"{archive_dir}/{name.removesuffix(_WRITER_EXTENSION)}{EXTENSION}",
        )

    part_files = [
        name
        for name in filesystem.list_children(spark, archive_dir)
        if name.endswith(_WRITER_EXTENSION)
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def _compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["payload"]):
            members = [
                _gzip_without_last_byte(_serialise_record(**page))
                for page in batch[chunk].to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip ``record`` and drop the last byte (the size's high byte), first appending an empty member if non-zero."""
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _serialise_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    is_revisit = original not in (None, capture)
    digest = _payload_digest(payload)
    block = _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialise_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialise_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(capture: dict) -> str:
    return quote(capture["url"], safe=string.punctuation)


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def read_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records of the archives in ``archive_dir`` as ``RECORD_SCHEMA`` rows."""

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An archive decompresses to many times its size, so flush the payloads every few MB.
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(parse_archives(batches)):
            buffer.append(record)
            if (
                buffered_bytes := buffered_bytes
                + record["length"]
                + len(record["payload"] or b"")
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    return read_archive_files(spark, archive_dir).mapInArrow(
        parse_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each archive's ``path`` and ``content``, including part files an interrupted writer did not rename."""
    glob_pattern = f"{{*{EXTENSION},part-*{_WRITER_EXTENSION}}}"
    return spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter=glob_pattern
    ).select("path", "content")


def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield the response and revisit records for each row of :func:`read_archive_files`. Raises on corrupt data.

    A response's size and digest are computed from the bytes read. A revisit has no payload and reports the
    size and digest of the payload it refers to.
    """
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield _parse_archive(path, memoryview(content.as_buffer()))


def _parse_archive(path: str, content: memoryview) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(path, content):
        warc_headers, body = _split_headers(record)
        record_type = warc_headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        if len(body) != int(warc_headers["content-length"]) + len(_BLANK_LINE):
            raise ValueError(
                f"The member at byte {offset} of {path} is not exactly one record"
            )
        http_headers, payload = _split_headers(body[: -len(_BLANK_LINE)])
        is_response = record_type == "response"
        yield {
            "archive": path,
            "offset": offset,
            "length": length,
            "record_type": record_type,
            "page_id": _parse_int_header(warc_headers, "page-id"),
            "url": warc_headers["warc-target-uri"],
            "date": warc_headers["warc-date"],
            "payload_bytes": (
                len(payload)
                if is_response
                else _parse_int_header(http_headers, "content-length")
            ),
            "payload_digest": (
                _payload_digest(payload)
                if is_response
                else warc_headers.get("warc-payload-digest", "").split(":")[-1]
            ),
            "refers_to": _parse_int_header(warc_headers, "refers-to-page-id"),
            "payload": payload if is_response else None,
        }


def _iter_gzip_members(
    path: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    end = 0
    while (offset := end) < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        while not decompressor.eof:
            if end >= len(content):
                raise ValueError(f"{path} ends inside the record at byte {offset}")
            compressed = content[end : end + _READ_BYTES]
            parts.append(decompressor.decompress(compressed))
            end += len(compressed) - len(decompressor.unused_data)
        yield offset, end - offset, b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None
