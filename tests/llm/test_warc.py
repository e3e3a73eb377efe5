"""Tests for WARC round trips and capture index ordering. All pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds

from grantbook.llm.capture_index import ORDER, index_captures, merge_runs, url_key
from grantbook.llm.warc import read_records, write_archives
from grantbook.sources import filesystem
from tests.llm.support import sort_rows, table


def test_round_trip_preserves_payloads_and_writes_duplicates_as_revisits(
    spark, as_if_large, tmp_path
):
    warc_like_payload = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_payload = "x" * (2**24 + 5)
    rows = [
        (1, "http://a.org/1", warc_like_payload, 9),
        (9, "http://a.org/ é\r\nWARC-Type: revisit", warc_like_payload, None),
        (None, None, warc_like_payload, 9),
        (2, "", None, 3),
        (3, "http://a.org/3", "", None),
        (4, "http://a.org/4", large_payload, None),
        (5, "http://a.org/5", "twice", None),
        (5, "http://a.org/5", "twice", None),
    ]
    archive_dir = tmp_path / "crawl"
    write_archives(
        table(spark, "pages", rows, extra=["payload", "content"]),
        str(archive_dir),
        records_per_archive=2,
    )
    records = read_records(spark, str(archive_dir)).collect()

    def build_expected_record(page_id, _, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    actual = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    ]
    assert sort_rows(actual) == sort_rows(build_expected_record(*row) for row in rows)
    payloads = {
        row.page_id: row.payload.decode() for row in records if row.payload is not None
    }
    assert payloads == {9: warc_like_payload, 3: "", 4: large_payload, 5: "twice"}
    assert {"about:blank", "http://a.org/%20%C3%A9%0D%0AWARC-Type:%20revisit"} < {
        row.url for row in records
    }
    for row in records:
        gzip_member = (archive_dir / Path(row.archive).name).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_capture_index_is_sorted_across_runs_and_range_partitions(spark, tmp_path):
    urls = [
        "https://www.Hot.org/",
        "http://b.com/{}",
        "http://hot.org",
        "http://a.org/{}",
    ]
    rows = [(i, urls[i % 4].format(i % 7), f"page {i % 50}") for i in range(300)]
    fetched_at = timestamp_seconds(col("page_id") * 7919 % 101 * 86_400)
    archive_dir = str(tmp_path / "crawl")
    write_archives(
        table(spark, "pages", rows),
        archive_dir,
        fetched_at,
        least_revisit_bytes=7,
        records_per_archive=23,
    )
    captures = (
        index_captures(spark, archive_dir, captures_per_range=30)
        .withColumn("part", spark_partition_id())
        .collect()
    )

    sort_keys = [tuple(row[name] for name in ORDER) for row in captures]
    assert sort_keys == sorted(sort_keys)
    assert sorted(row.page_id for row in captures) == list(range(300))
    hot_key_captures = [row for row in captures if row.url_key == "org,hot)/"]
    assert (
        len(hot_key_captures),
        hot_key_captures[0].timestamp,
        hot_key_captures[-1].timestamp,
    ) == (150, "19700101000000", "19700411000000")
    assert len({row.part for row in hot_key_captures}) > 3
    # The ten six-byte payloads are below the revisit size threshold, so every copy is stored as a response.
    assert sum(row.record_type == "response" for row in captures) == 10 * 6 + 40


def test_index_captures_handles_empty_input(spark, tmp_path):
    write_archives(table(spark, "pages", []), str(tmp_path / "crawl"))
    assert index_captures(spark, str(tmp_path / "crawl")).isEmpty()


def test_failure_during_rename_loses_no_records(spark, tmp_path, monkeypatch):
    original_rename = filesystem.rename

    def failing_rename(session, path, new_path):
        if "c000" not in path:
            raise OSError("stopped")
        original_rename(session, path, new_path)

    monkeypatch.setattr(filesystem, "rename", failing_rename)
    rows = [(i, "http://a.org/", f"page {i}") for i in range(30)]
    archive_dir = tmp_path / "crawl"
    with pytest.raises(OSError, match="stopped"):
        write_archives(
            table(spark, "pages", rows), str(archive_dir), records_per_archive=4
        )
    assert {path.suffix for path in archive_dir.glob("part-*")} == {".gz", ".txt"}
    assert sorted(
        row.page_id for row in read_records(spark, str(archive_dir)).collect()
    ) == list(range(30))


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")[:-9]
    )
    with pytest.raises(Exception, match="ends inside the record"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?z=1&b=2#top", "org,example)/a?b=2&z=1"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("https://example.org:443?", "org,example)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalises_to_surt_form(url, key):
    assert url_key(url) == key


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 9)))))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs([sorted(run) for run in runs])) == sorted(
        item for run in runs for item in run
    )
