"""Test byte-exact WARC round trips and rejection of corrupt archives. All records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sponsorlens.llm import warc, warc_files
from sponsorlens.llm.warc_files import (
    INDEX_SUFFIX,
    CorruptArchiveError,
    format_record,
    recompress_per_record,
)
from sponsorlens.operators.tables import create_summary_df
from tests.builders import column, collect_sorted
from tests.llm import corpora

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    random.Random(0).randbytes(3_000_000),
    b"\x1f\x8b last",
]
RECORDS = [
    format_record({"warc-type": "resource", "WARC-Record-ID": f"<urn:test:{i}>"}, block)
    for i, block in enumerate(BLOCKS)
]
WARC_BYTES = b"".join(RECORDS)

ARCHIVE_FORMATS = {
    "monolithic": lambda: gzip.compress(WARC_BYTES, 1),
    "members cut anywhere": lambda: gzip.compress(WARC_BYTES[:99], 1)
    + gzip.compress(WARC_BYTES[99:], 1),
    "uncompressed": lambda: WARC_BYTES,
}

# Deliberately corrupted for the test.
CORRUPT_ARCHIVES = {
    "cut stream": gzip.compress(RECORDS[1] * 50)[:-20],
    "cut record": gzip.compress(RECORDS[1][:-9]),
    "cut header": gzip.compress(RECORDS[1][:20]),
    "wrong length": RECORDS[3].replace(b"Length: 7", b"Length: 5"),
    "no length": b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
    "no archive": b"<html>",
}


@pytest.mark.parametrize("form", ARCHIVE_FORMATS)
def test_recompress_writes_one_indexed_gzip_member_per_record(tmp_path, form):
    source = tmp_path / "source"
    target = tmp_path / "target.warc.gz"
    source.write_bytes(ARCHIVE_FORMATS[form]())

    assert recompress_per_record(str(source), str(target), 1) == len(RECORDS)

    data = target.read_bytes()
    index = [
        json.loads(line)
        for line in Path(f"{target}{INDEX_SUFFIX}").read_text().splitlines()
    ]
    assert [
        gzip.decompress(data[entry["offset"] :][: entry["length"]]) for entry in index
    ] == RECORDS
    assert gzip.decompress(data) == WARC_BYTES


@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_corrupt_archive_raises_and_leaves_no_output(tmp_path, damage):
    source = tmp_path / "broken.warc.gz"
    source.write_bytes(CORRUPT_ARCHIVES[damage])

    with pytest.raises(CorruptArchiveError, match="broken.warc.gz"):
        recompress_per_record(str(source), str(tmp_path / "target"), 1)

    assert list(tmp_path.iterdir()) == [source]


def test_normalise_archives_is_idempotent_and_supports_selective_reads(spark, tmp_path):
    paths = [tmp_path / subdir / "crawl.warc.gz" for subdir in ("one", "other")]
    for path, content in zip(paths, [ARCHIVE_FORMATS["monolithic"](), b""]):
        path.parent.mkdir()
        path.write_bytes(content)
    path_rows = [(str(path),) for path in paths * 2]
    paths_df = create_summary_df(spark, [*path_rows, (None,)], "archive string")

    for _ in range(2):
        archives_df = warc.normalise_archives(paths_df, str(tmp_path / "out"))

    assert sorted(column(archives_df, "records")) == [0, 4]
    assert len(list((tmp_path / "out").iterdir())) == 4
    filtered_index_df = warc.read_index(archives_df).filter(
        "record_id = '<urn:test:1>'"
    )
    assert column(warc.read_records(filtered_index_df), "payload") == [BLOCKS[1]]


def test_contiguous_gzip_members_are_fetched_in_one_request(monkeypatch):
    members = [gzip.compress(record, 1) for record in RECORDS]
    request_sizes = []
    lengths = list(map(len, members))
    byte_ranges = list(zip(accumulate(lengths, initial=0), lengths))

    class RecordingStream(io.BytesIO):
        def read_at(self, length, offset):
            request_sizes.append(length)
            return self.getvalue()[offset : offset + length]

    monkeypatch.setattr(
        warc_files, "open_input", lambda _: RecordingStream(b"".join(members))
    )
    read_order = [0, 1, 2, 3, 1, 1, 3]

    actual = list(
        warc_files.read_gzip_members("archive", (byte_ranges[i] for i in read_order))
    )

    assert actual == [RECORDS[i] for i in read_order]
    assert request_sizes == [
        sum(lengths[:3]),
        lengths[3],
        lengths[1],
        lengths[1],
        lengths[3],
    ]


def test_large_archive_is_read_by_multiple_tasks(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(2**20) for seed in range(24)]
    source = tmp_path / "large.warc"
    source.write_bytes(b"".join(format_record({}, block) for block in blocks))
    paths_df = create_summary_df(spark, [(str(source),)], "archive string")
    archives_df = warc.normalise_archives(paths_df, str(tmp_path / "out"), level=0)

    records_df = warc.read_records(warc.read_index(archives_df))
    digests, partition_ids = zip(
        *records_df.select(F.sha1("payload"), F.spark_partition_id()).collect()
    )

    assert sorted(digests) == sorted(
        hashlib.sha1(block).hexdigest() for block in blocks
    )
    assert len(set(partition_ids)) > 1


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_pages_round_trip_with_revisits(request, tmp_path, session):
    at_limit = "é" * 500
    below_limit = "x" * 999
    large_body = "<p>\r\n\r\n" * 400_000
    bodies = [None, "", below_limit, below_limit, large_body, *[at_limit] * 20]
    rows = [
        (page_id, "http://example.org/", body) for page_id, body in enumerate(bodies)
    ]
    rows += [
        rows[-1],
        (None, "x", "x"),
        (-1, None, "a"),
        (-2, "http://é/\r\nWARC-Type: x", "b"),
    ]
    schema = "page_id bigint, url string, html string"
    pages_df = create_summary_df(request.getfixturevalue(session), rows, schema)
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)

    written_df = warc.write_archives(
        corpora.with_colliding_columns(pages_df),
        str(tmp_path / "with space"),
        date=captured_at,
    )
    archives_df = warc.normalise_archives(written_df, str(tmp_path / "members"))
    actual = sorted(
        warc.read_records(warc.read_index(archives_df))
        .select(
            warc.extract_page_id(F.col("record_id")),
            warc.extract_page_id(F.col("refers_to")),
            "*",
        )
        .collect()
    )

    assert [row.url for row in actual[:2]] == [
        "http://%C3%A9/%0D%0AWARC-Type:%20x",
        "about:blank",
    ]
    for row, body in zip(actual[2:], bodies, strict=True):
        payload = (body or "").encode()
        is_revisit = 5 <= row[0] < 24
        expected = ("revisit", 24, b"") if is_revisit else ("response", None, payload)
        assert (row.record_type, row[1], row.payload) == expected
        assert row.stated_bytes == len(payload)
        assert row.stated_digest == hashlib.sha1(payload).hexdigest()
        assert row.date == "2024-05-06T00:00:00Z"
    assert collect_sorted(written_df.agg(F.sum("records").alias("n"))) == [(27,)]
