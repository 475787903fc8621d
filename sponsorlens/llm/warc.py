"""Write WARC archives, recompress them for random access, and read their records.

An archive stored as a single gzip stream is not splittable, so one task must read it sequentially.
``normalise_archives`` writes each record as a separate gzip member and stores its offset in a
sidecar index, so any task can fetch any record. Folders must be on storage shared by all executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorlens.llm.frames import deduplicate_by_key, workspace
from sponsorlens.llm.warc_files import (
    END_OF_HEADERS,
    INDEX_SUFFIX,
    RANGE_BYTES,
    format_record,
    open_input,
    parse_headers,
    published,
    read_gzip_members,
    recompress_per_record,
)
from sponsorlens.operators.joins import lookup_join, get_shuffle_partitions
from sponsorlens.sources.scratch import Materializer, materialize
from sponsorlens.sources.storage import Folder

_ARCHIVE_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | {"record_type": pa.string(), "record_id": pa.string(), "url": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {"record_type": pa.string(), "record_id": pa.string(), "url": pa.string()}
    | {"date": pa.string(), "refers_to": pa.string(), "stated_digest": pa.string()}
    | {"stated_bytes": pa.int64(), "payload": pa.binary()}
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_ROWS_PER_BATCH = 256
_PAYLOAD_BYTES_PER_BATCH = 16 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per page, in one gzip stream per task. Returns ``archive`` and ``records``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the response record and the
    rest get revisit records. A null ``url`` is written as ``about:blank``. Rows with a null id are
    dropped, and duplicate ids keep the row with the maximum ``html``. ``date`` is the capture time
    and defaults to now.
    """
    spark = pages.sparkSession
    folder_uri = Folder(spark, folder).uri()
    capture_time = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, count = _iter_rows(batches), 0
        if (first_row := next(rows, None)) is None:
            return
        archive = posixpath.join(
            folder_uri, f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        with published(archive) as file, gzip.GzipFile(
            "", "wb", 1, file, mtime=0
        ) as stream:
            for page in chain([first_row], rows):
                stream.write(_format_page_record(capture_time, **page))
                count += 1
        yield from _batches([{"archive": archive, "records": count}], _ARCHIVE_SCHEMA)

    with workspace(spark) as store:
        revisits = store(_find_duplicate_payloads(payloads, min_revisit_bytes, store))
        records = lookup_join(payloads, revisits, "page_id", "left", row_id="page_id")
        return materialize(
            records.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
        )


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Recompress each file in the ``archive`` column into ``folder``, with a sidecar index.

    Returns the new ``archive`` path and its number of ``records``. A source may be single-member
    gzip, multi-member gzip, uncompressed or empty. Null and duplicate paths are skipped. A corrupt
    source fails the job with a ``CorruptArchiveError`` that names it, and leaves no partial output
    for that source.
    """
    folder_uri = Folder(archives.sparkSession, folder).uri()

    def recompress_archive(source: str) -> dict:
        # Add a hash of the path, since sources in different folders may share a file name.
        stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
        name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        target = posixpath.join(folder_uri, name)
        return {
            "archive": target,
            "records": recompress_per_record(source, target, level),
        }

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batches(
            (recompress_archive(row["archive"]) for row in _iter_rows(batches)),
            _ARCHIVE_SCHEMA,
        )

    return materialize(
        _repartition_by_archive(archives).mapInArrow(
            normalise_partition, from_arrow_schema(_ARCHIVE_SCHEMA)
        )
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the sidecar indexes of the given archives, returning one row per record.

    Columns are ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """

    def iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            with open_input(row["archive"] + INDEX_SUFFIX) as file:
                yield from (row | json.loads(line) for line in io.BufferedReader(file))

    return _repartition_by_archive(archives).mapInArrow(
        lambda batches: _batches(iter_entries(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by the output of ``read_index``, or any subset of it.

    Each row has ``record_type``, ``record_id``, ``url``, ``date``, ``refers_to`` and ``payload``
    (the body for an HTTP message, otherwise the whole block). ``stated_digest`` (hex SHA-1) and
    ``stated_bytes`` are the payload digest and length from the headers. Missing headers yield null.

    Only the index is shuffled. It is partitioned by offset range so that many tasks can read a
    large archive in parallel.
    """

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for archive, entries in groupby(_iter_rows(batches), key=itemgetter("archive")):
            byte_ranges = map(itemgetter("offset", "length"), entries)
            yield from map(_parse_record, read_gzip_members(archive, byte_ranges))

    partitioned_index = index.select("archive", "offset", "length").repartition(
        get_shuffle_partitions(index.sparkSession),
        "archive",
        F.expr(f"offset div {RANGE_BYTES}"),
    )
    return partitioned_index.sortWithinPartitions("archive", "offset").mapInArrow(
        lambda batches: _batches(iter_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a ``write_archives`` record id, or return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _find_duplicate_payloads(
    payloads: DataFrame, min_bytes: int, store: Materializer
) -> DataFrame:
    """Return the ``page_id`` of each duplicate payload and the id of its ``original`` page."""
    large_payloads = payloads.where(F.length("payload") >= min_bytes)
    digests = store(
        large_payloads.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, store(groups.where("copies > 1")), "digest", row_id="page_id"
    )
    return duplicates.where("page_id != original").select("page_id", "original")


def _format_page_record(
    date: str, page_id: int, url: str, payload: bytes, original: int | None
) -> bytes:
    digest = hashlib.sha1(payload).digest()
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest.hex()}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return format_record(headers, http_header + payload)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<urn:page:{original}:{digest.hex()}>"
    return format_record(headers, http_header)


def _parse_record(record: bytes) -> dict:
    warc_header, _, block = record.partition(END_OF_HEADERS)
    headers = parse_headers(warc_header)
    payload = block.removesuffix(END_OF_HEADERS)
    content_length = ""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(END_OF_HEADERS)
        content_length = parse_headers(http_header).get("content-length", "")
    is_valid_length = content_length.isdecimal() and len(content_length) < 19
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "stated_digest": _sha1_to_hex(headers.get("warc-payload-digest", "")),
        "stated_bytes": int(content_length) if is_valid_length else None,
        "payload": payload,
    }


def _sha1_to_hex(labelled_digest: str) -> str | None:
    """Normalise a base32 or hex ``sha1:`` digest to hex. Return None if it cannot be parsed."""
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            base64.b32decode(value, True) if len(value) == 32 else bytes.fromhex(value)
        ).hex()
    except ValueError:
        return None


def _repartition_by_archive(archives: DataFrame) -> DataFrame:
    """Repartition the distinct paths by row count, since each small row represents a large file."""
    paths = materialize(archives.select("archive").dropna().distinct())
    return paths.repartitionByRange(max(paths.count(), 1), "archive")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, payload_bytes = [], 0
    for row in rows:
        buffer.append(row)
        payload_bytes += len(row.get("payload", b""))
        if len(buffer) == _ROWS_PER_BATCH or payload_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, payload_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
