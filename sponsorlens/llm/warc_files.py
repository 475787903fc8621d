"""Read and write gzipped WARC records (ISO 28500) on any file system that Arrow supports."""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

INDEX_SUFFIX = ".index.jsonl"
END_OF_HEADERS = b"\r\n\r\n"

# Indexed archives are split across tasks, and read from storage, in byte ranges of this size.
RANGE_BYTES = 2 * 2**20

_COPY_BUFFER_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record with the given headers, adding ``Content-Length``."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    raw_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return b"".join([raw_header, END_OF_HEADERS, block, END_OF_HEADERS])


def parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    unfolded = (
        raw_header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def recompress_per_record(source: str, target: str, level: int) -> int:
    """Rewrite an archive with one gzip member per record, index it, and return the record count.

    The source is decompressed in a single streaming pass, so neither the archive nor any one record
    has to fit in memory.
    """
    count = 0
    with (
        open_input(source) as raw,
        published(target + INDEX_SUFFIX) as index,
        published(target) as archive,
    ):
        try:
            is_gzip = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=raw) if is_gzip else raw, _COPY_BUFFER_BYTES
            )
            while raw_header := _read_header(stream):
                headers, offset = parse_headers(raw_header), archive.tell()
                _copy_record(
                    raw_header, int(headers["content-length"]), stream, archive, level
                )
                entry = {
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                count += 1
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(
                f"{source}, record {count + 1}: {error!r}"
            ) from error
    return count


def read_gzip_members(
    location: str, byte_ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Decompress the gzip member at each ``(offset, length)``, coalescing adjacent reads."""
    with open_input(location) as file:
        for bounds in _coalesce_ranges(byte_ranges):
            buffer = file.read_at(bounds[-1] - bounds[0], bounds[0])
            for start, end in pairwise(bounds):
                yield gzip.decompress(buffer[start - bounds[0] : end - bounds[0]])


def open_input(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place on success, so task retries are safe."""
    file_system, path = _resolve(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    file_system.create_dir(posixpath.dirname(path))
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_COPY_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and path.

    Hadoop does not percent-encode local URIs, and uses the ``s3a`` scheme for S3.
    """
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _coalesce_ranges(byte_ranges: Iterable[tuple[int, int]]) -> Iterator[list[int]]:
    """Yield the member boundaries of each contiguous run, split once it reaches ``RANGE_BYTES``."""
    bounds: list[int] = []
    for offset, length in byte_ranges:
        if bounds and (offset != bounds[-1] or offset - bounds[0] >= RANGE_BYTES):
            yield bounds
            bounds = []
        bounds += [offset + length] if bounds else [offset, offset + length]
    if bounds:
        yield bounds


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line. Return ``b""`` at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    raw_header = bytearray(line)
    while raw_header and line != b"\r\n":
        line = stream.readline(_MAX_HEADER_BYTES)
        raw_header += line
        if not line or len(raw_header) > _MAX_HEADER_BYTES:
            raise EOFError("the header does not end")
    return bytes(raw_header)


def _copy_record(
    raw_header: bytes, remaining: int, stream: BinaryIO, archive: BinaryIO, level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(raw_header))
    while remaining > 0 and (chunk := stream.read(min(remaining, _COPY_BUFFER_BYTES))):
        archive.write(compressor.compress(chunk))
        remaining -= len(chunk)
    if remaining or stream.read(len(END_OF_HEADERS)) != END_OF_HEADERS:
        raise EOFError("the record does not end where its length says")
    archive.write(compressor.compress(END_OF_HEADERS) + compressor.flush())
