"""Compute word shingle sets and find the shingles that occur in more than one document.

Each shingle is represented by a 64-bit hash of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData

from sponsorlens.llm.arrays import (
    lengths_to_offsets,
    find_run_boundaries,
    sorted_distinct,
    expand_spans,
    split_words,
    to_string_list,
    iter_text_chunks,
)
from sponsorlens.operators.joins import get_shuffle_partitions

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_string_list(encoded.dictionary)), np.uint64
    )

    # Zero-pad after each text so that shingles never span two texts and short texts fill a window.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[expand_spans(starts[:-1], word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    signed_hashes = window_hashes.view(np.int64)
    return [
        sorted_distinct(signed_hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


def summarize_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a ``digest`` of the shingle set (null if empty)."""

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = compute_shingle_sets(chunk["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    return documents.mapInArrow(
        summarize_batches, "doc_id bigint, n_shingles bigint, digest binary"
    )


def find_shared_shingles(documents: DataFrame, width: int, buckets: int) -> DataFrame:
    """Return each ``doc_id`` that shares shingles with another document, with those ``shingles``.

    Most shingles occur only once and cannot contribute to an overlap. To filter them out, all
    postings are shuffled by shingle into ``buckets`` groups, and the remaining postings are then
    shuffled by document. Postings are packed into arrays so that both shuffles move few rows.
    """
    postings_schema = "bucket int, shingles array<bigint>, owners array<bigint>"
    assign_buckets = partial(_bucket_postings, width=width, buckets=buckets)
    # A posting's bucket depends on its chunk, so sort to give a retried task the same chunks.
    sorted_documents = documents.sortWithinPartitions("doc_id")
    by_shingle = _group_buckets_round_robin(
        sorted_documents.mapInArrow(
            assign_buckets, f"{postings_schema}, repeated array<bigint>"
        ),
        buckets,
    )
    shared_postings = by_shingle.applyInArrow(
        lambda bucket: _filter_shared_postings(bucket, buckets), postings_schema
    )
    by_document = _group_buckets_round_robin(shared_postings, buckets)
    return by_document.applyInArrow(
        _group_by_document, "doc_id bigint, shingles array<bigint>"
    )


def _group_buckets_round_robin(df: DataFrame, buckets: int) -> GroupedData:
    """Group by bucket, assigning buckets to tasks round-robin.

    Hash partitioning would give some tasks several buckets and leave others empty.
    """
    buckets_per_task = max(buckets // get_shuffle_partitions(df.sparkSession), 1)
    return df.repartitionById(math.ceil(buckets / buckets_per_task), "bucket").groupBy(
        "bucket"
    )


def _bucket_postings(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign each posting to a bucket based on its shingle.

    A shingle that repeats within a chunk sends only a single marker to its own bucket. Its postings
    are already known to be shared and go together to a bucket salted by the chunk, which prevents
    hot shingles from causing skew.
    """
    for chunk in iter_text_chunks(batches):
        sets, chunk_doc_ids = (
            compute_shingle_sets(chunk["text"], width),
            chunk["doc_id"].to_numpy(),
        )
        shingles = np.concatenate(sets)
        doc_ids = np.repeat(chunk_doc_ids, [len(shingle_set) for shingle_set in sets])
        repeated = _find_duplicates(shingles)
        salt = xxhash.xxh3_64_intdigest(chunk_doc_ids) % buckets
        bucket_ids = (shingles % buckets + salt * _is_in(shingles, repeated)) % buckets

        order = np.argsort(bucket_ids, kind="stable")
        repeated = repeated[np.argsort(repeated % buckets)]
        used_buckets = sorted_distinct(np.concatenate([bucket_ids, repeated % buckets]))
        bounds = np.append(used_buckets, buckets)
        offsets = np.searchsorted(bucket_ids[order], bounds)
        yield pa.record_batch(
            {
                "bucket": used_buckets.astype(np.int32),
                "shingles": _to_list_array(offsets, shingles[order]),
                "owners": _to_list_array(offsets, doc_ids[order]),
                "repeated": _to_list_array(
                    np.searchsorted(repeated % buckets, bounds), repeated
                ),
            }
        )


def _filter_shared_postings(bucket: pa.Table, buckets: int) -> pa.Table:
    """Keep the postings of shingles that occur more than once and rebucket them by document."""
    shingles, doc_ids, repeated = _flatten_columns(
        bucket, "shingles", "owners", "repeated"
    )
    shared_indices = np.flatnonzero(
        _is_in(shingles, _find_duplicates(np.concatenate([shingles, repeated])))
    )
    bucket_ids = (
        doc_ids[shared_indices].view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
    ) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_boundaries(bucket_ids[order])
    return pa.table(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
            "shingles": _to_list_array(bounds, shingles[shared_indices[order]]),
            "owners": _to_list_array(bounds, doc_ids[shared_indices[order]]),
        }
    )


def _group_by_document(bucket: pa.Table) -> pa.Table:
    shingles, doc_ids = _flatten_columns(bucket, "shingles", "owners")
    order = np.argsort(doc_ids)
    bounds = find_run_boundaries(doc_ids[order])
    distinct_doc_ids = doc_ids[order[bounds[:-1]]]
    return pa.table(
        {
            "doc_id": distinct_doc_ids,
            "shingles": _to_list_array(bounds, shingles[order]),
        }
    )


def _flatten_columns(bucket: pa.Table, *columns: str) -> list[np.ndarray]:
    return [pc.list_flatten(bucket[name]).to_numpy() for name in columns]


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_distinct(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
