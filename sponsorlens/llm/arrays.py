"""Vectorised NumPy and PyArrow helpers for use in Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
CHUNK_BYTES = 4 * 2**20


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than ``np.unique`` on mostly distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert span lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in pairwise(
        find_run_boundaries(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ):
        yield slice(start, stop)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return tokens.filter(is_word), np.bincount(row_indices, minlength=len(texts))


def to_string_list(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
