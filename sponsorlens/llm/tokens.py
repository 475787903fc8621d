"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sponsorlens.llm.arrays import (
    lengths_to_offsets,
    expand_spans,
    split_words,
    to_string_list,
    iter_text_chunks,
)

# A worker clears its cache of encoded words once the cache exceeds this size.
MEMO_BYTES = 64 * 2**20

_WORD_BATCH_SIZE = 256
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,-./:;?'))
_PROBE_TEXT = " ".join(
    [
        " Two\twords, 12 'MORE'\r\n  don't \N{COMBINING ACUTE ACCENT}ΟΣ",
        *(
            f"{letter}{symbol}{letter}"
            for letter in string.ascii_letters
            for symbol in ".'"
        ),
        *(f"word{symbol}{symbol}s" for symbol in string.punctuation),
    ]
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded without adding special tokens, then ``end_id`` is appended. Documents
    longer than ``max_length`` are split into pieces of that length plus a remainder. A null or
    blank text produces one piece of length 1. Every row is treated as a document, even if its id is
    null or duplicated.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to be readable on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse a broadcast value across the tasks of a job, so the encoder's cache persists.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        state.encoder = state.encoder or TextEncoder(state.definition)
        for chunk in iter_text_chunks(batches):
            ids, token_counts = state.encoder.encode(chunk["text"])
            terminated_ids = np.insert(ids, np.cumsum(token_counts), end_id)
            yield _pieces(chunk["doc_id"], terminated_ids, token_counts + 1, max_length)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


class TextEncoder:
    """Encode texts to token ids, caching the ids of each distinct word where possible.

    Per-word caching requires a tokenizer that ignores case and whitespace and splits letters from
    punctuation. This fast path is enabled only if it reproduces the tokenizer's own output on a
    probe text that exercises those properties.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        probe = f"{_PROBE_TEXT} {added_tokens} {added_tokens.upper()}"
        fast_path_ids, _ = self._by_word(pa.array([probe]))
        self.encodes_by_word = fast_path_ids.tolist() == self._ids_of(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        non_null_texts = texts.cast(pa.string()).fill_null("")
        if self.encodes_by_word:
            return self._by_word(non_null_texts)
        return _flatten_token_ids(
            [self._ids_of(text) for text in to_string_list(non_null_texts)]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, words_per_text = split_words(_separate_punctuation(texts))
        dictionary_encoded = words.dictionary_encode()
        distinct_words = dictionary_encoded.dictionary
        normalized = pc.if_else(
            pc.ascii_is_alpha(distinct_words),
            pc.ascii_lower(distinct_words),
            distinct_words,
        )
        normalized = normalized.dictionary_encode()
        cache_indices = self._entries(normalized.dictionary)[
            normalized.indices.to_numpy()
        ]

        word_indices = dictionary_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[word_indices]
        ids_per_text = np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words_per_text)]
        )
        return self._ids[expand_spans(starts[word_indices], lengths)], ids_per_text

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, caching any misses. ``words`` must be distinct."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > MEMO_BYTES:
            self._forget()
        # Build the hash table from ``words`` rather than from the cache to keep it small.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._plain_words),
            (~is_alpha, self._other_words),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._remember(words.take(cache_misses), encode)
        return cache_indices

    def _remember(self, words: pa.Array, encode: Callable[[list[str]], tuple]) -> None:
        ids = [self._ids]
        offsets = [self._offsets]
        word_list = to_string_list(words)
        for start in range(0, len(word_list), _WORD_BATCH_SIZE):
            batch_ids, lengths = encode(word_list[start : start + _WORD_BATCH_SIZE])
            ids.append(batch_ids)
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words consisting of a-z directly with the tokenizer's model.

        They need neither normalization nor pre-tokenization, which cost more than the model itself.
        """
        tokenize = self._tokenizer.model.tokenize
        return _flatten_token_ids(
            [[token.id for token in tokenize(word)] for word in words]
        )

    def _other_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return np.array(encoding.ids, "<u4"), lengths

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
        map(len, id_lists), int
    )


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space before punctuation that follows an ASCII letter, to reduce distinct words."""
    _, offsets_buffer, data_buffer = pa.concat_arrays([texts]).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    insert_positions = before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
    new_offsets = (offsets + np.searchsorted(insert_positions, offsets)).astype(
        np.int32
    )
    new_data = np.insert(data, insert_positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    pieces_per_text = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_text)
    piece_indices = expand_spans(np.zeros_like(token_counts), pieces_per_text)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
