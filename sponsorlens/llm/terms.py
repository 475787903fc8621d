"""Vectorize texts into sparse term-frequency matrices for linear classifiers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sponsorlens.llm.arrays import (
    lengths_to_offsets,
    find_run_boundaries,
    expand_spans,
    split_words,
)

# Word prefixes are also used as terms, so that learned weights generalize to inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_columns = self.shape
        return SparseMatrix(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_columns)]),
            np.concatenate([self.values, values]),
            (n_rows, n_columns + 1),
        )


def compute_term_frequencies(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return a matrix with one row per text and one column per term, along with its vocabulary.

    ``vocabulary`` defaults to all terms in ``texts``. Terms are lowercased runs of letters and
    digits, runs of other non-whitespace characters, and the stems (prefixes) of both.
    """
    words, word_counts = split_words(texts.cast(pa.string()))
    encoded = words.dictionary_encode()
    terms, term_to_word = _extract_terms(encoded.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_to_column = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()

    known_terms = np.flatnonzero(term_to_column >= 0)
    known_terms = known_terms[np.argsort(term_to_word[known_terms], kind="stable")]
    terms_per_word = np.bincount(
        term_to_word[known_terms], minlength=len(encoded.dictionary)
    )
    word_to_text = np.repeat(np.arange(len(texts)), word_counts)
    word_indices = encoded.indices.to_numpy()
    term_counts = terms_per_word[word_indices]

    n_columns = max(len(vocabulary), 1)
    flat_indices = np.repeat(word_to_text * n_columns, term_counts)
    flat_indices += term_to_column[known_terms][
        expand_spans(lengths_to_offsets(terms_per_word)[word_indices], term_counts)
    ]
    flat_indices.sort()
    bounds = find_run_boundaries(flat_indices)
    rows, columns = np.divmod(flat_indices[bounds[:-1]], n_columns)
    # Normalize by the square root of the word count. Raw counts let long texts accumulate spurious
    # matches, while relative frequencies let a single word dominate a short text.
    values = np.diff(bounds) / np.sqrt(word_counts[rows])
    return (
        SparseMatrix(rows, columns, values, (len(texts), len(vocabulary))),
        vocabulary,
    )


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of ``words`` and the index of the word that each term comes from."""
    spaced_words = pc.replace_substring_regex(
        pc.utf8_lower(words), r"[^\pL\pM\pN]+", r" \0 "
    )
    tokens, token_counts = split_words(spaced_words)
    token_to_word = np.repeat(np.arange(len(words)), token_counts)
    token_lengths = pc.utf8_length(tokens).to_numpy()
    terms, word_indices = [tokens], [token_to_word]
    for stem_length in STEM_LENGTHS:
        stemmable_indices = np.flatnonzero(token_lengths > stem_length)
        stems = pc.utf8_slice_codeunits(tokens.take(stemmable_indices), 0, stem_length)
        terms.append(pc.binary_join_element_wise(stems, "…", " "))
        word_indices.append(token_to_word[stemmable_indices])
    return pa.concat_arrays(terms), np.concatenate(word_indices)
