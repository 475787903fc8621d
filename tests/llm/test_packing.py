"""Tests that sequence packing preserves all tokens, respects capacity and leaves little padding."""

from __future__ import annotations

import math
import os
import random
import string
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sponsorlens.llm import tokens
from sponsorlens.llm.layouts import best_fit_decreasing, plan_layouts
from sponsorlens.llm.packing import assemble_sequences, pack_pieces
from sponsorlens.operators.tables import create_summary_df
from tests.builders import collect_sorted
from tests.llm import corpora

TOKENIZER_EDGE_CASE_TEXTS = [
    *corpora.EDGE_CASE_TEXTS,
    "don't 'S é ́x ΟΔΟΣ ΟΔΟΣ. 12,5 \x1c\x85 a<|endoftext|>b",
    "x" * 5000,
    "   ",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_sequences(layouts) -> int:
    return sum(layout.sequences for layout in layouts)


@pytest.mark.parametrize("memo_bytes", [tokens.MEMO_BYTES, 0])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name, memo_bytes):
    monkeypatch.setattr(tokens, "MEMO_BYTES", memo_bytes)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(3)
    encoder = tokens.TextEncoder(tokenizer.to_str())
    symbols = [
        *string.printable,
        *"éßİΣ星🎉\N{COMBINING ACUTE ACCENT}",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(symbols, k=rng.randint(0, 30))) for _ in range(3000)
    ]

    assert encoder.encodes_by_word == name.startswith("word")
    for texts in (
        [None],
        TOKENIZER_EDGE_CASE_TEXTS,
        random_texts,
        [corpora.generate_text(rng, 700), *TOKENIZER_EDGE_CASE_TEXTS],
    ):
        token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_packed_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [corpora.generate_text(rng, rng.randint(1, 40)) for _ in range(300)]
    texts += [
        *TOKENIZER_EDGE_CASE_TEXTS,
        corpora.generate_text(rng, 20_000),
        "a " * 63,
        "a " * 64,
    ]

    documents_df = corpora.documents(spark, texts)
    packed_df = pack_pieces(
        tokens.tokenize_into_pieces(documents_df, get_tokenizer_path(), 64), 64
    )

    pieces = sorted(packed_df.collect())
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert {row.doc_id for row in pieces} == set(range(len(texts)))
    for doc_id, doc_pieces in groupby(pieces, key=lambda row: row.doc_id):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        actual = [
            (row.start, sequences[row.sequence_id][row.offset :][: row.length])
            for row in doc_pieces
        ]
        assert actual == [
            (start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]
    total_tokens = sum(row.length for row in pieces)
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.005 * total_tokens / 64


def test_packs_duplicate_rows_separately_and_drops_empty_pieces(spark_at_scale):
    rows = [(1, 5)] * 4 + [(None, 10), (2, None), (3, 0)]
    pieces_df = create_summary_df(spark_at_scale, rows, "doc_id bigint, length int")

    packed_df = pack_pieces(
        corpora.with_colliding_columns(pieces_df.selectExpr("*", "'x' AS offset")), 10
    )

    expected_positions = [(0, 0), (1, 0), (1, 5), (2, 0), (2, 5)]
    assert (
        collect_sorted(packed_df.select("sequence_id", "offset")) == expected_positions
    )
    corpora.assert_colliding_columns_preserved(packed_df)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="longer than 10"):
        pack_pieces(create_summary_df(spark, [(11,)], "length int"), 10)


@pytest.mark.parametrize("seed", range(30))
def test_layouts_use_exactly_the_available_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 90)
    counts = Counter(
        {rng.randint(1, capacity): rng.choice([1, 2, 7, 10**9]) for _ in range(seed)}
    )

    used_counts = Counter()
    for layout in plan_layouts(counts, capacity):
        assert capacity - sum(layout.lengths) == layout.gap >= 0
        for length in layout.lengths:
            used_counts[length] += layout.sequences

    assert used_counts == counts
    assert count_sequences(plan_layouts(counts, capacity)) <= count_sequences(
        best_fit_decreasing(counts, capacity)
    )


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_decreasing_matches_per_piece_reference(seed):
    lengths = random.Random(seed).choices(range(1, 40), k=300)
    gaps = []
    for length in sorted(lengths, reverse=True):
        if not any(gap >= length for gap in gaps):
            gaps.append(50)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length

    layouts = best_fit_decreasing(Counter(lengths), 50)

    assert [
        layout.gap for layout in layouts for _ in range(layout.sequences)
    ] == sorted(gaps)


def test_exact_complements_need_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        count_sequences(plan_layouts(counts, 100)),
        count_sequences(best_fit_decreasing(counts, 100)),
    ) == (9, 11)


def test_large_corpus_sequence_count_is_near_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1.0, 200_000).astype(int) % 2048 + 1
    )
    layouts = plan_layouts(Counter(lengths.tolist()), 2048)
    assert count_sequences(layouts) <= 1.001 * math.ceil(lengths.sum() / 2048)
