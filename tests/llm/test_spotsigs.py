"""Tests for SpotSigs fingerprinting and matching against brute-force Python references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sponsorlens.llm import spotsigs
from sponsorlens.operators.tables import create_summary_df
from tests.builders import collect_sorted
from tests.llm import corpora


def reference_spot_signatures(text: str | None) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for i, word in enumerate(words):
        following_words = [
            token for token in words[i + 1 :] if token not in spotsigs.STOP_WORDS
        ]
        if word in spotsigs.STOP_WORDS and following_words:
            signatures.add((word, *following_words[:2]))
    return frozenset(signatures or (tuple(words[i : i + 2]) for i in range(len(words))))


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]], threshold: float
) -> list[float]:
    texts_df = create_summary_df(spark, pairs, "a string, b string")
    signatures_df = texts_df.select(
        *(spotsigs.spot_signatures(F.col(name)).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in signatures_df.select(
            spotsigs.likeness(signatures_df.a, signatures_df.b, threshold)
        ).collect()
    ]


def test_similarity_matches_hand_computed_values(spark):
    article = "The rally is kicking off a weeklong campaign"
    long_text = corpora.generate_text(random.Random(0), 100_000)
    expected = {
        (article, f"Home | News | Sport\n{article.upper()}!"): 1,
        (article, "The rally is kicking off a monthlong campaign"): 2 / 4,
        (article, "Nothing is alike here"): 0,
        (None, " ... "): 1,
        (None, article): 0,
        ("星雲 遠い 光", "星雲 遠い 空"): 1 / 5,
        ("of the", "of the"): 1,
        (long_text, long_text): 1,
    }
    assert compute_similarities(spark, list(expected), 0.1) == pytest.approx(
        list(expected.values())
    )


def test_length_filter_prunes_only_pairs_that_cannot_meet_threshold(spark):
    pair = [("the b c", "the b c the d e the f g the h i")]
    assert compute_similarities(spark, pair, 0.25) + compute_similarities(
        spark, pair, 0.26
    ) == [0.25, 0]


def test_fingerprint_does_not_truncate_long_text(spark):
    long_text = corpora.generate_text(random.Random(0), 50_000)
    df = corpora.documents(spark, [long_text, long_text, long_text + " the very end"])
    fingerprints_df = df.select(
        "doc_id", spotsigs.fingerprint_to_hex(spotsigs.spot_signatures(df.text))
    )
    original, duplicate, extended = (
        fingerprint for _, fingerprint in sorted(fingerprints_df.collect())
    )
    assert original == duplicate != extended


@pytest.mark.parametrize(
    ("session", "threshold", "block_size"),
    [("spark", 0.75, 256), ("spark_at_scale", 0.4, 3)],
)
def test_pairs_and_clusters_match_brute_force(request, session, threshold, block_size):
    rng, texts = random.Random(8), [None, "", "one", "ONE"]
    for n_words in (12, 40, 90, 150):
        base_text = corpora.generate_text(rng, n_words)
        texts += [
            corpora.replace_random_words(rng, base_text, rng.randint(0, 4))
            for _ in range(10)
        ]
        texts += [base_text[: len(base_text) * tenths // 10] for tenths in range(4, 10)]
    rng.shuffle(texts)
    signature_sets = [reference_spot_signatures(text) for text in texts]
    members = [
        (doc_id, signature_sets.index(signatures) if signatures else doc_id)
        for doc_id, signatures in enumerate(signature_sets)
    ]
    scored_pairs = [
        (
            i,
            j,
            len(signature_sets[i] & signature_sets[j])
            / len(signature_sets[i] | signature_sets[j]),
        )
        for i, j in combinations(
            [
                doc_id
                for doc_id, canonical_id in members
                if doc_id == canonical_id and signature_sets[doc_id]
            ],
            2,
        )
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    df = corpora.with_colliding_columns(
        corpora.rows_of(request.getfixturevalue(session), rows)
    )

    matches = spotsigs.match_documents(df, threshold, block_size)

    assert collect_sorted(matches.members) == members
    assert collect_sorted(matches.pairs) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]

    edges = [(i, j) for i, j, score in scored_pairs if score >= threshold]
    edges += [
        (canonical_id, doc_id)
        for doc_id, canonical_id in members
        if canonical_id != doc_id
    ]
    expected = corpora.reference_clusters(range(len(texts)), edges)
    clusters_df = spotsigs.cluster_by_fingerprint(df, threshold, block_size)
    assert collect_sorted(clusters_df) == [
        (doc_id, component_id) for doc_id, (_, component_id) in expected.items()
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = corpora.generate_text(random.Random(3), 300)
    candidate_counts = []
    texts = [f"{base_text} the ending {i}" for i in range(400)]
    original_verify = spotsigs._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(spotsigs, "_verified", count_and_verify)
    clusters_df = spotsigs.cluster_by_fingerprint(corpora.documents(spark, texts))

    assert [
        row["count"] for row in clusters_df.groupBy("component_id").count().collect()
    ] == [400]
    assert sum(candidate_counts) < 400


def test_empty_input_returns_no_matches(spark):
    matches = spotsigs.match_documents(corpora.documents(spark, []))
    assert (matches.members.count(), matches.pairs.count()) == (0, 0)
    assert spotsigs.cluster_by_fingerprint(corpora.documents(spark, [])).isEmpty()
