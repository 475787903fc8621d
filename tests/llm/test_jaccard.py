"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sponsorlens.llm import jaccard
from sponsorlens.llm.divide_skip import InvertedIndex, merge_skip
from sponsorlens.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from sponsorlens.llm.shingles import (
    _bucket_postings,
    find_shared_shingles,
    compute_shingle_sets,
)
from tests.builders import collect_sorted
from tests.llm import corpora


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def generate_mixed_texts() -> list[str | None]:
    rng = random.Random(1)
    banner, base_text, mutated_text = (
        corpora.generate_text(rng, n_words) for n_words in (30, 120, 100)
    )
    texts = [
        f"{banner} {corpora.generate_text(rng, rng.randint(1, 60))}" for _ in range(40)
    ]
    texts += [
        corpora.replace_random_words(rng, base_text, rng.randint(0, 4))
        for _ in range(60)
    ]
    for _ in range(15):
        texts.append(mutated_text := corpora.replace_random_words(rng, mutated_text, 2))
    long_text = corpora.generate_text(rng, 60_000)
    texts += [
        long_text,
        corpora.replace_random_words(rng, long_text, 500),
        base_text.upper(),
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    # Boundary cases: sharing 3 of 4 shingles exactly meets the 0.75 threshold; 2 of 3 is below it.
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        "x " * 50,
        "x x x x x",
        "x x x x",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    ("session", "percent", "block_size"),
    [("spark", 50, 256), ("spark_at_scale", 75, 7)],
)
def test_clusters_match_brute_force(request, session, percent, block_size, count_links):
    texts = generate_mixed_texts()
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    expected = corpora.reference_clusters(range(len(texts)), edges)
    df = corpora.documents(request.getfixturevalue(session), texts)

    clusters_df = cluster_by_jaccard(
        df, percent / 100, count_links=count_links, block_size=block_size
    )

    field_slice = slice(0 if count_links else 1, None)
    assert collect_sorted(clusters_df) == [
        (doc_id, len(shingle_sets[doc_id]), *expected[doc_id][field_slice])
        for doc_id in expected
    ]


def test_large_near_duplicate_cluster_skips_block_pair_search(spark, monkeypatch):
    def fail_on_search(members, ratio):
        raise AssertionError("two blocks were paired")

    base_text = corpora.generate_text(random.Random(5), 200)
    monkeypatch.setattr(jaccard, "_search", fail_on_search)
    df = corpora.documents(spark, [f"{base_text} copy{i}" for i in range(1500)])

    assert collect_sorted(cluster_by_jaccard(df).groupBy("component_id").count()) == [
        (0, 1500)
    ]


def test_keeps_one_row_per_cluster_and_id_and_preserves_columns(spark):
    rows = [(None, "a"), (1, "same"), (1, "same"), (2, "SAME"), (3, "a"), (3, "b")]
    rows += [(4, None), (5, None)]

    deduplicated_df = drop_near_duplicates(
        corpora.with_colliding_columns(corpora.rows_of(spark, rows))
    )

    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (1, "same"),
        (3, "b"),
        (4, None),
        (5, None),
    ]
    corpora.assert_colliding_columns_preserved(deduplicated_df)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(corpora.documents(spark, []), 0)


def test_shingles_depend_on_word_order_and_not_on_adjacent_rows():
    original, swapped, reformatted = compute_shingle_sets(
        pa.array(["a b", "b a", " A\tb\n"]), 5
    )
    assert original.tolist() == reformatted.tolist() != swapped.tolist()


def test_skewed_shingle_is_distributed_across_buckets():
    batches = [
        pa.record_batch(
            {"doc_id": np.arange(start, start + 50), "text": ["one hot line"] * 50}
        )
        for start in range(0, 2000, 50)
    ]
    bucket_sizes = Counter()
    for batch in _bucket_postings(batches, width=5, buckets=16):
        for row in batch.to_pylist():
            bucket_sizes[row["bucket"]] += len(row["shingles"])

    assert bucket_sizes.total() == 2000 and max(bucket_sizes.values()) <= 400


@pytest.mark.parametrize("seed", range(20))
def test_merge_skip_matches_brute_force_counts(seed):
    rng = random.Random(seed)
    posting_lists = [
        sorted(rng.sample(range(40), rng.randint(0, 25)))
        for _ in range(rng.randint(1, 9))
    ]
    weights = [rng.randint(1, 4) for _ in posting_lists]
    min_count = rng.randint(1, sum(weights))
    counts = Counter(
        value
        for postings, weight in zip(posting_lists, weights)
        for value in postings * weight
    )

    assert merge_skip(posting_lists, weights, min_count) == {
        v: n for v, n in counts.items() if n >= min_count
    }


@pytest.mark.parametrize("seed", range(20))
def test_index_search_matches_set_intersection(seed):
    rng = np.random.default_rng(seed)
    query, *indexed_sets = (
        rng.choice(60, rng.integers(1, 55), replace=False) for _ in range(30)
    )
    min_overlaps = rng.integers(1 + seed, 25, len(indexed_sets))
    candidate_mask = rng.random(len(indexed_sets)) < 0.8
    overlaps = np.array(
        [len(np.intersect1d(query, members)) for members in indexed_sets]
    )

    matches = InvertedIndex(indexed_sets).search(query, min_overlaps, candidate_mask)

    assert (
        matches.tolist()
        == np.flatnonzero(candidate_mask & (overlaps >= min_overlaps)).tolist()
    )


@pytest.mark.parametrize(("buckets", "tasks"), [(8, 8), (11, 11), (24, 8)])
def test_postings_are_balanced_across_partitions(spark, buckets, tasks):
    duplicates_df = spark.range(4000).selectExpr(
        "id AS doc_id", "concat('word', id div 2) AS text"
    )

    shared_df = find_shared_shingles(duplicates_df, 5, buckets).selectExpr(
        "spark_partition_id() AS task"
    )

    partition_sizes = [size for _, size in shared_df.groupBy("task").count().collect()]
    assert (len(partition_sizes), sum(partition_sizes)) == (tasks, 4000)
    assert max(partition_sizes) < 1.1 * min(partition_sizes)
