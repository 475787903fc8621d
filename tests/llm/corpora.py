"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlens.operators.tables import create_summary_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row",
    "key",
    "digest",
    "count",
    "rank",
    "slice",
    "position",
    "dropped",
    "facts",
    "rate",
    "seed",
    "layer",
    "block",
    "shard",
    "cell",
    "notice",
    "inherited",
    "original",
    "keeper",
    "copies",
    "size",
    "file",
    "directory",
    "own",
    "payload",
    "node",
    "_slice",
    "_slices",
    "a.b",
)

EDGE_CASE_TEXTS = (None, "", " \t\n\v\f\r", "one", "ÉCOLE İ ß 星雲 🎉", "a\0b c d e")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of texts with sequential IDs starting at 0."""
    return rows_of(spark, enumerate(texts))


def rows_of(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and ``extra_ddl`` columns."""
    return create_summary_df(
        spark, rows, f"doc_id bigint, text string{extra_ddl}"
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMN_NAMES``, using its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text in which about a quarter of the words are English stop words."""
    return " ".join(
        (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.25
            else "".join(
                rng.choices(["ka", "lo", "mi", "ren", "tu", "vas", "zo", "pel"], k=3)
            )
        )
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_clusters(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the minimum ID in its connected component."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids: dict[int, int] = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in neighbors}
