"""Tests for corpus queries: parity with reference SQL, empty inputs and source mix output."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from sponsorlens.crosscheck import statements
from sponsorlens.llm import queries
from tests.comparison import assert_same_table

QUERIES_WITH_SQL = [
    queries.near_duplicate_documents,
    queries.repeated_lines,
    queries.archived_pages,
]
QUERIES_WITHOUT_SQL = [
    queries.page_texts,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.source_mix,
    queries.near_duplicate_embeddings,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                str(Path(medium_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(statements()[query.__name__]).to_arrow_table()

    assert_same_table(query(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_source_mix_reports_every_document(spark, medium_dir):
    documents = pq.read_table(Path(medium_dir, "documents.parquet")).to_pylist()
    sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for row in documents
    }

    rows = queries.source_mix(spark, medium_dir).collect()

    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.01
    )
