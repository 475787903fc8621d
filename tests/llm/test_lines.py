"""Tests for line deduplication across batch counts and for line index persistence."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sponsorlens.llm.line_index import LineIndex
from sponsorlens.llm.lines import (
    drop_repeated_lines,
    hash_lines,
    drop_indexed_duplicates,
)
from sponsorlens.sources.versions import CommitLog
from tests.builders import collect_sorted
from tests.llm import corpora


def reference_line_deduplication(
    texts: list[str | None],
) -> list[tuple[int, str, int, int]]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    documents = [(text or "").split("\n") for text in texts]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(documents):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    result = []
    for doc_id, lines in enumerate(documents):
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("spark_at_scale", 7)])
def test_line_deduplication_matches_reference(request, session, batches):
    rng = random.Random(2)
    common_lines = [corpora.generate_text(rng, 12) for _ in range(25)]
    common_lines += ["é" * 39, "🎉" * 40, "É" * 40, "é" * 40, ""]

    def generate_line() -> str:
        text = (
            rng.choice(common_lines)
            if rng.random() < 0.5
            else corpora.generate_text(rng, 10)
        )
        return rng.choice(["{}", "{}", " \t{}\v\f\r", " {}"]).format(
            rng.choice([text, text, text.title()])
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12))) for _ in range(90)
    ]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "\n".join([common_lines[0], "z" * 50] * 30_000),
        common_lines[0],
    ]
    texts += ["4" * 40] * 4 + ["5" * 40 + "\n" + "5" * 40] * 5
    df = corpora.documents(request.getfixturevalue(session), texts)

    assert collect_sorted(
        drop_repeated_lines(df, batches=batches)
    ) == reference_line_deduplication(texts)


def test_treats_duplicate_ids_as_one_document_and_preserves_columns(spark):
    rows = [
        (1, "again"),
        (1, "again"),
        (None, "again"),
        (2, "both\nown"),
        (3, "both"),
        (4, None),
    ]
    df = corpora.with_colliding_columns(
        corpora.rows_of(spark, rows).selectExpr("*", "0 N_LINES")
    )

    deduplicated_df = drop_repeated_lines(df, min_chars=1, min_documents=2, batches=2)

    assert collect_sorted(deduplicated_df.select("doc_id", "text", "n_lines")) == [
        (1, "again", 1),
        (2, "own", 2),
        (3, "both", 1),
        (4, "", 1),
    ]
    corpora.assert_colliding_columns_preserved(deduplicated_df)


def test_index_compacts_by_level_and_deduplicates_later_batches(spark, tmp_path):
    run_counts = []
    for doc_id in range(4):
        index = LineIndex(spark, str(tmp_path), runs_per_level=2, buckets=2)
        batch_df = corpora.rows_of(spark, [(doc_id, f"footer\nline {doc_id}")])
        index.add(hash_lines(batch_df, 1))
        run_counts.append([len(level) for level in index.levels])

    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]
    entries_df = index.entries().select("n_documents", "keeper")
    assert collect_sorted(entries_df) == [(1, 0), (1, 1), (1, 2), (1, 3), (4, 0)]
    assert (
        drop_indexed_duplicates(batch_df, hash_lines(batch_df, 1), index, 2)
        .first()
        .text
        == "line 3"
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_failed_commit_leaves_index_unchanged(spark, tmp_path):
    def fail_commit(*args):
        raise RuntimeError("stopped")

    index = LineIndex(spark, str(tmp_path), runs_per_level=2, buckets=2)
    first_batch_df, second_batch_df = (
        hash_lines(corpora.rows_of(spark, [(n, "footer")]), 1) for n in (1, 2)
    )
    index.add(first_batch_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(CommitLog, "write", fail_commit)
        index.add(second_batch_df)
    assert (index.batches, index.entries().first().n_documents) == (1, 1)

    index.add(second_batch_df)
    assert (index.batches, index.entries().first().n_documents) == (2, 2)


def test_sort_merge_join_does_not_shuffle_index_runs(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path))
    lines_df = spark.range(9).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS line_hash"
    )
    index.add(lines_df.filter("doc_id < 3"))
    index.add(lines_df.filter("doc_id BETWEEN 3 AND 5"))

    index.unseen(lines_df).explain()

    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "LeftAnti", "Exchange")
    ] == [2, 2, 1]
    assert index.unseen(lines_df).count() == 3
