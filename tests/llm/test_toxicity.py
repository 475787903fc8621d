"""Tests for the toxicity classifier chain, evaluated on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sponsorlens.llm.chains import fit_chain, predict_out_of_fold, predict_chain
from sponsorlens.llm.frames import read_table
from sponsorlens.llm.terms import SparseMatrix, compute_term_frequencies
from sponsorlens.llm.toxicity import score_toxicity, train_toxicity
from sponsorlens.operators.tables import create_summary_df
from tests.builders import collect_sorted
from tests.llm import corpora

# Synthetic placeholders for offensive words.
INSULTS = ["grobnik", "snarfle", "blorp"]
THREATS = ["smitexa", "zapwick", "thwomp"]
CATEGORIES = ["insult", "threat", "toxic"]


def to_sparse_rows(dense: np.ndarray) -> SparseMatrix:
    rows, columns = np.nonzero(dense)
    return SparseMatrix(rows, columns, dense[rows, columns].astype(float), dense.shape)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(900):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.15
        words = corpora.generate_text(rng, rng.randint(20, 150)).split()
        words += rng.choices(INSULTS, k=3 * has_insult) + rng.choices(
            THREATS, k=3 * has_threat
        )
        rng.shuffle(words)
        rows.append(
            (
                doc_id,
                " ".join(words),
                int(has_insult),
                int(has_threat),
                int(has_insult or has_threat),
            )
        )
    return corpora.rows_of(spark, rows, ", insult int, threat int, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(
        labelled, labelled.filter("doc_id < 600"), CATEGORIES, max_examples=500
    )


def test_held_out_accuracy_per_category(labelled, model):
    rows = score_toxicity(labelled.filter("doc_id >= 600"), model).collect()
    for category in CATEGORIES:
        assert (
            np.mean(
                [
                    (row[f"{category}_probability"] >= 0.5) == row[category]
                    for row in rows
                ]
            )
            >= 0.99
        )
    assert all(row.rejected == (row.toxic_probability >= 0.5) for row in rows)


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_dir):
    documents_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_toxicity(
        documents_df, labels_df.filter("doc_id % 4 > 0"), ["quality", "toxic"]
    )

    held_out_df = score_toxicity(
        documents_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), trained_model
    )

    predictions_df = held_out_df.selectExpr("toxic", "int(rejected) AS rejected")
    rejection_rates = dict(predictions_df.groupBy("toxic").avg("rejected").collect())
    assert rejection_rates[1] >= 0.7 and rejection_rates[0] <= 0.02


def test_scores_each_edge_case_row_on_full_text(spark, model):
    long_text = corpora.generate_text(random.Random(1), 20_000)
    rows = [(None, "GROBNIK, blorp!"), (1, None), (1, None), (2, " \n"), (3, long_text)]
    rows.append((4, long_text + " thwomp zapwick" * 200))
    df = corpora.rows_of(spark, rows).selectExpr("*", "1 AS rejected")
    df = corpora.with_colliding_columns(df)

    scored_df = score_toxicity(df, model)

    expected = [(None, True), (1, False), (1, False), (2, False), (3, False), (4, True)]
    assert collect_sorted(scored_df.select("doc_id", "rejected")) == expected
    assert scored_df.filter("doc_id IN (1, 2) AND toxic_probability = 0").count() == 3
    corpora.assert_colliding_columns_preserved(scored_df)


def test_rejects_no_documents_without_positive_labels(spark):
    documents_df = corpora.documents(spark, corpora.EDGE_CASE_TEXTS)
    labels_df = create_summary_df(
        spark, [(0, 0), (3, None), (99, 1), (None, 1)], "doc_id long, toxic int"
    )
    scored_df = score_toxicity(
        documents_df, train_toxicity(documents_df, labels_df, ["toxic"])
    )
    assert {(row.toxic_probability, row.rejected) for row in scored_df.collect()} == {
        (0, False)
    }


def test_classifier_chain_learns_xor_unlike_single_linear_model():
    features = np.random.default_rng(0).random((400, 2)) < 0.5
    and_labels = features.all(axis=1)
    xor_labels = features.sum(axis=1) == 1

    def compute_accuracy(*label_columns: np.ndarray) -> float:
        labels = np.column_stack(label_columns).astype(float)
        chain = fit_chain(to_sparse_rows(features), labels, np.arange(400) % 3)
        return np.mean(
            (predict_chain(chain, to_sparse_rows(features))[:, -1] >= 0.5) == xor_labels
        )

    assert (
        compute_accuracy(xor_labels) < 0.85
        and compute_accuracy(and_labels, xor_labels) == 1
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    targets = (np.random.default_rng(0).random(200) < 0.5).astype(float)
    probabilities = predict_out_of_fold(
        to_sparse_rows(np.eye(200)), targets, np.arange(200) % 4
    )
    assert np.ptp(probabilities[::4]) < 1e-9


def test_terms_include_words_punctuation_and_prefixes():
    features, terms = compute_term_frequencies(pa.array(["Été, été!! plums x", None]))
    counts = dict(zip(terms.take(features.columns).to_pylist(), features.values * 2))
    assert counts == {
        "été": 2,
        ",": 1,
        "!!": 1,
        "plums": 1,
        "x": 1,
        "plu …": 1,
        "plum …": 1,
    }
