"""Toxicity scoring with a classifier chain trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.llm.arrays import CHUNK_BYTES, iter_chunk_slices, iter_text_chunks
from sponsorlens.llm.chains import LinearModel, fit_chain, predict_chain
from sponsorlens.llm.frames import workspace
from sponsorlens.llm.terms import SparseMatrix, compute_term_frequencies
from sponsorlens.operators.joins import get_shuffle_partitions


class ToxicityModel(NamedTuple):
    """The selected vocabulary and one linear model per category, in chain order."""

    categories: tuple[str, ...]
    vocabulary: list[str]
    chain: list[LinearModel]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text. Null or blank texts score 0."""
        vocabulary = pa.array(self.vocabulary, pa.string())
        probabilities = np.zeros((len(texts), len(self.chain)))
        for chunk_slice in iter_chunk_slices(texts):
            features, _ = compute_term_frequencies(texts[chunk_slice], vocabulary)
            probabilities[chunk_slice] = predict_chain(self.chain, features)
        is_blank = pc.or_(pc.ascii_is_space(texts), pc.equal(texts, "")).fill_null(True)
        probabilities[is_blank.to_numpy(zero_copy_only=False)] = 0
        return probabilities


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    terms_per_category: int = 500,
    num_folds: int = 3,
) -> ToxicityModel:
    """Fit a classifier chain over ``categories`` (0/1 columns of ``labels``), in the given order.

    At most ``max_examples`` labelled documents are sampled by a hash of ``doc_id``. Feature
    selection runs in Spark on their full texts. Only the selected terms' frequencies are collected,
    so driver memory is bounded by ``max_examples`` and ``terms_per_category``.

    Null labels are treated as unknown, and labels without a document are ignored. Documents are
    deduplicated by id, keeping the maximum text. Conflicting labels for the same id or text resolve
    to positive. A category with no positive examples always scores 0.
    """
    spark = documents.sparkSession
    label_cols = [(F.col(name).cast("int") != 0).cast("double") for name in categories]
    indexed_labels = labels.select(
        "doc_id", *(col.alias(f"label_{i}") for i, col in enumerate(label_cols))
    )
    max_label_aggs = [F.max(name).alias(name) for name in indexed_labels.columns[1:]]

    with workspace(spark) as store:
        labels_by_doc = indexed_labels.groupBy("doc_id").agg(*max_label_aggs)
        sampled_labels = labels_by_doc.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        examples = store(
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"), *max_label_aggs)
            .groupBy("text")
            .agg(*max_label_aggs)
            .repartition(get_shuffle_partitions(spark), F.xxhash64("text"))
        )
        scores = store(_compute_term_scores(examples, len(categories)))
        vocabulary = set()
        for i in range(len(categories)):
            ranked_terms = scores.filter(F.col("category") == i).orderBy(
                F.desc("score"), "term"
            )
            vocabulary.update(row.term for row in ranked_terms.take(terms_per_category))
        terms = sorted(vocabulary)
        rows = _build_feature_rows(examples, terms).toArrow().sort_by("position")

    features = SparseMatrix(
        pc.list_parent_indices(rows["columns"]).to_numpy(),
        pc.list_flatten(rows["columns"]).to_numpy().astype(np.intp),
        pc.list_flatten(rows["values"]).to_numpy(),
        (len(rows), len(terms)),
    )
    targets = np.column_stack(
        [rows[name].to_numpy() for name in indexed_labels.columns[1:]]
    )
    chain = fit_chain(features, targets, np.arange(len(rows)) % num_folds)
    return ToxicityModel(tuple(categories), terms, chain)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_probability`` column for each category and a ``rejected`` flag.

    A document is rejected if the probability of the chain's last category is at least
    ``threshold``. Rows are scored independently on their full text, without a shuffle. Null or
    blank texts score 0.
    """

    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        matrix = model.predict(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    scores = predict_probabilities(F.col("text").cast("string"))
    score_cols = {
        f"{name}_probability": scores[i] for i, name in enumerate(model.categories)
    }
    return documents.withColumns(
        score_cols | {"rejected": scores[len(score_cols) - 1] >= threshold}
    )


def _compute_term_scores(examples: DataFrame, num_categories: int) -> DataFrame:
    """Score each ``term`` by its association with the positive class of each ``category``.

    The ``score`` is the signed square root of the chi-squared statistic of the term's summed
    frequencies. Only positive scores are returned.
    """

    def sum_term_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use smaller chunks: counting every term takes several times the memory of scoring.
        for chunk in iter_text_chunks(batches, CHUNK_BYTES // 4):
            features, terms = compute_term_frequencies(chunk["text"])
            partial_sums = {
                f"{class_name}_{i}": features.transposed_times(
                    chunk[f"label_{i}"].to_numpy(zero_copy_only=False) == label
                ).astype(np.float32)
                for i in range(num_categories)
                for class_name, label in (("positive", 1), ("negative", 0))
            }
            yield pa.record_batch({"term": terms, **partial_sums})

    sum_cols = [
        f"{class_name}_{i}"
        for i in range(num_categories)
        for class_name in ("positive", "negative")
    ]
    term_totals = (
        examples.mapInArrow(
            sum_term_frequencies,
            ", ".join(["term string", *(f"{name} float" for name in sum_cols)]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    positive_rates = examples.agg(
        *(F.avg(f"label_{i}") for i in range(num_categories))
    ).first()
    score_cols = []
    for i, positive_rate in enumerate(positive_rates):
        positive = F.col(f"positive_{i}")
        negative = F.col(f"negative_{i}")
        residual = positive - (positive + negative) * (positive_rate or 0.0)
        score_cols.append(
            F.round(F.try_divide(residual, F.sqrt(positive + negative)), 4)
        )
    term_scores = term_totals.select(
        "term", F.posexplode(F.array(*score_cols)).alias("category", "score")
    )
    return term_scores.filter("score > 0")


def _build_feature_rows(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``text`` with sparse ``columns`` and ``values`` and a ``position`` sort key."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(terms, pa.string())
        for chunk in iter_text_chunks(batches):
            features, _ = compute_term_frequencies(chunk["text"], vocabulary)
            offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            columns = pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            )
            values = pa.ListArray.from_arrays(
                offsets, features.values.astype(np.float32)
            )
            passthrough = chunk.drop_columns(["text"])
            yield passthrough.append_column("columns", columns).append_column(
                "values", values
            )

    with_position = examples.withColumn("position", F.xxhash64("text"))
    passthrough_ddl = with_position.drop("text").schema.toDDL()
    return with_position.mapInArrow(
        featurize, f"{passthrough_ddl}, columns array<int>, values array<float>"
    )
