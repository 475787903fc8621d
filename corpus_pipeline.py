"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlens.llm.frames import (
    ROW_STRUCT_COLUMN,
    read_table,
    unnest_columns,
    workspace,
    nest_columns,
)
from sponsorlens.llm.jaccard import drop_near_duplicates
from sponsorlens.llm.lines import drop_repeated_lines
from sponsorlens.llm.mixing import apply_mix, compute_document_sizes, plan_mix
from sponsorlens.llm.queries import (
    compute_piece_placements,
    build_token_sequences,
    build_toxicity_model,
)
from sponsorlens.llm.toxicity import score_toxicity
from sponsorlens.sources.scratch import Materializer, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a toxicity model trained on the labels in ``sf_dir``.

    Documents with blank text are kept.
    """
    scored = score_toxicity(
        nest_columns(docs, "text"), build_toxicity_model(spark, sf_dir)
    )
    return unnest_columns(scored.filter("NOT rejected"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that appear in at least five documents and recompute ``n_chars``.

    Returns one row per non-null ID. Text that is null or fully removed becomes an empty string.
    """
    nested = nest_columns(docs, "doc_id", "text").withColumn(
        ROW_STRUCT_COLUMN, F.col(ROW_STRUCT_COLUMN).withField("text", F.lit(""))
    )
    deduplicated = drop_repeated_lines(nested)
    return unnest_columns(
        deduplicated, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Blank texts are never clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Duplicates keep their ``doc_id``."""
    plan = plan_mix(materialize(compute_document_sizes(docs)))
    return unnest_columns(apply_mix(nest_columns(docs, "doc_id", "source"), plan))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and blank texts, into 2048-token sequences."""
    return compute_piece_placements(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    _, final_stage = STAGES[-1]
    with workspace(spark) as materializer:
        return materialize(
            final_stage(spark, _prepare_documents(spark, sf_dir, materializer), sf_dir)
        )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline like ``run``, but return one row per sequence with its tokens."""
    with workspace(spark) as materializer:
        return materialize(
            build_token_sequences(_prepare_documents(spark, sf_dir, materializer))
        )


def _prepare_documents(
    spark: SparkSession, sf_dir: str, materializer: Materializer
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materializer(stage(spark, docs, sf_dir))
    return docs
