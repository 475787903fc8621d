"""Queries that run the corpus operators with production settings on the tables in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlens.llm import mixing, warc
from sponsorlens.llm.embeddings import cluster_embeddings
from sponsorlens.llm.frames import read_table
from sponsorlens.llm.html_text import extract_main_text
from sponsorlens.llm.jaccard import cluster_by_jaccard
from sponsorlens.llm.lines import drop_repeated_lines
from sponsorlens.llm.packing import assemble_sequences, pack_pieces
from sponsorlens.llm.tokens import tokenize_into_pieces
from sponsorlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from sponsorlens.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in 2048-token sequences."""
    return compute_piece_placements(read_table(spark, folder, "documents"))


def compute_piece_placements(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's ids with an ``ids_crc32`` checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    pieces = tokenize_into_pieces(documents, _resolve_tokenizer_path(tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_token_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents like ``compute_piece_placements`` and return each sequence with its ids."""
    return assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(documents, _resolve_tokenizer_path(tokenizer_dir))
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return cluster_by_jaccard(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is rejected."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(texts, build_toxicity_model(spark, folder)).drop("text")


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a classifier chain on the two available labels: first spam, then toxic."""
    labels = read_table(spark, folder, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    return train_toxicity(
        read_table(spark, folder, "documents"), labels, ["spam", "toxic"]
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document at a 150% budget, with its source's target."""
    sizes = materialize(
        mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    )
    plan = mixing.plan_mix(sizes)
    sampled_sizes = (
        mixing.apply_mix(sizes, plan)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        mixing.join_source_attributes(sizes, plan)
        .join(sampled_sizes.hint("merge"), "doc_id", "left")
        .fillna({"taken": 0})
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and summarize each record read back."""
    with temporary_folder(spark) as staging_folder:
        raw_archives = warc.write_archives(
            read_table(spark, folder, "pages"), staging_folder
        )
        archives = warc.normalise_archives(raw_archives, create_scratch_folder(spark))
    response_payload = F.when(F.col("record_type") == "response", F.col("payload"))
    return warc.read_records(warc.read_index(archives)).select(
        warc.extract_page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.length(response_payload), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1(response_payload), "stated_digest").alias("payload_digest"),
        "record_type",
        warc.extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def _resolve_tokenizer_path(folder: str | None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
