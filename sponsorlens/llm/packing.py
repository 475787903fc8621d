"""Pack document pieces into as few training sequences as possible.

A single packing plan is computed for the whole corpus from the histogram of piece lengths. The plan
has exactly one slot per piece, so the n-th piece of each length maps to the n-th slot of that
length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorlens.llm.frames import ROW_STRUCT_COLUMN, unnest_columns, nest_columns
from sponsorlens.llm.layouts import PackingLayout, plan_layouts
from sponsorlens.operators.joins import get_shuffle_partitions
from sponsorlens.operators.tables import create_summary_df
from sponsorlens.sources.scratch import materialize

_SLOT_RANGE_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "first_sequence bigint, first_offset bigint, per_sequence bigint"
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` (see ``tokenize_into_pieces``).

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get
    their own slot. Rows with a null or zero length are dropped. Raises ``ValueError`` if any length
    exceeds ``capacity``.
    """
    length = F.col("length").cast("bigint")
    nested_pieces = materialize(
        nest_columns(pieces, length.alias("length")).filter("length > 0")
    )
    capped_length = F.least("length", F.lit(capacity + 1))
    length_counts = dict(nested_pieces.groupBy(capped_length).count().collect())
    if capacity + 1 in length_counts:
        raise ValueError(
            f"{length_counts[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    layouts = plan_layouts(length_counts, capacity)
    slot_ranges = create_summary_df(
        pieces.sparkSession, _iter_slot_ranges(layouts), _SLOT_RANGE_SCHEMA
    )
    assigned = (
        _rank_within_length(nested_pieces, length_counts)
        .join(F.broadcast(slot_ranges), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return unnest_columns(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slot_ranges(layouts: Iterable[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_RANGE_SCHEMA`` row for each piece length in each layout."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, group in groupby(layout.lengths):
            per_sequence = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * layout.sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, offset, per_sequence
            offset += per_sequence * length
        first_sequence += layout.sequences


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Rank the pieces of each length from 0, hashing frequent lengths into slices to avoid skew.

    Both broadcast tables are bounded by one row per length plus 16 rows per shuffle partition.
    """
    spark = pieces.sparkSession
    rows_per_slice = max(
        1.0, sum(length_counts.values()) / (16 * get_shuffle_partitions(spark))
    )
    slice_counts = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in length_counts.items()
    ]
    sliced = (
        pieces.join(
            F.broadcast(
                create_summary_df(spark, slice_counts, "length long, slices int")
            ),
            "length",
        )
        .withColumn("position", F.xxhash64(F.col(ROW_STRUCT_COLUMN).cast("string")))
        .withColumn("slice", F.pmod("position", "slices"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .select("length", "slice", (running_count - F.col("count")).alias("before"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("position")
    )
    return sliced.join(F.broadcast(slice_offsets), ["length", "slice"]).select(
        ROW_STRUCT_COLUMN, "length", (F.col("before") + rank_in_slice - 1).alias("rank")
    )
