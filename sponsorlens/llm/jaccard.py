"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are deduplicated. Shingles that occur once are dropped, as
   are documents with too few remaining shingles to reach the threshold with any other document.
2. Prefix filtering: two similar sets must share one of their rarest shingles. Each prefix shingle
   maps to a shard keyed by the smallest ``doc_id`` that contains it, so near duplicates are
   compared in a few shards rather than hundreds.
3. Large shards are split into blocks. Each task takes two blocks, indexes one and probes it with
   every set of the other using DivideSkip. A pair is counted only in the first shard they share.
4. Unless link counts are requested, each block of a large shard is first flood-filled from a pivot.
   The documents reached belong to one cluster and are not compared with each other again, so the
   cost of a very large group of near duplicates is linear in its size.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sponsorlens.llm.divide_skip import InvertedIndex
from sponsorlens.llm.frames import (
    deduplicate_by_key,
    unnest_columns,
    workspace,
    nest_columns,
)
from sponsorlens.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    select_representatives,
    assign_components,
)
from sponsorlens.llm.shingles import summarize_shingle_sets, find_shared_shingles
from sponsorlens.operators.joins import lookup_join, get_shuffle_partitions
from sponsorlens.sources.scratch import Materializer, materialize

# Average number of postings per Python UDF call. Does not affect the result.
POSTINGS_PER_GROUP = 2_000_000

_BLOCK_PAIR_KEYS = ("shard", "first_block", "last_block")


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = False,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. Two documents are linked if their
    sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the smallest id in the connected component. ``count_links`` adds
    ``n_links``, at a cost quadratic in the size of a near-duplicate group. ``block_size`` only
    controls the amount of work per task.

    A text shorter than ``width`` words has one shingle. A null or blank text has no shingles and no
    links. Rows with a null id are dropped; for duplicate ids, the greatest text is used.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    spark = documents.sparkSession
    ratio = Fraction(threshold).limit_denominator(10**6)
    typed = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    texts = deduplicate_by_key(typed, "doc_id", "text")

    with workspace(spark) as store:
        summaries = store(summarize_shingle_sets(texts, width))
        representatives = store(select_representatives(summaries, "doc_id"))
        n_postings = summaries.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
        n_buckets = max(
            get_shuffle_partitions(spark), math.ceil(n_postings / POSTINGS_PER_GROUP)
        )

        candidates = store(
            find_shared_shingles(texts, width, n_buckets)
            .join(summaries.select("doc_id", "n_shingles").hint("merge"), "doc_id")
            .filter(F.size("shingles") >= _min_overlap(ratio))
            .join(
                representatives.selectExpr("node AS doc_id", "copies").hint("merge"),
                "doc_id",
            )
        )
        link_counts = store(
            _find_links(candidates, ratio, count_links, block_size, store)
        )
        clusters = assign_components(
            summaries, "doc_id", representatives, link_counts, store
        )
        return materialize(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``cluster_by_jaccard`` cluster."""
    deduplicated = deduplicate_by_key(documents, "doc_id", "text")
    clusters = cluster_by_jaccard(deduplicated, threshold, width)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    return unnest_columns(
        nest_columns(deduplicated, "doc_id").join(
            duplicate_ids.hint("merge"), "doc_id", "anti"
        )
    )


def _find_links(
    candidates: DataFrame,
    ratio: Fraction,
    count_links: bool,
    block_size: int,
    store: Materializer,
) -> DataFrame:
    """Return ``LINK_COUNT_SCHEMA`` rows. Without ``count_links``, only connectivity is accurate."""
    members = store(
        _assign_shards(candidates, ratio, store).withColumn("is_settled", F.lit(False))
    )
    with_blocks = store(_assign_blocks(members, block_size, store))
    large_shards = with_blocks.filter("blocks > 1")
    if count_links or large_shards.isEmpty():
        return _search_block_pairs(with_blocks, candidates, ratio)

    pivot_connected = store(
        _find_pivot_connected_members(large_shards, candidates, ratio)
    )
    flagged = members.join(pivot_connected.hint("merge"), ["shard", "doc_id"], "left")
    flagged = store(flagged.withColumn("is_settled", F.col("pivot").isNotNull()))
    remaining_links = _search_block_pairs(
        _assign_blocks(flagged, block_size, store), candidates, ratio
    )
    return remaining_links.union(pivot_connected.select("doc_id", "pivot", F.lit(1)))


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum overlap a set needs to reach the threshold with a set of any size."""
    numerator, denominator = ratio.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _assign_shards(
    candidates: DataFrame, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Assign each document to the shards of its rarest shingles, one of which any match shares."""
    postings = candidates.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("shard")
    )
    sort_key = F.struct("holders", "shard")
    ranked = (
        lookup_join(
            postings,
            store(shingle_stats.filter("holders > 1")),
            "shingle",
            row_id="doc_id",
        )
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(sort_key))["shard"].alias("rarest_first"))
    )
    prefix_length = F.greatest(
        F.size("rarest_first") - _min_overlap(ratio) + 1, F.lit(0)
    )
    shards = F.array_distinct(F.slice("rarest_first", 1, prefix_length.cast("int")))
    shared_fraction = (F.size("rarest_first") / F.col("n_shingles")).alias(
        "shared_share"
    )
    assignments = ranked.select(
        "doc_id", "n_shingles", shared_fraction, shards.alias("shards")
    )
    return assignments.withColumn("shard", F.explode("shards"))


def _assign_blocks(
    members: DataFrame, block_size: int, store: Materializer
) -> DataFrame:
    """Hash-partition each shard into ``blocks``. The first ``open_blocks`` hold unsettled rows."""
    block_fraction = F.greatest(
        F.lit(1 / block_size), F.col("n_shingles") * 2 / POSTINGS_PER_GROUP
    )
    n_open, n_settled = (
        F.ceil(
            F.sum(
                F.when(F.col("is_settled") == is_settled, block_fraction).otherwise(0)
            )
        )
        for is_settled in (False, True)
    )
    block_counts = members.groupBy("shard").agg(
        n_open.alias("open_blocks"), (n_open + n_settled).alias("blocks")
    )
    block_expr = """IF(is_settled, open_blocks + pmod(xxhash64(doc_id), blocks - open_blocks),
                  pmod(xxhash64(doc_id), open_blocks))"""
    return (
        lookup_join(
            members,
            store(block_counts.filter("blocks > 1")),
            "shard",
            "left",
            row_id="doc_id",
        )
        .fillna(1, ["open_blocks", "blocks"])
        .withColumn("block", F.expr(block_expr))
    )


def _find_pivot_connected_members(
    members: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the members connected to their shard's pivot by links within their own block.

    The pivot is the member with the highest fraction of shared shingles.
    """
    pivot_id = F.max_by("doc_id", F.struct("shared_share", F.xxhash64("doc_id")))
    pivots = (
        members.groupBy("shard", "blocks")
        .agg(pivot_id.alias("doc_id"))
        .selectExpr(
            "shard",
            "explode(sequence(0L, blocks - 1)) block",
            "doc_id",
            "true is_pivot",
        )
    )
    with_pivots = pivots.union(members.selectExpr("shard", "block", "doc_id", "false"))
    return _group_with_shingle_sets(
        with_pivots, candidates, "shard", "block"
    ).applyInArrow(
        lambda block: _flood_fill_from_pivot(block, ratio),
        "shard bigint, doc_id bigint, pivot bigint",
    )


def _search_block_pairs(
    members: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Search every pair of blocks in a shard, skipping pairs where both blocks are settled."""
    block_pairs = (
        members.filter("open_blocks > 0")
        .selectExpr(
            "*",
            "explode(sequence(0L, IF(is_settled, open_blocks, blocks) - 1)) AS other",
        )
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("last_block", F.greatest("block", "other"))
        .select("doc_id", "shards", "block", *_BLOCK_PAIR_KEYS)
    )
    grouped = _group_with_shingle_sets(block_pairs, candidates, *_BLOCK_PAIR_KEYS)
    return grouped.applyInArrow(lambda pair: _search(pair, ratio), LINK_COUNT_SCHEMA)


def _group_with_shingle_sets(
    rows: DataFrame, candidates: DataFrame, *keys: str
) -> GroupedData:
    """Join the rows to their shingle sets and group them by ``keys``.

    The search is CPU-heavy for its input size, so the partition count is set explicitly to keep
    Spark from coalescing small partitions.
    """
    with_sets = rows.join(candidates.hint("merge"), "doc_id")
    return with_sets.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).groupBy(*keys)


def _flood_fill_from_pivot(block: pa.Table, ratio: Fraction) -> pa.Table:
    """Return the documents in a block that are transitively linked to the pivot."""
    ids, sizes, shingle_sets, is_pivot = (
        block[name].to_numpy()
        for name in ("doc_id", "n_shingles", "shingles", "is_pivot")
    )
    index = InvertedIndex(shingle_sets)
    unvisited = ~is_pivot
    stack = [is_pivot.argmax()]
    while stack:
        query = stack.pop()
        matches = index.search(
            shingle_sets[query], _required_overlaps(sizes, query, ratio), unvisited
        )
        unvisited[matches] = False
        stack.extend(matches)
    pivots = np.repeat(ids[is_pivot], len(ids))
    return pa.table({"shard": block["shard"], "doc_id": ids, "pivot": pivots}).filter(
        ~unvisited
    )


def _search(members: pa.Table, ratio: Fraction) -> pa.Table:
    """Index the first block's shingle sets and probe the index with each set of the last block."""
    members = members.sort_by("block").combine_chunks()
    shard, first_block, last_block = (
        members[key][0].as_py() for key in _BLOCK_PAIR_KEYS
    )
    blocks = members["block"].to_numpy()
    sizes = members["n_shingles"].to_numpy()
    counter = LinkCounter(members["doc_id"].to_numpy(), members["copies"].to_numpy())
    n_indexed = int((blocks == first_block).sum())
    if not n_indexed or len(members) == 1:
        return counter.table()

    shingle_sets = members["shingles"].to_numpy()
    index = InvertedIndex(shingle_sets[:n_indexed])
    shard_ids = pc.list_flatten(members["shards"]).to_numpy()
    row_indices = pc.list_parent_indices(members["shards"]).to_numpy()[
        shard_ids < shard
    ]
    shard_ids = shard_ids[shard_ids < shard]

    for query in np.flatnonzero(blocks == last_block):
        min_overlaps = _required_overlaps(sizes, query, ratio)
        eligible = min_overlaps <= np.minimum(sizes, sizes[query])
        eligible[query:] = False
        eligible[row_indices[np.isin(shard_ids, shard_ids[row_indices == query])]] = (
            False
        )
        counter.add(
            query,
            index.search(
                shingle_sets[query], min_overlaps[:n_indexed], eligible[:n_indexed]
            ),
        )
    return counter.table()


def _required_overlaps(sizes: np.ndarray, query: int, ratio: Fraction) -> np.ndarray:
    """Return the overlap the query needs to reach the threshold with a set of each size."""
    numerator, denominator = ratio.as_integer_ratio()
    return -(-(sizes[query] + sizes) * numerator // (numerator + denominator))
