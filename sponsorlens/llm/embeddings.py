"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The rest are partitioned into cells around a bounded
number of pivots, and large cells are split into blocks, each with its own cover tree. Cell pairs are
pruned by covering radius, like tree nodes; each remaining block pair is traversed within one task.

Pruning is only effective on clustered data. With uniformly distributed high-dimensional vectors,
every block pair must be traversed: task size stays bounded, but total work is quadratic in the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    VectorSet,
    build_ancestor_matrix,
    cosine_to_distance,
    find_similar_pairs,
)
from sponsorlens.llm.frames import deduplicate_by_key, workspace
from sponsorlens.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    select_representatives,
    assign_components,
)
from sponsorlens.operators.joins import get_shuffle_partitions
from sponsorlens.operators.tables import create_summary_df, union_all
from sponsorlens.sources.scratch import Materializer, materialize

# Limits the data collected and broadcast: the pivots, and at most MAX_PIVOTS ** 2 cell pairs.
MAX_PIVOTS = 1024

_IS_VALID_EMBEDDING_SQL = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


def cluster_embeddings(
    embeddings_df: DataFrame, min_cosine: float = 0.95, block_size: int = 8192
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``;
    identical vectors are always linked. ``component_id`` is the smallest ID in the connected
    component, and that vector is marked as kept. ``block_size`` only controls the work per task.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null ID are dropped, and duplicate
    IDs resolve to the row with the greatest vector.
    """
    spark = embeddings_df.sparkSession
    typed_df = embeddings_df.select(F.col("vec_id").cast("bigint"), "embedding")
    digest = F.when(
        F.expr(_IS_VALID_EMBEDDING_SQL),
        F.unhex(F.md5(F.col("embedding").cast("string"))),
    )

    with workspace(spark) as materializer:
        vectors_df = materializer(
            deduplicate_by_key(typed_df, "vec_id", "embedding").withColumn(
                "digest", digest
            )
        )
        representatives_df = materializer(select_representatives(vectors_df, "vec_id"))
        distinct_df = materializer(
            vectors_df.selectExpr(
                "vec_id AS node", "embedding", "size(embedding) AS width"
            ).join(representatives_df.select("node", "copies").hint("merge"), "node")
        )
        link_count_dfs = [
            _search(
                distinct_df.filter(F.col("width") == dim),
                vector_count,
                min_cosine,
                block_size,
                materializer,
            )
            for dim, vector_count in distinct_df.groupBy("width")
            .count()
            .filter("count > 1")
            .collect()
        ]
        link_counts_df = materializer(
            union_all(
                [create_summary_df(spark, [], LINK_COUNT_SCHEMA), *link_count_dfs]
            )
        )
        components_df = assign_components(
            vectors_df.drop("embedding"),
            "vec_id",
            representatives_df,
            link_counts_df,
            materializer,
        )
        return materialize(
            components_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _search(
    vectors_df: DataFrame,
    vector_count: int,
    min_cosine: float,
    block_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Count the links among ``vector_count`` distinct vectors of the same dimension."""
    spark = vectors_df.sparkSession
    vectors_df = vectors_df.select("node", "copies", "embedding")
    pivot_count = min(MAX_PIVOTS, math.ceil(2 * vector_count / block_size))
    sample = vectors_df.orderBy(F.xxhash64("node"), "node").limit(pivot_count).toArrow()
    pivots = VectorSet(_to_matrix(sample["embedding"]))

    assigned_df = materializer(_assign_cells(vectors_df, pivots))
    cell_stats_df = assigned_df.groupBy("cell").agg(
        F.max("distance").alias("radius"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    )
    block_ranges, neighbour_ranges = _build_cell_tables(
        cell_stats_df.toArrow(), pivots, min_cosine
    )

    block_id = F.col("first_block") + F.pmod(F.xxhash64("node"), "blocks")
    element_type = vectors_df.schema["embedding"].dataType.elementType.simpleString()
    trees_df = materializer(
        assigned_df.join(F.broadcast(spark.createDataFrame(block_ranges)), "cell")
        .withColumn("block", block_id)
        .repartition(get_shuffle_partitions(spark), "block")
        .groupBy("block")
        .applyInArrow(
            _build_tree,
            "cell bigint, block bigint, nodes array<bigint>, copies array<bigint>, "
            f"vectors array<{element_type}>, ancestors array<int>",
        )
    )
    return (
        trees_df.join(F.broadcast(spark.createDataFrame(neighbour_ranges)), "cell")
        .withColumn(
            "partner",
            F.explode(F.expr("sequence(first_block, first_block + blocks - 1)")),
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .repartition(get_shuffle_partitions(spark), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda block_pair: _count_block_pair_links(block_pair, min_cosine),
            LINK_COUNT_SCHEMA,
        )
    )


def _assign_cells(vectors_df: DataFrame, pivots: VectorSet) -> DataFrame:
    """Add each vector's nearest pivot as ``cell`` and the distance to it as ``distance``."""

    def assign_nearest_pivot(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = VectorSet(_to_matrix(batch["embedding"]))
            point_indices = np.arange(len(points))
            pivot_indices = np.arange(len(pivots))
            cell_ids, distances = points.nearest(point_indices, pivots, pivot_indices)
            with_cells = batch.append_column("cell", pa.array(cell_ids))
            yield with_cells.append_column("distance", pa.array(distances))

    return vectors_df.mapInArrow(
        assign_nearest_pivot,
        f"{vectors_df.schema.toDDL()}, cell bigint, distance double",
    )


def _build_cell_tables(
    cell_stats: pa.Table, pivots: VectorSet, min_cosine: float
) -> tuple[pa.Table, ...]:
    """Build two lookup tables: each cell's own block range, and those of cells it may link to."""
    cell_ids, radii, block_counts = (
        cell_stats[name].to_numpy() for name in ("cell", "radius", "blocks")
    )
    first_blocks = np.cumsum(block_counts) - block_counts
    min_distances = cosine_to_distance(
        pivots.cosines(cell_ids, pivots, cell_ids)
    ) - np.add.outer(radii, radii)
    is_neighbour = min_distances <= cosine_to_distance(min_cosine) + DISTANCE_TOLERANCE
    cell_idx, neighbour_idx = np.nonzero(is_neighbour | is_neighbour.T)
    return tuple(
        pa.table(
            {
                "cell": cell_ids[key_idx],
                "first_block": first_blocks[range_idx],
                "blocks": block_counts[range_idx],
            }
        )
        for key_idx, range_idx in (
            (slice(None), slice(None)),
            (cell_idx, neighbour_idx),
        )
    )


def _build_tree(block: pa.Table) -> pa.Table:
    vectors = _to_matrix(block["embedding"])
    arrays = {
        "nodes": block["node"].to_numpy(),
        "copies": block["copies"].to_numpy(),
        "vectors": vectors.ravel(),
        "ancestors": build_ancestor_matrix(VectorSet(vectors)).astype(np.int32).ravel(),
    }
    keys = {name: block[name][:1] for name in ("cell", "block")}
    return pa.table(
        keys | {name: pa.array([values]) for name, values in arrays.items()}
    )


def _count_block_pair_links(block_pair: pa.Table, min_cosine: float) -> pa.Table:
    """Count the links between two blocks, or within one. Empty blocks have no input row."""
    counter = LinkCounter(
        *(pc.list_flatten(block_pair[name]).to_numpy() for name in ("nodes", "copies"))
    )
    is_self_join = block_pair["low"][0] == block_pair["high"][0]
    if not is_self_join and len(block_pair) == 1:
        return counter.table()

    blocks = zip(
        *(block_pair[name].to_numpy() for name in ("nodes", "vectors", "ancestors"))
    )
    trees = [
        CoverTree(
            VectorSet(vectors.reshape(len(nodes), -1)),
            ancestors.reshape(len(nodes), -1),
        )
        for nodes, vectors, ancestors in blocks
    ]
    for point, matches in find_similar_pairs(trees[0], trees[-1], min_cosine):
        match_indices = (
            matches[matches > point] if is_self_join else matches + len(trees[0].points)
        )
        counter.add(point, match_indices)
    return counter.table()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
