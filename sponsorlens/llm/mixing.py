"""Mixing sources to target weights by repeating and thinning out their documents.

``plan_mix`` derives a repetition rate for each source from its size. ``apply_mix`` emits every
document as often as the whole part of that rate, and once more if a hash of its id falls below the
fraction. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlens.llm.frames import unnest_columns, nest_columns
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.ordering import add_running_totals
from sponsorlens.sources.scratch import materialize


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the words between ASCII white space, 0 for null."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select(
        "doc_id", "source", F.zeroifnull(words).cast("bigint").alias("size")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame | Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_rate: float = 2.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed``, one row per source.

    ``sizes`` is read several times, so it should be a stored table like ``document_sizes``, in any
    unit. The sources share ``budget`` times the total size by weight. No target exceeds
    ``max_rate`` times its source's size; the excess goes to the others by weight.

    ``weights`` has one row of ``source`` and ``weight`` per source, and sources without a positive
    weight get nothing. Or it is a cycle, dealt to the sources in code point order. Null is a source
    like any other, and comes last.

    A small source can miss its target widely by chance, so each source takes that of the ``seeds``
    whose draw comes nearest, the smallest on a tie. Pass one seed for a plain draw.
    """
    sources = sizes.groupBy("source").agg(
        F.zeroifnull(F.sum("size")).alias("source_size")
    )
    weighted = materialize(_add_weights(materialize(sources), weights))
    level = _compute_target_per_weight(weighted, budget, max_rate)
    target = F.least(F.col("weight") * level, F.col("source_size") * float(max_rate))
    rate = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_rate))
    )
    rates = weighted.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    draws = (
        join_source_attributes(sizes.select("doc_id", "source", "size"), rates)
        .withColumn("seed", F.explode(F.lit(list(seeds)).cast("array<bigint>")))
        .groupBy(*rates.columns, "seed")
        .agg(F.abs(F.sum(F.col("size") * _copies()) - F.col("target")).alias("miss"))
    )
    nearest = F.min(F.struct("miss", "seed"))["seed"]
    return materialize(draws.groupBy(*rates.columns).agg(nearest.alias("seed")))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row as often as the plan draws it, with a ``copy`` number from 0.

    The draw depends only on the seed, rate and ``doc_id``, so reruns agree, and rows of a source
    with the same or a null id are drawn alike. Sources that the plan lacks are left out.
    """
    planned = join_source_attributes(nest_columns(documents, "doc_id", "source"), plan)
    drawn = planned.withColumn("copies", _copies()).filter("copies > 0")
    repeated = drawn.withColumn("copy", F.explode(F.expr("sequence(0L, copies - 1)")))
    return unnest_columns(repeated, copy=F.col("copy"))


def join_source_attributes(
    rows: DataFrame, facts: DataFrame, row_id: str = "doc_id"
) -> DataFrame:
    """Add the columns of a table with one row per ``source``. Null matches null."""
    key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")
    lookup = facts.select(key, F.struct("*").alias("facts"))
    joined = lookup_join(
        nest_columns(rows, key, row_id),
        lookup,
        "key",
        "left",
        row_id=row_id,
        size_like=facts,
    )
    added = (name for name in facts.columns if name != "source")
    return unnest_columns(joined, **{name: F.col("facts")[name] for name in added})


def _copies() -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64("seed", F.col("doc_id").cast("string")), 11)
        / 2**53
    )
    return F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("bigint")


def _add_weights(sources: DataFrame, weights: DataFrame | Sequence[float]) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = join_source_attributes(
            sources, weights.select("source", "weight"), row_id="source"
        )
    else:
        order = [F.asc_nulls_last("source")]
        ranked = add_running_totals(
            sources.withColumn("one", F.lit(1)), order, {"rank": "one"}
        )
        place = ((F.col("rank") - 1) % len(weights)).cast("int")
        given = ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[place]
        )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return given.select("source", "source_size", weight.alias("weight"))


def _compute_target_per_weight(
    weighted: DataFrame, budget: float, max_rate: float
) -> float:
    """The target per unit of weight of the sources that stay below their limit.

    Sources reach their limits in the order of size per weight. Supposing that those before a source
    have reached theirs gives a level that is never too high, and is right for one of them.
    """
    total_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    running = add_running_totals(
        weighted.filter("weight > 0").withColumn(
            "reach", F.col("source_size") / F.col("weight")
        ),
        ["reach", "source"],
        {"size_so_far": "source_size", "weight_so_far": "weight"},
    )
    size_left = budget * total_size - max_rate * (
        F.col("size_so_far") - F.col("source_size")
    )
    weight_left = total_weight - F.col("weight_so_far") + F.col("weight")
    return running.agg(F.max(F.try_divide(size_left, weight_left))).first()[0]
