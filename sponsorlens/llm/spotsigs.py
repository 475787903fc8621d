"""Document fingerprints from spot signatures, with built-in functions only.

A signature is a common word together with the chain of content words that follows it. Running text
is full of them, while menus and banners have few, so the fingerprint follows what a page says. The
method is from Theobald, Siddharth and Paepcke, "SpotSigs" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlens.llm.frames import evaluate_once, deduplicate_by_key, workspace
from sponsorlens.llm.links import select_representatives, assign_components
from sponsorlens.operators.components import connected_components
from sponsorlens.operators.joins import lookup_join
from sponsorlens.sources.scratch import Materializer, materialize

# Articles, auxiliaries and the most frequent prepositions and conjunctions, one line per language:
# English, German, French, Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been by can do for from had has have in is it of on that the this to was
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war wird zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sont sur un une
    al con de del el en es la las lo los no para por que se son su un una y
    """.split())

# Keeps rounding from pruning a pair that lies exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9


class MatchResult(NamedTuple):
    """``members`` maps each ``doc_id`` to a ``representative``; ``pairs`` links representatives."""

    members: DataFrame
    pairs: DataFrame


def spot_signatures(
    text: Column, chain_length: int = 2, anchors: Collection[str] = STOP_WORDS
) -> Column:
    """The fingerprint of a whole text: its distinct signatures, as sorted 64-bit hashes.

    Words are lower-cased runs of letters and digits. A chain that the end of the text cuts short
    counts as it is. A text in which no anchor precedes a content word is described by the chain at
    each of its words instead. A null text, or one without words, has an empty fingerprint.
    """
    common = sorted(anchors)

    def chain(words: Column, start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(chain_length)]

    def spots(words: Column) -> Column:
        marked = F.transform(
            words, lambda word, place: F.when(word.isin(common), place)
        )
        content = F.filter(words, lambda word: ~word.isin(common))
        # The anchor with ``earlier`` anchors before it has ``place - earlier`` content words there.
        return evaluate_once(
            content,
            lambda kept: F.transform(
                F.array_compact(marked),
                lambda place, earlier: F.when(
                    place - earlier < F.size(kept),
                    F.xxhash64(words[place], *chain(kept, place - earlier)),
                ),
            ),
        )

    def signatures(words: Column) -> Column:
        every_chain = F.transform(
            words, lambda _, place: F.xxhash64(*chain(words, place))
        )
        return evaluate_once(
            F.array_compact(spots(words)),
            lambda found: F.when(F.size(found) > 0, found).otherwise(every_chain),
        )

    lowered = F.lower(F.coalesce(text, F.lit("")))
    words = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(evaluate_once(words, signatures)))


def fingerprint_to_hex(signatures: Column) -> Column:
    """A fingerprint as text, with 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Sets can reach ``threshold`` only with sets of the same or a neighbouring partition."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return F.floor(
        F.ln(F.greatest(F.size(signatures), F.lit(1)))
        / (_FLOAT_TOLERANCE - math.log(threshold))
    )


def likeness(left: Column, right: Column, threshold: float) -> Column:
    """The Jaccard similarity of two fingerprints, which is 1 for two empty ones.

    If their lengths alone keep them below ``threshold``, they are not compared and the result is 0.
    """
    sizes = F.size(left), F.size(right)
    apart = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    is_pruned = (apart > 1) | (
        F.least(*sizes) < (threshold - _FLOAT_TOLERANCE) * F.greatest(*sizes)
    )
    jaccard = evaluate_once(
        F.size(F.array_intersect(left, right)), lambda both: both / (sum(sizes) - both)
    )
    return F.when(F.greatest(*sizes) == 0, 1.0).when(is_pruned, 0.0).otherwise(jaccard)


def cluster_by_fingerprint(
    documents: DataFrame, threshold: float = 0.75, block_size: int = 256
) -> DataFrame:
    """``doc_id`` and ``component_id``: the smallest id that matches lead to, for every document.

    The classes are exactly those of ``match_documents``, with its treatment of odd rows, but its
    pairs are not listed. The holders of a signature are first compared with the most typical one.
    Those that end up in its class are not compared with each other, so a huge group of near copies
    costs in proportion to its size.
    """
    with workspace(documents.sparkSession) as store:
        digests, groups, sets = _deduplicate_signature_sets(documents, store)
        prefixes = store(_extract_prefix_signatures(sets, threshold, store))
        typical = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot")
        pivots = store(prefixes.groupBy("signature").agg(typical))
        spokes = lookup_join(prefixes, pivots, "signature", row_id="doc_id")
        first = store(
            _verified(_canonicalize_pairs(spokes, "pivot"), sets, threshold, store)
        )

        labels = store(connected_components(_to_bidirectional_edges(first))).toDF(
            "doc_id", "label"
        )
        labelled = prefixes.join(labels.hint("merge"), "doc_id", "left")
        labelled = store(labelled.withColumn("label", F.coalesce("label", "doc_id")))
        shares = labelled.groupBy("signature", "label").count()
        largest = F.max_by("label", F.struct("count", "label")).alias("largest")
        marked = lookup_join(
            labelled,
            store(shares.groupBy("signature").agg(largest)),
            "signature",
            row_id="doc_id",
        ).withColumn("is_settled", F.col("label") == F.col("largest"))
        rest = _verified(
            _generate_candidate_pairs(marked, block_size), sets, threshold, store
        )

        links = store(
            _to_bidirectional_edges(first.union(rest)).withColumn("n_links", F.lit(1))
        )
        return materialize(
            assign_components(digests, "doc_id", groups, links, store).drop("n_links")
        )


def match_documents(
    documents: DataFrame, threshold: float = 0.75, block_size: int = 256
) -> MatchResult:
    """Find all documents whose fingerprints have a likeness of ``threshold`` or more.

    Equal fingerprints share their smallest ``doc_id`` as representative. The pairs have
    ``left_id`` below ``right_id``, and their ``likeness``. ``block_size`` only sets the work per
    task. A document without words represents itself and matches nothing. Rows without an id are
    left out; of rows with one id, that with the greatest text counts.
    """
    with workspace(documents.sparkSession) as store:
        digests, groups, sets = _deduplicate_signature_sets(documents, store)
        members = lookup_join(digests, groups, "digest", "left", row_id="doc_id")
        prefixes = store(_extract_prefix_signatures(sets, threshold, store))
        unsettled = prefixes.selectExpr("*", "doc_id AS label", "false AS is_settled")
        return MatchResult(
            materialize(
                members.selectExpr("doc_id", "coalesce(node, doc_id) AS representative")
            ),
            materialize(
                _verified(
                    _generate_candidate_pairs(unsettled, block_size),
                    sets,
                    threshold,
                    store,
                )
            ),
        )


def _deduplicate_signature_sets(
    documents: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's ``digest``, the ``representatives`` of those, and their ``signatures``."""
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    digest = F.when(
        F.size("signatures") > 0, F.md5(fingerprint_to_hex(F.col("signatures")))
    )
    fingerprints = texts.select(
        "doc_id", spot_signatures(F.col("text")).alias("signatures")
    )
    signed = store(fingerprints.withColumn("digest", digest))
    groups = store(select_representatives(signed, "doc_id"))
    chosen = groups.selectExpr("node AS doc_id").hint("merge")
    sets = store(signed.drop("digest").join(chosen, "doc_id", "semi"))
    return signed.drop("signatures"), groups, sets


def _extract_prefix_signatures(
    sets: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """A row for each of a set's rarest signatures, of which any match has one, if it is shared."""
    partition = length_partition(F.col("signatures"), threshold).alias("partition")
    postings = sets.select(
        "doc_id", partition, F.explode("signatures").alias("signature")
    )
    frequencies = store(postings.groupBy("signature").count().filter("count > 1"))
    holders = F.coalesce("count", F.lit(1))
    rarest_first = F.sort_array(
        F.collect_list(F.struct(holders.alias("holders"), "signature"))
    )
    size = F.size("rarest_first")
    prefix_length = (size - F.ceil(size * (threshold - _FLOAT_TOLERANCE)) + 1).cast(
        "int"
    )
    prefix = F.slice("rarest_first", 1, prefix_length)
    return (
        lookup_join(postings, frequencies, "signature", "left", row_id="doc_id")
        .groupBy("doc_id", "partition")
        .agg(rarest_first.alias("rarest_first"), F.avg(holders).alias("typicality"))
        .select("doc_id", "partition", "typicality", F.inline(prefix))
        .filter("holders > 1")
    )


def _generate_candidate_pairs(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Pairs in the same or neighbouring partitions that share a signature but not their ``label``.

    The ``is_settled`` holders of a signature have one label, so they are sought but do not seek.
    """
    blocked = prefixes.withColumn("blocks", F.ceil(F.col("holders") / block_size))
    indexed = blocked.selectExpr(
        "signature",
        "partition",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "struct(doc_id, label, is_settled) AS found",
    )
    probes = (
        blocked.filter("NOT is_settled")
        .withColumn(
            "partition", F.explode(F.expr("sequence(partition - 1, partition + 1)"))
        )
        .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    )
    met = probes.join(indexed.hint("merge"), ["signature", "partition", "block"])
    open_pairs = met.filter(
        "label != found.label AND (found.is_settled OR doc_id < found.doc_id)"
    )
    return _canonicalize_pairs(open_pairs, "found.doc_id")


def _canonicalize_pairs(rows: DataFrame, other: str) -> DataFrame:
    ends = (
        f"least(doc_id, {other}) AS left_id",
        f"greatest(doc_id, {other}) AS right_id",
    )
    return rows.selectExpr(*ends).filter("left_id != right_id").distinct()


def _verified(
    candidates: DataFrame, sets: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """The candidate pairs that reach the threshold, with their ``likeness``."""
    pairs = stored = store(candidates)
    for side, other in (("left", "right"), ("right", "left")):
        lookup = sets.toDF(f"{side}_id", f"{side}_set")
        pairs = lookup_join(
            pairs, lookup, f"{side}_id", row_id=f"{other}_id", keys_like=stored
        )
    score = likeness(F.col("left_set"), F.col("right_set"), threshold).alias("likeness")
    return pairs.select("left_id", "right_id", score).filter(
        F.col("likeness") >= threshold
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id) AS (node, neighbour)"
    )
