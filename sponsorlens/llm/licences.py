"""Licence detection for every file in a directory tree, using only built-in Spark functions.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors. A file without
its own notice inherits from the licence file in its directory or the nearest ancestor directory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorlens.llm.frames import (
    evaluate_once,
    unnest_columns,
    workspace,
    nest_columns,
)
from sponsorlens.llm.licence_templates import RIGHTS_RESERVED, build_standard_templates
from sponsorlens.operators.joins import lookup_join
from sponsorlens.sources.scratch import Materializer, materialize

# Limit on the total length of all template texts, because their terms are broadcast.
MAX_TEMPLATE_CHARS = 5_000_000

# A passage is a candidate notice if it contains any licensing keyword.
_LICENCE_KEYWORD_PATTERN = (
    "(?i)licen[cs]|copyright|rights reserved|permission|public domain|ed under"
)
_LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"


def scan_licences(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.5
) -> DataFrame:
    """Detect each file's licence from ``path`` and ``text``, replacing ``text`` with the result.

    ``licence`` and ``cosine`` come from the best-matching template, ``licence_path`` is the file
    containing the notice, and ``origin`` is ``own``, ``inherited`` or ``none``. ``templates`` has
    the columns ``licence`` and ``text``, and defaults to ``build_standard_templates``.

    Every line and paragraph is a candidate notice, as is the full text of a licence file. Among
    those that reach ``min_cosine``, the one with the highest match weight is selected, but any
    licence grant takes precedence over "all rights reserved". Ties are broken by licence, then by
    path, both descending.

    A null or empty text has no notice. A file with a null path neither inherits a licence nor
    propagates one. Every input row gets a result, including rows with duplicate paths.
    """
    spark = files.sparkSession
    templates = build_standard_templates(spark) if templates is None else templates
    passthrough_columns = [name for name in files.columns if name.lower() != "text"]
    is_licence_file = F.coalesce(
        F.col("path").rlike(_LICENCE_FILE_PATTERN), F.lit(False)
    )

    with workspace(spark) as store:
        parsed_files = store(
            nest_columns(files, "path", "text")
            .select(
                F.struct(
                    *(F.col("row")[name].alias(name) for name in passthrough_columns)
                ).alias("row"),
                "path",
                _parent_directory(F.col("path")).alias("directory"),
                is_licence_file.alias("is_licence_file"),
                _extract_notices(F.col("text"), is_licence_file).alias("notices"),
            )
            .withColumn("file", F.monotonically_increasing_id())
        )
        file_licences = store(
            _detect_file_licences(parsed_files, templates, min_cosine, store)
        )
        directory_licences = store(
            _resolve_directory_licences(parsed_files, file_licences, store)
        )
        with_inherited = lookup_join(
            parsed_files.drop("notices"),
            directory_licences,
            "directory",
            "left",
            row_id="file",
        )
        origin = F.when(F.col("own").isNotNull(), "own").when(
            F.col("inherited").isNotNull(), "inherited"
        )
        licence_match = F.coalesce("own", "inherited")
        return materialize(
            unnest_columns(
                with_inherited.join(
                    file_licences.select("file", "own").hint("merge"), "file", "left"
                ),
                licence=licence_match["licence"],
                cosine=licence_match["cosine"],
                origin=origin.otherwise("none"),
                licence_path=licence_match["path"],
            )
        )


def _parent_directory(path: Column) -> Column:
    """Return the normalized parent directory of a path.

    For example, ``a/b/c.txt``, ``./a//b/c.txt`` and ``/a/b/c.txt`` all give ``/a/b/``.
    """
    absolute_dir = F.concat(F.lit("/"), F.regexp_replace(path, "(?<![^/])[^/]+\\z", ""))
    return F.regexp_replace(absolute_dir, r"/(\.?/)+", "/")


def _extract_notices(text: Column, is_licence_file: Column) -> Column:
    def filter_by_keywords(passages: Column) -> Column:
        return F.filter(
            passages, lambda passage: passage.rlike(_LICENCE_KEYWORD_PATTERN)
        )

    def add_longer_passages(lines: Column) -> Column:
        paragraphs = filter_by_keywords(F.split(text, r"\n\s*\n"))
        full_text = F.array_compact(F.array(F.when(is_licence_file, text)))
        return F.when(
            F.size(lines) > 0, F.array_distinct(F.concat(lines, paragraphs, full_text))
        )

    return evaluate_once(filter_by_keywords(F.split(text, "\n")), add_longer_passages)


def _detect_file_licences(
    parsed_files: DataFrame,
    templates: DataFrame,
    min_cosine: float,
    store: Materializer,
) -> DataFrame:
    """Return each file's best licence match as ``own``, scoring each distinct notice only once."""
    file_notices = parsed_files.select(
        "file",
        "path",
        "directory",
        "is_licence_file",
        F.explode("notices").alias("text"),
    ).withColumn("notice", F.unhex(F.md5("text")))
    # Partitioning by notice alone lets terms be counted and scored without another shuffle.
    distinct_notices = file_notices.groupBy("notice").agg(F.max("text").alias("text"))
    matches = store(
        _match_best_templates(distinct_notices, templates).filter(
            F.col("cosine") >= min_cosine
        )
    )
    is_grant = (F.col("licence") != RIGHTS_RESERVED).alias("is_grant")
    return (
        lookup_join(file_notices.drop("text"), matches, "notice", row_id="file")
        .groupBy("file", "directory", "is_licence_file")
        .agg(
            F.max(F.struct(is_grant, "evidence", "licence", "path", "cosine")).alias(
                "own"
            )
        )
    )


def _match_best_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``licence``, ``cosine`` and match weight (``evidence``) of each notice's best match.

    For IDF, a term's document frequency is the number of licences whose templates contain it, with
    a minimum of one.
    """
    valid_templates = templates.select("licence", "text").dropna().distinct()
    n_licences, n_chars = valid_templates.agg(
        F.count_distinct("licence"), F.sum(F.length("text"))
    ).first()
    if (n_chars or 0) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates hold over {MAX_TEMPLATE_CHARS} characters")

    keyed_templates = valid_templates.withColumn(
        "template", F.xxhash64("licence", "text")
    )
    document_frequency = F.size(
        F.collect_set("licence").over(Window.partitionBy("term"))
    )
    tf_idf = F.col("frequency") * F.col("rarity")
    template_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template")))
    inverted_index = (
        _compute_term_frequencies(keyed_templates, "licence", "template")
        .withColumn("rarity", F.ln((1 + n_licences) / document_frequency))
        .withColumn("share", tf_idf / template_norm)
        .groupBy("term", "rarity")
        .agg(F.collect_list(F.struct("licence", "template", "share")).alias("uses"))
    )

    notice_terms = (
        _compute_term_frequencies(notices, "notice")
        .join(F.broadcast(inverted_index), "term", "left")
        .fillna({"rarity": math.log(1 + n_licences)})
    )
    notice_norms = notice_terms.groupBy("notice").agg(
        F.sqrt(F.sum(tf_idf * tf_idf)).alias("norm")
    )
    best_matches = (
        notice_terms.select("notice", tf_idf.alias("weight"), F.inline("uses"))
        .groupBy("notice", "licence", "template")
        .agg(F.round(F.sum(F.col("weight") * F.col("share")), 9).alias("evidence"))
        .groupBy("notice")
        .agg(F.max(F.struct("evidence", "licence")).alias("best"))
    )
    cosine = F.round(F.col("best.evidence") / F.col("norm"), 6).alias("cosine")
    return best_matches.join(notice_norms.hint("merge"), "notice").select(
        "notice", "best.*", cosine
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the log-scaled ``frequency`` of each ``term``. A version number is a single token."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|\d+(?:\.\d+)*"), 0)
    normalized_term = F.regexp_replace(
        F.regexp_replace("word", "licenc", "licens"), r"\.0$", ""
    )
    return (
        texts.select(*keys, F.explode(tokens).alias("word"))
        .groupBy(*keys, normalized_term.alias("term"))
        .agg((1 + F.ln(F.count("*"))).alias("frequency"))
    )


def _resolve_directory_licences(
    parsed_files: DataFrame, file_licences: DataFrame, store: Materializer
) -> DataFrame:
    """Return the match ``inherited`` by each ``directory`` from itself or its nearest ancestor."""
    declared_licences = store(
        file_licences.filter("is_licence_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max("own").alias("inherited"))
    )
    ancestors = (
        store(parsed_files.select("directory").dropna().distinct())
        .selectExpr("*", "explode(sequence(1, regexp_count(directory, '/'))) AS depth")
        .selectExpr("*", "substring_index(directory, '/', depth) || '/' AS ancestor")
    )
    return (
        lookup_join(ancestors, declared_licences, "ancestor", row_id="directory")
        .groupBy("directory")
        .agg(F.max_by("inherited", "depth").alias("inherited"))
    )
