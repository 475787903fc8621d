"""Line-level deduplication of boilerplate such as footers and notices, using only built-ins."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlens.llm.frames import (
    ROW_STRUCT_COLUMN,
    evaluate_once,
    deduplicate_by_key,
    unnest_columns,
    workspace,
    nest_columns,
)
from sponsorlens.llm.line_index import LineIndex
from sponsorlens.operators.joins import lookup_join
from sponsorlens.sources.scratch import materialize, temporary_folder

_ASCII_WHITESPACE = " \t\n\v\f\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Remove repeated lines from ``text``, adding ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on LF. A line's key is the line with ASCII whitespace trimmed and A-Z
    lower-cased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, its lines are removed from all of them except the one with the
    largest ``doc_id``. The corpus is added to a ``LineIndex`` in ``batches`` of descending ids; the
    number of batches does not affect the result. Other columns are preserved.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines
    are all removed. Rows with a null id are dropped; for duplicate ids, the greatest text is used.
    """
    spark = documents.sparkSession
    deduplicated = deduplicate_by_key(documents, "doc_id", "text")
    with workspace(spark) as store, temporary_folder(spark) as folder:
        lines = store(hash_lines(deduplicated, min_chars))
        index = LineIndex(spark, folder)
        for batch in _iter_batches_by_id_desc(lines, batches):
            index.add(batch)
        return drop_indexed_duplicates(deduplicated, lines, index, min_documents)


def hash_lines(documents: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and a 128-bit ``line_hash`` for each line.

    Lines shorter than ``min_chars`` after trimming are skipped.
    """
    trimmed = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    line_hash = F.unhex(F.md5(_ascii_lower(F.col("key"))))
    return (
        documents.select(
            "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line")
        )
        .withColumn("key", trimmed)
        .filter(F.length("key") >= min_chars)
        .select(F.col("doc_id").cast("bigint"), "line_no", line_hash.alias("line_hash"))
    )


def drop_indexed_duplicates(
    documents: DataFrame, lines: DataFrame, index: LineIndex, min_documents: int = 5
) -> DataFrame:
    """Remove the lines that ``index`` reports as repeated.

    ``lines`` is the ``hash_lines`` output for the documents and must already be in the index.
    """
    frequent_lines = materialize(
        index.entries().filter(F.col("n_documents") >= min_documents)
    )
    lines_to_drop = materialize(
        lookup_join(lines, frequent_lines, "line_hash", row_id="doc_id")
        .filter("doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("dropped"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    text = F.coalesce(F.col(ROW_STRUCT_COLUMN)["text"], F.lit(""))
    return unnest_columns(
        nest_columns(documents, "doc_id").join(
            lines_to_drop.hint("merge"), "doc_id", "left"
        ),
        text=F.when(F.col("dropped").isNull(), text).otherwise(
            evaluate_once(_split_lines(text), rebuild_text)
        ),
        n_lines=F.size(_split_lines(text)).cast("bigint"),
        n_dropped=F.zeroifnull(F.array_size("dropped")).cast("bigint"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII uses ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _iter_batches_by_id_desc(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield batches of roughly equal line count, split by ``doc_id`` range in descending order."""
    quantiles = [i / batches for i in range(batches)]
    lower_bounds = lines.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    boundaries = sorted(set(lower_bounds[1:]), reverse=True)
    for end, start in pairwise([None, *boundaries, None]):
        batch = lines if end is None else lines.filter(F.col("doc_id") < end)
        yield batch if start is None else batch.filter(F.col("doc_id") >= start)
