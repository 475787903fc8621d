"""Load raw tables that contain mixed date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlens.functions.parsing import is_missing, parse_column, parse_date
from sponsorlens.operators.concurrency import run_concurrently
from sponsorlens.operators.tables import prepend_labels, union_all
from sponsorlens.plans.portfolio import RawPortfolio
from sponsorlens.sources.parquet import write_table
from sponsorlens.sources.schemas import DATE, TABLES, get_id_column, get_input_fields
from sponsorlens.sources.scratch import temporary_tables

# A tuple groups mutually exclusive formats. Each column uses the one that parses the most rows,
# with ties going to the first.
DateFormats = Sequence[str | tuple[str, ...]]
DEFAULT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy", ("MM/dd/yyyy", "dd/MM/yyyy"))

_DATE_COLUMNS = [
    (table, field.name)
    for table in TABLES
    for field in get_input_fields(table)
    if field.dataType == DATE
]


def load_with_date_formats(
    portfolio: RawPortfolio, output_dir: str, formats: DateFormats = DEFAULT_FORMATS
) -> DataFrame:
    """Write the five cleaned tables, parsing non-ISO dates with the first matching format.

    Also writes and returns ``recovered_dates``, which lists each such value with its
    ``date_format`` and ``recovered_date``. Both are null if no format matches.
    """
    spark = portfolio.spark
    with temporary_tables(spark) as materialize:
        unparsed = materialize(
            union_all(
                _find_unparsed_dates(portfolio, *column_ref)
                for column_ref in _DATE_COLUMNS
            )
        )
        formats_by_column = _select_formats_per_column(unparsed, formats)

        def normalize_dates(table: str) -> DataFrame:
            columns = [
                column for table_name, column in _DATE_COLUMNS if table_name == table
            ]
            fallbacks = {
                name: _parse_with_first_matching_format(name, formats_by_column[name])[
                    "recovered_date"
                ]
                for name in columns
            }
            iso_dates = {
                name: F.coalesce(parse_column(name, DATE), date)
                for name, date in fallbacks.items()
            }
            return portfolio.source(table).withColumns(iso_dates)

        normalized = RawPortfolio(spark, normalize_dates)
        run_concurrently(
            spark,
            lambda table: write_table(normalized.table(table), output_dir, table),
            TABLES,
        )
        parse_results = union_all(
            unparsed.filter(F.col("column_name") == name).withColumn(
                "reading",
                _parse_with_first_matching_format("raw_value", column_formats),
            )
            for name, column_formats in formats_by_column.items()
        )
        return write_table(
            parse_results.select(*unparsed.columns, "reading.*"),
            output_dir,
            "recovered_dates",
        )


def _find_unparsed_dates(portfolio: RawPortfolio, table: str, column: str) -> DataFrame:
    invalid = portfolio.source(table).filter(
        ~is_missing(column) & parse_column(column, DATE).isNull()
    )
    raw_values = invalid.selectExpr(
        f"{get_id_column(table)} AS row_id", f"{column} AS raw_value"
    )
    return prepend_labels(raw_values.distinct(), table_name=table, column_name=column)


def _select_formats_per_column(
    unparsed: DataFrame, formats: DateFormats
) -> dict[str, list[str]]:
    format_groups = [(entry,) if isinstance(entry, str) else entry for entry in formats]
    patterns = [pattern for group in format_groups for pattern in group]
    counts = F.array(
        *(F.count(parse_date("raw_value", pattern)) for pattern in patterns)
    )
    counts_by_column = dict(unparsed.groupBy("column_name").agg(counts).collect())
    formats_by_column = {}
    for _, column in _DATE_COLUMNS:
        match_counts = dict(
            zip(
                patterns, counts_by_column.get(column, [0] * len(patterns)), strict=True
            )
        )
        formats_by_column[column] = [
            max(group, key=match_counts.get) for group in format_groups
        ]
    return formats_by_column


def _parse_with_first_matching_format(column: str, patterns: Sequence[str]) -> Column:
    """Return a struct of the first matching format and the parsed date, or null if none matches."""
    dates = {pattern: parse_date(column, pattern) for pattern in patterns}
    matches = [
        F.when(date.isNotNull(), F.struct(F.lit(pattern), date))
        for pattern, date in dates.items()
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<date_format string, recovered_date date>"
    )
