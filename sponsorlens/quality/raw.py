"""Audits of the raw inputs that report data quality issues before cleaning masks them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.cleaning.steps import cast_columns
from sponsorlens.functions.parsing import is_missing, parse_column
from sponsorlens.operators.tables import prepend_labels, aggregate_by, union_all
from sponsorlens.plans.portfolio import RawPortfolio
from sponsorlens.quality.checks import unmatched_values
from sponsorlens.sources.schemas import (
    FOREIGN_KEYS,
    TABLES,
    TEXT,
    ForeignKey,
    get_id_column,
    get_input_fields,
)


def raw_value_report(portfolio: RawPortfolio) -> DataFrame:
    """Count missing, valid and invalid values in each string column parsed as a date or number."""
    return _audit_all_tables(portfolio, _count_values_by_validity)


def duplicate_ids(portfolio: RawPortfolio) -> DataFrame:
    """Return each id that occurs more than once in its table, with its row count."""
    return _audit_all_tables(portfolio, _count_rows_per_id).filter("occurrences > 1")


def duplicate_row_counts(portfolio: RawPortfolio) -> DataFrame:
    """Count total rows, exact duplicates and ids with conflicting rows in each table.

    Cleaning drops exact duplicates but cannot resolve conflicts, which must be fixed at the source.
    """
    return _audit_all_tables(portfolio, _count_duplicates_and_conflicts)


def key_constraint_audit(portfolio: RawPortfolio) -> DataFrame:
    """Count the rows that violate each primary and foreign key constraint."""
    primary_key_audits = [_audit_primary_key(portfolio, table) for table in TABLES]
    foreign_key_audits = [_audit_foreign_key(portfolio, key) for key in FOREIGN_KEYS]
    return union_all(primary_key_audits + foreign_key_audits)


def _audit_all_tables(
    portfolio: RawPortfolio, audit_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    return union_all(
        prepend_labels(audit_fn(portfolio.source(table), table), table_name=table)
        for table in TABLES
    )


def _count_values_by_validity(raw: DataFrame, table: str) -> DataFrame:
    count_structs = []
    for field in get_input_fields(table):
        if field.dataType != TEXT and raw.schema[field.name].dataType == TEXT:
            missing_count = F.count_if(is_missing(field.name))
            valid_count = F.count(parse_column(field.name, field.dataType))
            count_structs.append(
                F.struct(
                    F.lit(field.name),
                    missing_count,
                    valid_count,
                    F.count("*") - missing_count - valid_count,
                )
            )
    return (
        raw.agg(F.array(*count_structs).alias("tallies"))
        .select(F.inline("tallies"))
        .toDF("column_name", "missing_values", "valid_values", "invalid_values")
    )


def _count_rows_per_id(raw: DataFrame, table: str) -> DataFrame:
    return raw.groupBy(get_id_column(table)).count().toDF("row_id", "occurrences")


def _count_duplicates_and_conflicts(raw: DataFrame, table: str) -> DataFrame:
    row_counts_df = raw.groupBy(*raw.columns).count()
    per_id_df = aggregate_by(
        row_counts_df,
        [get_id_column(table)],
        {"seen": "sum(count)", "variants": "count(*)"},
    )
    return per_id_df.selectExpr(
        "coalesce(sum(seen), 0) AS raw_rows",
        "coalesce(sum(seen - variants), 0) AS copies",
        "count_if(variants > 1) AS conflicting_ids",
    )


def _audit_primary_key(portfolio: RawPortfolio, table: str) -> DataFrame:
    id_column = get_id_column(table)
    counts_df = portfolio.source(table).selectExpr(
        "count(*) AS checked_rows",
        f"count(*) - count(DISTINCT {id_column}) AS violations",
    )
    return prepend_labels(
        counts_df, table_name=table, column_name=id_column, kind="primary_key"
    )


def _audit_foreign_key(portfolio: RawPortfolio, key: ForeignKey) -> DataFrame:
    raw = portfolio.source(key.table)
    child_df = cast_columns(raw.select(key.column), key.table)
    counts_df = (
        unmatched_values(child_df, portfolio.source(key.parent), key.column)
        .selectExpr("coalesce(sum(referring_rows), 0) AS violations")
        .select(raw.selectExpr("count(*)").scalar().alias("checked_rows"), "violations")
    )
    return prepend_labels(
        counts_df, table_name=key.table, column_name=key.column, kind="foreign_key"
    )
