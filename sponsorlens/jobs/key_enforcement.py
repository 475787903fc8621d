"""Load tables with primary and foreign key constraints, quarantining foreign key violations."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame

from sponsorlens.operators.concurrency import run_concurrently
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.tables import union_all
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.quality.checks import IntegrityError, unmatched_values
from sponsorlens.sources.parquet import write_table, read_clean
from sponsorlens.sources.schemas import FOREIGN_KEYS, TABLES, ForeignKey, get_id_column
from sponsorlens.sources.scratch import Materializer, temporary_tables

# Load parent tables first so child tables can be validated against the accepted parent rows.
_LOAD_ORDER = (("brands", "influencers"), ("campaigns",), ("performance", "payments"))


def load_with_key_enforcement(portfolio: Portfolio, output_dir: str) -> DataFrame:
    """Write accepted rows to ``tables/<table>`` and rejected rows to ``quarantine/<table>``.

    A row is rejected if it references a nonexistent id or a rejected campaign. Null foreign keys
    are accepted. Returns one row per rejection. Nothing is written if a primary key is null or
    duplicated, because there is no way to determine which row is correct.
    """
    spark, rejections = portfolio.spark, []
    with temporary_tables(spark) as store:
        cleaned = portfolio.stored(store)
        run_concurrently(spark, partial(_validate_primary_key, cleaned), TABLES)
        for tables in _LOAD_ORDER:
            rejections += run_concurrently(
                spark, partial(_load_table, cleaned, store, output_dir), tables
            )
    return union_all(df for df in rejections if df is not None)


def _validate_primary_key(cleaned: Portfolio, table: str) -> None:
    key = get_id_column(table)
    invalid_count = (
        cleaned.table(table).selectExpr(f"count(*) - count(DISTINCT {key})").first()[0]
    )
    if invalid_count:
        raise IntegrityError(
            f"{invalid_count} rows of {table} have a null or repeated {key}"
        )


def _load_table(
    cleaned: Portfolio, store: Materializer, output_dir: str, table: str
) -> DataFrame | None:
    """Write one table and return its rejections, or None if it has no foreign keys.

    The first violated foreign key determines the rejection reason. Rows are joined against the
    invalid keys, which are far fewer than the valid ones.
    """
    accepted_dir = posixpath.join(output_dir, "tables")
    source = accepted = cleaned.table(table)
    rejected = []
    for key in FOREIGN_KEYS:
        if key.table == table:
            invalid_keys = store(_find_invalid_foreign_keys(cleaned, accepted_dir, key))
            violations, accepted = [
                lookup_join(
                    accepted, invalid_keys, key.column, how, row_id=get_id_column(table)
                )
                for how in ("inner", "left_anti")
            ]
            referenced_id = f"{key.column} AS referenced_id"
            rejected.append(
                violations.selectExpr(*source.columns, "reason", referenced_id)
            )

    write_table(accepted.select(source.columns), accepted_dir, table)
    if not rejected:
        return None
    quarantine = write_table(
        union_all(rejected), posixpath.join(output_dir, "quarantine"), table
    )
    return quarantine.selectExpr(
        f"'{table}' AS table_name",
        f"{get_id_column(table)} AS row_id",
        "reason",
        "referenced_id",
    )


def _find_invalid_foreign_keys(
    cleaned: Portfolio, accepted_dir: str, key: ForeignKey
) -> DataFrame:
    """Return foreign key values with no accepted parent row, each with a rejection ``reason``."""
    accepted_parents = read_clean(cleaned.spark, accepted_dir, key.parent)
    all_parent_keys = cleaned.table(key.parent).selectExpr(
        key.column, "true AS was_delivered"
    )
    entity = key.column.removesuffix("_id")
    reason = f"IF(was_delivered, 'rejected_{entity}', 'unknown_{entity}') AS reason"
    unmatched = unmatched_values(cleaned.table(key.table), accepted_parents, key.column)
    return unmatched.join(all_parent_keys, key.column, "left").selectExpr(
        key.column, reason
    )
