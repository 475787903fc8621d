"""Builders for small synthetic raw tables. Rows specify only the values relevant to a test."""

from __future__ import annotations

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from sponsorlens.sources.schemas import MONEY, RAW_SCHEMAS, TABLES, TEXT

_ID_PREFIXES = {
    "brands": "B",
    "influencers": "I",
    "campaigns": "C",
    "performance": "P",
    "payments": "Y",
}
_DEFAULTS = {
    "campaigns": {"brand_id": "B1", "influencer_id": "I1", "campaign_budget": 100},
    "performance": {"campaign_id": "C1", "date": "2024-01-01"},
    "performance_updates": {"campaign_id": "C1", "date": "2024-01-01"},
    "payments": {"campaign_id": "C1"},
    "performance_lines": {"file_name": "delivery.csv", "line_no": 2},
}
_DEFAULT_TABLE_ROWS = {"brands": [{}], "influencers": [{}], "campaigns": [{}]}


def build_raw_table(table: str, rows: list[dict]) -> pa.Table:
    """Build a raw table. By default, IDs are sequential and foreign keys are B1, I1 and C1."""
    schema = RAW_SCHEMAS[table]
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        row_id = (
            f"{_ID_PREFIXES[table]}{row_number}"
            if table in _ID_PREFIXES
            else row_number
        )
        record = {schema.names[0]: row_id} | _DEFAULTS.get(table, {}) | row
        for name, value in record.items():
            if value is not None and schema[name].dataType in (TEXT, MONEY):
                record[name] = (
                    str(value) if schema[name].dataType == TEXT else Decimal(str(value))
                )
        records.append(record)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_raw_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet. By default there is one brand, influencer and campaign."""
    data_dir.mkdir(exist_ok=True)
    tables = _DEFAULT_TABLE_ROWS | tables
    for table in RAW_SCHEMAS:
        pq.write_table(
            build_raw_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, with rows sorted by all columns."""
    return [row[name] for row in df.orderBy(df.columns).collect()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.orderBy(df.columns).collect()]
