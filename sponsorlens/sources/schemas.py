"""Schemas and keys for the five tables and their incremental feeds.

A campaign links one brand to one influencer. Measurements (``performance``) and payments reference
campaigns. The first column of each table is its primary key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
COUNT = IntegerType()
MONEY = DecimalType(12, 2)
RATE = DecimalType(5, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLEAN_SCHEMAS = {
    "brands": _build_schema(
        brand_id=TEXT,
        brand_name=TEXT,
        industry=TEXT,
        city=TEXT,
        contact_email=TEXT,
        onboard_date=DATE,
    ),
    "influencers": _build_schema(
        influencer_id=TEXT,
        influencer_name=TEXT,
        platform=TEXT,
        category=TEXT,
        followers_count=COUNT,
        city=TEXT,
        engagement_rate=RATE,
        high_engagement_flag=TEXT,
    ),
    "campaigns": _build_schema(
        campaign_id=TEXT,
        brand_id=TEXT,
        influencer_id=TEXT,
        campaign_type=TEXT,
        campaign_start_date=DATE,
        campaign_end_date=DATE,
        campaign_budget=MONEY,
        campaign_status=TEXT,
        campaign_duration_days=COUNT,
        is_repeat_brand=TEXT,
    ),
    "performance": _build_schema(
        performance_id=TEXT,
        campaign_id=TEXT,
        date=DATE,
        impressions=COUNT,
        clicks=COUNT,
        likes=COUNT,
        comments=COUNT,
        shares=COUNT,
        conversions=COUNT,
        revenue_generated=MONEY,
        roi_flag=TEXT,
        revenue_anomaly=TEXT,
        zero_engagement_flag=TEXT,
    ),
    "payments": _build_schema(
        payment_id=TEXT,
        campaign_id=TEXT,
        payment_date=DATE,
        payment_mode=TEXT,
        payment_status=TEXT,
        amount_paid=MONEY,
    ),
}
TABLES = tuple(CLEAN_SCHEMAS)

# Columns that cleaning adds to the raw inputs.
DERIVED_COLUMNS = (
    "high_engagement_flag",
    "campaign_duration_days",
    "is_repeat_brand",
    "roi_flag",
    "revenue_anomaly",
    "zero_engagement_flag",
)

METRIC_COLUMNS = (
    "impressions",
    "clicks",
    "likes",
    "comments",
    "shares",
    "conversions",
    "revenue_generated",
)


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to the primary key of the same name in ``parent``."""

    table: str
    column: str
    parent: str


CAMPAIGN_BRAND_FK = ForeignKey("campaigns", "brand_id", "brands")
CAMPAIGN_INFLUENCER_FK = ForeignKey("campaigns", "influencer_id", "influencers")
PERFORMANCE_CAMPAIGN_FK = ForeignKey("performance", "campaign_id", "campaigns")
PAYMENT_CAMPAIGN_FK = ForeignKey("payments", "campaign_id", "campaigns")
FOREIGN_KEYS = (
    CAMPAIGN_BRAND_FK,
    CAMPAIGN_INFLUENCER_FK,
    PERFORMANCE_CAMPAIGN_FK,
    PAYMENT_CAMPAIGN_FK,
)


def get_id_column(table: str) -> str:
    """Return the name of a table's primary key column."""
    return CLEAN_SCHEMAS[table].names[0]


def get_input_fields(table: str) -> list[StructField]:
    """Return a table's non-derived fields with their target data types."""
    return [
        field for field in CLEAN_SCHEMAS[table] if field.name not in DERIVED_COLUMNS
    ]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match the cleaned table's schema exactly."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in CLEAN_SCHEMAS[table]
        )
    )


def _get_raw_column_types(table: str) -> dict[str, DataType]:
    typed_columns = ("followers_count", "campaign_budget")
    return {
        field.name: field.dataType if field.name in typed_columns else TEXT
        for field in get_input_fields(table)
    }


# Raw Parquet schemas. Columns that are parsed during cleaning are stored as strings.
RAW_SCHEMAS = {
    **{table: _build_schema(**_get_raw_column_types(table)) for table in TABLES},
    "performance_updates": _build_schema(
        update_id=LongType(),
        reported_at=TimestampType(),
        **_get_raw_column_types("performance"),
    ),
    "performance_lines": _build_schema(
        line_id=LongType(), file_name=TEXT, line_no=COUNT, line_text=TEXT
    ),
}

# Schema of the cleaned measurements before quality flags are added.
MEASUREMENT_SCHEMA = StructType(get_input_fields("performance"))
