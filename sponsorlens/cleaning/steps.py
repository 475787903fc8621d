"""Reusable cleaning steps. Each applies a single transformation to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlens.functions.parsing import parse_column
from sponsorlens.sources.schemas import RATE, get_id_column, get_input_fields

# Assumed duration of a campaign that has no valid end date.
DEFAULT_CAMPAIGN_DAYS = 7


def cast_columns(raw_df: DataFrame, table: str) -> DataFrame:
    """Parse string columns into their schema types, leaving the table's ID column unchanged."""
    string_columns = {
        name for name, data_type in raw_df.dtypes if data_type == "string"
    }
    return raw_df.withColumns(
        {
            field.name: parse_column(field.name, field.dataType)
            for field in get_input_fields(table)
            if field.name in string_columns and field.name != get_id_column(table)
        }
    )


def zero_fill(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with 0, treating a missing value as no activity."""
    return frame.fillna(0, subset=list(columns))


def normalize_labels(
    frame: DataFrame, if_missing: str, **casings: Callable[[str], Column]
) -> DataFrame:
    """Normalize the casing of the given columns so that they group consistently.

    Nulls and ``nan`` strings are replaced with ``if_missing``.
    """
    return frame.withColumns(
        {
            column: F.coalesce(
                F.nullif(case_fn(column), F.lit("Nan")), F.lit(if_missing)
            )
            for column, case_fn in casings.items()
        }
    )


def impute_engagement_rate(influencers: DataFrame) -> DataFrame:
    """Impute null rates with the exact median and flag rates at or above it as ``High``.

    The median's aggregation buffer holds one count per distinct rate, so the column type bounds its
    size. Rates are scaled to integer hundredths so that the midpoint of two values is exact.
    """
    median_sql = "CAST(median(int(engagement_rate * 100)) AS decimal(6,1)) / 100"
    imputed_rate_sql = "coalesce(engagement_rate, median_rate)"
    rate_columns = {
        "engagement_rate": F.expr(imputed_rate_sql).cast(RATE),
        "high_engagement_flag": F.expr(
            f"IF({imputed_rate_sql} >= median_rate, 'High', 'Low')"
        ),
    }
    with_median = influencers.withColumn(
        "median_rate", influencers.selectExpr(median_sql).scalar()
    )
    return with_median.withColumns(rate_columns).drop("median_rate")


def fill_end_date_and_duration(
    campaigns: DataFrame, default_days: int = DEFAULT_CAMPAIGN_DAYS
) -> DataFrame:
    """Fill null end dates with the start date plus ``default_days``, and add the duration.

    The duration is clamped to at least 1 so it is a safe divisor. It is null if the start is null.
    """
    end_date_sql = (
        f"coalesce(campaign_end_date, date_add(campaign_start_date, {default_days}))"
    )
    days_sql = f"datediff({end_date_sql}, campaign_start_date)"
    duration_sql = f"IF({days_sql} < 1, 1, {days_sql})"
    return campaigns.withColumns(
        {
            "campaign_end_date": F.expr(end_date_sql),
            "campaign_duration_days": F.expr(duration_sql),
        }
    )


def flag_repeat_brands(campaigns: DataFrame, bookings: DataFrame) -> DataFrame:
    """Flag campaigns whose brand appears in more than one row of ``bookings``.

    Joins against single-booking brands on both the brand ID and a hash of the campaign ID.
    Including the campaign in the join key avoids skew from brands with many campaigns.
    """
    single_booking_brands = (
        bookings.groupBy(F.expr("brand_id AS sole_brand"))
        .agg(
            F.expr("max(xxhash64(campaign_id)) AS sole_campaign"),
            F.expr("count(*) AS bookings"),
        )
        .filter("bookings = 1")
    )
    join_condition = F.expr(
        "brand_id = sole_brand AND xxhash64(campaign_id) = sole_campaign"
    )
    return campaigns.join(single_booking_brands, join_condition, "left").selectExpr(
        *campaigns.columns,
        "IF(brand_id IS NULL OR bookings = 1, 'No', 'Yes') AS is_repeat_brand",
    )


def add_quality_flags(performance_with_budget: DataFrame) -> DataFrame:
    """Flag rows with revenue above the full campaign budget, negative revenue or no engagement."""
    return performance_with_budget.selectExpr(
        "*",
        "IF(revenue_generated > campaign_budget, 'High', 'Low') AS roi_flag",
        "IF(revenue_generated < 0, 'Yes', 'No') AS revenue_anomaly",
        "IF(likes = 0 AND comments = 0 AND shares = 0, 'Yes', 'No') AS zero_engagement_flag",
    )


def drop_copies(
    frame: DataFrame,
    table: str,
    trust_ids: bool,
    dealt_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate rows, using map-side partial aggregation before the shuffle.

    With ``trust_ids``, rows that share an ID are assumed to be identical. The other columns need
    no comparison, so column pruning lets Spark read, parse and shuffle only those a query uses.
    If the input is already partitioned by the ``dealt_by`` columns, no shuffle is needed;
    duplicates must have the same values in those columns.
    With ``partitions``, rows are first repartitioned by ID and deduplicated within each partition.
    """
    if partitions:
        frame = frame.repartition(partitions, get_id_column(table))
    if not trust_ids:
        return frame.dropDuplicates()
    # Aggregating a string column forces a sort aggregate; grouping by it allows a hash aggregate.
    group_keys = [
        name
        for name in frame.columns
        if name in (get_id_column(table), "campaign_id", *dealt_by)
    ]
    # For identical values ``max`` is equivalent to ``first`` and shuffles half as many fields.
    agg_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in frame.columns
        if name not in group_keys
    ]
    return frame.groupBy(group_keys).agg(*agg_exprs)
