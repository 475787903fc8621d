"""Per-table cleaning pipelines that apply the cleaning steps in order.

The median engagement rate and the booking count per brand are computed before deduplication.
Implausible rows are kept; ``sponsorlens.quality`` reports them. See ``steps.drop_copies`` for the
``trust_ids`` and ``partitions`` parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sponsorlens.cleaning import steps
from sponsorlens.functions.casing import capitalize, title_case
from sponsorlens.sources.schemas import METRIC_COLUMNS

# Default labels for missing values.
MISSING_BRAND_DETAIL = "Nan"
MISSING_INFLUENCER_CITY = "Unknown"
MISSING_PAYMENT_STATUS = "Pending"


def clean_brands(
    raw: DataFrame, trust_ids: bool = False, partitions: int | None = None
) -> DataFrame:
    """Parse onboarding dates and normalize the casing of cities and industries."""
    return (
        steps.cast_columns(raw, "brands")
        .transform(
            steps.normalize_labels,
            MISSING_BRAND_DETAIL,
            city=title_case,
            industry=capitalize,
        )
        .transform(steps.drop_copies, "brands", trust_ids, partitions=partitions)
    )


def clean_influencers(
    raw: DataFrame, trust_ids: bool = False, partitions: int | None = None
) -> DataFrame:
    """Impute engagement rates with the median, flag high engagement and normalize cities."""
    return (
        steps.cast_columns(raw, "influencers")
        .transform(steps.impute_engagement_rate)
        .transform(steps.normalize_labels, MISSING_INFLUENCER_CITY, city=title_case)
        .transform(steps.drop_copies, "influencers", trust_ids, partitions=partitions)
    )


def clean_campaigns(
    raw: DataFrame, trust_ids: bool = False, partitions: int | None = None
) -> DataFrame:
    """Parse dates, fill missing end dates, and add the duration and the repeat-brand flag."""
    bookings = steps.cast_columns(raw, "campaigns")
    return (
        steps.fill_end_date_and_duration(bookings)
        .transform(steps.drop_copies, "campaigns", trust_ids, partitions=partitions)
        .transform(steps.flag_repeat_brands, bookings)
    )


def parse_measurements(raw: DataFrame) -> DataFrame:
    """Parse dates and metrics in a batch or streaming DataFrame. Other columns pass through."""
    return steps.zero_fill(steps.cast_columns(raw, "performance"), METRIC_COLUMNS)


def clean_measurements(
    raw: DataFrame, trust_ids: bool = False, partitions: int | None = None
) -> DataFrame:
    """Parse and deduplicate the performance table.

    Quality flags are added separately because they require each campaign's budget.
    """
    parsed = parse_measurements(raw)
    return steps.drop_copies(parsed, "performance", trust_ids, partitions=partitions)


def clean_payments(
    raw: DataFrame, trust_ids: bool = False, partitions: int | None = None
) -> DataFrame:
    """Parse dates and amounts, normalize statuses and default missing statuses to pending."""
    return (
        steps.cast_columns(raw, "payments")
        .transform(
            steps.normalize_labels, MISSING_PAYMENT_STATUS, payment_status=capitalize
        )
        .transform(steps.zero_fill, ["amount_paid"])
        .transform(steps.drop_copies, "payments", trust_ids, partitions=partitions)
    )
