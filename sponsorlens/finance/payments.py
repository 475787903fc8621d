"""Reconciliation of payments against campaign budgets and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.finance.roi import campaigns_with_revenue
from sponsorlens.functions.arithmetic import money, ratio
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.rollups import Rollups

_PAYMENT_AGGREGATES = {
    "payment_count": "count(*)",
    "paid": "sum(amount_paid) FILTER (WHERE payment_status = 'Paid')",
    "pending": "sum(amount_paid) FILTER (WHERE payment_status = 'Pending')",
}

_SETTLEMENT_STATUS_SQL = """
    CASE WHEN campaign_budget IS NULL THEN 'no_budget'
         WHEN paid = campaign_budget THEN 'settled'
         WHEN paid < campaign_budget THEN 'underpaid'
         ELSE 'overpaid' END"""


def payment_reconciliation(rollups: Rollups) -> DataFrame:
    """Return each campaign's paid, pending and outstanding amounts, and revenue per unit paid.

    Refunds count as negative payments. Payments with no matching campaign are excluded here and
    reported by ``quality.checks.orphans``.
    """
    payment_totals = aggregate_by(
        rollups.portfolio.payments, ["campaign_id"], _PAYMENT_AGGREGATES
    )
    return (
        campaigns_with_revenue(rollups)
        .join(payment_totals, "campaign_id", "left")
        .fillna(0, list(_PAYMENT_AGGREGATES))
        .select(
            "campaign_id",
            "campaign_budget",
            *_PAYMENT_AGGREGATES,
            "revenue",
            money("campaign_budget - paid").alias("outstanding"),
            F.expr(_SETTLEMENT_STATUS_SQL).alias("settlement"),
            ratio("revenue", "paid").alias("realized_roi_ratio"),
        )
    )
