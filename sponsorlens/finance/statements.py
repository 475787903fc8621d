"""Monthly financial statements per brand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sponsorlens.functions.arithmetic import money
from sponsorlens.operators.tables import aggregate_by, union_all
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.plans.rollups import EFFECTIVE_END_DATE

_AMOUNT_COLUMNS = ("accrued_budget", "paid", "revenue")


def brand_monthly_statement(portfolio: Portfolio) -> DataFrame:
    """Return accrued budget, amount paid, revenue and running unpaid balance per brand and month.

    Budgets accrue evenly over each campaign's booked days. Amounts without a date are grouped under
    a null month, which is excluded from the balance.
    """
    campaigns = portfolio.campaigns
    paid_payments = portfolio.payments.filter("payment_status = 'Paid'")
    monthly_amounts = union_all(
        [
            _aggregate_by_month(paid_payments, "payment_date", paid="sum(amount_paid)"),
            _aggregate_by_month(
                portfolio.measurements, "date", revenue="sum(revenue_generated)"
            ),
        ]
    ).join(campaigns.select("campaign_id", "brand_id"), "campaign_id")
    monthly_totals = aggregate_by(
        union_all([monthly_amounts, _compute_monthly_accruals(campaigns)]),
        ["brand_id", "month"],
        {name: f"coalesce(sum({name}), 0)" for name in _AMOUNT_COLUMNS},
    )
    unpaid = "IF(month IS NULL, NULL, accrued_budget - paid)"
    return monthly_totals.select(
        "brand_id",
        "month",
        *(money(name).alias(name) for name in _AMOUNT_COLUMNS),
        money(f"sum({unpaid}) OVER (PARTITION BY brand_id ORDER BY month)").alias(
            "unpaid_to_date"
        ),
    )


def _aggregate_by_month(
    df: DataFrame, date_column: str, **aggregates: str
) -> DataFrame:
    with_month = df.selectExpr("*", f"trunc({date_column}, 'month') AS month")
    return aggregate_by(with_month, ["campaign_id", "month"], aggregates)


def _compute_monthly_accruals(campaigns: DataFrame) -> DataFrame:
    """Prorate budgets by month, rounding the cumulative accrual so months sum to the exact budget."""
    booked_days = f"(datediff({EFFECTIVE_END_DATE}, campaign_start_date) + 1)"

    def accrued_before_sql(date: str) -> str:
        elapsed_days = (
            f"least(greatest(datediff({date}, campaign_start_date), 0), {booked_days})"
        )
        return f"round(campaign_budget * {elapsed_days} / {booked_days}, 2)"

    start_month = "trunc(campaign_start_date, 'month')"
    offsets = f"sequence(0, int(months_between(trunc({EFFECTIVE_END_DATE}, 'month'), {start_month})))"
    accrual = (
        f"{accrued_before_sql('add_months(month, 1)')} - {accrued_before_sql('month')}"
    )
    return (
        campaigns.selectExpr("*", f"explode_outer({offsets}) AS step")
        .selectExpr("*", f"add_months({start_month}, step) AS month")
        .selectExpr(
            "brand_id",
            "month",
            f"IF(month IS NULL, campaign_budget, {accrual}) AS accrued_budget",
        )
    )
