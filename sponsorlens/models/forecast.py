"""Forecast daily revenue per platform from a linear trend and day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators.tables import aggregate_by, union_all
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.sources.scratch import materialize

# Separating the trend from weekly seasonality requires two observations of each weekday.
MIN_HISTORY_DAYS = 14

_WEEKDAY_MOMENTS = {
    "days": "count(*)",
    "latest_day": "max(day)",
    "mean_day": "avg(day)",
    "mean_revenue": "avg(revenue)",
    "day_spread": "regr_sxx(revenue, day)",
    "joint_spread": "regr_sxy(revenue, day)",
}


def aggregate_daily_platform_revenue(portfolio: Portfolio) -> DataFrame:
    """Return total ``revenue`` per ``platform`` and measurement ``date``."""
    dated_rows = views.executive_analytics(portfolio).filter("date IS NOT NULL")
    return aggregate_by(
        dated_rows, ["platform", "date"], {"revenue": "double(sum(revenue_generated))"}
    )


def daily_revenue_forecast(portfolio: Portfolio, weeks: int = 4) -> DataFrame:
    """Forecast each platform's daily revenue for ``weeks`` weeks after the latest measurement."""
    return fit_and_forecast(
        materialize(aggregate_daily_platform_revenue(portfolio)), weeks
    )


def forecast_backtest(portfolio: Portfolio, weeks: int = 4) -> DataFrame:
    """Hold out the latest weeks, forecast them, and report each platform's mean absolute error.

    ``naive_error`` is the error of a baseline that repeats the preceding weeks, which the forecast
    should beat. Days without measurements count as 0, so a platform that first appears in the
    holdout period is forecast as 0.
    """
    aligned = _align_to_calendar(
        materialize(aggregate_daily_platform_revenue(portfolio))
    )
    daily_revenue = aligned.selectExpr(
        "platform", "date_from_unix_date(day) AS date", "revenue"
    )
    history = materialize(daily_revenue)
    cutoff = history.agg(F.date_sub(F.max("date"), 7 * weeks)).scalar()
    series = [
        fit_and_forecast(history.filter(F.col("date") <= cutoff), weeks).toDF(
            "platform", "date", "forecast"
        ),
        history.selectExpr(
            "platform", f"date_add(date, {7 * weeks}) AS date", "revenue AS naive"
        ),
        history,
    ]
    sum_aggs = {name: f"sum({name})" for name in ("forecast", "naive", "revenue")}
    comparison = aggregate_by(union_all(series), ["platform", "date"], sum_aggs)
    error_metrics = {
        "days": "count(*)",
        "mean_revenue": "avg(revenue)",
        "forecast_error": "avg(abs(forecast - revenue))",
        "naive_error": "avg(abs(naive - revenue))",
    }
    return aggregate_by(
        comparison.filter("forecast IS NOT NULL").fillna(0), ["platform"], error_metrics
    )


def fit_and_forecast(history: DataFrame, weeks: int) -> DataFrame:
    """Fit one slope and seven weekday intercepts per platform by least squares, and extrapolate.

    All platforms share one date range, with missing days filled with 0. The fit has a closed form:
    the slope is pooled across the per-weekday regressions, and each weekday's line passes through
    its mean day and mean revenue.
    """
    weekday_stats = aggregate_by(
        _align_to_calendar(history).selectExpr("*", "pmod(day, 7) AS weekday"),
        ["platform", "weekday"],
        _WEEKDAY_MOMENTS,
    )
    platform_window = "OVER (PARTITION BY platform)"
    return (
        weekday_stats.selectExpr(
            "*",
            f"sum(days) {platform_window} AS history_days",
            f"try_divide(sum(joint_spread) {platform_window}, sum(day_spread) {platform_window}) AS slope",
        )
        .filter(F.col("history_days") >= MIN_HISTORY_DAYS)
        .selectExpr(
            "*",
            f"explode(sequence(latest_day + 7, latest_day + {7 * weeks}, 7)) AS day",
        )
        .selectExpr(
            "platform",
            "date_from_unix_date(day) AS forecast_date",
            "mean_revenue + slope * (day - mean_day) AS forecast_revenue",
        )
    )


def _align_to_calendar(history: DataFrame) -> DataFrame:
    """Return ``revenue`` per ``platform`` and epoch ``day``, zero-filled over the global range."""
    observed = history.selectExpr("platform", "unix_date(date) AS day", "revenue")
    day_range = observed.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    date_spine = (
        observed.select("platform")
        .distinct()
        .withColumn("span", day_range.scalar())
        .selectExpr(
            "platform",
            "explode(sequence(span.first, span.last)) AS day",
            "0D AS revenue",
        )
    )
    # Union and sum instead of joining, so that rows with a null platform also match.
    return aggregate_by(
        date_spine.unionByName(observed),
        ["platform", "day"],
        {"revenue": "sum(revenue)"},
    )
