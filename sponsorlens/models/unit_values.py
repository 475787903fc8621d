"""Estimate the revenue per conversion, click and engagement on each platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators import least_squares
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import Portfolio

PREDICTORS = {
    "per_conversion": "conversions",
    "per_click": "clicks",
    "per_engagement": views.ENGAGEMENT,
}


def fit_unit_values(portfolio: Portfolio, min_measurements: int = 100) -> DataFrame:
    """Regress recorded revenue on conversions, clicks and engagement for each platform.

    ``proxy_rmse`` is the error of the flat revenue per conversion that the growth page assumes,
    as a baseline for ``model_rmse``. The fit is null where the predictors are collinear.
    """
    moments = least_squares.moment_matrix(
        list(PREDICTORS.values()), "revenue_generated * 100"
    )
    proxy_error = (
        f"double(revenue_generated) - {views.REVENUE_PER_CONVERSION}D * conversions"
    )
    fitted_df = (
        views.executive_analytics(portfolio)
        .groupBy("platform")
        .agg(
            F.count("*").alias("measurements"),
            moments.alias("moments"),
            F.expr(f"sqrt(avg(pow({proxy_error}, 2))) AS proxy_rmse"),
        )
        .filter(F.col("measurements") >= min_measurements)
        .withColumn("in_cents", least_squares.solve_least_squares("moments"))
    )
    return fitted_df.selectExpr(
        "platform",
        "measurements",
        *(
            f"in_cents.coefficients[{index}] / 100 AS {name}"
            for index, name in enumerate(["intercept", *PREDICTORS])
        ),
        "in_cents.rmse / 100 AS model_rmse",
        "proxy_rmse",
    )
