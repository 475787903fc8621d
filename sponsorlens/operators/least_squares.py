"""Per-group ordinary least squares in a single aggregation.

Spark sums the pairwise products of the variables, which are sufficient statistics for the fit.
The sums are integers, so each group's normal equations can be solved in exact rational
arithmetic. Singular systems are therefore detected without a numerical tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_matrix(predictors: Sequence[str], response: str) -> Column:
    """Build an aggregate of summed pairwise products of a constant, predictors and response.

    All variables must be non-null integers of at most 12 digits.
    """
    variables = [
        f"CAST({name} AS decimal(12,0))" for name in ("1", *predictors, response)
    ]

    def sum_of_products(left: str, right: str) -> str:
        # Sort the operands so that symmetric entries share an expression and are computed once.
        return f"sum({' * '.join(sorted((left, right)))})"

    rows = (
        ", ".join(sum_of_products(left, right) for right in variables)
        for left in variables
    )
    return F.array(*(F.expr(f"array({row})") for row in rows))


def solve_least_squares(moments: Column | str) -> Column:
    """Return a struct of ``coefficients`` (intercept first) and ``rmse``, both null if singular."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def fit(matrix) -> tuple[list[float] | None, float | None]:
        rows = [[Fraction(value) for value in row] for row in matrix]
        num_observations = rows[0][0]
        for i in range(len(rows) - 1):
            pivot = rows[i][i]
            if pivot == 0:
                return None, None
            pivot_row = [value / pivot for value in rows[i]]
            rows = [
                [
                    value - row[i] * pivot_entry
                    for value, pivot_entry in zip(row, pivot_row)
                ]
                for row in rows
            ]
            rows[i] = pivot_row
        *coefficients, squared_error = (row[-1] for row in rows)
        return [float(value) for value in coefficients], math.sqrt(
            squared_error / num_observations
        )

    @F.pandas_udf("coefficients array<double>, rmse double")
    def fit_batch(matrices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit, matrices), columns=["coefficients", "rmse"])

    return fit_batch(moments)
