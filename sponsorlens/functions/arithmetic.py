"""Exact ratios and threshold comparisons that return null for a zero or null divisor.

Reported metrics round half away from zero. Doubles cannot do this reliably (``23 / 160 * 100``
evaluates to just below 14.375), and dividing maximum-precision Spark decimals keeps only six
decimal places, which causes double rounding. Integer division avoids both problems. Operands must
have at most two decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money(amount: str) -> Column:
    """Cast an amount to the decimal type used for all reported monetary totals."""
    return F.expr(f"CAST({amount} AS {MONEY_TOTAL_TYPE})")


def ratio(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return the quotient as a double, exactly rounded to ``scale`` decimal places."""
    return F.expr(
        f"CAST({_rounded_quotient_sql(numerator, denominator, scale, 1)} AS double)"
    )


def percent(part: str, total: str, result_type: str = "double") -> Column:
    """Return ``part`` as a percentage of ``total``, exactly rounded to two decimal places."""
    return F.expr(
        f"CAST({_rounded_quotient_sql(part, total, 2, 100)} AS {result_type})"
    )


def percent_change(value: str, base: str, result_type: str = "double") -> Column:
    """Return the percent change from ``base`` to ``value``, dividing by the signed base."""
    return percent(f"({value}) - ({base})", base, result_type)


def percent_of_rows(condition: str) -> Column:
    """Aggregate function: return the percentage of rows for which ``condition`` is true."""
    return percent(f"count_if({condition})", "count(*)")


def mean_of_ratios(numerator: str, denominator: str) -> Column:
    """Aggregate function: return the unrounded mean of per-row ratios as a double.

    Ratios are summed as decimals, so threshold comparisons do not depend on row order.
    """
    quotient = f"try_divide(CAST({numerator} AS {MONEY_TOTAL_TYPE}), {denominator})"
    return F.expr(f"double(try_divide(sum({quotient}), count({quotient})))")


def row_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers to two decimal places, cheap enough to run per fact row.

    Uses 64-bit integer arithmetic: ``x`` rounded half away from zero is ``trunc(2x) - trunc(x)``.
    """
    dividend = f"bigint({numerator})"
    divisor = f"nullif(bigint({denominator}), 0)"
    hundredths = f"200 * {dividend} div {divisor} - 100 * {dividend} div {divisor}"
    return f"CAST(CAST({hundredths} AS decimal(15,0)) * 0.01 AS decimal(18,2))"


def compare_ratio(numerator: str, denominator: str, threshold: float) -> Column:
    """Return 1, 0 or -1 if the unrounded ratio is above, equal to or below ``threshold``."""
    diff = f"{_wide_decimal_sql(numerator)} - {threshold}BD * {_wide_decimal_sql(denominator)}"
    return F.expr(f"sign({diff}) * sign(nullif({denominator}, 0))")


def population_stddev(count: str, total: str, sum_of_squares: str) -> Column:
    """Compute the population standard deviation from an exact count, sum and sum of squares.

    The sums are first centred on the mean in decimal arithmetic, which avoids catastrophic
    cancellation in floating point and returns exactly zero for identical values.
    """
    mean = f"CAST(try_divide({_wide_decimal_sql(total)}, {count}) AS decimal(14,2))"
    centred_sum = f"({total} - {count} * {mean})"
    centred_sum_of_squares = f"({sum_of_squares} - {mean} * ({total} + {centred_sum}))"
    return F.expr(
        f"sqrt(try_divide(double({centred_sum_of_squares}), {count})"
        f" - pow(try_divide(double({centred_sum}), {count}), 2))"
    )


def _wide_decimal_sql(value: str) -> str:
    return f"CAST({value} AS decimal(38,2))"


def _rounded_quotient_sql(
    numerator: str, denominator: str, scale: int, multiplier: int
) -> str:
    """Build SQL that truncates the quotient to ``scale + 1`` places and rounds on the last digit."""
    scale_factor = 10 ** (scale + 1)
    scaled = f"({_wide_decimal_sql(numerator)} * {multiplier * scale_factor})"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return f"round({truncated}, -1) / {scale_factor}"
