"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorlens.functions import arithmetic, casing
from sponsorlens.functions.dates import utc_date
from sponsorlens.functions.parsing import MISSING_MARKERS, parse_column
from sponsorlens.operators.tables import create_summary_df
from sponsorlens.sources.schemas import COUNT, DATE, MONEY, RATE, TEXT


def evaluate(spark, expression: Column, rows: list[tuple], schema: str) -> list:
    return [
        row[0]
        for row in create_summary_df(spark, rows, schema).select(expression).collect()
    ]


def evaluate_on_strings(spark, expression: Column, texts) -> dict:
    values = evaluate(spark, expression, [(text,) for text in texts], "text string")
    return dict(zip(texts, values, strict=True))


def round_half_away(value: Fraction, places: int) -> Fraction:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value >= 0 else -magnitude, 10**places)


# The malformed values are synthetic test data.
PARSING_CASES = {
    "text": (
        TEXT,
        {" ": " ", "NAN": "NAN", " NA": " NA", "na": "na"}
        | dict.fromkeys(["", None, *MISSING_MARKERS]),
    ),
    "date": (
        DATE,
        {
            text: date.fromisoformat(text)
            for text in ["2024-02-29", "1677-09-22", "2262-04-11"]
        }
        | dict.fromkeys(
            ["2023-02-30", "1677-09-21", "2262-04-12", "05/03/2024", "2024-03", None]
        )
        | dict.fromkeys(
            ["2024-03-05 00:00:00", "2024-03-05\n", " 2024-03-05", "2024-3-5"]
        ),
    ),
    "integer": (
        COUNT,
        {
            "12": 12,
            "12.0": 12,
            " 12 ": 12,
            "+012": 12,
            "1.20E+03": 1200,
            "2.5": 3,
            "-2.5": -3,
        }
        | {
            "0.49999999999999999999": 0,
            "2147483647.4": 2**31 - 1,
            "-2147483648": -(2**31),
        }
        | {"1e-999999999": 0, "0e999": 0, "0" * 60 + "7": 7}
        | dict.fromkeys(
            ["2147483647.5", "1e999999999999", "9" * 5000, "1,200", "1.2k", "12+"]
        )
        | dict.fromkeys(
            ["inf", "NaN", " ", ".", "12\n", "\t12", "١٢", "1d", "0x10", "1e", None]
        ),
    ),
    "money": (
        MONEY,
        {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "5e-3": Decimal("0.01")}
        | {"9999999999.994": Decimal("9999999999.99"), "1." + "4" * 60: Decimal("1.44")}
        | dict.fromkeys(["9999999999.995", "4,50", "99999999999999"]),
    ),
    "rate": (RATE, {"999.994": Decimal("999.99"), "999.995": None, "8%": None}),
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parse_column(spark, kind):
    data_type, expected = PARSING_CASES[kind]
    assert (
        evaluate_on_strings(spark, parse_column("text", data_type), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("function", "python"),
    [(casing.title_case, str.title), (casing.capitalize, str.capitalize)],
)
def test_casing_matches_python(spark, function, python):
    rng = random.Random(1)
    texts = ["osk-on-tarrow", "sector 9b", "L'AMBREVÉ", " SaaS", "ΟΔΟΣ", "ΑΣ", "a\nb"]
    texts += [
        "".join(rng.choices("aBéÉжЖßǆİﬁ星🎉𐐀 -'.9", k=rng.randint(1, 8)))
        for _ in range(2000)
    ]
    assert evaluate_on_strings(spark, function("text"), texts) == {
        text: python(text) for text in texts
    }


@pytest.mark.parametrize("places", [2, 3, 4, 6])
def test_ratio_rounds_exactly(spark, places):
    rng = random.Random(places)
    pairs = [
        (rng.randint(-5000, 5000), rng.choice([-160, 8, 16, 625, 3200]))
        for _ in range(500)
    ]
    # A rounding tie and one cent either side of it, with totals far beyond double precision.
    pairs += [(10**19 + cent, 2 * 10 ** (19 + places)) for cent in (-1, 0, 1)]
    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in pairs
    ]

    actual = evaluate(
        spark,
        arithmetic.ratio("a", "b", places),
        rows,
        "a decimal(32,2), b decimal(38,2)",
    )

    assert actual == [float(round_half_away(Fraction(*pair), places)) for pair in pairs]


def test_percent_rounds_ties_without_floating_point_error(spark):
    rows = [(23, 160), (-23, 160), (1, 0), (1, None), (None, 1), (2**62, 1)]
    actual = evaluate(spark, arithmetic.percent("a", "b"), rows, "a bigint, b bigint")
    assert actual == [14.38, -14.38, None, None, None, 100.0 * 2**62]


def test_row_ratio_rounds_exactly(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 60)
        for denominator in (-200, -8, 3, 40, 200)
    ]
    pairs.append((999_999_999_999, 1))

    quotient = F.expr(arithmetic.row_ratio_sql("a", "b"))
    actual = evaluate(spark, quotient, [*pairs, (1, 0)], "a bigint, b bigint")

    assert actual == [round_half_away(Fraction(*pair), 2) for pair in pairs] + [None]


def test_compare_ratio_is_exact_at_the_threshold_and_for_negative_divisors(spark):
    rows = [
        (13, 10),
        (13 * 10**17 + 1, 10**18),
        (12, 10),
        (-14, -10),
        (14, -10),
        (1, 0),
    ]
    actual = evaluate(
        spark, arithmetic.compare_ratio("a", "b", 1.3), rows, "a bigint, b bigint"
    )
    assert actual == [0, 1, -1, 1, -1, None]


@pytest.mark.parametrize(
    "amounts",
    [["0.10"] * 7, ["9999999999.98", "9999999999.99"], ["-3.50", "0", "12.25", "700"]],
)
def test_population_stddev_preserves_precision(spark, amounts):
    values = [Decimal(amount) for amount in amounts]
    stddev = arithmetic.population_stddev("count(*)", "sum(x)", "sum(x * x)")

    [actual] = evaluate(
        spark, stddev, [(value,) for value in values], "x decimal(12,2)"
    )

    assert actual == pytest.approx(float(statistics.pstdev(values)), rel=1e-12, abs=0)


def test_utc_date_ignores_the_session_time_zone(spark_at_scale):
    timestamps = ["2024-03-05 23:59:59.999999Z", "1969-12-31 23:59:59.5Z"]
    actual = evaluate_on_strings(
        spark_at_scale, utc_date("timestamp(text)"), timestamps
    )
    assert list(actual.values()) == [date(2024, 3, 5), date(1969, 12, 31)]
