"""Pearson and Spearman correlations between campaign measures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from sponsorlens.functions.arithmetic import percent_change
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.ordering import add_running_totals
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.rollups import Rollups
from sponsorlens.sources.scratch import materialize

MEASURES = """campaign_budget campaign_duration_days followers_count engagement_rate impressions
              clicks engagement conversions revenue roi_pct""".split()


def campaign_metric_correlations(rollups: Rollups) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of measures.

    Each pair uses the campaigns where both measures are non-null. Ranks are exact, and ties get
    their average rank. A constant measure yields null.
    """
    roi = percent_change("revenue", "campaign_budget")
    campaigns = materialize(
        rollups.partnered_campaigns.withColumn("roi_pct", roi).selectExpr(
            "campaign_id", *(f"double({name}) AS {name}" for name in MEASURES)
        )
    )
    pairs_sql = ", ".join(
        f"struct('{a}', '{b}', {a}.value, {b}.value, {a}.ranks[{j}], {b}.ranks[{i}])"
        for (i, a), (j, b) in combinations(enumerate(MEASURES), 2)
    )
    # Add an all-null row so that every pair appears in the output, even for empty input.
    placeholder_row = campaigns.sparkSession.range(1)
    observations = (
        _add_ranks(campaigns)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .selectExpr(
            f"inline(array({pairs_sql})) AS (measure_a, measure_b, a, b, rank_a, rank_b)"
        )
    )
    aggregations = {
        "campaigns": "count(a, b)",
        "pearson": _correlation_sql("a", "b"),
        "spearman": _correlation_sql("rank_a", "rank_b"),
    }
    return aggregate_by(observations, ["measure_a", "measure_b"], aggregations)


def _add_ranks(campaigns: DataFrame) -> DataFrame:
    """Replace each measure with a struct of its ``value`` and its pairwise ``ranks``.

    ``ranks[i]`` is the rank among the campaigns where the i-th measure is also non-null. All
    measures are ranked in a single running total. This offsets each measure's ranks by a constant,
    which does not affect the correlations.
    """
    levels_sql = ", ".join(
        f"struct('{name}' AS measure, {name} AS value)" for name in MEASURES
    )
    unpivoted = campaigns.selectExpr(
        "*", f"explode(array({levels_sql})) AS level"
    ).filter("level.value IS NOT NULL")
    counts = aggregate_by(
        unpivoted, ["level"], {name: f"count({name})" for name in MEASURES}
    )
    running_counts = add_running_totals(
        counts, ["level"], {f"{name}_so_far": name for name in MEASURES}
    )
    ranks_sql = ", ".join(f"{name}_so_far - {name} / 2" for name in MEASURES)
    ranked = lookup_join(
        unpivoted.select("campaign_id", "level"),
        materialize(running_counts.selectExpr("level", f"array({ranks_sql}) AS ranks")),
        "level",
        row_id="campaign_id",
    )
    pivot_template = (
        "first(struct(level.value, ranks)) FILTER (WHERE level.measure = '{}')"
    )
    return aggregate_by(
        ranked,
        ["campaign_id"],
        {name: pivot_template.format(name) for name in MEASURES},
    )


def _correlation_sql(x: str, y: str) -> str:
    """Build the SQL for the Pearson correlation of two columns, which is null if one is constant.

    Constants are detected by comparing min and max, since floating-point error can give them a
    small non-zero variance.
    """
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
        for name in (x, y)
    )
    denominator = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return f"IF({has_variance}, try_divide(regr_sxy({y}, {x}), {denominator}), NULL)"
