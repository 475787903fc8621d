"""Supplementary dashboard datasets: case-insensitive breakdowns and full rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.dashboards.audience import campaign_engagement_scores
from sponsorlens.dashboards.partnerships import influencer_efficiency
from sponsorlens.functions.arithmetic import money, ratio
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.ordering import add_running_totals
from sponsorlens.operators.tables import prepend_labels, aggregate_by, union_all
from sponsorlens.plans.rollups import Rollups
from sponsorlens.sources.scratch import materialize

BREAKDOWN_DIMENSIONS = ("campaign_status", "platform", "campaign_type")


def case_blind_breakdowns(
    rollups: Rollups, collation: str = "UNICODE_CI_AI"
) -> DataFrame:
    """Aggregate metrics by status, platform and campaign type, grouping values by ``collation``.

    Each group is labelled with its most frequent spelling. Campaigns with a null type are excluded
    from that dimension, and engagement per impression is null for a blank type.
    """
    campaigns = rollups.partnered_campaigns
    map_args_sql = ", ".join(f"'{name}', {name}" for name in BREAKDOWN_DIMENSIONS)
    unpivoted = (
        campaigns.selectExpr(
            "*", f"explode(map({map_args_sql})) AS (dimension, spelling)"
        )
        .filter("spelling IS NOT NULL OR dimension != 'campaign_type'")
        .withColumn("bar", F.collate("spelling", collation))
    )
    additive_aggs = {
        name: f"sum({name})" for name in ("revenue", "engagement", "impressions")
    } | {
        "proxy_revenue": "sum(proxy_revenue)",
        "campaigns": "count(*)",
        "rates": "sum(engagement_rate * measurements)",
        "rated_rows": "sum(measurements) FILTER (WHERE engagement_rate IS NOT NULL)",
    }
    # Grouping sets yield per-spelling and per-influencer rows in one pass; sum only the former.
    group_keys = ["dimension", "bar"]
    is_spelling_row = F.col("influencer_id").isNull()
    subtotals = unpivoted.groupingSets(
        [[*group_keys, "spelling"], [*group_keys, "influencer_id"]],
        *group_keys,
        "spelling",
        "influencer_id",
    ).agg(
        *(
            F.when(is_spelling_row, F.expr(sql)).alias(name)
            for name, sql in additive_aggs.items()
        )
    )
    group_aggs = {
        "label": "min_by(spelling, struct(-campaigns, spelling)) FILTER (WHERE campaigns > 0)",
        "influencer_count": "count(influencer_id)",
    }
    impressions_sql = (
        "IF(dimension = 'campaign_type' AND trim(label) = '', NULL, impressions)"
    )
    return aggregate_by(
        subtotals,
        group_keys,
        group_aggs | {name: f"sum({name})" for name in additive_aggs},
    ).select(
        "dimension",
        "label",
        F.col("campaigns").alias("campaign_count"),
        "influencer_count",
        money("revenue").alias("revenue"),
        ratio("rates", "rated_rows").alias("avg_engagement_rate"),
        ratio("engagement", impressions_sql, 4).alias("engagement_per_impression"),
        ratio("proxy_revenue", "campaigns").alias("scalability_score"),
    )


def efficiency_rankings(rollups: Rollups) -> DataFrame:
    """Rank influencers by engagement per follower and campaigns by cost-effectiveness.

    Ties on the rounded score share a rank, and null scores rank last.
    """
    rollups = rollups.with_stored_campaigns()
    rankings = {
        "engagement_per_follower": (influencer_efficiency(rollups), "influencer_id"),
        "cost_effectiveness_score": (
            campaign_engagement_scores(rollups),
            "campaign_id",
        ),
    }
    return union_all(
        _add_rank(
            prepend_labels(
                scores.select(id_column, metric).toDF("entity_id", "score"),
                ranking=metric,
            )
        )
        for metric, (scores, id_column) in rankings.items()
    ).orderBy("ranking", "rank", "entity_id")


def _add_rank(scores: DataFrame) -> DataFrame:
    keyed_scores = materialize(
        scores.selectExpr("*", "coalesce(score, double('-inf')) AS level")
    )
    score_counts = aggregate_by(keyed_scores, ["level"], {"tied": "count(*)"})
    running_counts = materialize(
        add_running_totals(score_counts, [F.desc("level")], {"so_far": "tied"})
    )
    joined = lookup_join(keyed_scores, running_counts, "level", row_id="entity_id")
    return joined.selectExpr(*scores.columns, "so_far - tied + 1 AS rank")
