"""Recommend new influencers for each brand.

The score of a brand-influencer pair is ``affinity * popularity * expected_return``:

* ``affinity`` is the share of the brand's partners that cover the influencer's topic. It is
  smoothed towards the industry's topic shares, which dominate for brands with few partners.
* ``popularity`` is the influencer's share of all partnerships in that topic.
* ``expected_return`` is the typical revenue per unit of budget of the influencer's campaigns. It is
  smoothed towards the platform average, which dominates for influencers with few campaigns.

The first two factors estimate the probability of the partnership and the third its value. Within a
topic all brands rank influencers in the same order, so a brand's best candidates are at the top of
the rankings for its own topics or for its industry. This gives the exact top N without scoring
every pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorlens.models import DEFAULT_CUTOFF
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.ordering import RankedLists
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.sources.scratch import materialize

# Pseudo-counts for the priors: the industry's topic shares and the platform's average return.
INDUSTRY_PRIOR_WEIGHT = 20
PLATFORM_PRIOR_WEIGHT = 10

# Cleaned data has no empty strings, so '' is a safe sentinel for "missing" and "all industries".
_MISSING_CATEGORY_SQL = "''"

_PARTNERSHIP_KEYS = ["brand_id", "influencer_id"]


def build_partnership_history(
    partnered_campaigns: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Aggregate campaigns by brand and influencer, with the count and sum of their log returns."""
    revenue = aggregate_by(
        measurements, ["campaign_id"], {"revenue": "sum(revenue_generated)"}
    )
    campaigns = partnered_campaigns.join(revenue, "campaign_id", "left")
    log_return = """CASE WHEN campaign_budget > 0 AND revenue IS NOT NULL
                         THEN log1p(double(greatest(revenue, 0)) / campaign_budget) END"""
    return aggregate_by(
        campaigns.selectExpr(
            "* EXCEPT (platform)",
            f"coalesce(platform, {_MISSING_CATEGORY_SQL}) AS platform",
            f"coalesce(influencer_category, {_MISSING_CATEGORY_SQL}) AS topic",
            # Decimal sums are order-independent, so near ties rank the same way on every run.
            f"CAST({log_return} AS decimal(8,6)) AS log_return",
        ),
        ["brand_id", "industry", "influencer_id", "topic", "platform"],
        {"measured": "count(log_return)", "log_returns": "sum(log_return)"},
    )


def recommend_influencers(
    portfolio: Portfolio, history: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` influencers for each brand, excluding its existing partners.

    ``history`` is the output of ``build_partnership_history``. It is read several times, so it
    should be materialized.
    """
    topic_rankings = RankedLists(
        _compute_influencer_scores(portfolio, history),
        "topic",
        [F.desc("merit"), "influencer_id"],
    )
    brands = materialize(_build_brand_profiles(portfolio, history))
    topic_shares = materialize(_compute_industry_topic_shares(history))

    candidates = _get_brand_topic_candidates(
        history, brands, topic_shares, topic_rankings, top
    ).unionByName(_get_industry_candidates(brands, topic_shares, topic_rankings, top))
    max_aggs = {"score": "max(score)", "expected_return": "max(expected_return)"}
    return _select_top_new_partners(
        aggregate_by(candidates, _PARTNERSHIP_KEYS, max_aggs), history, top
    ).select("brand_id", "rank", "influencer_id", "score", "expected_return")


def recommend_by_popularity(
    portfolio: Portfolio, history: DataFrame, top: int = 10
) -> DataFrame:
    """Return each brand's ``top`` influencers by partner count, excluding its existing partners."""
    partner_counts = aggregate_by(
        history, ["influencer_id"], {"score": "count(*)", "market": "0"}
    )
    popularity_ranking = RankedLists(
        partner_counts, "market", [F.desc("score"), "influencer_id"]
    )
    requests = materialize(_build_brand_profiles(portfolio, history)).selectExpr(
        "brand_id", "0 AS market", f"partners + {top} AS depth"
    )
    recommendations = _select_top_new_partners(
        popularity_ranking.heads(requests, reader="brand_id"), history, top
    )
    return recommendations.select("brand_id", "rank", "influencer_id")


def recommendation_backtest(
    portfolio: Portfolio, cutoff: date = DEFAULT_CUTOFF, top: int = 10
) -> DataFrame:
    """Count the new partnerships from ``cutoff`` onwards that were recommended using earlier data.

    Returns one row for the model and one for the ``recommend_by_popularity`` baseline. Both
    recommend ``top`` new influencers per brand. ``typical_return`` is the revenue per unit of
    budget of the correctly predicted partnerships. The model trades some hit rate for higher
    returns, so the two metrics should be read together.
    """
    campaigns = portfolio.partnered_campaigns
    measurements = portfolio.measurements
    starts_before_cutoff = F.col("campaign_start_date") < cutoff
    train_measurements = measurements.filter(F.col("date") < cutoff)
    train_history = materialize(
        build_partnership_history(
            campaigns.filter(starts_before_cutoff), train_measurements
        )
    )
    test_history = build_partnership_history(
        campaigns.filter(~starts_before_cutoff), measurements
    )

    model_recs = recommend_influencers(portfolio, train_history, top)
    baseline_recs = recommend_by_popularity(portfolio, train_history, top)
    evaluated = (
        test_history.join(train_history, _PARTNERSHIP_KEYS, "left_anti")
        .join(
            model_recs.selectExpr(*_PARTNERSHIP_KEYS, "true AS by_model"),
            _PARTNERSHIP_KEYS,
            "left",
        )
        .join(
            baseline_recs.selectExpr(*_PARTNERSHIP_KEYS, "true AS by_hires"),
            _PARTNERSHIP_KEYS,
            "left",
        )
        .selectExpr(
            "*", "stack(2, 'model', by_model, 'most_hired', by_hires) AS (method, hit)"
        )
    )
    metrics = {
        "new_partnerships": "count(*)",
        "foreseen": "count_if(hit)",
        "typical_return": "expm1(avg(IF(hit, try_divide(double(log_returns), measured), NULL)))",
    }
    return aggregate_by(evaluated, ["method"], metrics)


def _select_top_new_partners(
    candidates: DataFrame, history: DataFrame, top: int
) -> DataFrame:
    rank_window = Window.partitionBy("brand_id").orderBy(
        F.desc("score"), "influencer_id"
    )
    new_candidates = candidates.join(history, _PARTNERSHIP_KEYS, "left_anti")
    return new_candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )


def _compute_influencer_scores(portfolio: Portfolio, history: DataFrame) -> DataFrame:
    """Compute each influencer's ``expected_return`` and ``merit`` (that return times popularity)."""
    influencer_stats = aggregate_by(
        history,
        ["influencer_id"],
        {
            "partners": "count(*)",
            "measured": "sum(measured)",
            "log_returns": "sum(log_returns)",
        },
    )
    influencers = materialize(
        portfolio.influencers.selectExpr(
            "influencer_id",
            f"coalesce(platform, {_MISSING_CATEGORY_SQL}) AS platform",
            f"coalesce(category, {_MISSING_CATEGORY_SQL}) AS topic",
        )
        .join(influencer_stats, "influencer_id", "left")
        .fillna(0)
    )
    # A platform with no measured campaigns is assumed to break even (a return of 1).
    mean_log_return = (
        "coalesce(try_divide(double(sum(log_returns)), sum(measured)), log1p(1))"
    )
    platform_priors = aggregate_by(
        influencers, ["platform"], {"typical": mean_log_return}
    )
    topic_totals = aggregate_by(
        influencers, ["topic"], {"topic_partners": "sum(partners + 1)"}
    )

    joined = influencers
    for lookup, key in ((platform_priors, "platform"), (topic_totals, "topic")):
        joined = lookup_join(
            joined, lookup, key, row_id="influencer_id", size_like=influencers
        )
    expected_return = f"""expm1((log_returns + {PLATFORM_PRIOR_WEIGHT} * typical)
                                / (measured + {PLATFORM_PRIOR_WEIGHT}))"""
    return joined.selectExpr(
        "influencer_id",
        "topic",
        f"{expected_return} AS expected_return",
        f"(partners + 1) / topic_partners * {expected_return} AS merit",
    )


def _build_brand_profiles(portfolio: Portfolio, history: DataFrame) -> DataFrame:
    """Return each brand's ``industry`` and number of ``partners``.

    Brands whose industry has no partnership history fall back to the "all industries" sentinel.
    """
    brands = portfolio.brands.select("brand_id", "industry")
    known_industries = (
        history.select("industry").distinct().selectExpr("*", "true AS is_tried")
    )
    partner_counts = aggregate_by(history, ["brand_id"], {"partners": "count(*)"})
    return (
        lookup_join(
            brands,
            known_industries,
            "industry",
            "left",
            row_id="brand_id",
            size_like=history,
        )
        .join(partner_counts, "brand_id", "left")
        .selectExpr(
            "brand_id",
            f"IF(is_tried, industry, {_MISSING_CATEGORY_SQL}) AS industry",
            "coalesce(partners, 0) AS partners",
        )
    )


def _compute_industry_topic_shares(history: DataFrame) -> DataFrame:
    """Compute each topic's ``share`` of partnerships, per industry and across all industries."""
    exploded = history.selectExpr(
        f"explode(array(industry, {_MISSING_CATEGORY_SQL})) AS industry", "topic"
    )
    topic_counts = aggregate_by(exploded, ["industry", "topic"], {"hires": "count(*)"})
    industry_totals = aggregate_by(
        topic_counts, ["industry"], {"all_hires": "sum(hires)"}
    )
    return topic_counts.join(industry_totals, "industry").selectExpr(
        "industry", "topic", "hires / all_hires AS share"
    )


def _get_brand_topic_candidates(
    history: DataFrame,
    brands: DataFrame,
    topic_shares: DataFrame,
    topic_rankings: RankedLists,
    top: int,
) -> DataFrame:
    """Return scored candidates from the topics each brand has already hired in.

    Over-fetches so that ``top`` candidates remain after existing partners are excluded.
    """
    brand_topic_counts = aggregate_by(
        history, ["brand_id", "topic"], {"own_hires": "count(*)"}
    )
    requests = (
        brand_topic_counts.join(brands, "brand_id")
        .join(topic_shares, ["industry", "topic"])
        .selectExpr("*", f"own_hires + {top} AS depth")
    )
    return _score_candidates(topic_rankings.heads(requests, reader="brand_id"))


def _get_industry_candidates(
    brands: DataFrame, topic_shares: DataFrame, topic_rankings: RankedLists, top: int
) -> DataFrame:
    """Return candidates scored by the industry prior alone, covering topics new to a brand."""
    max_depths = aggregate_by(brands, ["industry"], {"depth": f"max(partners) + {top}"})
    industry_candidates = topic_rankings.heads(
        topic_shares.join(max_depths, "industry"), reader="industry"
    )
    industry_rankings = RankedLists(
        industry_candidates,
        "industry",
        [F.expr("share * merit").desc(), "influencer_id"],
    )
    requests = brands.selectExpr("*", "0 AS own_hires", f"partners + {top} AS depth")
    return _score_candidates(industry_rankings.heads(requests, reader="brand_id"))


def _score_candidates(candidates: DataFrame) -> DataFrame:
    affinity = f"(own_hires + {INDUSTRY_PRIOR_WEIGHT} * share) / (partners + {INDUSTRY_PRIOR_WEIGHT})"
    return candidates.selectExpr(
        "brand_id", "influencer_id", f"{affinity} * merit AS score", "expected_return"
    )
