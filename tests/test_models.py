"""Test the models against brute-force reference implementations and on held-out campaigns."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sponsorlens.finance.roi import campaign_roi_scorecard
from sponsorlens.models import (
    DEFAULT_CUTOFF,
    correlations,
    forecast,
    recommendations,
    success,
    unit_values,
)
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import RawPortfolio, open_raw
from sponsorlens.plans.rollups import Rollups, open_rollups
from sponsorlens.sources.scratch import materialize
from tests.builders import column


def reference_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_unit_values_match_numpy(spark, request, folder):
    portfolio = open_raw(spark, request.getfixturevalue(folder))
    rows_by_platform = defaultdict(list)
    for row in views.executive_analytics(portfolio).collect():
        engagement = row.likes + row.comments + row.shares
        rows_by_platform[row.platform].append(
            [1, row.conversions, row.clicks, engagement, row.revenue_generated]
        )

    fits = unit_values.fit_unit_values(portfolio, min_measurements=20).collect()

    assert {fit.platform for fit in fits} == {
        name for name, rows in rows_by_platform.items() if len(rows) >= 20
    }
    for platform, measurement_count, *estimates in fits:
        data = np.array(rows_by_platform[platform], dtype=float)
        design, revenue = data[:, :-1], data[:, -1]
        scales = np.abs(design).max(axis=0)
        coefficients = np.linalg.lstsq(design / scales, revenue)[0] / scales
        residuals = [revenue - design @ coefficients, revenue - 50 * design[:, 1]]
        assert measurement_count == len(data)
        assert estimates == pytest.approx(
            [*coefficients, *np.sqrt(np.mean(np.square(residuals), axis=1))]
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_forecast_matches_numpy(spark, request, folder):
    portfolio = open_raw(spark, request.getfixturevalue(folder))
    revenue_by_platform = defaultdict(Counter)
    for row in views.executive_analytics(portfolio).where("date IS NOT NULL").collect():
        revenue_by_platform[row.platform][row.date.toordinal()] += float(
            row.revenue_generated
        )
    observed_days = [day for revenue in revenue_by_platform.values() for day in revenue]
    days = np.arange(min(observed_days), max(observed_days) + 29)
    design = np.column_stack([days - days[0], np.eye(7)[days % 7]])
    expected = {}
    for platform, revenue in revenue_by_platform.items():
        coefficients = np.linalg.lstsq(
            design[:-28], [revenue[day] for day in days[:-28]]
        )[0]
        for day, value in zip(days[-28:], design[-28:] @ coefficients, strict=True):
            expected[platform, date.fromordinal(day)] = value

    actual = {
        row[:2]: row[2] for row in forecast.daily_revenue_forecast(portfolio).collect()
    }

    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("last_day", "rows"), [("2024-01-13", 0), ("2024-01-14", 28)])
def test_forecast_requires_two_weeks_of_history(portfolio_of, last_day, rows):
    portfolio = portfolio_of(performance=[{"date": "2024-01-01"}, {"date": last_day}])
    assert forecast.daily_revenue_forecast(portfolio).count() == rows


def test_backtest_error_is_zero_for_linear_trend_with_weekly_seasonality(portfolio_of):
    rows = [
        {
            "date": date(2024, 1, 1) + timedelta(day),
            "revenue_generated": 2 * day + 10 * (day % 7),
        }
        for day in range(35)
    ]

    [metrics] = forecast.forecast_backtest(
        portfolio_of(performance=rows), weeks=2
    ).collect()

    assert (metrics.days, metrics.naive_error) == (14, 28)
    assert metrics.forecast_error == pytest.approx(0, abs=1e-9)


def test_backtest_scores_holdout_with_date_gap_and_new_platform(portfolio_of):
    revenue_by_day = dict.fromkeys(range(60), 10) | dict.fromkeys(range(90, 118), 1000)
    rows = [
        {"date": date(2024, 1, 1) + timedelta(day), "revenue_generated": amount}
        for day, amount in revenue_by_day.items()
    ]
    portfolio = portfolio_of(
        influencers=[{"platform": "old"}, {"platform": "new"}],
        campaigns=[{}, {"influencer_id": "I2"}],
        performance=[*rows, rows[-1] | {"campaign_id": "C2", "revenue_generated": 56}],
    )

    new, old = sorted(forecast.forecast_backtest(portfolio).collect())

    assert (old.days, old.mean_revenue, old.naive_error) == (28, 1000, 1000)
    assert tuple(new) == ("new", 28, 2, 2, 2)


def test_auc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    scores = pd.Series(rng.random(20_000))
    labels = scores > rng.random(20_000)
    scored_df = spark.createDataFrame(
        pd.DataFrame({"probability": scores, "label": labels * 1.0})
    )

    assert abs(success.area_under_roc(scored_df) - reference_auc(scores, labels)) < 1e-9


def test_popularity_recommendations_exclude_existing_partners(portfolio_of):
    hired = {"B1": "123", "B2": "12", "B3": "14"}
    campaigns = [
        {"brand_id": b, "influencer_id": f"I{n}"}
        for b, ids in hired.items()
        for n in ids
    ]
    portfolio = portfolio_of(brands=[{}] * 4, influencers=[{}] * 4, campaigns=campaigns)
    history_df = recommendations.build_partnership_history(
        portfolio.partnered_campaigns, portfolio.measurements
    )

    result_df = recommendations.recommend_by_popularity(
        portfolio, materialize(history_df), top=2
    )

    assert column(result_df, "influencer_id") == [
        "I4",
        "I3",
        "I4",
        "I2",
        "I3",
        "I1",
        "I2",
    ]


@pytest.fixture(scope="module")
def prediction(spark, medium_dir) -> success.SuccessPrediction:
    return success.predict_success(open_rollups(spark, medium_dir))


def test_success_model_beats_followers_per_budget_on_holdout(
    spark, medium_dir, prediction
):
    campaigns_df = open_raw(spark, medium_dir).partnered_campaigns
    scored_pdf = prediction.scores.join(campaigns_df, "campaign_id").toPandas()
    baseline = scored_pdf.followers_count.fillna(0) / scored_pdf.campaign_budget.astype(
        float
    )

    assert (scored_pdf.campaign_start_date >= DEFAULT_CUTOFF).all()
    assert scored_pdf.probability.between(0, 1).all()
    assert prediction.auc == pytest.approx(
        reference_auc(scored_pdf.probability, scored_pdf.profitable), abs=1e-9
    )
    assert prediction.auc > reference_auc(baseline, scored_pdf.profitable) + 0.1


def test_predicted_probabilities_are_calibrated_on_holdout(prediction):
    bins_pdf = prediction.calibration().toPandas()
    calibration_errors = (bins_pdf.predicted_share - bins_pdf.profitable_share).abs()

    assert bins_pdf.campaigns.sum() == prediction.scores.count()
    assert np.average(calibration_errors, weights=bins_pdf.campaigns) < 0.1


def test_holdout_labels_do_not_leak_into_success_model(spark, medium_dir, prediction):
    original = open_raw(spark, medium_dir)
    scored_ids = column(prediction.scores, "campaign_id")
    masked_revenue = F.when(F.col("campaign_id").isin(scored_ids), "0").otherwise(
        F.col("revenue_generated")
    )
    overrides = {
        "performance": original.source("performance").withColumn(
            "revenue_generated", masked_revenue
        )
    }
    portfolio = RawPortfolio(
        spark, lambda table: overrides.get(table, original.source(table))
    )

    rescored = success.predict_success(Rollups(portfolio))

    assert rescored.auc is None
    assert column(rescored.scores, "probability") == pytest.approx(
        column(prediction.scores, "probability"), abs=1e-9
    )


def test_success_model_scores_campaigns_with_missing_attributes(spark, odd_dir):
    scores_df = success.predict_success(
        open_rollups(spark, odd_dir), date(2024, 2, 1)
    ).scores
    assert scores_df.count() > 5
    assert all(
        0 <= probability <= 1 for probability in column(scores_df, "probability")
    )


def test_success_model_scores_after_session_uses_observation(spark, odd_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scores_df = success.predict_success(
        open_rollups(spark, odd_dir), date(2024, 2, 1)
    ).scores
    assert len(set(column(scores_df, "probability"))) > 1


def test_success_model_predicts_50_percent_without_training_data(rollups_of):
    rollups = rollups_of(
        campaigns=[{"campaign_start_date": "2025-01-01"}], performance=[{}]
    )
    assert success.predict_success(rollups).scores.collect() == [("C1", False, 0.5)]


def reference_recommendation_scores(
    brands, influencers, history
) -> dict[str, dict[str, float]]:
    """Compute the documented score for brand-influencer pairs with no previous partnership."""

    def smoothed_log_return(pairs, prior: float, prior_weight: float) -> float:
        total_weight = sum(pair.measured for pair in pairs) + prior_weight
        total = (
            float(sum(pair.log_returns or 0 for pair in pairs)) + prior_weight * prior
        )
        return total / total_weight if total_weight else prior

    base_scores = {}
    topics = {row.influencer_id: row.category or "" for row in influencers}
    topic_sizes = Counter(topics.values()) + Counter(pair.topic for pair in history)
    for row in influencers:
        peers = [pair for pair in history if pair.platform == (row.platform or "")]
        own_history = [
            pair for pair in history if pair.influencer_id == row.influencer_id
        ]
        platform_prior = smoothed_log_return(peers, math.log(2), 0)
        expected_return = math.expm1(
            smoothed_log_return(
                own_history, platform_prior, recommendations.PLATFORM_PRIOR_WEIGHT
            )
        )
        base_scores[row.influencer_id] = (
            expected_return
            * (len(own_history) + 1)
            / topic_sizes[topics[row.influencer_id]]
        )

    scores = {}
    prior_weight = recommendations.INDUSTRY_PRIOR_WEIGHT
    for brand in brands:
        peers = [pair for pair in history if pair.industry == brand.industry] or history
        hired_ids = {
            pair.influencer_id for pair in history if pair.brand_id == brand.brand_id
        }
        peer_topic_counts, own_history = Counter(pair.topic for pair in peers), Counter(
            topics[influencer_id] for influencer_id in hired_ids
        )
        scores[brand.brand_id] = {
            influencer_id: base_scores[influencer_id]
            * (
                own_history[topic]
                + prior_weight * peer_topic_counts[topic] / len(peers)
            )
            / (len(hired_ids) + prior_weight)
            for influencer_id, topic in topics.items()
            if influencer_id not in hired_ids and peer_topic_counts[topic]
        }
    return scores


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "small_dir"), ("spark_at_scale", "odd_dir")]
)
def test_recommendations_match_brute_force_top_k(request, session, folder):
    portfolio = open_raw(
        request.getfixturevalue(session), request.getfixturevalue(folder)
    )
    history_df = materialize(
        recommendations.build_partnership_history(
            portfolio.partnered_campaigns, portfolio.measurements
        )
    )
    expected = reference_recommendation_scores(
        portfolio.brands.collect(),
        portfolio.influencers.collect(),
        history_df.collect(),
    )

    rows = sorted(
        recommendations.recommend_influencers(portfolio, history_df, top=3).collect()
    )

    for brand_id, scores in expected.items():
        brand_rows = [row for row in rows if row.brand_id == brand_id]
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [row.score for row in brand_rows] == pytest.approx(top_scores)
        assert [scores[row.influencer_id] for row in brand_rows] == pytest.approx(
            top_scores
        )


def test_recommendations_beat_baselines_in_backtest(spark, medium_dir):
    portfolio = open_raw(spark, medium_dir)
    random_hit_rate = 10 / portfolio.influencers.count()

    metrics = {
        row.method: row
        for row in recommendations.recommendation_backtest(portfolio).collect()
    }

    assert (
        metrics["model"].foreseen
        > 4 * random_hit_rate * metrics["model"].new_partnerships
    )
    assert metrics["model"].typical_return > metrics["most_hired"].typical_return


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "small_dir"), ("spark_at_scale", "odd_dir")]
)
def test_correlations_match_pandas(request, session, folder):
    rollups = open_rollups(*map(request.getfixturevalue, (session, folder)))
    roi_df = campaign_roi_scorecard(rollups).select("campaign_id", "roi_pct")
    measures_df = rollups.partnered_campaigns.join(roi_df, "campaign_id").select(
        correlations.MEASURES
    )
    measures_pdf = measures_df.toPandas().astype(float)

    rows = correlations.campaign_metric_correlations(rollups).collect()

    assert len(rows) == 45
    for method in ("pearson", "spearman"):
        expected = [measures_pdf.corr(method).loc[row[0], row[1]] for row in rows]
        actual = [math.nan if row[method] is None else row[method] for row in rows]
        assert actual == pytest.approx(expected, abs=1e-9, nan_ok=True)
    assert all(
        row.campaigns == len(measures_pdf[[row[0], row[1]]].dropna()) for row in rows
    )
