"""Predict the probability that a campaign's revenue exceeds its budget from booking-time data."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.models import DEFAULT_CUTOFF
from sponsorlens.plans.rollups import Rollups
from sponsorlens.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

# Exclude status and measurements to avoid target leakage: they are unknown at booking time.
FEATURES = {
    "log_budget": "ln(campaign_budget)",
    "log_days": "ln(campaign_duration_days)",
    "log_followers": "log1p(greatest(followers_count, 0))",
    "lacks_followers": "double(coalesce(followers_count, 0) <= 0)",
    "log_engagement_rate": "log1p(greatest(engagement_rate, 0))",
    "start_month": "string(month(campaign_start_date))",
    "format": "lower(trim(campaign_type))",
    "channel": "lower(trim(platform))",
    "sector": "lower(trim(industry))",
    "sector_and_topic": "lower(concat_ws('/', trim(industry), trim(influencer_category)))",
}


@dataclass(frozen=True)
class SuccessPrediction:
    """Scored campaigns, the fitted model and its ROC AUC.

    ``model`` is None unless the training set contains both classes, and ``auc`` is None unless
    the test set does.
    """

    scores: DataFrame
    model: PipelineModel | None
    auc: float | None

    def calibration(self) -> DataFrame:
        """Return the predicted and actual profitable share in ten equal-width probability bins."""
        bins = self.scores.groupBy(
            F.expr("int(least(probability * 10, 9)) + 1").alias("band")
        )
        return bins.agg(
            F.count("*").alias("campaigns"),
            F.avg("probability").alias("predicted_share"),
            F.expr("avg(int(profitable))").alias("profitable_share"),
            F.lit(self.auc).cast("double").alias("overall_auc"),
        ).orderBy("band")


def predict_success(
    rollups: Rollups, cutoff: date = DEFAULT_CUTOFF
) -> SuccessPrediction:
    """Train on campaigns that start before ``cutoff`` and score those that start on or after it.

    The scores contain ``campaign_id``, the actual outcome ``profitable`` and its ``probability``.
    """
    examples = materialize(
        rollups.partnered_campaigns.filter(
            "campaign_budget > 0 AND campaign_start_date IS NOT NULL"
        ).selectExpr(
            "campaign_id",
            "revenue > campaign_budget AS profitable",
            "double(revenue > campaign_budget) AS label",
            f"campaign_start_date < DATE'{cutoff.isoformat()}' AS for_training",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )
    label_counts = examples.selectExpr(
        "count_if(for_training AND profitable) AS wins",
        "count_if(for_training AND NOT profitable) AS losses",
        "count(DISTINCT profitable) FILTER (WHERE NOT for_training) AS scored_outcomes",
    ).first()

    test_df = examples.filter("NOT for_training")
    if label_counts.wins and label_counts.losses:
        model = _fit_model(examples.filter("for_training"))
        scored_df = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        model = None
        base_rate = (label_counts.wins + 1) / (
            label_counts.wins + label_counts.losses + 2
        )
        scored_df = test_df.withColumn("probability", F.lit(base_rate))

    auc = None
    if label_counts.scored_outcomes == 2:
        auc = area_under_roc(scored_df)
    log.info("area under the ROC curve for campaigns starting from %s: %s", cutoff, auc)
    return SuccessPrediction(
        scored_df.select("campaign_id", "profitable", "probability"), model, auc
    )


def area_under_roc(scored_df: DataFrame) -> float:
    """Compute the exact ROC AUC from ``probability`` and a 0/1 ``label``, without binning."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored_df)


def _fit_model(train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline, then save and reload the model to drop its training summary.

    The summary references the session, which is not serializable once it has observed any job.
    """
    with temporary_folder(train_df.sparkSession) as temp_dir:
        path = posixpath.join(temp_dir, "model")
        _build_pipeline().fit(train_df).save(path)
        return PipelineModel.load(path)


def _build_pipeline() -> Pipeline:
    """Build the pipeline. Hashing fixes the model size and handles null or unseen categories."""
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES), outputCol="features", numFeatures=2**13
            ),
            LogisticRegression(regParam=1e-3, maxIter=100),
        ]
    )
