"""K-means segmentation, for comparison with the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequency and monetary value are heavy-tailed, so they are log-transformed.
FEATURES = ("double(recency)", "ln(frequency)", "log1p(double(greatest(monetary, 0)))")

_ROUNDING_TOLERANCE = 1e-12


def cluster_entities(
    metrics_df: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 1 by ascending mean monetary value.

    The result has fewer than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    features = _standardize_features(metrics_df)
    if not features:
        return metrics_df.withColumn("cluster", F.lit(1))

    features_df = metrics_df.withColumn("features", array_to_vector(F.array(*features)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(
        features_df.select("features")
    )
    predictions_df = model.transform(features_df)
    rank_window = Window.orderBy("mean_monetary", "prediction")
    ranks_df = (
        predictions_df.groupBy("prediction")
        .agg(F.avg("monetary").alias("mean_monetary"))
        .select("prediction", F.row_number().over(rank_window).alias("cluster"))
    )
    return predictions_df.join(F.broadcast(ranks_df), "prediction").select(
        *metrics_df.columns, "cluster"
    )


def _standardize_features(metrics_df: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to mean 0 and standard deviation 1."""
    feature_stats = metrics_df.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in FEATURES)
    ).first()
    return [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev is not None and stddev > _ROUNDING_TOLERANCE
    ]
