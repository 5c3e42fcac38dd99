"""Behavioural user segmentation using k-means on log-transformed activity metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_columns
from footfall.functions.clicks import event_counts
from footfall.functions.time import utc_date
from footfall.runtime import create_literal_df, materialize
from footfall.schemas import DOUBLE, LONG, schema_of

ACTIVITY_METRICS = ["views", "carts", "purchases", "active_days"]
CENTROID_SCHEMA = schema_of(
    segment=LONG, **{f"log_{name}": DOUBLE for name in ACTIVITY_METRICS}
)


def aggregate_user_activity(clicks: DataFrame) -> DataFrame:
    """Count each user's views, carts, purchases and active days."""
    return (
        clicks.groupBy("user_id", utc_date("event_time"))
        .agg(*event_counts())
        .groupBy("user_id")
        .agg(
            *sum_columns("views", "carts", "purchases"),
            F.count("*").alias("active_days"),
        )
    )


def fit_centroids(
    users: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Fit k-means and return each ``segment``'s centroid, numbered from least to most active.

    Users with identical metrics are collapsed into one weighted point, so each iteration processes
    far fewer rows than there are users. The lowest-cost model of ``num_runs`` seeded runs is kept.
    """
    features = array_to_vector(F.array(*_log_features())).alias("features")
    points = materialize(users.groupBy(*ACTIVITY_METRICS).count(), "points").select(
        features, "count"
    )
    centroids = []
    if not points.isEmpty():
        models = [
            KMeans(
                k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=0.005
            ).fit(points)
            for seed in range(num_runs)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
        )
    rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    return create_literal_df(users.sparkSession, rows, CENTROID_SCHEMA)


def assign_segments(users: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment`` of each user's nearest centroid. Also works for users not in the fit."""
    distances = [
        F.struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(_log_features(), centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, *centroid in centroids.collect()
    ]
    nearest = F.array_min(F.array(*distances))["segment"] if distances else F.lit(None)
    return users.withColumn("segment", nearest.cast("int"))


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in ACTIVITY_METRICS]
