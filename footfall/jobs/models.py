"""Jobs that train models, store their predictions and evaluate them on holdout data.

Each job trains on data before a cutoff and writes its evaluation metrics to a gold table, whose
history tracks model performance across runs.
"""

import logging
import uuid
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models import forecast, propensity, segments
from footfall.models.recommendations import TasteModel
from footfall.sources.lake import Lake

log = logging.getLogger(__name__)


def recommend_products(
    lake: Lake, clicks: DataFrame, catalog: DataFrame, train_until: datetime
) -> DataFrame:
    """Recommend ten unseen products per shopper, and store them and their holdout hit rate."""
    is_train = F.col("event_time") < train_until
    model = TasteModel.fit(clicks.filter(is_train), catalog)
    recommendations = lake.gold("product_recommendations").store(model.recommend())
    hit_rates = model.hit_rates(recommendations, clicks.filter(~is_train))
    _report_metrics(lake, "recommendation_quality", hit_rates)
    return recommendations


def predict_purchases(
    lake: Lake,
    clicks: DataFrame,
    catalog: DataFrame,
    accounts: DataFrame,
    train_until: datetime,
) -> DataFrame:
    """Train and save a purchase propensity model, then reload it to score the holdout sessions.

    The metrics include the model path, for use with :func:`score_sessions`.
    """
    features = propensity.build_session_features(clicks, catalog, accounts)
    sessions = lake.silver("session_features").store(features)
    model_path = f"{lake.location}/models/conversion_propensity/{uuid.uuid4().hex}"
    propensity.train(sessions, train_until).save(model_path)
    scores = score_sessions(
        lake, sessions.filter(F.col("session_start") >= train_until), model_path
    )
    metrics = propensity.evaluate(scores).withColumn("saved_at", F.lit(model_path))
    _report_metrics(lake, "propensity_quality", metrics)
    return scores


def score_sessions(lake: Lake, sessions: DataFrame, model_path: str) -> DataFrame:
    """Score session features with a saved model and store the purchase probabilities."""
    scores = propensity.score(PipelineModel.load(model_path), sessions)
    return lake.gold("conversion_propensity").store(scores)


def segment_shoppers(lake: Lake, clicks: DataFrame) -> DataFrame:
    """Cluster shoppers, then store the centroids and each shopper's nearest-centroid segment."""
    users = lake.silver("user_activity").store(segments.aggregate_user_activity(clicks))
    centroids = lake.gold("segment_centres").store(segments.fit_centroids(users))
    return lake.gold("user_segments").store(segments.assign_segments(users, centroids))


def forecast_revenue(
    lake: Lake, orders: DataFrame, catalog: DataFrame, start_date: date
) -> DataFrame:
    """Store a two-week revenue forecast per category, plus the forecast and baseline errors."""
    daily = lake.gold("daily_order_revenue").store(
        forecast.daily_order_revenue(orders, catalog)
    )
    forecasts = lake.gold("revenue_forecast").store(
        forecast.forecast(daily, start_date)
    )
    _report_metrics(lake, "forecast_quality", forecast.total_absolute_errors(forecasts))
    return forecasts


def _report_metrics(lake: Lake, table_name: str, metrics: DataFrame) -> None:
    log.info(
        "%s: %s", table_name, lake.gold(table_name).store(metrics).first().asDict()
    )
