"""Plans that train models, generate predictions and evaluate them on holdout data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import models
from footfall.marts.orders import current_orders
from footfall.marts.revenue import daily_revenue
from footfall.models.automation import automation_scores, exclude_automated_users
from footfall.operators.quality import valid_sessions
from footfall.operators.sessions import build_sessions
from footfall.plans.loads import TRAINING_END
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

FIRST_FORECAST_DAY = TRAINING_END.date()


def product_recommendations(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Recommend ten unseen products that each shopper is likely to click."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    return models.recommend_products(lake, extract.clicks, extract.catalog, train_until)


def conversion_propensity(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Predict the purchase probability of each session after the training period."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    return models.predict_purchases(
        lake, extract.clicks, extract.catalog, extract.user_accounts, train_until
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shopper's activity and assign them to one of five behavioural segments."""
    return models.segment_shoppers(Lake.scratch(spark), Extract(spark, data_dir).clicks)


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return a two-week forecast of order revenue per category, alongside actuals."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    orders = current_orders(extract.order_changes)
    return models.forecast_revenue(lake, orders, extract.catalog, first_day).drop(
        "baseline"
    )


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score from 0 to 1 for each user from their timing and browsing patterns."""
    return automation_scores(Extract(spark, data_dir).clicks)


def human_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue mart, excluding suspected bots."""
    extract = Extract(spark, data_dir)
    scores = (
        Lake.scratch(spark)
        .gold("automation_scores")
        .store(automation_scores(extract.clicks))
    )
    sessions = valid_sessions(build_sessions(extract.clicks, extract.catalog))
    return daily_revenue(exclude_automated_users(sessions, scores), unique_ids=True)
