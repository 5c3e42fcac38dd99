"""Plans for approximate aggregations that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from footfall.marts import estimates
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and category, then merge them to estimate unique users per period."""
    extract = Extract(spark, data_dir)
    sketches = estimates.daily_user_sketches(extract.clicks, extract.catalog)
    return estimates.unique_users(
        Lake.scratch(spark).gold("user_sketches").store(sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of legacy session length, clicks and revenue.

    Quantiles are computed per category.
    """
    return estimates.session_quantiles(Extract(spark, data_dir).legacy_sessions)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products and pages that account for at least 0.5% of traffic."""
    return estimates.heavy_hitters(Extract(spark, data_dir).click_events)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap and combined reach of each pair of campaigns."""
    return estimates.audience_overlap(Extract(spark, data_dir).clicks)
