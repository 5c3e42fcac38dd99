"""Daily order revenue forecast per category.

Revenue is modelled as a category's recent level times store-wide weekly seasonality. Both are
medians, which are robust to outliers such as one-day promotions and suit an absolute error metric.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, total
from footfall.functions.clicks import coalesce_unknown
from footfall.functions.time import utc_date
from footfall.operators.catalog import enrich
from footfall.schemas import DOUBLE

# Lookback window for estimating the level. Seasonality uses the full history.
LEVEL_DAYS = 28


def daily_order_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum order amounts per ``category`` and ``day``, regardless of later order status."""
    return (
        enrich(orders.filter(F.col("ordered_at").isNotNull()), catalog)
        .groupBy(
            coalesce_unknown("category").alias("category"),
            utc_date("ordered_at").alias("day"),
        )
        .agg(total("amount").alias("revenue"))
    )


def forecast(
    daily_revenue: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, using only data before that date.

    Each row has the ``forecast``, the ``actual`` revenue and a ``baseline``: the category's mean
    daily revenue over the last four weeks of history.
    """
    history = daily_revenue.filter(F.col("day") < start_date)
    day_offsets = F.sequence(F.lit(-LEVEL_DAYS), F.lit(horizon_days - 1))
    date_spine = (
        history.select("category")
        .distinct()
        .withColumn("offset", F.explode(day_offsets))
        .select("category", F.date_add(F.lit(start_date), "offset").alias("day"))
        .withColumn("weekday", F.weekday("day"))
        .join(daily_revenue, ["category", "day"], "left")
        .join(_weekly_seasonality(history), "weekday", "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )
    levels = (
        date_spine.filter(F.col("day") < start_date)
        .groupBy("category")
        .agg(
            F.median(F.try_divide("revenue", "rhythm")).alias("level"),
            F.avg("revenue").cast(DOUBLE).alias("baseline"),
        )
    )
    return (
        date_spine.filter(F.col("day") >= start_date)
        .join(levels, "category")
        .select(
            "category",
            F.col("day").alias("forecast_date"),
            F.col("revenue").alias("actual"),
            F.greatest(F.col("level") * F.col("rhythm"), F.lit(0.0)).alias("forecast"),
            "baseline",
        )
    )


def total_absolute_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecasts.agg(
        *[
            F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        ]
    )


def _weekly_seasonality(history: DataFrame) -> DataFrame:
    """Compute median revenue per weekday, store-wide because small categories are too noisy."""
    return (
        history.groupBy("day")
        .agg(F.sum("revenue").cast(DOUBLE).alias("revenue"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.median("revenue").alias("rhythm"))
    )
