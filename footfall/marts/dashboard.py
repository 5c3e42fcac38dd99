"""Dashboard metrics derived from the daily revenue mart.

Rankings include a ``position`` column because row order is not preserved on write.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns, total
from footfall.operators.windows import with_row_number
from footfall.schemas import DAILY_REVENUE, DOUBLE, GRAND_TOTAL


def cast_mart_columns(mart: DataFrame) -> DataFrame:
    """Cast columns to the mart schema, even if stored as strings. Invalid values become null."""
    return mart.select(
        *[F.col(field.name).try_cast(field.dataType) for field in DAILY_REVENUE]
    )


def kpis(mart: DataFrame) -> DataFrame:
    """Compute the headline KPIs.

    ``total_users`` sums the mart's rows, so a user is counted once per day and category, and
    ``avg_conversion`` is an unweighted mean. See the revenue rollup for distinct users and weighted
    conversion.
    """
    return cast_mart_columns(mart).agg(
        total("revenue", GRAND_TOTAL).alias("total_revenue"),
        coalesce_zero(F.sum("sessions")).alias("total_sessions"),
        coalesce_zero(F.sum("users")).alias("total_users"),
        _mean_conversion().alias("avg_conversion"),
    )


def revenue_by_category(mart: DataFrame) -> DataFrame:
    """Rank non-null categories by revenue, highest first."""
    totals = _group_by_key(mart, "category").agg(
        total("revenue", GRAND_TOTAL).alias("revenue")
    )
    return _rank_points(totals, F.desc("revenue"), "category")


def conversion_by_category(mart: DataFrame) -> DataFrame:
    """Rank non-null categories by mean daily conversion rate, highest first."""
    means = _group_by_key(mart, "category").agg(
        _mean_conversion().alias("conversion_rate")
    )
    return _rank_points(means, F.desc_nulls_last("conversion_rate"), "category")


def revenue_over_time(mart: DataFrame) -> DataFrame:
    """Return revenue per day, oldest first. Days without sessions are not filled in."""
    totals = _group_by_key(mart, "activity_date").agg(
        total("revenue", GRAND_TOTAL).alias("revenue")
    )
    return _rank_points(totals, "activity_date")


def category_summary(mart: DataFrame) -> DataFrame:
    """Summarize revenue, sessions and mean conversion per category, including the null category."""
    summary = (
        cast_mart_columns(mart)
        .groupBy("category")
        .agg(
            F.sum("revenue").cast(GRAND_TOTAL).alias("total_revenue"),
            *sum_columns("sessions"),
            _mean_conversion().alias("avg_conversion"),
        )
    )
    return _rank_points(
        summary, F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")
    )


def detail(mart: DataFrame) -> DataFrame:
    """Rank all mart rows by revenue, highest first."""
    tiebreakers = F.asc_nulls_last("activity_date"), F.asc_nulls_last("category")
    ranked = with_row_number(
        cast_mart_columns(mart),
        "position",
        [F.desc_nulls_last("revenue"), *tiebreakers],
    )
    return ranked.orderBy("position")


def _group_by_key(mart: DataFrame, key: str) -> GroupedData:
    return cast_mart_columns(mart).filter(F.col(key).isNotNull()).groupBy(key)


def _mean_conversion() -> Column:
    """Average conversion rates as decimals so that equal means tie regardless of row order."""
    return F.avg(F.col("conversion_rate").try_cast("decimal(34,16)")).cast(DOUBLE)


def _rank_points(points: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a row number to chart data, which has one row per category or per day."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return points.withColumn("position", position).orderBy("position")
