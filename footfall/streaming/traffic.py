"""Streaming traffic reports over event-time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_columns, total
from footfall.functions.clicks import (
    PURCHASE,
    VIEW,
    extract_campaign,
    click_revenue,
    is_event,
)
from footfall.operators.catalog import enrich
from footfall.operators.windows import top_per_group
from footfall.sources.table import Table
from footfall.streaming.runner import StreamJob, StreamSettings, append_stream
from footfall.streaming.watermarks import (
    time_window,
    restore_event_time,
    with_watermark,
)


def report_campaign_traffic(
    clicks: DataFrame,
    catalog: DataFrame,
    target: Table,
    settings: StreamSettings,
    heartbeats: DataFrame | None = None,
    window: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Append clicks, users, purchases and revenue per campaign as each window closes.

    Structured Streaming does not support distinct aggregations. Aggregating per user first gives
    an exact user count and avoids skew by spreading a hot campaign across all tasks.
    """
    tagged_clicks = clicks.select(
        "user_id",
        "event_type",
        "product_id",
        "event_time",
        extract_campaign("url").alias("campaign"),
    )
    campaign_clicks = with_watermark(tagged_clicks, "event_time", heartbeats).filter(
        F.col("campaign").isNotNull()
    )
    traffic = (
        enrich(campaign_clicks, catalog)
        .groupBy(time_window("event_time", window), "campaign", "user_id")
        .agg(
            F.count("*").alias("click_count"),
            F.count_if(is_event(PURCHASE)).alias("purchases"),
            F.sum(click_revenue()).alias("revenue"),
        )
        .groupBy("window", "campaign")
        .agg(
            *sum_columns("click_count", "purchases"),
            F.count("*").alias("users"),
            total("revenue").alias("revenue"),
        )
        .withColumn("window_start", restore_event_time("window.start"))
        .select(
            "window_start", "campaign", "click_count", "users", "purchases", "revenue"
        )
    )
    return append_stream(traffic, target, settings)


def report_trending_products(
    clicks: DataFrame,
    target: Table,
    settings: StreamSettings,
    heartbeats: DataFrame | None = None,
    count: int = 5,
    window: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> StreamJob:
    """Append the most viewed products of each sliding window as it closes.

    All counts for a window are emitted in the same micro-batch, so they are ranked per batch.
    """
    watermarked_clicks = with_watermark(
        clicks.select("event_type", "product_id", "event_time"),
        "event_time",
        heartbeats,
    )
    views = (
        watermarked_clicks.filter(is_event(VIEW) & F.col("product_id").isNotNull())
        .groupBy(time_window("event_time", window, slide), "product_id")
        .agg(F.count("*").alias("views"))
        .select(
            restore_event_time("window.start").alias("window_start"),
            "product_id",
            "views",
        )
    )

    def rank_products(batch_df: DataFrame) -> DataFrame:
        top_products = top_per_group(
            batch_df, ["window_start"], [F.desc("views"), "product_id"], count
        )
        return top_products.select("window_start", "position", "product_id", "views")

    return append_stream(views, target, settings, finish=rank_products)
