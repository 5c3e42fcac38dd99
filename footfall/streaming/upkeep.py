"""Streaming jobs that update silver and gold by running the batch jobs on each micro-batch."""

from pyspark.sql import DataFrame

from footfall.jobs.gold import update_daily_revenue
from footfall.jobs.ingest import load_bronze_continuously
from footfall.jobs.orders import merge_order_changes
from footfall.jobs.silver import refresh_sessions
from footfall.operators.sessions import GAP_MINUTES
from footfall.sources.lake import Lake
from footfall.streaming.runner import (
    INTERVAL_SECONDS,
    MicroBatch,
    StreamJob,
    StreamSettings,
    for_each_batch,
)


def merge_order_stream(
    changes: DataFrame, lake: Lake, settings: StreamSettings
) -> StreamJob:
    """Merge each micro-batch of the order change feed into the orders table in a single commit."""

    def merge_batch(batch: MicroBatch) -> None:
        if not batch.is_in(lake.orders):
            merge_order_changes(lake, batch.rows, batch.progress)

    return for_each_batch(changes, merge_batch, settings)


def refresh_revenue_stream(
    lake: Lake,
    interval_seconds: int | None = INTERVAL_SECONDS,
    gap_minutes: int = GAP_MINUTES,
) -> StreamJob:
    """After each micro-batch loaded into bronze, refresh sessions, then validate and publish gold.

    There is no watermark, so late clicks are never dropped. A build that fails validation is
    recorded but not published, and the stream keeps running.
    """

    def refresh_downstream_tables() -> None:
        refresh_sessions(lake, gap_minutes)
        update_daily_revenue(lake)

    return load_bronze_continuously(
        lake, interval_seconds, after_each=refresh_downstream_tables
    )
