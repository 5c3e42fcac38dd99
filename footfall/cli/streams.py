"""Streaming commands that consume a feed until they are stopped."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.cli.commands import GAP_OPTION, command, instant, option
from footfall.operators.records import accepted_clicks, decode_records
from footfall.schemas import ORDER_CHANGE, STREAM_RECORD
from footfall.sources.feed import (
    EARLIEST,
    LATEST,
    Feed,
    StartPosition,
    read_stream_from,
    with_arrival_time,
)
from footfall.sources.lake import Lake
from footfall.sources.table import Table
from footfall.streaming import alerts, ingest, sessions, traffic, upkeep
from footfall.streaming.runner import INTERVAL_SECONDS, StreamJob, StreamSettings

RECORDS_OPTION = option("records", help="a feed of raw click records")
CHANGES_OPTION = option("changes", help="a feed of order changes")
INTERVAL_OPTION = option(
    "--interval-seconds",
    type=int,
    default=INTERVAL_SECONDS,
    help="the time between deliveries; with 0, work off what has arrived and stop",
)
MAX_LEAD_OPTION = option(
    "--max-lead-seconds",
    type=int,
    help="move clicks dated this long after their arrival to the table <target>_early_clicks",
)


def _build_stream_settings(
    lake: Lake, job_name: str, interval_seconds: int
) -> StreamSettings:
    return StreamSettings(lake.checkpoint(job_name), interval_seconds or None)


def _parse_start_position(text: str) -> StartPosition:
    return instant(text) if text[:1].isdigit() else text


def _read_record_stream(
    lake: Lake, feed_path: str, start: StartPosition = EARLIEST, job_name: str = ""
) -> DataFrame:
    source = Feed(lake.spark, feed_path, STREAM_RECORD)
    return with_arrival_time(read_stream_from(source, start, lake.checkpoint(job_name)))


def _clicks(records: DataFrame) -> DataFrame:
    return accepted_clicks(decode_records(records), "received_at")


def _run_click_stream(
    lake: Lake,
    target: Table,
    start_job: Callable[[DataFrame, Table, StreamSettings], StreamJob],
    records: str,
    interval_seconds: int,
    max_lead_seconds: int | None,
    start: StartPosition = EARLIEST,
) -> None:
    """Run a watermarked job on a click feed, optionally quarantining future-dated clicks."""
    settings = _build_stream_settings(lake, target.name, interval_seconds)
    clicks_df = _clicks(_read_record_stream(lake, records, start, target.name))
    quarantine_job = StreamJob([])
    if max_lead_seconds is not None:
        quarantine_table = target.beside("early_clicks")
        max_lead = timedelta(seconds=max_lead_seconds)
        clicks_df, quarantine_job = ingest.quarantine_future_clicks(
            clicks_df, quarantine_table, settings, max_lead
        )
    (quarantine_job + start_job(clicks_df, target, settings)).wait()


def _read_change_stream(lake: Lake, feed_path: str) -> DataFrame:
    return Feed(lake.spark, feed_path, ORDER_CHANGE).stream()


@command(RECORDS_OPTION, INTERVAL_OPTION)
def stream_to_bronze(lake: Lake, records: str, interval_seconds: int) -> None:
    """Land raw records in bronze as they arrive."""
    settings = _build_stream_settings(lake, "landing", interval_seconds)
    ingest.land_in_bronze(
        _read_record_stream(lake, records), lake.bronze, settings
    ).wait()


@command(INTERVAL_OPTION, GAP_OPTION)
def stream_to_gold(lake: Lake, interval_seconds: int, gap_minutes: int) -> None:
    """Stream from bronze to keep the sessions table and the revenue mart up to date."""
    upkeep.refresh_revenue_stream(lake, interval_seconds or None, gap_minutes).wait()


@command(
    RECORDS_OPTION,
    option(
        "--start",
        type=_parse_start_position,
        default=LATEST,
        help="earliest, latest or a time",
    ),
    INTERVAL_OPTION,
    MAX_LEAD_OPTION,
)
def stream_sessions(lake: Lake, **options) -> None:
    """Store each session as it closes, in bronze.bronze_sessions."""

    def start_job(
        clicks_df: DataFrame, target: Table, settings: StreamSettings
    ) -> StreamJob:
        return sessions.sessionize_stream(
            clicks_df, EARLIEST, lake.products.read(), target, settings
        )

    _run_click_stream(lake, lake.bronze_sessions, start_job, **options)


@command(RECORDS_OPTION, INTERVAL_OPTION)
def stream_enrich(lake: Lake, records: str, interval_seconds: int) -> None:
    """Store each click with its category and price, in silver.priced_events."""
    events_table = lake.silver("priced_events")
    quarantine_table = lake.silver("quarantine_records")
    settings = _build_stream_settings(lake, events_table.name, interval_seconds)
    ingest.enrich_stream(
        _read_record_stream(lake, records),
        lake.products,
        events_table,
        quarantine_table,
        settings,
    ).wait()


@command(RECORDS_OPTION, INTERVAL_OPTION)
def stream_dedup(lake: Lake, records: str, interval_seconds: int) -> None:
    """Store each click once however often it is sent, in silver.unique_events."""
    target = lake.silver("unique_events")
    late_events_table = lake.silver("too_old_events")
    settings = _build_stream_settings(lake, target.name, interval_seconds)
    ingest.deduplicate_stream(
        _clicks(_read_record_stream(lake, records)), target, late_events_table, settings
    ).wait()


@command(CHANGES_OPTION, INTERVAL_OPTION)
def stream_orders(lake: Lake, changes: str, interval_seconds: int) -> None:
    """Continuously merge the order CDC feed into the orders table."""
    settings = _build_stream_settings(lake, "orders", interval_seconds)
    upkeep.merge_order_stream(_read_change_stream(lake, changes), lake, settings).wait()


@command(RECORDS_OPTION, INTERVAL_OPTION, MAX_LEAD_OPTION)
def stream_campaign_traffic(lake: Lake, **options) -> None:
    """Report each campaign's traffic every five minutes, in gold.campaign_traffic."""

    def start_job(
        clicks_df: DataFrame, target: Table, settings: StreamSettings
    ) -> StreamJob:
        return traffic.report_campaign_traffic(
            clicks_df, lake.products.read(), target, settings
        )

    _run_click_stream(lake, lake.gold("campaign_traffic"), start_job, **options)


@command(RECORDS_OPTION, INTERVAL_OPTION, MAX_LEAD_OPTION)
def stream_trending_products(lake: Lake, **options) -> None:
    """Rank the most viewed products of the past hour, in gold.trending_products."""
    target = lake.gold("trending_products")
    _run_click_stream(lake, target, traffic.report_trending_products, **options)


@command(RECORDS_OPTION, INTERVAL_OPTION, MAX_LEAD_OPTION)
def stream_abandoned_carts(lake: Lake, **options) -> None:
    """Raise an alert for each cart add that no purchase follows, in gold.abandoned_carts."""
    _run_click_stream(
        lake, lake.gold("abandoned_carts"), alerts.alert_abandoned_carts, **options
    )


@command(RECORDS_OPTION, CHANGES_OPTION, INTERVAL_OPTION, MAX_LEAD_OPTION)
def stream_purchase_orders(lake: Lake, changes: str, **options) -> None:
    """Match each purchase click to its orders, or to none, in silver.purchase_orders."""

    def start_job(
        clicks_df: DataFrame, target: Table, settings: StreamSettings
    ) -> StreamJob:
        return alerts.match_purchases_to_orders(
            clicks_df, _read_change_stream(lake, changes), target, settings
        )

    _run_click_stream(lake, lake.silver("purchase_orders"), start_job, **options)
