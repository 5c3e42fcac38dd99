"""Scheduled commands for refreshes, mart builds, model training and table maintenance."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from footfall.cli.commands import (
    GAP_OPTION,
    SOURCE_OPTION,
    TABLE_OPTION,
    command,
    instant,
    option,
)
from footfall.jobs import gold, ingest, marts, models, orders, refresh, silver
from footfall.operators.masking import Mask
from footfall.operators.quality import freshness
from footfall.sources.bronze import RETENTION_DAYS
from footfall.sources.lake import Lake

log = logging.getLogger(__name__)


class StaleSourceError(RuntimeError):
    """Raised when the sessions table has no new data within the freshness threshold."""


def _parse_column_mask(text: str) -> tuple[str, Mask]:
    column, _, mask = text.partition("=")
    return column, Mask(mask)


@command(GAP_OPTION)
def bronze_to_silver(lake: Lake, gap_minutes: int) -> None:
    """Transform new bronze files into validated, priced sessions."""
    silver.bronze_to_silver(lake, gap_minutes)


@command()
def silver_to_gold(lake: Lake) -> None:
    """Rebuild the full revenue mart and publish it if its data quality checks pass."""
    gold.build_daily_revenue(lake).require_passed()


@command(GAP_OPTION)
def hourly_refresh(lake: Lake, gap_minutes: int) -> None:
    """Refresh the sessions table and the validated revenue mart. Always safe to retry."""
    refresh.refresh(lake, gap_minutes)


@command()
def check_freshness(lake: Lake) -> None:
    """Warn after 6 hours without a new session, and fail after 24 hours."""
    result = freshness(lake.sessions.read(), "session_end", [lake.clock()]).first()
    message = (
        f"{result.status}: the newest session ended {result.age_seconds} seconds ago"
    )
    if result.status == "error":
        raise StaleSourceError(message)
    log.log(logging.INFO if result.status == "pass" else logging.WARNING, message)


@command(
    option(
        "--only", nargs="+", choices=marts.MARTS, default=marts.MARTS, metavar="MART"
    )
)
def build_marts(lake: Lake, only: Sequence[str]) -> None:
    """Rebuild the additional gold marts, such as the funnel and cohort tables."""
    marts.build_marts(lake, only)


@command(SOURCE_OPTION)
def build_order_books(lake: Lake, source: str) -> None:
    """Rebuild the order version history, the ledger and their reports from the full CDC feed."""
    orders.build_order_books(lake, lake.spark.read.parquet(source))


@command(
    option("salt_file", type=Path, help="a file that holds the secret salt"),
    option(
        "--mask",
        type=_parse_column_mask,
        nargs="+",
        default=[],
        metavar="COLUMN=hash|redact|drop",
    ),
)
def mask_orders(lake: Lake, salt_file: Path, mask: Sequence[tuple[str, Mask]]) -> None:
    """Publish orders for analysts with buyer PII masked."""
    orders.publish_masked_orders(
        orders.read_orders(lake),
        lake.accounts.read(),
        lake.gold("masked_orders"),
        salt_file.read_text().strip(),
        orders.BUYER_POLICY | dict(mask),
    )


@command(option("until", type=instant, help="what comes later is held out, to test on"))
def train_models(lake: Lake, until: datetime) -> None:
    """Train, apply and evaluate the models."""
    clicks_df = lake.events.read()
    catalog_df = lake.products.read()
    models.recommend_products(lake, clicks_df, catalog_df, until)
    models.predict_purchases(lake, clicks_df, catalog_df, lake.accounts.read(), until)
    models.segment_shoppers(lake, clicks_df)
    models.forecast_revenue(
        lake, orders.read_orders(lake), catalog_df, until.astimezone(UTC).date()
    )


@command(option("--retention-days", type=int, default=RETENTION_DAYS))
def expire_bronze(lake: Lake, retention_days: int) -> DataFrame:
    """Expire raw clicks older than the retention period and report the remaining record counts."""
    return ingest.expire_bronze(lake, retention_days).orderBy(
        "ingest_date", ascending=False
    )


@command(TABLE_OPTION)
def rewrite(lake: Lake, table: str) -> None:
    """Rewrite a table to compact the small files left by streaming appends."""
    lake.named(table).overwrite(lake.named(table).read())
