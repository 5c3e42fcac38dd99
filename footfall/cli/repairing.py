"""Commands for incident recovery."""

from datetime import date

from pyspark.sql import DataFrame

from footfall.cli.commands import (
    GAP_OPTION,
    OUTPUT_OPTION,
    TABLE_OPTION,
    command,
    option,
)
from footfall.jobs import gold, refresh, silver
from footfall.sources.lake import Lake


@command(
    *[
        option(arg_name, type=date.fromisoformat)
        for arg_name in ("first_day", "last_day")
    ],
    GAP_OPTION
)
def backfill(lake: Lake, first_day: date, last_day: date, gap_minutes: int) -> None:
    """Backfill a date range of the revenue mart from click events."""
    gold.backfill_daily_revenue(lake, first_day, last_day, gap_minutes).require_passed()


@command(GAP_OPTION, OUTPUT_OPTION)
def release_quarantine(lake: Lake, gap_minutes: int) -> DataFrame:
    """Move quarantined sessions to silver if they pass validation with the current catalog."""
    return silver.release_quarantined(lake, gap_minutes)


@command(
    option("--ingest-dates", type=date.fromisoformat, nargs="+", help="by default all"),
    GAP_OPTION,
)
def rebuild_from_bronze(
    lake: Lake, ingest_dates: list[date] | None, gap_minutes: int
) -> None:
    """Rebuild silver and gold by reprocessing bronze."""
    refresh.rebuild_from_bronze(lake, ingest_dates, gap_minutes)


@command(
    TABLE_OPTION,
    option("snapshot_id", type=int),
    option(
        "--discard-deliveries",
        action="store_true",
        help="even if a stream has written since",
    ),
)
def restore(lake: Lake, table: str, snapshot_id: int, discard_deliveries: bool) -> None:
    """Roll back a table to an earlier snapshot."""
    lake.named(table).restore(snapshot_id, discard_deliveries)
