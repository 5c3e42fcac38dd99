"""Read-only commands for querying the lake."""

from datetime import datetime

from pyspark.sql import DataFrame

from footfall.cli.commands import OUTPUT_OPTION, TABLE_OPTION, command, instant, option
from footfall.jobs.history import daily_revenue_changes
from footfall.jobs.sql import run_sql
from footfall.marts import dashboard as figures
from footfall.marts import estimates
from footfall.sources.lake import Lake

PANELS = {
    "kpis": figures.kpis,
    "revenue-by-category": figures.revenue_by_category,
    "conversion-by-category": figures.conversion_by_category,
    "revenue-over-time": figures.revenue_over_time,
    "category-summary": figures.category_summary,
    "detail": figures.detail,
}


@command(option("panel", choices=PANELS), OUTPUT_OPTION)
def dashboard(lake: Lake, panel: str) -> DataFrame:
    """Show a dashboard panel computed from the published revenue mart."""
    return PANELS[panel](lake.daily_revenue.read())


@command(option("statement"), OUTPUT_OPTION)
def query(lake: Lake, statement: str) -> DataFrame:
    """Run Spark SQL over the silver and gold tables."""
    return run_sql(lake, statement)


@command(OUTPUT_OPTION)
def unique_users(lake: Lake) -> DataFrame:
    """Estimate distinct users per period from the sketches written by build-marts."""
    return estimates.unique_users(lake.gold("user_sketches").read())


@command(TABLE_OPTION, OUTPUT_OPTION)
def history(lake: Lake, table: str) -> DataFrame:
    """List a table's commits, newest first."""
    return lake.named(table).history().orderBy("snapshot_id", ascending=False)


@command(
    TABLE_OPTION,
    option("--snapshot-id", type=int),
    option("--as-of", type=instant),
    OUTPUT_OPTION,
)
def show(
    lake: Lake, table: str, snapshot_id: int | None, as_of: datetime | None
) -> DataFrame:
    """Show a table's current rows, or time travel to a snapshot or timestamp."""
    return lake.named(table).read(snapshot_id, as_of)


@command(
    option("old_snapshot", type=int), option("new_snapshot", type=int), OUTPUT_OPTION
)
def revenue_changes(lake: Lake, old_snapshot: int, new_snapshot: int) -> DataFrame:
    """List the dates and categories that differ between two snapshots of the revenue mart."""
    return daily_revenue_changes(lake, old_snapshot, new_snapshot)
