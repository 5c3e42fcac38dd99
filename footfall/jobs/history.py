"""Reports on the snapshot history of silver and gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.operators.merge import diff_snapshots
from footfall.sources.lake import Lake


def session_history(lake: Lake) -> DataFrame:
    """Return the sessions table's row count and total revenue as of each commit, oldest first."""
    totals_df = lake.sessions.totals_by_snapshot(
        F.count("*").alias("sessions"), total("revenue").alias("revenue")
    )
    commit_number = F.col("snapshot_id").cast("int").alias("commit_number")
    return totals_df.select(commit_number, "*").orderBy("commit_number")


def daily_revenue_changes(
    lake: Lake, old_snapshot: int, new_snapshot: int
) -> DataFrame:
    """Return the dates and categories whose sessions or revenue differ between two snapshots."""
    old_df = lake.daily_revenue.read(old_snapshot)
    new_df = lake.daily_revenue.read(new_snapshot)
    diff_df = diff_snapshots(
        old_df, new_df, ["activity_date", "category"], ["sessions", "revenue"]
    )
    return diff_df.filter(F.col("change") != "same")
