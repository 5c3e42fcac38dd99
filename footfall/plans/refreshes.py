"""Plans that process data through bronze, silver and gold, and publish the revenue mart."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import gold, silver
from footfall.jobs.ingest import load_clicks, replace_catalog
from footfall.jobs.refresh import refresh
from footfall.operators.catalog import get_latest_upload
from footfall.operators.merge import diff_snapshots
from footfall.plans import statements as sql
from footfall.plans.loads import (
    MONTH_END,
    SECOND_REFRESH,
    split_by_lateness,
    split_at,
    create_lake_with_catalog,
)
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

BACKFILL_FROM = date(2025, 3, 15)
BACKFILL_THROUGH = date(2025, 4, 4)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the revenue mart from legacy sessions; return it even if checks fail."""
    lake = Lake.scratch(spark)
    lake.sessions.overwrite(Extract(spark, data_dir).legacy_sessions)
    return gold.build_daily_revenue(lake).rows


SILVER_TO_GOLD_SQL = f"WITH {sql.LEGACY_GOLD} SELECT * FROM gold"


def hourly_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = MONTH_END
) -> DataFrame:
    """Ingest raw records in two batches, refresh after each, and return the published mart."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    for batch in split_at(extract.click_records, "received_at", cut):
        lake.bronze.upload_records(batch)
        refresh(lake)
    return lake.daily_revenue.read()


APP_DAILY_REVENUE_SQL = (
    f"WITH {sql.APP_SESSIONS}, {sql.gold('valid_sessions')} SELECT * FROM gold"
)


def refresh_after_expiry(
    spark: SparkSession, data_dir: str, cut: datetime = SECOND_REFRESH
) -> DataFrame:
    """Refresh silver in two batches, expiring old bronze data in between; no session is lost."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    first_batch, second_batch = split_at(extract.click_events, "received_at", cut)
    lake.bronze.upload_clicks(first_batch)
    silver.bronze_to_silver(lake)
    lake.bronze.expire(now=cut)
    lake.bronze.upload_clicks(second_batch)
    silver.bronze_to_silver(lake)
    return lake.sessions.read()


def gold_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_FROM,
    last_day: date = BACKFILL_THROUGH,
) -> DataFrame:
    """Build the mart from on-time clicks, then ingest late arrivals and backfill a date range."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    on_time_clicks, late_clicks = split_by_lateness(extract.clicks)
    lake.bronze.upload_clicks(on_time_clicks)
    refresh(lake)
    lake.bronze.upload_clicks(late_clicks)
    gold.backfill_daily_revenue(lake, first_day, last_day).require_passed()
    return lake.daily_revenue.read()


GOLD_BACKFILL_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.gold("valid_sessions")},
     {sql.sessions("early", f"(FROM clicks WHERE {sql.IS_ON_TIME})")},
     {sql.gold("valid_early", "early_gold")}
SELECT * FROM gold WHERE activity_date BETWEEN '{BACKFILL_FROM}' AND '{BACKFILL_THROUGH}'
UNION ALL
SELECT * FROM early_gold WHERE activity_date NOT BETWEEN '{BACKFILL_FROM}' AND '{BACKFILL_THROUGH}'
"""


def catalog_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with the original catalog and with the latest, then compare the results."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    load_clicks(lake, extract.clicks, load_number=0)

    def rebuild_mart() -> DataFrame:
        silver.refresh_sessions(lake)
        gold.build_daily_revenue(lake).require_passed()
        return lake.daily_revenue.read()

    old_df = rebuild_mart()
    replace_catalog(lake, get_latest_upload(extract.catalog_uploads))
    new_df = rebuild_mart()
    diff_df = diff_snapshots(
        old_df, new_df, ["activity_date", "category"], ["sessions", "revenue"]
    )
    return diff_df.drop("change").fillna(0)


CATALOG_REPRICING_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.gold("valid_sessions", "old")}, {sql.NEWEST_CATALOG},
     {sql.sessions("repriced", catalog="newest_catalog")}, {sql.gold("valid_repriced", "new")}
SELECT activity_date, category,
       coalesce(old.sessions, 0) AS old_sessions, coalesce(new.sessions, 0) AS new_sessions,
       coalesce(old.revenue, 0) AS old_revenue, coalesce(new.revenue, 0) AS new_revenue
FROM old FULL JOIN new USING (activity_date, category)
"""
