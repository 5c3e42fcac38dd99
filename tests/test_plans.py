"""Tests that every plan with a reference SQL query returns exactly the same result."""

import pytest

from footfall.plans import (
    audits,
    dashboard,
    history,
    ingestion,
    merchandising,
    orders,
    refreshes,
    revenue,
    sessions,
    shoppers,
    streams,
)
from tests.support.sql import assert_matches_sql

BATCH_PLANS = {
    audits.batch_stream_reconciliation: audits.BATCH_STREAM_RECONCILIATION_SQL,
    audits.gold_quality_gate: audits.GOLD_QUALITY_GATE_SQL,
    audits.ingest_latency: audits.INGEST_LATENCY_SQL,
    audits.layer_reconciliation: audits.LAYER_RECONCILIATION_SQL,
    audits.revenue_anomalies: audits.REVENUE_ANOMALIES_SQL,
    audits.revenue_reconciliation: audits.REVENUE_RECONCILIATION_SQL,
    audits.source_freshness: audits.SOURCE_FRESHNESS_SQL,
    audits.stale_session_audit: audits.STALE_SESSION_AUDIT_SQL,
    audits.watermark_lateness: audits.WATERMARK_LATENESS_SQL,
    dashboard.analyst_sql: dashboard.TOP_SHOPPERS_SQL,
    dashboard.category_summary: dashboard.CATEGORY_SUMMARY_SQL,
    dashboard.conversion_by_category: dashboard.CONVERSION_BY_CATEGORY_SQL,
    dashboard.dashboard_kpis: dashboard.DASHBOARD_KPIS_SQL,
    dashboard.gold_detail: dashboard.GOLD_DETAIL_SQL,
    dashboard.revenue_by_category: dashboard.REVENUE_BY_CATEGORY_SQL,
    dashboard.revenue_over_time: dashboard.REVENUE_OVER_TIME_SQL,
    history.gold_snapshot_diff: history.GOLD_SNAPSHOT_DIFF_SQL,
    history.sessions_as_of: history.SESSIONS_AS_OF_SQL,
    history.table_history: history.TOTALS_BY_COMMIT_SQL,
    ingestion.bronze_batch_upload: ingestion.BRONZE_BATCH_UPLOAD_SQL,
    ingestion.bronze_retention: ingestion.BRONZE_RETENTION_SQL,
    ingestion.catalog_replace: ingestion.CATALOG_REPLACE_SQL,
    ingestion.clean_clicks: ingestion.CLEAN_CLICKS_SQL,
    ingestion.click_rejects: ingestion.CLICK_REJECTS_SQL,
    ingestion.dedup_clicks: ingestion.DEDUP_CLICKS_SQL,
    ingestion.enrich_clicks: ingestion.ENRICH_CLICKS_SQL,
    ingestion.schema_drift_report: ingestion.SCHEMA_DRIFT_REPORT_SQL,
    merchandising.bought_together: merchandising.BOUGHT_TOGETHER_SQL,
    merchandising.campaign_attribution: merchandising.CAMPAIGN_ATTRIBUTION_SQL,
    merchandising.catalog_changes: merchandising.CATALOG_CHANGES_SQL,
    merchandising.catalog_gaps: merchandising.CATALOG_GAPS_SQL,
    merchandising.frequent_product_sets: merchandising.FREQUENT_PRODUCT_SETS_SQL,
    merchandising.top_products: merchandising.TOP_PRODUCTS_SQL,
    orders.mask_personal_data: orders.MASK_PERSONAL_DATA_SQL,
    orders.order_feed_health: orders.ORDER_FEED_HEALTH_SQL,
    orders.order_outcomes: orders.ORDER_OUTCOMES_SQL,
    orders.order_session_match: orders.ORDER_SESSION_MATCH_SQL,
    orders.order_versions: orders.ORDER_VERSIONS_SQL,
    orders.orders_cdc_merge: orders.LIVE_ORDERS_SQL,
    orders.orders_daily_ledger: orders.ORDERS_DAILY_LEDGER_SQL,
    orders.orders_restatement_sql: orders.ORDER_RESTATEMENTS_SQL,
    orders.schema_evolution: orders.SCHEMA_EVOLUTION_SQL,
    refreshes.catalog_repricing: refreshes.CATALOG_REPRICING_SQL,
    refreshes.gold_backfill: refreshes.GOLD_BACKFILL_SQL,
    refreshes.hourly_refresh: refreshes.APP_DAILY_REVENUE_SQL,
    refreshes.refresh_after_expiry: sessions.VALID_SESSIONS_SQL,
    refreshes.silver_to_gold: refreshes.SILVER_TO_GOLD_SQL,
    revenue.daily_revenue: revenue.DAILY_REVENUE_SQL,
    revenue.point_in_time_revenue: revenue.POINT_IN_TIME_REVENUE_SQL,
    revenue.revenue_by_channel: revenue.REVENUE_BY_CHANNEL_SQL,
    revenue.revenue_rollup: revenue.REVENUE_ROLLUP_SQL,
    sessions.bronze_to_silver: sessions.BRONZE_TO_SILVER_SQL,
    sessions.contract_counts: sessions.CONTRACT_COUNTS_SQL,
    sessions.late_event_correction: sessions.VALID_SESSIONS_SQL,
    sessions.priced_sessions: sessions.PRICED_SESSIONS_SQL,
    sessions.quarantine_release: sessions.QUARANTINE_RELEASE_SQL,
    sessions.quarantine_sessions: sessions.UNSTAMPED_QUARANTINE_SQL,
    sessions.sessionize_clicks: sessions.SESSIONIZE_CLICKS_SQL,
    sessions.sessions_upsert: sessions.SESSIONS_UPSERT_SQL,
    shoppers.cart_abandonment: shoppers.CART_ABANDONMENT_SQL,
    shoppers.customer_cohorts: shoppers.CUSTOMER_COHORTS_SQL,
    shoppers.customer_identity_groups: shoppers.CUSTOMER_IDENTITY_GROUPS_SQL,
    shoppers.customer_value: shoppers.CUSTOMER_VALUE_SQL,
    shoppers.landing_pages: shoppers.LANDING_PAGES_SQL,
    shoppers.rolling_active_users: shoppers.ROLLING_ACTIVE_USERS_SQL,
    shoppers.session_funnel: shoppers.SESSION_FUNNEL_SQL,
    shoppers.session_gap_sweep: shoppers.SESSION_GAP_SWEEP_SQL,
    shoppers.user_features: shoppers.USER_FEATURES_SQL,
}

STREAM_PLANS = {
    streams.stream_abandoned_carts: streams.STREAM_ABANDONED_CARTS_SQL,
    streams.stream_campaign_traffic: streams.STREAM_CAMPAIGN_TRAFFIC_SQL,
    streams.stream_dedup: streams.STREAM_DEDUP_SQL,
    streams.stream_enrich: streams.STREAM_ENRICH_SQL,
    streams.stream_gold_refresh: refreshes.APP_DAILY_REVENUE_SQL,
    streams.stream_land_bronze: streams.STREAM_LAND_BRONZE_SQL,
    streams.stream_orders_cdc: orders.LIVE_ORDERS_SQL,
    streams.stream_purchase_order_match: streams.STREAM_PURCHASE_ORDER_MATCH_SQL,
    streams.stream_sessions: streams.STREAM_SESSIONS_SQL,
    streams.stream_sessions_late_data: streams.STREAM_SESSIONS_LATE_DATA_SQL,
    streams.stream_trending_products: streams.STREAM_TRENDING_PRODUCTS_SQL,
    streams.stream_web_app_sessions: streams.STREAM_WEB_APP_SESSIONS_SQL,
}

SQL_BY_PLAN = BATCH_PLANS | STREAM_PLANS

# Run-specific metadata that the reference SQL cannot reproduce.
METADATA_COLUMNS = ["quarantined_at", "snapshot_id", "committed_at", "operation"]


def parametrize_plans(plans):
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


def assert_plan_matches_sql(spark, plan, extract):
    assert_matches_sql(
        plan(spark, extract).drop(*METADATA_COLUMNS), extract, SQL_BY_PLAN[plan]
    )


@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_edge_cases(spark, plan, odd_extract):
    assert_plan_matches_sql(spark, plan, odd_extract)


@parametrize_plans(
    [revenue.daily_revenue, sessions.bronze_to_silver, streams.stream_sessions]
)
def test_main_jobs_match_sql_on_sample_data(spark, plan, sample_extract):
    assert_plan_matches_sql(spark, plan, sample_extract)


@pytest.mark.slow
@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_sample_data(spark, plan, sample_extract):
    assert_plan_matches_sql(spark, plan, sample_extract)


@pytest.mark.slow
@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_empty_input(spark, plan, empty_extract):
    assert_plan_matches_sql(spark, plan, empty_extract)
