"""Plans that run data quality checks and reconcile the lake's layers."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import utc_date
from footfall.jobs.gold import publish_daily_revenue
from footfall.marts import audits
from footfall.marts.orders import current_orders
from footfall.marts.revenue import daily_revenue, daily_revenue_from_clicks
from footfall.operators.quality import freshness, valid_sessions
from footfall.operators.sessions import build_sessions
from footfall.plans import statements as sql
from footfall.plans.loads import LAST_FULL_DAY, split_by_lateness
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

FRESHNESS_CHECKS = (
    datetime(2025, 3, 1, 3, tzinfo=UTC),
    datetime(2025, 3, 1, 18, tzinfo=UTC),
    datetime(2025, 3, 3, tzinfo=UTC),
)


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on the legacy sessions' revenue mart and return each check's result."""
    lake = Lake.scratch(spark)
    publish_daily_revenue(lake, daily_revenue(Extract(spark, data_dir).legacy_sessions))
    return lake.check_results.read().select("check_name", "failures", "passed")


GOLD_QUALITY_GATE_SQL = f"""
WITH {sql.LEGACY_GOLD},
counts AS (
    SELECT count(*) FILTER (activity_date IS NULL) AS activity_date_not_null,
           count(*) FILTER (revenue IS NULL) AS revenue_not_null,
           count(*) FILTER (revenue < 0) AS revenue_range,
           count(*) FILTER (conversion_rate NOT BETWEEN 0 AND 1) AS conversion_rate_range
    FROM gold
)
SELECT *, failures = 0 AS passed FROM (UNPIVOT counts ON * INTO NAME check_name VALUE failures)
"""


def source_freshness(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = FRESHNESS_CHECKS
) -> DataFrame:
    """Check the freshness of the legacy sessions at each of the given times."""
    return freshness(Extract(spark, data_dir).legacy_sessions, "session_end", moments)


SOURCE_FRESHNESS_SQL = f"""
SELECT *, (epoch_us(checked_at) - epoch_us(newest)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds <= 6 * 3600 THEN 'pass'
            WHEN age_seconds <= 24 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT CAST(unnest({[str(check_time) for check_time in FRESHNESS_CHECKS]}) AS TIMESTAMPTZ)
               AS checked_at,
           (SELECT max(session_end) FROM legacy_sessions) AS newest
)
"""


def stale_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions built from on-time clicks whose IDs no longer exist once late clicks arrive."""
    extract = Extract(spark, data_dir)
    on_time, _ = split_by_lateness(extract.clicks)
    previous, current = (
        valid_sessions(build_sessions(clicks, extract.catalog))
        for clicks in (on_time, extract.clicks)
    )
    return audits.find_stale_sessions(previous, current)


STALE_SESSION_AUDIT_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.sessions("early", f"(FROM clicks WHERE {sql.IS_ON_TIME})")}
SELECT * FROM valid_early ANTI JOIN valid_sessions USING (session_id)
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw record counts with rejected, quarantined and silver counts by ingest date."""
    extract = Extract(spark, data_dir)
    raw_df = extract.click_records.select(
        "payload", utc_date("received_at").alias("ingest_date")
    )
    return audits.layer_reconciliation(raw_df, extract.catalog)


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.APP_SESSIONS},
kept AS (
    SELECT record_id, true AS is_kept FROM sessions_clicks JOIN valid_sessions USING (session_id)
)
SELECT {sql.day("received_at")} AS ingest_date, count(*) AS records, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND is_kept IS NULL) AS quarantined,
       count(is_kept) AS in_silver
FROM decoded LEFT JOIN kept USING (record_id) GROUP BY ALL
"""


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and streaming sessionization per day and category."""
    extract = Extract(spark, data_dir)
    return audits.batch_stream_reconciliation(extract.clicks, extract.catalog)


BATCH_STREAM_RECONCILIATION_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.CATEGORIZED_CLICKS}, {sql.windowed()},
sides AS (
    SELECT true AS in_batch, sessions.user_id, sessions.category, session_start,
           CASE WHEN event_type = 'purchase' THEN price END AS value
    FROM sessions_clicks JOIN sessions USING (session_id) LEFT JOIN catalog USING (product_id)
    UNION ALL
    SELECT false, user_id, category, session_start, value FROM windowed
)
SELECT {sql.day("session_start")} AS activity_date, category,
       count(DISTINCT (user_id, session_start)) FILTER (in_batch) AS batch_sessions,
       count(DISTINCT (user_id, session_start)) FILTER (NOT in_batch) AS stream_sessions,
       count(*) FILTER (in_batch) AS batch_events,
       count(*) FILTER (NOT in_batch) AS stream_events,
       {sql.total("if(in_batch, value, 0)")} AS batch_revenue,
       {sql.total("if(in_batch, 0, value)")} AS stream_revenue
FROM sides GROUP BY ALL
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile click-based revenue with orders and refunds per day and category."""
    extract = Extract(spark, data_dir)
    orders = current_orders(extract.order_changes)
    return audits.revenue_reconciliation(extract.clicks, orders, extract.catalog)


REVENUE_RECONCILIATION_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}, {sql.LIVE_ORDERS},
sides AS (
    SELECT true AS is_click, event_time AS moment, product_id FROM clicks
    WHERE event_type = 'purchase'
    UNION ALL BY NAME
    SELECT false AS is_click, ordered_at AS moment, product_id, amount, refunded FROM live_orders
    WHERE status IS DISTINCT FROM 'cancelled'
)
SELECT {sql.day("moment")} AS activity_date, coalesce(category, 'unknown') AS category,
       count(*) FILTER (is_click) AS purchase_clicks,
       {sql.total("if(is_click, price, 0)")} AS click_revenue,
       count(*) FILTER (NOT is_click) AS order_count,
       {sql.total("amount")} AS order_amount, {sql.total("refunded")} AS refunds,
       CAST(click_revenue - order_amount + refunds AS DECIMAL(24, 2)) AS difference
FROM sides LEFT JOIN catalog USING (product_id) GROUP BY 1, 2
"""


def revenue_anomalies(
    spark: SparkSession, data_dir: str, through: date = LAST_FULL_DAY
) -> DataFrame:
    """Find days when store or category revenue was far above or below its baseline."""
    extract = Extract(spark, data_dir)
    mart = daily_revenue_from_clicks(extract.clicks, extract.catalog)
    return audits.revenue_anomalies(
        Lake.scratch(spark).daily_revenue.store(mart), through
    )


REVENUE_ANOMALIES_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.gold("valid_sessions")},
days AS (
    SELECT activity_date, category, {sql.total("revenue")} AS revenue,
           sum(converting_sessions) AS purchases
    FROM gold GROUP BY activity_date, ROLLUP (category)
),
expected AS (
    SELECT activity_date + 7 * weeks AS activity_date, category,
           median(CAST(revenue AS DOUBLE)) AS usual, median(purchases) AS usual_purchases
    FROM days, unnest([1, 2, 3, 4]) AS ahead (weeks)
    GROUP BY 1, 2 HAVING count(*) >= 3 AND usual > 0
),
compared AS (
    SELECT expected.*, coalesce(revenue, 0) AS taken, taken / usual AS ratio
    FROM expected LEFT JOIN days
      ON days.activity_date = expected.activity_date
     AND days.category IS NOT DISTINCT FROM expected.category
    WHERE expected.activity_date <= DATE '{LAST_FULL_DAY}'
)
SELECT activity_date, category, taken AS revenue, usual, if(ratio > 1, 'surge', 'slump') AS anomaly
FROM compared
WHERE ratio NOT BETWEEN 1 / 1.5 AND 1.5 AND 2 * sqrt(usual_purchases) * abs(sqrt(ratio) - 1) > 6
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion latency of web clicks per day."""
    return audits.ingest_latency(Extract(spark, data_dir).clicks)


INGEST_LATENCY_SQL = f"""
WITH {sql.CLICKS}
SELECT {sql.day("received_at")} AS ingest_date, count(*) AS clicks,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 15) AS over_15_seconds,
       count(*) FILTER (delay > 3600) AS over_an_hour,
       count(*) FILTER (delay > 86400) AS over_a_day, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM clicks)
GROUP BY 1
"""


def watermark_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web clicks that would be late under each of several watermark delays."""
    return audits.watermark_lateness(Extract(spark, data_dir).clicks)


WATERMARK_LATENESS_SQL = f"""
WITH {sql.CLICKS},
lags AS (
    SELECT user_id, max(epoch_us(event_time)) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(event_time) AS micros
    FROM clicks
)
SELECT delay_seconds, count(user_id) AS late_clicks, count(DISTINCT user_id) AS late_users,
       late_clicks / (SELECT nullif(count(*), 0) FROM clicks) AS late_share
FROM unnest({list(audits.WATERMARK_DELAYS)}) AS delays (delay_seconds)
LEFT JOIN lags ON micros > delay_seconds * 1e6
GROUP BY delay_seconds
"""
