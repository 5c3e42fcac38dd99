"""Plans for the revenue marts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.marts import revenue
from footfall.operators.catalog import with_exact_prices
from footfall.operators.quality import valid_sessions
from footfall.operators.sessions import build_sessions
from footfall.plans import statements as sql
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, traffic and conversion per day and category directly from web clicks."""
    extract = Extract(spark, data_dir)
    return revenue.daily_revenue_from_clicks(extract.clicks, extract.catalog)


DAILY_REVENUE_SQL = (
    f"WITH {sql.WEB_SESSIONS}, {sql.gold('valid_sessions')} SELECT * FROM gold"
)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily revenue by category and shopper acquisition channel."""
    extract = Extract(spark, data_dir)
    sessions = valid_sessions(build_sessions(extract.clicks, extract.catalog))
    mart = revenue.revenue_by_channel(sessions, extract.user_accounts, unique_ids=True)
    return Lake.scratch(spark).gold("revenue_by_channel").store(mart)


REVENUE_BY_CHANNEL_SQL = f"""
WITH {sql.WEB_SESSIONS},
acquired AS (
    SELECT valid_sessions.*, coalesce(channel, 'unknown') AS channel
    FROM valid_sessions LEFT JOIN user_accounts USING (user_id)
),
{sql.gold("acquired", dimensions="category, channel")}
SELECT * FROM gold
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legacy sessions by month and category, with subtotals that count distinct users."""
    return revenue.revenue_rollup(Extract(spark, data_dir).legacy_sessions)


REVENUE_ROLLUP_SQL = f"""
WITH usable AS (
    SELECT CAST(date_trunc('month', {sql.day("session_start")}) AS DATE) AS month_start,
           coalesce(category, 'unknown') AS category, session_id, user_id, revenue
    FROM legacy_sessions
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND session_start IS NOT NULL
      AND event_count > 0 AND revenue >= 0
)
SELECT ['month_category', 'month', 'category', 'total'][grouping(month_start, category) + 1]
           AS grain,
       month_start, category, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users, {sql.total("revenue")} AS revenue,
       count(DISTINCT session_id) FILTER (revenue > 0) / sessions AS conversion_rate
FROM usable GROUP BY CUBE (month_start, category) HAVING count(*) > 0
"""


def point_in_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue using the catalog version in effect at the time of each purchase."""
    extract = Extract(spark, data_dir)
    uploads = with_exact_prices(extract.catalog_uploads)
    return revenue.point_in_time_revenue(extract.clicks, extract.catalog, uploads)


POINT_IN_TIME_REVENUE_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG},
versions AS (
    SELECT product_id, category, {sql.EXACT_PRICE} AS price, uploaded_at FROM catalog_uploads
    UNION ALL SELECT *, NULL FROM catalog
),
bought AS (
    SELECT *, (SELECT max(uploaded_at) FROM (SELECT DISTINCT uploaded_at FROM catalog_uploads)
               WHERE uploaded_at <= event_time) AS in_force
    FROM clicks WHERE event_type = 'purchase'
)
SELECT {sql.day("event_time")} AS purchase_date, coalesce(category, 'unknown') AS category,
       count(*) AS purchases, count(*) - count(price) AS unpriced, {sql.total("price")} AS revenue
FROM bought LEFT JOIN versions
  ON bought.product_id = versions.product_id AND in_force IS NOT DISTINCT FROM uploaded_at
GROUP BY 1, 2
"""
