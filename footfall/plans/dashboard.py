"""Plans for dashboard and analyst queries over a persisted mart of the legacy sessions.

The mart is written without data quality checks, so results may include invalid data.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.sql import TOP_SHOPPER_REPORT, run_sql
from footfall.marts import dashboard
from footfall.marts.revenue import daily_revenue
from footfall.plans import statements as sql
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

_MEAN_RATE = (
    "sum(round(conversion_rate * 10000)) / (10000 * nullif(count(conversion_rate), 0))"
)


def _stored_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = daily_revenue(Extract(spark, data_dir).legacy_sessions)
    return Lake.scratch(spark).daily_revenue.store(mart)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, sessions and users, and the mean conversion rate."""
    return dashboard.kpis(_stored_mart(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
WITH {sql.LEGACY_GOLD}
SELECT {sql.total("revenue", 32)} AS total_revenue,
       CAST(coalesce(sum(sessions), 0) AS BIGINT) AS total_sessions,
       CAST(coalesce(sum(users), 0) AS BIGINT) AS total_users,
       {_MEAN_RATE} AS avg_conversion
FROM gold
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue."""
    return dashboard.revenue_by_category(_stored_mart(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = f"""
WITH {sql.LEGACY_GOLD}
SELECT *, row_number() OVER (ORDER BY revenue DESC, category) AS position
FROM (SELECT category, {sql.total("revenue", 32)} AS revenue FROM gold GROUP BY category)
WHERE category IS NOT NULL
"""


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean daily conversion rate."""
    return dashboard.conversion_by_category(_stored_mart(spark, data_dir))


CONVERSION_BY_CATEGORY_SQL = f"""
WITH {sql.LEGACY_GOLD}
SELECT *, row_number() OVER (ORDER BY conversion_rate DESC NULLS LAST, category) AS position
FROM (SELECT category, {_MEAN_RATE} AS conversion_rate FROM gold GROUP BY category)
WHERE category IS NOT NULL
"""


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue across all categories."""
    return dashboard.revenue_over_time(_stored_mart(spark, data_dir))


REVENUE_OVER_TIME_SQL = f"""
WITH {sql.LEGACY_GOLD}
SELECT activity_date, {sql.total("revenue", 32)} AS revenue,
       row_number() OVER (ORDER BY activity_date) AS position
FROM gold WHERE activity_date IS NOT NULL GROUP BY activity_date
"""


def gold_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mart rows, ranked by revenue in descending order."""
    return dashboard.detail(_stored_mart(spark, data_dir))


GOLD_DETAIL_SQL = f"""
WITH {sql.LEGACY_GOLD}
SELECT *, row_number() OVER (
    ORDER BY revenue DESC NULLS LAST, activity_date NULLS LAST, category NULLS LAST
) AS position
FROM gold
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, session count and mean conversion rate per category."""
    return dashboard.category_summary(_stored_mart(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"""
WITH {sql.LEGACY_GOLD}
SELECT *,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST) AS position
FROM (
    SELECT category, CAST(sum(revenue) AS DECIMAL(32, 2)) AS total_revenue,
           CAST(sum(sessions) AS BIGINT) AS sessions, {_MEAN_RATE} AS avg_conversion
    FROM gold GROUP BY category
)
"""


def analyst_sql(
    spark: SparkSession, data_dir: str, statement: str = TOP_SHOPPER_REPORT
) -> DataFrame:
    """Run SQL on the silver and gold tables; by default, report top shoppers' revenue share."""
    lake = Lake.scratch(spark)
    sessions = lake.sessions.store(Extract(spark, data_dir).legacy_sessions)
    lake.daily_revenue.overwrite(daily_revenue(sessions))
    return run_sql(lake, statement)


TOP_SHOPPERS_SQL = f"""
WITH {sql.LEGACY_GOLD},
spending AS (
    SELECT {sql.day("session_start")} AS activity_date, category, user_id AS top_user,
           {sql.total("revenue")} AS top_user_revenue
    FROM legacy_sessions WHERE user_id IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
),
leaders AS (
    SELECT * FROM spending
    QUALIFY row_number() OVER (
        PARTITION BY activity_date, category ORDER BY top_user_revenue DESC, top_user
    ) = 1
)
SELECT activity_date, category, revenue, top_user, top_user_revenue,
       CAST(top_user_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) AS top_user_share
FROM gold LEFT JOIN leaders USING (activity_date, category)
WHERE activity_date IS NOT NULL AND category IS NOT NULL AND revenue > 0
"""
