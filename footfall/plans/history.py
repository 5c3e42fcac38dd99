"""Plans that use table history and time travel to audit disputed metrics."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.gold import publish_daily_revenue
from footfall.jobs.history import daily_revenue_changes, session_history
from footfall.marts.revenue import daily_revenue_from_clicks
from footfall.operators.quality import valid_sessions
from footfall.operators.sessions import build_sessions
from footfall.plans import statements as sql
from footfall.plans.loads import FIRST_REFRESH, LAST_REFRESH, SECOND_REFRESH
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

DISPUTED_AT = datetime(2025, 4, 15, tzinfo=UTC)


def _clicks_received_before(extract: Extract, cutoff: datetime) -> DataFrame:
    return extract.clicks.filter(F.col("received_at") < cutoff)


def table_history(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (FIRST_REFRESH, SECOND_REFRESH),
) -> DataFrame:
    """Commit sessions at each cutoff and for the full extract, then return the commit history."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    for clicks in [
        *[_clicks_received_before(extract, cutoff) for cutoff in cuts],
        extract.clicks,
    ]:
        lake.sessions.overwrite(valid_sessions(build_sessions(clicks, extract.catalog)))
    return session_history(lake)


TOTALS_BY_COMMIT_SQL = f"""
WITH {sql.WEB_SESSIONS},
     {sql.sessions("early", sql.received_before(FIRST_REFRESH))},
     {sql.sessions("later", sql.received_before(SECOND_REFRESH))}
SELECT 1 AS commit_number, count(*) AS sessions, {sql.total("revenue")} AS revenue FROM valid_early
UNION ALL SELECT 2, count(*), {sql.total("revenue")} FROM valid_later
UNION ALL SELECT 3, count(*), {sql.total("revenue")} FROM valid_sessions
"""


def sessions_as_of(
    spark: SparkSession,
    data_dir: str,
    refreshes: Sequence[datetime] = (FIRST_REFRESH, SECOND_REFRESH, LAST_REFRESH),
    as_of: datetime = DISPUTED_AT,
) -> DataFrame:
    """Commit sessions at each refresh, then read the snapshot that was current at ``as_of``."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    for refresh_time in refreshes:
        sessions = build_sessions(
            _clicks_received_before(extract, refresh_time), extract.catalog
        )
        lake.at(refresh_time).sessions.overwrite(valid_sessions(sessions))
    return lake.sessions.read(as_of=as_of)


SESSIONS_AS_OF_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}, {sql.sessions(clicks=sql.received_before(SECOND_REFRESH))}
SELECT * FROM valid_sessions
"""


def gold_snapshot_diff(
    spark: SparkSession, data_dir: str, cut: datetime = SECOND_REFRESH
) -> DataFrame:
    """Publish the mart as of ``cut`` and for the full extract, then diff the two snapshots."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    for clicks in (_clicks_received_before(extract, cut), extract.clicks):
        mart = daily_revenue_from_clicks(clicks, extract.catalog)
        publish_daily_revenue(lake, mart).require_passed()
    return daily_revenue_changes(lake, old_snapshot=1, new_snapshot=2)


GOLD_SNAPSHOT_DIFF_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.gold("valid_sessions", "new")},
     {sql.sessions("early", sql.received_before(SECOND_REFRESH))}, {sql.gold("valid_early", "old")}
SELECT activity_date, category,
       CASE WHEN old.sessions IS NULL THEN 'added'
            WHEN new.sessions IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.sessions AS old_sessions, new.sessions AS new_sessions,
       old.revenue AS old_revenue, new.revenue AS new_revenue
FROM old FULL JOIN new USING (activity_date, category)
WHERE old.sessions IS DISTINCT FROM new.sessions OR old.revenue IS DISTINCT FROM new.revenue
"""
