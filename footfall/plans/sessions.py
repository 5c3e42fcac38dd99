"""Plans that build, validate, merge and correct sessions."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import silver
from footfall.jobs.ingest import load_clicks, replace_catalog
from footfall.operators.catalog import get_latest_upload
from footfall.operators.quality import valid_sessions
from footfall.operators.sessions import GAP_MINUTES, build_sessions, sessionize
from footfall.plans import statements as sql
from footfall.plans.loads import split_by_lateness, create_lake_with_catalog
from footfall.schemas import CLICK
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake


def sessionize_clicks(
    spark: SparkSession, data_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Assign a session number and session ID to each web click."""
    return sessionize(Extract(spark, data_dir).clicks.select(*CLICK.names), gap_minutes)


SESSIONIZE_CLICKS_SQL = f"""
WITH {sql.CLICKS}, {sql.sessionized()}
SELECT {sql.CLICK_COLUMNS}, session_number, session_id FROM tagged
"""


def priced_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Build sessions with category and revenue from web clicks, without validating them."""
    extract = Extract(spark, data_dir)
    return build_sessions(extract.clicks, extract.catalog, gap_minutes)


PRICED_SESSIONS_SQL = f"WITH {sql.WEB_SESSIONS} SELECT * FROM sessions"


def bronze_to_silver(
    spark: SparkSession, data_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Ingest raw records into a new lake, run the bronze-to-silver job and return the sessions."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    lake.bronze.upload_records(extract.click_records)
    silver.bronze_to_silver(lake, gap_minutes)
    return lake.sessions.read()


BRONZE_TO_SILVER_SQL = f"WITH {sql.APP_SESSIONS} SELECT * FROM valid_sessions"


def contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy sessions, enforcing the data contract, and count them by validation outcome."""
    legacy_sessions = Extract(spark, data_dir).legacy_sessions
    return silver.import_sessions(Lake.scratch(spark), legacy_sessions, "legacy")


CONTRACT_COUNTS_SQL = """
WITH graded AS (
    SELECT CASE WHEN user_id IS NULL THEN 'null_user'
                WHEN session_id IS NULL THEN 'null_session'
                WHEN coalesce(event_count, 0) <= 0 THEN 'no_events'
                WHEN revenue IS NULL THEN 'null_revenue'
                WHEN revenue < 0 THEN 'negative_revenue'
                ELSE 'valid' END AS grade
    FROM legacy_sessions
)
SELECT outcome, count(grade) AS sessions
FROM unnest(['null_user', 'null_session', 'no_events', 'null_revenue', 'negative_revenue', 'valid'])
     AS outcomes (outcome)
LEFT JOIN graded ON grade = outcome
GROUP BY outcome
"""


def quarantine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid web sessions, running the job twice to show retries are idempotent."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    for _ in range(2):
        silver.quarantine_invalid(lake, build_sessions(extract.clicks, extract.catalog))
    return lake.quarantine_sessions.read()


UNSTAMPED_QUARANTINE_SQL = f"""
WITH {sql.WEB_SESSIONS}
SELECT *, CASE WHEN revenue IS NULL THEN 'null_revenue' ELSE 'negative_revenue' END AS reason
FROM sessions WHERE revenue IS NULL OR revenue < 0
"""


def sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid web sessions by session ID into a table seeded with the legacy sessions."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.sessions.overwrite(extract.legacy_sessions)
    silver.upsert_sessions(
        lake, valid_sessions(build_sessions(extract.clicks, extract.catalog))
    )
    return lake.sessions.read()


SESSIONS_UPSERT_SQL = f"""
WITH {sql.WEB_SESSIONS}
SELECT valid_sessions.* FROM valid_sessions LEFT JOIN legacy_sessions USING (session_id)
UNION ALL
SELECT {sql.SESSION_COLUMNS} FROM legacy_sessions ANTI JOIN valid_sessions USING (session_id)
"""


def late_event_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessions built from on-time clicks, then correct them with late-arriving clicks."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    for load_number, batch in enumerate(split_by_lateness(extract.clicks)):
        load_clicks(lake, batch, load_number)
        silver.refresh_sessions(lake)
    return lake.sessions.read()


VALID_SESSIONS_SQL = f"WITH {sql.WEB_SESSIONS} SELECT * FROM valid_sessions"


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined sessions with the latest catalog; return those released to silver."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    load_clicks(lake, extract.clicks, load_number=0)
    silver.refresh_sessions(lake)
    replace_catalog(lake, get_latest_upload(extract.catalog_uploads))
    return silver.release_quarantined(lake)


QUARANTINE_RELEASE_SQL = f"""
WITH {sql.WEB_SESSIONS}, {sql.NEWEST_CATALOG}, {sql.sessions("repriced", catalog="newest_catalog")}
SELECT valid_repriced.*, sessions.revenue AS old_revenue
FROM valid_repriced JOIN sessions USING (session_id)
WHERE sessions.revenue IS NULL OR sessions.revenue < 0
"""
