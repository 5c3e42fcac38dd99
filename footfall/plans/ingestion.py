"""Plans that ingest, decode, clean and enrich clicks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import ingest
from footfall.operators.catalog import enrich
from footfall.operators.clicks import deduplicate
from footfall.operators.records import accepted_clicks, decode_records, profile_fields
from footfall.plans import statements as sql
from footfall.plans.loads import (
    LAST_REFRESH,
    MONTH_END,
    split_at,
    create_lake_with_catalog,
)
from footfall.schemas import CLICK, KEYED_RECORD
from footfall.sources.bronze import RETENTION_DAYS
from footfall.sources.extract import Extract
from footfall.sources.feed import Feed
from footfall.sources.lake import Lake


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw records into a silver table of typed clicks with a user ID and event time."""
    decoded = decode_records(Extract(spark, data_dir).click_records)
    return (
        Lake.scratch(spark)
        .silver("app_events")
        .store(accepted_clicks(decoded, "record_id"))
    )


CLEAN_CLICKS_SQL = (
    f"WITH {sql.DECODED_CLICKS} SELECT record_id, {sql.CLICK_COLUMNS} FROM clicks"
)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid click records with their raw payload and rejection reason."""
    table = Lake.scratch(spark).silver("quarantine_records")
    ingest.quarantine_records(Extract(spark, data_dir).click_records, table)
    return table.read()


CLICK_REJECTS_SQL = f"""
WITH {sql.DECODED} SELECT record_id, payload, reason FROM decoded WHERE reason IS NOT NULL
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in raw click records, with first and last seen times."""
    return profile_fields(Extract(spark, data_dir).click_records)


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {sql.RECORD_FIELDS}
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen,
       bool_and(field IN {tuple(CLICK.names)} AND kind IN ('VARCHAR', 'NULL')) AS expected
FROM fields GROUP BY ALL
"""


def dedup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered web clicks and write one row per event."""
    table = Lake.scratch(spark).silver("unique_events")
    return table.store(deduplicate(Extract(spark, data_dir).clicks))


DEDUP_CLICKS_SQL = f"""
WITH {sql.CLICKS}
SELECT {sql.CLICK_COLUMNS}, min(received_at) AS first_received_at, count(*) AS copies
FROM clicks GROUP BY ALL
"""


def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join web clicks to the catalog to add product category and price."""
    extract = Extract(spark, data_dir)
    return enrich(extract.clicks.select(*CLICK.names), extract.catalog)


ENRICH_CLICKS_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}
SELECT {sql.CLICK_COLUMNS}, category, price FROM clicks LEFT JOIN catalog USING (product_id)
"""


def bronze_batch_upload(
    spark: SparkSession, data_dir: str, cut: datetime = MONTH_END
) -> DataFrame:
    """Upload web clicks to bronze in two batches, then read them all back without data loss."""
    bronze = Lake.scratch(spark).bronze
    for batch in split_at(Extract(spark, data_dir).click_events, "received_at", cut):
        bronze.upload_clicks(batch)
    return decode_records(bronze.read()).select(*CLICK.names, "ingest_date")


BRONZE_BATCH_UPLOAD_SQL = f"""
SELECT {sql.CLICK_COLUMNS}, {sql.day("received_at")} AS ingest_date FROM click_events
"""


def click_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the web clicks to a feed as JSON records keyed by user, and return the records."""
    lake = Lake.scratch(spark)
    feed = Feed(spark, f"{lake.location}/feeds/clicks", KEYED_RECORD)
    unkeyed_table = lake.silver("unkeyed_clicks")
    ingest.publish_clicks(Extract(spark, data_dir).click_events, feed, unkeyed_table)
    return feed.read()


def catalog_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, overwrite it with each upload in order, and return the final version."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    ingest.apply_catalog_uploads(lake, extract.catalog_uploads)
    return lake.products.read()


CATALOG_REPLACE_SQL = f"""
WITH {sql.CATALOG}, {sql.NEWEST_CATALOG}
SELECT * FROM newest_catalog
UNION ALL
SELECT * FROM catalog WHERE NOT EXISTS (FROM catalog_uploads)
"""


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LAST_REFRESH,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest raw records, apply retention, and return before and after counts per ingest date."""
    lake = Lake.scratch(spark).at(now)
    lake.bronze.upload_records(Extract(spark, data_dir).click_records)
    return ingest.expire_bronze(lake, retention_days)


BRONZE_RETENTION_SQL = f"""
SELECT ingest_date, count(*) AS records_before, count(*) FILTER (NOT expired) AS records_after,
       expired
FROM (
    SELECT {sql.day("received_at")} AS ingest_date,
           ingest_date < DATE '{LAST_REFRESH.date()}' - {RETENTION_DAYS} AS expired
    FROM click_records
)
GROUP BY ALL
"""
