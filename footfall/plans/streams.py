"""Plans that replay an extract through the streaming jobs.

Each job is stopped after every input batch and restarted from its checkpoint. Results are read
from its sink. ``deliveries`` is the minimum number of batches; large extracts are split into more.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.orders import read_orders
from footfall.operators.records import decode_records
from footfall.plans import statements as sql
from footfall.plans.loads import FIRST_REFRESH, SECOND_REFRESH, create_lake_with_catalog
from footfall.sources.bronze import ERRORS, RAW_CLICKS
from footfall.sources.extract import Extract
from footfall.sources.feed import EARLIEST, Feed
from footfall.sources.lake import Lake
from footfall.streaming import alerts, ingest, sessions, traffic, upkeep
from footfall.streaming.replay import Replay
from footfall.streaming.runner import StreamJob

log = logging.getLogger(__name__)


def _create_replay_feed(
    df: DataFrame, time_col: str, deliveries: int
) -> tuple[Replay, Feed]:
    replay = Replay.in_even_parts(df, time_col, deliveries)
    return replay, replay.feed(df, time_col)


def stream_land_bronze(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Ingest the raw stream into bronze and return each record with its destination folder."""
    bronze = Lake.scratch(spark).bronze
    replay, feed = _create_replay_feed(
        Extract(spark, data_dir).click_records, "received_at", deliveries
    )
    replay.run(lambda: ingest.land_in_bronze(feed.stream(), bronze, replay.settings))
    raw_clicks, errors = (
        bronze.read(folder).select(
            F.lit(folder).alias("folder"), "ingest_date", "payload"
        )
        for folder in (RAW_CLICKS, ERRORS)
    )
    return raw_clicks.union(errors)


STREAM_LAND_BRONZE_SQL = rf"""
SELECT if(regexp_full_match(payload, '[^\r\n]+'), 'raw_clicks', 'errors') AS folder,
       {sql.day("received_at")} AS ingest_date, payload
FROM click_records
"""


def stream_enrich(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Decode the raw stream in arrival order, add catalog data and return the stored clicks."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    replay, feed = _create_replay_feed(extract.click_records, "received_at", deliveries)
    target = lake.silver("priced_events")
    rejects = lake.silver("quarantine_records")
    replay.run(
        lambda: ingest.enrich_stream(
            feed.stream(), lake.products, target, rejects, replay.settings
        )
    )
    return target.read()


STREAM_ENRICH_SQL = f"""
WITH {sql.DECODED_CLICKS}, {sql.CATALOG}
SELECT record_id, user_id, event_type, product_id, url,
       {sql.floor_to_millis("event_time")} AS event_time, category, price
FROM clicks LEFT JOIN catalog USING (product_id)
"""


def stream_dedup(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Deduplicate web clicks in arrival order and return the stored events."""
    lake = Lake.scratch(spark)
    replay, feed = _create_replay_feed(
        Extract(spark, data_dir).click_events, "received_at", deliveries
    )
    target = lake.silver("unique_events")
    late_events = lake.silver("too_old_events")
    replay.run(
        lambda: ingest.deduplicate_stream(
            feed.stream(), target, late_events, replay.settings
        )
    )
    return target.read()


STREAM_DEDUP_SQL = f"""
WITH {sql.CLICKS}
SELECT DISTINCT {sql.CLICK_COLUMNS} FROM clicks WHERE received_at <= event_time + INTERVAL 720 HOUR
"""


def stream_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Sessionize the raw stream in event-time order and return the closed sessions."""
    extract = Extract(spark, data_dir)
    target = Lake.scratch(spark).bronze_sessions
    replay = Replay.in_even_parts(extract.click_records, "received_at", deliveries)
    feed = replay.feed(decode_records(extract.click_records), "event_time", ["payload"])
    heartbeats = replay.heartbeats()
    replay.run(
        lambda: sessions.sessionize_stream(
            feed, EARLIEST, extract.catalog, target, replay.settings, heartbeats
        )
    )
    return target.read()


_SESSIONS_FROM_WINDOWS = """
SELECT user_id || '-' || strftime(timezone('UTC', session_start), '%Y-%m-%d %H:%M:%S.%g')
           AS session_id,
       user_id, category, count(*) AS event_count,
       TRY_CAST(sum(value) AS DECIMAL(12, 2)) AS revenue, session_start, session_end
FROM windowed GROUP BY user_id, category, session_start, session_end
"""

STREAM_SESSIONS_SQL = f"""
WITH {sql.DECODED_CLICKS}, {sql.CATALOG}, {sql.CATEGORIZED_CLICKS}, {sql.windowed()}
{_SESSIONS_FROM_WINDOWS}
"""


def stream_web_app_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = 2, app_lag_days: int = 7
) -> DataFrame:
    """Sessionize the union of the web and app streams, delaying the app by ``app_lag_days``."""
    extract = Extract(spark, data_dir)
    target = Lake.scratch(spark).table("bronze", "web_app_sessions")
    replay, web_feed = _create_replay_feed(extract.clicks, "event_time", deliveries)
    records = decode_records(extract.click_records)
    app_feed = replay.feed(
        records, "event_time", ["payload"], timedelta(days=app_lag_days)
    )
    sources = {"web": web_feed.stream(), "app": app_feed.stream()}
    heartbeats = replay.heartbeats()
    replay.run(
        lambda: sessions.sessionize_sources(
            sources, extract.catalog, target, replay.settings, heartbeats
        )
    )
    return target.read()


STREAM_WEB_APP_SESSIONS_SQL = f"""
WITH {sql.CLICKS}, {sql.DECODED}, {sql.CATALOG},
both_sources AS (
    SELECT 'web' AS origin, {sql.CLICK_COLUMNS} FROM clicks
    UNION ALL SELECT 'app', {sql.CLICK_COLUMNS} FROM decoded WHERE reason IS NULL
),
categorized AS (
    SELECT origin, user_id, coalesce(category, 'unknown') AS category,
           {sql.floor_to_millis("event_time")} AS event_time,
           if(event_type = 'purchase', price, 0) AS value
    FROM both_sources LEFT JOIN catalog USING (product_id)
),
{sql.windowed()}
SELECT user_id, category, session_start, session_end,
       count(*) FILTER (origin = 'web') AS web_clicks,
       count(*) FILTER (origin = 'app') AS app_clicks,
       TRY_CAST(sum(value) AS DECIMAL(12, 2)) AS revenue
FROM windowed GROUP BY user_id, category, session_start, session_end
"""


def stream_sessions_late_data(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (FIRST_REFRESH, SECOND_REFRESH),
) -> DataFrame:
    """Sessionize web clicks in their actual arrival order, so the watermark drops late events."""
    extract = Extract(spark, data_dir)
    target = Lake.scratch(spark).bronze_sessions
    replay = Replay(spark, cuts)
    feed = replay.feed(extract.clicks, "received_at")
    heartbeats = replay.heartbeats()
    runs = replay.run(
        lambda: sessions.sessionize_stream(
            feed, EARLIEST, extract.catalog, target, replay.settings, heartbeats
        )
    )
    log.warning(
        "clicks dropped as late, by delivery: %s", [run.late_rows() for run in runs]
    )
    return target.read()


def _micro_batch_ctes(
    batch_id: int, start: object, end: object, open_clicks_sql: str
) -> str:
    """Return CTEs that sessionize a micro-batch and flag the windows closed by its watermark."""

    def build_watermark_sql(cutoff: object) -> str:
        return f"""coalesce((
            SELECT max(event_time) - INTERVAL 15 SECOND FROM categorized
            WHERE received_at < TIMESTAMPTZ '{cutoff}'
        ), '-infinity')"""

    return f"""taken_{batch_id} AS (
    SELECT * FROM categorized
    WHERE received_at >= TIMESTAMPTZ '{start}' AND received_at < TIMESTAMPTZ '{end}'
      AND event_time + INTERVAL 30 MINUTE > {build_watermark_sql(start)}
    {open_clicks_sql}
),
{sql.windowed(f"windowed_{batch_id}", f"taken_{batch_id}")},
delivery_{batch_id} AS (SELECT *, session_end <= {build_watermark_sql(end)} AS closed FROM windowed_{batch_id})
"""


_STILL_OPEN = "UNION ALL SELECT * EXCLUDE (session_start, session_end, closed) FROM"

STREAM_SESSIONS_LATE_DATA_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}, {sql.CATEGORIZED_CLICKS},
{_micro_batch_ctes(1, "-infinity", FIRST_REFRESH, "")},
{_micro_batch_ctes(2, FIRST_REFRESH, SECOND_REFRESH, f"{_STILL_OPEN} delivery_1 WHERE NOT closed")},
{_micro_batch_ctes(3, SECOND_REFRESH, "infinity", f"{_STILL_OPEN} delivery_2 WHERE NOT closed")},
windowed AS (
    FROM delivery_1 WHERE closed UNION ALL FROM delivery_2 WHERE closed UNION ALL FROM delivery_3
)
{_SESSIONS_FROM_WINDOWS}
"""


def stream_orders_cdc(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Merge the order CDC feed in arrival order and return the current, non-deleted orders."""
    lake = Lake.scratch(spark)
    replay, feed = _create_replay_feed(
        Extract(spark, data_dir).order_changes, "landed_at", deliveries
    )
    replay.run(lambda: upkeep.merge_order_stream(feed.stream(), lake, replay.settings))
    return read_orders(lake)


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Ingest the raw stream, refresh silver and gold, and return the latest published mart."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_catalog(extract)
    replay, feed = _create_replay_feed(extract.click_records, "received_at", deliveries)

    def ingest_and_refresh() -> StreamJob:
        ingest.land_in_bronze(feed.stream(), lake.bronze, replay.settings).wait()
        return upkeep.refresh_revenue_stream(lake, interval_seconds=None)

    replay.run(ingest_and_refresh)
    return lake.daily_revenue.read()


def stream_campaign_traffic(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Stream click, user, purchase and revenue totals per campaign and 5-minute window to gold."""
    extract = Extract(spark, data_dir)
    target = Lake.scratch(spark).gold("campaign_traffic")
    replay, feed = _create_replay_feed(extract.clicks, "event_time", deliveries)
    heartbeats = replay.heartbeats()
    replay.run(
        lambda: traffic.report_campaign_traffic(
            feed.stream(), extract.catalog, target, replay.settings, heartbeats
        )
    )
    return target.read()


STREAM_CAMPAIGN_TRAFFIC_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}
SELECT to_timestamp(floor({sql.epoch_seconds("event_time")} / 300) * 300) AS window_start,
       {sql.CAMPAIGN} AS campaign, count(*) AS click_count, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       {sql.total("if(event_type = 'purchase', price, 0)")} AS revenue
FROM clicks LEFT JOIN catalog USING (product_id) WHERE campaign IS NOT NULL GROUP BY ALL
"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    target = Lake.scratch(spark).gold("trending_products")
    replay, feed = _create_replay_feed(
        Extract(spark, data_dir).clicks, "event_time", deliveries
    )
    heartbeats = replay.heartbeats()
    replay.run(
        lambda: traffic.report_trending_products(
            feed.stream(), target, replay.settings, heartbeats
        )
    )
    return target.read()


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {sql.CLICKS},
counted AS (
    SELECT to_timestamp((floor({sql.epoch_seconds("event_time")} / 900) - back) * 900) AS window_start,
           product_id, count(*) AS views
    FROM clicks, range(4) AS quarters (back)
    WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id) AS INT)
           AS position,
       product_id, views
FROM counted QUALIFY position <= 5
"""


def stream_purchase_order_match(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Left join purchase clicks to matching orders placed within the next ten minutes."""
    extract = Extract(spark, data_dir)
    target = Lake.scratch(spark).silver("purchase_orders")
    replay, click_feed = _create_replay_feed(extract.clicks, "event_time", deliveries)
    order_feed = replay.feed(extract.order_changes, "ordered_at")
    heartbeats = replay.heartbeats()
    replay.run(
        lambda: alerts.match_purchases_to_orders(
            click_feed.stream(),
            order_feed.stream(),
            target,
            replay.settings,
            heartbeats,
        )
    )
    return target.read()


STREAM_PURCHASE_ORDER_MATCH_SQL = f"""
WITH {sql.CLICKS},
purchases AS (
    SELECT DISTINCT user_id, product_id, event_time FROM clicks
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
placed AS (
    SELECT DISTINCT order_id, user_id, product_id, ordered_at FROM order_changes WHERE op = 'I'
)
SELECT purchases.*, order_id, ordered_at
FROM purchases LEFT JOIN placed
  ON purchases.user_id = placed.user_id AND purchases.product_id = placed.product_id
 AND ordered_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTE
"""


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return an alert for each add-to-cart event with no matching purchase within 30 minutes."""
    target = Lake.scratch(spark).gold("abandoned_carts")
    replay, feed = _create_replay_feed(
        Extract(spark, data_dir).clicks, "event_time", deliveries
    )
    heartbeats = replay.heartbeats()
    replay.run(
        lambda: alerts.alert_abandoned_carts(
            feed.stream(), target, replay.settings, heartbeats
        )
    )
    return target.read()


STREAM_ABANDONED_CARTS_SQL = f"""
WITH {sql.CLICKS},
adds AS (
    SELECT DISTINCT user_id, product_id, event_time AS added_at,
           event_time + INTERVAL 30 MINUTE AS alert_at
    FROM clicks WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
)
SELECT * FROM adds WHERE NOT EXISTS (
    FROM clicks
    WHERE clicks.user_id = adds.user_id AND clicks.product_id = adds.product_id
      AND event_type = 'purchase' AND event_time BETWEEN added_at AND alert_at
)
"""
