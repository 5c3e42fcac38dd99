"""Plans that process the change data capture (CDC) feed from the orders database."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.orders import (
    BUYER_POLICY,
    merge_order_changes,
    publish_masked_orders,
    read_orders,
)
from footfall.jobs.sql import RESTATEMENT_REPORT, run_sql
from footfall.marts import orders
from footfall.operators.masking import Mask
from footfall.plans import statements as sql
from footfall.plans.loads import LAST_REFRESH, MONTH_END, split_at
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

# This salt is public and only suitable for demos. Use a secret salt for real data.
DEMO_SALT = "demo-salt"

ORDER_LOADS = (MONTH_END, datetime(2025, 4, 16, tzinfo=UTC), LAST_REFRESH)


def orders_cdc_merge(
    spark: SparkSession, data_dir: str, cut: datetime = MONTH_END
) -> DataFrame:
    """Merge the CDC feed into an empty table in two batches and return the current orders."""
    lake = Lake.scratch(spark)
    for batch in split_at(Extract(spark, data_dir).order_changes, "landed_at", cut):
        merge_order_changes(lake, batch)
    return read_orders(lake)


LIVE_ORDERS_SQL = f"WITH {sql.LIVE_ORDERS} SELECT {sql.ORDER_COLUMNS} FROM live_orders"


def orders_restatement_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = RESTATEMENT_REPORT,
    loads: Sequence[datetime] = ORDER_LOADS,
) -> DataFrame:
    """Commit a batch of order changes at each load time, then query restatements with SQL.

    The final batch includes all remaining changes, regardless of arrival time.
    """
    lake = Lake.scratch(spark)
    pending_changes = Extract(spark, data_dir).order_changes
    for load_time in loads[:-1]:
        batch, pending_changes = split_at(pending_changes, "landed_at", load_time)
        merge_order_changes(lake.at(load_time), batch)
    merge_order_changes(lake.at(loads[-1]), pending_changes)
    return run_sql(lake, statement)


ORDER_RESTATEMENTS_SQL = f"""
WITH loads(number, cut) AS (
    VALUES (1, TIMESTAMPTZ '{ORDER_LOADS[0]}'), (2, '{ORDER_LOADS[1]}'), (3, 'infinity')
),
versions AS (
    SELECT * FROM order_changes JOIN loads ON landed_at < cut
    QUALIFY row_number() OVER (PARTITION BY number, order_id ORDER BY change_seq DESC) = 1
),
booked AS (
    SELECT number, {sql.day("ordered_at")} AS order_date, count(*) AS orders,
           {sql.total("coalesce(amount, 0) - coalesce(refunded, 0)", 24)} AS net
    FROM versions WHERE op <> 'D' AND status IS DISTINCT FROM 'cancelled' GROUP BY 1, 2
)
SELECT coalesce(own.order_date, earlier.order_date) AS order_date,
       coalesce(own.orders, 0) AS order_count, coalesce(own.net, 0) AS net_revenue,
       CAST(coalesce(own.net, 0) - earlier.net AS DECIMAL(24, 2)) AS restated
FROM booked AS own FULL JOIN (FROM booked WHERE number < 3) AS earlier
  ON own.number = earlier.number + 1 AND own.order_date IS NOT DISTINCT FROM earlier.order_date
"""


def schema_evolution(
    spark: SparkSession, data_dir: str, cut: datetime = MONTH_END
) -> DataFrame:
    """Merge two CDC batches, evolving the schema in the second to add the buyer's channel."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    first_batch, second_batch = split_at(extract.order_changes, "landed_at", cut)
    merge_order_changes(lake, first_batch)
    enriched_batch = orders.join_buyer_details(
        second_batch, extract.user_accounts, "channel"
    )
    merge_order_changes(lake, enriched_batch, add_columns=True)
    return read_orders(lake)


SCHEMA_EVOLUTION_SQL = f"""
WITH {sql.LIVE_ORDERS}
SELECT {sql.ORDER_COLUMNS},
       CASE WHEN landed_at >= TIMESTAMPTZ '{MONTH_END}' THEN channel END AS channel
FROM live_orders LEFT JOIN user_accounts USING (user_id)
"""


def mask_personal_data(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    policy: Mapping[str, Mask | str] = BUYER_POLICY,
) -> DataFrame:
    """Write the current orders with buyer PII hashed, redacted or dropped."""
    extract = Extract(spark, data_dir)
    table = Lake.scratch(spark).silver("masked_orders")
    current_orders = orders.current_orders(extract.order_changes)
    publish_masked_orders(current_orders, extract.user_accounts, table, salt, policy)
    return table.read()


MASK_PERSONAL_DATA_SQL = f"""
WITH {sql.LIVE_ORDERS}
SELECT order_id, sha256('{DEMO_SALT}:' || user_id) AS user_hash,
       sha256('{DEMO_SALT}:' || email) AS email_hash,
       CASE WHEN full_name IS NOT NULL THEN '***' END AS full_name,
       CASE WHEN phone IS NOT NULL THEN '***' END AS phone, channel, status, amount
FROM live_orders LEFT JOIN user_accounts USING (user_id)
"""


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order version with its validity interval (SCD Type 2)."""
    versions = orders.order_versions(Extract(spark, data_dir).order_changes)
    return Lake.scratch(spark).silver("order_versions").store(versions)


ORDER_VERSIONS_SQL = """
SELECT order_id, change_seq, status, amount, refunded, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY change_seq) AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM order_changes)
QUALIFY op <> 'D'
"""


def orders_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily increases and decreases in net order value, with a running balance."""
    ledger = orders.daily_ledger(Extract(spark, data_dir).order_changes)
    return Lake.scratch(spark).gold("orders_daily_ledger").store(ledger)


ORDERS_DAILY_LEDGER_SQL = f"""
WITH movements AS (
    SELECT {sql.day("changed_at")} AS booking_date,
           CASE WHEN op = 'D' OR status = 'cancelled' THEN 0
                ELSE coalesce(amount, 0) - coalesce(refunded, 0) END AS worth,
           worth - lag(worth, 1, 0) OVER (PARTITION BY order_id ORDER BY change_seq) AS movement
    FROM (SELECT DISTINCT * FROM order_changes)
)
SELECT booking_date, count(*) AS changes,
       {sql.total("greatest(movement, 0)", 24)} AS additions,
       {sql.total("greatest(-movement, 0)", 24)} AS reductions,
       CAST(sum(sum(movement)) OVER (ORDER BY booking_date) AS DECIMAL(24, 2)) AS balance
FROM movements GROUP BY booking_date
"""


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped, cancelled and refunded orders per order date."""
    return orders.order_outcomes(Extract(spark, data_dir).order_changes)


ORDER_OUTCOMES_SQL = f"""
WITH {sql.LIVE_ORDERS},
shipments AS (
    SELECT order_id, min(changed_at) AS shipped_at FROM order_changes
    WHERE status = 'shipped' GROUP BY order_id
)
SELECT {sql.day("ordered_at")} AS order_date, count(*) AS orders, count(shipped_at) AS shipped,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (refunded > 0) AS paid_back, {sql.total("refunded")} AS refunds,
       avg({sql.epoch_seconds("shipped_at")} - {sql.epoch_seconds("ordered_at")}) / 3600 AS avg_hours_to_ship
FROM live_orders LEFT JOIN shipments USING (order_id) GROUP BY 1
"""


def order_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDC events per day that are duplicated, out of order or missing a prior insert."""
    return orders.feed_health(Extract(spark, data_dir).order_changes)


ORDER_FEED_HEALTH_SQL = f"""
WITH paired AS (
    SELECT *, lag(op, 1, 'D') OVER in_order AS op_before,
           lag(landed_at) OVER in_order AS landed_before
    FROM (SELECT *, count(*) AS copies FROM order_changes GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_seq)
)
SELECT {sql.day("landed_at")} AS landing_date, count(*) AS changes,
       CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (landed_at < landed_before) AS out_of_order,
       count(*) FILTER (op_before = 'D' AND op <> 'I') AS without_insert,
       max(epoch_us(landed_at) - epoch_us(changed_at)) / 1e6 AS max_lag_seconds
FROM paired GROUP BY 1
"""


def order_session_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current order to the browsing session that led to it, if any."""
    extract = Extract(spark, data_dir)
    return orders.match_sessions(
        orders.current_orders(extract.order_changes), extract.clicks
    )


ORDER_SESSION_MATCH_SQL = f"""
WITH {sql.CLICKS}, {sql.sessionized()}, {sql.LIVE_ORDERS},
visits AS (
    SELECT user_id AS visitor, session_id, min(event_time) AS session_start,
           max(event_time) + INTERVAL 30 MINUTE AS open_until
    FROM tagged GROUP BY ALL
)
SELECT order_id, user_id, ordered_at,
       CASE WHEN ordered_at <= open_until THEN session_id END AS session_id,
       CASE WHEN ordered_at <= open_until THEN session_start END AS session_start
FROM live_orders ASOF LEFT JOIN visits ON user_id = visitor AND ordered_at >= session_start
"""
