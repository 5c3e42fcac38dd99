"""Query plans for shopper behaviour within sessions and over time."""

from pyspark.sql import DataFrame, SparkSession

from footfall.marts import journeys, shoppers
from footfall.marts.orders import current_orders
from footfall.operators.quality import valid_sessions
from footfall.operators.sessions import build_sessions
from footfall.plans import statements as sql
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session, bounce and purchase metrics per landing page."""
    return journeys.landing_pages(Extract(spark, data_dir).clicks)


LANDING_PAGES_SQL = f"""
WITH {sql.CLICKS}, {sql.sessionized()},
visits AS (
    SELECT first(page ORDER BY event_time, page NULLS LAST) AS landing_page, count(*) AS events,
           bool_or(event_type = 'purchase') AS bought
    FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS page FROM tagged) GROUP BY session_id
)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces,
       count(*) FILTER (bought) AS purchase_sessions, bounces / sessions AS bounce_rate
FROM visits GROUP BY landing_page
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily session counts for the ordered view, add-to-cart and purchase funnel to gold."""
    funnel = journeys.session_funnel(Extract(spark, data_dir).clicks)
    return Lake.scratch(spark).gold("session_funnel").store(funnel)


SESSION_FUNNEL_SQL = f"""
WITH {sql.CLICKS}, {sql.sessionized()},
with_view AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY session_id) AS view_at
    FROM tagged
),
with_cart AS (
    SELECT *, min(event_time) FILTER (event_type = 'add_to_cart' AND event_time >= view_at)
                  OVER (PARTITION BY session_id) AS cart_at
    FROM with_view
),
steps AS (
    SELECT {sql.day("min(event_time)")} AS activity_date, view_at, cart_at,
           min(event_time) FILTER (event_type = 'purchase' AND event_time >= cart_at) AS buy_at
    FROM with_cart GROUP BY session_id, view_at, cart_at
)
SELECT activity_date, count(*) AS sessions, count(view_at) AS viewed, count(cart_at) AS carted,
       count(buy_at) AS purchased
FROM steps GROUP BY activity_date
"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of cart items not purchased in-session, per day and category."""
    extract = Extract(spark, data_dir)
    return journeys.cart_abandonment(extract.clicks, extract.catalog)


CART_ABANDONMENT_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}, {sql.sessionized()},
starts AS (SELECT session_id, min(event_time) AS session_start FROM tagged GROUP BY session_id),
adds AS (
    SELECT session_id, product_id, min(event_time) AS added_at FROM tagged
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY ALL
),
items AS (
    SELECT *, NOT EXISTS (
        FROM tagged
        WHERE tagged.session_id = adds.session_id AND tagged.product_id = adds.product_id
          AND event_type = 'purchase' AND event_time >= added_at
    ) AS abandoned
    FROM adds
)
SELECT {sql.day("session_start")} AS activity_date, coalesce(category, 'unknown') AS category,
       count(*) AS cart_items, count(*) FILTER (abandoned) AS abandoned_items,
       abandoned_items / cart_items AS abandonment_rate,
       {sql.total("if(abandoned, price, 0)")} AS abandoned_value
FROM items JOIN starts USING (session_id) LEFT JOIN catalog USING (product_id)
GROUP BY 1, 2
"""


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts, sizes and durations across inactivity gaps to tune the setting."""
    return journeys.gap_sweep(Extract(spark, data_dir).clicks)


SESSION_GAP_SWEEP_SQL = " UNION ALL ".join(f"""(
    WITH {sql.CLICKS}, {sql.sessionized(gap_seconds=60 * gap)}
    SELECT {gap} AS gap_minutes, count(*) AS sessions,
           count(*) FILTER (events = 1) AS single_click_sessions,
           count(*) FILTER (bought) AS purchase_sessions, avg(events) AS avg_events,
           avg(length) AS avg_seconds, max(length) AS max_seconds
    FROM (
        SELECT count(*) AS events, bool_or(event_type = 'purchase') AS bought,
               {sql.epoch_seconds("max(event_time)")} - {sql.epoch_seconds("min(event_time)")} AS length
        FROM tagged GROUP BY session_id
    )
)""" for gap in journeys.SWEPT_GAPS)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly retention and revenue per cohort (first active week) to gold."""
    extract = Extract(spark, data_dir)
    sessions = valid_sessions(build_sessions(extract.clicks, extract.catalog))
    return (
        Lake.scratch(spark)
        .gold("customer_cohorts")
        .store(shoppers.customer_cohorts(sessions))
    )


CUSTOMER_COHORTS_SQL = f"""
WITH {sql.WEB_SESSIONS},
weekly AS (
    SELECT user_id, revenue, CAST(date_trunc('week', {sql.day("session_start")}) AS DATE) AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM valid_sessions
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY ALL)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
       {sql.total("revenue")} AS revenue
FROM weekly JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day, 28-day and new user counts for each day with traffic."""
    return shoppers.rolling_active_users(Extract(spark, data_dir).clicks)


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.CLICKS},
visits AS (
    SELECT DISTINCT user_id, {sql.day("event_time")} AS visited,
           min(visited) OVER (PARTITION BY user_id) AS first_visit
    FROM clicks
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (visited = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (visited > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_visit = activity_date) AS new_users
FROM (SELECT DISTINCT visited AS activity_date FROM visits)
JOIN visits ON visited BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row of behavioural features per user to gold."""
    extract = Extract(spark, data_dir)
    features = shoppers.user_features(extract.clicks, extract.catalog)
    return Lake.scratch(spark).gold("user_features").store(features)


USER_FEATURES_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}, {sql.sessionized()},
priced AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, category) AS category_clicks
    FROM tagged LEFT JOIN catalog USING (product_id)
)
SELECT user_id, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS distinct_products,
       {sql.total("if(event_type = 'purchase', price, 0)")} AS spend,
       first(category ORDER BY category_clicks DESC, category) FILTER (category IS NOT NULL)
           AS top_category,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM priced GROUP BY user_id
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a customer ID by linking shared emails and phone numbers."""
    return shoppers.identity_groups(Extract(spark, data_dir).user_accounts)


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
contacts AS (
    SELECT user_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM user_accounts
    UNION ALL SELECT user_id, 'phone', trim(phone, ' ') FROM user_accounts
),
links AS (
    SELECT a.user_id AS member, b.user_id AS neighbour
    FROM contacts AS a JOIN contacts AS b USING (kind, contact) WHERE contact <> ''
),
reached (user_id, member) AS (
    SELECT user_id, user_id FROM user_accounts
    UNION SELECT user_id, neighbour FROM reached JOIN links USING (member)
)
SELECT user_id, min(member) AS customer_id, count(*) AS accounts FROM reached GROUP BY user_id
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue net of refunds per customer, across all linked accounts."""
    extract = Extract(spark, data_dir)
    return shoppers.customer_value(
        current_orders(extract.order_changes), extract.user_accounts
    )


CUSTOMER_VALUE_SQL = f"""
WITH {sql.LIVE_ORDERS}, customers AS ({CUSTOMER_IDENTITY_GROUPS_SQL})
SELECT coalesce(customer_id, user_id) AS customer_id, count(DISTINCT user_id) AS buyers,
       count(*) AS orders,
       {sql.total("coalesce(amount, 0) - coalesce(refunded, 0)")} AS net_revenue,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
FROM live_orders LEFT JOIN customers USING (user_id)
WHERE user_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled' GROUP BY 1
"""
