"""Shared DuckDB CTEs and expressions for the plans' SQL statements."""

CLICKS = """clicks AS (
    SELECT * FROM click_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""

IS_ON_TIME = "received_at <= event_time + INTERVAL 1 HOUR"

CAMPAIGN = "nullif(regexp_extract(url, '[?&]utm_campaign=([^&#]*)', 1), '')"

EXACT_PRICE = "TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10, 2))"

CATALOG = f"""catalog AS (SELECT product_id, category, {EXACT_PRICE} AS price FROM products)"""

NEWEST_CATALOG = f"""newest_catalog AS (
    SELECT product_id, category, {EXACT_PRICE} AS price FROM catalog_uploads
    WHERE uploaded_at = (SELECT max(uploaded_at) FROM catalog_uploads)
)"""

LIVE_ORDERS = """live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1 AND op <> 'D'
)"""

CLICK_COLUMNS = "user_id, event_type, product_id, url, event_time"
SESSION_COLUMNS = (
    "session_id, user_id, category, event_count, revenue, session_start, session_end"
)
ORDER_COLUMNS = "order_id, user_id, product_id, status, amount, refunded, ordered_at, change_seq, changed_at"

RECORD_FIELDS = r"""objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_full_match(payload, '[ \t]*\{[^\r\n]*')
                   THEN payload END AS object
    FROM click_records
),
fields AS (
    SELECT record_id, received_at, entry.key AS field, entry.type AS kind,
           entry.value ->> '$' AS text
    FROM objects, json_each(object) AS entry
    QUALIFY row_number() OVER (PARTITION BY record_id, entry.key ORDER BY entry.id DESC) = 1
)"""

DECODED = rf"""{RECORD_FIELDS},
texts AS (
    SELECT record_id,
           max(text) FILTER (field = 'user_id') AS user_id,
           max(text) FILTER (field = 'event_type') AS event_type,
           max(text) FILTER (field = 'product_id') AS product_id,
           max(text) FILTER (field = 'url') AS url,
           max(text) FILTER (field = 'event_time') AS time_text
    FROM fields GROUP BY record_id
),
decoded AS (
    SELECT *,
           '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?' AS local_time,
           TRY_CAST(CASE
               WHEN regexp_full_match(time_text, local_time) THEN time_text || 'Z'
               WHEN regexp_full_match(time_text, local_time || '(Z|[+-]\d\d:[0-5]\d)')
               THEN time_text
           END AS TIMESTAMPTZ) AS event_time,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN user_id IS NULL THEN 'null_user'
                WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM objects LEFT JOIN texts USING (record_id)
)"""

DECODED_CLICKS = f"{DECODED}, clicks AS (SELECT * FROM decoded WHERE reason IS NULL)"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole seconds since the Unix epoch."""
    return f"CAST(floor(epoch_us({timestamp}) / 1e6) AS BIGINT)"


def floor_to_millis(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to millisecond precision."""
    return f"date_trunc('millisecond', {timestamp})"


def total(amount: str, precision: int = 22) -> str:
    """Return SQL for the decimal sum of ``amount``, defaulting to 0 if the sum is null."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL({precision}, 2))"


def received_before(cutoff: object) -> str:
    """Return a subquery selecting clicks received before ``cutoff``."""
    return f"(SELECT * FROM clicks WHERE received_at < TIMESTAMPTZ '{cutoff}')"


def sessionized(
    name: str = "tagged", clicks: str = "clicks", gap_seconds: int = 1800
) -> str:
    """Return a CTE that adds ``session_number`` and ``session_id`` to each click."""
    event_seconds = epoch_seconds("event_time")
    return f"""{name} AS (
    SELECT * EXCLUDE (opens),
           CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS BIGINT)
               AS session_number,
           user_id || '-' || session_number AS session_id
    FROM (
        SELECT *, CASE WHEN {event_seconds} - lag({event_seconds})
                                OVER (PARTITION BY user_id ORDER BY event_time) <= {gap_seconds}
                       THEN 0 ELSE 1 END AS opens
        FROM {clicks}
    )
)"""


def sessions(
    name: str = "sessions",
    clicks: str = "clicks",
    catalog: str = "catalog",
    gap_seconds: int = 1800,
) -> str:
    """Return CTEs for sessionized clicks (``<name>_clicks``), sessions with revenue (``<name>``)
    and valid sessions (``valid_<name>``)."""
    return f"""{sessionized(f"{name}_clicks", clicks, gap_seconds)},
{name} AS (
    SELECT session_id, user_id,
           coalesce(first(category ORDER BY event_time, category) FILTER (category IS NOT NULL),
                    'unknown') AS category,
           count(*) AS event_count,
           TRY_CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(12, 2))
               AS revenue,
           min(event_time) AS session_start, max(event_time) AS session_end
    FROM {name}_clicks LEFT JOIN {catalog} USING (product_id)
    GROUP BY session_id, user_id
),
valid_{name} AS (SELECT * FROM {name} WHERE revenue >= 0)"""


def gold(source: str, name: str = "gold", dimensions: str = "category") -> str:
    """Return a CTE that aggregates the sessions in ``source`` into the daily revenue mart."""
    return f"""{name} AS (
    SELECT *, CAST((20000 * converting_sessions + sessions) // (2 * nullif(sessions, 0)) AS DOUBLE)
                  / 10000 AS conversion_rate
    FROM (
        SELECT {day("session_start")} AS activity_date, {dimensions},
               count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
               CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue,
               count(*) FILTER (revenue > 0) AS converting_sessions
        FROM {source} GROUP BY ALL
    )
)"""


CATEGORIZED_CLICKS = f"""categorized AS (
    SELECT user_id, coalesce(category, 'unknown') AS category, received_at,
           {floor_to_millis("event_time")} AS event_time,
           CASE WHEN event_type = 'purchase' THEN price ELSE 0 END AS value
    FROM clicks LEFT JOIN catalog USING (product_id)
)"""


def windowed(name: str = "windowed", clicks: str = "categorized") -> str:
    """Return a CTE that adds session window bounds to clicks, keyed by user and category."""
    return f"""{name} AS (
    SELECT * EXCLUDE (opens, number), min(event_time) OVER session AS session_start,
           max(event_time) OVER session + INTERVAL 30 MINUTE AS session_end
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY user_id, category ORDER BY event_time) AS number
        FROM (
            SELECT *, CASE WHEN event_time - INTERVAL 30 MINUTE <= lag(event_time)
                                    OVER (PARTITION BY user_id, category ORDER BY event_time)
                           THEN 0 ELSE 1 END AS opens
            FROM {clicks}
        )
    )
    WINDOW session AS (PARTITION BY user_id, category, number)
)"""


WEB_SESSIONS = f"{CLICKS}, {CATALOG}, {sessions()}"
APP_SESSIONS = f"{DECODED_CLICKS}, {CATALOG}, {sessions()}"
LEGACY_GOLD = gold("legacy_sessions")
