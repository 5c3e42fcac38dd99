"""Ad hoc SQL access to the silver and gold tables for analysts."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.marts.orders import filter_live_orders
from footfall.runtime import create_literal_df
from footfall.schemas import STRING, schema_of
from footfall.sources.commits import HISTORY
from footfall.sources.lake import Lake

# The top shopper by revenue for each day and category, with their share of that revenue.
TOP_SHOPPER_REPORT = """
WITH spending AS (
    SELECT date_from_unix_date(CAST(floor(unix_seconds(session_start) / 86400) AS INT))
               AS activity_date,
           category, user_id, sum(revenue) AS spent
    FROM sessions
    WHERE user_id IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
),
leaders AS (
    SELECT activity_date, category,
           min_by(user_id, struct(-spent, user_id)) AS top_user, max(spent) AS top_user_revenue
    FROM spending
    GROUP BY ALL
)
SELECT activity_date, category, revenue, top_user, top_user_revenue,
       CAST(top_user_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) AS top_user_share
FROM daily_revenue LEFT JOIN leaders USING (activity_date, category)
WHERE activity_date IS NOT NULL AND category IS NOT NULL AND revenue > 0
"""

# The change in net revenue per order date caused by each commit to the orders table.
RESTATEMENT_REPORT = """
WITH booked AS (
    SELECT snapshot_id,
           date_from_unix_date(CAST(floor(unix_seconds(ordered_at) / 86400) AS INT)) AS order_date,
           count(*) AS orders, sum(coalesce(amount, 0) - coalesce(refunded, 0)) AS net
    FROM live_orders_versions
    WHERE status IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
),
compared AS (
    SELECT snapshot_id + age AS snapshot_id, order_date,
           sum(if(age = 0, orders, 0)) AS order_count,
           CAST(sum(if(age = 0, net, 0)) AS DECIMAL(24, 2)) AS net_revenue,
           max(if(age = 1, net, NULL)) AS net_before
    FROM booked LATERAL VIEW explode(array(0, 1)) AS age
    GROUP BY 1, 2
)
SELECT committed_at, snapshot_id, operation, order_date, order_count, net_revenue,
       CAST(net_revenue - net_before AS DECIMAL(24, 2)) AS restated
FROM commit_history JOIN compared USING (snapshot_id)
WHERE table_name = 'orders'
"""


def register_views(lake: Lake, statement: str | None = None) -> None:
    """Register temp views of the current session tables, ``live_orders`` and all gold tables.

    ``<name>_versions`` holds the rows of every snapshot with a leading ``snapshot_id`` column, and
    ``commit_history`` holds the commits of every stored table with a leading ``table_name`` column.
    If ``statement`` is given, only the views it references are registered, and it may reference a
    specific snapshot, e.g. ``sessions_v3``. Accounts and buyer ids are excluded because they would
    allow masked data to be re-identified.
    """
    tokens = set(re.findall(r"\w+", statement.lower())) if statement else set()
    tables = (lake.sessions, lake.quarantine_sessions, *lake.gold_tables())
    for name, table in (
        {"live_orders": lake.orders} | {t.name: t for t in tables}
    ).items():
        view_readers = {name: table.read, f"{name}_versions": table.versions}
        for token in tokens:
            if version_match := re.fullmatch(rf"{name}_v(\d+)", token):
                view_readers[token] = partial(table.read, int(version_match[1]))
        for view_name, read in view_readers.items():
            if view_name in tokens or not statement:
                df = (
                    filter_live_orders(read()).drop("user_id")
                    if table == lake.orders
                    else read()
                )
                df.createOrReplaceTempView(view_name)
    if "commit_history" in tokens or not statement:
        commit_history(lake).createOrReplaceTempView("commit_history")


def commit_history(lake: Lake) -> DataFrame:
    """Return one row per commit for each stored table."""
    databases = ("bronze", "catalog", lake.silver_database, lake.gold_database)
    histories = [
        table.history().select(F.lit(table.name).alias("table_name"), "*")
        for database in dict.fromkeys(databases)
        for table in lake.stored_tables(database)
    ]
    empty_df = create_literal_df(
        lake.spark, [], schema_of(schema_of(table_name=STRING), HISTORY)
    )
    return reduce(DataFrame.union, histories, empty_df)


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the current state of the lake."""
    register_views(lake, statement)
    return lake.spark.sql(statement)
