"""Stream-stream joins that detect when an expected follow-up event does not occur in time.

Joining on user and product alone would give a crawler one hot key, whose state every new row would
have to scan. Both joins therefore add a time bucket, as wide as the wait, to the join key. A
follow-up falls in the original event's bucket or the next, so each follow-up is exploded into its
own bucket and the previous one.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clicks import ADD_TO_CART, PURCHASE, is_event
from footfall.functions.time import shift_timestamp, time_bucket
from footfall.marts.orders import INSERT
from footfall.sources.table import Table
from footfall.streaming.runner import StreamJob, StreamSettings, append_stream
from footfall.streaming.watermarks import (
    distinct_after_watermark,
    time_window,
    restore_event_time,
    with_watermark,
)

_JOIN_KEYS = ["user_id", "product_id"]
_MINUTE = timedelta(minutes=1)


def match_purchases_to_orders(
    clicks: DataFrame,
    order_changes: DataFrame,
    target: Table,
    settings: StreamSettings,
    heartbeats: DataFrame | None = None,
    wait: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Append each purchase click joined to every matching order placed within ``wait``.

    An unmatched purchase is appended with a null ``order_id`` once ``wait`` has elapsed.
    """
    purchases = distinct_after_watermark(
        _product_clicks(clicks, heartbeats).filter(is_event(PURCHASE)),
        *_JOIN_KEYS,
        "event_time",
    )
    order_cols = ["order_id", *_JOIN_KEYS, "ordered_at"]
    inserts = order_changes.filter(F.col("op") == INSERT).select(*order_cols).dropna()
    orders = distinct_after_watermark(
        with_watermark(inserts, "ordered_at", heartbeats), *order_cols
    )
    joined = _join_following_events(purchases, orders, "ordered_at", wait)
    restored_times = {
        name: restore_event_time(name) for name in ("event_time", "ordered_at")
    }
    output_df = joined.select("event.*", "order_id", "ordered_at").withColumns(
        restored_times
    )
    return append_stream(output_df, target, settings)


def alert_abandoned_carts(
    clicks: DataFrame,
    target: Table,
    settings: StreamSettings,
    heartbeats: DataFrame | None = None,
    wait: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Append an alert for each add-to-cart event with no matching purchase within ``wait``.

    Purchases are pre-aggregated to the first and last of each minute. That is enough to detect a
    purchase in the interval, and limits the join fan-out to one row per minute for each cart add.
    """
    if wait < _MINUTE:
        raise ValueError(f"the wait must be at least a minute: {wait}")
    events = _product_clicks(clicks, heartbeats)
    cart_adds = distinct_after_watermark(
        events.filter(is_event(ADD_TO_CART)), *_JOIN_KEYS, "event_time"
    )
    purchases = (
        events.filter(is_event(PURCHASE))
        .groupBy(*_JOIN_KEYS, time_window("event_time", _MINUTE))
        .agg(F.array(F.min("event_time"), F.max("event_time")).alias("bought_at"))
        .select(*_JOIN_KEYS, F.window_time("window").alias("minute_end"), "bought_at")
    )
    alert_at = shift_timestamp("event_time", wait)
    bought_in_time = F.exists(
        "bought_at", lambda ts: ts.between(F.col("event_time"), alert_at)
    )
    alerts = (
        _join_following_events(
            cart_adds, purchases, "minute_end", wait + _MINUTE, bought_in_time
        )
        .filter(F.col("minute_end").isNull())
        .select("event.*", restore_event_time(alert_at).alias("alert_at"))
        .withColumn("event_time", restore_event_time("event_time"))
        .withColumnRenamed("event_time", "added_at")
    )
    return append_stream(alerts, target, settings)


def _product_clicks(clicks: DataFrame, heartbeats: DataFrame | None) -> DataFrame:
    events = clicks.select(*_JOIN_KEYS, "event_type", "event_time")
    return with_watermark(events, "event_time", heartbeats).filter(
        F.col("product_id").isNotNull()
    )


def _join_following_events(
    events: DataFrame,
    followups: DataFrame,
    followup_time_col: str,
    wait: timedelta,
    *conditions: Column,
) -> DataFrame:
    """Left join events to follow-up events for the same user and product within ``wait``.

    The left side is aliased ``event``. The time bounds also let Spark evict state on both sides.
    """
    bucket = time_bucket(followup_time_col, wait)
    bucketed_followups = followups.withColumn(
        "cell", F.explode(F.array(bucket - 1, bucket))
    )
    join_conditions = [
        *[F.col(f"event.{key}") == F.col(f"sequel.{key}") for key in _JOIN_KEYS],
        time_bucket("event_time", wait) == F.col("cell"),
        F.col(followup_time_col) >= F.col("event_time"),
        F.col(followup_time_col) <= F.col("event_time") + F.lit(wait),
        *conditions,
    ]
    return events.alias("event").join(
        bucketed_followups.alias("sequel"), join_conditions, "left"
    )
