"""Order marts built from the change data capture (CDC) feed of the orders database.

Only ``change_seq`` reliably sequences an order's changes. Commit timestamps can tie, and changes
can arrive late, out of order or duplicated.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, total
from footfall.functions.time import (
    seconds_between,
    shift_timestamp,
    utc_date,
    whole_seconds_between,
)
from footfall.operators.merge import latest_per_key
from footfall.operators.sessions import GAP_MINUTES, SessionRule, session_id
from footfall.operators.temporal import interval_join
from footfall.operators.windows import aggregate_preceding
from footfall.schemas import BALANCE

INSERT, DELETE = "I", "D"
CANCELLED, SHIPPED = "cancelled", "shipped"


def as_order_rows(changes: DataFrame) -> DataFrame:
    """Convert CDC records to the orders table schema, representing deletes as tombstones."""
    return changes.withColumn("deleted", F.col("op") == DELETE).drop("op", "landed_at")


def filter_live_orders(orders: DataFrame) -> DataFrame:
    """Filter out tombstones from the stored orders table."""
    return orders.filter(~F.col("deleted")).drop("deleted")


def current_orders(changes: DataFrame) -> DataFrame:
    """Return the latest state of each order, excluding orders whose latest change is a delete."""
    return filter_live_orders(
        latest_per_key(as_order_rows(changes), ["order_id"], ["change_seq"])
    )


def join_buyer_details(
    orders: DataFrame, accounts: DataFrame, *account_columns: str
) -> DataFrame:
    """Left join the buyer's account columns, which are null for guests and unknown users."""
    joined = orders.join(
        accounts.select("user_id", *account_columns), "user_id", "left"
    )
    return joined.select(*orders.columns, *account_columns)


def order_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history. Each version is valid until the next change or delete."""
    version_columns = ["order_id", "change_seq", "status", "amount", "refunded"]
    deduplicated = changes.select(*version_columns, "op", "changed_at").distinct()
    descending_seq = F.bitwise_not("change_seq")
    return (
        _with_previous_value(
            deduplicated, "valid_to", F.col("changed_at"), descending_seq
        )
        .filter(F.col("op") != DELETE)
        .select(
            *version_columns,
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def daily_ledger(changes: DataFrame) -> DataFrame:
    """Aggregate changes in net order value by change date, with a running balance.

    Net value is the amount minus refunds, or zero once the order is cancelled or deleted. The
    balance uses an unpartitioned window over just one row per day.
    """
    is_void = (F.col("op") == DELETE) | (F.col("status") == CANCELLED)
    net_value = F.when(is_void, 0).otherwise(
        coalesce_zero("amount") - coalesce_zero("refunded")
    )
    deduplicated = changes.select(
        "order_id",
        "change_seq",
        utc_date("changed_at").alias("booking_date"),
        net_value.alias("worth"),
    ).distinct()
    delta = F.col("worth") - coalesce_zero("worth_before")
    balance = F.sum(F.col("additions") - F.col("reductions")).over(
        Window.orderBy("booking_date")
    )
    return (
        _with_previous_value(
            deduplicated, "worth_before", F.col("worth"), F.col("change_seq")
        )
        .groupBy("booking_date")
        .agg(
            F.count("*").alias("changes"),
            total(F.when(delta > 0, delta), BALANCE).alias("additions"),
            total(F.when(delta < 0, -delta), BALANCE).alias("reductions"),
        )
        .withColumn("balance", balance.cast(BALANCE))
    )


def order_outcomes(changes: DataFrame) -> DataFrame:
    """Summarize shipments, time to ship, cancellations and refunds of live orders by order date.

    Shipping is derived from the full history because a later refund overwrites an order's status.
    """
    state = F.struct("op", "status", "refunded", "ordered_at")
    orders = changes.groupBy("order_id").agg(
        F.max_by(state, "change_seq").alias("state"),
        F.min(F.when(F.col("status") == SHIPPED, F.col("changed_at"))).alias(
            "shipped_at"
        ),
    )
    seconds_to_ship = whole_seconds_between("ordered_at", "shipped_at")
    return (
        orders.select("state.*", "shipped_at")
        .filter(F.col("op") != DELETE)
        .groupBy(utc_date("ordered_at").alias("order_date"))
        .agg(
            F.count("*").alias("orders"),
            F.count("shipped_at").alias("shipped"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
            F.count_if(F.col("refunded") > 0).alias("paid_back"),
            total("refunded").alias("refunds"),
            (F.avg(seconds_to_ship) / 3600).alias("avg_hours_to_ship"),
        )
    )


def feed_health(changes: DataFrame) -> DataFrame:
    """Compute data quality metrics for the CDC feed per landing date.

    A change is ``out_of_order`` if it landed before its predecessor, and ``without_insert`` if it
    updates or deletes an order that the feed does not show as live. A high ``without_insert``
    count indicates that changes are being lost.
    """
    deduplicated = changes.groupBy(
        "order_id", "change_seq", "op", "changed_at", "landed_at"
    ).count()
    with_previous = _with_previous_value(
        deduplicated, "before", F.struct("op", "landed_at"), F.col("change_seq")
    )
    was_absent = F.col("before.op").isNull() | (F.col("before.op") == DELETE)
    return with_previous.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count("*").alias("changes"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(F.col("landed_at") < F.col("before.landed_at")).alias(
            "out_of_order"
        ),
        F.count_if(was_absent & (F.col("op") != INSERT)).alias("without_insert"),
        F.max(seconds_between("changed_at", "landed_at")).alias("max_lag_seconds"),
    )


def match_sessions(
    orders: DataFrame, clicks: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Join each order to the session that was open when it was placed, if any.

    A session is open from its first click until ``gap_minutes`` after its last. A user's sessions
    never overlap, so an order matches at most one.
    """
    rule = SessionRule(gap_minutes)
    sessions = rule.merge(rule.slots(clicks)).select(
        "user_id",
        session_id(),
        "session_start",
        shift_timestamp("session_end", timedelta(minutes=gap_minutes)).alias(
            "open_until"
        ),
    )
    return interval_join(
        orders.select("order_id", "user_id", "ordered_at"),
        sessions,
        keys=["user_id"],
        time="ordered_at",
        start="session_start",
        end="open_until",
    ).drop("open_until")


def _with_previous_value(
    changes: DataFrame, output_column: str, value: Column, sort_key: Column
) -> DataFrame:
    """Add ``output_column`` with the ``value`` of the order's previous change by ``sort_key``."""
    return aggregate_preceding(
        changes,
        output_column,
        F.max,
        F.struct(sort_key.alias("position"), value.alias("value")),
        keys=["order_id"],
        order=[sort_key],
    ).withColumn(output_column, F.col(output_column)["value"])
