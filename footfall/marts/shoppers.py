"""Shopper marts: cohorts, active users, features, identity resolution and customer value."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns, total
from footfall.functions.clicks import event_counts
from footfall.functions.time import utc_date
from footfall.marts.orders import CANCELLED
from footfall.operators.catalog import enrich
from footfall.operators.graph import connected_components
from footfall.operators.sessions import GAP_MINUTES, SessionRule
from footfall.operators.windows import aggregate_over_group


def customer_cohorts(sessions: DataFrame, period: str = "week") -> DataFrame:
    """Compute cohort retention and revenue by first-session 'week' (from Monday) or 'month'."""
    cohort_column = f"cohort_{period}"
    offset_column = f"{period}_offset"
    elapsed_periods = {
        "week": F.datediff("period_start", cohort_column) / 7,
        "month": F.months_between("period_start", cohort_column),
    }
    if period not in elapsed_periods:
        raise ValueError(f"cohorts go by week or month, not by {period!r}")

    period_start = F.trunc(utc_date("session_start"), period).alias("period_start")
    cohort_users = F.max("active_users").over(Window.partitionBy(cohort_column))
    return (
        sessions.groupBy("user_id", period_start)
        .agg(*sum_columns("revenue"))
        .withColumn(
            cohort_column, F.min("period_start").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            cohort_column, elapsed_periods[period].cast("int").alias(offset_column)
        )
        .agg(F.count("*").alias("active_users"), total("revenue").alias("revenue"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
        .select(
            cohort_column,
            offset_column,
            "cohort_users",
            "active_users",
            "retention",
            "revenue",
        )
    )


def rolling_active_users(
    clicks: DataFrame, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute exact daily, rolling and new user counts for every day with a click.

    Each active day is valid until the user's next one, so on any date a user is counted exactly
    once, through their latest active day. Identical validity intervals are aggregated before being
    exploded into dates, which avoids producing a row per user and date.
    """
    max_span = max(spans)
    user_window = Window.partitionBy("user_id").orderBy("day")
    validity_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_span)
    )
    activity = (
        clicks.select("user_id", utc_date("event_time").alias("day"))
        .distinct()
        .select(
            "day",
            validity_days.alias("days"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "days", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )
    days_since_active = F.col("age")
    conditions = {
        "daily_users": days_since_active == 0,
        **{f"users_{span}d": days_since_active < span for span in spans},
        "new_users": (days_since_active == 0) & F.col("is_new"),
    }
    user_counts = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        activity.groupBy(F.date_add("day", days_since_active).alias("activity_date"))
        .agg(*user_counts)
        .filter(F.col("daily_users") > 0)
    )


def user_features(
    clicks: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Build one row of behavioural features per user.

    Clicks are rolled up by product, then category, then user, so the distinct product count and the
    top category need only simple aggregations.
    """
    rule = SessionRule(gap_minutes)
    session_features = (
        rule.number(rule.slots(clicks))
        .groupBy("user_id")
        .agg(
            F.max("session_number").alias("sessions"),
            F.min("first_time").alias("first_seen"),
            F.max("last_time").alias("last_seen"),
        )
    )
    count_columns = ["views", "carts", "purchases"]
    by_product = clicks.groupBy("user_id", "product_id").agg(
        *event_counts(), F.count("*").alias("clicks")
    )
    by_category = (
        enrich(by_product, catalog)
        .groupBy("user_id", "category")
        .agg(
            *sum_columns(*count_columns, "clicks"),
            F.count("product_id").alias("distinct_products"),
            F.sum(F.col("purchases") * F.col("price")).alias("spend"),
        )
    )
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("clicks"), "category")
    )
    shopping_features = by_category.groupBy("user_id").agg(
        *sum_columns(*count_columns, "distinct_products"),
        total("spend").alias("spend"),
        F.min(sort_key)["category"].alias("top_category"),
    )
    return session_features.join(shopping_features, "user_id").select(
        "user_id", "sessions", *shopping_features.columns[1:], "first_seen", "last_seen"
    )


def identity_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    ``customer_id`` is the group's smallest user id and ``accounts`` is its size. Values are trimmed
    and ASCII letters in emails are lowercased. Each account links only to the smallest user id with
    the same value, so a placeholder shared by millions produces just one edge per account.
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    contacts = accounts.select(
        F.col("user_id").alias("source"),
        F.posexplode(F.array(email, F.trim("phone"))).alias("kind", "contact"),
    ).filter(F.col("contact") != "")
    edges = aggregate_over_group(
        contacts,
        "target",
        F.min,
        F.col("source"),
        keys=["kind", "contact"],
        spread_by="source",
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    customers = accounts.join(components, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("customer_id")
    )
    return aggregate_over_group(
        customers,
        "accounts",
        F.sum,
        F.lit(1),
        keys=["customer_id"],
        spread_by="user_id",
    )


def customer_value(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate each customer's orders and revenue, net of refunds, across all their accounts.

    Guest and cancelled orders are excluded. A buyer without an account is a separate customer.
    """
    by_buyer = (
        orders.filter(
            F.col("user_id").isNotNull() & ~F.col("status").eqNullSafe(CANCELLED)
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(coalesce_zero("amount") - coalesce_zero("refunded")).alias(
                "net_revenue"
            ),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
    return (
        by_buyer.join(identity_groups(accounts), "user_id", "left")
        .groupBy(F.coalesce("customer_id", "user_id").alias("customer_id"))
        .agg(
            F.count("*").alias("buyers"),
            *sum_columns("orders"),
            total("net_revenue").alias("net_revenue"),
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
        )
    )
