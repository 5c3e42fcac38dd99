"""Data quality audits: reconciliation, revenue anomalies and late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns, total
from footfall.functions.clicks import (
    PURCHASE,
    click_revenue,
    is_event,
    coalesce_unknown,
)
from footfall.functions.time import seconds_between, utc_date
from footfall.marts.orders import CANCELLED
from footfall.operators.catalog import enrich
from footfall.operators.merge import align_summaries
from footfall.operators.quality import first_violation, session_contract
from footfall.operators.records import decode_records
from footfall.operators.sessions import (
    GAP_MINUTES,
    SessionRule,
    merge_priced_slots,
    priced_slots,
    session_id,
)
from footfall.operators.windows import aggregate_preceding
from footfall.schemas import AMOUNT, BALANCE, DOUBLE

WATERMARK_DELAYS = (0, 15, 60, 1800, 3600, 86400)

# Thresholds in seconds for the streaming watermark, the hourly refresh and a daily report.
LATENCY_LIMITS = {"over_15_seconds": 15, "over_an_hour": 3600, "over_a_day": 86400}

_DAY_AND_CATEGORY = ["activity_date", "category"]


def find_stale_sessions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return previous sessions whose id no longer exists, which a plain upsert would not delete.

    Late-arriving clicks can merge two sessions, leaving a stale row that double-counts revenue.
    """
    return previous.join(current, ["user_id", "session_id"], "left_anti").select(
        *previous.columns
    )


def layer_reconciliation(
    records: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Count the raw records per ``ingest_date`` that are rejected, quarantined or in silver.

    Records are decoded once. Rejected records have their user and event time set to null, so they
    pass through the session windows as a single slot per date.
    """
    is_valid = F.col("reason").isNull()
    decoded = decode_records(records).withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("user_id", "event_time")}
    )
    slots = SessionRule(gap_minutes, keys=("user_id", "ingest_date")).slots(
        enrich(decoded, catalog), F.sum(click_revenue()).alias("revenue")
    )
    rule = SessionRule(gap_minutes)
    session_columns = {
        "session_id": session_id(),
        "revenue": rule.over_session(F.sum("revenue")).try_cast(AMOUNT),
    }
    outcome = (
        F.when(F.col("user_id").isNull(), "rejected")
        .when(first_violation(session_contract()).isNotNull(), "quarantined")
        .otherwise("in_silver")
    )
    counts = [
        F.sum(F.when(F.col("fate") == name, F.col("event_count")).otherwise(0)).alias(
            name
        )
        for name in ("rejected", "quarantined", "in_silver")
    ]
    return (
        rule.number(slots)
        .withColumns(session_columns)
        .withColumn("fate", outcome)
        .groupBy("ingest_date")
        .agg(F.sum("event_count").alias("records"), *counts)
    )


def batch_stream_reconciliation(
    clicks: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compare batch and streaming sessions, clicks and revenue per day and category.

    A batch session is keyed by user and attributed entirely to its first category. A streaming
    session is keyed by user and category. The totals match, but the breakdowns differ.
    """
    batch = merge_priced_slots(priced_slots(clicks, catalog, gap_minutes), gap_minutes)
    rule = SessionRule(
        gap_minutes, keys=("user_id", "category"), precision="millisecond"
    )
    categorized = enrich(clicks, catalog).withColumn(
        "category", coalesce_unknown("category")
    )
    stream = rule.merge(
        rule.slots(categorized, F.sum(click_revenue()).alias("revenue")),
        *sum_columns("revenue"),
    )

    def summarize(source: str, sessions: DataFrame) -> DataFrame:
        return sessions.groupBy(
            utc_date("session_start").alias("activity_date"), "category"
        ).agg(
            F.count("*").alias(f"{source}_sessions"),
            F.sum("event_count").alias(f"{source}_events"),
            total("revenue").alias(f"{source}_revenue"),
        )

    aligned = align_summaries(
        summarize("batch", batch), summarize("stream", stream), _DAY_AND_CATEGORY
    )
    metric_columns = [
        f"{source}_{metric}"
        for metric in ("sessions", "events", "revenue")
        for source in ("batch", "stream")
    ]
    return aligned.select(*_DAY_AND_CATEGORY, *metric_columns)


def revenue_reconciliation(
    clicks: DataFrame, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Reconcile marketing revenue (purchase clicks at catalog prices) with finance's orders.

    ``difference`` is click revenue minus the order amount net of refunds.
    """

    def group_by_day_and_category(df: DataFrame, time_col: str):
        return enrich(df, catalog).groupBy(
            utc_date(time_col).alias("activity_date"),
            coalesce_unknown("category").alias("category"),
        )

    marketing = group_by_day_and_category(
        clicks.filter(is_event(PURCHASE)), "event_time"
    ).agg(F.count("*").alias("purchase_clicks"), total("price").alias("click_revenue"))
    finance = group_by_day_and_category(
        orders.filter(~F.col("status").eqNullSafe(CANCELLED)), "ordered_at"
    ).agg(
        F.count("*").alias("order_count"),
        total("amount").alias("order_amount"),
        total("refunded").alias("refunds"),
    )
    difference = F.col("click_revenue") - F.col("order_amount") + F.col("refunds")
    return align_summaries(marketing, finance, _DAY_AND_CATEGORY).withColumn(
        "difference", difference.cast(BALANCE)
    )


def revenue_anomalies(
    mart: DataFrame,
    through: date,
    weeks: int = 4,
    factor: float = 1.5,
    sigmas: float = 6.0,
) -> DataFrame:
    """Return the days up to ``through`` on which revenue deviates sharply from its baseline.

    The mart's row-level checks cannot detect a missing or duplicated load. Each category is tested,
    as is the store-wide total (the null category), which reveals drops that are not significant in
    any small category. The baseline, ``usual``, is the median for the same weekday over the
    previous ``weeks``, more than half of which must be in the mart. An expected row that is missing
    counts as zero revenue.

    Revenue must deviate by more than ``factor`` and by more than ``sigmas`` standard deviations.
    Measured in typical purchases, the square root of revenue has a standard deviation of about 0.5,
    or more when prices vary.
    """
    rollup_categories = F.explode(
        F.array(coalesce_unknown("category"), F.lit(None))
    ).alias("category")
    daily_totals = (
        mart.filter(F.col("activity_date") <= through)
        .select("activity_date", rollup_categories, "revenue", "converting_sessions")
        .groupBy(*_DAY_AND_CATEGORY)
        .agg(*sum_columns("revenue", "converting_sessions"))
    )
    weeks_back = F.col("weeks_back")
    revenue = F.col("revenue").cast(DOUBLE)
    baseline = F.col("usual")
    with_baseline = (
        daily_totals.withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(weeks)))
        )
        .groupBy(
            F.date_add("activity_date", weeks_back * 7).alias("activity_date"),
            "category",
        )
        .agg(
            total(F.when(weeks_back == 0, F.col("revenue"))).alias("revenue"),
            F.median(F.when(weeks_back > 0, revenue)).alias("usual"),
            F.median(F.when(weeks_back > 0, F.col("converting_sessions"))).alias(
                "purchases"
            ),
            F.count(F.when(weeks_back > 0, revenue)).alias("known"),
        )
    )
    ratio = F.greatest(F.try_divide(revenue, baseline), F.lit(0.0))
    is_significant = 2 * F.sqrt("purchases") * F.abs(F.sqrt(ratio) - 1) > sigmas
    anomaly = F.when(ratio > factor, "surge").when(ratio < 1 / factor, "slump")
    return (
        with_baseline.filter(F.col("activity_date") <= through)
        .filter((F.col("known") > weeks / 2) & (baseline > 0) & is_significant)
        .select(*_DAY_AND_CATEGORY, "revenue", "usual", anomaly.alias("anomaly"))
        .filter(F.col("anomaly").isNotNull())
    )


def ingest_latency(clicks: DataFrame) -> DataFrame:
    """Summarize click latency from device to data lake per ingest date.

    ``early`` counts clicks received before their event time, which indicates clock skew.
    """
    delay = F.col("delay")
    return (
        clicks.withColumn("delay", seconds_between("event_time", "received_at"))
        .groupBy(utc_date("received_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(delay < 0).alias("early"),
            *[
                F.count_if(delay > limit).alias(name)
                for name, limit in LATENCY_LIMITS.items()
            ],
            F.max(delay).alias("max_seconds"),
        )
    )


def watermark_lateness(
    clicks: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count the clicks and users that would be late under each watermark delay, in seconds.

    A click's lag is how far its event time trails the maximum event time received before it. Clicks
    that arrive together are ordered by event time, so they cannot make each other late.
    """
    with_lag = aggregate_preceding(
        clicks.groupBy("received_at", "event_time", "user_id").count(),
        "newest",
        F.max,
        F.col("event_time"),
        keys=[],
        order=["received_at", "event_time", "user_id"],
    ).withColumn("lag", seconds_between("event_time", "newest"))
    per_user = with_lag.groupBy("user_id").agg(
        *sum_columns("count"),
        *[
            F.sum(F.when(F.col("lag") > delay, F.col("count"))).alias(f"late_{delay}")
            for delay in delays
        ],
    )
    results = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            coalesce_zero(F.sum(f"late_{delay}")).alias("late_clicks"),
            F.count(f"late_{delay}").alias("late_users"),
        )
        for delay in delays
    ]
    return (
        per_user.agg(*sum_columns("count"), F.array(*results).alias("results"))
        .select(F.inline("results"), "count")
        .withColumn("late_share", F.col("late_clicks") / F.col("count"))
        .drop("count")
    )
