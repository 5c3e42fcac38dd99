"""Revenue marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_columns, total
from footfall.functions.clicks import PURCHASE, is_event, coalesce_unknown
from footfall.functions.time import utc_midnight, utc_date
from footfall.operators.merge import align_summaries
from footfall.operators.quality import Check, accepted_range, not_null, valid_sessions
from footfall.operators.sessions import GAP_MINUTES, build_sessions
from footfall.operators.temporal import as_of_join
from footfall.schemas import DATE, STRING, TOTAL


def daily_revenue(
    sessions: DataFrame,
    dimensions: Sequence[str] = ("category",),
    unique_ids: bool = False,
) -> DataFrame:
    """Aggregate traffic, revenue and conversion by day and ``dimensions``.

    A session is attributed entirely to its UTC start date, and converts if its revenue is
    positive. Set ``unique_ids`` only if every row has a unique session id; it avoids the shuffle
    needed for a distinct count of the ids.
    """
    session_count = F.count("*") if unique_ids else F.count_distinct("session_id")
    return (
        sessions.groupBy(utc_date("session_start").alias("activity_date"), *dimensions)
        .agg(
            session_count.alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.count_if(F.col("revenue") > 0).alias("converting_sessions"),
        )
        .withColumn(
            "conversion_rate",
            F.round(F.try_divide("converting_sessions", "sessions"), 4),
        )
    )


def daily_revenue_checks() -> list[Check]:
    """Return the data quality checks the daily revenue mart must pass before it is published."""
    return [
        not_null("activity_date"),
        not_null("revenue"),
        accepted_range("revenue", lowest=0),
        accepted_range("conversion_rate", lowest=0, highest=1),
    ]


def daily_revenue_from_clicks(
    clicks: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Build the daily revenue mart directly from clicks, without storing intermediate sessions."""
    sessions = valid_sessions(build_sessions(clicks, catalog, gap_minutes))
    return daily_revenue(sessions, unique_ids=True)


def revenue_by_channel(
    sessions: DataFrame, accounts: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Aggregate daily revenue by category and user acquisition channel."""
    joined = sessions.join(accounts.select("user_id", "channel"), "user_id", "left")
    with_channel = joined.withColumn("channel", coalesce_unknown("channel"))
    return daily_revenue(with_channel, ["category", "channel"], unique_ids)


def revenue_rollup(sessions: DataFrame) -> DataFrame:
    """Aggregate valid sessions by month and category, with subtotals and a grand total.

    Distinct sessions and users are recomputed at each ``grain`` so that returning users are not
    double counted and conversion is weighted by sessions.
    """
    month = F.trunc(utc_date("session_start"), "month")
    category = coalesce_unknown("category")
    all_months = F.lit(None).cast(DATE)
    all_categories = F.lit(None).cast(STRING)
    grains = {
        "month_category": (month, category),
        "month": (month, all_categories),
        "category": (all_months, category),
        "total": (all_months, all_categories),
    }
    group_keys = ["grain", "month_start", "category"]
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            month_key.alias("month_start"),
            category_key.alias("category"),
        )
        for grain, (month_key, category_key) in grains.items()
    ]
    dated_sessions = valid_sessions(sessions).filter(F.col("session_start").isNotNull())
    exploded = dated_sessions.select(
        F.inline(F.array(*grouping_sets)), "session_id", "user_id", "revenue"
    )

    session_metrics = (
        exploded.groupBy(*group_keys, "session_id")
        .agg(*sum_columns("revenue"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sessions"),
            total("revenue").alias("revenue"),
            (F.count_if(F.col("revenue") > 0) / F.count("*")).alias("conversion_rate"),
        )
    )
    user_counts = (
        exploded.select(*group_keys, "user_id")
        .distinct()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("users"))
    )
    return align_summaries(session_metrics, user_counts, group_keys).select(
        *group_keys, "sessions", "users", "revenue", "conversion_rate"
    )


def point_in_time_revenue(
    clicks: DataFrame, initial_catalog: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Aggregate purchases by day and category, using the catalog version as of each purchase.

    ``initial_catalog`` applies until the first upload. Each upload is a full snapshot, so a product
    missing from it is unpriced even if an older version listed it.
    """
    upload_times = uploads.select("uploaded_at").distinct()
    versioned_purchases = as_of_join(
        _count_purchases_by_interval(clicks, upload_times),
        upload_times,
        keys=[],
        left_time="since",
        right_time="uploaded_at",
    ).alias("purchase")
    catalog_versions = uploads.unionByName(
        initial_catalog, allowMissingColumns=True
    ).alias("version")
    join_conditions = [
        F.col("purchase.product_id") == F.col("version.product_id"),
        F.col("purchase.uploaded_at").eqNullSafe(F.col("version.uploaded_at")),
    ]
    unpriced_purchases = F.when(F.col("price").isNull(), F.col("purchases")).otherwise(
        0
    )
    return (
        versioned_purchases.join(catalog_versions, join_conditions, "left")
        .groupBy(
            utc_date("since").alias("purchase_date"),
            coalesce_unknown("category").alias("category"),
        )
        .agg(
            *sum_columns("purchases"),
            F.sum(unpriced_purchases).alias("unpriced"),
            total(F.col("price") * F.col("purchases")).alias("revenue"),
        )
    )


def _count_purchases_by_interval(
    clicks: DataFrame, upload_times: DataFrame
) -> DataFrame:
    """Count ``purchases`` per product and interval, splitting at each UTC midnight and upload.

    Each interval is keyed by its start time, ``since``. Pre-aggregating leaves about one row per
    product and day, so the raw clicks are never shuffled or sorted.
    """
    uploads_by_day = upload_times.groupBy(utc_date("uploaded_at").alias("day")).agg(
        F.collect_list("uploaded_at").alias("that_day")
    )
    last_upload = F.array_max(
        F.filter("that_day", lambda ts: ts <= F.col("event_time"))
    )
    interval_start = F.coalesce(last_upload, utc_midnight("day"))
    return (
        clicks.filter(is_event(PURCHASE))
        .withColumn("day", utc_date("event_time"))
        .join(uploads_by_day, "day", "left")
        .groupBy("product_id", interval_start.alias("since"))
        .agg(F.count("*").alias("purchases"))
    )
