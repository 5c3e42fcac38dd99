"""Approximate metrics from sketches: fixed-size, mergeable summaries built by each task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_columns
from footfall.functions.clicks import coalesce_unknown
from footfall.functions.time import utc_date, whole_seconds_between
from footfall.marts.campaigns import campaign_touches
from footfall.operators.catalog import enrich
from footfall.operators.joins import pairs_within
from footfall.runtime import materialize
from footfall.schemas import DATE, DOUBLE

# A sketch of 2**14 registers takes at most 16 kB and has a standard error of about 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# With this many counters, the frequency error is at most 0.05% of the total row count.
FREQUENCY_COUNTERS = 6_000

# Merge frequency sketches in two stages so that no single task receives every partial sketch.
MERGE_GROUPS = 256


def daily_user_sketches(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per ``activity_date`` and ``category``.

    Sketches merge without double counting, so sketches of new clicks can be appended incrementally.
    """
    return (
        enrich(clicks, catalog)
        .groupBy(
            utc_date("event_time").alias("activity_date"),
            coalesce_unknown("category").alias("category"),
        )
        .agg(_user_sketch())
    )


def unique_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category by day, week, month and all time from daily sketches."""
    periods = {
        "day": F.col("activity_date"),
        "week": F.trunc("activity_date", "week"),
        "month": F.trunc("activity_date", "month"),
        "all": F.lit(None).cast(DATE),
    }
    period_by_grain = F.map_from_arrays(
        F.lit(list(periods)), F.array(*periods.values())
    )
    return (
        sketches.select(
            F.explode(period_by_grain).alias("grain", "period_start"),
            "category",
            "sketch",
        )
        .groupBy("grain", "period_start", "category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )


def audience_overlap(clicks: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns.

    The output is inherently quadratic in the number of campaigns. The self-join uses sketches
    rather than user rows, so its cost does not grow with traffic.
    """
    audiences = materialize(
        campaign_touches(clicks)
        .groupBy("campaign")
        .agg(_user_sketch())
        .withColumn("users", F.hll_sketch_estimate("sketch")),
        "audiences",
    )
    summed_users = F.col("users_a") + F.col("users_b")
    union_estimate = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    return (
        pairs_within(audiences, [], by="campaign")
        .select("a.*", "b.*")
        .toDF(*[f"{name}_{side}" for side in "ab" for name in audiences.columns])
        .withColumn(
            "combined_users",
            F.least(F.greatest(union_estimate, "users_a", "users_b"), summed_users),
        )
        .withColumn("shared_users", summed_users - F.col("combined_users"))
        .select("campaign_a", "campaign_b", "combined_users", "shared_users")
    )


def session_quantiles(
    sessions: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration, click and revenue percentiles per category, ignoring negatives."""
    metrics = {
        "seconds": whole_seconds_between("session_start", "session_end"),
        "events": F.col("event_count"),
        "revenue": F.col("revenue"),
    }
    probabilities = [percent / 100 for percent in percents]
    estimate_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        sessions.select(
            coalesce_unknown("category").alias("category"),
            *[value.cast(DOUBLE).alias(name) for name, value in metrics.items()],
        )
        .unpivot("category", list(metrics), "metric", "value")
        .filter(F.col("value") >= 0)
        .groupBy("category", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.explode(estimate_by_percent).alias("percent", "estimate"))
        .select("category", "metric", "percent", "value_count", "estimate")
    )


def heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("user_id", "product_id", "url"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values of each field that account for at least ``min_share`` of its non-null rows.

    The sketch never underestimates, so there are no false negatives, but values just below the
    threshold may be included.
    """
    max_items_tracked = F.lit(FREQUENCY_COUNTERS)
    k = F.lit(math.ceil(2 / min_share))
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        events.unpivot([], list(fields), "field", "value")
        .filter(F.col("value").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            F.count("*").alias("total_clicks"),
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("field")
        .agg(
            *sum_columns("total_clicks"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
        .select(
            "field",
            F.inline(top_k).alias("field_value", "estimated_clicks"),
            "total_clicks",
        )
        .filter(F.col("estimated_clicks") / F.col("total_clicks") >= min_share)
    )


def _user_sketch():
    """Build an HLL sketch of user ids, hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), REGISTER_BITS).alias("sketch")
