"""Attribution of purchases to marketing campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_columns, total
from footfall.functions.clicks import (
    PURCHASE,
    extract_campaign,
    is_event,
    event_time_if_type,
)
from footfall.functions.time import shift_timestamp, utc_date
from footfall.operators.catalog import enrich
from footfall.operators.markov import removal_probabilities
from footfall.operators.temporal import as_of_join
from footfall.operators.windows import aggregate_preceding
from footfall.runtime import materialize

LOOKBACK = timedelta(days=7)

# Start and terminal states of a conversion path. They cannot collide with a campaign name, since
# '#' terminates the name in a URL.
START, WON, LOST = "#start", "#won", "#lost"


def campaign_touches(clicks: DataFrame) -> DataFrame:
    """Return ``user_id``, ``touched_at`` and ``campaign`` for each campaign-tagged click."""
    return (
        clicks.filter(F.col("url").contains("utm_campaign="))
        .select(
            "user_id",
            F.col("event_time").alias("touched_at"),
            extract_campaign("url").alias("campaign"),
        )
        .filter(F.col("campaign").isNotNull())
    )


def last_touch_attribution(
    clicks: DataFrame, catalog: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate purchases by day and by the campaign the buyer last clicked within ``lookback``.

    Unattributed purchases fall under the null campaign, so each purchase is counted exactly once.
    """
    purchases = (
        enrich(clicks.filter(is_event(PURCHASE)), catalog)
        .groupBy("user_id", "event_time")
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
    )
    matched = as_of_join(
        purchases,
        campaign_touches(clicks),
        keys=["user_id"],
        left_time="event_time",
        right_time="touched_at",
    )
    attributed_campaign = F.when(
        F.col("touched_at") >= shift_timestamp("event_time", -lookback),
        F.col("campaign"),
    )
    return matched.groupBy(
        utc_date("event_time").alias("purchase_date"),
        attributed_campaign.alias("campaign"),
    ).agg(
        *sum_columns("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        total("revenue").alias("revenue"),
    )


def removal_effects(clicks: DataFrame) -> DataFrame:
    """Estimate the first-purchase conversion probability with and without each campaign.

    A user's path runs from a start state through the campaigns clicked up to the first purchase
    and ends in ``WON`` or ``LOST``. Together the paths define a first-order Markov chain, in which
    removing a campaign redirects its incoming transitions to ``LOST``.
    """
    users = materialize(
        clicks.groupBy("user_id").agg(
            F.min(event_time_if_type(PURCHASE)).alias("won_at")
        ),
        "shoppers",
    )
    touches = materialize(
        campaign_touches(clicks)
        .distinct()
        .join(users, "user_id")
        .filter(F.col("won_at").isNull() | (F.col("touched_at") <= F.col("won_at")))
        .drop("won_at"),
        "touches",
    )
    probabilities = removal_probabilities(
        _count_path_transitions(users, touches), START, WON
    )
    baseline = probabilities.filter(F.col("removed") == START).select("chance").scalar()
    return (
        touches.groupBy("campaign")
        .agg(F.count_distinct("user_id").alias("users"))
        .join(probabilities.toDF("campaign", "conversion_without"), "campaign")
        .select(
            "campaign", "users", baseline.alias("base_conversion"), "conversion_without"
        )
    )


def _count_path_transitions(users: DataFrame, touches: DataFrame) -> DataFrame:
    """Count the transitions from each ``source`` state to each ``target`` state, as ``weight``."""
    touch = F.struct("touched_at", "campaign")
    campaign_transitions = aggregate_preceding(
        touches,
        "previous",
        F.max,
        touch,
        keys=["user_id"],
        order=["touched_at", "campaign"],
    ).select("previous", F.col("campaign").alias("target"))
    last_touches = touches.groupBy("user_id").agg(F.max(touch).alias("previous"))
    terminal_transitions = users.join(last_touches, "user_id", "left").select(
        "previous", F.when(F.col("won_at").isNull(), LOST).otherwise(WON)
    )
    return (
        campaign_transitions.union(terminal_transitions)
        .groupBy(
            F.coalesce("previous.campaign", F.lit(START)).alias("source"), "target"
        )
        .agg(F.count("*").alias("weight"))
    )
