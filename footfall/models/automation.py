"""Bot detection: score each user's traffic so crawlers can be excluded from conversion metrics.

No labelled data is available, so the score uses heuristic signals that an analyst can verify. They
are combined as independent evidence: round-the-clock activity is enough to flag a user, while a
lack of shopping events only reinforces other signals.
"""

import math
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_columns
from footfall.functions.clicks import ADD_TO_CART, PURCHASE, is_event
from footfall.functions.time import seconds_between, time_bucket, utc_date
from footfall.operators.sessions import SessionRule
from footfall.operators.windows import aggregate_preceding
from footfall.runtime import materialize
from footfall.schemas import CLICK


class Signal(NamedTuple):
    """A bot signal, scaled linearly from 0 at ``human`` to ``weight`` at ``automated``."""

    name: str
    human: float
    automated: float
    weight: float

    def evidence(self) -> Column:
        """Return the signal's weighted score, or 0 where the signal is null."""
        normalized = (F.col(self.name) - self.human) / (self.automated - self.human)
        return F.least(F.greatest(normalized, F.lit(0)), F.lit(1)) * self.weight


SIGNALS = [
    Signal("longest_session_hours", human=6, automated=24, weight=0.9),
    Signal("hours_per_active_day", human=6, automated=14, weight=0.9),
    Signal("peak_clicks_per_minute", human=60, automated=240, weight=0.9),
    Signal("peak_pages_per_hour", human=150, automated=600, weight=0.7),
    Signal("clicks_per_active_day", human=100, automated=500, weight=0.7),
    Signal("pause_variation", human=0.6, automated=0.1, weight=0.7),
    Signal("shopping_share", human=0.1, automated=0.01, weight=0.3),
]

# Minimum sample size: with fewer clicks, regular intervals or no shopping could be due to chance.
MIN_CLICKS = 30
THRESHOLD = 0.5


def automation_scores(clicks: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each user's ``clicks``, signals, ``score`` (0 to 1) and ``is_automated`` flag.

    ``pause_variation`` is the coefficient of variation of the click intervals within sessions, and
    ``shopping_share`` is the fraction of cart adds and purchases. A page is a (product, url) pair.
    Clicks are deduplicated on all five columns, so resent events count once.
    """
    rule = SessionRule()
    page_hash = F.xxhash64("product_id", "url").alias("page")
    deduplicated = clicks.select(*CLICK.names).distinct()
    clicks = materialize(
        deduplicated.select("user_id", "event_type", "event_time", page_hash), "clicks"
    )
    counts_by_timestamp = clicks.groupBy("user_id", "event_time").agg(
        F.count("*").alias("clicks"),
        F.count_if(is_event(ADD_TO_CART, PURCHASE)).alias("shopping"),
    )
    with_previous_time = aggregate_preceding(
        counts_by_timestamp,
        "previous_time",
        F.max,
        F.col("event_time"),
        keys=["user_id"],
        order=["event_time"],
    )
    elapsed = seconds_between("previous_time", "event_time")
    interval = F.when(elapsed <= rule.gap.total_seconds(), elapsed)
    slots = rule.slots(
        with_previous_time,
        *sum_columns("clicks", "shopping"),
        F.count(interval).alias("pauses"),
        F.sum(interval).alias("pause_sum"),
        F.sum(interval * interval).alias("pause_squares"),
    )
    session_seconds = seconds_between(
        rule.over_session(F.min("first_time")), "last_time"
    )
    user_stats = (
        rule.number(slots)
        .withColumn("session_seconds", session_seconds)
        .groupBy("user_id")
        .agg(
            F.max("session_seconds").alias("longest_seconds"),
            F.count_distinct(time_bucket("first_time", timedelta(hours=1))).alias(
                "hours"
            ),
            F.count_distinct(utc_date("first_time")).alias("days"),
            *sum_columns("clicks", "shopping", "pauses", "pause_sum", "pause_squares"),
        )
        .join(
            _max_per_period(clicks, F.count("*"), timedelta(minutes=1), "burst"),
            "user_id",
        )
        .join(
            _max_per_period(
                clicks, F.count_distinct("page"), timedelta(hours=1), "breadth"
            ),
            "user_id",
        )
    )
    score = 1 - math.prod(1 - signal.evidence() for signal in SIGNALS)
    return (
        user_stats.select("user_id", "clicks", *_signal_columns())
        .withColumn("score", F.round(score, 4))
        .withColumn("is_automated", F.col("score") >= threshold)
    )


def exclude_automated_users(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the rows of users flagged as automated.

    The join key is ``user_id``, so prefer sessions to raw clicks, which crawlers skew.
    """
    return df.join(scores.filter("is_automated"), "user_id", "left_anti")


def _max_per_period(
    clicks: DataFrame, metric: Column, period: timedelta, name: str
) -> DataFrame:
    """Return each user's maximum ``metric`` across time buckets of length ``period``."""
    per_period = clicks.groupBy("user_id", time_bucket("event_time", period)).agg(
        metric.alias(name)
    )
    return per_period.groupBy("user_id").agg(F.max(name).alias(name))


def _signal_columns() -> list[Column]:
    mean_square_ratio = F.try_divide(
        F.col("pause_squares") * F.col("pauses"), F.col("pause_sum") ** 2
    )
    coeff_of_variation = F.sqrt(F.greatest(mean_square_ratio - 1, F.lit(0.0)))
    signal_exprs = {
        "longest_session_hours": F.col("longest_seconds") / 3600,
        "hours_per_active_day": F.col("hours") / F.col("days"),
        "peak_clicks_per_minute": F.col("burst"),
        "peak_pages_per_hour": F.col("breadth"),
        "clicks_per_active_day": F.col("clicks") / F.col("days"),
        "pause_variation": F.when(F.col("pauses") >= MIN_CLICKS, coeff_of_variation),
        "shopping_share": F.when(
            F.col("clicks") >= MIN_CLICKS, F.col("shopping") / F.col("clicks")
        ),
    }
    return [F.round(expr, 4).alias(name) for name, expr in signal_exprs.items()]
