"""Temporal joins, built from equi-joins and windows that spread skewed keys across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import time_bucket
from footfall.operators.windows import aggregate_preceding


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    Ties go to the smallest right row, compared in column order. No row pairs are generated: both
    sides are unioned into one timeline, and the latest right row is forward-filled. Left rows with
    the same key and timestamp share a partition, so pre-aggregate heavily duplicated ones.
    """
    value_columns = [name for name in right.columns if name not in keys]
    candidate = F.struct((-F.unix_micros(right_time)).alias("_age"), *value_columns)
    candidates = right.distinct().select(
        *keys, F.col(right_time).alias("_time"), candidate.alias("_offer")
    )
    timeline = left.withColumn("_time", F.col(left_time)).unionByName(
        candidates.filter(F.col("_time").isNotNull()), allowMissingColumns=True
    )
    is_left = F.col("_offer").isNull()
    matched = aggregate_preceding(
        timeline, "_match", F.min, F.col("_offer"), keys=keys, order=["_time", is_left]
    )
    return matched.filter(is_left).select(
        *left.columns, *[f"_match.{c}" for c in value_columns]
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    bucket_size: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Left join each point to the intervals with the same key that contain its time (inclusive).

    Each interval is exploded into every time bucket that it overlaps, and the bucket is part of the
    join key. A point is thus compared only with nearby intervals, not every interval for its key.
    """
    value_columns = [name for name in intervals.columns if name not in keys]
    buckets = F.sequence(time_bucket(start, bucket_size), time_bucket(end, bucket_size))
    exploded = intervals.withColumn("_cell", F.explode(buckets)).alias("interval")
    conditions = [
        *[F.col(f"point.{key}") == F.col(f"interval.{key}") for key in keys],
        time_bucket(time, bucket_size) == F.col("_cell"),
        F.col(time).between(F.col(start), F.col(end)),
    ]
    return (
        points.alias("point")
        .join(exploded, conditions, "left")
        .select("point.*", *value_columns)
    )
