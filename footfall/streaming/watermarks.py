"""Watermark and event-time window helpers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import shift_timestamp

# How far a click may lag behind the latest event time seen before it is considered late.
WATERMARK_DELAY = timedelta(seconds=15)

# Spark's watermark starts at the Unix epoch and would drop events at or before it, including those
# from reset clocks. Watermarked timestamps are shifted 10,000 years forward to avoid this.
_EVENT_TIME_OFFSET = timedelta(days=3_652_425)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(seconds=1)} seconds"


def with_watermark(
    stream: DataFrame,
    time_col: str,
    heartbeats: DataFrame | None = None,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Add a watermark that every row can advance, including rows filtered out downstream.

    The watermark stalls while the stream is idle, leaving windows open. ``heartbeats`` is a
    stream of ``beat_time`` values that the producer sends to signal event-time progress.
    They advance the watermark and are excluded from the output.

    Read the shifted ``time_col`` and anything derived from it via :func:`restore_event_time`.
    """
    other_cols = [name for name in stream.columns if name != time_col]
    packed = stream.select(
        time_col, F.struct(*other_cols, F.lit(True).alias("_is_row")).alias("_row")
    )
    if heartbeats is not None:
        heartbeat_times = heartbeats.select(F.col("beat_time").alias(time_col))
        packed = packed.unionByName(heartbeat_times, allowMissingColumns=True)
    # The optimizer pushes filters below a watermark, but the inline generator blocks that pushdown.
    return (
        packed.filter(F.col(time_col).isNotNull())
        .withColumn(time_col, shift_timestamp(time_col, _EVENT_TIME_OFFSET))
        .withWatermark(time_col, format_duration(delay))
        .select(time_col, F.inline(F.array("_row")))
        .filter("_is_row")
        .select(*stream.columns)
    )


def restore_event_time(time_col: Column | str) -> Column:
    """Convert a timestamp shifted by :func:`with_watermark` back to the original event time."""
    return shift_timestamp(time_col, -_EVENT_TIME_OFFSET)


def time_window(
    time_col: str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Window a timestamp shifted by :func:`with_watermark`, aligned to the original Unix epoch."""
    slide = slide or duration
    return F.window(
        time_col,
        format_duration(duration),
        format_duration(slide),
        format_duration(_EVENT_TIME_OFFSET % slide),
    )


def distinct_after_watermark(stream: DataFrame, *columns: str) -> DataFrame:
    """Emit each distinct row once, as soon as the watermark has passed it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    return stream.groupBy(*columns).count().drop("count")
