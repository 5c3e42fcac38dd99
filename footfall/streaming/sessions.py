"""Streaming sessionization.

Unlike the batch sessions in silver, these are keyed by user *and* category, use millisecond
precision, end one gap after their last click, and are not validated. A very late click is either
dropped or starts a new session next to one that is already closed, so treat them as provisional.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clicks import click_revenue, coalesce_unknown
from footfall.functions.time import format_utc
from footfall.operators.catalog import enrich
from footfall.operators.clicks import filter_valid_clicks
from footfall.operators.records import accepted_clicks, decode_records
from footfall.operators.sessions import GAP_MINUTES
from footfall.schemas import AMOUNT, SESSION
from footfall.sources.feed import Feed, StartPosition, read_stream_from
from footfall.sources.table import Table
from footfall.streaming.runner import StreamJob, StreamSettings, append_stream
from footfall.streaming.watermarks import (
    format_duration,
    restore_event_time,
    with_watermark,
)

_SESSION_WINDOW_CONF = {
    # Merge sessions before the shuffle, so each task sends a few rows per crawler, not every click.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Filter late rows by the current watermark instead of the previous micro-batch's.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

# Processing a backlog closes nearly every session it opens. Later lookups must scan past the
# tombstones until RocksDB compacts them, and replaying a changelog would recreate them on restart.
_BACKLOG_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def sessionize_stream(
    source: Feed | DataFrame,
    start: StartPosition,
    catalog: DataFrame,
    target: Table,
    settings: StreamSettings,
    heartbeats: DataFrame | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> StreamJob:
    """Sessionize ``source`` from ``start``, appending each closed session to ``target`` once.

    The source is a feed or any stream of typed clicks or records with a JSON ``payload``. The
    session ID combines the user ID and start time, so it is not unique across categories.
    """
    clicks = _watermarked_clicks(
        read_stream_from(source, start, settings.checkpoint), heartbeats
    )
    sessions = _window_sessions(
        [clicks], catalog, gap_minutes, F.count("*").alias("event_count")
    )
    session_id = F.concat_ws(
        "-", "user_id", format_utc("session_start", "yyyy-MM-dd HH:mm:ss.SSS")
    )
    return _write_sessions(
        sessions.withColumn("session_id", session_id)[SESSION.names], target, settings
    )


def sessionize_sources(
    sources: Mapping[str, DataFrame],
    catalog: DataFrame,
    target: Table,
    settings: StreamSettings,
    heartbeats: DataFrame | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> StreamJob:
    """Sessionize the union of several named streams, with a ``<name>_clicks`` count for each.

    Each source has its own watermark and the minimum applies, so a session closes only when all
    have passed its end, and no click is late just because its source lags behind the others.
    """
    clicks = [
        _watermarked_clicks(stream, heartbeats).withColumn("source", F.lit(name))
        for name, stream in sources.items()
    ]
    count_exprs = [
        F.count_if(F.col("source") == name).alias(f"{name}_clicks") for name in sources
    ]
    return _write_sessions(
        _window_sessions(clicks, catalog, gap_minutes, *count_exprs), target, settings
    )


def _watermarked_clicks(stream: DataFrame, heartbeats: DataFrame | None) -> DataFrame:
    is_encoded = "payload" in stream.columns
    clicks = (
        accepted_clicks(decode_records(stream))
        if is_encoded
        else filter_valid_clicks(stream)
    )
    event_time = F.date_trunc("millisecond", "event_time").alias("event_time")
    projected = clicks.select("user_id", "event_type", "product_id", event_time)
    return with_watermark(projected, "event_time", heartbeats)


def _window_sessions(
    streams: Sequence[DataFrame],
    catalog: DataFrame,
    gap_minutes: int,
    *count_exprs: Column,
) -> DataFrame:
    """Aggregate counts and revenue by user, category and session window.

    Spark filters late rows at the stateful operator, which for sessions runs after clicks are
    merged. Each click is therefore first deduplicated on its own UUID. This removes no duplicates,
    but drops and counts the click if its own session window would already have closed.
    """
    session_window = F.session_window(
        "event_time", format_duration(timedelta(minutes=gap_minutes))
    )
    on_time_clicks = (
        reduce(DataFrame.union, streams)
        .select("*", session_window, F.uuid().alias("ticket"))
        .drop("event_time")
        .dropDuplicates(["ticket", "session_window"])
    )
    bounds = [
        restore_event_time(f"session_window.{bound}").alias(f"session_{bound}")
        for bound in ("start", "end")
    ]
    sessions = (
        enrich(on_time_clicks, catalog)
        .groupBy(
            "user_id", coalesce_unknown("category").alias("category"), "session_window"
        )
        .agg(*count_exprs, F.sum(click_revenue()).try_cast(AMOUNT).alias("revenue"))
    )
    return sessions.select("user_id", "category", *bounds, *sessions.columns[3:])


def _write_sessions(
    sessions: DataFrame, target: Table, settings: StreamSettings
) -> StreamJob:
    tuning = _SESSION_WINDOW_CONF | (
        _BACKLOG_CONF if settings.interval_seconds is None else {}
    )
    return append_stream(sessions, target, settings.tuned(tuning))
