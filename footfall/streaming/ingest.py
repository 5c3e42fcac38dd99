"""Streaming click ingestion: raw landing, enrichment and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import shift_timestamp
from footfall.operators.catalog import enrich
from footfall.operators.clicks import filter_valid_clicks
from footfall.operators.records import (
    accepted_clicks,
    decode_records,
    rejected_records,
    clear_accepted_payloads,
)
from footfall.runtime import cached
from footfall.schemas import CLICK
from footfall.sources.bronze import FILE_FORMATS, STREAM, Bronze, route_records
from footfall.sources.table import Table
from footfall.streaming.runner import (
    MicroBatch,
    StreamJob,
    StreamSettings,
    append_stream,
    for_each_batch,
    start,
)
from footfall.streaming.watermarks import restore_event_time, with_watermark

# How long after an event its duplicates can still be detected.
DEDUP_HORIZON = timedelta(days=30)

# How far out of order, by arrival time, the source may emit rows.
ARRIVAL_WATERMARK_DELAY = timedelta(hours=1)


def land_in_bronze(
    records: DataFrame, bronze: Bronze, settings: StreamSettings
) -> StreamJob:
    """Write raw records unchanged to gzipped bronze files, one set per trigger interval."""
    job = StreamJob([])
    for kind, df in route_records(records).items():
        writer = (
            df.writeStream.format(FILE_FORMATS[kind])
            .partitionBy("ingest_date")
            .options(path=bronze.folder(STREAM, kind), compression="gzip")
        )
        job += start(records.sparkSession, writer, settings.for_output(kind))
    return job


def enrich_stream(
    records: DataFrame,
    catalog: Table,
    events: Table,
    rejects: Table,
    settings: StreamSettings,
) -> StreamJob:
    """Decode records and append each as an enriched click or a reject, however late it arrives.

    Event times are truncated to milliseconds to match streaming sessions. The catalog is reloaded
    for each micro-batch, so updates take effect without a restart.
    """

    def build_outputs(decoded: DataFrame) -> list[tuple[Table, DataFrame]]:
        clicks = accepted_clicks(decoded, "record_id").withColumn(
            "event_time", F.date_trunc("millisecond", "event_time")
        )
        return [
            (events, enrich(clicks, catalog.read())),
            (rejects, rejected_records(decoded, "record_id")),
        ]

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as decoded:
            for table, df in build_outputs(decoded):
                batch.append_to(table, df)

    stream = clear_accepted_payloads(
        decode_records(records.select("record_id", "payload"))
    )
    for table, df in build_outputs(stream):
        table.create(df.schema)
    return for_each_batch(stream, write_batch, settings)


def quarantine_future_clicks(
    clicks: DataFrame,
    quarantine: Table,
    settings: StreamSettings,
    max_clock_skew: timedelta,
) -> tuple[DataFrame, StreamJob]:
    """Quarantine clicks whose event time is more than ``max_clock_skew`` after their arrival.

    Return the remaining clicks and the job that writes the quarantined ones.

    Watermarks never move backward, so one clock running years ahead would permanently make all
    subsequent clicks late. Use this upstream of windows or interval joins if clocks are unreliable.
    """
    is_future = F.coalesce(
        F.col("event_time") > shift_timestamp("received_at", max_clock_skew),
        F.lit(False),
    )
    job = append_stream(
        clicks.filter(is_future), quarantine, settings.for_output("early")
    )
    return clicks.filter(~is_future), job


def deduplicate_stream(
    events: DataFrame,
    target: Table,
    late_table: Table,
    settings: StreamSettings,
    horizon: timedelta = DEDUP_HORIZON,
) -> StreamJob:
    """Deduplicate clicks, appending the first occurrence of each to ``target``.

    State is retained only while a duplicate could still be accepted. Clicks that arrive more than
    ``horizon`` after their event time cannot be deduplicated and go to ``late_table``.
    """
    clicks = filter_valid_clicks(events)
    is_on_time = F.col("received_at") <= shift_timestamp("event_time", horizon)
    deduplicated = _first_occurrences(
        clicks.filter(is_on_time), horizon + ARRIVAL_WATERMARK_DELAY
    )
    return append_stream(
        deduplicated, target, settings.for_output("unique"), output_mode="update"
    ) + append_stream(
        clicks.filter(~is_on_time), late_table, settings.for_output("too_old")
    )


def _first_occurrences(clicks: DataFrame, retention: timedelta) -> DataFrame:
    """Return the events first seen in the current micro-batch, for output mode 'update'.

    This uses an aggregation instead of ``dropDuplicates`` so that bursts of duplicates are combined
    before the shuffle. Spark uses the minimum watermark across a query's inputs. The second input
    here emits no rows and tracks arrival time, so a device clock running years ahead cannot cause
    the job to evict state early or drop events as late.
    """
    by_event_time = with_watermark(
        clicks.select(*CLICK.names), "event_time", delay=retention
    )
    arrivals = clicks.select(
        F.col("received_at").alias("event_time"), F.lit(False).alias("passes")
    )
    by_arrival_time = (
        with_watermark(arrivals, "event_time", delay=retention)
        .filter("passes")
        .drop("passes")
    )
    return (
        by_event_time.unionByName(by_arrival_time, allowMissingColumns=True)
        .withColumn("delivered_at", F.current_timestamp())
        .groupBy(*CLICK.names)
        .agg((F.min("delivered_at") == F.max("delivered_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
        .withColumn("event_time", restore_event_time("event_time"))
    )
