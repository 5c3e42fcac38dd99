"""Jobs that ingest clicks and products into the lake and enforce bronze retention."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.catalog import with_exact_prices
from footfall.operators.clicks import filter_valid_clicks
from footfall.operators.merge import align_summaries
from footfall.operators.records import (
    accepted_clicks,
    decode_records,
    encode_clicks,
    rejected_records,
    clear_accepted_payloads,
)
from footfall.runtime import cached
from footfall.schemas import CLICK, DATE, PRODUCT
from footfall.sources.bronze import ERRORS, RAW_CLICKS, RETENTION_DAYS, Bronze
from footfall.sources.commits import ConcurrentWriteError
from footfall.sources.feed import Feed
from footfall.sources.lake import Lake
from footfall.sources.table import Table
from footfall.streaming.runner import (
    MicroBatch,
    StreamJob,
    StreamSettings,
    for_each_batch,
)


def replace_catalog(lake: Lake, products_df: DataFrame) -> None:
    """Overwrite the catalog with a full product extract. The next refresh reprices history."""
    lake.products.overwrite(with_exact_prices(products_df).select(*PRODUCT.names))


def apply_catalog_uploads(lake: Lake, uploads_df: DataFrame) -> None:
    """Commit each catalog upload, oldest first, so that the table history has every version."""
    uploaded_at_micros = F.unix_micros("uploaded_at")
    for (epoch_micros,) in sorted(
        uploads_df.select(uploaded_at_micros).distinct().collect()
    ):
        in_upload = F.col("uploaded_at") == F.timestamp_micros(F.lit(epoch_micros))
        replace_catalog(lake, uploads_df.filter(in_upload))


def load_bronze(lake: Lake) -> None:
    """Decode unprocessed bronze files into silver events and rejected records."""
    load_bronze_continuously(lake, interval_seconds=None).wait()


def load_bronze_continuously(
    lake: Lake,
    interval_seconds: int | None,
    after_each: Callable[[], None] = lambda: None,
) -> StreamJob:
    """Start a stream that loads new bronze files at each trigger interval.

    The checkpoint tracks the files in each micro-batch and the tables track the micro-batches they
    have committed, so each file is loaded exactly once regardless of when the job is interrupted.
    """

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as decoded_df:
            batch.append_to(lake.events, accepted_clicks(decoded_df, "ingest_date"))
            batch.append_to(
                lake.bronze_rejects, rejected_records(decoded_df, "ingest_date")
            )
        after_each()

    stream_df = clear_accepted_payloads(decode_records(lake.bronze.read_stream()))
    settings = StreamSettings(lake.checkpoint("load_bronze"), interval_seconds)
    return for_each_batch(stream_df, write_batch, settings)


def replay_bronze(lake: Lake, ingest_dates: Collection[date] | None = None) -> None:
    """Reprocess bronze for ``ingest_dates`` (default: all), overwriting their events and rejects.

    Dates no longer in bronze are left unchanged. Pending files are loaded first so that a later
    load does not duplicate them. Raises :class:`ConcurrentWriteError` if more files arrive for a
    replayed date in the meantime.
    """
    raw_df = lake.bronze.read()
    load_bronze(lake)
    for path in set(lake.bronze.read().inputFiles()).difference(raw_df.inputFiles()):
        _, partition_marker, path_suffix = path.rpartition("/ingest_date=")
        if (
            not partition_marker
            or ingest_dates is None
            or path_suffix[:10] in map(str, ingest_dates)
        ):
            raise ConcurrentWriteError(
                f"{path} landed during the replay; leave out its date"
            )
    if ingest_dates is not None:
        raw_df = raw_df.filter(F.col("ingest_date").isin(list(ingest_dates)))

    with cached(clear_accepted_payloads(decode_records(raw_df))) as decoded_df:
        replayed_days = lake.events.partitions_of(decoded_df)
        if replayed_days:
            lake.events.replace_partitions(
                replayed_days, lambda _: accepted_clicks(decoded_df, "ingest_date")
            )
            unchanged_rejects_df = lake.bronze_rejects.read().filter(
                ~F.unix_date("ingest_date").isin(list(replayed_days))
            )
            lake.bronze_rejects.overwrite(
                unchanged_rejects_df.union(rejected_records(decoded_df, "ingest_date"))
            )


def read_clicks_from_bronze(lake: Lake) -> DataFrame:
    """Decode all clicks from bronze, falling back to silver events for dates not in bronze.

    The dates in bronze are determined from the file listing. Files small enough to be empty are
    opened to check for records only when their date has no larger file.
    """
    bronze_days = lake.events.partitions_of(lake.bronze.filled_files())
    raw_df = lake.bronze.read()
    events_snapshot = lake.events.snapshot()
    if events_snapshot.partitions - bronze_days - {None}:
        bronze_days |= lake.events.partitions_of(
            raw_df.filter(~F.unix_date("ingest_date").isin(list(bronze_days)))
        )
    fallback_snapshot = events_snapshot.without(events_snapshot.only(bronze_days))
    return accepted_clicks(decode_records(raw_df), "ingest_date").unionByName(
        lake.events.rows_of(fallback_snapshot)
    )


def load_clicks(lake: Lake, clicks_df: DataFrame, load_number: int) -> None:
    """Append already typed clicks to the silver events table.

    Load numbers must increase; a load at or below the last committed number is skipped. These
    clicks bypass bronze, so they have a null ingest date and are unaffected by replays.
    """
    if load_number > lake.events.snapshot().progress.get("typed load", -1):
        null_ingest_date = F.lit(None).cast(DATE).alias("ingest_date")
        valid_df = filter_valid_clicks(clicks_df).select(*CLICK.names, null_ingest_date)
        lake.events.append(valid_df, {"typed load": load_number})


def quarantine_records(records_df: DataFrame, table: Table) -> None:
    """Idempotently append stream records that are not valid clicks to a quarantine table."""
    rejected_df = rejected_records(decode_records(records_df), "record_id")
    table.create(rejected_df.schema)
    table.append(rejected_df.join(table.read(), "record_id", "left_anti"))


def publish_clicks(clicks_df: DataFrame, feed: Feed, quarantine_table: Table) -> None:
    """Publish clicks to a feed as JSON records keyed by user, and quarantine those with no user."""
    records_df, unkeyed_df = encode_clicks(clicks_df)
    quarantine_table.append(unkeyed_df)
    feed.send(records_df)


def expire_bronze(lake: Lake, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Expire old bronze data using the lake's clock and return per-date counts before and after."""
    before_df = _count_records_by_date(lake.bronze, "records_before")
    cutoff_date = lake.bronze.expire(lake.clock(), retention_days)
    after_df = _count_records_by_date(lake.bronze, "records_after")
    return align_summaries(before_df, after_df, ["ingest_date"]).withColumn(
        "expired", F.col("ingest_date") < cutoff_date
    )


def _count_records_by_date(bronze: Bronze, count_column: str) -> DataFrame:
    records_df = bronze.read(RAW_CLICKS).union(bronze.read(ERRORS))
    return records_df.groupBy("ingest_date").agg(F.count("*").alias(count_column))
