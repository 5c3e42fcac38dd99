"""A replayable streaming source backed by a directory of Parquet files.

The streaming jobs accept any streaming DataFrame, so a feed can be replaced by any message broker
that has a Spark connector.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from footfall.functions.time import utc_now
from footfall.sources import storage

EARLIEST, LATEST = "earliest", "latest"

# Maximum micro-batch size. Splitting a backlog means a failure reprocesses only one batch.
DELIVERY_BYTES = 64 * 1024**3

StartPosition = str | datetime


@dataclass(frozen=True)
class Feed:
    """A file source where producers append to ``location`` and consumers track their own offsets.

    A single send should be smaller than ``delivery_bytes``, or it is split across micro-batches.
    """

    spark: SparkSession
    location: str
    schema: StructType
    delivery_bytes: int = DELIVERY_BYTES

    def send(self, df: DataFrame) -> None:
        """Atomically append rows to the feed.

        Reading a partial write could advance a consumer's watermark past the remaining rows.
        """
        staging_path = storage.new_staging_path(self.location)
        df.select(*self.schema.names).write.parquet(staging_path)
        self.release(staging_path)

    def release(self, staging_path: str) -> None:
        """Publish a previously staged directory to consumers."""
        storage.reveal(self.spark, staging_path, f"{self.location}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read everything sent so far as a batch DataFrame."""
        return self._scan(self.spark.read)

    def stream(self, since: datetime | None = None) -> DataFrame:
        """Read the feed as a stream, optionally limited to rows sent at or after ``since``."""
        df = self._scan(
            self.spark.readStream.option("maxBytesPerTrigger", self.delivery_bytes)
        )
        if since is None:
            return df
        return df.filter(F.col("_metadata.file_modification_time") >= since)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        storage.make_folder(self.spark, self.location)
        return reader.schema(self.schema).parquet(
            self.location, recursiveFileLookup=True
        )


def read_stream_from(
    source: Feed | DataFrame, start: StartPosition, checkpoint: str
) -> DataFrame:
    """Read a stream starting from 'earliest', 'latest' or a timestamp.

    DataFrame sources are filtered on ``received_at``. 'latest' resolves to the time the consumer
    first started. That timestamp is saved with the checkpoint, so a restart does not skip rows
    sent while the consumer was down.
    """
    is_feed = isinstance(source, Feed)
    if start == EARLIEST:
        return source.stream() if is_feed else source
    if start == LATEST:
        spark = source.spark if is_feed else source.sparkSession
        if not storage.exists(spark, f"{checkpoint}/first_start"):
            storage.create_text(spark, checkpoint, "first_start", utc_now().isoformat())
        start = datetime.fromisoformat(
            storage.read_text(spark, f"{checkpoint}/first_start")
        )
    if not isinstance(start, datetime):
        raise ValueError(
            f"start at '{EARLIEST}', '{LATEST}' or a moment, not at {start!r}"
        )
    return (
        source.stream(start)
        if is_feed
        else source.filter(F.col("received_at") >= start)
    )


def with_arrival_time(records: DataFrame) -> DataFrame:
    """Fill null ``received_at`` values with the source file's modification time."""
    arrival_time = F.coalesce("received_at", "_metadata.file_modification_time")
    return records.withColumn("received_at", arrival_time)
