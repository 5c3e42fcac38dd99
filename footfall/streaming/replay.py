"""Replay historical data through a streaming job to backfill its table or test a change."""

import math
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import shift_timestamp
from footfall.runtime import scratch_folder
from footfall.schemas import HEARTBEAT
from footfall.sources import storage
from footfall.sources.feed import Feed
from footfall.streaming.runner import StreamJob, StreamSettings

# In epoch seconds, far enough in the future to close even windows at the end of the year 9999.
END_OF_TIME = 10**12

# A job holds an entire batch in its state, so larger inputs are split into more batches.
ROWS_PER_CORE_AND_DELIVERY = 2_000_000

# Each partition opens and commits its own state stores. Fewer rows do not justify that overhead.
MIN_ROWS_PER_PARTITION = 40_000

NO_LAG = timedelta(0)


class Replay:
    """Replays historical data in batches that end at ``cuts``, plus a final batch for the rest.

    The job is restarted from its checkpoint for each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        cuts: Sequence[datetime],
        max_partitions: int = sys.maxsize,
    ) -> None:
        self._spark = spark
        self._cuts = sorted(cuts)
        self._folder = scratch_folder(spark, "replay")
        self._drafts: list[tuple[Feed, str]] = []
        self._heartbeats: Feed | None = None
        self.settings = StreamSettings(
            f"{self._folder}/checkpoint",
            interval_seconds=None,
            state_partitions=min(spark.sparkContext.defaultParallelism, max_partitions),
        )

    @classmethod
    def in_even_parts(cls, df: DataFrame, time: str, at_least: int) -> "Replay":
        """Create a replay that splits ``df`` into roughly equal batches by the ``time`` column."""
        spark = df.sparkSession
        (row_count,) = df.agg(F.count(time)).first()
        max_batch_rows = (
            ROWS_PER_CORE_AND_DELIVERY * spark.sparkContext.defaultParallelism
        )
        num_batches = min(
            max(at_least, math.ceil(row_count / max_batch_rows)), row_count
        )
        if num_batches < 2:
            return cls(spark, [])
        quantiles = [i / num_batches for i in range(1, num_batches)]
        (cutoffs,) = df.agg(
            F.percentile_approx(F.unix_seconds(time), quantiles, 100 * num_batches)
        ).first()
        cutoff_times = [datetime.fromtimestamp(cutoff, UTC) for cutoff in cutoffs]
        return cls(spark, cutoff_times, math.ceil(row_count / MIN_ROWS_PER_PARTITION))

    def feed(
        self,
        df: DataFrame,
        time: str,
        columns: Sequence[str] = ("*",),
        lag: timedelta = NO_LAG,
    ) -> Feed:
        """Create a feed that replays ``columns`` of ``df`` in batches ordered by ``time``.

        Rows with a null timestamp go in the first batch. Until the final batch, the feed stays
        ``lag`` behind the cutoffs. All batches are staged in a single pass over the data.
        """
        release_time = shift_timestamp(time, lag)
        batch_cases = [
            F.when(release_time >= cutoff, i) for i, cutoff in enumerate(self._cuts, 1)
        ]
        batch_id = F.coalesce(*reversed(batch_cases), F.lit(0)).alias("delivery")
        location = f"{self._folder}/feed-{len(self._drafts)}"
        feed = Feed(
            self._spark,
            location,
            df.select(*columns).schema,
            delivery_bytes=sys.maxsize,
        )
        staging_path = storage.new_staging_path(location)
        df.select(*columns, batch_id).write.partitionBy("delivery").parquet(
            staging_path
        )
        self._drafts.append((feed, staging_path))
        return feed

    def heartbeats(self) -> DataFrame:
        """Return a heartbeat stream that emits ``END_OF_TIME`` with the final batch.

        This advances the watermark far enough to close all windows.
        """
        self._heartbeats = Feed(self._spark, f"{self._folder}/heartbeats", HEARTBEAT)
        return self._heartbeats.stream()

    def run(self, start_job: Callable[[], StreamJob]) -> list[StreamJob]:
        """Replay all batches and return the completed job run for each."""
        runs = []
        for batch_id in range(len(self._cuts) + 1):
            for feed, staging_path in self._drafts:
                if storage.exists(self._spark, f"{staging_path}/delivery={batch_id}"):
                    feed.release(f"{staging_path}/delivery={batch_id}")
            if self._heartbeats and batch_id == len(self._cuts):
                final_heartbeat = F.timestamp_seconds(F.lit(END_OF_TIME)).alias(
                    "beat_time"
                )
                self._heartbeats.send(
                    self._spark.range(1, numPartitions=1).select(final_heartbeat)
                )
            runs.append(start_job().wait())
        return runs
