"""Helpers for starting streaming jobs and writing to tables with exactly-once semantics."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from footfall.runtime import CODEGEN_REUSE_CONF, create_literal_df, session_settings
from footfall.schemas import LONG, schema_of
from footfall.sources.commits import STREAM_NOTE, Progress
from footfall.sources.table import Table

INTERVAL_SECONDS = 60

# State outgrows the heap under heavy traffic, so use RocksDB unless the session sets a provider.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    If ``interval_seconds`` is None, the job processes all available data and then stops.
    ``state_partitions`` applies only on the first run and defaults to the shuffle partition count.
    ``tuning`` holds job-specific Spark SQL config overrides.
    """

    checkpoint: str
    interval_seconds: int | None = INTERVAL_SECONDS
    state_partitions: int | None = None
    tuning: Mapping[str, str] = field(default_factory=dict)

    def tuned(self, defaults: Mapping[str, str]) -> "StreamSettings":
        """Return a copy with ``defaults`` added to ``tuning``. Existing values take precedence."""
        return replace(self, tuning={**defaults, **self.tuning})

    def for_output(self, name: str) -> "StreamSettings":
        """Return a copy with a checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


class LateRowRecorder:
    """Persists per-batch counts of rows dropped by the watermark, which Spark keeps only briefly."""

    SCHEMA = schema_of(delivery=LONG, late_rows=LONG)

    def __init__(self, table: Table) -> None:
        self.total = 0
        self._table = table
        self._lock = Lock()
        self._noted = -1

    def note(self, reports: Iterable[StreamingQueryProgress | None]) -> None:
        """Append late-row counts for micro-batches that have not been recorded yet."""
        with self._lock:
            for report in filter(None, reports):
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in report.stateOperators
                )
                if late_count and report.batchId > self._noted:
                    row = report.batchId, late_count
                    self._table.append(
                        create_literal_df(self._table.spark, [row], self.SCHEMA)
                    )
                    self._noted, self.total = report.batchId, self.total + late_count


@dataclass(frozen=True)
class StreamJob:
    """A running streaming job with one query per independent output."""

    queries: Sequence[StreamingQuery]
    lateness: Mapping[StreamingQuery, LateRowRecorder] = field(default_factory=dict)

    def __add__(self, other: "StreamJob") -> "StreamJob":
        return StreamJob(
            [*self.queries, *other.queries], {**self.lateness, **other.lateness}
        )

    def wait(self) -> "StreamJob":
        """Block until the job terminates. If one query fails, stop the others and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                for query, recorder in self.lateness.items():
                    recorder.note([query.lastProgress])
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job. It can be restarted from its checkpoint."""
        for query in self.queries:
            query.stop()
        self.late_rows()

    def late_rows(self) -> int:
        """Return the number of late rows dropped since startup. Pre-aggregated rows count as one."""
        for query, recorder in self.lateness.items():
            recorder.note(query.recentProgress)
        return sum(recorder.total for recorder in self.lateness.values())


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def progress(self) -> Progress:
        """The progress metadata to commit along with this batch's rows."""
        return {STREAM_NOTE + self.query_id: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether an earlier attempt already committed this batch to the table."""
        return (
            table.snapshot().progress.get(STREAM_NOTE + self.query_id, -1)
            >= self.number
        )

    def append_to(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from this batch, unless the batch is already committed."""
        if self.is_in(table):
            # Stateful operators commit their state only if their output is consumed.
            df.write.format("noop").mode("append").save()
        else:
            table.append(df, self.progress)


def start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamJob:
    """Start a query with the configured checkpoint and trigger."""
    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    overrides = {
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
        **CODEGEN_REUSE_CONF,
    }
    if spark.conf.get(_STATE_STORE, None) is None:
        overrides |= {
            key: spark.conf.get(key, default) for key, default in _ROCKSDB_CONF.items()
        }
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A query copies the session config on startup, so the overrides are only needed until then.
    with session_settings(spark, {**overrides, **settings.tuning}):
        return StreamJob([writer.start(checkpointLocation=settings.checkpoint)])


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamJob:
    """Call ``handler`` for every micro-batch, at least once and in order."""
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(MicroBatch(batch_df, query_id, batch_id))

    return start(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(on_batch),
        settings,
    )


def append_stream(
    stream: DataFrame,
    table: Table,
    settings: StreamSettings,
    output_mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Apply ``finish`` to each micro-batch and append the result to a table exactly once.

    Rows dropped by a watermark are counted per batch in the side table ``<table>_late_rows``.
    """
    spark = stream.sparkSession
    recorder = LateRowRecorder(table.beside("late_rows"))

    def write_batch(batch: MicroBatch) -> None:
        recorder.note(spark.streams.get(batch.query_id).recentProgress)
        batch.append_to(table, finish(batch.rows))

    table.create(finish(create_literal_df(spark, [], stream.schema)).schema)
    (query,) = for_each_batch(stream, write_batch, settings, output_mode).queries
    return StreamJob([query], {query: recorder})
