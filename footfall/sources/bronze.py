"""Bronze layer: raw click payloads stored as gzipped lines, partitioned by UTC ingest date.

The layer is append-only and performs no validation. Directory layout::

    uploads/raw_clicks/load=.../ingest_date=.../   batch loads; other tools may add files too
    uploads/errors/load=.../ingest_date=.../       payloads that cannot be stored as one line
    stream/raw_clicks/ingest_date=.../             the same two folders for streaming ingestion
    stream/errors/ingest_date=.../

Streaming output uses separate folders because Spark's file sink maintains a metadata log, and
readers of a sink folder see only the files listed in that log.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.functions.json import is_one_line
from footfall.functions.time import utc_date
from footfall.operators.records import click_payload
from footfall.runtime import run_concurrently, create_literal_df, write_partitioned
from footfall.schemas import DATE, STRING, schema_of
from footfall.sources import storage

RETENTION_DAYS = 30

# Limit the micro-batch size when reading a backlog, so a failure reprocesses only one batch.
MAX_BATCH_BYTES = 512 * 1024**3

# An empty compressed file still has a header, which may include a filename of up to 255 bytes.
EMPTY_FILE_BYTES = 512

UPLOADS, STREAM = "uploads", "stream"
RAW_CLICKS, ERRORS = "raw_clicks", "errors"
FILE_FORMATS = {RAW_CLICKS: "text", ERRORS: "json"}

_PAYLOAD_SCHEMA = schema_of(payload=STRING)
_PARTITION_SCHEMA = schema_of(ingest_date=DATE)
_BRONZE_SCHEMA = schema_of(_PAYLOAD_SCHEMA, _PARTITION_SCHEMA)


def route_records(records: DataFrame) -> dict[str, DataFrame]:
    """Split records (``payload``, ``received_at``) into raw clicks and errors, keyed by folder."""
    payloads = records.select("payload", utc_date("received_at").alias("ingest_date"))
    is_single_line = F.coalesce(is_one_line(F.col("payload")), F.lit(False))
    return {
        RAW_CLICKS: payloads.filter(is_single_line),
        ERRORS: payloads.filter(~is_single_line),
    }


@dataclass(frozen=True)
class Bronze:
    """The raw layer of a data lake."""

    spark: SparkSession
    location: str

    def folder(self, source: str, kind: str) -> str:
        """Return the path for ``source`` (uploads, stream) and ``kind`` (raw clicks, errors)."""
        return f"{self.location}/{source}/{kind}"

    def upload_records(self, records: DataFrame, name: str | None = None) -> None:
        """Append raw records (``payload``, ``received_at``) unchanged.

        Passing a ``name`` makes the load idempotent, so retries cannot duplicate clicks.
        """
        load_id = name or uuid.uuid4().hex
        routed = route_records(records).items()
        run_concurrently(
            self.spark,
            [partial(self._append, kind, df, load_id) for kind, df in routed],
        )

    def upload_clicks(self, clicks: DataFrame, name: str | None = None) -> None:
        """Append typed clicks as JSON lines. Requires ``received_at``; idempotent per ``name``."""
        ingest_date = utc_date("received_at").alias("ingest_date")
        payloads = clicks.select(click_payload().alias("payload"), ingest_date)
        self._append(RAW_CLICKS, payloads, name or uuid.uuid4().hex)

    def read(self, kind: str = RAW_CLICKS) -> DataFrame:
        """Read ``payload`` and ``ingest_date`` for all unexpired records of the given ``kind``."""
        scans = [
            self._scan(self.spark.read, folder, kind) for folder in self._folders(kind)
        ]
        return reduce(
            DataFrame.union, scans, create_literal_df(self.spark, [], _BRONZE_SCHEMA)
        )

    def filled_files(self) -> DataFrame:
        """Return the ``ingest_date`` of each unexpired raw click file over ``EMPTY_FILE_BYTES``.

        The files are listed but not opened.
        """
        listings = [
            self.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
            for folder in self._folders(RAW_CLICKS)
        ]
        is_non_empty = F.col("length") > EMPTY_FILE_BYTES
        ingest_dates = [
            self._unexpired(files.filter(is_non_empty)) for files in listings
        ]
        return reduce(
            DataFrame.union,
            ingest_dates,
            create_literal_df(self.spark, [], _PARTITION_SCHEMA),
        )

    def read_stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream the raw clicks. Checkpointing ensures each file is processed exactly once."""
        scans = []
        for source in (UPLOADS, STREAM):
            folder = self.folder(source, RAW_CLICKS)
            storage.make_folder(self.spark, folder)
            # By default, Spark skips files more than a week older than the newest one it has seen.
            reader = self.spark.readStream.options(
                maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
            )
            scans.append(self._scan(reader, folder, RAW_CLICKS))
        return reduce(DataFrame.union, scans)

    def expire(self, now: datetime, retention_days: int = RETENTION_DAYS) -> date:
        """Expire data ingested over ``retention_days`` ago and return the earliest retained date.

        The retention cutoff is stored with the data, only moves forward and applies to all readers.
        No files are deleted: physical cleanup is left to the storage lifecycle policy.
        """
        if retention_days < 0:
            raise ValueError(f"retention cannot be negative: {retention_days}")
        cutoff = now.astimezone(UTC).date() - timedelta(days=retention_days)
        if cutoff > self.horizon():
            storage.create_text(self.spark, self._horizons, cutoff.isoformat(), "")
        return self.horizon()

    def horizon(self) -> date:
        """Return the retention cutoff: the earliest ingest date that has not expired."""
        cutoffs = storage.list_names(self.spark, self._horizons, "????-??-??")
        return date.fromisoformat(cutoffs[-1]) if cutoffs else date.min

    @property
    def _horizons(self) -> str:
        return f"{self.location}/expired_before"

    def _folders(self, kind: str) -> list[str]:
        folders = [self.folder(source, kind) for source in (UPLOADS, STREAM)]
        return [folder for folder in folders if storage.exists(self.spark, folder)]

    def _append(self, kind: str, df: DataFrame, load_id: str) -> None:
        """Stage a load and commit it atomically, skipping it if it already exists."""
        folder = self.folder(UPLOADS, kind)
        staging = storage.new_staging_path(folder)
        target = f"{folder}/load={quote(load_id, safe='')}"
        if storage.exists(self.spark, target):
            return
        write_partitioned(
            df, "ingest_date", staging, format=FILE_FORMATS[kind], compression="gzip"
        )
        storage.reveal(self.spark, staging, target)

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, folder: str, kind: str
    ) -> DataFrame:
        df = reader.load(
            folder, FILE_FORMATS[kind], _PAYLOAD_SCHEMA, recursiveFileLookup=True
        )
        return self._unexpired(df, "payload")

    def _unexpired(self, df: DataFrame, *columns: str) -> DataFrame:
        dated_df = df.select(*columns, _ingest_date().alias("ingest_date"))
        cutoff = self.horizon()
        return (
            dated_df
            if cutoff == date.min
            else dated_df.filter(F.col("ingest_date") >= cutoff)
        )


def _ingest_date() -> Column:
    """Parse the ingest date from the file path, falling back to the UTC modification date."""
    path_date = F.left(
        F.substring_index("_metadata.file_path", "/ingest_date=", -1), F.lit(10)
    )
    return F.coalesce(
        path_date.try_cast(DATE), utc_date("_metadata.file_modification_time")
    )
