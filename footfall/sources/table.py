"""Versioned Parquet tables backed by a commit log.

Each write goes to its own directory, using ``partitionBy`` if the table is partitioned. A small
JSON commit then lists the directories that make up the table, and readers use the latest commit.
Files are immutable, so an incomplete write is never visible and earlier versions stay readable.

A table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.time import utc_now
from footfall.operators.merge import evolve_schema
from footfall.runtime import create_literal_df, write_partitioned
from footfall.sources import storage
from footfall.sources.commits import HISTORY, CommitLog, Partition, Progress, Snapshot

_PARTITION = "partition"


class UnsafeRollbackError(RuntimeError):
    """A rollback would discard rows that a stream has committed and will not replay."""


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write that can be inspected but is not yet visible to table readers."""

    base: Snapshot
    run: str
    content: Snapshot
    operation: str = "overwrite"


@dataclass(frozen=True)
class Table:
    """A versioned table at ``location``. Without a ``schema``, each overwrite sets its columns.

    ``partitioning`` returns the expression for a row's integer partition value. An unpartitioned
    table has the single partition ``None``. Rows are repartitioned before writing unless
    ``come_together`` indicates that they are already clustered by partition.
    """

    spark: SparkSession
    location: str
    schema: StructType | None = None
    clock: Callable[[], datetime] = utc_now
    partitioning: Callable[[], Column] | None = None
    come_together: bool = False

    @property
    def name(self) -> str:
        """The last path segment of the table's location."""
        return self.location.rstrip("/").rpartition("/")[2]

    def beside(self, suffix: str) -> "Table":
        """Return the sibling table ``<name>_<suffix>`` in the same database."""
        return Table(
            self.spark, f"{self.location.rstrip('/')}_{suffix}", clock=self.clock
        )

    def version(self) -> int:
        """Return the latest snapshot id. Commits are numbered from 1."""
        return self._log.newest_id()

    def snapshot(self, snapshot_id: int | None = None) -> Snapshot:
        """Return the given snapshot, or the latest by default. Snapshot 0 is empty."""
        latest_id = self.version()
        requested_id = latest_id if snapshot_id is None else snapshot_id
        if not 0 <= requested_id <= latest_id:
            raise LookupError(f"{self.location} has no snapshot {snapshot_id}")
        return (
            self._log.load(requested_id) if requested_id else Snapshot(0, self.schema)
        )

    def read(
        self, snapshot_id: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the current version, or time travel to a snapshot id or timestamp."""
        if as_of is not None:
            if snapshot_id is not None:
                raise ValueError("give a snapshot id or a moment, not both")
            snapshot_id = self._log.id_at(as_of)
        return self.rows_of(self.snapshot(snapshot_id))

    def rows_of(self, snapshot: Snapshot) -> DataFrame:
        """Read the rows of ``snapshot``, which may be pruned to a subset of its partitions."""
        if snapshot.schema is None:
            raise LookupError(f"there is no table at {self.location}")
        if not snapshot.parts:
            return create_literal_df(self.spark, [], snapshot.schema)
        return self.spark.read.schema(snapshot.schema).parquet(
            *map(self._path, snapshot.parts)
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.select(self.partitioning()).distinct().collect()}

    def history(self) -> DataFrame:
        """Return one row per commit, oldest first."""
        return self._log.read().select(*HISTORY.names).orderBy("snapshot_id")

    def versions(self) -> DataFrame:
        """Return every snapshot's rows, with ``snapshot_id`` first. Shared files are read once."""
        snapshot_parts = self._log.read().select(
            "snapshot_id", F.explode("parts").alias("_part")
        )
        return snapshot_parts.join(self._rows_ever_stored(), "_part").drop("_part")

    def totals_by_snapshot(self, *aggregates: Column) -> DataFrame:
        """Return the history with aliased counts or sums over the whole table at each commit."""
        part_totals = self._rows_ever_stored().groupBy("_part").agg(*aggregates)
        return (
            self._log.read()
            .withColumn("_part", F.explode_outer("parts"))
            .join(part_totals, "_part", "left")
            .groupBy(*HISTORY.names)
            .agg(*[sum_or_zero(field) for field in part_totals.schema[1:]])
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table that accepts rows of ``schema``, unless it already exists."""
        base = self.snapshot()
        if not base.snapshot_id:
            table_schema = evolve_schema(
                base.schema or schema, schema, add_columns=False
            )
            self._commit(base, "create", table_schema, [])

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df`` without committing, so it can be validated before it is published."""
        base = self.snapshot()
        return self._write(base if self.schema else replace(base, schema=None), df)

    def publish(
        self, staged: StagedWrite, progress: Progress | None = None
    ) -> Snapshot:
        """Atomically commit a staged write as the table's full contents."""
        content = staged.content
        return self._commit(
            staged.base, staged.operation, content.schema, content.parts, progress
        )

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> Snapshot:
        """Replace the table's full contents with ``df``."""
        return self.publish(self.stage(df), progress)

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the new snapshot."""
        return self.rows_of(self.overwrite(df))

    def append(
        self, df: DataFrame, progress: Progress | None = None, add_columns: bool = False
    ) -> Snapshot:
        """Append ``df`` to the table."""
        staged = self._write(self.snapshot(), df, add_columns)
        parts = [*staged.base.parts, *staged.content.parts]
        return self._commit(
            staged.base, "append", staged.content.schema, parts, progress
        )

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        add_columns: bool = False,
    ) -> Snapshot:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Other partitions are not read or rewritten. Output rows that belong to them are appended.
        """
        return self.publish(
            self.stage_partitions(partitions, transform, add_columns), progress
        )

    def stage_partitions(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        add_columns: bool = False,
    ) -> StagedWrite:
        """Stage the write for ``replace_partitions``. Call ``publish`` to commit it."""
        base = self.snapshot()
        replaced = base.only(partitions)
        staged = self._write(base, transform(self.rows_of(replaced)), add_columns)
        parts = [*base.without(replaced).parts, *staged.content.parts]
        return replace(
            staged, content=replace(staged.content, parts=parts), operation="merge"
        )

    def restore(self, snapshot_id: int, discard_deliveries: bool = False) -> Snapshot:
        """Roll back to an earlier snapshot with a new commit. No data is read or copied.

        Progress markers are restored too, so the next batch job reprocesses the rolled-back input.
        Streaming checkpoints are not rewound, so discarding committed micro-batches requires
        ``discard_deliveries``.
        """
        base = self.snapshot()
        target = self.snapshot(snapshot_id)
        if target.schema is None:
            raise LookupError(f"{self.location} has no snapshot {snapshot_id}")
        if base.deliveries != target.deliveries and not discard_deliveries:
            raise UnsafeRollbackError(
                f"a stream has fed {self.name} since snapshot {snapshot_id}"
            )
        reset_base = replace(base, progress={})
        return self._commit(
            reset_base, "restore", target.schema, target.parts, target.progress
        )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/commits")

    def _path(self, part: str) -> str:
        return f"{self.location}/data/{part}"

    def _rows_ever_stored(self) -> DataFrame:
        """Read the rows of all committed writes, with their data directory in ``_part``."""
        latest = self.snapshot()
        parts = {
            part for snapshot in self._log.up_to(latest) for part in snapshot.parts
        }
        part_path = F.regexp_extract("_metadata.file_path", ".*/data/(.*)/", 1)
        df = self.rows_of(replace(latest, parts=sorted(parts)))
        return df.withColumn("_part", part_path if parts else F.lit(""))

    def _write(
        self, base: Snapshot, df: DataFrame, add_columns: bool = False
    ) -> StagedWrite:
        schema = evolve_schema(base.schema or df.schema, df.schema, add_columns)
        run_id = uuid.uuid4().hex
        if self.partitioning is None:
            df.write.parquet(self._path(run_id))
            parts = [run_id]
        else:
            output_df = df.withColumn(_PARTITION, self.partitioning())
            if self.come_together:
                output_df.write.partitionBy(_PARTITION).parquet(self._path(run_id))
            else:
                write_partitioned(
                    output_df, _PARTITION, self._path(run_id), format="parquet"
                )
            partition_dirs = storage.list_names(
                self.spark, self._path(run_id), f"{_PARTITION}=*"
            )
            parts = [f"{run_id}/{partition_dir}" for partition_dir in partition_dirs]
        return StagedWrite(base, run_id, Snapshot(0, schema, parts=parts))

    def _commit(
        self,
        base: Snapshot,
        operation: str,
        schema: StructType,
        parts: Sequence[str],
        progress: Progress | None = None,
    ) -> Snapshot:
        now = self.clock()
        snapshot = Snapshot(
            snapshot_id=base.snapshot_id + 1,
            schema=schema,
            committed_at=max(now, base.committed_at or now),
            operation=operation,
            parts=list(parts),
            progress={**base.progress, **(progress or {})},
        )
        self._log.add(snapshot)
        return snapshot
