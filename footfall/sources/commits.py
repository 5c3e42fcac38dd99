"""Table commit log: one small JSON file per commit, numbered from 1."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from footfall.runtime import create_literal_df
from footfall.schemas import TIMESTAMP, LONG, STRING, schema_of
from footfall.sources import storage

HISTORY = schema_of(snapshot_id=LONG, committed_at=TIMESTAMP, operation=STRING)

# Key prefix for progress markers written by streaming jobs.
STREAM_NOTE = "stream "

Partition = int | None
Progress = Mapping[str, int | list[Partition]]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table while this write was in progress."""


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Snapshot 0 represents a table with no commits.

    ``parts`` are paths relative to the table's data directory, each holding the output of one
    write or one partition of it. ``progress`` records how much input each job has processed as of
    this version. It is stored in the commit, so it is always consistent with the data.
    """

    snapshot_id: int
    schema: StructType | None
    committed_at: datetime | None = None
    operation: str = ""
    parts: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)

    @property
    def partitions(self) -> set[Partition]:
        """The partitions that have been written."""
        return set(map(_partition_of, self.parts))

    @property
    def deliveries(self) -> Progress:
        """The last committed micro-batch of each stream that writes to the table."""
        return {
            key: value
            for key, value in self.progress.items()
            if key.startswith(STREAM_NOTE)
        }

    def only(self, partitions: Collection[Partition]) -> "Snapshot":
        """Return a copy of this snapshot pruned to ``partitions``."""
        selected_parts = [
            part for part in self.parts if _partition_of(part) in partitions
        ]
        return replace(self, parts=selected_parts)

    def without(self, other: "Snapshot") -> "Snapshot":
        """Return a copy of this snapshot excluding the data directories in ``other``."""
        excluded_parts = set(other.parts)
        return replace(
            self, parts=[part for part in self.parts if part not in excluded_parts]
        )

    def to_json(self) -> str:
        """Serialize the snapshot to JSON for the commit log."""
        encoded = {
            "schema": self.schema.jsonValue(),
            "committed_at": self.committed_at.isoformat(),
        }
        return json.dumps(vars(self) | encoded)

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        """Deserialize a snapshot written by :meth:`to_json`."""
        fields = json.loads(text)
        fields["schema"] = StructType.fromJson(fields["schema"])
        fields["committed_at"] = datetime.fromisoformat(fields["committed_at"])
        return cls(**fields)


@dataclass(frozen=True)
class CommitLog:
    """Reads and writes the commit files in ``folder``."""

    spark: SparkSession
    folder: str

    def newest_id(self) -> int:
        """Return the latest snapshot id, or 0 if there are no commits.

        Ids are contiguous, so an exponential search avoids listing a long log.
        """

        def is_missing(snapshot_id: int) -> bool:
            return not storage.exists(
                self.spark, f"{self.folder}/{_file_name(snapshot_id)}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def id_at(self, as_of: datetime) -> int:
        """Return the id of the last snapshot committed at or before ``as_of``."""
        ids = range(1, self.newest_id() + 1)
        snapshot_id = bisect_right(
            ids, as_of, key=lambda version: self.load(version).committed_at
        )
        if not snapshot_id:
            raise LookupError(
                f"{self.folder} held no commit yet at {as_of.isoformat()}"
            )
        return snapshot_id

    def load(self, snapshot_id: int) -> Snapshot:
        """Load a snapshot from its commit file."""
        text = storage.read_text(self.spark, f"{self.folder}/{_file_name(snapshot_id)}")
        return Snapshot.from_json(text)

    def up_to(self, last: Snapshot) -> list[Snapshot]:
        """Load all snapshots up to and including ``last``."""
        return [
            self.load(snapshot_id) for snapshot_id in range(1, last.snapshot_id + 1)
        ]

    def read(self) -> DataFrame:
        """Return one row per commit, with the table's ``parts`` at that version."""
        schema = schema_of(HISTORY, parts=ArrayType(STRING))
        if not self.newest_id():
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).json(self.folder)

    def add(self, snapshot: Snapshot) -> None:
        """Commit a snapshot, raising ``ConcurrentWriteError`` if its id already exists."""
        file_name = _file_name(snapshot.snapshot_id)
        try:
            storage.create_text(self.spark, self.folder, file_name, snapshot.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} changed during the write"
            ) from error


def _file_name(snapshot_id: int) -> str:
    return f"{snapshot_id:010d}.json"


def _partition_of(part: str) -> Partition:
    value = part.partition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None
