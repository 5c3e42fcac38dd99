"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In round r, nodes whose IDs differ only in their r-th
digit exchange runs, and each takes one subrange of their shared digest range. Every range is thus
reduced along a binomial tree, all trees are merged in parallel, and no node ever holds more than
one partition's worth of data. Each merge leaves one entry per text, so even a text that makes up a
third of the corpus causes no skew. Finding duplicates never shuffles the text itself.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import (
    to_binary_column,
    iter_values,
    flatten_bytes,
    find_run_starts,
    to_batch,
)
from footfall.llm.frames import Batches, map_batches
from footfall.runtime import materialize

WHITE_SPACE = b" \t\n\v\f\r"

# An identity is a SHA-256 digest plus a collision check: an independent 64-bit hash and the length.
_DIGEST_BYTES = 32
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", "S44"),
        ("code_points", "i4"),
        ("doc_id", "i8"),
        ("row", "i8"),
        ("size", "i8"),
    ]
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_FINGERPRINT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spelling", pa.int64()),
        ("code_points", pa.int32()),
        ("identity", pa.binary()),
    ]
)
_RUN_SCHEMA = pa.schema(
    [("origin", pa.int64()), ("part", pa.int64()), ("entries", pa.binary())]
)
_GROUP_SCHEMA = pa.schema(
    [
        ("identity", pa.binary()),
        ("keep_id", pa.int64()),
        ("keep_row", pa.int64()),
        ("group_size", pa.int64()),
    ]
)


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, rows_per_run: int = 250_000
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns, for every row: ``doc_id``, the ``keep_id`` and ``group_size`` of its group, ``kept``,
    and the SHA-256 ``digest`` of the text without whitespace. The row with the most code points is
    kept, with ties broken by smallest ID (nulls last). Exactly one row per group is kept, even if
    rows are fully identical. Null text is treated as empty, and other columns are ignored.

    Each shuffle merges runs from ``fan_in`` nodes, each with up to about ``rows_per_run`` entries.
    """
    return _mark_duplicates(docs, fan_in, rows_per_run).drop("spelling")


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, rows_per_run: int = 250_000
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns.

    Among rows with the same ID and text, keep the one whose other columns sort first as JSON.
    """
    kept_df = _mark_duplicates(docs, fan_in, rows_per_run).where("kept")
    kept_keys_df = kept_df.select(F.struct("doc_id", "spelling").alias("key"))
    keyed_df = docs.select(
        F.struct(*_row_key()).alias("key"), F.struct("*").alias("row")
    )
    key_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated_df = keyed_df.withColumn(
        "turn", F.row_number().over(key_window)
    ).where(F.col("turn") == 1)
    return deduplicated_df.join(kept_keys_df, "key", "left_semi").select("row.*")


def _row_key() -> list[Column]:
    """Return key columns that distinguish rows with the same ID but different texts."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("spelling"),
    ]


def _mark_duplicates(docs: DataFrame, fan_in: int, rows_per_run: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    fingerprints_df = map_batches(
        docs.select(*_row_key(), "text"), _compute_fingerprints, _FINGERPRINT_SCHEMA
    )
    fingerprints_df = materialize(
        fingerprints_df.withColumn("row", F.monotonically_increasing_id()),
        "fingerprints",
    )
    is_unique = F.col("group_size").isNull()
    return fingerprints_df.join(
        _find_duplicate_groups(fingerprints_df, fan_in, rows_per_run),
        "identity",
        "left",
    ).select(
        "doc_id",
        "spelling",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.substring("identity", 1, _DIGEST_BYTES).alias("digest"),
    )


def _compute_fingerprints(batches: Batches) -> Batches:
    for doc_ids, text_hashes, texts in batches:
        code_points = pc.utf8_length(texts).fill_null(0)
        fingerprints = [
            _content_fingerprint(text.translate(None, WHITE_SPACE))
            for text in iter_values(texts)
        ]
        yield pa.record_batch(
            [doc_ids, text_hashes, code_points, fingerprints],
            schema=_FINGERPRINT_SCHEMA,
        )


def _content_fingerprint(text: bytes) -> bytes:
    return (
        hashlib.sha256(text).digest()
        + xxhash.xxh3_64_digest(text)
        + len(text).to_bytes(4)
    )


def _find_duplicate_groups(
    fingerprints_df: DataFrame, fan_in: int, rows_per_run: int
) -> DataFrame:
    """Return the row to keep and the group size for each group of two or more rows."""
    row_count, max_partition_id = (
        fingerprints_df.select(F.spark_partition_id().alias("partition"))
        .agg(F.count("*"), F.max("partition"))
        .first()
    )
    partitions = (max_partition_id or 0) + 1
    num_rounds = max(
        1, math.ceil(math.log(max(partitions, row_count / rows_per_run), fan_in))
    )

    build_leaves = partial(
        _build_leaf_runs, partitions=partitions, nodes=fan_in**num_rounds, fan_in=fan_in
    )
    runs_df = map_batches(fingerprints_df, build_leaves, _RUN_SCHEMA)
    for round_number in range(1, num_rounds):
        runs_df = _shuffle_and_merge(
            runs_df,
            partial(_partition_run, parts=fan_in ** (round_number + 1), fan_in=fan_in),
            _RUN_SCHEMA,
        )
    return _shuffle_and_merge(
        runs_df,
        lambda origin, run: _to_group_batch(run[run["size"] > 1]),
        _GROUP_SCHEMA,
    )


def _build_leaf_runs(
    batches: Batches, partitions: int, nodes: int, fan_in: int
) -> Batches:
    """Sort each batch into a run, spreading a large partition's batches across leaf nodes."""
    for batch_index, batch in enumerate(batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["identity"] = flatten_bytes(batch["identity"])[0].view(
            _ENTRY_DTYPE["identity"]
        )
        entries["doc_id"] = batch["doc_id"].fill_null(_NULL_ID_SENTINEL)
        entries["code_points"], entries["row"] = batch["code_points"], batch["row"]
        origin = (TaskContext.get().partitionId() + batch_index * partitions) % nodes
        yield _partition_run(origin, merge_runs([entries]), fan_in, fan_in)


def _shuffle_and_merge(
    runs_df: DataFrame, build_output, schema: pa.Schema
) -> DataFrame:
    """Run one round: each node merges its incoming runs and emits ``build_output(origin, run)``."""

    def merge_group(table: pa.Table) -> pa.Table:
        run = merge_runs(_unpack_runs(table["entries"]))
        return pa.Table.from_batches([build_output(table["origin"][0].as_py(), run)])

    return runs_df.groupBy("origin", "part").applyInArrow(
        merge_group, from_arrow_schema(schema)
    )


def _unpack_runs(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (flatten_bytes(chunk)[0].view(_ENTRY_DTYPE) for chunk in column.chunks)


def merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge any number of runs into one with each text's top-ranked row and total group size.

    Entries are combined only if their digests, secondary hashes and lengths all match.
    """
    entries = np.concatenate(list(runs))
    # NumPy's stable sort finds the sorted runs in its input and merges them.
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    group_starts = find_run_starts(entries["identity"])
    group_ids = np.repeat(group_starts, np.diff(group_starts, append=len(entries)))
    ranked_indices = np.lexsort(
        (entries["row"], entries["doc_id"], -entries["code_points"], group_ids)
    )
    merged = entries[ranked_indices[group_starts]]
    merged["size"] = np.add.reduceat(entries["size"], group_starts)
    return merged


def _partition_run(
    origin: int, run: np.ndarray, parts: int, fan_in: int
) -> pa.RecordBatch:
    """Partition a run into ``parts`` digest ranges, each keyed by its node in the next round."""
    part_ids = run["identity"].astype("S4").view(">u4").astype(np.int64) * parts >> 32
    bounds = pairwise([*find_run_starts(part_ids).tolist(), len(run)])
    rows = [
        (origin // fan_in, part_ids[start], run[start:end].tobytes())
        for start, end in bounds
    ]
    return to_batch(rows, _RUN_SCHEMA)


def _to_group_batch(run: np.ndarray) -> pa.RecordBatch:
    fingerprints = np.ascontiguousarray(run["identity"])
    columns = [
        to_binary_column(
            fingerprints.view(np.uint8), np.arange(len(run) + 1) * fingerprints.itemsize
        ),
        pa.array(run["doc_id"], mask=run["doc_id"] == _NULL_ID_SENTINEL),
        run["row"],
        run["size"],
    ]
    return pa.record_batch(columns, schema=_GROUP_SCHEMA)
