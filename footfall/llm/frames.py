"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.runtime import materialize, shared_folder

BROADCAST_BYTES = 32 * 2**20

Batches = Iterator[pa.RecordBatch]


def coerce_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, using the Arrow ``schema`` as the output schema."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a small result to the shared folder and delete its large shuffle files."""
    spark = df.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpointed_df = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for a join, with a broadcast hint if it fits in ``BROADCAST_BYTES``."""
    lookup_df = materialize(df, label)
    (estimated_bytes,) = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        F.broadcast(lookup_df)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else lookup_df
    )


def balanced_sample(df: DataFrame, label: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct rows, roughly balanced across non-null ``label`` values.

    Rows are sampled by content hash, so the result is independent of order and partitioning. Only
    hashes are shuffled before the rows are filtered. Duplicates do not count toward the quota.
    """
    labelled_df = df.select(F.col(label).alias("label"), F.struct("*").alias("row"))
    distinct_count = F.count_distinct(F.xxhash64("row")).alias("count")
    label_counts_df = materialize_lookup(
        labelled_df.groupBy("label").agg(distinct_count).dropna(), "labels"
    )
    quota_per_label = size / max(label_counts_df.count(), 1)
    return (
        labelled_df.join(label_counts_df, "label")
        .select(
            (deterministic_uniform(seed, "row") * F.col("count")).alias("turn"), "row"
        )
        .where(F.col("turn") < quota_per_label)
        .distinct()
        .orderBy("turn", "row")
        .limit(size)
        .select("row.*")
    )
