"""Sharding that preserves the corpus's source mix, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Dividing a row's rank by its
source's size spreads each source evenly over [0, 1), so any contiguous range in that order holds
every source in proportion. Shards are equal-sized ranges. Only built-in Spark functions are used,
and both rankings are range-partitioned, so a skewed source does not end up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import deterministic_uniform
from footfall.operators.windows import with_row_number
from footfall.runtime import materialize

_KEY_COLUMNS = ["stratum", "draw"]


def assign_shards(
    docs: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its zero-based, gapless ``slot`` in that shard.

    Shard sizes differ by at most one row. The order depends only on ``seed``, ``stratum_col``,
    ``doc_id`` and ``text``. Null is treated as its own stratum, null ids and texts are shuffled
    like any others, and each duplicate row gets its own slot. With fewer rows than shards, some
    shards stay empty. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = docs.select(
        F.struct(F.col(stratum_col).alias("value")).alias("stratum"),
        F.struct(F.xxhash64(F.lit(seed), "doc_id", "text"), "doc_id").alias("draw"),
        F.struct("*").alias("row"),
    )
    # Rank keys instead of full texts. Only rows with duplicate keys are materialized, to get ids.
    key_counts = materialize(rows.groupBy(*_KEY_COLUMNS).count(), "shard-keys")
    duplicate_keys = materialize(key_counts.filter(F.col("count") > 1), "shared-keys")
    duplicates = rows.join(duplicate_keys, _KEY_COLUMNS, "left_semi")
    duplicates_with_ids = materialize(
        duplicates.withColumn("copy", F.monotonically_increasing_id()), "copies"
    )
    unique_keys = key_counts.filter(F.col("count") == 1).drop("count")
    positions = _interleave(
        unique_keys.unionByName(
            duplicates_with_ids.drop("row"), allowMissingColumns=True
        )
    )
    positioned_rows = rows.join(
        positions.filter(F.col("copy").isNull()), _KEY_COLUMNS
    ).unionByName(duplicates_with_ids.join(positions.drop(*_KEY_COLUMNS), "copy"))

    row_count = F.lit(max(positions.count(), 1)).cast("long")
    position = F.col("position")
    shard = F.call_function("div", position * shards, row_count)
    shard_start = F.call_function("div", shard * row_count + shards - 1, F.lit(shards))
    output_row = F.col("row").withField("shard", shard.cast("int"))
    output_row = output_row.withField("slot", position - shard_start)
    return positioned_rows.select(F.inline(F.array(output_row)))


def _interleave(keys: DataFrame) -> DataFrame:
    """Assign each key and ``copy`` a zero-based ``position``, ordered by fractional rank."""
    ranked = with_row_number(keys, "number", [*_KEY_COLUMNS, "copy"])
    # Give each source its own phase offset, or all tiny sources would cluster in the middle.
    source_stats = ranked.groupBy("stratum").agg(
        F.count("*").alias("size"),
        F.min("number").alias("first"),
        deterministic_uniform(0, F.min("draw.col1")).alias("phase"),
    )
    fractional_rank = (F.col("number") - F.col("first") + F.col("phase")) / F.col(
        "size"
    )
    with_fraction = ranked.join(materialize(source_stats, "sources"), "stratum").select(
        *keys.columns, "number", fractional_rank.alias("fraction")
    )
    ordered = with_row_number(with_fraction, "position", ["fraction", "number"])
    return ordered.select(*keys.columns, (F.col("position") - 1).alias("position"))


def write_shards(sharded_docs: DataFrame, output_path: str) -> None:
    """Write a new ``shard=N`` partition per shard. Its files, sorted by name, are in slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
