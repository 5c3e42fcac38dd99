"""A tiled self-join for pairwise output that is much larger than its input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import shuffle_partitions

BLOCK_ROWS = 128


def pairs_within(
    rows: DataFrame, keys: Sequence[str], by: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return every pair of rows with equal ``keys``, as structs ``a`` and ``b`` ordered by ``by``.

    Use this when the result inherently has one row per pair. Each group is hashed into blocks of
    about ``block_rows`` rows, and each tile (block pair) in the upper triangle is joined
    separately. The tile count therefore scales with group size, no pair is duplicated, and no
    single task processes all pairs of a large group.
    """
    if keys:
        with_group_size = rows.join(
            rows.groupBy(*keys).agg(F.count("*").alias("_size")), list(keys)
        )
    else:
        with_group_size = rows.withColumn("_size", rows.select(F.count("*")).scalar())
    num_blocks = F.ceil(F.col("_size") / block_rows)
    block_id = F.pmod(F.xxhash64(by), num_blocks)
    tile_keys = [*keys, "_row", "_column"]

    def build_join_side(
        alias: str, block_col: str, other_block_col: str, other_block_ids
    ) -> DataFrame:
        replicated = with_group_size.select(
            *keys,
            F.struct(*rows.columns).alias(alias),
            block_id.alias(block_col),
            other_block_ids.alias(other_block_col)
        )
        # Repartition explicitly: AQE sizes tasks by input and would coalesce the tiles into a few.
        return replicated.repartition(shuffle_partitions(rows.sparkSession), *tile_keys)

    left = build_join_side(
        "a", "_row", "_column", F.explode(F.sequence(block_id, num_blocks - 1))
    )
    right = build_join_side(
        "b", "_column", "_row", F.explode(F.sequence(F.lit(0), block_id))
    )
    is_ordered = F.col("a")[by] < F.col("b")[by]
    return (
        left.join(right.hint("shuffle_hash"), tile_keys)
        .filter(is_ordered | (F.col("_row") < F.col("_column")))
        .select(
            F.when(is_ordered, F.col("a")).otherwise(F.col("b")).alias("a"),
            F.when(is_ordered, F.col("b")).otherwise(F.col("a")).alias("b"),
        )
    )
