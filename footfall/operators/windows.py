"""Window calculations that stay parallel under heavy key skew.

Spark assigns each window partition to a single task and never splits it. These functions split a
key's rows into chunks, and pass only one summary row per chunk through a window over the key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero
from footfall.runtime import materialize

SALTS = 1024

# An aggregate that can also merge its own partial results: min, max or sum.
AggregateFunction = Callable[[Column | str], Column]


def aggregate_preceding(
    df: DataFrame,
    output_col: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``: ``value`` aggregated over the key's preceding rows, or null if none.

    Each range partition is processed independently, with one leading row per key that aggregates
    its earlier partitions. With ``F.max`` of a struct that starts with the sort columns, the result
    is the previous row. Rows that tie on all sort columns share a partition, so pre-aggregate
    heavily duplicated ones.
    """
    preceding = (Window.unboundedPreceding, -1)
    sorted_df = _partition_by_range(df, [*keys, *order]).withColumns(
        {"_value": value, "_own": F.lit(True)}
    )
    key_window = Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding)
    prefix_aggregates = (
        sorted_df.groupBy(*keys, "_range")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(key_window), "_own": F.lit(False)}
        )
        .filter(F.col("_value").isNotNull())
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(
        F.asc_nulls_first("_place")
    )
    return (
        sorted_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            output_col, agg_func("_value").over(range_window.rowsBetween(*preceding))
        )
        .filter("_own")
        .select(*df.columns, output_col)
    )


def aggregate_over_group(
    df: DataFrame,
    output_col: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    keys: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Add ``output_col``: ``value`` aggregated over all rows with the same non-null ``keys``.

    Skewed groups are salted by ``spread_by``, a column that varies within the group. The salt is a
    hash rather than a random number, so partitioning is deterministic across task retries.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    salted_aggregates = (
        salted.groupBy(*keys)
        .agg(agg_func(value).alias(output_col), F.collect_set("_salt").alias("_salt"))
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(salted_aggregates, [*keys, "_salt"]).select(
        *df.columns, output_col
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    Spark applies a rank limit of up to 1,000 within each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number following a total ``order``.

    A row's number is its position in its range partition plus the sizes of all earlier partitions.
    """
    sorted_df = _partition_by_range(df, order)
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_place").alias("first"))
        .select(
            "_range",
            (coalesce_zero(F.sum("size").over(preceding)) - F.col("first")).alias(
                "_offset"
            ),
        )
    )
    row_number = F.col("_place") + F.col("_offset") + 1
    return sorted_df.join(offsets, "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def _partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows into evenly sized range partitions, regardless of the value distribution.

    ``_range`` and ``_place`` both increase with the sort order. Spark samples the range boundaries,
    so the result is materialized to give every later reader and retry the same partitions.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_columns), "sorted")
