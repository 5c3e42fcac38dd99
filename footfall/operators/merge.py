"""Merge operators: upserts, change data capture (CDC), schema evolution and snapshot diffs."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.aggregates import sum_or_zero
from footfall.schemas import schema_of


class DuplicateKeyError(ValueError):
    """The merge source has duplicate keys, so the result would be nondeterministic."""


class SchemaChangeError(ValueError):
    """The incoming schema drops a column, changes its type, or adds one when not allowed."""


def evolve_schema(
    existing: StructType, incoming: StructType, add_columns: bool
) -> StructType:
    """Append new columns to the schema. All are nullable, since older rows lack the new ones."""
    existing_types = {field.name: field.dataType for field in existing}
    incoming_types = {field.name: field.dataType for field in incoming}
    for name, dtype in existing_types.items():
        if name not in incoming_types:
            raise SchemaChangeError(f"column {name} is missing")
        old_type = dtype.simpleString()
        new_type = incoming_types[name].simpleString()
        if old_type != new_type:
            raise SchemaChangeError(
                f"column {name} would change from {old_type} to {new_type}"
            )
    added = {
        name: dtype
        for name, dtype in incoming_types.items()
        if name not in existing_types
    }
    if added and not add_columns:
        raise SchemaChangeError(f"unexpected columns: {', '.join(added)}")
    return schema_of(**existing_types, **added)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key is duplicated. This triggers a Spark job."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"repeated key: {duplicate.asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched target rows and insert unmatched source rows, like SQL's MERGE.

    Nothing is deleted, so duplicate keys in the target are preserved. Source keys must be unique,
    and null keys never match.
    """
    columns = target.columns
    updates = source.select(*keys, F.struct(*columns).alias("_new"))
    updated = (
        target.join(updates, list(keys), "left")
        .select(F.coalesce("_new", F.struct(*columns)).alias("_row"))
        .select("_row.*")
    )
    inserted = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return updated.unionByName(inserted)


def filter_new_rows(
    df: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows not in ``existing``, using a null-safe anti join on ``columns``."""
    existing_keys = existing.select(*columns).distinct()
    return df.alias("a").join(
        existing_keys.alias("b"), _null_safe_equal(columns), "left_anti"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, using map-side partial aggregation."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def apply_changes(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Keep each key's row with the highest ``sequence_col``. Ties (replays) keep the existing row.

    Deletes must be tombstone rows, so that an older, late-arriving change cannot restore the key.
    Columns missing from either side are filled with nulls.
    """
    combined = existing.withColumn("_stored", F.lit(True)).unionByName(
        changes.withColumn("_stored", F.lit(False)), allowMissingColumns=True
    )
    return latest_per_key(combined, keys, [sequence_col, "_stored"]).drop("_stored")


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare two snapshots by key, returning each measure as ``old_`` and ``new_`` columns.

    ``change`` is 'added', 'removed', 'changed' or 'same'. Measures of a missing side are null.
    """
    before = old.withColumn("_present", F.lit(True)).alias("a")
    after = new.withColumn("_present", F.lit(True)).alias("b")
    change_type = (
        F.when(F.col("a._present").isNull(), "added")
        .when(F.col("b._present").isNull(), "removed")
        .when(_null_safe_equal(measures), "same")
        .otherwise("changed")
    )
    return before.join(after, _null_safe_equal(keys), "full").select(
        *[F.coalesce(f"a.{key}", f"b.{key}").alias(key) for key in keys],
        change_type.alias("change"),
        *[
            F.col(f"{side}.{measure}").alias(f"{prefix}_{measure}")
            for measure in measures
            for side, prefix in (("a", "old"), ("b", "new"))
        ],
    )


def align_summaries(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine two summaries with different measures by key, filling missing measures with 0.

    Unlike in a join, null keys match each other.
    """
    combined = left.unionByName(right, allowMissingColumns=True)
    measures = [
        sum_or_zero(field) for field in combined.schema if field.name not in keys
    ]
    return combined.groupBy(*keys).agg(*measures)


def _null_safe_equal(columns: Sequence[str]) -> Column:
    """Build a null-safe equality condition on ``columns`` between aliases ``a`` and ``b``."""
    conditions = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in columns]
    return reduce(operator.and_, conditions)
