"""Test versioned tables: commits, time travel, rollbacks and merges."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from footfall.operators.merge import SchemaChangeError, upsert
from footfall.sources.commits import ConcurrentWriteError
from footfall.sources.storage import UnsafeLocationError, new_staging_path
from footfall.sources.table import UnsafeRollbackError
from tests.support.faults import stopped_at
from tests.support.rows import at, make_df, values

SCHEMA = "id long, name string"


@pytest.fixture
def table(lake):
    return lake.silver("things")


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, rows, SCHEMA)


def test_time_travel_by_snapshot_id_and_timestamp(lake, table, things):
    lake.at(at("10:00")).silver("things").overwrite(things((1, "old")))
    lake.at(at("11:00")).silver("things").append(things((2, "added")))
    lake.at(at("12:00")).silver("things").overwrite(things((3, "new")))

    assert values(table.read()) == [(3, "new")]
    assert (
        values(table.read(1)) == values(table.read(as_of=at("10:59"))) == [(1, "old")]
    )
    assert values(table.read(as_of=at("11:00"))) == [(1, "old"), (2, "added")]
    assert values(table.totals_by_snapshot(F.count("*").alias("rows"))) == [
        (1, at("10:00"), "overwrite", 1),
        (2, at("11:00"), "append", 2),
        (3, at("12:00"), "overwrite", 1),
    ]
    for missing_version in ({"snapshot_id": 4}, {"as_of": at("09:59")}):
        with pytest.raises(LookupError):
            table.read(**missing_version)


def test_commit_timestamps_never_decrease(lake, things):
    lake.at(at("11:00")).silver("things").overwrite(things())
    assert lake.at(at("10:00")).silver("things").overwrite(things()).committed_at == at(
        "11:00"
    )


def test_failed_write_leaves_history_and_data_unchanged(table, things):
    table.overwrite(things((1, "good")))
    with stopped_at(table):
        table.overwrite(things((2, "written but not committed")))
    with pytest.raises(Exception, match="made-up task failure"):
        failing_expr = F.when(
            F.col("id") == 4, F.raise_error("made-up task failure")
        ).otherwise("x")
        table.append(
            things((3, ""), (4, "")).repartition(2).withColumn("name", failing_expr)
        )
    assert table.history().count() == 1
    assert values(table.read()) == [(1, "good")]


def test_conflicting_concurrent_commit_is_rejected(table, things):
    staged_write = table.stage(things((1, "slow")))
    table.overwrite(things((2, "fast")))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged_write)
    assert values(table.read()) == [(2, "fast")]


def test_rollback_creates_new_commit_and_retains_faulty_version(table, things):
    good_snapshot = table.overwrite(things((1, "good")), {"input": 1})
    table.overwrite(things((1, "faulty")), {"input": 2, "other input": 5})
    restored_snapshot = table.restore(good_snapshot.snapshot_id)

    assert (restored_snapshot.snapshot_id, restored_snapshot.operation) == (
        3,
        "restore",
    )
    assert (restored_snapshot.parts, restored_snapshot.progress) == (
        good_snapshot.parts,
        {"input": 1},
    )
    assert values(table.read()) == [(1, "good")]
    assert values(table.read(2)) == [(1, "faulty")]


def test_rollback_requires_opt_in_to_discard_streaming_batches(table, things):
    for batch_id in range(2):
        table.append(things((batch_id, "x")), {"stream a": batch_id})
    with pytest.raises(UnsafeRollbackError):
        table.restore(1)
    assert table.read().count() == 2
    table.restore(1, discard_deliveries=True)
    assert table.read().count() == 1


def test_merge_rewrites_only_affected_partitions_and_keeps_all_versions_readable(
    table, things
):
    table = replace(table, partitioning=lambda: F.floor(F.col("id") / 10))
    initial_rows = [(-1, "a"), (1, "b"), (2, "c"), (None, "d")]
    table.overwrite(things(*initial_rows))
    untouched_files = {file for file in table.read().inputFiles() if "=0/" not in file}
    source_df = things((2, "changed"), (33, "inserted"))
    table.replace_partitions(
        table.partitions_of(source_df),
        lambda target_df: upsert(target_df, source_df, ["id"]),
    )

    merged_rows = [(-1, "a"), (1, "b"), (2, "changed"), (33, "inserted"), (None, "d")]
    assert table.snapshot().partitions == {-1, 0, 3, None}
    assert len(untouched_files) == 2 and untouched_files < set(
        table.read().inputFiles()
    )
    assert values(table.versions()) == [(1, *row) for row in initial_rows] + [
        (2, *row) for row in merged_rows
    ]
    totals_df = table.totals_by_snapshot(F.count("*").alias("rows"))
    assert values(totals_df, "snapshot_id", "rows") == [(1, 4), (2, 5)]


def test_storage_without_atomic_rename_is_rejected():
    with pytest.raises(UnsafeLocationError):
        new_staging_path("s3a://made-up/lake")


def test_latest_version_is_found_regardless_of_history_length(table, things):
    assert table.version() == 0
    table.create(things().schema)
    assert [table.restore(1).snapshot_id for _ in range(17)] == list(range(2, 19))


def test_added_column_is_null_in_older_rows_and_absent_from_older_versions(
    table, things
):
    table.overwrite(things((1, "old")))
    table.append(
        things((2, "new")).withColumn("colour", F.lit("red")), add_columns=True
    )
    assert values(table.read()) == [(1, "old", None), (2, "new", "red")]
    assert table.read(1).columns == ["id", "name"]


@pytest.mark.parametrize(
    ("schema", "add_columns"),
    [
        ("id long", True),
        ("id int, name string", True),
        (f"{SCHEMA}, colour string", False),
    ],
)
def test_incompatible_schema_changes_are_rejected(
    spark, table, things, schema, add_columns
):
    table.create(things().schema)
    with pytest.raises(SchemaChangeError):
        table.append(make_df(spark, [], schema), add_columns=add_columns)
    assert table.version() == 1


def test_overwrite_can_change_columns_only_without_declared_schema(lake, things):
    derived_table = lake.gold("derived")
    declared_table = lake.gold("declared", things().schema)
    for table in (derived_table, declared_table):
        table.overwrite(things((1, "a")))
    assert values(derived_table.store(things((2, "b")).drop("name"))) == [(2,)]
    with pytest.raises(SchemaChangeError):
        declared_table.overwrite(things((2, "b")).drop("name"))
