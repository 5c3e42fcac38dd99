"""Tests that shards are balanced in size and source distribution."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from footfall.llm.sharding import assign_shards, write_shards
from footfall.runtime import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support.rows import make_df, values

SOURCE_SIZES = {"hot": 700, "middling": 250, None: 61, "tiny": 3}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [(doc_id, "same text", None, source) for doc_id, source in enumerate(SOURCES)]

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_shards_balanced_and_contiguous(
    sharded_df, num_rows: int, num_shards: int
) -> None:
    assignments = values(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert len(assignments) == num_rows and all(
        abs(size - num_rows / num_shards) < 1 for size in sizes.values()
    )


@pytest.fixture(scope="module")
def sharded(spark):
    with session_settings(spark, MULTI_PARTITION_CONF):
        return assign_shards(make_df(spark, ROWS, DOCUMENT_SCHEMA), shards=7)


def test_shards_preserve_source_distribution(sharded):
    assert_shards_balanced_and_contiguous(sharded, len(ROWS), 7)
    source_counts = Counter(values(sharded, "shard", "source"))
    for source, size in SOURCE_SIZES.items():
        assert all(
            abs(source_counts[shard, source] - size / 7) < 2.5 for shard in range(7)
        )


def test_assignment_depends_on_seed_not_input_order(spark, sharded):
    reordered_df = make_df(spark, ROWS[::-1], DOCUMENT_SCHEMA).repartition(4)
    assert values(assign_shards(reordered_df, 7)) == values(sharded)
    unchanged_rows = set(values(assign_shards(reordered_df, 7, seed=1))) & set(
        values(sharded)
    )
    assert len(unchanged_rows) < 10


def test_files_are_written_in_slot_order(spark, sharded, tmp_path):
    with session_settings(spark, MULTI_PARTITION_CONF):
        write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in values(sharded.groupBy("shard").count()):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size))


@pytest.mark.parametrize("shards", [3, 50])
def test_assigns_slots_to_edge_case_rows_without_python_udfs(spark, capsys, shards):
    docs_df = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs_df, shards)
    assert_shards_balanced_and_contiguous(sharded_df, len(EDGE_CASE_ROWS), shards)
    assert values(sharded_df.drop("shard", "slot")) == values(
        docs_df.drop("shard", "slot")
    )
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_assigns_unique_slots_to_heavily_duplicated_rows(spark):
    rows = ROWS + [(None, None, None, "hot")] * 500
    with session_settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_shards_balanced_and_contiguous(
            assign_shards(make_df(spark, rows, DOCUMENT_SCHEMA), 7), len(rows), 7
        )


def test_materializes_text_only_for_duplicate_rows(spark):
    sharded_df = assign_shards(make_df(spark, ROWS + ROWS[:2], DOCUMENT_SCHEMA), 7)
    materialized_tables = [pq.read_table(file) for file in sharded_df.inputFiles()]
    assert (
        sum(len(table) for table in materialized_tables if "row" in table.column_names)
        == 4
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert values(assign_shards(make_documents(spark, []), 4)) == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents(spark, []), 0)
