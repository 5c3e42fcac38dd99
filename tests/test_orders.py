"""Tests for CDC merges into the orders table: late changes, replays and schema evolution."""

import pytest
from pyspark.sql import functions as F

from footfall.jobs.orders import merge_order_changes, read_orders
from footfall.jobs.sql import run_sql
from footfall.operators.merge import SchemaChangeError
from footfall.schemas import ORDER, ORDER_CHANGE, SESSION
from footfall.sources.lake import ORDERS_PER_RANGE
from tests.support.faults import unreadable
from tests.support.rows import at, make_df, values


@pytest.fixture
def changes(spark):
    columns = ["order_id", "change_seq", "op", "status"]
    return lambda *rows: make_df(
        spark, [dict(zip(columns, row)) for row in rows], ORDER_CHANGE
    )


def test_stale_changes_do_not_restore_or_overwrite_orders(lake, changes):
    initial_df = changes((1, 1, "I", "placed"), (1, 5, "D", None), (2, 4, "U", "paid"))
    stale_df = changes((1, 3, "U", "paid"), (2, 2, "I", "placed"))
    for batch_df in (initial_df, stale_df, initial_df):
        merge_order_changes(lake, batch_df)
        assert values(read_orders(lake), "order_id", "status") == [(2, "paid")]

    merge_order_changes(lake, changes((1, 6, "I", "placed")))
    assert values(read_orders(lake), "order_id", "status") == [
        (1, "placed"),
        (2, "paid"),
    ]
    assert read_orders(lake).columns == ORDER.names


def test_schema_evolution_requires_opt_in_and_preserves_snapshots(lake, changes):
    merge_order_changes(lake, changes((1, 2, "I", "placed")))
    batch_df = changes((1, 1, "U", "older"), (2, 3, "I", "placed"))
    evolved_df = batch_df.withColumn("channel", F.lit("ad"))
    with pytest.raises(SchemaChangeError, match="unexpected columns: channel"):
        merge_order_changes(lake, evolved_df)
    with pytest.raises(SchemaChangeError, match="status is missing"):
        merge_order_changes(lake, evolved_df.drop("status"), add_columns=True)

    merge_order_changes(lake, evolved_df, add_columns=True)
    assert values(read_orders(lake), "order_id", "channel") == [(1, None), (2, "ad")]
    assert read_orders(lake, snapshot_id=1).columns == ORDER.names


def test_merge_does_not_read_or_rewrite_unaffected_partitions(lake, changes):
    high_id = 5 * ORDERS_PER_RANGE
    merge_order_changes(
        lake, changes((1, 1, "I", "placed"), (high_id, 2, "I", "placed"))
    )
    with unreadable(lake.orders, [0]):
        merge_order_changes(lake, changes((high_id, 3, "U", "paid")))
    assert values(read_orders(lake), "order_id", "status") == [
        (1, "placed"),
        (high_id, "paid"),
    ]


def test_sql_views_expose_commits_and_snapshots_but_not_user_id(lake, changes):
    merge_order_changes(
        lake.at(at("10:00")), changes((1, 1, "I", "placed"), (2, 2, "I", "placed"))
    )
    merge_order_changes(
        lake.at(at("11:00")), changes((1, 3, "U", "paid"), (2, 4, "D", None))
    )
    lake.at(at("12:00")).sessions.create(SESSION)

    assert values(run_sql(lake, "FROM commit_history")) == [
        ("orders", 1, at("10:00"), "merge"),
        ("orders", 2, at("11:00"), "merge"),
        ("sessions", 1, at("12:00"), "create"),
    ]
    versions_df = run_sql(
        lake, "SELECT snapshot_id, order_id, status FROM live_orders_versions"
    )
    assert values(versions_df) == [(1, 1, "placed"), (1, 2, "placed"), (2, 1, "paid")]
    assert values(run_sql(lake, "SELECT count(*) FROM live_orders_v1")) == [(2,)]
    for view in ("live_orders", "live_orders_versions", "live_orders_v1"):
        assert "user_id" not in run_sql(lake, f"FROM {view}").columns
