"""Tests for runtime helpers and cluster requirements: shared storage and JVM-only query plans."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from footfall import runtime
from footfall.plans import (
    audits,
    ingestion,
    merchandising,
    orders,
    revenue,
    sessions,
    shoppers,
)


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = runtime.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cleanup_deletes_only_data_materialized_inside_context(spark):
    existing_df = runtime.materialize(spark.range(3), "earlier")
    scratch_dir = Path(runtime.shared_folder(spark), "footfall")
    paths_before = set(scratch_dir.iterdir())
    with pytest.raises(ZeroDivisionError), runtime.reclaiming(spark):
        result_path = runtime.scratch_folder(spark, "result")
        runtime.materialize(existing_df, "passing").write.parquet(result_path)
        raise ZeroDivisionError
    assert set(scratch_dir.iterdir()) == paths_before | {Path(result_path)}
    assert existing_df.count() == spark.read.parquet(result_path).count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with pytest.raises(ZeroDivisionError), runtime.session_settings(spark, settings):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == ["2", None]


def test_isolated_session_inherits_settings_without_modifying_parent(spark):
    shuffle_key = "spark.sql.shuffle.partitions"
    records_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.session_settings(spark, {records_key: "9"}):
        isolated = runtime.create_isolated_session(spark, {shuffle_key: "7"})
    assert (isolated.conf.get(records_key), isolated.conf.get(shuffle_key)) == (
        "9",
        "7",
    )
    assert (
        spark.conf.get(shuffle_key) == "2"
        and SparkSession.getActiveSession().conf.get(shuffle_key) == "2"
    )


def test_caching_and_partitioned_writes_do_not_modify_caller_session(
    spark, tmp_path, capsys
):
    df = spark.range(9).selectExpr("id", "id % 3 AS part")
    views = spark.catalog.listTables()
    with patch.object(type(spark.conf), "set", autospec=True) as mock_set:
        with runtime.cached(df):
            assert "InMemoryRelation" in get_physical_plan(df.filter("id > 3"), capsys)
            runtime.write_partitioned(df, "part", str(tmp_path / "parts"))
            assert df.storageLevel.useMemory
    assert not [call for call in mock_set.call_args_list if call.args[0] is spark.conf]
    assert not df.storageLevel.useMemory and spark.catalog.listTables() == views
    assert spark.read.parquet(str(tmp_path / "parts")).count() == 9


def test_concurrent_steps_inherit_local_properties_and_finish_before_error_propagates(
    spark,
):
    start_barrier = Barrier(2, timeout=30)
    results = []

    def raise_error():
        start_barrier.wait()
        raise OSError("made-up outage")

    def count_rows():
        start_barrier.wait()
        results.append(
            (spark.range(5).count(), spark.sparkContext.getLocalProperty("owner"))
        )

    spark.sparkContext.setLocalProperty("owner", "refresh")
    with pytest.raises(OSError, match="made-up outage"):
        runtime.run_concurrently(spark, [raise_error, count_rows])
    spark.sparkContext.setLocalProperty("owner", None)
    assert results == [(5, "refresh")]


def test_session_plan_prunes_columns_and_aggregates_before_shuffle(
    spark, odd_extract, capsys
):
    plan = get_physical_plan(sessions.priced_sessions(spark, odd_extract), capsys)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time)]" in plan
    assert "url" not in plan and "received_at" not in plan
    assert plan.count(") Exchange") == 2
    assert plan.index("partial_count(1)") < plan.index(") Exchange")


def test_json_payload_is_parsed_once(spark, odd_extract, capsys):
    plan = get_physical_plan(audits.layer_reconciliation(spark, odd_extract), capsys)
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "plan",
    [
        audits.batch_stream_reconciliation,
        audits.watermark_lateness,
        ingestion.schema_drift_report,
        merchandising.campaign_attribution,
        orders.order_session_match,
        revenue.daily_revenue,
        revenue.point_in_time_revenue,
        sessions.sessionize_clicks,
        shoppers.cart_abandonment,
        shoppers.rolling_active_users,
    ],
)
def test_no_python_udfs_cartesian_joins_or_forced_broadcasts(
    spark, odd_extract, capsys, plan
):
    with runtime.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        physical_plan = get_physical_plan(plan(spark, odd_extract), capsys)
    assert not [
        node for node in ("Python", "Cartesian", "Broadcast") if node in physical_plan
    ]
