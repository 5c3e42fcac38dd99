"""Test streaming jobs per micro-batch: late data, watermarks, restarts and failure recovery."""

import json
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.jobs.orders import read_orders
from footfall.operators.catalog import enrich
from footfall.runtime import session_settings
from footfall.schemas import ORDER_CHANGE, RECEIVED_CLICK, STREAM_RECORD
from footfall.sources import storage
from footfall.sources.feed import Feed
from footfall.streaming import alerts, ingest, replay, sessions, traffic, upkeep
from footfall.streaming.runner import StreamSettings, append_stream, for_each_batch
from tests.support.faults import list_files_with_mtimes, stopped_at
from tests.support.rows import at, catalog, make_click, clicks, make_df, values


@pytest.fixture
def settings(lake):
    return StreamSettings(
        lake.checkpoint("job"), interval_seconds=None, state_partitions=1
    )


@pytest.fixture
def feed(spark, lake):
    return Feed(spark, f"{lake.location}/clicks", RECEIVED_CLICK)


@pytest.fixture
def record_feed(spark, lake):
    return Feed(spark, f"{lake.location}/records", STREAM_RECORD)


def send_records(feed, *users_and_times):
    rows = [
        (
            0,
            user,
            json.dumps({"user_id": user, "event_time": at(time).isoformat()}),
            at(time),
        )
        for user, time in users_and_times
    ]
    feed.send(make_df(feed.spark, rows, STREAM_RECORD))


def test_late_clicks_join_open_sessions_start_new_ones_or_are_dropped(
    spark, lake, feed, settings
):
    target = lake.bronze_sessions

    def run_batch(*rows):
        feed.send(clicks(spark, *[make_click(*row) for row in rows]))
        job = sessions.sessionize_stream(
            feed, "earliest", catalog(spark), target, settings
        )
        dropped_count = job.wait().late_rows()
        return (
            values(target.read(), "session_id", "session_end", "event_count"),
            dropped_count,
        )

    assert run_batch(("a", "10:00"), ("b", "10:20")) == ([], 0)
    first_sessions = [
        ("a-2024-03-01 10:00:00.000", at("10:40"), 2),
        ("b-2024-03-01 10:20:00.000", at("10:50"), 1),
    ]
    assert run_batch(("a", "10:10"), ("b", "11:00")) == (first_sessions, 0)
    later_sessions = [
        ("a-2024-03-01 10:35:00.000", at("11:05"), 1),
        ("b-2024-03-01 11:00:00.000", at("11:30"), 1),
    ]
    assert run_batch(("a", "10:05"), ("a", "10:35"), ("z", "23:00")) == (
        sorted(first_sessions + later_sessions),
        1,
    )


def test_late_click_is_dropped_even_when_adjacent_to_on_time_click(
    spark, lake, feed, settings
):
    batches = [
        [make_click("a", "11:00:15")],
        [
            make_click("b", "10:30"),
            make_click("b", "10:30"),
            make_click("b", "10:30:00.001"),
            make_click("z", "23:00"),
        ],
    ]
    for rows in batches:
        feed.send(clicks(spark, *rows).coalesce(1))
        target = lake.bronze_sessions
        job = sessions.sessionize_stream(
            feed, "earliest", catalog(spark), target, settings
        ).wait()
    assert values(target.read(), "user_id", "event_count") == [("a", 1), ("b", 1)]
    assert job.late_rows() == 2


def test_running_job_applies_watermark_per_click_and_stores_late_row_count(
    spark, lake, feed
):
    target = lake.bronze_sessions
    settings = StreamSettings(lake.checkpoint("job"), 0, 1)
    job = sessions.sessionize_stream(
        feed.stream(), "earliest", catalog(spark), target, settings
    )
    try:
        for rows in (
            [("a", "11:00:15")],
            [("b", "10:10"), ("b", "10:35")],
            [("z", "23:00")],
        ):
            feed.send(clicks(spark, *[make_click(*row) for row in rows]).coalesce(1))
            job.queries[0].processAllAvailable()
        assert values(target.beside("late_rows").read(), "late_rows") == [(1,)]
    finally:
        job.stop()
    assert values(target.read(), "user_id", "session_start", "event_count") == [
        ("a", at("11:00:15"), 1),
        ("b", at("10:35"), 1),
    ]


def test_session_stays_open_until_lagging_source_catches_up(
    spark, lake, feed, record_feed, settings
):
    target = lake.silver("visits")
    sources = {"web": feed.stream(), "app": record_feed.stream()}

    def run():
        sessions.sessionize_sources(sources, catalog(spark), target, settings).wait()
        return values(
            target.read(), "user_id", "session_end", "web_clicks", "app_clicks"
        )

    feed.send(
        clicks(spark, make_click("a", "10:00", product=None), make_click("z", "22:00"))
    )
    send_records(record_feed, ("a", "09:50"))
    assert run() == []
    feed.send(clicks(spark, make_click("z", "22:01")))
    send_records(record_feed, ("a", "10:20"), ("z", "22:00"))
    assert run() == [("a", at("10:50"), 1, 2)]


def test_enrich_avoids_product_skew_when_broadcast_is_disabled(
    spark, lake, feed, settings
):
    feed.send(clicks(spark, *[make_click(f"u{i}", "10:00") for i in range(400)]))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        enriched_df = enrich(feed.stream(), catalog(spark)).withColumn(
            "task", F.spark_partition_id()
        )
        append_stream(
            enriched_df, lake.silver("priced"), replace(settings, state_partitions=8)
        ).wait()
    stored_df = lake.silver("priced").read().filter("category = 'books'")
    rows_per_task = [count for _, count in values(stored_df.groupBy("task").count())]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 150


def test_failed_send_is_not_visible_to_readers(spark, feed):
    feed.send(clicks(spark, make_click("whole", "10:00")))
    with patch.object(storage, "reveal", side_effect=OSError("made-up outage")):
        with pytest.raises(OSError):
            feed.send(clicks(spark, make_click("cut off", "10:00")))
    assert values(feed.read(), "user_id") == [("whole",)]


def test_replay_splits_large_history_into_more_batches_in_order(spark):
    history_df = spark.range(12).withColumn(
        "at", F.timestamp_seconds(F.nullif("id", F.lit(0)))
    )
    with patch.object(replay, "ROWS_PER_CORE_AND_DELIVERY", 2):
        replayer = replay.Replay.in_even_parts(history_df, "at", at_least=2)
    feed = replayer.feed(history_df, "at", ["id"])
    batches = []

    def record_batch(batch):
        batches.append([row_id for (row_id,) in values(batch.rows)])

    replayer.run(lambda: for_each_batch(feed.stream(), record_batch, replayer.settings))
    assert len(batches) == 3 and sum(batches, []) == list(range(12))


def test_starting_from_latest_skips_only_initial_backlog(
    spark, lake, record_feed, settings
):
    def run():
        target = lake.bronze_sessions
        sessions.sessionize_stream(
            record_feed, "latest", catalog(spark), target, settings
        ).wait()

    send_records(record_feed, ("backlog", "09:00"))
    run()
    send_records(record_feed, ("sent while down", "10:00"), ("still open", "12:00"))
    run()
    assert values(lake.bronze_sessions.read(), "user_id") == [("sent while down",)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_output_is_exactly_once_despite_failure_before_or_after_commit(
    spark, lake, feed, settings, after_commit
):
    target = lake.gold("campaign_traffic")

    def run():
        traffic.report_campaign_traffic(
            feed.stream(), catalog(spark), target, settings
        ).wait()

    def send_clicks(*times):
        feed.send(
            clicks(
                spark, *[make_click("a", time, url="?utm_campaign=x") for time in times]
            )
        )

    send_clicks("10:00", "10:05:14")
    run()
    assert target.read().isEmpty()
    send_clicks("10:04:59.9", "10:06")
    with stopped_at(target, after_commit):
        run()
    send_clicks("10:07", "11:00")
    run()
    assert values(target.read(), "window_start", "click_count", "users") == [
        (at("10:00"), 2, 1),
        (at("10:05"), 3, 1),
    ]


def test_future_event_time_does_not_evict_deduplication_state(
    spark, lake, feed, settings
):
    unique_table = lake.silver("unique")
    too_old_table = lake.silver("too_old")
    first_batch = [
        make_click("a", "10:00"),
        make_click("ahead", "2031-01-01 00:00", received="10:00"),
    ]
    second_batch = [
        make_click("a", "10:00", received="2024-03-31 10:00"),
        make_click("a", "10:00", received="2024-03-31 10:00:01"),
        make_click("slow", "10:00", received="2024-03-31 10:00"),
    ]
    for batch in (first_batch, second_batch):
        feed.send(clicks(spark, *batch))
        ingest.deduplicate_stream(
            feed.stream(), unique_table, too_old_table, settings
        ).wait()
    assert values(unique_table.read(), "user_id") == [("a",), ("ahead",), ("slow",)]
    assert values(too_old_table.read(), "received_at") == [(at("2024-03-31 10:00:01"),)]


def test_deduplication_evicts_expired_state(spark, lake, feed, settings):
    feed.send(
        clicks(spark, make_click("old", "10:00"), make_click("new", "2024-03-09 10:00"))
    )
    job = ingest.deduplicate_stream(
        feed.stream(),
        lake.silver("unique"),
        lake.silver("too_old"),
        settings,
        timedelta(days=1),
    )
    job.wait()
    state_df = spark.read.format("statestore").load(
        settings.for_output("unique").checkpoint
    )
    assert values(state_df, "key.user_id") == [("new",)]


def test_other_users_traffic_triggers_abandoned_cart_alert_for_inactive_user(
    spark, lake, feed, settings
):
    target = lake.gold("abandoned_carts")
    cart_adds = [
        make_click(user, "10:00", "add_to_cart")
        for user in ("left", "in time", "too late")
    ]
    purchases = [
        make_click("in time", "10:30", "purchase"),
        make_click("too late", "10:30:00.000001", "purchase"),
    ]
    feed.send(
        clicks(
            spark, *cart_adds, *purchases, make_click("browsing", "10:33", product=None)
        )
    )
    alerts.alert_abandoned_carts(feed.stream(), target, settings).wait()
    assert values(target.read(), "user_id", "alert_at") == [
        ("left", at("10:30")),
        ("too late", at("10:30")),
    ]


def test_bronze_ingestion_runs_on_interval_and_never_modifies_files(lake, record_feed):
    settings = StreamSettings(lake.checkpoint("landing"), interval_seconds=1)
    job = ingest.land_in_bronze(record_feed.stream(), lake.bronze, settings)
    file_listings = []
    try:
        for user in ("a", "b"):
            send_records(record_feed, (user, "10:00"))
            job.queries[0].processAllAvailable()
            file_listings.append(
                list_files_with_mtimes(lake.bronze.location, "part-*.gz")
            )
    finally:
        job.stop()
    assert file_listings[0] < file_listings[1]
    assert lake.bronze.read().count() == 2


def test_filled_files_excludes_uncommitted_files(lake, record_feed, settings):
    send_records(record_feed, *[(f"u{i}", "10:00") for i in range(2000)])
    ingest.land_in_bronze(record_feed.stream(), lake.bronze, settings).wait()

    # Simulate an orphan file left by a failed micro-batch.
    committed_file, _ = min(
        list_files_with_mtimes(lake.bronze.folder("stream", "raw_clicks"), "part-*.gz")
    )
    orphan_dir = committed_file.parent.with_name("ingest_date=2020-01-01")
    orphan_dir.mkdir()
    (orphan_dir / committed_file.name).write_bytes(committed_file.read_bytes())
    (day,) = set(values(lake.bronze.read(), "ingest_date"))
    assert set(values(lake.bronze.filled_files())) == {day}


def test_replayed_batch_of_order_changes_is_merged_once(spark, lake, settings):
    change_feed = Feed(spark, f"{lake.location}/changes", ORDER_CHANGE)
    change_feed.send(
        make_df(spark, [{"order_id": 1, "change_seq": 1, "op": "I"}], ORDER_CHANGE)
    )
    with stopped_at(lake.orders, after_commit=True):
        upkeep.merge_order_stream(change_feed.stream(), lake, settings).wait()
    upkeep.merge_order_stream(change_feed.stream(), lake, settings).wait()
    assert lake.orders.version() == 1
    assert values(read_orders(lake), "order_id") == [(1,)]
