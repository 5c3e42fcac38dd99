"""Tests for batch jobs under retries, outages, late-arriving clicks and failed quality checks."""

import gzip
import json
import random
import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall import Lake
from footfall.jobs import gold, silver
from footfall.jobs.ingest import (
    read_clicks_from_bronze,
    load_bronze,
    load_clicks,
    replace_catalog,
)
from footfall.jobs.refresh import rebuild_from_bronze, refresh
from footfall.marts.revenue import daily_revenue
from footfall.operators.merge import DuplicateKeyError
from footfall.operators.quality import valid_sessions
from footfall.operators.sessions import build_sessions
from footfall.runtime import session_settings, write_partitioned
from footfall.schemas import SESSION
from tests.support.faults import stopped_at, unreadable
from tests.support.rows import (
    PRODUCTS,
    at,
    make_click,
    clicks,
    make_df,
    products,
    values,
)

DAY = date(2024, 3, 1)
EPOCH_DAY = (DAY - date(1970, 1, 1)).days

# User a has two sessions, b has one, and c has one with null revenue.
INITIAL_LOAD = [
    make_click("a", "10:00"),
    make_click("a", "10:50", "purchase"),
    make_click("b", "10:00", "purchase", "p2"),
    make_click("c", "10:00", "purchase", "p404"),
]
SESSION_MERGING_CLICK = make_click("a", "10:25", received="2024-03-05 00:00")


@pytest.fixture
def lake(spark, lake):
    replace_catalog(lake, products(spark))
    return lake


def load_and_refresh(lake, *rows):
    load_clicks(lake, clicks(lake.spark, *rows), load_number=lake.events.version())
    return silver.refresh_sessions(lake)


def read_sessions(table):
    return values(table.read(), "session_id", "event_count", "revenue")


def make_session(user_id, revenue):
    return (
        f"{user_id}-1",
        user_id,
        "books",
        1,
        Decimal(revenue),
        at("10:00"),
        at("10:00"),
    )


def test_refresh_recovers_from_failure_at_every_commit(spark, lake):
    lake.bronze.upload_clicks(clicks(spark, *INITIAL_LOAD, make_click(None, "10:00")))
    assert refresh(lake.at(at("12:00"))) == silver.SessionCounts(valid=3, quarantined=1)

    lake.bronze.upload_clicks(
        clicks(spark, SESSION_MERGING_CLICK, make_click("d", "10:00", "purchase", "p3"))
    )
    tables = [
        lake.events,
        lake.bronze_rejects,
        lake.session_state,
        lake.quarantine_sessions,
        lake.sessions,
        lake.daily_revenue,
    ]
    for table in tables:
        with stopped_at(table):
            refresh(lake.at(at("13:00")))
    refresh(lake.at(at("14:00")))

    assert lake.events.read().count() == 6
    assert values(lake.bronze_rejects.read(), "reason") == [("null_user",)]
    assert read_sessions(lake.sessions) == [("a-1", 3, 10), ("b-1", 1, 25.5)]
    assert values(
        lake.quarantine_sessions.read(), "session_id", "reason", "quarantined_at"
    ) == [
        ("c-1", "null_revenue", at("12:00")),
        ("d-1", "negative_revenue", at("13:00")),
    ]
    assert values(lake.daily_revenue.read(), "category", "sessions", "revenue") == [
        ("books", 1, 10),
        ("toys", 1, 25.5),
    ]

    versions = [table.version() for table in tables]
    assert refresh(lake) == silver.SessionCounts(valid=0, quarantined=0)
    assert [table.version() for table in tables] == versions


def test_late_clicks_renumber_and_revalidate_sessions_of_affected_users_only(lake):
    load_and_refresh(lake, *INITIAL_LOAD)
    late_clicks = [
        make_click("a", "08:00"),
        make_click("a", "10:01", "purchase", "p3"),
        make_click("c", "10:05"),
    ]
    assert load_and_refresh(lake, *late_clicks) == silver.SessionCounts(
        valid=3, quarantined=1
    )
    assert read_sessions(lake.sessions) == [
        ("a-1", 1, 0),
        ("a-3", 1, 10),
        ("b-1", 1, 25.5),
        ("c-1", 2, 0),
    ]
    assert read_sessions(lake.quarantine_sessions) == [("a-2", 2, -5)]


def test_incremental_refresh_updates_only_changed_sessions_and_their_partitions(lake):
    def click_on(day, time, *args):
        return make_click("a", f"2024-03-0{day} {time}", *args)

    load_and_refresh(
        lake, click_on(3, "00:10"), click_on(5, "10:00"), click_on(7, "10:00")
    )
    gold.update_daily_revenue(lake)

    with unreadable(lake.sessions, [EPOCH_DAY + 4, EPOCH_DAY + 6]):
        assert load_and_refresh(lake, click_on(2, "23:50", "purchase")) == (1, 0)
        gold.update_daily_revenue(lake).require_passed()
    assert load_and_refresh(lake, click_on(1, "10:00")) == (4, 0)
    gold.update_daily_revenue(lake).require_passed()

    mart_rows = values(lake.daily_revenue.read(), "activity_date", "revenue")
    assert [(day.day, revenue) for day, revenue in mart_rows] == [
        (1, 0),
        (2, 10),
        (5, 0),
        (7, 0),
    ]


def test_refresh_of_on_time_clicks_skips_earlier_partitions(spark, lake):
    def ingest(*rows):
        lake.bronze.upload_clicks(clicks(spark, *rows))
        refresh(lake)

    ingest(
        make_click("b", "10:00"),
        *[make_click("a", f"2024-03-0{day} 09:50") for day in range(1, 5)],
    )
    earlier_days = range(EPOCH_DAY, EPOCH_DAY + 3)
    with (
        unreadable(lake.events, earlier_days),
        unreadable(lake.session_state, earlier_days),
        unreadable(lake.sessions, earlier_days),
    ):
        ingest(
            *[make_click(user, "2024-03-04 10:10") for user in "abc"],
            make_click("a", "2024-03-04 10:55"),
        )
    latest_day_df = lake.sessions.read().filter(
        F.col("session_start") > at("2024-03-04")
    )
    counts = dict(values(latest_day_df, "session_id", "event_count"))
    assert counts == {"a-4": 2, "a-5": 1, "b-2": 1, "c-1": 1}
    assert values(lake.daily_revenue.read()) == values(
        daily_revenue(lake.sessions.read())
    )


def test_late_click_state_rewrite_scans_latest_and_earlier_days_once_each(lake):
    load_and_refresh(lake, *INITIAL_LOAD, make_click("b", "12:00"))
    with patch(
        "footfall.sources.table.write_partitioned", wraps=write_partitioned
    ) as mock_write:
        load_and_refresh(lake, SESSION_MERGING_CLICK)

    state_df = mock_write.call_args_list[0].args[0]
    with session_settings(lake.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(state_df.collect()) == 4
    plan = (
        state_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[\S*session_number", plan)) == 2


def test_late_loads_with_nulls_duplicates_or_no_rows_match_full_rebuild(lake):
    users = ["a", "", "quiet", None]
    null_time_click = ("a", "view", "p1", None, None, at("10:00"))
    load_and_refresh(
        lake,
        *[make_click(user, f"{hour}:00") for user in users for hour in (10, 11, 12)],
    )
    late_clicks = [
        make_click("a", "10:30", None, None),
        make_click("", "11:00"),
        make_click(None, "10:30"),
        null_time_click,
    ]
    for batch in (late_clicks * 2, [], [make_click("new", "09:00")]):
        load_and_refresh(lake, *batch)
    assert values(lake.sessions.read()) == values(
        build_sessions(lake.events.read(), lake.products.read())
    )
    counts = dict(values(lake.sessions.read(), "session_id", "event_count"))
    assert (len(counts), counts["a-1"], counts["-2"], counts["quiet-2"]) == (9, 4, 3, 1)


def test_gold_drops_imported_session_when_new_session_reuses_its_id(spark, lake):
    imported_row = (
        "a-1",
        "a",
        "books",
        7,
        Decimal(99),
        at("2023-01-01"),
        at("2023-01-01"),
    )
    silver.import_sessions(lake, make_df(spark, [imported_row], SESSION), "old job")
    for user in "ba":
        lake.bronze.upload_clicks(clicks(spark, make_click(user, "10:00", "purchase")))
        refresh(lake)
    assert read_sessions(lake.sessions) == [("a-1", 1, 10), ("b-1", 1, 10)]
    mart_df = lake.daily_revenue.read()
    assert values(mart_df, "activity_date", "sessions", "revenue") == [(DAY, 2, 20)]


def test_bronze_replay_recovers_from_rollback_and_keeps_events_of_expired_partitions(
    spark, lake
):
    def upload_to_bronze(user, day):
        time = f"2024-03-0{day} 10:00"
        lake.bronze.upload_clicks(
            clicks(spark, make_click(user, time, "purchase"), make_click(None, time))
        )

    def get_total_revenue():
        return sum(amount for (amount,) in values(lake.daily_revenue.read(), "revenue"))

    for user, day in (("expired", 1), ("rolled back", 2)):
        upload_to_bronze(user, day)
        refresh(lake)
    lake.bronze.expire(at("2024-03-02"), retention_days=0)
    lake.events.restore(1, discard_deliveries=True)
    refresh(lake)
    assert get_total_revenue() == 10
    gold.backfill_daily_revenue(lake, DAY, date(2024, 3, 9))
    assert get_total_revenue() == 20

    upload_to_bronze("waiting", 2)
    rebuild_from_bronze(lake, [DAY])
    assert values(lake.sessions.read(), "user_id") == [("expired",), ("waiting",)]
    for job in (rebuild_from_bronze, rebuild_from_bronze, refresh):
        job(lake)
        assert (get_total_revenue(), lake.sessions.read().count()) == (30, 3)
        assert (lake.events.read().count(), lake.bronze_rejects.read().count()) == (
            3,
            3,
        )


def test_refresh_matches_full_rebuild_after_imports_repricing_failures_and_rollbacks(
    spark, lake
):
    rng, imported_rows = random.Random(5), []

    def import_sessions_colliding_with_later_loads():
        for number in (5, 6, 7, 99):
            start = at(f"2023-01-{number % 30:02}")
            imported_rows.append(
                (f"d-{number}", "d", "old", 1, Decimal(number), start, start)
            )
        silver.import_sessions(lake, make_df(spark, imported_rows, SESSION), "old job")

    def load_random_clicks():
        rows = [
            make_click(
                rng.choice("abc"),
                f"2024-03-0{day} {hour}:{rng.randrange(60):02}",
                rng.choice(["view", "purchase"]),
                rng.choice(["p1", "p2", "p3", "p404"]),
            )
            for day, hour in rng.choices(
                [(1, "22"), (1, "23"), (2, "00"), (4, "09")], k=12
            )
        ]
        load_number = lake.events.version()
        new_day_click = make_click("d", f"2024-04-{load_number + 1:02} 10:00")
        load_clicks(lake, clicks(spark, *rows, new_day_click), load_number)

    def fail_mid_refresh():
        load_random_clicks()
        with stopped_at(lake.sessions):
            silver.refresh_sessions(lake)

    scenarios = [
        lambda: None,
        fail_mid_refresh,
        lambda: lake.sessions.restore(1),
        import_sessions_colliding_with_later_loads,
        lambda: replace_catalog(
            lake, products(spark, [*PRODUCTS[1:], ("p404", "maps", 4.0)])
        ),
        lambda: lake.session_state.overwrite(lake.session_state.read()),
    ]
    for scenario in scenarios:
        scenario()
        load_random_clicks()
        silver.refresh_sessions(lake)
        gold.update_daily_revenue(lake)
        rebuilt_rows = values(build_sessions(lake.events.read(), lake.products.read()))
        expected = {session[0]: session for session in imported_rows + rebuilt_rows}
        quarantined_df = lake.quarantine_sessions.read().select(*SESSION.names)
        assert values(lake.sessions.read().union(quarantined_df)) == sorted(
            expected.values()
        )
        assert values(lake.daily_revenue.read()) == values(
            daily_revenue(lake.sessions.read())
        )
        assert valid_sessions(quarantined_df).isEmpty()


def test_repricing_preserves_quarantine_timestamp_of_unchanged_session(spark, lake):
    load_and_refresh(lake.at(at("12:00")), *INITIAL_LOAD)
    replace_catalog(lake, products(spark, PRODUCTS[:1]))
    silver.refresh_sessions(lake.at(at("13:00")))
    assert values(lake.quarantine_sessions.read(), "session_id", "quarantined_at") == [
        ("b-1", at("13:00")),
        ("c-1", at("12:00")),
    ]


def test_repricing_overwrites_all_sessions_without_reading_existing_ones(spark, lake):
    edge_cases = [
        make_click("", "2024-03-02 10:00", "purchase", "p2"),
        make_click("d", "10:00", None, None),
    ]
    load_and_refresh(lake, *INITIAL_LOAD)
    load_and_refresh(lake, *edge_cases, *edge_cases, make_click(None, "10:00"))
    replace_catalog(lake, products(spark, [("p1", None, 12.0), ("p404", "maps", 4.0)]))
    with (
        unreadable(lake.session_state, [None, EPOCH_DAY]),
        unreadable(lake.sessions, [EPOCH_DAY, EPOCH_DAY + 1]),
    ):
        with stopped_at(lake.sessions):
            silver.refresh_sessions(lake)
        assert silver.refresh_sessions(lake) == silver.SessionCounts(
            valid=4, quarantined=2
        )
    assert read_sessions(lake.sessions) == [
        ("a-1", 1, 0),
        ("a-2", 1, 12),
        ("c-1", 1, 4),
        ("d-1", 2, 0),
    ]
    assert read_sessions(lake.quarantine_sessions) == [
        ("-1", 2, None),
        ("b-1", 1, None),
    ]


@pytest.mark.parametrize("name", ["sessions", "quarantine_sessions"])
def test_repricing_preserves_rows_written_by_other_jobs(spark, lake, name):
    table = getattr(lake, name)
    null_id_row = (None, "x", None, 7, None, at("10:00"), None)
    load_and_refresh(lake, *INITIAL_LOAD)
    table.append(make_df(spark, [null_id_row] * 2, table.schema))
    for catalog in ([], PRODUCTS):
        replace_catalog(lake, products(spark, catalog))
        silver.refresh_sessions(lake)
    assert read_sessions(table)[-2:] == [(None, 7, None)] * 2
    assert lake.sessions.read().count() + lake.quarantine_sessions.read().count() == 6


def test_imported_session_is_kept_when_quarantined_session_has_same_id(spark, lake):
    imported_row = (
        "c-1",
        "c",
        "books",
        7,
        Decimal(1),
        at("2023-01-01"),
        at("2023-01-01"),
    )
    silver.import_sessions(lake, make_df(spark, [imported_row], SESSION), "old job")
    for _ in range(2):
        load_and_refresh(lake, INITIAL_LOAD[-1])
    assert read_sessions(lake.sessions) == [("c-1", 7, 1)]
    assert read_sessions(lake.quarantine_sessions) == [("c-1", 2, None)]


def test_load_clicks_is_idempotent(spark, lake):
    for _ in range(2):
        load_clicks(lake, clicks(spark, *INITIAL_LOAD), load_number=7)
    assert lake.events.read().count() == len(INITIAL_LOAD)


def test_gap_change_rebuilds_sessions_and_is_reapplied_after_rollback(lake):
    load_and_refresh(lake, *INITIAL_LOAD)
    silver.refresh_sessions(lake, gap_minutes=60)
    assert read_sessions(lake.sessions) == [("a-1", 2, 10), ("b-1", 1, 25.5)]
    lake.sessions.restore(1)
    assert len(read_sessions(lake.sessions)) == 3
    silver.refresh_sessions(lake, gap_minutes=60)
    assert len(read_sessions(lake.sessions)) == 2


def test_catalog_fix_releases_only_valid_sessions_from_quarantine(spark, lake):
    load_and_refresh(lake, make_click("a", "10:00", "purchase", "p3"), INITIAL_LOAD[-1])
    replace_catalog(lake, products(spark, [*PRODUCTS, ("p404", "maps", 4.0)]))
    with stopped_at(lake.quarantine_sessions):
        silver.release_quarantined(lake)
    released_df = silver.release_quarantined(lake)

    assert values(released_df, "session_id", "category", "old_revenue") == [
        ("c-1", "maps", None)
    ]
    assert read_sessions(lake.sessions) == [("c-1", 1, 4)]
    assert read_sessions(lake.quarantine_sessions) == [("a-1", 1, -5)]


def test_refresh_sessions_raises_without_catalog(spark, tmp_path):
    with pytest.raises(LookupError, match="no catalog"):
        silver.refresh_sessions(Lake(spark, str(tmp_path / "bare")))


def test_upsert_is_idempotent_and_rejects_duplicate_keys(spark, lake):
    lake.sessions.overwrite(
        make_df(spark, [make_session("a", 1), make_session("b", 1)], SESSION)
    )
    source_df = make_df(spark, [make_session("b", 2), make_session("c", 2)], SESSION)
    for _ in range(2):
        silver.upsert_sessions(lake, source_df)
    with pytest.raises(DuplicateKeyError):
        silver.upsert_sessions(lake, source_df.union(source_df))
    assert read_sessions(lake.sessions) == [("a-1", 1, 1), ("b-1", 1, 2), ("c-1", 1, 2)]


def test_import_is_idempotent_and_quarantines_invalid_sessions(spark, lake):
    for _ in range(2):
        unvalidated_df = make_df(
            spark, [make_session("a", 1), make_session("b", -1)], SESSION
        )
        silver.import_sessions(lake, unvalidated_df, "old job")
    assert read_sessions(lake.sessions) == [("a-1", 1, 1)]
    assert read_sessions(lake.quarantine_sessions) == [("b-1", 1, -1)]


def test_failed_build_records_check_results_and_is_not_published(spark, tmp_path):
    database_paths = {
        "silver_database": str(tmp_path / "s"),
        "gold_database": str(tmp_path / "g"),
    }
    lake = Lake(spark, str(tmp_path / "unused"), **database_paths)
    lake.sessions.overwrite(make_df(spark, [make_session("a", 10)], SESSION))
    assert gold.build_daily_revenue(lake).passed

    lake.sessions.overwrite(make_df(spark, [make_session("a", -10)], SESSION))
    build = gold.build_daily_revenue(lake)
    with pytest.raises(gold.FailedBuildError, match="revenue_range on 1 rows"):
        build.require_passed()

    assert values(build.rows, "revenue") == [(-10,)]
    assert values(lake.daily_revenue.read(), "revenue") == [(10,)]
    results = values(lake.check_results.read(), "passed", "check_name")
    assert (
        len(results) == 8 and results[0] == (False, "revenue_range") and results[1][0]
    )
    assert not (tmp_path / "unused").exists()


def test_backfill_keeps_cross_midnight_sessions_intact_and_drops_stale_groups(
    spark, lake
):
    on_time_clicks = [
        make_click("a", "2024-03-02 00:10", "purchase", "p2"),
        make_click("b", "2024-03-02 23:55"),
    ]
    load_and_refresh(lake, *on_time_clicks)
    gold.build_daily_revenue(lake)
    late_clicks = [
        make_click("a", "23:50"),
        make_click("b", "2024-03-03 00:20", "purchase"),
    ]
    lake.bronze.upload_clicks(clicks(spark, *late_clicks))

    second_day = date(2024, 3, 2)
    for _ in range(2):
        gold.backfill_daily_revenue(lake, second_day, second_day).require_passed()
        assert values(
            lake.daily_revenue.read(), "activity_date", "category", "revenue"
        ) == [(second_day, "books", 10)]
    with pytest.raises(ValueError, match="before it starts"):
        gold.backfill_daily_revenue(lake, second_day, DAY)


def write_bronze_file(lake, day, *users):
    """Write synthetic clicks directly to a bronze partition, simulating an external writer."""
    directory = Path(
        lake.bronze.folder("uploads", "raw_clicks"), f"ingest_date=2024-03-0{day}"
    )
    directory.mkdir(parents=True, exist_ok=True)
    lines = [
        json.dumps({"user_id": user, "event_time": "2024-03-01T10:00:00Z"})
        for user in users
    ]
    path = directory / "clicks.json.gz"
    with gzip.open(path, "wt") as writer:
        writer.write("\n".join(lines))
    return path


def test_backfill_does_not_scan_bronze_to_discover_dates(lake):
    users = [f"u{i}" for i in range(1000)]
    large_file = write_bronze_file(lake, 1, *users)
    _ = write_bronze_file(lake, 2, "a")
    load_bronze(lake)

    # Keep the file corrupted until the clicks are collected, so an eager read would fail.
    content = large_file.read_bytes()
    large_file.write_bytes(bytes(len(content)))
    replayed_df = read_clicks_from_bronze(lake)
    large_file.write_bytes(content)
    assert values(replayed_df, "user_id") == [(user,) for user in sorted(["a", *users])]


def test_replay_falls_back_to_events_table_only_for_dates_without_bronze_records(
    spark, lake
):
    expired_users = [f"u{i}" for i in range(1000)]
    write_bronze_file(lake, 1, *expired_users)
    files = [
        write_bronze_file(lake, day, user) for day, user in enumerate("abcd", start=2)
    ]
    load_bronze(lake)
    load_clicks(lake, clicks(spark, make_click("typed", "10:00")), load_number=0)

    lake.bronze.expire(at("2024-03-02"), retention_days=0)
    files[0].write_bytes(b"")
    write_bronze_file(lake, 3)
    write_bronze_file(lake, 4, None)
    write_bronze_file(lake, 5, "twice", "twice", "")
    expected = sorted([*expired_users, "a", "b", "twice", "twice", "", "typed"])
    assert values(read_clicks_from_bronze(lake), "user_id") == [
        (user,) for user in expected
    ]
