"""End-to-end CLI tests, starting from an empty lake."""

from decimal import Decimal

import pytest

from footfall import cli
from footfall.jobs.marts import MARTS
from footfall.jobs.orders import read_orders
from footfall.plans.orders import (
    DEMO_SALT,
    LIVE_ORDERS_SQL,
    MASK_PERSONAL_DATA_SQL,
    ORDERS_DAILY_LEDGER_SQL,
)
from footfall.plans.revenue import DAILY_REVENUE_SQL, REVENUE_BY_CHANNEL_SQL
from footfall.schemas import ORDER_CHANGE, SESSION
from footfall.sources.extract import Extract
from footfall.sources.feed import Feed
from tests.support.rows import at, make_click, clicks, make_df, products, values
from tests.support.sql import assert_matches_sql


@pytest.fixture
def run(spark, lake):
    return lambda *args: cli.main(["--lake", lake.location, *args], spark)


@pytest.fixture
def refreshed(run, odd_extract):
    assert run("load-catalog", f"{odd_extract}/products.parquet") == 0
    assert run("load-accounts", f"{odd_extract}/user_accounts.parquet") == 0
    assert run("upload-clicks", f"{odd_extract}/click_events.parquet") == 0
    assert run("hourly-refresh") == 0


def test_end_to_end_from_raw_clicks_to_query_output(
    spark, lake, run, refreshed, odd_extract, tmp_path
):
    assert_matches_sql(lake.daily_revenue.read(), odd_extract, DAILY_REVENUE_SQL)

    output_path = str(tmp_path / "answer")
    assert run("build-marts", "--only", "revenue_by_channel") == 0
    assert (
        run("query", "SELECT * FROM revenue_by_channel", "--output", output_path) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), odd_extract, REVENUE_BY_CHANNEL_SQL
    )


def test_exit_codes_report_success_and_failure(spark, lake, run, capsys):
    assert run("bronze-to-silver") == 1

    lake.sessions.overwrite(make_df(spark, [], SESSION))
    lake.sessions.overwrite(make_df(spark, [{"session_end": at("10:00")}], SESSION))
    assert run("silver-to-gold") == 1
    assert run("--now", "2024-03-02T10:00:00", "check-freshness") == 0
    assert run("--now", "2024-03-02T10:00:01", "check-freshness") == 1

    assert run("restore", "silver.sessions", "9") == 1
    assert run("restore", "silver.sessions", "1") == 0
    assert run("silver-to-gold") == 0
    assert run("history", "silver.sessions") == 0
    assert "restore" in capsys.readouterr().out


def test_load_catalog_rejects_duplicate_products(spark, lake, run, tmp_path):
    products(spark).union(products(spark)).write.parquet(str(tmp_path / "doubled"))
    assert run("load-catalog", str(tmp_path / "doubled")) == 1
    assert lake.products.version() == 0


def test_stream_processes_backlog_and_stops(spark, lake, run, odd_extract, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"), ORDER_CHANGE)
    feed.send(Extract(spark, odd_extract).order_changes)
    assert run("stream-orders", feed.location, "--interval-seconds", "0") == 0
    assert_matches_sql(read_orders(lake), odd_extract, LIVE_ORDERS_SQL)


def test_time_travel_after_import_and_upsert(spark, lake, run, tmp_path, capsys):
    def write_sessions(name, revenue):
        row = "a-1", "a", "books", 1, Decimal(revenue), at("10:00"), at("10:00")
        make_df(spark, [row], SESSION).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    def run_and_capture(*args):
        capsys.readouterr()
        assert run(*args) == 0
        return capsys.readouterr().out

    assert "valid" in run_and_capture("import-sessions", write_sessions("old", "11.11"))
    assert run("silver-to-gold") == 0
    assert run("upsert-sessions", write_sessions("corrected", "22.22")) == 0
    assert run("silver-to-gold") == 0

    assert "22.22" in run_and_capture("dashboard", "kpis")
    assert "11.11" in run_and_capture("show", "silver.sessions", "--snapshot-id", "1")
    assert "changed" in run_and_capture("revenue-changes", "1", "2")


def test_builds_order_ledger_and_masks_orders(spark, lake, run, odd_extract, tmp_path):
    changes_path = f"{odd_extract}/order_changes.parquet"
    salt_file = tmp_path / "salt"
    # The salt is a dummy value for testing.
    salt_file.write_text(f"{DEMO_SALT}\n")
    assert run("load-accounts", f"{odd_extract}/user_accounts.parquet") == 0
    assert run("merge-orders", changes_path) == 0
    assert run("build-order-books", changes_path) == 0
    assert run("mask-orders", str(salt_file)) == 0

    ledger_table = lake.gold("orders_daily_ledger")
    masked_table = lake.gold("masked_orders")
    assert_matches_sql(ledger_table.read(), odd_extract, ORDERS_DAILY_LEDGER_SQL)
    assert_matches_sql(masked_table.read(), odd_extract, MASK_PERSONAL_DATA_SQL)
    assert run("mask-orders", str(salt_file), "--mask", "email=drop") == 0
    assert "email_hash" not in masked_table.read().columns


def test_published_clicks_reach_every_stream_job(spark, lake, run, tmp_path):
    catalog_path, source_path, feed_path, changes_path = (
        str(tmp_path / name) for name in "abcd"
    )
    products(spark).write.parquet(catalog_path)
    clicks(
        spark,
        *[make_click("a", "10:00", url="/?utm_campaign=spring")] * 2,
        make_click("a", "10:01", "add_to_cart"),
        make_click("a", "10:02", "purchase", "p2"),
        make_click("b", "23:00", None),
        make_click("wrong clock", "2999-01-01 00:00", None),
    ).write.parquet(source_path)
    later_order = {"order_id": 1, "op": "I", "user_id": "b", "product_id": "p1"}
    make_df(
        spark, [later_order | {"ordered_at": at("23:00")}], ORDER_CHANGE
    ).write.parquet(changes_path)
    assert run("load-catalog", catalog_path) == 0
    assert run("publish-clicks", source_path, feed_path) == 0

    # The future-dated click must not close b's session. All other clicks are published so long
    # after their event time that they are too old to deduplicate.
    row_counts_by_command = {
        ("stream-to-bronze", feed_path): {},
        ("stream-to-gold",): {"silver.events": 6, "gold.daily_revenue": 2},
        (
            "stream-sessions",
            feed_path,
            "--start",
            "earliest",
            "--max-lead-seconds",
            "15",
        ): {
            "bronze.bronze_sessions": 2,
            "bronze.bronze_sessions_early_clicks": 1,
        },
        ("stream-enrich", feed_path): {"silver.priced_events": 6},
        ("stream-dedup", feed_path): {
            "silver.unique_events": 1,
            "silver.too_old_events": 5,
        },
        ("stream-campaign-traffic", feed_path): {"gold.campaign_traffic": 1},
        ("stream-trending-products", feed_path): {"gold.trending_products": 4},
        ("stream-abandoned-carts", feed_path): {"gold.abandoned_carts": 1},
        ("stream-purchase-orders", feed_path, changes_path): {
            "silver.purchase_orders": 1
        },
    }
    for args, expected in row_counts_by_command.items():
        assert run(*args, "--interval-seconds", "0") == 0
        assert {name: lake.named(name).read().count() for name in expected} == expected


@pytest.mark.slow
def test_builds_all_marts_and_models_from_lake(lake, run, refreshed, odd_extract):
    assert run("merge-orders", f"{odd_extract}/order_changes.parquet") == 0
    assert run("build-marts") == 0
    assert run("train-models", "2025-04-17") == 0
    assert {table.name for table in lake.gold_tables()} > {*MARTS, "revenue_forecast"}
    assert values(lake.gold("session_funnel").read())
    assert run("unique-users") == 0
