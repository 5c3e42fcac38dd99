"""Test skew-resistant windows and joins against row-by-row reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.temporal import as_of_join, interval_join
from footfall.operators.windows import (
    with_row_number,
    aggregate_over_group,
    aggregate_preceding,
    top_per_group,
)
from footfall.runtime import session_settings
from tests.support.rows import at, make_df, sort_rows, values

SCHEMA = "key string, place long, amount long"
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def rows():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", "a", "", None]),
            place,
            rng.choice([-3, 0, 5, 8, None]),
        )
        for place in rng.sample(range(-200, 200), 120)
    ]


@pytest.mark.parametrize(("combine", "by_hand"), [(F.sum, sum), (F.min, min)])
def test_aggregate_preceding_spans_range_partitions(spark, rows, combine, by_hand):
    def compute_expected(key, place):
        preceding_amounts = [row[2] for row in rows if row[0] == key and row[1] < place]
        non_null_amounts = [
            amount for amount in preceding_amounts if amount is not None
        ]
        return by_hand(non_null_amounts) if non_null_amounts else None

    amounts_df = make_df(spark, rows, SCHEMA)
    with session_settings(spark, MULTI_PARTITION_CONF):
        result_df = aggregate_preceding(
            amounts_df,
            "before",
            combine,
            F.col("amount"),
            keys=["key"],
            order=["place"],
        )
    assert values(result_df) == sort_rows(
        (*row, compute_expected(*row[:2])) for row in rows
    )


def test_aggregate_preceding_distributes_hot_key_across_partitions(spark):
    skewed_df = make_df(spark, [("hot", 0, i) for i in range(12_000)], SCHEMA)
    with session_settings(spark, MULTI_PARTITION_CONF):
        counted_df = aggregate_preceding(
            skewed_df,
            "before",
            F.sum,
            F.lit(1),
            keys=["key"],
            order=["place", "amount"],
        )
        rows_per_task = Counter(
            values(counted_df, F.spark_partition_id(), F.col("before") >= 0)
        )
    assert counted_df.filter(F.col("before") == F.col("amount")).count() == 11_999
    assert max(rows_per_task.values()) < 5_000


def test_aggregate_over_group_combines_partial_aggregates(spark, rows):
    keyed_rows = [row for row in rows if row[0] is not None]
    result_df = aggregate_over_group(
        make_df(spark, keyed_rows, SCHEMA),
        "size",
        F.sum,
        F.lit(1),
        keys=["key"],
        spread_by="amount",
    )
    keys = [row[0] for row in keyed_rows]
    assert values(result_df) == sort_rows(
        (*row, keys.count(row[0])) for row in keyed_rows
    )


def test_top_per_group_keeps_the_first_rows(spark, rows):
    top_df = top_per_group(make_df(spark, rows, SCHEMA), ["key"], ["place"], 2)
    expected = [
        (key, place, position)
        for key in {row[0] for row in rows}
        for position, place in enumerate(
            sorted(row[1] for row in rows if row[0] == key)[:2], 1
        )
    ]
    assert values(top_df, "key", "place", "position") == sort_rows(expected)


def test_with_row_number_is_consecutive_across_range_partitions(spark, rows):
    unsorted_df = make_df(spark, rows, SCHEMA)
    with session_settings(spark, MULTI_PARTITION_CONF):
        numbered_df = with_row_number(unsorted_df, "number", [F.desc("place")])
    places = sorted((row[1] for row in rows), reverse=True)
    assert values(numbered_df, "number", "place") == list(enumerate(places, 1))


def test_as_of_join_matches_latest_row_at_or_before_left_time(spark):
    right_rows = [
        ("a", at("09:00"), "early"),
        ("a", at("10:00"), "tied later"),
        ("a", at("10:00"), "tied first"),
        ("a", None, "untimed"),
        ("b", at("08:00"), "other key"),
    ]
    times = [
        at("08:59:59.999999"),
        at("09:59"),
        at("10:00"),
        at("2025-01-01 00:00"),
        None,
    ]
    joined_df = as_of_join(
        make_df(spark, [("a", time) for time in times], "key string, asked timestamp"),
        make_df(spark, right_rows, "key string, offered timestamp, name string"),
        keys=["key"],
        left_time="asked",
        right_time="offered",
    )
    assert values(joined_df, "asked", "name") == list(
        zip(times, [None, "early", "tied first", "tied first", None])
    )


def test_interval_join_matches_intervals_spanning_multiple_time_buckets(spark):
    start, end = at("05:00"), at("2024-03-04 05:00")
    epsilon = timedelta(microseconds=1)
    times = [start - epsilon, start, at("2024-03-02 17:00"), end, end + epsilon, None]
    joined_df = interval_join(
        make_df(spark, [("a", time) for time in times], "key string, moment timestamp"),
        make_df(
            spark, [("a", start, end)], "key string, opened timestamp, closed timestamp"
        ),
        keys=["key"],
        time="moment",
        start="opened",
        end="closed",
    )
    assert values(joined_df, "moment", "opened") == list(
        zip(times, [None, start, start, start, None, None])
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_pairs_are_unique_and_distributed_across_partitions(spark, keys):
    rows = [("hot" if place % 4 else f"k{place % 3}", place, 1) for place in range(120)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        pairs_df = joins.pairs_within(
            make_df(spark, rows, SCHEMA), keys, by="place", block_rows=8
        )
        actual = values(
            pairs_df, "a.place", F.col("b.place").alias("other"), F.spark_partition_id()
        )
    expected = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if not keys or a[0] == b[0]
    ]
    assert [pair[:2] for pair in actual] == expected
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )
