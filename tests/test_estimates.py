"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from footfall.marts.estimates import daily_user_sketches, unique_users
from footfall.plans import estimates
from footfall.plans import statements as sql
from tests.support.rows import catalog, make_click, clicks, values
from tests.support.sql import run_query


@pytest.fixture(params=["odd_extract", "large_extract", "empty_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def test_unique_users(spark, extract):
    exact = run_query(
        extract,
        f"""
        WITH {sql.CLICKS}
        SELECT grain,
               CAST(date_trunc(nullif(grain, 'all'), {sql.day("event_time")}) AS DATE),
               coalesce(category, 'unknown'), count(DISTINCT user_id)
        FROM clicks LEFT JOIN products USING (product_id),
             unnest(['day', 'week', 'month', 'all']) AS grains (grain)
        GROUP BY ALL
        """,
    )
    estimated = {
        row[:3]: row[3] for row in values(estimates.approx_unique_users(spark, extract))
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1) for row in exact
    }


def test_merged_sketches_count_each_user_once(spark):
    batches = [
        clicks(spark, make_click("a", "10:00"), make_click(user, "11:00"))
        for user in ("", "b")
    ]
    first_df, second_df = (
        daily_user_sketches(batch_df, catalog(spark)) for batch_df in batches
    )
    assert values(unique_users(first_df.union(second_df)), "users") == [(3,)] * 4


def test_audience_overlap(spark, extract):
    audiences = defaultdict(set)
    query = f"WITH {sql.CLICKS} SELECT {sql.CAMPAIGN} AS c, user_id FROM clicks WHERE c NOT NULL"
    for campaign, user in run_query(extract, query):
        audiences[campaign].add(user)

    overlaps = values(estimates.approx_audience_overlap(spark, extract))
    assert [row[:2] for row in overlaps] == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in overlaps:
        exact_union = len(audiences[a] | audiences[b])
        exact_overlap = len(audiences[a] & audiences[b])
        assert 0 <= approx_overlap <= approx_union
        assert (approx_union, approx_overlap) == pytest.approx(
            (exact_union, exact_overlap), abs=max(2, 0.05 * exact_union)
        )


def test_session_quantiles(spark, extract):
    exact = run_query(
        extract,
        f"""
        SELECT category, metric, list(value ORDER BY value)
        FROM (
            SELECT coalesce(category, 'unknown') AS category,
                   CAST({sql.epoch_seconds("session_end")} - {sql.epoch_seconds("session_start")} AS DOUBLE)
                       AS seconds,
                   CAST(event_count AS DOUBLE) AS events, CAST(revenue AS DOUBLE) AS revenue
            FROM legacy_sessions
        ) UNPIVOT (value FOR metric IN (seconds, events, revenue))
        WHERE value >= 0 GROUP BY ALL
        """,
    )
    values_by_group = {row[:2]: row[2] for row in exact}
    quantiles = values(estimates.approx_session_quantiles(spark, extract))
    assert [row[:3] for row in quantiles] == [
        (*group, percentile)
        for group in sorted(values_by_group)
        for percentile in (50, 90, 99)
    ]
    for category, metric, percentile, count, estimate in quantiles:
        sorted_values = values_by_group[category, metric]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_heavy_hitters(spark, extract):
    counts = run_query(
        extract,
        """
        SELECT field, value, count(*), sum(count(*)) OVER (PARTITION BY field)
        FROM click_events UNPIVOT (value FOR field IN (user_id, product_id, url))
        GROUP BY field, value
        """,
    )
    exact = {row[:2]: row[2:] for row in counts}
    reported = {
        row[:2]: row[2:]
        for row in values(estimates.approx_heavy_hitters(spark, extract))
    }
    assert set(reported) >= {
        key for key, (count, total) in exact.items() if count * 200 >= total
    }
    for key, (estimate, reported_total) in reported.items():
        count, total = exact[key]
        assert reported_total == total
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
