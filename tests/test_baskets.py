"""Tests that co-occurrence counts are exact regardless of the large-basket threshold."""

import random
from collections import Counter
from itertools import combinations, permutations
from unittest.mock import patch

import pytest

from footfall.operators.baskets import find_frequent_itemsets, top_cooccurring_items
from footfall.operators.joins import pairs_within
from tests.support.rows import make_df, sort_rows, values

ITEMS = [f"i{number:02d}" for number in range(24)]


@pytest.fixture
def baskets():
    """Return many small baskets, a few large ones, and one containing every item."""
    rng = random.Random(2)
    small = [rng.sample(ITEMS[:14], rng.randint(1, 4)) for _ in range(45)]
    large = [rng.sample(ITEMS, size) for size in (9, 12, 16)]
    bundles = [ITEMS[:3]] * 5 + [ITEMS[20:23]] * 3
    return [sorted(basket) for basket in [*small, *bundles, *large, ITEMS, ["alone"]]]


def make_basket_items_df(spark, baskets):
    rows = [
        (f"b{index}", item) for index, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket string, item string")


@pytest.mark.parametrize("large", [None, 0, 5, 20, 100])
def test_top_cooccurring_items_match_brute_force(spark, baskets, large):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in ITEMS:
        ranked = sorted(
            (-count, pair[1]) for pair, count in pair_counts.items() if pair[0] == item
        )
        expected += [
            (item, position, partner, -count)
            for position, (count, partner) in enumerate(ranked[:3], 1)
        ]
    result_df = top_cooccurring_items(
        make_basket_items_df(spark, baskets), count=3, large=large
    )
    assert values(result_df, "item", "position", "partner", "shared") == sort_rows(
        expected
    )


def test_skips_pair_enumeration_for_crawler_among_large_baskets(spark):
    rng = random.Random(7)
    all_items = [f"i{number:05d}" for number in range(20_000)]
    shopper_baskets = [rng.sample(all_items, 150) for _ in range(20)]
    with patch(
        "footfall.operators.baskets.pairs_within", wraps=pairs_within
    ) as pairs_spy:
        result_df = top_cooccurring_items(
            make_basket_items_df(spark, [all_items, *shopper_baskets]), count=1
        )
    assert pairs_spy.call_args.args[0].count() == 1
    shopper_items = {item for basket in shopper_baskets for item in basket}
    assert values(result_df.filter("shared > 1"), "item") == sort_rows(
        zip(shopper_items)
    )
    assert result_df.count() == len(all_items)


@pytest.mark.parametrize(("large", "min_baskets"), [(5, 3), (5, 5), (100, 4)])
def test_frequent_itemsets_match_brute_force(spark, baskets, large, min_baskets):
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    expected = [
        (list(items), count) for items, count in counts.items() if count >= min_baskets
    ]
    assert any(len(items) == 3 for items, _ in expected)
    assert values(
        find_frequent_itemsets(
            make_basket_items_df(spark, baskets), min_baskets, large=large
        )
    ) == sort_rows(expected)


def test_counts_are_exact_with_many_crawler_baskets(spark, baskets):
    rng = random.Random(3)
    catalog = [f"i{number:02d}" for number in range(60)]
    baskets += [sorted(rng.sample(catalog, 36)) for _ in range(70)]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 24]
    assert values(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 24)
    ) == sort_rows(expected)

    def get_top_partner(item):
        return min(
            (-counts[min(item, other), max(item, other)], other) for other in catalog
        )

    partners_df = top_cooccurring_items(
        make_basket_items_df(spark, baskets), count=1, large=32
    )
    assert values(partners_df, "item", -partners_df.shared, "partner") == [
        (i, *get_top_partner(i)) for i in catalog
    ]
