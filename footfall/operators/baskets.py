"""Exact co-occurrence counts over baskets, some of which may contain most of the catalog.

Input is one row per distinct ``basket`` and ``item``. Combinations are enumerated only for baskets
up to a size threshold. Larger baskets are still counted exactly, but without full enumeration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns
from footfall.operators.joins import pairs_within
from footfall.operators.windows import (
    with_row_number,
    aggregate_over_group,
    top_per_group,
)
from footfall.runtime import materialize

# Sizes above which the large-basket algorithms are used. They affect performance, not results.
PAIR_BASKET_SIZE_THRESHOLDS = (32, 64, 128, 256, 512, 1024, 2048)
ITEMSET_BASKET_SIZE_THRESHOLD = 32


def top_cooccurring_items(
    basket_items: DataFrame, count: int, large: int | None = None
) -> DataFrame:
    """Find the ``count`` other items that co-occur most often with each ``item``.

    Returns ``item``, ``partner``, ``shared`` and ``position``. Ties go to the lowest partner id.
    """
    with_sizes = _with_basket_sizes(basket_items)
    if large is None:
        large = _choose_size_threshold(with_sizes)
    pair_counts = _pair_counts(with_sizes.filter(F.col("size") <= large))
    large_basket_items = with_sizes.filter(F.col("size") > large)
    if not large_basket_items.isEmpty():
        pair_counts = _add_large_baskets(pair_counts, large_basket_items, count)
    return top_per_group(pair_counts, ["item"], [F.desc("shared"), "partner"], count)


def _choose_size_threshold(with_sizes: DataFrame) -> int:
    """Choose the large-basket size threshold that minimizes the estimated number of pairs.

    Each extra large basket can double the item equivalence classes in all the others. So it is
    cheaper to enumerate a few heavy users' pairs if that leaves a crawler as the only large basket.
    """
    size_bucket = F.pow(2, F.ceil(F.log2("size")))
    baskets_by_size = dict(
        with_sizes.groupBy(size_bucket).agg(F.sum(1 / F.col("size"))).collect()
    )

    def estimate_pair_count(threshold: int) -> float:
        small_baskets = {
            size: num_baskets
            for size, num_baskets in baskets_by_size.items()
            if size <= threshold
        }
        max_classes = 2 ** min(
            sum(baskets_by_size.values()) - sum(small_baskets.values()), 64
        )
        return sum(
            num_baskets
            * (size**2 / 2 if size in small_baskets else min(size, max_classes) ** 2)
            for size, num_baskets in baskets_by_size.items()
        )

    return min(PAIR_BASKET_SIZE_THRESHOLDS, key=estimate_pair_count)


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    with_sizes = aggregate_over_group(
        basket_items, "size", F.sum, F.lit(1), keys=["basket"], spread_by="item"
    )
    return materialize(with_sizes, "baskets")


def _pair_counts(basket_items: DataFrame) -> DataFrame:
    """Count each unordered item pair in small baskets once, then emit it in both directions."""
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    both_directions = F.create_map("first", "second", "second", "first")
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", F.posexplode("items").alias("index", "first"))
        .select("first", F.explode(later_items).alias("second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("shared"))
        .select(F.explode(both_directions).alias("item", "partner"), "shared")
    )


def _add_large_baskets(
    pair_counts: DataFrame, basket_items: DataFrame, count: int
) -> DataFrame:
    """Add large-basket counts to ``pair_counts`` for all pairs that could be in the top ``count``.

    Items in exactly the same large baskets form an equivalence class (``kind``), and overlaps are
    counted between classes: a crawler that bought everything adds one class rather than a quadratic
    number of pairs. A partner with no small-basket support can qualify only by ranking at the top
    on overlap alone, and within a class only the lowest ids can. Each stage keeps ``count + 1``
    rows because self-pairs are dropped afterwards.
    """
    fingerprint = [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2)]
    item_classes = materialize(
        basket_items.groupBy("item").agg(F.array(*fingerprint).alias("kind")), "kinds"
    )
    partner_renames = {"item": "partner", "kind": "partner_kind"}
    lowest_ids = top_per_group(item_classes, ["kind"], ["item"], count + 1)

    basket_classes = basket_items.join(
        lowest_ids.filter(F.col("position") == 1), "item"
    ).select("basket", "kind")
    overlaps = materialize(_count_basket_overlaps(basket_classes), "overlaps")
    candidate_partners = overlaps.join(
        lowest_ids.withColumnsRenamed(partner_renames), "partner_kind"
    )
    candidate_pairs = (
        item_classes.join(
            top_per_group(
                candidate_partners, ["kind"], [F.desc("overlap"), "partner"], count + 1
            ),
            "kind",
        )
        .filter(F.col("item") != F.col("partner"))
        .select("item", "partner", F.lit(0).alias("shared"))
    )
    return (
        pair_counts.unionByName(candidate_pairs)
        .groupBy("item", "partner")
        .agg(*sum_columns("shared"))
        .join(item_classes, "item", "left")
        .join(item_classes.withColumnsRenamed(partner_renames), "partner", "left")
        .join(overlaps, ["kind", "partner_kind"], "left")
        .select(
            "item",
            "partner",
            (F.col("shared") + coalesce_zero("overlap")).alias("shared"),
        )
    )


def _count_basket_overlaps(basket_classes: DataFrame) -> DataFrame:
    """Count the baskets shared by each ``kind`` and ``partner_kind``, including self-pairs.

    Basket membership is packed into 64-bit bitmaps, so a single pair of rows covers up to 64
    baskets.
    """
    basket_indices = with_row_number(
        basket_classes.select("basket").distinct(), "number", ["basket"]
    )
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int")
    )
    bitmaps = materialize(
        basket_classes.join(basket_indices, "basket")
        .groupBy(F.floor(F.col("number") / 64).alias("word"), "kind")
        .agg(F.bit_or(bitmask).alias("bits")),
        "words",
    )
    both_directions = F.explode(F.create_map("a.kind", "b.kind", "b.kind", "a.kind"))
    shared_bits = F.col("a.bits").bitwiseAND(F.col("b.bits"))
    return (
        bitmaps.select("kind", F.col("kind").alias("partner_kind"), "bits")
        .union(
            pairs_within(bitmaps, ["word"], by="kind").select(
                both_directions, shared_bits
            )
        )
        .filter(F.col("bits") != 0)
        .groupBy("kind", "partner_kind")
        .agg(F.sum(F.bit_count("bits")).alias("overlap"))
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_items: int = 3,
    large: int = ITEMSET_BASKET_SIZE_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_items`` items that occur in at least ``min_support`` baskets.

    Returns the sorted ``items`` and the number of ``baskets``. As in Apriori, only frequent
    itemsets are extended, one item at a time. ``basket_items`` is scanned twice.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support),
        "items",
    )
    basket_items = _with_basket_sizes(
        basket_items.join(frequent_items, "item", "left_semi")
    )
    occurrences = basket_items.select(
        "basket",
        (F.col("size") > large).alias("is_large"),
        F.array("item").alias("items"),
    )
    levels = [_filter_by_support(occurrences, min_support)]
    for _ in range(1, max_items):
        occurrences = materialize(
            _extend_itemsets(occurrences, levels[-1], basket_items, min_support), "sets"
        )
        levels.append(_filter_by_support(occurrences, min_support))
    return reduce(DataFrame.union, levels[1:]).select("items", "baskets")


def _filter_by_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    support_counts = occurrences.groupBy("items").agg(
        F.count("*").alias("baskets"), F.count_if("is_large").alias("large_baskets")
    )
    return materialize(
        support_counts.filter(F.col("baskets") >= min_support), "frequent"
    )


def _extend_itemsets(
    occurrences: DataFrame,
    frequent_itemsets: DataFrame,
    basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Merge each pair of frequent itemsets in a basket that differ only in their last item.

    Small baskets enumerate all such candidates. Large baskets use a tiled self-join, restricted to
    itemsets that reach ``min_support`` in large baskets alone. Any other frequent candidate also
    occurs in a small basket, so it is generated there and only looked up in the large baskets. A
    candidate is pruned unless its suffix (all items but the first) is also frequent.
    """
    itemsets = occurrences.join(frequent_itemsets, "items").select(
        "basket",
        "is_large",
        "large_baskets",
        F.slice("items", 1, F.size("items") - 1).alias("stem"),
        F.element_at("items", -1).alias("item"),
    )
    small = itemsets.filter(~F.col("is_large"))
    large = itemsets.filter("is_large")
    partners = small.select("basket", "stem", "item", "large_baskets")
    small_candidates = (
        small.join(
            partners.toDF("basket", "stem", "partner", "its_large"), ["basket", "stem"]
        )
        .filter(F.col("item") < F.col("partner"))
        .withColumn("large_baskets", F.least("large_baskets", "its_large"))
    )
    frequent_in_large = large.filter(F.col("large_baskets") >= min_support)
    large_candidates = pairs_within(
        frequent_in_large, ["basket", "stem"], by="item"
    ).select("a.*", F.col("b.item").alias("partner"))
    lookup_candidates = (
        small_candidates.filter(F.col("large_baskets").between(1, min_support - 1))
        .groupBy("stem", "item", "partner", "large_baskets")
        .count()
        .filter(F.col("count") + F.col("large_baskets") >= min_support)
    )
    basket_partners = basket_items.select("basket", F.col("item").alias("partner"))
    lookups = large.join(lookup_candidates, ["stem", "item"])
    lookup_matches = lookups.join(basket_partners, ["basket", "partner"], "left_semi")

    items = F.concat("stem", F.array("item", "partner")).alias("items")
    candidate_dfs = [
        df.select("basket", "is_large", items)
        for df in (small_candidates, large_candidates, lookup_matches)
    ]
    frequent_suffixes = frequent_itemsets.select(F.col("items").alias("tail"))
    suffix_matches = F.slice("items", 2, F.size("items")) == F.col("tail")
    return reduce(DataFrame.union, candidate_dfs).join(
        frequent_suffixes, suffix_matches, "left_semi"
    )
