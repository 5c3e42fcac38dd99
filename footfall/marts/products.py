"""Product marts: best sellers, co-purchases, frequent itemsets and PageRank centrality."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns
from footfall.functions.clicks import (
    ADD_TO_CART,
    PURCHASE,
    VIEW,
    event_counts,
    is_event,
    coalesce_unknown,
)
from footfall.functions.time import whole_seconds_between
from footfall.operators.baskets import find_frequent_itemsets, top_cooccurring_items
from footfall.operators.graph import page_rank
from footfall.operators.sessions import GAP_MINUTES, SessionRule, session_id
from footfall.operators.windows import aggregate_preceding, top_per_group
from footfall.runtime import materialize
from footfall.schemas import TOTAL


def top_products(clicks: DataFrame, catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` catalog products by purchase revenue in each category."""
    buyer = F.when(is_event(PURCHASE), F.col("user_id")).alias("buyer")
    count_columns = ["views", "carts", "purchases"]
    product_sales = (
        clicks.groupBy("product_id", buyer)
        .agg(*event_counts())
        .groupBy("product_id")
        .agg(*sum_columns(*count_columns), F.count("buyer").alias("buyers"))
        .filter(F.col("purchases") > 0)
        .join(catalog, "product_id")
        .withColumn("category", coalesce_unknown("category"))
        .withColumn(
            "revenue", coalesce_zero(F.col("purchases") * F.col("price")).cast(TOTAL)
        )
    )
    ranked = top_per_group(
        product_sales, ["category"], [F.desc("revenue"), "product_id"], count
    )
    return ranked.select(
        "category", "position", "product_id", *count_columns, "buyers", "revenue"
    )


def bought_together(clicks: DataFrame, count: int = 5) -> DataFrame:
    """For each product, return the ``count`` other products most often bought by the same users.

    ``lift`` is the ratio of observed shared buyers to the number expected under independence.
    """
    basket_items = materialize(
        _filter_product_events(clicks, PURCHASE)
        .select(F.col("user_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct(),
        "owned",
    )
    total_buyers = basket_items.select(
        F.count_distinct("basket").cast("double")
    ).scalar()
    buyer_counts = materialize(
        basket_items.groupBy("item").agg(F.count("*").alias("buyers")), "buyers"
    )
    lift_denominator = F.col("buyers").cast("double") * F.col("partner_buyers")
    return (
        top_cooccurring_items(basket_items, count)
        .join(buyer_counts, "item")
        .join(buyer_counts.toDF("partner", "partner_buyers"), "partner")
        .select(
            F.col("item").alias("product_id"),
            "position",
            F.col("partner").alias("other_product_id"),
            F.col("shared").alias("shared_buyers"),
            (F.col("shared") * total_buyers / lift_denominator).alias("lift"),
        )
    )


def frequent_product_sets(
    clicks: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 2000),
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Find product pairs and triples that are frequently carted or purchased in the same session.

    An itemset must occur in at least ``min_baskets`` sessions, and in at least the fraction
    ``min_support`` of all sessions that cart or purchase a product.
    """
    rule = SessionRule(gap_minutes)
    session_slots = rule.number(rule.slots(clicks)).select(
        "user_id", "slot", session_id()
    )
    basket_items = materialize(
        _filter_product_events(clicks, ADD_TO_CART, PURCHASE)
        .select("user_id", rule.slot(), "product_id")
        .distinct()
        .join(session_slots, ["user_id", "slot"])
        .select(F.col("session_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct(),
        "baskets",
    )
    basket_count = basket_items.select("basket").distinct().count()
    threshold = max(min_baskets, math.ceil(basket_count * min_support))
    return find_frequent_itemsets(basket_items, threshold, max_items=3).select(
        F.get("items", 0).alias("product_a"),
        F.get("items", 1).alias("product_b"),
        F.get("items", 2).alias("product_c"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def product_transitions(clicks: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Count how often (``weight``) users view product ``target`` right after product ``source``.

    ``source`` is null unless the previous view was of a different product and within the gap.
    """
    views = (
        _filter_product_events(clicks, VIEW)
        .select("user_id", "event_time", "product_id")
        .distinct()
    )
    with_previous = aggregate_preceding(
        views,
        "previous",
        F.max,
        F.struct("event_time", "product_id"),
        keys=["user_id"],
        order=["event_time", "product_id"],
    )
    is_transition = (F.col("previous.product_id") != F.col("product_id")) & (
        whole_seconds_between("previous.event_time", "event_time") <= gap_minutes * 60
    )
    return with_previous.groupBy(
        F.when(is_transition, F.col("previous.product_id")).alias("source"),
        F.col("product_id").alias("target"),
    ).agg(F.count("*").alias("weight"))


def product_rank(clicks: DataFrame) -> DataFrame:
    """Compute each viewed product's PageRank in the transition graph. Scores sum to 1."""
    transitions = materialize(product_transitions(clicks), "steps")
    nodes = transitions.select(F.col("target").alias("node"))
    ranks = page_rank(nodes, transitions.filter(F.col("source").isNotNull()))
    return ranks.withColumnRenamed("node", "product_id")


def _filter_product_events(clicks: DataFrame, *event_types: str) -> DataFrame:
    return clicks.filter(is_event(*event_types) & F.col("product_id").isNotNull())
