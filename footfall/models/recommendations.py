"""Personalized product recommendations from click history.

Products that users first click consecutively are grouped into clusters (the ``theme`` column),
which are much more granular than catalog categories. Click probability is the user's affinity for
a cluster times the product's share of that cluster's audience. Only a user's first click on a
product counts, so a crawler has no more weight on any product than another user.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import communities
from footfall.operators.windows import (
    with_row_number,
    aggregate_preceding,
    top_per_group,
)
from footfall.runtime import materialize

# Pseudo-count of clicks that smooths a user's affinities towards store-wide popularity.
PRIOR_CLICKS = 12.0


@dataclass(frozen=True)
class TasteModel:
    """A recommender holding user-product interactions (``seen``) and clustered ``products``.

    ``rank`` orders all products by ``audience`` (distinct users). ``shelf`` is a row number ordered
    by cluster and then rank, so a cluster's most popular products form a contiguous range.
    """

    seen: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, clicks: DataFrame, catalog: DataFrame) -> "TasteModel":
        """Fit the model to clicks on products in the catalog."""
        interactions = materialize(
            clicks.groupBy("user_id", "product_id")
            .agg(F.min("event_time").alias("found_at"))
            .join(catalog, "product_id", "left_semi"),
            "seen",
        )
        product_stats = materialize(
            interactions.groupBy("product_id")
            .agg(F.count("*").alias("audience"))
            .join(_themes(interactions), "product_id", "left")
            .withColumn("theme", F.coalesce("theme", "product_id")),
            "audiences",
        )
        ranked = with_row_number(
            product_stats, "rank", [F.desc("audience"), "product_id"]
        )
        indexed = with_row_number(ranked, "shelf", ["theme", "rank"])
        return cls(interactions, materialize(indexed, "products"))

    def recommend(self, top_k: int = 10) -> DataFrame:
        """Return each user's ``top_k`` unseen products, with ``position`` and ``score``.

        Within a cluster, scores increase with popularity, so the best products are among the most
        popular in a cluster the user has clicked, or store-wide. Taking ``top_k`` plus the number
        already seen from each ranking is guaranteed to include them, and keeps the candidate count
        linear in the number of clicks.
        """
        cluster_stats = self.products.groupBy("theme").agg(
            F.min("shelf").alias("first"),
            F.max("shelf").alias("last"),
            F.sum("audience").alias("theme_audience"),
        )
        end_index = F.col("first") + F.col("count") + (top_k - 1)
        affinity_candidates = (
            self.seen.join(self.products, "product_id")
            .groupBy("user_id", "theme")
            .count()
            .join(cluster_stats, "theme")
            .select(
                "user_id",
                (F.col("count") / F.col("theme_audience")).alias("interest"),
                _explode_range(F.col("first"), F.least("last", end_index)).alias(
                    "shelf"
                ),
            )
            .join(self.products, "shelf")
        )
        prior = PRIOR_CLICKS / self.products.select(F.sum("audience")).scalar()
        popular_candidates = self._most_popular(top_k).withColumn(
            "interest", F.lit(0.0)
        )
        candidates = (
            affinity_candidates.unionByName(popular_candidates)
            .groupBy("user_id", "product_id")
            .agg(F.max((F.col("interest") + prior) * F.col("audience")).alias("score"))
        )
        return self._best_unseen(candidates, top_k)

    def recommend_popular(self, top_k: int = 10) -> DataFrame:
        """Return each user's ``top_k`` most popular unseen products, as a baseline."""
        candidates = self._most_popular(top_k).withColumn(
            "score", F.col("audience").cast("double")
        )
        return self._best_unseen(candidates, top_k)

    def hit_rates(
        self, recommendations: DataFrame, holdout_clicks: DataFrame, top_k: int = 10
    ) -> DataFrame:
        """Return one row with the hit rates of the recommendations and the popularity baseline.

        ``test_users`` counts known users who click a known, previously unseen product in the
        holdout set. A hit is a test user who clicks a product recommended to them.
        """
        join_keys = ["user_id", "product_id"]
        new_interactions = (
            holdout_clicks.select(*join_keys)
            .distinct()
            .join(self.products, "product_id", "left_semi")
            .join(self.seen.select("user_id").distinct(), "user_id", "left_semi")
            .join(self.seen, join_keys, "left_anti")
        )
        baseline = self.recommend_popular(top_k)
        return (
            new_interactions.join(
                recommendations.select(*join_keys, F.lit(1).alias("hit")),
                join_keys,
                "left",
            )
            .join(
                baseline.select(*join_keys, F.lit(1).alias("baseline_hit")),
                join_keys,
                "left",
            )
            .groupBy("user_id")
            .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
            .agg(
                F.count("*").alias("test_users"),
                F.try_divide(F.count("hit"), F.count("*")).alias("hit_rate"),
                F.try_divide(F.count("baseline_hit"), F.count("*")).alias(
                    "baseline_hit_rate"
                ),
            )
        )

    def _most_popular(self, top_k: int) -> DataFrame:
        return (
            self.seen.groupBy("user_id")
            .count()
            .select(
                "user_id",
                _explode_range(F.lit(1), F.col("count") + top_k).alias("rank"),
            )
            .join(self.products, "rank")
        )

    def _best_unseen(self, candidates: DataFrame, top_k: int) -> DataFrame:
        unseen = candidates.join(self.seen, ["user_id", "product_id"], "left_anti")
        top_products = top_per_group(
            unseen, ["user_id"], [F.desc("score"), "product_id"], top_k
        )
        return top_products.select("user_id", "position", "product_id", "score")


def _themes(interactions: DataFrame) -> DataFrame:
    """Cluster products, linking only a user's consecutive interactions to bound the edge count."""
    order_cols = ["found_at", "product_id"]
    with_previous = aggregate_preceding(
        interactions,
        "before",
        F.max,
        F.struct(*order_cols),
        keys=["user_id"],
        order=order_cols,
    )
    edges = with_previous.groupBy("before.product_id", "product_id").count()
    clusters = communities(
        materialize(edges.toDF("source", "target", "weight"), "links")
    )
    return clusters.toDF("product_id", "theme")


def _explode_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("long"), end))
