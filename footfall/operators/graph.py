"""Iterative graph algorithms. Each pass is materialized to truncate lineage, which keeps plans
short and limits recomputation after an executor failure to the current pass."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns
from footfall.operators.windows import aggregate_over_group
from footfall.runtime import (
    CODEGEN_REUSE_CONF,
    cached,
    materialize,
    create_isolated_session,
)

STEPS_PER_PASS = 10
MAX_PASSES = 200
MOVES_PER_TASK = 250_000

# All steps in a pass have the same shape, so they are planned together and reuse generated code.
_ITERATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    **CODEGEN_REUSE_CONF,
}


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm fails to converge and has no reliable result."""


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find connected components of any diameter in undirected edges (``source``, ``target``).

    Returns ``node`` and ``component`` (the minimum node id), omitting the minimum node itself. This
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): paths shrink geometrically and the edge count never grows.
    """
    edges = materialize(
        input_edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("parent"),
        )
        .distinct(),
        "edges",
    )
    for _ in range(MAX_PASSES):
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    raise NotConvergedError("connected components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    endpoints = F.explode(F.create_map("node", F.lit(True), "parent", F.lit(False)))
    has_extra_edges = (F.bool_or("is_child") & (F.count("*") > 1)).alias("is_open")
    nodes = (
        edges.select(endpoints.alias("end", "is_child"))
        .groupBy("end")
        .agg(has_extra_edges)
    )
    return nodes.filter("is_open").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("node").alias("centre"), F.col("parent").alias("other")),
        F.struct(F.col("parent").alias("centre"), F.col("node").alias("other")),
    )
    stars = aggregate_over_group(
        edges.select(F.inline(both_directions)),
        "lowest",
        F.min,
        F.least("centre", "other"),
        keys=["centre"],
        spread_by="other",
    )
    return stars.filter(F.col("other") > F.col("centre")).select(
        F.col("other").alias("node"), F.col("lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and connect its other parents to that minimum."""
    stars = aggregate_over_group(
        edges, "lowest", F.min, F.col("parent"), keys=["node"], spread_by="parent"
    )
    is_min_parent = F.col("parent") == F.col("lowest")
    return stars.select(
        F.when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("lowest").alias("parent"),
    ).distinct()


def communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Detect communities in undirected ``edges`` (``source``, ``target``, ``weight``).

    Returns ``node`` and ``community``. In each label propagation pass, a node joins the
    neighbouring community where its edge weight most exceeds the expected weight, as in Barber and
    Clark, "Detecting network communities by propagating labels under constraints" (2009). A
    self-loop with half the node's maximum edge weight damps label oscillation. Iteration stops at
    the first pass that improves modularity by no more than ``tolerance``.
    """
    endpoints = F.explode(F.create_map("source", "target", "target", "source")).alias(
        "node", "other"
    )
    symmetric_edges = edges.filter(F.col("source") != F.col("target")).select(
        endpoints, "weight"
    )
    nodes = symmetric_edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), (F.max("weight") / 2).alias("own_weight")
    )
    adjacency = symmetric_edges.union(nodes.select("node", "node", "own_weight"))
    adjacency = materialize(adjacency.join(nodes.drop("own_weight"), "node"), "ties")

    labels = adjacency.filter(F.col("node") == F.col("other")).withColumnRenamed(
        "other", "community"
    )
    (total_degree,) = labels.agg(F.sum("degree")).first()
    modularity_cost = F.col("degree") * F.col("chance") - F.col("weight")
    previous_modularity = -math.inf
    for _ in range(MAX_PASSES):
        degree_shares = labels.groupBy("community").agg(
            (F.sum("degree") / total_degree).alias("chance")
        )
        next_labels = materialize(
            adjacency.join(
                labels.select(F.col("node").alias("other"), "community"), "other"
            )
            .groupBy("node", "degree", "community")
            .agg(
                *sum_columns("weight"),
                F.bool_or(F.col("node") == F.col("other")).alias("is_own"),
            )
            .join(degree_shares, "community")
            .groupBy("node", "degree")
            .agg(
                F.min_by("community", F.struct(modularity_cost, "community")).alias(
                    "community"
                ),
                F.sum(F.when(F.col("is_own"), -modularity_cost / total_degree)).alias(
                    "fit_so_far"
                ),
            ),
            "communities",
        )
        (modularity,) = next_labels.agg(coalesce_zero(F.sum("fit_so_far"))).first()
        if modularity - previous_modularity <= tolerance:
            return labels.select("node", "community")
        labels = next_labels
        previous_modularity = modularity
    raise NotConvergedError("communities")


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalize each edge's ``weight`` to a ``share`` of the outgoing weight of its ``source``."""
    with_out_weight = aggregate_over_group(
        edges, "leaving", F.sum, F.col("weight"), keys=["source"], spread_by="target"
    )
    return with_out_weight.select(
        "source", "target", (F.col("weight") / F.col("leaving")).alias("share")
    )


@contextmanager
def _cached_transitions(moves: DataFrame) -> Iterator[DataFrame]:
    """Cache the transitions in an isolated session, partitioned by ``source``, for iterative joins.

    Every shuffle in that session uses the same partition count, derived from the size of ``moves``.
    Masses are then co-partitioned with their outgoing transitions, which are shuffled only once.
    """
    session = create_isolated_session(moves.sparkSession, _ITERATION_CONF)
    transitions = materialize(moves, "moves", into=session)
    num_partitions = 1 + transitions.count() // MOVES_PER_TASK
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    with cached(transitions.repartition(num_partitions, "source")) as partitioned:
        yield partitioned


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over weighted ``edges``.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node,
    it teleports to a random node. Iteration stops once a pass moves at most ``tolerance`` of the
    mass. Teleport mass is computed per pass rather than per step, so each step is a single shuffle.
    """
    with _cached_transitions(
        transition_probabilities(edges).withColumn("share", F.col("share") * damping)
    ) as transitions:
        nodes = materialize(
            nodes.select("node"), "nodes", into=transitions.sparkSession
        )
        outgoing = transitions.select(
            F.col("source").alias("node"), F.col("share").alias("onward")
        )
        state = materialize(
            outgoing.union(nodes.select("node", F.lit(0.0)))
            .groupBy("node")
            .agg(
                *sum_columns("onward"),
                F.lit(1.0).alias("mass"),
                F.lit(0.0).alias("before"),
            ),
            "ranks",
        )
        for _ in range(MAX_PASSES):
            total_mass, teleport_mass, l1_delta = state.agg(
                F.sum("mass"),
                F.avg(F.col("mass") * (1 - F.col("onward"))),
                F.sum(F.abs(F.col("mass") - F.col("before"))),
            ).first()
            if total_mass is None or l1_delta <= tolerance * total_mass:
                scores = state.select(
                    "node", (F.col("mass") / F.lit(total_mass)).alias("score")
                )
                return materialize(scores, "scores", into=edges.sparkSession)
            state = materialize(
                _run_page_rank_pass(state, transitions, teleport_mass), "ranks"
            )
    raise NotConvergedError("page rank")


def _run_page_rank_pass(
    state: DataFrame, moves: DataFrame, teleport_mass: float
) -> DataFrame:
    """Run several PageRank steps, scaling mass so each node receives 1 per step from teleports.

    A node's mass is then 1 plus its ``inflow``, so the steps need only the transitions and no node
    list. They run as one query, so Spark shuffles the transitions once and reuses the exchange.
    """
    scaled_state = state.select(
        "node", "onward", (F.col("mass") / teleport_mass).alias("before")
    )
    mass = 1 + coalesce_zero("inflow")
    inflow = F.sum(mass * F.col("share")).alias("inflow")
    inflows = scaled_state.select(
        F.col("node").alias("source"), (F.col("before") - 1).alias("inflow")
    )
    for _ in range(STEPS_PER_PASS):
        contributions = moves.join(inflows.hint("shuffle_hash"), "source", "left")
        inflows = contributions.groupBy(F.col("target").alias("source")).agg(inflow)
    final_inflows = inflows.withColumnRenamed("source", "node").hint("shuffle_hash")
    return scaled_state.join(final_inflows, "node", "left").select(
        *scaled_state.columns, mass.alias("mass")
    )
