"""Absorbing Markov chains: the probability of reaching a goal with and without each state.

Let ``visits[a, b]`` be the expected number of visits to ``b`` on a walk from ``a`` (the fundamental
matrix). Removing state ``c`` subtracts the probability of hitting it,
``visits[start, c] / visits[c, c]``, times the probability of reaching the goal from there. Each
state therefore needs one column of ``visits``, which is one sparse linear system. Each task solves
these for a block of states, holding only the transitions and a few vectors, never a dense matrix.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import transition_probabilities
from footfall.runtime import materialize

MIN_STATES_PER_BLOCK = 64

_INITIAL_KRYLOV_DIM = 64
_MAX_RESTARTS = 8

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Step = Callable[[np.ndarray], np.ndarray]


def removal_probabilities(
    edges: DataFrame, start: str, goal: str, tolerance: float = 1e-13
) -> DataFrame:
    """Return the probability (``chance``) of reaching ``goal`` if entering ``removed`` ends a walk.

    ``edges`` (``source``, ``target``, ``weight``) are transition counts from finite paths that all
    begin at ``start``. The result has one row per non-absorbing state. ``start`` has no incoming
    edges, so its row holds the baseline probability with no state removed.
    """
    # Self-loops delay absorption but do not change the absorption probabilities.
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    transitions = materialize(transition_probabilities(non_loop_edges), "moves")
    num_states = transitions.select("source").distinct().count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(parallelism, 1 + num_states // MIN_STATES_PER_BLOCK)

    def solve_block(block_transitions: pa.Table) -> pa.Table:
        return _solve_block(block_transitions, num_blocks, start, goal, tolerance)

    return (
        transitions.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(solve_block, "removed string, chance double")
    )


def _solve_block(
    transitions: pa.Table, num_blocks: int, start: str, goal: str, tolerance: float
) -> pa.Table:
    states = transitions["source"].unique().sort()
    source = pc.index_in(transitions["source"], states).to_numpy().astype(np.intp)
    target = (
        pc.index_in(transitions["target"], states)
        .fill_null(len(states))
        .to_numpy()
        .astype(np.intp)
    )
    probs = transitions["share"].to_numpy()

    def step(values: np.ndarray) -> np.ndarray:
        return np.bincount(source, probs * np.append(values, 0.0)[target])

    solve = partial(_solve_gmres, step, tolerance=tolerance)
    goal_probs = solve(
        np.bincount(source, probs * pc.equal(transitions["target"], goal).to_numpy())
    )
    start_idx = pc.index(states, start).as_py()

    def probability_without(state: int) -> float:
        if state == start_idx:
            return goal_probs[start_idx]
        visits = solve(np.bincount([state], [1.0], len(states)))
        return (
            goal_probs[start_idx]
            - visits[start_idx] / visits[state] * goal_probs[state]
        )

    block_states = np.arange(transitions["block"][0].as_py(), len(states), num_blocks)
    removal_probs = np.clip(
        [probability_without(state) for state in block_states], 0, 1
    )
    return pa.table({"removed": states.take(block_states), "chance": removal_probs})


def _solve_gmres(step: Step, initial: np.ndarray, tolerance: float) -> np.ndarray:
    """Solve ``x = initial + step(x)`` with restarted GMRES (Saad and Schultz, 1986).

    Fixed-point iteration would need as many steps as the longest walks, which crawlers make very
    long. Each restart doubles the Krylov subspace dimension to avoid stalling on long cycles.
    """
    solution = np.zeros(len(initial))
    residual = initial
    for restart in range(_MAX_RESTARTS):
        if np.abs(residual).max() <= tolerance * max(solution.max(), 1):
            return solution
        krylov_dim = min(_INITIAL_KRYLOV_DIM * 2**restart, len(initial))
        solution += _gmres_correction(step, residual, krylov_dim, tolerance)
        residual = initial + step(solution) - solution
    raise ArithmeticError("the chances of a Markov chain did not settle")


def _gmres_correction(
    step: Step, residual: np.ndarray, max_dim: int, tolerance: float
) -> np.ndarray:
    """Solve ``x - step(x) = residual`` by least squares over up to ``max_dim`` Krylov vectors."""
    residual_norm = np.linalg.norm(residual)
    basis = np.empty((max_dim + 1, len(residual)))
    hessenberg = np.zeros((max_dim + 1, max_dim))
    # Left null vector of the Hessenberg matrix: the larger its norm, the smaller the residual.
    null_vector = np.ones(max_dim + 1)
    basis[0] = residual / residual_norm
    for k in range(1, max_dim + 1):
        vector = basis[k - 1] - step(basis[k - 1])
        for _ in range(2):
            projections = basis[:k] @ vector
            hessenberg[:k, k - 1] += projections
            vector -= projections @ basis[:k]
        hessenberg[k, k - 1] = vector_norm = np.linalg.norm(vector)
        dot_product = null_vector[:k] @ hessenberg[:k, k - 1]
        if residual_norm * vector_norm <= tolerance * abs(dot_product):
            break
        basis[k], null_vector[k] = vector / vector_norm, -dot_product / vector_norm
    weights = np.linalg.lstsq(
        hessenberg[: k + 1, :k], residual_norm * np.eye(k + 1)[0]
    )[0]
    return weights @ basis[:k]
