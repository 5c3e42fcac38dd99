"""Test iterative graph and Markov chain algorithms against single-machine reference solutions."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from footfall.operators import graph
from footfall.operators.markov import removal_probabilities
from footfall.plans.merchandising import campaign_removal_effect, product_rank
from tests.support import shop
from tests.support.rows import make_df, values

EDGES_SCHEMA = "source string, target string, weight long"


def get_edge_case_clicks_by_user():
    clicks_by_user = defaultdict(list)
    for user, event_type, product, url, time, _ in shop.generate_edge_case_tables()[
        "click_events"
    ]:
        if user is not None and time is not None:
            clicks_by_user[user].append((time, event_type, product, url))
    return clicks_by_user


def shares(weights, nodes):
    """Build the transition matrix from ``{(source, target): weight}``."""
    matrix = np.array([[float(weights.get((a, b), 0)) for b in nodes] for a in nodes])
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def compute_exact_ranks(weights, nodes):
    visits = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * shares(weights, nodes).T, [1] * len(nodes)
    )
    return dict(zip(nodes, visits / visits.sum()))


def compute_exact_conversion_probability(weights, removed_state):
    nodes = [
        "start",
        "won",
        *{node for pair in weights for node in pair} - {"start", "won"},
    ]
    matrix = shares(weights, nodes)
    if removed_state != "start":
        matrix[nodes.index(removed_state)] = 0
    return np.linalg.inv(np.eye(len(nodes)) - matrix)[0, 1]


def make_edges_df(spark, weights):
    return make_df(
        spark, [(*pair, weight) for pair, weight in weights.items()], EDGES_SCHEMA
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(400, 460)]
    edges_df = make_df(
        spark, [*pairwise(chain), *star, *star, (900, 900)], "source long, target long"
    )
    assert dict(values(graph.connected_components(edges_df))) == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(401, 460), 500], 400),
    }


def test_community_detection_separates_cliques_despite_bridge_and_hub(spark):
    cliques = ["abcde", "fghij", "klmno"]
    weights = {pair: 2 for clique in cliques for pair in combinations(clique, 2)}
    weights |= {
        ("e", "f"): 1,
        ("a", "a"): 9,
        **{("hub", node): 1 for node in "".join(cliques)},
    }
    community_by_node = dict(values(graph.communities(make_edges_df(spark, weights))))
    clique_labels = [{community_by_node[node] for node in clique} for clique in cliques]
    assert [len(labels) for labels in clique_labels] == [1, 1, 1] and len(
        set().union(*clique_labels)
    ) == 3


def test_community_detection_iterates_until_convergence(spark):
    # Edge weights increase along the chain, so the triangle's community gains one node per pass.
    chain_weights = {(f"n{i}", f"n{i + 1}"): 100 + i for i in range(8)}
    chain_weights |= {pair: 200 for pair in combinations(["n8", "p", "q"], 2)}
    clique_weights = {pair: 10**6 for pair in combinations("xyz", 2)}
    community_by_node = dict(
        values(
            graph.communities(
                make_edges_df(spark, chain_weights | clique_weights), tolerance=1e-9
            )
        )
    )
    assert len({community_by_node[f"n{i}"] for i in range(9)}) <= 2


def test_page_rank_handles_rank_sink_dangling_node_and_isolated_node(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MOVES_PER_TASK", 3)
    weights = {("a", "b"): 3, ("a", "end"): 1, ("b", "c"): 1, ("c", "b"): 2}
    nodes = ["a", "b", "c", "end", "loner"]
    ranks_df = graph.page_rank(
        make_df(spark, zip(nodes), "node string"), make_edges_df(spark, weights)
    )
    assert dict(values(ranks_df)) == pytest.approx(
        compute_exact_ranks(weights, nodes), abs=1e-9
    )


def test_page_rank_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_PASSES", 1)
    with pytest.raises(graph.NotConvergedError):
        graph.page_rank(
            make_df(spark, [("b",)], "node string"),
            make_edges_df(spark, {("a", "b"): 1}),
        )


def test_product_rank_on_edge_case_data(spark, odd_extract):
    weights, viewed_products = Counter(), set()
    for clicks in get_edge_case_clicks_by_user().values():
        views = {
            (time, product)
            for time, event_type, product, _ in clicks
            if event_type == "view"
        }
        views = sorted(view for view in views if view[1] is not None)
        viewed_products.update(product for _, product in views)
        for (source_time, source), (target_time, target) in pairwise(views):
            if (
                source != target
                and target_time.timestamp() // 1 - source_time.timestamp() // 1 <= 1800
            ):
                weights[source, target] += 1
    scores = dict(values(product_rank(spark, odd_extract)))
    assert scores == pytest.approx(
        compute_exact_ranks(weights, list(viewed_products)), abs=1e-9
    )


@pytest.mark.parametrize(
    "crawl",
    [
        [],
        [f"ring{step % 45}" for step in range(90_000)],
        [f"line{step}" for step in range(70)],
    ],
    ids=["no crawler", "round and round", "a long way"],
)
def test_removal_probabilities_match_exact_solution_regardless_of_path_length(
    spark, crawl
):
    paths = [
        ["a", "b", "won"],
        ["a", "a", "lost"],
        ["b", "a", "won"],
        ["c", "lost"],
        ["won"],
    ]
    paths.append([*crawl, "a", "lost"])
    weights = Counter(edge for path in paths for edge in pairwise(["start", *path]))
    probabilities_df = removal_probabilities(
        make_edges_df(spark, weights), "start", "won"
    )
    expected = {
        state: compute_exact_conversion_probability(weights, state)
        for state in {"start", *"abc", *crawl}
    }
    assert dict(values(probabilities_df)) == pytest.approx(expected, abs=1e-10)


def test_removal_probabilities_scale_to_five_thousand_campaigns(spark):
    rng = random.Random(1)
    campaigns = [f"c{i}" for i in range(5000)]
    hubs = campaigns[:40]
    absorbing_states = ["won", "lost"]
    paths = [
        [campaign, *rng.sample(hubs, 2), rng.choice(absorbing_states)]
        for campaign in campaigns
    ]
    weights = Counter(edge for path in paths for edge in pairwise(["start", *path]))
    probabilities = dict(
        values(removal_probabilities(make_edges_df(spark, weights), "start", "won"))
    )
    assert len(probabilities) == len(campaigns) + 1

    out_weights = Counter(state for path in paths for state in ["start", *path])
    for removed_state in ("c0", "c39", "c4999"):
        conversion_probs = Counter(won=1)
        for _ in range(80):
            prev_probs = conversion_probs
            conversion_probs = Counter(won=1)
            for (source, target), weight in weights.items():
                conversion_probs[source] += (
                    (source != removed_state)
                    * prev_probs[target]
                    * weight
                    / out_weights[source]
                )
        assert probabilities[removed_state] == pytest.approx(
            conversion_probs["start"], abs=1e-10
        )


def test_campaign_removal_effect_on_edge_case_data(spark, odd_extract):
    weights, user_counts = Counter(), Counter()
    for clicks in get_edge_case_clicks_by_user().values():
        converted_at = min(
            (time for time, event_type, _, _ in clicks if event_type == "purchase"),
            default=None,
        )
        touchpoints = sorted(
            (time, match[1])
            for time, _, _, url in clicks
            if (match := re.search("[?&]utm_campaign=([^&#]*)", url or "")) and match[1]
            if converted_at is None or time <= converted_at
        )
        path = [campaign for _, campaign in touchpoints]
        weights.update(pairwise(["start", *path, "won" if converted_at else "lost"]))
        user_counts.update(set(path))
    baseline = compute_exact_conversion_probability(weights, "start")
    assert values(campaign_removal_effect(spark, odd_extract)) == [
        (
            name,
            user_counts[name],
            pytest.approx(baseline),
            pytest.approx(compute_exact_conversion_probability(weights, name)),
        )
        for name in sorted(user_counts)
    ]


@pytest.mark.parametrize("plan", [product_rank, campaign_removal_effect])
def test_result_is_empty_without_clicks(spark, empty_extract, plan):
    assert plan(spark, empty_extract).isEmpty()
