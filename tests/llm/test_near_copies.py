"""Tests that near-duplicate detection finds the same components as an all-pairs comparison."""

import math
import random

import numpy as np
import pytest

from footfall.llm.minhash import MinHash, SequentialTest, Sketcher
from footfall.llm.near_copies import find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import sort_rows, values


def make_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def assert_matches_brute_force(spark, texts: list, **options) -> dict[int, int]:
    groups = brute_force.components(dict(enumerate(texts)))
    assert values(find_near_duplicates(make_documents(spark, texts), **options)) == [
        (
            doc_id,
            len(brute_force.shingles(text)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]
    return groups


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    at_threshold = [make_words("a", 0, 104), make_words("a", 0, 79)]
    below_threshold = [make_words("b", 0, 104), make_words("b", 0, 78)]
    chain = [make_words("c", start, start + 104) for start in range(0, 120, 12)]
    short_texts = ["One two", "one\tTWO ", "two one", "É", "é", "", " "]
    groups = assert_matches_brute_force(
        spark, [*at_threshold, *below_threshold, *chain, *short_texts]
    )
    assert list(groups.values()) == [0, 0, 2, 3, *[4] * 10, 14, 14, 16, 17, 18, 19, 20]


def test_finds_matches_in_buckets_with_dissimilar_pivot(spark):
    # The near-duplicates share only the passage, so each bucket's pivot is a non-match containing it.
    passage = make_words("p", 0, 104)
    non_duplicates = [f"{passage} {make_words(f's{i}-', 0, 40)}" for i in range(60)]
    near_duplicates = [f"{passage} {make_words(f't{i}-', 0, 16)}" for i in range(12)]
    groups = assert_matches_brute_force(
        spark, non_duplicates + near_duplicates, tile_nodes=4
    )
    assert list(groups.values()) == [*range(60), *[60] * 12]


def test_handles_skewed_corpus_with_large_near_duplicate_group(spark):
    rng, texts = random.Random(4), []
    for seed in range(240):
        words = generate_text(0 if seed % 3 == 0 else seed % 50).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"edit{seed}"
        texts.append(" ".join(words))
    assert_matches_brute_force(spark, texts, tile_nodes=16)


def test_handles_edge_case_rows(spark):
    duplicate_id, original_id = 12, 11
    assert values(find_near_duplicates(make_edge_case_documents(spark))) == sort_rows(
        (
            doc_id,
            len(brute_force.shingles(text)),
            original_id if doc_id == duplicate_id else doc_id,
            doc_id != duplicate_id,
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert values(find_near_duplicates(make_documents(spark, []))) == []


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-5])
def test_false_negative_rate_at_threshold_is_bounded(miss_probability):
    minhash = MinHash(miss_probability=miss_probability)
    batch_pmf = [
        math.comb(32, matches) * 0.75**matches * 0.25 ** (32 - matches)
        for matches in range(33)
    ]
    survival_probs = np.ones(1)
    for min_matches in SequentialTest(minhash).least_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert (1 - survival_probs.sum()) + (
        1 - 0.75**5
    ) ** minhash.bands <= miss_probability


def test_signatures_estimate_similarity_and_dissimilar_pairs_are_pruned():
    sketcher = Sketcher(MinHash())
    sequential_test = SequentialTest(MinHash())
    pair_ids = np.arange(200)

    def build_profiles(num_words: int) -> np.ndarray:
        packed = (
            sketcher.profile(make_words(f"w{pair_id}-", 0, num_words).encode())
            for pair_id in pair_ids
        )
        return np.frombuffer(b"".join(packed), MinHash().profile_type).copy()

    original, at_threshold, below_threshold, dissimilar = map(
        build_profiles, (104, 79, 74, 44)
    )
    estimates = (original["signature"] == at_threshold["signature"]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01) and estimates.std() < 0.035
    assert len(
        sequential_test.survivors(original, at_threshold, pair_ids, pair_ids)[0]
    ) == len(pair_ids)
    assert (
        len(sequential_test.survivors(original, below_threshold, pair_ids, pair_ids)[0])
        == 0
    )
    dissimilar["parities"] = original["parities"]
    assert (
        len(sequential_test.survivors(original, dissimilar, pair_ids, pair_ids)[0]) == 0
    )
