"""Tests that exact deduplication keeps the right rows regardless of the merge tree's shape."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import exact_copies
from footfall.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support.rows import make_df, sort_rows, values


def expected_results(rows) -> list[tuple]:
    """Return the expected result for each row, with its text as the last field."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    results = []
    for content, group in groups.items():
        group = sorted(sort_rows(group), key=lambda row: -len(row[1] or ""))
        for rank, (doc_id, text) in enumerate(group):
            digest = hashlib.sha256(content).digest()
            results.append((doc_id, group[0][0], len(group), rank == 0, digest, text))
    return sort_rows(results)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {1: "ab", 3: "a\tb", 2: "a b", None: "\nab", 4: "Ab", 5: "a\u00a0b"}
    duplicates = find_exact_duplicates(make_documents(spark, texts))
    assert values(duplicates, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (None, 2, 4, False),
    ]


@pytest.mark.parametrize(("fan_in", "run_rows"), [(2, 100), (3, 150), (8, 10**6)])
def test_number_of_merge_rounds_does_not_affect_groups(spark, fan_in, run_rows):
    rng = random.Random(2)
    contents = ["hot" if i % 3 == 0 else f"é{rng.randrange(400)}" for i in range(900)]
    texts = [content + " " * rng.randrange(3) for content in contents]
    duplicates = find_exact_duplicates(
        make_documents(spark, texts, partitions=7), fan_in, run_rows
    )
    assert values(duplicates) == [
        row[:-1] for row in expected_results(enumerate(texts))
    ]


def test_entries_with_colliding_digests_are_not_merged():
    run = np.ones(2, exact_copies._ENTRY_DTYPE)
    # Simulate a SHA-256 collision: the identities share a digest but differ in their suffix.
    run["identity"] = [b"d" * 32 + b"one witness.", b"d" * 32 + b"the other..."]
    assert exact_copies.merge_runs([run, run[:1]])["size"].tolist() == [2, 1]


def test_edge_case_rows_are_flagged_and_deduplicated(spark):
    docs = make_edge_case_documents(spark)
    expected = expected_results(EDGE_CASE_ROWS)
    assert values(find_exact_duplicates(docs)) == [row[:-1] for row in expected]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == sort_rows(
        (r[0], r[-1]) for r in expected if r[3]
    )


def test_tie_break_for_same_id_and_text_is_order_independent(spark):
    docs = make_df(spark, [(1, "same", "fr"), (1, "same", "de")], DOCUMENT_SCHEMA)
    for order in (F.asc("lang"), F.desc("lang")):
        assert values(drop_exact_duplicates(docs.orderBy(order)), "lang") == [("de",)]


def test_handles_empty_input(spark):
    assert values(find_exact_duplicates(make_documents(spark, []))) == []
