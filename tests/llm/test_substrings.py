"""Tests that substring deduplication removes exactly the same bytes as a brute-force sliding-window scan."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import suffix_arrays
from footfall.llm.substrings import deduplicate_substrings
from footfall.runtime import session_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import sort_rows, collect_dicts

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 6, b"a" * 13])
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_remove_repeats(docs_df, **options) -> list[tuple]:
    return sort_rows(
        (row["doc_id"], [tuple(span.values()) for span in row["removed"]], row["kept"])
        for row in collect_dicts(deduplicate_substrings(docs_df, **options))
    )


def run_brute_force(texts: dict, window: int) -> list[tuple]:
    return [
        (doc_id, *result)
        for doc_id, result in brute_force.remove_repeated_spans(texts, window).items()
    ]


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_BYTES_STRATEGY.map(b"".join), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data, depth)
    window_starts = range(len(text) - depth + 1)
    assert sorted(suffix_array) == list(range(len(text)))
    assert [i for i in suffix_array if i in window_starts] == sorted(
        window_starts, key=lambda i: text[i:][:depth]
    )

    suffixes = [text[i:][:depth] for i in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_array, depth).tolist()
        == expected_lcp
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(REPETITIVE_BYTES_STRATEGY.map(b"".join)), st.integers(8, 30))
def test_each_window_has_one_content_defined_anchor(texts, window):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    anchors, covered_windows = {}, []
    for ranges in suffix_arrays.find_anchored_ranges(data, offsets, window):
        for doc_index, first, last, anchor, _ in zip(*ranges):
            for start in range(first, last + 1):
                assert (
                    anchors.setdefault(texts[doc_index][start : start + window], anchor)
                    == anchor
                )
                covered_windows.append((doc_index, start))
    starts_by_doc = [range(len(text) - window + 1) for text in texts]
    assert covered_windows == [
        (doc_index, start)
        for doc_index, starts in enumerate(starts_by_doc)
        for start in starts
    ]


def test_duplicate_span_boundaries(spark):
    texts = {
        1: "0123456789",
        2: "[012345678]",
        3: "<0123456789>",
        4: "abcde",
        5: "fghij",
        6: "abcdefghij",
        7: "z" * 11,
        8: "0123456789abcdefghij",
    }
    assert run_remove_repeats(make_documents(spark, texts), window=10) == [
        (1, [], b"0123456789"),
        (2, [], b"[012345678]"),
        (3, [(1, 11)], b"<>"),
        *[(doc_id, [], texts[doc_id].encode()) for doc_id in (4, 5, 6)],
        (7, [(1, 11)], b"z"),
        (8, [(0, 20)], b""),
    ]


@pytest.mark.parametrize(("window", "shard_bytes"), [(100, 1500), (12, 400)])
def test_finds_frequent_passage_and_near_duplicates_across_shards(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    passage = generate_text(0, 40, "cc")
    texts = []
    for seed in range(120):
        text = rng.choice(texts) if seed % 5 == 4 else generate_text(seed, 50)
        insert_pos = rng.randrange(len(text))
        texts.append(
            text[:insert_pos] + (passage if seed % 3 == 0 else "\0") + text[insert_pos:]
        )
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = run_remove_repeats(
            make_documents(spark, texts_by_id), window=window, shard_bytes=shard_bytes
        )
    assert actual == run_brute_force(texts_by_id, window)


def test_edge_case_rows_match_brute_force(spark):
    sorted_docs = sort_rows({(doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS})
    expected = brute_force.remove_repeated_spans(
        dict(enumerate(text for _, text in sorted_docs)), 100
    )
    assert run_remove_repeats(make_edge_case_documents(spark)) == sort_rows(
        (doc_id, *expected[sorted_docs.index((doc_id, text))])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_handles_empty_input_and_rejects_window_below_minimum(spark):
    assert run_remove_repeats(make_documents(spark, [])) == []
    with pytest.raises(ValueError, match="window"):
        deduplicate_substrings(make_documents(spark, []), window=7)
