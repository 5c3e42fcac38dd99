"""Tests for text statistics and the quality rules learned from them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from footfall.llm.quality import (
    STATISTICS,
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import make_df, sort_rows, values

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS_SCHEMA = "doc_id long, quality int"

# Transformations used to generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace("a", "4"),
]


def test_statistics_match_hand_computed_values(spark):
    text = "a b c\n \n#é|\n \na b c\nA b c d\r"
    assert values(
        compute_text_statistics(make_documents(spark, [text])), *BASE_STAT_COLUMNS
    ) == [(11, 13, 2, 1, 6)]


def test_computes_statistics_and_applies_rules_to_edge_case_rows(spark):
    stats_df = compute_text_statistics(make_edge_case_documents(spark))
    assert values(stats_df, "doc_id", *BASE_STAT_COLUMNS) == sort_rows(
        (doc_id, *brute_force.statistics(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    labels_df = make_df(
        spark, [(100, 1), (100, 1), (100, 0), (101, None), (None, 0)], LABELS_SCHEMA
    )
    rules = learn_quality_rules(stats_df, labels_df)
    accepted_df = apply_quality_rules(stats_df, rules).filter("kept")
    assert rules == DecisionList()
    assert sum(values(accepted_df, "doc_id"), ()) == (
        -5,
        10,
        11,
        12,
        100,
        100,
        101,
        101,
        None,
    )


def test_base_rule_threshold_boundaries(spark):
    def make_text(num_words: int, num_repeats: int) -> str:
        return " ".join(
            ["again"] * num_repeats + [f"w{i}" for i in range(num_words - num_repeats)]
        )

    stats_df = compute_text_statistics(
        make_documents(spark, [make_text(49, 0), make_text(50, 25), make_text(50, 26)])
    )
    result_df = apply_quality_rules(stats_df, DecisionList())
    assert values(result_df, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
    ]


def test_learned_rules_generalise_to_held_out_documents(spark):
    labels = [int(i % 7 >= len(TEXT_CORRUPTIONS)) for i in range(280)]
    texts = [
        generate_text(i) if label else TEXT_CORRUPTIONS[i % 7](generate_text(i))
        for i, label in enumerate(labels)
    ]
    stats_df = compute_text_statistics(make_documents(spark, texts))
    rules = learn_quality_rules(
        stats_df, make_df(spark, list(enumerate(labels[:140])), LABELS_SCHEMA)
    )
    assert values(apply_quality_rules(stats_df, rules), "doc_id", "kept") == list(
        enumerate(labels)
    )


@pytest.mark.parametrize("max_examples", [600, 50_000])
def test_sampling_does_not_inflate_rule_precision(spark, max_examples):
    """Only low-quality texts have symbols. The other low-quality texts have digits, but most with digits are good."""
    bucket = F.col("doc_id") % 100
    signal_stats = {
        "n_symbols": (bucket == 0).cast("long") * 50,
        "n_digits": (bucket >= 94).cast("long") * 50,
    }
    default_stats = dict.fromkeys(STATISTICS, F.lit(1)) | {"n_words": F.lit(100)}
    stats_df = (
        spark.range(20_000).toDF("doc_id").withColumns(default_stats | signal_stats)
    )
    labels_df = stats_df.select(
        "doc_id", (~bucket.isin(0, 99)).cast("int").alias("quality")
    )
    (rule,) = learn_quality_rules(stats_df, labels_df, max_examples).rules
    assert [condition.feature for condition in rule.conditions] == ["symbols_per_word"]


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset():
        features = {name: rng.random(4000) for name in "abcd"}
        return features, (features["a"] > 0.6) & (features["b"] <= 0.3) | (
            features["c"] > 0.9
        )

    train_features, labels = generate_dataset()
    rules = learn_decision_list(
        train_features, labels ^ (rng.random(4000) < 0.03)
    ).rules
    test_features, labels = generate_dataset()
    matches = [
        np.all(
            [condition.holds(test_features) for condition in rule.conditions], axis=0
        )
        for rule in rules
    ]
    assert (np.any(matches, axis=0) == labels).mean() > 0.985
    assert len(rules) <= 6


def test_reports_first_matching_rule(spark):
    high_x = Condition("x", True, 2)
    low_y = Condition("y", False, 0.5)
    rules = DecisionList((Rule((high_x, low_y), 1, 1), Rule((high_x,), 1, 1)))
    df = make_df(spark, [(3, 0.5), (3, 0.6), (2, 0)], "x double, y double")
    result_df = df.withColumn(
        "rule", rules.first_match({name: df[name] for name in "xy"})
    )
    assert values(result_df) == [
        (2, 0, None),
        (3, 0.5, "x > 2 AND y <= 0.5"),
        (3, 0.6, "x > 2"),
    ]


def test_handles_empty_input(spark):
    stats_df = compute_text_statistics(make_documents(spark, []))
    rules = learn_quality_rules(stats_df, make_df(spark, [], LABELS_SCHEMA))
    assert values(apply_quality_rules(stats_df, rules)) == []
