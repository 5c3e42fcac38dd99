"""Quality filtering with interpretable rules learned from labelled text statistics."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import iter_values, to_batch
from footfall.llm.decision_lists import DecisionList, learn_decision_list
from footfall.llm.frames import Batches, balanced_sample, map_batches
from footfall.runtime import materialize

# Fixed rules: a text fails if it has too few words or too many of them in repeated n-grams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

PHRASE_WORDS = 3

# The characters that each of these statistics counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}

STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *COUNTED_CHARACTERS,
)

# Features available to the rules, as (numerator, denominator) pairs of statistics.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

_STATISTICS_SCHEMA = pa.schema([(name, pa.int64()) for name in ("doc_id", *STATISTICS)])


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` of each full ``text``, all 0 if null or empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only non-blank
    lines count, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words in any trigram that occurs more than once. Rows are processed independently, so null
    and duplicate ids pass through; other columns are ignored.
    """

    def measure_batches(batches: Batches) -> Batches:
        weights = _build_byte_weights()
        for doc_ids, texts in batches:
            rows = zip(doc_ids.to_pylist(), iter_values(texts))
            yield to_batch(
                [(doc_id, *_measure_text(text, weights)) for doc_id, text in rows],
                _STATISTICS_SCHEMA,
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        measure_batches,
        _STATISTICS_SCHEMA,
    )


def _build_byte_weights() -> np.ndarray:
    """Build a 0/1 matrix of the bytes counted by ``word_chars`` and ``COUNTED_CHARACTERS``."""
    byte_values = np.arange(256)
    is_word_char_start = (byte_values & 0xC0 != 0x80) & ~np.isin(
        byte_values, list(b" \t\n\v\f\r")
    )
    char_masks = [
        np.isin(byte_values, list(chars.encode()))
        for chars in COUNTED_CHARACTERS.values()
    ]
    return np.array([is_word_char_start, *char_masks], np.int64)


def _measure_text(text: bytes, byte_weights: np.ndarray) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = byte_weights @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *char_counts.tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(PHRASE_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(np.convolve(is_repeated, np.ones(PHRASE_WORDS, bool)).sum())


def feature_columns() -> dict[str, Column]:
    """Return a column expression for each of the ``FEATURES``. Division by zero gives 0."""
    return {
        name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
        for name, ratio in FEATURES.items()
    }


def fails_fixed_rules() -> Column:
    """Return a predicate for too short or too repetitive texts, regardless of learned rules."""
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> DecisionList:
    """Learn rules that detect texts labelled ``quality`` 0 among those passing the fixed rules.

    Trains on a class-balanced sample of at most ``max_examples`` labelled rows, but reweights rule
    precision to the class distribution of all labels. Null labels and ids are ignored, duplicate
    labels count once, and conflicting labels both count. Without enough examples of both classes,
    the decision list is empty and rejects nothing.
    """
    labelled = statistics.filter(~fails_fixed_rules()).join(
        labels.select("doc_id", (F.col("quality") == 0).alias("poor")).distinct(),
        "doc_id",
    )
    examples = labelled.withColumns(feature_columns()).select(
        "doc_id", "poor", *FEATURES
    )
    examples = materialize(examples.dropna().distinct(), "examples")
    sample = balanced_sample(examples, "poor", max_examples, seed).toArrow()
    features = {name: sample[name].to_numpy() for name in FEATURES}
    is_poor = sample["poor"].to_numpy()
    if is_poor.all() or not is_poor.any():
        return DecisionList()
    poor_count, good_count = examples.agg(
        F.count_if("poor"), F.count_if(~F.col("poor"))
    ).first()
    negative_weight = float(
        good_count / (~is_poor).sum() / (poor_count / is_poor.sum())
    )
    return learn_decision_list(
        features, is_poor, seed=seed, negative_weight=negative_weight
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` (fixed rules), ``rule`` (first learned rule to reject) and ``kept``.

    A value equal to a threshold does not count as exceeding it.
    """
    evaluated = statistics.withColumns(
        {
            "base_failed": fails_fixed_rules(),
            "rule": rules.first_match(feature_columns()),
        }
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
