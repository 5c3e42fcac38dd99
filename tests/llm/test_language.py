"""Tests for language identification, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from footfall.llm import language
from footfall.llm.frames import balanced_sample
from footfall.llm.language import TrainingConfig, train_language_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import make_df, values

LABELLED = [
    (seed, generate_text(seed, 40, lang), lang)
    for lang in SYLLABLES
    for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_df(spark, LABELLED, DOCUMENT_SCHEMA))


def test_identifies_unseen_texts_case_insensitively(model):
    for lang in SYLLABLES:
        for seed in range(100, 130):
            label, score, rejected = model.verdict(
                generate_text(seed, 10, lang).upper()
            )
            assert label == lang and 0.9 < score <= 1 and not rejected


@pytest.mark.parametrize("text", ["日本語の文章です", "ελληνικά γράμματα εδώ"])
def test_rejects_unknown_script(model, text):
    label, score, rejected = model.verdict(text)
    assert label in SYLLABLES and score < model.threshold and rejected


def generate_unlabelled_language_text(seed: int, num_words: int) -> str:
    """Generate text in a language that differs from "aa" by one syllable."""
    return generate_text(seed, num_words).replace("ke", "wy")


@pytest.fixture(scope="module")
def many_labelled(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(300)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def wary_model(many_labelled):
    return train_language_model(many_labelled)


def test_rejects_unlabelled_language_despite_high_softmax_score(wary_model):
    for seed in range(1000, 1030):
        label, score, rejected = wary_model.verdict(
            generate_unlabelled_language_text(seed, 200)
        )
        assert label == "aa" and score > 0.9 and rejected


def test_accepts_known_language_with_foreign_quotations_or_names(wary_model):
    for seed in range(1000, 1030):
        assert not wary_model.verdict(
            generate_text(seed, 200) + generate_unlabelled_language_text(seed, 150)
        )[2]
        assert not wary_model.verdict(f"Xqzj {generate_text(seed, 20)} Wyxq")[2]
        assert not wary_model.verdict(generate_text(seed, 600).replace("\n", " Xqzj "))[
            2
        ]


def test_novelty_detection_is_disabled_when_false_alarm_rate_cannot_be_met(
    many_labelled, model
):
    permissive_model = train_language_model(
        many_labelled, TrainingConfig(false_alarm_rate=0)
    )
    assert not permissive_model.verdict(generate_unlabelled_language_text(1000, 200))[2]
    assert permissive_model.max_novelty == model.max_novelty == 1


def generate_large_vocabulary_text(
    seed: int, num_words: int = 200, vocab_size: int = 6000, alphabet_size: int = 24
) -> str:
    """Generate text in a synthetic language with more words than a few dozen texts can cover."""
    alphabet = [chr(0x4E00 + offset) for offset in range(alphabet_size)]
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join(random.Random(word_id).choices(alphabet, k=4)) for word_id in word_ids
    )


@pytest.mark.parametrize("edited_words", [0, 1], ids=["exact copies", "near copies"])
def test_accepts_clean_text_despite_heavily_duplicated_training_data(
    spark, edited_words
):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(1200)
    ]
    clean_texts = [generate_large_vocabulary_text(seed) for seed in range(70)]
    rows += [(0, text, "dd") for text in clean_texts[:40]]
    rows += [
        (
            0,
            f"{clean_texts[0]} {generate_large_vocabulary_text(seed, edited_words)}",
            "dd",
        )
        for seed in range(1820)
    ]
    model = train_language_model(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert {model.verdict(text)[::2] for text in clean_texts} == {("dd", False)}
    assert model.verdict(generate_unlabelled_language_text(2000, 200))[2]


def test_subwords_outside_training_sample_are_not_novel(spark):
    rows = [
        (seed, generate_large_vocabulary_text(seed, 20), "dd") for seed in range(100)
    ]
    model = train_language_model(
        make_df(spark, rows, DOCUMENT_SCHEMA), TrainingConfig(max_documents=10)
    )
    assert {model.measure(text)[2] for _, text, _ in rows} == {0}


def test_rare_language_with_large_vocabulary_has_own_novelty_threshold(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(500)
    ]
    rows += [(seed, generate_large_vocabulary_text(seed), "dd") for seed in range(9)]
    model = train_language_model(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert {
        model.verdict(generate_large_vocabulary_text(seed))[::2]
        for seed in range(100, 130)
    } == {("dd", False)}
    assert model.verdict(generate_unlabelled_language_text(2000, 200))[2]


def test_long_text_is_weighted_evenly_across_chunks(model, monkeypatch):
    text = generate_text(1, 10_000, "aa") + generate_text(1, 30_000, "bb")
    label, score, _ = model.verdict(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 1000)
    assert label == "bb" and model.verdict(text)[1] == pytest.approx(score, abs=1e-4)


def test_indistinguishable_labels_cause_low_scores_and_rejections(spark):
    ambiguous_rows = [
        (seed, generate_text(seed, 40), f"aa{seed % 2}") for seed in range(300)
    ]
    model = train_language_model(
        make_df(spark, ambiguous_rows + LABELLED[40:80], DOCUMENT_SCHEMA)
    )
    _, scores, rejections = zip(
        *(model.verdict(generate_text(seed)) for seed in range(1000, 1050))
    )
    assert np.mean(scores) < 0.7 and np.mean(rejections) > 0.9
    assert not model.verdict(generate_text(1000, lang="bb"))[2]


def test_accepts_clean_text_despite_mixed_language_and_mislabelled_training_data(spark):
    mixed_rows = [
        (seed, text + generate_text(0, 30) * (seed % 3 == 0), lang)
        for seed, text, lang in LABELLED
    ]
    mislabelled_rows = [(seed, generate_text(seed), "bb") for seed in range(500, 506)]
    model = train_language_model(
        make_df(spark, mixed_rows + mislabelled_rows, DOCUMENT_SCHEMA)
    )
    for lang in SYLLABLES:
        assert {
            model.verdict(generate_text(seed, 60, lang))[::2]
            for seed in range(100, 140)
        } == {(lang, False)}


def test_model_is_independent_of_order_partitioning_duplicates_and_ids(spark, model):
    reordered_rows = [(None, text, lang) for _, text, lang in LABELLED[::-1] * 2]
    retrained_model = train_language_model(
        make_df(spark, reordered_rows, DOCUMENT_SCHEMA).repartition(5)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_returns_prediction_for_every_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    scored_docs = docs.select(
        "text", train_language_model(docs).identify("text").alias("verdict")
    )
    predictions = values(scored_docs, "text", "verdict.*")
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, label, score, rejected in predictions:
        if any(char.isalpha() for char in text or ""):
            assert label in ("aa", "bb") and 0.5 <= score <= 1
        else:
            assert (label, score, rejected) == ("und", 0, True)


@pytest.mark.parametrize("texts", [[], ["no label"]])
def test_model_without_labels_accepts_alphabetic_text_as_undetermined(spark, texts):
    docs = make_documents(spark, texts)
    prediction_col = train_language_model(docs, TrainingConfig(bucket_bits=8)).identify(
        "text"
    )
    predictions = values(docs.withColumn("verdict", prediction_col), "verdict.*")
    assert predictions == [("und", 0, False)] * len(texts)


def test_balanced_sample_is_bounded_and_keeps_rare_label(spark):
    rows = [(i, "rare" if i < 9 else "usual") for i in range(3000)] + [(-1, None)]
    sample = balanced_sample(
        make_df(spark, rows, "id long, lang string"), "lang", size=100, seed=0
    )
    counts = dict(values(sample.groupBy("lang").count()))
    assert counts.pop("rare") == 9 and 25 < counts.pop("usual") < 75 and not counts


def test_balanced_sample_ignores_duplicates(spark):
    rows = [(i, "aa") for i in range(300)]
    baseline, with_duplicates = (
        values(
            balanced_sample(
                make_df(spark, input_rows, "id long, lang string"),
                "lang",
                size=100,
                seed=0,
            )
        )
        for input_rows in (rows, rows + rows[:1] * 3000)
    )
    assert with_duplicates == baseline
