"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import frames
from footfall.llm.identifiers import find_identifier_spans
from footfall.llm.privacy import find_sensitive_terms, sanitise
from footfall.runtime import session_settings
from tests.llm import brute_force
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tests.support.rows import collect_dicts, values

PHONE = "+1 (555) 010-0199"
EMAIL = "x@y.example"
CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    PHONE,
    EMAIL,
    CARD,
    "10.0.0.255",
    "1.2.3.256",
    "000000000000",
    *"@._+- 19aé😀\n",
]

# Two names that repeatedly co-occur with an identifier; the second shares a prefix with a common word.
CONTEXT_LEAK_TEXTS = [
    *[
        f"the {word} Zyxler {word} {PHONE} today"
        for word in ("ask", "call", "ring", "try")
    ],
    *[
        f"the {word} Thorbald {word} {EMAIL}"
        for word in ("mail", "ping", "tell", "write")
    ],
    "the ZYXLER case, not zyxlers",
    *[f"the only copy of Quuxley {CARD}"] * 5,
    *[
        f"the {generate_text(seed, 5)} today x y example 1 555 010 0199"
        for seed in range(200)
    ],
]


def detect_spans(spark, texts) -> dict[str, list[tuple]]:
    spans_df = make_documents(spark, texts).select(
        "text", find_identifier_spans(F.col("text")).alias("spans")
    )
    return {
        row["text"]: [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ]
        for row in collect_dicts(spans_df)
    }


def test_uses_code_point_offsets_and_discards_entire_invalid_matches(spark):
    expected = {
        f"😀 {EMAIL}.": [("email", 2, 13)],
        "a@b.cc_d@e.ff": [("email", 0, 6), ("email", 6, 13)],
        "001.2.3.255.6": [("ip", 0, 11)],
        "999.1.2.3.4 1.2.3.99999999999": [],
        f"+{CARD[:-5]}7": [("phone", 0, 16)],
        "+0000 0000 0000": [("phone", 0, 15), ("card", 1, 15)],
        f"{CARD} 0000": [],
    }
    assert detect_spans(spark, list(expected)) == expected


def test_adjacent_identifiers_match_reference_patterns(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)]
    assert detect_spans(spark, texts) == {
        text: brute_force.find_identifiers(text) for text in texts
    }


def test_handles_long_character_runs_and_many_identifiers(spark):
    repeated_emails = f"é {EMAIL} " * 20_000
    expected = {
        "a" * 300_000 + " @": [],
        "1" * 300_000 + ".": [],
        "1 " * 100_000: [],
        "a@b" + ".c" * 100_000: [("email", 0, 200_003)],
        repeated_emails: [
            ("email", start, start + 11) for start in range(2, len(repeated_emails), 14)
        ],
    }
    assert detect_spans(spark, list(expected)) == expected


def test_scores_sensitive_terms_by_mutual_information_ignoring_duplicates(spark):
    terms_df = find_sensitive_terms(make_documents(spark, CONTEXT_LEAK_TEXTS))
    information_content = math.log(len(CONTEXT_LEAK_TEXTS) / 4)
    assert values(terms_df) == [
        ("thorbald", pytest.approx(1), "th*"),
        (
            "zyxler",
            pytest.approx(1 + math.log(4 / 5) / information_content),
            "[REMOVED]",
        ),
    ]


def test_redacts_names_emails_and_signatures_repeated_across_documents(spark):
    # These names and personal details are synthetic.
    padding = "with the best wishes from all of us at the office"
    signature = f"{padding} Quuxley {CARD} {padding}"
    pii_snippets = [f"Ann Zyxler {PHONE}", "ann.vorquist@example.com", signature]
    texts = [
        f"{generate_text(seed, 9)} {pii} {generate_text(-seed, 9)}"
        for pii in pii_snippets
        for seed in (1, 2, 3)
    ]
    numbers = "1 555 010 0199 or 4111 1111"
    background_texts = [
        f"{generate_text(seed)} ann example com {padding} {numbers}"
        for seed in range(200)
    ]
    docs_df = make_documents(spark, texts + background_texts)
    assert {
        term: disclosure
        for term, disclosure, _ in values(find_sensitive_terms(docs_df))
    } == {name: pytest.approx(1) for name in ("zyxler", "vorquist", "quuxley")}
    redacted = dict(values(sanitise(docs_df), "doc_id", "text"))
    assert (
        "Ann [REMOVED] [PHONE]" in redacted[0]
        and "office [REMOVED] [CARD]" in redacted[6]
    )


def test_treats_case_whitespace_and_punctuation_variants_as_duplicates(spark):
    duplicates = [
        f"ask Zyxler {PHONE}",
        f"ASK  Zyxler {PHONE}",
        f"Ask Zyxler: {PHONE}!",
    ]
    background_texts = [generate_text(seed, 5) for seed in range(50)]
    assert (
        values(
            find_sensitive_terms(make_documents(spark, duplicates + background_texts))
        )
        == []
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_redacts_sensitive_terms_in_all_documents(
    spark, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = sanitise(
            make_documents(spark, CONTEXT_LEAK_TEXTS), spans="spans"
        ).orderBy("doc_id")
        result_df.explain()
        rows = collect_dicts(result_df)
    plan = capsys.readouterr().out
    assert "Python" not in plan and ("Broadcast" in plan) == (broadcast_bytes > 0)

    assert [rows[doc_id]["text"] for doc_id in (0, 4, 8, 9)] == [
        "the ask [REMOVED] ask [PHONE] today",
        "the mail th* mail [EMAIL]",
        "the [REMOVED] case, not zyxlers",
        "the only copy of Quuxley [CARD]",
    ]
    assert [
        (span["kind"], span["start"], span["end"]) for span in rows[0]["spans"]
    ] == [
        ("term", 8, 14),
        ("phone", 19, 36),
    ]
    assert [row["text"] for row in rows[14:]] == CONTEXT_LEAK_TEXTS[14:]


def test_merges_overlapping_spans_when_redacting(spark):
    docs_df = make_documents(
        spark, ["\ufeff😀 +0000 0000 0000\ufeff 1.2.3.4", f"{EMAIL}+1234567890"]
    )
    assert values(sanitise(docs_df), "doc_id", "text") == [
        (0, "\ufeff😀 [PHONE]\ufeff [IP]"),
        (1, "[EMAIL][PHONE]"),
    ]


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = sanitise(docs_df)
    assert result_df.columns == docs_df.columns and values(result_df) == values(docs_df)


def test_handles_empty_input(spark):
    assert values(sanitise(make_documents(spark, []), spans="spans")) == []
