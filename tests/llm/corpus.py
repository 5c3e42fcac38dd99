"""Small test corpora. All text is synthetic, including any PII."""

import random

from pyspark.sql import functions as F

from tests.support.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "mo", "ti", "su", "na", "ri", "ho", "ke"],
    "bb": ["sch", "ung", "öl", "ber", "ein", "zu", "pf", "ächt"],
    "cc": ["при", "вет", "ом", "ска", "ду", "жи", "ло", "ны"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key doc kept digest identity spelling turn node component handle stratum draw position "
    "label count term hidden spans start verdict best host rule shard slot n_words score token_ids"
).split()


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate lines of random words. Different seeds share almost no phrases."""
    rng = random.Random(f"{lang} {seed}")
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice("       \n")
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345 !?",
    "It's\u00a0we'll  'tis I'M don't\n\n  end \u3000\u3000",
    "naïve İstanbul ΟΔΟΣ 日本語 ٣½ e\u0301 😀😀 \ufeff\x00\x1c\x85",
    "<|endoftext|> a <|endoftext|><|endoftext|>'s <|endoftext",
    "a" * 5000,
    "ab " * 3000,
    generate_text(0, 25_000),
    *[generate_text(1)] * 2,
    generate_text(2, lang="bb"),
]

# The edge-case texts, plus a duplicate row, an ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *[
        (doc_id, text, "aa", f"s{doc_id % 3}", 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ],
    (-5, EDGE_CASE_TEXTS[-1], "bb", None, None),
    *[(100, generate_text(3), "aa", "s0", 1)] * 2,
    (101, generate_text(4), None, "s1", 1),
    (101, generate_text(5), "aa", "s1", 1),
    (None, generate_text(6), "aa", "s2", 1),
    (None, None, None, None, None),
]


def make_documents(spark, texts, partitions: int = 3):
    """Build a documents DataFrame from a list of texts or a dict keyed by document ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, list(rows), DOCUMENT_SCHEMA).repartition(partitions)


def make_edge_case_documents(spark):
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with ``CONFLICTING_COLUMNS`` as extra columns."""
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        .repartition(3)
        .withColumns(extra_cols)
    )
