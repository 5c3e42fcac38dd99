"""Tests that BPE encoding matches the tokenizers library and decodes back to the original text."""

import os
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import bpe
from footfall.llm.arrays import iter_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import make_df, sort_rows, values

FRAGMENTS = [
    *" \n\t\u00a0\u2003'.1é😀sta",
    "  ",
    "re",
    "ll",
    "aa",
    "<|endoftext|>",
    "<|",
]


def pack_token_ids(ids) -> bytes:
    return np.array(ids, bpe.TOKEN_ID).tobytes()


def encode_texts(texts, vocabulary, block_bytes=bpe.BLOCK_BYTES) -> list[bytes]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids
        for _, ids in iter_rows(
            bpe.encode_batches(iter([batch]), vocabulary, block_bytes)
        )
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, ids_of):
    round_trip = bpe.decode(
        bpe.encode(make_edge_case_documents(spark), vocabulary), vocabulary
    )
    expected = [
        (doc_id, pack_token_ids(ids_of(text)), text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert values(round_trip) == sort_rows(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_and_null_input(spark, vocabulary, texts):
    round_trip = bpe.decode(
        bpe.encode(make_documents(spark, texts), vocabulary), vocabulary
    )
    assert values(round_trip) == [(doc_id, b"", "") for doc_id in range(len(texts))]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_tokens_do_not_cross_document_boundaries(vocabulary, ids_of, texts):
    assert encode_texts(texts, vocabulary) == [
        pack_token_ids(ids_of(text)) for text in texts
    ]


def test_character_classes_match_reference_across_unicode_planes(vocabulary, ids_of):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"{chr(code_point)}'s " for code_point in [*range(0x3100), *code_points]
    )
    assert encode_texts([text], vocabulary) == [pack_token_ids(ids_of(text))]


def test_block_size_does_not_affect_token_ids(vocabulary, ids_of):
    text = generate_text(0, 20_000, "bb")
    num_copies = 14
    for block_bytes in (1, bpe.BLOCK_BYTES):
        assert (
            encode_texts([text] * num_copies, vocabulary, block_bytes)
            == [pack_token_ids(ids_of(text))] * num_copies
        )


def test_decode_handles_truncated_characters_unknown_ids_and_nulls(
    spark, vocabulary, tokenizer, ids_of
):
    malformed_ids = [*ids_of("a😀")[:-1], 99_999, *ids_of("b")]
    df = make_df(
        spark,
        [(1, pack_token_ids(malformed_ids)), (2, None)],
        "doc_id long, token_ids binary",
    )
    expected = tokenizer.decode(malformed_ids, skip_special_tokens=False)
    assert values(bpe.decode(df, vocabulary), "doc_id", "text") == [
        (1, expected),
        (2, ""),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, ids_of):
    # The text is corrupted on purpose.
    corrupt_docs = make_documents(spark, [""]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    assert values(bpe.encode(corrupt_docs, vocabulary)) == [
        (0, pack_token_ids(ids_of("a\ufffdb")))
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
