"""Tests corpus plans on sample data against SQL, brute-force references or held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import plans
from tests.llm import brute_force
from tests.support.rows import sort_rows, values


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_extract):
    return column_by_id(sample_extract, "documents", "text")


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.url_verdicts, plans.URL_VERDICTS_SQL),
        (plans.exact_copy_groups, plans.EXACT_COPY_GROUPS_SQL),
    ],
    ids=["url_verdicts", "exact_copy_groups"],
)
def test_plan_matches_reference_sql(spark, sample_extract, plan, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample_extract}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        result_df = plan(spark, sample_extract)
        assert result_df.columns == expected.columns
        assert values(result_df) == sort_rows(expected.fetchall())


def test_detects_languages_of_held_out_documents(spark, sample_extract):
    labels = column_by_id(sample_extract, "documents", "lang")
    rows = values(plans.document_languages(spark, sample_extract))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, *_ in rows if held_out]
        )
        > 0.98
    )
    assert np.mean([rejected for *_, rejected in rows]) < 0.02


def test_token_round_trip(spark, sample_extract, texts, ids_of):
    tokens = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()}
    assert values(plans.token_round_trip(spark, sample_extract)) == [
        (
            doc_id,
            len(tokens[doc_id]),
            sha256(tokens[doc_id]).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]


def test_packed_pieces(spark, sample_extract, texts, ids_of):
    tokens = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = values(plans.packed_pieces(spark, sample_extract))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(tokens[doc_id][start:][:length]),
            len(tokens[doc_id]),
        )
    total_tokens = sum(piece[2] for piece in pieces)
    assert total_tokens == sum(map(len, tokens.values()))
    assert total_tokens > 0.98 * 1024 * len({piece[5] for piece in pieces})


def test_repeated_substrings(spark, sample_extract, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert values(plans.repeated_substrings(spark, sample_extract)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (removed_spans, kept_bytes) in brute_force.remove_repeated_spans(
            texts, 100
        ).items()
    ]


def test_personal_data_spans(spark, sample_extract, texts):
    rows = values(plans.personal_data_spans(spark, sample_extract))
    assert [doc_id for doc_id, *_ in rows] == list(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_identifiers(texts[doc_id])
        ]
        assert counts == [
            "".join(expected_spans).count(kind)
            for kind in brute_force.IDENTIFIER_PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))


def test_mixed_shards(spark, sample_extract, texts):
    rows = values(plans.mixed_shards(spark, sample_extract))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert np.ptp(np.bincount([row[4] for row in rows], minlength=16)) <= 1


def test_near_copy_groups(spark, sample_extract, texts):
    groups = values(
        plans.near_copy_groups(spark, sample_extract), "doc_id", "component_id"
    )
    assert groups == list(brute_force.components(texts).items())


def test_quality_verdicts(spark, sample_extract, texts):
    rows = values(plans.quality_verdicts(spark, sample_extract))
    assert [row[:6] for row in rows] == [
        (doc_id, *brute_force.statistics(text)) for doc_id, text in texts.items()
    ]
    labels = column_by_id(sample_extract, "labels", "quality")
    predictions = {
        doc_id: kept for doc_id, *_, base_failed, kept, _ in rows if not base_failed
    }
    is_correct = [
        predictions[doc_id] == labels[doc_id] for doc_id in predictions.keys() & labels
    ]
    assert np.mean(is_correct) > 0.98
