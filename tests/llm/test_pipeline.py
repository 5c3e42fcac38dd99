"""Tests that each corpus pipeline stage consumes the previous stage's output."""

import numpy as np

import corpus_pipeline
from footfall.runtime import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import make_df, values


def stage_outputs(spark, docs_df):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        yield docs_df


def test_packs_only_filtered_and_sanitised_documents(spark, tmp_path, tokenizer):
    clean_texts = {
        seed: generate_text(seed, 100, ("aa", "bb")[seed % 2]) for seed in range(20)
    }
    # The email address is synthetic.
    dirty_texts = {
        20: "1234 5678",
        21: clean_texts[1].replace("\n", ""),
        22: clean_texts[2] + "one more",
        24: generate_text(24) + "x@y.example",
    }
    rows = [
        (doc_id, text, ("aa", "bb")[doc_id % 2])
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_doc = {}
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, token_ids in values(pieces_df, "doc_id", "start", "token_ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_ids, "<u4").tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == clean_texts | {24: generate_text(24) + "[EMAIL]"}


def test_filter_stages_preserve_schema_for_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    *filtered_dfs, pieces_df = stage_outputs(spark, docs_df)
    assert [df.dtypes for df in filtered_dfs] == [docs_df.dtypes] * 4
    ids_with_letters = [-5, 3, *range(5, 13), 100, 100, 101, 101, None]
    deduplicated_ids = [-5, 3, *range(5, 12), 100, 101, 101, None]
    ids_by_stage = [
        [doc_id for (doc_id,) in values(df, "doc_id")] for df in filtered_dfs
    ]
    assert ids_by_stage == [
        ids_with_letters,
        deduplicated_ids,
        deduplicated_ids,
        deduplicated_ids,
    ]
    assert values(pieces_df.filter("start = 0"), "doc_id") == list(
        zip(deduplicated_ids)
    )


def test_every_stage_handles_empty_input(spark):
    assert [df.count() for df in stage_outputs(spark, make_documents(spark, []))] == [
        0
    ] * 5
