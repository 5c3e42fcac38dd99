"""Plans that run each corpus operator with its production settings over a directory of tables.

A plan reports sizes and digests instead of the operator's texts and token ids, so that two runs
are easy to compare. Plans that can be expressed in SQL have an equivalent DuckDB query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm import bpe
from footfall.llm.exact_copies import find_exact_duplicates
from footfall.llm.identifiers import IDENTIFIERS
from footfall.llm.language import train_language_model
from footfall.llm.near_copies import find_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.privacy import TERM_KIND, sanitise
from footfall.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from footfall.llm.sharding import assign_shards
from footfall.llm.substrings import deduplicate_substrings
from footfall.llm.urls import ALLOW, BLOCK, build_rule_index, apply_url_rules
from footfall.runtime import create_literal_df, materialize

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
SHARDS = 16

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` of training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return docs.withColumn("verdict", model.identify("text")).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.rejected",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        (F.length("token_ids") / bpe.TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and which of ``URL_RULES`` matched."""
    schema = StructType.fromDDL("verdict string, host string, path string")
    rule_index = build_rule_index(create_literal_df(spark, URL_RULES, schema))
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rule_index)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) best ON true
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; report the amount removed and a digest of the rest."""
    return deduplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, data_dir), load_vocabulary(), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPY_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of PII spans, and all redacted spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return sanitise(docs, spans="spans").select(
        "doc_id",
        *(
            count_spans(identifier.kind).alias(f"n_{identifier.kind}")
            for identifier in IDENTIFIERS
        ),
        F.sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 equal-sized shards, stratified by source."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "source")
    text = F.coalesce("text", F.lit(""))
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates that share 75% of their shingles and flag the documents to keep."""
    return find_near_duplicates(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    statistics = materialize(
        compute_text_statistics(read_table(spark, data_dir)), "statistics"
    )
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
