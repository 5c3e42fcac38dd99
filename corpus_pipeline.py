"""Five-stage pipeline that converts raw documents into training sequences.

Each stage is materialized before the next one reads it, so losing an executor only recomputes part
of one stage. Every stage except the last preserves its input columns, regardless of their names.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.exact_copies import drop_exact_duplicates
from footfall.llm.language import train_language_model
from footfall.llm.near_copies import drop_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.plans import END_OF_DOCUMENT_ID, load_vocabulary, read_table
from footfall.llm.privacy import sanitise
from footfall.runtime import build_session, materialize, reclaiming


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    The model is trained on the documents' own labels. Duplicate rows get the same prediction.
    """
    return docs.filter(~train_language_model(docs).identify("text")["rejected"])


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. All rows are kept, and null text stays null."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Null or empty text counts as one token."""
    packed_df = pack_documents(docs, load_vocabulary(), END_OF_DOCUMENT_ID)
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with reclaiming(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
