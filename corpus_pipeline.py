"""Filter, deduplicate, tokenize and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is the input directory containing ``documents.parquet`` and ``labels.parquet``. Each stage takes the Spark
session, the previous stage's output, and the input directory. Its result is checkpointed under
``spark.checkpoint.dir``, so losing an executor requires recomputing at most part of one stage. Extra columns are
preserved by all stages except the last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boilerplate import remove_boilerplate
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack
from tillhouse.llm.quality_rules import filter_by_quality, build_language_profiles
from tillhouse.llm.queries import (
    SEQUENCE_TOKENS,
    quality_classifier,
    read_table,
    token_chunks,
)
from tillhouse.session import build_session, materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return docs.filter(quality_classifier(spark, sf_dir).score(F.col("text")) >= 0.5)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive, or an outlier for its language."""
    return filter_by_quality(docs, build_language_profiles(docs))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across documents from the same source and recompute ``n_chars``. No rows are dropped.

    Exact duplicates count as one document. They are left intact for the next stage to deduplicate.
    """
    cleaned_docs = remove_boilerplate(docs, site="source", count_copies=False)
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into training sequences.

    Return one row per chunk, with its token ``ids`` and packed position. Null text yields only the end token.
    """
    return pack(token_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
