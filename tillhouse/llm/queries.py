"""Corpus queries that run each operator with production parameters over a full input table.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as a file or directory named ``<name>.parquet``.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import neighbours, quality_rules, warc
from tillhouse.llm.batches import SLICE_BYTES
from tillhouse.llm.boilerplate import remove_boilerplate
from tillhouse.llm.classifier import Classifier, train_classifier
from tillhouse.llm.columns import assign_fold
from tillhouse.llm.minhash import JaccardSimilarity
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.packing import pack
from tillhouse.llm.segmentation import best_segmentations
from tillhouse.llm.tokenizing import tokenize_and_chunk, tokenizer_file
from tillhouse.llm.urls import UrlRule, build_blocklist, apply_url_rules
from tillhouse.session import new_scratch_path
from tillhouse.sources.inputs import input_path

SEQUENCE_TOKENS = 2048
CRAWL_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Also caps the session's Arrow batch size at a few megabytes, unless already configured."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))
    )
    return spark.read.parquet(input_path(data_dir, name))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack(
        token_chunks(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and return each document's cleaned text and removed line count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, site="source", removed_column="n_removed_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir, CRAWL_TIME)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best SentencePiece segmentations per document, each with a round-trip decoding check."""
    return best_segmentations(
        read_table(spark, data_dir, "documents"),
        tokenizer_file("piece_bpe_32k.model"),
        n=3,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups, using an 80% Jaccard similarity threshold on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(width=4, percent=80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. The ``held_out`` third is excluded from training."""
    score = quality_classifier(spark, data_dir).score(F.col("text"))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(3), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(pages: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the URL blocklist when no rule matches."""
    return apply_url_rules(pages, URL_RULES, build_blocklist(blocked_urls))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's basic quality metrics and its distances from its language profile."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.assess_quality(
        docs, quality_rules.build_language_profiles(docs)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % 100 == 0),
        k=10,
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(3))
        .selectExpr("doc_id", "quality AS label")
    )
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def token_chunks(docs: DataFrame) -> DataFrame:
    chunks = tokenize_and_chunk(
        docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out(num_folds: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(1).alias("held_out")
