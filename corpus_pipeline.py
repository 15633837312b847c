"""Preparation of a document table for language-model training, in five stages.

Every stage takes all documents that the one before it kept.  Its result is
written as Parquet under the shared work folder and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import decontaminate, near_dedup, piece_codec, quality_votes, secret_scan
from tallyhall.llm.components import Scratch
from tallyhall.llm.jobs import vocabulary_file
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import InputTables

MIN_COMMON = 80  # percent of common shingles that make two documents near copies


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text, as ids can be missing or repeated, and the key's name.  Those without an id sort last."""
    name = "row_key_" + max(docs.columns, key=len)  # longer than any other
    return docs.withColumn(name, F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("hash"), F.octet_length("text").alias("n_bytes"))), name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept.  Texts without words are rejected; repeated rows are judged alike."""
    return quality_votes.rate_quality(docs, docs.columns).where("passed").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of repeated rows, one."""
    keyed, key = with_key(docs)
    groups = near_dedup.find_groups(keyed, percent=MIN_COMMON, id_column=key)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Null and empty texts hold none."""
    keyed, key = with_key(docs)
    leaked = decontaminate.find_leaks(keyed, InputTables(spark, sf_dir).benchmark, key).select(key).distinct()
    return keyed.join(leaked, key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mark."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = secret_scan.scan_secrets(whole, vocabulary_file("byte_bpe_50k.tiktoken"), id_column="doc")
    masked = found.select("doc.*", secret_scan.redact(F.col("doc.text"), F.col("secrets")).alias("_masked"))
    masked = masked.withColumn("text", F.col("_masked")).drop("_masked")
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, a row per row; a null text counts as empty."""
    coded = piece_codec.encode_and_decode(docs, vocabulary_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", "token_ids", (F.col("decoded") != "").alias("has_text"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, new_run_dir(spark, "corpus"))
    docs = InputTables(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
