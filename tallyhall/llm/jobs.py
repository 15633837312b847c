"""Jobs over a folder of tables: each applies one operator to a whole table.

``TOKENIZER_DIR`` names the folder of public vocabulary files, under the same
path on every machine.
"""

from __future__ import annotations

import datetime
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import (dataset_manifest, decontaminate, license_match, merge_count, near_dedup, page_text,
                           piece_codec, quality_votes, repeats, secret_scan, sentence_spans, web_archive, whitening)
from tallyhall.llm.components import Scratch
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import InputTables


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    coded = piece_codec.encode_and_decode(InputTables(spark, root).documents, vocabulary_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has over 1024 tokens."""
    return merge_count.count_tokens(InputTables(spark, root).documents, vocabulary_file("byte_bpe_50k.json"))


def scan_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of secrets of each known shape, and all spans, of each document."""
    found = secret_scan.scan_secrets(InputTables(spark, root).documents, vocabulary_file("byte_bpe_50k.tiktoken"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def extract_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page, with its length in code points."""
    pages = InputTables(spark, root).pages
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return (page_text.extract_text(keyed, "page").select("page.*", "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def rate_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the base limits, and whether each document is kept."""
    rated = quality_votes.rate_quality(InputTables(spark, root).documents, ["doc_id"])
    return rated.select("doc.doc_id", *(f"traits.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", F.col("passed").alias("kept"), "quality")


def find_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Places of licence phrases in each document, and the labels of all licences found."""
    found = license_match.find_licenses(InputTables(spark, root).documents)
    starts = F.transform("places", lambda p: p["at"])
    base = F.transform("places", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("matches", lambda m: m["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def find_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of each document, and whether it is the one to keep."""
    return near_dedup.find_groups(InputTables(spark, root).documents).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size, how much of it is repeated text, and a digest of the rest."""
    cut = repeats.remove_repeats(InputTables(spark, root).documents)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    tables = InputTables(spark, root)
    return decontaminate.find_leaks(tables.documents, tables.benchmark)


def remove_repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the sentence spans that another document has first."""
    return sentence_spans.remove_repeated_spans(InputTables(spark, root).documents)


def prove_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Proof that each document is part of the corpus digest, tried on documents of which some were changed."""
    docs = InputTables(spark, root).documents
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = dataset_manifest.row_digest([*others, F.col("text")])
    scratch = Scratch(spark, new_run_dir(spark, "manifest"))
    rows = scratch.save(docs.select(
        "doc_id", "lang", leaf.alias("leaf"),
        F.when(tampered, dataset_manifest.row_digest([*others, small])).otherwise(leaf).alias("found_leaf")))
    proofs = dataset_manifest.build_manifest(rows, scratch, order="doc_id")
    found_root = dataset_manifest.folded(F.col("row.found_leaf"), F.col("path"))
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root",
                         F.sha2(dataset_manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                         found_root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """What the archive holds for each web page: every page is written to it, and found again by its address."""
    pages = InputTables(spark, root).pages
    archive = web_archive.WebArchive(spark, new_run_dir(spark, "pages"))
    archive.write(pages, datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    kind = pages.schema["page_id"].dataType
    return archive.find(pages).select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                      F.col("refers_to").cast(kind).alias("refers_to"))


def whiten_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The first sixteen whitened components of each embedding, a row for each."""
    scratch = Scratch(spark, new_run_dir(spark, "whitening"))
    vectors = whitening.whiten(InputTables(spark, root).embeddings, scratch)
    return vectors.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
                          F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")
