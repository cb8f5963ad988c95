"""Queries over a folder of tables that apply each text operation to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.llm import (
    decontamination,
    fingerprints,
    languages,
    licenses,
    line_dedup,
    manifest,
    packing,
    search,
    similarity,
    token_files,
    web_archive,
)
from gridwx.session import fresh_dir


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document stands in the training windows, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, tables))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all token ids as ORC files and report each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables), path)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def fingerprint_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all texts before and after a large edit, and how alike they are."""
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.fingerprint_edits(documents(spark, tables), parts)


def _fold(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every text, learned from three quarters of the labelled documents."""
    docs = documents(spark, tables).withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = languages.train(docs.where("not held_out").select("text", "lang"))
    return languages.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def similarity_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return similarity.similarity_classes(documents(spark, tables))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return line_dedup.remove_repeated_lines(documents(spark, tables)).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document benchmark items cover, and which."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(documents(spark, tables).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_licenses(documents(spark, tables).select("doc_id", "text")).select("doc_id", "licenses")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, each payload once, and report the records as read back."""
    path = fresh_dir(spark, "web-archive")
    web_archive.archive_pages(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = web_archive.read_archive(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def manifest_check(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, checked against a copy that lost its line breaks in half of them."""
    changed = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    now = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", changed)
    rows = manifest.build_manifest(documents(spark, tables).withColumn("now", now), keep=("now",))
    folded = rows.withColumn("folded_root", manifest.fold(F.col("now"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
