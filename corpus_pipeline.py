"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables) and returns a table that is written and read
again before the next one. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.llm import decontamination, languages, line_dedup, packing, similarity


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any letters, in which no language can be told."""
    model = languages.train(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(languages.has_letters("text"))
    return languages.identify(docs, model).where("score > 0").select(docs.columns)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that earlier documents have; drop a document of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.col("text") != ""))
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    classes = similarity.similarity_classes(docs)
    copies = classes.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.where("not contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the token ids of what is left into training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = similarity.stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
