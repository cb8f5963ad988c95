"""The raw input tables of the jobs, stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwx.session import bound_payload_batches

TABLES = ("load_landings", "station_files", "state_areas", "load_requests", "dashboard_selections")


def table_path(tables_dir: str, name: str) -> str:
    return tables_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread_files(files: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread one-row-per-file tables over the cluster before per-file parsing.

    A file table stores many payloads per Parquet row group, and one task reads a
    whole row group, however many splits the scan has. So the rows are always
    hash-partitioned by path, into ``min_partitions`` (default: twice the session's
    parallelism, or its shuffle partitions if they are more).
    """
    spark = files.sparkSession
    wide = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(min_partitions or wide, "file_path")


def load_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_path, modified_at, content): one row per landed load payload file."""
    bound_payload_batches(spark)
    return spread_files(read_table(spark, tables_dir, "load_landings").select("file_path", "modified_at", "content"))


def station_files(spark: SparkSession, tables_dir: str, with_content: bool = True) -> DataFrame:
    """(file_path, modified_at, length, content): one row per extracted station file."""
    cols = ["file_path", "modified_at", "length"] + (["content"] if with_content else [])
    bound_payload_batches(spark)
    files = read_table(spark, tables_dir, "station_files").select(*cols)
    return spread_files(files) if with_content else files


def state_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(state_code, area_code): which load area each state's weather is compared with."""
    return read_table(spark, tables_dir, "state_areas").select("state_code", "area_code")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_requests")


def dashboard_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_selections")
