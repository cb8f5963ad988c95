"""Stored tables: partitioned Parquet writes, named Gold tables, typed reads."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _spread(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Group rows by partition value before a partitioned write, splitting hot values.

    The ``rebalance`` hint asks adaptive execution for output partitions of
    about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: a partition value
    that holds a large share of the rows (one area or state) is split over as
    many tasks as its size needs, small values are merged, and each task writes
    few folders.
    """
    if not partitions:
        return df
    return df.hint("rebalance", *partitions)


def write_partitioned(df: DataFrame, path: str, partitions: Sequence[str], mode: str = "overwrite") -> None:
    """Write Snappy Parquet partitioned by ``partitions``, replacing the whole table by default."""
    _spread(df, partitions).write.mode(mode).option("compression", "snappy").partitionBy(*partitions).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; other partitions keep their files."""
    writer = _spread(df, partitions).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").option("compression", "snappy").partitionBy(
        *partitions
    ).parquet(path)


def replace_partitions(df: DataFrame, stored: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Put ``df`` in place of ``stored``, which holds whole partitions of the table at ``path``.

    A dynamic overwrite replaces only partitions it has rows for. One that ``df`` leaves
    without rows still has its earlier files then, and gets an empty file instead. Other
    partitions are not touched. ``df`` is evaluated once and must not read the table.
    """
    spark, keys = df.sparkSession, list(partitions)
    # all rows of a file have the same path, so few are left to decode
    files = stored.select(F.col("_metadata.file_path").alias("_file")).distinct()
    before = [unquote(row["_file"]) for row in files.collect()]
    overwrite_partitions(df, path, partitions)
    in_table = lambda file: tuple(file.split("/")[-len(keys) - 1 :])  # partition folders and name
    left = {in_table(unquote(file)) for file in spark.read.schema(stored.schema).parquet(path).inputFiles()}
    nothing = spark.createDataFrame([], T.StructType([f for f in stored.schema.fields if f.name not in keys]))
    for folder in sorted({file.rsplit("/", 1)[0] for file in before if in_table(file) in left}):
        nothing.write.mode("overwrite").parquet(folder)


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema (so mes stays '01', not 1)."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been stored there; other errors are raised."""
    try:
        df = read_typed(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize_table(
    df: DataFrame,
    name: str,
    location: str,
    partitions: Sequence[str] = ("ano", "mes"),
) -> None:
    """Store ``df`` as the named table ``name``: Snappy Parquet at ``location``, partitioned.

    Earlier content of the table and its location is replaced; running it twice
    leaves the same table. The rows are computed before the earlier table is dropped,
    so that a failure among them leaves it as it was.
    """
    spark = df.sparkSession
    df = checkpointed(df)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        _spread(df, partitions)
        .write.mode("overwrite")
        .format("parquet")
        .option("compression", "snappy")
        .option("path", location)
        .partitionBy(*partitions)
        .saveAsTable(name)
    )


def scan_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table by name, columns in declared order when a schema is given."""
    df = spark.table(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Used before a job overwrites a table it also reads from.
    """
    from gridwx.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: later steps don't repeat its work."""
    from gridwx.session import fresh_dir

    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union of several sources aligned by column name; a column missing from a source is NULL."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
