"""Structured Streaming ingestion of landed files into the Silver tables.

Landed files are read as a file stream (oldest modification first, in batches
of at most ``max_files_per_trigger`` files); each micro-batch is merged into
the partitioned Silver table with the same winner rules as the batch jobs.
Progress is recorded in the stream's checkpoint folder, so a stopped stream
resumes with the next unprocessed files; a batch that is replayed after a
failure merges to the same table, because every merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwx import schemas
from gridwx.functions.paths import decoded_uri_path, relative_to, segment_value
from gridwx.functions.times import month_key, year_key
from gridwx.operators import rollups
from gridwx.operators.joins import in_partitions
from gridwx.plans import refresh
from gridwx.plans.silver_load import read_silver_load, typed_records
from gridwx.plans.silver_weather import deduplicate, kept_rows
from gridwx.sources.station_files import file_index
from gridwx.session import fresh_dir, require_utc
from gridwx.sources.load_landings import flat_records
from gridwx.sources.tables import checkpointed, overwrite_partitions, read_existing, replace_partitions, write_partitioned

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# A file source ignores files older than this before the newest one it has seen. A century
# reaches back beyond every possible modification time, so no arrival is judged by its age.
ANY_AGE = "36500d"


def load_landing_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, options: dict | None = None
) -> DataFrame:
    """Landed load payload files under ``root`` as a stream of (file_path, modified_at, content);
    ``file_path`` is relative to ``root``."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(root)
    return df.select(
        relative_to(decoded_uri_path(F.col("_metadata.file_path")), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def station_file_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, options: dict | None = None
) -> DataFrame:
    """Station files under ``root`` as a stream of (file_path, modified_at, length, content)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(root)
    return df.select(
        relative_to(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ----------------------------------------------------------------- load files


def start_silver_load_stream(
    spark: SparkSession,
    root: str,
    silver_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: dict | None = None,
):
    """Start merging landed load files under ``root`` into the Silver load table at ``silver_path``."""
    require_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.merge_load_batch(batch.sparkSession, silver_path, batch)

    return _run(load_landing_stream(spark, root, max_files_per_trigger, options), handle, checkpoint, available_now)


TOUCHED_DAYS = T.StructType([T.StructField("area_carga", T.StringType()), T.StructField("data_referencia", T.DateType())])


def _touched_days(spark: SparkSession, silver_path: str, batch: DataFrame) -> DataFrame:
    """Publisher days of the batch's records and of the stored rows those records may supersede."""
    records = typed_records(flat_records(batch)).select("area_carga", "referencia_utc", "data_referencia")
    touched = records.select("area_carga", "data_referencia")
    before = read_existing(spark, silver_path, schemas.SILVER_LOAD)
    if before is not None:
        keys = records.select("area_carga", "referencia_utc").distinct()
        old = before.join(keys, ["area_carga", "referencia_utc"], "left_semi")
        touched = touched.unionByName(old.select("area_carga", "data_referencia"))
    return touched.distinct()


def update_daily_load(
    spark: SparkSession, silver_path: str, daily_path: str, batch: DataFrame, touched_path: str | None = None
) -> None:
    """Merge a batch of landed load files into Silver, then recompute its touched days in the daily table.

    The touched days are stored at ``touched_path`` before Silver changes: a batch that
    is replayed after a stop between the two writes can no longer find the days whose
    rows it has superseded, and takes them from there. Only the (ano, mes) partitions
    of touched days are rewritten.
    """
    touched_path = touched_path or fresh_dir(spark, "touched-days")
    touched = read_existing(spark, touched_path + "/days", TOUCHED_DAYS)
    if touched is None:
        _touched_days(spark, silver_path, batch).write.mode("overwrite").parquet(touched_path + "/days")
        touched = read_existing(spark, touched_path + "/days", TOUCHED_DAYS)
    refresh.merge_load_batch(spark, silver_path, batch)
    if read_existing(spark, silver_path, schemas.SILVER_LOAD) is None:
        return
    silver = read_silver_load(spark, silver_path)
    days = rollups.daily_load(silver.join(touched, ["area_carga", "data_referencia"], "left_semi"))
    existing = read_existing(spark, daily_path, schemas.DAILY_LOAD)
    if existing is None:
        write_partitioned(days, daily_path, schemas.GOLD_PARTITIONS)
        return
    months = [year_key(F.col("data_referencia")).alias("ano"), month_key(F.col("data_referencia")).alias("mes")]
    in_parts = in_partitions(existing, touched.select(*months), schemas.GOLD_PARTITIONS)
    others = in_parts.join(touched, ["area_carga", "data_referencia"], "left_anti")
    replace_partitions(checkpointed(others.unionByName(days)), in_parts, daily_path, schemas.GOLD_PARTITIONS)


def start_daily_load_stream(
    spark: SparkSession,
    root: str,
    silver_path: str,
    daily_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: dict | None = None,
):
    """Start keeping the daily load table at ``daily_path`` current from landed load files."""
    require_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched_path = f"{daily_path.rstrip('/')}_touched/batch={batch_id}"
        update_daily_load(batch.sparkSession, silver_path, daily_path, batch, touched_path)

    return _run(load_landing_stream(spark, root, max_files_per_trigger, options), handle, checkpoint, available_now)


# -------------------------------------------------------------- station files

SNAPSHOTS = T.StructType(
    [T.StructField("ano", T.StringType()), T.StructField("stamp", T.StringType()), T.StructField("batch", T.LongType())]
)
ARRIVED_ROWS = T.StructType(
    [*schemas.SILVER_WEATHER.fields, T.StructField("line_no", T.IntegerType()), T.StructField("batch", T.LongType())]
)
MONTH = ("ano", "mes")


def _newest(snapshots: DataFrame) -> dict[str, str]:
    """Newest snapshot stamp of each archive year."""
    return dict(snapshots.groupBy("ano").agg(F.max("stamp")).collect())


def _of_snapshots(source: Column, newest: dict[str, str]) -> Column:
    """Whether a file belongs to one of the given (archive year, stamp) snapshots."""
    key = F.concat_ws("\u0001", segment_value(source, "ano"), segment_value(source, "ingestion_timestamp"))
    return key.isin(*["\u0001".join(pair) for pair in newest.items()])


def merge_station_batch(
    spark: SparkSession, silver_path: str, arrivals_path: str, batch: DataFrame, state_areas: DataFrame, batch_id: int
) -> None:
    """Merge a batch of station files into the Silver weather table.

    ``arrivals_path`` keeps what has arrived, by batch: the snapshots seen, and all rows
    of files that were in their year's newest snapshot then, rows that lost to others
    included. Silver is derived from it month by month, so a row can return when a newer
    snapshot takes away the one that won over it. Only months with new rows, or with
    rows of a snapshot that this batch replaces, are derived again. A batch that is
    replayed after a stop at any write replaces its own arrivals and derives the same
    months, whatever state Silver was left in.
    """
    require_utc(spark)
    snapshots_path, rows_path = f"{arrivals_path.rstrip('/')}/snapshots", f"{arrivals_path.rstrip('/')}/rows"
    files = file_index(batch)
    seen = files.where(F.col("ano").isNotNull() & F.col("stamp").isNotNull()).select("ano", "stamp").distinct()
    overwrite_partitions(seen.withColumn("batch", F.lit(batch_id).cast("long")), snapshots_path, ["batch"])
    snapshots = read_existing(spark, snapshots_path, SNAPSHOTS)
    if snapshots is None:
        return
    before = _newest(snapshots.where(F.col("batch") < batch_id))
    newest = _newest(snapshots.where(F.col("batch") <= batch_id))
    replaced = {year: stamp for year, stamp in before.items() if newest[year] > stamp}

    current = files.where(_of_snapshots(F.col("file_path"), newest)).select(*batch.columns)
    fresh = kept_rows(current, state_areas).withColumn("batch", F.lit(batch_id).cast("long"))
    overwrite_partitions(fresh.select(*ARRIVED_ROWS.names), rows_path, [*MONTH, "batch"])
    arrived = read_existing(spark, rows_path, ARRIVED_ROWS)
    if arrived is None:
        return
    arrived = arrived.where(F.col("batch") <= batch_id)
    touched = arrived.where((F.col("batch") == batch_id) | _of_snapshots(F.col("_source_file"), replaced))
    months = checkpointed(touched.select(*MONTH).distinct())
    rows = in_partitions(arrived, months, MONTH).where(_of_snapshots(F.col("_source_file"), newest))
    winners = deduplicate(rows)  # reads arrivals only, so it can be written over Silver as it is derived
    existing = read_existing(spark, silver_path, schemas.SILVER_WEATHER)
    if existing is None:
        write_partitioned(winners, silver_path, schemas.SILVER_WEATHER_PARTITIONS)
    else:
        replace_partitions(winners, in_partitions(existing, months, MONTH), silver_path, schemas.SILVER_WEATHER_PARTITIONS)


def start_silver_weather_stream(
    spark: SparkSession,
    root: str,
    state_areas: DataFrame,
    silver_path: str,
    arrivals_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: dict | None = None,
):
    """Start merging station files under ``root`` into the Silver weather table at ``silver_path``.

    ``arrivals_path`` belongs to this stream, like its checkpoint; see :func:`merge_station_batch`.
    """
    require_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_station_batch(batch.sparkSession, silver_path, arrivals_path, batch, state_areas, batch_id)

    return _run(station_file_stream(spark, root, max_files_per_trigger, options), handle, checkpoint, available_now)
