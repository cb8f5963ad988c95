"""Silver weather: the newest snapshot of hourly station files to the typed, deduplicated table.

Steps: keep each archive year's newest snapshot and the .CSV/.csv members;
decode Latin-1; read the preamble into station attributes; ignore files whose
state is not in the state map (exact, case-sensitive) or with no date or hour
column; map the headers; explode the body into readings (sentinels and
unparseable measures become NULL, the instant is the date plus the first four
digits of the hour, in UTC); drop rows with no state, station code or instant;
keep one row per (codigo_estacao, data_hora_utc), the greater file path and
then the later line winning; write Parquet partitioned by area_carga, uf, ano, mes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.operators import quality
from gridwx.operators.dedup import keep_winner, weather_winner_order
from gridwx.session import fresh_dir, require_utc
from gridwx.sources import raw
from gridwx.sources import station_files as sf
from gridwx.sources.tables import read_typed, write_partitioned

# Rows need a state, a station code and an instant. A processed file always has a
# known (non-NULL) state; files without a station code are left out when their
# bodies are exploded, so only the instant is tested row by row.
ROW_KEYS = ("data_hora_utc",)


def kept_rows(files: DataFrame, state_areas: DataFrame) -> DataFrame:
    """Typed readings of the processed files after the NULL-key drop, before deduplication."""
    rows = sf.body_rows(sf.classified_files(files, state_areas), with_station_code_only=True)
    return quality.drop_null_keys(rows, ROW_KEYS)


def deduplicate(rows: DataFrame) -> DataFrame:
    winners = keep_winner(rows, schemas.SILVER_WEATHER_KEY, weather_winner_order())
    return winners.select(*schemas.names(schemas.SILVER_WEATHER))


def silver_weather_frame(files: DataFrame, state_areas: DataFrame, check: str = "none") -> DataFrame:
    """Silver weather rows as a lazy DataFrame.

    ``check='full'`` first fails when no file is processed or no row remains (an
    extra pass); by default an empty input simply gives an empty table.
    """
    require_utc(files.sparkSession)
    rows = kept_rows(files, state_areas)
    if check == "full":
        quality.require_rows(rows, "weather rows after the NULL-key drop (or no processed file)")
    return deduplicate(rows)


@dataclass
class SilverWeatherResult:
    path: str
    file_report: str
    rows_dropped: int
    rows_before: int
    rows_after: int


def build_silver_weather(files: DataFrame, state_areas: DataFrame, target: str) -> SilverWeatherResult:
    """Build and write the Silver weather table at ``target``, replacing it.

    Every file's status (processed, or the reason it was ignored) and its body lines are
    written as a small table at ``target + '_files'``; the job fails when no file is
    processed or no row remains, before the Silver table is written. The files are parsed
    once for that report and once more for the rows, since parsed bodies are many times
    as large as the files and nothing keeps them in between. Rows kept before
    deduplication are counted while the table is written, and the NULL-key drop
    is their difference from the processed files' body lines.
    """
    spark = files.sparkSession
    require_utc(spark)
    classified = sf.classified_files(files, state_areas)
    report = target.rstrip("/") + "_files"
    processed = F.col("status") == "processed"
    lines = F.when(processed, F.size("body")).cast("long").alias("body_lines")
    has_rows = F.when(processed, F.col("codigo_estacao").isNotNull() & sf.has_instant()).alias("has_rows")
    classified.select("file_path", "status", lines, has_rows).write.mode("overwrite").parquet(report)
    found = spark.read.parquet(report).where(processed)
    n_files, n_kept, body_lines = found.agg(F.count("*"), F.count_if("has_rows"), F.sum("body_lines")).first()
    if n_files == 0:
        raise quality.DataQualityError("no station file was processed")
    if n_kept == 0:
        raise quality.DataQualityError("no weather row remains after the NULL-key drop")
    rows = quality.drop_null_keys(sf.body_rows(classified, with_station_code_only=True), ROW_KEYS)
    observed = Observation("kept_rows")
    silver = deduplicate(rows.observe(observed, F.count(F.lit(1)).alias("kept")))
    write_partitioned(silver, target, schemas.SILVER_WEATHER_PARTITIONS)
    kept = int(observed.get["kept"])
    after = spark.read.parquet(target).count()
    return SilverWeatherResult(target, report, int(body_lines) - kept, kept, after)


def read_silver_weather(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.SILVER_WEATHER)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return raw.station_files(spark, tables_dir), raw.state_areas(spark, tables_dir)


# ---------------------------------------------------------------- entry points


def silver_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the Silver weather table into the shared folder and read it back."""
    target = fresh_dir(spark, "silver", "inmet_observacoes_horarias")
    build_silver_weather(*_inputs(spark, tables_dir), target)
    return read_silver_weather(spark, target)


def latest_weather_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive year, the newest snapshot stamp with its file count and bytes."""
    return sf.latest_snapshot(raw.station_files(spark, tables_dir, with_content=False))


def station_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station attributes from the preamble of each newest-snapshot CSV file with 8 or more lines."""
    files = raw.station_files(spark, tables_dir)
    marked = sf.mark_latest(files).where(F.col("in_latest") & F.col("is_csv"))
    decoded = sf.decode_lines(marked).where(F.col("n_lines") >= sf.PREAMBLE_LINES)
    return sf.with_preamble(decoded).select("file_path", *sf.STATION_ATTRIBUTES)


def station_header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, canonical column, 1-based position, header text) for each mapped header."""
    files = raw.station_files(spark, tables_dir)
    marked = sf.mark_latest(files).where(F.col("in_latest") & F.col("is_csv"))
    decoded = sf.decode_lines(marked).where(F.col("n_lines") >= sf.HEADER_LINE)
    mapped = sf.with_header(decoded)
    return mapped.select("file_path", F.inline("header_map")).select(
        "file_path", "column_name", F.col("position").cast("int"), "header_text"
    )


def station_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station file: processed or the reason it was ignored, with body and kept row counts."""
    classified = sf.classified_files(*_inputs(spark, tables_dir))
    return _audit(classified)


def _audit(classified: DataFrame) -> DataFrame:
    return sf.file_row_counts(classified).select("file_path", "status", "body_lines", "rows_kept")


def weather_null_key_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per processed file with dropped rows: rows with no station code, no instant, or either."""
    counts = sf.file_row_counts(sf.classified_files(*_inputs(spark, tables_dir)))
    return counts.where((F.col("status") == "processed") & (F.col("dropped") > 0)).select(
        "file_path", "null_station", "null_instant", "dropped"
    )


def weather_dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows before and after deduplication, and the difference."""
    require_utc(spark)
    return quality.dedup_audit(kept_rows(*_inputs(spark, tables_dir)), schemas.SILVER_WEATHER_KEY)


def weather_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hours held by more than one row: rows, files, winning file, whether readings differ."""
    require_utc(spark)
    rows = kept_rows(*_inputs(spark, tables_dir))
    changed = F.lit(False)
    for m in schemas.WEATHER_MEASURES:
        some_null = (F.count(m) > 0) & (F.count(m) < F.count(F.lit(1)))
        changed = changed | some_null | F.coalesce(F.min(m) != F.max(m), F.lit(False))
    per_key = rows.groupBy(*schemas.SILVER_WEATHER_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_source_file").alias("n_files"),
        F.max("_source_file").alias("winning_file"),
        changed.alias("changed"),
    )
    return per_key.where(F.col("n_rows") > 1).select(
        "codigo_estacao",
        "data_hora_utc",
        F.col("n_rows").cast("long"),
        F.col("n_files").cast("long"),
        "winning_file",
        "changed",
    )


def weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct stations, first and last hourly instant of Silver weather."""
    return profile(silver_weather_frame(*_inputs(spark, tables_dir)))


def profile(silver: DataFrame) -> DataFrame:
    """One row that sums up a Silver weather table; a blank station code counts as a station."""
    return silver.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("codigo_estacao").cast("long").alias("n_stations"),
        F.min("data_hora_utc").alias("first_utc"),
        F.max("data_hora_utc").alias("last_utc"),
    )


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station: attributes from its latest hour, hours held, span and source files."""
    silver = silver_weather_frame(*_inputs(spark, tables_dir))
    latest = F.max_by(
        F.struct("estacao_nome", "uf", "area_carga", "latitude", "longitude", "altitude_m"), F.col("data_hora_utc")
    )
    per = silver.groupBy("codigo_estacao").agg(
        latest.alias("a"),
        F.count(F.lit(1)).cast("long").alias("n_hours"),
        F.count("temperatura_ar_c").cast("long").alias("n_temperature_hours"),
        F.min("data_hora_utc").alias("first_utc"),
        F.max("data_hora_utc").alias("last_utc"),
        F.count_distinct("_source_file").cast("long").alias("n_files"),
    )
    return per.select(
        "codigo_estacao",
        "a.estacao_nome",
        "a.uf",
        "a.area_carga",
        "a.latitude",
        "a.longitude",
        "a.altitude_m",
        "n_hours",
        "n_temperature_hours",
        "first_utc",
        "last_utc",
        "n_files",
    )


def station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct stations per area, plus one row (area NULL) for the whole table.

    Stations are first reduced to distinct (area, station) pairs, so the per-area
    and overall counts run on that small set.
    """
    silver = silver_weather_frame(*_inputs(spark, tables_dir))
    pairs = silver.select("area_carga", "codigo_estacao").distinct()
    per_area = pairs.groupBy("area_carga").agg(F.count(F.lit(1)).cast("long").alias("n_stations"))
    overall = pairs.agg(F.count_distinct("codigo_estacao").cast("long").alias("n_stations")).select(
        F.lit(None).cast("string").alias("area_carga"), "n_stations"
    )
    return per_area.where(F.col("area_carga").isNotNull()).unionByName(overall)


def station_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: hourly rows, rows with air temperature, and whether all 24 have it."""
    silver = silver_weather_frame(*_inputs(spark, tables_dir))
    per = silver.groupBy("codigo_estacao", "data_referencia").agg(
        F.max_by("area_carga", "data_hora_utc").alias("area_carga"),
        F.count(F.lit(1)).cast("long").alias("n_hours"),
        F.count("temperatura_ar_c").cast("long").alias("n_temperature_hours"),
    )
    return per.withColumn("complete", F.col("n_temperature_hours") == 24)


def partition_slice_weather(
    spark: SparkSession,
    tables_dir: str,
    area: str = "CSE",
    uf: str = "QZ",
    ano: str = "2025",
    mes: str = "01",
) -> DataFrame:
    """One area, state and month of the stored Silver weather table, read by partition values only."""
    target = fresh_dir(spark, "silver", "inmet_observacoes_horarias")
    build_silver_weather(*_inputs(spark, tables_dir), target)
    return read_silver_weather(spark, target).where(
        (F.col("area_carga") == area) & (F.col("uf") == uf) & (F.col("ano") == ano) & (F.col("mes") == mes)
    )


# ------------------------------------------------------- reference SQL (DuckDB)

LATEST_WEATHER_SNAPSHOT_SQL = """
WITH f AS (
  SELECT NULLIF(regexp_extract(file_path, '(?:^|/)ano=([^/]*)', 1), '') AS ano,
         CASE WHEN regexp_matches(file_path, '(?:^|/)ingestion_timestamp=')
              THEN regexp_extract(file_path, '(?:^|/)ingestion_timestamp=([^/]*)', 1) END AS stamp,
         length
  FROM station_files
), s AS (
  SELECT ano, stamp, count(*) AS n_files, sum(length) AS n_bytes
  FROM f WHERE ano IS NOT NULL AND stamp IS NOT NULL GROUP BY ano, stamp
)
SELECT ano, stamp AS latest_stamp, n_files, n_bytes
FROM s QUALIFY row_number() OVER (PARTITION BY ano ORDER BY stamp DESC) = 1
"""


def outage_runs(silver: DataFrame, min_hours: int = 1) -> DataFrame:
    """Runs of consecutive hours without an air temperature, per station (gaps and islands).

    Each station's hours with a temperature are ordered; the hours strictly
    between two consecutive ones form an outage when there are at least
    ``min_hours`` of them. Windows are partitioned by station, so a partition
    holds one station's hours (one row per hour of its span).
    """
    from pyspark.sql import Window

    present = silver.where(F.col("temperatura_ar_c").isNotNull()).select("codigo_estacao", "area_carga", "data_hora_utc")
    w = Window.partitionBy("codigo_estacao").orderBy("data_hora_utc")
    nxt = present.withColumn("_next", F.lead("data_hora_utc").over(w))
    gap = ((F.unix_seconds("_next") - F.unix_seconds("data_hora_utc")) / 3600 - 1).cast("long")
    return (
        nxt.where(F.col("_next").isNotNull())
        .withColumn("missing_hours", gap)
        .where(F.col("missing_hours") >= min_hours)
        .select(
            "codigo_estacao",
            "area_carga",
            (F.col("data_hora_utc") + F.expr("INTERVAL 1 HOUR")).alias("outage_start"),
            (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("outage_end"),
            "missing_hours",
        )
    )


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outage runs of every station in the Silver weather table."""
    return outage_runs(silver_weather_frame(*_inputs(spark, tables_dir)))
