"""Load-request planning and landing: month windows, coverage of windows by landed files,
and landing fetched payloads as files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators.windows import month_windows, rejected_requests, window_coverage
from gridwx.session import fresh_dir
from gridwx.sources import raw
from gridwx.sources.fetch import fetch_archives, fetch_load_windows
from gridwx.sources.landing import expand_archives, land_archives, land_payloads, members_as_station_files


def plan_load_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month request windows of every valid load request, clipped to its range."""
    return month_windows(raw.load_requests(spark, tables_dir))


def rejected_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load requests whose start is after their end; they get no window."""
    return rejected_requests(raw.load_requests(spark, tables_dir))


def missing_load_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each planned window: covering landed files, their latest stamp, and whether none exists."""
    windows = month_windows(raw.load_requests(spark, tables_dir))
    return window_coverage(windows, raw.load_landings(spark, tables_dir).select("file_path"))


def land_load_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the payloads of ``load_landings`` as JSON files under a fresh shared folder.

    Returns one row per landed file; the files are written once, as the rows are
    computed, and the rows are kept in a checkpoint so that reading them again
    does not write again.
    """
    target = fresh_dir(spark, "landing", "load")
    landed = land_payloads(raw.load_landings(spark, tables_dir), target)
    return landed.checkpoint(eager=True)


# ------------------------------------------------------- reference SQL (DuckDB)

PLAN_LOAD_WINDOWS_SQL = """
WITH r AS (
  SELECT request_id, upper(trim(area_code)) AS area_code,
         TRY_CAST(trim(start_date) AS DATE) AS s, TRY_CAST(trim(end_date) AS DATE) AS e
  FROM load_requests
), m AS (
  SELECT request_id, area_code, s, e,
         unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS month
  FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
)
SELECT request_id, area_code, greatest(s, month::DATE) AS window_start,
       least(e, last_day(month::DATE)) AS window_end
FROM m
"""

MISSING_LOAD_WINDOWS_SQL = (
    "WITH w AS ("
    + PLAN_LOAD_WINDOWS_SQL
    + """), f AS (
  SELECT NULLIF(regexp_extract(file_path, '(?:^|/)area=([^/]*)', 1), '') AS area,
         TRY_CAST(NULLIF(regexp_extract(file_path, '(?:^|/)dat_inicio=([^/]*)', 1), '') AS DATE) AS d1,
         TRY_CAST(NULLIF(regexp_extract(file_path, '(?:^|/)dat_fim=([^/]*)', 1), '') AS DATE) AS d2,
         CASE WHEN regexp_matches(file_path, '(?:^|/)ingestion_timestamp=')
              THEN regexp_extract(file_path, '(?:^|/)ingestion_timestamp=([^/]*)', 1) END AS stamp
  FROM load_landings
)
SELECT w.request_id, w.area_code, w.window_start, w.window_end,
       count(f.area) AS n_files, max(f.stamp) AS latest_stamp, count(f.area) = 0 AS missing
FROM w LEFT JOIN f ON f.area = w.area_code AND f.d1 <= w.window_start AND f.d2 >= w.window_end
GROUP BY w.request_id, w.area_code, w.window_start, w.window_end"""
)


# ------------------------------------------------------------------ acquisition


def ingest_load_requests(requests: DataFrame, transport, url: str, target: str, stamp: str | None = None) -> DataFrame:
    """Plan month windows for every request, fetch each distinct (area, window) once, and land
    every non-empty payload under ``target`` with one ingestion stamp (fixed once, on the driver,
    so that a re-run task lands under the same folder). Returns one row per landed file."""
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H-%M-%SZ")
    windows = month_windows(requests)
    distinct = windows.groupBy("area_code", "window_start", "window_end").agg(F.min("request_id").alias("request_id"))
    fetched = fetch_load_windows(distinct, transport, url).where(F.col("n_records") > 0)
    payloads = fetched.select(
        F.concat(
            F.lit("area="), F.col("area_code"),
            F.lit("/dat_inicio="), F.date_format("window_start", "yyyy-MM-dd"),
            F.lit("/dat_fim="), F.date_format("window_end", "yyyy-MM-dd"),
            F.lit("/ingestion_timestamp=" + stamp + "/data.json"),
        ).alias("file_path"),
        F.to_timestamp(F.lit(stamp), "yyyy-MM-dd'T'HH-mm-ss'Z'").alias("modified_at"),
        F.col("payload").alias("content"),
    )
    return land_payloads(payloads, target)


def ingest_load_range(spark: SparkSession, area: str, start: str, end: str, transport, url: str, target: str,
                      stamp: str | None = None) -> DataFrame:
    """Entry point for one area and inclusive date range (a start after the end is an error)."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    request = spark.createDataFrame(
        [(0, area, start, end)], "request_id long, area_code string, start_date string, end_date string"
    )
    return ingest_load_requests(request, transport, url, target, stamp)


def ingest_weather_years(years: DataFrame, transport, url_template: str, target: str, stamp: str | None = None) -> DataFrame:
    """Download each year's archive, keep it under ``target/ano=<year>/ingestion_timestamp=<stamp>/``,
    and return its members shaped like the station-file table (ready for the weather job)."""
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H-%M-%SZ")
    archives = fetch_archives(years, transport, url_template).withColumn("ingestion_timestamp", F.lit(stamp))
    kept = land_archives(archives, target).checkpoint(eager=True)
    members = expand_archives(kept.select("ano", "ingestion_timestamp", "archive_path"))
    return members_as_station_files(members)


def ingest_weather_year(spark: SparkSession, year: int | str, transport, url_template: str, target: str,
                        stamp: str | None = None) -> DataFrame:
    """Entry point for one archive year."""
    years = spark.createDataFrame([(str(year),)], "ano string")
    return ingest_weather_years(years, transport, url_template, target, stamp)

REJECTED_LOAD_REQUESTS_SQL = """
SELECT request_id, upper(trim(area_code)) AS area_code,
       TRY_CAST(trim(start_date) AS DATE) AS start_date, TRY_CAST(trim(end_date) AS DATE) AS end_date
FROM load_requests
WHERE NOT coalesce(TRY_CAST(trim(start_date) AS DATE) <= TRY_CAST(trim(end_date) AS DATE), false)
"""
