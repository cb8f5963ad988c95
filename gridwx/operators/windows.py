"""Request windows: calendar-month slices of requested date ranges, and their landing coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.functions.paths import segment_value
from gridwx.functions.text import strip_ws
from gridwx.functions.times import parse_iso_date


def normalized_requests(requests: DataFrame) -> DataFrame:
    """(request_id, area_code, start, end, valid): area stripped and upper-cased, dates parsed."""
    start = parse_iso_date(F.col("start_date"))
    end = parse_iso_date(F.col("end_date"))
    return requests.select(
        "request_id",
        F.upper(strip_ws(F.col("area_code"))).alias("area_code"),
        start.alias("start"),
        end.alias("end"),
        (start.isNotNull() & end.isNotNull() & (start <= end)).alias("valid"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that yield no window: start after end (or a date that does not parse)."""
    return normalized_requests(requests).where(~F.col("valid")).select(
        "request_id", "area_code", F.col("start").alias("start_date"), F.col("end").alias("end_date")
    )


def month_windows(requests: DataFrame) -> DataFrame:
    """One row per calendar month that a valid request's inclusive range touches, clipped to the range.

    The windows of a request tile its range without gaps or overlaps; a range
    inside one month gives one window. Generated per request with ``sequence``,
    so no shuffle is involved.
    """
    valid = normalized_requests(requests).where(F.col("valid"))
    months = valid.select(
        "request_id",
        "area_code",
        "start",
        "end",
        F.explode(
            F.sequence(F.trunc("start", "MM"), F.trunc("end", "MM"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    return months.select(
        "request_id",
        "area_code",
        F.greatest(F.col("start"), F.col("month")).alias("window_start"),
        F.least(F.col("end"), F.last_day("month")).alias("window_end"),
    )


def window_coverage(windows: DataFrame, landings: DataFrame) -> DataFrame:
    """For each window: landed files whose area equals its area and whose range contains it.

    Files are first reduced to one row per (area, dat_inicio, dat_fim) with their
    count and greatest stamp; each range is spread over the calendar months it
    touches, and windows join on (area, month) before the containment test, so
    no window is paired with files of other months.
    """
    files = landings.select(
        segment_value(F.col("file_path"), "area").alias("area"),
        parse_iso_date(segment_value(F.col("file_path"), "dat_inicio")).alias("d1"),
        parse_iso_date(segment_value(F.col("file_path"), "dat_fim")).alias("d2"),
        segment_value(F.col("file_path"), "ingestion_timestamp").alias("stamp"),
    ).where(F.col("area").isNotNull() & F.col("d1").isNotNull() & F.col("d2").isNotNull() & (F.col("d1") <= F.col("d2")))
    ranges = files.groupBy("area", "d1", "d2").agg(
        F.count(F.lit(1)).alias("n"), F.max("stamp").alias("stamp")
    )
    spread = ranges.withColumn(
        "month", F.explode(F.sequence(F.trunc("d1", "MM"), F.trunc("d2", "MM"), F.expr("INTERVAL 1 MONTH")))
    )
    w = windows.withColumn("month", F.trunc("window_start", "MM"))
    cond = (
        (w["area_code"] == spread["area"])
        & (w["month"] == spread["month"])
        & (spread["d1"] <= w["window_start"])
        & (spread["d2"] >= w["window_end"])
    )
    joined = w.join(spread, cond, "left")
    out = joined.groupBy("request_id", "area_code", "window_start", "window_end").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_files"),
        F.max("stamp").alias("latest_stamp"),
    )
    return out.withColumn("missing", F.col("n_files") == 0)
