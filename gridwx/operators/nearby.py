"""Missing hourly temperatures, estimated from the stations around.

A station's day is one row with its hourly temperatures. Days with gaps are matched with
station days in the same or an adjoining cube of a grid through the globe, whose edge is the
reach, so stations far apart never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwx.sources.tables import stored

EARTH_KM = 6371.0
REACH_KM = 300.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points, in degrees, along the sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    inner = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def _cube(reach: float) -> Column:
    """Grid cube of a station: a straight line is never longer than the way along the sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.array(*[F.floor(c * (EARTH_KM / (reach * 1.001))).cast("long") for c in place])


def station_days(silver_weather: DataFrame) -> DataFrame:
    """One row per station and day: area and coordinates of its latest row, and its temperatures by hour.

    Only readings at whole hours count; an hour without a temperature is not in the map.
    """
    seconds = F.unix_micros("data_hora_utc") / 1_000_000 - F.unix_date("data_referencia") * 86_400
    hour = seconds / 3600
    held = F.when((hour == F.floor(hour)) & F.col("temperatura_ar_c").isNotNull(), F.struct(hour.cast("int"), "temperatura_ar_c"))
    return (
        silver_weather.groupBy("codigo_estacao", "data_referencia")
        .agg(
            F.max_by(F.struct("area_carga", "latitude", "longitude"), "data_hora_utc").alias("latest"),
            F.map_from_entries(F.collect_list(held)).alias("temperatures"),
        )
        .select("codigo_estacao", "data_referencia", "latest.*", "temperatures")
    )


def estimated_hours(days: DataFrame, reach: float = REACH_KM) -> DataFrame:
    """Estimates for the hours that station days lack: the mean of all stations in reach, weighted by 1 / km²."""
    placed = days.where("latitude is not null and longitude is not null").withColumn("cube", _cube(reach))
    beside = F.array(*[F.array(*[F.lit(step) for step in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    cube = F.zip_with("cube", "step", lambda c, s: c + s)
    gaps = placed.where(F.size("temperatures") < 24).withColumn("step", F.explode(beside)).withColumn("cube", cube).alias("gap")
    known = placed.where(F.size("temperatures") > 0).alias("near")
    pairs = gaps.join(known, ["data_referencia", "cube"]).where("gap.codigo_estacao != near.codigo_estacao")
    km = great_circle_km(*[F.col(f"{side}.{c}") for side in ("gap", "near") for c in ("latitude", "longitude")])
    pairs = pairs.withColumn("km", km).where(F.col("km") <= reach)
    wanted = F.map_filter("near.temperatures", lambda hour, _: ~F.map_contains_key("gap.temperatures", hour))
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    offered = pairs.select("gap.codigo_estacao", "data_referencia", weight.alias("weight"), F.explode(wanted).alias("hour", "value"))
    return offered.groupBy("codigo_estacao", "data_referencia", "hour").agg(
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("estimate"), F.count("*").alias("qtd_vizinhas")
    )


def fill_temperature_gaps(silver_weather: DataFrame) -> DataFrame:
    """All 24 hours of every station day, with measured temperatures and estimates for the missing ones.

    A station without coordinates gets no estimate and gives none. Estimates rest on
    measured temperatures only. An hour without stations in reach stays NULL. The station
    days are stored first, as three steps read them and each would derive the readings anew.
    """
    days = stored(station_days(silver_weather), "station-days")
    hours = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    measured = F.try_element_at("temperatures", F.col("hour"))
    rows = hours.select("codigo_estacao", "data_referencia", "hour", "area_carga", measured.alias("temperatura_medida_c"))
    rows = rows.join(estimated_hours(days), ["codigo_estacao", "data_referencia", "hour"], "left")
    instant = F.timestamp_seconds(F.unix_date("data_referencia").cast("long") * 86_400 + F.col("hour") * 3600)
    return rows.select(
        "codigo_estacao",
        instant.alias("data_hora_utc"),
        "data_referencia",
        "area_carga",
        "temperatura_medida_c",
        F.coalesce("temperatura_medida_c", "estimate").alias("temperatura_c"),
        F.coalesce("qtd_vizinhas", F.lit(0)).cast("long").alias("qtd_vizinhas"),
    )
