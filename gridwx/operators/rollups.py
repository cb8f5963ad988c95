"""Daily Gold rollups per load area: load, weather, and their join.

Both sides are reduced to one row per (area, day) before they meet, so the join
moves only daily rows. The aggregates are partial on the executors (map-side
combine), which keeps a hot area's many readings from reaching one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.functions.stats import exact_mean, exact_sum, nearest_rank, safe_ratio
from gridwx.functions.times import month_key, year_key

DAY_KEY = ("area_carga", "data_referencia")


def _with_partition_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("ano", year_key(F.col("data_referencia"))).withColumn(
        "mes", month_key(F.col("data_referencia"))
    )


def daily_load(silver_load: DataFrame) -> DataFrame:
    """One row per (area_carga, data_referencia), the publisher's day, with load statistics."""
    agg = silver_load.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("qtd_medicoes"),
        F.min("referencia_utc").alias("primeira_medicao_utc"),
        F.max("referencia_utc").alias("ultima_medicao_utc"),
        exact_mean("carga_global_mwmed").alias("carga_media_mwmed"),
        F.min("carga_global_mwmed").alias("carga_minima_mwmed"),
        F.max("carga_global_mwmed").alias("carga_maxima_mwmed"),
        exact_mean("carga_mmgd_mwmed").alias("carga_mmgd_media_mwmed"),
        exact_mean("carga_supervisionada_mwmed").alias("carga_supervisionada_media_mwmed"),
        exact_mean("carga_nao_supervisionada_mwmed").alias("carga_nao_supervisionada_media_mwmed"),
    )
    agg = agg.withColumn("amplitude_carga_mwmed", F.col("carga_maxima_mwmed") - F.col("carga_minima_mwmed"))
    return _with_partition_keys(agg).select(*schemas.names(schemas.DAILY_LOAD))


def valid_observations(silver_weather: DataFrame) -> DataFrame:
    """Readings with area, day and air temperature all present; the others count nowhere."""
    return silver_weather.where(
        F.col("area_carga").isNotNull() & F.col("data_referencia").isNotNull() & F.col("temperatura_ar_c").isNotNull()
    )


def daily_weather(silver_weather: DataFrame) -> DataFrame:
    """One row per (area_carga, data_referencia), the UTC day, over valid readings.

    Observed maximum and minimum come from the air temperature; means weight
    readings, not stations; rain is summed over all readings with NULL as 0.
    """
    valid = valid_observations(silver_weather)
    agg = valid.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("qtd_observacoes_horarias"),
        F.count_distinct("codigo_estacao").alias("qtd_estacoes"),
        exact_mean("temperatura_ar_c").alias("temperatura_media_c"),
        F.max("temperatura_ar_c").alias("temperatura_max_observada_c"),
        F.min("temperatura_ar_c").alias("temperatura_min_observada_c"),
        exact_mean("temperatura_max_c").alias("temperatura_max_media_estacoes_c"),
        exact_mean("temperatura_min_c").alias("temperatura_min_media_estacoes_c"),
        exact_mean("umidade_relativa_pct").alias("umidade_media_pct"),
        exact_sum(F.coalesce(F.col("precipitacao_total_mm"), F.lit(0.0))).alias("precipitacao_total_mm"),
        exact_mean("radiacao_global_kj_m2").alias("radiacao_media_kj_m2"),
        exact_mean("vento_velocidade_ms").alias("vento_velocidade_media_ms"),
    )
    return _with_partition_keys(agg).select(*schemas.names(schemas.DAILY_WEATHER))


def join_daily(load_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Inner join of daily load and weather on area and day (no day shift), plus load per degree."""
    d = load_days.select(
        *DAY_KEY,
        F.col("qtd_medicoes").alias("qtd_medicoes_demanda"),
        "carga_media_mwmed",
        "carga_minima_mwmed",
        "carga_maxima_mwmed",
        "amplitude_carga_mwmed",
    )
    c = weather_days.select(
        *DAY_KEY,
        F.col("qtd_observacoes_horarias").alias("qtd_observacoes_clima"),
        "qtd_estacoes",
        "temperatura_media_c",
        "temperatura_max_observada_c",
        "temperatura_min_observada_c",
        "umidade_media_pct",
        "precipitacao_total_mm",
        "radiacao_media_kj_m2",
        "vento_velocidade_media_ms",
    )
    joined = d.join(c, list(DAY_KEY), "inner")
    joined = joined.withColumn(
        "carga_por_grau_mwmed", safe_ratio(F.col("carga_media_mwmed"), F.col("temperatura_media_c"))
    )
    return _with_partition_keys(joined).select(*schemas.names(schemas.LOAD_WEATHER_DAILY))


def join_coverage(load_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Per area: days with load only, weather only, and both (what the inner join keeps)."""
    d = load_days.select(*DAY_KEY, F.lit(True).alias("_load"))
    c = weather_days.select(*DAY_KEY, F.lit(True).alias("_weather"))
    both = d.join(c, list(DAY_KEY), "full_outer")
    has_load = F.coalesce(F.col("_load"), F.lit(False))
    has_weather = F.coalesce(F.col("_weather"), F.lit(False))
    return both.groupBy("area_carga").agg(
        F.count_if(has_load & ~has_weather).cast("long").alias("load_only_days"),
        F.count_if(~has_load & has_weather).cast("long").alias("weather_only_days"),
        F.count_if(has_load & has_weather).cast("long").alias("joined_days"),
    )


def daily_peak_conditions(silver_load: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Per area and publisher day: its peak load, and the area's weather in that clock hour.

    The earliest of equal peaks counts. The hour may lie on the next UTC day. Readings
    without an air temperature count nowhere; a day without weather has no stations and
    NULL means. Weather is reduced to area-hours before the join.
    """
    order = F.struct("carga_global_mwmed", -F.unix_micros("referencia_utc"))
    reading = F.struct("referencia_utc", "carga_global_mwmed", "carga_mmgd_mwmed")
    peaks = silver_load.groupBy(*DAY_KEY).agg(F.max_by(reading, order).alias("peak"))
    peaks = peaks.withColumn("hour", F.date_trunc("hour", "peak.referencia_utc"))
    hours = (
        valid_observations(silver_weather)
        .groupBy("area_carga", F.date_trunc("hour", "data_hora_utc").alias("hour"))
        .agg(
            F.count_distinct("codigo_estacao").alias("stations"),
            exact_mean("temperatura_ar_c").alias("temperatura_media_c"),
            exact_mean("umidade_relativa_pct").alias("umidade_media_pct"),
            exact_mean("radiacao_global_kj_m2").alias("radiacao_media_kj_m2"),
        )
    )
    return peaks.join(hours, ["area_carga", "hour"], "left").select(
        *DAY_KEY,
        F.col("peak.referencia_utc").alias("pico_utc"),
        F.col("peak.carga_global_mwmed").alias("carga_maxima_mwmed"),
        F.col("peak.carga_mmgd_mwmed").alias("carga_mmgd_mwmed"),
        F.coalesce("stations", F.lit(0)).cast("long").alias("qtd_estacoes"),
        "temperatura_media_c",
        "umidade_media_pct",
        "radiacao_media_kj_m2",
    )


def area_month_profile(silver_weather: DataFrame) -> DataFrame:
    """Per area and month of valid readings: temperature percentiles (nearest rank) and rain.

    Percentiles come from the number of readings at each temperature, so a month's
    readings never meet in one task.
    """
    month = ["area_carga", "ano", "mes"]
    valid = _with_partition_keys(valid_observations(silver_weather))
    rain = F.coalesce("precipitacao_total_mm", F.lit(0.0))
    # one row per station and temperature, which both branches below share
    counted = valid.groupBy(*month, "codigo_estacao", "temperatura_ar_c").agg(F.count(F.lit(1)).alias("n"), exact_sum(rain).alias("rain"))
    totals = counted.groupBy(*month).agg(
        F.sum("n").alias("qtd_observacoes"),
        F.count_distinct("codigo_estacao").alias("qtd_estacoes"),
        exact_sum("rain").alias("precipitacao_total_mm"),
    )
    values = counted.groupBy(*month, "temperatura_ar_c").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*month)
    ranked = values.select(
        *month,
        "temperatura_ar_c",
        F.sum("n").over(whole.orderBy("temperatura_ar_c").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n").over(whole).alias("total"),
    )
    at = lambda p: F.min(F.when(F.col("upto") >= nearest_rank(p, F.col("total")), F.col("temperatura_ar_c")))
    percentiles = ranked.groupBy(*month).agg(*[at(f"0.{p}").alias(f"p{p}_temperatura_c") for p in (10, 50, 90)])
    return totals.join(percentiles, month).select(
        *month,
        "qtd_observacoes",
        "qtd_estacoes",
        "p10_temperatura_c",
        "p50_temperatura_c",
        "p90_temperatura_c",
        "precipitacao_total_mm",
        (F.col("precipitacao_total_mm") / F.col("qtd_estacoes")).alias("precipitacao_por_estacao_mm"),
    )
