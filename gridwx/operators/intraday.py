"""Load readings within the day: the weather known at each, and the peaks that the grid has to carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwx.functions.stats import exact_mean
from gridwx.operators.rollups import valid_observations

HOUR = 3_600_000_000  # microseconds

#: Weather older than this isn't matched with a reading.
MAX_AGE = 3 * HOUR

#: Longest time over which a rise of load is measured.
RAMP = 3 * HOUR


def area_weather(silver_weather: DataFrame) -> DataFrame:
    """Weather of each area at each instant with an air temperature: stations and means."""
    return valid_observations(silver_weather).groupBy("area_carga", F.col("data_hora_utc").alias("clima_utc")).agg(
        F.count_distinct("codigo_estacao").alias("qtd_estacoes"),
        exact_mean("temperatura_ar_c").alias("temperatura_media_c"),
        exact_mean("umidade_relativa_pct").alias("umidade_media_pct"),
        exact_mean("radiacao_global_kj_m2").alias("radiacao_media_kj_m2"),
    )


def readings_with_weather(silver_load: DataFrame, silver_weather: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Every load reading with its area's last weather at that moment or up to ``max_age`` before.

    Time is cut into spans of ``max_age``. Weather also enters the span after its own, so
    each reading finds its weather within one span, and one ordered pass over a span
    matches them: no area's whole history meets in one task.
    """
    span = lambda instant: F.floor(F.unix_micros(instant) / max_age)
    weather = area_weather(silver_weather).withColumn("at", F.unix_micros("clima_utc"))
    weather = weather.withColumn("span", F.explode(F.array(span("clima_utc"), span("clima_utc") + 1)))
    weather = weather.select("area_carga", "span", "at", F.struct(*weather.drop("area_carga", "at", "span").columns).alias("clima"))
    reading = F.struct("referencia_utc", "data_referencia", "carga_global_mwmed")
    readings = silver_load.select("area_carga", span("referencia_utc").alias("span"), F.unix_micros("referencia_utc").alias("at"), reading.alias("reading"))
    # at the same instant weather comes first
    order = Window.partitionBy("area_carga", "span").orderBy("at", F.col("reading").isNotNull())
    both = readings.unionByName(weather, allowMissingColumns=True)
    known = F.last("clima", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    matched = both.withColumn("clima", known).where("reading is not null")
    age = F.col("at") - F.unix_micros("clima.clima_utc")
    matched = matched.withColumn("clima", F.when(age <= max_age, F.col("clima")))
    return matched.select(
        "area_carga",
        "reading.*",
        "clima.clima_utc",
        F.floor((F.col("at") - F.unix_micros("clima.clima_utc")) / 60_000_000).cast("int").alias("idade_minutos"),
        F.coalesce("clima.qtd_estacoes", F.lit(0)).cast("long").alias("qtd_estacoes"),
        "clima.temperatura_media_c",
        "clima.umidade_media_pct",
        "clima.radiacao_media_kj_m2",
    ).select("area_carga", "referencia_utc", "data_referencia", "carga_global_mwmed", "clima_utc", "idade_minutos",
             "qtd_estacoes", "temperatura_media_c", "umidade_media_pct", "radiacao_media_kj_m2")


def distributed_generation_peaks(silver_load: DataFrame) -> DataFrame:
    """Per area and publisher day: peak load, peak net of distributed generation, their shift, and the steepest rise.

    Readings without a net load count nowhere. The rise is the greatest one of net load
    within three hours of the day, 0 if it never rises. The earliest of equal peaks counts.
    """
    net = F.coalesce("carga_global_sem_mmgd_mwmed", F.col("carga_global_mwmed") - F.col("carga_mmgd_mwmed"))
    rows = silver_load.withColumn("net", net).where("net is not null")
    day = ["area_carga", "data_referencia"]
    recent = Window.partitionBy(*day).orderBy(F.unix_micros("referencia_utc")).rangeBetween(-RAMP, 0)
    rows = rows.withColumn("rise", F.col("net") - F.min("net").over(recent))
    peak = lambda c: F.max_by(F.struct("referencia_utc", F.col(c).alias("value")), F.struct(c, -F.unix_micros("referencia_utc")))
    days = rows.groupBy(*day).agg(
        F.count("*").alias("qtd_medicoes"), peak("carga_global_mwmed").alias("gross"), peak("net").alias("net"), F.max("rise").alias("rise")
    )
    shift = F.unix_micros("net.referencia_utc") - F.unix_micros("gross.referencia_utc")
    return days.select(
        *day,
        "qtd_medicoes",
        F.col("gross.value").alias("carga_maxima_mwmed"),
        F.col("gross.referencia_utc").alias("pico_utc"),
        F.col("net.value").alias("carga_liquida_maxima_mwmed"),
        F.col("net.referencia_utc").alias("pico_liquido_utc"),
        (shift / 60_000_000).cast("int").alias("deslocamento_minutos"),
        F.col("rise").alias("rampa_3h_mwmed"),
    )
