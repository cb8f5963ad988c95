"""Reports over the Gold tables: summaries, correlations, rankings and facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwx.functions.stats import exact_mean, exact_sum, pearson
from gridwx.functions.times import year_month_label
from gridwx.operators.scoring import LEVELS, level_order

RISK_VIEW_COLUMNS = (
    "area_carga",
    "data_referencia",
    "qtd_medicoes_demanda",
    "qtd_observacoes_clima",
    "qtd_estacoes",
    "carga_media_mwmed",
    "carga_minima_mwmed",
    "carga_maxima_mwmed",
    "amplitude_carga_mwmed",
    "temperatura_media_c",
    "temperatura_max_observada_c",
    "temperatura_min_observada_c",
    "umidade_media_pct",
    "precipitacao_total_mm",
    "radiacao_media_kj_m2",
    "vento_velocidade_media_ms",
    "risk_score",
    "nivel_risco",
    "ano",
    "mes",
)

TOP_DAY_COLUMNS = (
    "data_referencia",
    "area_carga",
    "risk_score",
    "nivel_risco",
    "carga_media_mwmed",
    "carga_maxima_mwmed",
    "temperatura_media_c",
    "temperatura_max_observada_c",
)
TOP_K = 20


def monthly_load_summary(daily_load: DataFrame) -> DataFrame:
    """Per area and Gold month: days, mean daily load, highest peak, mean daily amplitude."""
    return (
        daily_load.groupBy("area_carga", "ano", "mes")
        .agg(
            F.count(F.lit(1)).cast("long").alias("qtd_dias"),
            exact_mean("carga_media_mwmed").alias("media_mensal_mwmed"),
            F.max("carga_maxima_mwmed").alias("maior_pico_mensal_mwmed"),
            exact_mean("amplitude_carga_mwmed").alias("amplitude_media_diaria_mwmed"),
        )
        .orderBy("ano", "mes", "area_carga")
    )


def weather_coverage_summary(daily_weather: DataFrame) -> DataFrame:
    """Per area: days covered, first and last day, temperature, humidity, total rain, stations per day."""
    return (
        daily_weather.groupBy("area_carga")
        .agg(
            F.count(F.lit(1)).cast("long").alias("qtd_dias"),
            F.min("data_referencia").alias("inicio"),
            F.max("data_referencia").alias("fim"),
            exact_mean("temperatura_media_c").alias("temperatura_media_c"),
            F.max("temperatura_max_observada_c").alias("maior_temperatura_observada_c"),
            exact_mean("umidade_media_pct").alias("umidade_media_pct"),
            exact_sum("precipitacao_total_mm").alias("precipitacao_total_mm"),
            exact_mean("qtd_estacoes").alias("media_estacoes_por_dia"),
        )
        .orderBy("area_carga")
    )


def load_weather_correlation(joined_daily: DataFrame) -> DataFrame:
    """Per area: period, days, and the load-temperature correlations (mean-mean, peak-max)."""
    return joined_daily.groupBy("area_carga").agg(
        F.min("data_referencia").alias("inicio"),
        F.max("data_referencia").alias("fim"),
        F.count(F.lit(1)).cast("long").alias("qtd_dias"),
        pearson(F.col("carga_media_mwmed"), F.col("temperatura_media_c")).alias("correlacao_carga_temperatura_media"),
        pearson(F.col("carga_maxima_mwmed"), F.col("temperatura_max_observada_c")).alias(
            "correlacao_pico_temperatura_maxima"
        ),
    )


def area_month_correlation(joined_daily: DataFrame) -> DataFrame:
    """Per area and month: days and the correlation of daily mean load with mean temperature."""
    return joined_daily.groupBy("area_carga", "ano", "mes").agg(
        F.count(F.lit(1)).cast("long").alias("qtd_dias"),
        pearson(F.col("carga_media_mwmed"), F.col("temperatura_media_c")).alias("correlacao_carga_temperatura_media"),
    )


def risk_level_counts(scored: DataFrame) -> DataFrame:
    """Scored days per level over all areas, most frequent first; absent levels have no row."""
    return (
        scored.groupBy("nivel_risco")
        .agg(F.count(F.lit(1)).cast("long").alias("qtd_dias"))
        .orderBy(F.desc("qtd_dias"), F.asc("nivel_risco"))
    )


def top_critical_days(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most critical area-days: score, then peak load, descending; ties by area and day.

    Planned as a distributed top-k (each task keeps its best k, then one merge).
    """
    return (
        scored.orderBy(
            F.desc("risk_score"), F.desc("carga_maxima_mwmed"), F.asc("area_carga"), F.asc("data_referencia")
        )
        .limit(k)
        .select(*TOP_DAY_COLUMNS)
    )


def _kpis(grouped, extra=()):
    return grouped.agg(
        F.count(F.lit(1)).cast("long").alias("qtd_dias"),
        F.count_if(F.col("nivel_risco") == "ALTO").cast("long").alias("dias_alto"),
        exact_mean("risk_score").alias("risco_medio"),
        F.max("risk_score").cast("int").alias("maior_risco"),
        pearson(F.col("carga_media_mwmed"), F.col("temperatura_media_c")).alias("correlacao_carga_temperatura"),
        *extra,
    )


def area_scorecard(scored: DataFrame) -> DataFrame:
    """Per area: days, high-risk days, mean and maximum score, correlation, mean load and temperature."""
    return _kpis(
        scored.groupBy("area_carga"),
        (
            exact_mean("carga_media_mwmed").alias("carga_media_mwmed"),
            exact_mean("temperatura_media_c").alias("temperatura_media_c"),
        ),
    )


def monthly_risk_summary(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (extra keys,) area and month: days, mean and highest score, mean load and temperature, label."""
    agg = scored.groupBy(*by, "area_carga", "ano", "mes").agg(
        F.count(F.lit(1)).cast("long").alias("qtd_dias"),
        exact_mean("risk_score").alias("risco_medio"),
        F.max("risk_score").cast("int").alias("maior_risco"),
        exact_mean("carga_media_mwmed").alias("carga_media_mensal_mwmed"),
        exact_mean("temperatura_media_c").alias("temperatura_media_mensal_c"),
    )
    return agg.withColumn("ano_mes", year_month_label(F.col("ano"), F.col("mes"))).orderBy(*by, "ano", "mes")


def monthly_level_counts(scored: DataFrame) -> DataFrame:
    """Per area and month: scored days and the days at each level, zero counts kept."""
    return scored.groupBy("area_carga", "ano", "mes").agg(
        F.count(F.lit(1)).cast("long").alias("qtd_dias"),
        *[
            F.count_if(F.col("nivel_risco") == level).cast("long").alias("dias_" + level.lower())
            for level in LEVELS
        ],
    )


def risk_view(scored: DataFrame) -> DataFrame:
    """The twenty served columns of the scored table, ordered by day (a range-partitioned sort)."""
    return scored.select(*RISK_VIEW_COLUMNS).orderBy("data_referencia")


def risk_level_ordinal(scored: DataFrame) -> DataFrame:
    """Each scored day's level with its business order (NULL for an unknown label)."""
    return scored.select(
        "area_carga", "data_referencia", "nivel_risco", level_order(F.col("nivel_risco")).alias("nivel_ordem")
    )


def filter_facets(scored: DataFrame) -> DataFrame:
    """Filter options: areas (sorted), each area's months (sorted), and the levels present (business order).

    Values are made distinct first (partial aggregation); months are ranked
    within their area, areas and levels with a distributed global ordinal.
    """
    areas = scored.select(F.col("area_carga").alias("value")).where(F.col("value").isNotNull()).distinct()
    area_rows = global_ordinal(areas, "value").select(
        F.lit("area").alias("facet"), F.lit(None).cast("string").alias("area_carga"), "value", "ordinal"
    )
    months = scored.select("area_carga", F.col("mes").alias("value")).where(F.col("value").isNotNull()).distinct()
    month_rows = months.select(
        F.lit("month").alias("facet"),
        "area_carga",
        "value",
        F.row_number().over(Window.partitionBy("area_carga").orderBy("value")).cast("int").alias("ordinal"),
    )
    levels = scored.select(F.col("nivel_risco").alias("value")).where(F.col("value").isin(*LEVELS)).distinct()
    levels = levels.withColumn("_order", level_order(F.col("value")))
    level_rows = global_ordinal(levels, "_order").select(
        F.lit("level").alias("facet"), F.lit(None).cast("string").alias("area_carga"), "value", "ordinal"
    )
    return area_rows.unionByName(month_rows).unionByName(level_rows)


def global_ordinal(df: DataFrame, order: str, name: str = "ordinal") -> DataFrame:
    """Adds a 1-based position of each row in the ascending order of ``order`` (ties by arrival).

    Distributed: rows are range-partitioned and sorted within partitions; the
    position inside a partition comes from ``monotonically_increasing_id`` (whose
    low 33 bits count rows within a partition), and each partition's offset from
    a table with one row per partition. No step sees all rows.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, F.col(order)).sortWithinPartitions(F.col(order))
    ranged = ranged.withColumn("_id", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_id"), 33)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_pid"), 33)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_id", "_pid", "_local", "_offset"
    )


ELEVATED_LEVELS = ("MEDIO", "ALTO")


def critical_day_streaks(scored: DataFrame, levels: tuple[str, ...] = ELEVATED_LEVELS) -> DataFrame:
    """Runs of consecutive days at an elevated level, per area (gaps and islands).

    Elevated days are numbered within their area in day order; a day's date minus
    its number is constant along a run of consecutive days, so runs are groups
    of (area, that anchor). The window is partitioned by area, whose partition
    holds one row per elevated day.
    """
    elevated = scored.where(F.col("nivel_risco").isin(*levels)).select(
        "area_carga", "data_referencia", "risk_score", "nivel_risco"
    )
    w = Window.partitionBy("area_carga").orderBy("data_referencia")
    anchored = elevated.withColumn("_anchor", F.date_sub("data_referencia", F.row_number().over(w)))
    return anchored.groupBy("area_carga", "_anchor").agg(
        F.min("data_referencia").alias("inicio"),
        F.max("data_referencia").alias("fim"),
        F.count(F.lit(1)).cast("long").alias("qtd_dias"),
        F.count_if(F.col("nivel_risco") == "ALTO").cast("long").alias("dias_alto"),
        F.max("risk_score").cast("int").alias("maior_risco"),
    ).drop("_anchor")
