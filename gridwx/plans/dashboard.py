"""Dashboard slices: saved filter choices applied to the scored table.

A selection names one area, a list of months and a list of levels. Each
selection is exploded into its distinct (area, month, level) choices, and the
choices are equi-joined with the scored days on (area_carga, mes, nivel_risco):
the join emits exactly the slice rows, hash-partitioned on all three keys,
with no per-selection filter over a whole area. Comparisons are exact, so an
unpadded month or a lower-case level matches nothing, and an empty list gives
an empty slice. Scores stay those computed over all days of the area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwx.functions.stats import exact_mean, pearson
from gridwx.operators import reports
from gridwx.operators.joins import broadcast_if_small
from gridwx.operators.scoring import LEVELS
from gridwx.plans.gold import GoldPlan
from gridwx.sources import raw

TOP_K = 20


def selection_choices(selections: DataFrame) -> DataFrame:
    """(selection_id, area_carga, mes, nivel_risco): one row per distinct choice of a selection."""
    months = selections.select(
        "selection_id", "area_code", "levels", F.explode(F.array_distinct("months")).alias("mes")
    )
    return months.select(
        "selection_id",
        F.col("area_code").alias("area_carga"),
        "mes",
        F.explode(F.array_distinct("levels")).alias("nivel_risco"),
    )


def slice_days(selections: DataFrame, scored: DataFrame) -> DataFrame:
    """Scored days of every selection: selection_id plus the served columns of each day."""
    choices = broadcast_if_small(selection_choices(selections))
    days = scored.select(*reports.RISK_VIEW_COLUMNS)
    joined = days.join(choices, ["area_carga", "mes", "nivel_risco"], "inner")
    return joined.select("selection_id", *reports.RISK_VIEW_COLUMNS)


def slice_risk_distribution(days: DataFrame) -> DataFrame:
    """Per selection with data: one row per level (business order) with its day count, zeros kept."""
    counts = days.groupBy("selection_id").agg(
        *[F.count_if(F.col("nivel_risco") == lvl).cast("long").alias(lvl) for lvl in LEVELS]
    )
    stacked = F.array(
        *[
            F.struct(F.lit(lvl).alias("nivel_risco"), F.lit(i + 1).alias("nivel_ordem"), F.col(lvl).alias("qtd_dias"))
            for i, lvl in enumerate(LEVELS)
        ]
    )
    return counts.select("selection_id", F.inline(stacked)).select(
        "selection_id", "nivel_risco", F.col("nivel_ordem").cast("int"), F.col("qtd_dias").cast("long")
    )


def slice_kpis(days: DataFrame) -> DataFrame:
    """Per selection with data: days, high-risk days, mean and maximum score, load-temperature correlation."""
    return days.groupBy("selection_id").agg(
        F.count(F.lit(1)).cast("long").alias("dias_analisados"),
        F.count_if(F.col("nivel_risco") == "ALTO").cast("long").alias("dias_alto"),
        exact_mean("risk_score").alias("risco_medio"),
        F.max("risk_score").cast("int").alias("maior_risco"),
        pearson(F.col("carga_media_mwmed"), F.col("temperatura_media_c")).alias("correlacao_carga_temperatura"),
    )


def slice_top_days(days: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per selection, its k most critical days (score, then peak load, descending; then day)."""
    w = Window.partitionBy("selection_id").orderBy(
        F.desc("risk_score"), F.desc("carga_maxima_mwmed"), F.asc("data_referencia")
    )
    ranked = days.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "selection_id",
        F.col("rank").cast("int"),
        "data_referencia",
        "area_carga",
        "risk_score",
        "nivel_risco",
        "carga_media_mwmed",
        "carga_maxima_mwmed",
        "temperatura_media_c",
        "temperatura_max_observada_c",
        "qtd_estacoes",
    )


def slice_load_temperature_series(days: DataFrame) -> DataFrame:
    """Per selection, the day-ordered mean load and mean temperature."""
    return days.select("selection_id", "data_referencia", "carga_media_mwmed", "temperatura_media_c").orderBy(
        "selection_id", "data_referencia"
    )


def slice_monthly_summary(days: DataFrame) -> DataFrame:
    """Per selection, area and month: days, mean and highest score, mean load and temperature, label."""
    return reports.monthly_risk_summary(days, by=("selection_id",)).select(
        "selection_id",
        "area_carga",
        "ano",
        "mes",
        "qtd_dias",
        "risco_medio",
        "maior_risco",
        "carga_media_mensal_mwmed",
        "temperatura_media_mensal_c",
        "ano_mes",
    )


# ---------------------------------------------------------------- entry points


def _slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = GoldPlan(spark, tables_dir).scored
    return slice_days(raw.dashboard_selections(spark, tables_dir), scored)


def slice_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slice(spark, tables_dir)


def slice_risk_distribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_risk_distribution(_slice(spark, tables_dir))


def slice_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_kpis(_slice(spark, tables_dir))


def slice_top_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_top_days(_slice(spark, tables_dir))


def slice_load_temperature_series_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_load_temperature_series(_slice(spark, tables_dir))


def slice_monthly_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_monthly_summary(_slice(spark, tables_dir))


__all__ = [
    "selection_choices",
    "slice_days",
    "slice_risk_distribution",
    "slice_kpis",
    "slice_top_days",
    "slice_load_temperature_series",
    "slice_monthly_summary",
]
