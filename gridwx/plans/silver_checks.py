"""Plausibility checks of the Silver tables.

Every row that breaks a rule is stored with the rule's name in a quarantine table
beside the counts; the Silver tables stay as they are. NULL breaks only the rule that
asks for a temperature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.plans.silver_load import silver_load
from gridwx.plans.silver_weather import silver_weather
from gridwx.session import fresh_dir


def load_rules() -> dict[str, Column]:
    local_day = F.to_date(F.col("referencia_utc") - F.expr("INTERVAL 3 HOURS"))
    return {
        "negative_load": F.col("carga_global_mwmed") < 0,
        "wrong_day": F.col("data_referencia") != local_day,
    }


def weather_rules() -> dict[str, Column]:
    temperature, wind = F.col("temperatura_ar_c"), F.col("vento_direcao_graus")
    humidity = [F.coalesce(~F.col(f"umidade_{k}_pct").between(0, 100), F.lit(False)) for k in ("relativa", "max", "min")]
    return {
        "blank_station": F.col("codigo_estacao") == "",
        "no_temperature": temperature.isNull(),
        "temperature_order": F.coalesce(temperature < F.col("temperatura_min_c"), F.lit(False))
        | F.coalesce(temperature > F.col("temperatura_max_c"), F.lit(False)),
        "humidity_range": humidity[0] | humidity[1] | humidity[2],
        "negative_rain": F.col("precipitacao_total_mm") < 0,
        "negative_radiation": F.col("radiacao_global_kj_m2") < 0,
        "negative_wind": F.col("vento_velocidade_ms") < 0,
        "wind_direction": ~wind.between(0, 360),
    }


def check_table(table: DataFrame, name: str, rules: dict[str, Column], quarantine: str) -> DataFrame:
    """Store the rows that break a rule at ``quarantine``, by rule; return each rule's counts."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]), lambda r: r.isNotNull())
    table.withColumn("rule", F.explode(broken)).write.mode("overwrite").partitionBy("rule").parquet(quarantine)
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(cond).alias(rule) for rule, cond in rules.items()])
    return counts.unpivot("n_rows", list(rules), "rule", "n_violations").select(
        F.lit(name).alias("table_name"), "rule", "n_rows", "n_violations"
    )


def silver_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that break each rule, counted per Silver table and set apart under the shared folder."""
    place = fresh_dir(spark, "quarantine")
    load = check_table(silver_load(spark, tables_dir), "silver_load", load_rules(), f"{place}/silver_load")
    weather = check_table(silver_weather(spark, tables_dir), "silver_weather", weather_rules(), f"{place}/silver_weather")
    return load.unionByName(weather)
