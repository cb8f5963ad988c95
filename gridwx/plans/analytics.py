"""Analyses of load and weather beyond the risk score: forecasts, anomalies, responses and intraday matching.

Each entry point takes a session and the folder that holds the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwx import schemas
from gridwx.operators import anomalies, forecasting, intraday, nearby, responses, scoring
from gridwx.plans.gold import GoldPlan
from gridwx.session import fresh_dir
from gridwx.sources.tables import write_partitioned


def forecast_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-ahead load forecasts for each area's latest days, beside actual and last week's loads."""
    return forecasting.forecast_daily_load(GoldPlan(spark, tables_dir).joined)


def anomalous_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's days, ranked by how unusual their load and temperature are together."""
    return anomalies.anomalous_days(GoldPlan(spark, tables_dir).joined)


def temperature_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which temperature on each area's load rises with heat, and by how much per degree."""
    return responses.temperature_response(GoldPlan(spark, tables_dir).joined)


def holiday_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each holiday's load lies from that of comparable ordinary days."""
    return responses.holiday_effects(GoldPlan(spark, tables_dir).daily_load)


def store_lagged_temperatures(plan: GoldPlan, location: str) -> DataFrame:
    """Store each area-day's load with its lagged temperatures for later models; returns the stored table."""
    table = responses.lagged_temperatures(plan.daily_load, plan.daily_weather)
    write_partitioned(table, location, schemas.GOLD_PARTITIONS)
    return plan.spark.read.schema(table.schema).parquet(location)


def thermal_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly load follows the temperature of the same day and of the seven days before."""
    location = fresh_dir(spark, "gold") + "/carga_temperatura_defasada"
    return responses.thermal_lag(store_lagged_temperatures(GoldPlan(spark, tables_dir), location))


def season_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, temperature and risk by season and year, with totals per area."""
    return responses.season_comparison(GoldPlan(spark, tables_dir).scored)


def fill_temperature_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's 24 hours a day, missing temperatures estimated from stations nearby."""
    return nearby.fill_temperature_gaps(GoldPlan(spark, tables_dir).silver_weather)


def load_readings_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load reading with the last weather known in its area at that moment."""
    plan = GoldPlan(spark, tables_dir)
    return intraday.readings_with_weather(plan.silver_load, plan.silver_weather)


def distributed_generation_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How distributed generation lowers and shifts each day's peak, and how steeply net load rises."""
    return intraday.distributed_generation_peaks(GoldPlan(spark, tables_dir).silver_load)


def incremental_area_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile thresholds per area from sketches stored by month, so that new months don't reread old days."""
    location = fresh_dir(spark, "gold") + "/limiares_mensais"
    scoring.store_threshold_sketches(GoldPlan(spark, tables_dir).joined, location)
    return scoring.stored_thresholds(spark, location)
