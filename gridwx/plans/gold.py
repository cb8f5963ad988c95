"""Gold: daily load and weather per area, their join, thresholds and the scored table.

:class:`GoldPlan` composes the layers lazily from the raw tables; each
property is one DataFrame and is built once per plan. The module-level
functions are the entry points, each taking a session and the folder that
holds the raw tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.operators import reports, rollups, scoring
from gridwx.plans.silver_load import SILVER_LOAD_SQL, silver_load_frame
from gridwx.plans.silver_weather import silver_weather_frame
from gridwx.session import fresh_dir, require_utc
from gridwx.sources import raw
from gridwx.sources.tables import materialize_table, read_typed, scan_table

# Stored Gold tables, in dependency order.
GOLD_TABLES = (
    ("demanda_diaria_area", "daily_load", schemas.DAILY_LOAD),
    ("clima_diario_area", "daily_weather", schemas.DAILY_WEATHER),
    ("demanda_clima_diaria", "joined", schemas.LOAD_WEATHER_DAILY),
    ("dias_criticos_demanda_clima", "scored", schemas.CRITICAL_DAYS),
)


class GoldPlan:
    """The Silver-to-Gold layers over one set of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, threshold_mode: str = "exact"):
        require_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.threshold_mode = threshold_mode

    @cached_property
    def silver_load(self) -> DataFrame:
        return silver_load_frame(raw.load_landings(self.spark, self.tables_dir))

    @cached_property
    def silver_weather(self) -> DataFrame:
        return silver_weather_frame(
            raw.station_files(self.spark, self.tables_dir), raw.state_areas(self.spark, self.tables_dir)
        )

    @cached_property
    def daily_load(self) -> DataFrame:
        return rollups.daily_load(self.silver_load)

    @cached_property
    def daily_weather(self) -> DataFrame:
        return rollups.daily_weather(self.silver_weather)

    @cached_property
    def joined(self) -> DataFrame:
        return rollups.join_daily(self.daily_load, self.daily_weather)

    @cached_property
    def thresholds(self) -> DataFrame:
        if self.threshold_mode == "approx":
            return scoring.approx_thresholds(self.joined)
        return scoring.exact_thresholds(self.joined)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.critical_days(self.joined, self.threshold_mode)


class StoredGold:
    """The Gold layers as :func:`materialize_gold_tables` has stored them under ``location``.

    Has the daily tables of :class:`GoldPlan` and reads nothing but the stored files.
    """

    def __init__(self, spark: SparkSession, location: str):
        require_utc(spark)
        for name, attr, schema in GOLD_TABLES:
            setattr(self, attr, read_typed(spark, f"{location.rstrip('/')}/{name}", schema))


def _stored(spark: SparkSession, tables_dir: str, attr: str) -> DataFrame:
    """Store one Gold table under its name in the shared folder and read it back."""
    name, _, schema = next(t for t in GOLD_TABLES if t[1] == attr)
    location = fresh_dir(spark, "gold") + "/" + name
    materialize_table(getattr(GoldPlan(spark, tables_dir), attr), name, location, schemas.GOLD_PARTITIONS)
    return scan_table(spark, name, schema)


# ---------------------------------------------------------------- entry points


def gold_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load area and publisher day: counts, first and last instant, load statistics."""
    return _stored(spark, tables_dir, "daily_load")


def gold_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load area and UTC day over valid readings: counts, temperature, humidity, rain, wind."""
    return _stored(spark, tables_dir, "daily_weather")


def gold_load_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load joined with daily weather per area and day, with load per degree."""
    return _stored(spark, tables_dir, "joined")


def join_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: days with load only, weather only, and both."""
    plan = GoldPlan(spark, tables_dir)
    return rollups.join_coverage(plan.daily_load, plan.daily_weather)


def area_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-rank percentile thresholds per area."""
    return GoldPlan(spark, tables_dir).thresholds


def approx_area_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentile thresholds per area, from a mergeable quantile sketch."""
    return GoldPlan(spark, tables_dir, threshold_mode="approx").thresholds


def critical_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined area-day scored 0-100 against its area's nearest-rank thresholds."""
    return _stored(spark, tables_dir, "scored")


def daily_peak_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each area's daily peak load occurred, and the weather of that hour."""
    plan = GoldPlan(spark, tables_dir)
    return rollups.daily_peak_conditions(plan.silver_load, plan.silver_weather)


def weather_area_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature percentiles and rain per area and month, as a seasonal baseline."""
    return rollups.area_month_profile(GoldPlan(spark, tables_dir).silver_weather)


def monthly_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_load_summary(GoldPlan(spark, tables_dir).daily_load)


def weather_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_coverage_summary(GoldPlan(spark, tables_dir).daily_weather)


def load_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_weather_correlation(GoldPlan(spark, tables_dir).joined)


def area_month_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.area_month_correlation(GoldPlan(spark, tables_dir).joined)


def risk_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_level_counts(GoldPlan(spark, tables_dir).scored)


def top_critical_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_critical_days(GoldPlan(spark, tables_dir).scored)


def area_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.area_scorecard(GoldPlan(spark, tables_dir).scored)


def monthly_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_risk_summary(GoldPlan(spark, tables_dir).scored)


def monthly_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_level_counts(GoldPlan(spark, tables_dir).scored)


def risk_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_view(GoldPlan(spark, tables_dir).scored)


def risk_level_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_level_ordinal(GoldPlan(spark, tables_dir).scored)


def filter_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_facets(GoldPlan(spark, tables_dir).scored)


def materialize_gold_tables(plan: GoldPlan, location: str, database: str | None = None) -> DataFrame:
    """Store the four Gold tables, in dependency order, as named Snappy Parquet tables
    under ``location`` partitioned by ano, mes; returns rows per stored partition.

    Each table is read back from storage before the next one is built from it,
    so the later tables do not recompute the earlier ones.
    """
    spark = plan.spark
    prefix = (database + ".") if database else ""
    stored: dict[str, DataFrame] = {}
    counts = []
    for name, attr, schema in GOLD_TABLES:
        if attr == "joined":
            frame = rollups.join_daily(stored["daily_load"], stored["daily_weather"])
        elif attr == "scored":
            frame = scoring.critical_days(stored["joined"], plan.threshold_mode)
        else:
            frame = getattr(plan, attr)
        table = prefix + name
        materialize_table(frame, table, location.rstrip("/") + "/" + name, schemas.GOLD_PARTITIONS)
        stored[attr] = scan_table(spark, table, schema)
        counts.append(
            stored[attr].groupBy("ano", "mes").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "ano", "mes", "n_rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def materialize_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the four Gold tables under the shared folder; rows per stored partition."""
    location = fresh_dir(spark, "gold")
    return materialize_gold_tables(GoldPlan(spark, tables_dir), location)


# ------------------------------------------------------- reference SQL (DuckDB)
# Load-side Gold results stated in SQL over the raw ``load_landings`` table,
# built on the Silver load SQL; used by the tests to check the Spark jobs.


DAILY_LOAD_SQL = (
    SILVER_LOAD_SQL
    + """, daily AS (
  SELECT area_carga, data_referencia, count(*) AS qtd_medicoes,
         min(referencia_utc) AS primeira_medicao_utc, max(referencia_utc) AS ultima_medicao_utc,
         avg(carga_global_mwmed::DECIMAL(28,10))::DOUBLE AS carga_media_mwmed,
         min(carga_global_mwmed) AS carga_minima_mwmed, max(carga_global_mwmed) AS carga_maxima_mwmed,
         max(carga_global_mwmed) - min(carga_global_mwmed) AS amplitude_carga_mwmed,
         avg(carga_mmgd_mwmed::DECIMAL(28,10))::DOUBLE AS carga_mmgd_media_mwmed,
         avg(carga_supervisionada_mwmed::DECIMAL(28,10))::DOUBLE AS carga_supervisionada_media_mwmed,
         avg(carga_nao_supervisionada_mwmed::DECIMAL(28,10))::DOUBLE AS carga_nao_supervisionada_media_mwmed,
         strftime(data_referencia, '%Y') AS ano, strftime(data_referencia, '%m') AS mes
  FROM silver GROUP BY area_carga, data_referencia
)
"""
)

GOLD_DAILY_LOAD_SQL = DAILY_LOAD_SQL + "SELECT * FROM daily"

MONTHLY_LOAD_SUMMARY_SQL = (
    DAILY_LOAD_SQL
    + """SELECT area_carga, ano, mes, count(*) AS qtd_dias,
       avg(carga_media_mwmed) AS media_mensal_mwmed,
       max(carga_maxima_mwmed) AS maior_pico_mensal_mwmed,
       avg(amplitude_carga_mwmed) AS amplitude_media_diaria_mwmed
FROM daily GROUP BY area_carga, ano, mes ORDER BY ano, mes, area_carga"""
)


# Half-hourly load readings expected in one publisher day.
READINGS_PER_DAY = 48


def load_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and publisher day: readings held, readings expected, and whether the day is complete."""
    daily = GoldPlan(spark, tables_dir).daily_load
    return daily.select(
        "area_carga",
        "data_referencia",
        "qtd_medicoes",
        F.lit(READINGS_PER_DAY).cast("long").alias("qtd_esperada"),
        (F.lit(READINGS_PER_DAY) - F.col("qtd_medicoes")).cast("long").alias("qtd_faltante"),
        (F.col("qtd_medicoes") >= READINGS_PER_DAY).alias("completo"),
    )

LOAD_DAY_COMPLETENESS_SQL = (
    DAILY_LOAD_SQL
    + """SELECT area_carga, data_referencia, qtd_medicoes, 48::BIGINT AS qtd_esperada,
       (48 - qtd_medicoes)::BIGINT AS qtd_faltante, qtd_medicoes >= 48 AS completo
FROM daily"""
)


def critical_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, runs of consecutive MEDIO or ALTO days, with their length, ALTO days and peak score."""
    return reports.critical_day_streaks(GoldPlan(spark, tables_dir).scored)
