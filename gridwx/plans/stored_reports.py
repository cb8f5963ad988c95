"""Reports published from the stored Gold tables, without reading any raw file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators import reports
from gridwx.plans.gold import GoldPlan, StoredGold, materialize_gold_tables
from gridwx.session import fresh_dir

# Each report with the daily table that it reads.
REPORTS = {
    "monthly_load_summary": (reports.monthly_load_summary, "daily_load"),
    "weather_coverage_summary": (reports.weather_coverage_summary, "daily_weather"),
    "load_weather_correlation": (reports.load_weather_correlation, "joined"),
    "risk_level_counts": (reports.risk_level_counts, "scored"),
    "top_critical_days": (reports.top_critical_days, "scored"),
    "monthly_risk_summary": (reports.monthly_risk_summary, "scored"),
    "area_scorecard": (reports.area_scorecard, "scored"),
}

LABELS = {"area_carga": "string", "ano": "string", "mes": "string", "data_referencia": "date", "nivel_risco": "string"}


def figures(report: DataFrame, name: str) -> DataFrame:
    """One row per report row and numeric column: the row's labels, the column's name and its value."""
    numbers = [c for c, kind in report.dtypes if kind in ("int", "bigint", "double")]
    labels = [(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in LABELS.items()]
    wide = report.select(*labels, *[F.col(c).cast("double").alias(c) for c in numbers])
    long = wide.unpivot(list(LABELS), numbers, "measure", "value")
    return long.select(F.lit(name).alias("report"), *LABELS, "measure", "value")


def publish_reports(spark: SparkSession, gold_location: str, results: str) -> DataFrame:
    """Store every report's rows under ``results/<report>`` and return all their figures in one table."""
    gold, published = StoredGold(spark, gold_location), []
    for name, (report, table) in REPORTS.items():
        path = f"{results.rstrip('/')}/{name}"
        report(getattr(gold, table)).write.mode("overwrite").parquet(path)
        published.append(figures(spark.read.parquet(path), name))
    return reduce(DataFrame.unionByName, published)


def stored_gold_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the Gold tables once, then publish all reports from them."""
    location = fresh_dir(spark, "gold")
    materialize_gold_tables(GoldPlan(spark, tables_dir), location)
    return publish_reports(spark, location, fresh_dir(spark, "reports"))
