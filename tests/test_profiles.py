"""Peak-hour weather, monthly profiles, revision impact, plausibility checks and stored reports."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from gridwx.operators import reports
from gridwx.plans import gold, silver_checks, silver_load, stored_reports
from gridwx.plans.gold import GoldPlan

from table_checks import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def silver(spark, sf001):
    plan = GoldPlan(spark, sf001)
    return [[r.asDict() for r in table.collect()] for table in (plan.silver_load, plan.silver_weather)]


def mean(values):
    values = [v for v in values if v is not None]
    return math.fsum(values) / len(values) if values else None


def test_daily_peak_conditions(spark, sf001, silver):
    load, weather = silver
    days, hours = defaultdict(list), defaultdict(list)
    for r in load:
        days[r["area_carga"], r["data_referencia"]].append(r)
    for r in weather:
        if r["temperatura_ar_c"] is not None:
            hours[r["area_carga"], r["data_hora_utc"].replace(minute=0)].append(r)
    want = []
    for (area, day), rows in days.items():
        top = min(rows, key=lambda r: (-r["carga_global_mwmed"], r["referencia_utc"]))
        found = hours.get((area, top["referencia_utc"].replace(minute=0)), [])
        means = [mean([r[c] for r in found]) for c in ("temperatura_ar_c", "umidade_relativa_pct", "radiacao_global_kj_m2")]
        stations = len({r["codigo_estacao"] for r in found})
        want.append((area, day, top["referencia_utc"], top["carga_global_mwmed"], top["carga_mmgd_mwmed"], stations, *means))
    assert_same_rows(rows_of(gold.daily_peak_conditions(spark, sf001)), want)


def test_weather_area_month_profile(spark, sf001, silver):
    months = defaultdict(list)
    for r in silver[1]:
        if None not in (r["area_carga"], r["data_referencia"], r["temperatura_ar_c"]):
            months[r["area_carga"], f"{r['data_referencia']:%Y}", f"{r['data_referencia']:%m}"].append(r)
    want = []
    for key, rows in months.items():
        values, n = sorted(r["temperatura_ar_c"] for r in rows), len({r["codigo_estacao"] for r in rows})
        rain = math.fsum(r["precipitacao_total_mm"] or 0 for r in rows)
        want.append((*key, len(rows), n, *(values[-(-p * len(rows) // 100) - 1] for p in (10, 50, 90)), rain, rain / n))
    assert_same_rows(rows_of(gold.weather_area_month_profile(spark, sf001)), want)


def test_revision_impact(spark):
    # Made-up landings: the earliest file has the day in part, and repeats an instant.
    record = lambda hour, value: (
        f'{{"cod_areacarga": "A", "dat_referencia": "2025-01-01", "din_referenciautc": "2025-01-01T{hour}:00:00Z", "val_cargaglobal": {value}}}'
    )
    files = [
        ("ingestion_timestamp=2025-03-01T00-00-00Z/a.json", 1, [record("05", 1), record("05", 100)]),
        ("ingestion_timestamp=2025-04-01T00-00-00Z/b.json", 2, [record("05", 150), record("06", 250)]),
    ]
    rows = [(path, time, "[" + ",".join(records) + "]") for path, time, records in files]
    landings = spark.createDataFrame(rows, "file_path string, t long, content string").selectExpr(
        "file_path", "timestamp_seconds(t) modified_at", "content"
    )
    (got,) = rows_of(silver_load.revision_impact(landings).drop("data_referencia"))
    assert got == ("A", 2, files[0][0], 1, 2, 100.0, 200.0, 2.0, 100.0, 250.0, 2.5)


def test_quality_checks(spark, sf0001, scratch_dir):
    weather = spark.createDataFrame(
        [("", None, 1.0, 2.0, 120.0, -1.0), ("X", 3.0, 1.0, 2.0, None, 0.0), ("Y", 1.5, None, 2.0, 50.0, None)],
        "codigo_estacao string, temperatura_ar_c double, temperatura_min_c double, temperatura_max_c double,"
        " umidade_max_pct double, precipitacao_total_mm double",
    ).selectExpr("*", *[f"cast(null as double) {c}" for c in (
        "umidade_relativa_pct", "umidade_min_pct", "radiacao_global_kj_m2", "vento_velocidade_ms", "vento_direcao_graus")])
    got = silver_checks.check_table(weather, "w", silver_checks.weather_rules(), scratch_dir + "/q")
    broken = {r["rule"]: r["n_violations"] for r in got.collect()}
    assert {k for k, n in broken.items() if n} == {"blank_station", "no_temperature", "temperature_order", "humidity_range", "negative_rain"}
    assert len(broken) == 8 and set(broken.values()) == {0, 1}
    assert spark.read.parquet(scratch_dir + "/q").count() == 5


def test_reports_of_stored_tables(spark, sf0001, scratch_dir):
    plan = GoldPlan(spark, sf0001)
    gold.materialize_gold_tables(plan, scratch_dir + "/gold")
    figures = stored_reports.publish_reports(spark, scratch_dir + "/gold", scratch_dir + "/reports")
    assert {r[0] for r in figures.select("report").distinct().collect()} == set(stored_reports.REPORTS)
    want = rows_of(reports.area_scorecard(plan.scored))
    assert_same_rows(rows_of(spark.read.parquet(scratch_dir + "/reports/area_scorecard")), want)
    assert figures.where("report = 'risk_level_counts'").count() == reports.risk_level_counts(plan.scored).count()
