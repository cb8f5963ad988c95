"""Values of the daily join and the reports beside plain Python, with NULLs, ties and absent groups.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.functions.times import year_month_label
from gridwx.operators import reports, rollups
from gridwx.plans import dashboard
from gridwx.plans.silver_weather import profile
from table_checks import assert_same_rows, rows_of

DAY0 = dt.date(2024, 12, 20)


def frame(spark, schema, rows):
    """Rows given as dictionaries; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def correlation(x, y):
    pairs = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
    if len(pairs) < 2 or any(len(set(side)) < 2 for side in zip(*pairs)):
        return None
    return float(np.corrcoef(*zip(*pairs))[0, 1])


def scored_days():
    rng, rows = random.Random(1), []
    for area, n in (("A", 40), ("B", 25), ("one", 1), ("flat", 5)):
        for i in range(n):
            d = DAY0 + dt.timedelta(days=i)
            rows.append({
                "area_carga": area, "data_referencia": d, "ano": f"{d:%Y}", "mes": f"{d:%m}", "risk_score": rng.choice([0, 40, 70, 100]),
                "nivel_risco": rng.choice(["BAIXO", "ALTO"]), "carga_media_mwmed": 5.0 if area == "flat" else rng.uniform(1, 9),
                "carga_maxima_mwmed": rng.uniform(10, 12), "temperatura_media_c": rng.choice([None, rng.uniform(20, 30)]),
                "temperatura_max_observada_c": rng.uniform(30, 35), "qtd_estacoes": rng.randrange(1, 9),
                "umidade_media_pct": rng.choice([None, 50.0, 60.0]), "precipitacao_total_mm": float(rng.randrange(4)),
            })
    return rows


def by(rows, *keys):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in keys), []).append(r)
    return {k: {c: [r[c] for r in g] for c in g[0]} for k, g in groups.items()}


def test_join_daily(spark):
    loads = [{"area_carga": a, "data_referencia": DAY0 + dt.timedelta(i), "qtd_medicoes": 48 - i, "carga_media_mwmed": 100.0 + i,
              "carga_minima_mwmed": 90.0, "carga_maxima_mwmed": 120.0, "amplitude_carga_mwmed": 30.0} for a in "AB" for i in range(4)]
    weather = [{"area_carga": a, "data_referencia": DAY0 + dt.timedelta(i), "qtd_observacoes_horarias": 24, "qtd_estacoes": 2,
                "temperatura_media_c": t} for a, i, t in (("A", 1, 20.0), ("A", 2, 0.0), ("A", 9, 5.0), ("B", 3, -10.0), ("C", 1, 1.0))]
    joined = rollups.join_daily(frame(spark, schemas.DAILY_LOAD, loads), frame(spark, schemas.DAILY_WEATHER, weather))
    assert joined.columns == schemas.names(schemas.LOAD_WEATHER_DAILY)
    got = joined.select("area_carga", "data_referencia", "qtd_medicoes_demanda", "qtd_observacoes_clima", "carga_por_grau_mwmed", "ano", "mes")
    # nothing is shifted or kept without its other half, and no load is divided by 0 degrees
    assert_same_rows(rows_of(got), [
        ("A", dt.date(2024, 12, 21), 47, 24, 101 / 20, "2024", "12"),
        ("A", dt.date(2024, 12, 22), 46, 24, None, "2024", "12"),
        ("B", dt.date(2024, 12, 23), 45, 24, -10.3, "2024", "12"),
    ])


def test_load_weather_correlation(spark):
    rows = scored_days()
    got = reports.load_weather_correlation(frame(spark, schemas.LOAD_WEATHER_DAILY, rows))
    assert_same_rows(rows_of(got), [
        (*k, min(g["data_referencia"]), max(g["data_referencia"]), len(g["mes"]), correlation(g["carga_media_mwmed"], g["temperatura_media_c"]),
         correlation(g["carga_maxima_mwmed"], g["temperatura_max_observada_c"])) for k, g in by(rows, "area_carga").items()
    ])


def test_weather_coverage_summary(spark):
    rows = scored_days()
    got = rows_of(reports.weather_coverage_summary(frame(spark, schemas.DAILY_WEATHER, rows)))
    assert_same_rows(got, [
        (*k, len(g["mes"]), min(g["data_referencia"]), max(g["data_referencia"]), mean(g["temperatura_media_c"]),
         max(g["temperatura_max_observada_c"]), mean(g["umidade_media_pct"]), sum(g["precipitacao_total_mm"]), mean(g["qtd_estacoes"]))
        for k, g in sorted(by(rows, "area_carga").items())
    ], ordered=True)


def test_risk_level_counts_order_and_ties(spark):
    levels = ["MEDIO"] * 2 + ["ALTO"] * 2 + ["BAIXO"] * 5
    got = reports.risk_level_counts(spark.createDataFrame([(v,) for v in levels], "nivel_risco string"))
    assert rows_of(got) == [("BAIXO", 5), ("ALTO", 2), ("MEDIO", 2)]
    assert reports.risk_level_counts(got.where("false")).count() == 0


def test_monthly_risk_summary(spark):
    rows = scored_days()
    got = reports.monthly_risk_summary(frame(spark, schemas.CRITICAL_DAYS, rows))
    assert_same_rows(rows_of(got), [
        (*k, len(g["mes"]), mean(g["risk_score"]), max(g["risk_score"]), mean(g["carga_media_mwmed"]), mean(g["temperatura_media_c"]), f"{k[1]}-{k[2]}")
        for k, g in by(rows, "area_carga", "ano", "mes").items()
    ])
    months = [r["ano_mes"] for r in got.collect()]
    assert months == sorted(months)


def test_risk_view(spark):
    rows = scored_days()
    view = reports.risk_view(frame(spark, schemas.CRITICAL_DAYS, rows[::-1]))
    assert len(view.columns) == 20 and not [c for c in view.columns if c.startswith(("flag_", "p9"))]
    got = view.collect()
    days = [r["data_referencia"] for r in got]
    assert days == sorted(days)
    pick = lambda r: (r["area_carga"], r["data_referencia"], r["risk_score"], r["carga_media_mwmed"], r["temperatura_media_c"])
    assert sorted(map(pick, got), key=str) == sorted(map(pick, rows), key=str)


def test_load_temperature_series(spark):
    schema = "selection_id long, data_referencia date, carga_media_mwmed double, temperatura_media_c double, area_carga string"
    rows = [(s, DAY0 + dt.timedelta(i), float(i), None if i == 2 else 20.0, "A") for s in (2, 1) for i in (3, 2, 0)]
    got = dashboard.slice_load_temperature_series(spark.createDataFrame(rows, schema))
    assert rows_of(got) == [r[:4] for r in sorted(rows, key=lambda r: r[:2])]


def test_weather_profile(spark):
    at = lambda h: dt.datetime(2025, 1, 1, h)
    schema = "codigo_estacao string, data_hora_utc timestamp"
    silver = spark.createDataFrame([("X", at(5)), ("X", at(2)), ("", at(3)), ("Y", at(9))], schema)
    assert rows_of(profile(silver)) == [(4, 3, at(2), at(9))]
    assert rows_of(profile(silver.where("false"))) == [(0, 0, None, None)]


def test_year_month_label(spark):
    rows = spark.createDataFrame([("2025", "1"), ("2025", "12")], "ano string, mes string")
    assert [r[0] for r in rows.select(year_month_label(F.col("ano"), F.col("mes"))).collect()] == ["2025-01", "2025-12"]
