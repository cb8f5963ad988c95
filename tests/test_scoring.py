"""Scoring: flag/score/level cases, nearest-rank thresholds, approximate thresholds within
their bound, and properties (scores in range, areas independent of each other)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.operators import scoring
from gridwx.plans.gold import GoldPlan

from table_checks import assert_same_rows, rows_of

SCORE_CASES = [
    ((0, 0, 0, 0, 0), 0, "BAIXO"),
    ((1, 0, 1, 0, 0), 35, "BAIXO"),
    ((0, 1, 0, 1, 0), 40, "MEDIO"),
    ((0, 1, 0, 0, 1), 45, "MEDIO"),
    ((1, 1, 0, 1, 0), 65, "MEDIO"),
    ((1, 1, 0, 0, 1), 70, "ALTO"),
    ((1, 0, 1, 1, 1), 70, "ALTO"),
    ((1, 1, 1, 1, 1), 100, "ALTO"),
]
FLAGS = [f for f, _, _, _ in scoring.FLAG_RULES]


def test_score_cases(spark):
    df = spark.createDataFrame([c[0] for c in SCORE_CASES], ", ".join(f + " int" for f in FLAGS))
    got = df.select(scoring.score_expr().alias("s")).withColumn("l", scoring.level_expr(F.col("s"))).collect()
    assert [(r["s"], r["l"]) for r in got] == [(s, lvl) for _, s, lvl in SCORE_CASES]


def daily_rows(spark, values_by_area):
    rows = []
    for area, values in values_by_area.items():
        for i, v in enumerate(values):
            rows.append((area, i, float(v), float(v) * 2, float(v) / 2, float(v) / 10, float(v) / 5))
    return spark.createDataFrame(
        rows,
        "area_carga string, day int, carga_media_mwmed double, carga_maxima_mwmed double,"
        " amplitude_carga_mwmed double, temperatura_media_c double, temperatura_max_observada_c double",
    )


def test_nearest_rank_examples(spark):
    df = daily_rows(spark, {"A": range(1, 21), "B": range(365, 0, -1), "C": [7]})
    got = {r["area_carga"]: r for r in scoring.exact_thresholds(df).collect()}
    assert (got["A"]["p95_carga_media_mwmed"], got["A"]["p90_amplitude_carga_mwmed"]) == (19.0, 9.0)
    assert (got["B"]["p95_carga_media_mwmed"], got["B"]["p90_temperatura_media_c"]) == (347.0, 32.9)
    assert got["C"]["p95_carga_maxima_mwmed"] == 14.0


def test_null_metrics_give_null_thresholds(spark):
    df = spark.createDataFrame(
        [("A", 1, None, 2.0, 1.0, 20.0, 25.0), ("A", 2, None, 3.0, 1.0, 21.0, 26.0)],
        "area_carga string, day int, carga_media_mwmed double, carga_maxima_mwmed double,"
        " amplitude_carga_mwmed double, temperatura_media_c double, temperatura_max_observada_c double",
    )
    row = scoring.exact_thresholds(df).collect()[0]
    assert row["p95_carga_media_mwmed"] is None and row["p95_carga_maxima_mwmed"] == 3.0


def test_approx_thresholds_within_bound(spark, sf001):
    joined = GoldPlan(spark, sf001).joined.persist()
    approx = {r["area_carga"]: r for r in scoring.approx_thresholds(joined).collect()}
    values = {}
    for r in joined.collect():
        values.setdefault(r["area_carga"], []).append(r)
    for area, days in values.items():
        for name, src, level in scoring.THRESHOLD_RULES:
            xs = sorted(d[src] for d in days if d[src] is not None)
            n = len(xs)
            t = approx[area][name]
            if n == 0:
                assert t is None
                continue
            k = math.ceil(float(level) * n - 1e-12)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == t]
            assert ranks and min(abs(r - k) for r in ranks) <= slack, (area, name)
    joined.unpersist()


def test_windowed_scores_equal_joined_scores(spark, sf001):
    joined = GoldPlan(spark, sf001).joined.persist()
    a = rows_of(scoring.critical_days(joined))
    b = rows_of(scoring.score_days(joined, scoring.exact_thresholds(joined)))
    assert_same_rows(a, b, rel=0)
    joined.unpersist()


def test_scores_in_range_and_single_day_area(spark):
    df = daily_rows(spark, {"A": [5, 1, 3, 9, 2], "ONE": [4]})
    cols = [c for c in schemas.names(schemas.LOAD_WEATHER_DAILY) if c not in {"area_carga", "carga_media_mwmed",
            "carga_maxima_mwmed", "amplitude_carga_mwmed", "temperatura_media_c", "temperatura_max_observada_c"}]
    full = df.select(
        "*", *[F.lit(None).cast(t.dataType).alias(t.name) for t in schemas.LOAD_WEATHER_DAILY.fields if t.name in cols]
    ).withColumn("data_referencia", F.date_add(F.lit("2025-01-01").cast("date"), F.col("day")))
    scored = {(r["area_carga"], r["data_referencia"]): r for r in scoring.critical_days(full).collect()}
    assert all(0 <= r["risk_score"] <= 100 for r in scored.values())
    one = [r for k, r in scored.items() if k[0] == "ONE"][0]
    assert (one["risk_score"], one["nivel_risco"]) == (100, "ALTO")


def test_area_scores_ignore_other_areas(spark, sf001):
    joined = GoldPlan(spark, sf001).joined.persist()
    alone = rows_of(scoring.critical_days(joined))
    other = joined.withColumn("area_carga", F.lit("OTHER")).withColumn("carga_media_mwmed", F.col("carga_media_mwmed") * 3)
    mixed = scoring.critical_days(joined.unionByName(other)).where(F.col("area_carga") != "OTHER")
    assert_same_rows(rows_of(mixed), alone, rel=0)
    joined.unpersist()
