"""Reports and dashboard slices compared with plain pandas over the collected scored table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from gridwx.operators import reports
from gridwx.plans import dashboard
from gridwx.plans.gold import GoldPlan

from table_checks import assert_same_rows, rows_of


def pearson(x, y):
    m = ~(pd.isna(x) | pd.isna(y))
    x, y = np.asarray(x[m], float), np.asarray(y[m], float)
    if len(x) < 2 or np.std(x) == 0 or np.std(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_dashboard_slices_match_pandas(spark, sf001):
    scored = GoldPlan(spark, sf001).scored.persist()
    days = scored.toPandas()
    selections = pq.read_table(sf001 + "/dashboard_selections.parquet").to_pandas()
    rows = []
    for s in selections.itertuples():
        months, levels = set(s.months), set(s.levels)
        sl = days[(days.area_carga == s.area_code) & days.mes.isin(months) & days.nivel_risco.isin(levels)]
        for d in sl.itertuples():
            rows.append((s.selection_id, d))
    slice_df = dashboard.slice_days(spark.read.parquet(sf001 + "/dashboard_selections.parquet"), scored).persist()
    got = rows_of(slice_df.select("selection_id", "data_referencia", "risk_score"))
    assert_same_rows(got, [(sid, d.data_referencia, d.risk_score) for sid, d in rows])

    kpis = {r["selection_id"]: r for r in dashboard.slice_kpis(slice_df).collect()}
    by_sel = {}
    for sid, d in rows:
        by_sel.setdefault(sid, []).append(d)
    assert set(kpis) == set(by_sel)
    for sid, ds in by_sel.items():
        frame = pd.DataFrame(ds)
        k = kpis[sid]
        assert k["dias_analisados"] == len(frame) and k["dias_alto"] == int((frame.nivel_risco == "ALTO").sum())
        assert abs(k["risco_medio"] - frame.risk_score.mean()) < 1e-9 and k["maior_risco"] == frame.risk_score.max()
        expected = pearson(frame.carga_media_mwmed, frame.temperatura_media_c)
        assert (k["correlacao_carga_temperatura"] is None) == (expected is None)
        if expected is not None:
            assert abs(k["correlacao_carga_temperatura"] - expected) < 1e-9

    dist = rows_of(dashboard.slice_risk_distribution(slice_df))
    expected_dist = []
    for sid, ds in by_sel.items():
        frame = pd.DataFrame(ds)
        for i, lvl in enumerate(("BAIXO", "MEDIO", "ALTO"), start=1):
            expected_dist.append((sid, lvl, i, int((frame.nivel_risco == lvl).sum())))
    assert_same_rows(dist, expected_dist)

    top = rows_of(dashboard.slice_top_days(slice_df).select("selection_id", "rank", "data_referencia"))
    expected_top = []
    for sid, ds in by_sel.items():
        frame = pd.DataFrame(ds).sort_values(["risk_score", "carga_maxima_mwmed", "data_referencia"],
                                             ascending=[False, False, True]).head(20)
        expected_top += [(sid, i + 1, d) for i, d in enumerate(frame.data_referencia)]
    assert_same_rows(top, expected_top)
    scored.unpersist()


def test_area_reports_match_pandas(spark, sf001):
    plan = GoldPlan(spark, sf001)
    scored = plan.scored.persist()
    days = scored.toPandas()
    card = {r["area_carga"]: r for r in reports.area_scorecard(scored).collect()}
    for area, g in days.groupby("area_carga"):
        c = card[area]
        assert c["qtd_dias"] == len(g) and c["dias_alto"] == int((g.nivel_risco == "ALTO").sum())
        assert abs(c["carga_media_mwmed"] - g.carga_media_mwmed.mean()) < 1e-6
    counts = rows_of(reports.monthly_level_counts(scored))
    exp = []
    for (a, y, m), g in days.groupby(["area_carga", "ano", "mes"]):
        exp.append((a, y, m, len(g), *[int((g.nivel_risco == lvl).sum()) for lvl in ("BAIXO", "MEDIO", "ALTO")]))
    assert_same_rows(counts, exp)
    top = rows_of(reports.top_critical_days(scored).select("area_carga", "data_referencia"))
    exp_top = days.sort_values(["risk_score", "carga_maxima_mwmed", "area_carga", "data_referencia"],
                               ascending=[False, False, True, True]).head(20)
    assert top == list(zip(exp_top.area_carga, exp_top.data_referencia))
    facets = rows_of(reports.filter_facets(scored))
    areas = sorted(days.area_carga.unique())
    assert [f for f in facets if f[0] == "area"] == [("area", None, a, i + 1) for i, a in enumerate(areas)]
    levels = [lvl for lvl in ("BAIXO", "MEDIO", "ALTO") if (days.nivel_risco == lvl).any()]
    assert [f for f in facets if f[0] == "level"] == [("level", None, lvl, i + 1) for i, lvl in enumerate(levels)]
    scored.unpersist()


def test_outage_runs(spark):
    import datetime as dt

    from gridwx.plans.silver_weather import outage_runs

    base = dt.datetime(2025, 1, 1)
    temps = {0: 20.0, 1: 21.0, 2: None, 3: None, 4: 22.0, 8: 23.0, 9: 24.0}
    rows = [("X1", "S", base + dt.timedelta(hours=h), t) for h, t in temps.items()]
    df = spark.createDataFrame(rows, "codigo_estacao string, area_carga string, data_hora_utc timestamp, temperatura_ar_c double")
    got = sorted((r["outage_start"], r["outage_end"], r["missing_hours"]) for r in outage_runs(df).collect())
    def h(n):
        return base + dt.timedelta(hours=n)

    assert got == [(h(2), h(3), 2), (h(5), h(7), 3)]
    assert [r["missing_hours"] for r in outage_runs(df, min_hours=3).collect()] == [3]


def test_global_ordinal_is_a_dense_sorted_position(spark):
    from gridwx.operators.reports import global_ordinal

    values = [f"v{i:04d}" for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "value string").repartition(5)
    got = sorted((r["ordinal"], r["value"]) for r in global_ordinal(df, "value").collect())
    assert got == [(i + 1, v) for i, v in enumerate(values)]


def test_critical_day_streaks(spark):
    import datetime as dt

    from gridwx.operators.reports import critical_day_streaks

    d0 = dt.date(2025, 1, 1)
    levels = {0: "ALTO", 1: "MEDIO", 2: "BAIXO", 3: "ALTO", 4: "ALTO", 5: "ALTO", 7: "MEDIO"}
    rows = [("S", d0 + dt.timedelta(days=k), 70 if v == "ALTO" else 40 if v == "MEDIO" else 0, v) for k, v in levels.items()]
    rows.append(("N", d0, 45, "MEDIO"))
    df = spark.createDataFrame(rows, "area_carga string, data_referencia date, risk_score int, nivel_risco string")
    got = sorted(tuple(r) for r in critical_day_streaks(df).collect())
    def day(k):
        return d0 + dt.timedelta(days=k)

    assert got == [("N", day(0), day(0), 1, 0, 45), ("S", day(0), day(1), 2, 1, 70), ("S", day(3), day(5), 3, 3, 70),
                   ("S", day(7), day(7), 1, 0, 40)]
