"""Forecasts, anomalies, responses and intraday matching beside plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwx.operators import anomalies, forecasting, intraday, nearby, responses
from table_checks import assert_same_rows, rows_of

DAY0 = dt.date(2024, 1, 1)
DAILY = "area_carga string, data_referencia date, carga_media_mwmed double, temperatura_media_c double"


def day(n):
    return DAY0 + dt.timedelta(days=n)


def made_up_days(area, n, rng, level=1000.0, missing=()):
    """Loads that follow temperature and weekday; the given days are left out."""
    heat, rows = 25.0, []
    for i in range(n):
        heat += rng.uniform(-2, 2) + (25 - heat) / 5
        load = level * (1 + 0.01 * max(0, heat - 24) - 0.1 * (day(i).weekday() >= 5) + rng.uniform(-0.005, 0.005))
        if i not in missing:
            rows.append((area, day(i), load, heat))
    return rows


# ------------------------------------------------------------------ forecast


def test_forecast_beats_last_week_and_covers_the_latest_fifth(spark):
    rng = random.Random(1)
    rows = made_up_days("A", 100, rng) + made_up_days("B", 43, rng, 5e4, missing={30, 36, 37}) + made_up_days("C", 4, rng)
    rows += [("Z", day(i), 0.0, 20.0) for i in range(10)]
    got = forecasting.forecast_daily_load(spark.createDataFrame(rows, DAILY)).collect()
    held = {(a, d): load for a, d, load, _ in rows}
    latest = {a: sorted(d for b, d in held if b == a) for a in "ABCZ"}
    assert {(r["area_carga"], r["data_referencia"]) for r in got} == {(a, d) for a, ds in latest.items() for d in ds[len(ds) - len(ds) // 5 :]}
    errors = []
    for r in got:
        assert r["carga_semana_anterior_mwmed"] == held.get((r["area_carga"], r["data_referencia"] - dt.timedelta(days=7)))
        assert math.isfinite(r["carga_prevista_mwmed"])
        if r["carga_semana_anterior_mwmed"] and r["carga_media_mwmed"]:
            errors.append([abs(r[c] / r["carga_media_mwmed"] - 1) for c in ("carga_prevista_mwmed", "carga_semana_anterior_mwmed")])
    model, last_week = np.mean(errors, axis=0)
    assert model < last_week


def test_forecast_does_not_look_ahead(spark):
    rows = made_up_days("A", 60, random.Random(2))
    forecast = lambda some: {r["data_referencia"]: r["carga_prevista_mwmed"] for r in forecasting.forecast_daily_load(spark.createDataFrame(some, DAILY)).collect()}
    before = forecast(rows)
    for cut in (48, 54, 59):
        after = forecast([(a, d, load * 3 if d >= day(cut) else load, t) for a, d, load, t in rows])
        assert all(after[day(i)] == before[day(i)] for i in range(48, cut + 1))
        assert cut == 59 or after[day(59)] != before[day(59)]


# ----------------------------------------------------------------- anomalies


def measured(area, n, rng, start=0):
    rows = []
    for i in range(n):
        load, heat = rng.gauss(1000, 30), rng.gauss(25, 2)
        rows.append((area, day(start + i), load, load * 1.2, load * 0.3, heat, heat + 5))
    return rows


ANOMALY = "area_carga string, data_referencia date, " + ", ".join(f"{m} double" for m in anomalies.MEASURES)


def test_planted_outliers_rank_first(spark):
    rng = random.Random(3)
    rows = []
    for area, n in (("A", 30), ("B", 400)):
        some = measured(area, n, rng)
        top = [max(r[c] for r in some) * 10 for c in (2, 3, 4)]
        rows += some + [(area, day(n), *top, 25.0, 30.0)]
    rows += [("one", day(0), 1.0, 1.0, 1.0, 1.0, 1.0)] + [("same", day(i), 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    twin = rows[5]
    rows.append((twin[0], day(900), *twin[2:]))
    scored = anomalies.anomalous_days(spark.createDataFrame(rows, ANOMALY)).collect()
    place = {(r["area_carga"], r["data_referencia"]): r for r in scored}
    assert place["A", day(30)]["posicao"] == 1 and place["B", day(400)]["posicao"] == 1
    assert all(0 < r["anomalia_score"] <= 1 for r in scored) and len(scored) == len(rows)
    assert place[twin[:2]]["anomalia_score"] == place["A", day(900)]["anomalia_score"]
    assert [place["same", day(i)]["posicao"] for i in range(5)] == [1, 2, 3, 4, 5]
    rng.shuffle(rows)
    alone = anomalies.anomalous_days(spark.createDataFrame([r for r in rows if r[0] == "B"], ANOMALY).repartition(3))
    assert {tuple(r) for r in alone.collect()} == {tuple(r) for r in scored if r["area_carga"] == "B"}


def test_isolation_with_samples():
    values = np.random.default_rng(1).normal(size=(500, 5))
    values[17] = 30
    assert np.argmax(anomalies.isolation_scores(values, trees=50, sample=200)) == 17


# ----------------------------------------------------------------- responses


def test_easter_sundays(spark):
    # published dates of Easter Sunday, 2000 to 2029 (month and day)
    published = (
        "04-23 04-15 03-31 04-20 04-11 03-27 04-16 04-08 03-23 04-12 04-04 04-24 04-08 03-31 04-20 "
        "04-05 03-27 04-16 04-01 04-21 04-12 04-04 04-17 04-09 03-31 04-20 04-05 03-28 04-16 04-01"
    ).split()
    rows = spark.range(2000, 2030).select(F.date_format(responses.easter_sunday(F.col("id")), "MM-dd")).collect()
    assert [r[0] for r in rows] == published
    # the latest and earliest possible dates, and both exceptions of the lunar cycle
    odd = spark.createDataFrame([(1943,), (1818,), (1954,), (1981,), (2038,)], "year int")
    assert [str(r[0]) for r in odd.select(responses.easter_sunday(F.col("year"))).collect()] == [
        "1943-04-25", "1818-03-22", "1954-04-18", "1981-04-19", "2038-04-25"
    ]


def test_holiday_effects(spark):
    rng = random.Random(4)
    rows = [(area, day(i), rng.uniform(1, 2) if area == "A" else 0.0) for area in "AB" for i in range(800) if i % 11]
    got = responses.holiday_effects(spark.createDataFrame(rows, "area_carga string, data_referencia date, carga_media_mwmed double"))
    easter = {2024: dt.date(2024, 3, 31), 2025: dt.date(2025, 4, 20), 2026: dt.date(2026, 4, 5)}
    fixed = {"ano_novo": (1, 1), "tiradentes": (4, 21), "trabalho": (5, 1), "independencia": (9, 7), "aparecida": (10, 12),
             "finados": (11, 2), "republica": (11, 15), "consciencia_negra": (11, 20), "natal": (12, 25)}
    dates = [(dt.date(y, *md), name) for y in easter for name, md in fixed.items()]
    dates += [(e + dt.timedelta(n), name) for e in easter.values()
              for n, name in ((-48, "carnaval"), (-47, "carnaval"), (-2, "sexta_feira_santa"), (60, "corpus_christi"))]
    off, held, expected = {d for d, _ in dates}, {(a, d): v for a, d, v in rows}, []
    for (a, d), load in held.items():
        for name in [n for x, n in dates if x == d]:
            others = [d + dt.timedelta(7 * w) for w in (-4, -3, -2, -1, 1, 2, 3, 4)]
            found = [held[a, o] for o in others if (a, o) in held and o not in off]
            mean = sum(found) / len(found) if found else None
            expected.append((a, d, name, load, len(found), mean, 100 * (load - mean) / mean if mean else None))
    assert_same_rows(rows_of(got), expected)


def correlation(pairs):
    if len({a for a, _ in pairs}) < 2 or len({b for _, b in pairs}) < 2:
        return None
    return float(np.corrcoef(*zip(*pairs))[0, 1])


def test_thermal_lag(spark):
    rng = random.Random(5)
    heat = {day(i): rng.uniform(15, 35) for i in range(-10, 120) if i % 13}
    # area A follows the temperature of three days before, B has one day, C no weather
    loads = [("A", day(i), 100 + heat.get(day(i - 3), 20.0) + rng.random()) for i in range(120) if i % 17]
    loads += [("B", day(5), 1.0), ("C", day(5), 1.0), ("C", day(6), 2.0)]
    daily = spark.createDataFrame(loads, "area_carga string, data_referencia date, carga_media_mwmed double")
    daily = daily.selectExpr("*", "'2024' as ano", "'01' as mes")
    weather = spark.createDataFrame([(a, d, t) for a in "AB" for d, t in heat.items()], "area_carga string, data_referencia date, temperatura_media_c double")
    got = responses.thermal_lag(responses.lagged_temperatures(daily, weather))
    expected = []
    for area in "ABC":
        lags = []
        for lag in range(8):
            pairs = [(v, heat[d - dt.timedelta(lag)]) for a, d, v in loads if a == area != "C" and d - dt.timedelta(lag) in heat]
            lags.append((area, lag, len(pairs), correlation(pairs)))
        known = [(-abs(r), lag) for _, lag, _, r in lags if r is not None]
        expected += [(*x, bool(known) and x[1] == min(known)[1]) for x in lags]
    assert_same_rows(rows_of(got), expected)
    assert ("A", 3, True) in {(r[0], r[1], r[4]) for r in rows_of(got)}


def test_temperature_response(spark):
    rng = random.Random(6)
    rows = [("A", day(i), 500 + 12.5 * max(0, t - 23), t) for i in range(200) for t in [rng.uniform(-5, 35)]]
    rows += [("B", day(i), rng.uniform(5, 6), rng.uniform(20, 30)) for i in range(60)]
    rows += [("few", day(i), 1.0 * i, 20.0 + i) for i in range(15)] + [("flat", day(i), 7.0, i / 2) for i in range(60)]
    rows += [("weekend", day(5), 1.0, 20.0)]
    got = {r["area_carga"]: r for r in responses.temperature_response(spark.createDataFrame(rows, DAILY)).collect()}
    assert tuple(got["A"])[2:] == pytest.approx((23, 500, 12.5, 1))
    for area in ("B", "flat"):
        some = [(load, t) for a, d, load, t in rows if a == area and d.weekday() < 5]
        y, fits = np.array([load for load, _ in some]), []
        for limit in range(0, 40):
            x = np.maximum(0, np.array([t for _, t in some]) - limit)
            if (x > 0).sum() >= 10 and (x == 0).sum() >= 10:
                slope, base = np.polyfit(x, y, 1)
                fits.append((round(float(((y - base - slope * x) ** 2).sum()), 9), limit, base, slope))
        error, limit, base, slope = min(fits)
        r2 = None if area == "flat" else 1 - error / ((y - y.mean()) ** 2).sum()
        assert_same_rows([tuple(got[area])], [(area, len(some), limit, base, slope, r2)], rel=1e-6)
    assert tuple(got["few"]) == ("few", 11, None, None, None, None)
    assert tuple(got["weekend"]) == ("weekend", 0, None, None, None, None)


def test_season_comparison(spark):
    rng = random.Random(7)
    rows = [(a, day(i), rng.choice(["ALTO", "BAIXO"]), rng.randrange(100), rng.uniform(1, 2), rng.uniform(2, 3), rng.uniform(20, 30))
            for a in "AB" for i in range(0, 900, 3 if a == "A" else 40)]
    schema = ("area_carga string, data_referencia date, nivel_risco string, risk_score int, carga_media_mwmed double,"
              " carga_maxima_mwmed double, temperatura_media_c double")
    groups = {}
    for r in rows:
        season = ("verao", "outono", "inverno", "primavera")[r[1].month % 12 // 3]
        year = r[1].year + (r[1].month == 12)
        for key in ((r[0], season, year), (r[0], season, None), (r[0], None, year), (r[0], None, None)):
            groups.setdefault(key, []).append(r)
    mean = lambda key, c: sum(r[c] for r in groups[key]) / len(groups[key])
    expected = []
    for key, some in groups.items():
        before = (key[0], key[1], key[2] and key[2] - 1)
        change = 100 * (mean(key, 4) / mean(before, 4) - 1) if key[2] and before in groups else None
        expected.append((*key, len(some), sum(r[2] == "ALTO" for r in some), mean(key, 3), mean(key, 4), max(r[5] for r in some), mean(key, 6), change))
    assert_same_rows(rows_of(responses.season_comparison(spark.createDataFrame(rows, schema))), expected, rel=1e-7)


# ------------------------------------------------------------------- weather


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    x = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(x))


def test_gaps_are_filled_from_stations_in_reach(spark):
    rng = random.Random(8)
    # made-up stations: a dense field, the date line, a pole, one spot shared by two, and no coordinates
    places = {f"S{i}": (rng.uniform(-25, -15), rng.uniform(-55, -45)) for i in range(25)}
    places |= {"D1": (0.0, 179.5), "D2": (0.5, -179.5), "P1": (89.5, 10.0), "P2": (89.5, -170.0), "E1": places["S0"], "N": (None, 3.0)}
    rows = []
    for station, (lat, lon) in places.items():
        for n in range(2):
            for hour in range(24):
                if rng.random() < 0.7 or hour == 0:
                    at = dt.datetime.combine(day(n), dt.time(hour, 30 if rng.random() < 0.05 else 0))
                    heat = rng.choice([None, rng.uniform(10, 30), rng.uniform(10, 30)])
                    rows.append((station, station[0], lat, lon, at, day(n), heat))
    schema = ("codigo_estacao string, area_carga string, latitude double, longitude double, data_hora_utc timestamp,"
              " data_referencia date, temperatura_ar_c double")
    heats = {(r[0], r[4]): r[6] for r in rows if r[6] is not None}
    expected = []
    for station, n in {(r[0], r[5]) for r in rows}:
        for hour in range(24):
            at = dt.datetime.combine(n, dt.time(hour))
            own, near = heats.get((station, at)), []
            if own is None and station != "N":
                near = [(1 / max(1, kilometres(places[station], place)) ** 2, heats[other, at]) for other, place in places.items()
                        if other not in (station, "N") and (other, at) in heats and kilometres(places[station], place) <= 300]
            value = own if own is not None else sum(w * t for w, t in near) / sum(w for w, _ in near) if near else None
            expected.append((station, at, n, station[0], own, value, len(near)))
    assert_same_rows(rows_of(nearby.fill_temperature_gaps(spark.createDataFrame(rows, schema))), expected)
    assert any(r[0] == "D1" and r[6] for r in expected) and any(r[0] == "P1" and r[6] for r in expected)


def test_readings_get_the_last_weather_before_them(spark):
    rng = random.Random(9)
    minute = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)
    weather = [(rng.choice("XYZ"), rng.choice("AB"), minute(60 * n), day(0), rng.choice([None, 20.0, 25.0]), rng.choice([None, 50.0]), None)
               for n in range(60) if n % 10 < 5 for _ in range(3)]
    weather.append(("Q", "A", minute(61), day(0), 1.0, None, None))
    load = [(a, minute(15 * n), day(0), float(n)) for a in "ABC" for n in range(260)]
    expected = []
    for area, at, d, value in load:
        known = [w for w in weather if w[1] == area and w[4] is not None and dt.timedelta(0) <= at - w[2] <= dt.timedelta(hours=3)]
        last = max((w[2] for w in known), default=None)
        used = [w for w in known if w[2] == last]
        mean = lambda c: (lambda v: sum(v) / len(v) if v else None)([w[c] for w in used if w[c] is not None])
        age = None if last is None else int((at - last).total_seconds() // 60)
        expected.append((area, at, d, value, last, age, len({w[0] for w in used}), mean(4), mean(5), mean(6)))
    silver = spark.createDataFrame(load, "area_carga string, referencia_utc timestamp, data_referencia date, carga_global_mwmed double")
    schema = ("codigo_estacao string, area_carga string, data_hora_utc timestamp, data_referencia date,"
              " temperatura_ar_c double, umidade_relativa_pct double, radiacao_global_kj_m2 double")
    assert_same_rows(rows_of(intraday.readings_with_weather(silver, spark.createDataFrame(weather, schema))), expected)


def test_distributed_generation_peaks(spark):
    rng = random.Random(10)
    half_hour = lambda n: dt.datetime(2024, 1, 1, 3) + dt.timedelta(minutes=30 * n)
    rows = []
    for n in range(48 * 4):
        if rng.random() < 0.8:
            gross = float(rng.randrange(100, 120))
            rows.append(("A", day(n // 48), half_hour(n), gross, rng.choice([None, gross - 5]), rng.choice([None, float(rng.randrange(30))])))
    rows += [("B", day(0), half_hour(n), 50.0 - n, None, 0.0) for n in range(5)] + [("C", day(0), half_hour(0), 5.0, None, None)]
    days = {}
    for a, d, at, gross, without, own in rows:
        net = without if without is not None else None if own is None else gross - own
        if net is not None:
            days.setdefault((a, d), []).append((at, gross, net))
    expected = []
    for key, some in days.items():
        top, low = (min((-r[c], r[0]) for r in some) for c in (1, 2))
        rise = max(b[2] - a[2] for a in some for b in some if dt.timedelta(0) <= b[0] - a[0] <= dt.timedelta(hours=3))
        expected.append((*key, len(some), -top[0], top[1], -low[0], low[1], int((low[1] - top[1]).total_seconds() // 60), rise))
    schema = ("area_carga string, data_referencia date, referencia_utc timestamp, carga_global_mwmed double,"
              " carga_global_sem_mmgd_mwmed double, carga_mmgd_mwmed double")
    assert_same_rows(rows_of(intraday.distributed_generation_peaks(spark.createDataFrame(rows, schema))), expected)


# ---------------------------------------------------------------- thresholds


def test_thresholds_from_monthly_sketches(spark, scratch_dir):
    """Months arrive one by one, one of them is replaced, and the thresholds stay the exact ones."""
    from gridwx.operators import scoring

    rng = random.Random(11)
    metrics = list(dict.fromkeys(source for _, source, _ in scoring.THRESHOLD_RULES))
    make = lambda: [(a, day(i), *[float(rng.randrange(50)) for _ in metrics]) for a in "AB" for i in range(120)]
    schema = "area_carga string, data_referencia date, " + ", ".join(f"{m} double" for m in metrics)
    keys = ["*", "date_format(data_referencia, 'yyyy') as ano", "date_format(data_referencia, 'MM') as mes"]
    first, second = (spark.createDataFrame(make(), schema).selectExpr(*keys) for _ in range(2))
    for days in (first.where("mes = '03'"), first.where("mes != '03'"), second.where("mes = '02'")):
        scoring.store_threshold_sketches(days, scratch_dir + "/sketches")
    now = first.where("mes != '02'").union(second.where("mes = '02'"))
    stored = scoring.stored_thresholds(spark, scratch_dir + "/sketches")
    assert_same_rows(rows_of(stored), rows_of(scoring.exact_thresholds(now)), rel=0)


def test_gaps_are_filled_from_readings_derived_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"S{i}", "S", -20.0 - i, -50.0, dt.datetime.combine(day(0), dt.time(hour)), day(0), 20.0) for i in range(3) for hour in range(10 + i)]
    schema = ("codigo_estacao string, area_carga string, latitude double, longitude double, data_hora_utc timestamp,"
              " data_referencia date, temperatura_ar_c double")
    assert nearby.fill_temperature_gaps(spark.createDataFrame(rows, schema).mapInArrow(count, schema)).count() == 72
    assert read.value == len(rows)
