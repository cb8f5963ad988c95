"""Scalar column functions: text folding, numbers, times, statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridwx.functions import compose_hour_instant, fold_text, parse_decimal_comma, pearson
from gridwx.functions.numbers import coerce_numeric, is_null_cell, measure
from gridwx.functions.stats import nearest_rank, safe_ratio
from gridwx.functions.text import fold_text_py
from gridwx.operators.scoring import level_order


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_fold_text_examples(spark):
    assert one(spark, fold_text, "  Pressão\tatmosférica  ") == "PRESSAO ATMOSFERICA"
    assert one(spark, fold_text, "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)") == "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)"
    assert one(spark, fold_text, "Umidade rel. max. (%)") == "UMIDADE REL. MAX. (%)"
    assert one(spark, fold_text, "RADIAÇÃO GLOBAL (kJ/m²)") == "RADIACAO GLOBAL (KJ/M2)"
    assert one(spark, fold_text, "ESTAÇÃO") == "ESTACAO"


def test_fold_text_matches_unicode_reference_on_latin1(spark):
    samples = ["".join(chr(c) for c in range(0x20, 0x100))] + [
        "  ça  va bien ", "Ærø ½ ¼", "ÿ µ ß", "codigo (wmo)", "  x", "DATA (YYYY-MM-DD)",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r["r"] for r in df.select(fold_text(F.col("v")).alias("r")).collect()]
    assert got == [fold_text_py(s) for s in samples]


def test_parse_decimal_comma(spark):
    cases = {"12,5": 12.5, ",8": 0.8, "1.234,5": None, "": None, "1d": None, " -3,25 ": -3.25, "NaN": None,
             "Infinity": None, "1e999": None, "-9999": -9999.0, "abc": None}
    for text, expected in cases.items():
        assert one(spark, parse_decimal_comma, text) == expected, text


def test_measure_and_null_cells(spark):
    for text, expected in {"-9999": None, "-9999,0": None, "NA": None, "nan": None, "null": None, "": None,
                           "20,0": 20.0, ",5": 0.5}.items():
        assert one(spark, measure, text) == expected, text
    for text, expected in {"-9999": True, "NULL": True, " ": True, "x": False, "0": False}.items():
        assert one(spark, is_null_cell, text) is expected, text
    assert one(spark, is_null_cell, None) is True


def test_coerce_numeric(spark):
    for text, expected in {"140": 140.0, "n/d": None, "0.000": 0.0, "1f": None, "-1.5e2": -150.0}.items():
        assert one(spark, coerce_numeric, text) == expected, text


def test_compose_hour_instant(spark):
    df = spark.createDataFrame(
        [("2025/01/31", "2300 UTC"), ("2025/01/31", "2400 UTC"), ("2025/01/31", "23:00"), ("2025-01-31", "0000"),
         ("31/01/2025", "0100"), (None, "0100"), ("2025-01-31", "12345")],
        "d string, h string",
    )
    got = [r["t"] for r in df.select(compose_hour_instant(F.col("d"), F.col("h")).alias("t")).collect()]
    assert got == [
        dt.datetime(2025, 1, 31, 23, 0), None, None, dt.datetime(2025, 1, 31, 0, 0), None, None,
        dt.datetime(2025, 1, 31, 12, 34),
    ]


def test_safe_ratio_and_pearson(spark):
    df = spark.createDataFrame([(120.0, 24.0), (120.0, 0.0), (1.0, None)], "a double, b double")
    got = [r["r"] for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [5.0, None, None]
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "y double, x double")
    assert const.agg(pearson(F.col("y"), F.col("x")).alias("r")).collect()[0]["r"] is None
    single = spark.createDataFrame([(1.0, 5.0), (None, 6.0)], "y double, x double")
    assert single.agg(pearson(F.col("y"), F.col("x")).alias("r")).collect()[0]["r"] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "y double, x double")
    r = line.agg(pearson(F.col("y"), F.col("x")).alias("r")).collect()[0]["r"]
    assert 0.99 < r <= 1.0


def test_nearest_rank(spark):
    df = spark.createDataFrame([(20,), (365,), (10,), (1,)], "n long")
    got = [(r["a"], r["b"]) for r in df.select(
        nearest_rank("0.95", F.col("n")).alias("a"), nearest_rank("0.90", F.col("n")).alias("b")).collect()]
    assert got == [(19, 18), (347, 329), (10, 9), (1, 1)]


def test_level_order(spark):
    df = spark.createDataFrame([("BAIXO",), ("MEDIO",), ("ALTO",), ("alto",), ("CRITICO",), (None,)], "v string")
    assert [r["o"] for r in df.select(level_order(F.col("v")).alias("o")).collect()] == [1, 2, 3, None, None, None]


def test_unicode_fold_agrees_and_extends(spark):
    from gridwx.functions.text import fold_text_unicode

    samples = ["  Pressão\tatmosférica ", "Ελληνικά ά", "Tiếng Việt", None]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r["r"] for r in df.select(fold_text_unicode(F.col("v")).alias("r")).collect()]
    assert got == [None if s is None else fold_text_py(s) for s in samples]
    assert got[0] == one(spark, fold_text, samples[0])


def test_union_sources_aligns_by_name(spark):
    from gridwx.sources.tables import union_sources

    a = spark.createDataFrame([("p1", "x")], "file_path string, content string")
    b = spark.createDataFrame([("y", "p2", 3)], "content string, file_path string, extra int")
    rows = sorted(tuple(r) for r in union_sources(a, b).select("file_path", "content", "extra").collect())
    assert rows == [("p1", "x", None), ("p2", "y", 3)]


def test_numbers_beyond_the_decimal_range(spark):
    from pyspark.sql import functions as F

    from gridwx.functions.numbers import finite_double
    from gridwx.functions.stats import exact_mean

    texts = {"1e25": 1e25, "-1E308": -1e308, "1e400": None, "NaN": None, "1d": None, "0x1": None, " 5 ": 5.0, "Infinity": None, ".5": 0.5, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_double(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts
    values = spark.createDataFrame([(1, 1e18), (1, 3e18), (2, 1e-11), (2, 3e-11), (3, 0.1), (3, 0.2), (4, None)], "k int, v double")
    means = {r.k: r.m for r in values.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert means == {1: 2e18, 2: 2e-11, 3: 0.15, 4: None}
