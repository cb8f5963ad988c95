"""Stored tables: named Gold tables, landing files, archive expansion, and the incremental
jobs (merge equals a full rebuild, refresh equals a full rescoring)."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.operators import scoring
from gridwx.plans import refresh
from gridwx.plans import silver_load as sl
from gridwx.plans.gold import GoldPlan, materialize_gold_tables
from gridwx.sources import raw
from gridwx.sources.landing import expand_archives, land_payloads

from table_checks import assert_same_rows, rows_of


def test_materialize_round_trip_and_rerun(spark, sf0001, scratch_dir):
    plan = GoldPlan(spark, sf0001)
    counts = rows_of(materialize_gold_tables(plan, scratch_dir + "/gold"))
    stored = rows_of(spark.table("dias_criticos_demanda_clima").select(*schemas.names(schemas.CRITICAL_DAYS)))
    assert_same_rows(stored, rows_of(plan.scored), rel=0)
    assert {m for m, in rows_of(spark.table("demanda_diaria_area").select("mes"))} <= {f"{i:02d}" for i in range(1, 13)}
    again = rows_of(materialize_gold_tables(GoldPlan(spark, sf0001), scratch_dir + "/gold"))
    assert_same_rows(again, counts)
    assert {r[0] for r in counts} == {"demanda_diaria_area", "clima_diario_area", "demanda_clima_diaria",
                                      "dias_criticos_demanda_clima"}
    files = [f for _, _, fs in os.walk(scratch_dir + "/gold/demanda_diaria_area") for f in fs if f.endswith(".parquet")]
    assert files and all(".snappy." in f for f in files)


def _listing(root):
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs)


def test_land_payloads_rerun_adds_nothing(spark, sf0001, scratch_dir):
    target = scratch_dir + "/landing"
    os.makedirs(target + "/area=OLD", exist_ok=True)
    with open(target + "/area=OLD/keep.json", "w") as fh:
        fh.write("[]")
    payloads = raw.load_landings(spark, sf0001)
    landed = rows_of(land_payloads(payloads, target))
    first = _listing(target)
    assert "area=OLD/keep.json" in first
    rows_of(land_payloads(payloads, target))
    assert _listing(target) == first
    source = {r["file_path"]: r["content"] for r in payloads.collect()}
    for rel, area, d1, d2, stamp, n in landed:
        assert rel == f"area={area}/dat_inicio={d1}/dat_fim={d2}/ingestion_timestamp={stamp}/data.json"
        with open(os.path.join(target, rel), encoding="utf-8") as fh:
            assert fh.read() in source.values()
        assert n > 0


def test_expand_archives_any_depth(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.CSV", b"x")
        zf.writestr("sub/", b"")
        zf.writestr("sub/deeper/b.csv", b"yz")
    df = spark.createDataFrame([("2025", "2025-01-01T00-00-00Z", buf.getvalue())],
                               "ano string, ingestion_timestamp string, content binary")
    got = sorted((r["member_name"], r["n_bytes"], bytes(r["content"])) for r in expand_archives(df).collect())
    assert got == [("a.CSV", 1, b"x"), ("b.csv", 2, b"yz")]


def test_merge_equals_full_rebuild(spark, sf001, scratch_dir):
    landings = raw.load_landings(spark, sf001)
    paths = sorted(r["file_path"] for r in landings.select("file_path").collect())
    first = landings.where(F.col("file_path").isin(paths[::2]))
    rest = landings.where(~F.col("file_path").isin(paths[::2]))
    target = scratch_dir + "/silver"
    sl.build_silver_load(first, target)
    refresh.merge_load_batch(spark, target, rest)
    merged = rows_of(sl.read_silver_load(spark, target))
    assert_same_rows(merged, rows_of(sl.silver_load_frame(landings)), rel=0)
    refresh.merge_load_batch(spark, target, rest)
    assert_same_rows(rows_of(sl.read_silver_load(spark, target)), merged, rel=0)


def test_refresh_equals_full_rescoring(spark, sf001, scratch_dir):
    plan = GoldPlan(spark, sf001)
    joined = plan.joined.persist()
    cut = dt.date(2025, 2, 15)
    old = joined.where(F.col("data_referencia") < F.lit(cut))
    new = joined.where(F.col("data_referencia") >= F.lit(cut))
    other = old.withColumn("area_carga", F.lit("UNTOUCHED"))
    path = scratch_dir + "/scored"
    refresh.store_scored(scoring.critical_days(old.unionByName(other)), path)
    before_other = rows_of(refresh.read_scored(spark, path).where(F.col("area_carga") == "UNTOUCHED"))
    refreshed = refresh.refresh_scored_table(spark, path, new)
    expected = rows_of(scoring.critical_days(joined.unionByName(other)))
    assert_same_rows(rows_of(refreshed), expected, rel=0)
    assert_same_rows(rows_of(refreshed.where(F.col("area_carga") == "UNTOUCHED")), before_other, rel=0)
    joined.unpersist()


def test_file_scans_round_trip(spark, sf0001, scratch_dir):
    from gridwx.sources.load_landings import scan_landing_files
    from gridwx.sources.station_files import scan_station_files

    for table, scan, binary in (("station_files", scan_station_files, True), ("load_landings", scan_landing_files, False)):
        root = os.path.join(scratch_dir, table)
        expected = {}
        for r in spark.read.parquet(f"{sf0001}/{table}.parquet").collect():
            if table == "load_landings" and not r["file_path"].endswith(".json"):
                continue
            path = os.path.join(root, r["file_path"])
            os.makedirs(os.path.dirname(path), exist_ok=True)
            data = bytes(r["content"]) if binary else r["content"].encode("utf-8")
            with open(path, "wb") as fh:
                fh.write(data)
            expected[r["file_path"]] = data
        got = {r["file_path"]: (bytes(r["content"]) if binary else r["content"].encode("utf-8"))
               for r in scan(spark, root).collect()}
        assert got == expected
