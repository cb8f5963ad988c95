"""Silver load: hand-computed fixtures, failure cases, and a brute-force check of record flattening."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridwx.operators import quality, rollups
from gridwx.plans import silver_load as sl
from gridwx.sources.load_landings import LOAD_FIELDS, flat_records, landing_file_audit

from table_checks import assert_same_rows, rows_of

# Made-up payloads for the tests: three records, then a correction of the first.
FIRST = (
    '[{"cod_areacarga": "S", "dat_referencia": "2025-01-31", "din_referenciautc": "2025-01-31T15:00:00Z",'
    ' "val_cargaglobal": 100, "val_cargammgd": 10},'
    ' {"cod_areacarga": "S", "dat_referencia": "2025-01-31", "din_referenciautc": "2025-01-31T15:30:00Z",'
    ' "val_cargaglobal": "140", "val_cargammgd": "n/d"},'
    ' {"cod_areacarga": "S", "dat_referencia": "2025-01-31", "din_referenciautc": "2025-02-01T02:30:00Z",'
    ' "val_cargaglobal": 90, "extra": 1}]'
)
SECOND = (
    '[{"cod_areacarga": "S", "dat_referencia": "2025-01-31", "din_referenciautc": "2025-01-31T15:00:00Z",'
    ' "val_cargaglobal": 130, "val_cargammgd": 20}]'
)
BASE = "load/area=S/dat_inicio=2025-01-01/dat_fim=2025-01-31/ingestion_timestamp="


def landings(spark, *items):
    rows = [(path, dt.datetime(2025, 2, 1), content) for path, content in items]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, content string")


def fixture(spark, first_stamp="2025-02-01T10-00-00Z"):
    return landings(spark, (BASE + first_stamp + "/data.json", FIRST), (BASE + "2025-02-02T10-00-00Z/data.json", SECOND))


def test_silver_fixture(spark, scratch_dir):
    result = sl.build_silver_load(fixture(spark), scratch_dir + "/silver")
    silver = sl.read_silver_load(spark, scratch_dir + "/silver")
    got = {r["referencia_utc"]: (r["carga_global_mwmed"], r["mes"], r["carga_mmgd_mwmed"]) for r in silver.collect()}
    assert got == {
        dt.datetime(2025, 1, 31, 15, 0): (130.0, "01", 20.0),
        dt.datetime(2025, 1, 31, 15, 30): (140.0, "01", None),
        dt.datetime(2025, 2, 1, 2, 30): (90.0, "02", None),
    }
    assert (result.rows_before, result.rows_after, result.removed) == (4, 3, 1)
    daily = rollups.daily_load(silver).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d["qtd_medicoes"], d["carga_media_mwmed"], d["carga_minima_mwmed"], d["carga_maxima_mwmed"]) == (3, 120.0, 90.0, 140.0)
    assert (d["amplitude_carga_mwmed"], d["carga_mmgd_media_mwmed"], d["mes"]) == (50.0, 20.0, "01")


def test_rerun_gives_same_table(spark, scratch_dir):
    target = scratch_dir + "/silver"
    sl.build_silver_load(fixture(spark), target)
    once = rows_of(sl.read_silver_load(spark, target))
    sl.build_silver_load(fixture(spark), target)
    assert_same_rows(rows_of(sl.read_silver_load(spark, target)), once)


def test_malformed_stamp_wins(spark):
    silver = sl.silver_load_frame(fixture(spark, first_stamp="2025-02-01T10:00:00Z"))
    first = [r for r in silver.collect() if r["referencia_utc"] == dt.datetime(2025, 1, 31, 15, 0)][0]
    assert first["carga_global_mwmed"] == 100.0 and first["data_ingestao_utc"] is None


@pytest.mark.parametrize(
    "content, message",
    [
        ('{"cod_areacarga": "S"}', "not a JSON array"),
        ("[]", "no landed file has records"),
        ('[{"cod_areacarga": "S", "dat_referencia": "2025-01-31", "din_referenciautc": "2025-01-31T15:00:00Z"}]',
         "val_cargaglobal"),
    ],
)
def test_failures(spark, scratch_dir, content, message):
    with pytest.raises(quality.DataQualityError, match=message):
        sl.build_silver_load(landings(spark, (BASE + "2025-02-01T10-00-00Z/data.json", content)), scratch_dir + "/s")


def test_superseded_bad_record_fails(spark, scratch_dir):
    bad = FIRST.replace('"val_cargaglobal": 100', '"val_cargaglobal": "x"')
    df = landings(spark, (BASE + "2025-02-01T10-00-00Z/data.json", bad), (BASE + "2025-02-02T10-00-00Z/data.json", SECOND))
    with pytest.raises(quality.DataQualityError, match="carga_global_mwmed=1"):
        sl.build_silver_load(df, scratch_dir + "/s")


def test_guarded_frame_fails_inside_the_query(spark):
    bad = FIRST.replace('"val_cargaglobal": 100', '"val_cargaglobal": "x"')
    df = landings(spark, (BASE + "2025-02-01T10-00-00Z/data.json", bad))
    with pytest.raises(Exception, match="NULL critical load column"):
        sl.silver_load_frame(df).collect()


def test_schema_check_counts_null_keys_as_present(spark):
    content = '[{"cod_areacarga": "S", "dat_referencia": null, "din_referenciautc": "2025-01-31T15:00:00Z"}]'
    flat = flat_records(landings(spark, (BASE + "x/data.json", content)), keep_presence=True)
    assert [r["missing_field"] for r in quality.missing_fields(flat, sl.REQUIRED_FIELDS).collect()] == ["val_cargaglobal"]


def _literal_records(content: str):
    """Brute-force reference: Python's JSON parser keeping each number's literal text."""
    for i, rec in enumerate(json.loads(content, parse_float=str, parse_int=str), start=1):
        yield i, tuple(None if rec.get(f) is None else str(rec.get(f)) for f in LOAD_FIELDS)


def test_flat_records_match_python_json(spark, sf001):
    table = pq.read_table(sf001 + "/load_landings.parquet").to_pylist()
    expected = []
    for row in table:
        path = row["file_path"]
        seg = [s for s in path.split("/") if s.startswith("ingestion_timestamp=")]
        stamp = seg[0].split("=", 1)[1] if seg else None
        for pos, fields in _literal_records(row["content"]):
            expected.append((path, pos, stamp, *fields))
    got = rows_of(flat_records(sl.raw.load_landings(spark, sf001)).select("file_path", "position", "ingestion_stamp", *LOAD_FIELDS))
    assert_same_rows(got, expected)


def test_odd_records_match_python_json(spark):
    # Made-up payload: escapes, braces inside strings, repeats and a long text field.
    content = json.dumps(
        [
            {"cod_areacarga": "Né", "dat_referencia": "2025-01-01", "din_referenciautc": "2025-01-01T03:00:00.000Z",
             "val_cargaglobal": 1.50, "observacao": "a {b} \"c\" \\ " * 500},
            {"cod_areacarga": "N", "val_cargaglobal": "12", "val_cargammgd": None},
            {"cod_areacarga": "N", "val_cargaglobal": "12", "val_cargammgd": None},
        ]
    ).replace("1.5", "1.500")
    df = landings(spark, ("load/area=N/x/data.json", content))
    got = rows_of(flat_records(df).select("position", *LOAD_FIELDS))
    expected = [(pos, *fields) for pos, fields in _literal_records(content)]
    assert_same_rows(got, expected)


def test_landing_file_audit(spark):
    df = landings(
        spark,
        (BASE + "2025-02-01T10-00-00Z/data.json", FIRST),
        ("load/area=S/dat_inicio=2025-01-01/dat_fim=2025-01-31/manual/data.json", "[ ]"),
        (BASE + "2025-02-01T10:00:00Z/data.json", '{"a": 1}'),
    )
    got = {r["file_path"]: r for r in landing_file_audit(df).collect()}
    a = got[BASE + "2025-02-01T10-00-00Z/data.json"]
    assert (a["area"], a["is_array"], a["n_records"], a["n_distinct_instants"]) == ("S", True, 3, 3)
    assert a["ingestion_utc"] == dt.datetime(2025, 2, 1, 10, 0)
    b = got["load/area=S/dat_inicio=2025-01-01/dat_fim=2025-01-31/manual/data.json"]
    assert (b["ingestion_stamp"], b["n_records"], b["n_distinct_instants"]) == (None, 0, 0)
    c = got[BASE + "2025-02-01T10:00:00Z/data.json"]
    assert (c["is_array"], c["n_records"], c["ingestion_utc"], c["ingestion_stamp"]) == (False, None, None, "2025-02-01T10:00:00Z")


def test_silver_load_independent_of_partitioning(spark, sf001):
    df = sl.raw.load_landings(spark, sf001)
    a = rows_of(sl.silver_load_frame(df))
    b = rows_of(sl.silver_load_frame(df.repartition(7, F.rand(3))))
    assert_same_rows(a, b, rel=0)


def test_nested_fields_are_ignored(spark):
    """Made-up payloads: only a record's top-level keys count, and numbers keep their text."""
    from gridwx.sources.load_landings import field_text, has_key, with_elements

    contents = [
        '[{"cod_areacarga":"A","val_cargaglobal":100.50,"x":{"val_cargaglobal":7,"y":[1,{"z":"}"}]},"val_cargammgd":"1\\u00e9"}]',
        '[{"x":[{"val_cargaglobal":7},"\\"val_cargaglobal\\": 8"],"val_cargaglobal":1.0E2}, {"cod_areacarga":"{B"}]',
        '[{"cod_areacarga":"C","x":{"val_cargaglobal":7}}]',
    ]
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(contents)], "file_path string, content string")
    records = with_elements(files).selectExpr("file_path", "posexplode(elements) as (at, e)")
    from pyspark.sql import functions as F

    fields = [field_text(F.col("e"), n) for n in ("cod_areacarga", "val_cargaglobal", "val_cargammgd")]
    rows = records.orderBy("file_path", "at").select(*fields, has_key(F.col("e"), "val_cargaglobal")).collect()
    assert [tuple(r) for r in rows] == [
        ("A", "100.50", "1é", True), (None, "1.0E2", None, True), ("{B", None, None, False), ("C", None, None, False)
    ]


def test_silver_load_ignores_nested_fields(spark):
    """Made-up records with objects and arrays that repeat the record's own field names."""
    from gridwx.plans.silver_load import silver_load_frame

    own = '"cod_areacarga":"A","dat_referencia":"2025-01-01","din_referenciautc":"2025-01-01T%02d:00:00Z"'
    records = [
        "{" + own % 3 + ',"val_cargaglobal":5,"meta":{"val_cargaglobal":7,"cod_areacarga":"B"}}',
        '{"meta":[{"val_cargaglobal":7}],' + own % 4 + ',"val_cargaglobal":"6.5"}',
        "{" + own % 5 + ',"val_cargaglobal":8,"val_cargammgd":{"val_cargammgd":1}}',
    ]
    path = "load/area=A/dat_inicio=2025-01-01/dat_fim=2025-01-31/ingestion_timestamp=2025-02-01T00-00-00Z/data.json"
    landed = spark.createDataFrame([(path, "[" + ",".join(records) + "]")], "file_path string, content string")
    landed = landed.selectExpr("file_path", "timestamp'2025-02-01' as modified_at", "content")
    for check in ("guard", "full"):
        rows = silver_load_frame(landed, check).orderBy("referencia_utc").collect()
        assert [(r["area_carga"], r["carga_global_mwmed"], r["carga_mmgd_mwmed"]) for r in rows] == [
            ("A", 5.0, None), ("A", 6.5, None), ("A", 8.0, None)
        ]


def test_records_are_kept_on_disk_while_they_are_checked(spark, scratch_dir, monkeypatch):
    levels, validate = [], sl.validate
    monkeypatch.setattr(sl, "validate", lambda files, records: levels.append(records.storageLevel) or validate(files, records))
    sl.build_silver_load(fixture(spark), scratch_dir + "/silver")
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]
