"""Silver weather: the hand-computed station file, file-level variants, and a brute-force
pure-Python parser compared with the Spark job on the test tables."""

from __future__ import annotations

import os
import datetime as dt
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.operators import rollups
from gridwx.plans import silver_weather as sw
from gridwx.session import JVM_METHOD_BYTES, PAYLOAD_BATCH_ROWS
from gridwx.sources import raw
from gridwx.sources import station_files as sf

from table_checks import assert_same_rows, rows_of

# A made-up station file (invented names and values) in the accented layout.
STATION = (
    "REGIÃO:;S\nUF:;PR\nESTAÇÃO:;VILA EXEMPLO\nCODIGO (WMO):;X001\nLATITUDE:;-25,5\nLONGITUDE:;-49,25\n"
    "ALTITUDE:;900\nOBS:;synthetic\n"
    "Data;Hora UTC;PRECIPITAÇÃO TOTAL (mm);TEMPERATURA DO AR - BULBO SECO (°C);TEMPERATURA MÁXIMA (°C);"
    "UMIDADE RELATIVA DO AR (%);\n"
    "2025/01/31;0000 UTC;,5;20,0;21,0;80;\n"
    "2025/01/31;0100 UTC;;28,0;35,0;-9999;\n"
    "2025/01/31;0200 UTC;4,0;-9999;;70;\n"
    "2025/01/31;03:00;1,0;22,0;23,0;75;\n"
)
DIR = "weather/ano=2025/ingestion_timestamp=2025-02-01T00-00-00Z/"


def files_df(spark, *items, stamp_dir=DIR):
    rows = []
    for name, text in items:
        data = text.encode("latin-1")
        path = name if name.startswith("weather/") else stamp_dir + name
        rows.append((path, dt.datetime(2025, 2, 1), len(data), data))
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, length long, content binary")


def states(spark):
    return spark.createDataFrame([("PR", "S"), ("SP", "SECO")], "state_code string, area_code string")


def test_station_fixture(spark):
    silver = sw.silver_weather_frame(files_df(spark, ("a.CSV", STATION)), states(spark))
    rows = sorted(silver.collect(), key=lambda r: r["data_hora_utc"])
    assert len(rows) == 3
    assert {r["area_carga"] for r in rows} == {"S"}
    assert [r["temperatura_ar_c"] for r in rows] == [20.0, 28.0, None]
    assert [r["umidade_relativa_pct"] for r in rows] == [80.0, None, 70.0]
    assert [r["precipitacao_total_mm"] for r in rows] == [0.5, None, 4.0]
    assert rows[0]["latitude"] == -25.5 and rows[0]["altitude_m"] == 900.0 and rows[0]["estacao_nome"] == "VILA EXEMPLO"
    assert all(r["vento_velocidade_ms"] is None and r["radiacao_global_kj_m2"] is None for r in rows)
    day = rollups.daily_weather(silver).collect()[0]
    assert (day["qtd_observacoes_horarias"], day["qtd_estacoes"]) == (2, 1)
    assert (day["temperatura_media_c"], day["temperatura_max_observada_c"], day["temperatura_min_observada_c"]) == (24.0, 28.0, 20.0)
    assert (day["temperatura_max_media_estacoes_c"], day["umidade_media_pct"], day["precipitacao_total_mm"]) == (28.0, 80.0, 0.5)


def _variant(old, new):
    assert old in STATION
    return STATION.replace(old, new)


def test_file_variants(spark):
    reordered = (
        "REGIAO:;S\nUF:;PR\nESTACAO:;VILA EXEMPLO\nCODIGO (WMO):;X002\nLATITUDE:;-25,5\nLONGITUDE:;-49,25\n"
        "ALTITUDE:;900\nOBS:;x\n"
        "DATA;HORA  (UTC);Temperatura do ar\t- bulbo seco (C);  Precipitacao total (mm)\n"
        "2025-01-31;0000;20,0;,5\n"
    )
    files = files_df(
        spark,
        ("a.CSV", STATION),
        ("b.csv", reordered),
        ("c.CSV", _variant("UF:;PR", "UF:;XX")),
        ("d.CSV", _variant("UF:;PR", "UF:;pr")),
        ("e.CSV", _variant("Data;Hora", "DATA (YYYY-MM-DD);Hora")),
        ("f.CSV", _variant("CODIGO (WMO):;X001\n", "SITUACAO:;x\n")),
        ("g.CSV", "REGIAO:;S\nUF:;PR\n"),
        ("readme.txt", "nothing"),
        ("weather/ano=2025/ingestion_timestamp=2024-12-01T00-00-00Z/old.CSV", STATION),
    )
    audit = {r["file_path"].rsplit("/", 1)[1]: r for r in sw._audit(sf.classified_files(files, states(spark))).collect()}
    assert {k: v["status"] for k, v in audit.items()} == {
        "a.CSV": "processed", "b.csv": "processed", "c.CSV": "unknown_state", "d.CSV": "unknown_state",
        "e.CSV": "no_date_or_hour", "f.CSV": "processed", "g.CSV": "short", "readme.txt": "not_csv",
        "old.CSV": "older_snapshot",
    }
    assert (audit["a.CSV"]["body_lines"], audit["a.CSV"]["rows_kept"]) == (4, 3)
    assert (audit["f.CSV"]["body_lines"], audit["f.CSV"]["rows_kept"]) == (4, 0)
    b = [r for r in sw.silver_weather_frame(files, states(spark)).collect() if r["codigo_estacao"] == "X002"]
    assert [(r["temperatura_ar_c"], r["precipitacao_total_mm"]) for r in b] == [(20.0, 0.5)]


def test_greater_file_wins(spark):
    other = STATION.replace("2025/01/31;0000 UTC;,5;20,0", "2025/01/31;0000 UTC;,5;21,5")
    silver = sw.silver_weather_frame(files_df(spark, ("a.CSV", STATION), ("b.csv", other)), states(spark))
    first = [r for r in silver.collect() if r["data_hora_utc"] == dt.datetime(2025, 1, 31, 0, 0)]
    assert len(first) == 1 and first[0]["temperatura_ar_c"] == 21.5 and first[0]["_source_file"].endswith("b.csv")


# ----------------------------------------------------------- brute-force reference

HEADER_TESTS = [
    ("data_medicao", lambda h: h == "DATA"),
    ("hora_utc", lambda h: "HORA" in h and "UTC" in h),
    ("precipitacao_total_mm", lambda h: "PRECIPITACAO TOTAL" in h),
    ("temperatura_ar_c", lambda h: "TEMPERATURA DO AR" in h and "BULBO SECO" in h),
    ("temperatura_max_c", lambda h: "TEMPERATURA MAXIMA" in h),
    ("temperatura_min_c", lambda h: "TEMPERATURA MINIMA" in h),
    ("umidade_relativa_pct", lambda h: h.startswith("UMIDADE RELATIVA DO AR")),
    ("umidade_max_pct", lambda h: "UMIDADE REL. MAX" in h),
    ("umidade_min_pct", lambda h: "UMIDADE REL. MIN" in h),
    ("radiacao_global_kj_m2", lambda h: "RADIACAO GLOBAL" in h),
    ("vento_velocidade_ms", lambda h: "VENTO" in h and "VELOCIDADE" in h),
    ("vento_direcao_graus", lambda h: "VENTO" in h and "DIRECAO" in h),
    ("pressao_atm_estacao_mb", lambda h: "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO" in h),
]
NUM = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def fold(s):
    s = unicodedata.normalize("NFKD", s.strip().upper())
    return re.sub(r"\s+", " ", "".join(c for c in s if not unicodedata.combining(c)))


def number(s):
    if s is None:
        return None
    t = s.strip().replace(",", ".")
    if not NUM.fullmatch(t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


def null_cell(c):
    return c is None or c.strip() in ("", "NULL", "null", "NA", "nan") or number(c) == -9999.0


def parse_file(path, text, state_map):
    lines = text.splitlines()
    if len(lines) < 9:
        return []
    meta = {}
    keys = {"REGIAO": "regiao_inmet", "UF": "uf", "ESTACAO": "estacao_nome", "CODIGO WMO": "codigo_estacao",
            "CODIGO (WMO)": "codigo_estacao", "LATITUDE": "latitude", "LONGITUDE": "longitude", "ALTITUDE": "altitude_m"}
    for line in lines[:8]:
        parts = line.strip().split(";")
        if len(parts) < 2:
            continue
        k = keys.get(fold(parts[0].replace(":", "")))
        if k:
            v = parts[1].strip()
            meta[k] = number(v) if k in ("latitude", "longitude", "altitude_m") else v
    if meta.get("uf") not in state_map:
        return []
    headers = lines[8].split(";")
    body = [(i + 1, l.split(";")) for i, l in enumerate(lines) if i >= 9 and l != ""]
    pos = {}
    for p, h in enumerate(headers):
        if not h.strip() or all(null_cell(c[p] if p < len(c) else None) for _, c in body):
            continue
        f = fold(h)
        for name, test in HEADER_TESTS:
            if test(f):
                pos.setdefault(name, p)
                break
    if "data_medicao" not in pos or "hora_utc" not in pos:
        return []
    out = []
    for line_no, cells in body:
        def cell(name):
            p = pos.get(name)
            return cells[p] if p is not None and p < len(cells) else None
        d, h = (cell("data_medicao") or "").strip(), cell("hora_utc") or ""
        m = re.search(r"\d{4}", h)
        ts = None
        for fmt in ("%Y/%m/%d", "%Y-%m-%d"):
            try:
                day = dt.datetime.strptime(d, fmt)
                if m and int(m.group()[:2]) < 24 and int(m.group()[2:]) < 60:
                    ts = day.replace(hour=int(m.group()[:2]), minute=int(m.group()[2:]))
                break
            except ValueError:
                continue
        if meta.get("codigo_estacao") is None or ts is None:
            continue
        values = []
        for mname in schemas.WEATHER_MEASURES:
            c = cell(mname)
            v = None if null_cell(c) else number(c)
            values.append(v)
        out.append(((meta["codigo_estacao"], ts), (path, line_no), (
            state_map[meta["uf"]], meta.get("regiao_inmet"), meta["uf"], meta.get("estacao_nome"), meta["codigo_estacao"],
            meta.get("latitude"), meta.get("longitude"), meta.get("altitude_m"), ts, ts.date(),
            f"{ts.year:04d}", f"{ts.month:02d}", *values, path)))
    return out


def brute_force_silver(tables_dir):
    files = pq.read_table(tables_dir + "/station_files.parquet").to_pylist()
    state_map = {r["state_code"]: r["area_code"] for r in pq.read_table(tables_dir + "/state_areas.parquet").to_pylist()}
    latest = {}
    for f in files:
        ano = re.search(r"(?:^|/)ano=([^/]*)", f["file_path"]).group(1)
        stamp = re.search(r"(?:^|/)ingestion_timestamp=([^/]*)", f["file_path"]).group(1)
        latest[ano] = max(latest.get(ano, stamp), stamp)
    best = {}
    for f in files:
        path = f["file_path"]
        ano = re.search(r"(?:^|/)ano=([^/]*)", path).group(1)
        if f"ingestion_timestamp={latest[ano]}/" not in path or not (path.endswith(".CSV") or path.endswith(".csv")):
            continue
        for key, order, row in parse_file(path, f["content"].decode("latin-1"), state_map):
            if key not in best or order > best[key][0]:
                best[key] = (order, row)
    return [row for _, row in best.values()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_weather_matches_brute_force(spark, scale):

    tables = os.environ["TEST_DATA_DIR"] + "/" + scale
    got = rows_of(sw.silver_weather_frame(sw.raw.station_files(spark, tables), sw.raw.state_areas(spark, tables)))
    assert_same_rows(got, brute_force_silver(tables), rel=0)


def test_header_mapping_positions(spark, sf001):
    mapped = sw.station_header_mapping(spark, sf001)
    rows = {(r["file_path"].rsplit("/", 1)[1], r["column_name"]): r["position"] for r in mapped.collect()}
    assert rows[("SE-QZ-A00000-MORRO_DOFA-2025.CSV", "data_medicao")] == 1
    assert rows[("SE-QZ-A00000-MORRO_DOFA-2025.CSV", "temperatura_ar_c")] == 7
    assert ("SE-QZ-A00000-MORRO_DOFA-2025.CSV", "radiacao_global_kj_m2") in rows


def test_payload_scans_are_bounded_and_spread(spark, scratch_dir):
    folder = scratch_dir + "/tables"
    rows = [(f"weather/ano=2025/ingestion_timestamp=x/{i}.CSV", dt.datetime(2025, 1, 1), 1, b"a") for i in range(200)]
    schema = "file_path string, modified_at timestamp, length long, content binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder + "/station_files.parquet")
    files = raw.station_files(spark, folder)
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= PAYLOAD_BATCH_ROWS
    per_task = [r["count"] for r in files.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200 and max(per_task) < 60


def test_parsed_files_are_not_kept_in_memory(spark, sf0001, scratch_dir, monkeypatch):
    def refuse(self, *level):
        raise AssertionError("parsed station files must not be cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    files, states = raw.station_files(spark, sf0001), raw.state_areas(spark, sf0001)
    result = sw.build_silver_weather(files, states, scratch_dir + "/silver")
    report = spark.read.parquet(result.file_report)
    assert report.count() == files.count()
    assert result.rows_after == spark.read.parquet(result.path).count() > 0


def test_parsed_rows_run_as_compiled_code(spark, sf0001):
    setting = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(setting)
    sw.silver_weather_frame(raw.station_files(spark, sf0001), raw.state_areas(spark, sf0001))
    assert int(spark.conf.get(setting)) <= JVM_METHOD_BYTES
