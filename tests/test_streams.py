"""The daily load stream under revisions, stops and late files. All payloads are made up."""

from __future__ import annotations

import json
import os

from table_checks import assert_same_rows, rows_of

from gridwx import schemas
from gridwx.operators import rollups
from gridwx.plans.silver_load import read_silver_load
from gridwx.plans.silver_weather import read_silver_weather, silver_weather_frame
from gridwx.sources.tables import read_typed
from gridwx.streaming import landings


def payload(spark, stamp, *readings):
    """One landed file; each reading is (publisher day, UTC instant, load)."""
    path = f"load/area=A/dat_inicio=2025-01-01/dat_fim=2025-01-31/ingestion_timestamp={stamp}/data.json"
    records = [
        {"cod_areacarga": "A", "dat_referencia": d, "din_referenciautc": t, "val_cargaglobal": v} for d, t, v in readings
    ]
    return spark.createDataFrame([(path, json.dumps(records))], "file_path string, content string").selectExpr(
        "file_path", "current_timestamp() modified_at", "content"
    )


def check(spark, silver, daily):
    want = rollups.daily_load(read_silver_load(spark, silver))
    assert_same_rows(rows_of(read_typed(spark, daily, schemas.DAILY_LOAD)), rows_of(want))
    return want.count()


def test_moved_days_emptied_months_and_replays(spark, scratch_dir):
    silver, daily = scratch_dir + "/silver", scratch_dir + "/daily"
    first = payload(
        spark, "2025-02-01T00-00-00Z", ("2025-01-31", "2025-02-01T01:00:00Z", 100), ("2025-02-02", "2025-02-02T12:00:00Z", 60)
    )
    landings.update_daily_load(spark, silver, daily, first)
    assert check(spark, silver, daily) == 2
    # the revision moves January's only instant to another month's day
    moved = payload(spark, "2025-03-01T00-00-00Z", ("2025-02-01", "2025-02-01T01:00:00Z", 80))
    touched = scratch_dir + "/touched"
    replace, landings.replace_partitions = landings.replace_partitions, None
    try:
        landings.update_daily_load(spark, silver, daily, moved, touched)
    except TypeError:
        pass  # a stop between the two writes
    finally:
        landings.replace_partitions = replace
    landings.update_daily_load(spark, silver, daily, moved, touched)
    assert check(spark, silver, daily) == 2


def test_files_months_older_than_the_newest_are_read(spark, scratch_dir):
    root = scratch_dir + "/files"
    for age, stamp in ((0, "new"), (200, "old")):
        os.makedirs(f"{root}/{stamp}")
        with open(f"{root}/{stamp}/data.json", "w") as out:
            out.write("[]")
        os.utime(f"{root}/{stamp}/data.json", (1.7e9 - age * 86400,) * 2)
        stream = landings.load_landing_stream(spark, root)
        query = stream.writeStream.format("parquet").option("path", scratch_dir + "/seen").option("checkpointLocation", scratch_dir + "/state").trigger(availableNow=True).start()
        query.awaitTermination()
    assert spark.read.parquet(scratch_dir + "/seen").count() == 2


def station_file(year, stamp, name, *readings, code="X001", uf="QZ"):
    """One made-up station file; each reading is (day, hour, temperature)."""
    top = ["REGIAO:;N", f"UF:;{uf}", "ESTACAO:;TESTE", f"CODIGO (WMO):;{code}", "LATITUDE:;-1", "LONGITUDE:;-2", "ALTITUDE:;3", "DATA DE FUNDACAO:;x"]
    lines = top + ["Data;Hora UTC;TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)"] + [";".join(r) for r in readings]
    return (f"weather/ano={year}/ingestion_timestamp={stamp}/{name}.CSV", "\n".join(lines).encode("latin-1"))


def test_station_stream_under_replaced_snapshots_and_stops(spark, scratch_dir, monkeypatch):
    silver, arrivals = scratch_dir + "/silver", scratch_dir + "/arrivals"
    states = spark.createDataFrame([("QZ", "A"), ("QY", "B")], "state_code string, area_code string")
    table = lambda files: spark.createDataFrame(files, "file_path string, content binary").selectExpr(
        "file_path", "current_timestamp() modified_at", "cast(length(content) as long) length", "content"
    )
    hour = ("2025/01/01", "0000 UTC")
    batches = [
        # the later archive year's file wins the shared hour, and alone holds March and another state
        [station_file("2024", "2025-01-01T00-00-00Z", "a", (*hour, "10,5"), ("2025/02/01", "0100 UTC", "11"))],
        [station_file("2025", "2025-01-01T00-00-00Z", "a", (*hour, "20,5"), ("2025/03/01", "0100 UTC", "21")),
         station_file("2025", "2025-01-01T00-00-00Z", "b", (*hour, "5"), code="X002", uf="QY")],
        # a newer snapshot has none of these rows; the year 2024's loser has to come back
        [station_file("2025", "2025-06-01T00-00-00Z", "a", ("2025/04/01", "0100 UTC", "22"))],
        # an older snapshot that arrives late counts for nothing
        [station_file("2025", "2025-02-01T00-00-00Z", "z", (*hour, "99"))],
    ]
    for number, files in enumerate(batches):
        for stopped in ("deduplicate", "replace_partitions") if number == 2 else ():
            with monkeypatch.context() as patch:
                patch.setattr(landings, stopped, None)
                try:
                    landings.merge_station_batch(spark, silver, arrivals, table(files), states, number)
                except TypeError:
                    pass  # a stop at this step; the batch is replayed
        landings.merge_station_batch(spark, silver, arrivals, table(files), states, number)
        arrived = table([f for b in batches[: number + 1] for f in b])
        want = rows_of(silver_weather_frame(arrived, states))
        assert want
        assert_same_rows(rows_of(read_silver_weather(spark, silver)), want)


def test_merged_readings_are_written_to_silver_alone(spark, scratch_dir, monkeypatch):
    kept, checkpointed = [], landings.checkpointed
    monkeypatch.setattr(landings, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    states = spark.createDataFrame([("QZ", "A")], "state_code string, area_code string")
    for number, day in enumerate(("2025/01/01", "2025/01/02")):
        files = [station_file("2025", "2025-06-01T00-00-00Z", str(number), (day, "0000 UTC", "10,5"))]
        batch = spark.createDataFrame(files, "file_path string, content binary").selectExpr(
            "file_path", "current_timestamp() modified_at", "cast(length(content) as long) length", "content"
        )
        landings.merge_station_batch(spark, scratch_dir + "/silver", scratch_dir + "/arrivals", batch, states, number)
    assert read_silver_weather(spark, scratch_dir + "/silver").count() == 2
    # only the list of months is kept on the way, not a second copy of the readings
    assert kept == [["ano", "mes"]] * 2
