"""Month windows: fixtures, rejection, and the tiling property; window coverage by landed files."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gridwx.operators.windows import month_windows, rejected_requests, window_coverage

SCHEMA = "request_id long, area_code string, start_date string, end_date string"


def test_month_windows_fixture(spark):
    df = spark.createDataFrame([(1, " se ", "2024-01-31", "2024-03-05"), (2, "S", "2024-03-05", "2024-03-01"),
                                (3, "N", "2024-02-10", "2024-02-12")], SCHEMA)
    got = sorted((r["request_id"], r["area_code"], str(r["window_start"]), str(r["window_end"])) for r in month_windows(df).collect())
    assert got == [
        (1, "SE", "2024-01-31", "2024-01-31"),
        (1, "SE", "2024-02-01", "2024-02-29"),
        (1, "SE", "2024-03-01", "2024-03-05"),
        (3, "N", "2024-02-10", "2024-02-12"),
    ]
    assert [r["request_id"] for r in rejected_requests(df).collect()] == [2]


@settings(max_examples=15, deadline=None)
@given(st.dates(dt.date(2020, 1, 1), dt.date(2027, 12, 31)), st.integers(0, 800))
def test_windows_tile_the_range(spark, start, length):
    end = start + dt.timedelta(days=length)
    df = spark.createDataFrame([(1, "A", str(start), str(end))], SCHEMA)
    wins = sorted((r["window_start"], r["window_end"]) for r in month_windows(df).collect())
    assert wins[0][0] == start and wins[-1][1] == end
    for (s1, e1), (s2, _) in zip(wins, wins[1:]):
        assert s2 == e1 + dt.timedelta(days=1)
    for s, e in wins:
        assert s.month == e.month and s.year == e.year and s <= e


def test_window_coverage(spark):
    windows = month_windows(spark.createDataFrame([(1, "S", "2025-01-15", "2025-02-10")], SCHEMA))
    files = spark.createDataFrame(
        [("load/area=S/dat_inicio=2025-01-01/dat_fim=2025-01-31/ingestion_timestamp=2025-02-01T00-00-00Z/data.json",),
         ("load/area=S/dat_inicio=2025-01-01/dat_fim=2025-01-31/ingestion_timestamp=2025-02-01T00:00:00Z/data.json",),
         ("load/area=S/dat_inicio=2025-01-01/dat_fim=2025-01-31/manual/data.json",),
         ("load/area=s/dat_inicio=2025-02-01/dat_fim=2025-02-28/ingestion_timestamp=2025-03-01T00-00-00Z/data.json",)],
        "file_path string",
    )
    got = {str(r["window_start"]): (r["n_files"], r["latest_stamp"], r["missing"]) for r in window_coverage(windows, files).collect()}
    assert got == {"2025-01-15": (3, "2025-02-01T00:00:00Z", False), "2025-02-01": (0, None, True)}
