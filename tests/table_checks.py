"""Row comparison and a DuckDB helper for the tests."""

from __future__ import annotations

import math

import pandas as pd


def duck(tables_dir: str, tables=("load_landings", "load_requests", "station_files", "state_areas")):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df_or_rows, columns=None):
    if hasattr(df_or_rows, "collect"):
        columns = columns or df_or_rows.columns
        return [tuple(_norm(r[c]) for c in columns) for r in df_or_rows.collect()]
    return [tuple(_norm(v) for v in r) for r in df_or_rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """Bags of rows equal, floats compared with a relative tolerance."""
    a = list(actual) if ordered else sorted(actual, key=_key)
    e = list(expected) if ordered else sorted(expected, key=_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
