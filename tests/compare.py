"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd

TABLES = ["observations", "bins", "sites", "manifests", "stations", "airport_reports",
          "daily_gauges", "published_weather", "variable_attrs", "catalog", "sheet_rows", "network_readings"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _text(v) -> str:
    """Text form of a cell, with every kind of missing value spelt 'None'."""
    if v is None or v is pd.NA:
        return "None"
    if isinstance(v, float) and v != v:
        return "None"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ", ".join(_text(x) for x in v) + "]"
    return str(v)


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        first = s.dropna().iloc[0] if s.notna().any() else None
        if isinstance(first, (datetime.date, datetime.datetime)):
            s = pd.to_datetime(s, utc=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object or str(s.dtype) == "boolean":
            out[c] = [_text(v) for v in s]
        else:
            out[c] = s.astype("float64")
    floats = [c for c in columns if pd.api.types.is_float_dtype(out[c])]
    others = [c for c in columns if c not in floats]
    keys = out[others].copy()
    for c in floats:
        keys[c] = out[c].round(4)
    order = keys.sort_values(others + floats, kind="mergesort").index
    return out.loc[order].reset_index(drop=True)


def assert_same(spark_df, duck: pd.DataFrame) -> None:
    cols = spark_df.columns
    left = normalise(spark_df.toPandas(), cols)
    right = normalise(duck, cols)
    assert len(left) == len(right), (len(left), len(right))
    pd.testing.assert_frame_equal(left, right, check_dtype=False, atol=1e-6, rtol=1e-6)
