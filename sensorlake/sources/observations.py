"""Scanning landed raw telemetry with filters that reach the Parquet scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.tables import SCHEMAS


def name_filter(patterns: Sequence[str]) -> Column:
    """Match raw names: exact names become ``IN``, ``prefix*`` becomes
    ``startswith`` (both pushed to Parquet); anything with other regex
    characters is an anchored ``rlike``."""
    exact, prefixes, regexes = [], [], []
    for p in patterns:
        if p.endswith("*") and not any(ch in p[:-1] for ch in "*?[]()|+^$\\"):
            prefixes.append(p[:-1])
        elif any(ch in p for ch in "*?[]()|+^$\\"):
            regexes.append(p)
        else:
            exact.append(p)
    cond = F.lit(False)
    if exact:
        cond = cond | F.col("name").isin(exact)
    for p in prefixes:
        cond = cond | F.col("name").startswith(p)
    for p in regexes:
        cond = cond | F.col("name").rlike(f"^(?:{p})$")
    return cond


def scan_observations(spark: SparkSession, path: str, start: str | None = None, end: str | None = None,
                      names: Sequence[str] | None = None, nodes: Sequence[str] | None = None,
                      sensors: Sequence[str] | None = None) -> DataFrame:
    """Raw rows of landed observations (a Parquet file or folder) in
    ``[start, end)``, filtered by name patterns, nodes and sensor tags."""
    df = spark.read.schema(SCHEMAS["observations"]).parquet(path)
    if start is not None:
        df = df.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("ts") < F.lit(end).cast("timestamp"))
    if names:
        df = df.where(name_filter(names))
    if nodes:
        df = df.where(F.col("node").isin(list(nodes)))
    if sensors:
        df = df.where(F.col("sensor").isin(list(sensors)))
    return df


#: What makes up the raw record of an instrument: name patterns, housekeeping names left
#: out, sensor tag and registry flag.
RECORDS = {
    "wxt": (["wxt.*"], [], "vaisala-wxt536", "has_wxt"),
    "aqt": (["aqt.*"], ["aqt.house.datetime", "aqt.house.uptime"], "vaisala-aqt530", "has_aqt"),
}


def raw_record(spark: SparkSession, path: str, sites: DataFrame, instrument: str, start: str, end: str) -> DataFrame:
    """The unaltered raw rows of one instrument in ``[start, end)``, for archiving or reprocessing.

    Text, tags, nulls and repeats stay as received. Only nodes registered with the
    instrument count."""
    if instrument not in RECORDS:
        raise ValueError(f"unknown instrument {instrument!r}; known are {sorted(RECORDS)}")
    if dt.datetime.fromisoformat(end) <= dt.datetime.fromisoformat(start):
        raise ValueError(f"the range ends at {end}, not after its start {start}")
    names, left_out, sensor, flag = RECORDS[instrument]
    rows = scan_observations(spark, path, start, end, names=names, sensors=[sensor]).where(~F.col("name").isin(left_out))
    return rows.join(sites.where(flag).select("node"), "node", "left_semi").select(rows.columns)


RAW_RECORD_EXTRACT_SQL = """
SELECT ts, node, name, value, sensor, serial, host, plugin, meta FROM observations
WHERE name LIKE 'aqt.%' AND name NOT IN ('aqt.house.datetime', 'aqt.house.uptime') AND sensor = 'vaisala-aqt530'
  AND ts >= TIMESTAMPTZ '2025-06-05 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-12 00:00:00+00'
  AND node IN (SELECT node FROM sites WHERE has_aqt)
"""
