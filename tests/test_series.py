"""Generic time-series building blocks (rows made up for the tests)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import series
from sensorlake.sources import observations
from sensorlake.sources.observations import name_filter, scan_observations

T0 = dt.datetime(2025, 6, 1)


def _df(spark):
    rows = [("N1", T0 + dt.timedelta(minutes=m), v) for m, v in [(0, 1.0), (1, None), (4, 3.0), (5, 0.0005), (9, 7.0)]]
    return spark.createDataFrame(rows, "node string, ts timestamp, x double")


def test_resample_mean_skips_nulls(spark):
    got = {r["bin_ts"]: r["x"] for r in series.resample_mean(_df(spark), ["node"], "ts", ["x"], 300).collect()}
    assert got == {T0: 2.0, T0 + dt.timedelta(minutes=5): (0.0005 + 7.0) / 2}


def test_head_tail(spark):
    first = series.head_tail(_df(spark), ["node"], "ts", 2).collect()
    last = series.head_tail(_df(spark), ["node"], "ts", 1, newest=True).collect()
    assert sorted(r["ts"].minute for r in first) == [0, 1]
    assert [r["ts"].minute for r in last] == [9]


def test_mask_floor_masks_not_clips(spark):
    got = [r[0] for r in _df(spark).select(series.mask_floor("x")).orderBy("ts").collect()]
    assert got == [1.0, None, 3.0, None, 7.0]


def test_calendar_filter(spark):
    df = _df(spark)
    assert series.calendar_filter(df, "ts", year=2025, months=[6], month_days=("06-01", "06-01")).count() == 5
    assert series.calendar_filter(df, "ts", hours=[19], tz="America/Chicago").count() == 5


def test_order_report_by_role_priority(spark):
    df = spark.createDataFrame([("a", "rpi"), ("b", "zeta"), ("c", "nxcore"), ("d", "alpha"), ("e", "nxagent")],
                               "id string, role string")
    got = [r["role"] for r in series.order_report(df, ["id"], ("role", series.ROLE_ORDER)).collect()]
    assert got == ["nxcore", "rpi", "nxagent", "alpha", "zeta"]


def test_scan_observations_filters(spark, sf001):
    import os
    df = scan_observations(spark, os.path.join(sf001, "observations.parquet"), "2025-06-02T00:00:00Z",
                           "2025-06-03T00:00:00Z", names=["aqt.*", "wxt.env.temp"], sensors=["vaisala-aqt530",
                                                                                          "vaisala-wxt536"])
    names = {r["name"] for r in df.select("name").distinct().collect()}
    assert names and all(n.startswith("aqt.") or n == "wxt.env.temp" for n in names)
    assert df.agg(F.min("ts"), F.max("ts")).first()[0] >= dt.datetime(2025, 6, 2)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "StringStartsWith(name,aqt.)" in buf.getvalue()


def test_name_filter_regex(spark):
    df = spark.createDataFrame([("env.raingauge.rint",), ("env.raingauge.total_acc",), ("env.temperature",)], "name string")
    assert df.where(name_filter(["env.raingauge.(rint|event_acc)"])).count() == 1


def test_raw_record_rejects_unknown_instruments_and_empty_ranges(spark, sf001):
    sites = spark.createDataFrame([], "node string, has_aqt boolean")
    path = os.path.join(sf001, "observations.parquet")
    for instrument, end in (("radar", "2025-06-02T00:00:00Z"), ("aqt", "2025-06-01T00:00:00Z")):
        with pytest.raises(ValueError):
            observations.raw_record(spark, path, sites, instrument, "2025-06-01T00:00:00Z", end)
