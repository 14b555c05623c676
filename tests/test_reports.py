"""Worked cases of reports, releases and repairs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import health, methods, published, releases
from sensorlake.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def observations(spark, rows):
    """rows: (minute of 1 June 2025, name, value text) of one node."""
    at = lambda minute: dt.datetime(2025, 6, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
    return spark.createDataFrame(
        [(at(m), "N1", name, value, None, None, None, None, None) for m, name, value in rows], SCHEMAS["observations"])


def test_rain_lost_beside_other_readings(spark):
    rain, temp, speed, way = "wxt.rain.accumulation", "wxt.env.temp", "wxt.wind.speed", "wxt.wind.direction"
    rows = [(0, rain, "1"), (10, rain, "3"),                     # neighbours: 2 mm either way
            (15, temp, "20"), (20, rain, "4"),                   # a temperature between: 1 mm lost
            (100, rain, "-9999.9"), (200, rain, "4.5"),          # an unusable reading between: 0.5 mm lost
            (200, temp, "20"), (300, rain, "0"), (310, rain, "7"),  # a reset, then 7 mm
            (400, speed, "2"), (400, way, "350"), (401, speed, "2"), (401, way, "10"), (500, way, "90")]
    (r,) = methods.method_difference_report(observations(spark, rows)).collect()
    assert (r["bridged_mm"], r["adjacent_mm"], r["lost_mm"]) == (10.5, 9.0, 1.5)
    assert r["dir_bins"] == 1 and r["mean_dir_diff"] == pytest.approx(180.0)


def test_nodes_without_rain_or_wind_are_reported(spark):
    (r,) = methods.method_difference_report(observations(spark, [(0, "wxt.env.temp", "20")])).collect()
    assert tuple(r) == ("N1", 0, None, 0.0, 0.0, 0.0)


def attributes(spark, rows):
    return spark.createDataFrame([("d", *r, {}) for r in rows], SCHEMAS["variable_attrs"])


def test_metadata_is_filled_from_siblings(spark):
    rows = [("a", "t", "degC", "air_temperature", "Air"), ("b", "t", " K ", "air_temperature", " "), ("c", "t", "percent", None, None),
            ("d", "t", "percent", "relative_humidity", "Air"), ("e", "t", None, "unruled", None), ("f", "t", "furlong", "air_temperature", "Air"),
            ("a", "x", "", None, None)]
    found = {(r["file"], r["variable"]): tuple(r)[3:] for r in published.repair_metadata(attributes(spark, rows + rows[:1])).collect()}
    assert found == {
        ("a", "t"): ("degC", "air_temperature", "Air", False),
        ("b", "t"): ("K", "air_temperature", "Air", True),          # padding removed, name filled
        ("c", "t"): ("K", "air_temperature", "Air", True),          # tie of K and degC: K comes first
        ("d", "t"): ("percent", "relative_humidity", "Air", False),
        ("e", "t"): ("percent", "unruled", "Air", True),            # most frequent, as any units may be right
        ("f", "t"): ("K", "air_temperature", "Air", True),
        ("a", "x"): (None, None, None, True)}


def bins(spark, rows):
    """rows: (node, instrument, channel, mean, n), one bin each."""
    at = lambda i: dt.datetime(2024, 6, 5, tzinfo=UTC) + dt.timedelta(minutes=5 * i)
    full = [(node, instrument, None, channel, at(i), mean, n, 0.1, "u", at(0), at(0)) for i, (node, instrument, channel, mean, n) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["bins"])


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([("N1", "ABCD", 41.9, -87.6)], "node string, site string, lat double, lon double")


def test_quality_classes_of_released_values(spark, places):
    rows = [("N1", "aqt", "o3", None, 0), ("N1", "aqt", "o3", float("nan"), 5), ("N1", "aqt", "o3", -1.0, 1), ("N1", "aqt", "o3", 0.03, 1),
            ("N1", "aqt", "o3", -0.001, 9), ("N1", "aqt", "o3", 0.2, 9), ("N1", "aqt", "o3", 0.03, 9), ("N2", "wxt", "wind_speed", 1.0, 9)]
    found = releases.standard_rows(bins(spark, rows), places).orderBy("bin_ts").collect()
    assert [r["qc"] for r in found] == ["missing", "missing", "fault", "sparse", "suspect", "extreme", "ok", "ok"]
    assert [r["value"] for r in found] == [None, None, None, None, 0.0, 200.0, 30.0, 1.943844]
    assert [r["site"] for r in found] == ["ABCD"] * 7 + [None]


def test_readers_never_see_half_a_release(spark, places):
    out = tempfile.mkdtemp(prefix="release-")
    assert releases.read_release(spark, out).count() == 0
    first = releases.standard_rows(bins(spark, [("N1", "aqt", "o3", 0.03, 9), ("N2", "aqt", "o3", 0.03, 9)]), places)
    releases.publish(spark, first, out, "made up")
    broken = first.withColumn("n", F.when(F.col("node") == "N2", F.raise_error(F.lit("lost"))).otherwise(F.col("n")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        releases.publish(spark, broken, out, "made up")
    assert releases.read_release(spark, out).exceptAll(first).count() == 0 and releases.read_release(spark, out).count() == 2
    releases.publish(spark, first.where("node = 'N1'"), out, "made up")
    assert [r["node"] for r in releases.read_release(spark, out).collect()] == ["N1"]


def test_hosts_come_before_sensors_in_reading_order(spark):
    roles = ["rpi.lorawan", "zeta", None, "RPI", "nxcore", "nxagent", "rpi", "rpi"]
    liveness = spark.createDataFrame([("N1", role, f"S{9 - i}", i % 4, 1.0, False) for i, role in enumerate(roles)],
                                     "vsn string, role string, serial_no string, code int, age_min double, from_cache boolean")
    status = spark.createDataFrame([("N1", "mfr", 0), ("N1", "wxt", 1), ("N2", "aqt_pm", -1)], "node string, sensor string, status int")
    sites = spark.createDataFrame([("N1", "ABCD")], "node string, site string")
    found = health.network_health_report(liveness, status, sites).orderBy("vsn", "position").collect()
    assert [r["item"] for r in found] == [
        "nxcore", "rpi", "rpi", "rpi.lorawan", "nxagent", "RPI", "zeta", None, "wxt", "mfr", "aqt_pm"]
    assert [r["position"] for r in found] == [*range(1, 11), 1]
    assert found[1]["serial_no"] < found[2]["serial_no"]
    assert {r["state"] for r in found if r["attention"]} == {"down", "lagging", "silent"}
