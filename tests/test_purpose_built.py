"""Jobs built by their purpose, checked on small made-up tables."""

from __future__ import annotations

import datetime as dt

from sensorlake.operators import coverage
from sensorlake.operators.archive import resolve_repeats
from sensorlake.sources.tables import SCHEMAS

T = dt.datetime


def _sites(spark):
    # Made-up registry: N1 has weather from May 2024; N2 has no deployments.
    return spark.createDataFrame(
        [("N1", "AAAA", None, 41.0, -87.0, True, True, True, False, False, False, False, [],
          [("wxt", dt.date(2024, 5, 10), None), ("aqt", dt.date(2024, 7, 1), None)]),
         ("N2", "BBBB", None, 41.5, -87.5, False, False, True, False, False, False, False, [], [])],
        SCHEMAS["sites"])


def test_coverage_vs_plan_marks_cells_and_unplanned_series(spark):
    rows = [("N1", "wxt", None, "temp", T(2024, 5, 20), 20.0, 10, 0.1, "c", T(2024, 5, 19), T(2024, 5, 21)),
            ("N1", "wxt", None, "temp", T(2024, 7, 3), 21.0, 10, 0.1, "c", T(2024, 7, 1), T(2024, 7, 4)),
            ("N1", "aqt", None, "o3", T(2024, 5, 21), 0.1, 10, 0.1, "ppm", T(2024, 5, 19), T(2024, 5, 22)),
            ("N2", "wxt", None, "temp", T(2024, 7, 3), 21.0, 10, 0.1, "c", T(2024, 7, 1), T(2024, 7, 4)),
            ("N9", "aqt", None, "pm25", T(2024, 6, 3), 4.0, 10, 0.1, "u", T(2024, 6, 1), T(2024, 6, 4))]
    bins = resolve_repeats(spark.createDataFrame(rows, SCHEMAS["bins"]))
    out = {(r["node"], r["subsystem"], r["month"]): r["status"]
           for r in coverage.coverage_vs_plan(bins, _sites(spark)).collect()}
    may, jun, jul = dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    assert out[("N1", "wxt", may)] == "covered"
    assert out[("N1", "wxt", jun)] == "gap"
    assert out[("N1", "wxt", jul)] == "covered"
    assert out[("N1", "pm", may)] == "not_deployed" and out[("N1", "pm", jul)] == "gap"
    assert out[("N1", "gas", may)] == "unplanned" and out[("N1", "gas", jun)] == "not_deployed"
    assert out[("N2", "wxt", jun)] == "unknown" and out[("N2", "wxt", jul)] == "unplanned"
    assert out[("N9", "pm", jun)] == "unplanned"


def test_solar_artifact_grid_day_night_and_peak(spark):
    from sensorlake.operators import ecology
    # Made-up light-rain candidate hours at a Chicago-like site: two around
    # local solar noon (sun in the south), one at local midnight.
    sites = spark.createDataFrame([("N1", 41.88, -87.63)], "node string, lat double, lon double")
    cands = spark.createDataFrame(
        [("N1", "gauge", T(2025, 6, 14, 17, 0), 0.5), ("N1", "gauge", T(2025, 6, 15, 17, 0), 1.5),
         ("N1", "gauge", T(2025, 6, 14, 5, 0), 0.2)],
        "node string, source string, hour timestamp, acc_mm double")
    rows = ecology.solar_artifact_grid(cands, sites).collect()
    assert rows and all(r["day_total"] == 2 and r["night_total"] == 1 for r in rows)
    assert sum(r["candidates"] for r in rows) == 2
    (peak,) = [r for r in rows if r["is_peak"]]
    assert peak["compass"] == "S" and peak["el_lo"] > 60
