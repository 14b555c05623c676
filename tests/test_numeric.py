"""Jobs whose results are checked against a numerical method or published
almanac values rather than an SQL statement."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import ecology, surveys
from sensorlake.sources.tables import read_table


def test_cubic_calibration_matches_numpy(spark, sf001):
    rows = read_table(spark, sf001, "sheet_rows")
    fit = surveys.fit_probe_calibration(surveys.extract_survey_blocks(rows),
                                        surveys.survey_provenance(rows)).toPandas()
    assert len(fit) > 10
    coef = np.polyfit(fit["period"], fit["vwc"], 3)
    expected = np.polyval(coef, fit["period"])
    assert np.allclose(fit["fitted"], expected, atol=1e-6)
    ss_res = float(((fit["vwc"] - expected) ** 2).sum())
    ss_tot = float(((fit["vwc"] - fit["vwc"].mean()) ** 2).sum())
    assert fit["r2"].iloc[0] == pytest.approx(1 - ss_res / ss_tot, abs=1e-9)


def test_residual_summary_matches_pandas(spark, sf001):
    rows = read_table(spark, sf001, "sheet_rows")
    fit = surveys.fit_probe_calibration(surveys.extract_survey_blocks(rows), surveys.survey_provenance(rows))
    got = {r["site"]: r for r in surveys.calibration_residual_summary(fit).collect()}
    pdf = fit.where(F.col("site").isNotNull()).toPandas()
    for site, g in pdf.groupby("site"):
        r = got[site]
        assert r["n"] == len(g)
        assert r["median"] == pytest.approx(g["residual"].median(), abs=1e-9)
        assert r["q25"] == pytest.approx(g["residual"].quantile(0.25), abs=1e-9)
        assert r["sd"] == pytest.approx(g["residual"].std(), abs=1e-9, nan_ok=True)


def _chicago(spark):
    # A made-up registry row at Chicago's coordinates.
    return spark.createDataFrame([("CHI", 41.8781, -87.6298)], "node string, lat double, lon double")


def test_noon_elevation_at_the_solstice(spark):
    sun = ecology.hourly_sun(_chicago(spark), "2025-06-21T00:00:00Z", "2025-06-21T23:00:00Z")
    top = sun.agg(F.max("elevation")).first()[0]
    # Noon elevation at the June solstice is 90 - lat + 23.44 (the hourly grid
    # falls within half an hour of solar noon, so allow a little below).
    assert 70.5 < top <= 71.6


def test_daylight_matches_almanac(spark):
    # Chicago in mid-June: sunrise about 05:15, solar noon about 12:50 and
    # sunset about 20:27 local daylight time (published almanac values).
    (r,) = ecology.daylight_table(_chicago(spark), "2025-06-10", "2025-06-16").collect()
    assert r["days"] == 7
    assert r["sunrise_h"] == pytest.approx(5 + 15 / 60, abs=5 / 60)
    assert r["noon_h"] == pytest.approx(12 + 50 / 60, abs=5 / 60)
    assert r["sunset_h"] == pytest.approx(20 + 27 / 60, abs=5 / 60)


def test_azimuth_is_south_at_solar_noon_and_east_in_the_morning(spark):
    sun = ecology.hourly_sun(_chicago(spark), "2025-06-14T11:00:00Z", "2025-06-14T18:00:00Z")
    by = {r["ts"].hour: r for r in sun.collect()}
    assert 60 < by[11]["azimuth"] < 90
    assert 150 < by[18]["azimuth"] < 230
