"""Hand-worked cases on small tables built here; times are minutes after
midnight of an invented day and all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import archive, binning, quality, published, surveys
from sensorlake.operators.health import classify_liveness
from sensorlake.functions.physics import vapour_pressure_deficit
from sensorlake.functions.wind import angle_difference
from sensorlake.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def t(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def obs(spark, rows):
    """rows: (minute, node, name, value text)."""
    data = [(t(m), node, name, value, None, None, None, None, None) for m, node, name, value in rows]
    return spark.createDataFrame(data, SCHEMAS["observations"])


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_bin_mean_count_and_sd(spark):
    rows = [(0, "N1", "wxt.env.temp", "10"), (0, "N1", "wxt.env.temp", "20"),
            (1, "N1", "wxt.env.temp", "25"), (2, "N1", "wxt.env.temp", "-9999.9"),
            (5, "N1", "wxt.env.temp", "7"), (6, "N1", "wxt.env.temp", "ERR")]
    out = by_key(binning.bin_statistics(obs(spark, rows)), "bin_ts")
    b0, b5 = out[(t(0).replace(tzinfo=None),)], out[(t(5).replace(tzinfo=None),)]
    assert b0["mean"] == pytest.approx(20.0) and b0["n"] == 2
    assert b0["std"] == pytest.approx(7.071068, rel=1e-6)
    assert b5["mean"] == pytest.approx(7.0) and b5["n"] == 1 and b5["std"] is None


def test_sentinel_is_nulled_before_averaging(spark):
    rows = [(0, "N1", "wxt.env.temp", "20"), (0, "N1", "wxt.env.temp", "-9999.9")]
    (r,) = binning.wide_observations(obs(spark, rows)).collect()
    assert r["temp"] == pytest.approx(20.0)


def test_vector_wind(spark):
    rows = [(0, "N1", "wxt.wind.speed", "2"), (0, "N1", "wxt.wind.direction", "350"),
            (1, "N1", "wxt.wind.speed", "2"), (1, "N1", "wxt.wind.direction", "30")]
    (r,) = binning.vector_wind_bins(obs(spark, rows)).collect()
    assert r["u_mean"] == pytest.approx(-0.326352, abs=1e-6)
    assert r["v_mean"] == pytest.approx(-1.850833, abs=1e-6)
    assert r["vector_speed"] == pytest.approx(1.879385, abs=1e-6)
    assert r["direction"] == pytest.approx(10.0, abs=1e-6)
    assert r["vector_speed"] <= r["scalar_speed"]


def test_counter_increments_bridge_nulls_and_resets(spark):
    rows = [(0, "N1", "wxt.rain.accumulation", "5"), (4, "N1", "wxt.rain.accumulation", "5.5"),
            (6, "N1", "wxt.rain.accumulation", "6.5"), (7, "N1", "wxt.rain.accumulation", "0.25"),
            (8, "N1", "wxt.rain.accumulation", ""), (9, "N1", "wxt.rain.accumulation", "0.75")]
    out = by_key(binning.counter_increments(obs(spark, rows)), "bin_ts")
    assert out[(t(0).replace(tzinfo=None),)]["rain_mm"] == pytest.approx(0.5)
    assert out[(t(5).replace(tzinfo=None),)]["rain_mm"] == pytest.approx(1.5)
    assert out[(t(5).replace(tzinfo=None),)]["samples"] == 3


def test_counter_steps_cross_days(spark):
    rows = [(-10, "N1", "wxt.rain.accumulation", "1.0"),
            (24 * 60 * 2 + 3, "N1", "wxt.rain.accumulation", "1.5")]
    out = binning.counter_increments(obs(spark, rows)).orderBy("bin_ts").collect()
    assert [r["rain_mm"] for r in out] == pytest.approx([0.0, 0.5])


def _bins(spark, rows):
    data = [("N1", "aqt", None, ch, t(m), mean, n, std, "u", t(0), t(1)) for ch, m, mean, n, std in rows]
    return spark.createDataFrame(data, SCHEMAS["bins"])


def test_quality_counts(spark):
    vals = [-0.6, -0.5, 0.0, 10.0, 50.0, 50.1, None]
    rows = [("co", 5 * i, v, 10, 0.1) for i, v in enumerate(vals)]
    (r,) = quality.quality_summary(archive.resolve_repeats(_bins(spark, rows))).collect()
    assert (r["total_bins"], r["impossible"], r["hard_fault"], r["baseline_suspect"], r["extreme"]) \
        == (7, 3, 2, 1, 2)


def test_episodes_merge_up_to_an_hour(spark):
    rows = [("co", m, 60.0, 10, 0.1) for m in (0, 60, 125)]
    eps = quality.fault_episodes(archive.resolve_repeats(_bins(spark, rows))).orderBy("start_ts").collect()
    assert [(e["start_ts"], e["end_ts"], e["n_bins"]) for e in eps] == [
        (t(0).replace(tzinfo=None), t(60).replace(tzinfo=None), 2),
        (t(125).replace(tzinfo=None), t(125).replace(tzinfo=None), 1)]


def test_repeats_keep_earliest_chunk(spark):
    data = [("N1", "aqt", None, "co", t(0), 1.0, 5, 0.1, "ppm", t(60 * 24), t(1)),
            ("N1", "aqt", None, "co", t(0), 2.0, 5, 0.1, "ppm", t(0), t(2))]
    (r,) = archive.merge_archive_chunks(spark.createDataFrame(data, SCHEMAS["bins"])).collect()
    assert r["mean"] == 2.0


def test_densify_fills_rain_with_zero(spark):
    data = [("N1", "wxt", None, ch, t(m), 1.0, 5, 0.1, "u", t(0), t(1))
            for ch in ("rain", "temp") for m in (0, 15)]
    out = archive.densify(archive.resolve_repeats(spark.createDataFrame(data, SCHEMAS["bins"])))
    got = by_key(out, "channel", "bin_ts")
    assert len(got) == 8
    gap = t(5).replace(tzinfo=None)
    assert got[("rain", gap)]["mean"] == 0.0 and got[("temp", gap)]["mean"] is None
    assert got[("temp", gap)]["n"] == 0


def test_densify_shuffles_no_missing_bins(spark):
    data = [("N1", "wxt", None, "temp", t(m), 1.0, 5, 0.1, "u", t(0), t(1)) for m in (5, 60 * 24 * 3)]
    out = archive.densify(archive.resolve_repeats(spark.createDataFrame(data, SCHEMAS["bins"])))
    assert out.count() == 12 * 24 * 3 and out.where("n = 5").count() == 2
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode(sequence(")]


def test_liveness_codes(spark):
    roster = spark.createDataFrame(
        [("N1", "rpi", "0ABC12345678", True, "bulk", t(0), False)],
        "vsn string, role string, serial_no string, is_active boolean, source string, "
        "fetched_at timestamp, from_cache boolean")
    sites = spark.createDataFrame([("N1", "SITE")], "node string, site string")
    as_of = "2025-06-01T12:00:00Z"
    codes = []
    for age in (3, 6, 6.1, None):
        seen_ts = None if age is None else t(720 - age)
        seen = spark.createDataFrame([("N1", "0ABC12345678", seen_ts)],
                                     "node string, serial string, last_seen timestamp")
        (r,) = classify_liveness(roster, seen, sites, as_of).collect()
        codes.append(r["code"])
    assert codes == [3, 2, 1, 1]


def test_circular_difference(spark):
    df = spark.createDataFrame([(10.0, 350.0), (350.0, 10.0)], "a double, b double")
    got = [r[0] for r in df.select(angle_difference("a", "b")).collect()]
    assert got == pytest.approx([20.0, -20.0])


def test_vpd(spark):
    df = spark.createDataFrame([(20.0, 50.0), (0.0, 0.0)], "t double, rh double")
    got = [r[0] for r in df.select(vapour_pressure_deficit("t", "rh")).collect()]
    assert got == pytest.approx([11.6917, 6.1115], abs=1e-4)


def test_survey_blocks(spark):
    def row(i, cells):
        return ("wb", "6012025 ABCD", i, cells)
    cells = [["Serial Number:", "", "1234"], ["Site A"], ["x"], ["x"],
             ["Location", "N", "S", "E", "W"], ["Turf 1", "0.1", "0.2", "0.3", "na"],
             ["Prairie 1", "na", "na", "na", "na"], ["Control", "1", "1", "1", "1"],
             ["Note"], ["Conductivity", "n", "S", "e", "W"], ["Turf 1", "1.1", "1.2", "1.3", "1.4"]]
    df = spark.createDataFrame([row(i, c) for i, c in enumerate(cells)], SCHEMAS["sheet_rows"])
    got = by_key(surveys.extract_survey_blocks(df), "subsite")
    assert set(got) == {("Turf 1",), ("Prairie 1",)}
    assert got[("Turf 1",)]["period_w"] == pytest.approx(1.4)
    assert got[("Prairie 1",)]["period_n"] is None
    (p,) = surveys.survey_provenance(df).collect()
    assert p["date"] == dt.date(2025, 6, 1) and p["site"] == "ABCD" and p["serial"] == 1234
    assert p["site_name"] == "Site A" and not p["serial_missing"] and not p["serial_ambiguous"]


def test_wind_rose_sums_to_hundred(spark, sf001):
    from sensorlake.sources.tables import read_table
    rose = published.wind_rose(read_table(spark, sf001, "published_weather"))
    for r in rose.groupBy("site").agg(F.sum("pct").alias("s")).collect():
        assert r["s"] == pytest.approx(100.0)


def test_step_bucket_width_does_not_change_results(spark):
    rows = [(m, "N1", "wxt.rain.accumulation", str(v)) for m, v in
            [(0, 1.0), (50, 1.5), (61, 1.25), (130, 2.0), (24 * 60 + 5, 2.5), (3 * 24 * 60, 3.0)]]
    smp = binning.samples(binning.readings(obs(spark, rows), ["wxt.rain.accumulation"]), ["node", "name"])
    by_day = {r["ts"]: r["step"] for r in binning.counter_steps(smp, ["node", "name"]).collect()}
    by_hour = {r["ts"]: r["step"] for r in binning.counter_steps(smp, ["node", "name"], bucket_s=3600).collect()}
    assert by_day == by_hour
    assert sorted(by_day.values()) == pytest.approx(sorted([0.0, 0.5, 0.0, 0.75, 0.5, 0.5]))


def test_archive_slice_of_unknown_instrument_is_an_error(spark):
    data = [("N1", "aqt", None, "co", t(0), 1.0, 5, 0.1, "ppm", t(0), t(1))]
    bins = spark.createDataFrame(data, SCHEMAS["bins"])
    with pytest.raises(ValueError):
        archive.read_archive_slice(bins, "wxt")
    (r,) = archive.read_archive_slice(bins, "aqt", "n").collect()
    assert r["value"] == 5.0


def test_find_dataset_fails_without_match(spark):
    # Made-up catalog rows.
    cat = spark.createDataFrame(
        [(2, "doi:x/2", "Surface Weather HQCN 2024", "v2", []), (1, "doi:x/1", "surface weather hqcn", "v1", []),
         (0, "doi:x/0", "Soil moisture", "v0", [])], SCHEMAS["catalog"])
    (r,) = published.find_dataset(cat, ["surface weather", "HQCN"]).collect()
    assert r["idx"] == 1
    with pytest.raises(LookupError):
        published.find_dataset(cat, ["radar"])


@pytest.mark.parametrize("empty", [60, 5 * 60, 36 * 60])
def test_rain_is_kept_across_time_without_usable_readings(spark, empty):
    rows = [(0, "N1", "wxt.rain.accumulation", "5"), (empty + 90, "N1", "wxt.rain.accumulation", "6")]
    rows += [(m, "N1", "wxt.rain.accumulation", "-9999.9") for m in range(10, empty + 85, 15)]
    bins = binning.bin_statistics(obs(spark, rows)).agg(F.sum("mean")).first()[0]
    increments = binning.counter_increments(obs(spark, rows)).agg(F.sum("rain_mm")).first()[0]
    assert (bins, increments) == (1.0, 1.0)


def test_only_plain_numbers_are_readings(spark):
    texts = ["5", " 5.5 ", "-1e3", ".5", "5d", "5F", "0x1p3", "1.2.3", "nan", "NaN", "-9999.9", "", "ERR", "d", None]
    rows = [(i, "N1", "wxt.env.temp", text) for i, text in enumerate(texts)]
    found = [r["value"] for r in binning.clean_observations(obs(spark, rows)).orderBy("ts").collect()]
    assert found == [5.0, 5.5, -1000.0, 0.5] + [None] * 11
