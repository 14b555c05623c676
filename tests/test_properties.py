"""Properties over generated inputs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.operators import binning, quality
from sensorlake.operators.archive import resolve_repeats
from sensorlake.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _obs(spark, rows):
    data = [(T0 + dt.timedelta(seconds=s), n, name, v, None, None, None, None, None)
            for s, n, name, v in rows]
    return spark.createDataFrame(data, SCHEMAS["observations"])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3 * 86400), st.floats(0, 5, allow_nan=False)),
                min_size=2, max_size=40, unique_by=lambda r: r[0]))
def test_monotone_counter_increments_sum_to_rise(spark, steps):
    steps = sorted(steps)
    total, rows = 0.0, []
    for s, d in steps:
        total += d
        rows.append((s, "N1", "wxt.rain.accumulation", repr(total)))
    inc = binning.counter_increments(_obs(spark, rows)).collect()
    assert all(r["rain_mm"] >= 0 for r in inc)
    rise = float(rows[-1][3]) - float(rows[0][3])
    assert abs(sum(r["rain_mm"] for r in inc) - rise) < 1e-6 * max(1.0, rise)


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000))
def test_row_order_does_not_matter(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(60):
        s = rnd.randrange(0, 7200)
        rows.append((s, "N1", rnd.choice(["wxt.env.temp", "wxt.wind.speed", "wxt.wind.direction",
                                          "wxt.rain.accumulation", "aqt.gas.ozone"]),
                     rnd.choice([str(rnd.uniform(-5, 400)), "", "nan", "-9999.9", "ERR"])))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = binning.bin_statistics(_obs(spark, rows).repartition(3))
    b = binning.bin_statistics(_obs(spark, shuffled).repartition(5))
    cols = ["node", "instrument", "channel", "bin_ts", "n"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    joined = a.alias("a").join(b.alias("b"), ["node", "instrument", "channel", "bin_ts"])
    diff = joined.select(F.max(F.abs(F.col("a.mean") - F.col("b.mean")))).first()[0]
    assert diff is None or diff < 1e-9


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 30, allow_nan=False), st.floats(0, 360, allow_nan=False)),
                min_size=1, max_size=20))
def test_vector_speed_never_exceeds_scalar(spark, pairs):
    rows = []
    for i, (s, d) in enumerate(pairs):
        rows += [(i, "N1", "wxt.wind.speed", repr(s)), (i, "N1", "wxt.wind.direction", repr(d))]
    for r in binning.vector_wind_bins(_obs(spark, rows)).collect():
        assert r["vector_speed"] <= r["scalar_speed"] + 1e-9


@settings(max_examples=4, deadline=None)
@given(st.lists(st.floats(-10, 3000, allow_nan=False), min_size=1, max_size=30))
def test_flag_laws_and_disjoint_episodes(spark, values):
    data = [("N1", "aqt", None, "pm25", T0 + dt.timedelta(minutes=5 * i * (1 + i % 3)), v, 10, 0.1, "u", T0, T0)
            for i, v in enumerate(values)]
    bins = resolve_repeats(spark.createDataFrame(data, SCHEMAS["bins"]))
    for r in quality.quality_flags(bins).collect():
        assert r["impossible"] == (r["hard_fault"] or r["baseline_suspect"])
        assert not (r["hard_fault"] and r["baseline_suspect"])
    eps = quality.fault_episodes(bins).collect()
    by = {}
    for e in eps:
        by.setdefault(e["class"], []).append((e["start_ts"], e["end_ts"]))
    for spans in by.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
