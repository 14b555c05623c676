"""Streams fed in several micro-batches (the table split in arrival order
into files, one file per batch) end equal to the batch jobs, including rows
that arrive after later-timed rows and counters carried across batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import binning, quality
from sensorlake.operators.archive import resolve_repeats
from sensorlake.sources.tables import SCHEMAS, read_table
from sensorlake.streaming import bins, episodes
from sensorlake.streaming.sources import read_stream

PARTS = 4


def _split(spark, table, src: str) -> str:
    """Copy a table into PARTS files holding consecutive slices in file order."""
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    df = read_table(spark, src, table).withColumn("__i", F.monotonically_increasing_id())
    n = df.count()
    bounds = df.select("__i").orderBy("__i").collect()
    cuts = [bounds[(k * n) // PARTS]["__i"] for k in range(PARTS)] + [None]
    for k in range(PARTS):
        part = df.where(F.col("__i") >= cuts[k])
        if cuts[k + 1] is not None:
            part = part.where(F.col("__i") < cuts[k + 1])
        part.drop("__i").coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return folder


def _stream(spark, folder, table):
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _same(a, b, key):
    cols = b.columns
    a = a.select(cols)
    j = a.alias("a").join(b.alias("b"), key, "full")
    missing = j.where(F.col(f"a.{key[0]}").isNull() | F.col(f"b.{key[0]}").isNull()).count()
    assert missing == 0 and a.count() == b.count()
    for c in cols:
        if c in key:
            continue
        bad = j.where(~(F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")))
                      & ~(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) < 1e-9)).count() \
            if dict(b.dtypes)[c] == "double" else j.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count()
        assert bad == 0, c


@pytest.fixture(scope="module")
def split_obs(spark, sf001):
    return _split(spark, "observations", sf001)


def test_bins_stream_in_batches_equals_batch(spark, sf001, split_obs):
    out = tempfile.mkdtemp(prefix="stream-bins-")
    got = bins.stream_bin_stats(spark, _stream(spark, split_obs, "observations"), out)
    want = binning.bin_statistics(read_table(spark, sf001, "observations"))
    _same(got, want, ["node", "instrument", "channel", "bin_ts"])
    assert spark.read.parquet(f"{out}/summaries").select("batch_id").distinct().count() == PARTS


def test_counter_stream_in_batches_equals_batch(spark, sf001, split_obs):
    out = tempfile.mkdtemp(prefix="stream-counters-")
    got = bins.stream_counter_increments(spark, _stream(spark, split_obs, "observations"), out,
                                             lateness_s=3 * 86400)
    want = binning.counter_increments(read_table(spark, sf001, "observations"))
    _same(got, want, ["node", "name", "bin_ts"])


def test_episode_stream_in_batches_equals_batch(spark, sf001):
    folder = _split(spark, "bins", sf001)
    out = tempfile.mkdtemp(prefix="stream-episodes-")
    got = episodes.stream_fault_episodes(spark, _stream(spark, folder, "bins"), out)
    want = quality.fault_episodes(resolve_repeats(read_table(spark, sf001, "bins")))
    _same(got, want, ["node", "channel", "class", "start_ts"])


def _subset(folder: str, keep: int) -> str:
    """A folder holding links to the first ``keep`` slices of a split table."""
    sub = tempfile.mkdtemp(prefix="stream-subset-")
    for k in range(keep):
        os.symlink(os.path.join(folder, f"part{k}"), os.path.join(sub, f"part{k}"))
    return sub


def test_restart_from_checkpoint_changes_nothing(spark, sf001, split_obs):
    half = _subset(split_obs, PARTS // 2)
    out_b = tempfile.mkdtemp(prefix="stream-bins-")
    out_c = tempfile.mkdtemp(prefix="stream-counters-")
    bins.stream_bin_stats(spark, _stream(spark, half, "observations"), out_b, finish=False)
    bins.stream_counter_increments(spark, _stream(spark, half, "observations"), out_c, finish=False)
    for k in range(PARTS // 2, PARTS):
        os.symlink(os.path.join(split_obs, f"part{k}"), os.path.join(half, f"part{k}"))
    got_b = bins.stream_bin_stats(spark, _stream(spark, half, "observations"), out_b)
    got_c = bins.stream_counter_increments(spark, _stream(spark, half, "observations"), out_c)
    obs = read_table(spark, sf001, "observations")
    _same(got_b, binning.bin_statistics(obs), ["node", "instrument", "channel", "bin_ts"])
    _same(got_c, binning.counter_increments(obs), ["node", "name", "bin_ts"])
    assert spark.read.parquet(f"{out_b}/summaries").select("batch_id").distinct().count() == PARTS


def _batches(spark, *batches):
    """Made-up readings (day of June 2025, hour, name, value), one file per batch."""
    folder = tempfile.mkdtemp(prefix="stream-made-up-")
    for k, rows in enumerate(batches):
        full = [(dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc), "N1", name, value, None, None, None, None,
                 None) for day, hour, name, value in rows]
        (spark.createDataFrame(full, SCHEMAS["observations"]).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{k}")))
    return folder


def test_bins_stream_starts_without_rain_and_in_another_zone(spark):
    temp, rain = "wxt.env.temp", "wxt.rain.accumulation"
    folder = _batches(spark, [(1, 20, temp, "1"), (2, 3, temp, "2")],
                      [(5, 1, rain, "1"), (9, 20, rain, "4"), (9, 23, temp, "3")], [(8, 1, rain, "3")])
    want = binning.bin_statistics(spark.read.parquet(f"{folder}/*"))
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        got = bins.stream_bin_stats(spark, _stream(spark, folder, "observations"), tempfile.mkdtemp(prefix="stream-"))
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    _same(got, want, ["node", "instrument", "channel", "bin_ts"])


def test_counter_stream_places_rain_later_than_the_bound(spark):
    rain = "wxt.rain.accumulation"
    folder = _batches(spark, [(1, 0, rain, "1"), (5, 0, rain, "5"), (12, 0, rain, "5")], [(3, 0, rain, "4")],
                      [(13, 0, rain, "6")])
    got = bins.stream_counter_increments(spark, _stream(spark, folder, "observations"),
                                             tempfile.mkdtemp(prefix="stream-"))
    want = binning.counter_increments(spark.read.parquet(f"{folder}/*"))
    _same(got, want, ["node", "name", "bin_ts"])
    assert {r["bin_ts"].day: r["rain_mm"] for r in got.collect()} == {1: 0.0, 3: 3.0, 5: 1.0, 12: 0.0, 13: 1.0}


def test_episode_stream_withdraws_an_episode(spark):
    # Made-up bins: an earlier chunk's copy arrives late and clears the only flag.
    def row(day, value, chunk):
        at = lambda d: dt.datetime(2024, 6, d, tzinfo=dt.timezone.utc)
        return ("N1", "aqt", None, "pm25", at(day), value, 10, 0.1, "ug m-3", at(chunk), at(20))
    folder = tempfile.mkdtemp(prefix="stream-made-up-")
    for k, rows in enumerate([[row(5, -50.0, 4), row(9, 5.0, 7)], [row(5, 5.0, 3)]]):
        spark.createDataFrame(rows, SCHEMAS["bins"]).coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    for keep, episodes_left in ((1, 1), (2, 0)):
        got = episodes.stream_fault_episodes(spark, _stream(spark, _subset(folder, keep), "bins"),
                                             tempfile.mkdtemp(prefix="stream-"))
        assert got.count() == episodes_left


def test_late_rows_touch_their_own_bins_alone(spark):
    temp, rain = "wxt.env.temp", "wxt.rain.accumulation"
    folder = _batches(spark, [(day, hour, name, str(day)) for day in range(1, 13) for hour in range(24) for name in (temp, rain)],
                      [(2, 5, temp, "9"), (2, 5, rain, "9")])
    out = tempfile.mkdtemp(prefix="stream-")
    early = bins.stream_bin_stats(spark, _stream(spark, _subset(folder, 1), "observations"), tempfile.mkdtemp(prefix="stream-"),
                                  finish=False)
    assert early.agg(F.max("bin_ts")).first()[0] == dt.datetime(2025, 6, 9, 23)
    got = bins.stream_bin_stats(spark, _stream(spark, folder, "observations"), out)
    _same(got, binning.bin_statistics(spark.read.parquet(f"{folder}/*")), ["node", "instrument", "channel", "bin_ts"])
    landed = {r["batch_id"]: r["count"] for r in spark.read.parquet(f"{out}/summaries").groupBy("batch_id").count().collect()}
    assert landed == {0: 12 * 24 * 2, 1: 2}


def test_late_bins_join_split_and_extend_episodes(spark):
    # Made-up bins around midnight: minutes after 23:00, value, day of the chunk that wrote the row.
    def row(minute, value, chunk):
        at = dt.datetime(2024, 6, 5, 23, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
        day = lambda d: dt.datetime(2024, 6, d, tzinfo=dt.timezone.utc)
        return ("N1", "aqt", None, "pm25", at, value, 10, 0.1, "ug m-3", day(chunk), day(20))
    folder = tempfile.mkdtemp(prefix="stream-made-up-")
    batches = [[row(0, -50.0, 4), row(100, -50.0, 4), row(300, -50.0, 4), row(340, -50.0, 4), row(380, -50.0, 4)],
               [row(50, -50.0, 4)], [row(340, 5.0, 3)], [row(430, -50.0, 4)]]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["bins"]).coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    for keep, sizes in ((1, [1, 1, 3]), (2, [3, 3]), (3, [3, 1, 1]), (4, [3, 1, 2])):
        some = _subset(folder, keep)
        got = episodes.stream_fault_episodes(spark, _stream(spark, some, "bins"), tempfile.mkdtemp(prefix="stream-"))
        _same(got, quality.fault_episodes(resolve_repeats(spark.read.parquet(f"{some}/*"))), ["node", "channel", "class", "start_ts"])
        assert [r["n_bins"] for r in got.orderBy("start_ts").collect()] == sizes


def test_small_files_share_a_batch(spark):
    # Made-up readings: twelve files of one row each.
    root, folder = tempfile.mkdtemp(prefix="stream-root-"), _batches(spark, [(1, h, "wxt.rain.accumulation", str(h)) for h in range(12)])
    spark.read.parquet(f"{folder}/*").repartition(12).write.parquet(f"{root}/observations.parquet")
    out = tempfile.mkdtemp(prefix="stream-")
    got = bins.stream_counter_increments(spark, read_stream(spark, root, "observations"), out)
    assert got.agg(F.sum("rain_mm")).first()[0] == 11.0
    assert spark.read.parquet(f"{out}/summaries").select("batch_id").distinct().count() == 1


def test_counter_readings_of_one_time_in_two_batches_are_averaged(spark):
    rain = "wxt.rain.accumulation"
    folder = _batches(spark, [(1, 0, rain, "1"), (1, 1, rain, "2"), (1, 2, rain, "9")], [(1, 1, rain, "4"), (1, 1, rain, "text")])
    got = bins.stream_counter_increments(spark, _stream(spark, folder, "observations"), tempfile.mkdtemp(prefix="stream-"))
    assert [(r["rain_mm"], r["samples"]) for r in got.orderBy("bin_ts").collect()] == [(0.0, 1), (2.0, 1), (6.0, 1)]


def test_episode_stream_prefers_any_chunk_to_none(spark):
    # Made-up bins: one copy without a chunk time, then one with it, and the reverse.
    at = dt.datetime(2024, 6, 5, tzinfo=dt.timezone.utc)
    row = lambda node, value, chunk: (node, "aqt", None, "pm25", at, value, 10, 0.1, "ug m-3", chunk, at)
    folder = tempfile.mkdtemp(prefix="stream-made-up-")
    for k, rows in enumerate([[row("N1", 5.0, None), row("N2", -50.0, at)], [row("N1", -50.0, at), row("N2", 5.0, None)]]):
        spark.createDataFrame(rows, SCHEMAS["bins"]).coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    got = episodes.stream_fault_episodes(spark, _stream(spark, folder, "bins"), tempfile.mkdtemp(prefix="stream-"))
    assert sorted(r["node"] for r in got.collect()) == ["N1", "N2"]
