"""The incremental archive backfill: equal to the batch bins of capable
nodes, resumable after a stop, and unchanged by a second run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import archive
from sensorlake.operators.binning import bin_statistics
from sensorlake.operators.coverage import missing_channels_in
from sensorlake.sources.tables import read_table

START, END = "2025-06-01T00:00:00Z", "2025-06-15T00:00:00Z"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return read_table(spark, d, "observations"), read_table(spark, d, "sites")


def expected(obs, sites):
    capable = (sites.where("has_wxt").select("node", F.lit("wxt").alias("instrument"))
               .unionByName(sites.where("has_aqt").select("node", F.lit("aqt").alias("instrument"))))
    return (bin_statistics(obs).join(capable, ["node", "instrument"], "left_semi")
            .where((F.col("bin_ts") >= F.lit(START).cast("timestamp"))
                   & (F.col("bin_ts") < F.lit(END).cast("timestamp"))))


def same(a, b, tol: float = 1e-9) -> bool:
    """Equal keys and counts; means and SDs equal up to summation order."""
    key = ["node", "instrument", "channel", "bin_ts"]
    if a.select(*key, "n").exceptAll(b.select(*key, "n")).count() or \
            b.select(*key, "n").exceptAll(a.select(*key, "n")).count():
        return False
    j = a.alias("a").join(b.alias("b"), key)
    worst = j.select(*[F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) / F.greatest(
        F.lit(1.0), F.abs(F.col(f"b.{c}")))).alias(c) for c in ("mean", "std")]).first()
    nulls = j.where(F.col("a.mean").isNull() != F.col("b.mean").isNull()).count()
    return nulls == 0 and all(v is None or v < tol for v in worst)


def test_plan_chunks_last_is_partial():
    t0 = dt.datetime(2025, 6, 1, 7, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2025, 6, 8, tzinfo=dt.timezone.utc)
    chunks = archive.plan_chunks(t0, t1, 3)
    assert chunks[0][0].hour == 0 and len(chunks) == 3
    assert (chunks[-1][1] - chunks[-1][0]).days == 1


def test_rejects_unknown_instrument_and_node(spark, tables):
    obs, sites = tables
    out = tempfile.mkdtemp(prefix="archive-")
    with pytest.raises(ValueError):
        archive.backfill(spark, obs, sites, out, START, END, instruments=["radar"])
    with pytest.raises(ValueError):
        archive.backfill(spark, obs, sites, out, START, END, nodes=["NOPE"])
    assert not os.listdir(out)


def test_stopped_run_resumes_and_second_run_changes_nothing(spark, tables):
    obs, sites = tables
    out = tempfile.mkdtemp(prefix="archive-")
    first = archive.backfill(spark, obs, sites, out, START, END, max_chunks=2)
    assert 0 < len({c for c, _ in first}) <= 2
    archive.backfill(spark, obs, sites, out, START, END)
    got = archive.read_archive(spark, out, START, END)
    assert same(got, expected(obs, sites))
    ledger_before = spark.read.parquet(f"{out}/ledger").count()
    again = archive.backfill(spark, obs, sites, out, START, END)
    assert again == []
    assert spark.read.parquet(f"{out}/ledger").count() == ledger_before
    assert same(archive.read_archive(spark, out, START, END), got)
    prov = spark.read.parquet(f"{out}/provenance")
    assert prov.select("node", "instrument", "run_id").distinct().count() == prov.count()
    assert prov.select("run_id").distinct().count() == 2
    assert prov.where("site is null or lat is null").isEmpty()


def made_up(spark, nodes, days):
    """Made-up readings: a temperature and a rising rain counter, twice a day."""
    rows = [(dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc), node, name, value)
            for node in nodes for day in days for hour in (1, 13)
            for name, value in (("wxt.env.temp", str(day)), ("wxt.rain.accumulation", str(day * 2 + hour // 12)))]
    return spark.createDataFrame(rows, "ts timestamp, node string, name string, value string")


@pytest.fixture(scope="module")
def two_nodes(tables):
    return [r["node"] for r in tables[1].where("has_wxt").select("node").orderBy("node").limit(2).collect()]


def bins_of(spark, out):
    rows = archive.read_archive(spark, out).select("node", "channel", "bin_ts", "mean").collect()
    assert len(rows) == len({r[:3] for r in rows})
    return sorted(rows)


def test_partial_runs_end_with_the_rows_of_one_full_run(spark, tables, two_nodes):
    sites = tables[1].where(F.col("node").isin(two_nodes))
    a, b = two_nodes
    obs = made_up(spark, two_nodes, range(1, 7))
    whole, pieces = tempfile.mkdtemp(prefix="archive-"), tempfile.mkdtemp(prefix="archive-")
    archive.backfill(spark, obs, sites, whole, "2025-06-01", "2025-06-07")
    late = obs.where(f"node = '{a}' or ts >= '2025-06-04'")
    archive.backfill(spark, late, sites, pieces, "2025-06-01", "2025-06-05T12:00:00Z", nodes=[a])
    archive.backfill(spark, late, sites, pieces, "2025-06-01", "2025-06-07")
    archive.backfill(spark, obs, sites, pieces, "2025-06-01", "2025-06-04")
    got, want = bins_of(spark, pieces), bins_of(spark, whole)
    assert len(want) == 2 * 6 * 2 * 2
    # b's first rain on 4 June was built before its earlier readings arrived.
    stale = {(b, "rain", dt.date(2025, 6, 4))}
    key = lambda r: (r["node"], r["channel"], r["bin_ts"].date())
    assert [r for r in got if key(r) not in stale] == [r for r in want if key(r) not in stale]
    archive.backfill(spark, obs, sites, pieces, "2025-06-04", "2025-06-07", rebuild=True)
    assert bins_of(spark, pieces) == want


def test_bins_without_a_ledger_row_do_not_count(spark, tables, two_nodes):
    sites = tables[1].where(F.col("node").isin(two_nodes))
    out = tempfile.mkdtemp(prefix="archive-")
    obs = made_up(spark, two_nodes, [1])
    archive.backfill(spark, obs, sites, out, "2025-06-01", "2025-06-02")
    before = bins_of(spark, out)
    (spark.read.parquet(f"{out}/bins").withColumn("build", F.lit("stopped"))
     .write.mode("append").partitionBy("instrument", "day").parquet(f"{out}/bins"))
    assert bins_of(spark, out) == before
    with pytest.raises(ValueError):
        archive.backfill(spark, obs, sites, out, "2025-06-01", "2025-06-01T12:00:00Z", rebuild=True)


def test_rebuilt_days_lose_withdrawn_readings_and_others_stay(spark, tables, two_nodes):
    sites = tables[1].where(F.col("node").isin(two_nodes))
    a, b = two_nodes
    out = tempfile.mkdtemp(prefix="archive-")
    obs = made_up(spark, two_nodes, range(1, 8))
    archive.backfill(spark, obs, sites, out, "2025-06-01", "2025-06-08")
    before = bins_of(spark, out)
    archive.rebuild_days(spark, obs, sites, out, "2025-06-03", "2025-06-05")
    assert bins_of(spark, out) == before

    # One node's readings of two days are withdrawn, and the other reports a corrected temperature.
    left = obs.where(f"node != '{a}' or day(ts) not in (3, 4)").withColumn(
        "value", F.expr(f"if(node = '{b}' and name = 'wxt.env.temp' and day(ts) in (2, 4), '20', value)"))
    rebuilt = archive.rebuild_days(spark, left, sites, out, "2025-06-03", "2025-06-05")
    assert {(r["node"], r["bin_ts"].day) for r in rebuilt.collect()} == {(b, 3), (b, 4)}
    after = bins_of(spark, out)
    outside = lambda rows: [r for r in rows if r["bin_ts"].day not in (3, 4)]
    assert outside(after) == outside(before)
    assert {r["mean"] for r in after if r["channel"] == "temp" and r["bin_ts"].day == 4} == {20.0}
    archive.rebuild_days(spark, left, sites, out, "2025-06-03", "2025-06-05")
    assert bins_of(spark, out) == after
    # The withdrawn days are built again once readings are back.
    archive.backfill(spark, obs, sites, out, "2025-06-03", "2025-06-05", rebuild=True)
    assert [r for r in bins_of(spark, out) if r["node"] == a] == [r for r in before if r["node"] == a]
    runs = spark.read.parquet(f"{out}/provenance")
    assert runs.count() == runs.select("node", "instrument", "run_id").distinct().count()


def test_stopped_rebuild_goes_on(spark, tables, two_nodes):
    sites = tables[1].where(F.col("node").isin(two_nodes))
    out, whole = tempfile.mkdtemp(prefix="archive-"), tempfile.mkdtemp(prefix="archive-")
    obs = made_up(spark, two_nodes, range(1, 8))
    late = obs.where("day(ts) != 2 and name = 'wxt.rain.accumulation'").withColumn("value", F.expr("string(value * 3)"))
    for folder in (out, whole):
        archive.backfill(spark, obs, sites, folder, "2025-06-01", "2025-06-08")
    done = archive.backfill(spark, late, sites, out, "2025-06-01", "2025-06-07", max_chunks=1, rebuild="tripled")
    assert {c.day for c, _ in done} == {1}
    # Bins of a chunk that the stopped run had not recorded do not count.
    (spark.read.parquet(f"{out}/bins").where("day(bin_ts) = 5").withColumn("build", F.lit("tripled-20250604"))
     .write.mode("append").partitionBy("instrument", "day").parquet(f"{out}/bins"))
    ledger = spark.read.parquet(f"{out}/ledger").count()
    archive.rebuild_days(spark, late, sites, out, "2025-06-01", "2025-06-07", name="tripled")
    assert {r["chunk_start"].day for r in spark.read.parquet(f"{out}/ledger").collect()[ledger:]} <= {1, 4}
    archive.rebuild_days(spark, late, sites, whole, "2025-06-01", "2025-06-07")
    assert bins_of(spark, out) == bins_of(spark, whole)
    finished = spark.read.parquet(f"{out}/ledger").count()
    archive.rebuild_days(spark, late, sites, out, "2025-06-01", "2025-06-07", name="tripled")
    assert spark.read.parquet(f"{out}/ledger").count() == finished


def test_bins_of_a_chunk_read_its_rows_once(spark, tables):
    obs, sites = tables
    c0 = dt.datetime(2025, 6, 4, tzinfo=dt.timezone.utc)
    series = archive._capable(sites, ["wxt", "aqt"], None).checkpoint()
    rows = obs.select(archive.RAW_COLUMNS).where(F.col("ts") >= F.lit(c0))
    carried = archive.last_rain(obs.where(F.col("ts") < F.lit(c0))).checkpoint()
    bins = archive._chunk_bins(rows.unionByName(carried), series, "b", c0, 300)
    assert bins.where(F.col("bin_ts") < F.lit(c0)).isEmpty()
    shuffles = {line.split("plan_id=")[1] for line in _shuffled(bins) if "REPARTITION_BY_COL" in line and "bin_ts" in line}
    assert len(shuffles) == 1


def _shuffled(df) -> list[str]:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_digest_stands_for_the_rows_of_a_chunk(spark):
    at = lambda hour: dt.datetime(2025, 6, 4, hour, tzinfo=dt.timezone.utc)
    rain = archive.RAIN
    # Made-up readings: repeats, unusable values, rows without a node or name, and a node without usable rain.
    rows = spark.createDataFrame(
        [(at(1), "A", rain, "1"), (at(5), "A", rain, "2"), (at(5), "A", rain, "3"), (at(5), "A", rain, "junk"), (at(7), "A", rain, "-9999.9"),
         (at(8), "A", rain, None), (at(2), "A", "aqt.env.temp", None), (at(3), "B", rain, "nan"), (at(4), "B", "wxt.heater", "1"),
         (at(4), None, rain, "4"), (at(4), "C", None, "4")], "ts timestamp, node string, name string, value string")
    digest = archive.name_digest(rows)
    newest = {(r["node"], r["last_ts"], str(r["last_x"])) for r in digest.where("last_ts IS NOT NULL").collect()}
    assert newest == {(r["node"], r["ts"], r["value"]) for r in archive.last_rain(rows).collect()}
    assert {value for node, _, value in newest if node == "A"} == {"2.5"}
    missing = lambda df: sorted(map(str, missing_channels_in(df, at(0), 3).collect()))
    assert missing(digest) == missing(rows) and len(missing(rows)) == 4
