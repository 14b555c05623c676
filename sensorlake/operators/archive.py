"""The binned archive: resolving overlapping chunks, reading slices,
densifying sparse bins, and the incremental chunked backfill that writes it.

Layout written by :func:`backfill` below an archive folder::

    bins/instrument=<i>/day=<yyyy-mm-dd>/   bin rows, each with the build that wrote it
    ledger/                                 one row per finished node, instrument and chunk, written last;
                                            with no rows and no bins where a rebuild found none
    provenance/                             one row per node, instrument and run
    warnings/                               expected channels missing from a chunk
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin, utc_date
from sensorlake.functions.values import reading
from sensorlake.operators import channels as C
from sensorlake.operators.binning import FIVE_MINUTES, bin_statistics, readings, samples
from sensorlake.session import shared_dir

log = logging.getLogger(__name__)

BIN_KEY = ["node", "instrument", "channel", "bin_ts"]


def resolve_repeats(bins: DataFrame) -> DataFrame:
    """One row per series and bin: the row of the earliest chunk, then the
    earliest build; kept rows are copied, never re-aggregated.

    Rows are partitioned by ``(node, bin_ts)`` so that later per-bin work
    across channels and instruments (shared counts, pairing) reuses this
    exchange; within a partition the first row of each channel is kept."""
    w = Window.partitionBy("node", "bin_ts").orderBy(
        "instrument", "channel",
        F.col("chunk_start").asc_nulls_last(), F.col("built_at").asc_nulls_last(),
        F.col("n").asc_nulls_last(), F.col("mean").asc_nulls_last(), F.col("std").asc_nulls_last())
    prev = F.lag(F.struct("instrument", "channel")).over(w)
    keep = prev.isNull() | (prev != F.struct("instrument", "channel"))
    return bins.withColumn("__keep", keep).where(F.col("__keep")).drop("__keep")


def merge_archive_chunks(bins: DataFrame) -> DataFrame:
    return resolve_repeats(bins).select(
        "node", "instrument", "channel", "bin_ts", "mean", "n", "std", "units", "chunk_start")


def read_archive_slice(bins: DataFrame, instrument: str, statistic: str = "mean",
                       start: str | None = None, end: str | None = None,
                       nodes: Sequence[str] | None = None) -> DataFrame:
    """One statistic for the chosen nodes, instrument and ``[start, end)``.

    Filters on the series key are pushed below the repeat resolution by the
    optimizer, so only the requested slice is shuffled. Requesting an
    instrument the archive has never held is an error."""
    if statistic not in ("mean", "n", "std"):
        raise ValueError(f"unknown statistic {statistic!r}")
    if bins.where(F.col("instrument") == instrument).limit(1).count() == 0:
        raise ValueError(f"the archive holds no rows for instrument {instrument!r}")
    df = bins.where(F.col("instrument") == instrument)
    if start is not None:
        df = df.where(F.col("bin_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("bin_ts") < F.lit(end).cast("timestamp"))
    if nodes is not None:
        df = df.where(F.col("node").isin(list(nodes)))
    return resolve_repeats(df).select(
        "node", "channel", "bin_ts", F.col(statistic).cast("double").alias("value"))


def bin_grid(spans: DataFrame, keys: Sequence[str], seconds: int = FIVE_MINUTES,
             first: str = "first", last: str = "last", spread: bool = True) -> DataFrame:
    """Every bin from ``first`` to ``last`` per key. Spans are expanded by
    day first and then by bin, so one long span spreads over many tasks.
    Without ``spread``, bins stay in the tasks that hold their spans."""
    day_us = 86_400_000_000
    days = spans.select(
        *keys, first, last,
        F.explode(F.sequence(F.unix_micros(first) - F.pmod(F.unix_micros(first), F.lit(day_us)),
                             F.unix_micros(last), F.lit(day_us))).alias("__day"))
    per_bin = seconds * 1_000_000
    lo = F.greatest(F.col("__day"), F.unix_micros(first))
    hi = F.least(F.col("__day") + F.lit(day_us - per_bin), F.unix_micros(last))
    return ((days.repartition(*keys, "__day") if spread else days)
            .select(*keys, F.explode(F.sequence(lo, hi, F.lit(per_bin))).alias("__us"))
            .select(*keys, F.timestamp_micros("__us").alias("bin_ts")))


def densify(resolved: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Every bin from each (node, instrument) series' first to last bin, for
    every channel the instrument has anywhere. Missing bins get ``n = 0`` and
    null mean and SD, except ``rain`` whose increment is 0.

    The result is many times the archive, so only archived bins and one mark for each
    day of a channel are shuffled; each then brings forth the missing bins behind it."""
    step, day_us = seconds * 1_000_000, 86_400_000_000
    us = F.unix_micros("bin_ts")
    spans = resolved.groupBy("node", "instrument").agg(F.min(us).alias("first"), F.max(us).alias("last"))
    chans = resolved.groupBy("instrument").agg(F.collect_set("channel").alias("channels"))
    days = F.sequence(F.col("first") - F.pmod("first", F.lit(day_us)), "last", F.lit(day_us))
    marks = (spans.join(chans, "instrument").withColumn("day", F.explode(days)).withColumn("channel", F.explode("channels"))
             .select("node", "instrument", "channel", "day", F.greatest("day", "first").alias("us"),
                     F.least(F.col("day") + (day_us - step), "last").alias("end")))
    have = resolved.select("node", "instrument", "channel", (us - F.pmod(us, F.lit(day_us))).alias("day"), us.alias("us"),
                           F.struct("mean", "n", "std").alias("own"))
    # A fixed number of tasks: the rows are few, what they bring forth is not.
    tasks = int(resolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = ["node", "instrument", "channel", "day"]
    rows = marks.unionByName(have, allowMissingColumns=True).repartition(tasks, *series)
    # At equal times the mark comes first.
    within = Window.partitionBy(*series).orderBy("us", F.col("own").isNotNull())
    rows = (rows.withColumns({"start": F.first("us").over(within), "end": F.first("end").over(within)})
            .where((F.col("us") <= F.col("end")) & (F.pmod(F.col("us") - F.col("start"), F.lit(step)) == 0)))
    until = F.coalesce(F.lead("us").over(within) - step, "end")
    rows = (rows.withColumn("until", F.when(F.col("own").isNotNull(), F.greatest("us", until)).otherwise(until))
            .where(F.col("until") >= F.col("us"))
            .select("node", "instrument", "channel", "us", "own", F.explode(F.sequence("us", "until", F.lit(step))).alias("at")))
    kept = F.col("own").isNotNull() & (F.col("at") == F.col("us"))
    return rows.select(
        "node", "instrument", "channel", F.timestamp_micros("at").alias("bin_ts"),
        F.when(kept, F.col("own.mean")).when(F.col("channel") == "rain", F.lit(0.0)).alias("mean"),
        F.when(kept, F.coalesce("own.n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n"),
        F.when(kept, F.col("own.std")).alias("std"))


def densify_bins(bins: DataFrame) -> DataFrame:
    return densify(resolve_repeats(bins))


# ---------------------------------------------------------------------------
# Incremental backfill

ARCHIVE_INSTRUMENTS = ("wxt", "aqt")
UNITS = {("wxt", ch): u for _, ch, u in C.WXT} | {("aqt", ch): u for _, ch, u in C.AQT} | {
    ("wxt", "u"): "m/s", ("wxt", "v"): "m/s"}
RAIN = "wxt.rain.accumulation"
RAW_COLUMNS = ["ts", "node", "name", "value"]
DAY_US = 86_400_000_000

BINS_SCHEMA = ("node string, channel string, bin_ts timestamp, mean double, n bigint, std double, "
               "units string, build string, instrument string, day date")
LEDGER_SCHEMA = ("node string, instrument string, chunk_start timestamp, chunk_end timestamp, rows bigint, "
                 "first_bin timestamp, last_bin timestamp, build string, run_id string, run_start timestamp, "
                 "run_end timestamp, bin_seconds int, finished_at timestamp")

# Up to this many nodes are named in the scan's own filter; the join with the
# pending series decides in any case.
NODES_IN_FILTER = 1_000


def plan_chunks(start: dt.datetime, end: dt.datetime, chunk_days: int = 3) -> list[tuple]:
    """Chunk edges from midnight of ``start`` every ``chunk_days``; the last
    chunk stops at ``end``."""
    edge = dt.datetime(start.year, start.month, start.day, tzinfo=start.tzinfo)
    out = []
    while edge < end:
        nxt = min(edge + dt.timedelta(days=chunk_days), end)
        out.append((edge, nxt))
        edge = nxt
    return out


def _parse(ts: str | dt.datetime) -> dt.datetime:
    if isinstance(ts, dt.datetime):
        return ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def _at(ts: dt.datetime) -> Column:
    micros = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """One row per finished node, instrument and chunk; empty for a new archive."""
    path = f"{archive}/ledger"
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _capable(sites: DataFrame, instruments: Sequence[str], nodes: Sequence[str] | None) -> DataFrame:
    has = F.array_compact(F.array(*[F.when(F.col(f"has_{i}"), F.lit(i)) for i in instruments]))
    found = sites.select("node", F.explode(has).alias("instrument")).distinct()
    return found if nodes is None else found.where(F.col("node").isin(list(nodes)))


def _pending(capable: DataFrame, ledger: DataFrame, chunks: list[tuple]) -> DataFrame:
    """Each capable series with the chunks (by number) that no ledger row in ``ledger`` covers whole."""
    edges = F.array(*[F.struct(F.lit(i).alias("chunk"), _at(c0).alias("c0"), _at(c1).alias("c1"))
                      for i, (c0, c1) in enumerate(chunks)])
    planned = capable.select("node", "instrument", F.inline(edges))
    done = ledger.select(F.col("node").alias("__node"), F.col("instrument").alias("__instrument"),
                         "chunk_start", "chunk_end")
    covered = ((F.col("node") == F.col("__node")) & (F.col("instrument") == F.col("__instrument"))
               & (F.col("chunk_start") <= F.col("c0")) & (F.col("chunk_end") >= F.col("c1")))
    return planned.join(done, covered, "left_anti").select("node", "instrument", "chunk")


def _of_nodes(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Name the nodes in the scan's filter when they are few."""
    found = series.select("node").distinct().limit(NODES_IN_FILTER + 1).collect()
    return obs if len(found) > NODES_IN_FILTER else obs.where(F.col("node").isin([r["node"] for r in found]))


def last_rain(rows: DataFrame) -> DataFrame:
    """Each node's newest valid rain sample, as a raw reading."""
    valid = samples(readings(rows, [RAIN]), ["node", "name"]).where(F.col("x").isNotNull())
    return (valid.groupBy("node", "name").agg(F.max("ts").alias("ts"), F.max_by("x", "ts").alias("x"))
            .select("ts", "node", "name", F.col("x").cast("string").alias("value")))


def name_digest(rows: DataFrame) -> DataFrame:
    """Each node's raw names with their first time in ``rows``, and for rain the newest valid
    sample (``last_ts``, ``last_x``), repeats at its time averaged."""
    x = F.when(F.col("name") == RAIN, reading("value"))
    return (rows.select("node", "name", "ts", x.alias("x"))
            .groupBy("node", "name", F.when(F.col("x").isNotNull(), F.col("ts")).alias("at"))
            .agg(F.min("ts").alias("ts"), F.avg("x").alias("x"))
            .groupBy("node", "name")
            .agg(F.min("ts").alias("ts"), F.max("at").alias("last_ts"), F.max_by("x", "at").alias("last_x")))


def backfill(spark: SparkSession, obs: DataFrame, sites: DataFrame, archive: str,
             start: str, end: str, chunk_days: int = 3,
             instruments: Sequence[str] = ARCHIVE_INSTRUMENTS,
             nodes: Sequence[str] | None = None, max_chunks: int | None = None,
             seconds: int = FIVE_MINUTES, rebuild: bool | str = False) -> list[tuple]:
    """Build the archive for ``[start, end)`` chunk by chunk, skipping what the
    ledger records as finished. Returns the (chunk start, instrument) pairs
    for which this run wrote rows.

    The ledger is kept per node, instrument and chunk, so a run for some nodes,
    a longer range or a node that reports late builds exactly what is missing;
    a series without rows in a chunk stays pending. Bins are only ever appended,
    under a build name, and count once the ledger names that build: a stopped
    run leaves nothing that readers see.

    ``rebuild`` builds finished chunks again, for input that changed; it needs an
    ``end`` at midnight, since the newest build replaces whole days. A series that
    has no rows any more is recorded as empty, so its old bins no longer count; a
    later backfill still tries it again. Given a name, a rebuild that was stopped
    goes on under that name with the chunks it had not finished.

    Rain steps use the previous valid sample even when it lies before the chunk.
    Earlier rain readings are read once per run; after that each chunk hands its
    nodes' last samples to the next. A chunk's readings are read twice: for its bins,
    and for a digest that serves both the warnings and the next chunk's rain.
    ``max_chunks`` bounds the work of one run.
    """
    unknown = sorted(set(instruments) - set(ARCHIVE_INSTRUMENTS))
    if unknown:
        raise ValueError(f"unknown instruments: {unknown}")
    if nodes is not None:
        known = {r["node"] for r in sites.where(F.col("node").isin(list(nodes)))
                 .select("node").distinct().collect()}
        missing = sorted(set(nodes) - known)
        if missing:
            raise ValueError(f"unknown nodes: {missing}")
    t0, t1 = _parse(start), _parse(end)
    if rebuild and t1.time() != dt.time(0):
        raise ValueError("a rebuild must end at midnight UTC")
    shared_dir(spark)
    chunks = plan_chunks(t0, t1, chunk_days)
    if not chunks:
        return []
    run_id = rebuild if isinstance(rebuild, str) else uuid.uuid4().hex
    attempt = uuid.uuid4().hex
    ledger = read_ledger(spark, archive)
    done = F.col("run_id") == run_id if rebuild else F.col("rows") > 0
    pending = _pending(_capable(sites, instruments, nodes), ledger.where(done), chunks).checkpoint()
    numbers = sorted(r["chunk"] for r in pending.select("chunk").distinct().collect())
    obs = obs.select(RAW_COLUMNS)
    of_run = _of_nodes(obs, pending)
    finished: list[tuple] = []
    # known holds each node's last rain before known_to, carried what the chunk at hand starts from.
    carried, known, known_to = None, None, None
    for number in numbers:
        if max_chunks is not None and len({c for c, _ in finished}) >= max_chunks:
            break
        c0, c1 = chunks[number]
        series = pending.where(F.col("chunk") == number).select("node", "instrument")
        if "wxt" in instruments:
            earlier = known
            if known_to != c0:
                earlier = of_run.where(F.col("ts") < _at(c0))
                if known is not None:
                    earlier = earlier.where(F.col("ts") >= _at(known_to)).unionByName(known)
            carried = last_rain(earlier).checkpoint()
            known, known_to = carried, c0
        rows = _of_nodes(obs, series).where((F.col("ts") >= _at(c0)) & (F.col("ts") < _at(c1)))
        build = f"{attempt}-{c0:%Y%m%d}"
        (_chunk_bins(rows if carried is None else rows.unionByName(carried), series, build, c0, seconds)
         .write.mode("append").partitionBy("instrument", "day").parquet(f"{archive}/bins"))
        done = _finished_series(spark, archive, build, c0, c1)
        if rebuild:
            done = series.join(done, ["node", "instrument"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
        done = done.checkpoint()
        present = sorted(r["instrument"] for r in done.select("instrument").distinct().collect())
        if not present:
            continue
        digest = name_digest(of_run.where((F.col("ts") >= _at(c0)) & (F.col("ts") < _at(c1)))).checkpoint()
        _write_warnings(spark, digest, series, archive, run_id, c0, c1)
        if carried is not None:
            newest = digest.where(F.col("last_ts").isNotNull()).select(
                F.col("last_ts").alias("ts"), "node", "name", F.col("last_x").cast("string").alias("value"))
            known, known_to = carried.unionByName(newest), c1
        (done.select("node", "instrument", _at(c0).alias("chunk_start"), _at(c1).alias("chunk_end"),
                     "rows", "first_bin", "last_bin", F.lit(build).alias("build"),
                     F.lit(run_id).alias("run_id"), _at(t0).alias("run_start"), _at(t1).alias("run_end"),
                     F.lit(seconds).alias("bin_seconds"), F.current_timestamp().alias("finished_at"))
         .write.mode("append").parquet(f"{archive}/ledger"))
        finished.extend((c0, i) for i in present)
    _write_provenance(spark, sites, archive)
    return finished


def rebuild_days(spark: SparkSession, obs: DataFrame, sites: DataFrame, archive: str, start: str, end: str,
                 name: str | None = None, nodes: Sequence[str] | None = None) -> DataFrame:
    """Build the whole days of ``[start, end)`` again from ``obs``, and return their rows.

    For late telemetry and corrections: readings that were withdrawn take their bins with
    them, and all other days stay as they were, the first rain step behind the range
    included. Readers see each rebuilt chunk at once, when it is finished. With the same
    ``name``, a stopped rebuild goes on where it stopped and a finished one is not repeated.
    """
    if _parse(start).time() != dt.time(0):
        raise ValueError("a rebuild must start at midnight UTC")
    backfill(spark, obs, sites, archive, start, end, nodes=nodes, rebuild=name or uuid.uuid4().hex)
    return read_archive(spark, archive, start, end)


def _chunk_bins(rows, series, build, c0, seconds) -> DataFrame:
    units = F.create_map(*[v for (i, ch), u in UNITS.items()
                           for v in (F.lit(f"{i}/{ch}"), F.lit(u))])
    # Only rain looks back before the chunk. What the filter and the join below ask of nodes and bins is asked
    # of the readings first: Spark would pass it on to some channels only, and read the rows again for rain.
    rows = rows.where(F.col("node").isNotNull() & ((F.col("name") == RAIN) | (floor_bin("ts", seconds) >= _at(c0))))
    return (bin_statistics(rows, seconds).where((F.col("channel") != "rain") | (F.col("bin_ts") >= _at(c0)))
            .join(series, ["node", "instrument"], "left_semi")
            .select("node", "channel", "bin_ts", "mean", "n", "std",
                    F.try_element_at(units, F.concat_ws("/", "instrument", "channel")).alias("units"),
                    F.lit(build).alias("build"), "instrument", utc_date("bin_ts").alias("day")))


def _finished_series(spark, archive, build, c0, c1) -> DataFrame:
    """The series that a build wrote, with their row counts and spans."""
    if not _exists(spark, f"{archive}/bins"):
        return spark.createDataFrame([], "node string, instrument string, rows bigint, first_bin timestamp, last_bin timestamp")
    return (spark.read.schema(BINS_SCHEMA).parquet(f"{archive}/bins")
            .where(F.col("day").between(F.lit(c0.date()), F.lit(c1.date())) & (F.col("build") == build))
            .groupBy("node", "instrument")
            .agg(F.count("*").alias("rows"), F.min("bin_ts").alias("first_bin"),
                 F.max("bin_ts").alias("last_bin")))


def _write_warnings(spark, rows, series, archive, run_id, c0, c1) -> None:
    from sensorlake.operators.coverage import missing_channels_in
    (missing_channels_in(rows, c0, (c1 - c0).total_seconds() / 86400)
     .where(F.size("missing") > 0)
     .join(series, ["node", "instrument"], "left_semi")
     .withColumn("run_id", F.lit(run_id))
     .withColumn("chunk", _at(c0)).write.mode("append").parquet(f"{archive}/warnings"))
    found = spark.read.parquet(f"{archive}/warnings").where((F.col("run_id") == run_id) & (F.col("chunk") == _at(c0)))
    if not found.isEmpty():
        log.warning("expected channels missing from chunk %s are listed in %s/warnings", c0, archive)


def _write_provenance(spark, sites, archive) -> None:
    """One row per node, instrument and run, for every run in the ledger that
    has none yet: this one, and earlier ones that stopped before their end."""
    runs = read_ledger(spark, archive)
    path = f"{archive}/provenance"
    if _exists(spark, path):
        runs = runs.join(spark.read.parquet(path).select("run_id").distinct(), "run_id", "left_anti")
    if runs.isEmpty():
        return
    places = sites.groupBy("node").agg(F.min(F.struct("site", "lat", "lon")).alias("place"))
    (runs.groupBy("node", "instrument", "run_id", "run_start", "run_end", "bin_seconds")
     .agg(F.sum("rows").alias("rows"), F.min("first_bin").alias("first_bin"),
          F.max("last_bin").alias("last_bin"))
     .join(places, "node", "left")
     .select("node", "instrument", "run_id", "place.site", "place.lat", "place.lon", "run_start", "run_end",
             "bin_seconds", F.lit("left").alias("label"), F.lit("mean,n,std").alias("statistics"),
             "rows", "first_bin", "last_bin", F.current_timestamp().alias("generated_at"))
     .write.mode("append").parquet(path))


def _current_builds(ledger: DataFrame) -> DataFrame:
    """The build that holds each series' day: the one that reaches furthest
    into the day, then the newest."""
    last = F.timestamp_micros(F.unix_micros("chunk_end") - 1)
    days = ledger.select("node", "instrument", "build", "chunk_end", "finished_at",
                         F.explode(F.sequence(utc_date("chunk_start"), utc_date(last))).alias("day"))
    reach = F.least(F.unix_micros("chunk_end"), (F.unix_date("day").cast("long") + 1) * DAY_US)
    return days.groupBy("node", "instrument", "day").agg(
        F.max_by("build", F.struct(reach, F.col("finished_at"))).alias("build"))


def read_archive(spark: SparkSession, archive: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """The archive's finished bin rows, partition-pruned by day when a range is given."""
    columns = ["node", "instrument", "channel", "bin_ts", "mean", "n", "std", "units"]
    if not _exists(spark, f"{archive}/bins"):
        return spark.createDataFrame([], BINS_SCHEMA).select(columns)
    df = spark.read.schema(BINS_SCHEMA).parquet(f"{archive}/bins")
    if start is not None:
        t0 = _parse(start)
        df = df.where((F.col("day") >= F.lit(t0.date())) & (F.col("bin_ts") >= _at(t0)))
    if end is not None:
        t1 = _parse(end)
        df = df.where((F.col("day") <= F.lit(t1.date())) & (F.col("bin_ts") < _at(t1)))
    builds = _current_builds(read_ledger(spark, archive))
    return df.join(builds, ["node", "instrument", "day", "build"], "left_semi").select(columns)


# Reference SQL (DuckDB dialect): the archive a full backfill of the
# observation period writes, i.e. the bin statistics of capable nodes.
def _build_archive_sql() -> str:
    from sensorlake.operators.binning import BIN_STATISTICS_SQL
    units = ", ".join(f"('{i}', '{c}', '{u}')" for (i, c), u in UNITS.items())
    return f"""
WITH bs AS ({BIN_STATISTICS_SQL}),
u(instrument, channel, units) AS (VALUES {units}),
cap AS (SELECT node, 'wxt' AS instrument FROM sites WHERE has_wxt
        UNION ALL SELECT node, 'aqt' FROM sites WHERE has_aqt)
SELECT bs.node, bs.instrument, bs.channel, bs.bin_ts, bs.mean, bs.n, bs.std, u.units
FROM bs JOIN cap ON bs.node = cap.node AND bs.instrument = cap.instrument
LEFT JOIN u ON bs.instrument = u.instrument AND bs.channel = u.channel
WHERE bs.bin_ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND bs.bin_ts < TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""


BUILD_BINNED_ARCHIVE_SQL = _build_archive_sql()
REBUILD_ARCHIVE_DAYS_SQL = f"""
SELECT node, instrument, channel, bin_ts, mean, n, std FROM ({BUILD_BINNED_ARCHIVE_SQL})
WHERE bin_ts >= TIMESTAMPTZ '2025-06-07 00:00:00+00' AND bin_ts < TIMESTAMPTZ '2025-06-10 00:00:00+00'
"""
