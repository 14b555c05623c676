"""Data released for others: the archive with reporting units, a quality class for every value,
coordinates and provenance, and the step that publishes a release at once.

Layout below a release folder::

    <release>/data/site=<s>/instrument=<i>/   the released rows
    <release>/provenance/                     one row per site and instrument, or per site
    current/                                  names of finished releases; readers take the newest
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.binning import FIVE_MINUTES
from sensorlake.operators.climatology import STANDARDIZE_UNITS_SQL, reporting_units
from sensorlake.operators.quality import QUALITY_FLAGS_SQL, RESOLVED_BINS_SQL, bounded_value, flag_columns
from sensorlake.streaming.sources import exists

ROWS = ("node string, site string, lat double, lon double, instrument string, channel string, "
        "bin_ts timestamp, value double, units string, n bigint, qc string")
#: Fewer valid samples than this make a bin sparse.
LEAST_SAMPLES = 2


def quality_class() -> Column:
    """The first that applies of missing, fault, sparse, suspect and extreme, else ok. Only
    air-quality channels with bounds can be faulty, suspect or extreme."""
    flags = {name: (F.col("instrument") == "aqt") & flag for name, flag in flag_columns(bounded_value()).items()}
    return (F.when(F.col("mean").isNull() | F.isnan("mean"), "missing")
            .when(flags["hard_fault"], "fault")
            .when(F.col("n") < LEAST_SAMPLES, "sparse")
            .when(flags["baseline_suspect"], "suspect")
            .when(flags["extreme"], "extreme").otherwise("ok"))


def standard_rows(resolved: DataFrame, sites: DataFrame) -> DataFrame:
    """Every resolved bin in reporting units with its quality class and place. Quality is
    judged on the stored mean; missing, faulty and sparse bins keep their row without a value."""
    value, units = reporting_units()
    usable = ~F.col("qc").isin("missing", "fault", "sparse")
    return (resolved.withColumn("qc", quality_class())
            .join(sites.select("node", "site", "lat", "lon"), "node", "left")
            .select("node", "site", "lat", "lon", "instrument", "channel", "bin_ts",
                    F.when(usable, value).alias("value"), units.alias("units"), "n", "qc"))


def publish(spark: SparkSession, rows: DataFrame, out: str, source: str, by: Sequence[str] = ("site", "instrument"),
            ts: str = "bin_ts", seconds: int = FIVE_MINUTES) -> str:
    """Write ``rows``, taken from ``source``, as a new release below ``out`` and return its name.

    The release is written aside, read again and counted. Only then does its name join
    ``current``, so readers see all of it or the release before."""
    release, written = uuid.uuid4().hex, Observation()
    path = f"{out}/{release}"
    # A month of a partition per task: few files, and no site in one task alone.
    (rows.observe(written, F.count(F.lit(1)).alias("rows"))
     .repartition(*by, F.trunc(ts, "month")).write.partitionBy(*by).parquet(f"{path}/data"))
    back = spark.read.schema(rows.schema).parquet(f"{path}/data")
    (back.groupBy(*by).agg(
        F.min(F.struct("node", "lat", "lon")).alias("place"), F.count("*").alias("rows"),
        F.min(ts).alias("first_bin"), F.max(ts).alias("last_bin"))
     .select(*by, "place.lat", "place.lon", F.lit(seconds).alias("bin_seconds"), F.lit("left").alias("label"),
             F.lit(source).alias("source"), "first_bin", "last_bin", "rows", F.current_timestamp().alias("generated_at"))
     .write.parquet(f"{path}/provenance"))
    found = spark.read.parquet(f"{path}/provenance").agg(F.sum("rows")).first()[0] or 0
    if found != written.get["rows"]:
        raise RuntimeError(f"release {release} holds {found} rows, but {written.get['rows']} were written")
    (spark.createDataFrame([(release,)], "release string").withColumn("released_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{out}/current"))
    return release


def read_release(spark: SparkSession, out: str, schema: str | StructType = ROWS) -> DataFrame:
    """The newest finished release; empty before the first."""
    if not exists(spark, f"{out}/current"):
        return spark.createDataFrame([], schema)
    newest = spark.read.parquet(f"{out}/current").orderBy(F.desc("released_at"), "release").first()["release"]
    columns = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).parquet(f"{out}/{newest}/data").select(columns)


RELEASE_STANDARD_ARCHIVE_SQL = f"""
WITH b AS ({RESOLVED_BINS_SQL}), f AS ({QUALITY_FLAGS_SQL}), u AS ({STANDARDIZE_UNITS_SQL}),
q AS (SELECT b.node, b.instrument, b.channel, b.bin_ts, b.n,
        CASE WHEN b.mean IS NULL OR isnan(b.mean) THEN 'missing' WHEN f.hard_fault THEN 'fault' WHEN b.n < 2 THEN 'sparse'
             WHEN f.baseline_suspect THEN 'suspect' WHEN f.extreme THEN 'extreme' ELSE 'ok' END AS qc
      FROM b LEFT JOIN f ON b.instrument = 'aqt' AND f.node = b.node AND f.channel = b.channel AND f.bin_ts = b.bin_ts)
SELECT q.node, s.site, s.lat, s.lon, q.instrument, q.channel, q.bin_ts,
  CASE WHEN q.qc NOT IN ('missing', 'fault', 'sparse') THEN u.value END AS value, u.units, q.n, q.qc
FROM q JOIN u ON u.node = q.node AND u.instrument = q.instrument AND u.channel = q.channel AND u.bin_ts = q.bin_ts
LEFT JOIN sites s ON s.node = q.node
"""
