"""Shared plumbing for the runnable jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.archive import resolve_repeats
from sensorlake.operators.binning import in_range
from sensorlake.sources.tables import read_table

# Observation period of the landed telemetry and the status reference time.
PERIOD_START = "2025-06-01T00:00:00Z"
PERIOD_END = "2025-06-15T00:00:00Z"
AS_OF = "2025-06-15T00:00:00Z"
LOCAL_TZ = "America/Chicago"

# Telemetry shrinks so well in a shuffle that Spark's usual 64 MB for a task unpack to gigabytes.
TASK_SIZE_CONF, TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC, in which every job is specified, and keep tasks small
    unless the session has its own size for them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(TASK_SIZE_CONF, None) is None:
        spark.conf.set(TASK_SIZE_CONF, TASK_SIZE)
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def resolved_bins(spark: SparkSession, data_dir: str, instrument: str | None = None,
                  channels: Iterable[str] | None = None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """The archive with repeats resolved, for one instrument, some channels or a
    period. Repeats share all of these, so the filters apply to the scan and
    only the wanted bins are shuffled."""
    bins = in_range(table(spark, data_dir, "bins"), start, end, "bin_ts")
    if instrument is not None:
        bins = bins.where(bins.instrument == instrument)
    if channels is not None:
        bins = bins.where(bins.channel.isin(list(channels)))
    return resolve_repeats(bins)
