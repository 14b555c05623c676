"""Streaming jobs: each runs its stream over the available input in a
fresh output folder below the shared folder and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.health import resolve_roster
from sensorlake.plans.common import AS_OF, prepare, table
from sensorlake.session import run_folder
from sensorlake.streaming import bins, episodes, liveness
from sensorlake.streaming.sources import read_stream


def stream_bin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return bins.stream_bin_stats(spark, read_stream(spark, data_dir, "observations"),
                                 run_folder(spark, "stream-bins"))


def stream_counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return bins.stream_counter_increments(spark, read_stream(spark, data_dir, "observations"),
                                          run_folder(spark, "stream-counters"))


def stream_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return episodes.stream_fault_episodes(spark, read_stream(spark, data_dir, "bins"),
                                          run_folder(spark, "stream-episodes"))


def stream_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    roster = resolve_roster(table(spark, data_dir, "manifests"))
    return liveness.stream_liveness(spark, read_stream(spark, data_dir, "observations"), roster,
                                    table(spark, data_dir, "sites"), AS_OF,
                                    run_folder(spark, "stream-liveness"))
