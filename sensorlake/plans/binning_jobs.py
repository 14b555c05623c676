"""Jobs over raw telemetry: cleaning, wide views and binned statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import binning, methods
from sensorlake.plans.common import table


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.clean_observations(table(spark, data_dir, "observations"))


def wide_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.wide_observations(table(spark, data_dir, "observations"))


def bin_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.bin_statistics(table(spark, data_dir, "observations"))


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.counter_increments(table(spark, data_dir, "observations"))


def vector_wind_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.vector_wind_bins(table(spark, data_dir, "observations"))


RAW_PAIR = ("wxt.env.temp", "wxt.wind.speed")


def right_closed_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = table(spark, data_dir, "observations")
    return binning.block_stats(binning.readings(obs, RAW_PAIR), 10, closed="right", label="right")


def two_stage_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = table(spark, data_dir, "observations")
    return binning.two_stage_mean(binning.binned_samples(binning.readings(obs, RAW_PAIR), 10), ["node", "name"], 1, 10)


def method_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What plain averaging of wind directions and plain differencing of rain counters cost per node."""
    return methods.method_difference_report(table(spark, data_dir, "observations"))


def hourly_channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain hourly means of every raw sensor channel."""
    return binning.hourly_channel_means(table(spark, data_dir, "observations"))
