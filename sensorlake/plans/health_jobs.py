"""Jobs reporting fleet health and raw-stream coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import coverage as CV
from sensorlake.operators import health as H
from sensorlake.operators.series import order_report
from sensorlake.plans.common import AS_OF, PERIOD_END, PERIOD_START, table
from sensorlake.session import run_folder

FIRST_DAY, LAST_DAY = "2025-06-01", "2025-06-14"


def _t(spark, data_dir, *names):
    return [table(spark, data_dir, n) for n in names]


def flatten_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.flatten_manifests(table(spark, data_dir, "manifests"))


def resolve_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.resolve_roster(table(spark, data_dir, "manifests"))


def host_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.host_liveness(*_t(spark, data_dir, "manifests", "observations", "sites"), AS_OF)


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.host_counts(*_t(spark, data_dir, "sites", "observations"), AS_OF)


def network_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.network_status(*_t(spark, data_dir, "sites", "observations"), AS_OF)


def network_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ordered report on all hosts and sensors below the shared folder, and return it in that order."""
    report = H.network_health_report(host_liveness(spark, data_dir), network_status(spark, data_dir), table(spark, data_dir, "sites"))
    out = run_folder(spark, "health-report")
    order_report(report, ["vsn", "position"]).write.parquet(out)
    return order_report(spark.read.parquet(out), ["vsn", "position"])


def daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_uptime(*_t(spark, data_dir, "sites", "observations"), FIRST_DAY, LAST_DAY)


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.sensor_agreement(table(spark, data_dir, "observations"))


def probe_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.probe_diagnostics(table(spark, data_dir, "observations"))


def plugin_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.plugin_activity(table(spark, data_dir, "observations"), PERIOD_START, PERIOD_END)


def tag_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.tag_presence(table(spark, data_dir, "observations"))


def tag_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.tag_top_values(table(spark, data_dir, "observations"))


def node_stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.node_stream_profile(table(spark, data_dir, "observations"))


def missing_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.missing_devices(*_t(spark, data_dir, "sites", "observations"))


def missing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.missing_channels_in(table(spark, data_dir, "observations"), PERIOD_START, 3)


def deployment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.deployment_status(table(spark, data_dir, "sites"), FIRST_DAY, LAST_DAY)


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.infer_cadence(table(spark, data_dir, "observations"))


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.describe_series(table(spark, data_dir, "observations"))
