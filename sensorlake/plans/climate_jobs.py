"""Jobs for the ozone study and multi-year archive products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import climatology as K
from sensorlake.operators import heat
from sensorlake.operators import ozone as O
from sensorlake.operators.quality import mask_faults
from sensorlake.plans.common import resolved_bins, table


# The study year 2024 in local time, with a day to spare on either side.
STUDY_PERIOD = {"start": "2023-12-31T00:00:00Z", "end": "2025-01-02T00:00:00Z"}


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.pair_aqt_wxt(resolved_bins(spark, data_dir, **STUDY_PERIOD))


def pair_aqt_wxt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir)


def pairing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.pairing_counts(resolved_bins(spark, data_dir, **STUDY_PERIOD))


def rolling_ozone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.rolling_ozone_means(
        resolved_bins(spark, data_dir, "aqt", ["o3", "no2"], **STUDY_PERIOD))


def top_ozone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_ozone_days(_pairs(spark, data_dir))


def event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    return O.event_context(O.top_ozone_days(pairs), pairs)


def sector_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sector_mean(_pairs(spark, data_dir))


def daypart_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.daypart_wind_rose(_pairs(spark, data_dir))


def pollutant_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.pollutant_rose(_pairs(spark, data_dir))


def _masked(spark: SparkSession, data_dir: str, instrument: str | None = None, channels=None) -> DataFrame:
    return mask_faults(resolved_bins(spark, data_dir, instrument, channels))


def year_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.year_overlay(_masked(spark, data_dir, "aqt"))


def annual_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.annual_drift(_masked(spark, data_dir, "aqt", K.DRIFT_CHANNELS))


def common_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.common_window_means(_masked(spark, data_dir, channels=["o3"]))


def monthly_sem(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_sem(_masked(spark, data_dir, channels=["o3"]))


def direction_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.direction_frequency(resolved_bins(spark, data_dir, "wxt", ["u", "v"]))


def running_rain_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.running_rain_total(resolved_bins(spark, data_dir, "wxt", ["rain"]))


def standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.standardize_units(resolved_bins(spark, data_dir))


def robust_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.robust_range(resolved_bins(spark, data_dir, "aqt"))


def approx_robust_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_robust_range(resolved_bins(spark, data_dir, "aqt"))


def classify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.classify_labels(table(spark, data_dir, "bins"), table(spark, data_dir, "sheet_rows"))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storm in the archive with its total, peak intensity and gaps."""
    return K.rain_events(resolved_bins(spark, data_dir, "wxt", ["rain"]))


def gas_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ozone and nitrogen dioxide of the study year by local day and hour."""
    return O.gas_calendar_grid(resolved_bins(spark, data_dir, "aqt", ["o3", "no2"], **STUDY_PERIOD))


def pairing_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined and paired bins of air quality and wind per node and year, with both time spans."""
    return O.pairing_diagnosis(resolved_bins(spark, data_dir))


def lake_breeze_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the ozone season on which the wind turns onshore, with the ozone beside it."""
    return O.lake_breeze_days(_pairs(spark, data_dir))


def heat_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest heat index and hours above each warning level per node and day."""
    return heat.heat_stress_days(resolved_bins(spark, data_dir, "wxt", ["temp", "humidity"]))
