"""Jobs for precipitation cross-checks, published products, ecology and
sun-position products, field surveys and the site registry."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import ecology as E
from sensorlake.operators import instruments as I
from sensorlake.operators import precip as P
from sensorlake.operators import published as PB
from sensorlake.operators import surveys as S
from sensorlake.operators import heat, hourly, releases, temperature
from sensorlake.plans.common import PERIOD_END, PERIOD_START, table
from sensorlake.session import shared_dir
from sensorlake.sources.registry import register_sites as _register_sites

CATALOG_BASE_URL = "https://archive.invalid/files/by-id/"
DATASET_KEYWORDS = ("surface weather", "hqcn")
FIRST_DAY, LAST_DAY = "2025-06-01", "2025-06-14"


def _t(spark, data_dir, *names):
    out = [table(spark, data_dir, n) for n in names]
    return out[0] if len(out) == 1 else out


# --- registry ---------------------------------------------------------------

def register_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return _register_sites(_t(spark, data_dir, "sites"))


# --- precipitation ----------------------------------------------------------

def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.counter_rate(_t(spark, data_dir, "observations"))


def period_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_accumulation(_t(spark, data_dir, "observations"))


def ingest_airport_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ingest_airport_reports(_t(spark, data_dir, "airport_reports"))


def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.nearest_reporting_station(*_t(spark, data_dir, "sites", "stations", "airport_reports"))


def k_nearest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.k_nearest_gauges(*_t(spark, data_dir, "sites", "stations"))


def ingest_daily_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    sites, stations, daily = _t(spark, data_dir, "sites", "stations", "daily_gauges")
    return P.ingest_daily_gauges(daily, P.k_nearest_gauges(sites, stations))


def precip_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.precip_cross_check(*_t(spark, data_dir, "observations", "airport_reports", "daily_gauges",
                                    "stations", "sites"))


def clean_gauge_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly optical-gauge rain with sun-caused false rain flagged and removed."""
    return P.clean_gauge_record(period_accumulation(spark, data_dir), ingest_airport_reports(spark, data_dir),
                                nearest_reporting_station(spark, data_dir), _t(spark, data_dir, "sites"))


def precip_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rain of gauge, weather station and nearest airport side by side."""
    return P.precip_overview(period_accumulation(spark, data_dir), ingest_airport_reports(spark, data_dir),
                             nearest_reporting_station(spark, data_dir), _t(spark, data_dir, "sites"))


def light_rain_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.light_rain_hour_histogram(period_accumulation(spark, data_dir))


def rain_dominant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rain_dominant_periods(period_accumulation(spark, data_dir))


# --- published products -----------------------------------------------------

def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.wind_rose(_t(spark, data_dir, "published_weather"))


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.flatten_catalog(_t(spark, data_dir, "catalog"), CATALOG_BASE_URL)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.catalog_summary(_t(spark, data_dir, "catalog"))


def find_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.find_dataset(_t(spark, data_dir, "catalog"), DATASET_KEYWORDS)


def assemble_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble and archive every published weather dataset below the shared
    folder, verify the re-read archive, and return the assembly summary."""
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    out = f"{shared_dir(spark).rstrip('/')}/sensorlake-published-{key}"
    pw, attrs = _t(spark, data_dir, "published_weather", "variable_attrs")
    return PB.write_published_archive(spark, pw, attrs, out)


def audit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.audit_metadata(*_t(spark, data_dir, "variable_attrs", "published_weather"))


def defect_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs, pw = _t(spark, data_dir, "variable_attrs", "published_weather")
    return PB.defect_rollup(PB.audit_metadata(attrs, pw), attrs)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.schema_drift(_t(spark, data_dir, "variable_attrs"))


def repair_published_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the variable attributes with gaps filled from sibling files as a derived copy, and return it."""
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    out = f"{shared_dir(spark).rstrip('/')}/sensorlake-derived-metadata-{key}"
    return PB.write_repaired_metadata(spark, _t(spark, data_dir, "variable_attrs"), out)


def published_rain_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.published_rain_increments(_t(spark, data_dir, "published_weather"))


def reconcile_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.reconcile_published(*_t(spark, data_dir, "published_weather", "observations", "sites"))


def alignment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.alignment_sweep(*_t(spark, data_dir, "published_weather", "observations", "sites"))


def circular_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.circular_error(*_t(spark, data_dir, "published_weather", "observations", "sites"))


def lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return PB.lag_scan(*_t(spark, data_dir, "published_weather", "observations", "sites"))


# --- ecology and sun --------------------------------------------------------

def _weather(spark, data_dir):
    obs, sites = _t(spark, data_dir, "observations", "sites")
    return I.weather_view(obs, sites, PERIOD_START, PERIOD_END)


def vpd_from_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.vpd_from_weather(_weather(spark, data_dir))


def _sap(spark, data_dir):
    return I.sap_probe_view(*_t(spark, data_dir, "observations", "sites"))


def sap_vpd_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sap_vpd_alignment(_sap(spark, data_dir), vpd_from_weather(spark, data_dir))


def sap_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sap_flux(_sap(spark, data_dir))


def daily_tree_water_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water drawn by each metered tree per local day, beside the vapour pressure deficit."""
    return E.daily_tree_water_use(_sap(spark, data_dir), vpd_from_weather(spark, data_dir))


def diel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.diel_grid(_sap(spark, data_dir))


def net_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_net_radiation(I.soil_logger_view(*_t(spark, data_dir, "observations", "sites")))


def harmonize_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.harmonize_pressure(_t(spark, data_dir, "observations"))


def rolling_instrument_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    obs, sites = _t(spark, data_dir, "observations", "sites")
    return E.rolling_instrument_comparison(
        I.weather_view(obs, sites, PERIOD_START, PERIOD_END),
        I.air_quality_view(obs, sites, PERIOD_START, PERIOD_END),
        I.ambient_view(obs, sites, PERIOD_START, PERIOD_END))


def solar_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.hourly_sun(_t(spark, data_dir, "sites"), PERIOD_START, "2025-06-14T23:00:00Z")


def daylight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daylight_table(_t(spark, data_dir, "sites"), FIRST_DAY, LAST_DAY)


def solar_artifact_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = P.light_rain_candidates(period_accumulation(spark, data_dir))
    return E.solar_artifact_grid(cands, _t(spark, data_dir, "sites"))


# --- field surveys ----------------------------------------------------------

def extract_survey_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_survey_blocks(_t(spark, data_dir, "sheet_rows"))


def survey_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.survey_provenance(_t(spark, data_dir, "sheet_rows"))


def replicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.replicate_stats(extract_survey_blocks(spark, data_dir))


def soil_survey_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the survey table, write it as one ordered CSV table below the
    shared folder, and return its rows."""
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    t = S.survey_table(_t(spark, data_dir, "sheet_rows"))
    S.export_survey(t, f"{shared_dir(spark).rstrip('/')}/sensorlake-survey-{key}")
    return t


def serial_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.serial_audit(survey_provenance(spark, data_dir))


def plot_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.plot_heterogeneity(replicate_stats(spark, data_dir))


def baseline_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.baseline_anomaly(S.survey_table(_t(spark, data_dir, "sheet_rows")))


def fit_probe_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _t(spark, data_dir, "sheet_rows")
    return S.fit_probe_calibration(S.extract_survey_blocks(rows), S.survey_provenance(rows))


def calibration_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.calibration_residual_summary(fit_probe_calibration(spark, data_dir))


def center_survey_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.center_survey_series(S.survey_table(_t(spark, data_dir, "sheet_rows")))


# --- the network hour by hour -------------------------------------------------

RECORD_START, RECORD_END = "2026-05-02T00:00:00Z", "2026-05-06T00:00:00Z"


def heat_island_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer each node is than its nearest airport, by local hour."""
    reports = P.ingest_airport_reports(_t(spark, data_dir, "airport_reports").distinct())
    return heat.heat_island_profile(_weather(spark, data_dir), reports, nearest_reporting_station(spark, data_dir), _t(spark, data_dir, "sites"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badly placed or drifting thermometers: every hour against the nearest stations."""
    return temperature.neighbour_check(*_t(spark, data_dir, "network_readings", "sites"))


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature map of the city from stations that agree with their neighbours."""
    return temperature.temperature_map(neighbour_check(spark, data_dir), _t(spark, data_dir, "sites"))


def air_quality_index_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily public air-quality report of every node."""
    return hourly.air_quality_index_days(_t(spark, data_dir, "network_readings"))


def hourly_site_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the hourly record of all sites below the shared folder, and return it."""
    rows = hourly.hourly_site_record(*_t(spark, data_dir, "network_readings", "sites"), RECORD_START, RECORD_END)
    out = f"{shared_dir(spark).rstrip('/')}/sensorlake-hourly-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
    releases.publish(spark, rows, out, "network_readings", by=["site"], ts="hour", seconds=3_600)
    return releases.read_release(spark, out, rows.schema)
