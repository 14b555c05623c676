"""Reference SQL of the jobs that an SQL statement can describe exactly,
by job name. Each statement lives beside its job's code; this module only
gathers them for tests and tooling."""

from __future__ import annotations

from sensorlake.operators.archive import BUILD_BINNED_ARCHIVE_SQL, REBUILD_ARCHIVE_DAYS_SQL
from sensorlake.operators.binning import (
    HOURLY_CHANNEL_MEANS_SQL,
    BIN_STATISTICS_SQL,
    CLEAN_OBSERVATIONS_SQL,
    COUNTER_INCREMENTS_SQL,
    RIGHT_CLOSED_RESAMPLE_SQL,
    TWO_STAGE_MEAN_SQL,
    VECTOR_WIND_BINS_SQL,
    WIDE_OBSERVATIONS_SQL,
)
from sensorlake.operators.coverage import (
    DAILY_COVERAGE_SQL,
    COVERAGE_FRACTION_SQL,
    DEPLOYMENT_STATUS_SQL,
    DESCRIBE_SERIES_SQL,
    INFER_CADENCE_SQL,
    MISSING_DEVICES_SQL,
    SUBSYSTEM_COVERAGE_SQL,
    TAG_TOP_VALUES_SQL,
    MISSING_CHANNELS_SQL,
    NODE_STREAM_PROFILE_SQL,
    PLUGIN_ACTIVITY_SQL,
    SAMPLING_REGIME_SQL,
    TAG_PRESENCE_SQL,
)
from sensorlake.operators.health import (
    DAILY_UPTIME_SQL,
    FLATTEN_MANIFESTS_SQL,
    HOST_COUNTS_SQL,
    NETWORK_HEALTH_REPORT_SQL,
    HOST_LIVENESS_SQL,
    NETWORK_STATUS_SQL,
    PROBE_DIAGNOSTICS_SQL,
    RESOLVE_ROSTER_SQL,
    SENSOR_AGREEMENT_SQL,
)
from sensorlake.operators.heat import HEAT_ISLAND_PROFILE_SQL, HEAT_STRESS_DAYS_SQL
from sensorlake.operators.methods import METHOD_DIFFERENCE_REPORT_SQL
from sensorlake.operators.ozone import (
    LAKE_BREEZE_DAYS_SQL,
    PAIRING_DIAGNOSIS_SQL,
    GAS_CALENDAR_GRID_SQL,
    DAYPART_WIND_ROSE_SQL,
    EVENT_CONTEXT_SQL,
    PAIR_AQT_WXT_SQL,
    PAIRING_COUNTS_SQL,
    POLLUTANT_ROSE_SQL,
    ROLLING_OZONE_MEANS_SQL,
    SECTOR_MEAN_SQL,
    TOP_OZONE_DAYS_SQL,
)
from sensorlake.operators.published import (
    ALIGNMENT_SWEEP_SQL,
    ASSEMBLE_PUBLISHED_SQL,
    AUDIT_METADATA_SQL,
    CATALOG_SUMMARY_SQL,
    CIRCULAR_ERROR_SQL,
    DEFECT_ROLLUP_SQL,
    LAG_SCAN_SQL,
    PUBLISHED_RAIN_INCREMENTS_SQL,
    RECONCILE_PUBLISHED_SQL,
    REPAIR_METADATA_SQL,
    SCHEMA_DRIFT_SQL,
    FIND_DATASET_SQL,
    FLATTEN_CATALOG_SQL,
    WIND_ROSE_SQL,
)
from sensorlake.operators.quality import (
    ANNOTATE_EXTREME_EPISODES_SQL,
    EPISODE_DIAGNOSTICS_SQL,
    FAULT_EPISODES_SQL,
    MASK_FAULTS_SQL,
    MASK_SPARSE_BINS_SQL,
    QUALITY_INVENTORY_REPORT_SQL,
    MERGE_ARCHIVE_CHUNKS_SQL,
    QUALITY_FLAGS_SQL,
    QUALITY_SUMMARY_SQL,
)
from sensorlake.operators.ecology import ECOLOGY_SQL
from sensorlake.operators.instruments import (
    AIR_QUALITY_VIEW_SQL,
    AMBIENT_VIEW_SQL,
    FIRST_DATA_SQL,
    LATEST_READINGS_SQL,
    RAIN_GAUGE_VIEW_SQL,
    SAP_PROBE_VIEW_SQL,
    SOIL_LOGGER_VIEW_SQL,
    WEATHER_VIEW_SQL,
)
from sensorlake.operators.releases import RELEASE_STANDARD_ARCHIVE_SQL
from sensorlake.operators.surveys import SURVEY_SQL
from sensorlake.operators.temperature import NEIGHBOUR_CHECK_SQL, TEMPERATURE_MAP_SQL
from sensorlake.sources.observations import RAW_RECORD_EXTRACT_SQL
from sensorlake.sources.registry import REGISTER_SITES_SQL

ORACLE_SQL: dict[str, str] = {
    "clean_observations": CLEAN_OBSERVATIONS_SQL,
    "wide_observations": WIDE_OBSERVATIONS_SQL,
    "bin_statistics": BIN_STATISTICS_SQL,
    "counter_increments": COUNTER_INCREMENTS_SQL,
    "vector_wind_bins": VECTOR_WIND_BINS_SQL,
    "tag_presence": TAG_PRESENCE_SQL,
    "node_stream_profile": NODE_STREAM_PROFILE_SQL,
    "quality_flags": QUALITY_FLAGS_SQL,
    "mask_faults": MASK_FAULTS_SQL,
    "merge_archive_chunks": MERGE_ARCHIVE_CHUNKS_SQL,
    "flatten_manifests": FLATTEN_MANIFESTS_SQL,
    "wind_rose": WIND_ROSE_SQL,
    "right_closed_resample": RIGHT_CLOSED_RESAMPLE_SQL,
    "two_stage_mean": TWO_STAGE_MEAN_SQL,
    "infer_cadence": INFER_CADENCE_SQL,
    "missing_channels": MISSING_CHANNELS_SQL,
    "sampling_regime": SAMPLING_REGIME_SQL,
    "probe_diagnostics": PROBE_DIAGNOSTICS_SQL,
    "flatten_catalog": FLATTEN_CATALOG_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "plugin_activity": PLUGIN_ACTIVITY_SQL,
    "catalog_summary": CATALOG_SUMMARY_SQL,
    "register_sites": REGISTER_SITES_SQL,
    "mask_sparse_bins": MASK_SPARSE_BINS_SQL,
    "fault_episodes": FAULT_EPISODES_SQL,
    "episode_diagnostics": EPISODE_DIAGNOSTICS_SQL,
    "annotate_extreme_episodes": ANNOTATE_EXTREME_EPISODES_SQL,
    "quality_inventory_report": QUALITY_INVENTORY_REPORT_SQL,
    "coverage_fraction": COVERAGE_FRACTION_SQL,
    "subsystem_coverage": SUBSYSTEM_COVERAGE_SQL,
    "deployment_status": DEPLOYMENT_STATUS_SQL,
    "tag_top_values": TAG_TOP_VALUES_SQL,
    "describe_series": DESCRIBE_SERIES_SQL,
    "missing_devices": MISSING_DEVICES_SQL,
    "resolve_roster": RESOLVE_ROSTER_SQL,
    "host_liveness": HOST_LIVENESS_SQL,
    "host_counts": HOST_COUNTS_SQL,
    "network_status": NETWORK_STATUS_SQL,
    "daily_uptime": DAILY_UPTIME_SQL,
    "sensor_agreement": SENSOR_AGREEMENT_SQL,
    "pair_aqt_wxt": PAIR_AQT_WXT_SQL,
    "pairing_counts": PAIRING_COUNTS_SQL,
    "rolling_ozone_means": ROLLING_OZONE_MEANS_SQL,
    "top_ozone_days": TOP_OZONE_DAYS_SQL,
    "event_context": EVENT_CONTEXT_SQL,
    "sector_mean": SECTOR_MEAN_SQL,
    "daypart_wind_rose": DAYPART_WIND_ROSE_SQL,
    "pollutant_rose": POLLUTANT_ROSE_SQL,
    "find_dataset": FIND_DATASET_SQL,
    "hourly_channel_means": HOURLY_CHANNEL_MEANS_SQL,
    "gas_calendar_grid": GAS_CALENDAR_GRID_SQL,
    "pairing_diagnosis": PAIRING_DIAGNOSIS_SQL,
    "daily_coverage": DAILY_COVERAGE_SQL,
    "heat_stress_days": HEAT_STRESS_DAYS_SQL,
    "lake_breeze_days": LAKE_BREEZE_DAYS_SQL,
    "heat_island_profile": HEAT_ISLAND_PROFILE_SQL,
    "neighbour_check": NEIGHBOUR_CHECK_SQL,
    "temperature_map": TEMPERATURE_MAP_SQL,
    "build_binned_archive": BUILD_BINNED_ARCHIVE_SQL,
    "rebuild_archive_days": REBUILD_ARCHIVE_DAYS_SQL,
    "release_standard_archive": RELEASE_STANDARD_ARCHIVE_SQL,
    "network_health_report": NETWORK_HEALTH_REPORT_SQL,
    "method_difference_report": METHOD_DIFFERENCE_REPORT_SQL,
    "repair_published_metadata": REPAIR_METADATA_SQL,
    "published_rain_increments": PUBLISHED_RAIN_INCREMENTS_SQL,
    "audit_metadata": AUDIT_METADATA_SQL,
    "defect_rollup": DEFECT_ROLLUP_SQL,
    "schema_drift": SCHEMA_DRIFT_SQL,
    "assemble_published": ASSEMBLE_PUBLISHED_SQL,
    "reconcile_published": RECONCILE_PUBLISHED_SQL,
    "circular_error": CIRCULAR_ERROR_SQL,
    "alignment_sweep": ALIGNMENT_SWEEP_SQL,
    "lag_scan": LAG_SCAN_SQL,
    **ECOLOGY_SQL,
    **SURVEY_SQL,
    # Each stream, once its input is consumed, equals its batch job.
    "stream_bin_stats": BIN_STATISTICS_SQL,
    "stream_counter_increments": COUNTER_INCREMENTS_SQL,
    "stream_fault_episodes": FAULT_EPISODES_SQL,
    "stream_liveness": HOST_LIVENESS_SQL,
}
