"""Jobs over the binned archive: resolution, slices, densification, quality
control, coverage and the incremental backfill."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sensorlake import __version__
from sensorlake.operators import archive as A
from sensorlake.operators import coverage as CV
from sensorlake.operators import hourly as HR
from sensorlake.operators import quality as Q
from sensorlake.operators import releases as R
from sensorlake.plans.common import PERIOD_END, PERIOD_START, resolved_bins, table
from sensorlake.session import shared_dir


def merge_archive_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.merge_archive_chunks(table(spark, data_dir, "bins"))


def read_archive_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_archive_slice(table(spark, data_dir, "bins"), "aqt", "mean",
                                "2023-01-01T00:00:00Z", "2024-01-01T00:00:00Z")


def densify_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.densify_bins(table(spark, data_dir, "bins"))


def _archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Keyed by input folder and library version: a rerun resumes the same
    archive, while a new version never serves bins built by an old one."""
    key = hashlib.sha1(f"{data_dir}|{__version__}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/sensorlake-archive-{key}"


def build_binned_archive(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Run (or resume) the backfill into an archive folder below the shared
    folder, keyed by the input folder, and return the archive's rows. With
    ``rebuild``, finished chunks are built again from the folder's present rows."""
    archive = _archive_folder(spark, data_dir)
    obs = table(spark, data_dir, "observations")
    sites = table(spark, data_dir, "sites")
    A.backfill(spark, obs, sites, archive, PERIOD_START, PERIOD_END, rebuild=rebuild)
    return A.read_archive(spark, archive, PERIOD_START, PERIOD_END)


def rebuild_archive_days(spark: SparkSession, data_dir: str, start: str = "2025-06-07T00:00:00Z",
                         end: str = "2025-06-10T00:00:00Z") -> DataFrame:
    """Build finished days of the archive again from the folder's present rows, and return those days."""
    build_binned_archive(spark, data_dir)
    rebuilt = A.rebuild_days(spark, table(spark, data_dir, "observations"), table(spark, data_dir, "sites"),
                             _archive_folder(spark, data_dir), start, end)
    return rebuilt.select("node", "instrument", "channel", "bin_ts", "mean", "n", "std")


def release_standard_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the archived bins as standardised data below the shared folder, and return the release."""
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    out = f"{shared_dir(spark).rstrip('/')}/sensorlake-release-{key}"
    R.publish(spark, R.standard_rows(resolved_bins(spark, data_dir), table(spark, data_dir, "sites")), out, "bins")
    return R.read_release(spark, out)


def fill_archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly archive series without gaps, every value labelled with where it comes from."""
    return HR.fill_archive_gaps(R.standard_rows(resolved_bins(spark, data_dir), table(spark, data_dir, "sites")))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_flags(resolved_bins(spark, data_dir, channels=Q.BOUNDS))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_summary(resolved_bins(spark, data_dir, "aqt"))


def mask_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mask_faults(resolved_bins(spark, data_dir))


def mask_sparse_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mask_sparse(resolved_bins(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.fault_episodes(resolved_bins(spark, data_dir, channels=Q.BOUNDS))


def episode_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = resolved_bins(spark, data_dir, channels=Q.BOUNDS)
    return Q.episode_diagnostics(Q.fault_episodes(resolved), resolved)


def annotate_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.annotate_extreme_episodes(Q.fault_episodes(resolved_bins(spark, data_dir, channels=Q.BOUNDS)))


def quality_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = resolved_bins(spark, data_dir, channels=Q.BOUNDS)
    return Q.quality_inventory(Q.fault_episodes(resolved), resolved)


def coverage_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.coverage_fraction(table(spark, data_dir, "bins"))


def subsystem_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.subsystem_coverage(resolved_bins(spark, data_dir, "aqt", CV.PM_CHANNELS + CV.GAS_CHANNELS))


def sampling_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.sampling_regime(resolved_bins(spark, data_dir, channels=["temp"]))


def coverage_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.coverage_vs_plan(resolved_bins(spark, data_dir), table(spark, data_dir, "sites"))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily coverage of each archived subsystem beside its deployment status."""
    return CV.daily_coverage(resolved_bins(spark, data_dir), table(spark, data_dir, "sites"))
