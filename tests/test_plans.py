"""Physical-plan properties of the flagship: the channel filter and column
pruning reach the Parquet scan, no Python runs in the plan, and after
adaptive execution every branch reads one shared exchange (one scan)."""

from __future__ import annotations

from sensorlake.plans import archive_jobs, binning_jobs, common, health_jobs, product_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark, sf001):
    df = binning_jobs.bin_statistics(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [In(name" in plan
    assert "ReadSchema: struct<ts:timestamp,node:string,name:string,value:string>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_scans_once(spark, sf001):
    df = binning_jobs.bin_statistics(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    assert "SortAggregate" not in final


def test_flagship_summarises_bins_where_they_were_shuffled(spark, sf001):
    plan = _plan(binning_jobs.bin_statistics(spark, sf001))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Only the rain branch is shuffled again for its bins.
    assert sum("channel" in line for line in shuffles) == 1


def test_raw_samples_are_shuffled_once(spark, sf001):
    for job in (binning_jobs.vector_wind_bins, binning_jobs.right_closed_resample, binning_jobs.two_stage_mean):
        assert _plan(job(spark, sf001)).count("Exchange hashpartitioning") == 1, job.__name__


def test_tasks_stay_small_unless_the_session_has_its_own_size(spark):
    before = spark.conf.get(common.TASK_SIZE_CONF, None)
    try:
        spark.conf.unset(common.TASK_SIZE_CONF)
        assert common.prepare(spark).conf.get(common.TASK_SIZE_CONF) == "16m"
        spark.conf.set(common.TASK_SIZE_CONF, "5m")
        assert common.prepare(spark).conf.get(common.TASK_SIZE_CONF) == "5m"
    finally:
        spark.conf.unset(common.TASK_SIZE_CONF) if before is None else spark.conf.set(common.TASK_SIZE_CONF, before)


def _aggregates(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]


def test_weather_is_held_once_in_memory(spark, sf001):
    plan = _plan(product_jobs.vpd_from_weather(spark, sf001))
    assert sum("Exchange hashpartitioning" in line and "bin_ts" in line for line in plan.splitlines()) == 1


def test_flagship_pairs_wind_without_a_step_for_repeats(spark, sf001):
    repeats = [line for line in _aggregates(binning_jobs.bin_statistics(spark, sf001)) if "ts#" in line and "name#" in line.split("], [")[0]]
    # Once for the scalar channels; the counter reads its samples twice.
    assert len(repeats) == 3


def test_cadence_joins_no_raw_rows(spark, sf001):
    times = _plan(health_jobs.infer_cadence(spark, sf001))
    assert "prev_ts" in times and "__pday" not in times and times.count("Join") == 1


def test_cadence_counts_steps_in_wide_ranges(spark, sf001):
    # Narrow ones would hold about one step each in most series, and all would be shuffled again.
    plan = _plan(health_jobs.infer_cadence(spark, sf001))
    assert "* 100.0)" in plan and "* 20000.0)" not in plan


def test_gap_filling_shuffles_archived_values_only(spark, sf001):
    plan = _plan(archive_jobs.fill_archive_gaps(spark, sf001))
    # Once to resolve repeats and once by series; the hours between follow from there.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Location: InMemoryFileIndex") == 2  # the archive and the sites
