"""Plan checks: the read-only jobs run without Python UDFs and without
cartesian or nested-loop joins, and the dashboard scans prune columns."""

import contextlib
import io

import pytest

from cropstar.plans import dashboard, facts, feed, loading, preparation, profiling

JOBS = [
    dashboard.top_region_job, dashboard.top_crops_job, dashboard.avg_yield_by_region_job,
    dashboard.rainy_crops_job, dashboard.fertilizer_count_job, dashboard.best_soil_job,
    dashboard.fast_harvest_crops_job, dashboard.records_per_region_job,
    dashboard.highest_yield_job, dashboard.yield_by_region_and_crop_job,
    dashboard.weather_label_counts_job, facts.denormalize_facts_job,
    facts.observations_by_weather_job, facts.foreign_key_violations_job,
    facts.table_row_counts_job, facts.dimension_name_collisions_job,
    profiling.profile_columns_job, profiling.approx_profile_columns_job,
    profiling.profile_relationships_job, profiling.profile_entities_job,
    loading.convert_fact_fields_job, loading.validate_fact_files_job,
    loading.duplicate_batch_ids_job, feed.parse_json_records_job, feed.feed_rejects_job,
    preparation.dense_row_ids_job, preparation.dimension_keys_job,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_plan_stays_on_the_jvm(spark, job, scale):
    from tests.conftest import sf_dir
    text = plan_text(job(spark, sf_dir(scale)))
    for word in FORBIDDEN:
        assert word not in text, word


def test_dashboard_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(dashboard.top_crops_job(spark, small_dir))
    assert "ReadSchema: struct<crop_id:int,yield:double>" in text
    assert "BroadcastHashJoin" in text
