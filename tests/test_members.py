import pytest

from cropstar.plans import loading, members
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (members.append_observations_job, members.APPEND_OBSERVATIONS_SQL),
    (members.merge_duplicate_dimensions_job, members.MERGE_DUPLICATE_DIMENSIONS_SQL),
    (loading.upsert_fact_files_job, loading.UPSERT_FACT_FILES_SQL),
    (loading.withdraw_fact_file_job, loading.WITHDRAW_FACT_FILE_SQL),
    (loading.compare_fact_versions_job, loading.COMPARE_FACT_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    tables = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


def test_merged_dimensions_hold_no_duplicates(spark, small_dir):
    report = members.merge_duplicate_dimensions(spark, small_dir)
    regions = spark.read.parquet(report["tables"]["regions"]).where("region_name is not null")
    names = regions.selectExpr("collate(region_name, 'UNICODE_CI_AI') as name")
    assert names.distinct().count() == names.count()
    assert report["facts_rekeyed"]["region"] > 0
