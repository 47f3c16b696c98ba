import pytest

from cropstar.plans import dashboard as d
from tests.oracle import assert_same_rows

CASES = [
    (d.top_region_job, d.TOP_REGION_SQL),
    (d.top_crops_job, d.TOP_CROPS_SQL),
    (d.avg_yield_by_region_job, d.AVG_YIELD_BY_REGION_SQL),
    (d.rainy_crops_job, d.RAINY_CROPS_SQL),
    (d.fertilizer_count_job, d.FERTILIZER_COUNT_SQL),
    (d.irrigation_count_job, d.IRRIGATION_COUNT_SQL),
    (d.best_soil_job, d.BEST_SOIL_SQL),
    (d.fast_harvest_crops_job, d.FAST_HARVEST_CROPS_SQL),
    (d.records_per_region_job, d.RECORDS_PER_REGION_SQL),
    (d.highest_yield_job, d.HIGHEST_YIELD_SQL),
    (d.yield_by_region_and_crop_job, d.YIELD_BY_REGION_AND_CROP_SQL),
    (d.weather_label_counts_job, d.WEATHER_LABEL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    from tests.conftest import data_root
    tables = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


def test_catalog_tables(spark, mid_dir):
    from cropstar.star import STORED_TABLES
    for name in STORED_TABLES:
        spark.read.parquet(f"{mid_dir}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = d.top_crops_job(spark, "catalog:global_temp").collect()
    from_files = d.top_crops_job(spark, mid_dir).collect()
    assert from_catalog == from_files
