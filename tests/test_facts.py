import pytest

from cropstar.plans import facts as f
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (f.denormalize_facts_job, f.DENORMALIZE_FACTS_SQL),
    (f.observations_by_weather_job, f.OBSERVATIONS_BY_WEATHER_SQL),
    (f.foreign_key_violations_job, f.FOREIGN_KEY_VIOLATIONS_SQL),
    (f.table_row_counts_job, f.TABLE_ROW_COUNTS_SQL),
    (f.dimension_name_collisions_job, f.DIMENSION_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    tables = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


def test_weather_label_case_does_not_matter(spark, mid_dir):
    lower = f.observations_by_weather_job(spark, mid_dir, "rainy").select("id")
    upper = f.observations_by_weather_job(spark, mid_dir, "RAINY").select("id")
    assert lower.exceptAll(upper).count() == 0 and upper.exceptAll(lower).count() == 0
    assert lower.count() > 0


def test_collisions_keep_white_space_apart(spark, mid_dir):
    rows = {(r.dimension, r.label): r for r in f.dimension_name_collisions_job(spark, mid_dir).collect()}
    assert ("region", "East ") not in rows
    assert all(len(r.ids) >= 2 for r in rows.values())
    _, expected = duckdb_rows(mid_dir, "SELECT count(*) FROM regions WHERE region_name = 'East '")
    assert expected[0][0] == 1
