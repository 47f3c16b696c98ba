import hashlib
import os

import pytest
from pyspark.sql import functions as F

from cropstar.operators.ids import dense_ids
from cropstar.operators.sampling import SampleSizeError, sample_exact
from cropstar.plans import preparation as pr
from cropstar.sources.csv import read_csv, write_csv
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (pr.dense_row_ids_job, pr.DENSE_ROW_IDS_SQL),
    (pr.dimension_keys_job, pr.DIMENSION_KEYS_SQL),
    (pr.normalize_star_job, pr.NORMALIZE_STAR_SQL),
    (pr.prepare_sample_job, pr.PREPARE_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    tables = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepare_and_load_star(spark, scale):
    tables = f"{data_root()}/{scale}"
    report = pr.prepare_and_load_star(spark, tables)
    loaded = spark.read.parquet(report["tables"]["farm_data"])
    assert_same_rows(loaded, tables, pr.PREPARE_AND_LOAD_STAR_SQL)
    rejects = spark.read.parquet(report["rejects"])
    assert loaded.count() + rejects.count() == 5000 and rejects.where("reason IS NULL").isEmpty()


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    a = dense_ids(df.repartition(13), ["k"], partitions=9).collect()
    b = dense_ids(df.coalesce(1), ["k"], partitions=1).collect()
    assert sorted((r.k, r.id) for r in a) == sorted((r.k, r.id) for r in b)
    assert sorted(r.id for r in a) == list(range(1, 5001))
    ranked = sorted(a, key=lambda r: r.k)
    assert [r.id for r in ranked] == list(range(1, 5001))


def test_sample_is_exact_and_repeatable(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/crop_yield.parquet")
    a = sample_exact(raw.repartition(7), 300, 42, "line_no")
    b = sample_exact(raw.coalesce(1), 300, 42, "line_no")
    assert a.count() == 300
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    with pytest.raises(SampleSizeError):
        sample_exact(raw.limit(10), 11, 42, "line_no")


@pytest.mark.parametrize("n", [1, 10, 1000, 3000])
def test_sample_holds_the_smallest_draw_keys(spark, n):
    df = spark.range(1, 3001).withColumnRenamed("id", "line_no")
    expected = sorted(range(1, 3001), key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))[:n]
    got = sample_exact(df, n, 7, "line_no").collect()
    assert [r.line_no for r in sorted(got, key=lambda r: r.sample_pos)] == expected


def test_normalized_star_joins_back_to_input(spark, small_dir, scratch_dir):
    from cropstar.operators.normalize import normalize
    raw = spark.read.parquet(f"{small_dir}/crop_yield.parquet")
    star = normalize(raw.repartition(5), "line_no")
    back = star.facts
    for column, label, key in [("Region", "region", "region_id"), ("Crop", "crop", "crop_id"),
                               ("Soil_Type", "soil", "soil_id")]:
        back = back.join(star.dimensions[label], key).drop(key)
    cols = [c for c in raw.columns if c != "line_no"]
    assert back.select(cols).exceptAll(raw.select(cols)).count() == 0
    assert raw.select(cols).exceptAll(back.select(cols)).count() == 0


def test_sample_export_never_overwrites(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "sample")
    pr.prepare_sample_job(spark, small_dir, n=100, export_path=target)
    with pytest.raises(Exception):
        pr.prepare_sample_job(spark, small_dir, n=50, export_path=target)
    assert read_csv(spark, target).count() == 100


def test_prepare_and_load_star_success_path(spark, mid_dir, scratch_dir):
    # Rows with a null measure are left out so that the sample loads.
    raw = spark.read.parquet(f"{mid_dir}/crop_yield.parquet")
    raw.dropna(subset=["Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest",
                       "Yield_tons_per_hectare"]).write.parquet(f"{scratch_dir}/crop_yield.parquet")
    report = pr.prepare_and_load_star(spark, scratch_dir)
    assert report["row_counts"]["farm_data"] == 5000
    loaded = spark.read.parquet(report["tables"]["farm_data"])
    assert_same_rows(loaded, scratch_dir, pr.PREPARE_AND_LOAD_STAR_SQL)
    regions = spark.read.parquet(report["tables"]["regions"])
    assert regions.columns == ["region_id", "region_name"]
    assert report["row_counts"]["region"] == regions.count()


def test_first_seen_keys_keep_nulls_and_case(spark):
    from cropstar.operators.ids import first_seen_keys
    # Made-up category column in input order, with a repeat, a null and a case variant.
    df = spark.createDataFrame([(1, "West"), (2, "North"), (3, "West"), (4, None), (5, "west")],
                               "line_no long, Region string")
    keys = {r.value: r.id for r in first_seen_keys(df, "Region", "line_no").collect()}
    assert keys == {"West": 1, "North": 2, None: 3, "west": 4}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_star_built_from_csv_files(spark, scale, scratch_dir):
    tables = f"{data_root()}/{scale}"
    raw = spark.read.parquet(f"{tables}/crop_yield.parquet")
    write_csv(raw.repartitionByRange(3, "line_no").sortWithinPartitions("line_no").drop("line_no"),
              f"{scratch_dir}/raw")
    report = pr.build_star_from_csv(spark, f"{scratch_dir}/raw")
    loaded = spark.read.parquet(report["tables"]["farm_data"])
    assert_same_rows(loaded, tables, pr.BUILD_STAR_FROM_CSV_SQL)
    rejects = spark.read.parquet(report["rejects"])
    assert loaded.count() + rejects.count() == raw.count() and rejects.where("reason IS NULL").isEmpty()
