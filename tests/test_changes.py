import json

import pytest
from pyspark.sql import functions as F

from cropstar.operators.changes import (ChangeResult, change_rows, delete_where, files_with_keys,
                                        rows_in_files, update_where, write_change)
from cropstar.plans import changes as c
from cropstar.sources.tables import read_version
from cropstar.star import FACT_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (c.update_yield_by_id_job, c.UPDATE_YIELD_BY_ID_SQL),
    (c.delete_by_id_job, c.DELETE_BY_ID_SQL),
    (c.what_if_yield_increase_job, c.WHAT_IF_YIELD_INCREASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    tables = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


def _facts(spark):
    rows = [(1, 1, 1, 1, 500.0, 20.0, 1, 1, "Rainy", 99, 2.0),
            (2, 1, 2, 2, 600.0, 21.0, 1, 0, "Sunny", 100, 4.0),
            (7, 3, 6, 4, 200.0, 26.0, None, 1, None, None, None)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_update_counts_changed_rows_only(spark):
    df = _facts(spark)
    first = write_change(update_where(df, F.col("id") == 1, {"yield": F.lit(4.0)}), "t", False)
    assert first.rows_affected == 1
    again = spark.read.parquet(first.version)
    second = write_change(update_where(again, F.col("id") == 1, {"yield": F.lit(4.0)}), "t", False)
    assert second.rows_affected == 0
    null_yield = write_change(update_where(df, F.col("id") == 7, {"yield": F.lit(4.0)}), "t", False)
    assert null_yield.rows_affected == 1


def test_delete_keeps_rows_with_unknown_predicate(spark):
    df = _facts(spark)
    result = write_change(delete_where(df, F.col("days_to_harvest") < 100), "t", True)
    assert result.rows_affected == 1
    assert sorted(r.id for r in spark.read.parquet(result.version).collect()) == [2, 7]


def test_what_if_leaves_source_unchanged(spark, mid_dir):
    before = spark.read.parquet(f"{mid_dir}/farm_data.parquet").where("region_id = 1").count()
    preview = c.what_if_yield_increase_job(spark, mid_dir)
    assert preview.count() == before
    assert preview.where("old_yield IS NULL AND new_yield IS NOT NULL").count() == 0


def _files(spark, version):
    return {r[0] for r in read_version(spark, version, "_f").select("_f").distinct().collect()}


def test_only_files_with_matching_rows_are_rewritten(spark, mid_dir, scratch_dir):
    facts = spark.read.parquet(f"{mid_dir}/farm_data.parquet")
    table = f"{scratch_dir}/farm_data"
    facts.repartitionByRange(4, "id").sortWithinPartitions("id").write.parquet(table)
    pred = F.col("id") == 1

    def update(version):
        return change_rows(spark, version, "t", pred, lambda df: update_where(
            df, pred, {"yield": F.lit(4.0)}), False)

    def delete(version):
        return change_rows(spark, version, "t", pred, lambda df: delete_where(df, pred), True)

    first = update(table)
    assert first.rows_affected == 1 and len(_files(spark, table) & _files(spark, first.version)) == 3
    after = read_version(spark, first.version)
    assert after.count() == facts.count()
    assert after.where("id = 1").first()["yield"] == 4.0
    assert after.where("id <> 1").exceptAll(facts.where("id <> 1")).count() == 0
    again = update(first.version)
    assert again.rows_affected == 0 and again.version == first.version
    gone = delete(first.version)
    assert gone.rows_affected == 1
    assert read_version(spark, gone.version).count() == facts.count() - 1
    assert delete(gone.version) == ChangeResult(gone.version, 0)
    # Earlier versions stay readable.
    assert read_version(spark, table).count() == read_version(spark, first.version).count() == facts.count()


def test_partitioned_table_keeps_its_keys(spark, scratch_dir):
    path = f"{scratch_dir}/partitioned"
    rows = [(i, i % 3, 1.0) for i in range(30)]
    spark.createDataFrame(rows, "id long, soil_id int, yield double").write.partitionBy("soil_id").parquet(path)
    hit, other = F.col("id") == 4, F.col("id") == 5
    updated = change_rows(spark, path, "t", hit, lambda df: update_where(df, hit, {"yield": F.lit(2.0)}), False)
    deleted = change_rows(spark, updated.version, "t", other, lambda df: delete_where(df, other), True)
    got = sorted(tuple(r) for r in read_version(spark, deleted.version).select("id", "soil_id", "yield").collect())
    assert got == [(i, k, 2.0 if i == 4 else y) for i, k, y in rows if i != 5]


def test_catalog_tables_are_changed_too(spark, small_dir, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS farms LOCATION '{0}/db'".format(scratch_dir))
    spark.read.parquet(f"{small_dir}/farm_data.parquet").write.mode("overwrite") \
        .option("path", f"{scratch_dir}/facts").saveAsTable("farms.farm_data")
    before = spark.table("farms.farm_data")
    row_id = before.agg(F.min("id")).first()[0]
    updated = c.update_yield_by_id_job(spark, "catalog:farms", row_id, 77.0)
    assert updated.where("yield = 77").collect()[0].id == row_id and updated.count() == before.count()
    assert c.delete_by_id_job(spark, "catalog:farms", row_id).count() == before.count() - 1
    assert before.where("yield = 77").count() == 0


def test_files_with_keys(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    spark.range(1000).repartitionByRange(10, "id").write.parquet(table)
    keys = spark.createDataFrame([(5,), (6,), (995,), (5000,)], "id long")
    files = files_with_keys(spark, table, keys)
    assert len(files) == 2
    assert {r.id for r in rows_in_files(spark, table, files).collect()} >= {5, 6, 995}
    assert files_with_keys(spark, table, keys.limit(0)) == []
