import pytest
from pyspark.sql import functions as F

from cropstar.functions.text import strict_double, strict_int, text_flag
from cropstar.operators import load as ld
from cropstar.operators.changes import compare_versions
from cropstar.plans import loading as lj
from cropstar.sources.tables import read_version
from cropstar.star import save_star
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (lj.convert_fact_fields_job, lj.CONVERT_FACT_FIELDS_SQL),
    (lj.validate_fact_files_job, lj.VALIDATE_FACT_FILES_SQL),
    (lj.duplicate_batch_ids_job, lj.DUPLICATE_BATCH_IDS_SQL),
    (lj.load_dimensions_job, lj.LOAD_DIMENSIONS_SQL),
    (lj.load_star_job, lj.LOAD_STAR_SQL),
    (lj.fact_load_rejects_job, lj.FACT_LOAD_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    tables = f"{data_root()}/{scale}"
    if job in DIMENSION_LOADS and _has_bad_dimension_id(tables):
        with pytest.raises(ld.LoadError):
            job(spark, tables)
        return
    assert_same_rows(job(spark, tables), tables, sql)


DIMENSION_LOADS = {lj.load_dimensions_job, lj.load_star_job, lj.fact_load_rejects_job}


def _has_bad_dimension_id(tables):
    checks = " UNION ALL ".join(
        f"SELECT count(*) FROM {t} WHERE NOT coalesce(regexp_full_match("
        f"regexp_replace({k}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+'), false)"
        for t, k in [("region_table", "region_id"), ("crop_table", "crop_id"), ("soil_table", "soil_id")])
    _, rows = duckdb_rows(tables, checks)
    return sum(r[0] for r in rows) > 0


def test_conversions(spark):
    rows = [("True",), ("TRUE",), ("\ttrue ",), ("False",), ("1",), ("yes",), ("t",), ("",), (None,),
            (" 7 ",), ("1.0",), ("abc",), ("nan",), ("inf",), ("12,5",), ("-3e2",), ("+8",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select("v", text_flag("v").alias("flag"), strict_int("v").alias("i"),
                    strict_double("v").alias("d")).collect()
    by = {r.v: r for r in got}
    assert [by[v].flag for v in ["True", "TRUE", "\ttrue "]] == [1, 1, 1]
    assert all(by[v].flag == 0 for v in ["False", "1", "yes", "t", ""]) and got[8].flag == 0
    assert by[" 7 "].i == 7 and by["+8"].i == 8
    assert by["1.0"].i is None and by["abc"].i is None and by[""].i is None
    assert by["nan"].d is None and by["inf"].d is None and by["12,5"].d is None
    assert by["-3e2"].d == -300.0 and by["1.0"].d == 1.0


def test_rerun_adds_nothing(spark, mid_dir):
    first = lj.load_star(spark, mid_dir)
    before = read_version(spark, first.fact_version).count()
    assert first.row_counts["farm_data"] == before
    second = lj.load_star(spark, first.star)
    assert second.row_counts == first.row_counts
    assert second.fact_version == first.fact_version
    assert read_version(spark, second.added_path).count() == 0


def test_load_writes_only_added_rows(spark, mid_dir):
    stored = spark.read.parquet(f"{mid_dir}/farm_data.parquet")
    load = lj.load_star(spark, mid_dir)
    added = read_version(spark, load.added_path)
    assert 0 < added.count() == load.row_counts["farm_data"] - stored.count()
    files = read_version(spark, load.fact_version, "_f").select("_f").distinct()
    assert set(stored.inputFiles()) <= {r[0].replace("file:/", "file:///") for r in files.collect()}


def test_csv_files_load_by_header_name(spark, small_dir, scratch_dir):
    # Made-up drops; the fact file names its columns in reverse order.
    header = ["id", "region_id", "crop_id", "soil_id", "Rainfall_mm", "Temperature_Celsius", "Fertilizer_Used",
              "Irrigation_Used", "Weather_Condition", "Days_to_Harvest", "Yield_tons_per_hectare"]
    lines = [["900000001", "1", "1", "1", "5.5", "20", "True", "no", '"Rainy, cold"', "90", "2.5"],
             ["900000001", "1", "1", "1", "1", "1", "True", "no", "", "1", "1"],
             ["900000002", "77", "1", "1", "1", "1", "True", "no", "", "1", "1"]]
    files = {"region_table.csv": "region_id,Region\n1,Elsewhere\n77,New\n", "crop_table.csv": "Crop,crop_id\n",
             "soil_table.csv": "soil_id,Soil_Type\n", "farm_data_table_1.csv": "".join(
                 ",".join(reversed(line)) + "\n" for line in [header, *lines])}
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(text)
    load = lj.load_star_from_csv_files(spark, small_dir, scratch_dir)
    added = [tuple(r) for r in read_version(spark, load.added_path).orderBy("line_no").collect()]
    assert added == [("farm_data_table_1.csv", 1, 900000001, 1, 1, 1, 5.5, 20.0, 1, 0, "Rainy, cold", 90, 2.5),
                     ("farm_data_table_1.csv", 3, 900000002, 77, 1, 1, 1.0, 1.0, 1, 0, None, 1, 1.0)]
    again = lj.load_star_from_csv_files(spark, load.star, scratch_dir)
    assert again.fact_version == load.fact_version and again.row_counts == load.row_counts
    with open(f"{scratch_dir}/farm_data_table_2.csv", "w") as f:
        f.write("id,region_id\n1,1\n")
    with pytest.raises(ValueError, match="lacks"):
        lj.load_star_from_csv_files(spark, small_dir, scratch_dir)


def test_correction_of_few_ids_rewrites_only_their_files(spark, mid_dir, scratch_dir):
    facts = spark.read.parquet(f"{mid_dir}/farm_data.parquet")
    table = f"{scratch_dir}/facts"
    facts.repartitionByRange(8, "id").write.parquet(table)
    line = facts.orderBy("id").limit(1).select(
        F.lit("f.csv").alias("file_name"), F.lit(1).alias("line_no"), F.col("id").cast("string"),
        *[F.lit("1").alias(c) for c in ("region_id", "crop_id", "soil_id", "Rainfall_mm", "Temperature_Celsius",
                                        "Fertilizer_Used", "Irrigation_Used", "Weather_Condition",
                                        "Days_to_Harvest", "Yield_tons_per_hectare")])
    line.write.parquet(f"{scratch_dir}/drop")
    star = save_star(spark, mid_dir, {"farm_data": table, "farm_data_table": f"{scratch_dir}/drop"})
    result = lj.upsert_fact_files(spark, star)
    assert (result.rows_added, result.rows_changed) == (0, 1)
    names = [{r[0] for r in read_version(spark, v, "_f").select("_f").distinct().collect()}
             for v in (table, result.fact_version)]
    assert len(names[0] & names[1]) == 7
    again = lj.upsert_fact_files(spark, save_star(spark, star, {"farm_data": result.fact_version}))
    assert again.fact_version == result.fact_version


def test_bad_dimension_id_fails_before_writing(spark, scratch_dir):
    drop = spark.createDataFrame([(1, "North", "2"), (2, "Nowhere", "x1")],
                                 "line_no int, Region string, region_id string")
    ok = spark.createDataFrame([(1, "Wheat", "1")], "line_no int, Crop string, crop_id string")
    soil = spark.createDataFrame([(1, "Loam", "1")], "line_no int, Soil_Type string, soil_id string")
    with pytest.raises(ld.LoadError):
        ld.check_dimension_drops({"region": drop, "crop": ok, "soil": soil})


def test_insert_ignore_first_line_wins(spark):
    stored = spark.createDataFrame([(1, "a")], "region_id int, region_name string")
    drop = spark.createDataFrame([(1, "b", "1"), (2, "c", "2"), (3, "d", " 2 ")],
                                 "line_no int, Region string, region_id string")
    from cropstar.star import REGION
    merged = ld.merge_dimension(stored, drop, REGION).orderBy("region_id").collect()
    assert [(r.region_id, r.region_name) for r in merged] == [(1, "a"), (2, "c")]


def test_insert_ignore_generic(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b", 1), (2, "c", 3), (2, "d", 2), (None, "e", 0)],
                                  "k int, v string, pos int")
    got = sorted(tuple(r) for r in ld.insert_ignore(target, batch, "k", "pos").collect())
    assert got == [(1, "a"), (2, "d")]


def test_split_by_parents(spark):
    facts = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id int, region_id int")
    parents = spark.createDataFrame([(1,)], "region_id int")
    ok, bad = ld.split_by_parents(facts, {"region_id": parents})
    assert sorted(r.id for r in ok.collect()) == [1, 3]
    assert [r.id for r in bad.collect()] == [2]


def test_files_are_withdrawn_one_after_another(spark, small_dir):
    applied = lj.upsert_fact_files(spark, small_dir)
    lines = read_version(spark, applied.lines_path)
    names = sorted(r.file_name for r in lines.where("reason is null").select("file_name").distinct().collect())
    correction = applied
    for name in names:
        correction = lj.withdraw_fact_file(spark, correction, name).correction
    stored = spark.read.parquet(f"{small_dir}/farm_data.parquet")
    left = read_version(spark, correction.fact_version)
    assert left.count() == stored.count() and left.exceptAll(stored).isEmpty()
    again = lj.withdraw_fact_file(spark, correction, names[0])
    assert (again.correction, again.rows_restored, again.rows_removed) == (correction, 0, 0)


def test_swapped_versions_swap_added_and_removed(spark, scratch_dir):
    # Made-up versions with nulls, NaN and text that differs only by a space.
    schema = "id long, a string, b double"
    old = [(1, "x", 1.0), (2, None, float("nan")), (3, "y", None), (4, "gone", 0.0)]
    new = [(1, "x ", 2.0), (2, None, float("nan")), (3, "y", 0.0), (5, "come", 0.0)]
    for name, rows in (("old", old), ("new", new)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}")
    found = {r.id: (r.change, r.changed_columns) for r in compare_versions(
        spark, f"{scratch_dir}/old", f"{scratch_dir}/new", "id").collect()}
    assert found == {1: ("changed", ["a", "b"]), 3: ("changed", ["b"]), 4: ("removed", []), 5: ("added", [])}
    turned = {r.id: r.change for r in compare_versions(
        spark, f"{scratch_dir}/new", f"{scratch_dir}/old", "id").collect()}
    assert turned == {1: "changed", 3: "changed", 4: "added", 5: "removed"}
    assert compare_versions(spark, f"{scratch_dir}/old", f"{scratch_dir}/old", "id").isEmpty()
