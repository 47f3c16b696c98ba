import json

import pytest
from pyspark.sql import functions as F

from cropstar.plans import dashboard, exchange as ex, snapshot
from cropstar.sources.csv import read_csv, read_csv_by_header, write_csv
from cropstar.sources.exports import read_export, replace_export
from cropstar.star import FACT_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows, normalized


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_sink_round_trip(spark, scale):
    tables = f"{data_root()}/{scale}"
    assert_same_rows(ex.csv_sink_job(spark, tables), tables, ex.CSV_SINK_SQL)


def test_csv_keeps_text_exactly(spark, scratch_dir):
    # Made-up values chosen for their awkward characters.
    values = ["a,b", 'say "hi"', "\ttab ", " lead", "nb\xa0sp", "line\nbreak", "x" * 7000, "NA", None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, s string")
    write_csv(df, f"{scratch_dir}/t")
    back = dict(read_csv(spark, f"{scratch_dir}/t", schema="id int, s string").collect())
    assert [back[i] for i in range(len(values))] == values
    with pytest.raises(Exception):
        write_csv(df, f"{scratch_dir}/t")
    assert read_csv(spark, f"{scratch_dir}/t", schema="id int, s string").count() == len(values)


def test_readers_follow_the_newest_finished_export(spark, scratch_dir):
    name, schema = f"{scratch_dir}/export", "id int"
    with pytest.raises(FileNotFoundError):
        read_export(spark, name, "t", schema)
    replace_export(spark, name, {"t": spark.range(3)})
    replace_export(spark, name, {"t": spark.range(10, 14)})
    assert sorted(r.id for r in read_export(spark, name, "t", schema).collect()) == [10, 11, 12, 13]
    failing = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("int").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_export(spark, name, {"t": failing})
    assert read_export(spark, name, "t", schema).count() == 4


def test_second_star_export_takes_the_place_of_the_first(spark, mid_dir):
    assert_same_rows(ex.replace_star_export_job(spark, mid_dir), mid_dir, ex.REPLACE_STAR_EXPORT_SQL)


def test_star_export_of_odd_tables_reads_back(spark, odd_dir, scratch_dir):
    ex.export_star(spark, odd_dir, f"{scratch_dir}/star")
    # Without drops to load, the statement describes the stored star alone.
    stored = ex.REPLACE_STAR_EXPORT_SQL.replace("FROM decided WHERE added", "FROM decided WHERE false")
    assert_same_rows(ex.read_star_export(spark, f"{scratch_dir}/star"), odd_dir, stored)


def test_weather_label_is_pushed_to_the_scan(spark, small_dir):
    from cropstar.plans.facts import observations_by_weather_job
    from tests.test_plans import plan_text
    assert "PushedFilters: [In(weather_condition" in plan_text(observations_by_weather_job(spark, small_dir))


def test_csv_fields_bound_by_header_name(spark, scratch_dir):
    # Made-up drop files with columns in different orders.
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write('b,a\n"1, x",2\n3,"4\n5"\n')
    with open(f"{scratch_dir}/b.csv", "w") as f:
        f.write("a,b\n6,7\n")
    got = sorted(tuple(r) for r in read_csv_by_header(spark, scratch_dir, ["a", "b"]).collect())
    assert got == [("a.csv", 1, "2", "1, x"), ("a.csv", 2, "4\n5", "3"), ("b.csv", 1, "6", "7")]


def test_csv_by_header_takes_wide_files_and_any_name(spark, scratch_dir):
    # Made-up wide drop whose wanted columns come last.
    names = [f"c{i}" for i in range(40)]
    with open(f"{scratch_dir}/f+1 x.csv", "w") as f:
        f.write(",".join(names) + "\n" + ",".join(map(str, range(40))) + "\n")
    got = [tuple(r) for r in read_csv_by_header(spark, scratch_dir, ["c39", "c0"]).collect()]
    assert got == [("f+1 x.csv", 1, "39", "0")]
    with pytest.raises(ValueError, match="lacks"):
        read_csv_by_header(spark, scratch_dir, ["c39", "other"])


def test_csv_records_are_numbered_across_files_without_a_shuffle(spark, scratch_dir):
    from tests.test_plans import plan_text
    # Made-up drop files; the second one holds a header alone.
    for name, lines in {"b.csv": "a\n4\n5\n", "a2.csv": "a\n", "a.csv": "x,a\n0,1\n0,\"2\n2\"\n0,3\n"}.items():
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(lines)
    got = read_csv_by_header(spark, scratch_dir, ["a"], number="id")
    assert [tuple(r) for r in got.orderBy("id").select("id", "file_name", "line_no", "a").collect()] == [
        (1, "a.csv", 1, "1"), (2, "a.csv", 2, "2\n2"), (3, "a.csv", 3, "3"), (4, "b.csv", 1, "4"), (5, "b.csv", 2, "5")]
    assert "hashpartitioning" not in plan_text(got) and "rangepartitioning" not in plan_text(got)


def test_long_csv_exports_are_cut_into_files(spark, scratch_dir):
    target = write_csv(spark.range(450_000).coalesce(1), f"{scratch_dir}/t")
    back = read_csv(spark, target, schema="id long").select("id", F.col("_metadata.file_name").alias("file"))
    spans = back.groupBy("file").agg(F.min("id").alias("low"), F.count("id").alias("n")).orderBy("file").collect()
    assert [(r.low, r.n) for r in spans] == [(0, 200_000), (200_000, 200_000), (400_000, 50_000)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_to_json_parse_back(spark, scale):
    tables = f"{data_root()}/{scale}"
    got = {r.id: json.loads(r.json) for r in ex.rows_to_json_job(spark, tables).collect()}
    cols, rows = duckdb_rows(tables, "SELECT * FROM farm_data")
    assert len(got) == len(rows)
    for row in rows:
        obj = got[row[0]]
        assert list(obj) == cols
        assert tuple(obj[c] for c in cols) == tuple(row)


def test_sql_with_params(spark, mid_dir):
    assert_same_rows(ex.sql_with_params_job(spark, mid_dir), mid_dir, ex.SQL_WITH_PARAMS_SQL)
    other = ex.run_sql(spark, mid_dir, "SELECT count(*) AS n FROM farm_data WHERE id <= ?", [10])
    assert other.first().n == 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_matches_single_questions(spark, scale):
    tables = f"{data_root()}/{scale}"
    docs = {r.question: json.loads(r.document) for r in snapshot.dashboard_snapshot_job(spark, tables).collect()}
    assert set(docs) == set(snapshot.QUESTIONS)
    for name in snapshot.QUESTIONS:
        df = getattr(dashboard, f"{name}_job")(spark, tables)
        expected = [tuple(r) for r in df.collect()]
        got = [tuple(d[c] for c in df.columns) for d in docs[name]]
        assert normalized(got) == normalized(expected), name
