import pytest

from cropstar.operators import records as r
from cropstar.plans import feed as fj
from cropstar.sources.tables import read_version
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (fj.parse_json_records_job, fj.PARSE_JSON_RECORDS_SQL),
    (fj.feed_rejects_job, fj.FEED_REJECTS_SQL),
    (fj.append_records_job, fj.APPEND_RECORDS_SQL),
    (fj.remove_redelivered_records_job, fj.REMOVE_REDELIVERED_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    tables = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


def test_record_statuses(spark):
    # Made-up feed records, some deliberately malformed, for the test.
    full = ('"region_id": 1, "crop_id": 2, "soil_id": 3, "rainfall": {rain}, "temperature": 20, '
            '"fertilizer_used": {flag}, "irrigation_used": "1", "weather_condition": {weather}, '
            '"days_to_harvest": {days}, "yield": 2.5')
    rows = {
        "ok": "{" + full.format(rain='"412.8"', flag="true", weather='"R\\u00e1iny"', days="90") + "}",
        "ok_null": "{" + full.format(rain="null", flag="0", weather="null", days='" 7 "') + "}",
        "flag_text": "{" + full.format(rain="1", flag='"True"', weather='"x"', days="90") + "}",
        "float_days": "{" + full.format(rain="1", flag="0", weather='"x"', days="90.0") + "}",
        "number_weather": "{" + full.format(rain="1", flag="0", weather="5", days="9") + "}",
        "nan_rain": "{" + full.format(rain='"nan"', flag="0", weather='"x"', days="9") + "}",
        "extra_brace": "{" + full.format(rain="1", flag="0", weather='"x"', days="9") + "}}",
        "brace_in_text": " {" + full.format(rain="1", flag="0", weather='"a}{"', days="9") + ', "note": "\\"}"} ',
        "missing": '{"crop_id": 2}',
        "empty_object": "{}",
        "array": "[]",
        "null": "null",
        "blank": "",
    }
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(rows.values())],
                               "file_name string, line_no int, value string")
    got = {row.line_no: row for row in r.classify(df).collect()}
    status = {name: got[i].status for i, name in enumerate(rows)}
    assert status == {
        "ok": "ok", "ok_null": "ok", "flag_text": "bad_value", "float_days": "bad_value",
        "number_weather": "bad_value", "nan_rain": "bad_value", "extra_brace": "not_object",
        "brace_in_text": "ok", "missing": "missing_key", "empty_object": "missing_key",
        "array": "not_object", "null": "not_object", "blank": "not_object"}
    ok = got[0]
    assert (ok.rainfall, ok.fertilizer_used, ok.irrigation_used, ok.weather_condition) == (412.8, 1, 1, "Ráiny")
    assert got[1].days_to_harvest == 7 and got[1].rainfall is None


def test_redelivered_records_leave_the_facts_once(spark, mid_dir):
    appended = fj.append_records(spark, mid_dir)
    records, feed = (read_version(spark, appended["appended"]), spark.read.parquet(f"{mid_dir}/farm_records.parquet"))
    once = fj.remove_redelivered_records(spark, feed, records, appended["farm_data"])
    removed = read_version(spark, once["removed"]).select("id")
    before, after = (read_version(spark, v) for v in (appended["farm_data"], once["farm_data"]))
    assert removed.count() > 0 and before.exceptAll(after).select("id").exceptAll(removed).isEmpty()
    assert after.count() == before.count() - removed.count()
    assert fj.remove_redelivered_records(spark, feed, records, once["farm_data"])["farm_data"] == once["farm_data"]
