"""Batch jobs over the JSON record feed.

``farm_records`` holds one row per line of a feed file: ``file_name``,
``line_no``, ``arrived_at`` and the raw ``value``.  These jobs classify
the lines, list the rejects with their reason, and append the accepted
records to the fact table as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.operators import records as r
from cropstar.operators.changes import delete_keys
from cropstar.sources.tables import next_version, read_version, write_report, write_version
from cropstar.star import DIMENSIONS, FACT_TABLE, Star

FEED_TABLE = "farm_records"


def _dims(star: Star) -> dict[str, DataFrame]:
    return {d.label: star.dimension(d) for d in DIMENSIONS}


def parse_json_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and typed fields of every distinct feed line."""
    lines = r.distinct_lines(Star(spark, tables_dir).table(FEED_TABLE))
    return r.classify(lines).select(*r.PARSED_COLUMNS)


def feed_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feed line that cannot be appended, with its reason."""
    star = Star(spark, tables_dir)
    return r.rejected_lines(r.decide(star.table(FEED_TABLE), _dims(star)))


def append_records(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Append the accepted feed records; write them and the rejects.

    The written records join the stored facts in the next version of ``farm_data``.
    """
    star = Star(spark, tables_dir)
    decided_path = write_version(r.decide(star.table(FEED_TABLE), _dims(star)), "feed_decisions")
    decided = read_version(spark, decided_path)
    start = r.max_id(star.facts)
    appended_path = write_version(r.accepted_records(decided, start), "appended_records",
                                  sort_by=["id"])
    facts = next_version(spark, star.version(FACT_TABLE), FACT_TABLE, appended_path)
    rejects_path = write_version(r.rejected_lines(decided), "feed_rejects")
    paths = {"appended": appended_path, FACT_TABLE: facts, "rejects": rejects_path}
    write_report(spark, "append_records", {**paths, "first_id": start + 1})
    return paths


def append_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended records: line, new id and the ten typed fields."""
    return read_version(spark, append_records(spark, tables_dir)["appended"])


def remove_redelivered_records(spark: SparkSession, feed: DataFrame, appended: DataFrame,
                               fact_version: str) -> dict[str, str]:
    """Take the records that repeated deliveries of feed files added out of the facts.

    ``appended`` holds the records appended from ``feed`` with their ids.
    Returns the folder of the removed records and the next version of the facts;
    on a version without these records nothing changes.
    """
    line = ["file_name", "line_no"]
    firsts = appended.select(F.col("file_name").alias("first_file"), "line_no", F.col("id").alias("first_id"))
    path = write_version(appended.select(*line, "id").join(r.redelivered_files(feed), "file_name")
                         .join(firsts, ["first_file", "line_no"])
                         .select(*line, "id", "first_file", "first_id"), "redelivered_records")
    removed = read_version(spark, path)
    facts = delete_keys(spark, fact_version, FACT_TABLE, removed.select("id"), sort_by=["id"])
    files, records = removed.agg(F.count_distinct("file_name"), F.count(F.lit(1))).first()
    paths = {"removed": path, FACT_TABLE: facts}
    write_report(spark, "remove_redelivered_records", {**paths, "files": files, "records": records})
    return paths


def remove_redelivered_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed records, then remove those delivered twice; returns the removed ones."""
    appended = append_records(spark, tables_dir)
    paths = remove_redelivered_records(spark, Star(spark, tables_dir).table(FEED_TABLE),
                                       read_version(spark, appended["appended"]), appended[FACT_TABLE])
    return read_version(spark, paths["removed"])


# ---- the same jobs in DuckDB SQL, used to check the Spark plans --------------

_WS = "'^\\s+|\\s+$'"


def _int_fit(k: str, flag: bool = False) -> str:
    t = f"json_type(j, '$.{k}')"
    s = f"regexp_replace(json_extract_string(j, '$.{k}'), {_WS}, '', 'g')"
    bool_case = (f" WHEN {t} = 'BOOLEAN' THEN CASE WHEN json_extract_string(j, '$.{k}') = 'true'"
                 f" THEN 1 ELSE 0 END") if flag else ""
    return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.{k}') AS INTEGER)"
            f" WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER)"
            f"{bool_case} END")


def _dec_fit(k: str) -> str:
    t = f"json_type(j, '$.{k}')"
    s = f"regexp_replace(json_extract_string(j, '$.{k}'), {_WS}, '', 'g')"
    v = (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.{k}') AS DOUBLE)"
         f" WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, "
         f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END")
    return f"CASE WHEN isfinite({v}) THEN {v} END"


_FIELDS = [("region_id", _int_fit("region_id")), ("crop_id", _int_fit("crop_id")),
           ("soil_id", _int_fit("soil_id")), ("rainfall", _dec_fit("rainfall")),
           ("temperature", _dec_fit("temperature")),
           ("fertilizer_used", _int_fit("fertilizer_used", True)),
           ("irrigation_used", _int_fit("irrigation_used", True)),
           ("weather_condition", "CASE WHEN json_type(j, '$.weather_condition') = 'VARCHAR' "
                                 "THEN json_extract_string(j, '$.weather_condition') END"),
           ("days_to_harvest", _int_fit("days_to_harvest")), ("yield", _dec_fit("yield"))]

_PRESENT = " AND ".join(f"json_type(j, '$.{k}') IS NOT NULL" for k, _ in _FIELDS)
_FITS = " AND ".join(f"(json_type(j, '$.{k}') = 'NULL' OR {e} IS NOT NULL)" for k, e in _FIELDS)

_CLASSIFIED = f"""
lines AS (SELECT file_name, line_no, min(arrived_at) AS arrived_at, any_value(value) AS value
          FROM farm_records GROUP BY file_name, line_no),
objs AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
         FROM lines),
classified AS (
  SELECT file_name, line_no, arrived_at, value,
    CASE WHEN j IS NULL THEN 'not_object' WHEN NOT ({_PRESENT}) THEN 'missing_key'
         WHEN NOT ({_FITS}) THEN 'bad_value' ELSE 'ok' END AS status,
    {", ".join(f"{e} AS {k}" for k, e in _FIELDS)}
  FROM objs),
parsed AS (
  SELECT file_name, line_no, arrived_at, value, status,
    {", ".join(f"CASE WHEN status = 'ok' THEN {k} END AS {k}" for k, _ in _FIELDS)}
  FROM classified),
decided AS (
  SELECT *, CASE WHEN status <> 'ok' THEN status
    WHEN (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions))
      OR (crop_id IS NOT NULL AND crop_id NOT IN (SELECT crop_id FROM crops))
      OR (soil_id IS NOT NULL AND soil_id NOT IN (SELECT soil_id FROM soils)) THEN 'orphan' END AS reason
  FROM parsed)
"""

_RECORD_COLS = ", ".join(k for k, _ in _FIELDS)

PARSE_JSON_RECORDS_SQL = f"""
WITH {_CLASSIFIED}
SELECT file_name, line_no, status, {_RECORD_COLS} FROM parsed
"""

FEED_REJECTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT file_name, line_no, arrived_at, reason, value FROM decided WHERE reason IS NOT NULL
"""

APPEND_RECORDS_SQL = f"""
WITH {_CLASSIFIED}
SELECT file_name, line_no,
  CAST((SELECT coalesce(max(id), 0) FROM farm_data)
       + row_number() OVER (ORDER BY arrived_at, file_name, line_no) AS BIGINT) AS id,
  {_RECORD_COLS}
FROM decided WHERE reason IS NULL
"""

REMOVE_REDELIVERED_RECORDS_SQL = f"""
WITH appended AS ({APPEND_RECORDS_SQL}),
files AS (
  SELECT file_name, min(arrived_at) AS arrived_at, list(DISTINCT (line_no, value) ORDER BY (line_no, value)) AS content
  FROM farm_records GROUP BY file_name),
named AS (
  SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS first_file
  FROM files)
SELECT a.file_name, a.line_no, a.id, n.first_file, f.id AS first_id
FROM appended a JOIN named n ON n.file_name = a.file_name AND n.first_file <> n.file_name
JOIN appended f ON f.file_name = n.first_file AND f.line_no = a.line_no
"""
