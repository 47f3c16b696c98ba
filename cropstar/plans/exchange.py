"""Exporting and querying the stored star: CSV export, JSON lines,
caller-supplied SQL with bound values, and raw CSV scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.plans.loading import DECIDED_LINES_SQL, FACT_DROP_TABLE, load_star
from cropstar.session import new_work_dir
from cropstar.sources.csv import read_csv, read_csv_by_header
from cropstar.sources.exports import read_export, replace_export
from cropstar.star import (DIMENSIONS, FACT_COLUMNS, FACT_CSV_COLUMNS, FACT_SCHEMA, FACT_TABLE, FLAGS,
                           WIDE_MEASURES, Star)


def export_facts_csv(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Export ``farm_data`` in place of the earlier export ``name`` and read it back typed."""
    replace_export(spark, name, {FACT_TABLE: Star(spark, tables_dir).facts.select(*FACT_COLUMNS)})
    return read_export(spark, name, FACT_TABLE, FACT_SCHEMA)


def csv_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_facts_csv(spark, tables_dir, new_work_dir(spark, "exports/farm_data_csv"))


def _flag_text(column: str) -> Column:
    flag = F.col(column)
    return F.when(flag == 1, "True").when(flag == 0, "False").otherwise(flag.cast("string"))


def export_star(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Export a star's four tables in the form of CSV drops, in place of the earlier export ``name``."""
    star = Star(spark, tables_dir)
    tables = {d.drop_table: star.dimension(d).select(F.col(d.name).alias(d.drop_name), d.key) for d in DIMENSIONS}
    headers = {stored: wide for wide, stored in WIDE_MEASURES.items()}
    tables[FACT_DROP_TABLE] = star.facts.select(*[
        (_flag_text(c) if c in FLAGS else F.col(c)).alias(headers.get(c, c)) for c in FACT_COLUMNS])
    return replace_export(spark, name, tables)


def read_star_export(spark: SparkSession, name: str) -> DataFrame:
    """The facts of an exported star with the names its dimensions give their keys."""
    types = {stored: "string" if stored in FLAGS else FACT_SCHEMA[stored].dataType.simpleString()
             for stored in FACT_COLUMNS}
    headers = {stored: wide for wide, stored in WIDE_MEASURES.items()}
    facts = read_export(spark, name, FACT_DROP_TABLE,
                        ", ".join(f"`{headers.get(c, c)}` {t}" for c, t in types.items()))
    for d in DIMENSIONS:
        names = read_export(spark, name, d.drop_table, f"{d.drop_name} string, {d.key} int")
        facts = facts.join(names, d.key, "left")
    return facts.select("id", *[d.drop_name for d in DIMENSIONS], *WIDE_MEASURES)


def replace_star_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored star, load the drops and export the result in its place.

    Returns the facts that readers then find under the export's name.
    """
    name = new_work_dir(spark, "exports/star")
    export_star(spark, tables_dir, name)
    export_star(spark, load_star(spark, tables_dir).star, name)
    return read_star_export(spark, name)


def rows_as_json(df: DataFrame, key: str) -> DataFrame:
    """``(key, json)``: each row as one JSON object, null fields kept."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("json"))


def rows_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``farm_data`` as JSON lines and return ``(id, json)`` read back from them."""
    target = new_work_dir(spark, "exports/farm_data_json")
    facts = Star(spark, tables_dir).facts
    rows_as_json(facts, "id").select("json").write.mode("errorifexists").text(target)
    lines = spark.read.text(target)
    return lines.select(F.get_json_object("value", "$.id").cast("long").alias("id"),
                        F.col("value").alias("json"))


def register_star_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the stored tables as temporary views under their names."""
    star = Star(spark, tables_dir)
    names = [FACT_TABLE, *[d.table for d in DIMENSIONS]]
    for name in names:
        star.table(name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, tables_dir: str, text: str, args: list | None = None) -> DataFrame:
    """Run caller SQL with positional ``?`` markers bound to ``args``.

    Values are bound as literals by the parser, never spliced into text.
    """
    register_star_views(spark, tables_dir)
    return spark.sql(text, args=list(args or []))


# A parameterized dashboard question: observations per region for facts
# harvested in under ? days with the fertilizer flag equal to ?.
SAMPLE_QUERY = """
SELECT r.region_name, COUNT(*) AS n, AVG(f.yield) AS avg_yield
FROM farm_data f JOIN regions r ON f.region_id = r.region_id
WHERE f.days_to_harvest < ? AND f.fertilizer_used = ?
GROUP BY r.region_name
"""
SAMPLE_ARGS = [100, 1]


def sql_with_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sql(spark, tables_dir, SAMPLE_QUERY, SAMPLE_ARGS)


def scan_raw_observations(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a raw observation CSV with inferred types; ``line_no`` as BIGINT.

    Inference reads the data once more; pass the schema on hot paths.
    """
    df = read_csv(spark, path, infer=True, multi_line=multi_line)
    return df.withColumn("line_no", F.col("line_no").cast("long")) if "line_no" in df.columns else df


def scan_fact_drops(spark: SparkSession, path: str) -> DataFrame:
    """Read fact CSV drops as text, each field bound by its file's header."""
    return read_csv_by_header(spark, path, FACT_CSV_COLUMNS)


ROWS_TO_JSON_SQL = """
SELECT id, to_json(struct_pack(id, region_id, crop_id, soil_id, rainfall, temperature,
       fertilizer_used, irrigation_used, weather_condition, days_to_harvest, yield)) AS json
FROM farm_data
"""

CSV_SINK_SQL = """
SELECT id, region_id, crop_id, soil_id, rainfall, temperature, fertilizer_used, irrigation_used,
       CASE WHEN weather_condition = '' THEN NULL ELSE weather_condition END AS weather_condition,
       days_to_harvest, yield
FROM farm_data
"""

SQL_WITH_PARAMS_SQL = """
SELECT r.region_name, COUNT(*) AS n, AVG(f.yield) AS avg_yield
FROM farm_data f JOIN regions r ON f.region_id = r.region_id
WHERE f.days_to_harvest < 100 AND f.fertilizer_used = 1
GROUP BY r.region_name
"""

REPLACE_STAR_EXPORT_SQL = f"""
{DECIDED_LINES_SQL},
facts AS (
  SELECT {", ".join(FACT_COLUMNS)} FROM farm_data
  UNION ALL
  SELECT {", ".join(FACT_COLUMNS)} FROM decided WHERE added)
SELECT f.id, nullif(r.name, '') AS Region, nullif(c.name, '') AS Crop, nullif(s.name, '') AS Soil_Type,
  rainfall AS Rainfall_mm, temperature AS Temperature_Celsius,
  CASE fertilizer_used WHEN 1 THEN 'True' WHEN 0 THEN 'False' ELSE CAST(fertilizer_used AS VARCHAR) END
    AS Fertilizer_Used,
  CASE irrigation_used WHEN 1 THEN 'True' WHEN 0 THEN 'False' ELSE CAST(irrigation_used AS VARCHAR) END
    AS Irrigation_Used,
  nullif(weather_condition, '') AS Weather_Condition, days_to_harvest AS Days_to_Harvest,
  yield AS Yield_tons_per_hectare
FROM facts f
LEFT JOIN dims r ON r.dimension = 'region' AND r.id = region_id
LEFT JOIN dims c ON c.dimension = 'crop' AND c.id = crop_id
LEFT JOIN dims s ON s.dimension = 'soil' AND s.id = soil_id
"""
