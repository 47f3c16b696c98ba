"""Preparing the star from the raw wide observation table.

``crop_yield`` holds one row per line of the raw CSV, with ``line_no``
giving input order.  These jobs number its rows, list its category keys,
normalize it into dimensions and a fact, draw the exact sample, and run
sample -> normalize -> load into an empty star in one application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.functions.text import strict_double, strict_int, text_flag
from cropstar.operators.ids import dense_ids
from cropstar.operators.normalize import NormalizedStar, dimension_keys, normalize
from cropstar.operators.sampling import sample_exact
from cropstar.session import new_work_dir
from cropstar.sources.csv import read_csv_by_header, write_csv
from cropstar.sources.tables import (read_version, write_counted_version, write_report,
                                     write_version)
from cropstar.star import (FACT_SCHEMA, FACT_TABLE, FLAGS, WIDE_CATEGORIES,
                           WIDE_MEASURES, Star)

RAW_TABLE = "crop_yield"
ORDER = "line_no"


def dense_row_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_no, id)``: a gapless id 1..N in line order."""
    raw = Star(spark, tables_dir).table(RAW_TABLE).select(ORDER)
    return dense_ids(raw, [ORDER]).select(F.col(ORDER).cast("long"), "id")


def dimension_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dimension, name, first_line, id)`` for Region, Crop and Soil_Type values."""
    return dimension_keys(Star(spark, tables_dir).table(RAW_TABLE), ORDER)


def normalize_star_job(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Normalize the raw table; export dimensions and fact as headed CSV.

    Returns the fact table (read back from its Parquet version, which the
    CSV export is written from).
    """
    star = normalize(Star(spark, tables_dir).table(RAW_TABLE), ORDER)
    target = export_dir or new_work_dir(spark, "exports/normalized_star")
    for label, dim_df in star.dimensions.items():
        write_csv(dim_df.orderBy(dim_df.columns[1]), f"{target}/{label}_table")
    fact_path = write_version(star.facts, "normalized_facts", sort_by=["id"])
    facts = read_version(spark, fact_path)
    write_csv(facts, f"{target}/farm_data_table")
    write_report(spark, "normalize_star", {"export": target, "facts": fact_path})
    return facts


def prepare_sample(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42) -> str:
    """Draw the sample and store it as a table version; returns its folder."""
    raw = Star(spark, tables_dir).table(RAW_TABLE)
    return write_version(sample_exact(raw, n, seed, ORDER), "sample", sort_by=["sample_pos"])


def prepare_sample_job(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42,
                       export_path: str | None = None) -> DataFrame:
    """Exact sample of ``n`` raw rows, also written as one headed CSV data set."""
    sample = read_version(spark, prepare_sample(spark, tables_dir, n, seed))
    target = export_path or new_work_dir(spark, "exports/sample")
    write_csv(sample.orderBy("sample_pos"), target)
    return sample


def write_star(spark: SparkSession, star: NormalizedStar, purpose: str) -> dict:
    """Write a normalized star as the four stored tables.

    A row whose measures are not all finite numbers goes to the ``rejects``
    table with its reason, and its id stays unused.  Returns the folders of
    the tables and rejects, and the tables' row counts.
    """
    values = {stored: text_flag(wide) if stored in FLAGS else F.col(wide) for wide, stored in WIDE_MEASURES.items()}
    facts = star.facts.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                                for f in FACT_SCHEMA.fields])
    measures = ["rainfall", "temperature", "days_to_harvest", "yield"]
    unusable = F.filter(F.array(*[F.when(~F.coalesce(F.abs(F.col(m).cast("double")) < float("inf"), F.lit(False)),
                                         F.lit(m)) for m in measures]), lambda m: m.isNotNull())
    rejects = write_version(facts.where(F.size(unusable) > 0).withColumn(
        "reason", F.concat(F.lit("no finite "), F.array_join(unusable, ", "))), f"{purpose}_rejects")
    facts = facts.where(F.size(unusable) == 0)
    paths, counts = {}, {}
    paths[FACT_TABLE], counts[FACT_TABLE] = write_counted_version(facts, FACT_TABLE, sort_by=["id"])
    for column, dim in WIDE_CATEGORIES.items():
        table = star.dimensions[dim.label].select(F.col(dim.key), F.col(column).alias(dim.name))
        paths[dim.table], counts[dim.label] = write_counted_version(table, dim.table, sort_by=[dim.key])
    report = {"tables": paths, "row_counts": counts, "rejects": rejects}
    write_report(spark, purpose, report)
    return report


def prepare_and_load_star(spark: SparkSession, tables_dir: str, n: int = 5000,
                          seed: int = 42) -> dict:
    """Sample, normalize in sample order and load into an empty star.

    An input smaller than the sample fails the job before anything is written.
    """
    sample = read_version(spark, prepare_sample(spark, tables_dir, n, seed))
    return write_star(spark, normalize(sample, "sample_pos", fact_id="sample_pos"), "prepare_and_load_star")


def build_star_from_csv(spark: SparkSession, csv_path: str) -> dict:
    """Turn raw observation CSV files into a loaded star.

    Rows are numbered by file name, then place in the file.  Each file is
    read by one task, so large inputs should arrive as many files.
    """
    numbers = {c: strict_int if c == "Days_to_Harvest" else strict_double
               for c, stored in WIDE_MEASURES.items() if stored not in (*FLAGS, "weather_condition")}
    raw = read_csv_by_header(spark, csv_path, [*WIDE_CATEGORIES, *WIDE_MEASURES], number="id")
    # Stored, as the dimensions, the facts and the rejects each read all rows.
    rows = read_version(spark, write_version(
        raw.withColumns({c: parse(c) for c, parse in numbers.items()}), "observations"))
    return write_star(spark, normalize(rows, "id", fact_id="id"), "build_star_from_csv")


def prepare_and_load_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole preparation; returns the loaded ``farm_data``."""
    return read_version(spark, prepare_and_load_star(spark, tables_dir)["tables"][FACT_TABLE])


# ---- the same jobs in DuckDB SQL, used to check the Spark plans --------------

DENSE_ROW_IDS_SQL = """
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS id FROM crop_yield
"""


def _keys_sql(source: str, order: str) -> str:
    parts = [f"""SELECT '{c}' AS dimension, {c} AS name, CAST(min({order}) AS BIGINT) AS first_line,
       CAST(row_number() OVER (ORDER BY min({order})) AS INTEGER) AS id
FROM {source} GROUP BY {c}""" for c in ("Region", "Crop", "Soil_Type")]
    return "\nUNION ALL\n".join(parts)


DIMENSION_KEYS_SQL = _keys_sql("crop_yield", "line_no")


def _normalized_sql(source: str, order: str, id_expr: str) -> str:
    return f"""
WITH keys AS ({_keys_sql(source, order)})
SELECT {id_expr} AS id, r.id AS region_id, c.id AS crop_id, s.id AS soil_id,
       w.Rainfall_mm, w.Temperature_Celsius, w.Fertilizer_Used, w.Irrigation_Used,
       w.Weather_Condition, w.Days_to_Harvest, w.Yield_tons_per_hectare
FROM {source} w
JOIN keys r ON r.dimension = 'Region' AND r.name IS NOT DISTINCT FROM w.Region
JOIN keys c ON c.dimension = 'Crop' AND c.name IS NOT DISTINCT FROM w.Crop
JOIN keys s ON s.dimension = 'Soil_Type' AND s.name IS NOT DISTINCT FROM w.Soil_Type"""


NORMALIZE_STAR_SQL = _normalized_sql(
    "crop_yield", "line_no", "CAST(row_number() OVER (ORDER BY w.line_no) AS BIGINT)")

PREPARE_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no) AS INTEGER)
         AS sample_pos, *
FROM crop_yield
QUALIFY sample_pos <= 5000
"""

_SAMPLE_VIEW = f"(SELECT * FROM ({PREPARE_SAMPLE_SQL}))"

_LOADED_SQL = """
SELECT id, region_id, crop_id, soil_id, Rainfall_mm AS rainfall, Temperature_Celsius AS temperature,
  CASE WHEN lower(regexp_replace(Fertilizer_Used, '^\\s+|\\s+$', '', 'g')) = 'true' THEN 1 ELSE 0 END
    AS fertilizer_used,
  CASE WHEN lower(regexp_replace(Irrigation_Used, '^\\s+|\\s+$', '', 'g')) = 'true' THEN 1 ELSE 0 END
    AS irrigation_used,
  Weather_Condition AS weather_condition, Days_to_Harvest AS days_to_harvest,
  Yield_tons_per_hectare AS yield
FROM normalized
WHERE isfinite(Rainfall_mm) AND isfinite(Temperature_Celsius) AND Days_to_Harvest IS NOT NULL
  AND isfinite(Yield_tons_per_hectare)
"""

PREPARE_AND_LOAD_STAR_SQL = f"""
WITH sample AS {_SAMPLE_VIEW},
normalized AS ({_normalized_sql("sample", "sample_pos", "CAST(w.sample_pos AS BIGINT)")})
{_LOADED_SQL}"""

BUILD_STAR_FROM_CSV_SQL = f"""
WITH lines AS (
  SELECT * REPLACE (nullif(Region, '') AS Region, nullif(Crop, '') AS Crop, nullif(Soil_Type, '') AS Soil_Type,
                    nullif(Weather_Condition, '') AS Weather_Condition)
  FROM crop_yield),
normalized AS ({_normalized_sql("lines", "line_no", "CAST(row_number() OVER (ORDER BY w.line_no) AS BIGINT)")})
{_LOADED_SQL}"""
