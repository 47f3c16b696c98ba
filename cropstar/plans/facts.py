"""Row-level questions on the stored star: names resolved, weather filter,
key violations, name collisions and table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.functions.text import binary, name_key, names_equal
from cropstar.operators.grouping import small_key_set
from cropstar.star import (DIMENSIONS, FACT_COLUMNS, FACT_TABLE, FOREIGN_KEYS,
                           Star)


def denormalize(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with the three keys replaced by the stored names (inner joins).

    The planner broadcasts dimensions while they are small; the fact side is
    then not shuffled, whatever its skew.
    """
    out = facts
    for dim in DIMENSIONS:
        out = out.join(dims[dim.label].select(dim.key, dim.name), dim.key)
    measures = [c for c in FACT_COLUMNS if c not in ("id",) + tuple(d.key for d in DIMENSIONS)]
    return out.select("id", *[d.name for d in DIMENSIONS], *measures)


def observations_by_weather(facts: DataFrame, label: str = "Rainy") -> DataFrame:
    """Facts whose weather equals ``label`` ignoring case and accents.

    The label's stored spellings are looked up first, reading that column
    alone; the rows are then selected by exact values, which lets the scan
    skip what holds none of them.
    """
    equal = names_equal("weather_condition", label)
    spellings = small_key_set(facts.where(equal), "weather_condition")
    return facts.where(equal if spellings is None else F.col("weather_condition").isin(spellings))


def foreign_key_violations(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``(id, column_name, value)`` for every non-null key with no parent row.

    One scan of the facts: each key is checked against its parent key set,
    a literal IN list when small, otherwise a join,
    and the failing keys of a row are unpacked into one output row each.
    """
    checked = facts.select("id", *[c for c, _ in FOREIGN_KEYS])
    missing = {}
    for column, dim in FOREIGN_KEYS:
        literal = small_key_set(dims[dim.label], dim.key)
        if literal is not None:
            missing[column] = ~F.col(column).isin(literal) if literal else F.lit(True)
            continue
        parents = (dims[dim.label].select(F.col(dim.key).alias(column)).distinct()
                   .withColumn(f"_has_{column}", F.lit(True)))
        checked = checked.join(parents, column, "left")
        missing[column] = F.col(f"_has_{column}").isNull()
    violations = F.filter(
        F.array(*[F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"),
                           (F.col(column).isNotNull() & missing[column]).alias("_bad"))
                  for column, _ in FOREIGN_KEYS]),
        lambda v: v["_bad"])
    return (checked.select("id", violations.alias("_v")).where(F.size("_v") > 0)
            .select("id", F.inline("_v"))
            .select("id", "column_name", "value"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)``, one row per table, 0 when empty."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def name_collisions(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension names that collide ignoring case and accents.

    One row per group of two or more rows: the binary-smallest name as
    label, the ids ascending and the distinct names in binary order.
    """
    parts = []
    for dim in DIMENSIONS:
        table = dims[dim.label].where(F.col(dim.name).isNotNull())
        parts.append(
            table.groupBy(name_key(dim.name).alias("_group"))
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.min(binary(dim.name)).alias("label"),
                 F.sort_array(F.collect_list(dim.key)).alias("ids"),
                 F.sort_array(F.collect_set(binary(dim.name))).alias("names"))
            .where(F.col("_rows") > 1)
            .select(F.lit(dim.label).alias("dimension"), "label", "ids", "names"))
    return reduce(DataFrame.unionByName, parts)


def _dims(star: Star) -> dict[str, DataFrame]:
    return {d.label: star.dimension(d) for d in DIMENSIONS}


def denormalize_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return denormalize(star.facts, _dims(star))


def observations_by_weather_job(spark: SparkSession, tables_dir: str, label: str = "Rainy") -> DataFrame:
    return observations_by_weather(Star(spark, tables_dir).facts, label)


def foreign_key_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return foreign_key_violations(star.facts, _dims(star))


def table_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    tables = {d.label: star.dimension(d) for d in DIMENSIONS}
    tables[FACT_TABLE] = star.facts
    return table_row_counts(tables)


def dimension_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_collisions(_dims(Star(spark, tables_dir)))


DENORMALIZE_FACTS_SQL = """
SELECT f.id, r.region_name, c.crop_name, s.soil_type, f.rainfall, f.temperature,
       f.fertilizer_used, f.irrigation_used, f.weather_condition, f.days_to_harvest, f.yield
FROM farm_data f
JOIN regions r ON f.region_id = r.region_id
JOIN crops c ON f.crop_id = c.crop_id
JOIN soils s ON f.soil_id = s.soil_id
"""

OBSERVATIONS_BY_WEATHER_SQL = """
SELECT * FROM farm_data WHERE strip_accents(lower(weather_condition)) = 'rainy'
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT id, 'region_id' AS column_name, region_id AS value FROM farm_data
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
UNION ALL
SELECT id, 'crop_id', crop_id FROM farm_data
WHERE crop_id IS NOT NULL AND crop_id NOT IN (SELECT crop_id FROM crops WHERE crop_id IS NOT NULL)
UNION ALL
SELECT id, 'soil_id', soil_id FROM farm_data
WHERE soil_id IS NOT NULL AND soil_id NOT IN (SELECT soil_id FROM soils WHERE soil_id IS NOT NULL)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'region' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM regions
UNION ALL SELECT 'crop', CAST(count(*) AS BIGINT) FROM crops
UNION ALL SELECT 'soil', CAST(count(*) AS BIGINT) FROM soils
UNION ALL SELECT 'farm_data', CAST(count(*) AS BIGINT) FROM farm_data
"""

DIMENSION_NAME_COLLISIONS_SQL = """
WITH d AS (
  SELECT 'region' AS dimension, region_id AS id, region_name AS name FROM regions
  UNION ALL SELECT 'crop', crop_id, crop_name FROM crops
  UNION ALL SELECT 'soil', soil_id, soil_type FROM soils)
SELECT dimension, min(name) AS label, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT name)) AS names
FROM d WHERE name IS NOT NULL
GROUP BY dimension, strip_accents(lower(name))
HAVING count(*) > 1
"""
