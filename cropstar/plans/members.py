"""Jobs that change the members of the stored dimensions together with the facts.

``append_observations`` adds observations that carry names instead of keys
and creates the dimension rows they need; ``merge_duplicate_dimensions``
joins members stored twice under spellings of one name.  Neither writes
over its input: new versions go to fresh folders, named in a report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropstar.functions.text import name_key, text_flag
from cropstar.operators.changes import FILE, files_of, rows_in_files
from cropstar.operators.ids import dense_ids
from cropstar.sources.tables import (next_version, read_version, write_counted_version, write_report,
                                     write_version)
from cropstar.star import (DIMENSIONS, FACT_KEY, FACT_SCHEMA, FACT_TABLE, FLAGS, WIDE_CATEGORIES,
                           WIDE_MEASURES, Star)

def _highest(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def append_observations(spark: SparkSession, tables_dir: str, observations: DataFrame, order: str) -> dict:
    """Append every row of ``observations``, with ids in the order of the unique column ``order``.

    A name means the stored member with exactly that name (the smallest id
    of several); other names become new members.  A null name gives a null
    key.  Only new fact rows are written (``added``, with the ``order``
    column); ``tables`` names the next versions of all four tables.
    """
    star = Star(spark, tables_dir)
    report: dict = {"tables": {}}
    rows = dense_ids(observations, [order], FACT_KEY, start=_highest(star.facts, FACT_KEY))
    for column, dim in WIDE_CATEGORIES.items():
        members = star.dimension(dim).select(dim.key, dim.name)
        names = observations.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(dim.name)).agg(
            F.min(order).alias("_first"))
        new = dense_ids(names.join(members.select(dim.name), dim.name, "left_anti"), ["_first"], dim.key,
                        start=_highest(members, dim.key))
        path = write_version(members.unionByName(new.select(F.col(dim.key).cast("int"), dim.name)), dim.table,
                             sort_by=[dim.key])
        report["tables"][dim.table] = path
        keys = read_version(spark, path).groupBy(F.col(dim.name).alias(column)).agg(F.min(dim.key).alias(dim.key))
        rows = rows.join(keys, column, "left")
    values = {stored: text_flag(wide) if stored in FLAGS else F.col(wide) for wide, stored in WIDE_MEASURES.items()}
    added = rows.select(F.col(order), *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                                        for f in FACT_SCHEMA.fields])
    report["added"], report["rows_appended"] = write_counted_version(added, FACT_TABLE, sort_by=[FACT_KEY])
    report["tables"][FACT_TABLE] = next_version(spark, star.version(FACT_TABLE), FACT_TABLE, report["added"])
    write_report(spark, "append_observations", report)
    return report


def merge_duplicate_dimensions(spark: SparkSession, tables_dir: str) -> dict:
    """Keep one member of those whose names differ only by case or accents.

    The smallest id stays with its name, and facts of the others get its id;
    only files that hold such facts are written anew.
    """
    star = Star(spark, tables_dir)
    versions, moves, rekeyed = {}, {}, {}
    for dim in DIMENSIONS:
        members = star.dimension(dim).select(dim.key, dim.name)
        groups = members.where(F.col(dim.name).isNotNull()).groupBy(name_key(dim.name).alias("_group")).agg(
            F.min(dim.key).alias("_stays"))
        moved = read_version(spark, write_version(
            members.join(groups, name_key(dim.name) == F.col("_group")).where(F.col(dim.key) != F.col("_stays"))
            .select(dim.key, F.col("_stays").alias(f"_{dim.key}")).distinct(), f"merged_{dim.table}"))
        versions[dim.table] = write_version(members.join(moved, dim.key, "left_anti"), dim.table, sort_by=[dim.key])
        moves[dim.key] = moved
        rekeyed[dim.label] = F.count(f"_{dim.key}").alias(dim.label)

    def with_moves(facts: DataFrame) -> DataFrame:
        return reduce(lambda df, key: df.join(moves[key], key, "left"), moves, facts)

    facts = star.version(FACT_TABLE)
    moves_any = reduce(Column.__or__, [F.col(f"_{key}").isNotNull() for key in moves])
    files = files_of(with_moves(read_version(spark, facts, FILE)).where(moves_any))
    counts = Observation("rekeyed_facts")
    keys = {key: F.coalesce(f"_{key}", key).alias(key) for key in moves}
    written = write_version(with_moves(rows_in_files(spark, facts, files)).observe(counts, *rekeyed.values()).select(
        *[keys.get(c, F.col(c)) for c in star.facts.columns]), FACT_TABLE, sort_by=[FACT_KEY])
    versions[FACT_TABLE] = next_version(spark, facts, FACT_TABLE, written if files else None, files)
    report = {"tables": versions, "facts_rekeyed": dict(counts.get)}
    write_report(spark, "merge_duplicate_dimensions", report)
    return report


def append_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all raw observations; returns the added fact rows with their ``line_no``."""
    raw = Star(spark, tables_dir).table("crop_yield")
    return read_version(spark, append_observations(spark, tables_dir, raw, "line_no")["added"])


def merge_duplicate_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge duplicate members; returns the new version of ``farm_data``."""
    return read_version(spark, merge_duplicate_dimensions(spark, tables_dir)["tables"][FACT_TABLE])


# ---- the same jobs in DuckDB SQL, used to check the Spark plans --------------

def _appended_keys(column: str, table: str, key: str, name: str) -> str:
    return f"""(SELECT {name} AS name, min({key}) AS {key} FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}
  UNION ALL
  SELECT {column}, CAST(row_number() OVER (ORDER BY min(line_no)) + (SELECT coalesce(max({key}), 0) FROM {table}) AS INT)
  FROM crop_yield WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {name} FROM {table} WHERE {name} IS NOT NULL)
  GROUP BY {column})"""


def _true(column: str) -> str:
    return f"CASE WHEN lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) = 'true' THEN 1 ELSE 0 END"


APPEND_OBSERVATIONS_SQL = f"""
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) + (SELECT coalesce(max(id), 0) FROM farm_data) AS BIGINT) AS id,
  region_id, crop_id, soil_id, Rainfall_mm AS rainfall, Temperature_Celsius AS temperature,
  {_true("Fertilizer_Used")} AS fertilizer_used, {_true("Irrigation_Used")} AS irrigation_used,
  Weather_Condition AS weather_condition, Days_to_Harvest AS days_to_harvest, Yield_tons_per_hectare AS yield
FROM crop_yield w
LEFT JOIN {_appended_keys("Region", "regions", "region_id", "region_name")} r ON r.name = w.Region
LEFT JOIN {_appended_keys("Crop", "crops", "crop_id", "crop_name")} c ON c.name = w.Crop
LEFT JOIN {_appended_keys("Soil_Type", "soils", "soil_id", "soil_type")} s ON s.name = w.Soil_Type
"""


def _stays(table: str, key: str, name: str) -> str:
    return f"""(SELECT DISTINCT {key} AS old, CASE WHEN {name} IS NULL THEN {key}
  ELSE min({key}) OVER (PARTITION BY strip_accents(lower({name}))) END AS stays FROM {table})"""


MERGE_DUPLICATE_DIMENSIONS_SQL = f"""
SELECT id, coalesce(r.stays, region_id) AS region_id, coalesce(c.stays, crop_id) AS crop_id,
  coalesce(s.stays, soil_id) AS soil_id, rainfall, temperature, fertilizer_used, irrigation_used,
  weather_condition, days_to_harvest, yield
FROM farm_data
LEFT JOIN {_stays("regions", "region_id", "region_name")} r ON r.old = region_id
LEFT JOIN {_stays("crops", "crop_id", "crop_name")} c ON c.old = crop_id
LEFT JOIN {_stays("soils", "soil_id", "soil_type")} s ON s.old = soil_id
"""
