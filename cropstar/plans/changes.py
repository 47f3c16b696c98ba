"""Jobs that change the stored fact table, or preview a change.

Updates and deletes write only the Parquet files that hold a matching row
anew (never over their input); the next version of ``farm_data`` shares
all others.  The jobs report the rows affected and the version's name, and
return its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.operators.changes import ChangeResult, change_rows, delete_where, update_where, what_if
from cropstar.sources.tables import read_version, write_report
from cropstar.star import FACT_KEY, FACT_TABLE, Star, table_version


def _change_facts(spark: SparkSession, tables_dir: str, job: str, predicate: Column,
                  flag: Callable[[DataFrame], DataFrame], remove_changed: bool) -> ChangeResult:
    change = change_rows(spark, table_version(spark, tables_dir, FACT_TABLE), FACT_TABLE, predicate, flag,
                         remove_changed, sort_by=[FACT_KEY])
    write_report(spark, job, {"table": FACT_TABLE, **vars(change)})
    return change


def update_yield_by_id(spark: SparkSession, tables_dir: str, row_id: int, new_yield: float) -> ChangeResult:
    """Set ``yield`` on the row with ``id = row_id``."""
    predicate = F.col(FACT_KEY) == F.lit(row_id)
    return _change_facts(spark, tables_dir, "update_yield_by_id", predicate, lambda df: update_where(
        df, predicate, {"yield": F.lit(new_yield).cast("double")}), remove_changed=False)


def delete_by_id(spark: SparkSession, tables_dir: str, row_id: int) -> ChangeResult:
    """Remove the row with ``id = row_id``."""
    predicate = F.col(FACT_KEY) == F.lit(row_id)
    return _change_facts(spark, tables_dir, "delete_by_id", predicate,
                         lambda df: delete_where(df, predicate), remove_changed=True)


def update_yield_by_id_job(spark: SparkSession, tables_dir: str, row_id: int = 1,
                           new_yield: float = 4.0) -> DataFrame:
    """Set the yield of one observation; returns the next version of ``farm_data``."""
    return read_version(spark, update_yield_by_id(spark, tables_dir, row_id, new_yield).version)


def delete_by_id_job(spark: SparkSession, tables_dir: str, row_id: int = 1) -> DataFrame:
    """Remove one observation; returns the next version of ``farm_data``."""
    return read_version(spark, delete_by_id(spark, tables_dir, row_id).version)


def what_if_yield_increase_job(spark: SparkSession, tables_dir: str, region_id: int = 1,
                               increase: float = 1.0) -> DataFrame:
    """``(id, old_yield, new_yield)`` for every fact of one region; writes nothing."""
    facts = Star(spark, tables_dir).facts
    return what_if(facts, F.col("region_id") == F.lit(region_id), FACT_KEY, "yield",
                   F.col("yield") + F.lit(increase))


UPDATE_YIELD_BY_ID_SQL = """
SELECT id, region_id, crop_id, soil_id, rainfall, temperature, fertilizer_used,
       irrigation_used, weather_condition, days_to_harvest,
       CASE WHEN id = 1 THEN 4.0::DOUBLE ELSE yield END AS yield
FROM farm_data
"""

DELETE_BY_ID_SQL = """
SELECT * FROM farm_data WHERE NOT coalesce(id = 1, false)
"""

WHAT_IF_YIELD_INCREASE_SQL = """
SELECT id, yield AS old_yield, yield + 1 AS new_yield FROM farm_data WHERE region_id = 1
"""
