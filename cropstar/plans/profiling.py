"""Profiling jobs over the stored star (and the raw wide table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropstar.operators import profile as p
from cropstar.star import (DIMENSIONS, FACT_KEY, FACT_TABLE, FOREIGN_KEYS,
                           PRIMARY_KEYS, STORED_TABLES, Star)

RAW_TABLE = "crop_yield"


def profile_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return p.union_all([p.profile_columns(t, star.table(t), PRIMARY_KEYS[t]) for t in STORED_TABLES])


def approx_profile_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return p.union_all([p.approx_profile_columns(t, star.table(t))
                        for t in [*STORED_TABLES, RAW_TABLE]])


def profile_relationships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    return p.union_all([
        p.profile_relationship(FACT_TABLE, star.facts, column, dim.table, star.dimension(dim), dim.key)
        for column, dim in FOREIGN_KEYS])


def profile_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Star(spark, tables_dir)
    parts = [p.profile_entity(FACT_TABLE, star.facts, FACT_KEY, FOREIGN_KEYS)]
    parts += [p.profile_entity(d.table, star.dimension(d), d.key, []) for d in DIMENSIONS]
    return p.union_all(parts)
