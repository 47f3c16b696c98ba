"""Normalization of the wide observation table into a star.

Each category column becomes a dimension whose ids number its distinct
values (compared exactly, null included) by first appearance.  The fact
keeps every input row, numbered gaplessly in input order, with the
category values replaced by their ids through null-safe joins, so that
rows with a missing category are kept and the star joins back to the
input exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.operators.ids import dense_ids
from cropstar.sources.tables import read_version, write_version
from cropstar.star import WIDE_CATEGORIES, WIDE_MEASURES


@dataclass
class NormalizedStar:
    dimensions: dict[str, DataFrame]   # label -> (name column, key) as in the CSV drops
    keys: DataFrame                    # (dimension, name, first_line, id)
    facts: DataFrame


def dimension_keys(wide: DataFrame, order_col: str,
                   columns: list[str] | None = None) -> DataFrame:
    """``(dimension, name, first_line, id)`` for every category value.

    One ``GROUPING SETS`` aggregation finds the first line of every value
    of every category column in a single scan; the values are then
    numbered in one pass ordered by (column, first line), and each
    column's numbering is shifted to start at 1.
    """
    cols = columns or list(WIDE_CATEGORIES)
    n = len(cols)
    firsts = wide.groupingSets([[c] for c in cols], *cols).agg(
        F.min(order_col).alias("first_line"), F.grouping_id().alias("_gid"))
    # grouping_id has a 1 bit for every column not grouped, leftmost column highest.
    gid_of = {c: (2 ** n - 1) - 2 ** (n - 1 - i) for i, c in enumerate(cols)}
    dim_index = F.lit(None).cast("int")
    name = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(cols))):
        dim_index = F.when(F.col("_gid") == gid_of[c], F.lit(i)).otherwise(dim_index)
        name = F.when(F.col("_gid") == gid_of[c], F.col(c).cast("string")).otherwise(name)
    labeled = firsts.select(dim_index.alias("_dim"), name.alias("name"), "first_line")
    numbered = dense_ids(labeled, ["_dim", "first_line"], id_col="_gid_id")
    starts = numbered.groupBy("_dim").agg(F.min("_gid_id").alias("_start"))
    dimension = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("_dim") + 1)
    return (numbered.join(F.broadcast(starts), "_dim")
            .select(dimension.alias("dimension"), "name",
                    F.col("first_line").cast("long").alias("first_line"),
                    (F.col("_gid_id") - F.col("_start") + 1).cast("int").alias("id")))


def normalize(wide: DataFrame, order_col: str, fact_id: str | None = None,
              keys_table: str | None = None) -> NormalizedStar:
    """Split ``wide`` into dimensions and a fact.

    ``fact_id`` names a column that already is a gapless 1..N numbering
    (such as a sample position); otherwise ids are generated by
    ``order_col``, before the joins, so that numbering scans only the
    order column.  The category keys are small and read three times, so
    they are written once as a table version (``keys_table`` names it).
    """
    spark = wide.sparkSession
    keys_all = dimension_keys(wide, order_col)
    keys_all = read_version(spark, write_version(keys_all, keys_table or "dimension_keys"))
    if fact_id is None:
        facts = dense_ids(wide, [order_col], id_col="id")
    else:
        facts = wide.withColumn("id", F.col(fact_id).cast("long"))
    dims: dict[str, DataFrame] = {}
    for column, dim in WIDE_CATEGORIES.items():
        keys = keys_all.where(F.col("dimension") == column)
        lookup = keys.select(F.col("name").alias(f"_v_{column}"), F.col("id").alias(dim.key))
        facts = facts.join(lookup, facts[column].eqNullSafe(lookup[f"_v_{column}"]), "inner")
        dims[dim.label] = keys.select(F.col("name").alias(column), F.col("id").alias(dim.key))
    fact_cols = ["id", *[d.key for d in WIDE_CATEGORIES.values()], *WIDE_MEASURES]
    return NormalizedStar(dims, keys_all, facts.select(*fact_cols))
