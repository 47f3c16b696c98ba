"""Profiles measured from the data: columns, keys and relationships.

Parquet enforces no keys and no references, so instead of reading
declared metadata these operators measure what the data holds.  Every
profile is one aggregation pass per table (plus one per relationship);
results are tiny and reshaped with ``inline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.star import Dimension


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def profile_columns(table_name: str, df: DataFrame, declared_key: str | None) -> DataFrame:
    """One row per column: position, type, nulls, exact distinct count, key validity.

    Row and null counts come from one pass.  Each column's distinct count is
    its own aggregation over that column alone (Parquet reads just that
    column; duplicates are dropped on the map side), rather than one
    aggregation that copies every row once per column.  The per-column
    results are joined by column position.
    """
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(_type_name(df, c)).alias("data_type"),
            F.lit(c == declared_key).alias("declared_key"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
        ) for i, c in enumerate(cols)])
    per_column = stats.select("_rows", F.inline(entries))
    distinct = union_all([
        df.where(F.col(c).isNotNull()).select(c).distinct()
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count"))
        .select(F.lit(i + 1).alias("position"), "distinct_count")
        for i, c in enumerate(cols)])
    return (per_column.join(F.broadcast(distinct), "position")
            .select(F.lit(table_name).alias("table_name"), "column_name", "position",
                    "data_type", "declared_key", "null_count", "distinct_count",
                    ((F.col("null_count") == 0) & (F.col("distinct_count") == F.col("_rows")))
                    .alias("valid_key")))


def approx_profile_columns(table_name: str, df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact row and null counts with HyperLogLog distinct estimates.

    One pass, no shuffle beyond merging one sketch per column and task.
    Each non-null value is first hashed to 64 bits (so every type, empty
    text included, is counted, and distinct values collide with negligible
    probability); the hashes feed Apache DataSketches HLL sketches with
    2^lg_k buckets, a relative standard error near 1.04 / 2^(lg_k/2)
    (0.8% for the default), which keeps a 5% bound six errors away.
    The sketches are mergeable, so partial profiles can be combined.
    """
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
        *[F.hll_sketch_estimate(F.hll_sketch_agg(
            F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))), lg_k)).alias(f"_nd{i}")
          for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                 F.col(f"_nd{i}").cast("bigint").alias("distinct_estimate"))
        for i, c in enumerate(cols)])
    return (stats.select("_rows", F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("_rows").cast("bigint").alias("row_count"), "null_count",
                    "distinct_estimate"))


def profile_relationship(child_table: str, child: DataFrame, column: str,
                         parent_table: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Measure one reference: nulls, orphans, childless parents, fan-out.

    Both sides are first reduced to one row per key value (map-side
    partial counts), then full-outer joined; the join is as large as the
    number of distinct keys, never the number of facts.
    """
    child_keys = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = parent.groupBy(F.col(parent_key).alias("_k")).agg(F.count(F.lit(1)).alias("_p"))
    joined = child_keys.join(parent_keys.where(F.col("_k").isNotNull()), "_k", "full_outer")
    is_child = F.col("_n").isNotNull()
    orphan = is_child & F.col("_k").isNotNull() & F.col("_p").isNull()
    matched = is_child & F.col("_p").isNotNull()
    stats = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(is_child & F.col("_k").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(~is_child, F.col("_p"))), F.lit(0)).cast("bigint")
        .alias("childless_parents"),
        F.coalesce(F.max(F.when(matched, F.col("_n"))), F.lit(0)).cast("bigint").alias("max_fan_out"),
    )
    return stats.select(
        F.lit(child_table).alias("from_table"), F.lit(column).alias("from_column"),
        F.lit(parent_table).alias("to_table"), F.lit(parent_key).alias("to_column"),
        "child_rows", "null_keys", "orphan_rows", "orphan_keys", "childless_parents", "max_fan_out",
        F.when(F.col("max_fan_out") > 1, "one-to-many").otherwise("one-to-one").alias("cardinality"))


def profile_entity(table_name: str, df: DataFrame, primary_key: str,
                   foreign_keys: list[tuple[str, Dimension]]) -> DataFrame:
    """One nested row describing a table: attributes, keys, size, duplicates.

    Null counts come from one pass without a shuffle.  Only the key column is
    grouped to find values held by more than one row.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_nulls{i}") for i, c in enumerate(cols)])
    repeated = (df.where(F.col(primary_key).isNotNull()).groupBy(primary_key).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys")))
    both = counts.unionByName(repeated, allowMissingColumns=True)
    stats = both.agg(*[F.max(c).cast("bigint").alias(c) for c in both.columns])
    attributes = F.array(*[
        F.struct(F.lit(c).alias("name"), F.lit(_type_name(df, c)).alias("type"),
                 (F.col(f"_nulls{i}") > 0).alias("nullable"))
        for i, c in enumerate(cols)])
    fk_type = "array<struct<column:string,references_table:string,references_column:string>>"
    fks = F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(dim.table).alias("references_table"),
                 F.lit(dim.key).alias("references_column"))
        for col, dim in sorted(foreign_keys, key=lambda x: x[0])]).cast(fk_type)
    return stats.select(
        F.lit(table_name).alias("table_name"), "row_count", attributes.alias("attributes"),
        F.array(F.lit(primary_key)).alias("primary_keys"), "duplicate_keys",
        fks.alias("foreign_keys"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
