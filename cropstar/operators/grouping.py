"""Aggregation by dimension name, reduced by integer key first.

The dashboard groups facts by a dimension's *name*, where names equal
ignoring case and accents form one group.  Collated comparison is far
more expensive than integer hashing and turns a hash aggregate into a
sort aggregate, so the facts are first reduced by their integer foreign
key (partial aggregation on the map side, one row per key after the
shuffle), and only that small result is joined to the dimension and
regrouped by collated name.  Sums and counts travel up; means are taken
at the very end, never as means of means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropstar.functions.text import binary, name_key
from cropstar.star import Dimension

# A key set up to this size travels inside the plan as a literal IN list.
LITERAL_KEYS_MAX = 10_000


def small_key_set(df: DataFrame, column: str, max_keys: int = LITERAL_KEYS_MAX) -> list | None:
    """The distinct non-null values of ``column`` when there are at most
    ``max_keys`` of them, else None.  Checking membership against such a
    literal set needs no join and no broadcast job per query."""
    values = (df.where(F.col(column).isNotNull()).select(column).distinct()
              .limit(max_keys + 1).collect())
    if len(values) > max_keys:
        return None
    return [row[0] for row in values]


def key_partials(facts: DataFrame, key: str, value: str | None = "yield") -> DataFrame:
    """Per non-null key: row count, and sum and count of non-null ``value``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if value is not None:
        aggs += [F.sum(value).alias("_sum"), F.count(value).alias("_cnt")]
    return facts.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def name_groups(partials: DataFrame, dim_table: DataFrame, dim: Dimension,
                *aggs: Column) -> DataFrame:
    """Join per-key partials to the dimension and regroup by collated name.

    Returns the group label (the binary-smallest member name among the
    members that joined) under the dimension's name column, plus ``aggs``.
    Keys missing from the dimension drop out, as in an inner join.
    """
    dims = dim_table.select(dim.key, dim.name)
    joined = partials.join(dims, dim.key)
    return (joined.groupBy(name_key(dim.name).alias("_group"))
            .agg(F.min(binary(dim.name)).alias(dim.name), *aggs)
            .drop("_group"))


def mean_of_partials() -> Column:
    """Mean from summed partial sums and counts; null when no value counted."""
    return (F.sum("_sum") / F.nullif(F.sum("_cnt"), F.lit(0))).alias("avg_yield")


def top_k(df: DataFrame, metric: str, label: str, k: int,
          rank_col: str | None = None) -> DataFrame:
    """The best ``k`` rows by ``metric`` descending (null last), ties by label.

    Spark plans this as a per-partition top-k followed by one small merge.
    """
    order = [F.col(metric).desc_nulls_last(), F.col(label).asc_nulls_last()]
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).alias(rank_col), *best.columns)
