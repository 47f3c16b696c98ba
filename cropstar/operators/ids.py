"""Gapless row numbering and first-seen category keys.

A window without ``PARTITION BY`` would pull every row into one task.
Instead the rows are range-partitioned by their order, sorted and stored
once together with their place: the partition and the position in it.  An
id is the rows in all earlier partitions plus that position, so only one
count per partition is gathered, whatever the number of rows.

The ordering must be unique (end it with a key column) for the ids to be
well defined; they then don't depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropstar.sources.tables import read_version, write_version

# monotonically_increasing_id() holds the partition above this many bits of position.
_POSITION_BITS = 33


def dense_ids(df: DataFrame, order: list[str | Column], id_col: str = "id", start: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1 .. start + N`` by ``order``.

    ``partitions`` fixes the number of ranges; by default the session decides.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order)
    placed = ranged.sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    rows = read_version(df.sparkSession, write_version(placed, "numbered_rows")).withColumn(
        "__range", F.shiftright("__place", _POSITION_BITS))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    position = F.col("__place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (rows.join(F.broadcast(offsets), "__range")
            .withColumn(id_col, F.lit(start + 1).cast("long") + F.col("__offset") + position)
            .drop("__range", "__place", "__offset"))


def first_seen_keys(df: DataFrame, column: str, order_col: str, key_col: str = "id") -> DataFrame:
    """Distinct values of ``column`` numbered 1..k by first appearance.

    Values compare exactly; null is one value of its own.  Returns
    ``(value, first_line, key)``, where ``first_line`` is the smallest
    ``order_col`` holding the value.
    """
    firsts = df.groupBy(F.col(column).alias("value")).agg(F.min(order_col).alias("first_line"))
    return dense_ids(firsts, ["first_line"], id_col=key_col).withColumn(
        key_col, F.col(key_col).cast("int"))
