"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step of the star contraction; ``links`` are distinct with ``a < b``.

    Each node joins its neighbours to the least node next to it: the larger
    neighbours in a large step, the smaller ones and itself in a small step.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if large else turned
    least = around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
    moved = around.filter("b > a") if large else around.unionByName(
        turned.select("a", F.col("a").alias("b")))
    return (moved.join(least, F.col("a") == F.col("node")).filter("b != least")
            .select(F.col("least").alias("a"), "b").distinct())


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link only or is the least of all its links."""
    ends = links.select(F.col("b").alias("node"), F.lit(1).alias("upper")).unionByName(
        links.select(F.col("a").alias("node"), F.lit(0).alias("upper")))
    return ends.groupBy("node").agg(F.sum("upper").alias("uppers"), F.count(F.lit(1)).alias("n")).filter(
        "uppers > 1 or uppers = 1 and n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the least of each component.

    ``links`` has the columns ``a`` and ``b``; ``component`` is the least
    node that can be reached.  The number of steps grows with the logarithm
    of the longest chain; each step's links are stored.
    """
    now = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct(), "components/links")
    while not _settled(now):
        now = stored(_star(stored(_star(now, True), "components/large"), False), "components/small")
    return now.select(F.col("b").alias("node"), F.col("a").alias("component"))
