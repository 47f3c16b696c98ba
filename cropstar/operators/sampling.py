"""Exact-size, repeatable, uniform sampling without replacement.

``DataFrame.sample`` takes a fraction and its size varies.  Here every
row gets a draw key, the MD5 of ``"<seed>:<row key>"``, and the sample is
the ``n`` rows with the smallest draw keys (row key breaking ties).  The
draw depends only on the seed and the row key, so it is independent of
partitioning, and rows with equal content are drawn independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.operators.ids import dense_ids


class SampleSizeError(ValueError):
    """The input holds fewer rows than the sample size asked for."""


def draw_key(row_key: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(row_key).cast("string")))


def sample_exact(df: DataFrame, n: int, seed: int, row_key: str,
                 pos_col: str = "sample_pos") -> DataFrame:
    """The ``n`` rows with the smallest draw keys, numbered 1..n in draw order.

    Raises :class:`SampleSizeError` when the input is smaller than ``n``.
    """
    total = df.count()
    if total < n:
        raise SampleSizeError(f"cannot draw {n} rows from {total}")
    keyed = df.withColumn("_draw", draw_key(row_key, seed))
    # Draw keys are evenly spread, so rows under a bound a little above the
    # sample's share hold the whole sample; should they not, the bound rises.
    share = (n + 8 * n ** 0.5 + 16) / total
    while True:
        near = keyed.where(F.col("_draw") < f"{int(share * 16 ** 8):08x}") if share < 1 else keyed
        numbered = dense_ids(near, ["_draw", row_key], id_col=pos_col)
        if share >= 1 or numbered.count() >= n:
            break
        share *= 2
    return numbered.where(F.col(pos_col) <= n).select(F.col(pos_col).cast("int").alias(pos_col), *df.columns)
