"""Classifying feed records and appending the valid ones to the fact table.

Every distinct feed line (``file_name``, ``line_no``) gets a status:
``not_object``, ``missing_key``, ``bad_value`` or ``ok``; an ok record
whose non-null dimension ids have no parent row is an ``orphan``.
Accepted records get fact ids continuing after the highest stored id,
gapless, in arrival order (``arrived_at``, then ``file_name``, ``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.functions import records as rec
from cropstar.operators.grouping import small_key_set
from cropstar.operators.ids import dense_ids
from cropstar.star import DIMENSIONS, FACT_COLUMNS, RECORD_COLUMNS

LINE_KEY = ["file_name", "line_no"]
ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]
PARSED_COLUMNS = ["file_name", "line_no", "status", *RECORD_COLUMNS]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per feed line; exact duplicate rows count once.

    Copies of a line are equal in every column, so one is kept by an
    aggregation on the line key (partial on the map side); taking the
    minimum keeps the choice deterministic under task retries.
    """
    return feed.groupBy(*LINE_KEY).agg(F.min("arrived_at").alias("arrived_at"),
                                      F.min("value").alias("value"))


def classify(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the ten typed fields (null unless ok) to feed lines."""
    extracted = rec.extract_fields(lines)
    present = F.lit(True)
    fits = F.lit(True)
    values = {}
    for name, kind in rec.RECORD_FIELDS.items():
        present = present & F.col(f"_t_{name}").isNotNull()
        value, ok = rec.fitted(name, kind)
        fits = fits & ok
        values[name] = value
    status = (F.when(~F.col("_obj"), "not_object")
              .when(~present, "missing_key")
              .when(~fits, "bad_value")
              .otherwise("ok"))
    typed = extracted.select("*", *[values[n].alias(f"_x_{n}") for n in rec.RECORD_FIELDS]) \
        .withColumn("status", status)
    cast = {"int": "int", "flag": "int", "double": "double", "text": "string"}
    return typed.select(
        *lines.columns, "status",
        *[F.when(F.col("status") == "ok", F.col(f"_x_{n}")).cast(cast[k]).alias(n)
          for n, k in rec.RECORD_FIELDS.items()])


def parent_keys(dims: dict[str, DataFrame]) -> dict[str, list | DataFrame]:
    """Key sets of the dimensions, checked once: a literal list when small,
    otherwise a distinct key DataFrame."""
    keys: dict[str, list | DataFrame] = {}
    for dim in DIMENSIONS:
        literal = small_key_set(dims[dim.label], dim.key)
        keys[dim.label] = literal if literal is not None else (
            dims[dim.label].select(F.col(dim.key)).distinct()
            .withColumn(f"_has_{dim.label}", F.lit(True)))
    return keys


def with_parent_check(parsed: DataFrame, dims: dict[str, DataFrame],
                      keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``reason``: the status when not ok, ``orphan`` for a missing parent, else null.

    ``keys`` are prepared :func:`parent_keys`, for callers that check many batches.
    """
    keys = keys or parent_keys(dims)
    out = parsed
    orphan = F.lit(False)
    joined = []
    for dim in DIMENSIONS:
        key_set = keys[dim.label]
        if isinstance(key_set, list):
            missing = ~F.col(dim.key).isin(key_set) if key_set else F.lit(True)
        else:
            out = out.join(key_set, dim.key, "left")
            joined.append(f"_has_{dim.label}")
            missing = F.col(f"_has_{dim.label}").isNull()
        orphan = orphan | (F.col(dim.key).isNotNull() & missing)
    reason = F.when(F.col("status") != "ok", F.col("status")).when(orphan, "orphan")
    return out.withColumn("reason", reason).drop(*joined)


def decide(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct feed lines, classified and checked against the dimensions."""
    return with_parent_check(classify(distinct_lines(feed)), dims)


def accepted_records(decided: DataFrame, start_id: int) -> DataFrame:
    """Accepted records numbered ``start_id + 1 ..`` in arrival order."""
    ok = decided.where(F.col("reason").isNull())
    numbered = dense_ids(ok, ARRIVAL_ORDER, id_col="id", start=start_id)
    return numbered.select("file_name", "line_no", *FACT_COLUMNS)


def rejected_lines(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "arrived_at", "reason", "value")


def max_id(facts: DataFrame) -> int:
    """Highest stored id, 0 for an empty table."""
    return int(facts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"])


def redelivered_files(feed: DataFrame) -> DataFrame:
    """``(file_name, first_file)`` for each feed file that repeats an earlier one.

    Files are equal when they hold the same distinct lines, number and value.
    A file is told by its number of lines and two 64-bit hashes that do not
    depend on their order, so no file is gathered in one place.  The first
    delivery has the earliest line, then the smallest name.
    """
    lines = feed.groupBy("file_name", "line_no", "value").agg(F.min("arrived_at").alias("arrived_at"))
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("_lines"),
        F.bit_xor(F.xxhash64("line_no", "value")).alias("_xor"),
        F.sum(F.xxhash64("value", "line_no").cast("decimal(20, 0)")).alias("_sum"))
    content = ["_lines", "_xor", "_sum"]
    firsts = files.groupBy(*content).agg(
        F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("first_file"), F.count(F.lit(1)).alias("_n"))
    return files.join(firsts.where("_n > 1"), content).where(F.col("file_name") != F.col("first_file")).select(
        "file_name", "first_file")
