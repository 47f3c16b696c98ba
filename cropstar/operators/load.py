"""Loading text drops into the stored star with strict checks.

A fact drop is a set of CSV files whose fields are text.  Integer fields
must be an optional sign and ASCII digits, decimal fields a finite
decimal number; a file holding any field that fails is skipped whole.
Within loadable files a line is added only when its dimension ids exist
and its fact id is neither stored nor added by an earlier line (files in
name order, lines in line order).

Files are logically loaded one after another, but the outcome of such a
sequence is the same as a set computation: for every id, the earliest
eligible line wins unless the id was already stored.  So the whole drop
is loaded with one aggregation by id and a few joins instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.functions.text import strict_double, strict_int, strict_long, text_flag
from cropstar.operators.grouping import small_key_set
from cropstar.star import (DECIMAL_FIELDS, DIMENSIONS, FACT_COLUMNS,
                           INTEGER_FIELDS, Dimension)


class LoadError(ValueError):
    """A drop failed its checks; nothing was written."""


# Fact CSV field -> (stored column, converter).
FACT_FIELD_CONVERSIONS = {
    "id": ("id", strict_long),
    "region_id": ("region_id", strict_int),
    "crop_id": ("crop_id", strict_int),
    "soil_id": ("soil_id", strict_int),
    "Rainfall_mm": ("rainfall", strict_double),
    "Temperature_Celsius": ("temperature", strict_double),
    "Fertilizer_Used": ("fertilizer_used", text_flag),
    "Irrigation_Used": ("irrigation_used", text_flag),
    "Weather_Condition": ("weather_condition", None),
    "Days_to_Harvest": ("days_to_harvest", strict_int),
    "Yield_tons_per_hectare": ("yield", strict_double),
}
CHECKED_FIELDS = [f for f in FACT_FIELD_CONVERSIONS if f in INTEGER_FIELDS + DECIMAL_FIELDS]


def typed_fact_lines(lines: DataFrame) -> DataFrame:
    """Fact drop lines with every field typed, the id text kept as ``_id_text``
    and the failing input field names, in header order, as ``bad_fields``."""
    converted = []
    for field, (column, convert) in FACT_FIELD_CONVERSIONS.items():
        value = F.col(field) if convert is None else convert(F.col(field))
        converted.append(value.alias(column))
    typed = lines.select("file_name", "line_no", F.col("id").alias("_id_text"), *converted)
    bad = F.array_compact(F.array(*[
        F.when(F.col(FACT_FIELD_CONVERSIONS[f][0]).isNull(), F.lit(f)) for f in CHECKED_FIELDS]))
    return typed.withColumn("bad_fields", bad)


def convert_fact_fields(lines: DataFrame) -> DataFrame:
    """Type every field of the fact drop lines; list failing fields.

    Output: ``file_name, line_no``, the eleven stored columns (null where
    conversion failed) and ``bad_fields``.
    """
    return typed_fact_lines(lines).select("file_name", "line_no", *FACT_COLUMNS, "bad_fields")


def validate_files(converted: DataFrame) -> DataFrame:
    """Per file: lines, lines with a failing field, failing fields, loadable."""
    n_bad = F.size("bad_fields")
    return (converted.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(n_bad > 0).alias("bad_rows"),
                 F.sum(n_bad).cast("bigint").alias("bad_fields"))
            .withColumn("loadable", F.col("bad_fields") == 0))


def duplicate_ids(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Ids held by two or more drop lines: line and file counts, and whether stored.

    Only the (small) set of repeated ids meets the stored table, through a
    semi join, so the stored table is never joined row for row.
    """
    ids = lines.select(strict_long("id").alias("id"), "file_name").where(F.col("id").isNotNull())
    dups = (ids.groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
            .where(F.col("lines") >= 2))
    stored = (facts.select("id").join(dups.select("id"), "id", "left_semi")
              .distinct().withColumn("stored", F.lit(True)))
    return (dups.join(stored, "id", "left")
            .select("id", F.col("lines").cast("bigint"), F.col("files").cast("bigint"),
                    F.coalesce("stored", F.lit(False)).alias("stored")))


def parse_dimension_drop(drop: DataFrame, dim: Dimension) -> DataFrame:
    """``(line_no, key, name, key_text)`` with the key strictly parsed."""
    return drop.select("line_no", strict_int(dim.key).alias("_key"),
                       F.col(dim.drop_name).alias("_name"), F.col(dim.key).alias("_key_text"))


def bad_dimension_ids(drop: DataFrame, dim: Dimension) -> DataFrame:
    return parse_dimension_drop(drop, dim).where(F.col("_key").isNull())


def insert_ignore(target: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Next state of ``target`` after inserting ``batch`` while ignoring known keys.

    Stored rows win; among batch rows with the same new key the one with
    the smallest ``order`` wins; rows with a null key are not inserted.
    The first row per key is picked by an aggregation (partial on the map
    side), never by collecting a key's rows.
    """
    cols = target.columns
    first = (batch.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min_by(F.struct(*[c for c in cols if c != key]), order).alias("_row")))
    new = first.join(target.select(key), key, "left_anti").select(key, "_row.*")
    return target.unionByName(new.select(*cols))


def split_by_parents(facts: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: facts whose non-null keys all have a parent row.

    ``parents`` maps a fact column to a DataFrame holding that key column;
    null keys pass.
    """
    out = facts
    orphan = F.lit(False)
    for column, parent in parents.items():
        marker = f"_has_{column}"
        keys = _with_marker(parent, column, marker)
        out = out.join(keys, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(marker).isNull())
    flagged = out.withColumn("_orphan", orphan).drop(*[f"_has_{c}" for c in parents])
    return (flagged.where(~F.col("_orphan")).drop("_orphan"),
            flagged.where(F.col("_orphan")).drop("_orphan"))


def merge_dimension(stored: DataFrame, drop: DataFrame, dim: Dimension) -> DataFrame:
    """Next state of a dimension: stored rows kept; new ids take the name of
    their first drop line.  The caller checks the ids first."""
    parsed = parse_dimension_drop(drop, dim).select(
        "line_no", F.col("_key").alias(dim.key), F.col("_name").alias(dim.name))
    return insert_ignore(stored.select(dim.key, dim.name), parsed, dim.key, "line_no")


def check_dimension_drops(drops: dict[str, DataFrame]) -> None:
    """Raise :class:`LoadError` when any drop id is not an integer.

    All three drops are checked in one job; only a few failing ids are
    brought back for the message.
    """
    bad = None
    for dim in DIMENSIONS:
        part = bad_dimension_ids(drops[dim.label], dim).select(
            F.lit(dim.drop_table).alias("drop"), "_key_text")
        bad = part if bad is None else bad.unionByName(part)
    found = bad.limit(5).collect()
    if found:
        raise LoadError(f"dimension drop ids that are not integers: "
                        f"{[(r['drop'], r['_key_text']) for r in found]!r}")


def _with_marker(keys: DataFrame, column: str, marker: str) -> DataFrame:
    return keys.select(F.col(column)).distinct().withColumn(marker, F.lit(True))


def plan_fact_load(typed: DataFrame, file_status: DataFrame, dims: dict[str, DataFrame],
                   stored_facts: DataFrame) -> DataFrame:
    """Decide every drop line in one set computation.

    ``typed`` comes from :func:`typed_fact_lines`, ``dims`` are the loaded
    dimensions.  Returns the lines with ``_added`` and, for lines not
    added, ``reason``: the first of ``bad_file``, ``orphan``, ``stored_id``
    and ``repeated_id`` that applies.
    """
    lines = typed.join(file_status.select("file_name", "loadable"), "file_name")
    has_parents = F.lit(True)
    for dim in DIMENSIONS:
        literal = small_key_set(dims[dim.label], dim.key)
        if literal is not None:
            found = F.col(dim.key).isin(literal) if literal else F.lit(False)
        else:
            keys = _with_marker(dims[dim.label], dim.key, f"_has_{dim.label}")
            lines = lines.join(keys, dim.key, "left")
            found = F.col(f"_has_{dim.label}")
        has_parents = has_parents & F.coalesce(found, F.lit(False))
    lines = lines.withColumn("_eligible", F.col("loadable") & has_parents)

    # Only eligible lines compete for an id; they all hold a parsed id, so
    # no null key reaches the shuffle.
    eligible = lines.where(F.col("_eligible"))
    winners = eligible.groupBy("id").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    # Of the stored table only the ids are read, and only to look up the drop's.
    stored = (stored_facts.select("id")
              .join(winners.select("id"), "id", "left_semi")
              .distinct().withColumn("_stored", F.lit(True)))
    winners = (winners.join(stored, "id", "left")
               .select("id", F.col("_first.file_name").alias("_win_file"),
                       F.col("_first.line_no").alias("_win_line"),
                       F.coalesce("_stored", F.lit(False)).alias("_stored")))
    competed = eligible.join(winners, "id")
    is_winner = (F.col("_win_file") == F.col("file_name")) & (F.col("_win_line") == F.col("line_no"))
    competed = (competed.withColumn("_added", is_winner & ~F.col("_stored"))
                .withColumn("reason", F.when(F.col("_added"), F.lit(None).cast("string"))
                            .when(F.col("_stored"), "stored_id").otherwise("repeated_id")))
    skipped = (lines.where(~F.col("_eligible"))
               .withColumn("_added", F.lit(False))
               .withColumn("reason", F.when(~F.col("loadable"), "bad_file").otherwise("orphan")))
    return competed.unionByName(skipped, allowMissingColumns=True)


def added_facts(decided: DataFrame) -> DataFrame:
    return decided.where("_added").select(*FACT_COLUMNS)


def load_rejects(decided: DataFrame) -> DataFrame:
    """``(file_name, line_no, id, reason)`` for every line not added."""
    return decided.where(~F.col("_added")).select(
        "file_name", "line_no", F.col("_id_text").alias("id"), "reason")
