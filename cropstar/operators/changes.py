"""Row changes on immutable tables: update, delete and what-if preview.

Each change gives the table a new version; nothing is modified in place.
Only files that hold a row to change are written anew, all others are
shared with the version before.  ``rows affected`` follows the relational
convention for updates: a row counts when a value actually changed, so
repeating an update reports 0.  A predicate that evaluates to null never
matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropstar.sources.tables import next_version, read_version, write_version

CHANGED = "_changed"
FILE = "_file"
#: Ranges that a set of keys is covered with, to skip files by their statistics.
KEY_RANGES = 64


@dataclass
class ChangeResult:
    version: str
    rows_affected: int


def _matches(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Next state with ``assignments`` applied where ``predicate`` holds.

    Adds a boolean ``_changed`` column: the row matched and at least one
    assigned value differs from the stored one (null-safe).
    """
    hit = _matches(predicate)
    differs = F.lit(False)
    for c, v in assignments.items():
        differs = differs | ~F.col(c).eqNullSafe(v)
    flagged = df.withColumn(CHANGED, hit & differs)
    return flagged.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """All rows, with ``_changed`` true on those the delete removes."""
    return df.withColumn(CHANGED, _matches(predicate))


def write_change(flagged: DataFrame, table: str, remove_changed: bool,
                 sort_by: list[str] | None = None) -> ChangeResult:
    """Write the next state of a flagged change and count the rows affected.

    The count is taken by an :class:`Observation` during the write, so
    the table is scanned once.
    """
    obs = Observation(f"rows_affected_{table}")
    observed = flagged.observe(obs, F.count_if(F.col(CHANGED)).alias("n"))
    if remove_changed:
        observed = observed.where(~F.col(CHANGED))
    path = write_version(observed.drop(CHANGED), table, sort_by=sort_by)
    return ChangeResult(path, int(obs.get["n"]))


def files_of(rows: DataFrame) -> list[str]:
    """The files that hold ``rows`` (read with their ``FILE`` column)."""
    return sorted(r[0] for r in rows.select(FILE).distinct().collect())


def rows_in_files(spark: SparkSession, version: str, files: list[str]) -> DataFrame:
    """All rows of the named files; the other files are not opened."""
    return read_version(spark, version, FILE).where(F.col(FILE).isin(files)).drop(FILE)


def change_rows(spark: SparkSession, version: str, table: str, predicate: Column,
                flag: Callable[[DataFrame], DataFrame], remove_changed: bool,
                sort_by: list[str] | None = None) -> ChangeResult:
    """Change the rows that match ``predicate`` and return the table's next version.

    Files with a matching row are found with the predicate pushed down to
    the Parquet scan (row groups whose statistics exclude it are skipped).
    ``flag`` is :func:`update_where` or :func:`delete_where` bound to its
    arguments.  The version stays the same when no row changes.
    """
    files = files_of(read_version(spark, version, FILE).where(predicate))
    if not files:
        return ChangeResult(version, 0)
    written = write_change(flag(rows_in_files(spark, version, files)), table, remove_changed, sort_by)
    if not written.rows_affected:
        return ChangeResult(version, 0)
    return ChangeResult(next_version(spark, version, table, written.version, files), written.rows_affected)


def files_with_keys(spark: SparkSession, version: str, keys: DataFrame) -> list[str]:
    """The files that hold a row with one of ``keys`` (one column, named as in the table).

    The keys are covered by a few ranges first, which the scan compares with
    each file's own key range; only the key column of the rest is read.
    """
    key = keys.columns[0]
    ranges = (keys.repartitionByRange(KEY_RANGES, key).groupBy(F.spark_partition_id())
              .agg(F.min(key), F.max(key)).collect())
    if not ranges:
        return []
    covered = reduce(Column.__or__, [F.col(key).between(low, high) for _, low, high in ranges])
    return files_of(read_version(spark, version, FILE).where(covered).join(keys, key, "left_semi"))


def what_if(df: DataFrame, predicate: Column, key: str, column: str, new_value: Column) -> DataFrame:
    """Preview ``column`` before and after a change, for matching rows only.

    Nothing is written; the source stays exactly as it was.
    """
    return df.where(predicate).select(
        key, F.col(column).alias(f"old_{column}"), new_value.alias(f"new_{column}"))


def delete_keys(spark: SparkSession, version: str, table: str, keys: DataFrame,
                sort_by: list[str] | None = None) -> str:
    """The table's next version without the rows that have one of ``keys`` (one column)."""
    files = files_with_keys(spark, version, keys)
    if not files:
        return version
    kept = rows_in_files(spark, version, files).join(keys, keys.columns[0], "left_anti")
    return next_version(spark, version, table, write_version(kept, table, sort_by=sort_by), files)


def compare_versions(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """Rows that differ between two versions of a table with the unique column ``key``.

    Columns: the key, ``change`` (``added``, ``removed`` or ``changed``),
    ``changed_columns``, and the ``old`` and ``new`` values.  Null equals null
    and NaN equals NaN.  Files that both versions share are not compared.
    """
    files = [set(files_of(read_version(spark, version, FILE))) for version in (old, new)]
    before, after = (rows_in_files(spark, version, sorted(own - other)) for version, own, other in (
        (old, *files), (new, *reversed(files))))
    values = [c for c in before.columns if c != key]
    joined = before.select(key, F.struct(*values).alias("old")).join(
        after.select(key, F.struct(*values).alias("new")), key, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    compared = joined.select(key, change.alias("change"), F.when(
        change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "old", "new")
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
