"""Table versions: immutable contents of a table that readers open by name.

Parquet files are immutable, and overwriting a path that the same plan
reads destroys the input.  Every change therefore gives a table a new
*version* and leaves all earlier ones readable.  A version's name is one of

* a folder of Parquet files, partitioned or not (``/data/star/farm_data.parquet``),
* a table of Spark's catalog (``catalog:farms.farm_data``), or
* a *state* (``state:/work/...``): the files of an earlier version, but some,
  together with folders written since.

An append thus writes only the added rows and a change only the files that
hold changed rows, whatever the size of the table.  The folders are never
written to again; new ones lie under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropstar.session import new_work_dir

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"
STATE_PREFIX = "state:"


def write_version(df: DataFrame, table: str, sort_by: list[str] | None = None,
                  path: str | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder.

    Sorting within partitions by the key keeps Parquet min/max statistics
    tight, so key lookups skip row groups.
    """
    spark = df.sparkSession
    target = path or new_work_dir(spark, f"tables/{table}")
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(target)
    return target


def write_counted_version(df: DataFrame, table: str, sort_by: list[str] | None = None) -> tuple[str, int]:
    """Like :func:`write_version`, also returning the rows written.

    The count is observed during the write, so the table is not read again.
    """
    obs = Observation(f"rows_{table}")
    path = write_version(df.observe(obs, F.count(F.lit(1)).alias("n")), table, sort_by=sort_by)
    return path, int(obs.get["n"])


@dataclass(frozen=True)
class TableState:
    """The rows of ``source`` and ``folders`` without those of the ``removed`` files."""

    source: str
    folders: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()


def _state_of(spark: SparkSession, version: str) -> TableState:
    if not version.startswith(STATE_PREFIX):
        return TableState(version)
    stored = read_line(spark, version.removeprefix(STATE_PREFIX))
    return TableState(stored["source"], tuple(stored["folders"]), tuple(stored["removed"]))


def read_version(spark: SparkSession, version: str, file_column: str | None = None) -> DataFrame:
    """The rows of a version; ``file_column`` names a further column with each row's file.

    Removed files are ruled out while the scan is planned and never opened.  A
    filter on ``file_column`` likewise leaves only the named files to read.
    """
    state = _state_of(spark, version)
    if state.source.startswith(CATALOG_PREFIX):
        first = spark.table(state.source.removeprefix(CATALOG_PREFIX))
    else:
        first = spark.read.parquet(state.source)
    scans = [first]
    if state.folders:
        scans.append(spark.read.schema(first.schema).parquet(*state.folders))
    file = F.col("_metadata.file_path")
    if state.removed:
        scans = [scan.where(~file.isin(list(state.removed))) for scan in scans]
    if file_column:
        scans = [scan.select("*", file.alias(file_column)) for scan in scans]
    return scans[0] if len(scans) == 1 else scans[0].unionByName(scans[1])


def next_version(spark: SparkSession, version: str, table: str, added: str | None = None,
                 removed: Iterable[str] = ()) -> str:
    """``version`` with the rows of the folder ``added`` and without the ``removed`` files.

    ``added`` must hold the table's columns with their types; others are ignored.
    """
    state, removed = _state_of(spark, version), tuple(removed)
    if added is None and not removed:
        return version
    state = TableState(state.source, (*state.folders, *([added] if added else [])), (*state.removed, *removed))
    target = new_work_dir(spark, f"states/{table}")
    write_line(spark, target, asdict(state))
    return STATE_PREFIX + target


def append_rows(spark: SparkSession, version: str, table: str, rows: DataFrame,
                sort_by: list[str] | None = None) -> tuple[str, int]:
    """The version after appending ``rows``, and their number; only they are written.

    Without any row the version stays the same.
    """
    schema = read_version(spark, version).schema
    folder, n = write_counted_version(rows.select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]), table, sort_by)
    return next_version(spark, version, table, folder if n else None), n


def write_line(spark: SparkSession, path: str, value: dict) -> None:
    """Store ``value`` as one JSON line in a new folder."""
    spark.createDataFrame([(json.dumps(value, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def read_line(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def read_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All lines stored below ``path``, none when nothing was stored yet.

    Only finished writes are visible; an interrupted one adds nothing.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_report(spark: SparkSession, purpose: str, report: dict) -> str:
    """Store a small job report (counts, paths) as one JSON line."""
    target = new_work_dir(spark, f"reports/{purpose}")
    write_line(spark, target, report)
    log.info("%s: %s", purpose, report)
    return target
