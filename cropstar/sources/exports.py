"""CSV exports that take each other's place under one name.

An export's name is a folder that holds one small line per finished export.
Each export is written to a folder of its own first, and the line that points
to it comes last.  Readers follow the newest line, so they see one complete
export at any time; a failed one is never seen, and nothing is deleted.  One
job at a time may replace an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cropstar.session import new_work_dir
from cropstar.sources.csv import read_csv, write_csv
from cropstar.sources.tables import read_lines, write_line


def _latest(spark: SparkSession, name: str) -> Row | None:
    return read_lines(spark, name, "turn long, folder string").orderBy(F.desc("turn")).first()


def replace_export(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> str:
    """Export ``tables`` as headed CSV data sets, then switch readers of ``name`` to them."""
    folder = new_work_dir(spark, "exports")
    for table, df in tables.items():
        write_csv(df, f"{folder}/{table}")
    latest = _latest(spark, name)
    turn = latest.turn + 1 if latest else 1
    write_line(spark, f"{name}/{turn:012d}", {"turn": turn, "folder": folder})
    return folder


def read_export(spark: SparkSession, name: str, table: str, schema) -> DataFrame:
    """One table of the newest export under ``name``."""
    latest = _latest(spark, name)
    if latest is None:
        raise FileNotFoundError(f"nothing was exported as {name}")
    return read_csv(spark, f"{latest.folder}/{table}", schema=schema)
