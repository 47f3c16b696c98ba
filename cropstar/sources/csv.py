"""CSV reading and writing that keeps text exactly.

Spark's CSV defaults trim white space on write, split records at line
breaks inside quotes on read, and escape quotes with a backslash.  These
helpers write and read RFC 4180 style CSV: fields holding a comma, quote
or line break are quoted, inner quotes doubled, white space kept, null
written as an empty field.  Empty text and null both read back as null.

``multi_line`` (on by default) lets quoted fields hold line breaks; it
also means a file is read by one task, so large inputs should arrive as
many files.  What is written here does: a file holds a bounded number of rows.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropstar.sources.tables import read_version, write_version


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Rows that one written file holds at most, as one task reads it back.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV data set into a new folder ``path``.

    The write fails if ``path`` exists: an export never deletes or
    overwrites an earlier one.  A newer export goes to a new folder and
    takes the old one's place for its readers.  Longer partitions are cut
    into several files, whose names keep the order of the rows.
    """
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).mode("errorifexists").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV data set, with a schema, inferred types or all text."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def _header_widths(spark: SparkSession, path: str) -> int:
    """The most columns that any file's first line names."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at"))
    firsts = lines.where("_start = 0").groupBy("_path").agg(F.min_by("value", "_at").alias("line"))
    return max((len(next(csv.reader([r["line"]]), [])) for r in firsts.select("line").distinct().collect()),
               default=1)


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str],
                       number: str | None = None) -> DataFrame:
    """Read CSV files as text, binding every field by its file's own header.

    Files may order their columns differently and hold any number of others.
    Each file's first record is its header (its names hold no line breaks);
    every data record gets ``file_name`` (the file's base name) and
    ``line_no`` (1-based data record within the file), and the requested
    ``columns`` are picked by name.  A file without one of them is an error.
    ``number`` names a further column that numbers the data records of all
    files from 1 without gaps, by file name, then place in the file.

    Files are read whole (``multiLine``), so the records of one file are
    read in order by one task and the position of a record in its file is
    its distance from the file's header record.  The records are stored
    once with their positions, so that headers and data come from the same
    reading.  Large drops should arrive as many files.  What holds for a
    whole file is worked out once and broadcast, so records are not shuffled.
    """
    width = _header_widths(spark, path)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    options = {**CSV_OPTIONS, "header": "false", "multiLine": "true", "mode": "PERMISSIVE"}
    raw = read_version(spark, write_version(
        spark.read.options(**options).schema(schema).csv(path).select(
            F.array(*schema.names).alias("_fields"), F.col("_metadata.file_path").alias("_path"),
            F.monotonically_increasing_id().alias("_at")), "csv_records"))
    firsts = raw.groupBy("_path").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_records"))
    headers = raw.select(F.col("_at").alias("_first"), F.col("_fields").alias("_header")).join(
        F.broadcast(firsts), "_first")
    # In a file address only escapes stand for other characters; a plus is a plus.
    name = F.url_decode(F.replace(F.regexp_extract("_path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    earlier = Window.orderBy("file_name", "_path").rowsBetween(Window.unboundedPreceding, -1)
    places = F.array(*[F.array_position("_header", F.lit(c)).cast("int") for c in columns])
    files = read_version(spark, write_version(
        headers.withColumn("file_name", name).select(
            "_path", "_first", "_header", "file_name", places.alias("_places"),
            F.coalesce(F.sum(F.col("_records") - 1).over(earlier), F.lit(0)).alias("_before")), "csv_headers"))
    missing = files.where(F.exists("_places", lambda p: F.coalesce(p, F.lit(0)) == 0)).select("_path", "_header").first()
    if missing:
        raise ValueError(f"{missing['_path']} lacks some of {columns}; its header is {missing['_header']}")
    joined = raw.join(F.broadcast(files.drop("_header")), "_path").where(F.col("_at") > F.col("_first"))
    line_no = F.col("_at") - F.col("_first")
    numbers = [(F.col("_before") + line_no).alias(number)] if number else []
    return joined.select("file_name", line_no.cast("int").alias("line_no"), *numbers, *[
        F.element_at("_fields", F.col("_places")[i]).alias(c) for i, c in enumerate(columns)])
