"""Helpers shared by the text operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.session import new_work_dir

#: Key filters hold at most this many slots, whatever the number of keys, so
#: that a filter can always be broadcast (a few MB).
FILTER_SLOTS = 1 << 20
_SLOT = "__slot_of_key"
#: Size of the Arrow batches in which stored steps pass rows to Python.
BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@contextmanager
def _bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers in batches of about ``BATCH_BYTES``; then the session's own limit holds again.

    Spark's usual batches of whole texts take tens of MB outside the heap for
    each task, and as much again in its worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps, retries and lost executors reread
    the files instead of computing the rows again.
    """
    path = new_work_dir(df.sparkSession, f"llm/{purpose}")
    with _bounded_batches(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text with null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_SLOTS)).cast("int")


def key_filter(keys: DataFrame) -> DataFrame:
    """A filter over the rows of ``keys``: one row per taken slot, at most ``FILTER_SLOTS``."""
    return keys.select(_slot(*[F.col(c) for c in keys.columns]).alias(_SLOT)).distinct()


def may_match(df: DataFrame, keys: list[Column], slots: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose keys may be in the filter (``left_anti``: rows whose keys surely are not).

    False positives are possible, false negatives are not; the filter is
    broadcast, so wide rows are not shuffled to be thrown away.
    """
    return df.join(F.broadcast(slots), _slot(*keys) == F.col(_SLOT), how)


def remove_documents(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``removed`` (one column ``doc_id``); all columns stay.

    Rows without an id stay.  Only rows that may be removed are shuffled.
    """
    removed = removed.select(F.col("doc_id").alias("__removed_id")).distinct()
    slots = key_filter(removed)
    wrapped = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("__row"))
    key = F.col("__row.doc_id")
    clear = may_match(wrapped, [key], slots, "left_anti")
    checked = may_match(wrapped, [key], slots).join(removed, key == F.col("__removed_id"), "left_anti")
    return clear.unionByName(checked).select("__row.*")


_models: dict[tuple, object] = {}


def worker_model(build: Callable, *args):
    """``build(*args)``, kept in the worker process for the tasks that follow.

    A process keeps one model at a time.  It outlives its stage, and goes
    before the next operator's model is built, so that the two never add up.
    """
    if (build, args) not in _models:
        release_worker_model()
        _models[build, args] = build(*args)
    return _models[build, args]


def release_worker_model() -> None:
    """Free the memory of an earlier operator's model in this worker process."""
    if _models:
        _models.clear()
        # Models and their caches refer to each other, so clearing alone frees nothing yet.
        gc.collect()


def small_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                 max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each.

    A batch always holds at least one row, so very long texts come alone.
    At the end unused memory goes back to the system, as later stages run in
    the same worker processes.
    """
    for batch in batches:
        size = max(1, batch.column(column).nbytes)
        rows = max(1, int(batch.num_rows * max_bytes / size))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
