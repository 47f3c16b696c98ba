"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are identical,
``period`` being the smallest such distance; it holds at least six words and
four periods, and no neighbouring word continues it.

The words are read once from left to right for each block size 1, 2, 4, ...
The earlier occurrence of the block at hand names a lag (its diagonal in the
matrix of words against words).  While the lag stays, its match length grows;
when it changes, a match that is long enough is emitted as a run at once.
Following each earlier occurrence of a single word would take quadratic time
where a word is frequent.  A block of at least ``period`` words can't recur
within its run at a smaller distance, so its latest occurrence is enough and
all runs are found in ``n log n`` steps.  Larger blocks are left out as soon
as no block of the current size occurs twice, which ends most texts early.

Words are the stretches between ASCII white space.  Null and empty texts have
no words and no runs, repeated rows are judged one by one, and columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstar.llm.common import small_slices, text_of

MIN_WORDS = 6
MIN_PERIODS = 4

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _diagonals(blocks: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs whose period is above ``size / 2`` and up to ``size``.

    ``blocks[i]`` is the first place at which the block starting at ``i`` stands.
    """
    latest = list(range(len(blocks)))
    lag = since = 0
    for at, block in enumerate(blocks):
        distance = at - latest[block]
        latest[block] = at
        if distance != lag:
            if size < 2 * lag <= 2 * size:
                yield since - lag, at - 1 - since + size + lag, lag
            lag, since = distance, at
    if size < 2 * lag <= 2 * size:
        yield since - lag, len(blocks) - 1 - since + size + lag, lag


def find_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as ``(start, length, period)``, by start, then period."""
    places: dict = {}
    blocks = [places.setdefault(word, at) for at, word in enumerate(words)]
    runs, size = [], 1
    while len(places) < len(blocks) and MIN_PERIODS * (size // 2 + 1) <= len(words):
        runs += [run for run in _diagonals(blocks, size) if run[1] >= max(MIN_WORDS, MIN_PERIODS * run[2])]
        places = {}
        blocks = [places.setdefault(pair, at) for at, pair in enumerate(zip(blocks, blocks[size:]))]
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of each run left."""
    if not runs:
        return words
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept) if keep]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        found, texts = [], []
        for text in batch.column("text"):
            words = text.as_py().split()
            runs = find_runs(words)
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            texts.append(b" ".join(collapse(words, runs)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, _RUNS_ARROW), pa.array(texts, pa.binary())],
            names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, its ``runs`` and its ``collapsed`` text.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length``
    and ``period`` by start, then period.  ``collapsed`` holds the words, one
    space apart, without those that lie in a run after its first period.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text"))
    return texts.mapInArrow(_scan, f"doc_id long, runs {_RUNS}, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one and checksums.

    Columns: ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (periods in the run, in thousandths) of the longest run,
    the first of equals, null without runs; ``runs_sha256`` over one line
    ``start,length,period`` per run; ``collapsed_sha256`` over the text left.
    """
    # The greatest of (length, -start, -period) is the longest run, the first of equals.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    summary = periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return summary.select("doc_id", "n_runs", "start", "length", "period",
                          F.expr("1000 * length div period").alias("exponent_milli"),
                          "runs_sha256", "collapsed_sha256")
