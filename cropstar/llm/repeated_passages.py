"""Removing passages that occur more than once anywhere in the corpus.

A passage is a window of consecutive words.  The least hash among a
window's short word runs is its minimiser; neighbouring windows mostly
share one, so a document falls into stretches of windows with one
minimiser each.  Equal windows have equal minimisers, and this is used in
three steps:

1. Every stretch is reported by its minimiser and a digest.  Minimisers seen
   once belong to unique windows.
2. Where all stretches of a minimiser have the same digest, all their
   windows are repeated.  Copied documents end here; no text is moved.
3. Where stretches differ, one of each digest travels as a packed string to
   its minimiser's bucket, and sorting the bucket's windows shows which
   occur again.  Minimisers with very many surroundings (a line that a large
   part of the corpus shares) would make such a bucket large; their windows
   are counted by hash instead, with map-side sums.

Words are runs of anything but ASCII white space and compare exactly.  Null
text counts as empty.  Repeated rows repeat each other's windows.  Extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cropstar.llm.common import key_filter, may_match, read_table, small_slices, stored, text_of

WINDOW_WORDS = 35
#: Words per run of which the minimiser is chosen.
RUN_WORDS = 8
#: Different surroundings from which on a minimiser's windows are counted by hash.
MANY_SURROUNDINGS = 1000

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, RUN_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_DOC = ["doc", "version"]


def stretches(words: list[bytes], window: int = WINDOW_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """``first window, number of windows, minimiser, digest`` of each stretch."""
    if len(words) < window:
        return
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - RUN_WORDS + 1
    runs = sum(hashes[i:i + n] * _FACTORS[i] for i in range(RUN_WORDS))
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # First place of the least value among each window's runs, doubling the
    # width covered.  A stretch ends where that place changes, so that no two
    # windows of one stretch are equal, even in text that repeats itself.
    span, covered = window - RUN_WORDS + 1, 1
    place = np.arange(n)
    while covered < span:
        step = min(covered, span - covered)
        left, right = place[:-step], place[step:]
        place = np.where(runs[left] <= runs[right], left, right)
        covered += step
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    minimisers = runs[place[starts]].view(np.int64).tolist()
    for start, end, minimiser in zip(starts.tolist(), [*starts[1:].tolist(), len(place)], minimisers):
        digest = xxh3_64_intdigest(b" ".join(words[start:end + window - 1]))
        yield start, end - start, minimiser, digest - (1 << 63)


def _report(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, max_bytes=4 << 20):
            doc, version = (batch.column(c).to_pylist() for c in _DOC)
            rows = [(d, v, *s) for d, v, t in zip(doc, version, batch.column("text").to_pylist())
                    for s in stretches(t.encode().split(), window)]
            if rows:
                columns = zip(zip(*rows), [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.int64()] * 2)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns],
                                                 names=[*_DOC, "first", "n", "minimiser", "digest"])

    return run


def _pack(window: int):
    """Texts with their wanted stretches to packed strings, or windows' hashes where ``many``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, max_bytes=4 << 20):
            rows = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                words = text.encode().split()
                for s in wanted:
                    part = words[s["first"]:s["first"] + s["n"] + window - 1]
                    if s["many"]:
                        rows.extend((s["minimiser"], s["digest"], i, xxh3_128_digest(b" ".join(part[i:i + window])),
                                     None) for i in range(s["n"]))
                    else:
                        rows.append((s["minimiser"], s["digest"], None, None, b" ".join(part)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["minimiser", "digest", "at", "window", "packed"])

    return run


def _repeated_in_bucket(strings: list[tuple[int, int, bytes]], window: int) -> list[tuple[int, int, int]]:
    """``minimiser, digest, window`` of the windows that the bucket's strings hold more than once."""
    held = []
    for minimiser, digest, packed in strings:
        words = packed.split(b" ")
        held.extend((b" ".join(words[i:i + window]), minimiser, digest, i) for i in range(len(words) - window + 1))
    held.sort()
    same = [a[0] == b[0] for a, b in zip(held, held[1:])]
    return [h[1:] for h, before, after in zip(held, [False, *same], [*same, False]) if before or after]


def _count_buckets(window: int):
    """Rows come sorted by minimiser; one bucket is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket: list[tuple[int, int, bytes]] = []
        found: list[tuple[int, int, int]] = []

        def result() -> pa.RecordBatch:
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int32()))], names=["minimiser", "digest", "at"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("minimiser", "digest", "packed"))):
                if bucket and bucket[0][0] != row[0]:
                    found += _repeated_in_bucket(bucket, window)
                    bucket = []
                bucket.append(row)
            yield result()
            found = []
        found += _repeated_in_bucket(bucket, window)
        yield result()

    return run


def _remove(window: int):
    """Drop the words that repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = text.encode().split()
                if ranges:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for r in ranges:
                        edges[r["first"]] += 1
                        edges[r["last"] + window] -= 1
                    stays = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
                else:
                    stays = range(len(words))
                n_words.append(len(words))
                n_removed.append(len(words) - len(stays))
                kept.append(b" ".join([words[i] for i in stays] if ranges else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: texts without words in repeated windows.

    Every occurrence goes, the first one too.  Windows are judged on the
    input, and the words that stay are joined by one space.
    """
    # Rows that repeat an id are told apart by their text.
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                        F.xxhash64(text_of()).alias("version"), text_of().alias("text"))
    seen = stored(texts.select(*_DOC, "text").mapInArrow(
        _report(window), "doc long, version long, first int, n int, minimiser long, digest long"), "passages/stretches")
    again = stored(seen.groupBy("minimiser").agg(
        F.count(F.lit(1)).alias("times"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .filter("times > 1").select("minimiser", "times", (F.col("low") == F.col("high")).alias("equal")),
        "passages/minimisers")
    marked = stored(may_match(seen, [F.col("minimiser")], key_filter(again.select("minimiser")))
                    .join(again, "minimiser"), "passages/marked")

    surroundings = stored(marked.filter("not equal").groupBy("minimiser", "digest").agg(
        F.min(F.struct(*_DOC, "first", "n")).alias("one"), F.count(F.lit(1)).alias("copies")), "passages/surroundings")
    many = surroundings.groupBy("minimiser").agg((F.count(F.lit(1)) > MANY_SURROUNDINGS).alias("many"))
    wanted = stored(surroundings.join(many, "minimiser").groupBy(F.col("one.doc"), F.col("one.version")).agg(
        F.collect_list(F.struct("one.first", "one.n", "minimiser", "digest", "many")).alias("wanted")),
        "passages/wanted")
    keys = [F.col(c) for c in _DOC]
    packed = stored(may_match(texts, keys, key_filter(wanted.select(*_DOC))).dropDuplicates(_DOC)
                    .join(wanted, _DOC).select("text", "wanted").mapInArrow(
                        _pack(window), "minimiser long, digest long, at int, window binary, packed binary"),
                    "passages/packed")
    sorted_out = (packed.filter("packed is not null").select("minimiser", "digest", "packed")
                  .repartition("minimiser").sortWithinPartitions("minimiser")
                  .mapInArrow(_count_buckets(window), "minimiser long, digest long, at int"))
    by_hash = packed.filter("window is not null")
    common = stored(by_hash.groupBy("window").count().filter("count > 1").select("window"), "passages/windows")
    # A digest with copies is repeated as a whole; others where the bucket says so.
    partly = stored(sorted_out.unionByName(by_hash.join(common, "window").select("minimiser", "digest", "at"))
                    .groupBy("minimiser", "digest").agg(F.collect_set("at").alias("at"))
                    .unionByName(surroundings.filter("copies > 1").select(
                        "minimiser", "digest", F.array().cast("array<int>").alias("at")))
                    .groupBy("minimiser", "digest").agg(
                        F.flatten(F.collect_list("at")).alias("at"), F.min(F.size("at")).alias("least")),
                    "passages/verdicts")
    whole = F.struct("first", (F.col("first") + F.col("n") - 1).alias("last"))
    single = F.transform("at", lambda i: F.struct((F.col("first") + i).alias("first"), (F.col("first") + i).alias("last")))
    ranges = marked.filter("equal").select(*_DOC, F.array(whole).alias("r")).unionByName(
        marked.filter("not equal").join(partly, ["minimiser", "digest"]).select(
            *_DOC, F.when(F.col("least") == 0, F.array(whole)).otherwise(single).alias("r")))
    # Copies of a row report their stretches each; one report is enough.
    ranges = stored(ranges.distinct().groupBy(*_DOC).agg(F.flatten(F.collect_list("r")).alias("ranges")),
                    "passages/ranges")
    slots = key_filter(ranges.select(*_DOC))
    clear = may_match(texts, keys, slots, "left_anti").select(
        "doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    touched = may_match(texts, keys, slots).join(ranges, _DOC, "left").select("doc_id", "text", "ranges")
    return clear.unionByName(touched).mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
