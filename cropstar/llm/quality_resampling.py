"""Importance resampling towards texts of good quality.

Two generative models over hashed words and word pairs are counted: one on
texts labelled as good (the target), one on all texts (the raw corpus).  A
document's log weight is how much likelier the target model makes it, taken
per n-gram and scaled to an excerpt of fixed length, so that long documents
are neither favoured nor punished.  Adding Gumbel noise and keeping the
highest keys draws documents without replacement in proportion to their
weights.

The raw model counts every document; the target model reads at most
``MAX_TARGET_TEXTS`` labelled ones.  Null and empty texts weigh 0 in logs.
Without target texts all weights are equal.  Rows that repeat an id get the
same noise.  An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, small_slices, stored, text_of

BUCKETS = 10_000
MAX_TARGET_TEXTS = 50_000
#: N-grams of the excerpt that a document's weight stands for.
EXCERPT = 100
#: Share of the documents that the draw keeps.
KEEP_SHARE = 0.5
_TOKENS = re.compile(r"\w+|[^\w\s]")


def hashed_ngrams(text: str) -> np.ndarray:
    """Bucket numbers of the text's words, punctuation marks and pairs of them."""
    words = np.fromiter(map(crc32, map(str.encode, _TOKENS.findall(text.lower()))), np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) \
        >> np.uint64(20)
    return (np.r_[words, pairs] % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in small_slices(batches):
        for text in batch.column("text").to_pylist():
            counts += np.bincount(hashed_ngrams(text), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def ngram_model(texts: DataFrame) -> np.ndarray:
    """Log probabilities of the buckets, with one added to each count."""
    rows = (texts.select(text_of().alias("text")).mapInArrow(_count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.ones(BUCKETS)
    for r in rows:
        counts[r["bucket"]] += r["n"]
    return np.log(counts / counts.sum())


def weigh(docs: DataFrame, target: np.ndarray, raw: np.ndarray) -> DataFrame:
    """``doc_id, log_weight`` of each document."""
    ratio = target - raw

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            grams = map(hashed_ngrams, batch.column("text").to_pylist())
            weights = [float(ratio[g].mean() * EXCERPT) if len(g) else 0.0 for g in grams]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())],
                                             names=["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int, direct: int = 10_000) -> float:
    """The exact ``k``-th largest value, by counting in ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        inside = df.filter(F.col(column).between(low, high))
        step = (high - low) / 1000
        if k <= direct or step <= abs(high) * 1e-15:
            return inside.orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]
        at = F.least(F.floor((F.lit(high) - F.col(column)) / step), F.lit(999))
        bins = inside.groupBy(at.alias("at")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy("at")
        for r in bins.collect():
            if k <= r["n"]:
                if r["low"] == r["high"]:
                    return r["low"]
                low, high = r["low"], r["high"]
                break
            k -= r["n"]


def resample(docs: DataFrame, target_texts: DataFrame, keep_share: float = KEEP_SHARE,
             seed: int = 17) -> DataFrame:
    """``doc_id, log_weight, draw_key, selected``; ``keep_share`` of the documents are selected."""
    target = ngram_model(target_texts)
    raw = ngram_model(docs)
    if np.ptp(target) == 0:
        target = raw
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = stored(weigh(docs, target, raw).withColumn(
        "draw_key", F.col("log_weight") - F.log(-F.log(uniform))), "quality/keys")
    k = int(drawn.count() * keep_share)
    least = kth_largest(drawn, "draw_key", k) if k else float("inf")
    return drawn.withColumn("selected", F.col("draw_key") >= least)


def target_texts(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TARGET_TEXTS) -> DataFrame:
    """Texts labelled as good, at most ``max_texts``, chosen by a hash of the id."""
    good = (labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    return docs.select("doc_id", "text").join(F.broadcast(good), "doc_id")


def resample_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw half of all documents, favouring those that read like texts labelled as good."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return resample(docs, target_texts(docs, labels))
