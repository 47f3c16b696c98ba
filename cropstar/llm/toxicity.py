"""Toxicity scores from a string-kernel support vector machine.

Two words are alike when they share subsequences of three characters; a
subsequence spread over a longer stretch counts less (gap-weighted
subsequence kernel).  An insult with a letter inserted or changed is thus
still close to the insult.  Letters set apart by spaces or punctuation are
also read as one word.  The kernel is approximated by landmarks
(Nystroem): words that labelled toxic texts hold far more often than clean
ones.  A text is described by how close its closest word comes to each
landmark, a linear support vector machine is trained on labelled texts, and
a sigmoid fitted on texts it has not seen turns margins into probabilities.

Training reads at most ``max_texts`` labelled texts; every text is scored
whole.  Null text counts as empty and scores like a text without words.
Without labels of both kinds every text gets the share of toxic labels.
Repeated rows are scored each; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, remove_documents, small_slices, stored, text_of, worker_model
from cropstar.llm.tokenizing import ChunkCache

#: Labelled texts used for training, at most; a fixed hash of the id chooses them.
MAX_TRAINING_TEXTS = 20_000
MAX_LANDMARKS = 192
#: Weight of a subsequence per character that it spans, and the widest span.
DECAY, WIDEST = 0.9, 8
#: Kernel values are raised to this power, which keeps chance likeness low.
POWER = 3
#: Words less like every landmark than this count as unlike.
LEAST_LIKENESS = 0.5

#: Longer words are cut into overlapping parts of this length.
LONGEST_WORD = 48

_EDGES = ".,;:!?|\"'()[]{}<>#$%&*-_=+/\\~`…«»„“”‚‘’"
#: Three or more single letters with spaces or punctuation between them.
_SPACED = re.compile(r"(?<![^\W_])[^\W\d_](?:[\W_]{1,3}[^\W\d_]){2,}(?![^\W_])")
_OFFSETS = [(i, j) for i, j in combinations(range(1, WIDEST), 2)]
#: Texts and words handled at once, which bounds a worker's memory.
SLICE_BYTES, WORDS_AT_ONCE = 2 << 20, 16_384


def words_of(text: str) -> set[str]:
    """Distinct lower-cased words without punctuation at their ends, and words spelled letter by letter."""
    text = text.lower()
    words = {w.strip(_EDGES) for w in text.split()}
    spelled = [re.sub(r"[\W_]+", "", run) for run in _SPACED.findall(text)]
    # The first letter may be a word of its own, such as "a" or "I".
    words.update(spelled, [w[1:] for w in spelled])
    for word in [w for w in words if len(w) > LONGEST_WORD]:
        words.remove(word)
        words.update(word[i:i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD // 2))
    return words


def subsequences(word: str) -> dict[str, float]:
    """Weights of the three-character subsequences of ``word``, scaled to length 1."""
    out: dict[str, float] = {}
    for start in range(len(word) - 2):
        for i, j in _OFFSETS:
            if start + j < len(word):
                key = word[start] + word[start + i] + word[start + j]
                out[key] = out.get(key, 0.0) + DECAY ** (j + 1)
    norm = sum(v * v for v in out.values()) ** 0.5
    return {k: v / norm for k, v in out.items()}


def _lengths(chars: np.ndarray, offsets: list[tuple[int, int]], decay: list[float]) -> np.ndarray:
    """Length of each word's vector of subsequence weights; equal subsequences add up first."""
    length = chars.shape[1]
    wide = chars.astype(np.uint64)
    keys = np.concatenate([(wide[:, :length - j] << np.uint64(42)) | (wide[:, i:length - j + i] << np.uint64(21))
                           | wide[:, j:] for i, j in offsets], axis=1)
    weights = np.repeat(decay, [length - j for _, j in offsets])
    order = np.argsort(keys, axis=1)
    keys = np.take_along_axis(keys, order, axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    sums = np.add.reduceat(weights[order].ravel(), np.flatnonzero(first))
    words = np.repeat(np.arange(len(chars)), first.sum(axis=1))
    return np.sqrt(np.bincount(words, sums * sums, len(chars)))


class WordKernel:
    """Likeness of words to a fixed list of landmarks."""

    _TABLE = 1 << 18

    def __init__(self, landmarks: Sequence[str]):
        self.size = len(landmarks)
        weights: dict[str, np.ndarray] = {}
        for at, word in enumerate(landmarks):
            for key, weight in subsequences(word).items():
                weights.setdefault(key, np.zeros(self.size, np.float32))[at] = weight
        # Row 0 stands for subsequences that no landmark has.
        self._weights = np.array([np.zeros(self.size, np.float32), *weights.values()])
        codes = np.array([[ord(c) for c in k] for k in weights], np.uint32).reshape(-1, 3)
        self._row = np.zeros(self._TABLE, np.int32)
        self._row[self._slot(codes[:, 0], codes[:, 1], codes[:, 2])] = np.arange(1, len(weights) + 1)
        self._cache = ChunkCache(self._likeness, max_entries=200_000)

    def _slot(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        return (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)) >> np.uint32(14)

    def _same_length(self, words: list[str], length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Positions and landmark likeness of those words that are like any landmark.

        The share of a word's weight that falls on the landmarks' subsequences
        bounds its likeness to each (Cauchy-Schwarz inequality), exactly so if
        no subsequence repeats in the word; words below the bound are skipped.
        """
        chars = np.array(words).view(np.uint32).reshape(len(words), length)
        offsets = [(i, j) for i, j in _OFFSETS if j < length]
        rows = [self._row[self._slot(chars[:, :length - j], chars[:, i:length - j + i], chars[:, j:])]
                for i, j in offsets]
        decay = [DECAY ** (j + 1) for _, j in offsets]
        total = sum(d * d * (length - j) for d, (_, j) in zip(decay, offsets))
        shared = sum(d * d * (r > 0).sum(axis=1) for d, r in zip(decay, rows))
        near = np.flatnonzero(shared >= total * LEAST_LIKENESS ** 2)
        for start in range(0, len(near), 256):
            part = near[start:start + 256]
            sums = sum(d * self._weights[r[part]].sum(axis=1) for d, r in zip(decay, rows))
            yield from zip(part.tolist(), np.minimum(sums / _lengths(chars[part], offsets, decay)[:, None], 1))

    def _likeness(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        out: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            if 3 <= len(w) <= LONGEST_WORD:
                by_length.setdefault(len(w), []).append(i)
        blocks = [(length, at[i:i + WORDS_AT_ONCE]) for length, at in by_length.items()
                  for i in range(0, len(at), WORDS_AT_ONCE)]
        for length, at in blocks:
            for i, likeness in self._same_length([words[i] for i in at], length):
                close = np.flatnonzero(likeness >= LEAST_LIKENESS)
                if len(close):
                    out[at[i]] = close, likeness[close] ** POWER
        return out

    def describe(self, texts: list[str]) -> np.ndarray:
        """For each text and landmark, the kernel value of the text's closest word."""
        out = np.zeros((len(texts), self.size), np.float32)
        for row, found in zip(out, self._cache.values([list(words_of(t)) for t in texts])):
            for at, value in filter(None, found):
                row[at] = np.maximum(row[at], value)
        return out


@dataclass
class ToxicityModel:
    """Landmarks, the weight of each, and the sigmoid that turns margins into scores."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, described: np.ndarray) -> np.ndarray:
        margin = described.astype(np.float64) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def _train_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Squared-hinge linear SVM by Newton steps; both classes weigh the same."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9)) * cost
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        active = y * (x @ w) < 1
        xs, c = x[active], share[active]
        new = np.linalg.solve(ridge + (xs * c[:, None]).T @ xs, (xs * c[:, None]).T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def _fit_sigmoid(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt's sigmoid by Newton steps, with his smoothed targets."""
    n_pos, n_neg = (y > 0).sum(), (y < 0).sum()
    target = np.where(y > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    x, w = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                               x.T @ (p - target) + 1e-3 * (w - [1.0, 0.0]))
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 1e-3)), float(w[1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, max_bytes=SLICE_BYTES):
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(w for w in words_of(text) if 3 <= len(w) <= 40)
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([counts[k][w] for w in words], pa.int64()) for k in (1, 0))],
            names=["word", "in_toxic", "in_clean"])


def train(texts: DataFrame, max_texts: int = MAX_TRAINING_TEXTS,
          max_landmarks: int = MAX_LANDMARKS) -> ToxicityModel:
    """Train on rows ``doc_id, text, toxic`` (0 or 1).

    Only numbers of fixed size reach the driver: the counts of the best
    landmark candidates and one short vector per training text.
    """
    texts = texts.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
    texts = stored(texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts), "toxicity/training")
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        odds = np.log((n_toxic + 1e-3) / (n_clean + 1e-3)) if n_toxic or n_clean else -20.0
        return ToxicityModel([], np.zeros(0), 0.0, 1.0, float(odds))
    rates = (F.col("in_toxic") + 0.5) / n_toxic / ((F.col("in_clean") + 0.5) / n_clean)
    landmarks = [r["word"] for r in (
        texts.select("text", "toxic").mapInArrow(_count_words, "word string, in_toxic long, in_clean long")
        .groupBy("word").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .filter((F.col("in_toxic") >= 2) & (rates > 3))
        .orderBy((F.col("in_toxic") * F.log(rates)).desc(), "word").limit(max_landmarks).collect())]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = WordKernel(landmarks)
        for batch in small_slices(batches, max_bytes=SLICE_BYTES):
            rows = [r.tobytes() for r in kernel.describe(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())],
                                             names=["toxic", "described"])

    rows = texts.select("text", "toxic").mapInArrow(describe, "toxic int, described binary").collect()
    x = np.array([np.frombuffer(r["described"], np.float32) for r in rows], np.float64).reshape(len(rows), -1)
    y = np.array([1.0 if r["toxic"] else -1.0 for r in rows])
    kernel = WordKernel(landmarks)
    among = kernel.describe(landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2 + 1e-3 * np.eye(len(landmarks)))
    whiten = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    x = x @ whiten
    unseen = np.arange(len(x)) % 4 == 0
    if len(set(y[unseen])) < 2 or len(set(y[~unseen])) < 2:
        unseen = np.ones(len(x), bool)
        weights, bias = _train_svm(x, y)
    else:
        weights, bias = _train_svm(x[~unseen], y[~unseen])
    slope, shift = _fit_sigmoid(x[unseen] @ weights + bias, y[unseen])
    return ToxicityModel(landmarks, whiten @ weights, bias, slope, shift)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = worker_model(WordKernel, tuple(model.landmarks))
        for batch in small_slices(batches, max_bytes=SLICE_BYTES):
            values = model.probability(kernel.describe(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Labelled texts outside the held-out fifth, at most ``max_texts``."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts))
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).join(
        F.broadcast(chosen), "doc_id")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns stay."""
    scores = stored(score(docs, train(training_texts(docs, labels))), "toxicity/scores")
    return remove_documents(docs, scores.filter(F.col("score") >= threshold).select("doc_id"))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a fifth of the labels is held out to judge the scores by."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return score(docs, train(training_texts(docs, labels))).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
