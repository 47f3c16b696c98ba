"""Counting unigram tokens without producing them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming carries the best score and its number of
pieces.  Ties go as in the ``tokenizers`` library: of equally scored paths
the one whose last piece starts first wins.  A character without a piece
of its own costs the lowest score less ten, and counts as its UTF-8 bytes
(with byte fallback) or, joined with its like, as one unknown token.

Scores are added in double precision.  Whole-number scores, as models
trained by merging have them, add up exactly, so the count equals the
tokenizer's for texts of any length.

Null text counts as empty and has no tokens; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, small_slices, text_of
from cropstar.llm.sentencepiece_model import SPACE_MARK, PieceModel, load_model
from cropstar.llm.tokenizing import ChunkCache

#: What an unknown character costs below the lowest score.
UNKNOWN_PENALTY = 10.0


class TokenCounter:
    """Counts the tokens of the best segmentation under unigram scores."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece, score in zip(model.pieces, model.scores):
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(model.scores) - UNKNOWN_PENALTY
        self._cache = ChunkCache(lambda chunks: [self.count_chunk(c) for c in chunks])

    def count_chunk(self, chunk: str) -> int:
        text = chunk.replace(" ", SPACE_MARK)
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self._automaton.iter(text):
            ends[end].append(match)
        # Best score, pieces, and whether the last piece is unknown, up to each position.
        score, count, unknown = [0.0], [0], [False]
        for end, matches in enumerate(ends):
            best = -float("inf")
            single = False
            for length, piece_score in sorted(matches, reverse=True):
                start = end + 1 - length
                single = single or length == 1
                if score[start] + piece_score > best:
                    best, n, lost = score[start] + piece_score, count[start] + 1, False
            if not single and score[end] + self._unknown > best:
                best, lost = score[end] + self._unknown, True
                n = count[end] + (len(text[end].encode()) if self._model.byte_fallback
                                  else not unknown[end])
            score.append(best)
            count.append(n)
            unknown.append(lost)
        return count[-1]

    def count(self, texts: list[str]) -> list[int]:
        return [sum(v) for v in self._cache.values([self._model.chunks(t) for t in texts])]


@lru_cache(maxsize=1)
def _counter(data: bytes) -> TokenCounter:
    return TokenCounter(PieceModel.parse(data))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_chars, n_tokens`` under the pieces and scores of ``model``,
    read as a unigram vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, max_bytes=2 << 20):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array(_counter(model).count(texts), pa.int64())],
                names=["doc_id", "n_chars", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, n_chars long, n_tokens long")


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), load_model())
