"""Packing token streams into fixed windows by concatenation and cutting.

All documents form one stream in partition order.  The first pass encodes
each partition and numbers its tokens from 0; prefix sums over the
partitions' totals (one row per task) then give every document its global
offset, and Spark cuts the stream at multiples of the sequence length.  A document that crosses a cut gives one piece on either side.
Only the last sequence can be shorter than the others, so that padding is
less than one sequence for the whole corpus.

Null text counts as empty: such a document is its end id alone.  Repeated
rows are packed as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, small_slices, stored, text_of, worker_model
from cropstar.llm.tokenizing import WordEncoder

SEQUENCE_TOKENS = 4096
#: The id that ends each document.
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

_ENCODED = "part int, start_in_part long, n_ids long, doc_id long, ids binary"


def _encoder(tokenizer_json: str, end_id: int):
    """Encode partitions with a tokenizer that drops white space between words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_model(WordEncoder, tokenizer_json)
        part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], encoder.dtype).tobytes()
        for batch in small_slices(batches, max_bytes=2 << 20):
            ids = [np.frombuffer(i + end, encoder.dtype).astype("<u4").tobytes()
                   for i in encoder.encode(batch.column("text").to_pylist())]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes),
                 batch.column("doc_id"), pa.array(ids, pa.binary())],
                names=["part", "start_in_part", "n_ids", "doc_id", "ids"])

    return run


def _pieces(sequence_tokens: int) -> Column:
    """Where a document's ids meet each sequence that they touch, with the ids there."""
    at, end = F.col("at"), F.col("at") + F.col("n_ids")

    def piece(sequence: Column) -> Column:
        first = F.greatest(sequence * sequence_tokens, at)
        length = F.least((sequence + 1) * sequence_tokens, end) - first
        return F.struct((first - at).alias("start"), length.alias("length"), sequence.alias("sequence_id"),
                        (first - sequence * sequence_tokens).alias("offset"),
                        F.substring("ids", ((first - at) * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    touched = F.expr(f"sequence(at div {sequence_tokens}, (at + n_ids - 1) div {sequence_tokens})")
    return F.transform(touched, piece)


def encode_stream(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, at, n_ids, ids``: each document's ids with the end id (little-endian
    unsigned 32-bit integers) and its global offset in the corpus' token stream."""
    encoded = stored(docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
                     .mapInArrow(_encoder(tokenizer_json, end_id), _ENCODED), "packing/ids")
    totals = encoded.groupBy("part").agg(
        F.max(F.col("start_in_part") + F.col("n_ids")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return encoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("at"), "n_ids", "ids")


def pack(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents: their ids, and where these lie in which sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32`` (of the piece's ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` (little-endian
    unsigned 32-bit integers).  A sequence is its pieces' ids in order of ``offset``.
    """
    return (encode_stream(docs, tokenizer_json, end_id)
            .select("doc_id", F.col("n_ids").alias("doc_tokens"), F.inline(_pieces(sequence_tokens)))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset", "ids"))


def load_tokenizer(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer's JSON text; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), load_tokenizer()).drop("ids")
