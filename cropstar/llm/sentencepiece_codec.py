"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model protobuf is read into a ``tokenizers`` model: a unigram model
keeps its scores, a BPE model gets its merges rebuilt from the scores
(better-scored pieces merge first), and bytes stand in for characters
outside the vocabulary.  Distinct text chunks are encoded once and kept while
they stay frequent.  The same chunks also go through the SentencePiece
library itself; where the two differ, SentencePiece's ids are taken and
the chunk is counted as corrected.

Null text counts as empty and has no ids.  Repeated rows are encoded each
on their own; other columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, small_slices, text_of, worker_model
from cropstar.llm.sentencepiece_model import BYTE, CONTROL, SPACE_MARK, UNKNOWN, PieceModel, load_model
from cropstar.llm.tokenizing import ChunkCache


#: Chunks encoded at once: an encoding takes far more memory than its ids.
CHUNKS_AT_ONCE = 2_048


def build_tokenizer(model: PieceModel):
    """A ``tokenizers.Tokenizer`` that gives the ids of ``model``.

    It expects the dummy space before the text; spaces become the mark.
    """
    from tokenizers import Tokenizer, models, normalizers

    if model.is_bpe:
        ids = {p: i for i, p in enumerate(model.pieces)}
        ranked = sorted((i for i, t in enumerate(model.types) if t not in (UNKNOWN, CONTROL, BYTE)),
                        key=lambda i: -model.scores[i])
        merges = [(piece[:k], piece[k:]) for piece in (model.pieces[i] for i in ranked)
                  for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        core = models.BPE(ids, merges, unk_token=model.pieces[model.unk_id], fuse_unk=True,
                          byte_fallback=model.byte_fallback)
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores)), model.unk_id, model.byte_fallback)
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARK)
    return tokenizer


class SentencePieceCodec:
    """Encodes and decodes texts; keeps a bounded cache of chunks.

    What only encoding needs is built when it first encodes.
    """

    def __init__(self, data: bytes):
        self._data = data
        self.model = PieceModel.parse(data)
        self._cache = ChunkCache(self._encode_chunks, max_entries=150_000)
        self._bytes = [bytes([int(p[3:-1], 16)]) if t == BYTE else b"" if t == CONTROL
                       else p.replace(SPACE_MARK, " ").encode()
                       for p, t in zip(self.model.pieces, self.model.types)]
        self._bytes[self.model.unk_id] = " ⁇ ".encode()

    @cached_property
    def _tokenizer(self):
        return build_tokenizer(self.model)

    @cached_property
    def _reference(self):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        # The chunks already carry the dummy space.
        proto = sentencepiece_model_pb2.ModelProto.FromString(self._data)
        proto.normalizer_spec.add_dummy_prefix = False
        return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _encode_chunks(self, chunks: list[str]) -> list[tuple[bytes, bool]]:
        out, tokenize = [], self._tokenizer.model.tokenize
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[start:start + CHUNKS_AT_ONCE]
            # Chunks need no pre-tokenizer, so the tokenizer's model takes them as they are.
            ours = ([t.id for t in tokenize(c.replace(" ", SPACE_MARK))] for c in part)
            theirs = self._reference.encode(part, num_threads=2)
            out += [(struct.pack(f"<{len(b)}I", *b), a != b) for a, b in zip(ours, theirs)]
        return out

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[int]]:
        """Each text's ids (little-endian unsigned 32-bit) and its number of corrected chunks."""
        found = self._cache.values([self.model.chunks(t) for t in texts])
        return ([b"".join(map(itemgetter(0), v)) for v in found],
                [sum(map(itemgetter(1), v)) for v in found])

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())) \
            .decode("utf-8", "replace")
        return text[1:] if self.model.add_dummy_prefix and text.startswith(" ") else text


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text, ids, n_corrected``; ``ids`` are little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, max_bytes=2 << 20):
            ids, corrected = worker_model(SentencePieceCodec, model).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(ids, pa.binary()),
                 pa.array(corrected, pa.int64())], names=["doc_id", "text", "ids", "n_corrected"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, text string, ids binary, n_corrected long")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` with their ``ids`` decoded into ``decoded``."""
    schema = encoded.withColumn("decoded", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "ids", max_bytes=4 << 20):
            texts = [worker_model(SentencePieceCodec, model).decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and report sizes, digests and the round trip."""
    model = load_model()
    both = decode(encode(read_table(spark, tables_dir, "documents"), model), model)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"), "n_corrected",
                       F.sha2("decoded", 256).alias("decoded_sha256"),
                       (F.col("decoded") == F.col("text")).alias("round_trip"))
