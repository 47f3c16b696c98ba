"""Turning documents into fill-in-the-middle training texts.

A document is cut at two line boundaries into prefix, middle and suffix, and
written with the middle last, so that a model learns to fill a gap from both
sides.  The cuts are drawn as ranks among the lines.  An indexable skip list
finds their character offsets: each express lane joins neighbouring nodes of
the lane below and carries how many lines and how many code points they span,
so a descent that adds up widths reaches any rank exactly.

Forms: ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` is
``<S>`` suffix ``<P>`` prefix ``<M>`` middle, and ``plain`` is the text itself:
empty texts, those that hold a marker already, and the share not transformed.
The draws depend on the seed and the document's id alone, so a retried task
gives the same rows.  Null text counts as empty; rows without an id draw as one
with an empty id; repeated rows are cut alike.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from struct import unpack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, small_slices, text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Of 100 documents, those transformed, and of these the ones with the suffix first.
TRANSFORMED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

_OUTPUT = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Finds how many code points precede any rank of a sequence of units."""

    FANOUT = 8

    def __init__(self, widths: list[int]):
        """``widths`` holds the code points of each unit."""
        self._lanes = [([1] * len(widths), widths)]
        while len(self._lanes[-1][0]) > self.FANOUT:
            self._lanes.append(tuple(
                [sum(lower[i:i + self.FANOUT]) for i in range(0, len(lower), self.FANOUT)]
                for lower in self._lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Total width of the first ``rank`` units."""
        node = passed = offset = 0
        for units, widths in reversed(self._lanes):
            node *= self.FANOUT
            while node < len(units) and passed + units[node] <= rank:
                passed += units[node]
                offset += widths[node]
                node += 1
        return offset


def line_widths(text: str) -> list[int]:
    """Code points of each line, its line feed included."""
    *ended, last = text.split("\n")
    return [len(line) + 1 for line in ended] + ([len(last)] if last else [])


def transform_text(text: str, draws: tuple[int, int, int, int], transformed: int = TRANSFORMED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """``(lines, form, prefix length, middle length, output)`` of one text.

    The first two draws choose the cuts, the others whether and in which order
    the parts are rearranged.
    """
    widths = line_widths(text)
    n = len(widths)
    if not text or draws[2] % 100 >= transformed or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = SkipList(widths)
    start, end = (index.code_points_before(rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return n, form, start, end - start, output


def draws_of(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four unsigned 32-bit numbers from the SHA-256 of ``seed:doc_id``."""
    return unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, seed: int = SEED, transformed: int = TRANSFORMED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Each document's training text as ``output``.

    Further columns: ``doc_id``, ``n_lines``, ``form``, and the code points of
    prefix and middle, ``prefix_chars`` and ``middle_chars`` (null if plain).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            ids = batch.column("doc_id").to_pylist()
            rows = [transform_text(text.as_py(), draws_of(seed, doc_id), transformed, suffix_first)
                    for doc_id, text in zip(ids, batch.column("text"))]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, _OUTPUT)


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text, rebuilt from an output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")

    def joined(*order: int) -> Column:
        return F.concat(*[parts[i] for i in order])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform all documents; give checksums of the outputs and of the texts rebuilt from them."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
