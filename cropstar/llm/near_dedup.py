"""Near-duplicate groups by a chosen-path set similarity join.

A document is the set of its word shingles.  Documents with equal sets are
one class from the start, however many copies there are.  The classes then
go down random trees: a node picks a few minhash coordinates, and each
document follows its own values there, so that similar documents keep
meeting while others part.  A node small enough is compared exhaustively,
larger ones branch again.  Each further level loses some pairs in every
tree, so the documents of larger nodes get further independent trees: at any
depth a pair at the threshold fails to meet about once in a million.

Before the exhaustive comparison every node links its documents to its
first one, and crowded nodes also link each document to its closest ones
within small random blocks.  What these links already connect need not be
compared again.  Sketches then tell which documents of a node may be similar
at all; they overlook a pair at the threshold about once in a hundred
thousand.  The full shingle sets of these documents meet in the node, which
returns a link only where it joins two groups: the output grows with the
documents, not with their pairs.

Words are runs of anything but ASCII white space, with A-Z lower-cased.
Texts shorter than a shingle are one shingle of all their words; null and
empty texts, and rows without an id, are linked with nothing.  Rows that
repeat an id belong to one document.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cropstar.llm.common import (key_filter, may_match, read_table, release_worker_model, remove_documents, small_slices,
                                 stored, text_of)
from cropstar.llm.components import components

#: Words per shingle and least similarity, in per cent.
SHINGLE_WORDS, SIMILARITY = 5, 80
#: Trees that all documents go down, and the share of pairs at the threshold
#: that may fail to meet.
TREES, MAX_MISSED = 16, 1e-6
#: Minhash coordinates: all are compared by one byte each, the first ones
#: also lead through the trees by their full value.
COORDINATES, TREE_COORDINATES = 128, 64
#: Coordinates that must agree before a pair is confirmed on full sets.  A
#: pair at the threshold agrees in 102 of 128 on average, and in fewer than
#: this about once in a hundred thousand.
LEAST_AGREEING = 82
#: A node is compared exhaustively up to this many pairs: a fraction of a
#: second's work, against several jobs for another level of branches.
MAX_PAIRS = 1_000_000
#: So many documents at most, so that their shingle sets fit into one task.
MAX_NODE = 10_000
#: Nodes still larger at this depth are compared block by block.
MAX_DEPTH = 8
#: Nodes of more documents than this are crowded.  They are cut into blocks of
#: about this size, in which each document proposes so many closest others.
BLOCK, CLOSEST = 256, 2

_NODES = "node long, id long, n_shingles long"
_RANDOM = np.random.default_rng(11)
_FLIP, _FACTOR = (_RANDOM.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
                  for _ in range(2))
_STEPS = np.arange(1, TREE_COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_CHANCE = np.uint64((1 << 32) / (SIMILARITY / 100 * TREE_COORDINATES))
_WORD_FACTORS = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words."""
    words = text.encode().lower().split()
    if len(words) < width:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(hashes) - width + 1
    return np.unique(_mix(sum(hashes[i:i + n] * _WORD_FACTORS[i] for i in range(width))))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least 32-bit value of each coordinate's hash function over the set."""
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096, None]
        np.minimum(least, (((part ^ _FLIP) * _FACTOR) >> np.uint64(32)).min(axis=0), out=least)
    return least.astype(np.uint32)


def sketch_of(shingles: np.ndarray) -> bytes:
    """One byte for each coordinate, then the full values of the trees' coordinates."""
    least = minhashes(shingles)
    return least.astype(np.uint8).tobytes() + least[:TREE_COORDINATES].tobytes()


def _each_text(compute: Callable[[str], tuple], schema: list[tuple[str, pa.DataType]]):
    """An Arrow function that adds computed columns to ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_model()
        for batch in small_slices(batches, max_bytes=2 << 20):
            columns = zip(*map(compute, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, (_, t) in zip(columns, schema))],
                names=["doc_id", *(n for n, _ in schema)])

    return run


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    def compute(text: str) -> tuple:
        found = shingle_set(text, width)
        if not len(found):
            return 0, None, None
        return len(found), xxh3_128_digest(found.tobytes()), sketch_of(found)

    return texts.mapInArrow(_each_text(compute, [("n_shingles", pa.int64()), ("set_hash", pa.binary()),
                                                 ("sketch", pa.binary())]),
                            "doc_id long, n_shingles long, set_hash binary, sketch binary")


def _compared_part(sketch: str = "sketch") -> Column:
    """The bytes of a sketch that are compared, without the trees' coordinates."""
    return F.substring(sketch, 1, COORDINATES)


def _compared(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _paths(column: pa.Array) -> np.ndarray:
    sketches = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES + 4 * TREE_COORDINATES)
    return np.ascontiguousarray(sketches[:, COORDINATES:]).view(np.uint32)


def _picks(node: np.ndarray) -> np.ndarray:
    """Which coordinates each node branches by.

    Each is picked with a chance of 1 / (threshold * coordinates), so that a
    pair at the threshold meets again in one child on average, while less
    similar pairs die out.
    """
    return (_mix(node[:, None] + _STEPS) >> np.uint64(32)) < _CHANCE


@lru_cache
def trees_needed(levels: int) -> int:
    """How many trees of ``levels`` branchings let at most ``MAX_MISSED`` of the pairs at the threshold part.

    A pair agrees in a binomial number of coordinates.  Given that number,
    the chance to part below a node follows from the chance one level
    deeper.  The trees' first nodes are the same for all pairs, so what they
    pick is counted instead of estimated.
    """
    agreeing = np.arange(TREE_COORDINATES + 1)
    same = SIMILARITY / 100
    share = np.array([comb(TREE_COORDINATES, k) * same ** k * (1 - same) ** (TREE_COORDINATES - k)
                      for k in range(TREE_COORDINATES + 1)])
    parted = np.zeros(TREE_COORDINATES + 1)
    for _ in range(levels - 1):
        parted = (1 - (1 - parted) / (same * TREE_COORDINATES)) ** agreeing
    trees = TREES
    while share @ (1 - agreeing / TREE_COORDINATES * (1 - parted)) ** _picks(
            np.arange(1, trees + 1, dtype=np.uint64)).sum() > MAX_MISSED:
        trees += 1
    return trees


def _branch(levels: int = 1):
    """An Arrow function that sends rows ``node, id, n_shingles, sketch`` down to nodes ``levels`` below theirs."""
    # Rows multiply by 1 / threshold on each level.
    size = max(1, int(10_000 * (SIMILARITY / 100) ** (levels - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                node, row = part.column("node").to_numpy().view(np.uint64), np.arange(part.num_rows)
                paths = _paths(part.column("sketch"))
                for _ in range(levels):
                    parent, at = np.nonzero(_picks(node))
                    row = row[parent]
                    value = paths[row, at].astype(np.uint64)
                    node = _mix(_mix(node[parent] + _STEPS[at]) + value * np.uint64(0xC2B2AE3D27D4EB4F))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), *(pa.array(part.column(c).to_numpy()[row]) for c in (
                        "id", "n_shingles"))], names=["node", "id", "n_shingles"])

    return run


def _planted(reps: DataFrame, first: int, last: int, levels: int) -> DataFrame:
    """Nodes that documents reach after ``levels`` branchings of the trees ``first`` to ``last``."""
    roots = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))
    return reps.select(roots.alias("node"), "id", "n_shingles", "sketch").mapInArrow(_branch(levels), _NODES)


def _whole_nodes(judge: Callable[[pa.Table], pa.RecordBatch]):
    """An Arrow function that hands rows to ``judge`` in whole nodes; they come sorted by node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.RecordBatch | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            joined = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks()
            nodes = joined.column("node").to_numpy()
            last = int(np.searchsorted(nodes, nodes[-1]))
            rest = joined.slice(last).combine_chunks().to_batches()[0]
            if last:
                yield judge(joined.slice(0, last))
        if rest is not None:
            yield judge(pa.Table.from_batches([rest]))

    return run


def _spans(rows: pa.Table) -> Iterator[slice]:
    """Where each node's rows stand."""
    nodes = rows.column("node").to_numpy()
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(nodes)])


def _outside_largest(groups: np.ndarray) -> np.ndarray:
    """The rows outside the largest group: every pair of different groups has one of them."""
    labels, members = np.unique(groups, return_counts=True)
    return np.flatnonzero(groups != labels[members.argmax()])


def _id_pairs(left: list[int], right: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def _closest(rows: pa.Table) -> pa.RecordBatch:
    """Each row with the few rows of other groups that agree with it most."""
    left, right = [], []
    ids, components = rows.column("id").to_numpy(), rows.column("component").to_numpy()
    all_sketches = _compared(rows.column("sketch").combine_chunks())
    for node in _spans(rows):
        groups, sketches = components[node], all_sketches[node]
        if (groups == groups[0]).all():
            continue
        for i in range(len(groups)):
            agreeing = np.where(groups == groups[i], 0, (sketches == sketches[i]).sum(axis=1))
            best = np.argsort(-agreeing, kind="stable")[:CLOSEST]
            best = best[agreeing[best] >= LEAST_AGREEING]
            left += [ids[node][i]] * len(best)
            right += ids[node][best].tolist()
    return _id_pairs(left, right)


def _with_partners(rows: pa.Table) -> pa.RecordBatch:
    """The rows whose sketches agree enough with a row of another group in their node."""
    components, all_sketches = rows.column("component").to_numpy(), _compared(rows.column("sketch").combine_chunks())
    found = np.zeros(rows.num_rows, bool)
    for node in _spans(rows):
        groups, sketches = components[node], all_sketches[node]
        for i in _outside_largest(groups):
            near = (groups != groups[i]) & ((sketches == sketches[i]).sum(axis=1) >= LEAST_AGREEING)
            if near.any():
                found[node] |= near
                found[node.start + i] = True
    return rows.select(["node", "id", "component"]).filter(pa.array(found)).combine_chunks().to_batches(
    )[0] if found.any() else pa.RecordBatch.from_pylist([], rows.select(["node", "id", "component"]).schema)


def _joining_links(rows: pa.Table) -> pa.RecordBatch:
    """Links between similar sets that join groups of a node, one for each two groups joined."""
    left, right = [], []
    ids, components = rows.column("id").to_numpy(), rows.column("component").to_numpy()
    sets = rows.column("shingles").combine_chunks()
    for node in _spans(rows):
        parts = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets[node]]
        sizes = np.array([len(p) for p in parts])
        shingles = np.unique(np.concatenate(parts), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        groups, held = components[node].copy(), np.zeros(len(shingles), bool)
        for i in _outside_largest(groups):
            own = shingles[starts[i]:starts[i] + sizes[i]]
            held[own] = True
            common = np.add.reduceat(held[shingles], starts, dtype=np.int64)
            held[own] = False
            similar = 100 * common >= SIMILARITY * (sizes + sizes[i] - common)
            while len(near := np.flatnonzero(similar & (groups != groups[i]))):
                left.append(ids[node][i])
                right.append(ids[node][near[0]])
                groups[groups == groups[near[0]]] = groups[i]
    return _id_pairs(left, right)


def _in_nodes(rows: DataFrame, judge: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(_whole_nodes(judge), schema)


def _sketched(rows: DataFrame, reps: DataFrame) -> DataFrame:
    return rows.join(reps.select("id", _compared_part().alias("sketch")), "id").select(
        "node", "id", "component", "sketch")


def _blocks(nodes: DataFrame, grouped: DataFrame) -> DataFrame:
    """Rows ``node, id, component`` of crowded nodes, dealt into random blocks that take the nodes' place."""
    block = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("n") / BLOCK))
    return nodes.filter(F.col("n") > BLOCK).join(grouped, "id").select(
        F.xxhash64("node", block).alias("node"), "id", "component")


def _grouped(reps: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document's ``id`` with the ``component`` it belongs to so far."""
    return stored(reps.select("id").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("component")), "near_dedup/groups")


def _agreeing(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """Pairs whose sketches agree in enough coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (_compared(batch.column("sa")) == _compared(batch.column("sb"))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(same >= LEAST_AGREEING))

    return (pairs.join(reps.select(F.col("id").alias("a"), _compared_part().alias("sa")), "a")
            .join(reps.select(F.col("id").alias("b"), _compared_part().alias("sb")), "b")
            .select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Pairs whose full sets are similar enough: 100 * common >= SIMILARITY * united."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("xa"), batch.column("xb")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    held = _full_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), texts, width)
    return stored(pairs.join(held.select(F.col("doc_id").alias("a"), F.col("shingles").alias("xa")), "a")
                  .join(held.select(F.col("doc_id").alias("b"), F.col("shingles").alias("xb")), "b")
                  .select("a", "b", "xa", "xb").mapInArrow(run, "a long, b long"), "near_dedup/links")


def _full_sets(ids: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles`` of the documents with the given ids."""
    asked = stored(ids.distinct(), "near_dedup/asked")
    held = may_match(texts, [F.col("doc_id")], key_filter(asked)).mapInArrow(
        _each_text(lambda t: (shingle_set(t, width).tobytes(),), [("shingles", pa.binary())]),
        "doc_id long, shingles binary")
    return stored(held.join(asked, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"]),
                  "near_dedup/sets")


def _leaves(nodes: DataFrame, reps: DataFrame, grouped: DataFrame) -> Iterator[DataFrame]:
    """Nodes ready for comparison, level by level: rows ``node, id, component``.

    A node whose documents are all connected already is dropped, one with
    few pairs left between different groups is a leaf, others branch.  Their
    documents also go down as many new trees as the next level needs.
    """
    for depth in range(MAX_DEPTH + 1):
        rows = nodes.join(grouped, "id").select("node", "id", "component")
        sizes = (rows.groupBy("node", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
                 .groupBy("node").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
                 .withColumn("pairs", (F.col("n") * F.col("n") - F.col("squares")) / 2).filter("pairs > 0"))
        sizes = stored(sizes.select("node", "n", "pairs"), "near_dedup/sizes")
        small = (F.col("pairs") <= MAX_PAIRS) & (F.col("n") <= MAX_NODE)
        yield rows.join(sizes.filter(small), "node").select("node", "id", "component")
        large = sizes.filter(~small)
        if large.isEmpty():
            return
        if depth < MAX_DEPTH:
            crowded = nodes.join(large, "node").select("node", "id")
            nodes = crowded.join(reps, "id").select("node", "id", "n_shingles", "sketch").mapInArrow(_branch(), _NODES)
            done, needed = trees_needed(depth + 1), trees_needed(depth + 2)
            if needed > done:
                nodes = nodes.union(_planted(reps.join(crowded, "id", "left_semi"), done + 1, needed, depth + 2))
            nodes = stored(nodes, "near_dedup/nodes")
    blocks = F.ceil(F.col("n") / 100).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks)
    blocked = rows.join(large, "node").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    yield blocked.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                         "id", "component")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the least id among the documents that links of
    similar documents reach; that document is ``kept``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    sketches = stored(_sketches(texts, width), "near_dedup/sketches")
    linkable = F.col("doc_id").isNotNull() & F.col("set_hash").isNotNull()
    classes = stored(sketches.filter(linkable).groupBy("set_hash").agg(
        F.min(F.struct(F.col("doc_id").alias("id"), "n_shingles", "sketch")).alias("least"), F.count(F.lit(1)).alias("n"))
        .select("set_hash", "n", "least.*"), "near_dedup/classes")
    reps = classes.select("id", "n_shingles", "sketch")

    nodes = stored(_planted(reps, 1, trees_needed(1), 1), "near_dedup/nodes")
    shared = stored(nodes.groupBy("node").agg(F.min(F.struct("id", "n_shingles")).alias("first"),
                                              F.count(F.lit(1)).alias("n")).filter("n > 1"), "near_dedup/shared")
    nodes = stored(nodes.join(shared, "node").select("node", "id", "n_shingles", "first", "n"), "near_dedup/met")
    # Sets of very different sizes can't be similar.
    sizes = F.least("n_shingles", "first.n_shingles") * 100 >= F.greatest("n_shingles", "first.n_shingles") * SIMILARITY
    stars = nodes.filter((F.col("first.id") != F.col("id")) & sizes).select(
        F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(stored(_agreeing(stars, reps), "near_dedup/stars"), texts, width)

    grouped = _grouped(reps, components(links))
    closest = stored(_in_nodes(_sketched(_blocks(nodes, grouped), reps), _closest, "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near_dedup/closest")
    if not closest.isEmpty():
        links = links.union(_confirmed(closest, texts, width))
        grouped = _grouped(reps, components(links))
    partnered = stored(reduce(DataFrame.union, [
        _in_nodes(_sketched(leaves, reps), _with_partners, "node long, id long, component long")
        for leaves in _leaves(nodes.select("node", "id"), reps, grouped)]), "near_dedup/partnered")
    sets = _full_sets(partnered.select("id"), texts, width).withColumnRenamed("doc_id", "id")
    joining = _in_nodes(partnered.join(sets, "id").select("node", "id", "component", "shingles"),
                        _joining_links, "a long, b long")
    links = links.union(stored(joining, "near_dedup/joining"))

    joined = classes.select("set_hash", "n", "id").join(components(links), F.col("id") == F.col("node"), "left")
    groups = stored(joined.filter("n > 1 or component is not null").select(
        "set_hash", F.coalesce("component", "id").alias("component_id")), "near_dedup/components")
    out = sketches.filter(linkable).join(groups, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).unionByName(
        sketches.filter(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns stay."""
    decisions = stored(near_duplicates(docs, width), "near_dedup/decisions")
    return remove_documents(docs, decisions.filter("not kept").select("doc_id"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
