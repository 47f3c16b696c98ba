"""Nearest neighbours by inverted lists and an adaptive scan of dimensions.

Vectors are scaled to length 1 and turned by a random rotation, after which
the distance over the first d of D dimensions estimates the whole one.
Each vector goes to the list of its nearest centre, and a query visits the
lists nearest to it.  Within a list, dimensions are read in column blocks;
a candidate is given up as soon as a hypothesis test on its partial
distance says that it cannot be among the nearest found so far.  What is
left is scored exactly, in double precision, on the original vectors.

Centres, and the number of lists to visit, come from a bounded sample: as
many as find the wanted share of the sample's true neighbours.  Lists are
cut into blocks of bounded size on both sides, so that a list holding a
third of all vectors is still shared by many tasks.

Rows whose vector is null, zero, holds null or non-finite components or
has another length than most take no part.  Rows that repeat a ``vec_id``
are candidates each, but never for queries with that id.  Extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropstar.llm.common import read_table, stored

#: Vectors sampled for centres and for tuning, at most.
SAMPLE = 20_000
MAX_LISTS = 1024
#: Share of true neighbours that the visited lists must hold on the sample.
TARGET_RECALL = 0.97
#: Dimensions per column block, and the test's width in standard errors.
COLUMNS, WIDTH = 16, 2.1
#: Vectors and queries per block of a list.
BLOCK = 8192
_RESULT = "query_id long, vec_id long, score double"


@dataclass
class Lists:
    """Centres of the lists in rotated space, the rotation, and how many lists to visit."""

    rotation: np.ndarray
    centres: np.ndarray
    visits: int

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ self.rotation).astype(np.float32)

    def nearest(self, rotated: np.ndarray, n: int) -> np.ndarray:
        near = rotated @ self.centres.T - 0.5 * (self.centres ** 2).sum(axis=1)
        return np.argsort(-near, axis=1, kind="stable")[:, :n]


def fit_lists(sample: np.ndarray, k: int, target: float = TARGET_RECALL, seed: int = 5) -> Lists:
    """Centres by k-means on ``sample``, visits tuned by brute force on some of its rows."""
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    n_lists = max(1, min(MAX_LISTS, int(len(sample) ** 0.5 / 2)))
    lists = Lists(rotation, np.zeros((1, dims), np.float32), 1)
    x = lists.rotated(sample)
    lists.centres = x[rng.permutation(len(x))[:n_lists]]
    for _ in range(8):
        home = lists.nearest(x, 1)[:, 0]
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, home, x)
        sizes = np.bincount(home, minlength=n_lists)[:, None]
        lists.centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), lists.centres).astype(np.float32)
    home = lists.nearest(x, 1)[:, 0]
    tried = rng.permutation(len(x))[:300]
    near = x[tried] @ x.T
    near[np.arange(len(tried)), tried] = -np.inf
    found = np.argsort(-near, axis=1)[:, :k]
    rank = np.argsort(lists.nearest(x[tried], n_lists), axis=1)
    needed = np.sort(np.take_along_axis(rank, home[found], axis=1).ravel())
    lists.visits = int(needed[min(len(needed) - 1, int(target * len(needed)))]) + 1
    return lists


def exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal scores wherever they lie."""
    query, vectors = query.astype(np.float64), vectors.astype(np.float64)
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1))
                                            * np.sqrt((query * query).sum()))


def scan(query: np.ndarray, columns: list[np.ndarray], k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to a rotated ``query``.

    ``columns`` are blocks of dimensions.  The first rows are measured in
    full for a first bound; the rest are given up block by block.
    """
    n, dims = len(columns[0]), len(query)
    parts = np.split(query, np.cumsum([c.shape[1] for c in columns])[:-1])
    head = min(n, max(256, 4 * k))
    distance = sum(((c[:head] - q) ** 2).sum(axis=1) for c, q in zip(columns, parts))
    bound = np.partition(distance, min(k, head) - 1)[min(k, head) - 1] if head >= k else np.inf
    rows, partial, seen = np.arange(head, n), np.zeros(n - head, np.float32), 0
    for c, q in zip(columns, parts):
        partial = partial + ((c[rows] - q) ** 2).sum(axis=1)
        seen += len(q)
        limit = bound * (1 if seen == dims else seen / dims * (1 + WIDTH / seen ** 0.5) ** 2) + 1e-5
        stay = partial <= limit
        rows, partial = rows[stay], partial[stay]
    rows, distance = np.r_[np.arange(head), rows], np.r_[distance, partial]
    if len(rows) <= k:
        return rows
    return rows[distance <= np.partition(distance, k - 1)[k - 1] + 1e-5]


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda v: v != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors (vec_id, embedding)`` to each row where ``is_query``.

    Returns ``query_id, rank, vec_id, score`` with the cosine as score,
    nearest first and ties to the smaller ``vec_id``.
    """
    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), embedding.alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.filter(F.col("vec_id").isNotNull() & _usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    ranked = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], ranked)
    dims, total = sizes["dims"], sizes["count"]
    rows = rows.filter(F.size("v") == dims)
    chosen = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= (1 << 30) * 1.2 * SAMPLE / total)
    lists = fit_lists(np.array([r["v"] for r in chosen.select("v").limit(SAMPLE).collect()] or
                               [rows.first()["v"]]), k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = lists.nearest(lists.rotated(_matrix(batch.column("v"), dims)), lists.visits)
                visits = [n if q else None for n, q in zip(near.tolist(), batch.column("is_query").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("v"), pa.array(near[:, 0], pa.int32()),
                     pa.array(visits, pa.list_(pa.int32()))], names=["vec_id", "v", "list", "visits"])

    placed = stored(rows.mapInArrow(assign, "vec_id long, v array<double>, list int, visits array<int>"),
                    "nearest/placed")
    # A list without enough rows can't answer alone: small inputs visit everything.
    if total <= 4 * k * len(lists.centres):
        every = F.sequence(F.lit(0), F.lit(len(lists.centres) - 1)).cast("array<int>")
        placed = placed.withColumn("visits", F.when(F.col("visits").isNotNull(), every))
    queries = placed.filter("visits is not null").select("vec_id", "v", F.explode("visits").alias("list"))
    # At most MAX_LISTS rows each.
    n_blocks = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("v_blocks")).join(
        queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("q_blocks")), "list")

    def blocked(df: DataFrame, role: str, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.col(own)).cast("int")
        return df.join(F.broadcast(n_blocks), "list").select(
            *[F.col(c).alias(f"{role}_{c}") for c in ("list", "vec_id", "v")], mine.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            originals, ids = _matrix(held.column("held_v"), dims), held.column("held_vec_id").to_numpy()
            turned = lists.rotated(originals)
            columns = [np.ascontiguousarray(turned[:, i:i + COLUMNS]) for i in range(0, dims, COLUMNS)]
            q = _matrix(asked.column("asked_v"), dims)
            for query_id, original, query in zip(asked.column("asked_vec_id").to_numpy(), q, lists.rotated(q)):
                own = int((ids == query_id).sum())
                near = scan(query, columns, k + own)
                near = near[ids[near] != query_id]
                scores = exact_scores(original, originals[near])
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns_out = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns_out, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    found = (blocked(queries, "asked", "q_blocks", "v_blocks").groupBy("asked_list", "v_blocks", "q_blocks")
             .cogroup(blocked(placed, "held", "v_blocks", "q_blocks").groupBy("held_list", "v_blocks", "q_blocks"))
             .applyInArrow(search, _RESULT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows to every embedding whose id is divisible by 50."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
