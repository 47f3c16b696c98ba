"""Continuous ingestion of the JSON record feed with Structured Streaming.

The feed is a folder of files with one row per arrived JSON line:
``file_name``, ``line_no``, ``arrived_at`` and ``value``.  A streaming
query reads it with an explicit schema and hands each micro-batch to
:class:`FeedSink`, which

* keeps each line once: copies within the batch, and lines that an earlier
  batch has decided, are left out, in whatever order the files are read;
* classifies the lines and checks their dimension ids, exactly as the
  batch append does (:mod:`cropstar.operators.records`);
* numbers the accepted records after the highest id appended so far;
* writes the accepted rows (the fact table's new rows), the rejects and
  the running per-region partial aggregates into a fresh attempt folder;
* and finally records a commit for the batch id.

A batch id that already has a commit is skipped, so a batch replayed
after a failure or restart adds nothing; an attempt without a commit is
never read.  The streaming checkpoint keeps the source offsets, and the last
commit names the id counter, the aggregates and the lines decided so far, so
a stopped query resumes where it left off.

The decided lines are looked up in an index sorted by file name, which every
``BATCHES_PER_INDEX`` batches is written anew, and in the few batches after it.
A batch thus opens a fixed number of folders, however long the feed has run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cropstar.operators import records as r
from cropstar.operators.grouping import mean_of_partials, name_groups
from cropstar.sources.tables import read_lines, write_line
from cropstar.star import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, REGION, Star

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LINE = ["file_name", "line_no"]
BATCHES_PER_INDEX = 8

COMMIT_SCHEMA = ("batch_id long, attempt string, files long, first_id long, appended long, "
                 "rejected long, next_id long, decided array<string>")
START_SCHEMA = "attempt string, start_max_id long, partials string"


def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The feed folder as a stream, oldest files first; without a number, all new files are one batch."""
    stream = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(feed_dir)


def new_lines(batch: DataFrame, decided: list[str]) -> DataFrame:
    """Each line of ``batch`` once, without those in the ``decided`` folders.

    Only the names of the batch's files are looked up there; file statistics
    skip what other files' lines fill.
    """
    once = (batch.groupBy(*LINE).agg(F.min(F.struct("arrived_at", "value")).alias("_first"))
            .select(*LINE, "_first.*"))
    names = batch.agg(F.min("file_name"), F.max("file_name")).first()
    if not decided or names[0] is None:
        return once
    known = (batch.sparkSession.read.schema(FEED_SCHEMA).parquet(*decided)
             .where(F.col("file_name").between(*names)).select(*LINE))
    return once.join(known, LINE, "left_anti")


def region_partials(facts: DataFrame) -> DataFrame:
    """``(region_id, _rows, _sum, _cnt)``: rows and yield sums per region id."""
    return (facts.groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum("yield").alias("_sum"),
                 F.count("yield").alias("_cnt")))


def _merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    return (a.unionByName(b).groupBy("region_id")
            .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"),
                 F.sum("_cnt").alias("_cnt")))


@dataclass
class FeedState:
    """Folders of one feed's state: start marker, commits and batch attempts."""

    root: str

    @property
    def start(self) -> str:
        return f"{self.root}/start"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    def attempt(self, batch_id: int, attempt: str) -> str:
        return f"{self.root}/batches/batch={batch_id}/attempt={attempt}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _commits(spark: SparkSession, state: FeedState) -> DataFrame:
    """One commit per batch id: the first attempt to commit wins."""
    log = read_lines(spark, state.commits, COMMIT_SCHEMA)
    return log.groupBy("batch_id").agg(F.min_by(F.struct(*log.columns[1:]), "attempt").alias("_c")) \
        .select("batch_id", "_c.*")


def committed_batches(spark: SparkSession, state: FeedState, after: int = -1) -> list[dict]:
    """The commits of batches with ids above ``after``, in batch order."""
    return [c.asDict() for c in _commits(spark, state).where(F.col("batch_id") > after)
            .orderBy("batch_id").collect()]


def _last_commit(spark: SparkSession, state: FeedState) -> dict | None:
    last = _commits(spark, state).orderBy(F.desc("batch_id")).first()
    return last.asDict() if last else None


def initialize(spark: SparkSession, state: FeedState, facts: DataFrame) -> dict:
    """Record the starting id and the starting aggregates once per feed."""
    marker = _start_marker(spark, state)
    if marker is None:
        attempt = uuid.uuid4().hex
        partials = f"{state.start}/partials-{attempt}"
        start_max = r.max_id(facts)
        region_partials(facts).write.mode("errorifexists").parquet(partials)
        marker = {"attempt": attempt, "start_max_id": start_max, "partials": partials}
        write_line(spark, f"{state.start}/markers/{attempt}", marker)
    return marker


def _start_marker(spark: SparkSession, state: FeedState) -> dict | None:
    first = read_lines(spark, f"{state.start}/markers", START_SCHEMA).orderBy("attempt").first()
    return first.asDict() if first else None


class FeedSink:
    """``foreachBatch`` handler that appends each micro-batch exactly once.

    Batches commit in batch-id order, so only the last commit matters: it
    is read once when the sink starts (after a restart) and then kept in
    memory.  A batch id at or below it was committed before and is skipped.
    """

    def __init__(self, spark: SparkSession, state: FeedState, facts: DataFrame,
                 dims: dict[str, DataFrame]):
        self.spark = spark
        self.state = state
        self.dims = dims
        self.keys = r.parent_keys(dims)
        start = initialize(spark, state, facts)
        self.start_max_id = start["start_max_id"]
        self.start_partials = start["partials"]
        self.last = _last_commit(spark, state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        last = self.last
        if last is not None and batch_id <= last["batch_id"]:
            return
        next_id = last["next_id"] if last else self.start_max_id
        attempt = uuid.uuid4().hex
        folder = self.state.attempt(batch_id, attempt)
        known = last["decided"] if last else []
        lines = new_lines(batch, known)
        decided = r.with_parent_check(r.classify(lines), self.dims, self.keys)
        decided.write.mode("errorifexists").parquet(f"{folder}/decided")
        decided = spark.read.parquet(f"{folder}/decided")
        counts = decided.agg(F.count_if(F.col("reason").isNull()).alias("ok"),
                             F.count_if(F.col("reason").isNotNull()).alias("bad"),
                             F.count_distinct("file_name").alias("files")).first()
        n_appended, n_rejected = int(counts["ok"]), int(counts["bad"])
        r.accepted_records(decided, next_id).write.mode("errorifexists") \
            .parquet(f"{folder}/appended")
        appended = spark.read.parquet(f"{folder}/appended")
        r.rejected_lines(decided).write.mode("errorifexists").parquet(f"{folder}/rejects")
        previous = spark.read.parquet(self._part(last, "partials") if last else self.start_partials)
        _merge_partials(previous, region_partials(appended)).write.mode("errorifexists") \
            .parquet(f"{folder}/partials")
        known = [*known, f"{folder}/decided"]
        if len(known) > BATCHES_PER_INDEX:
            (spark.read.schema(FEED_SCHEMA).parquet(*known).select(*LINE)
             .repartitionByRange("file_name").sortWithinPartitions(*LINE)
             .write.mode("errorifexists").parquet(f"{folder}/index"))
            known = [f"{folder}/index"]
        commit = {"batch_id": batch_id, "attempt": attempt, "files": counts["files"], "first_id": next_id + 1,
                  "appended": n_appended, "rejected": n_rejected, "next_id": next_id + n_appended,
                  "decided": known}
        write_line(spark, f"{self.state.commits}/batch-{batch_id:012d}-{attempt}", commit)
        self.last = commit

    def _part(self, commit: dict, part: str) -> str:
        return part_of(self.state, commit, part)


def start_feed(spark: SparkSession, feed: DataFrame, state: FeedState, facts: DataFrame,
               dims: dict[str, DataFrame], available_now: bool = True,
               processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the ingesting query; ``available_now`` processes what is there and stops."""
    sink = FeedSink(spark, state, facts, dims)
    writer = (feed.writeStream.foreachBatch(sink)
              .option("checkpointLocation", state.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


# ---- reading the committed results -------------------------------------------

def part_of(state: FeedState, commit: dict, part: str) -> str:
    """The folder of a committed batch's ``appended``, ``rejects``, ``decided`` or ``partials`` rows."""
    return f"{state.attempt(commit['batch_id'], commit['attempt'])}/{part}"


def _committed(spark: SparkSession, state: FeedState, part: str) -> list[str]:
    return [part_of(state, c, part) for c in committed_batches(spark, state)]


def appended_records(spark: SparkSession, state: FeedState) -> DataFrame:
    """All records appended by committed batches, with their new ids."""
    paths = _committed(spark, state, "appended")
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("line_no", T.IntegerType())]
                          + list(FACT_SCHEMA.fields))
    return spark.read.schema(schema).parquet(*paths) if paths else \
        spark.createDataFrame([], schema)


def rejected_records(spark: SparkSession, state: FeedState) -> DataFrame:
    paths = _committed(spark, state, "rejects")
    schema = "file_name string, line_no int, arrived_at timestamp, reason string, value string"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def batch_history(spark: SparkSession, state: FeedState) -> DataFrame:
    """One row per committed batch: batch id, first id, records appended and
    lines rejected, in batch order."""
    return _commits(spark, state).select("batch_id", "first_id", "appended", "rejected").orderBy("batch_id")


def current_facts(spark: SparkSession, state: FeedState, base_facts: DataFrame) -> DataFrame:
    """The fact table as of the last commit: the base rows and every appended row."""
    return base_facts.select(*FACT_COLUMNS).unionByName(
        appended_records(spark, state).select(*FACT_COLUMNS))


def live_partials(spark: SparkSession, state: FeedState) -> DataFrame:
    last = _last_commit(spark, state)
    return spark.read.parquet(part_of(state, last, "partials") if last else _start_marker(spark, state)["partials"])


def live_records_per_region(spark: SparkSession, state: FeedState, regions: DataFrame) -> DataFrame:
    partials = live_partials(spark, state).where(F.col("region_id").isNotNull())
    return name_groups(partials, regions, REGION, F.sum("_rows").cast("bigint").alias("n"))


def live_avg_yield_by_region(spark: SparkSession, state: FeedState, regions: DataFrame) -> DataFrame:
    partials = live_partials(spark, state).where(F.col("region_id").isNotNull())
    return name_groups(partials, regions, REGION, mean_of_partials())


def run_feed(spark: SparkSession, feed_dir: str, tables_dir: str, state_root: str,
             files_per_batch: int | None = 1) -> FeedState:
    """Ingest everything that has arrived in ``feed_dir`` into the star at
    ``tables_dir`` and stop; calling it again resumes from the same state."""
    star = Star(spark, tables_dir)
    state = FeedState(state_root)
    dims = {d.label: star.dimension(d) for d in DIMENSIONS}
    query = start_feed(spark, read_feed(spark, feed_dir, files_per_batch), state, star.facts, dims)
    query.awaitTermination()
    return state
