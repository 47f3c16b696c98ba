"""A history of what each load and each feed batch did to the stored tables.

The history is a folder with one line per run: what the run added and
rejected, and the names of the table versions it left.  Each of these stays
readable with :func:`cropstar.sources.tables.read_version`, so the tables can
be opened as they were after any run.  A feed batch is recorded once, however
often it is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.operators.load import LoadError
from cropstar.plans.loading import FACT_DROP_TABLE, load_star
from cropstar.sources.tables import next_version, read_lines, write_line
from cropstar.star import FACT_TABLE, STORED_TABLES, Star
from cropstar.streaming.feed import FeedState, committed_batches, part_of

_COLUMNS = ("run long, kind string, status string, files long, rows_added long, rows_rejected long, "
            "farm_data_rows long, versions array<struct<table_name: string, version: string>>")
_SCHEMA = f"{_COLUMNS}, feed string, batch_id long"


def _lines(spark: SparkSession, history: str) -> DataFrame:
    return read_lines(spark, history, _SCHEMA)


def _record(spark: SparkSession, history: str, last_run: int, versions: dict[str, str], **line) -> None:
    run = last_run + 1
    named = [{"table_name": t, "version": v} for t, v in versions.items()]
    write_line(spark, f"{history}/run-{run:012d}", {"run": run, "versions": named, **line})


def read(spark: SparkSession, history: str) -> DataFrame:
    """One row per run, in order."""
    return _lines(spark, history).drop("feed", "batch_id").orderBy("run")


def load(spark: SparkSession, history: str, tables_dir: str) -> str:
    """Load the CSV drops of a star and record it; returns the star after the load.

    A load that fails its checks is recorded as ``failed``: it rejects every
    line and leaves the tables as they were.
    """
    before = Star(spark, tables_dir)
    drops = before.table(FACT_DROP_TABLE).agg(F.count_distinct("file_name"), F.count(F.lit(1))).first()
    stored = before.facts.count()
    try:
        loaded = load_star(spark, tables_dir)
    except LoadError:
        after, status, total = tables_dir, "failed", stored
    else:
        after, status, total = loaded.star, "done", loaded.row_counts[FACT_TABLE]
    star = Star(spark, after)
    last = _lines(spark, history).agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    _record(spark, history, last, {t: star.version(t) for t in STORED_TABLES}, kind="load", status=status,
            files=drops[0], rows_added=total - stored, rows_rejected=drops[1] - (total - stored),
            farm_data_rows=total)
    return after


def add_feed_batches(spark: SparkSession, history: str, tables_dir: str, state: FeedState) -> None:
    """Record the committed batches of a feed that the history lacks.

    ``tables_dir`` is the star that the feed was started on.  The first batch
    builds on it, each later one on the versions after the batch before.
    """
    recorded = _lines(spark, history)
    last_run = recorded.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    previous = recorded.where(F.col("feed") == state.root).orderBy(F.desc("batch_id")).first()
    if previous:
        versions = {v.table_name: v.version for v in previous.versions}
        total, batch_id = previous.farm_data_rows, previous.batch_id
    else:
        star = Star(spark, tables_dir)
        versions = {t: star.version(t) for t in STORED_TABLES}
        total, batch_id = star.facts.count(), -1
    for commit in committed_batches(spark, state, after=batch_id):
        if commit["appended"]:
            versions[FACT_TABLE] = next_version(spark, versions[FACT_TABLE], FACT_TABLE,
                                                part_of(state, commit, "appended"))
        total += commit["appended"]
        _record(spark, history, last_run, versions, kind="feed", status="done", files=commit["files"],
                rows_added=commit["appended"], rows_rejected=commit["rejected"], farm_data_rows=total,
                feed=state.root, batch_id=commit["batch_id"])
        last_run += 1
