"""The streaming feed against the batch append, on the smallest tables."""

import os

from pyspark.sql import functions as F

from cropstar.plans import feed as batch_feed, history
from cropstar.session import new_work_dir
from cropstar.sources.tables import read_version
from cropstar.star import DIMENSIONS, Star, save_star
from cropstar.streaming import feed as sf


def test_stream_resumes_and_matches_batch(spark, small_dir, scratch_dir):
    records = spark.read.parquet(f"{small_dir}/farm_records.parquet")
    months = sorted(r.m for r in records.select(F.month("arrived_at").alias("m")).distinct().collect())
    feed_dir, state_root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    half = len(months) // 2
    for month in months[:half]:
        records.where(F.month("arrived_at") == month).coalesce(1).write.mode("append").parquet(feed_dir)
    sf.run_feed(spark, feed_dir, small_dir, state_root, files_per_batch=4)
    first = sf.appended_records(spark, sf.FeedState(state_root)).count()
    for month in months[half:]:
        records.where(F.month("arrived_at") == month).coalesce(1).write.mode("append").parquet(feed_dir)
    state = sf.run_feed(spark, feed_dir, small_dir, state_root, files_per_batch=4)
    streamed = sorted(tuple(r) for r in sf.appended_records(spark, state).collect())
    batch = batch_feed.append_records_job(spark, small_dir)
    assert streamed == sorted(tuple(r) for r in batch.select(*sf.appended_records(spark, state).columns).collect())
    assert 0 < first < len(streamed)
    history = sf.batch_history(spark, state).collect()
    assert sum(h.appended for h in history) == len(streamed)


def test_no_line_is_lost_when_files_arrive_out_of_order(spark, small_dir, scratch_dir):
    records = spark.read.parquet(f"{small_dir}/farm_records.parquet")
    months = sorted(r.m for r in records.select(F.month("arrived_at").alias("m")).distinct().collect())
    feed_dir, state_root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    early, late = (records.where(F.month("arrived_at").isin(m)) for m in (months[:2], months[2:4]))
    # The later lines first; then the earlier ones with copies of what came before.
    late.coalesce(1).write.mode("append").parquet(feed_dir)
    sf.run_feed(spark, feed_dir, small_dir, state_root)
    early.unionByName(late.limit(20)).coalesce(1).write.mode("append").parquet(feed_dir)
    state = sf.run_feed(spark, feed_dir, small_dir, state_root)
    line = ["file_name", "line_no"]
    decided = sf.appended_records(spark, state).select(*line).unionByName(
        sf.rejected_records(spark, state).select(*line))
    expected = early.unionByName(late).select(*line).distinct()
    assert decided.count() == expected.count() == decided.distinct().count()
    assert expected.exceptAll(decided).isEmpty()


def test_a_batch_opens_a_fixed_number_of_folders(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sf, "BATCHES_PER_INDEX", 2)
    star = Star(spark, small_dir)
    dims = {d.label: star.dimension(d) for d in DIMENSIONS}
    state = sf.FeedState(new_work_dir(spark, "feeds/indexed"))
    records = spark.read.parquet(f"{small_dir}/farm_records.parquet")
    sink = sf.FeedSink(spark, state, star.facts, dims)
    for batch_id in range(5):
        # Every batch repeats a third of the lines that came before.
        sink(records.where(F.pmod(F.hash("file_name", "line_no"), F.lit(6)).between(batch_id - 1, batch_id)), batch_id)
        assert len(sink.last["decided"]) <= 2
    assert sf.FeedSink(spark, state, star.facts, dims).last == sink.last
    line = ["file_name", "line_no"]
    decided = sf.appended_records(spark, state).select(*line).unionByName(
        sf.rejected_records(spark, state).select(*line))
    expected = records.where(F.pmod(F.hash(*line), F.lit(6)) < 5).select(*line).distinct()
    assert decided.count() == decided.distinct().count() == expected.count()


def test_history_keeps_every_version_and_no_batch_twice(spark, small_dir, scratch_dir):
    runs = f"{scratch_dir}/history"
    star = history.load(spark, runs, small_dir)
    state = sf.FeedState(new_work_dir(spark, "feeds/history"))
    loaded = Star(spark, star)
    records = spark.read.parquet(f"{small_dir}/farm_records.parquet")
    sink = sf.FeedSink(spark, state, loaded.facts, {d.label: loaded.dimension(d) for d in DIMENSIONS})
    for batch_id, half in enumerate(("line_no % 2 = 0", "line_no % 2 = 1")):
        sink(records.where(half), batch_id)
        history.add_feed_batches(spark, runs, star, state)
    sink(records.where("line_no % 2 = 1"), 1)
    history.add_feed_batches(spark, runs, star, state)
    rows = history.read(spark, runs).collect()
    assert [(r.run, r.kind, r.status) for r in rows] == [(1, "load", "done"), (2, "feed", "done"), (3, "feed", "done")]
    previous = spark.read.parquet(f"{small_dir}/farm_data.parquet").count()
    for r in rows:
        versions = {v.table_name: v.version for v in r.versions}
        assert read_version(spark, versions["farm_data"]).count() == r.farm_data_rows == previous + r.rows_added
        assert set(versions) == {"farm_data", "regions", "crops", "soils"}
        previous = r.farm_data_rows
    assert sum(r.rows_added for r in rows[1:]) == sf.appended_records(spark, state).count()


def test_a_failed_load_is_recorded_and_changes_nothing(spark, small_dir, scratch_dir):
    bad = f"{scratch_dir}/bad_drop"
    spark.createDataFrame([(1, "Nowhere", "x1")], "line_no int, Region string, region_id string").write.parquet(bad)
    star = save_star(spark, small_dir, {"region_table": bad})
    assert history.load(spark, f"{scratch_dir}/runs", star) == star
    row = history.read(spark, f"{scratch_dir}/runs").first()
    stored, drops = (spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in ("farm_data", "farm_data_table"))
    assert (row.status, row.rows_added, row.rows_rejected, row.farm_data_rows) == ("failed", 0, drops, stored)
