"""The feed jobs resume after a stop without loss or double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetmart.plans import star
from fleetmart.plans.satellites import satellites_merge
from fleetmart.sources.tables import read_source
from fleetmart.streaming import feed
from fleetmart.streaming.sink import committed_batches, read_batches, write_batch
from tests.comparing import assert_same_rows


def _write_feed_files(spark, source_dir, feed_dir, parts: int):
    """Split the satellites table into files in order of receipt."""
    sats = read_source(spark, source_dir, "satellites")
    ordered = sats.repartitionByRange(parts, "_sdc_received_at", "id", "_sdc_sequence")
    staging = os.path.join(feed_dir, "_staging")
    ordered.write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _publish(staging, feed_dir, files):
    for name in files:
        os.link(os.path.join(staging, name), os.path.join(feed_dir, name))


def _run_in_two_halves(spark, sf0001, scratch, runner, reader, compactor=None):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    staging, files = _write_feed_files(spark, sf0001, feed_dir, 6)
    table = os.path.join(scratch, "table")
    checkpoint = os.path.join(scratch, "checkpoint")
    _publish(staging, feed_dir, files[:3])
    runner(spark, feed_dir, table, checkpoint, "*.parquet", 1)
    first = len(committed_batches(spark, table))
    if compactor is not None:
        assert compactor(spark, table) == first - 1
    _publish(staging, feed_dir, files[3:])
    runner(spark, feed_dir, table, checkpoint, "*.parquet", 1)
    assert len(committed_batches(spark, table)) > first
    return reader(spark, table)


def test_satellite_state_resumes(spark, sf0001, scratch):
    out = _run_in_two_halves(
        spark, sf0001, scratch, feed.run_satellite_state, feed.read_satellite_state
    )
    expected = satellites_merge(spark, sf0001)
    assert_same_rows(out.toPandas(), expected.toPandas())


def test_launch_feed_resumes(spark, sf0001, scratch):
    out = _run_in_two_halves(spark, sf0001, scratch, feed.run_launch_feed, feed.read_launch_feed)
    sats = read_source(spark, sf0001, "satellites")
    expected = sats.groupBy(F.col("launch").alias("satellite_launch_id")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("satellites")
    )
    assert_same_rows(out.toPandas(), expected.toPandas())


def test_decay_alerts_once_per_id(spark, sf0001, scratch):
    out = _run_in_two_halves(spark, sf0001, scratch, feed.run_decay_alerts, feed.read_decay_alerts)
    rows = out.collect()
    ids = [r["satellite_id"] for r in rows]
    assert len(ids) == len(set(ids))
    sats = read_source(spark, sf0001, "satellites")
    decayed_ids = {
        r["id"] for r in sats.where(F.col("spaceTrack.DECAY_DATE").isNotNull()).select("id").distinct().collect()
    }
    assert set(ids) == decayed_ids


def test_hourly_counts_resume(spark, sf0001, scratch):
    out = _run_in_two_halves(
        spark, sf0001, scratch, feed.run_received_hourly, feed.read_received_hourly
    )
    sats = read_source(spark, sf0001, "satellites").where(F.col("_sdc_extracted_at").isNotNull())
    expected = sats.groupBy(
        F.date_trunc("hour", "_sdc_extracted_at").cast("timestamp_ntz").alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("satellites"),
        F.count_if(F.col("spaceTrack.DECAY_DATE").isNotNull()).alias("decayed_records"),
    )
    assert_same_rows(out.toPandas(), expected.toPandas())


def test_replayed_batch_is_rewritten_not_added(spark, scratch):
    root = os.path.join(scratch, "sink")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_batch(df, root, 0)
    write_batch(df, root, 0)
    write_batch(df.limit(1), root, 1)
    rows = read_batches(spark, root, df.schema).collect()
    assert len(rows) == 3
    assert len(committed_batches(spark, root)) == 2


def test_compacted_state_reads_the_same(spark, sf0001, scratch):
    out = _run_in_two_halves(
        spark, sf0001, scratch, feed.run_satellite_state, feed.read_satellite_state,
        feed.compact_satellite_state,
    )
    assert_same_rows(out.toPandas(), satellites_merge(spark, sf0001).toPandas())


def test_compacted_counts_and_alerts_read_the_same(spark, sf0001, scratch):
    sats = read_source(spark, sf0001, "satellites")
    counts = _run_in_two_halves(
        spark, sf0001, os.path.join(scratch, "a"), feed.run_launch_feed, feed.read_launch_feed,
        feed.compact_launch_feed,
    )
    expected = sats.groupBy(F.col("launch").alias("satellite_launch_id")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("satellites")
    )
    assert_same_rows(counts.toPandas(), expected.toPandas())
    alerts = _run_in_two_halves(
        spark, sf0001, os.path.join(scratch, "b"), feed.run_decay_alerts, feed.read_decay_alerts,
        feed.compact_decay_alerts,
    )
    ids = [r.satellite_id for r in alerts.collect()]
    decayed = sats.where(F.col("spaceTrack.DECAY_DATE").isNotNull()).select("id").distinct().count()
    assert len(ids) == len(set(ids)) == decayed


def test_compacting_every_batch_keeps_results(spark, sf0001, scratch):
    def runner(spark, feed_dir, table, checkpoint, pattern, per_trigger):
        feed.run_launch_feed(spark, feed_dir, table, checkpoint, pattern, per_trigger, compact_every=2)

    counts = _run_in_two_halves(spark, sf0001, scratch, runner, feed.read_launch_feed)
    sats = read_source(spark, sf0001, "satellites")
    expected = sats.groupBy(F.col("launch").alias("satellite_launch_id")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("satellites")
    )
    assert_same_rows(counts.toPandas(), expected.toPandas())


def test_launch_fact_broadcasts_only_the_calendar(spark, sf0001):
    plan = star.fact_launches_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1 and "date" in plan.split("BroadcastExchange")[1].split("\n")[0]
