"""Streams that watch when satellites are heard of: for the first time, and no more.

Both read the tracking feed in order of receipt, with the time of receipt as the clock,
and append to an idempotent sink (:mod:`fleetmart.streaming.sink`). Where the feed is cut
into batches makes no difference, and a restart with the same checkpoint resumes without
lost or repeated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.streaming.feed import output_folders, read_feed, run_to_end, use_disk_state
from fleetmart.streaming.sink import read_state, write_batch

DEFAULT_SILENCE = dt.timedelta(days=30)
DEFAULT_WITHIN = dt.timedelta(days=90)

# Rows that share the newest moment may come in two batches, so the watermark stays just
# below it.
DELAY = "1 millisecond"

# Parts into which each launch's satellites are split, as one launch may have a tenth of all.
LAUNCH_PARTS = 16


def _micros(length: dt.timedelta) -> int:
    return length // dt.timedelta(microseconds=1)


def _clock(column: str) -> Column:
    """A moment in UTC as the kind of timestamp that watermarks need."""
    return F.col(column).cast("timestamp")


_SILENCE_SCHEMA = "satellite_id string, last_received_at timestamp_ntz, last_sequence bigint, is_expected boolean"


def run_silence_alerts(
    spark: SparkSession,
    feed_dir: str,
    table_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    silence: dt.timedelta = DEFAULT_SILENCE,
) -> None:
    """Append an alert whenever a satellite has not been reported for longer than ``silence``.

    Records of a satellite that are no further apart form a session, which ends when the
    clock has passed its last record by more than ``silence``. Until then Spark keeps one
    small row per satellite. Satellites reported as decayed or deleted are expected to be
    silent from then on: their session is stored as well, but as no alert. A satellite
    that returns can fall silent again.
    """
    use_disk_state(spark)
    records = read_feed(spark, feed_dir, pattern, max_files_per_trigger).select(
        F.col("id").alias("satellite_id"),
        _clock("_sdc_received_at").alias("received"),
        F.col("_sdc_sequence").alias("sequence"),
        (F.col("spaceTrack.DECAY_DATE").isNotNull() | F.col("_sdc_deleted_at").isNotNull()).alias("gone"),
    )
    # A session takes in what comes before its end, so records exactly that far apart need one more.
    gap = f"{_micros(silence) + 1} microseconds"
    sessions = records.withWatermark("received", "0 seconds").groupBy("satellite_id", F.session_window("received", gap).alias("session")).agg(
        F.max(F.struct("received", "sequence")).alias("last"), F.max("gone").alias("is_expected")
    )
    ended = sessions.select("satellite_id", F.col("last.received").cast("timestamp_ntz").alias("last_received_at"), F.col("last.sequence").alias("last_sequence"), "is_expected")
    schema = T.StructType.fromDDL(_SILENCE_SCHEMA)

    def append(batch: DataFrame, batch_id: int) -> None:
        earlier = read_state(spark, table_root, schema, upto=batch_id - 1)
        gone = earlier.unionByName(batch).where("is_expected").groupBy(F.col("satellite_id").alias("_id")).agg(F.min("last_received_at").alias("_gone_at"))
        news = batch.join(gone, (F.col("satellite_id") == F.col("_id")) & (F.col("last_received_at") > F.col("_gone_at")), "left_anti")
        write_batch(news, table_root, batch_id)

    run_to_end(ended.writeStream.outputMode("append").foreachBatch(append), checkpoint)


def read_silence_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    return read_state(spark, table_root, T.StructType.fromDDL(_SILENCE_SCHEMA)).where("not is_expected").drop("is_expected")


def silent_satellites_stream(
    spark: SparkSession,
    feed_dir: str,
    pattern: str = "satellites.parquet",
    table_root: str | None = None,
    checkpoint: str | None = None,
    silence: dt.timedelta = DEFAULT_SILENCE,
) -> DataFrame:
    """One alert per satellite and time it fell silent though it should be in orbit."""
    table_root, checkpoint = output_folders(spark, "silent_satellites", table_root, checkpoint)
    run_silence_alerts(spark, feed_dir, table_root, checkpoint, pattern, silence=silence)
    return read_silence_alerts(spark, table_root)


_CONTACT_SCHEMA = "launch_id string, satellite_id string, launch_date_utc timestamp_ntz, first_received_at timestamp_ntz, hours_to_contact double"


def run_first_contacts(
    spark: SparkSession,
    feed_dir: str,
    table_root: str,
    checkpoint: str,
    patterns: tuple[str, str] = ("launches*.parquet", "satellites*.parquet"),
    max_files_per_trigger: int | None = None,
    within: dt.timedelta = DEFAULT_WITHIN,
) -> None:
    """Append each satellite's first record after its launch, at most ``within`` later.

    Launches are read in order of lift-off and records in order of receipt; either may
    run ahead. Spark keeps a launch only until the feed is ``within`` past it, and a record
    only until all launches before it are known. A later batch can only bring later
    records, so a pair that has its first contact is left alone.
    """
    use_disk_state(spark)
    launches = read_feed(spark, feed_dir, patterns[0], max_files_per_trigger, source="launches").select(
        F.col("id").alias("launch_id"), F.col("date_utc").alias("launch_date_utc"), _clock("date_utc").alias("launched"),
        F.explode(F.sequence(F.lit(0), F.lit(LAUNCH_PARTS - 1))).alias("launch_part"),
    )
    records = read_feed(spark, feed_dir, patterns[1], max_files_per_trigger).select(
        F.col("id").alias("satellite_id"), F.col("launch").alias("named_launch"), _clock("_sdc_received_at").alias("received"),
        F.pmod(F.xxhash64("id"), F.lit(LAUNCH_PARTS)).cast("int").alias("part"),
    )
    bound = F.expr(f"interval {_micros(within)} microseconds")
    contacts = launches.where("launched is not null").withWatermark("launched", DELAY).join(
        records.where("named_launch is not null").withWatermark("received", DELAY),
        (F.col("launch_id") == F.col("named_launch")) & (F.col("launch_part") == F.col("part"))
        & (F.col("received") >= F.col("launched")) & (F.col("received") <= F.col("launched") + bound),
    )
    schema = T.StructType.fromDDL(_CONTACT_SCHEMA)

    def append(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("launch_id", "satellite_id").agg(F.min("launch_date_utc").alias("launch_date_utc"), F.min("received").alias("received"))
        hours = (F.unix_micros("received") - F.unix_micros(_clock("launch_date_utc"))) / F.lit(3.6e9)
        rows = first.select("launch_id", "satellite_id", "launch_date_utc", F.col("received").cast("timestamp_ntz").alias("first_received_at"), hours.alias("hours_to_contact"))
        earlier = read_state(spark, table_root, schema, upto=batch_id - 1).select("launch_id", "satellite_id")
        write_batch(rows.join(earlier, ["launch_id", "satellite_id"], "left_anti"), table_root, batch_id)

    run_to_end(contacts.writeStream.outputMode("append").foreachBatch(append), checkpoint)


def read_first_contacts(spark: SparkSession, table_root: str) -> DataFrame:
    return read_state(spark, table_root, T.StructType.fromDDL(_CONTACT_SCHEMA))


def first_contact_stream(
    spark: SparkSession,
    feed_dir: str,
    patterns: tuple[str, str] = ("launches.parquet", "satellites.parquet"),
    table_root: str | None = None,
    checkpoint: str | None = None,
    within: dt.timedelta = DEFAULT_WITHIN,
) -> DataFrame:
    """How soon after lift-off the feed first reports each satellite of a launch."""
    table_root, checkpoint = output_folders(spark, "first_contacts", table_root, checkpoint)
    run_first_contacts(spark, feed_dir, table_root, checkpoint, patterns, within=within)
    return read_first_contacts(spark, table_root)
