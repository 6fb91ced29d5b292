"""Jobs that read the satellite tracking feed as a stream.

The feed is a folder that receives Parquet files of tracking records. Each
job keeps its progress in a checkpoint folder and writes through an
idempotent per-batch sink (:mod:`fleetmart.streaming.sink`), so a job that
stops and restarts with the same checkpoint resumes where it left off,
without losing or double counting records. Results never depend on how
records are split into batches or on their arrival order, so late and
repeated records are always counted and never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.plans.satellites import CURRENT_COLUMNS, typed_latest
from fleetmart.session import configure, work_dir
from fleetmart.sources.schemas import source_schema
from fleetmart.streaming.sink import compact, read_state, write_batch


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    source: str = "satellites",
) -> DataFrame:
    """A source, the tracking feed by default, as a stream with its declared schema.

    A pattern with a wildcard selects files in ``feed_dir``; a plain name is a
    dataset there, which may be one file or a folder of part files.
    """
    configure(spark)
    reader = spark.readStream.schema(source_schema(source))
    if set(pattern) & set("*?[{"):
        reader = reader.option("pathGlobFilter", pattern)
    else:
        # As a glob, the path of a single file is accepted as well.
        feed_dir = f"{feed_dir.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


# State store that keeps state on local disk (RocksDB) with snapshots in
# the checkpoint, so state far larger than executor memory is fine.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The per-satellite state holds one record per satellite, which grows with
    the fleet; the in-memory default would have to fit it on the heap. A
    query restarted from a checkpoint keeps the provider it started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_end(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _maybe_compact(every: int | None, batch_id: int, compact_now) -> None:
    """Fold the sink into a new base after every ``every`` batches."""
    if every and (batch_id + 1) % every == 0:
        compact_now()


def output_folders(spark: SparkSession, purpose: str, out_root: str | None, checkpoint: str | None):
    base = work_dir(spark, purpose) if out_root is None or checkpoint is None else None
    return (out_root or f"{base}/table", checkpoint or f"{base}/checkpoint")


# Current satellite state.

def _latest_fields() -> list[str]:
    return [c for c in source_schema("satellites").fieldNames() if c not in ("id", "_sdc_sequence")]


def _latest_struct() -> F.Column:
    return F.struct(F.col("_sdc_sequence"), *[F.col(c) for c in _latest_fields()])


def run_satellite_state(
    spark: SparkSession,
    feed_dir: str,
    table_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> None:
    """Process every new feed file into the current-state table.

    Spark's state store keeps, per satellite id, the record with the largest
    sequence seen so far; each micro-batch emits the ids it touched, and the
    sink upserts them. A record that arrives after a higher-sequence record
    of the same id never replaces it.
    """
    use_disk_state(spark)
    feed = read_feed(spark, feed_dir, pattern, max_files_per_trigger)
    latest = feed.groupBy("id").agg(F.max(_latest_struct()).alias("latest"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_root, batch_id)
        _maybe_compact(compact_every, batch_id, lambda: compact_satellite_state(spark, table_root))

    run_to_end(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_satellite_state(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-state table: one row per id whose latest record is live."""
    schema = _state_schema()
    merged = _reduce_state(read_state(spark, table_root, schema))
    raw = merged.select("id", "latest.*").where(F.col("_sdc_deleted_at").isNull())
    return typed_latest(raw, CURRENT_COLUMNS)


def _state_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField(
                "latest",
                T.StructType(
                    [T.StructField("_sdc_sequence", T.LongType())]
                    + [f for f in source_schema("satellites").fields if f.name in _latest_fields()]
                ),
            ),
        ]
    )


def _reduce_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("latest").alias("latest"))


def compact_satellite_state(spark: SparkSession, table_root: str) -> int | None:
    """Fold all committed batches of the state table into a new base."""
    return compact(spark, table_root, _state_schema(), _reduce_state)


def satellite_state_stream(
    spark: SparkSession,
    feed_dir: str,
    pattern: str = "satellites.parquet",
    table_root: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain current satellite state from the feed; returns the table."""
    table_root, checkpoint = output_folders(spark, "satellite_state", table_root, checkpoint)
    run_satellite_state(spark, feed_dir, table_root, checkpoint, pattern)
    return read_satellite_state(spark, table_root)


# Records per hour of extraction.

_HOURLY_SCHEMA = "window_start timestamp_ntz, id string, records bigint, decayed_records bigint"


def run_received_hourly(
    spark: SparkSession,
    feed_dir: str,
    table_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> None:
    """Count each micro-batch's records per hour of extraction and satellite.

    Per-batch counts are kept whole in the sink, so a record arriving late,
    however late, is still counted in its hour; the hourly totals are summed
    when the table is read.
    """
    feed = read_feed(spark, feed_dir, pattern, max_files_per_trigger)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        hourly = (
            batch.where(F.col("_sdc_extracted_at").isNotNull())
            .groupBy(
                F.date_trunc("hour", F.col("_sdc_extracted_at")).cast("timestamp_ntz").alias("window_start"),
                "id",
            )
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("spaceTrack.DECAY_DATE").isNotNull()).alias("decayed_records"),
            )
        )
        write_batch(hourly, table_root, batch_id)
        _maybe_compact(compact_every, batch_id, lambda: compact_received_hourly(spark, table_root))

    run_to_end(feed.writeStream.foreachBatch(count_batch), checkpoint)


def _reduce_hourly(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "id").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("decayed_records").cast("long").alias("decayed_records"),
    )


def compact_received_hourly(spark: SparkSession, table_root: str) -> int | None:
    """Fold all committed batches of the hourly counts into a new base."""
    return compact(spark, table_root, T.StructType.fromDDL(_HOURLY_SCHEMA), _reduce_hourly)


def read_received_hourly(spark: SparkSession, table_root: str) -> DataFrame:
    per_id = _reduce_hourly(read_state(spark, table_root, T.StructType.fromDDL(_HOURLY_SCHEMA)))
    return per_id.groupBy("window_start").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("satellites"),
        F.sum("decayed_records").cast("long").alias("decayed_records"),
    )


def satellites_received_hourly(
    spark: SparkSession,
    feed_dir: str,
    pattern: str = "satellites.parquet",
    table_root: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Tracking records, satellites and decayed records per hour of extraction."""
    table_root, checkpoint = output_folders(spark, "received_hourly", table_root, checkpoint)
    run_received_hourly(spark, feed_dir, table_root, checkpoint, pattern)
    return read_received_hourly(spark, table_root)


# Decay alerts.

_ALERT_SCHEMA = "satellite_id string, norad_id int, decay_date date, alert_sequence bigint"


def run_decay_alerts(
    spark: SparkSession,
    feed_dir: str,
    table_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> None:
    """Append one alert per satellite the first time the feed reports it decayed.

    The decayed record that was received first, then the one with the smallest
    sequence, stands for the id; ids alerted by an earlier batch are skipped. A
    replayed batch rewrites its own alerts against the same earlier ones,
    so no id is ever alerted twice.
    """
    feed = read_feed(spark, feed_dir, pattern, max_files_per_trigger)
    alert_schema = T.StructType.fromDDL(_ALERT_SCHEMA)

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        decayed = batch.where(F.col("spaceTrack.DECAY_DATE").isNotNull())
        first = decayed.groupBy("id").agg(
            F.min(
                F.struct(
                    "_sdc_received_at",
                    F.col("_sdc_sequence").alias("seq"),
                    F.col("spaceTrack.NORAD_CAT_ID").cast("int").alias("norad_id"),
                    F.col("spaceTrack.DECAY_DATE").cast("date").alias("decay_date"),
                )
            ).alias("a")
        )
        alerts = first.select(
            F.col("id").alias("satellite_id"),
            F.col("a.norad_id").alias("norad_id"),
            F.col("a.decay_date").alias("decay_date"),
            F.col("a.seq").alias("alert_sequence"),
        )
        earlier = read_state(spark, table_root, alert_schema, upto=batch_id - 1).select(
            F.col("satellite_id").alias("_done")
        )
        fresh = alerts.join(earlier, F.col("satellite_id") == F.col("_done"), "left_anti")
        write_batch(fresh, table_root, batch_id)
        _maybe_compact(compact_every, batch_id, lambda: compact_decay_alerts(spark, table_root))

    run_to_end(feed.writeStream.foreachBatch(alert_batch), checkpoint)


def read_decay_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    return read_state(spark, table_root, T.StructType.fromDDL(_ALERT_SCHEMA))


def compact_decay_alerts(spark: SparkSession, table_root: str) -> int | None:
    """Gather all committed alert batches into a new base."""
    return compact(spark, table_root, T.StructType.fromDDL(_ALERT_SCHEMA), lambda rows: rows)


def decay_alerts_stream(
    spark: SparkSession,
    feed_dir: str,
    pattern: str = "satellites.parquet",
    table_root: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """One alert per satellite the first time the feed reports it decayed."""
    table_root, checkpoint = output_folders(spark, "decay_alerts", table_root, checkpoint)
    run_decay_alerts(spark, feed_dir, table_root, checkpoint, pattern)
    return read_decay_alerts(spark, table_root)


# Records per launch.

_LAUNCH_SCHEMA = "satellite_launch_id string, id string, records bigint"


def run_launch_feed(
    spark: SparkSession,
    feed_dir: str,
    table_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> None:
    """Count each micro-batch's records per launch and satellite.

    Counting per (launch, satellite) spreads the launch that holds a large
    share of the records over many tasks; totals per launch combine when the
    table is read.
    """
    feed = read_feed(spark, feed_dir, pattern, max_files_per_trigger)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("launch").alias("satellite_launch_id"), "id").agg(
            F.count(F.lit(1)).alias("records")
        )
        write_batch(counts, table_root, batch_id)
        _maybe_compact(compact_every, batch_id, lambda: compact_launch_feed(spark, table_root))

    run_to_end(feed.writeStream.foreachBatch(count_batch), checkpoint)


def _reduce_launch_feed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("satellite_launch_id", "id").agg(F.sum("records").cast("long").alias("records"))


def compact_launch_feed(spark: SparkSession, table_root: str) -> int | None:
    """Fold all committed batches of the per-launch counts into a new base."""
    return compact(spark, table_root, T.StructType.fromDDL(_LAUNCH_SCHEMA), _reduce_launch_feed)


def read_launch_feed(spark: SparkSession, table_root: str) -> DataFrame:
    per_id = _reduce_launch_feed(read_state(spark, table_root, T.StructType.fromDDL(_LAUNCH_SCHEMA)))
    return per_id.groupBy("satellite_launch_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("satellites"),
    )


def launch_feed_stream(
    spark: SparkSession,
    feed_dir: str,
    pattern: str = "satellites.parquet",
    table_root: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Running per-launch counts of records and satellites seen in the feed."""
    table_root, checkpoint = output_folders(spark, "launch_feed", table_root, checkpoint)
    run_launch_feed(spark, feed_dir, table_root, checkpoint, pattern)
    return read_launch_feed(spark, table_root)
