"""Keeping the launch fact current as launch, payload and satellite records arrive.

Each batch of new records is stored (one folder per batch and table, so a
replayed batch overwrites itself), then every launch the batch touches is
recomputed from all records stored so far and its fact rows are replaced.
A launch is touched by its own record, by a payload it lists, or by a
tracking record whose NORAD id one of its constellation payloads lists.

The fact table is split into hash buckets of the launch id. A batch writes
a new version of only the buckets that hold touched launches, and readers
take each bucket from its newest committed version, so the cost of a batch
follows the launches it touches rather than the size of the table, readers
never see a half-written version, and nothing is deleted. A commit marker
per batch records progress; applying a batch again gives the same table.

What is joined here grows with the tables, though Spark takes a few columns of
a wide table for small, so these joins are told not to broadcast a side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.plans import staging, star
from fleetmart.session import checkpoint_root, configure, materialize
from fleetmart.sources.schemas import source_schema
from fleetmart.streaming.sink import (
    _children,
    _committed,
    _latest_committed,
    new_attempt_name,
    read_batch,
    read_batches,
    write_batch,
)

# Number of hash buckets the fact table is split into.
DEFAULT_BUCKETS = 64


class IncrementalLaunchFact:
    """The launch fact under ``root``, updated one batch of records at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        configure(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.buckets = buckets

    # Stored records.

    def _store(self, table: str) -> str:
        return f"{self.root}/records/{table}"

    def _stored(self, table: str) -> DataFrame:
        return read_batches(self.spark, self._store(table), source_schema(table))

    def _latest_by_id(self, table: str) -> DataFrame:
        """One record per id: the one from the latest batch."""
        rows = self._stored(table)
        latest = rows.groupBy("id").agg(F.max("_batch").alias("_latest_batch"))
        return (
            rows.join(latest.hint("merge"), "id")
            .where(F.col("_batch") == F.col("_latest_batch"))
            .drop("_batch", "_latest_batch")
        )

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_launches"

    def _live_buckets(self) -> dict[int, str]:
        """Folder of each bucket's newest committed version."""
        live = {}
        versions = [v for v in _children(self.spark, self.fact_path, "version=") if _committed(self.spark, v)]
        for version in sorted(versions, key=lambda v: v.getName()):
            for bucket in _children(self.spark, version.toString(), "_bucket="):
                live[int(bucket.getName().split("=", 1)[1])] = bucket.toString()
        return live

    def _read_buckets(self, buckets=None) -> DataFrame | None:
        live = self._live_buckets()
        paths = [p for b, p in sorted(live.items()) if buckets is None or b in buckets]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows.where(~F.col("_sentinel")).drop("_sentinel")

    def committed(self) -> list[int]:
        """Ids of the batches applied so far."""
        return [b for b, _ in _latest_committed(self.spark, f"{self.root}/commits")]

    # Applying a batch.

    def _touched_launches(self, launches, payloads, satellites) -> DataFrame:
        all_launches = self._latest_by_id("launches")
        all_payloads = self._latest_by_id("payloads")
        listing = all_launches.select(F.col("id").alias("launch_id"), F.explode("payloads").alias("payload_id"))
        touched = launches.select(F.col("id").alias("launch_id"))
        touched = touched.unionByName(
            listing.join(payloads.select(F.col("id").alias("payload_id")).hint("merge"), "payload_id").select("launch_id")
        )
        norads = satellites.select(F.col("spaceTrack.NORAD_CAT_ID").cast("int").alias("norad_id")).where(
            F.col("norad_id").isNotNull()
        ).distinct()
        linked_payloads = (
            star.constellation_payloads(star.dim_payloads(staging.stg_payloads(all_payloads)))
            .select(F.col("payloads_id").alias("payload_id"), "norad_id")
            .join(norads.hint("merge"), "norad_id")
            .select("payload_id")
        )
        touched = touched.unionByName(listing.join(linked_payloads.hint("merge"), "payload_id").select("launch_id"))
        return touched.where(F.col("launch_id").isNotNull()).distinct()

    def _bucket(self, col: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(col), F.lit(self.buckets)).cast("int")

    def apply_batch(
        self,
        batch_id: int,
        launches: DataFrame | None = None,
        payloads: DataFrame | None = None,
        satellites: DataFrame | None = None,
    ) -> None:
        """Store one batch of records and replace the fact rows of the launches it touches."""
        spark = self.spark
        given = {"launches": launches, "payloads": payloads, "satellites": satellites}
        for table, df in given.items():
            if df is None:
                df = spark.createDataFrame([], source_schema(table))
            write_batch(df.select(*source_schema(table).fieldNames()), self._store(table), batch_id)
        batch = {t: read_batch(spark, self._store(t), batch_id, source_schema(t)) for t in given}
        touched = self._touched_launches(batch["launches"], batch["payloads"], batch["satellites"])
        touched = materialize(touched.withColumn("_bucket", self._bucket(F.col("launch_id"))), "incremental_fact")

        current_launches = self._latest_by_id("launches").join(
            touched.select(F.col("launch_id").alias("id")).hint("merge"), "id", "left_semi"
        )
        fresh = star.fact_launches(
            staging.stg_launches(current_launches),
            star.dim_payloads(staging.stg_payloads(self._latest_by_id("payloads"))),
            star.dim_satellites(staging.stg_satellites(self._stored("satellites").drop("_batch"))),
            staging.stg_calendar(spark, self.as_of),
        ).withColumn("_bucket", self._bucket(F.col("launch_id")))

        buckets = {r["_bucket"] for r in touched.select("_bucket").distinct().collect()}
        old = self._read_buckets(buckets)
        if old is not None:
            kept = old.withColumn("_bucket", self._bucket(F.col("launch_id"))).join(
                touched.select("launch_id").hint("merge"), "launch_id", "left_anti"
            )
            replacement = kept.unionByName(fresh.select(*kept.columns))
        else:
            replacement = fresh
        # One placeholder row per touched bucket, so that a bucket left empty
        # by this batch still gets a (newer) version and hides its old rows.
        placeholders = spark.createDataFrame([(b,) for b in sorted(buckets)], "_bucket int")
        placeholder_rows = placeholders.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in replacement.schema.fields if f.name != "_bucket"],
            "_bucket",
        ).withColumn("_sentinel", F.lit(True))
        version = replacement.withColumn("_sentinel", F.lit(False)).unionByName(placeholder_rows)
        # Versions are named by the time they are written, so the newest
        # application of any batch wins; it was computed from all records
        # stored so far.
        version.write.partitionBy("_bucket").parquet(
            f"{self.fact_path}/version={new_attempt_name().split('=', 1)[1]}"
        )
        write_batch(spark.createDataFrame([(batch_id,)], "batch long"), f"{self.root}/commits", batch_id)

    def fact(self) -> DataFrame:
        """The launch fact with its 29 columns."""
        rows = self._read_buckets()
        if rows is None:
            empty = {t: self.spark.createDataFrame([], source_schema(t)) for t in ("launches", "payloads", "satellites")}
            return star.fact_launches(
                staging.stg_launches(empty["launches"]),
                star.dim_payloads(staging.stg_payloads(empty["payloads"])),
                star.dim_satellites(staging.stg_satellites(empty["satellites"])),
                staging.stg_calendar(self.spark, self.as_of),
            )
        return rows.select(*star.FACT_LAUNCH_COLUMNS)
