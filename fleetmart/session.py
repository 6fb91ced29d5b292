"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: zoneless UTC dates and
# failing casts (a text leaf that does not cast must fail the job).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on; returns the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage, so it is required.
    A local session without it (tests, a laptop) gets a fresh folder of its
    own, which is also registered as the RDD checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="fleetmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetmart/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str, group_rows: int | None = None):
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the plan only
    once (a reliable RDD checkpoint recomputes its input to write it unless
    it is cached), and the files sit in the shared folder, so a lost
    executor never loses them.

    Tasks write and read a whole row group of a file at once. With rows of a
    megabyte or so, ``group_rows`` keeps that small: it is the most rows a
    group may have.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.options(**({"parquet.block.row.count.limit": group_rows} if group_rows else {})).parquet(path)
    return spark.read.parquet(path)
