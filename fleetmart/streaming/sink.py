"""An idempotent micro-batch sink: one committed folder per batch.

``foreachBatch`` writes each attempt at a micro-batch to a new folder
``<root>/batch=<id>/attempt=<time>-<random>``. When Spark replays a batch
after a failure, the replay writes a fresh attempt with the same rows, and
readers take, for every batch id, only the newest attempt whose write
committed (Spark's ``_SUCCESS`` marker). So a batch interrupted halfway is
never read, a replayed batch is never counted twice, and nothing is ever
deleted. Together with the stream's checkpoint this gives exactly-once
results.

So that reads do not grow with the whole history of batches, a job can
compact: it writes the reduced state of all batches up to some id as a
``base=<id>`` folder, and readers then take the newest committed base plus
only the batches after it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str, prefix: str) -> list:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [
        s.getPath()
        for s in fs.listStatus(jpath)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    ]


def _committed(spark: SparkSession, path) -> bool:
    fs, _ = _fs(spark, path.toString())
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def new_attempt_name() -> str:
    """A folder name that sorts by creation time and never repeats."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"attempt={now}-{uuid.uuid4().hex[:8]}"


def batch_path(root: str, batch_id: int) -> str:
    """Folder holding the attempts at one batch."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one attempt at a micro-batch's rows; returns its folder."""
    path = f"{batch_path(root, batch_id)}/{new_attempt_name()}"
    df.write.parquet(path)
    return path


def _latest_committed(
    spark: SparkSession, root: str, before: int | None = None, after: int | None = None
) -> list[tuple[int, str]]:
    """(batch id, newest committed attempt), for ids below ``before`` and above ``after``.

    Only the attempts at these batches are looked at.
    """
    out = []
    for batch in _children(spark, root, "batch="):
        batch_id = int(batch.getName().split("=", 1)[1])
        if (before is not None and batch_id >= before) or (after is not None and batch_id <= after):
            continue
        attempts = sorted(
            (a for a in _children(spark, batch.toString(), "attempt=") if _committed(spark, a)),
            key=lambda a: a.getName(),
        )
        if attempts:
            out.append((batch_id, attempts[-1].toString()))
    return sorted(out)


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The newest committed attempt of each batch, oldest batch first
    (optionally only batch ids below ``before``)."""
    return [p for _, p in _latest_committed(spark, root, before)]


def read_batch(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """The rows of one batch (its newest committed attempt)."""
    for _, path in _latest_committed(spark, root, batch_id + 1, batch_id - 1):
        return spark.read.schema(schema).parquet(path)
    raise FileNotFoundError(f"batch {batch_id} has no committed attempt under {root}")


def latest_base(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest committed compacted base: (last batch id it covers, folder)."""
    bases = [b for b in _children(spark, root, "base=") if _committed(spark, b)]
    if not bases:
        return None
    newest = sorted(bases, key=lambda b: b.getName())[-1]
    return int(newest.getName().split("=", 1)[1].split("-", 1)[0]), newest.toString()


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The newest committed batch id, also if a base covers it."""
    base = latest_base(spark, root)
    covered = None if base is None else base[0]
    later = _latest_committed(spark, root, after=covered)
    return later[-1][0] if later else covered


def read_state(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """Rows of the newest base plus every committed batch after it (up to
    batch ``upto`` when given).

    The caller reduces them exactly as it reduces batches, so the result is
    the same with or without compaction.
    """
    base = latest_base(spark, root)
    limit = None if upto is None else upto + 1
    if base is None:
        return read_batches(spark, root, schema, before=limit).drop("_batch")
    covered, path = base
    later = read_batches(spark, root, schema, before=limit, after=covered).drop("_batch")
    return spark.read.schema(schema).parquet(path).unionByName(later)


def compact(spark: SparkSession, root: str, schema, reduce) -> int | None:
    """Write the reduced state of all committed batches as a new base.

    ``reduce`` maps rows of :func:`read_state` to rows of the same schema.
    The base covers the batches committed when compaction starts; batches
    committed meanwhile stay outside it and are read after it. Returns the
    last batch id the base covers (None when there is no batch).
    """
    last = last_batch(spark, root)
    if last is None:
        return None
    state = reduce(read_state(spark, root, schema, upto=last))
    state.write.parquet(f"{root.rstrip('/')}/base={last:012d}-{new_attempt_name().split('=', 1)[1]}")
    return last


def read_batches(
    spark: SparkSession,
    root: str,
    schema,
    before: int | None = None,
    after: int | None = None,
) -> DataFrame:
    """Committed batch rows (ids below ``before`` and above ``after`` when
    given), each tagged with ``_batch``; empty when none."""
    chosen = _latest_committed(spark, root, before, after)
    if not chosen:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("long"))
    df = spark.read.schema(schema).parquet(*[p for _, p in chosen])
    return df.withColumn(
        "_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("long")
    )
