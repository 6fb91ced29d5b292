"""Publishing tables so that readers never see a half-written one.

Each build of a table is written to a fresh folder ``<root>/<name>/build=<id>``
where ``<id>`` starts with a UTC timestamp. Spark's file committer writes a
``_SUCCESS`` marker only when the whole write has committed, and readers
take the newest build that has the marker. A new build therefore replaces
the table in one step, and a build that stopped halfway is never read.
Older builds are left in place for the operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_build_id() -> str:
    """A build id that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _committed_builds(spark: SparkSession, table_dir: str) -> list[str]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    builds = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("build="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                builds.append(status.getPath().toString())
    return sorted(builds)


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed build of a table, or None."""
    builds = _committed_builds(spark, f"{root.rstrip('/')}/{name}")
    return builds[-1] if builds else None


def committed_build(spark: SparkSession, root: str, name: str, build_id: str) -> str | None:
    """Folder of a committed write of ``build_id`` for table ``name``, or None."""
    own = re.compile(rf"build={re.escape(build_id)}(-retry\d+)?")
    for path in _committed_builds(spark, f"{root.rstrip('/')}/{name}"):
        if own.fullmatch(path.rstrip("/").rsplit("/", 1)[1]):
            return path
    return None


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    build_id: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the new build of table ``name``; returns its folder.

    Every write goes to a folder of its own and no earlier build is
    touched. When a write of the same build id stopped halfway earlier, the
    new write takes the next free folder name for that build, which sorts
    after the unfinished one.
    """
    build_id = build_id or new_build_id()
    base = f"{root.rstrip('/')}/{name}/build={build_id}"
    fs, _ = _fs(df.sparkSession, base)
    jvm = df.sparkSession.sparkContext._jvm
    path, retry = base, 0
    while fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
        retry += 1
        path = f"{base}-retry{retry:03d}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed build of a published table."""
    path = published_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed build under {root}")
    return spark.read.parquet(path)
