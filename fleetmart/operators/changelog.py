"""Reducing a replicated change log to its latest state per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    sequence: str,
    deleted_flag: str | None = None,
    keep_deleted: bool = False,
) -> DataFrame:
    """The record with the largest ``sequence`` for each ``key``.

    Records equal in key and sequence are copies, so any of them may win.
    The reduction is a ``max`` of a struct led by the sequence: it combines
    partially on the map side, so a key that holds a large share of the rows
    is reduced before the shuffle and never lands whole on one task.
    When ``deleted_flag`` names a column, keys whose latest record has it set
    are left out unless ``keep_deleted``.
    """
    others = [c for c in df.columns if c not in (key, sequence)]
    latest = df.groupBy(key).agg(
        F.max(F.struct(F.col(sequence).alias("_seq"), *[F.col(c) for c in others])).alias("_latest")
    )
    out = latest.select(
        F.col(key),
        F.col("_latest._seq").alias(sequence),
        *[F.col(f"_latest.{c}").alias(c) for c in others],
    ).select(*df.columns)
    if deleted_flag is not None and not keep_deleted:
        out = out.where(F.col(deleted_flag).isNull())
    return out
