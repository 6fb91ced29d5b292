"""The state of a change log as it stood at earlier moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.session import materialize


def with_state_before(log: DataFrame, key: str, order: list[str], state: str, partitions: int | None = None) -> DataFrame:
    """Add ``<state>_before``: the largest ``state`` among the key's earlier rows.

    With a state led by the record's sequence, this is the record that was valid
    until then. Rows are partitioned by ranges of key and order, so a key that holds
    a large share of the log is spread over many tasks. What a key reached in one range
    is carried into the next ones through a table of one row per range, which bounds
    the broadcast. Rows that are equal in ``order`` follow each other in any order.
    """
    n = partitions or int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(log.repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()), "as-of")
    earlier = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # A key that goes on in a later range is the last one of all ranges it began in.
    ends = ranged.groupBy("_range").agg(F.min(key).alias("_first"), F.max(F.struct(F.col(key).alias("key"), F.col(state).alias("state"))).alias("_last"))
    ends = materialize(ends, "as-of-ranges")
    reached = ends.select(F.col("_range").alias("_earlier"), F.col("_last.key").alias("_first"), F.col("_last.state").alias("_carried"))
    carried = ends.join(F.broadcast(reached), "_first").where("_earlier < _range").groupBy("_range", F.col("_first")).agg(F.max("_carried").alias("_carried"))
    joined = ranged.join(F.broadcast(carried), (ranged["_range"] == carried["_range"]) & (ranged[key] == carried["_first"]), "left")
    before = F.greatest(F.max(state).over(earlier), F.col("_carried"))
    return joined.select(*[ranged[c] for c in ranged.columns], "_carried").withColumn(f"{state}_before", before).drop("_range", "_carried")
