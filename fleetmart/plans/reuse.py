"""Reuse families: launches and boosters connected by the flights they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators.graph import connected_components
from fleetmart.session import materialize
from fleetmart.sources.tables import read_source


def _key(node_type: str, node_id) -> F.Column:
    return F.concat(F.lit(node_type + ":"), node_id)


def core_reuse_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the launch-core graph.

    Nodes are every launch id and core id seen on either side (launches and
    their core elements, cores and their launch lists); an id seen as both a
    launch and a core is two nodes. Edges join a launch to each core it
    flew, and a core to each launch it lists. Each node reports the smallest
    node id of its component and the component's size.
    """
    launches = read_source(spark, source_dir, "launches")
    cores = read_source(spark, source_dir, "cores")
    from_launches = launches.select(
        F.col("id").alias("launch_id"), F.explode("cores").alias("_c")
    ).select("launch_id", F.col("_c.core").alias("core_id"))
    from_cores = cores.select(F.col("id").alias("core_id"), F.explode("launches").alias("launch_id"))
    pairs = from_launches.unionByName(from_cores)

    nodes = (
        launches.select(F.lit("launch").alias("node_type"), F.col("id").alias("node_id"))
        .unionByName(cores.select(F.lit("core").alias("node_type"), F.col("id").alias("node_id")))
        .unionByName(pairs.select(F.lit("launch").alias("node_type"), F.col("launch_id").alias("node_id")))
        .unionByName(pairs.select(F.lit("core").alias("node_type"), F.col("core_id").alias("node_id")))
        .where(F.col("node_id").isNotNull())
        .distinct()
        .withColumn("v", F.concat(F.col("node_type"), F.lit(":"), F.col("node_id")))
    )
    edges = pairs.where(F.col("launch_id").isNotNull() & F.col("core_id").isNotNull()).select(
        _key("launch", F.col("launch_id")).alias("src"), _key("core", F.col("core_id")).alias("dst")
    )
    components = connected_components(nodes.select("v"), edges)
    labelled = materialize(nodes.join(components, "v"), "reuse-components")
    # Written before the join, so that a large component's rows can be split.
    per_component = materialize(
        labelled.groupBy("component").agg(
            F.min("node_id").alias("component_id"), F.count(F.lit(1)).alias("component_size")
        ),
        "reuse-components",
    )
    return labelled.join(per_component, "component").select(
        "node_id", "node_type", "component_id", "component_size"
    )
