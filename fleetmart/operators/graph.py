"""Connected components of a graph held as vertex and edge DataFrames.

The edges are rewritten by alternating two star operations until they stop
changing (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014):

* large star: every vertex links each larger neighbour to the smallest of
  itself and its neighbours;
* small star: every vertex links itself and each smaller neighbour to the
  smallest of those.

Both keep every component connected and only ever move edges towards
smaller vertices, so the graph ends as one star per component, centred on
its smallest vertex, after O(log^2 n) rounds. Each step is a grouped
minimum, one join and a distinct, all keyed by vertex. The minimums are
written before they are joined: adaptive execution splits the many edges of
a star's centre only if neither side of the join was just grouped by it.
Each step's edges are written to the shared checkpoint folder too, which
keeps lineage short and lets a lost executor recompute only that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.session import materialize


def _undirected(pairs: DataFrame) -> DataFrame:
    """Both directions of each pair, without self loops or repeats."""
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to its smallest closed neighbour."""
    smallest = materialize(
        edges.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m")), "components"
    )
    pairs = (
        edges.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("a"), F.col("m").alias("b"))
    )
    return _undirected(pairs)


def small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    lower = edges.where(F.col("dst") < F.col("src"))
    smallest = materialize(lower.groupBy("src").agg(F.min("dst").alias("m")), "components")
    to_smallest = lower.join(smallest, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    self_link = smallest.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return _undirected(to_smallest.unionByName(self_link))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each vertex with the smallest vertex key of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst``
    (undirected; self loops and repeats are harmless). Returns ``v`` and
    ``component``. Vertices without edges are their own component.
    """
    current = materialize(
        _undirected(
            edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
                F.col("src").alias("a"), F.col("dst").alias("b")
            )
        ),
        "components",
    )
    for _ in range(max_rounds):
        after_large = materialize(large_star(current), "components")
        after_small = materialize(small_star(after_large), "components")
        # Neither set repeats an edge, so equal sizes and no new edge prove
        # them equal.
        unchanged = (
            after_small.count() == current.count()
            and after_small.subtract(current).limit(1).count() == 0
        )
        current = after_small
        if unchanged:
            break
    else:
        raise RuntimeError(f"components did not converge within {max_rounds} rounds")
    centre = current.groupBy(F.col("src").alias("v")).agg(
        F.least(F.col("v"), F.min("dst")).alias("component")
    )
    return (
        vertices.select("v")
        .distinct()
        .join(centre, "v", "left")
        .select("v", F.coalesce(F.col("component"), F.col("v")).alias("component"))
    )
