"""Pair two sides one to one, the best pair first."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.session import materialize

# Pairs that one task sorts and takes in order; more are first reduced in parallel.
ONE_TASK_PAIRS = 200_000


def _take_in_order(pairs: DataFrame, left: list[str], right: list[str], order: list[str]) -> DataFrame:
    def take(batches):
        used_left, used_right = set(), set()
        for batch in batches:
            lefts = zip(*[batch.column(c).to_pylist() for c in left])
            rights = zip(*[batch.column(c).to_pylist() for c in right])
            taken = []
            for a, b in zip(lefts, rights):
                free = a not in used_left and b not in used_right
                if free:
                    used_left.add(a)
                    used_right.add(b)
                taken.append(free)
            yield batch.filter(pa.array(taken, pa.bool_()))

    return pairs.coalesce(1).sortWithinPartitions(*order).mapInArrow(take, pairs.schema)


def best_pairs(pairs: DataFrame, left: list[str], right: list[str], order: list[str]) -> DataFrame:
    """Take the best pair, strike out both its sides, and so on until none is left.

    ``order`` lists the columns that rank pairs, smallest first; it must tell all
    pairs apart. A pair that is the best of both its sides is taken whatever happens
    elsewhere, so all such pairs are taken at once. That is repeated until the pairs
    left are few enough for one task to take them in order.
    """
    spark = pairs.sparkSession
    taken = spark.createDataFrame([], pairs.schema)
    while pairs.count() > ONE_TASK_PAIRS:
        rank = F.min(F.struct(*order)).alias("best")
        of_left = pairs.groupBy(*left).agg(rank).select("best.*")
        of_right = pairs.groupBy(*right).agg(rank).select("best.*")
        mutual = materialize(pairs.join(of_left.hint("merge"), order, "left_semi").join(of_right.hint("merge"), order, "left_semi").select(*pairs.columns), "matching")
        taken = taken.unionByName(mutual)
        pairs = materialize(pairs.join(mutual.hint("merge"), left, "left_anti").join(mutual.hint("merge"), right, "left_anti").select(*pairs.columns), "matching")
    return taken.unionByName(_take_in_order(pairs, left, right, order))
