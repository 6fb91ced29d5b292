"""Resampling a table to see how certain its means are."""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_REPLICATES = 1000


def _drawn(key: Column, replicate: Column, seed: int) -> Column:
    """How often a replicate draws a row: Poisson with mean one, from a hash."""
    uniform = F.shiftrightunsigned(F.xxhash64(key, replicate, F.lit(seed)), 11) / F.lit(float(1 << 53))
    # Above 12 draws less than one row in 10 billion is left.
    limits = accumulate(exp(-1) / factorial(k) for k in range(12))
    return sum((F.when(uniform >= limit, 1).otherwise(0) for limit in limits), F.lit(0))


def bootstrap_means(rows: DataFrame, key: str, measures: list[str], replicates: int = DEFAULT_REPLICATES, seed: int = 0) -> DataFrame:
    """The means of ``measures`` in random redraws of the rows, one row per replicate.

    Each row decides by itself, from its ``key``, how often every replicate draws it
    (a Poisson bootstrap), so all replicates are summed in one pass and only one row
    per replicate and task is shuffled. Equal keys, rows and seed give equal results,
    however the rows are partitioned. A null is left out of its measure's mean, which is
    null if nothing is left.
    """
    drawn = rows.select(key, *measures, F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")).withColumn(
        "_drawn", _drawn(F.col(key), F.col("replicate"), seed)
    )
    sums = []
    for m in measures:
        # Decimal sums don't depend on the order in which tasks are added up.
        sums += [F.sum(F.col("_drawn") * F.col(m).cast("decimal(20,4)")).alias(f"_sum_{m}"), F.sum(F.when(F.col(m).isNotNull(), F.col("_drawn"))).alias(f"_n_{m}")]
    return drawn.where("_drawn > 0").groupBy("replicate").agg(*sums).select(
        "replicate", *[F.try_divide(F.col(f"_sum_{m}").cast("double"), F.col(f"_n_{m}").cast("double")).alias(m) for m in measures]
    )
