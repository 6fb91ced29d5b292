"""Ordered series: calendars, running totals and run-rate projections.

``running_totals`` numbers rows and accumulates measures in one global
order without funnelling every row through a single task: rows are range
partitioned on the order, each partition's totals are accumulated over the
(few) partitions, and those offsets are broadcast back to a window that is
partitioned by range partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.functions.scalar import round_half_even_long
from fleetmart.session import materialize


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if reversed."""
    days = (end - start).days
    if days < 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(0, days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )


def running_totals(
    df: DataFrame,
    order: list[Column],
    measures: dict[str, str],
    number_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in ``order`` and add running sums of ``measures``.

    ``order`` must be a total order (end it with a unique key). ``measures``
    maps output name to input column. Same-position ties cannot occur, so
    this equals a ``ROWS UNBOUNDED PRECEDING`` window over the whole table.
    The per-partition totals table has one row per range partition, so the
    broadcast side is bounded by the partition count. The range-partitioned
    input is written once to the checkpoint folder, so the totals and the
    rows come from the same computation (and the same partition bounds).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order).withColumn("_rt_part", F.spark_partition_id()),
        "running_totals",
    )
    part_totals = ranged.groupBy("_rt_part").agg(
        F.count(F.lit(1)).alias("_rt_n"),
        *[F.sum(F.col(src)).alias(f"_rt_s_{out}") for out, src in measures.items()],
    )
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_rt_part",
        F.coalesce(F.sum("_rt_n").over(before), F.lit(0)).alias("_rt_off_n"),
        *[
            F.coalesce(F.sum(f"_rt_s_{out}").over(before), F.lit(0)).alias(f"_rt_off_{out}")
            for out in measures
        ],
    )
    within = Window.partitionBy("_rt_part").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(F.broadcast(offsets), "_rt_part")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        (F.row_number().over(within) + F.col("_rt_off_n")).cast("long").alias(number_col),
        *[
            (F.sum(F.col(src)).over(upto) + F.col(f"_rt_off_{o}")).cast("long").alias(o)
            for o, src in measures.items()
        ],
    )
    return out


def run_rate_projection(
    params: DataFrame,
    horizon: int,
    target: int,
    step_col: str = "n",
) -> DataFrame:
    """Extend a history at its mean cadence and yield until a target.

    ``params`` holds one row with ``last_date``, ``last_number``, ``total_a``
    (the total that is compared with the target), ``total_b``, ``mean_a``,
    ``mean_b`` and ``gap_days`` (mean days between events, NULL when
    unknown). For steps ``n`` = 1..horizon it yields
    ``date = last_date + round(n * gap_days)``, ``number = last_number + n``,
    per-step counts ``round(mean)`` and totals ``round(total + n * mean)``,
    rounding halves to even. Steps are kept up to the first whose rounded
    total of ``a`` reaches ``target``; if none does, there are no rows.

    The steps are generated from the single parameter row, so no join is
    needed and the row count is bounded by ``horizon``.
    """
    def total_a_at(n: Column) -> Column:
        return F.rint(F.col("total_a") + n * F.col("mean_a"))

    first_hit = F.array_min(
        F.filter(F.sequence(F.lit(1), F.lit(horizon)), lambda n: total_a_at(n) >= F.lit(target))
    )
    with_hit = params.withColumn("_first_hit", first_hit).where(F.col("_first_hit").isNotNull())
    steps = with_hit.select("*", F.explode(F.sequence(F.lit(1), F.col("_first_hit"))).alias(step_col))
    n = F.col(step_col)
    return steps.select(
        n.cast("long").alias(step_col),
        F.date_add(
            F.col("last_date"), round_half_even_long(n * F.col("gap_days")).cast("int")
        ).alias("date"),
        (F.col("last_number") + n).cast("long").alias("number"),
        round_half_even_long(F.col("mean_b")).alias("step_b"),
        round_half_even_long(F.col("mean_a")).alias("step_a"),
        round_half_even_long(F.col("total_b") + n * F.col("mean_b")).alias("total_b"),
        round_half_even_long(F.col("total_a") + n * F.col("mean_a")).alias("total_a"),
    )
