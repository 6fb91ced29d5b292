"""Pairs of points that lie close together in space."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cell and one of each two opposite neighbours, so that every pair of cells is met once.
HALF_NEIGHBOURHOOD = [offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)]


def close_pairs(points: DataFrame, group: str, key: str, limit: float) -> DataFrame:
    """Pairs of points of one group at most ``limit`` apart: (group, key_a, key_b, distance).

    ``points`` has columns x, y and z and one row per group and key. Space is cut into
    cubes as wide as the limit, so a point is compared only with those in its own cube and
    the ones around it, by an equality join on the cube. Each pair comes once, with the
    smaller key first.
    """
    # A little wider than the limit, so that rounding can't put close points two cubes apart.
    width = max(limit, 1e-6) * (1 + 1e-9)
    cube = [F.floor(F.col(axis) / F.lit(width)).alias(f"cube_{axis}") for axis in "xyz"]
    here = points.select(group, F.col(key).alias("_a"), *[F.col(axis).alias(f"_{axis}") for axis in "xyz"], *cube)
    around = F.explode(F.array(*[F.struct(*[F.lit(step).alias(axis) for step, axis in zip(offset, "xyz")]) for offset in HALF_NEIGHBOURHOOD]))
    there = points.select(group, F.col(key).alias("_b"), "x", "y", "z", *cube, around.alias("_step"))
    there = there.select(group, "_b", "x", "y", "z", *[(F.col(f"cube_{axis}") + F.col(f"_step.{axis}")).alias(f"cube_{axis}") for axis in "xyz"], F.expr("_step.x = 0 and _step.y = 0 and _step.z = 0").alias("_same"))
    pairs = here.join(there, [group, "cube_x", "cube_y", "cube_z"]).where("not _same or _a < _b")
    distance = F.sqrt(sum((F.pow(F.col(axis) - F.col(f"_{axis}"), 2) for axis in "xyz"), F.lit(0.0)))
    return pairs.select(group, F.least("_a", "_b").alias("key_a"), F.greatest("_a", "_b").alias("key_b"), distance.alias("distance")).where(F.col("distance") <= limit)
