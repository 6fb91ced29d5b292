"""Repairing links between payloads and tracked satellites.

Payloads list the NORAD ids of what they put into orbit. A mistyped id leads to no
satellite and leaves a satellite of the same launch that no payload lists. Both ends
are paired again by how few digits set them apart.

All sides of the joins grow with the tables, so none is broadcast: Spark takes the few
columns read here for much smaller than they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators.matching import best_pairs
from fleetmart.plans.satellites import current_satellites
from fleetmart.session import materialize
from fleetmart.sources.tables import read_source

SATELLITE = ["satellite_id"]
DEAD_ID = ["payload_id", "listed_norad_id"]
# Parts that a launch's listed ids are split into where all pairs are compared.
PIECES = 32
BEST_FIRST = ["edits", "difference", "satellite_id", "payload_id", "listed_norad_id"]


def unlisted_satellites(payloads: DataFrame, satellites: DataFrame) -> DataFrame:
    """Current satellites whose NORAD id no payload lists: (launch, satellite_id, norad_id)."""
    listed = payloads.select(F.explode(F.col("norad_ids").cast("array<int>")).alias("norad_id")).where("norad_id is not null").distinct()
    current = current_satellites(satellites, ["satellite_id", "satellite_launch_id", "st_norad_cat_id"])
    known = current.select(F.col("satellite_launch_id").alias("launch"), "satellite_id", F.col("st_norad_cat_id").alias("norad_id"))
    return known.where("launch is not null and norad_id is not null").join(listed.hint("merge"), "norad_id", "left_anti").select("launch", "satellite_id", "norad_id")


def dead_ids(payloads: DataFrame, satellites: DataFrame) -> DataFrame:
    """Listed NORAD ids that no tracking record has: (launch, payload_id, listed_norad_id)."""
    tracked = satellites.select(F.col("spaceTrack.NORAD_CAT_ID").cast("int").alias("listed_norad_id")).where("listed_norad_id is not null").distinct()
    listed = payloads.where("launch is not null").select("launch", F.col("id").alias("payload_id"), F.explode(F.col("norad_ids").cast("array<int>")).alias("listed_norad_id"))
    return listed.where("listed_norad_id is not null").distinct().join(tracked.hint("merge"), "listed_norad_id", "left_anti").select("launch", *DEAD_ID)


def shortened(number: Column, digits: int) -> Column:
    """The number's decimal form with up to so many digits left out, each form once."""
    forms = F.array(number.cast("string"))
    for _ in range(digits):
        shorter = F.transform(
            forms,
            lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))),
        )
        forms = F.array_union(forms, F.flatten(shorter))
    return forms


def match_broken_links(payloads: DataFrame, satellites: DataFrame) -> DataFrame:
    """Pair unlisted satellites with dead ids of their launch, fewest edits first.

    Numbers one or two edits apart share a form with as many digits left out, and
    few numbers do, however large the launch is. So these pairs are found by that
    form and taken first. What then is left is compared within its launch.
    """
    alone = materialize(unlisted_satellites(payloads, satellites), "links")
    # Most dead ids belong to launches that lack no satellite.
    lacking = alone.select("launch").distinct().hint("merge")
    dead = materialize(dead_ids(payloads, satellites).join(lacking, "launch", "left_semi"), "links")
    found = []
    for most in (1, 2, None):
        if most:
            one = alone.withColumn("form", F.explode(shortened(F.col("norad_id"), most)))
            other = dead.withColumn("form", F.explode(shortened(F.col("listed_norad_id"), most)))
            pairs = one.join(other.hint("merge"), ["launch", "form"]).drop("form").distinct()
        else:
            # One launch may hold most of both sides: its pairs are spread over several tasks.
            piece = F.pmod(F.xxhash64(*DEAD_ID), F.lit(PIECES)).cast("int")
            one = alone.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
            pairs = one.join(dead.withColumn("piece", piece).hint("merge"), ["launch", "piece"]).drop("piece")
        edits = F.levenshtein(F.col("norad_id").cast("string"), F.col("listed_norad_id").cast("string"))
        difference = F.abs(F.col("norad_id").cast("long") - F.col("listed_norad_id"))
        ranked = pairs.select("satellite_id", "norad_id", *DEAD_ID, edits.alias("edits"), difference.alias("difference"))
        near = materialize(ranked.where(F.col("edits") <= most) if most else ranked, "links")
        taken = materialize(best_pairs(near, SATELLITE, DEAD_ID, BEST_FIRST), "links")
        found.append(taken)
        alone = alone.join(taken.hint("merge"), SATELLITE, "left_anti")
        dead = dead.join(taken.hint("merge"), DEAD_ID, "left_anti")
    return found[0].union(found[1]).union(found[2]).select("satellite_id", "norad_id", *DEAD_ID, "edits")


def payload_satellite_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satellites that no payload lists, each with the mistyped NORAD id that likely meant it."""
    return match_broken_links(read_source(spark, source_dir, "payloads"), read_source(spark, source_dir, "satellites"))
