"""The fleet as the tracking feed showed it at earlier moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators.asof import with_state_before
from fleetmart.operators.series import running_totals
from fleetmart.sources.tables import read_source

# Heights are summed as whole numbers, so that adding and subtracting leaves no error.
UNITS_PER_KM = 10**8

MEASURES = ["tracked", "in_orbit", "with_height", "height"]


def _changes(state: Column, sign: int) -> Column:
    """What a record adds from its start on, and takes away when its satellite is
    deleted or decays; with ``sign`` -1 the same is undone from ``changed_at`` on."""
    start = F.col("changed_at")
    one, nothing = F.lit(sign).cast("long"), F.lit(0).cast("long")
    heights = [F.when(state["height"].isNotNull(), one).otherwise(nothing), F.coalesce(sign * state["height"], nothing)]

    def change(at: Column, tracked: Column, *orbit: Column) -> Column:
        return F.struct(at.alias("changed_at"), *[c.alias(m) for c, m in zip((tracked, *orbit), MEASURES)])

    still_tracked = state["deleted_at"].isNull() | (state["deleted_at"] > start)
    still_in_orbit = state["leaves_at"].isNull() | (state["leaves_at"] > start)
    changes = [
        F.when(still_tracked, change(start, one, nothing, nothing, nothing)),
        F.when(still_in_orbit, change(start, nothing, one, *heights)),
        F.when(state["deleted_at"] > start, change(state["deleted_at"], -one, nothing, nothing, nothing)),
        F.when(state["leaves_at"] > start, change(state["leaves_at"], nothing, -one, *[-h for h in heights])),
    ]
    return F.when(state.isNotNull(), F.array(*changes)).otherwise(F.array())


def fleet_changes(satellites: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every moment at which the fleet changed, as known then: by how much the
    satellites tracked, those in orbit, and their heights grew or shrank.

    A satellite is described by its record with the largest sequence among those
    extracted so far. It leaves the fleet when that record says it was deleted, and
    the orbit at the start of its decay date.
    """
    decays_at = F.col("spaceTrack.DECAY_DATE").cast("date").cast("timestamp_ntz")
    deleted_at = F.col("_sdc_deleted_at").cast("timestamp_ntz")
    state = F.struct(
        F.col("_sdc_sequence").alias("sequence"),
        deleted_at.alias("deleted_at"),
        F.least(deleted_at, decays_at).alias("leaves_at"),
        F.round(F.col("height_km") * UNITS_PER_KM).cast("long").alias("height"),
    )
    log = satellites.select("id", F.col("_sdc_extracted_at").cast("timestamp_ntz").alias("changed_at"), "_sdc_sequence", state.alias("state"))
    log = with_state_before(log.where("changed_at is not null"), "id", ["changed_at", "_sdc_sequence"], "state", partitions)
    # Late records with a smaller sequence, and copies, change nothing.
    news = log.where(F.col("state_before").isNull() | (F.col("state") > F.col("state_before")))
    changes = news.select(F.explode(F.filter(F.concat(_changes(F.col("state"), 1), _changes(F.col("state_before"), -1)), lambda c: c.isNotNull())).alias("c"))
    return changes.select("c.*").groupBy("changed_at").agg(*[F.sum(m).alias(m) for m in MEASURES])


def fleet_at(moments: DataFrame, at: str, satellites: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add the fleet's figures at the moment ``at`` to every row of ``moments``.

    Changes and moments are put in one order of time and summed up, so the work grows
    with the records, not with records times moments. Moments before the first record
    have an empty fleet.
    """
    changes = fleet_changes(satellites, partitions)
    asked = moments.select(F.col(at).cast("timestamp_ntz").alias("changed_at"), F.struct(*moments.columns).alias("moment"), *[F.lit(0).cast("long").alias(m) for m in MEASURES])
    timeline = changes.unionByName(asked, allowMissingColumns=True)
    known = running_totals(timeline, [F.col("changed_at"), F.col("moment").asc_nulls_first()], {f"sum_{m}": m for m in MEASURES}, "place", partitions).where("moment is not null")
    mean_height = F.try_divide(F.col("sum_height").cast("double"), F.col("sum_with_height") * F.lit(float(UNITS_PER_KM)))
    return known.select("moment.*", F.col("sum_tracked").alias("satellites_tracked"), F.col("sum_in_orbit").alias("satellites_in_orbit"), mean_height.alias("mean_height_km"))


def fleet_state_at_launch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fleet at each lift-off, without what the feed reported later."""
    launches = read_source(spark, source_dir, "launches").where("date_utc is not null")
    return fleet_at(launches.select(F.col("id").alias("launch_id"), F.col("date_utc").alias("launch_date_utc")), "launch_date_utc", read_source(spark, source_dir, "satellites"))
