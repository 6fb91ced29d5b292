"""What the satellite change log tells beyond the current state.

The reports here follow each satellite from record to record. Records that
were loaded twice are equal, so they stand next to each other in sequence
order and are passed over there instead of being removed by a shuffle of
their own. A satellite has one record per extraction, which bounds the rows
that one window partition holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.functions.scalar import first_of_month
from fleetmart.operators.nearby import close_pairs
from fleetmart.operators.steps import level_steps
from fleetmart.plans.satellites import current_satellites
from fleetmart.session import materialize, work_dir
from fleetmart.sources.publish import new_build_id, publish_table, read_published
from fleetmart.sources.tables import read_source

# A change in any of these starts a new period of a satellite's history.
STATUS_COLUMNS = [
    "satellite_version",
    "satellite_launch_id",
    "st_norad_cat_id",
    "st_launch_date",
    "st_decay_date",
    "is_deleted",
]

# What a further run must save in squared deviations, in km²: with two readings, a
# step of over 50 km counts.
MANOEUVRE_PENALTY = 1250.0

# Size of the daily sketches of tracked ids: 2^15 registers keep estimates within some 2 %.
SKETCH_LOG_SIZE = 15

EARTH_RADIUS_KM = 6371.0
CLOSE_KM = 50.0


def status_periods(satellites: DataFrame) -> DataFrame:
    """One row per satellite and period in which its status stayed the same.

    A period starts with the first record (by sequence) whose status differs
    from the record before and ends where the next one starts; the last
    period has no end. Changes of position start no period.
    """
    track = F.col("spaceTrack")
    records = satellites.select(
        F.col("id").alias("satellite_id"),
        F.col("_sdc_sequence").alias("first_sequence"),
        F.col("version").alias("satellite_version"),
        F.col("launch").alias("satellite_launch_id"),
        track["NORAD_CAT_ID"].cast("int").alias("st_norad_cat_id"),
        track["LAUNCH_DATE"].cast("date").alias("st_launch_date"),
        track["DECAY_DATE"].cast("date").alias("st_decay_date"),
        F.col("_sdc_deleted_at").isNotNull().alias("is_deleted"),
        F.col("_sdc_extracted_at").alias("valid_from"),
    )
    by_sequence = Window.partitionBy("satellite_id").orderBy("first_sequence")
    status = F.struct(*STATUS_COLUMNS)
    starts = records.withColumn("_before", F.lag(status).over(by_sequence)).where(
        ~status.eqNullSafe(F.col("_before"))
    )
    return starts.drop("_before").withColumn("valid_to", F.lead("valid_from").over(by_sequence))


def satellite_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish every satellite's history as table ``satellite_history`` and read it back."""
    warehouse = warehouse or work_dir(spark, "history")
    periods = status_periods(read_source(spark, source_dir, "satellites"))
    publish_table(periods, warehouse, "satellite_history", new_build_id())
    return read_published(spark, warehouse, "satellite_history")


def satellite_altitude_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and version: how far satellites in orbit rose or sank between extractions.

    Each record with an altitude is compared with the same satellite's one
    before, so both means cover the same satellites and new launches don't
    shift them. The month is that of the later extraction.
    """
    satellites = read_source(spark, source_dir, "satellites")
    by_sequence = Window.partitionBy("id").orderBy("_sdc_sequence")
    changes = (
        satellites.where(F.col("height_km").isNotNull())
        .select(
            "id",
            "_sdc_sequence",
            "height_km",
            F.col("_sdc_extracted_at").cast("date").alias("day"),
            F.lag("height_km").over(by_sequence).alias("before_km"),
            F.lag("_sdc_sequence").over(by_sequence).alias("_before"),
        )
        .where(F.col("_before") < F.col("_sdc_sequence"))
    )
    in_orbit = current_satellites(satellites, ["satellite_version", "is_in_orbit"]).where("is_in_orbit")
    return (
        changes.join(in_orbit, changes["id"] == in_orbit["satellite_id"])
        .groupBy(first_of_month("day").alias("month"), "satellite_version")
        .agg(
            F.count(F.lit(1)).alias("re_extractions"),
            F.avg("before_km").alias("mean_height_before_km"),
            F.avg("height_km").alias("mean_height_km"),
            F.avg(F.col("height_km") - F.col("before_km")).alias("mean_change_km"),
        )
    )


def satellite_launch_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per launch: satellites that name it against those its payloads' NORAD ids lead to.

    Both kinds of link are combined per launch and satellite first, which
    spreads a launch with a large share of all satellites over many tasks.
    """
    current = current_satellites(
        read_source(spark, source_dir, "satellites"), ["satellite_launch_id", "st_norad_cat_id"]
    )
    launched = read_source(spark, source_dir, "launches").select(
        F.col("id").alias("launch_id"), F.explode("payloads").alias("payload_id")
    )
    norads = read_source(spark, source_dir, "payloads").select(
        F.col("id").alias("payload_id"), F.explode(F.col("norad_ids").cast("array<int>")).alias("st_norad_cat_id")
    )
    stated = current.select(
        F.col("satellite_launch_id").alias("launch_id"),
        "satellite_id",
        F.lit(True).alias("is_stated"),
        F.lit(False).alias("is_linked"),
    ).where(F.col("launch_id").isNotNull())
    linked = (
        launched.join(norads, "payload_id")
        .join(current, "st_norad_cat_id")
        .select("launch_id", "satellite_id", F.lit(False).alias("is_stated"), F.lit(True).alias("is_linked"))
    )
    pairs = stated.unionByName(linked.where(F.col("launch_id").isNotNull()))
    each = pairs.groupBy("launch_id", "satellite_id").agg(
        F.max("is_stated").alias("is_stated"), F.max("is_linked").alias("is_linked")
    )
    return each.groupBy("launch_id").agg(
        F.count_if("is_stated").alias("stated"),
        F.count_if("is_linked").alias("linked"),
        F.count_if(F.col("is_stated") & F.col("is_linked")).alias("agreed"),
    )


def satellite_manoeuvres(spark: SparkSession, source_dir: str, penalty: float = MANOEUVRE_PENALTY) -> DataFrame:
    """When satellites changed altitude for good, and between which mean heights."""
    readings = read_source(spark, source_dir, "satellites").select(
        F.col("id").alias("key"),
        F.col("_sdc_sequence").alias("position"),
        F.col("height_km").alias("value"),
        F.col("_sdc_extracted_at").cast("timestamp_ntz").alias("moment"),
    )
    return level_steps(readings, penalty).select(
        F.col("key").alias("satellite_id"),
        F.col("first_position").alias("first_sequence"),
        "changed_at",
        F.col("level_before").alias("height_before_km"),
        F.col("level_after").alias("height_after_km"),
    )


def daily_tracked_ids(satellites: DataFrame) -> DataFrame:
    """One sketch per day of the NORAD ids that were tracked: (day, ids)."""
    return satellites.groupBy(F.to_date("_sdc_extracted_at").alias("day")).agg(
        F.hll_sketch_agg("spaceTrack.NORAD_CAT_ID", SKETCH_LOG_SIZE).alias("ids")
    )


def tracked_between(daily: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """One row: about how many ids were tracked from one day to another, both included."""
    merged = daily.where(F.col("day").between(first_day, last_day)).agg(F.hll_union_agg("ids").alias("ids"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("ids"), F.lit(0)).alias("approx_ids"))


def tracked_by_months(daily: DataFrame) -> DataFrame:
    """About how many ids were tracked, for every pair of months with records.

    Each first month's sketches are merged month by month, so every pair costs one
    merge. There is one sketch per month, whatever the number of records.
    """
    months = daily.where("day is not null").groupBy(first_of_month("day").alias("to_month")).agg(F.hll_union_agg("ids").alias("ids"))
    months = materialize(months, "tracked-months")
    first = F.lit(months.agg(F.min("to_month")).first()[0]).cast("date")
    pairs = months.withColumn("from_month", F.explode(F.sequence(first, F.col("to_month"), F.expr("interval 1 month"))))
    pairs = pairs.join(F.broadcast(months.select(F.col("to_month").alias("from_month"))), "from_month", "left_semi")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("ids").over(so_far)).alias("approx_ids"))


def tracked_ids_any_period(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the daily sketches as table ``daily_tracked_ids`` and answer from it."""
    warehouse = warehouse or work_dir(spark, "tracked-ids")
    publish_table(daily_tracked_ids(read_source(spark, source_dir, "satellites")), warehouse, "daily_tracked_ids", new_build_id())
    return tracked_by_months(read_published(spark, warehouse, "daily_tracked_ids"))


def close_approaches(spark: SparkSession, source_dir: str, limit: float = CLOSE_KM) -> DataFrame:
    """Pairs of satellites at most ``limit`` km apart, as positioned by one sync of the feed.

    Positions are points around a spherical Earth, so the 180th meridian and the poles
    are like any other place.
    """
    known = read_source(spark, source_dir, "satellites").where("longitude is not null and latitude is not null and height_km is not null")
    places = known.select(
        "_sdc_sync_started_at", "id", F.struct("_sdc_sequence", "longitude", "latitude", "height_km").alias("place")
    ).groupBy("_sdc_sync_started_at", "id").agg(F.max("place").alias("place"))
    latitude, longitude = F.radians("place.latitude"), F.radians("place.longitude")
    radius = F.col("place.height_km") + EARTH_RADIUS_KM
    points = places.select(
        "_sdc_sync_started_at", "id",
        (radius * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (radius * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (radius * F.sin(latitude)).alias("z"),
    )
    # Written once, as both sides of the join read them.
    return close_pairs(materialize(points, "positions"), "_sdc_sync_started_at", "id", limit).select(
        F.col("_sdc_sync_started_at").alias("sync_started_at"), F.col("key_a").alias("satellite_a"), F.col("key_b").alias("satellite_b"), F.col("distance").alias("distance_km")
    )
