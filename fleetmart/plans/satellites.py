"""The satellite change log reduced to current state, and fleet reports on it.

The tracking feed is a replicated change log: a satellite appears again
with a higher ``_sdc_sequence`` each time it is re-extracted, and some
records were loaded twice. The current state keeps, per id, the record
with the largest sequence, and drops ids whose latest record is
soft-deleted.

One launch holds about a tenth of all satellites, so every per-launch
report aggregates before it joins: partial aggregation folds the hot
launch on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.functions.scalar import first_of_month, round_half_away_int
from fleetmart.operators.changelog import latest_per_key
from fleetmart.plans.staging import satellite_typed_columns
from fleetmart.session import work_dir
from fleetmart.sources.schemas import source_schema
from fleetmart.sources.tables import read_source
from fleetmart.streaming.sink import compact, last_batch, read_state, write_batch

CURRENT_COLUMNS = [
    "satellite_id",
    "satellite_version",
    "satellite_launch_id",
    "satellite_longitude",
    "satellite_latitude",
    "satellite_height_km",
    "satellite_velocity_kms",
    "st_norad_cat_id",
    "st_launch_date",
    "st_decay_date",
    "st_epoch",
    "is_in_orbit",
    "last_sequence",
    "last_extracted_at",
]


def latest_records(satellites: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Raw tracking records, the latest per id (soft-deleted ids dropped)."""
    return latest_per_key(
        satellites, "id", "_sdc_sequence", "_sdc_deleted_at", keep_deleted=keep_deleted
    )


# Raw source of each typed column: a top-level column or a tracking field.
TYPED_SOURCE = {
    "satellite_id": ("id", None),
    "satellite_version": ("version", None),
    "satellite_launch_id": ("launch", None),
    "satellite_longitude": ("longitude", None),
    "satellite_latitude": ("latitude", None),
    "satellite_height_km": ("height_km", None),
    "satellite_velocity_kms": ("velocity_kms", None),
    "st_object_name": (None, "OBJECT_NAME"),
    "st_norad_cat_id": (None, "NORAD_CAT_ID"),
    "st_object_id": (None, "OBJECT_ID"),
    "st_object_type": (None, "OBJECT_TYPE"),
    "st_classification_type": (None, "CLASSIFICATION_TYPE"),
    "st_country_code": (None, "COUNTRY_CODE"),
    "st_launch_date": (None, "LAUNCH_DATE"),
    "st_decay_date": (None, "DECAY_DATE"),
    "st_launch_site": (None, "SITE"),
    "st_epoch": (None, "EPOCH"),
    "st_period_min": (None, "PERIOD"),
    "st_inclination_deg": (None, "INCLINATION"),
    "st_apoapsis_km": (None, "APOAPSIS"),
    "st_periapsis_km": (None, "PERIAPSIS"),
    "st_rcs_size": (None, "RCS_SIZE"),
    "is_in_orbit": (None, "DECAY_DATE"),
    "last_sequence": ("_sdc_sequence", None),
    "last_extracted_at": ("_sdc_extracted_at", None),
}


def current_satellites(satellites: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per live satellite id, typed from its latest record.

    Only the raw fields behind ``columns`` (all typed columns by default)
    travel through the reduction, so a report that needs three columns
    shuffles three fields per record rather than the whole record. Casts
    apply to the latest record of each id.
    """
    columns = list(columns or TYPED_SOURCE)
    if "satellite_id" not in columns:
        columns = ["satellite_id"] + columns
    tops = sorted({TYPED_SOURCE[c][0] for c in columns if TYPED_SOURCE[c][0]} - {"id", "_sdc_sequence"})
    fields = sorted({TYPED_SOURCE[c][1] for c in columns if TYPED_SOURCE[c][1]})
    keep = ["id", "_sdc_sequence", "_sdc_deleted_at", *[t for t in tops if t != "_sdc_deleted_at"]]
    picked = [F.col(c) for c in keep]
    if fields:
        picked.append(F.struct(*[F.col(f"spaceTrack.{f}").alias(f) for f in fields]).alias("spaceTrack"))
    return typed_latest(latest_records(satellites.select(*picked)), columns)


def typed_latest(latest: DataFrame, columns: list[str]) -> DataFrame:
    """Typed columns of latest raw tracking records."""
    typed = satellite_typed_columns()
    typed["last_sequence"] = F.col("_sdc_sequence")
    typed["last_extracted_at"] = F.col("_sdc_extracted_at")
    return latest.select(*[typed[c].alias(c) for c in columns])


def merge_new_records(satellites: DataFrame, table: str, compact_every: int = 20) -> int:
    """Merge the records received since the last merge into a kept table.

    ``table`` is a folder of batches, each holding the latest record per id of
    what was new; every ``compact_every`` batches are folded into one state.
    Deleted ids stay as such, so a late older record doesn't bring them back.
    A merge that stopped left nothing that is read, and the next one takes its
    records too. Those received at the very moment of the last merge's newest
    are merged again, which changes nothing. Returns the new batch's id.
    """
    spark, schema = satellites.sparkSession, source_schema("satellites")
    received = schema["_sdc_received_at"].dataType
    since = read_state(spark, table, schema).agg(F.max("_sdc_received_at").cast("string")).first()[0]
    new = satellites if since is None else satellites.where(F.col("_sdc_received_at") >= F.lit(since).cast(received))
    last = last_batch(spark, table)
    batch_id = 0 if last is None else last + 1
    write_batch(latest_records(new, keep_deleted=True), table, batch_id)
    if (batch_id + 1) % compact_every == 0:
        compact(spark, table, schema, lambda state: latest_records(state, keep_deleted=True))
    return batch_id


def merged_satellites(spark: SparkSession, table: str) -> DataFrame:
    """Current state of every live satellite in a kept table."""
    return typed_latest(latest_records(read_state(spark, table, source_schema("satellites"))), CURRENT_COLUMNS)


def satellites_merge(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Merge what is new in the change log into the kept table and return its current state.

    Without a ``table`` folder, a new one takes the whole log.
    """
    table = table or work_dir(spark, "satellites")
    merge_new_records(read_source(spark, source_dir, "satellites"), table)
    return merged_satellites(spark, table)


def _current(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    return current_satellites(read_source(spark, source_dir, "satellites"), columns)


def satellites_per_launch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per launch id: current satellites, those in orbit, decayed, mean altitude."""
    cur = _current(spark, source_dir, ["satellite_launch_id", "is_in_orbit", "satellite_height_km"])
    return (
        cur.groupBy("satellite_launch_id")
        .agg(
            F.count(F.lit(1)).alias("satellites"),
            F.count_if(F.col("is_in_orbit")).alias("in_orbit"),
            F.avg("satellite_height_km").alias("mean_height_km"),
        )
        .select(
            "satellite_launch_id",
            "satellites",
            "in_orbit",
            (F.col("satellites") - F.col("in_orbit")).alias("decayed"),
            "mean_height_km",
        )
    )


def satellite_lifetime_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per version: decayed satellites and their lifetime in days."""
    cur = _current(spark, source_dir, ["satellite_version", "st_launch_date", "st_decay_date"]).where(
        F.col("st_launch_date").isNotNull() & F.col("st_decay_date").isNotNull()
    )
    life = F.datediff("st_decay_date", "st_launch_date")
    return cur.groupBy("satellite_version").agg(
        F.count(F.lit(1)).alias("decayed"),
        F.avg(life).alias("mean_lifetime_days"),
        F.min(life).cast("int").alias("min_lifetime_days"),
        F.max(life).cast("int").alias("max_lifetime_days"),
    )


def decay_events_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satellites that decayed per month and version, with mean age at decay."""
    cur = _current(spark, source_dir, ["satellite_version", "st_launch_date", "st_decay_date"]).where(
        F.col("st_decay_date").isNotNull()
    )
    return cur.groupBy(
        first_of_month("st_decay_date").alias("month"), "satellite_version"
    ).agg(
        F.count(F.lit(1)).alias("decayed"),
        F.avg(F.datediff("st_decay_date", "st_launch_date")).alias("mean_age_days"),
    )


def orbit_shell_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satellites in orbit per whole-degree inclination and 50 km altitude band."""
    cur = _current(spark, source_dir, ["is_in_orbit", "st_inclination_deg", "satellite_height_km"]).where(
        F.col("is_in_orbit")
        & F.col("st_inclination_deg").isNotNull()
        & F.col("satellite_height_km").isNotNull()
    )
    return cur.groupBy(
        round_half_away_int("st_inclination_deg").alias("inclination_band"),
        (F.floor(F.col("satellite_height_km") / 50) * 50).cast("int").alias("altitude_band_km"),
    ).agg(
        F.count(F.lit(1)).alias("satellites"),
        F.avg("satellite_height_km").alias("mean_height_km"),
    )


def satellites_by_rocket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current satellites and those in orbit per rocket, via each satellite's launch.

    Satellites are counted per launch first, so the join to launches sees
    one row per launch and the hot launch cannot skew it.
    """
    per_launch = (
        _current(spark, source_dir, ["satellite_launch_id", "is_in_orbit"])
        .groupBy("satellite_launch_id")
        .agg(
            F.count(F.lit(1)).alias("satellites"),
            F.count_if(F.col("is_in_orbit")).alias("in_orbit"),
        )
    )
    launches = read_source(spark, source_dir, "launches").select(
        F.col("id").alias("_launch_id"), F.col("rocket").alias("rocket_id")
    )
    rockets = (
        read_source(spark, source_dir, "rockets")
        .groupBy(F.col("id").alias("_rocket_id"))
        .agg(F.min("name").alias("rocket_name"))
    )
    with_rocket = per_launch.join(
        launches, F.col("satellite_launch_id") == F.col("_launch_id"), "left"
    )
    # A rocket id without a rocket counts as no rocket.
    return (
        with_rocket.join(rockets, F.col("rocket_id") == F.col("_rocket_id"), "left")
        .groupBy(F.col("_rocket_id").alias("rocket_id"), "rocket_name")
        .agg(F.sum("satellites").alias("satellites"), F.sum("in_orbit").alias("in_orbit"))
    )


def fleet_in_orbit(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily satellites launched so far and still in orbit, up to ``as_of``.

    Each satellite adds one on its launch day and removes one on the later
    of its launch and decay days. Daily counts are summed over a day series
    whose length is the date span, not the data volume.
    """
    sats = current.where(F.col("st_launch_date").isNotNull())
    launched = sats.groupBy(F.col("st_launch_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_launched")
    )
    decayed = (
        sats.where(F.col("st_decay_date").isNotNull())
        .groupBy(F.greatest("st_launch_date", "st_decay_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_decayed"))
    )
    bounds = sats.agg(F.min("st_launch_date").alias("_first")).where(
        F.col("_first").isNotNull() & (F.col("_first") <= F.lit(as_of))
    )
    days = bounds.select(F.explode(F.sequence(F.col("_first"), F.lit(as_of))).alias("day"))
    daily = (
        days.join(launched, "day", "left")
        .join(decayed, "day", "left")
        .fillna(0, ["_launched", "_decayed"])
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        F.sum("_launched").over(upto).cast("long").alias("satellites_launched"),
        (F.sum("_launched").over(upto) - F.sum("_decayed").over(upto))
        .cast("long")
        .alias("satellites_in_orbit"),
    )


def fleet_in_orbit_by_date(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Daily count of satellites launched so far and actually in orbit."""
    current = _current(spark, source_dir, ["st_launch_date", "st_decay_date"])
    return fleet_in_orbit(current, as_of or dt.date.today())


def survival_curve(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Kaplan-Meier survival in orbit per version, over days since launch.

    A decay on or before ``as_of`` is an event at its age in days; other
    satellites are censored at their age on ``as_of``. Satellites are first
    counted per (version, duration), so each version's window runs over at
    most one row per distinct age in days.
    """
    as_of = as_of or dt.date.today()
    cur = _current(spark, source_dir, ["satellite_version", "st_launch_date", "st_decay_date"]).where(
        F.col("st_launch_date").isNotNull() & (F.col("st_launch_date") <= F.lit(as_of))
    )
    is_event = F.col("st_decay_date").isNotNull() & (F.col("st_decay_date") <= F.lit(as_of))
    duration = F.when(is_event, F.datediff("st_decay_date", "st_launch_date")).otherwise(
        F.datediff(F.lit(as_of), "st_launch_date")
    )
    per_day = cur.groupBy("satellite_version", duration.alias("day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_event).alias("events"),
    )
    from_top = Window.partitionBy("satellite_version").orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_risk = per_day.withColumn("at_risk", F.sum("_n").over(from_top)).where(F.col("events") > 0)
    upto = Window.partitionBy("satellite_version").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    return with_risk.select(
        "satellite_version",
        F.col("day").cast("int").alias("day"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.product(factor).over(upto).alias("survival"),
    )


def sample_satellites(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible random sample of current satellites.

    Each id is kept when a seeded 64-bit hash of it falls below
    ``fraction`` of the hash range, so the draw depends only on the id and
    the seed, not on partitioning or row order.
    """
    cur = _current(spark, source_dir, ["satellite_version", "satellite_launch_id", "is_in_orbit"])
    unit = F.xxhash64(F.lit(seed), F.col("satellite_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(
        float(1 << 53)
    )
    return cur.where(unit < F.lit(fraction)).select(
        "satellite_id", "satellite_version", "satellite_launch_id", "is_in_orbit"
    )


def approx_height_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th altitude percentiles per version.

    ``percentile_approx`` keeps a mergeable summary per group, so the hot
    version is combined on the map side; its rank error is at most
    1/10,000 of the group size, and every value returned is observed.
    """
    cur = _current(spark, source_dir, ["satellite_version", "satellite_height_km"]).where(
        F.col("satellite_height_km").isNotNull()
    )
    q = F.percentile_approx("satellite_height_km", [0.1, 0.5, 0.9], 10000)
    return cur.groupBy("satellite_version").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "satellite_version",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def approx_distinct_norad_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct NORAD ids tracked per launch year (HyperLogLog++)."""
    sats = read_source(spark, source_dir, "satellites")
    year = F.year(F.col("spaceTrack.LAUNCH_DATE").cast("date")).cast("int")
    return sats.groupBy(year.alias("launch_year")).agg(
        F.approx_count_distinct(F.col("spaceTrack.NORAD_CAT_ID"), 0.01)
        .cast("long")
        .alias("approx_ids")
    )


def fleet_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current satellites by version, launch year and site, with every subtotal.

    A flag tells a dimension that was summed over from one whose value is unknown.
    Satellites are counted per combination first, so that only combinations, not
    satellites, are repeated for the subtotals.
    """
    dimensions = {"satellite_version": "all_versions", "launch_year": "all_years", "launch_site": "all_sites"}
    current = _current(spark, source_dir, ["satellite_version", "st_launch_date", "st_launch_site", "is_in_orbit", "satellite_height_km"])
    in_orbit = F.when(F.col("is_in_orbit"), F.col("satellite_height_km"))
    finest = current.groupBy("satellite_version", F.year("st_launch_date").alias("launch_year"), F.col("st_launch_site").alias("launch_site")).agg(
        F.count(F.lit(1)).alias("satellites"), F.count_if("is_in_orbit").alias("in_orbit"), F.sum(in_orbit).alias("_height"), F.count(in_orbit).alias("_heights")
    )
    totals = finest.cube(*dimensions).agg(
        *[(F.grouping(d) == 1).alias(flag) for d, flag in dimensions.items()],
        F.sum("satellites").alias("satellites"),
        F.sum("in_orbit").alias("in_orbit"),
        F.try_divide(F.sum("_height"), F.sum("_heights")).alias("mean_height_km"),
    )
    return totals.where("satellites > 0")
