"""Staging models: the raw sources cleaned, typed and flattened.

Each model is a pure function from raw DataFrames to a DataFrame. Nothing
here shuffles except ``stg_rockets``' grouping, which runs over a fixed
catalogue of rockets. Casts run with ANSI mode on, so a non-NULL text leaf
that does not cast fails the job instead of silently turning into NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.scalar import (
    date_key,
    day_of_week_sunday0,
    month_name,
    pct_one_decimal,
    weekday_monday1,
    weekday_name,
)
from fleetmart.operators.nested import max_where, unnest_distinct, unnest_outer, unnest_product
from fleetmart.operators.series import date_spine
from fleetmart.sources.schemas import LOAD_METADATA_COLUMNS
from fleetmart.sources.tables import read_source

# First day of the calendar dimension.
CALENDAR_START = dt.date(2000, 1, 1)
# The calendar runs this many years past the as-of date.
CALENDAR_YEARS_AHEAD = 3


def stg_capsules(capsules: DataFrame) -> DataFrame:
    """One row per capsule record with its six attributes."""
    return capsules.select(
        F.col("id").alias("capsule_id"),
        "status",
        "type",
        "reuse_count",
        "water_landings",
        "land_landings",
    )


def stg_cores(cores: DataFrame) -> DataFrame:
    """One row per core and element of its launch list, repeats kept.

    A NULL or empty list gives one row with a NULL ``launch_id``.
    """
    flat = unnest_outer(cores, "launches", "launch_id")
    return flat.select(
        F.col("id").alias("core_id"),
        "serial",
        "status",
        "rtls_attempts",
        "rtls_landings",
        "asds_attempts",
        "asds_landings",
        "last_update",
        "launch_id",
        *LOAD_METADATA_COLUMNS,
    )


def stg_crew(crew: DataFrame) -> DataFrame:
    """One row per crew member and distinct launch flown."""
    flat = unnest_distinct(crew, "launches", "launch_id")
    return flat.select(
        F.col("id").alias("crew_id"),
        "name",
        "status",
        "agency",
        "image",
        "wikipedia",
        "launch_id",
    )


DRAGON_DESCRIPTIVE = [
    "name",
    "type",
    "active",
    "crew_capacity",
    "sidewall_angle_deg",
    "orbit_duration_yr",
    "dry_mass_kg",
    "dry_mass_lb",
    "first_flight",
    "heat_shield",
    "thrusters",
    "launch_payload_mass",
    "launch_payload_vol",
    "return_payload_mass",
    "return_payload_vol",
    "pressurized_capsule",
    "trunk",
    "height_w_trunk",
    "diameter",
    "flickr_images",
    "wikipedia",
    "description",
]


def stg_dragons(dragons: DataFrame) -> DataFrame:
    """One row per spacecraft type; JSON text passes through untouched.

    Load metadata lose their ``_sdc_`` prefix.
    """
    return dragons.select(
        F.col("id").alias("dragon_id"),
        *DRAGON_DESCRIPTIVE,
        *[F.col(c).alias(c[len("_sdc_"):]) for c in LOAD_METADATA_COLUMNS],
    )


LANDPAD_COLUMNS = [
    "id",
    "name",
    "full_name",
    "status",
    "type",
    "locality",
    "region",
    "latitude",
    "longitude",
    "landing_attempts",
    "landing_successes",
]


def stg_landpads(landpads: DataFrame) -> DataFrame:
    """Landing pads with their success percentage, columns prefixed ``landpads_``."""
    return landpads.select(
        *[F.col(c).alias(f"landpads_{c}") for c in LANDPAD_COLUMNS],
        pct_one_decimal("landing_successes", "landing_attempts").alias(
            "landpads_landing_success_pct"
        ),
        F.col("details").alias("landpads_details"),
        F.col("launches").alias("landpads_launches"),
        *[F.col(c).alias(f"landpads{c}") for c in LOAD_METADATA_COLUMNS],
    )


def stg_launches(launches: DataFrame) -> DataFrame:
    """Launch by payload by core by capsule rows.

    Each launch yields the product of ``max(1, length)`` over its three
    arrays. Core leaves are cast: flight to int, landing success to boolean.
    The crew list is dropped.
    """
    flat = unnest_product(
        launches,
        {"payload_id": "payloads", "_core": "cores", "capsule_id": "capsules"},
    )
    return flat.select(
        F.col("id").alias("launch_id"),
        F.col("rocket").alias("rocket_id"),
        F.col("name").alias("launch_name"),
        F.col("date_utc").alias("launch_date_utc"),
        F.col("success").alias("launch_success"),
        F.col("net").alias("launch_net"),
        F.col("`window`").alias("launch_window"),
        F.col("upcoming").alias("launch_upcoming"),
        F.col("failures").alias("launch_failures"),
        "payload_id",
        F.col("_core.core").alias("core_id"),
        F.col("_core.flight").cast("int").alias("core_flight"),
        F.col("_core.landing_success").cast("boolean").alias("landing_success"),
        F.col("_core.landpad").alias("landpad_id"),
        "capsule_id",
    )


PAYLOAD_SCALARS = [
    "id",
    "name",
    "type",
    "reused",
    "launch",
    "mass_kg",
    "mass_lbs",
    "orbit",
    "reference_system",
    "regime",
    "longitude",
    "semi_major_axis_km",
    "eccentricity",
    "periapsis_km",
    "apoapsis_km",
    "inclination_deg",
    "period_min",
    "lifespan_years",
    "epoch",
    "mean_motion",
    "raan",
    "arg_of_pericenter",
    "mean_anomaly",
]


def _payload_scalar_name(c: str) -> str:
    return "payloads_launch_id" if c == "launch" else f"payloads_{c}"


def stg_payloads(payloads: DataFrame) -> DataFrame:
    """Payload by customer by NORAD id by nationality by manufacturer rows.

    Scalar columns get the ``payloads_`` prefix; the dragon object is
    flattened into seven typed ``dragon_*`` columns (NULL when absent).
    """
    flat = unnest_product(
        payloads,
        {
            "customer": "customers",
            "_norad": "norad_ids",
            "nationality": "nationalities",
            "manufacturer": "manufacturers",
        },
    )
    return flat.select(
        *[F.col(c).alias(_payload_scalar_name(c)) for c in PAYLOAD_SCALARS],
        *[F.col(c).alias(f"payloads{c}") for c in LOAD_METADATA_COLUMNS],
        "customer",
        F.col("_norad").cast("int").alias("norad_id"),
        "nationality",
        "manufacturer",
        F.col("dragon.capsule").alias("dragon_capsule_id"),
        F.col("dragon.mass_returned_kg").cast("double").alias("dragon_mass_returned_kg"),
        F.col("dragon.mass_returned_lbs").cast("double").alias("dragon_mass_returned_lbs"),
        F.col("dragon.flight_time_sec").cast("int").alias("dragon_flight_time_sec"),
        F.col("dragon.manifest").alias("dragon_manifest"),
        F.col("dragon.water_landing").cast("boolean").alias("dragon_water_landing"),
        F.col("dragon.land_landing").cast("boolean").alias("dragon_land_landing"),
    )


ROCKET_KEY_COLUMNS = [
    "rocket_id",
    "rocket_name",
    "active",
    "cost_per_launch",
    "success_rate_pct",
    "first_flight",
    "stages",
    "description",
    "engines_number",
    "engines_type",
    "engines_version",
    "engines_layout",
    "isp_sea_level",
    "isp_vacuum",
    "engine_loss_max",
]

CAPACITY_COLUMNS = ["payload_leo_kg", "payload_leo_lb", "payload_gto_kg", "payload_gto_lb"]


def stg_rockets(rockets: DataFrame) -> DataFrame:
    """Rockets with engine fields and pivoted LEO and GTO capacities.

    Rockets with a NULL or empty payload-weight list are dropped. Each
    capacity is the largest value of that measure among elements whose id
    is exactly ``leo`` or ``gto``; the pivot runs inside each row, and rows
    equal in all 15 descriptive columns are then merged, keeping each
    measure's maximum. Rows are ordered by ``rocket_id``.
    """
    weights = F.col("payload_weights")
    per_row = rockets.where(F.size(weights) > 0).select(
        F.col("id").alias("rocket_id"),
        F.col("name").alias("rocket_name"),
        "active",
        "cost_per_launch",
        "success_rate_pct",
        "first_flight",
        "stages",
        "description",
        F.col("engines.number").cast("int").alias("engines_number"),
        F.col("engines.type").alias("engines_type"),
        F.col("engines.version").alias("engines_version"),
        F.col("engines.layout").alias("engines_layout"),
        F.col("engines.isp.sea_level").cast("int").alias("isp_sea_level"),
        F.col("engines.isp.vacuum").cast("int").alias("isp_vacuum"),
        F.col("engines.engine_loss_max").cast("int").alias("engine_loss_max"),
        max_where(weights, "id", "leo", "kg", "int").alias("payload_leo_kg"),
        max_where(weights, "id", "leo", "lb", "int").alias("payload_leo_lb"),
        max_where(weights, "id", "gto", "kg", "int").alias("payload_gto_kg"),
        max_where(weights, "id", "gto", "lb", "int").alias("payload_gto_lb"),
    )
    merged = per_row.groupBy(*ROCKET_KEY_COLUMNS).agg(
        *[F.max(c).alias(c) for c in CAPACITY_COLUMNS]
    )
    return merged.orderBy(F.col("rocket_id").asc_nulls_last())


SPACETRACK_TEXT = {
    "st_object_name": "OBJECT_NAME",
    "st_object_id": "OBJECT_ID",
    "st_object_type": "OBJECT_TYPE",
    "st_classification_type": "CLASSIFICATION_TYPE",
    "st_country_code": "COUNTRY_CODE",
}


def satellite_typed_columns() -> dict[str, object]:
    """Typed columns of a tracking record, by output name.

    ``is_in_orbit`` is never NULL: true unless the decay date is set; a
    missing tracking object counts as in orbit.
    """
    st = F.col("spaceTrack")
    return {
        "satellite_id": F.col("id"),
        "satellite_version": F.col("version"),
        "satellite_launch_id": F.col("launch"),
        "satellite_longitude": F.col("longitude"),
        "satellite_latitude": F.col("latitude"),
        "satellite_height_km": F.col("height_km"),
        "satellite_velocity_kms": F.col("velocity_kms"),
        "st_object_name": st["OBJECT_NAME"],
        "st_norad_cat_id": st["NORAD_CAT_ID"].cast("int"),
        "st_object_id": st["OBJECT_ID"],
        "st_object_type": st["OBJECT_TYPE"],
        "st_classification_type": st["CLASSIFICATION_TYPE"],
        "st_country_code": st["COUNTRY_CODE"],
        "st_launch_date": st["LAUNCH_DATE"].cast("date"),
        "st_decay_date": st["DECAY_DATE"].cast("date"),
        "st_launch_site": st["SITE"],
        "st_epoch": st["EPOCH"].cast("timestamp_ntz"),
        "st_period_min": st["PERIOD"].cast("double"),
        "st_inclination_deg": st["INCLINATION"].cast("double"),
        "st_apoapsis_km": st["APOAPSIS"].cast("double"),
        "st_periapsis_km": st["PERIAPSIS"].cast("double"),
        "st_rcs_size": st["RCS_SIZE"],
        "is_in_orbit": st["DECAY_DATE"].isNull(),
    }


def stg_satellites(satellites: DataFrame) -> DataFrame:
    """One row per tracking record with typed fields and an in-orbit flag.

    Re-extracted, repeated and soft-deleted records are all kept.
    """
    cols = satellite_typed_columns()
    return satellites.select(
        *[c.alias(name) for name, c in cols.items()],
        *[F.col(c).alias(f"satellite{c}") for c in LOAD_METADATA_COLUMNS],
    )


def calendar_end(as_of: dt.date) -> dt.date:
    """Last calendar day: ``as_of`` plus three years (Feb 29 gives Feb 28)."""
    year = as_of.year + CALENDAR_YEARS_AHEAD
    try:
        return as_of.replace(year=year)
    except ValueError:
        return as_of.replace(year=year, day=28)


def stg_calendar(spark: SparkSession, as_of: dt.date | None = None) -> DataFrame:
    """One row per day from 2000-01-01 to ``as_of`` plus three years.

    ``as_of`` defaults to today. Week numbers are ISO weeks; ``day_n``
    counts Sunday as 0 and ``weekday`` Monday as 1 to Sunday as 7. There are
    no holidays, so working days are the weekdays.
    """
    as_of = as_of or dt.date.today()
    days = date_spine(spark, CALENDAR_START, calendar_end(as_of), "_date")
    d = F.col("_date")
    month = F.month(d)
    is_weekday = F.when(day_of_week_sunday0(d).between(1, 5), 1).otherwise(0)
    return days.select(
        d,
        date_key(d).alias("sk_time_id"),
        d.alias("date_description"),
        F.dayofmonth(d).alias("day"),
        month.alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("calendar_week_name"),
        month_name(d).alias("month_description"),
        F.concat(F.quarter(d).cast("string"), F.lit(". Quarter")).alias("quarter_description"),
        F.when(month <= 6, "1. Halfyear").otherwise("2. Halfyear").alias("half_year_descr"),
        F.when(month <= 6, 1).otherwise(2).alias("half_year"),
        day_of_week_sunday0(d).alias("day_n"),
        weekday_name(d).alias("weekday_description"),
        is_weekday.alias("is_weekday"),
        is_weekday.alias("is_working_day"),
        weekday_monday1(d).alias("weekday"),
    )


# Jobs over a folder of raw sources.


def stg_capsules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_capsules(read_source(spark, source_dir, "capsules"))


def stg_cores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_cores(read_source(spark, source_dir, "cores"))


def stg_crew_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_crew(read_source(spark, source_dir, "crew"))


def stg_dragons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_dragons(read_source(spark, source_dir, "dragons"))


def stg_landpads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_landpads(read_source(spark, source_dir, "landpads"))


def stg_launches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_launches(read_source(spark, source_dir, "launches"))


def stg_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_payloads(read_source(spark, source_dir, "payloads"))


def stg_rockets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_rockets(read_source(spark, source_dir, "rockets"))


def stg_satellites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_satellites(read_source(spark, source_dir, "satellites"))


def calendar_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The calendar table (stored as ``time``); it reads no source."""
    return stg_calendar(spark, as_of)
