"""Dimensions, the launch fact and the fleet forecast.

The launch fact joins flattened launches to the payload bridge (only
constellation payloads) and to every tracking record of each NORAD id.
The forecast reduces the fact to one row per successful launch, numbers
the launches in date order with running totals, and extends the series at
the mean run rate until the fleet reaches a target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.scalar import date_key
from fleetmart.operators.series import run_rate_projection, running_totals
from fleetmart.plans import staging
from fleetmart.sources.tables import read_source

# Payload-name prefix that marks the constellation's own payloads.
CONSTELLATION_PREFIX = "Starlink"
# Fleet size the forecast runs to, and how many launches it may project.
DEFAULT_TARGET = 42000
DEFAULT_HORIZON = 1500


def dim_capsules(stg: DataFrame) -> DataFrame:
    return stg.select(
        "capsule_id", "status", "type", "reuse_count", "water_landings", "land_landings"
    )


def dim_cores(stg: DataFrame) -> DataFrame:
    """The core dimension at core-by-launch grain; not deduplicated."""
    return stg.select(
        "core_id",
        "serial",
        "status",
        "rtls_attempts",
        "rtls_landings",
        "asds_attempts",
        "asds_landings",
        "last_update",
    )


def dim_landpads(stg: DataFrame) -> DataFrame:
    return stg.select(
        "landpads_id",
        "landpads_name",
        "landpads_full_name",
        "landpads_status",
        "landpads_type",
        "landpads_locality",
        "landpads_region",
        "landpads_latitude",
        "landpads_longitude",
        "landpads_landing_attempts",
        "landpads_landing_successes",
        "landpads_landing_success_pct",
    )


DIM_PAYLOAD_COLUMNS = [
    "payloads_id",
    "payloads_name",
    "payloads_type",
    "payloads_reused",
    "payloads_launch_id",
    "payloads_mass_kg",
    "payloads_mass_lbs",
    "payloads_orbit",
    "payloads_reference_system",
    "payloads_regime",
    "payloads_inclination_deg",
    "payloads_period_min",
    "payloads_lifespan_years",
    "customer",
    "norad_id",
    "nationality",
    "manufacturer",
]


def dim_payloads(stg: DataFrame) -> DataFrame:
    """The payload bridge: payload by customer by NORAD id by nationality by manufacturer."""
    return stg.select(*DIM_PAYLOAD_COLUMNS)


def dim_rockets(stg: DataFrame) -> DataFrame:
    return stg.select(
        "rocket_id",
        "rocket_name",
        "active",
        "first_flight",
        "stages",
        "description",
        "cost_per_launch",
        "success_rate_pct",
        "engines_number",
        "engines_type",
        "engines_version",
        "engines_layout",
        "isp_sea_level",
        "isp_vacuum",
        "engine_loss_max",
        "payload_leo_kg",
        "payload_leo_lb",
        "payload_gto_kg",
        "payload_gto_lb",
    )


DIM_SATELLITE_COLUMNS = [
    "satellite_id",
    "satellite_version",
    "satellite_launch_id",
    "satellite_longitude",
    "satellite_latitude",
    "satellite_height_km",
    "satellite_velocity_kms",
    "st_object_name",
    "st_norad_cat_id",
    "st_object_id",
    "st_object_type",
    "st_launch_date",
    "st_decay_date",
    "st_launch_site",
    "st_epoch",
    "st_period_min",
    "st_inclination_deg",
    "st_apoapsis_km",
    "st_periapsis_km",
    "st_rcs_size",
    "is_in_orbit",
]


def dim_satellites(stg: DataFrame) -> DataFrame:
    """One row per tracking record; classification, country and metadata dropped."""
    return stg.select(*DIM_SATELLITE_COLUMNS)


def dim_time(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        "sk_time_id",
        "_date",
        "day",
        "month",
        "month_description",
        "quarter",
        "quarter_description",
        "half_year",
        "half_year_descr",
        "year",
        "calendar_week_name",
        "day_n",
        "weekday",
        "weekday_description",
        "is_weekday",
        "is_working_day",
    )


FACT_LAUNCH_COLUMNS = [
    "launch_id",
    "rocket_id",
    "core_id",
    "landpad_id",
    "payloads_id",
    "satellite_id",
    "st_norad_cat_id",
    "launch_date_id",
    "launch_name",
    "launch_date_utc",
    "launch_success",
    "launch_net",
    "launch_window",
    "launch_upcoming",
    "launch_failures",
    "core_flight",
    "landing_success",
    "payloads_mass_kg",
    "payloads_mass_lbs",
    "payloads_reused",
    "satellite_launch_date",
    "satellite_decay_date",
    "is_in_orbit",
    "satellite_height_km",
    "satellite_velocity_kms",
    "st_inclination_deg",
    "st_apoapsis_km",
    "st_periapsis_km",
    "st_period_min",
]


def constellation_payloads(payload_bridge: DataFrame, prefix: str = CONSTELLATION_PREFIX) -> DataFrame:
    """Bridge rows whose payload name starts with ``prefix``, ignoring case.

    Leading blanks and look-alike letters do not match; NULL names never do.
    """
    name = F.col("payloads_name")
    return payload_bridge.where(F.lower(name).startswith(prefix.lower()))


def fact_launches(
    stg_launch_rows: DataFrame,
    payload_bridge: DataFrame,
    satellite_dim: DataFrame,
    calendar: DataFrame,
    prefix: str = CONSTELLATION_PREFIX,
) -> DataFrame:
    """Constellation launch rows joined to payload, satellite and date key.

    Launch rows pair with constellation bridge rows on the payload id (an
    inner join: the name filter rejects unmatched rows). Each pair takes
    every tracking record of its NORAD id, or one row of NULLs when there is
    none. All fan-out rows are kept. The date key comes from the calendar,
    whose size is fixed by its date range, so it is broadcast. Payloads and
    tracking records grow, and their few columns look smaller to Spark than
    they are, so they never are.
    """
    payloads = constellation_payloads(payload_bridge, prefix).select(
        "payloads_id",
        "norad_id",
        "payloads_mass_kg",
        "payloads_mass_lbs",
        "payloads_reused",
    )
    sats = satellite_dim.select(
        "satellite_id",
        "st_norad_cat_id",
        F.col("st_launch_date").alias("satellite_launch_date"),
        F.col("st_decay_date").alias("satellite_decay_date"),
        "is_in_orbit",
        "satellite_height_km",
        "satellite_velocity_kms",
        "st_inclination_deg",
        "st_apoapsis_km",
        "st_periapsis_km",
        "st_period_min",
    ).where(F.col("st_norad_cat_id").isNotNull())
    cal = calendar.select(F.col("_date").alias("_cal_date"), F.col("sk_time_id").alias("launch_date_id"))
    joined = (
        stg_launch_rows.join(payloads.hint("merge"), F.col("payload_id") == F.col("payloads_id"), "inner")
        .join(sats.hint("merge"), F.col("norad_id") == F.col("st_norad_cat_id"), "left")
        .join(F.broadcast(cal), F.to_date(F.col("launch_date_utc")) == F.col("_cal_date"), "left")
    )
    return joined.select(*FACT_LAUNCH_COLUMNS)


FORECAST_COLUMNS = [
    "launch_id",
    "launch_name",
    "launch_date",
    "launch_date_id",
    "launch_number",
    "satellites_deployed",
    "satellites_in_orbit",
    "cumulative_deployed",
    "cumulative_in_orbit",
    "is_projected",
]


def constellation_deployments(
    launches: DataFrame,
    payloads: DataFrame,
    satellites: DataFrame,
    prefix: str = CONSTELLATION_PREFIX,
) -> DataFrame:
    """The launch fact's (launch, tracked satellite) rows without its fan-out.

    The fact repeats each (launch, satellite) pair once per core, capsule,
    customer, nationality and manufacturer. The forecast only needs the
    distinct pairs, so this joins just the payload list of each launch to
    the NORAD ids of its constellation payloads and to the tracking records,
    which keeps the shuffled rows down to one per pair and record. Columns
    are those :func:`launch_history` reads from the fact.
    """
    launch_payloads = launches.select(
        F.col("id").alias("launch_id"),
        F.col("name").alias("launch_name"),
        F.col("date_utc").alias("launch_date_utc"),
        F.col("success").alias("launch_success"),
        F.explode("payloads").alias("payload_id"),
    ).where(F.col("payload_id").isNotNull())
    norads = (
        payloads.where(F.lower(F.col("name")).startswith(prefix.lower()))
        .select(F.col("id").alias("payloads_id"), F.explode("norad_ids").alias("_norad"))
        .select("payloads_id", F.col("_norad").cast("int").alias("norad_id"))
        .where(F.col("norad_id").isNotNull())
    )
    tracked = satellites.select(
        F.col("id").alias("satellite_id"),
        F.col("spaceTrack.NORAD_CAT_ID").cast("int").alias("st_norad_cat_id"),
        F.col("spaceTrack.DECAY_DATE").isNull().alias("is_in_orbit"),
    ).where(F.col("st_norad_cat_id").isNotNull())
    return (
        launch_payloads.join(norads, F.col("payload_id") == F.col("payloads_id"))
        .join(tracked, F.col("norad_id") == F.col("st_norad_cat_id"))
        .select("launch_id", "launch_name", "launch_date_utc", "launch_success", "satellite_id", "is_in_orbit")
    )


def launch_history(fact: DataFrame) -> DataFrame:
    """Per successful launch: satellites deployed and in orbit, numbered in
    date order (NULL dates last, ties by launch id) with running totals.

    Fact rows fan out by capsule, customer and other arrays, so they are
    first reduced to distinct (launch, satellite) rows.
    """
    facts = (
        fact.where((F.col("launch_success") == F.lit(True)) & F.col("satellite_id").isNotNull())
        .select(
            "launch_id",
            "launch_name",
            F.to_date("launch_date_utc").alias("launch_date"),
            "satellite_id",
            "is_in_orbit",
        )
        .distinct()
    )
    per_launch = facts.groupBy("launch_id").agg(
        F.min("launch_name").alias("launch_name"),
        F.min("launch_date").alias("launch_date"),
        F.count(F.lit(1)).alias("satellites_deployed"),
        F.count_if(F.col("is_in_orbit")).alias("satellites_in_orbit"),
    )
    return running_totals(
        per_launch,
        [F.col("launch_date").asc_nulls_last(), F.col("launch_id").asc_nulls_last()],
        {
            "cumulative_deployed": "satellites_deployed",
            "cumulative_in_orbit": "satellites_in_orbit",
        },
        "launch_number",
    )


def projection_params(history: DataFrame) -> DataFrame:
    """One row of run-rate parameters (all NULL when there is no history)."""
    n = F.count(F.lit(1))
    return history.agg(
        F.max("launch_date").alias("last_date"),
        F.max("launch_number").alias("last_number"),
        F.max("cumulative_deployed").cast("double").alias("total_b"),
        F.max("cumulative_in_orbit").cast("double").alias("total_a"),
        F.avg("satellites_deployed").alias("mean_b"),
        F.avg("satellites_in_orbit").alias("mean_a"),
        F.try_divide(
            F.datediff(F.max("launch_date"), F.min("launch_date")).cast("double"),
            (n - 1).cast("double"),
        ).alias("gap_days"),
    )


def fact_forecast(
    fact: DataFrame,
    target: int = DEFAULT_TARGET,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """History of launches with running totals, extended at the mean run rate.

    Projected launches continue at the mean gap between launches and the
    mean satellites per launch until the first whose rounded cumulative
    in-orbit count reaches ``target``; none if that does not happen within
    ``horizon`` launches. Projected rows have a NULL launch id and the name
    ``Projected Launch #<number>``.
    """
    return extend_history(launch_history(fact), target, horizon)


def extend_history(history: DataFrame, target: int, horizon: int) -> DataFrame:
    """The forecast from an already computed launch history."""
    past = history.select(
        "launch_id",
        "launch_name",
        "launch_date",
        date_key("launch_date").alias("launch_date_id"),
        "launch_number",
        "satellites_deployed",
        "satellites_in_orbit",
        "cumulative_deployed",
        "cumulative_in_orbit",
        F.lit(False).alias("is_projected"),
    )
    steps = run_rate_projection(projection_params(history), horizon, target)
    projected = steps.select(
        F.lit(None).cast("string").alias("launch_id"),
        F.concat(F.lit("Projected Launch #"), F.col("number").cast("string")).alias("launch_name"),
        F.col("date").alias("launch_date"),
        date_key("date").alias("launch_date_id"),
        F.col("number").alias("launch_number"),
        F.col("step_b").alias("satellites_deployed"),
        F.col("step_a").alias("satellites_in_orbit"),
        F.col("total_b").alias("cumulative_deployed"),
        F.col("total_a").alias("cumulative_in_orbit"),
        F.lit(True).alias("is_projected"),
    )
    return past.unionByName(projected).select(*FORECAST_COLUMNS)


def target_answer(forecast: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Forecast rows at or above the target, in launch-number order."""
    return (
        forecast.where(F.col("cumulative_in_orbit") >= F.lit(target))
        .select("launch_date", "launch_number", "cumulative_in_orbit")
        .orderBy("launch_number")
    )


def preview_forecast(forecast: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` forecast rows with the smallest launch numbers, in order."""
    return forecast.orderBy("launch_number").limit(n)


# Jobs over a folder of raw sources.


class StarInputs:
    """The staged tables the star models are built from, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def launches(self) -> DataFrame:
        return staging.stg_launches(self.raw("launches"))

    def payload_bridge(self) -> DataFrame:
        return dim_payloads(staging.stg_payloads(self.raw("payloads")))

    def satellite_dim(self) -> DataFrame:
        return dim_satellites(staging.stg_satellites(self.raw("satellites")))

    def calendar(self) -> DataFrame:
        return staging.stg_calendar(self.spark, self.as_of)

    def fact(self) -> DataFrame:
        return fact_launches(
            self.launches(), self.payload_bridge(), self.satellite_dim(), self.calendar()
        )

    def deployments(self) -> DataFrame:
        """The fact's distinct (launch, satellite) content, for the forecast."""
        return constellation_deployments(
            self.raw("launches"), self.raw("payloads"), self.raw("satellites")
        )


def dim_capsules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_capsules(staging.stg_capsules_job(spark, source_dir))


def dim_cores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_cores(staging.stg_cores_job(spark, source_dir))


def dim_landpads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_landpads(staging.stg_landpads_job(spark, source_dir))


def dim_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_payloads(staging.stg_payloads_job(spark, source_dir))


def dim_rockets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_rockets(staging.stg_rockets_job(spark, source_dir))


def dim_satellites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_satellites(staging.stg_satellites_job(spark, source_dir))


def dim_time_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return dim_time(staging.stg_calendar(spark, as_of))


def fact_launches_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return StarInputs(spark, source_dir, as_of).fact()


def fact_forecast_job(
    spark: SparkSession,
    source_dir: str,
    target: int = DEFAULT_TARGET,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    return fact_forecast(StarInputs(spark, source_dir).deployments(), target, horizon)


def target_answer_job(spark: SparkSession, source_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return target_answer(fact_forecast_job(spark, source_dir, target), target)


def preview_forecast_job(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return preview_forecast(fact_forecast_job(spark, source_dir), n)
