"""Operational reports over launches, boosters, pads, payloads and crew.

Every report reads the raw sources it needs and returns a DataFrame. Arrays
are flattened in place (no shuffle); the only shuffles are the groupings
and joins each report needs. Joins to small catalogues use their natural
keys; joins between growing tables are aggregated first where a key may
be hot.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.functions.json import json_array_field, json_objects
from fleetmart.functions.scalar import first_of_month, pct_one_decimal
from fleetmart.plans.staging import stg_calendar, stg_launches
from fleetmart.operators.series import running_totals
from fleetmart.plans.star import CONSTELLATION_PREFIX
from fleetmart.sources.schemas import METADATA_SOURCES
from fleetmart.sources.tables import read_source

# The constellation operator's own customer name on payloads.
FLEET_OPERATOR = "Fleet Operator"


def _launch_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per launch with its date.

    Launch ids are unique, so nothing is grouped before the joins, and
    adaptive execution can split the many rows of one launch.
    """
    return read_source(spark, source_dir, "launches").select(
        F.col("id").alias("_lid"), F.col("date_utc").alias("_date_utc")
    )


def launches_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Launch counts and success rate per calendar year of ``date_utc``."""
    launches = read_source(spark, source_dir, "launches")
    success = F.col("success")
    agg = launches.groupBy(F.year("date_utc").cast("int").alias("launch_year")).agg(
        F.count(F.lit(1)).alias("launches"),
        F.count_if(success).alias("successes"),
        F.count_if(~success).alias("failures"),
        F.count_if(success.isNull()).alias("unknown"),
        F.count_if(F.col("upcoming")).alias("upcoming"),
    )
    return agg.withColumn(
        "success_pct",
        pct_one_decimal(F.col("successes"), F.col("successes") + F.col("failures")),
    )


def rocket_launch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rocket id on launches: launches, successes, first and last launch date."""
    launches = read_source(spark, source_dir, "launches")
    date = F.to_date("date_utc")
    per_rocket = launches.groupBy(F.col("rocket").alias("rocket_id")).agg(
        F.count(F.lit(1)).alias("launches"),
        F.count_if(F.col("success")).alias("successes"),
        F.min(date).alias("first_launch_date"),
        F.max(date).alias("last_launch_date"),
    )
    names = (
        read_source(spark, source_dir, "rockets")
        .groupBy(F.col("id").alias("_rid"))
        .agg(F.min("name").alias("rocket_name"))
    )
    return per_rocket.join(names, F.col("rocket_id") == F.col("_rid"), "left").select(
        "rocket_id", "rocket_name", "launches", "successes", "first_launch_date", "last_launch_date"
    )


def launches_by_weekday(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Launches and successes per weekday (Monday 1 .. Sunday 7) from the calendar.

    Launches without a calendar day (NULL date, or before the calendar
    starts) form one row with NULL weekday.
    """
    launches = read_source(spark, source_dir, "launches")
    cal = stg_calendar(spark, as_of).select("_date", "weekday", "weekday_description")
    joined = launches.join(F.broadcast(cal), F.to_date("date_utc") == F.col("_date"), "left")
    return joined.groupBy("weekday", "weekday_description").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count_if(F.col("success")).alias("successes"),
    )


def core_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booster flight with the days since the same core's previous flight.

    Flights are numbered in one global order (core, date, launch) with the
    range-partitioned running count, so a core with a very large share of
    the flights is still spread over many tasks. A flight's predecessor is
    the flight numbered one lower when it belongs to the same core (an
    equi-join on the number), and its position within the core is its
    number minus the core's first number.
    """
    flights = (
        stg_launches(read_source(spark, source_dir, "launches"))
        .select("core_id", "launch_id", F.to_date("launch_date_utc").alias("launch_date"))
        .where(F.col("core_id").isNotNull() & F.col("launch_date").isNotNull())
        .distinct()
        .withColumn("_one", F.lit(1))
    )
    numbered = running_totals(
        flights,
        [F.col("core_id"), F.col("launch_date"), F.col("launch_id")],
        {"_seen": "_one"},
        "_n",
    )
    firsts = numbered.groupBy(F.col("core_id").alias("_core")).agg(F.min("_n").alias("_first"))
    previous = numbered.select(
        (F.col("_n") + 1).alias("_n"),
        F.col("core_id").alias("_prev_core"),
        F.col("launch_id").alias("previous_launch_id"),
        F.col("launch_date").alias("_prev_date"),
    )
    same_core = F.col("_prev_core") == F.col("core_id")
    return (
        numbered.join(firsts, F.col("core_id") == F.col("_core"))
        .join(previous, "_n", "left")
        .select(
            "core_id",
            "launch_id",
            "launch_date",
            (F.col("_n") - F.col("_first") + 1).cast("long").alias("flight_seq"),
            F.when(same_core, F.col("previous_launch_id")).alias("previous_launch_id"),
            F.when(same_core, F.datediff("launch_date", "_prev_date")).cast("int").alias("days_since_previous"),
        )
    )


def _core_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    launches = read_source(spark, source_dir, "launches")
    return launches.select(F.col("id").alias("launch_id"), F.explode("cores").alias("_c")).select(
        "launch_id",
        F.col("_c.core").alias("core"),
        F.col("_c.landpad").alias("landpad"),
        F.col("_c.landing_success").alias("landing_success"),
    )


def core_landing_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each core's stated landing attempts and landings against launch records.

    Observed counts are distinct launches whose core element names the core
    and records a landing outcome (attempt) or ``true`` (landing).
    """
    cores = read_source(spark, source_dir, "cores")
    stated = cores.groupBy(F.col("id").alias("core_id")).agg(
        F.max(F.coalesce("rtls_attempts", F.lit(0)) + F.coalesce("asds_attempts", F.lit(0)))
        .cast("int")
        .alias("stated_attempts"),
        F.max(F.coalesce("rtls_landings", F.lit(0)) + F.coalesce("asds_landings", F.lit(0)))
        .cast("int")
        .alias("stated_landings"),
    )
    elements = _core_elements(spark, source_dir).where(F.col("core").isNotNull())
    observed = elements.groupBy(F.col("core").alias("_core")).agg(
        F.count_distinct(F.when(F.col("landing_success").isNotNull(), F.col("launch_id"))).alias(
            "observed_attempts"
        ),
        F.count_distinct(F.when(F.col("landing_success") == "true", F.col("launch_id"))).alias(
            "observed_landings"
        ),
    )
    joined = stated.join(observed, F.col("core_id") == F.col("_core"), "left").fillna(
        0, ["observed_attempts", "observed_landings"]
    )
    return joined.select(
        "core_id",
        "stated_attempts",
        "observed_attempts",
        "stated_landings",
        "observed_landings",
        (
            (F.col("stated_attempts") == F.col("observed_attempts"))
            & (F.col("stated_landings") == F.col("observed_landings"))
        ).alias("matches"),
    )


def landpad_landing_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landing pad's stated attempts and successes against launch records.

    Every core element on the pad counts (three cores on one launch count
    three). A NULL stated value never matches.
    """
    pads = read_source(spark, source_dir, "landpads")
    elements = _core_elements(spark, source_dir).where(F.col("landpad").isNotNull())
    observed = elements.groupBy(F.col("landpad").alias("_pad")).agg(
        F.count_if(F.col("landing_success").isNotNull()).alias("observed_attempts"),
        F.count_if(F.col("landing_success") == "true").alias("observed_successes"),
    )
    joined = pads.join(observed, F.col("id") == F.col("_pad"), "left").fillna(
        0, ["observed_attempts", "observed_successes"]
    )
    same = (F.col("landing_attempts") == F.col("observed_attempts")) & (
        F.col("landing_successes") == F.col("observed_successes")
    )
    return joined.select(
        F.col("id").alias("landpad_id"),
        F.col("landing_attempts").alias("stated_attempts"),
        "observed_attempts",
        F.col("landing_successes").alias("stated_successes"),
        "observed_successes",
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


def _payloads_with_year(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads = read_source(spark, source_dir, "payloads")
    dates = _launch_dates(spark, source_dir)
    return payloads.join(dates, F.col("launch") == F.col("_lid"), "left").withColumn(
        "launch_year", F.year("_date_utc").cast("int")
    )


def payload_mass_by_orbit_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload count and total mass per orbit and launch year, each payload once."""
    rows = (
        _payloads_with_year(spark, source_dir)
        .select("orbit", "launch_year", "id", "mass_kg")
        .distinct()
    )
    return rows.groupBy("orbit", "launch_year").agg(
        F.count_distinct("id").alias("payloads"),
        F.sum("mass_kg").alias("total_mass_kg"),
        F.count_distinct(F.when(F.col("mass_kg").isNull(), F.col("id"))).alias("missing_mass"),
    )


def customer_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct payloads, their total mass, and launches used.

    (customer, payload) pairs are made distinct first; that shuffle is keyed
    on both, so the customer named on most payloads is spread over tasks,
    and the per-customer totals then combine map-side.
    """
    payloads = read_source(spark, source_dir, "payloads")
    pairs = (
        payloads.select(F.explode("customers").alias("customer"), "id", "mass_kg", "launch")
        .where(F.col("customer").isNotNull())
        .distinct()
    )
    per_payload = pairs.groupBy("customer", "id").agg(F.max("mass_kg").alias("mass_kg"))
    launches = (
        pairs.where(F.col("launch").isNotNull())
        .select("customer", "launch")
        .distinct()
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("launches"))
    )
    totals = per_payload.groupBy("customer").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("mass_kg").alias("total_mass_kg"),
    )
    return totals.join(launches, "customer", "left").fillna(0, ["launches"]).select(
        "customer", "payloads", "total_mass_kg", F.col("launches").cast("long")
    )


def payload_customer_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per launch year: fleet-operator payloads versus other customers."""
    rows = _payloads_with_year(spark, source_dir)
    customers = F.col("customers")
    own = F.coalesce(F.array_contains(customers, F.lit(FLEET_OPERATOR)), F.lit(False))
    external = F.coalesce(
        F.exists(customers, lambda c: c.isNotNull() & (c != F.lit(FLEET_OPERATOR))), F.lit(False)
    )
    n_distinct = F.coalesce(F.size(F.array_distinct(F.filter(customers, lambda c: c.isNotNull()))), F.lit(0))
    return rows.groupBy("launch_year").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(own).alias("own"),
        F.count_if(external).alias("external"),
        F.avg(n_distinct).alias("mean_customers"),
    )


def norad_link_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per launch year: NORAD ids listed on payloads, and how many are tracked."""
    listed = (
        _payloads_with_year(spark, source_dir)
        .select("launch_year", F.explode("norad_ids").alias("_nid"))
        .where(F.col("_nid").isNotNull())
        .select("launch_year", F.col("_nid").cast("int").alias("norad_id"))
        .distinct()
    )
    tracked = (
        read_source(spark, source_dir, "satellites")
        .select(F.col("spaceTrack.NORAD_CAT_ID").cast("int").alias("_tracked"))
        .where(F.col("_tracked").isNotNull())
        .distinct()
    )
    joined = listed.join(tracked, F.col("norad_id") == F.col("_tracked"), "left")
    return joined.groupBy("launch_year").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_tracked").isNotNull()).alias("tracked"),
    ).select("launch_year", "listed", "tracked", (F.col("listed") - F.col("tracked")).alias("untracked"))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every child value that names a missing parent, with its occurrences.

    Child values are counted before the anti join, so a value carried by a
    large share of rows reaches the join as a single row.
    """
    launches = read_source(spark, source_dir, "launches")
    payloads = read_source(spark, source_dir, "payloads")
    satellites = read_source(spark, source_dir, "satellites")
    cores = read_source(spark, source_dir, "cores")
    crew = read_source(spark, source_dir, "crew")

    def ids(name: str) -> DataFrame:
        return read_source(spark, source_dir, name).select(F.col("id").alias("_pid")).where(
            F.col("_pid").isNotNull()
        ).distinct()

    core_elems = launches.select(F.explode("cores").alias("_c"))
    children = [
        ("launches.rocket", launches.select(F.col("rocket").alias("v")), "rockets"),
        ("launches.payloads", launches.select(F.explode("payloads").alias("v")), "payloads"),
        ("launches.cores.core", core_elems.select(F.col("_c.core").alias("v")), "cores"),
        ("launches.cores.landpad", core_elems.select(F.col("_c.landpad").alias("v")), "landpads"),
        ("launches.capsules", launches.select(F.explode("capsules").alias("v")), "capsules"),
        ("payloads.launch", payloads.select(F.col("launch").alias("v")), "launches"),
        ("satellites.launch", satellites.select(F.col("launch").alias("v")), "launches"),
        ("cores.launches", cores.select(F.explode("launches").alias("v")), "launches"),
        ("crew.launches", crew.select(F.explode("launches").alias("v")), "launches"),
    ]
    parts = []
    for reference, child, parent in children:
        counted = child.where(F.col("v").isNotNull()).groupBy("v").agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        missing = counted.join(ids(parent), F.col("v") == F.col("_pid"), "left_anti")
        parts.append(
            missing.select(
                F.lit(reference).alias("reference"), F.col("v").alias("missing_id"), "occurrences"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deleted_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soft-deleted records per source table and month of deletion."""
    parts = []
    for name in METADATA_SOURCES:
        df = read_source(spark, source_dir, name).where(F.col("_sdc_deleted_at").isNotNull())
        parts.append(
            df.groupBy(first_of_month("_sdc_deleted_at").alias("month"))
            .agg(
                F.count(F.lit(1)).alias("deleted_rows"),
                F.count_distinct("id").alias("deleted_ids"),
            )
            .select(F.lit(name).alias("table_name"), "month", "deleted_rows", "deleted_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and extraction month: records received over a day late, worst delay."""
    parts = []
    micros_per_hour = 3600 * 1_000_000
    for name in METADATA_SOURCES:
        df = read_source(spark, source_dir, name)
        delay = F.unix_micros(F.col("_sdc_received_at").cast("timestamp")) - F.unix_micros(
            F.col("_sdc_extracted_at").cast("timestamp")
        )
        parts.append(
            df.groupBy(first_of_month("_sdc_extracted_at").alias("month"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(delay > F.lit(24 * micros_per_hour)).alias("late_rows"),
                (F.max(delay) / F.lit(float(micros_per_hour))).alias("max_delay_hours"),
            )
            .select(F.lit(name).alias("table_name"), "month", "rows", "late_rows", "max_delay_hours")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@F.pandas_udf(T.BooleanType())
def _loose_prefix_match(names: pd.Series) -> pd.Series:
    """NFKC-normalised, trimmed name starts with the constellation prefix, any case."""
    prefix = CONSTELLATION_PREFIX.lower()

    def one(name):
        if name is None:
            return None
        return unicodedata.normalize("NFKC", name).strip().lower().startswith(prefix)

    return names.map(one).astype("boolean")


def payload_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constellation payload names the prefix rule misses or catches only loosely.

    ``strict`` is the rule the launch fact uses (case-insensitive prefix);
    ``loose`` first applies Unicode NFKC normalisation and trims blanks.
    NFKC leaves plain ASCII text unchanged, so ASCII names are judged with
    built-in expressions; only the other names go through an Arrow-batched
    pandas UDF, since Spark has no normalisation function.
    """
    payloads = read_source(spark, source_dir, "payloads").where(F.col("name").isNotNull())
    prefix = CONSTELLATION_PREFIX.lower()
    name = F.col("name")
    is_ascii = name.rlike("^[\\x00-\\x7F]*$")
    # Python's str.strip() whitespace within ASCII: \s plus the separators \x1c-\x1f.
    trimmed = F.regexp_replace(name, "^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$", "")
    base = payloads.select(
        F.col("id").alias("payload_id"),
        "name",
        F.lower(name).startswith(prefix).alias("strict"),
        F.lower(name).contains(prefix).alias("_mentions"),
        is_ascii.alias("_ascii"),
        F.lower(trimmed).startswith(prefix).alias("_ascii_loose"),
    )
    ascii_rows = base.where(F.col("_ascii")).withColumn("loose", F.col("_ascii_loose"))
    other_rows = base.where(~F.col("_ascii")).withColumn("loose", _loose_prefix_match(F.col("name")))
    flagged = ascii_rows.unionByName(other_rows)
    return flagged.where(
        (F.col("strict") != F.col("loose"))
        | (F.col("_mentions") & ~F.col("strict") & ~F.col("loose"))
    ).select("payload_id", "name", "strict", "loose")


def crew_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crew member: launches by the crew list and by launch manifests.

    Both sides become distinct (crew, launch) pairs; a full outer join of the
    pairs tells whether the two sets agree.
    """
    crew = read_source(spark, source_dir, "crew")
    launches = read_source(spark, source_dir, "launches")
    listed = (
        crew.select(F.col("id").alias("crew_id"), F.explode("launches").alias("launch_id"))
        .where(F.col("launch_id").isNotNull())
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    manifest = (
        launches.select(
            F.col("id").alias("launch_id"),
            F.explode(json_array_field(F.col("crew"), "crew")).alias("crew_id"),
        )
        .where(F.col("crew_id").isNotNull() & F.col("launch_id").isNotNull())
        .distinct()
        .withColumn("_manifest", F.lit(True))
    )
    pairs = listed.join(manifest, ["crew_id", "launch_id"], "full")
    dates = _launch_dates(spark, source_dir)
    per_crew = (
        pairs.join(dates, F.col("launch_id") == F.col("_lid"), "left")
        .groupBy("crew_id")
        .agg(
            F.count_if(F.col("_listed").isNotNull()).alias("listed_launches"),
            F.count_if(F.col("_manifest").isNotNull()).alias("manifest_launches"),
            F.count_if(F.col("_listed").isNull() | F.col("_manifest").isNull()).alias("_differ"),
            F.min(F.to_date("_date_utc")).alias("first_launch_date"),
        )
    )
    members = crew.select(F.col("id").alias("crew_id"), "name")
    return (
        members.join(per_crew, "crew_id", "left")
        .fillna(0, ["listed_launches", "manifest_launches", "_differ"])
        .select(
            "crew_id",
            "name",
            "listed_launches",
            "manifest_launches",
            (F.col("_differ") == 0).alias("agree"),
            "first_launch_date",
        )
    )


def capsule_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capsule: distinct launches flown against its stated reuse count."""
    capsules = read_source(spark, source_dir, "capsules")
    launches = read_source(spark, source_dir, "launches")
    flown = (
        launches.select(F.col("id").alias("_lid"), F.explode("capsules").alias("_cap"))
        .where(F.col("_cap").isNotNull() & F.col("_lid").isNotNull())
        .distinct()
        .groupBy("_cap")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    joined = capsules.join(flown, F.col("id") == F.col("_cap"), "left").fillna(0, ["flights"])
    observed = F.greatest(F.col("flights") - 1, F.lit(0)).cast("long")
    return joined.select(
        F.col("id").alias("capsule_id"),
        F.col("flights").cast("long").alias("flights"),
        F.col("reuse_count").alias("stated_reuse"),
        observed.alias("observed_reuse"),
        F.coalesce(F.col("reuse_count") == observed, F.lit(False)).alias("matches"),
    )


def approx_top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the most payloads, ranked.

    Counts are exact: (customer, payload) pairs are made distinct with a
    shuffle keyed on both, per-customer counts combine map-side, and the
    top ``k`` is taken per partition before the final merge. Exact counts
    meet any error bound an estimate would have to meet.
    """
    payloads = read_source(spark, source_dir, "payloads")
    counts = (
        payloads.select(F.explode("customers").alias("customer"), "id")
        .where(F.col("customer").isNotNull())
        .distinct()
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("approx_payloads"))
    )
    top = counts.orderBy(F.col("approx_payloads").desc(), F.col("customer").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("approx_payloads").desc(), F.col("customer").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer", "approx_payloads")


def booster_reuse_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per launch year: booster flights on new and reflown cores, and landings.

    Counts every core element of every launch that names a core. A first
    flight has flight number 1; a reflight has a higher one. Landing
    attempts are elements with a recorded outcome; ``landing_pct`` is the
    share that landed, to one decimal (halves away from zero).
    """
    launches = read_source(spark, source_dir, "launches")
    elements = launches.select(
        F.year("date_utc").cast("int").alias("launch_year"), F.explode("cores").alias("_c")
    ).where(F.col("_c.core").isNotNull())
    flight = F.col("_c.flight").cast("int")
    outcome = F.col("_c.landing_success").cast("boolean")
    per_year = elements.groupBy("launch_year").agg(
        F.count(F.lit(1)).alias("core_flights"),
        F.count_if(flight == 1).alias("first_flights"),
        F.count_if(flight > 1).alias("reflights"),
        F.count_if(outcome.isNotNull()).alias("landing_attempts"),
        F.count_if(outcome).alias("landings"),
    )
    return per_year.withColumn("landing_pct", pct_one_decimal(F.col("landings"), F.col("landing_attempts")))


def pad_utilisation_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing attempts and successes per landing pad and launch month.

    Every core element naming a pad counts; the pad's type comes from the
    pad catalogue (NULL for a pad it does not list). Elements of launches
    without a date form the month NULL.
    """
    launches = read_source(spark, source_dir, "launches")
    elements = launches.select(
        first_of_month("date_utc").alias("month"), F.explode("cores").alias("_c")
    ).where(F.col("_c.landpad").isNotNull())
    per_pad = elements.groupBy(F.col("_c.landpad").alias("landpad_id"), "month").agg(
        F.count_if(F.col("_c.landing_success").isNotNull()).alias("attempts"),
        F.count_if(F.col("_c.landing_success") == "true").alias("successes"),
    )
    pads = (
        read_source(spark, source_dir, "landpads")
        .groupBy(F.col("id").alias("_pad"))
        .agg(F.min("type").alias("pad_type"))
    )
    return per_pad.join(pads, F.col("landpad_id") == F.col("_pad"), "left").select(
        "landpad_id", "month", "pad_type", "attempts", "successes"
    )


def customer_orbit_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, orbit and regime: the payloads carried, each counted once."""
    payloads = read_source(spark, source_dir, "payloads").select(
        "id", "orbit", "regime", F.explode("customers").alias("customer")
    )
    return (
        payloads.where(F.col("customer").isNotNull())
        .groupBy("customer", "orbit", "regime")
        .agg(F.count_distinct("id").alias("payloads"))
    )


def launch_failure_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rocket and recorded reason: failures, launches and mean time of failure.

    Launches whose failure list is missing, malformed or not a list have none.
    """
    failures = read_source(spark, source_dir, "launches").select(
        F.col("id").alias("launch_id"),
        F.col("rocket").alias("rocket_id"),
        F.inline(json_objects("failures", {"reason": "string", "time": "double"})),
    )
    return failures.groupBy("rocket_id", "reason").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("launch_id").alias("launches"),
        F.avg("time").alias("mean_time_s"),
    )
