"""Questions asked of the fleet forecast: sensitivity, monthly growth, trend fits
and a projection that lets satellites decay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.functions.scalar import first_of_month, round_half_even_long
from fleetmart.operators.bootstrap import DEFAULT_REPLICATES, bootstrap_means
from fleetmart.operators.changelog import latest_per_key
from fleetmart.plans.satellites import current_satellites
from fleetmart.plans.star import (
    DEFAULT_HORIZON,
    DEFAULT_TARGET,
    StarInputs,
    constellation_deployments,
    extend_history,
    launch_history,
    projection_params,
)
from fleetmart.session import materialize
from fleetmart.sources.tables import read_source

# Fleet targets compared by the sensitivity report.
DEFAULT_TARGETS = (12000, 30000, 42000)
# How many launches ahead the forecast is tested.
DEFAULT_AHEAD = (1, 10, 100)
# Day zero of the trend fit's time axis.
TREND_EPOCH = dt.date(2000, 1, 1)


def first_reaching(forecast: DataFrame, target: int) -> DataFrame:
    """One row: the first forecast row (by launch number) at or above ``target``.

    All columns are NULL when no row reaches it. ``min_by`` keeps this a
    single partial-plus-final aggregation.
    """
    hit = forecast.where(F.col("cumulative_in_orbit") >= F.lit(target))
    best = F.min_by(
        F.struct("launch_date", "launch_number", "cumulative_in_orbit", "is_projected"),
        F.col("launch_number"),
    )
    return hit.agg(best.alias("_r")).select(
        F.lit(target).cast("long").alias("target"),
        F.col("_r.launch_date").alias("reached_date"),
        F.col("_r.launch_number").alias("reached_launch_number"),
        F.col("_r.cumulative_in_orbit").alias("reached_in_orbit"),
        F.col("_r.is_projected").alias("projected"),
    )


def forecast_sensitivity(
    spark: SparkSession,
    source_dir: str,
    targets=DEFAULT_TARGETS,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Date and launch number at which each of several fleet targets is reached."""
    history = materialize(launch_history(StarInputs(spark, source_dir).deployments()), "history")
    parts = [first_reaching(extend_history(history, t, horizon), t) for t in sorted(set(targets))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fleet_growth_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly constellation launches and satellites deployed, with running totals.

    The running window covers one row per month with launches, which is
    bounded by the span of launch dates rather than by data volume.
    """
    history = launch_history(StarInputs(spark, source_dir).deployments()).where(
        F.col("launch_date").isNotNull()
    )
    monthly = history.groupBy(first_of_month("launch_date").alias("month")).agg(
        F.count(F.lit(1)).alias("launches"),
        F.sum("satellites_deployed").alias("deployed"),
        F.sum("satellites_in_orbit").alias("in_orbit"),
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "launches",
        F.col("deployed").cast("long").alias("deployed"),
        F.col("in_orbit").cast("long").alias("in_orbit"),
        F.sum("deployed").over(upto).cast("long").alias("cumulative_deployed"),
        F.sum("in_orbit").over(upto).cast("long").alias("cumulative_in_orbit"),
    )


def linear_trend(points: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` as one row.

    Sums are exact (decimal) so the centred moments do not lose precision
    when x is large; the fit needs at least two distinct x values, else all
    outputs are NULL.
    """
    dec = "decimal(38,0)"
    xs = F.col(x).cast(dec)
    ys = F.col(y).cast(dec)
    sums = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).cast(dec).alias("n"),
        F.sum(xs).alias("sx"),
        F.sum(ys).alias("sy"),
        F.sum(xs * xs).alias("sxx"),
        F.sum(xs * ys).alias("sxy"),
        F.sum(ys * ys).alias("syy"),
        F.count_distinct(F.col(x)).alias("distinct_x"),
    )
    sxx_c = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    sxy_c = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    syy_c = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    ok = F.col("distinct_x") >= 2
    slope = F.try_divide(sxy_c.cast("double"), sxx_c.cast("double"))
    intercept = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / F.col("n").cast(
        "double"
    )
    r2 = F.try_divide(
        (sxy_c.cast("double") * sxy_c.cast("double")),
        sxx_c.cast("double") * syy_c.cast("double"),
    )
    return sums.select(
        F.when(ok, F.col("n").cast("long")).alias("rows_used"),
        F.when(ok, slope).alias("slope_per_day"),
        F.when(ok, intercept).alias("intercept"),
        F.when(ok, r2).alias("r_squared"),
    )


def fleet_growth_trend(spark: SparkSession, source_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Straight-line trend of cumulative satellites in orbit, and when it hits the target."""
    history = launch_history(StarInputs(spark, source_dir).deployments()).where(
        F.col("launch_date").isNotNull()
    )
    points = history.select(
        F.datediff("launch_date", F.lit(TREND_EPOCH)).alias("x"),
        F.col("cumulative_in_orbit").alias("y"),
    )
    fit = linear_trend(points, "x", "y")
    days = F.ceil((F.lit(float(target)) - F.col("intercept")) / F.col("slope_per_day"))
    return fit.select(
        "rows_used",
        "slope_per_day",
        "intercept",
        "r_squared",
        F.when(F.col("slope_per_day") > 0, F.date_add(F.lit(TREND_EPOCH), days.cast("int"))).alias(
            "target_date"
        ),
    )


def forecast_with_attrition(
    spark: SparkSession,
    source_dir: str,
    target: int = DEFAULT_TARGET,
    horizon: int = DEFAULT_HORIZON,
    as_of: dt.date | None = None,
) -> DataFrame:
    """When the fleet reaches the target if satellites also decay.

    The decay hazard is estimated from the current satellites as decays per
    satellite-day in orbit (exposure runs from launch to decay, or to
    ``as_of``). From ``as_of`` on, launches continue at the mean cadence and
    mean deployed satellites per launch so far, where each satellite counts
    once, whether it has decayed or not; between launches the fleet in orbit
    shrinks by ``q = exp(-hazard * gap)``. Starting from the satellites in
    orbit on ``as_of``, after ``n`` launches the fleet is
    ``I0 * q^n + y * (1 - q^n) / (1 - q)``, which levels off at
    ``y / (1 - q)``.

    One row: the estimates, that ceiling (``steady_state_in_orbit``), and
    the first projected launch whose rounded fleet reaches the target with
    its date; those two are NULL when the target is not reached within
    ``horizon`` launches (always so when the ceiling is below the target).
    """
    as_of = as_of or dt.date.today()
    cur = current_satellites(
        read_source(spark, source_dir, "satellites"), ["st_launch_date", "st_decay_date"]
    ).where(F.col("st_launch_date").isNotNull() & (F.col("st_launch_date") <= F.lit(as_of)))
    decayed = F.col("st_decay_date").isNotNull() & (F.col("st_decay_date") <= F.lit(as_of))
    end = F.when(decayed, F.col("st_decay_date")).otherwise(F.lit(as_of))
    hazard = cur.agg(
        F.try_divide(
            F.count_if(decayed).cast("double"),
            F.sum(F.greatest(F.datediff(end, "st_launch_date"), F.lit(0))).cast("double"),
        ).alias("hazard"),
        F.count_if(~decayed).cast("double").alias("in_orbit_now"),
    )
    records = read_source(spark, source_dir, "satellites").select(
        "id",
        "_sdc_sequence",
        F.struct("spaceTrack.NORAD_CAT_ID", "spaceTrack.DECAY_DATE").alias("spaceTrack"),
    )
    deployments = constellation_deployments(
        read_source(spark, source_dir, "launches"),
        read_source(spark, source_dir, "payloads"),
        latest_per_key(records, "id", "_sdc_sequence"),
    )
    params = projection_params(launch_history(deployments))
    # Both inputs are single-row aggregates; joining them on a constant key
    # pairs exactly one row with one row.
    both = params.withColumn("_k", F.lit(1)).join(hazard.withColumn("_k", F.lit(1)), "_k")
    q = F.exp(-F.col("hazard") * F.col("gap_days"))

    def fleet_after(n):
        qn = F.pow(q, n)
        added = F.when(q < 1, F.col("mean_b") * (1 - qn) / (1 - q)).otherwise(F.col("mean_b") * n)
        return F.col("in_orbit_now") * qn + added

    first_hit = F.array_min(
        F.filter(
            F.sequence(F.lit(1), F.lit(horizon)), lambda n: F.rint(fleet_after(n)) >= F.lit(target)
        )
    )
    with_hit = both.withColumn("_n", first_hit)
    n = F.col("_n")
    return with_hit.select(
        F.lit(target).cast("long").alias("target"),
        F.col("hazard").alias("daily_decay_rate"),
        F.col("gap_days").alias("mean_days_between_launches"),
        F.col("mean_b").alias("satellites_per_launch"),
        F.col("in_orbit_now").cast("long").alias("in_orbit_now"),
        F.when(q < 1, F.col("mean_b") / (1 - q)).alias("steady_state_in_orbit"),
        (F.col("last_number") + n).cast("long").alias("reached_launch_number"),
        F.date_add(F.lit(as_of), F.rint(n * F.col("gap_days")).cast("int")).alias("reached_date"),
        F.rint(fleet_after(n)).cast("long").alias("reached_in_orbit"),
    )


def constellation_launch_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: constellation launches and the days since each one's predecessor.

    Launches are the forecast's history (successful constellation launches
    with tracked satellites), numbered in date order. Each launch is paired
    with the launch numbered one lower by an equi-join on the number, so no
    window runs over the whole history. The first launch has no gap.
    Launches without a date are left out.
    """
    history = launch_history(StarInputs(spark, source_dir).deployments()).select(
        "launch_number", "launch_date"
    )
    previous = history.select(
        (F.col("launch_number") + 1).alias("launch_number"), F.col("launch_date").alias("_previous_date")
    )
    gaps = (
        history.join(previous, "launch_number", "left")
        .where(F.col("launch_date").isNotNull())
        .withColumn("gap_days", F.datediff("launch_date", "_previous_date"))
    )
    return gaps.groupBy(first_of_month("launch_date").alias("month")).agg(
        F.count(F.lit(1)).alias("launches"),
        F.avg("gap_days").alias("mean_gap_days"),
        F.max("gap_days").cast("int").alias("max_gap_days"),
    )


def forecast_backtest(spark: SparkSession, source_dir: str, ahead=DEFAULT_AHEAD) -> DataFrame:
    """How far the run-rate forecast would have been off, had it been made earlier.

    After every launch but the first, the date and the satellites deployed are
    forecast for the launch that came ``ahead`` launches later, knowing only
    the launches so far, and compared with what happened. ``error_days`` is
    positive when the forecast was too late. Launches without a date are left
    out; they come last in the history's numbering.
    """
    history = materialize(
        launch_history(StarInputs(spark, source_dir).deployments())
        .where(F.col("launch_date").isNotNull())
        .select("launch_number", "launch_date", "cumulative_deployed"),
        "history",
    )
    first_date = history.agg(F.min("launch_date")).first()[0]
    n = F.col("launch_number")
    cutoffs = history.where(n >= 2).select(
        n,
        F.explode(F.array(*[F.lit(h) for h in sorted(set(ahead))])).alias("ahead"),
        F.col("launch_date").alias("cutoff_date"),
        (F.datediff("launch_date", F.lit(first_date).cast("date")) / (n - 1).cast("double")).alias("_gap"),
        F.col("cumulative_deployed").alias("_deployed"),
    )
    actual = history.select(
        n.alias("_actual"),
        F.col("launch_date").alias("actual_date"),
        F.col("cumulative_deployed").cast("long").alias("actual_deployed"),
    )
    predicted_date = F.date_add("cutoff_date", F.rint(F.col("ahead") * F.col("_gap")).cast("int"))
    predicted = F.rint(F.col("_deployed") + F.col("ahead") * (F.col("_deployed") / n.cast("double")))
    return cutoffs.join(actual, n + F.col("ahead") == F.col("_actual")).select(
        n,
        "ahead",
        "cutoff_date",
        predicted_date.alias("predicted_date"),
        "actual_date",
        F.datediff(predicted_date, "actual_date").alias("error_days"),
        predicted.cast("long").alias("predicted_deployed"),
        "actual_deployed",
    )


def interval_of(
    history: DataFrame,
    target: int = DEFAULT_TARGET,
    horizon: int = DEFAULT_HORIZON,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """A 90% range for date and fleet size at each of the next ``horizon`` launches.

    The past launches are redrawn at random many times, and every redraw continues at
    its own mean number of satellites per launch and mean gap between launches. As
    dates and totals grow with these means, the range of all redraws at a launch comes
    from the range of the means. ``target_share`` is the share of redraws that have
    reached the target by then. Dates are null if no gap between launches is known;
    without history there are no rows.
    """
    launches = materialize(history.select("launch_number", "launch_date", "satellites_in_orbit", "cumulative_in_orbit"), "history")
    before = launches.select((F.col("launch_number") + 1).alias("launch_number"), F.col("launch_date").alias("_before"))
    gaps = launches.join(before, "launch_number", "left").withColumn("gap", F.datediff("launch_date", "_before"))
    means = bootstrap_means(gaps, "launch_number", ["satellites_in_orbit", "gap"], replicates, seed)
    past = launches.agg(F.max("launch_number").alias("n"), F.max("launch_date").alias("last_date"), F.max("cumulative_in_orbit").alias("in_orbit")).where("n is not null")
    # One row with two arrays of at most one number per replicate.
    redrawn = means.agg(F.array_sort(F.collect_list("satellites_in_orbit")).alias("yields"), F.array_sort(F.collect_list("gap")).alias("gaps"))
    # Both sides have one row.
    steps = past.join(F.broadcast(redrawn)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))

    def quantile(values: str, share: float) -> Column:
        return F.try_element_at(values, F.greatest(F.lit(1), F.ceil(F.size(values) * F.lit(share)).cast("int")))

    def date_at(share: float) -> Column:
        return F.date_add("last_date", F.rint(F.col("step") * quantile("gaps", share)).cast("int"))

    def in_orbit_at(mean: Column) -> Column:
        return round_half_even_long(F.col("in_orbit") + F.col("step") * mean)

    reached = F.size(F.filter("yields", lambda mean: in_orbit_at(mean) >= target))
    return steps.select(
        (F.col("n") + F.col("step")).cast("long").alias("launch_number"),
        date_at(0.05).alias("date_low"),
        date_at(0.95).alias("date_high"),
        in_orbit_at(quantile("yields", 0.05)).alias("in_orbit_low"),
        in_orbit_at(quantile("yields", 0.95)).alias("in_orbit_high"),
        (reached / F.size("yields")).alias("target_share"),
    )


def forecast_interval(
    spark: SparkSession,
    source_dir: str,
    target: int = DEFAULT_TARGET,
    horizon: int = DEFAULT_HORIZON,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """How certain the fleet forecast is, from random redraws of the past launches."""
    return interval_of(launch_history(StarInputs(spark, source_dir).deployments()), target, horizon, replicates, seed)
