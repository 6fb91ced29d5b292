"""Building and publishing the star schema, and running its data tests.

The build publishes 19 tables in dependency order: nine staged tables and
the calendar, seven dimensions, then the launch fact and the forecast. Each
downstream table is computed from the published upstream tables, so every
table is computed once. Publishing writes a fresh build folder and commits
it atomically (see :mod:`fleetmart.sources.publish`), so readers never see
a half-written table, and rerunning after a stop rebuilds every table from
the same input with the same result.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from fleetmart.operators.quality import DataTest, enforce, quality_report
from fleetmart.plans import staging, star
from fleetmart.session import configure, work_dir
from fleetmart.sources.publish import committed_build, new_build_id, publish_table, published_path, read_published
from fleetmart.sources.tables import read_source

# Sources whose records always say when they were received.
DATED_SOURCES = {"payloads", "satellites", "cores", "landpads", "dragons"}

# Staged tables, each from one raw source.
STAGED = {
    "stg_capsules": ("capsules", staging.stg_capsules),
    "stg_cores": ("cores", staging.stg_cores),
    "stg_crew": ("crew", staging.stg_crew),
    "stg_dragons": ("dragons", staging.stg_dragons),
    "stg_landpads": ("landpads", staging.stg_landpads),
    "stg_launches": ("launches", staging.stg_launches),
    "stg_payloads": ("payloads", staging.stg_payloads),
    "stg_rockets": ("rockets", staging.stg_rockets),
    "stg_satellites": ("satellites", staging.stg_satellites),
}

# Dimensions, each from one staged table.
DIMENSIONS = {
    "dim_capsules": ("stg_capsules", star.dim_capsules),
    "dim_cores": ("stg_cores", star.dim_cores),
    "dim_landpads": ("stg_landpads", star.dim_landpads),
    "dim_payloads": ("stg_payloads", star.dim_payloads),
    "dim_rockets": ("stg_rockets", star.dim_rockets),
    "dim_satellites": ("stg_satellites", star.dim_satellites),
    "dim_time": ("time", star.dim_time),
}

# The declared data tests of the published star tables.
STAR_TESTS = [
    DataTest("dim_time", "sk_time_id", "unique", "error"),
    DataTest("dim_time", "sk_time_id", "not_null", "error"),
    DataTest("fact_launches", "launch_id", "not_null", "error"),
    DataTest("fact_launches", "payloads_id", "not_null", "error"),
    DataTest("fact_launches", "payloads_id", "relationships", "warn", "dim_payloads", "payloads_id"),
    DataTest("fact_launches", "satellite_id", "relationships", "warn", "dim_satellites", "satellite_id"),
    DataTest("fact_launches", "rocket_id", "relationships", "warn", "dim_rockets", "rocket_id"),
    DataTest("fact_launches", "core_id", "relationships", "warn", "dim_cores", "core_id"),
    DataTest("fact_launches", "landpad_id", "relationships", "warn", "dim_landpads", "landpads_id"),
    DataTest("fact_launches", "launch_date_utc", "not_null", "error"),
    DataTest("fact_forecast", "launch_number", "unique", "error"),
    DataTest("fact_forecast", "launch_number", "not_null", "error"),
    DataTest("fact_forecast", "launch_date", "not_null", "error"),
    DataTest("fact_forecast", "cumulative_in_orbit", "not_null", "error"),
    DataTest("fact_forecast", "is_projected", "not_null", "error"),
]


def publish_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    as_of: dt.date | None = None,
    target: int = star.DEFAULT_TARGET,
    horizon: int = star.DEFAULT_HORIZON,
    build_id: str | None = None,
    received_by: dt.datetime | None = None,
) -> list[str]:
    """Build and publish all 19 tables under ``warehouse``; returns their names in build order.

    With ``received_by``, records received later are left out, for sources that
    always say when a record was received.

    Pass the ``build_id`` of a build that stopped to resume it: tables that
    build already committed are kept, and the others are built. Every table
    is a deterministic function of the sources, so the result equals an
    uninterrupted build.
    """
    configure(spark)
    build_id = build_id or new_build_id()
    order = []

    def built(name: str) -> DataFrame:
        return spark.read.parquet(committed_build(spark, warehouse, name, build_id))

    def publish(name: str, df: DataFrame) -> DataFrame:
        done = committed_build(spark, warehouse, name, build_id)
        if done is None:
            publish_table(df, warehouse, name, build_id)
        order.append(name)
        return built(name)

    for name, (source, model) in STAGED.items():
        records = read_source(spark, source_dir, source)
        if received_by is not None and source in DATED_SOURCES:
            records = records.where(F.col("_sdc_received_at") <= F.lit(received_by).cast("timestamp_ntz"))
        publish(name, model(records))
    publish("time", staging.stg_calendar(spark, as_of))
    for name, (upstream, model) in DIMENSIONS.items():
        publish(name, model(built(upstream)))
    fact = publish(
        "fact_launches",
        star.fact_launches(
            built("stg_launches"),
            built("dim_payloads"),
            built("dim_satellites"),
            built("time"),
        ),
    )
    publish("fact_forecast", star.fact_forecast(fact, target, horizon))
    return order


def build_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: dt.date | None = None,
    build_id: str | None = None,
) -> DataFrame:
    """Build the star schema and report each table's row count.

    With the ``build_id`` of a stopped build, only its unfinished tables are
    built.
    """
    warehouse = warehouse or work_dir(spark, "star")
    build_id = build_id or new_build_id()
    names = publish_star_schema(spark, source_dir, warehouse, as_of, build_id=build_id)
    return _row_counts(spark, warehouse, names, build_id)


def _row_counts(spark: SparkSession, warehouse: str, names: list[str], build_id: str) -> DataFrame:
    parts = [
        spark.read.parquet(committed_build(spark, warehouse, n, build_id))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def released_warehouse(spark: SparkSession, warehouse: str) -> str:
    """The folder that readers of a refreshed warehouse take their tables from.

    A warehouse that was never refreshed holds its tables itself.
    """
    release = published_path(spark, warehouse, "release")
    if release is None:
        return warehouse
    return f"{warehouse.rstrip('/')}/candidates/{spark.read.parquet(release).first()['build_id']}"


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: dt.date | None = None,
    target: int = star.DEFAULT_TARGET,
    horizon: int = star.DEFAULT_HORIZON,
) -> DataFrame:
    """Build all star tables, test them, and publish them together if no test ends in an error.

    The new build stands in a folder of its own, where nobody reads it. One
    small table names the build that readers use (see
    :func:`released_warehouse`), so writing it publishes all tables in one
    step; a rejected build leaves it alone. Returns one row per built table
    with its rows, its tests' errors and warnings, and whether the build was
    published. Keep a warehouse either with this job or with plain builds.
    """
    warehouse = (warehouse or work_dir(spark, "warehouse")).rstrip("/")
    build_id = new_build_id()
    candidate = f"{warehouse}/candidates/{build_id}"
    names = publish_star_schema(spark, source_dir, candidate, as_of, target, horizon, build_id)
    statuses = Counter((r["table_name"], r["status"]) for r in check_warehouse(spark, candidate).collect())
    published = not any(status == "error" for _, status in statuses)
    if published:
        publish_table(spark.createDataFrame([(build_id,)], "build_id string"), warehouse, "release", build_id)
    rows = {r["table_name"]: r["rows"] for r in _row_counts(spark, candidate, names, build_id).collect()}
    return spark.createDataFrame(
        [(n, rows[n], statuses[n, "error"], statuses[n, "warn"], published) for n in names],
        "table_name string, rows bigint, errors bigint, warnings bigint, published boolean",
    )


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row (old_rows, new_rows, added, removed) comparing two versions of a table.

    Rows are compared whole and copies count, so a changed row is one added and one
    removed. Two 64-bit hashes stand for a row's plain columns, so that wide rows needn't
    be shuffled. A hash passes over nulls, so it is also told which columns are null.
    Equal rows are counted where they lie before anything is shuffled.
    """
    nested = [f.name for f in old.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]
    plain = [c for c in old.columns if c not in nested]
    nulls = F.concat(F.lit(""), *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in plain])
    row = [F.xxhash64(F.lit(seed), nulls, *plain).alias(f"__hash{seed}") for seed in (1, 2)]
    both = old.select(*row, *nested, F.lit(0).alias("__new")).unionByName(new.select(*row, *nested, F.lit(1).alias("__new")))
    counts = both.groupBy("__hash1", "__hash2", *nested).agg(F.sum("__new").alias("__n"), F.sum(1 - F.col("__new")).alias("__o"))
    more = F.col("__n") - F.col("__o")
    sums = {"old_rows": F.col("__o"), "new_rows": F.col("__n"), "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()])


def refresh_changes(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime = dt.datetime(2027, 1, 1),
    as_of: dt.date | None = None,
    target: int = star.DEFAULT_TARGET,
    horizon: int = star.DEFAULT_HORIZON,
) -> DataFrame:
    """What records received after ``cutoff`` change: per table, the rows they add and remove.

    Builds all 19 tables without and with those records, both in a folder of their
    own, so that published tables stay as they are.
    """
    folder, as_of = work_dir(spark, "refresh-changes"), as_of or dt.date.today()
    names = publish_star_schema(spark, source_dir, f"{folder}/old", as_of, target, horizon, received_by=cutoff)
    publish_star_schema(spark, source_dir, f"{folder}/new", as_of, target, horizon)
    parts = [
        changed_rows(read_published(spark, f"{folder}/old", n), read_published(spark, f"{folder}/new", n)).select(F.lit(n).alias("table_name"), "*")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def check_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """The 15 declared data tests on the newest published tables.

    Returns failure counts and status. A relationship failure is a warning;
    other failures are errors.
    """
    return quality_report(STAR_TESTS, published_tables(spark, warehouse))


def check_warehouse_or_fail(spark: SparkSession, warehouse: str) -> list:
    """Run the data tests, return the report rows, and raise on any error."""
    rows = check_warehouse(spark, warehouse).collect()
    enforce(rows)
    return rows


def run_data_tests(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Publish the star schema to a new warehouse and test what was published."""
    warehouse = work_dir(spark, "star")
    publish_star_schema(spark, source_dir, warehouse, as_of)
    return check_warehouse(spark, warehouse)


def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The published star tables the data tests read."""
    names = {
        "dim_time": "dim_time",
        "fact_launches": "fact_launches",
        "dim_payloads": "dim_payloads",
        "dim_satellites": "dim_satellites",
        "dim_rockets": "dim_rockets",
        "dim_cores": "dim_cores",
        "dim_landpads": "dim_landpads",
        "fact_forecast": "fact_forecast",
    }
    folder = released_warehouse(spark, warehouse)
    return {k: read_published(spark, folder, v) for k, v in names.items()}
