"""Reading the raw sources with their declared schemas, and loading them.

Raw sources live as one Parquet dataset per table, ``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.session import configure, work_dir
from fleetmart.sources.publish import new_build_id, publish_table, read_published
from fleetmart.sources.schemas import SOURCE_NAMES, schema_mismatches, source_schema


class SchemaMismatch(ValueError):
    """A source does not have its declared columns and types."""


class EmptySource(RuntimeError):
    """A source that must hold rows is empty."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, strict: bool = True) -> DataFrame:
    """A raw source with its declared columns in declared order.

    With ``strict``, a missing or extra column, or a type or nesting that
    differs from the declaration, raises :class:`SchemaMismatch`. Only the
    file footer is read for the check; the scan itself stays lazy, so column
    pruning and filters still reach the Parquet reader.
    """
    configure(spark)
    declared = source_schema(name)
    df = spark.read.parquet(source_path(source_dir, name))
    if strict:
        problems = schema_mismatches(df.schema, declared)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in declared.fields])


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Several raw sources by name (all nine by default)."""
    return {n: read_source(spark, source_dir, n) for n in (names or SOURCE_NAMES)}


def _row_count_report(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, df in counts.items()
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def load_sources(
    spark: SparkSession,
    source_dir: str,
    raw_root: str | None = None,
    names=None,
) -> DataFrame:
    """Read each raw source with its declared schema and publish it.

    Every table is read strictly (a schema mismatch fails the job before any
    write) and published as a new build under ``raw_root``, replacing the
    previous one. Returns one row per table with its row count, counting
    repeats and soft-deleted records. If any table is empty, the report is
    formed first and then :class:`EmptySource` is raised with it.
    """
    names = list(names or SOURCE_NAMES)
    raw_root = raw_root or work_dir(spark, "raw")
    frames = read_sources(spark, source_dir, names)
    build_id = new_build_id()
    for name in names:
        publish_table(frames[name], raw_root, name, build_id)
    published = {n: read_published(spark, raw_root, n) for n in names}
    report = _row_count_report(spark, published)
    rows = {r["table_name"]: r["rows"] for r in report.collect()}
    empty = sorted(n for n, c in rows.items() if c == 0)
    result = spark.createDataFrame(
        [(n, rows[n]) for n in names], "table_name string, rows bigint"
    )
    if empty:
        raise EmptySource(f"empty sources: {', '.join(empty)}; report: {rows}")
    return result


def source_key_checks(spark: SparkSession, source_dir: str, names=None) -> DataFrame:
    """Rows, NULL ids, repeated ids and repeated whole rows of each raw source.

    ``repeated_ids`` counts distinct non-NULL ids occurring more than once;
    ``repeated_rows`` is rows minus distinct whole rows. Ids compare as
    exact text. Each table needs one aggregation by id (combined map-side)
    and one distinct over whole rows.
    """
    parts = []
    for name in names or SOURCE_NAMES:
        df = read_source(spark, source_dir, name)
        by_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        id_stats = by_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("null_ids"),
            F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_ids"),
        ).withColumn("table_name", F.lit(name))
        distinct_rows = (
            df.distinct()
            .agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .withColumn("table_name", F.lit(name))
        )
        parts.append(
            id_stats.join(distinct_rows, "table_name").select(
                "table_name",
                "rows",
                "null_ids",
                "repeated_ids",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
