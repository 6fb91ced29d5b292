"""Loading raw nested JSON records into typed raw tables, with a quarantine.

Each source is a folder of newline-delimited JSON, one document per line.
Lines are parsed with the source's declared schema; a line that is not JSON,
or whose values do not fit the schema, is set aside in a quarantine table
with the file it came from and its raw text, and is not loaded.

Every line is parsed once: the parsed rows are written, split by outcome,
to a staging build, and the typed table and the quarantine are published
from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.session import configure, work_dir
from fleetmart.sources.publish import new_build_id, publish_table
from fleetmart.sources.schemas import SOURCE_NAMES, source_schema

CORRUPT = "_corrupt_record"


def parse_json_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON lines of one source, parsed with its declared schema.

    A line must hold exactly one object, and text columns must hold JSON
    strings. Adds ``_corrupt_record`` (the raw line when it did not parse or
    fit) and ``_source_file``. Blank lines hold no record and are skipped.
    """
    schema = T.StructType(source_schema(name).fields + [T.StructField(CORRUPT, T.StringType())])
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_source_file"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = lines.where(F.trim("value") != "").withColumn("_row", F.from_json("value", schema, options))
    # A line with two documents or trailing text is no array of one element.
    single = F.ltrim("value").startswith("{") & (
        F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))), F.lit(0)) == 1
    )
    document = F.try_parse_json("value")
    fits = F.lit(True)
    for field in schema.fields[:-1]:
        if isinstance(field.dataType, T.StringType):
            kind = F.schema_of_variant(F.try_variant_get(document, f"$.{field.name}", "variant"))
            fits = fits & F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))
    corrupt = F.when(F.col(f"_row.{CORRUPT}").isNotNull() | ~single | ~fits, F.col("value"))
    columns = [F.col(f"_row.`{field.name}`").alias(field.name) for field in schema.fields[:-1]]
    return parsed.select(*columns, corrupt.alias(CORRUPT), "_source_file")


def load_json_sources(
    spark: SparkSession,
    json_dir: str,
    raw_root: str | None = None,
    names=None,
) -> DataFrame:
    """Load ``<json_dir>/<name>/`` for each source into typed raw tables.

    Publishes each table and its quarantine (``<name>_quarantine``: file and
    raw line) under ``raw_root``, replacing earlier builds. Returns one row
    per table: rows loaded and lines quarantined.
    """
    configure(spark)
    names = list(names or SOURCE_NAMES)
    raw_root = raw_root or work_dir(spark, "raw_json")
    staging_root = f"{raw_root.rstrip('/')}/_staging"
    build_id = new_build_id()
    report = []
    for name in names:
        parsed = parse_json_source(spark, f"{json_dir.rstrip('/')}/{name}", name)
        flagged = parsed.withColumn(
            "_status", F.when(F.col(CORRUPT).isNull(), "loaded").otherwise("quarantined")
        )
        staged_path = publish_table(flagged, staging_root, name, build_id, partition_by=["_status"])
        staged = spark.read.parquet(staged_path)
        columns = source_schema(name).fieldNames()
        publish_table(
            staged.where(F.col("_status") == "loaded").select(*[F.col(f"`{c}`") for c in columns]),
            raw_root,
            name,
            build_id,
        )
        publish_table(
            staged.where(F.col("_status") == "quarantined").select(
                F.col("_source_file").alias("file_name"), F.col(CORRUPT).alias("raw_line")
            ),
            raw_root,
            f"{name}_quarantine",
            build_id,
        )
        report.append(
            staged.agg(
                F.count_if(F.col("_status") == "loaded").alias("loaded"),
                F.count_if(F.col("_status") == "quarantined").alias("quarantined"),
            ).select(F.lit(name).alias("table_name"), "loaded", "quarantined")
        )
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
