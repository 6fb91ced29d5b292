"""Data tests: uniqueness, completeness and references, with a report.

Each check returns a one-row DataFrame with its failure count, so a report
of many checks is a union of small aggregates and nothing is collected
until the caller acts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "test", "severity", "failures", "status"]


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """The rows whose column is NULL."""
    return df.where(F.col(col).isNull())


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL value has no equal parent value.

    Parent values may repeat; they are combined before they are moved.
    """
    keys = (
        parent.select(F.col(field).alias("_parent_key"))
        .where(F.col("_parent_key").isNotNull())
        .distinct()
    )
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class DataTest:
    """A declared test on a column of a named table."""

    table_name: str
    column_name: str
    test: str  # 'unique', 'not_null' or 'relationships'
    severity: str  # 'error' or 'warn'
    parent_table: str | None = None
    parent_field: str | None = None


def failure_count(test: DataTest, tables: dict[str, DataFrame]) -> DataFrame:
    """A one-row DataFrame holding the failure count of one test."""
    df = tables[test.table_name]
    if test.test == "unique":
        failing = unique_violations(df.select(test.column_name), test.column_name)
    elif test.test == "not_null":
        failing = not_null_violations(df.select(test.column_name), test.column_name)
    elif test.test == "relationships":
        # Count child rows per value first: the anti join then sees one row
        # per distinct value, however many rows carry it.
        col = test.column_name
        per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        missing = relationship_violations(per_value, col, tables[test.parent_table], test.parent_field)
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")).select(
            F.lit(test.table_name).alias("table_name"),
            F.lit(test.column_name).alias("column_name"),
            F.lit(test.test).alias("test"),
            F.lit(test.severity).alias("severity"),
            F.col("failures").cast("long").alias("failures"),
        )
    else:
        raise ValueError(f"unknown test {test.test}")
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test.table_name).alias("table_name"),
        F.lit(test.column_name).alias("column_name"),
        F.lit(test.test).alias("test"),
        F.lit(test.severity).alias("severity"),
        F.col("failures").cast("long").alias("failures"),
    )


def not_null_counts(tests: list[DataTest], df: DataFrame) -> DataFrame:
    """Failure counts of several not-null tests on one table, in one pass."""
    counts = df.agg(
        *[F.count_if(F.col(t.column_name).isNull()).alias(f"_n{i}") for i, t in enumerate(tests)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t.table_name).alias("table_name"),
                F.lit(t.column_name).alias("column_name"),
                F.lit(t.test).alias("test"),
                F.lit(t.severity).alias("severity"),
                F.col(f"_n{i}").cast("long").alias("failures"),
            )
            for i, t in enumerate(tests)
        ]
    )
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")


def quality_report(tests: list[DataTest], tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count and status ('pass', 'warn' or 'error') of each test.

    Not-null tests on the same table share one scan of it.
    """
    not_null: dict[str, list[DataTest]] = {}
    parts = []
    for t in tests:
        if t.test == "not_null":
            not_null.setdefault(t.table_name, []).append(t)
        else:
            parts.append(failure_count(t, tables))
    parts += [not_null_counts(ts, tables[name]) for name, ts in not_null.items()]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    ).select(*REPORT_COLUMNS)


class DataTestError(RuntimeError):
    """Raised after a report when a test of severity 'error' failed."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        super().__init__(f"data tests failed: {failed}")


def enforce(report_rows: list) -> None:
    """Raise :class:`DataTestError` when any collected report row is an error.

    Warnings never fail a run.
    """
    failed = [tuple(r) for r in report_rows if r["status"] == "error"]
    if failed:
        raise DataTestError(failed)
