"""Flattening nested arrays and objects into rows and columns.

All of these run inside one stage: generators and higher-order functions
work on each row where it lies, so flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unnest_outer(df: DataFrame, array, alias: str) -> DataFrame:
    """One row per element; a NULL or empty array keeps one row with NULL."""
    return df.select("*", F.explode_outer(_c(array)).alias(alias))


def unnest_distinct(df: DataFrame, array, alias: str) -> DataFrame:
    """Like :func:`unnest_outer`, with repeated elements of a row removed."""
    return df.select("*", F.explode_outer(F.array_distinct(_c(array))).alias(alias))


def unnest_product(df: DataFrame, arrays: dict[str, object]) -> DataFrame:
    """Per-row Cartesian product of several arrays.

    ``arrays`` maps output alias to array column. A NULL or empty array
    counts as one NULL element, so each source row yields the product of
    ``max(1, length)`` over the arrays. Repeated elements repeat rows.
    """
    for alias, array in arrays.items():
        df = unnest_outer(df, array, alias)
    return df


def max_where(array, key_field: str, key_value: str, value_field: str, cast: str) -> Column:
    """Largest ``value_field`` (cast) among array elements whose key matches.

    This is a pivot of an array of ``{key, value}`` objects done inside the
    row: NULL when no element matches or all matching values are NULL.
    """
    matching = F.filter(_c(array), lambda e: e[key_field] == F.lit(key_value))
    return F.array_max(F.transform(matching, lambda e: e[value_field].cast(cast)))
