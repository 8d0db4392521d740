"""Constraint checks that the storage layer does not enforce.

Each returns the violating rows or keys, so a caller can report them or refuse
a write when any exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, required: list[str], keep: list[str]) -> DataFrame:
    """Rows with a NULL in any ``required`` column; ``missing`` lists those columns in order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.filter(any_null).select(*keep, F.filter(flags, lambda x: x.isNotNull()).alias("missing"))


def unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values of ``cols`` that occur on more than one row, with the count as ``rows``.

    A key with a NULL part never conflicts, as in SQL UNIQUE constraints.
    """
    return df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def foreign_key_violations(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` matches no row of ``dim``; a NULL key is allowed."""
    return df.filter(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
