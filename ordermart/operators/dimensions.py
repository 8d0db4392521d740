"""Dimension building and key lookups.

A dimension is the set of distinct members of a natural key in the order lines,
numbered 1..N by natural key. Three member policies cover the star schema:

* ``distinct``: distinct attribute tuples; a key with two tuples is a conflict.
* ``greatest``: one row per key with each attribute's greatest value, independently.
* ``tuple``: the whole tuple is the member, NULL parts included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keys import assign_dense_keys


def distinct_members(lines: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Distinct (key, attributes) with a non-NULL key, plus ``variants`` per key."""
    tuples = lines.filter(F.col(key).isNotNull()).select(key, *attributes).distinct()
    return tuples.groupBy(key).agg(
        F.count(F.lit(1)).alias("variants"),
        *[F.min(a).alias(a) for a in attributes],
    )


def single_variant_members(lines: DataFrame, key: str, attributes: list[str], what: str) -> DataFrame:
    """One row per non-NULL key; fails the job when a key has more than one attribute tuple.

    The failure is raised inside the same plan (``raise_error``), naming the key, so
    the check costs no extra pass over the lines.
    """
    members = distinct_members(lines, key, attributes)
    guard = F.when(
        F.col("variants") > 1,
        F.raise_error(F.concat(F.lit(f"{what} with more than one variant of {', '.join(attributes)}: "), F.col(key))),
    )
    # The guard sits on the key column itself, so no projection can prune it away.
    return members.select(F.coalesce(guard.cast("string"), F.col(key)).alias(key), *attributes)


def greatest_members(lines: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per non-NULL key; each attribute is its greatest non-NULL value (binary order).

    Distinct (key, attributes) tuples are found first by a hash aggregation, so the
    sort-based string maximum only sees each key's few variants.
    """
    variants = lines.filter(F.col(key).isNotNull()).select(key, *attributes).distinct()
    return variants.groupBy(key).agg(*[F.max(a).alias(a) for a in attributes])


def tuple_members(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULL parts count as equal for distinctness."""
    return lines.select(*cols).distinct()


def with_surrogate_key(members: DataFrame, key: str, order_cols: list[str], created_at: Column, columns: list[str], scratch: str | None = None) -> DataFrame:
    """Number members 1..N by ``order_cols`` ascending, NULLs first, and stamp ``created_at``."""
    keyed = assign_dense_keys(members, key, [F.col(c).asc_nulls_first() for c in order_cols], scratch=scratch)
    return keyed.withColumn("created_at", created_at).select(*columns)


def lookup_key(df: DataFrame, dim: DataFrame, on: str, key: str) -> DataFrame:
    """Left equi-join fetching ``key`` from ``dim``; a NULL or unknown ``on`` gives NULL."""
    return df.join(dim.select(on, key), on, "left")


def lookup_composite_key(df: DataFrame, dim: DataFrame, on: list[str], key: str, blank_safe: list[str]) -> DataFrame:
    """Left join on several columns; ``blank_safe`` columns read NULL as ''.

    The other columns match only when equal and non-NULL. The join stays a plain
    equi-join (hash or sort-merge, or broadcast when the dimension is small).
    """
    def norm(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("")) if c in blank_safe else F.col(c)

    probe = [f"_lk_{c}" for c in on]
    left = df.select("*", *[norm(c).alias(p) for c, p in zip(on, probe)])
    right = dim.select(key, *[norm(c).alias(p) for c, p in zip(on, probe)])
    return left.join(right, probe, "left").drop(*probe)
