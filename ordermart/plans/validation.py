"""Constraint validation of materialised tables before they are published.

All checks of a set of tables run as one Spark job: each check yields its number
of violations and the least offending key as an example, so the driver receives
one small row per check however many rows violate it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.warehouse import ValidationError


def _summary(name: str, violations: DataFrame, key_cols: list[str]) -> DataFrame:
    detail = F.to_json(F.struct(*key_cols)) if key_cols else F.lit(None).cast("string")
    return violations.select(F.lit(name).alias("check"), detail.alias("detail")).groupBy("check").agg(
        F.count(F.lit(1)).alias("violations"), F.min("detail").alias("example")
    )


def not_null_check(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return _summary(f"{name}: NOT NULL {', '.join(cols)}", df.filter(cond), cols)


def unique_check(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Keys with a NULL part never conflict, as with SQL UNIQUE."""
    dup = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return _summary(f"{name}: UNIQUE {', '.join(cols)}", dup, cols)


def foreign_key_check(name: str, df: DataFrame, key: str, dim_name: str, dim: DataFrame) -> DataFrame:
    orphans = df.filter(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
    return _summary(f"{name}: {key} REFERENCES {dim_name}", orphans, [key])


def run_checks(checks: list[DataFrame]) -> list[tuple[str, int, str]]:
    """Evaluate all checks in one job; the failed ones as (check, violations, example)."""
    found = reduce(lambda a, b: a.unionByName(b), checks).collect()
    return [(r["check"], r["violations"], r["example"]) for r in found if r["violations"]]


def raise_on_violations(checks: list[DataFrame]) -> None:
    failed = run_checks(checks)
    if failed:
        lines = "; ".join(f"{c}: {n} violation(s), e.g. {ex}" for c, n, ex in failed)
        raise ValidationError(f"constraint check failed, nothing published: {lines}")
