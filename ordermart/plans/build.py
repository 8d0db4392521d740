"""Rebuild and publish the star schema from a staging table.

The five tables are written as new versions, every primary, unique,
not-null and foreign key is checked there in one job, and only then are the
published tables replaced. A customer id with two (name, segment) variants stops
the build while the customer dimension is materialised, before any table changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.load import STAGING_TABLE, staging_checks
from ordermart.plans.star import Star, build_star, default_run_ts, staging_of
from ordermart.plans.validation import foreign_key_check, not_null_check, raise_on_violations, unique_check
from ordermart.schemas import FACT_COLUMNS, FACT_FOREIGN_KEYS, FACT_REQUIRED, GEO_COLUMNS, STAGING_COLUMNS
from ordermart.sources.warehouse import (
    discard_versions, new_scratch_dir, publish_versions, read_version, read_warehouse_table, remove_dir, warehouse_root, write_version,
)

_DIM_KEYS = {
    "dim_product": ("product_key", ["product_id"]),
    "dim_geo": ("geo_key", GEO_COLUMNS),
    "dim_ship_mode": ("ship_mode_key", ["ship_mode"]),
}


def star_checks(star: Star) -> list[DataFrame]:
    """Primary, unique, not-null and foreign-key checks of all five tables."""
    tables = star.tables()
    checks = []
    for name, (key, natural) in {"dim_customer": ("customer_key", list(star.customer_natural)), **_DIM_KEYS}.items():
        dim = tables[name]
        checks += [not_null_check(name, dim, [key, "created_at"]), unique_check(name, dim, [key]), unique_check(name, dim, natural)]
    fact = star.fact_sales
    checks += [
        not_null_check("fact_sales", fact, FACT_REQUIRED),
        unique_check("fact_sales", fact, ["sales_key"]),
        unique_check("fact_sales", fact, ["row_id"]),
    ]
    checks += [foreign_key_check("fact_sales", fact, key, dim, tables[dim]) for key, dim in FACT_FOREIGN_KEYS.items()]
    return checks


def write_star(spark: SparkSession, star: Star, root: str) -> tuple[dict[str, str], Star]:
    """Write and validate new versions of the five tables, without publishing them.

    The checks read the stored Parquet tables, each only the columns it needs.
    """
    versions: dict[str, str] = {}
    try:
        for name, df in star.tables().items():
            versions[name] = write_version(df, root, name)
        stored = replace(star, **{name: read_version(spark, root, version) for name, version in versions.items()})
        raise_on_violations(star_checks(stored))
    except BaseException:
        discard_versions(spark, root, versions)
        raise
    return versions, stored


def publish_star(spark: SparkSession, star: Star, root: str) -> Star:
    """Write, validate, then publish the five tables under ``root`` together."""
    versions, stored = write_star(spark, star, root)
    publish_versions(spark, root, versions)
    return stored


def build_star_schema(spark: SparkSession, stg: DataFrame, root: str, run_ts) -> Star:
    scratch = new_scratch_dir(spark, root)
    try:
        return publish_star(spark, build_star(stg, run_ts, scratch), root)
    finally:
        remove_dir(spark, scratch)


def recreate_warehouse(spark: SparkSession, stg: DataFrame, root: str, run_ts=None) -> DataFrame:
    """Replace staging and the star schema under ``root``, whatever columns they have now, with
    tables of the current columns filled from ``stg``; return :func:`column_fill` of all six.

    The new tables are written and validated first and published together, so a failure
    leaves the old ones as they were.
    """
    scratch = new_scratch_dir(spark, root)
    versions = {STAGING_TABLE: write_version(stg.select(*STAGING_COLUMNS), root, STAGING_TABLE)}
    try:
        staged = read_version(spark, root, versions[STAGING_TABLE])
        raise_on_violations(staging_checks(staged))
        versions |= write_star(spark, build_star(staged, run_ts or default_run_ts(staged), scratch, checked=True), root)[0]
        publish_versions(spark, root, versions)
    except BaseException:
        discard_versions(spark, root, versions)
        raise
    finally:
        remove_dir(spark, scratch)
    fills = [column_fill(name, read_warehouse_table(spark, root, name)) for name in versions]
    return reduce(DataFrame.unionAll, fills)


def column_fill(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its place, type and number of rows with a value."""
    filled = table.agg(*[F.count(field.name).alias(field.name) for field in table.schema])
    columns = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.col(field.name).alias("filled"),
        )
        for position, field in enumerate(table.schema, 1)
    ]
    return filled.select(F.inline(F.array(*columns)))


def build_star_schema_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the star schema from ``staged_lines``; return the published fact."""
    stg = staging_of(spark, tables_dir)
    star = build_star_schema(spark, stg, warehouse_root(spark, warehouse), run_ts or default_run_ts(stg))
    return star.fact_sales.select(*FACT_COLUMNS)
