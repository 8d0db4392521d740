"""Add staging loads to an existing star schema.

Keys once given never change, and the fact's stored lines are not rewritten: the new lines
become one more folder of the fact. Stored lines are only read, in a few columns, where their
row ids lie in the range of the new ones. New dimension members are numbered after the known
ones, by the earliest load that has them and then by natural key, so adding loads one by one
or together gives the same keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.dimensions import greatest_members
from ordermart.operators.keys import assign_dense_keys
from ordermart.plans.build import star_checks
from ordermart.plans.star import STAR_TABLES, Star, default_run_ts, resolve_keys, run_timestamp
from ordermart.plans.validation import raise_on_violations, unique_check
from ordermart.schemas import (
    DIM_CUSTOMER_COLUMNS, DIM_GEO_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_SHIP_MODE_COLUMNS, FACT_COLUMNS, GEO_COLUMNS,
)
from ordermart.sources.warehouse import (
    current_versions, discard_versions, materialize, new_scratch_dir, publish_versions, read_version, read_warehouse_table, remove_dir,
    version_folders, write_version,
)

#: Columns that staging and fact share. A line whose values all agree is already loaded.
_COPIED = ["row_id", "order_id", "order_date", "ship_date", "sales", "quantity", "discount", "profit"]


def _without(rows: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` whose ``columns`` do not occur in ``known``; NULLs are equal to each other."""
    return rows.join(known, reduce(and_, [rows[c].eqNullSafe(known[c]) for c in columns]), "left_anti")


def _numbered_after(known: DataFrame, rows: DataFrame, key: str, order: list[str], scratch: str) -> DataFrame:
    """``rows`` with ``key`` going on where ``known`` ends, in the given order (NULLs first)."""
    last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return assign_dense_keys(rows, key, [F.col(c).asc_nulls_first() for c in order], scratch=scratch).withColumn(key, F.col(key) + last)


def _grown(known: DataFrame, lines: DataFrame, columns: list[str], natural: list[str], run_ts, scratch: str) -> DataFrame:
    """Dimension ``known`` (key, ``natural``, ``created_at``) with the new members of ``lines``."""
    firsts = lines.groupBy(*natural).agg(F.min("loaded_at").alias("first_load"))
    new = _numbered_after(known, _without(firsts, known, natural), columns[0], ["first_load", *natural], scratch)
    return known.select(*columns).unionByName(new.withColumn("created_at", run_timestamp(run_ts)).select(*columns))


def grow_dimensions(known: Star, lines: DataFrame, run_ts, scratch: str) -> dict[str, DataFrame]:
    """The four dimensions after ``lines``; known products may get greater attributes."""
    products = lines.where("product_id is not null")
    keys = _grown(known.dim_product, products, ["product_key", "product_id", "created_at"], ["product_id"], run_ts, scratch)
    described = ["product_id", "category", "sub_category", "product_name"]
    variants = known.dim_product.select(*described).unionByName(products.select(*described))
    return {
        "dim_customer": _grown(
            known.dim_customer, lines.where("customer_id is not null"), DIM_CUSTOMER_COLUMNS, ["customer_id", "customer_name", "segment"], run_ts, scratch
        ),
        "dim_product": greatest_members(variants, "product_id", described[1:]).join(keys, "product_id").select(*DIM_PRODUCT_COLUMNS),
        "dim_geo": _grown(known.dim_geo, lines, DIM_GEO_COLUMNS, GEO_COLUMNS, run_ts, scratch),
        "dim_ship_mode": _grown(known.dim_ship_mode, lines.where("ship_mode is not null"), DIM_SHIP_MODE_COLUMNS, ["ship_mode"], run_ts, scratch),
    }


def append_loads(spark: SparkSession, lines: DataFrame, root: str, run_ts: dt.datetime | None = None) -> None:
    """Add staging ``lines`` to the star schema under ``root``, all or nothing.

    Lines that the fact already holds are passed over, so adding a load again changes
    nothing. A known row id with other values, a customer id with a second name or segment,
    or a place known both without a postal code and with a blank one fails the run with a
    ``ValidationError``. ``run_ts`` stamps new rows and defaults to the newest load added.
    """
    current = current_versions(spark, root)
    known = Star(**{name: read_warehouse_table(spark, root, name) for name in STAR_TABLES})
    scratch, versions = new_scratch_dir(spark, root), {}
    try:
        in_range = known.fact_sales.where(F.col("row_id").between(*lines.agg(F.min("row_id"), F.max("row_id")).first()))
        same_ids = in_range.select(*_COPIED).join(lines.select("row_id"), "row_id", "left_semi")
        new = materialize(_without(lines, same_ids, _COPIED), f"{scratch}/lines")
        if new.isEmpty():
            return
        run_ts = run_ts or default_run_ts(new)
        for name, dimension in grow_dimensions(known, new, run_ts, scratch).items():
            versions[name] = write_version(dimension, root, name)
        dims = {name: read_version(spark, root, version) for name, version in versions.items()}
        keyed = _numbered_after(known.fact_sales, resolve_keys(new, *dims.values()), "sales_key", ["loaded_at", "row_id"], scratch)
        versions["fact_sales"] = write_version(keyed.withColumn("loaded_at", run_timestamp(run_ts)).select(*FACT_COLUMNS), root, "fact_sales")
        added = read_version(spark, root, versions["fact_sales"])
        repeated = in_range.select("row_id").join(added.select("row_id"), "row_id", "left_semi")
        raise_on_violations([
            *star_checks(Star(**dims, fact_sales=added)),
            unique_check("dim_geo with blank postal codes", dims["dim_geo"].na.fill("", ["postal_code"]), GEO_COLUMNS),
            unique_check("fact_sales with earlier loads", repeated.unionAll(added.select("row_id")), ["row_id"]),
        ])
        publish_versions(spark, root, versions | {"fact_sales": [*version_folders(current["fact_sales"]), versions["fact_sales"]]})
    except BaseException:
        discard_versions(spark, root, versions)
        raise
    finally:
        remove_dir(spark, scratch)
