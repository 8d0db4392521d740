"""Star schema: four dimensions and the sales fact, built from staging lines.

* ``dim_customer``: distinct (customer_id, customer_name, segment); an id with two
  variants fails the build.
* ``dim_product``: one row per product_id with the greatest category, sub_category
  and product_name, each chosen independently.
* ``dim_geo``: distinct (country, state, city, postal_code, region), NULL parts kept.
* ``dim_ship_mode``: distinct non-NULL ship modes.
* ``fact_sales``: one row per staging line with the four dimension keys; geography
  matches on four non-NULL parts and the postal code with NULL read as ''.

Surrogate keys are dense 1..N in natural-key order (fact: row_id order), so a
rebuild of the same staging gives identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.dimensions import (
    greatest_members, lookup_composite_key, lookup_key, single_variant_members, tuple_members,
    with_surrogate_key,
)
from ordermart.operators.keys import assign_dense_keys
from ordermart.schemas import (
    DIM_CUSTOMER_COLUMNS, DIM_GEO_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_SHIP_MODE_COLUMNS, FACT_COLUMNS,
    GEO_COLUMNS,
)
from ordermart.sources.tables import read_staged_lines


def run_timestamp(run_ts: dt.datetime | Column) -> Column:
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")


def default_run_ts(staging: DataFrame) -> dt.datetime:
    """Newest ``loaded_at`` of the staging lines: a deterministic build time, so that
    rebuilding unchanged staging yields identical tables."""
    return staging.agg(F.max(F.col("loaded_at").cast("timestamp"))).first()[0]


def dim_customer(stg: DataFrame, run_ts, scratch: str | None = None) -> DataFrame:
    members = single_variant_members(stg, "customer_id", ["customer_name", "segment"], "customer id")
    return with_surrogate_key(members, "customer_key", ["customer_id"], run_timestamp(run_ts), DIM_CUSTOMER_COLUMNS, scratch)


def customer_keys(stg: DataFrame) -> DataFrame:
    """``customer_key`` per non-NULL customer_id, numbered as in :func:`dim_customer` but
    without the variant check, so checks of the fact can run on conflicting staging."""
    ids = stg.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return assign_dense_keys(ids, "customer_key", [F.col("customer_id").asc()])


def dim_product(stg: DataFrame, run_ts, scratch: str | None = None) -> DataFrame:
    members = greatest_members(stg, "product_id", ["category", "sub_category", "product_name"])
    return with_surrogate_key(members, "product_key", ["product_id"], run_timestamp(run_ts), DIM_PRODUCT_COLUMNS, scratch)


def dim_geo(stg: DataFrame, run_ts, scratch: str | None = None) -> DataFrame:
    members = tuple_members(stg, GEO_COLUMNS)
    return with_surrogate_key(members, "geo_key", GEO_COLUMNS, run_timestamp(run_ts), DIM_GEO_COLUMNS, scratch)


def dim_ship_mode(stg: DataFrame, run_ts, scratch: str | None = None) -> DataFrame:
    members = stg.filter(F.col("ship_mode").isNotNull()).select("ship_mode").distinct()
    return with_surrogate_key(members, "ship_mode_key", ["ship_mode"], run_timestamp(run_ts), DIM_SHIP_MODE_COLUMNS, scratch)


STAR_TABLES = ["dim_customer", "dim_product", "dim_geo", "dim_ship_mode", "fact_sales"]
BROADCAST_MEMBERS = 200_000  # places or ship modes that every task may hold, at about 200 bytes each


@dataclass
class Star:
    """The five tables of one build. ``customer_natural`` tells the rows of ``dim_customer`` apart."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geo: DataFrame
    dim_ship_mode: DataFrame
    fact_sales: DataFrame
    customer_natural: tuple[str, ...] = ("customer_id",)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def resolve_keys(stg: DataFrame, customers: DataFrame, products: DataFrame, geos: DataFrame, modes: DataFrame) -> DataFrame:
    """Staging lines with the four dimension keys attached (left joins; no match gives NULL).

    Dimensions are far smaller than the lines; adaptive execution broadcasts them when
    their measured size allows and otherwise splits skewed keys (one customer can hold
    a large share of the lines) across tasks.
    """
    return resolve_other_keys(lookup_key(stg, customers, "customer_id", "customer_key"), products, geos, modes)


def resolve_other_keys(stg: DataFrame, products: DataFrame, geos: DataFrame, modes: DataFrame) -> DataFrame:
    """Staging lines with the keys of all dimensions but the customers'."""
    out = lookup_key(stg, products, "product_id", "product_key")
    out = lookup_composite_key(out, geos, GEO_COLUMNS, "geo_key", blank_safe=["postal_code"])
    return lookup_key(out, modes, "ship_mode", "ship_mode_key")


def fact_lines(stg: DataFrame, customers: DataFrame, products: DataFrame, geos: DataFrame, modes: DataFrame, run_ts) -> DataFrame:
    """Fact rows without ``sales_key`` (enough for the quality checks)."""
    return fact_columns(resolve_keys(stg, customers, products, geos, modes), run_ts)


def fact_columns(resolved: DataFrame, run_ts) -> DataFrame:
    return resolved.withColumn("loaded_at", run_timestamp(run_ts)).select(
        *[c for c in FACT_COLUMNS if c != "sales_key"]
    )


def fact_sales(
    stg: DataFrame, customers: DataFrame, products: DataFrame, geos: DataFrame, modes: DataFrame, run_ts, scratch: str | None = None
) -> DataFrame:
    return numbered_fact(fact_lines(stg, customers, products, geos, modes, run_ts), scratch)


def numbered_fact(lines: DataFrame, scratch: str | None = None) -> DataFrame:
    return assign_dense_keys(lines, "sales_key", [F.col("row_id").asc_nulls_first()], scratch=scratch).select(*FACT_COLUMNS)


def broadcast_if_few(dim: DataFrame) -> DataFrame:
    """``dim``, sent to every task in joins if it has few enough members, so that lines stay where they are."""
    return F.broadcast(dim) if dim.limit(BROADCAST_MEMBERS + 1).count() <= BROADCAST_MEMBERS else dim


def fact_of_checked_lines(
    stg: DataFrame, customers: DataFrame, products: DataFrame, geos: DataFrame, modes: DataFrame, run_ts, scratch: str | None = None
) -> DataFrame:
    """The rows of :func:`fact_sales`, for lines whose row ids are known to be set and all different.

    Lines are numbered, and customers and products looked up, from row ids and natural keys alone.
    Whole lines are then shuffled once, to meet their keys.
    """
    keys = assign_dense_keys(stg.select("row_id"), "sales_key", [F.col("row_id").asc()], scratch=scratch)
    for dim, natural, key in ((customers, "customer_id", "customer_key"), (products, "product_id", "product_key")):
        found = stg.select("row_id", natural).join(dim.select(natural, key), natural)
        keys = keys.join(found.select("row_id", key), "row_id", "left")
    placed = lookup_composite_key(stg, broadcast_if_few(geos), GEO_COLUMNS, "geo_key", blank_safe=["postal_code"])
    lines = lookup_key(placed, broadcast_if_few(modes), "ship_mode", "ship_mode_key")
    return lines.join(keys, "row_id").withColumn("loaded_at", run_timestamp(run_ts)).select(*FACT_COLUMNS)


def build_star(stg: DataFrame, run_ts, scratch: str | None = None, checked: bool = False) -> Star:
    """All five tables as DataFrames over ``stg``. Their numbered rows are stored in ``scratch``,
    a folder that the caller removes after writing the tables, or else in checkpoints.

    ``checked`` says that the row ids of ``stg`` were found to be set and all different, which
    lets the fact be built with far less shuffling."""
    dims = [dim(stg, run_ts, scratch) for dim in (dim_customer, dim_product, dim_geo, dim_ship_mode)]
    fact = fact_of_checked_lines if checked else fact_sales
    return Star(*dims, fact(stg, *dims, run_ts, scratch))


def star_fact_lines(stg: DataFrame, run_ts) -> DataFrame:
    """The fact of :func:`build_star` without ``sales_key`` (no range shuffle).

    Customer keys come from :func:`customer_keys`, so the quality checks that read
    this fact never fail, even when a customer id has conflicting variants.
    """
    return fact_lines(stg, customer_keys(stg), dim_product(stg, run_ts), dim_geo(stg, run_ts), dim_ship_mode(stg, run_ts), run_ts)


def with_key_markers(stg: DataFrame) -> DataFrame:
    """Staging lines with each dimension key 1 where it resolves and NULL where it does not.

    The dimensions hold every member of these same lines, so a key resolves exactly when its
    natural values are there. Only places known both without a postal code and with a blank one
    need a look at other lines: the lookup finds two members, and such a line counts twice.
    """
    place = [c for c in GEO_COLUMNS if c != "postal_code"]
    blank = F.coalesce("postal_code", F.lit("")) == ""
    found = {
        "customer_key": F.col("customer_id").isNotNull(),
        "product_key": F.col("product_id").isNotNull(),
        "geo_key": reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in place]),
        "ship_mode_key": F.col("ship_mode").isNotNull(),
    }
    kinds = stg.where(blank & found["geo_key"]).groupBy(*place).agg(F.bool_or(F.col("postal_code").isNull()).alias("_null"), F.bool_or(F.col("postal_code") == "").alias("_blank"))
    twice = kinds.where("_null and _blank").select(*place, F.lit("").alias("_code"), F.lit(2).alias("_members"))
    marked = stg.withColumns({key: F.when(there, F.lit(1).cast("bigint")) for key, there in found.items()} | {"_code": F.coalesce("postal_code", F.lit(""))})
    members = F.explode(F.sequence(F.lit(1), F.coalesce("_members", F.lit(1))))
    return marked.join(twice, [*place, "_code"], "left").withColumn("_member", members).drop("_code", "_members", "_member")


def key_resolution_lines(stg: DataFrame, run_ts) -> DataFrame:
    """Fact-shaped rows for checks that only ask whether each dimension key resolves: a key
    column is 1 where the fact's key is set and NULL where it is NULL."""
    return with_key_markers(stg).withColumn("loaded_at", run_timestamp(run_ts)).select(*[c for c in FACT_COLUMNS if c != "sales_key"])


def staging_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = read_staged_lines(spark, tables_dir)
    return stg.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def dim_customer_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    stg = staging_of(spark, tables_dir)
    return dim_customer(stg, run_ts or default_run_ts(stg))


def dim_product_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    stg = staging_of(spark, tables_dir)
    return dim_product(stg, run_ts or default_run_ts(stg))


def dim_geo_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    stg = staging_of(spark, tables_dir)
    return dim_geo(stg, run_ts or default_run_ts(stg))


def dim_ship_mode_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    stg = staging_of(spark, tables_dir)
    return dim_ship_mode(stg, run_ts or default_run_ts(stg))


# Equivalent DuckDB SQL over ``staged_lines``. The build time is the newest load time.

_RUN_TS = "(SELECT max(loaded_at) FROM staged_lines)"

DIM_CUSTOMER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, customer_name, segment,
       {_RUN_TS} AS created_at
FROM (SELECT DISTINCT customer_id, customer_name, segment FROM staged_lines WHERE customer_id IS NOT NULL)
"""

DIM_PRODUCT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, category, sub_category,
       product_name, {_RUN_TS} AS created_at
FROM (SELECT product_id, max(category) AS category, max(sub_category) AS sub_category, max(product_name) AS product_name
      FROM staged_lines WHERE product_id IS NOT NULL GROUP BY product_id)
"""

DIM_GEO_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
                                        postal_code NULLS FIRST, region NULLS FIRST) AS BIGINT) AS geo_key,
       country, state, city, postal_code, region, {_RUN_TS} AS created_at
FROM (SELECT DISTINCT country, state, city, postal_code, region FROM staged_lines)
"""

DIM_SHIP_MODE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ship_mode) AS BIGINT) AS ship_mode_key, ship_mode, {_RUN_TS} AS created_at
FROM (SELECT DISTINCT ship_mode FROM staged_lines WHERE ship_mode IS NOT NULL)
"""

# Customer keys by customer id alone (no variant check).
CUSTOMER_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id
FROM (SELECT DISTINCT customer_id FROM staged_lines WHERE customer_id IS NOT NULL)
"""

# The fact: one row per staging line with its four dimension keys.
FACT_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.row_id) AS BIGINT) AS sales_key, s.row_id, s.order_id, s.order_date, s.ship_date,
       c.customer_key, p.product_key, g.geo_key, m.ship_mode_key, s.sales, s.quantity, s.discount, s.profit,
       {_RUN_TS} AS loaded_at
FROM staged_lines s
LEFT JOIN ({CUSTOMER_KEYS_SQL}) c ON s.customer_id = c.customer_id
LEFT JOIN ({DIM_PRODUCT_SQL}) p ON s.product_id = p.product_id
LEFT JOIN ({DIM_GEO_SQL}) g ON s.country = g.country AND s.state = g.state AND s.city = g.city AND s.region = g.region
     AND coalesce(s.postal_code, '') = coalesce(g.postal_code, '')
LEFT JOIN ({DIM_SHIP_MODE_SQL}) m ON s.ship_mode = m.ship_mode
"""
