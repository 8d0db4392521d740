"""Star schema with customer history: a customer has one row per version of name and segment.

A customer's name on a day is the last one that any line up to that day gives, and so is the
segment. A version starts when either changes, so a changed segment adds a row to the
dimension where :func:`ordermart.plans.build.build_star_schema` would stop. Each fact line has
the key of the version valid on its order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.keys import assign_dense_keys
from ordermart.plans.build import publish_star
from ordermart.plans.star import (
    Star, default_run_ts, dim_geo, dim_product, dim_ship_mode, fact_columns, numbered_fact, resolve_other_keys, run_timestamp,
)
from ordermart.sources.warehouse import materialize, new_scratch_dir, remove_dir, warehouse_root

ATTRIBUTES = ["customer_name", "segment"]
HISTORY_COLUMNS = ["customer_key", "customer_id", *ATTRIBUTES, "valid_from", "valid_to"]


def customer_days(stg: DataFrame) -> DataFrame:
    """One row per customer and day with an order: name and segment that day, and ``valid_from``,
    the first day of their version.

    Lines are reduced to one row per customer and day before the windows, so a customer with
    very many lines brings them no more rows than there are days.
    """
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("row_id"))).alias(c) for c in ATTRIBUTES]
    days = stg.where("customer_id is not null and order_date is not null").groupBy("customer_id", "order_date").agg(*last)
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    known = days.withColumns({c: F.last(c, ignorenulls=True).over(by_day) for c in ATTRIBUTES})
    state = F.struct(*ATTRIBUTES)
    before = known.withColumn("_before", F.lag(state).over(by_day))
    starts = F.when(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")), F.col("order_date"))
    return before.withColumn("_start", starts).withColumn("valid_from", F.last("_start", ignorenulls=True).over(by_day)).drop("_before", "_start")


def customer_versions(days: DataFrame) -> DataFrame:
    """The versions in ``days``, each valid until the day before the next; the last has no end."""
    first_days = days.where("order_date = valid_from").select("customer_id", *ATTRIBUTES, "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return first_days.withColumn("valid_to", F.date_sub(following, 1))


def build_star_with_history(stg: DataFrame, run_ts, scratch: str) -> Star:
    """The five tables, with ``dim_customer`` numbered by customer_id and ``valid_from``.

    Customer days are stored in ``scratch`` first: lines then find their version by an equality of
    customer and day, and adaptive execution can split the days of a very frequent customer.
    """
    days = materialize(customer_days(stg), f"{scratch}/customer_days")
    order = [F.col("customer_id").asc(), F.col("valid_from").asc()]
    customers = assign_dense_keys(customer_versions(days), "customer_key", order, scratch=scratch).select(*HISTORY_COLUMNS, run_timestamp(run_ts).alias("created_at"))
    keyed_days = days.join(customers.select("customer_id", "valid_from", "customer_key"), ["customer_id", "valid_from"]).select("customer_id", "order_date", "customer_key")
    keyed_days = materialize(keyed_days, f"{scratch}/customer_day_keys")
    others = [dim(stg, run_ts, scratch) for dim in (dim_product, dim_geo, dim_ship_mode)]
    lines = resolve_other_keys(stg.join(keyed_days, ["customer_id", "order_date"], "left"), *others)
    return Star(customers, *others, numbered_fact(fact_columns(lines, run_ts), scratch), customer_natural=("customer_id", "valid_from"))


def publish_star_with_history(spark: SparkSession, stg: DataFrame, warehouse: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Build, validate and publish the star schema of ``stg`` with customer history; return each
    line's row id with its customer version.

    ``warehouse`` defaults to a folder of its own, since jobs that append to a star schema
    expect one row per customer.
    """
    root = warehouse or f"{warehouse_root(spark)}_customer_history"
    scratch = new_scratch_dir(spark, root)
    try:
        star = publish_star(spark, build_star_with_history(stg, run_ts or default_run_ts(stg), scratch), root)
    finally:
        remove_dir(spark, scratch)
    return star.fact_sales.select("row_id", "customer_key").join(star.dim_customer.select(*HISTORY_COLUMNS), "customer_key", "left").select("row_id", *HISTORY_COLUMNS)
