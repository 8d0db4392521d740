"""The twelve months up to each month, answered from one small stored summary per month.

A summary holds the number of lines, a theta sketch of the customers and a KLL sketch of the
sales. Summaries of several months add up to one of the whole range, and a new load adds to the
stored ones, so neither needs the earlier lines. With the sizes below, customer counts are off by
about 1 % and the rank of a median by less than 1 % of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.star import staging_of
from ordermart.sources.warehouse import current_versions, new_scratch_dir, read_warehouse_table, replace_table, warehouse_root

SUMMARY_TABLE = "monthly_summaries"
CUSTOMERS_LOG2 = 15  # a month keeps at most 2 ** 15 hashed customers
SALES_K = 800  # and a few thousand sales values


def monthly_summaries(stg: DataFrame) -> DataFrame:
    """One row per month of ``order_date``; ``loaded_until`` is its newest load."""
    return stg.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.theta_sketch_agg("customer_id", CUSTOMERS_LOG2).alias("customers"),
        F.kll_sketch_agg_bigint((F.col("sales") * 100).cast("bigint"), SALES_K).alias("sales"), F.max("loaded_at").alias("loaded_until"),
    )


def combined(summaries: DataFrame, by: str, *more: Column, where: Column | None = None) -> DataFrame:
    """Summaries added up per ``by``; only those that meet ``where``, if given, count."""
    def counted(name: str) -> Column:
        return F.col(name) if where is None else F.when(where, F.col(name))

    return summaries.groupBy(by).agg(
        F.sum(counted("lines")).alias("lines"), F.theta_union_agg(counted("customers"), CUSTOMERS_LOG2).alias("customers"),
        F.kll_merge_agg_bigint(counted("sales"), SALES_K).alias("sales"), *more,
    )


def add_new_loads(stg: DataFrame, root: str) -> DataFrame:
    """Add the loads that came after the stored summaries under ``root``; return all summaries.

    Lines of earlier loads are left out by a filter on ``loaded_at``, so adding a load twice
    changes nothing.
    """
    spark = stg.sparkSession
    if SUMMARY_TABLE in current_versions(spark, root):
        stored = read_warehouse_table(spark, root, SUMMARY_TABLE)
        known = stored.agg(F.max("loaded_until")).first()[0]
        added = monthly_summaries(stg if known is None else stg.where(F.col("loaded_at") > F.lit(known)))
        fresh = combined(stored.unionByName(added), "month", F.max("loaded_until").alias("loaded_until"))
    else:
        fresh = monthly_summaries(stg)
    replace_table(fresh, root, SUMMARY_TABLE)
    return read_warehouse_table(spark, root, SUMMARY_TABLE)


def median_sales(sales: Column) -> Column:
    """The median of a sketch of cents, as an amount; NULL if it holds none."""
    cents = F.when(F.kll_sketch_get_n_bigint(sales) > 0, F.kll_sketch_get_quantile_bigint(sales, F.lit(0.5)))
    return (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)")


def customer_count(customers: Column) -> Column:
    return F.theta_sketch_estimate(customers).cast("bigint")


def summary_of_months(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``lines``, ``customers`` and ``median_sales`` of the months from ``first`` to ``last``."""
    whole = combined(summaries.where(F.col("month").between(first, last)).withColumn("_all", F.lit(1)), "_all")
    return whole.select("lines", customer_count(F.col("customers")).alias("customers"), median_sales(F.col("sales")).alias("median_sales"))


def trailing_year_report(summaries: DataFrame) -> DataFrame:
    """One row per month with lines: the year that ends with it, and how many of its customers
    also ordered in the year before."""
    ages = summaries.select("*", F.posexplode(F.sequence(F.lit(0), F.lit(23))).alias("age", "_n"))
    aged = ages.withColumn("end", F.add_months("month", F.col("age"))).drop("_n")
    earlier = F.theta_union_agg(F.when(F.col("age") >= 12, F.col("customers")), CUSTOMERS_LOG2).alias("earlier")
    here = F.bool_or(F.col("age") == 0).alias("here")
    years = combined(aged, "end", earlier, here, where=F.col("age") < 12).where("here")
    return years.select(
        F.col("end").alias("month"), "lines", customer_count(F.col("customers")).alias("customers"),
        customer_count(F.theta_intersection("customers", "earlier")).alias("returning_customers"), median_sales(F.col("sales")).alias("median_sales"),
    )


def trailing_year_report_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The report over ``staged_lines``. Summaries stored under ``warehouse`` take in new loads only;
    without it, all are made anew in a folder of their own."""
    root = warehouse or new_scratch_dir(spark, warehouse_root(spark))
    return trailing_year_report(add_new_loads(staging_of(spark, tables_dir), root))


# The exact figures, from all lines of every year.
EXACT_TRAILING_YEARS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM staged_lines),
y AS (SELECT month, s.* FROM m JOIN staged_lines s ON s.order_date >= month - INTERVAL 11 MONTH AND s.order_date < month + INTERVAL 1 MONTH),
b AS (SELECT DISTINCT month, customer_id FROM m JOIN staged_lines s ON s.order_date >= month - INTERVAL 23 MONTH AND s.order_date < month - INTERVAL 11 MONTH)
SELECT y.month, count(*) AS lines, count(DISTINCT y.customer_id) AS customers, count(DISTINCT b.customer_id) AS returning_customers,
       list_sort(list(y.sales) FILTER (y.sales IS NOT NULL)) AS sales
FROM y LEFT JOIN b ON b.month = y.month AND b.customer_id = y.customer_id GROUP BY y.month
"""
