"""Products that are bought together, for cross-selling.

A pair can only be frequent if both of its products are, so products in too few orders go
before any pair is formed. A large order's products are dealt to several tasks: each takes a
share of them and pairs it with the whole order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.keys import ensure_checkpoint_dir
from ordermart.sources.tables import read_staged_lines

MIN_ORDERS = 2
SHARE_PRODUCTS = 500  # products of one order that a task pairs with the others


def product_pairs_in_orders(lines: DataFrame, min_orders: int = MIN_ORDERS, share: int = SHARE_PRODUCTS) -> DataFrame:
    """``product_a``, ``product_b``, ``orders``: how many orders hold both products, for pairs
    in at least ``min_orders``. Lines without a product or an order don't count, nor do repeated
    lines of a product in its order."""
    ensure_checkpoint_dir(lines.sparkSession)
    bought = lines.where("product_id is not null and order_id is not null").select("order_id", "product_id").distinct().checkpoint()
    frequent = bought.groupBy("product_id").count().where(F.col("count") >= min_orders).select("product_id")
    items = bought.join(frequent, "product_id")
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = items.join(sizes, "order_id").withColumn("ways", F.ceil(F.col("size") / share).cast("int"))
    one = sized.select("order_id", F.pmod(F.xxhash64("product_id"), "ways").cast("int").alias("way"), F.col("product_id").alias("product_a"))
    other = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("ways") - 1)).alias("way"), F.col("product_id").alias("product_b"))
    pairs = one.join(other, ["order_id", "way"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def product_pairs_in_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that at least two orders of ``staged_lines`` share."""
    return product_pairs_in_orders(read_staged_lines(spark, tables_dir))


# The same pairs in DuckDB SQL, by joining every order with itself.
PRODUCT_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM staged_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM b a JOIN b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= {MIN_ORDERS}
"""
