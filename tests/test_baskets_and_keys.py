"""Large orders in product pairs, and which dimension keys resolve."""

from itertools import combinations

from pyspark.sql import functions as F

from ordermart.plans import baskets, star
from ordermart.schemas import GEO_COLUMNS


def test_pairs_of_a_large_order_are_shared_among_tasks(spark):
    orders = {"large": range(40), "also large": range(20, 60), "small": [1, 2], "single": [7]}
    rows = [(order, f"P{product:02}") for order, products in orders.items() for product in products] * 2 + [("small", None), (None, "P01"), (None, "P02")]
    found = baskets.product_pairs_in_orders(spark.createDataFrame(rows, "order_id string, product_id string"), share=7)
    expected = {(f"P{a:02}", f"P{b:02}", 2) for a, b in [*combinations(range(20, 40), 2), (1, 2)]}
    assert {tuple(row) for row in found.collect()} == expected


def test_key_markers_match_the_lookups_in_the_dimensions(spark, tables_dir):
    stg = star.staging_of(spark, tables_dir)
    # One place known both without a postal code and with a blank one, made up for the test.
    place = [F.lit(value).alias(column) for column, value in zip(GEO_COLUMNS, ("US", "MA", "Oak", None, "East"), strict=True)]
    some = stg.limit(3).select(*[c for c in stg.columns if c not in GEO_COLUMNS], *place).select(stg.columns)
    both = stg.unionAll(some).unionAll(some.withColumn("postal_code", F.lit("")))
    ts = F.lit("2024-01-01").cast("timestamp")
    built = star.fact_lines(both, star.customer_keys(both), star.dim_product(both, ts), star.dim_geo(both, ts), star.dim_ship_mode(both, ts), ts)

    def resolved(fact):
        keys = ["customer_key", "product_key", "geo_key", "ship_mode_key"]
        return sorted(map(tuple, fact.groupBy("row_id", *[F.col(key).isNotNull().alias(key) for key in keys]).count().collect()), key=repr)

    assert resolved(star.key_resolution_lines(both, ts)) == resolved(built)
