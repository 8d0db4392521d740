"""Column lists and types of the order-line tables and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 data columns of an order line, in load order.
ORDER_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit",
]

TEXT_COLUMNS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name",
]
DATE_COLUMNS = ["order_date", "ship_date"]
GEO_COLUMNS = ["country", "state", "city", "postal_code", "region"]

# Fixed-point types of the amounts: (precision, scale).
SALES_TYPE = T.DecimalType(12, 2)
PROFIT_TYPE = T.DecimalType(12, 2)
DISCOUNT_TYPE = T.DecimalType(6, 4)
MONEY_SUM_TYPE = T.DecimalType(22, 2)
RATIO_TYPE = T.DecimalType(38, 4)

STAGING_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", SALES_TYPE),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", DISCOUNT_TYPE),
    T.StructField("profit", PROFIT_TYPE),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType(), False),
])
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
STAGING_REQUIRED = ["row_id", "order_id", "order_date", "loaded_at"]

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_name", "segment", "created_at"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "category", "sub_category", "product_name", "created_at"]
DIM_GEO_COLUMNS = ["geo_key", "country", "state", "city", "postal_code", "region", "created_at"]
DIM_SHIP_MODE_COLUMNS = ["ship_mode_key", "ship_mode", "created_at"]
FACT_COLUMNS = [
    "sales_key", "row_id", "order_id", "order_date", "ship_date",
    "customer_key", "product_key", "geo_key", "ship_mode_key",
    "sales", "quantity", "discount", "profit", "loaded_at",
]
FACT_REQUIRED = ["sales_key", "row_id", "order_id", "order_date", "loaded_at"]
FACT_FOREIGN_KEYS = {
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "geo_key": "dim_geo",
    "ship_mode_key": "dim_ship_mode",
}
