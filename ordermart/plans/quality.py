"""Data-quality checks of staging and the fact, and constraint violation listings.

The six checks return one row of counts each and never fail. Counting checks use
``sum(when(..., 1).otherwise(0))`` so that an empty fact yields NULL, except the
ship-date check, which counts with ``count_if`` and yields 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.constraints import not_null_violations
from ordermart.plans.star import (
    customer_keys, default_run_ts, dim_geo, dim_product, dim_ship_mode, fact_lines, key_resolution_lines, staging_of,
)
from ordermart.schemas import GEO_COLUMNS


def _flag_sum(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _row_count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _surplus_ids(row_id: Column) -> Column:
    return (F.count(F.lit(1)) - F.count_distinct(row_id)).cast("bigint")


def _tagged(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Staging and fact row ids in one frame, so both are counted in one aggregation."""
    return stg.select(F.lit(True).alias("_stg"), "row_id").unionByName(fact.select(F.lit(False).alias("_stg"), "row_id"))


def dq_row_counts(stg: DataFrame, fact: DataFrame) -> DataFrame:
    return _tagged(stg, fact).agg(
        F.count_if("_stg").cast("bigint").alias("stg_rows"), F.count_if(~F.col("_stg")).cast("bigint").alias("fact_rows")
    )


def dq_duplicate_ids(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows minus distinct non-NULL row ids, in staging and in the fact."""
    t = _tagged(stg, fact)
    return t.agg(
        (F.count_if("_stg") - F.count_distinct(F.when(F.col("_stg"), F.col("row_id")))).cast("bigint").alias("stg_duplicate_row_id_count"),
        (F.count_if(~F.col("_stg")) - F.count_distinct(F.when(~F.col("_stg"), F.col("row_id")))).cast("bigint").alias("fact_duplicate_row_id_count"),
    )


def _required_nulls() -> list[Column]:
    return [_flag_sum(F.col("order_id").isNull()).alias("null_order_id"), _flag_sum(F.col("order_date").isNull()).alias("null_order_date")]


def _unresolved() -> list[Column]:
    return [_flag_sum(F.col(k).isNull()).alias(f"null_{k}") for k in ("customer_key", "product_key", "geo_key", "ship_mode_key")]


def _ranges() -> list[Column]:
    return [
        _flag_sum(F.col("sales") < 0).alias("negative_sales_rows"),
        _flag_sum(F.col("quantity") < 0).alias("negative_quantity_rows"),
        _flag_sum((F.col("discount") < 0) | (F.col("discount") > 1)).alias("invalid_discount_rows"),
    ]


def _ship_before_order() -> Column:
    return F.count_if(F.col("ship_date") < F.col("order_date")).cast("bigint").alias("ship_before_order_rows")


def dq_required_nulls(fact: DataFrame) -> DataFrame:
    return fact.agg(*_required_nulls())


def dq_unresolved_keys(fact: DataFrame) -> DataFrame:
    return fact.agg(*_unresolved())


def dq_numeric_ranges(fact: DataFrame) -> DataFrame:
    return fact.agg(*_ranges())


def dq_ship_before_order(fact: DataFrame) -> DataFrame:
    return fact.agg(_ship_before_order())


def quality_scorecard(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """All six checks as one row, from a single aggregation over staging and fact together."""
    s = F.col("_stg")
    both = stg.select(F.lit(True).alias("_stg"), "row_id", *[F.lit(None).cast(t).alias(c) for c, t in _FACT_CHECK_COLS]).unionByName(
        fact.select(F.lit(False).alias("_stg"), "row_id", *[c for c, _ in _FACT_CHECK_COLS])
    )
    on_fact = ~s

    def fact_flag(cond: Column) -> Column:
        return F.sum(F.when(on_fact, F.when(cond, 1).otherwise(0))).cast("bigint")

    return both.agg(
        F.count_if(s).cast("bigint").alias("stg_rows"),
        F.count_if(on_fact).cast("bigint").alias("fact_rows"),
        (F.count_if(s) - F.count_distinct(F.when(s, F.col("row_id")))).cast("bigint").alias("stg_duplicate_row_id_count"),
        (F.count_if(on_fact) - F.count_distinct(F.when(on_fact, F.col("row_id")))).cast("bigint").alias("fact_duplicate_row_id_count"),
        fact_flag(F.col("order_id").isNull()).alias("null_order_id"),
        fact_flag(F.col("order_date").isNull()).alias("null_order_date"),
        *[fact_flag(F.col(k).isNull()).alias(f"null_{k}") for k in ("customer_key", "product_key", "geo_key", "ship_mode_key")],
        fact_flag(F.col("sales") < 0).alias("negative_sales_rows"),
        fact_flag(F.col("quantity") < 0).alias("negative_quantity_rows"),
        fact_flag((F.col("discount") < 0) | (F.col("discount") > 1)).alias("invalid_discount_rows"),
        F.count_if(on_fact & (F.col("ship_date") < F.col("order_date"))).cast("bigint").alias("ship_before_order_rows"),
    )


_FACT_CHECK_COLS = [
    ("order_id", "string"), ("order_date", "date"), ("ship_date", "date"),
    ("customer_key", "bigint"), ("product_key", "bigint"), ("geo_key", "bigint"), ("ship_mode_key", "bigint"),
    ("sales", "decimal(12,2)"), ("quantity", "int"), ("discount", "decimal(6,4)"),
]


def unique_violations(stg: DataFrame) -> DataFrame:
    """Natural keys that break uniqueness: customer ids with several (name, segment)
    variants, and resolved places whose postal code is both NULL and '' (a staging
    line would match two geography rows)."""
    customers = (
        stg.filter(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "segment").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
        .select(F.lit("customer").alias("dimension"), F.col("customer_id").alias("natural_key"), F.col("variants").cast("bigint"))
    )
    places = stg.select(*GEO_COLUMNS).distinct().dropna(subset=["country", "state", "city", "region"])
    same = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in GEO_COLUMNS]
    geos = (
        places.groupBy(*same).agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
        .select(F.lit("geo").alias("dimension"), F.concat_ws("|", *GEO_COLUMNS).alias("natural_key"), F.col("variants").cast("bigint"))
    )
    return customers.unionByName(geos)


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL dimension key matches no dimension row, one row per key."""
    parts = []
    for key, dim in dims.items():
        orphan = fact.filter(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
        parts.append(orphan.select("row_id", F.lit(key).alias("key_name"), F.col(key).cast("bigint").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stg_and_fact(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """Staging and the fact built from it, as far as the checks read it (key presence,
    ids, dates and measures); the load time does not enter any check."""
    stg = staging_of(spark, tables_dir)
    return stg, key_resolution_lines(stg, run_ts or dt.datetime(1970, 1, 1))


def dq_row_counts_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return dq_row_counts(*_stg_and_fact(spark, tables_dir, run_ts))


def dq_duplicate_ids_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return dq_duplicate_ids(*_stg_and_fact(spark, tables_dir, run_ts))


def dq_required_nulls_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return dq_required_nulls(_stg_and_fact(spark, tables_dir, run_ts)[1])


def dq_unresolved_keys_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return dq_unresolved_keys(_stg_and_fact(spark, tables_dir, run_ts)[1])


def dq_numeric_ranges_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return dq_numeric_ranges(_stg_and_fact(spark, tables_dir, run_ts)[1])


def dq_ship_before_order_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return dq_ship_before_order(_stg_and_fact(spark, tables_dir, run_ts)[1])


def quality_scorecard_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return quality_scorecard(*_stg_and_fact(spark, tables_dir, run_ts))


def unique_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_violations(staging_of(spark, tables_dir))


def foreign_key_violations_job(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Orphan keys of the fact built from ``staged_lines``. Customer keys come from the
    ids alone, so the listing also runs when a customer id has conflicting variants
    (which stops the real build before any key is written)."""
    stg = staging_of(spark, tables_dir)
    ts = run_ts or default_run_ts(stg)
    c, p, g, s = customer_keys(stg), dim_product(stg, ts), dim_geo(stg, ts), dim_ship_mode(stg, ts)
    fact = fact_lines(stg, c, p, g, s, ts)
    return foreign_key_violations(fact, {"customer_key": c, "product_key": p, "geo_key": g, "ship_mode_key": s})


def not_null_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned extract rows missing a required staging column (row_id, order_id, order_date)."""
    from ordermart.plans.extract import clean_orders, extract_inputs

    clean = clean_orders(*extract_inputs(spark, tables_dir))
    return not_null_violations(clean, ["row_id", "order_id", "order_date"], ["row_id", "source_file"])


# Equivalent DuckDB SQL over ``staged_lines`` (the fact is built as in the star schema).


def _fact_sql() -> str:
    from ordermart.plans.star import FACT_SALES_SQL

    return FACT_SALES_SQL


_FACT = _fact_sql()

ROW_COUNTS_SQL = f"SELECT (SELECT count(*) FROM staged_lines) AS stg_rows, (SELECT count(*) FROM ({_FACT})) AS fact_rows"

DUPLICATE_ID_COUNTS_SQL = f"""
SELECT (SELECT count(*) - count(DISTINCT row_id) FROM staged_lines) AS stg_duplicate_row_id_count,
       (SELECT count(*) - count(DISTINCT row_id) FROM ({_FACT})) AS fact_duplicate_row_id_count
"""

REQUIRED_NULL_COUNTS_SQL = f"""
SELECT CAST(sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_id,
       CAST(sum(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_date
FROM ({_FACT})
"""

UNRESOLVED_KEY_COUNTS_SQL = f"""
SELECT {", ".join(f"CAST(sum(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_{k}" for k in ("customer_key", "product_key", "geo_key", "ship_mode_key"))}
FROM ({_FACT})
"""

NUMERIC_RANGE_COUNTS_SQL = f"""
SELECT CAST(sum(CASE WHEN sales < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_sales_rows,
       CAST(sum(CASE WHEN quantity < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_quantity_rows,
       CAST(sum(CASE WHEN discount < 0 OR discount > 1 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_discount_rows
FROM ({_FACT})
"""

SHIP_BEFORE_ORDER_COUNT_SQL = f"SELECT CAST(count_if(ship_date < order_date) AS BIGINT) AS ship_before_order_rows FROM ({_FACT})"

SCORECARD_SQL = f"""
SELECT * FROM ({ROW_COUNTS_SQL}), ({DUPLICATE_ID_COUNTS_SQL}), ({REQUIRED_NULL_COUNTS_SQL}), ({UNRESOLVED_KEY_COUNTS_SQL}),
              ({NUMERIC_RANGE_COUNTS_SQL}), ({SHIP_BEFORE_ORDER_COUNT_SQL})
"""

UNIQUE_KEY_CONFLICTS_SQL = """
SELECT 'customer' AS dimension, customer_id AS natural_key, count(*) AS variants
FROM (SELECT DISTINCT customer_id, customer_name, segment FROM staged_lines WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'geo', concat_ws('|', coalesce(country, ''), coalesce(state, ''), coalesce(city, ''), coalesce(postal_code, ''),
       coalesce(region, '')), count(*)
FROM (SELECT DISTINCT country, state, city, postal_code, region FROM staged_lines
      WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL)
GROUP BY 2 HAVING count(*) > 1
"""


def _clean_sql() -> str:
    from ordermart.plans.extract import CLEAN_ORDERS_SQL

    return CLEAN_ORDERS_SQL


# Cleaned extract rows missing a required staging column.
REQUIRED_COLUMN_GAPS_SQL = f"""
SELECT row_id, source_file,
       list_filter([CASE WHEN row_id IS NULL THEN 'row_id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
                    CASE WHEN order_date IS NULL THEN 'order_date' END], lambda x: x IS NOT NULL) AS missing
FROM ({_clean_sql()}) WHERE row_id IS NULL OR order_id IS NULL OR order_date IS NULL
"""
