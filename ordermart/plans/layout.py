"""Physical layout of the fact for fast reads, and its copy into a relational database.

``write_fact_by_month`` stores the fact in one folder per order month, rows sorted
within files by order date, order, customer, product and geography, so a month
filter prunes folders and Parquet min/max statistics skip row groups for the
other columns; bloom filters help point lookups by order id and customer key.

``write_fact_for_lookups`` serves lookups of one customer, product or place instead. It cuts
the rows into equal ranges of the first key, each of these into ranges of the second, and so
on, and writes one file per innermost range. Every key value then lies in few files.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.star import build_star, default_run_ts, staging_of
from ordermart.schemas import FACT_COLUMNS
from ordermart.sources.jdbc import read_jdbc, write_jdbc
from ordermart.sources.warehouse import materialize, new_scratch_dir, remove_dir, replace_folder, table_dir, warehouse_root

FACT_SORT = ["order_date", "order_id", "customer_key", "product_key", "geo_key"]
FACT_BY_MONTH_TABLE = "fact_sales_by_month"
LOOKUP_KEYS = ["customer_key", "product_key", "geo_key"]
FACT_FOR_LOOKUPS_TABLE = "fact_sales_for_lookups"


def write_clustered(df: DataFrame, path: str, month_of: str = "order_date", sort_by: list[str] | None = None, bloom: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``order_month`` (first day of ``month_of``), sorted within files.

    Rows are range-partitioned on (month, sort columns) first, so a month holding a
    large share of the rows is split over several tasks instead of one, and each task
    writes files for only a few months.
    """
    keys = ["order_month"] + (FACT_SORT if sort_by is None else sort_by)
    monthly = df.withColumn("order_month", F.trunc(month_of, "month"))
    laid_out = monthly.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = laid_out.write.partitionBy("order_month")
    for col in bloom if bloom is not None else ["order_id", "customer_key"]:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    replace_folder(df.sparkSession, path, writer.parquet)


def write_fact_by_month_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Build the fact from ``staged_lines``, write it by order month, and read the whole table back."""
    stg = staging_of(spark, tables_dir)
    fact = build_star(stg, run_ts or default_run_ts(stg)).fact_sales
    path = table_dir(warehouse_root(spark, warehouse), FACT_BY_MONTH_TABLE)
    write_clustered(fact, path)
    return spark.read.parquet(path).select("order_month", *FACT_COLUMNS)


def split_ways(files: int, keys: int) -> list[int]:
    """Into how many ranges to cut each of several keys, for about ``files`` ranges in all."""
    ways, left = [], float(files)
    for remaining in range(keys, 0, -1):
        ways.append(max(round(left ** (1 / remaining)), 1))
        left /= ways[-1]
    return ways


def with_lookup_cell(df: DataFrame, keys: list[str], ways: list[int], row_id: str) -> DataFrame:
    """Add ``cell``, the number of the nested key ranges that hold the row.

    Ranges hold about equally many rows: rows that share a key value are spread by their
    ``row_id``, so a frequent value takes several ranges. NULL keys lie before all others.
    There are as many range bounds as files, which is what travels to the tasks.
    """
    placed = df.withColumn("cell", F.lit(0))
    for key, parts in zip(keys, ways, strict=True):
        spread = F.pmod(F.xxhash64(row_id, F.lit(key)), F.lit(1 << 20)) / float(1 << 20)
        position = F.coalesce(F.col(key), F.lit(0)) + spread
        bounds = placed.groupBy("cell").agg(F.percentile_approx(position, [part / parts for part in range(1, parts)] or [1.0]).alias("_bounds"))
        below = F.size(F.filter("_bounds", lambda bound: bound < position)) if parts > 1 else F.lit(0)
        placed = placed.join(F.broadcast(bounds), "cell").withColumn("cell", F.col("cell") * parts + below).drop("_bounds")
    return placed


def write_for_lookups(df: DataFrame, path: str, keys: list[str], files: int = 64, row_id: str = "row_id") -> None:
    """Write ``df`` in about ``files`` files of similar size so that a filter on any one of
    ``keys`` needs only part of them, by the key ranges in their Parquet statistics."""
    ways = split_ways(files, len(keys))
    celled = with_lookup_cell(df, keys, ways, row_id)
    laid_out = celled.repartitionById(math.prod(ways), "cell").sortWithinPartitions(*keys).drop("cell")
    replace_folder(df.sparkSession, path, laid_out.write.parquet)


def write_fact_for_lookups_job(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_ts: dt.datetime | None = None, files: int = 64
) -> DataFrame:
    """Build the fact from ``staged_lines``, write it for lookups by customer, product and place,
    and read the whole table back with the ``file`` of every row."""
    stg, root = staging_of(spark, tables_dir), warehouse_root(spark, warehouse)
    path, scratch = table_dir(root, FACT_FOR_LOOKUPS_TABLE), new_scratch_dir(spark, root)
    try:
        fact = materialize(build_star(stg, run_ts or default_run_ts(stg), scratch).fact_sales, f"{scratch}/fact")
        write_for_lookups(fact, path, LOOKUP_KEYS, files)
    finally:
        remove_dir(spark, scratch)
    return spark.read.parquet(path).select(*FACT_COLUMNS, F.col("_metadata.file_name").alias("file"))


def export_fact_jdbc(fact: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Empty ``table`` in the database at ``url``, fill it with the fact, and read it back."""
    write_jdbc(fact.select(*FACT_COLUMNS), url, table, properties)
    return read_jdbc(fact.sparkSession, url, table, properties)


def export_fact_jdbc_job(spark: SparkSession, tables_dir: str, url: str, table: str, user: str | None = None,
                         password: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Copy the fact built from ``staged_lines`` into ``table`` over JDBC (credentials optional)."""
    stg = staging_of(spark, tables_dir)
    fact = build_star(stg, run_ts or default_run_ts(stg)).fact_sales
    props = {k: v for k, v in {"user": user, "password": password}.items() if v is not None}
    return export_fact_jdbc(fact, url, table, props)


def _by_month_sql() -> str:
    from ordermart.plans.star import FACT_SALES_SQL

    return f"SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, * FROM ({FACT_SALES_SQL})"


# Equivalent DuckDB SQL: the fact with its order month, as read back from the layout.
FACT_BY_MONTH_SQL = _by_month_sql()
