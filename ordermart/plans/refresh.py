"""The whole chain: raw extract, clean output, staging, star schema, reports, checks.

All tables and reports are written as new versions and validated; only when every stage
has succeeded are they published, together. A failure leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.build import write_star
from ordermart.plans.extract import CLEAN_COLUMNS, clean_cells, clean_orders, extract_inputs, lines_of_accepted_files
from ordermart.plans.headers import validate_file_headers
from ordermart.plans.kpis import KPI_REPORTS
from ordermart.plans.load import STAGING_TABLE, newest_arrival, write_staging
from ordermart.plans.star import build_star
from ordermart.plans import quality
from ordermart.sources.csv import write_clean_csv
from ordermart.sources.warehouse import (
    discard_versions, materialize, new_scratch_dir, publish_versions, read_version, remove_dir, table_dir, warehouse_root, write_version,
)

CLEAN_OUTPUT = "clean_orders_csv"
#: Columns of the quality scorecard that make up each report.
QUALITY_REPORTS = {
    "dq_row_counts": ["stg_rows", "fact_rows"],
    "dq_duplicate_ids": ["stg_duplicate_row_id_count", "fact_duplicate_row_id_count"],
    "dq_required_nulls": ["null_order_id", "null_order_date"],
    "dq_unresolved_keys": ["null_customer_key", "null_product_key", "null_geo_key", "null_ship_mode_key"],
    "dq_numeric_ranges": ["negative_sales_rows", "negative_quantity_rows", "invalid_discount_rows"],
    "dq_ship_before_order": ["ship_before_order_rows"],
}


def extract_counts(lines: DataFrame, files: DataFrame, kept: int) -> dict[str, int]:
    """Lines of accepted files, rejected files, non-data lines and repeated data lines.

    Only the file name and row id columns are read, and no shuffle is needed: the
    number of kept row ids comes from the stored clean output.
    """
    rejected = validate_file_headers(files).filter(~F.col("accepted")).count()
    cells = clean_cells(lines_of_accepted_files(lines, files))
    row = cells.agg(F.count(F.lit(1)).alias("raw"), F.count("row_id").alias("data")).first()
    return {
        "raw_lines": row["raw"],
        "rejected_files": rejected,
        "non_data_lines": row["raw"] - row["data"],
        "duplicate_lines": row["data"] - kept,
    }


def refresh_warehouse(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, run_ts=None) -> DataFrame:
    """Run every stage into ``root`` and return the one-row run summary."""
    ts = run_ts or newest_arrival(files)
    scratch = new_scratch_dir(spark, root)
    versions: dict[str, str] = {}
    try:
        # Staging holds every clean column, so the clean lines are stored only there.
        versions |= write_staging(spark, clean_orders(lines, files), root, ts)
        stg = read_version(spark, root, versions[STAGING_TABLE])
        counts = extract_counts(lines, files, stg.count())
        tables, star = write_star(spark, build_star(stg, ts, scratch, checked=True), root)
        versions |= tables
        scorecard = materialize(quality.quality_scorecard(stg, star.fact_sales), f"{scratch}/scorecard")
        reports = {name: report(stg) for name, report in KPI_REPORTS.items()}
        reports |= {name: scorecard.select(*columns) for name, columns in QUALITY_REPORTS.items()}
        for name, report in reports.items():
            versions[f"reports/{name}"] = write_version(report, root, f"reports/{name}")
        write_clean_csv(stg.select(*CLEAN_COLUMNS), table_dir(root, CLEAN_OUTPUT))
        publish_versions(spark, root, versions)
    except BaseException:
        discard_versions(spark, root, versions)
        raise
    finally:
        remove_dir(spark, scratch)
    summary = {
        **counts,
        "staged_rows": stg.count(),
        "fact_rows": star.fact_sales.count(),
        "customers": star.dim_customer.count(),
        "products": star.dim_product.count(),
        "geographies": star.dim_geo.count(),
        "ship_modes": star.dim_ship_mode.count(),
    }
    return spark.createDataFrame([tuple(summary.values())], ", ".join(f"{k} bigint" for k in summary))


def refresh_warehouse_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    lines, files = extract_inputs(spark, tables_dir)
    return refresh_warehouse(spark, lines, files, warehouse_root(spark, warehouse), run_ts)
