"""Load of the cleaned extract into the typed staging table, with lineage.

Staging rows are the cleaned lines bound to the staging columns by name, stamped
with the run time and the file each line was read from. The new rows are written
as a new version, validated (required columns present, row id unique), and only
then become the staging table, so a failed load keeps the previous table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.extract import clean_orders, extract_inputs
from ordermart.plans.validation import not_null_check, raise_on_violations, unique_check
from ordermart.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from ordermart.sources.warehouse import (
    discard_versions, publish_versions, read_version, read_warehouse_table, warehouse_root, write_version,
)

STAGING_TABLE = "stg_orders"


def stamp_lineage(df: DataFrame, run_ts, source_file: str | None = None, ts_col: str = "loaded_at") -> DataFrame:
    """Add the load time ``run_ts`` to every row; a NULL ``source_file`` becomes ``source_file``."""
    out = df.withColumn(ts_col, F.lit(run_ts).cast("timestamp"))
    if source_file is not None:
        out = out.withColumn("source_file", F.coalesce(F.col("source_file"), F.lit(source_file)))
    return out


def staging_rows(clean: DataFrame, run_ts) -> DataFrame:
    """Cleaned lines as staging rows: columns bound by name, extra ones dropped, types enforced."""
    stamped = stamp_lineage(clean, run_ts)
    types = {f.name: f.dataType for f in STAGING_SCHEMA.fields}
    return stamped.select(*[F.col(c).cast(types[c]).alias(c) for c in STAGING_COLUMNS])


def staging_checks(stg: DataFrame) -> list[DataFrame]:
    return [
        not_null_check("staging", stg, ["row_id", "order_id", "order_date", "loaded_at"]),
        unique_check("staging", stg, ["row_id"]),
    ]


def newest_arrival(files: DataFrame) -> dt.datetime:
    """Arrival time of the newest extract file: the default load time, so a rerun on
    the same input stamps the same ``loaded_at``."""
    return files.agg(F.max(F.col("received_at").cast("timestamp"))).first()[0]


def write_staging(spark: SparkSession, clean: DataFrame, root: str, run_ts) -> dict[str, str]:
    """Write and validate a new version of the staging table, without publishing it."""
    versions = {STAGING_TABLE: write_version(staging_rows(clean, run_ts), root, STAGING_TABLE)}
    try:
        raise_on_violations(staging_checks(read_version(spark, root, versions[STAGING_TABLE])))
    except BaseException:
        discard_versions(spark, root, versions)
        raise
    return versions


def load_staging(spark: SparkSession, clean: DataFrame, root: str, run_ts) -> int:
    """Validate and publish ``clean`` as the staging table under ``root``; return the row count."""
    publish_versions(spark, root, write_staging(spark, clean, root, run_ts))
    return read_warehouse_table(spark, root, STAGING_TABLE).count()


def load_staging_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean the extract of ``tables_dir`` and replace the staging table; return its rows."""
    lines, files = extract_inputs(spark, tables_dir)
    root = warehouse_root(spark, warehouse)
    load_staging(spark, clean_orders(lines, files), root, run_ts or newest_arrival(files))
    return read_warehouse_table(spark, root, STAGING_TABLE).select(*STAGING_COLUMNS)


def _loaded_sql() -> str:
    from ordermart.plans.extract import CLEAN_ORDERS_SQL

    return f"""
SELECT {", ".join(c for c in STAGING_COLUMNS if c != "loaded_at")}, (SELECT max(received_at) FROM extract_files) AS loaded_at
FROM ({CLEAN_ORDERS_SQL})
"""


# Equivalent DuckDB SQL: the staging table after a load with the default load time.
LOADED_STAGING_SQL = _loaded_sql()
