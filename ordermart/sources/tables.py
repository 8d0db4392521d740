"""Read the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` under the folder. Reads
are lazy; Catalyst pushes column selections and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(table: DataFrame, *by: str) -> DataFrame:
    """``table``, dealt by the columns ``by`` to as many partitions as the session runs tasks at once
    if a plain scan uses less than half of these tasks. Cleaning costs far more than moving the rows;
    where the scan has nearly as many tasks, moving all rows gains nothing."""
    tasks = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(tasks, *by) if table.rdd.getNumPartitions() * 2 <= tasks else table


def read_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extract lines, one row per (source_file, line_no), every cell as text."""
    return spread(read_table(spark, tables_dir, "order_extract"), "source_file", "line_no")


def read_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of extract files: name, arrival time, header fields, declared rows."""
    return read_table(spark, tables_dir, "extract_files")


def read_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging order lines with load lineage."""
    return read_table(spark, tables_dir, "staged_lines")
