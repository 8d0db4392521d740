"""Header normalisation and validation of extract files.

The manifest has one row per file, so these plans are small; they still run as
Spark jobs (explode and group) so that a manifest of millions of files works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import header_name
from ordermart.schemas import ORDER_LINE_COLUMNS
from ordermart.sources.tables import read_extract_files


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per (file_name, position) with the raw field and its snake-case column name."""
    fields = files.select("file_name", F.posexplode("header").alias("pos", "raw_header"))
    return fields.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        header_name(F.col("raw_header")).alias("column_name"),
    )


def validate_file_headers(files: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per file: required names missing, names repeated (or empty), extra names, and the verdict.

    A file is accepted exactly when nothing is missing or repeated.
    """
    req = ORDER_LINE_COLUMNS if required is None else required
    names = normalize_headers(files).groupBy("file_name", "column_name").agg(F.count(F.lit(1)).alias("n"))
    per_file = names.groupBy("file_name").agg(
        F.collect_set("column_name").alias("_names"),
        F.collect_set(F.when((F.col("n") > 1) | (F.col("column_name") == ""), F.col("column_name"))).alias("_rep"),
    )
    required_arr = F.array(*[F.lit(c) for c in req])
    out = files.select("file_name").join(per_file, "file_name", "left").select(
        "file_name",
        F.array_sort(F.array_except(required_arr, F.coalesce("_names", F.array().cast("array<string>")))).alias("missing"),
        F.array_sort(F.coalesce("_rep", F.array().cast("array<string>"))).alias("repeated"),
        F.array_sort(F.array_except(F.coalesce("_names", F.array().cast("array<string>")), required_arr)).alias("extra"),
    )
    return out.withColumn("accepted", (F.size("missing") == 0) & (F.size("repeated") == 0))


def accepted_files(files: DataFrame) -> DataFrame:
    """Names of files whose header passes :func:`validate_file_headers`."""
    return validate_file_headers(files).filter("accepted").select("file_name")


def normalize_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_headers(read_extract_files(spark, tables_dir))


def validate_file_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_file_headers(read_extract_files(spark, tables_dir))


# Equivalent DuckDB SQL over the manifest table ``extract_files``.

# Snake-case column name of each header field.
NORMALIZED_HEADERS_SQL = """
SELECT file_name, CAST(pos AS INTEGER) AS position, raw_header,
       lower(regexp_replace(regexp_replace(raw_header, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS column_name
FROM (SELECT file_name, unnest(header) AS raw_header, unnest(generate_series(1, len(header))) AS pos FROM extract_files)
"""

_REQUIRED_LIST = ", ".join(f"'{c}'" for c in ORDER_LINE_COLUMNS)

# Per file: missing, repeated and extra names, and whether the header is accepted.
HEADER_VERDICTS_SQL = f"""
WITH names AS (
  SELECT file_name, column_name, count(*) AS n FROM ({NORMALIZED_HEADERS_SQL}) GROUP BY ALL
), req AS (SELECT unnest([{_REQUIRED_LIST}]) AS column_name),
per_file AS (
  SELECT f.file_name,
    coalesce((SELECT list(r.column_name ORDER BY r.column_name) FROM req r
              WHERE r.column_name NOT IN (SELECT column_name FROM names n WHERE n.file_name = f.file_name)), []) AS missing,
    coalesce((SELECT list(n.column_name ORDER BY n.column_name) FROM names n
              WHERE n.file_name = f.file_name AND (n.n > 1 OR n.column_name = '')), []) AS repeated,
    coalesce((SELECT list(n.column_name ORDER BY n.column_name) FROM names n
              WHERE n.file_name = f.file_name AND n.column_name NOT IN (SELECT column_name FROM req)), []) AS extra
  FROM extract_files f
)
SELECT file_name, missing, repeated, extra, len(missing) = 0 AND len(repeated) = 0 AS accepted FROM per_file
"""
