"""Cleaning of raw extract lines into typed, de-duplicated order lines.

Order of the steps: header check per file, strip white space and missing-value
tokens in every cell, parse ids, dates and amounts, drop non-data lines (row id not
a whole number), then keep the first line per parsed row id by
(source_file, line_no). Repeated row ids are counted first, from the row ids alone; the
chain itself then is one lazy plan that neither shuffles nor sorts lines.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    amount_from_wide, parse_date, strict_cast, whole_from_wide, wide_number, wide_plain_decimal,
)
from ordermart.functions.text import blank_to_null, strip_unicode_space
from ordermart.operators.dedupe import drop_later_repeats
from ordermart.plans.headers import accepted_files
from ordermart.schemas import ORDER_LINE_COLUMNS, STAGING_SCHEMA, TEXT_COLUMNS
from ordermart.sources.tables import read_extract_files, read_extract_lines

_log = logging.getLogger(__name__)

# Amount columns and the decimal places they are rounded to.
AMOUNT_SCALES = {"sales": 2, "profit": 2, "discount": 4}
CLEAN_COLUMNS = ORDER_LINE_COLUMNS + ["source_file"]


def lines_of_accepted_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose file passes the header check (a semi-join against the small manifest)."""
    return lines.join(accepted_files(files), lines["source_file"] == F.col("file_name"), "left_semi")


def clean_cells(lines: DataFrame) -> DataFrame:
    """Cleaned, typed cells of each line; keeps ``source_file``, ``line_no`` and ``raw_row_id``.

    Amounts stay wide (decimal(38, scale)) and rounded; :func:`conform_to_staging_types`
    narrows them and fails on overflow.
    """
    # Strip every cell once, then blank the missing-value tokens, then parse. Each step
    # reads its input several times, and separate projections (which the optimizer
    # keeps apart because the expressions are not cheap) stop that work from repeating.
    stripped = lines.select(
        "source_file", "line_no", F.col("row_id").alias("raw_row_id"),
        *[strip_unicode_space(F.col(c)).alias(c) for c in ORDER_LINE_COLUMNS],
    )
    texts = stripped.select(
        "source_file", "line_no", "raw_row_id", *[blank_to_null(F.col(c)).alias(c) for c in ORDER_LINE_COLUMNS]
    )
    # Numbers are parsed once to exact wide decimals in their own projection; the whole
    # number test, rounding and narrowing then read the stored wide value.
    wide = {"row_id": wide_number, "quantity": wide_number, **{c: wide_plain_decimal for c in AMOUNT_SCALES}}
    widened = texts.select("*", *[fn(F.col(c)).alias(f"_w_{c}") for c, fn in wide.items()])
    cols = [
        F.col("source_file"),
        F.col("line_no"),
        F.col("raw_row_id"),
        whole_from_wide(F.col("_w_row_id"), "bigint").alias("row_id"),
        F.col("order_id"),
        parse_date(F.col("order_date")).alias("order_date"),
        parse_date(F.col("ship_date")).alias("ship_date"),
    ]
    cols += [F.col(c) for c in TEXT_COLUMNS if c != "order_id"]
    cols += [amount_from_wide(F.col(f"_w_{c}"), s).alias(c) for c, s in AMOUNT_SCALES.items()]
    cols.append(whole_from_wide(F.col("_w_quantity"), "int").alias("quantity"))
    return widened.select(*cols)


def conform_to_staging_types(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Bind cleaned lines to the staging types by name; extra columns but ``also`` are dropped.

    Casts are strict ANSI casts: a value too large for its type fails the job instead
    of turning into NULL. Amounts are rounded half away from zero, per row.
    """
    types = {f.name: f.dataType for f in STAGING_SCHEMA.fields}
    out = []
    for c in df.columns:
        if c in types:
            col = F.col(c)
            if c in AMOUNT_SCALES:
                col = F.round(col, AMOUNT_SCALES[c])
            out.append(strict_cast(col, types[c].simpleString(), c).alias(c))
    return df.select(*out, *also)


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned lines of accepted files whose row id is a whole number (repeats kept)."""
    return clean_cells(lines_of_accepted_files(lines, files)).filter(F.col("row_id").isNotNull())


def lines_by_row_id(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines of accepted files with their parsed row id as ``_id``; nothing else is parsed."""
    raw = F.col("row_id")
    # Nearly all ids are plain digits, which a cast reads at a fraction of the cost.
    parsed = whole_from_wide(wide_number(blank_to_null(strip_unicode_space(raw))), "bigint")
    return lines_of_accepted_files(lines, files).withColumn("_id", F.when(raw.rlike("^[0-9]{1,18}$"), raw.try_cast("bigint")).otherwise(parsed))


def first_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned data lines of accepted files, one per row id: the first by (source_file, line_no)."""
    # Only the row id is parsed before repeats go.
    kept = drop_later_repeats(lines_by_row_id(lines, files), "_id", ["source_file", "line_no"])
    return clean_cells(kept).select(*CLEAN_COLUMNS, "line_no")


def clean_orders(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per row id, with staging types: the first line by (source_file, line_no) wins."""
    return conform_to_staging_types(first_data_lines(lines, files))


def cleaning_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Line counts of the cleaning: read, data lines, non-data, kept row ids, repeats dropped.

    One aggregation over the accepted lines; the distinct count of row ids is exact.
    """
    cells = clean_cells(lines_of_accepted_files(lines, files))
    agg = cells.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("row_id").alias("rows_after_filter"),
        F.count_distinct("row_id").alias("rows_kept"),
    )
    return agg.select(
        "raw_rows",
        "rows_after_filter",
        (F.col("raw_rows") - F.col("rows_after_filter")).alias("dropped_non_data"),
        "rows_kept",
        (F.col("rows_after_filter") - F.col("rows_kept")).alias("dropped_duplicates"),
    )


def null_profile(clean: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row: per column, the number of cleaned rows where it is NULL."""
    names = cols or ["order_id", "order_date", "customer_id", "product_id"]
    return clean.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in names])


def extract_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_extract_lines(spark, tables_dir), read_extract_files(spark, tables_dir)


@dataclass
class ExtractReport:
    """What one cleaning run did: rejected files with their header problems, line counts,
    and NULL counts of the key fields in the clean output."""

    rejected_files: dict[str, dict[str, list[str]]]
    counts: dict[str, int]
    null_counts: dict[str, int]

    def lines(self) -> list[str]:
        out = [f"rejected {name}: missing {v['missing']}, repeated {v['repeated']}" for name, v in sorted(self.rejected_files.items())]
        out.append(", ".join(f"{k}={v}" for k, v in self.counts.items()))
        out.append("NULL counts: " + ", ".join(f"{k}={v}" for k, v in self.null_counts.items()))
        return out


def extract_report(lines: DataFrame, files: DataFrame, clean: DataFrame) -> ExtractReport:
    """Small aggregates describing a cleaning run (one row per rejected file, one row of counts)."""
    from ordermart.plans.headers import validate_file_headers

    rejected = {
        r["file_name"]: {"missing": list(r["missing"]), "repeated": list(r["repeated"])}
        for r in validate_file_headers(files).filter(~F.col("accepted")).collect()
    }
    counts = cleaning_summary(lines, files).first().asDict()
    nulls = null_profile(clean).first().asDict()
    return ExtractReport(rejected, counts, nulls)


CLEAN_OUTPUT_TABLE = "clean_orders_csv"


def extract_clean_orders_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, write: bool = True) -> DataFrame:
    """Clean the extract of ``tables_dir``, write it as headered CSV with ISO dates, log the
    run's report (rejected files named, line counts, NULL counts of key fields), and
    return the clean lines read back from the CSV with their types.

    ``output_dir`` defaults to ``clean_orders_csv`` under the warehouse folder; with
    ``write=False`` nothing is written and the lazy clean lines are returned.
    """
    from ordermart.sources.warehouse import table_dir, warehouse_root

    lines, files = extract_inputs(spark, tables_dir)
    if not write:
        return clean_orders(lines, files)
    return write_clean_orders(spark, lines, files, output_dir or table_dir(warehouse_root(spark), CLEAN_OUTPUT_TABLE))


def clean_csv_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Clean a folder of raw CSV files, each with its own header and column order, into one
    headered CSV output, and return the clean lines read back from it.

    The files are parsed once, into scratch storage; cleaning reads the lines several times.
    The headers are stored too: the size of a stored table is known, so the few accepted files
    are sent to every task instead of shuffling all lines to them."""
    from ordermart.sources.csv import read_raw_csv
    from ordermart.sources.warehouse import materialize, new_scratch_dir, remove_dir, warehouse_root

    lines, files = read_raw_csv(spark, folder, ORDER_LINE_COLUMNS)
    scratch = new_scratch_dir(spark, warehouse_root(spark))
    try:
        stored = [materialize(table, f"{scratch}/{name}") for name, table in (("lines", lines), ("files", files))]
        return write_clean_orders(spark, *stored, output_dir)
    finally:
        remove_dir(spark, scratch)


def write_clean_orders(spark: SparkSession, lines: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Clean ``lines``, write them as CSV to ``path``, log the run's report and read them back."""
    from ordermart.sources.csv import write_clean_csv

    clean = clean_orders(lines, files)
    write_clean_csv(clean, path)
    stored = spark.read.csv(path, header=True, schema=clean.schema, escape='"', dateFormat="yyyy-MM-dd", multiLine=True)
    for text in extract_report(lines, files, stored).lines():
        _log.info("%s", text)
    return stored


def cleaning_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_summary(*extract_inputs(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(clean_orders(*extract_inputs(spark, tables_dir)))


def conform_to_staging_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed amounts, quantity and row id of the cleaned extract."""
    return clean_orders(*extract_inputs(spark, tables_dir)).select("row_id", "sales", "quantity", "discount", "profit")


# Equivalent DuckDB SQL over ``order_extract`` and ``extract_files``, stating the
# cleaning rules independently of the Spark plan.

# Unicode White_Space characters, as a character class of RE2.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PLAIN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _whole_sql(c: str, to: str) -> str:
    d = f"TRY_CAST({c} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') AND {d} = floor({d}) THEN CAST({d} AS {to}) END"


def _date_sql(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"
    )


def _amount_sql(c: str, scale: int, to: str) -> str:
    v = f"replace({c}, ',', '')"
    return f"CASE WHEN regexp_full_match({v}, '{_PLAIN}') THEN CAST(round(CAST({v} AS DECIMAL(38,18)), {scale}) AS {to}) END"


_TYPED = {"sales": _amount_sql("sales", 2, "DECIMAL(12,2)"), "profit": _amount_sql("profit", 2, "DECIMAL(12,2)"),
          "discount": _amount_sql("discount", 4, "DECIMAL(6,4)"), "quantity": _whole_sql("quantity", "INTEGER"),
          "row_id": _whole_sql("row_id", "BIGINT"), "order_date": _date_sql("order_date"), "ship_date": _date_sql("ship_date")}

_HEADER_VERDICT_CTES = f"""
hdr AS (
  SELECT file_name, lower(regexp_replace(regexp_replace(h, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS name
  FROM (SELECT file_name, unnest(header) AS h FROM extract_files)
), names AS (SELECT file_name, name, count(*) AS n FROM hdr GROUP BY ALL),
verdict AS (
  SELECT file_name,
         count(*) FILTER (WHERE name IN ({", ".join(f"'{c}'" for c in ORDER_LINE_COLUMNS)})) AS present,
         count(*) FILTER (WHERE n > 1 OR name = '') AS bad
  FROM names GROUP BY file_name
), accepted AS (SELECT file_name FROM verdict WHERE present = {len(ORDER_LINE_COLUMNS)} AND bad = 0)"""

# Names of files whose header carries every required column exactly once.
ACCEPTED_FILES_SQL = f"WITH {_HEADER_VERDICT_CTES}\nSELECT file_name FROM accepted"


def _cells_sql(accepted_only: bool) -> str:
    """Lines (of accepted files only, or of all files) with cells stripped and blanked."""
    where = "WHERE source_file IN (SELECT file_name FROM accepted)" if accepted_only else ""
    return f"""
WITH {_HEADER_VERDICT_CTES},
stripped AS (
  SELECT source_file, line_no, row_id AS raw_row_id,
         {", ".join(f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS {c}" for c in ORDER_LINE_COLUMNS)}
  FROM order_extract {where}
)
SELECT source_file, line_no, raw_row_id,
       {", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in ORDER_LINE_COLUMNS)}
FROM stripped
"""


def _parsed_sql(cells_sql: str) -> str:
    return f"""
SELECT source_file, line_no, raw_row_id,
       {", ".join(f"{_TYPED.get(c, c)} AS {c}" for c in ORDER_LINE_COLUMNS)}
FROM ({cells_sql})
"""


# Lines of accepted files with cleaned text cells (before parsing).
EXTRACT_CELLS_SQL = _cells_sql(accepted_only=True)

# Every line of an accepted file, cells cleaned and typed, repeats kept; row_id NULL on non-data lines.
PARSED_EXTRACT_LINES_SQL = _parsed_sql(EXTRACT_CELLS_SQL)

# The same for the lines of every file, accepted or not.
PARSED_ALL_EXTRACT_LINES_SQL = _parsed_sql(_cells_sql(accepted_only=False))

# One row per row id: the first data line by (source_file, line_no).
CLEAN_ORDERS_SQL = f"""
SELECT {", ".join(CLEAN_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY source_file, line_no) AS rn
  FROM ({PARSED_EXTRACT_LINES_SQL}) WHERE row_id IS NOT NULL
) WHERE rn = 1
"""

CLEANING_SUMMARY_SQL = f"""
SELECT raw_rows, rows_after_filter, raw_rows - rows_after_filter AS dropped_non_data, rows_kept,
       rows_after_filter - rows_kept AS dropped_duplicates
FROM (SELECT count(*) AS raw_rows, count(row_id) AS rows_after_filter, count(DISTINCT row_id) AS rows_kept
      FROM ({PARSED_EXTRACT_LINES_SQL}))
"""

CLEAN_NULL_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
       count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE product_id IS NULL) AS product_id
FROM ({CLEAN_ORDERS_SQL})
"""

CLEAN_AMOUNTS_SQL = f"SELECT row_id, sales, quantity, discount, profit FROM ({CLEAN_ORDERS_SQL})"
