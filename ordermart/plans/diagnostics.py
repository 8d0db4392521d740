"""Diagnostics of the raw extract and of the dimension build.

They explain what the cleaning and the star build do with awkward input: repeated
row ids, footer lines, files whose counts or totals do not reconcile, late lines,
values that do not parse, odd postal codes, lines set aside, and conflicting
customer or product attributes. Every report is an aggregation or join on the
cluster; none collects lines to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import utc_date
from ordermart.functions.money import money_sum
from ordermart.functions.parsing import parse_date, parse_plain_decimal, parse_whole_number
from ordermart.functions.text import MISSING_TOKENS, strip_unicode_space
from ordermart.operators.dedupe import list_repeats, mark_rows
from ordermart.plans.extract import (
    PARSED_EXTRACT_LINES_SQL,
    clean_cells, clean_orders, data_lines, extract_inputs, lines_by_row_id, lines_of_accepted_files,
)
from ordermart.plans.headers import validate_file_headers
from ordermart.plans.star import customer_keys, default_run_ts, dim_product, dim_ship_mode, staging_of, with_key_markers
from ordermart.schemas import GEO_COLUMNS, ORDER_LINE_COLUMNS, MONEY_SUM_TYPE

_DATA_COLUMNS = [c for c in ORDER_LINE_COLUMNS if c != "row_id"]


def duplicate_row_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Row ids on two or more data lines: copies, whether they disagree, the line kept, the files.

    Repeated ids are found from the ids alone; only their lines are cleaned, shuffled and
    compared. Two lines agree when all 20 other cleaned columns are equal, NULL equal to NULL.
    """
    place = ["source_file", "line_no"]
    keyed = lines_by_row_id(lines, files)
    repeated = list_repeats(keyed, "_id", place, later=False)
    # The few lines left are dealt anew, so that cleaning them is apart from searching all lines.
    rows = clean_cells(mark_rows(keyed, repeated, place, "_repeated").where("_repeated").repartition(*place))
    payload = F.struct(*_DATA_COLUMNS)
    agg = rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
        F.min(F.struct("source_file", "line_no")).alias("_kept"),
        F.array_sort(F.collect_set("source_file")).alias("files"),
    )
    return agg.select(
        "row_id",
        F.col("copies").cast("bigint"),
        (~F.equal_null(F.col("_lo"), F.col("_hi"))).alias("conflicting"),
        F.col("_kept.source_file").alias("kept_file"),
        F.col("_kept.line_no").alias("kept_line"),
        "files",
    )


def non_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of accepted files whose row id is not a whole number, with the total they state."""
    cells = clean_cells(lines_of_accepted_files(lines, files))
    return cells.filter(F.col("row_id").isNull()).select(
        "source_file", "line_no", "raw_row_id", F.col("sales").cast(MONEY_SUM_TYPE).alias("stated_sales")
    )


def file_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest file: data lines against the declared count, and line sales against the footer total."""
    cells = clean_cells(lines)
    is_data = F.col("row_id").isNotNull()
    per_file = cells.groupBy("source_file").agg(
        F.count_if(is_data).alias("data_lines"),
        F.sum(F.when(is_data, F.col("sales"))).alias("line_sales"),
        F.sum(F.when(~is_data, F.col("sales"))).alias("footer_sales"),
    )
    out = files.select("file_name", "declared_rows").join(
        per_file, files["file_name"] == per_file["source_file"], "left"
    )
    data_n = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    line_sales = F.col("line_sales").cast(MONEY_SUM_TYPE)
    footer_sales = F.col("footer_sales").cast(MONEY_SUM_TYPE)
    return out.select(
        "file_name",
        data_n.alias("data_lines"),
        F.col("declared_rows").cast("bigint"),
        F.coalesce(data_n == F.col("declared_rows"), F.lit(False)).alias("count_ok"),
        line_sales.alias("line_sales"),
        footer_sales.alias("footer_sales"),
        F.coalesce(line_sales == footer_sales, F.lit(False)).alias("sales_ok"),
    )


def late_arrivals(lines: DataFrame, files: DataFrame, days: int = 60) -> DataFrame:
    """Per file, data lines whose file arrived more than ``days`` days after their order date."""
    data = data_lines(lines, files).filter(F.col("order_date").isNotNull()).select("source_file", "order_date")
    arrived = files.select(F.col("file_name").alias("source_file"), utc_date(files, "received_at").alias("_received"))
    joined = data.join(arrived, "source_file", "left")
    late = F.datediff(F.col("_received"), F.col("order_date")) > days
    return joined.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.min("order_date").alias("oldest_order_date"),
    )


def correction_impact(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per order month: sales and profit as kept (first copy of each row id), and as they would
    be if the last value sent for each row id replaced it."""
    place = F.struct("source_file", "line_no")
    copies = data_lines(lines, files).groupBy("row_id").agg(
        F.min_by(F.struct("order_date", "sales", "profit"), place).alias("kept"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in ("sales", "profit")],
    )
    same = F.col("sales").eqNullSafe(F.col("kept.sales")) & F.col("profit").eqNullSafe(F.col("kept.profit"))
    return copies.groupBy(F.trunc("kept.order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~same).alias("corrected_lines"),
        money_sum("kept.sales").alias("kept_sales"),
        money_sum("sales").alias("corrected_sales"),
        money_sum("kept.profit").alias("kept_profit"),
        money_sum("profit").alias("corrected_profit"),
    )


def late_line_impact(lines: DataFrame, files: DataFrame, days: int = 60) -> DataFrame:
    """Per order month and region, the cleaned lines, sales and profit that arrived late
    (their file was received more than ``days`` days after the order date), next to all
    lines of the group, to size restatements of already reported months."""
    clean = clean_orders(lines, files).filter(F.col("order_date").isNotNull())
    arrived = files.select(F.col("file_name").alias("source_file"), utc_date(files, "received_at").alias("_received"))
    late = F.datediff(F.col("_received"), F.col("order_date")) > days
    joined = clean.join(arrived, "source_file", "left")
    out = joined.groupBy(F.trunc("order_date", "month").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.sum(F.when(late, F.col("sales"))).cast(MONEY_SUM_TYPE).alias("late_sales"),
        F.sum(F.when(late, F.col("profit"))).cast(MONEY_SUM_TYPE).alias("late_profit"),
    )
    return out


def _parsers() -> dict[str, callable]:
    return {
        "order_date": parse_date,
        "ship_date": parse_date,
        "sales": lambda c: parse_plain_decimal(c, 2),
        "quantity": lambda c: parse_whole_number(c, "int"),
        "discount": lambda c: parse_plain_decimal(c, 4),
        "profit": lambda c: parse_plain_decimal(c, 2),
    }


def parse_failures(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per typed column, present values that do not parse: count, distinct texts, least example."""
    accepted = lines_of_accepted_files(lines, files)
    whole = parse_whole_number(strip_unicode_space(F.col("row_id")), "bigint")
    data = accepted.filter(whole.isNotNull() & ~strip_unicode_space(F.col("row_id")).isin(MISSING_TOKENS))
    entries = []
    for name, parse in _parsers().items():
        text = strip_unicode_space(F.col(name))
        failed = text.isNotNull() & ~text.isin(MISSING_TOKENS) & parse(text).isNull()
        entries.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), text.alias("text"))))
    fails = data.select(F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("f")).select("f.*")
    per_text = fails.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("failures"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min("text").alias("example"),
    )


def postal_shape(c: Column) -> Column:
    """Shape of a postal code: each digit becomes 9 and each letter A; other characters stay."""
    return F.regexp_replace(F.regexp_replace(c, "[0-9]", "9"), r"\p{L}", "A")


def postal_code_anomalies(clean: DataFrame) -> DataFrame:
    """Postal codes that are not five digits, grouped by shape, with the least example."""
    shaped = clean.filter(F.col("postal_code").isNotNull()).select("postal_code", postal_shape(F.col("postal_code")).alias("shape"))
    return shaped.filter(F.col("shape") != "99999").groupBy("shape").agg(
        F.count(F.lit(1)).alias("rows"), F.min("postal_code").alias("example")
    )


QUARANTINE_REASONS = ["rejected_file", "non_data", "duplicate", "missing_order_id", "missing_order_date"]


def quarantine_bad_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line that cannot become a staging row, with the first reason that applies.

    Reasons in order: the file's header is rejected (or the file is not in the
    manifest), the row id is not a whole number, an earlier line has the same row id,
    the order id is missing, the order date is missing or invalid.
    """
    verdicts = validate_file_headers(files).select(F.col("file_name").alias("source_file"), "accepted")
    cells = clean_cells(lines).join(verdicts, "source_file", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    firsts = (
        cells.filter(accepted & F.col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
    )
    # Only data lines need the join; the others would all meet on the missing row id.
    data = accepted & F.col("row_id").isNotNull()
    others = cells.filter(~data).withColumn("_first", F.lit(None).cast("struct<source_file:string,line_no:bigint>"))
    marked = cells.filter(data).join(firsts, "row_id").unionByName(others)
    is_first = (F.col("_first.source_file") == F.col("source_file")) & (F.col("_first.line_no") == F.col("line_no"))
    reason = (
        F.when(~accepted, F.lit("rejected_file"))
        .when(F.col("row_id").isNull(), F.lit("non_data"))
        .when(~is_first, F.lit("duplicate"))
        .when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(F.col("order_date").isNull(), F.lit("missing_order_date"))
    )
    return marked.select("source_file", "line_no", "raw_row_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def customer_conflicts(clean: DataFrame) -> DataFrame:
    """Customer ids seen with two or more (name, segment) pairs, NULL counting as a value."""
    pairs = clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "customer_name", "segment").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("customer_name")).alias("names"),
        F.sum("n").alias("rows"),
    )
    return per_id.filter("variants > 1").select(
        "customer_id", F.col("variants").cast("bigint"), "names", F.col("rows").cast("bigint")
    )


def product_attribute_conflicts(stg: DataFrame) -> DataFrame:
    """Product ids whose lines disagree on category, sub-category or name, and what the dimension picks.

    ``found_together`` tells whether some line carries exactly the picked three
    values: that line, if any, is the lexicographically greatest
    (category, sub_category, product_name) triple, so one aggregation decides it.
    """
    agg = stg.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.array_sort(F.collect_set("product_name")).alias("names"),
        F.array_sort(F.collect_set("sub_category")).alias("sub_categories"),
        F.array_sort(F.collect_set("category")).alias("_categories"),
        F.max("category").alias("_cat"),
        F.max("sub_category").alias("chosen_sub_category"),
        F.max("product_name").alias("chosen_name"),
        F.max(F.struct("category", "sub_category", "product_name")).alias("_top"),
    )
    disagree = (F.size("names") > 1) | (F.size("sub_categories") > 1) | (F.size("_categories") > 1)
    together = (
        F.equal_null(F.col("_top.category"), F.col("_cat"))
        & F.equal_null(F.col("_top.sub_category"), F.col("chosen_sub_category"))
        & F.equal_null(F.col("_top.product_name"), F.col("chosen_name"))
    )
    return agg.filter(disagree).select(
        "product_id", "names", "sub_categories", "chosen_name", "chosen_sub_category", together.alias("found_together")
    )


def geo_natural_key() -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in GEO_COLUMNS])


def fact_key_lookup(stg: DataFrame) -> DataFrame:
    """Natural values whose dimension key did not resolve, with the number of staging lines."""
    resolved = with_key_markers(stg)
    parts = [
        ("customer", F.col("customer_id"), "customer_key"),
        ("product", F.col("product_id"), "product_key"),
        ("geo", geo_natural_key(), "geo_key"),
        ("ship_mode", F.col("ship_mode"), "ship_mode_key"),
    ]
    missing = resolved.select(
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(k).isNull(), F.struct(F.lit(d).alias("dimension"), v.alias("natural_key"))) for d, v, k in parts]),
                lambda x: x.isNotNull(),
            )
        ).alias("m")
    ).select("m.*")
    return missing.groupBy("dimension", "natural_key").agg(F.count(F.lit(1)).alias("rows"))


def _dimension_keys(stg: DataFrame, run_ts) -> DataFrame:
    ck = customer_keys(stg).select(F.lit("customer").alias("dimension"), F.col("customer_id").alias("natural_key"), F.col("customer_key").alias("k"))
    pk = dim_product(stg, run_ts).select(F.lit("product").alias("dimension"), F.col("product_id").alias("natural_key"), F.col("product_key").alias("k"))
    sk = dim_ship_mode(stg, run_ts).select(F.lit("ship_mode").alias("dimension"), F.col("ship_mode").alias("natural_key"), F.col("ship_mode_key").alias("k"))
    return ck.unionByName(pk).unionByName(sk)


def surrogate_key_stability(stg: DataFrame, cutoff, run_ts) -> DataFrame:
    """Members whose surrogate key changes between a rebuild on lines loaded before
    ``cutoff`` and a rebuild on all lines; ``old_key`` is NULL for new members."""
    before = stg.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))
    old = _dimension_keys(before, run_ts).withColumnRenamed("k", "old_key")
    new = _dimension_keys(stg, run_ts).withColumnRenamed("k", "new_key")
    both = new.join(old, ["dimension", "natural_key"], "left")
    return both.filter(F.col("old_key").isNull() | (F.col("old_key") != F.col("new_key"))).select(
        "dimension", "natural_key", "old_key", "new_key"
    )


def duplicate_row_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_row_ids(*extract_inputs(spark, tables_dir))


def non_data_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return non_data_lines(*extract_inputs(spark, tables_dir))


def file_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_reconciliation(*extract_inputs(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    return late_arrivals(*extract_inputs(spark, tables_dir), days=days)


def parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_failures(*extract_inputs(spark, tables_dir))


def postal_code_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postal_code_anomalies(clean_orders(*extract_inputs(spark, tables_dir)))


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the set-aside lines with their reason to their own table (by default
    ``quarantined_lines`` under the warehouse folder) and return that table."""
    from ordermart.sources.warehouse import replace_folder, table_dir, warehouse_root

    out = quarantine_bad_lines(*extract_inputs(spark, tables_dir))
    path = output_dir or table_dir(warehouse_root(spark), "quarantined_lines")
    replace_folder(spark, path, out.write.parquet)
    return spark.read.parquet(path)


def correction_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correction_impact(*extract_inputs(spark, tables_dir))


def late_line_impact_job(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    return late_line_impact(*extract_inputs(spark, tables_dir), days=days)


def customer_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_conflicts(clean_orders(*extract_inputs(spark, tables_dir)))


def product_attribute_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_attribute_conflicts(staging_of(spark, tables_dir))


def fact_key_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_key_lookup(staging_of(spark, tables_dir))


def surrogate_key_stability_job(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Compare keys of a rebuild before ``cutoff`` (by default the newest load, so the
    earlier rebuild is everything but the latest load) with a rebuild on all lines."""
    stg = staging_of(spark, tables_dir)
    ts = default_run_ts(stg)
    return surrogate_key_stability(stg, cutoff or ts, ts)


# Equivalent DuckDB SQL over ``order_extract``, ``extract_files`` and ``staged_lines``.


def _sql():
    from ordermart.plans import extract

    return (extract.PARSED_EXTRACT_LINES_SQL, extract.CLEAN_ORDERS_SQL, extract.EXTRACT_CELLS_SQL,
            extract.PARSED_ALL_EXTRACT_LINES_SQL, extract.ACCEPTED_FILES_SQL)


_PARSED, _CLEAN, _CELLS, _ALL_PARSED, _ACCEPTED = _sql()
_OTHER = ", ".join(_DATA_COLUMNS)

REPEATED_ROW_IDS_SQL = f"""
WITH d AS (SELECT * FROM ({_PARSED}) WHERE row_id IS NOT NULL)
SELECT row_id, count(*) AS copies, count(DISTINCT ({_OTHER})) > 1 AS conflicting,
       arg_min(source_file, (source_file, line_no)) AS kept_file, arg_min(line_no, (source_file, line_no)) AS kept_line,
       list(DISTINCT source_file ORDER BY source_file) AS files
FROM d GROUP BY row_id HAVING count(*) > 1
"""

NON_DATA_LINES_SQL = f"""
SELECT source_file, line_no, raw_row_id, CAST(sales AS DECIMAL(22,2)) AS stated_sales FROM ({_PARSED}) WHERE row_id IS NULL
"""


FILE_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT source_file, count(row_id) AS data_lines, sum(CASE WHEN row_id IS NOT NULL THEN sales END) AS line_sales,
         sum(CASE WHEN row_id IS NULL THEN sales END) AS footer_sales
  FROM ({_ALL_PARSED}) GROUP BY source_file
)
SELECT f.file_name, coalesce(p.data_lines, 0) AS data_lines, f.declared_rows,
       coalesce(coalesce(p.data_lines, 0) = f.declared_rows, false) AS count_ok,
       CAST(p.line_sales AS DECIMAL(22,2)) AS line_sales, CAST(p.footer_sales AS DECIMAL(22,2)) AS footer_sales,
       coalesce(CAST(p.line_sales AS DECIMAL(22,2)) = CAST(p.footer_sales AS DECIMAL(22,2)), false) AS sales_ok
FROM extract_files f LEFT JOIN p ON p.source_file = f.file_name
"""

LATE_LINES_SQL = f"""
SELECT d.source_file AS file_name, count(*) AS lines,
       count(*) FILTER (WHERE CAST(f.received_at AS DATE) - d.order_date > 60) AS late_lines, min(d.order_date) AS oldest_order_date
FROM ({_PARSED}) d JOIN extract_files f ON f.file_name = d.source_file
WHERE d.row_id IS NOT NULL AND d.order_date IS NOT NULL GROUP BY d.source_file
"""

POSTAL_SHAPES_SQL = f"""
SELECT shape, count(*) AS rows, min(postal_code) AS example FROM (
  SELECT postal_code, regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '\\pL', 'A', 'g') AS shape
  FROM ({_CLEAN}) WHERE postal_code IS NOT NULL
) WHERE shape <> '99999' GROUP BY shape
"""

CUSTOMER_VARIANTS_SQL = f"""
SELECT customer_id, count(DISTINCT (customer_name, segment)) AS variants,
       list(DISTINCT customer_name ORDER BY customer_name) FILTER (WHERE customer_name IS NOT NULL) AS names, count(*) AS rows
FROM ({_CLEAN}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1
"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = """
WITH g AS (
  SELECT product_id, max(category) AS c, max(sub_category) AS sc, max(product_name) AS pn,
         count(DISTINCT category) AS nc, count(DISTINCT sub_category) AS nsc, count(DISTINCT product_name) AS npn,
         coalesce(list(DISTINCT product_name ORDER BY product_name) FILTER (WHERE product_name IS NOT NULL), []) AS names,
         coalesce(list(DISTINCT sub_category ORDER BY sub_category) FILTER (WHERE sub_category IS NOT NULL), []) AS sub_categories
  FROM staged_lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, names, sub_categories, pn AS chosen_name, sc AS chosen_sub_category,
       EXISTS (SELECT 1 FROM staged_lines s WHERE s.product_id = g.product_id AND s.category IS NOT DISTINCT FROM g.c
               AND s.sub_category IS NOT DISTINCT FROM g.sc AND s.product_name IS NOT DISTINCT FROM g.pn) AS found_together
FROM g WHERE nc > 1 OR nsc > 1 OR npn > 1
"""

# Per typed column, present values of data lines that do not parse.
PARSE_FAILURE_COUNTS_SQL = f"""
WITH t AS (
  SELECT c.order_date AS t_order_date, c.ship_date AS t_ship_date, c.sales AS t_sales, c.quantity AS t_quantity,
         c.discount AS t_discount, c.profit AS t_profit,
         p.row_id, p.order_date, p.ship_date, p.sales, p.quantity, p.discount, p.profit
  FROM ({_CELLS}) c JOIN ({_PARSED}) p USING (source_file, line_no)
), f AS (
  SELECT * FROM (
    SELECT 'order_date' AS column_name, t_order_date AS text, order_date IS NULL AS bad, row_id FROM t UNION ALL
    SELECT 'ship_date', t_ship_date, ship_date IS NULL, row_id FROM t UNION ALL
    SELECT 'sales', t_sales, sales IS NULL, row_id FROM t UNION ALL
    SELECT 'quantity', t_quantity, quantity IS NULL, row_id FROM t UNION ALL
    SELECT 'discount', t_discount, discount IS NULL, row_id FROM t UNION ALL
    SELECT 'profit', t_profit, profit IS NULL, row_id FROM t
  ) WHERE row_id IS NOT NULL AND text IS NOT NULL AND bad
)
SELECT column_name, count(*) AS failures, count(DISTINCT text) AS distinct_values, min(text) AS example FROM f GROUP BY column_name
"""

# Lines set aside, with the first reason that applies.
QUARANTINED_LINES_SQL = f"""
WITH p AS ({_ALL_PARSED}),
acc AS ({_ACCEPTED}),
ranked AS (
  SELECT p.*, p.source_file IN (SELECT file_name FROM acc) AS accepted,
         CASE WHEN p.row_id IS NOT NULL AND p.source_file IN (SELECT file_name FROM acc)
              THEN row_number() OVER (PARTITION BY p.row_id, p.source_file IN (SELECT file_name FROM acc) ORDER BY p.source_file, p.line_no) END AS rn
  FROM p
)
SELECT source_file, line_no, raw_row_id,
       CASE WHEN NOT accepted THEN 'rejected_file' WHEN row_id IS NULL THEN 'non_data' WHEN rn > 1 THEN 'duplicate'
            WHEN order_id IS NULL THEN 'missing_order_id' WHEN order_date IS NULL THEN 'missing_order_date' END AS reason
FROM ranked
WHERE NOT accepted OR row_id IS NULL OR rn > 1 OR order_id IS NULL OR order_date IS NULL
"""


def _star_sql():
    from ordermart.plans.star import CUSTOMER_KEYS_SQL, DIM_GEO_SQL, DIM_PRODUCT_SQL, DIM_SHIP_MODE_SQL

    return CUSTOMER_KEYS_SQL, DIM_PRODUCT_SQL, DIM_GEO_SQL, DIM_SHIP_MODE_SQL


_CK, _DP, _DG, _DS = _star_sql()

# Natural values whose dimension key does not resolve, with their staging line counts.
UNRESOLVED_NATURAL_KEYS_SQL = f"""
WITH r AS (
  SELECT s.*, c.customer_key, p.product_key, g.geo_key, m.ship_mode_key
  FROM staged_lines s
  LEFT JOIN ({_CK}) c ON s.customer_id = c.customer_id
  LEFT JOIN ({_DP}) p ON s.product_id = p.product_id
  LEFT JOIN ({_DG}) g ON s.country = g.country AND s.state = g.state AND s.city = g.city AND s.region = g.region
       AND coalesce(s.postal_code, '') = coalesce(g.postal_code, '')
  LEFT JOIN ({_DS}) m ON s.ship_mode = m.ship_mode
)
SELECT 'customer' AS dimension, customer_id AS natural_key, count(*) AS rows FROM r WHERE customer_key IS NULL GROUP BY 2
UNION ALL SELECT 'product', product_id, count(*) FROM r WHERE product_key IS NULL GROUP BY 2
UNION ALL SELECT 'geo', concat_ws('|', coalesce(country, ''), coalesce(state, ''), coalesce(city, ''), coalesce(postal_code, ''),
       coalesce(region, '')), count(*) FROM r WHERE geo_key IS NULL GROUP BY 2
UNION ALL SELECT 'ship_mode', ship_mode, count(*) FROM r WHERE ship_mode_key IS NULL GROUP BY 2
"""


def _keys_sql(where: str) -> str:
    src = f"(SELECT * FROM staged_lines WHERE {where})"
    return f"""
SELECT 'customer' AS dimension, customer_id AS natural_key, row_number() OVER (ORDER BY customer_id) AS k
FROM (SELECT DISTINCT customer_id FROM {src} WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'product', product_id, row_number() OVER (ORDER BY product_id)
FROM (SELECT DISTINCT product_id FROM {src} WHERE product_id IS NOT NULL)
UNION ALL SELECT 'ship_mode', ship_mode, row_number() OVER (ORDER BY ship_mode)
FROM (SELECT DISTINCT ship_mode FROM {src} WHERE ship_mode IS NOT NULL)
"""


# Keys that change between a rebuild without the newest load and a rebuild on all lines.
KEY_CHANGES_SQL = f"""
SELECT n.dimension, n.natural_key, CAST(o.k AS BIGINT) AS old_key, CAST(n.k AS BIGINT) AS new_key
FROM ({_keys_sql("true")}) n
LEFT JOIN ({_keys_sql("loaded_at < (SELECT max(loaded_at) FROM staged_lines)")}) o USING (dimension, natural_key)
WHERE o.k IS NULL OR o.k <> n.k
"""

LATE_LINE_IMPACT_SQL = f"""
SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS month, c.region, count(*) AS line_items,
       count(*) FILTER (WHERE CAST(f.received_at AS DATE) - c.order_date > 60) AS late_lines,
       CAST(sum(CASE WHEN CAST(f.received_at AS DATE) - c.order_date > 60 THEN c.sales END) AS DECIMAL(22,2)) AS late_sales,
       CAST(sum(CASE WHEN CAST(f.received_at AS DATE) - c.order_date > 60 THEN c.profit END) AS DECIMAL(22,2)) AS late_profit
FROM ({_CLEAN}) c LEFT JOIN extract_files f ON f.file_name = c.source_file
WHERE c.order_date IS NOT NULL GROUP BY ALL
"""

# Monthly totals with the first and with the last value sent for each row id.
CORRECTION_IMPACT_SQL = f"""
WITH c AS (
  SELECT DISTINCT row_id, first_value(order_date) OVER w AS order_date, first_value(sales) OVER w AS ks, first_value(profit) OVER w AS kp,
         last_value(sales IGNORE NULLS) OVER w AS cs, last_value(profit IGNORE NULLS) OVER w AS cp
  FROM ({PARSED_EXTRACT_LINES_SQL}) WHERE row_id IS NOT NULL
  WINDOW w AS (PARTITION BY row_id ORDER BY source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE ks IS DISTINCT FROM cs OR kp IS DISTINCT FROM cp) AS corrected_lines,
       CAST(sum(ks) AS DECIMAL(22,2)) AS kept_sales, CAST(sum(cs) AS DECIMAL(22,2)) AS corrected_sales,
       CAST(sum(kp) AS DECIMAL(22,2)) AS kept_profit, CAST(sum(cp) AS DECIMAL(22,2)) AS corrected_profit
FROM c GROUP BY 1
"""
