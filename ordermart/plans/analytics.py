"""Sales analytics over staging order lines: trends, customers, orders, products,
rankings, roll-ups, cohorts, RFM scores, approximate sketches and a forecast.

Amount totals are decimal(22,2) sums; ratios are exact and rounded once. Rankings
over all customers use the distributed dense numbering of
:mod:`ordermart.operators.keys` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.money import discount_bucket, discount_bucket_rank, exact_ratio, money_sum
from ordermart.operators.keys import assign_dense_keys
from ordermart.schemas import MONEY_SUM_TYPE
from ordermart.sources.tables import read_staged_lines


def _month() -> Column:
    return F.trunc("order_date", "month").alias("month")


def _totals(lines: bool = True) -> list[Column]:
    out = [money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit")]
    return ([F.count(F.lit(1)).alias("line_items")] if lines else []) + out


def monthly_region_sales(stg: DataFrame) -> DataFrame:
    """Lines, sales and profit per (month, region) over lines with a region."""
    return stg.filter(F.col("region").isNotNull()).groupBy(_month(), "region").agg(*_totals())


def yearly_growth_by_category(stg: DataFrame) -> DataFrame:
    """Yearly sales per category and growth against the category's previous year."""
    yearly = stg.filter(F.col("category").isNotNull()).groupBy(
        F.year("order_date").alias("year"), "category"
    ).agg(money_sum("sales").alias("total_sales"))
    # One row per (category, year): a window per category holds one row per year.
    w = Window.partitionBy("category").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_sales").over(w))
    with_prev = yearly.withColumn("prev_sales", prev.cast(MONEY_SUM_TYPE))
    growth = exact_ratio(F.col("total_sales") - F.col("prev_sales"), F.col("prev_sales"))
    return with_prev.select(F.col("year").cast("int"), "category", "total_sales", "prev_sales", growth.alias("growth"))


def open_lines_by_day(stg: DataFrame) -> DataFrame:
    """Per calendar day: lines ordered, lines shipped, and lines (with their sales) still open
    at its end. Lines without a ship date, or shipped before their order date, are left out.

    Lines are summed per day before the running totals, so these see one row per day.
    """
    lines = stg.where("ship_date >= order_date")
    came = lines.groupBy(F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("ordered"), F.sum("sales").alias("sales_in"))
    went = lines.groupBy(F.col("ship_date").alias("day")).agg(F.count(F.lit(1)).alias("shipped"), F.sum("sales").alias("sales_out"))
    span = lines.agg(F.min("order_date").alias("first"), F.max("ship_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    flow = days.join(came, "day", "left").join(went, "day", "left").na.fill(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return flow.select(
        "day",
        F.col("ordered").alias("ordered_lines"),
        F.col("shipped").alias("shipped_lines"),
        F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("open_lines"),
        F.sum(F.col("sales_in") - F.col("sales_out")).over(so_far).cast(MONEY_SUM_TYPE).alias("open_sales"),
    )


def customer_lifetime_summary(stg: DataFrame) -> DataFrame:
    """Per customer: orders, lines, first and last order dates, lifetime sales and profit.

    Lines are first reduced per (customer, order) with map-side partial aggregation,
    so a customer holding a large share of the lines reaches the final step as one
    row per order.
    """
    per_order = stg.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.sum("sales").alias("s"), F.sum("profit").alias("p"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("n").cast("bigint").alias("lines"),
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
        F.sum("s").cast(MONEY_SUM_TYPE).alias("total_sales"),
        F.sum("p").cast(MONEY_SUM_TYPE).alias("total_profit"),
    )


def order_totals(stg: DataFrame) -> DataFrame:
    """One row per order: lines, order date, customer, amounts and days from order to last shipment."""
    agg = stg.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("order_date").alias("order_date"),
        F.min("customer_id").alias("customer_id"),
        *_totals(lines=False),
        F.max("ship_date").alias("_last_ship"),
    )
    return agg.select(
        "order_id", "lines", "order_date", "customer_id", "total_sales", "total_profit",
        F.datediff("_last_ship", "order_date").cast("int").alias("days_to_ship"),
    )


def ship_lag_by_mode(stg: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode: mean, maximum, and lines shipped early."""
    lag = F.datediff("ship_date", "order_date")
    return stg.filter(F.col("ship_mode").isNotNull() & F.col("ship_date").isNotNull()).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(lag).cast("double").alias("avg_lag"),
        F.max(lag).cast("int").alias("max_lag"),
        F.count_if(lag < 0).cast("bigint").alias("negative_lag_lines"),
    )


def loss_making_products(stg: DataFrame) -> DataFrame:
    """Products with negative lifetime profit, worst first, with their mean discount."""
    agg = stg.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        *_totals(), F.sum("discount").alias("_d"), F.count("discount").alias("_dn")
    )
    avg_discount = exact_ratio(F.col("_d"), F.col("_dn"), scale=4, input_places=4).cast("decimal(10,4)")
    out = agg.filter(F.col("total_profit") < 0).select(
        "product_id", F.col("line_items").alias("lines"), "total_sales", "total_profit", avg_discount.alias("avg_discount")
    )
    return out.orderBy("total_profit", "product_id")


def segment_region_matrix(stg: DataFrame) -> DataFrame:
    """Lines, sales and profit for every (segment, region) present, NULL being a value."""
    return stg.groupBy("segment", "region").agg(*_totals())


def top_customers_per_region(stg: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable customers of each region (NULL profit last, ties by id).

    The filter on the row number lets Spark keep only the top ``k`` per region in
    each task before the shuffle (a window group limit).
    """
    per = stg.filter(F.col("customer_id").isNotNull() & F.col("region").isNotNull()).groupBy("region", "customer_id").agg(
        money_sum("profit").alias("total_profit")
    )
    w = Window.partitionBy("region").orderBy(F.col("total_profit").desc_nulls_last(), F.col("customer_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("region", F.col("rank").cast("int"), "customer_id", "total_profit")


def running_monthly_sales(stg: DataFrame) -> DataFrame:
    """Monthly sales and the running total within each year."""
    monthly = stg.groupBy(_month()).agg(money_sum("sales").alias("total_sales"))
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", "total_sales", F.sum("total_sales").over(w).cast("decimal(32,2)").alias("ytd_sales"))


def category_rollup(stg: DataFrame) -> DataFrame:
    """Sales and profit by (category, sub_category) with category subtotals and a grand total."""
    rolled = stg.rollup("category", "sub_category").agg(*_totals(), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "sub_category", "line_items", "total_sales", "total_profit")


def discount_bucket_by_category(stg: DataFrame) -> DataFrame:
    """Discount buckets split by category: lines, sales, profit and exact margin."""
    out = stg.groupBy("category", discount_bucket_rank(F.col("discount")).alias("_b")).agg(*_totals())
    return out.select(
        "category", discount_bucket(F.col("_b")).alias("discount_bucket"), "line_items", "total_sales", "total_profit",
        exact_ratio(F.col("total_profit"), F.col("total_sales")).alias("profit_margin"),
    )


def cohort_retention(stg: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month.

    Work is on distinct (customer, month) pairs: a customer has at most one row per
    calendar month, so the per-customer window that finds the cohort stays small even
    for a customer with a very large number of lines.
    """
    active = stg.filter(F.col("customer_id").isNotNull()).select("customer_id", _month()).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("cohort_month", cohort)
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = with_cohort.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def _quintile(position: Column, n: int) -> Column:
    """Group 1..5 of 1-based ``position`` among ``n`` rows: sizes differ by at most one,
    larger groups first (the rule of SQL ``NTILE(5)``)."""
    q, r = divmod(n, 5)
    big = r * (q + 1)
    p = position - 1
    in_big = F.floor(p / F.lit(max(q + 1, 1))) + 1
    in_small = F.lit(r) + F.floor((p - big) / F.lit(max(q, 1))) + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")


def rfm_segments(stg: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Each score needs every customer's position in one global ordering; the positions
    come from the distributed dense numbering (range partitioning plus per-partition
    offsets), so no step runs in a single task. The only values brought to the driver
    are two scalars: the newest order date and the number of customers.
    """
    base = stg.filter(F.col("customer_id").isNotNull())
    newest = stg.agg(F.max("order_date")).first()[0]
    per = base.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("d"), F.sum("sales").alias("s")).groupBy(
        "customer_id"
    ).agg(F.max("d").alias("last"), F.count(F.lit(1)).alias("frequency"), F.sum("s").alias("s"))
    per = per.select(
        "customer_id",
        F.datediff(F.lit(newest), F.col("last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("monetary"),
    )
    n = per.count()
    r = assign_dense_keys(per, "_r", [F.col("recency_days").desc(), F.col("customer_id")])
    f = assign_dense_keys(r, "_f", [F.col("frequency"), F.col("customer_id")])
    m = assign_dense_keys(f, "_m", [F.col("monetary"), F.col("customer_id")])
    return m.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _quintile(F.col("_r"), n).alias("r_score"), _quintile(F.col("_f"), n).alias("f_score"), _quintile(F.col("_m"), n).alias("m_score"),
    )


def approx_distinct_customers_by_month(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per month (relative std. error ``rsd``)."""
    return stg.filter(F.col("customer_id").isNotNull()).groupBy(_month()).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")
    )


def approx_sales_quantiles_by_category(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line sales per category (rank error about 1/accuracy)."""
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    out = stg.filter(F.col("category").isNotNull() & F.col("sales").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    )
    return out.select(
        "category", "lines", F.col("_q")[0].cast("decimal(12,2)").alias("p50"), F.col("_q")[1].cast("decimal(12,2)").alias("p90")
    )


def top_products_by_quantity(stg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units ordered, from one aggregation pass.

    Per-product unit sums are combined map-side, so only one partial row per product
    and task is shuffled, and the final top-``n`` is taken without a global sort.
    """
    units = stg.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    top = units.orderBy(F.col("units").desc_nulls_last(), "product_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("units").desc_nulls_last(), "product_id")).alias("rank"), "product_id", "units", "lines")


def monthly_sales_forecast(stg: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of sales per region: linear trend plus month-of-year effect.

    The trend is a least-squares line through each region's monthly totals, fitted
    from five sums per region (no data leaves the cluster); the seasonal effect is the
    mean residual of the same calendar month. Forecasts are floored at zero.
    """
    monthly = stg.filter(F.col("region").isNotNull()).groupBy("region", _month()).agg(F.sum("sales").cast("double").alias("y"))
    t = (F.year("month") * 12 + F.month("month")).alias("t")
    pts = monthly.select("region", "month", t, "y")
    fit = pts.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"), F.max("t").alias("last_t"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    resid = pts.join(fit.select("region", "slope", "intercept"), "region").select(
        "region", (F.col("t") % 12).alias("moy"), (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r")
    )
    season = resid.groupBy("region", "moy").agg(F.avg("r").alias("season"))
    ahead = fit.select("region", "slope", "intercept", "n", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"))
    fc = ahead.join(season, (ahead["region"] == season["region"]) & ((ahead["t"] % 12) == season["moy"]), "left").drop(season["region"])
    value = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("season"), F.lit(0.0)))
    month = F.make_date(F.floor((F.col("t") - 1) / 12).cast("int"), ((F.col("t") - 1) % 12 + 1).cast("int"), F.lit(1))
    return fc.select("region", month.alias("month"), F.round(value, 2).cast(MONEY_SUM_TYPE).alias("forecast_sales"), F.col("n").alias("history_months"))


def returns_by_month(stg: DataFrame) -> DataFrame:
    """Returned lines (negative quantity or negative sales) per month and category.

    ``returned_units`` and ``returned_sales`` are positive amounts taken back;
    ``return_rate`` is returned lines over all lines of the group, exact to 4 places.
    """
    is_return = (F.col("quantity") < 0) | (F.col("sales") < 0)
    out = stg.groupBy(_month(), "category").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_if(is_return).cast("bigint").alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(F.col("sales") < 0, -F.col("sales"))), F.lit(0)).cast(MONEY_SUM_TYPE).alias("returned_sales"),
    )
    rate = exact_ratio(F.col("return_lines"), F.col("line_items"), scale=4, input_places=0)
    return out.select("month", "category", "line_items", "return_lines", "returned_units", "returned_sales", rate.alias("return_rate"))


def discount_margin_trend(stg: DataFrame) -> DataFrame:
    """Monthly lines, sales, profit and exact margin per discount bucket, to see whether
    discounting erodes margin over time."""
    out = stg.groupBy(_month(), discount_bucket_rank(F.col("discount")).alias("_b")).agg(*_totals())
    return out.select(
        "month", discount_bucket(F.col("_b")).alias("discount_bucket"), "line_items", "total_sales", "total_profit",
        exact_ratio(F.col("total_profit"), F.col("total_sales")).alias("profit_margin"),
    )


def customer_churn_by_segment(stg: DataFrame, months: int = 6) -> DataFrame:
    """Per segment: customers, those with no order in the last ``months`` months of the
    data (last order before the newest order date minus ``months`` months), and the
    churn rate, exact to 4 places. A customer counts under its greatest segment."""
    newest = stg.agg(F.max("order_date")).first()[0]
    cutoff = F.add_months(F.lit(newest), -months)
    per_customer = stg.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("segment").alias("segment"), F.max("order_date").alias("last_order")
    )
    out = per_customer.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("last_order") < cutoff).cast("bigint").alias("churned")
    )
    rate = exact_ratio(F.col("churned"), F.col("customers"), scale=4, input_places=0)
    return out.select("segment", "customers", "churned", rate.alias("churn_rate"))


def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_staged_lines(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


monthly_region_sales_job = _job(monthly_region_sales)
yearly_growth_by_category_job = _job(yearly_growth_by_category)
customer_lifetime_summary_job = _job(customer_lifetime_summary)
order_totals_job = _job(order_totals)
ship_lag_by_mode_job = _job(ship_lag_by_mode)
loss_making_products_job = _job(loss_making_products)
segment_region_matrix_job = _job(segment_region_matrix)
top_customers_per_region_job = _job(top_customers_per_region)
running_monthly_sales_job = _job(running_monthly_sales)
category_rollup_job = _job(category_rollup)
discount_bucket_by_category_job = _job(discount_bucket_by_category)
cohort_retention_job = _job(cohort_retention)
rfm_segments_job = _job(rfm_segments)
approx_distinct_customers_by_month_job = _job(approx_distinct_customers_by_month)
approx_sales_quantiles_by_category_job = _job(approx_sales_quantiles_by_category)
top_products_by_quantity_job = _job(top_products_by_quantity)
monthly_sales_forecast_job = _job(monthly_sales_forecast)
returns_by_month_job = _job(returns_by_month)
discount_margin_trend_job = _job(discount_margin_trend)
customer_churn_by_segment_job = _job(customer_churn_by_segment)
open_lines_by_day_job = _job(open_lines_by_day)


# Equivalent DuckDB SQL over ``staged_lines``.

_SUMS = "count(*) AS line_items, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit"
_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"


def _exact_sql(p: str, s: str, places: int = 2) -> str:
    """Exact ratio p/s rounded half away from zero to 4 places."""
    f = 10 ** places
    pc, sc = f"CAST(({p}) * {f} AS HUGEINT)", f"CAST(({s}) * {f} AS HUGEINT)"
    q = f"sign({pc}) * sign({sc}) * ((2 * abs({pc}) * 10000 + abs({sc})) // nullif(2 * abs({sc}), 0))"
    return f"CAST(CAST({q} AS DOUBLE) / 10000 AS DECIMAL(38,4))"


MONTHLY_REGION_TOTALS_SQL = f"SELECT {_MONTH} AS month, region, {_SUMS} FROM staged_lines WHERE region IS NOT NULL GROUP BY ALL"

YEARLY_CATEGORY_GROWTH_SQL = f"""
WITH y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, category, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
           FROM staged_lines WHERE category IS NOT NULL GROUP BY ALL)
SELECT a.year, a.category, a.total_sales, b.total_sales AS prev_sales,
       {_exact_sql('a.total_sales - b.total_sales', 'b.total_sales')} AS growth
FROM y a LEFT JOIN y b ON a.category = b.category AND b.year = a.year - 1
"""

CUSTOMER_LIFETIME_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, min(order_date) AS first_order,
       max(order_date) AS last_order, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
FROM staged_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS lines, min(order_date) AS order_date, min(customer_id) AS customer_id,
       CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(max(ship_date) - min(order_date) AS INTEGER) AS days_to_ship
FROM staged_lines GROUP BY order_id
"""

SHIP_LAG_SQL = """
SELECT ship_mode, count(*) AS lines, avg(ship_date - order_date) AS avg_lag, CAST(max(ship_date - order_date) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE ship_date < order_date) AS negative_lag_lines
FROM staged_lines WHERE ship_mode IS NOT NULL AND ship_date IS NOT NULL GROUP BY ship_mode
"""

LOSS_MAKING_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS lines, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST({_exact_sql('sum(discount)', 'count(discount)', 4)} AS DECIMAL(10,4)) AS avg_discount
FROM staged_lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(profit) < 0
ORDER BY total_profit, product_id
"""

SEGMENT_REGION_SQL = f"SELECT segment, region, {_SUMS} FROM staged_lines GROUP BY ALL"

TOP3_CUSTOMERS_PER_REGION_SQL = """
SELECT region, CAST(rank AS INTEGER) AS rank, customer_id, total_profit FROM (
  SELECT region, customer_id, total_profit,
         row_number() OVER (PARTITION BY region ORDER BY total_profit DESC NULLS LAST, customer_id) AS rank
  FROM (SELECT region, customer_id, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit FROM staged_lines
        WHERE customer_id IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
) WHERE rank <= 3
"""

RUNNING_MONTHLY_SALES_SQL = f"""
SELECT month, total_sales, CAST(sum(total_sales) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(32,2)) AS ytd_sales
FROM (SELECT {_MONTH} AS month, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales FROM staged_lines GROUP BY ALL)
"""

CATEGORY_ROLLUP_SQL = f"""
SELECT CASE grouping(category, sub_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, sub_category, {_SUMS}
FROM staged_lines GROUP BY ROLLUP (category, sub_category)
"""

DISCOUNT_BUCKETS_BY_CATEGORY_SQL = f"""
SELECT category,
       CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.10 THEN '0–10%' WHEN discount <= 0.20 THEN '10–20%'
            WHEN discount <= 0.30 THEN '20–30%' ELSE '30%+' END AS discount_bucket,
       {_SUMS}, {_exact_sql('sum(profit)', 'sum(sales)')} AS profit_margin
FROM staged_lines GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, {_MONTH} AS month FROM staged_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM a),
g AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_customers
      FROM c GROUP BY ALL)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM g
"""

RFM_SCORES_SQL = """
WITH p AS (
  SELECT customer_id, CAST((SELECT max(order_date) FROM staged_lines) - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS monetary
  FROM staged_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM p
"""

RETURNS_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month, category, count(*) AS line_items,
       count(*) FILTER (WHERE quantity < 0 OR sales < 0) AS return_lines,
       CAST(coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(CASE WHEN sales < 0 THEN -sales END), 0) AS DECIMAL(22,2)) AS returned_sales,
       {_exact_sql('count(*) FILTER (WHERE quantity < 0 OR sales < 0)', 'count(*)', 0)} AS return_rate
FROM staged_lines GROUP BY ALL
"""

DISCOUNT_MARGIN_TREND_SQL = f"""
SELECT {_MONTH} AS month,
       CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.10 THEN '0–10%' WHEN discount <= 0.20 THEN '10–20%'
            WHEN discount <= 0.30 THEN '20–30%' ELSE '30%+' END AS discount_bucket,
       {_SUMS}, {_exact_sql('sum(profit)', 'sum(sales)')} AS profit_margin
FROM staged_lines GROUP BY ALL
"""

CUSTOMER_CHURN_SQL = f"""
WITH c AS (SELECT customer_id, max(segment) AS segment, max(order_date) AS last_order
           FROM staged_lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (SELECT segment, count(*) AS customers,
             count(*) FILTER (WHERE last_order < (SELECT max(order_date) FROM staged_lines) - INTERVAL 6 MONTH) AS churned
      FROM c GROUP BY segment)
SELECT segment, customers, churned, {_exact_sql('churned', 'customers', 0)} AS churn_rate FROM g
"""

OPEN_LINES_BY_DAY_SQL = """
WITH l AS (SELECT order_date, ship_date, sales FROM staged_lines WHERE ship_date >= order_date),
d AS (SELECT CAST(unnest(generate_series(min(order_date), max(ship_date), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, count(*) FILTER (WHERE order_date = day) AS ordered_lines, count(*) FILTER (WHERE ship_date = day) AS shipped_lines,
       count(*) FILTER (WHERE order_date <= day AND ship_date > day) AS open_lines,
       CAST(coalesce(sum(sales) FILTER (WHERE order_date <= day AND ship_date > day), 0) AS DECIMAL(22,2)) AS open_sales
FROM d LEFT JOIN l ON day BETWEEN order_date AND ship_date GROUP BY day
"""
