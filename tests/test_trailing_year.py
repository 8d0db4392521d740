"""Stored monthly summaries against the exact figures of every trailing year."""

import datetime as dt
from bisect import bisect_left, bisect_right
from math import ceil

from pyspark.sql import functions as F

from ordermart.plans import trailing_year as ty
from ordermart.plans.star import staging_of


def rank_is_near(value, ordered):
    target, slack = ceil(len(ordered) / 2), 0.02 * len(ordered)
    return bisect_left(ordered, value) + 1 <= target + slack and bisect_right(ordered, value) >= target - slack


def test_years_from_summaries_that_took_in_load_after_load(spark, tables_dir, duck_for):
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/summaries-{tables_dir.rpartition('/')[2]}"
    stg = staging_of(spark, tables_dir)
    newest = stg.agg(F.max("loaded_at")).first()[0]
    ty.add_new_loads(stg.where(F.col("loaded_at") < F.lit(newest)), root)
    ty.add_new_loads(stg, root)
    got = {row["month"]: row for row in ty.trailing_year_report(ty.add_new_loads(stg, root)).collect()}  # the last call finds nothing new
    exact = duck_for(tables_dir).execute(ty.EXACT_TRAILING_YEARS_SQL).fetchall()
    assert set(got) == {row[0] for row in exact}
    customers = {month: count for month, _, count, _, _ in exact}
    for month, lines, count, returning, sales in exact:
        row = got[month]
        assert row["lines"] == lines and abs(row["customers"] - count) <= 0.05 * count
        assert abs(row["returning_customers"] - returning) <= 0.05 * max(count, customers.get(month.replace(year=month.year - 1), 0))
        assert rank_is_near(row["median_sales"], sales)


def test_few_lines_are_exact(spark):
    rows = [(dt.date(2024, 1, 5), "a", "3.00"), (dt.date(2024, 1, 6), "b", "-1.10"), (dt.date(2024, 3, 1), "a", "2.05"), (dt.date(2024, 3, 1), None, "9.00"), (dt.date(2025, 3, 1), "a", None)]
    lines = spark.createDataFrame(rows, "order_date date, customer_id string, sales string").withColumns({"sales": F.col("sales").cast("decimal(12,2)"), "loaded_at": F.current_timestamp()})
    summaries = ty.monthly_summaries(lines)
    got = [(str(row[0]), *row[1:4], None if row[4] is None else str(row[4])) for row in ty.trailing_year_report(summaries).orderBy("month").collect()]
    assert got == [("2024-01-01", 2, 2, 0, "-1.10"), ("2024-03-01", 4, 2, 0, "2.05"), ("2025-03-01", 1, 1, 1, None)]
    assert tuple(ty.summary_of_months(summaries, dt.date(2024, 3, 1), dt.date(2024, 12, 1)).first())[:2] == (2, 1)
