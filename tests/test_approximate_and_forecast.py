"""Approximate reports against exact counts, and the forecast against a brute-force fit."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.plans import analytics
from ordermart.sources.tables import read_staged_lines


@pytest.fixture()
def stg(spark, data_root):
    return read_staged_lines(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_customers_within_five_percent(stg):
    approx = {r["month"]: r["customers"] for r in analytics.approx_distinct_customers_by_month(stg).collect()}
    exact = {r["month"]: r["n"] for r in stg.filter("customer_id is not null").groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_tolerance(stg):
    got = {r["category"]: r for r in analytics.approx_sales_quantiles_by_category(stg).collect()}
    for cat, r in got.items():
        values = sorted(x["sales"] for x in stg.filter((F.col("category") == cat) & F.col("sales").isNotNull()).select("sales").collect())
        n = len(values)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_products_by_quantity_is_exact_top(stg):
    got = [(r["product_id"], r["units"]) for r in analytics.top_products_by_quantity(stg, 10).orderBy("rank").collect()]
    exact = (stg.filter("product_id is not null").groupBy("product_id").agg(F.sum("quantity").alias("u"))
             .orderBy(F.col("u").desc_nulls_last(), "product_id").limit(10).collect())
    assert got == [(r["product_id"], r["u"]) for r in exact]


def test_forecast_matches_least_squares_fit(stg):
    fc = analytics.monthly_sales_forecast(stg, horizon=2).collect()
    monthly = stg.filter("region is not null").groupBy("region", F.trunc("order_date", "month").alias("m")).agg(F.sum("sales").alias("y")).collect()
    for region in {r["region"] for r in monthly}:
        pts = sorted((r["m"].year * 12 + r["m"].month, float(r["y"])) for r in monthly if r["region"] == region)
        t = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(t, y, 1)
        resid = y - (intercept + slope * t)
        season = {}
        for ti, ri in zip(t, resid):
            season.setdefault(int(ti) % 12, []).append(ri)
        for r in (x for x in fc if x["region"] == region):
            tt = r["month"].year * 12 + r["month"].month
            want = max(0.0, intercept + slope * tt + float(np.mean(season.get(tt % 12, [0.0]))))
            assert abs(float(r["forecast_sales"]) - want) < 0.02 + 1e-6 * abs(want)
