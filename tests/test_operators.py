"""Generic operators and column functions on small rows built by the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermart.functions.money import discount_bucket, discount_bucket_rank, exact_ratio
from ordermart.functions.parsing import parse_date, parse_plain_decimal, parse_whole_number
from ordermart.functions.text import clean_text, header_name
from ordermart.operators.constraints import foreign_key_violations, not_null_violations, unique_violations
from ordermart.operators.keys import assign_dense_keys
from ordermart.plans.extract import conform_to_staging_types
from ordermart.plans.headers import validate_file_headers


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_keys_follow_order_for_any_partitioning(spark, parts):
    rows = [(f"k{i:05d}" if i % 13 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    keyed = assign_dense_keys(df, "key", [F.col("k").asc_nulls_first(), F.col("v")]).collect()
    by_key = sorted(keyed, key=lambda r: r["key"])
    assert [r["key"] for r in by_key] == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(r["k"], r["v"]) for r in by_key] == expected


def test_exact_ratio_rounds_once(spark):
    df = spark.createDataFrame(
        [(D("12344.96"), D("100000.00")), (D("-0.05"), D("1.00")), (D("1.00"), D("0.00")), (D("2.00"), D("3.00")), (D("-2.00"), D("3.00")), (None, D("1.00"))],
        "p decimal(22,2), s decimal(22,2)",
    )
    got = [r[0] for r in df.select(exact_ratio(F.col("p"), F.col("s"))).collect()]
    assert got == [D("0.1234"), D("-0.0500"), None, D("0.6667"), D("-0.6667"), None]


def test_discount_buckets(spark):
    vals = ["0", "0.05", "0.10", "0.1001", "0.20", "0.30", "0.31", "-0.1", None]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in vals], "d decimal(6,4)")
    got = [r[0] for r in df.select(discount_bucket(discount_bucket_rank(F.col("d")))).collect()]
    assert got == ["0%", "0–10%", "0–10%", "10–20%", "10–20%", "20–30%", "30%+", "0–10%", "30%+"]


def test_text_cleanup_and_parsing(spark):
    # Cell values made up for the test, padded with tab, no-break and ideographic spaces.
    cells = ["\t 7.0 ", "1e3", "1,000", "7.5", "　NA ", "", "x", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string").select(clean_text(F.col("c")).alias("t"))
    got = [r[0] for r in df.select(parse_whole_number(F.col("t"), "int")).collect()]
    assert got == [7, 1000, None, None, None, None, None, None]
    money = spark.createDataFrame([("1,200.505",), ("$5",), (".2",), ("20%",), ("-1.005",), ("1e3",)], "c string")
    assert [r[0] for r in money.select(parse_plain_decimal(F.col("c"), 2)).collect()] == [D("1200.51"), None, D("0.20"), None, D("-1.01"), None]
    dates = spark.createDataFrame([("2/30/2020",), ("1/5/2020",), ("2020-01-05",), ("1/5/20",), ("3/6/2021 10:00",)], "c string")
    assert [r[0] for r in dates.select(parse_date(F.col("c"))).collect()] == [None, dt.date(2020, 1, 5), dt.date(2020, 1, 5), None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_instead_of_nulling(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(1, D("12345678901.00"))], "row_id long, sales decimal(38,2)")
        with pytest.raises(Exception, match="does not fit"):
            conform_to_staging_types(df).collect()
        big = spark.createDataFrame([("99999999999999999999999",), ("3000000000",)], "c string")
        with pytest.raises(Exception, match="does not fit"):
            big.select(parse_whole_number(F.col("c"), "int")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_header_names_and_verdicts(spark):
    assert [r[0] for r in spark.createDataFrame([("﻿Row ID",), ("Sub-Category",), ("OrderDate",), ("Sales ($)",), ("__",)], "h string")
            .select(header_name(F.col("h"))).collect()] == ["row_id", "sub_category", "orderdate", "sales", ""]
    base = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment", "Country",
            "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
            "Quantity", "Discount", "Profit"]
    files = spark.createDataFrame(
        [("ok.csv", base + ["Notes"]), ("dup.csv", base + ["order-id"]), ("camel.csv", [h if h != "Order Date" else "OrderDate" for h in base])],
        "file_name string, header array<string>",
    )
    got = {r["file_name"]: (r["missing"], r["repeated"], r["extra"], r["accepted"]) for r in validate_file_headers(files).collect()}
    assert got["ok.csv"] == ([], [], ["notes"], True)
    assert got["dup.csv"] == ([], ["order_id"], [], False)
    assert got["camel.csv"] == (["order_date"], [], ["orderdate"], False)


def test_constraint_violations(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", "x"), (None, "c", "y"), (2, None, "z")], "id long, k string, g string")
    nn = sorted((r["g"], list(r["missing"])) for r in not_null_violations(df, ["id", "k"], ["g"]).collect())
    assert nn == [("y", ["id"]), ("z", ["k"])]
    assert [tuple(r) for r in unique_violations(df, ["id"]).collect()] == [(1, 2)]
    dim = spark.createDataFrame([(1,)], "id long")
    assert sorted(r["g"] for r in foreign_key_violations(df, dim, "id").collect()) == ["z"]


def test_utc_date_ignores_session_time_zone(spark):
    from ordermart.functions.dates import utc_date

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(df, "ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
