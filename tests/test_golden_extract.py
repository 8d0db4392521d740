"""A small dirty extract, made up for the test, run through cleaning, staging and reports.

The file carries padded values, thousands commas, a quoted name with a comma and a
double quote, a repeated row id whose copies disagree, a missing-value token, an
invalid date, a row id written ``5.0``, empty cells and a footer line.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermart.plans import extract, quality, star
from ordermart.plans.load import staging_rows
from ordermart.schemas import ORDER_LINE_COLUMNS

HEADER = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment",
          "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category",
          "Product Name", "Sales", "Quantity", "Discount", "Profit"]
ROWS = [
    ["1", "O-1", "1/5/2020", "1/8/2020", "Ground", "C1", "Ash Vale", "Retail", "US", "Oakton", "MA", "01234", "East", "P1", "Office", "Paper", 'Pad, 8" ruled', "1,200.50", "2", "0", "300.125"],
    ["2", "O-1", "1/5/2020", "1/8/2020", " Ground ", "C1", " Ash Vale ", "Retail", "US", "Oakton", "MA", "01234", "East", "P2", "Tech", "Phones", "Handset", "100.005", "1", "0.1", "-10.005"],
    ["2", "O-9", "1/6/2020", "1/9/2020", "Air", "C9", "Dup Row", "Retail", "US", "Oakton", "MA", "01234", "East", "P9", "Tech", "Phones", "Ghost", "999", "1", "0", "1"],
    ["3", "O-2", "2/10/2020", "2/9/2020", "Air", "C2", "Kit Moor", "Trade", "US", "Elmby", "VT", "None", "East", "P2", "Office", "Radios", "Earpiece", "50", "1", "0.2", "5"],
    ["4", "O-3", "2/11/2020", "junk", "Air", "C3", "Kit Moor", "Trade", "US", "Pinefield", "CA", "90001", "West", "P3", "Home", "Chairs", "Stool", "-50", "-1", "0.3", "-20"],
    ["5.0", "O-4", "3/1/2020", "3/1/2020", "", "", "", "", "US", "", "CA", "90002", "West", "", "", "", "", "80", "x", "", "8"],
    ["6", "O-5", "3/2/2020", "3/4/2020", "Ground", "C1", "Ash Vale", "Retail", "US", "Pinefield", "CA", "90001", "West", "P4", "Home", "Chairs", "Stool", "20", "1", "1.5", "2"],
    ["7", "O-6", "3/3/2020", "3/5/2020", "Ground", "C1", "Ash Vale", "Retail", "US", "Oakton", "MA", "01234", "East", "P1", "Office", "Paper", 'Pad, 8" ruled', "10", "1", "-0.1", "1"],
    ["Total", "", "", "", "", "", "", "", "", "", "", "", "", "", "", "", "", "2409.505", "", "", ""],
]
RUN_TS = dt.datetime(2024, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame(
        [tuple(["golden.csv", i + 2] + r) for i, r in enumerate(ROWS)],
        "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS),
    )
    files = spark.createDataFrame([("golden.csv", RUN_TS, HEADER, 8)], "file_name string, received_at timestamp, header array<string>, declared_rows bigint")
    clean = extract.clean_orders(lines, files)
    stg = staging_rows(clean, RUN_TS)
    return lines, files, clean, stg


def test_cleaning_counts(golden):
    lines, files, _, _ = golden
    row = extract.cleaning_summary(lines, files).first().asDict()
    assert row == {"raw_rows": 9, "rows_after_filter": 8, "dropped_non_data": 1, "rows_kept": 7, "dropped_duplicates": 1}


def test_cleaned_values(golden):
    _, _, clean, _ = golden
    rows = {r["row_id"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1]["sales"] == D("1200.50") and rows[1]["profit"] == D("300.13")
    assert rows[2]["sales"] == D("100.01") and rows[2]["profit"] == D("-10.01")
    assert rows[2]["order_id"] == "O-1" and rows[2]["customer_name"] == "Ash Vale" and rows[2]["ship_mode"] == "Ground"
    assert rows[3]["postal_code"] is None and rows[4]["ship_date"] is None
    assert rows[5]["quantity"] is None and rows[5]["discount"] is None and rows[5]["customer_id"] is None
    assert rows[1]["product_name"] == 'Pad, 8" ruled' and rows[1]["postal_code"] == "01234"
    assert rows[1]["order_date"] == dt.date(2020, 1, 5)


def test_dimensions(golden):
    _, _, _, stg = golden
    s = star.build_star(stg, RUN_TS)
    assert s.dim_customer.count() == 3 and s.dim_product.count() == 4 and s.dim_geo.count() == 4 and s.dim_ship_mode.count() == 2
    p2 = s.dim_product.filter("product_id = 'P2'").first()
    assert (p2["category"], p2["sub_category"], p2["product_name"]) == ("Tech", "Radios", "Handset")
    assert sorted(r["sales_key"] for r in s.fact_sales.collect()) == list(range(1, 8))


def test_quality_checks(golden):
    _, _, _, stg = golden
    fact = star.star_fact_lines(stg, RUN_TS)
    card = quality.quality_scorecard(stg, fact).first().asDict()
    assert (card["stg_rows"], card["fact_rows"]) == (7, 7)
    assert (card["stg_duplicate_row_id_count"], card["fact_duplicate_row_id_count"]) == (0, 0)
    assert (card["null_order_id"], card["null_order_date"]) == (0, 0)
    assert [card[f"null_{k}"] for k in ("customer_key", "product_key", "geo_key", "ship_mode_key")] == [1, 1, 1, 1]
    assert (card["negative_sales_rows"], card["negative_quantity_rows"], card["invalid_discount_rows"]) == (1, 1, 2)
    assert card["ship_before_order_rows"] == 1


def test_empty_fact_gives_null_counts_except_ship_dates(golden):
    _, _, _, stg = golden
    empty = star.star_fact_lines(stg.limit(0), RUN_TS)
    assert tuple(quality.dq_required_nulls(empty).first()) == (None, None)
    assert tuple(quality.dq_numeric_ranges(empty).first()) == (None, None, None)
    assert tuple(quality.dq_unresolved_keys(empty).first()) == (None, None, None, None)
    assert tuple(quality.dq_ship_before_order(empty).first()) == (0,)


def test_extract_report_names_rejected_files(spark, golden):
    lines, files, clean, _ = golden
    # A second made-up file whose header names the order id twice.
    bad = spark.createDataFrame([("twice.csv", RUN_TS, HEADER + ["order-id"], 0)], files.schema)
    report = extract.extract_report(lines, files.unionByName(bad), clean)
    assert report.rejected_files == {"twice.csv": {"missing": [], "repeated": ["order_id"]}}
    assert report.counts["rows_kept"] == 7 and report.null_counts == {"order_id": 0, "order_date": 0, "customer_id": 1, "product_id": 1}
    assert any(line.startswith("rejected twice.csv") for line in report.lines())


def test_foreign_key_violations_find_injected_orphans(golden):
    _, _, _, stg = golden
    s = star.build_star(stg, RUN_TS)
    dims = {"customer_key": s.dim_customer, "product_key": s.dim_product, "geo_key": s.dim_geo, "ship_mode_key": s.dim_ship_mode}
    assert quality.foreign_key_violations(s.fact_sales, dims).count() == 0
    # Remove product P1 from its dimension: both P1 lines (rows 1 and 7) become orphans.
    dims["product_key"] = s.dim_product.filter("product_id <> 'P1'")
    p1 = s.dim_product.filter("product_id = 'P1'").first()["product_key"]
    got = sorted(tuple(r) for r in quality.foreign_key_violations(s.fact_sales, dims).collect())
    assert got == [(1, "product_key", p1), (7, "product_key", p1)]


def test_blank_and_null_postal_codes_break_the_build(spark, golden, tmp_path):
    from ordermart.plans import build
    from ordermart.sources.warehouse import ValidationError

    _, _, _, stg = golden
    # Row 8 repeats row 1's place with an empty postal code instead of '01234'; row 3 has NULL.
    extra = stg.filter("row_id = 3").withColumn("row_id", F.lit(8).cast("bigint")).withColumn("postal_code", F.lit(""))
    both = stg.unionByName(extra)
    conflicts = [tuple(r) for r in quality.unique_violations(both).filter("dimension = 'geo'").collect()]
    assert conflicts == [("geo", "US|VT|Elmby||East", 2)]
    with pytest.raises(ValidationError, match="UNIQUE row_id"):
        build.build_star_schema(spark, both, str(tmp_path / "wh"), RUN_TS)
