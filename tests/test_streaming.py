"""Streaming jobs on small extract files made up for the test, with stops and restarts."""

import datetime as dt
import time

import pytest

from ordermart.plans.extract import clean_orders
from ordermart.schemas import ORDER_LINE_COLUMNS, STAGING_SCHEMA
from ordermart.streaming import file_monitor
from ordermart.sources.warehouse import read_warehouse_table

HEADER = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment", "Country",
          "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
          "Quantity", "Discount", "Profit"]


def line(file, no, row_id, order, sales, **kw):
    vals = {c: None for c in ORDER_LINE_COLUMNS}
    vals.update(row_id=row_id, order_id=order, order_date="1/5/2020", ship_date="1/8/2020", customer_id="C1",
                customer_name="Ash Vale", segment="Retail", sales=sales, quantity="1", discount="0", profit="1", **kw)
    return (file, no) + tuple(vals[c] for c in ORDER_LINE_COLUMNS)


# Three made-up files: b.csv arrives first but a.csv (earlier in file order) repeats row 2
# with other values; bad.csv has a rejected header; each file ends with a footer line.
FILES = {
    "b.csv": [line("b.csv", 2, "2", "O-2", "20"), line("b.csv", 3, "3", "O-3", "30"), line("b.csv", 4, "Total", None, "50")],
    "a.csv": [line("a.csv", 2, "1", "O-1", "10"), line("a.csv", 3, " 2.0 ", "O-2", "22"), line("a.csv", 4, "Total", None, "32")],
    "bad.csv": [line("bad.csv", 2, "9", "O-9", "90")],
}


@pytest.fixture()
def setup(spark, tmp_path):
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS)
    manifest = spark.createDataFrame(
        [("b.csv", dt.datetime(2024, 1, 1), HEADER, 2), ("a.csv", dt.datetime(2024, 1, 2), HEADER, 2),
         ("bad.csv", dt.datetime(2024, 1, 3), HEADER + ["order-id"], 1)],
        "file_name string, received_at timestamp, header array<string>, declared_rows bigint",
    )

    def land(name):
        spark.createDataFrame(FILES[name], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        time.sleep(0.05)

    all_lines = spark.createDataFrame([r for rows in FILES.values() for r in rows], schema)
    return manifest, land, all_lines, tmp_path


def written_ids(spark, out, batch):
    return sorted(r["row_id"] for r in spark.read.parquet(f"{out}/batch_id={batch}").collect())


def test_file_monitor_counts_each_file_once(spark, setup):
    manifest, land, _, tmp = setup
    out, ckpt, landing = str(tmp / "monitor"), str(tmp / "ckpt"), str(tmp / "landing")
    land("b.csv")
    file_monitor.start_file_monitor(spark, landing, out, ckpt).awaitTermination()
    land("a.csv")
    land("bad.csv")
    file_monitor.start_file_monitor(spark, landing, out, ckpt).awaitTermination()
    file_monitor.start_file_monitor(spark, landing, out, ckpt).awaitTermination()
    got = {r["file_name"]: (r["accepted"], r["lines"], r["data_lines"]) for r in file_monitor.file_monitor_view(spark, out, manifest).collect()}
    assert got == {"b.csv": (True, 3, 2), "a.csv": (True, 3, 2), "bad.csv": (False, 1, 1)}
