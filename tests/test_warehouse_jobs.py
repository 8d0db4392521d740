"""Writing jobs: reruns are idempotent, failed validation publishes nothing, layouts read back."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermart.plans import build, layout, load, refresh
from ordermart.plans.extract import clean_orders, extract_inputs
from ordermart.plans.star import build_star, default_run_ts, staging_of
from ordermart.sources.warehouse import ValidationError, read_warehouse_table

RUN_TS = dt.datetime(2025, 1, 15, 2, 0, 0)


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_staging_rerun_gives_same_table(spark, sf, tmp_path):
    lines, files = extract_inputs(spark, sf)
    clean = clean_orders(lines, files)
    root = str(tmp_path / "wh")
    n1 = load.load_staging(spark, clean, root, RUN_TS)
    first = rows(read_warehouse_table(spark, root, load.STAGING_TABLE))
    n2 = load.load_staging(spark, clean, root, RUN_TS)
    assert n1 == n2 == clean.count() == len(first)
    assert rows(read_warehouse_table(spark, root, load.STAGING_TABLE)) == first


def test_failed_load_keeps_previous_staging(spark, sf, tmp_path):
    lines, files = extract_inputs(spark, sf)
    clean = clean_orders(lines, files)
    root = str(tmp_path / "wh")
    load.load_staging(spark, clean, root, RUN_TS)
    before = rows(read_warehouse_table(spark, root, load.STAGING_TABLE))
    broken = clean.withColumn("order_id", F.when(F.col("row_id") % 7 == 0, None).otherwise(F.col("order_id")))
    with pytest.raises(ValidationError, match="NOT NULL"):
        load.load_staging(spark, broken, root, RUN_TS)
    assert rows(read_warehouse_table(spark, root, load.STAGING_TABLE)) == before


def test_build_is_rerunnable_and_refuses_customer_conflicts(spark, sf, tmp_path):
    stg = staging_of(spark, sf)
    root = str(tmp_path / "wh")
    star1 = build.build_star_schema(spark, stg, root, RUN_TS)
    snapshot = {n: rows(t) for n, t in star1.tables().items()}
    build.build_star_schema(spark, stg, root, RUN_TS)
    assert {n: rows(read_warehouse_table(spark, root, n)) for n in snapshot} == snapshot
    # A customer id given a second name must stop the build before any table changes.
    victim = stg.filter(F.col("customer_id").isNotNull()).select("customer_id").first()[0]
    conflicting = stg.unionByName(stg.filter(F.col("customer_id") == victim).limit(1).withColumn("customer_name", F.lit("Other Name"))
                                  .withColumn("row_id", F.col("row_id") + 10**12))
    with pytest.raises(Exception, match="more than one variant"):
        build.build_star_schema(spark, conflicting, root, RUN_TS)
    assert {n: rows(read_warehouse_table(spark, root, n)) for n in snapshot} == snapshot


def test_builds_leave_no_intermediate_copies(spark, sf, tmp_path):
    shared = spark.conf.get("spark.checkpoint.dir")
    before = sorted(os.listdir(shared))
    root = str(tmp_path / "wh")
    stg = staging_of(spark, sf)
    for _ in range(2):
        build.build_star_schema(spark, stg, root, RUN_TS)
    assert sorted(os.listdir(shared)) == before


def test_fact_by_month_layout(spark, sf, tmp_path):
    stg = staging_of(spark, sf)
    fact = build_star(stg, default_run_ts(stg)).fact_sales
    path = str(tmp_path / "by_month")
    layout.write_clustered(fact, path)
    months = sorted(d for d in os.listdir(path) if d.startswith("order_month="))
    assert len(months) == fact.select(F.trunc("order_date", "month")).distinct().count()
    back = spark.read.parquet(path)
    assert back.count() == fact.count() and back.select("row_id").distinct().count() == fact.count()
    one = months[0].split("=")[1]
    single = spark.read.parquet(f"{path}/{months[0]}")
    assert single.count() == fact.filter(F.trunc("order_date", "month") == F.lit(one).cast("date")).count()


def test_refresh_stores_lines_only_in_its_tables(spark, sf, tmp_path, monkeypatch):
    from ordermart.operators import keys
    from ordermart.sources.warehouse import materialize

    stored = []

    def noted(df, path):
        stored.append(df.columns)
        return materialize(df, path)

    for module in (keys, refresh):
        monkeypatch.setattr(module, "materialize", noted)
    lines, files = extract_inputs(spark, sf)
    refresh.refresh_warehouse(spark, lines, files, str(tmp_path / "wh"), RUN_TS)
    assert stored and not [columns for columns in stored if "order_id" in columns]


def test_fact_of_checked_lines_is_the_same(spark, sf, tmp_path):
    stg = staging_of(spark, sf)
    some = F.col("row_id") % 5 == 0  # these lines lack the keys of all dimensions
    stg = stg.withColumns({c: F.when(~some, F.col(c)) for c in ("customer_id", "product_id", "state", "ship_mode")})
    facts = [build_star(stg, RUN_TS, str(tmp_path / str(checked)), checked=checked).fact_sales for checked in (False, True)]
    assert facts[0].dtypes == facts[1].dtypes
    assert rows(facts[0]) == rows(facts[1])


def test_failed_refresh_leaves_every_table_as_it_was(spark, sf, tmp_path):
    from ordermart.sources.warehouse import current_versions

    lines, files = extract_inputs(spark, sf)
    root = str(tmp_path / "wh")
    refresh.refresh_warehouse(spark, lines, files, root, RUN_TS)
    before = current_versions(spark, root)
    # The first line of one customer gets another name, which the customer dimension must refuse.
    victim = lines.filter("customer_id is not null").orderBy("source_file", "line_no").first()
    here = (F.col("source_file") == victim.source_file) & (F.col("line_no") == victim.line_no)
    conflicting = lines.withColumn("customer_name", F.when(here, F.lit("Other Name")).otherwise(F.col("customer_name")))
    conflicting = conflicting.withColumn("customer_id", F.when(F.col("customer_id").isNotNull(), F.lit(victim.customer_id)))
    with pytest.raises(Exception, match="more than one variant"):
        refresh.refresh_warehouse(spark, conflicting, files, root, RUN_TS)
    assert current_versions(spark, root) == before


def test_places_with_vertical_bars_do_not_conflict(spark):
    from ordermart.plans.quality import unique_violations
    from ordermart.schemas import GEO_COLUMNS

    def line(**place):
        return {"customer_id": None, "customer_name": None, "segment": None} | dict.fromkeys(GEO_COLUMNS, "x") | place

    def conflicts(*lines):
        schema = ", ".join(f"{name} string" for name in ["customer_id", "customer_name", "segment", *GEO_COLUMNS])
        names = [part.split()[0] for part in schema.split(", ")]
        return unique_violations(spark.createDataFrame([tuple(one[name] for name in names) for one in lines], schema)).count()

    assert conflicts(line(**{GEO_COLUMNS[0]: "a|b", GEO_COLUMNS[1]: "c"}), line(**{GEO_COLUMNS[0]: "a", GEO_COLUMNS[1]: "b|c"})) == 0
    assert conflicts(line(postal_code=None), line(postal_code="")) == 1


def test_create_warehouse_is_idempotent(spark, tmp_path):
    from ordermart.sources.warehouse import create_warehouse

    root = str(tmp_path / "wh")
    create_warehouse(spark, root)
    create_warehouse(spark, root)
    fact = read_warehouse_table(spark, root, "fact_sales")
    assert fact.count() == 0 and fact.columns[:2] == ["sales_key", "row_id"]
    assert dict(fact.dtypes)["sales"] == "decimal(12,2)"


def test_csv_extract_cleans_like_the_table_layout(spark, tmp_path):
    from ordermart.plans.extract import clean_csv_folder

    # A made-up extract: a repeated row id whose first line must win, and a footer line.
    header = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
    body = [
        "1,O-1,1/5/2020,1/8/2020,Air,C1,Ash,Retail,US,Oak,MA,01234,East,P1,Office,Paper,Pad,10,1,0,1",
        "1,O-1,1/5/2020,1/8/2020,Air,C1,Ash,Retail,US,Oak,MA,01234,East,P1,Office,Paper,Pad,99,1,0,1",
        "2,O-2,2020-02-01,,Air,C2,Kit,Trade,US,Elm,VT,,East,P2,Tech,Phones,Set,\"1,000.50\",2,0.1,-3",
        "Total,,,,,,,,,,,,,,,,,1110.50,,,",
    ]
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "orders.csv").write_text("\n".join([header] + body) + "\n", encoding="utf-8")
    (folder / "rejected.csv").write_text("Row ID,Order ID\n7,O-7\n", encoding="utf-8")
    clean = clean_csv_folder(spark, str(folder), str(tmp_path / "clean"))
    got = {r["row_id"]: (str(r["sales"]), r["ship_date"], r["postal_code"]) for r in clean.collect()}
    assert got == {1: ("10.00", dt.date(2020, 1, 8), "01234"), 2: ("1000.50", None, None)}
