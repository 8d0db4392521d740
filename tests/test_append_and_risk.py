"""Appending loads to the star schema, and the loss risk against plain bucket shares."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.plans import append, build, loss_risk
from ordermart.plans.star import staging_of
from ordermart.sources.warehouse import ValidationError, create_warehouse, current_versions, read_warehouse_table

DAY = dt.datetime(2024, 1, 1)


def line(row_id, load, /, **values):
    """A made-up order line of the given load."""
    given = {
        "order_id": f"O-{row_id}", "order_date": DAY.date(), "customer_id": "C1", "customer_name": "Ash", "segment": "Retail", "country": "US",
        "state": "MA", "city": "Oak", "region": "East", "product_id": "P1", "ship_mode": "Air", "row_id": row_id, "loaded_at": DAY + dt.timedelta(load),
    } | values
    return tuple(given.get(name) for name in schemas.STAGING_COLUMNS)


def star(spark, root):
    return {name: sorted(map(tuple, read_warehouse_table(spark, root, name).collect()), key=repr) for name in current_versions(spark, root)}


def keys(spark, root, table, *columns):
    return {tuple(row[1:]): row[0] for row in read_warehouse_table(spark, root, table).select(*columns).collect()}


def test_appended_loads_keep_keys_and_match_a_rebuild(spark, tmp_path):
    first = [line(5, 0, customer_id="C7"), line(6, 0, product_id="P5", product_name="Ink"), line(9, 0, ship_mode=None, customer_id=None)]
    second = [line(1, 1), line(2, 1, product_id="P5", product_name="Pen"), line(3, 1, city="Elm", product_id=None)]
    third = [line(4, 2, customer_id="B2"), line(7, 2, ship_mode="Rail", state=None)]
    rows = {name: spark.createDataFrame(part, schemas.STAGING_SCHEMA) for name, part in (("1", first), ("23", second + third), ("2", second), ("3", third))}
    roots = {way: str(tmp_path / way) for way in ("singly", "together")}
    for way, parts in (("singly", "1 2 3"), ("together", "1 23")):
        create_warehouse(spark, roots[way])
        for part in parts.split():
            append.append_loads(spark, rows[part], roots[way], DAY)
    assert star(spark, roots["singly"]) == star(spark, roots["together"])
    root = roots["singly"]
    assert keys(spark, root, "fact_sales", "sales_key", "row_id") == {(r,): k for k, r in enumerate([5, 6, 9, 1, 2, 3, 4, 7], 1)}
    assert keys(spark, root, "dim_customer", "customer_key", "customer_id") == {("C1",): 1, ("C7",): 2, ("B2",): 3}
    assert keys(spark, root, "dim_product", "product_key", "product_id", "product_name") == {("P1", None): 1, ("P5", "Pen"): 2}
    before = current_versions(spark, root)
    append.append_loads(spark, rows["2"], root)
    assert current_versions(spark, root) == before


@pytest.mark.parametrize("bad", [{"customer_name": "Other"}, {"postal_code": ""}, {"row_id": 1, "quantity": 3}, {"order_id": None}])
def test_a_failed_append_changes_nothing(spark, tmp_path, bad):
    root = str(tmp_path / "wh")
    create_warehouse(spark, root)
    append.append_loads(spark, spark.createDataFrame([line(1, 0)], schemas.STAGING_SCHEMA), root)
    before = star(spark, root)
    nullable = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING_SCHEMA)
    with pytest.raises(ValidationError):
        append.append_loads(spark, spark.createDataFrame([line(2, 1), line(3, 1, **bad)], nullable), root)
    assert star(spark, root) == before


def test_one_append_of_everything_equals_a_build_but_for_keys(spark, data_root, tmp_path):
    stg = staging_of(spark, os.path.join(data_root, "sf0.001"))
    root = str(tmp_path / "appended")
    create_warehouse(spark, root)
    append.append_loads(spark, stg, root, DAY)
    built = build.build_star_schema(spark, stg, str(tmp_path / "built"), DAY)
    for name, table in built.tables().items():
        plain = [c for c in table.columns if not c.endswith("_key")]
        got = read_warehouse_table(spark, root, name)
        assert got.count() == table.count() and got.select(plain).exceptAll(table.select(plain)).isEmpty()


def test_loss_risk_is_no_worse_than_bucket_shares(spark, data_root, tmp_path):
    stg = staging_of(spark, os.path.join(data_root, "sf0.1"))
    scores = loss_risk.score_recent_lines(spark, stg, str(tmp_path))
    newest = stg.agg(F.max("order_date")).first()[0]
    assert scores.count() == stg.where(F.col("order_date") > newest.replace(year=newest.year - 1)).count()
    assert scores.where("loss_probability between 0 and 1").count() == scores.count()
    error = read_warehouse_table(spark, str(tmp_path), loss_risk.ERROR_TABLE).first()
    assert error.lines > 1000 and error.model_error < error.baseline_error


def test_loss_risk_without_history_and_with_unseen_groups(spark):
    lines = spark.createDataFrame([(1, "0.2", "Pens", -1), (2, "0.2", "Pens", 5), (3, None, None, None)], "row_id long, discount string, sub_category string, profit int")
    lines = lines.withColumn("discount", F.col("discount").cast("decimal(6,4)"))
    empty = loss_risk.score_loss_risk(lines, loss_risk.learn_loss_shares(lines.limit(0)))
    assert {row.loss_probability for row in empty.collect()} == {0.5}
    model = loss_risk.learn_loss_shares(lines.where("row_id = 1"))
    scored = {row.row_id: row for row in loss_risk.score_loss_risk(lines, model).collect()}
    assert scored[1].loss_probability == scored[2].loss_probability > scored[3].loss_probability > 0.5
    assert scored[3].bucket_share == 1.0
