"""Versions of customers, and the version that each order line gets."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart.plans import history
from ordermart.schemas import STAGING_SCHEMA


def day(number):
    return dt.date(2024, 1, number)


def test_versions_start_when_name_or_segment_changes(spark):
    # Customers made up for the test: a segment that returns, a name missing for a while, none at all.
    lines = [
        (1, "C1", day(1), None, "Home"), (2, "C1", day(1), "Ann", None), (3, "C1", day(5), None, "Office"), (4, "C1", day(9), "Ann", "Home"),
        (5, "C1", day(9), "Ann", None), (6, "c1", day(3), None, None), (7, "c1", day(4), None, None), (8, None, day(4), "Bob", "Home"),
    ]
    made = spark.createDataFrame(lines, "row_id long, customer_id string, order_date date, customer_name string, segment string")
    rest = [F.lit({"loaded_at": "2024-02-01", "order_id": "O1"}.get(f.name)).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA if f.name not in made.columns]
    warehouse = spark.conf.get("spark.sql.warehouse.dir") + "/history-versions"
    got = {row["row_id"]: tuple(row)[1:] for row in history.publish_star_with_history(spark, made.select("*", *rest), warehouse).collect()}
    first, office, back = (1, "C1", "Ann", "Home", day(1), day(4)), (2, "C1", "Ann", "Office", day(5), day(8)), (3, "C1", "Ann", "Home", day(9), None)
    unnamed = (4, "c1", None, None, day(3), None)
    assert got == {1: first, 2: first, 3: office, 4: back, 5: back, 6: unnamed, 7: unnamed, 8: (None,) * 6}
