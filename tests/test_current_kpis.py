"""KPI reports kept current file by file, and the fact laid out for lookups."""

import pytest
from pyspark.sql import functions as F

from ordermart.plans import layout
from ordermart.plans.extract import  extract_inputs
from ordermart.plans.star import FACT_SALES_SQL
from ordermart.sources.warehouse import read_warehouse_table
from tests.support import assert_same_rows


def test_lookup_files_are_even_and_hold_few_keys_each(spark, data_root, duck_for, tmp_path):
    tables = f"{data_root}/sf0.01"
    fact = layout.write_fact_for_lookups_job(spark, tables, str(tmp_path)).cache()
    assert_same_rows(fact.drop("file"), duck_for(tables).sql(FACT_SALES_SQL).fetchall())
    sizes = [row["count"] for row in fact.groupBy("file").count().collect()]
    assert 32 <= len(sizes) <= 128 and max(sizes) <= sum(sizes) / 10
    for key in layout.LOOKUP_KEYS:
        ranges = fact.groupBy("file").agg(F.min(key).alias("low"), F.max(key).alias("high"))
        values = fact.where(F.col(key).isNotNull()).select(key).distinct()
        read = values.join(ranges, F.col(key).between(F.col("low"), F.col("high"))).count() / values.count()
        assert read / len(sizes) < 0.4


@pytest.mark.parametrize("files,ways", [(64, [4, 4, 4]), (1, [1, 1, 1]), (10, [2, 2, 2]), (1000, [10, 10, 10])])
def test_split_ways(files, ways):
    assert layout.split_ways(files, 3) == ways
