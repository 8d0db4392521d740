"""Each query against its Equivalent DuckDB SQL, on the sample tables and on the odd tables
(nulls, repeated rows and keys)."""

import pytest

from ordermart.plans import  quality, star
from tests.support import assert_same_rows


def _customer_conflicts(con):
    return con.sql(f"SELECT * FROM ({quality.UNIQUE_KEY_CONFLICTS_SQL}) WHERE dimension = 'customer'").fetchall()


def test_dim_customer_matches_duckdb_sql_or_fails_on_conflicts(spark, tables_dir, duck_for):
    con = duck_for(tables_dir)
    conflicts = _customer_conflicts(con)
    if conflicts:
        with pytest.raises(Exception, match="more than one variant"):
            star.dim_customer_job(spark, tables_dir).collect()
    else:
        assert_same_rows(star.dim_customer_job(spark, tables_dir), con.sql(star.DIM_CUSTOMER_SQL).fetchall())


def test_fact_matches_duckdb_sql(spark, tables_dir, duck_for):
    con = duck_for(tables_dir)
    stg = star.staging_of(spark, tables_dir)
    if _customer_conflicts(con):
        with pytest.raises(Exception, match="more than one variant"):
            star.build_star(stg, star.default_run_ts(stg)).fact_sales.collect()
    else:
        fact = star.build_star(stg, star.default_run_ts(stg)).fact_sales
        assert_same_rows(fact, con.sql(star.FACT_SALES_SQL).fetchall())
