"""Analytics and diagnostics against their Equivalent DuckDB SQL."""

import pytest

from ordermart.plans import analytics, baskets, diagnostics
from tests.support import assert_same_rows

CASES = [
    (analytics.monthly_region_sales_job, analytics.MONTHLY_REGION_TOTALS_SQL, False),
    (analytics.yearly_growth_by_category_job, analytics.YEARLY_CATEGORY_GROWTH_SQL, False),
    (analytics.customer_lifetime_summary_job, analytics.CUSTOMER_LIFETIME_SQL, False),
    (analytics.order_totals_job, analytics.ORDER_TOTALS_SQL, False),
    (analytics.ship_lag_by_mode_job, analytics.SHIP_LAG_SQL, False),
    (analytics.loss_making_products_job, analytics.LOSS_MAKING_PRODUCTS_SQL, True),
    (analytics.segment_region_matrix_job, analytics.SEGMENT_REGION_SQL, False),
    (analytics.top_customers_per_region_job, analytics.TOP3_CUSTOMERS_PER_REGION_SQL, False),
    (analytics.running_monthly_sales_job, analytics.RUNNING_MONTHLY_SALES_SQL, False),
    (analytics.category_rollup_job, analytics.CATEGORY_ROLLUP_SQL, False),
    (analytics.discount_bucket_by_category_job, analytics.DISCOUNT_BUCKETS_BY_CATEGORY_SQL, False),
    (analytics.cohort_retention_job, analytics.COHORT_RETENTION_SQL, False),
    (analytics.rfm_segments_job, analytics.RFM_SCORES_SQL, False),
    (analytics.returns_by_month_job, analytics.RETURNS_BY_MONTH_SQL, False),
    (analytics.discount_margin_trend_job, analytics.DISCOUNT_MARGIN_TREND_SQL, False),
    (analytics.customer_churn_by_segment_job, analytics.CUSTOMER_CHURN_SQL, False),
    (analytics.open_lines_by_day_job, analytics.OPEN_LINES_BY_DAY_SQL, False),
    (baskets.product_pairs_in_orders_job, baskets.PRODUCT_PAIRS_SQL, False),
    (diagnostics.correction_impact_job, diagnostics.CORRECTION_IMPACT_SQL, False),
    (diagnostics.duplicate_row_ids_job, diagnostics.REPEATED_ROW_IDS_SQL, False),
    (diagnostics.non_data_lines_job, diagnostics.NON_DATA_LINES_SQL, False),
    (diagnostics.file_reconciliation_job, diagnostics.FILE_RECONCILIATION_SQL, False),
    (diagnostics.late_arrivals_job, diagnostics.LATE_LINES_SQL, False),
    (diagnostics.late_line_impact_job, diagnostics.LATE_LINE_IMPACT_SQL, False),
    (diagnostics.postal_code_anomalies_job, diagnostics.POSTAL_SHAPES_SQL, False),
    (diagnostics.customer_conflicts_job, diagnostics.CUSTOMER_VARIANTS_SQL, False),
    (diagnostics.product_attribute_conflicts_job, diagnostics.PRODUCT_ATTRIBUTE_CONFLICTS_SQL, False),
    (diagnostics.parse_failures_job, diagnostics.PARSE_FAILURE_COUNTS_SQL, False),
    (diagnostics.quarantine_bad_lines_job, diagnostics.QUARANTINED_LINES_SQL, False),
    (diagnostics.fact_key_lookup_job, diagnostics.UNRESOLVED_NATURAL_KEYS_SQL, False),
    (diagnostics.surrogate_key_stability_job, diagnostics.KEY_CHANGES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb_sql(spark, tables_dir, duck_for, job, sql, ordered):
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir).sql(sql).fetchall(), ordered=ordered)
