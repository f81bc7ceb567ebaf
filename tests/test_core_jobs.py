"""The pipeline's jobs against their DuckDB reference SQL on the shop tables."""

import pytest

from marginwatch.plans import core_jobs as jobs
from tests.support import assert_same_rows, data_dir

CASES = [
    (jobs.silver_customers_job, jobs.SILVER_CUSTOMERS_SQL, False),
    (jobs.silver_orders_job, jobs.SILVER_ORDERS_SQL, False),
    (jobs.silver_order_items_job, jobs.SILVER_ORDER_ITEMS_SQL, False),
    (jobs.silver_products_job, jobs.SILVER_PRODUCTS_SQL, False),
    (jobs.gold_revenue_summary_job, jobs.GOLD_REVENUE_SUMMARY_SQL, True),
    (jobs.customer_order_metrics_job, jobs.CUSTOMER_ORDER_METRICS_SQL, False),
    (jobs.gold_customer_360_job, jobs.GOLD_CUSTOMER_360_SQL, False),
    (jobs.leakage_sold_below_cost_job, jobs.LEAKAGE_SOLD_BELOW_COST_SQL, False),
    (jobs.leakage_high_return_job, jobs.LEAKAGE_HIGH_RETURN_SQL, False),
    (jobs.leakage_churned_high_value_job, jobs.LEAKAGE_CHURNED_HIGH_VALUE_SQL, False),
    (jobs.gold_revenue_leakage_job, jobs.GOLD_REVENUE_LEAKAGE_SQL, False),
    (jobs.report_leakage_summary_job, jobs.LEAKAGE_SUMMARY_SQL, True),
    (jobs.report_top_churned_job, jobs.TOP_CHURNED_SQL, True),
    (jobs.quality_checks_job, jobs.QUALITY_CHECKS_SQL, True),
    (jobs.quality_gate_job, jobs.QUALITY_GATE_SQL, False),
    (jobs.bronze_ingest_job, jobs.BRONZE_INGEST_SQL, False),
    (jobs.full_refresh_job, jobs.LEAKAGE_SUMMARY_SQL, True),
    (jobs.full_refresh_rerun_job, jobs.FULL_REFRESH_RERUN_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)
