"""Physical plans of the core jobs: JVM-only expressions, no cartesian
products, distributed top-k and filters pushed into the Parquet scan."""

import pytest

from marginwatch.operators.customers import rfm_scores, top_customers_by_margin
from marginwatch.operators.gold import customer_order_metrics
from marginwatch.plans import core_jobs
from tests.support import data_dir

CORE = [
    core_jobs.silver_order_items_job,
    core_jobs.customer_order_metrics_job,
    core_jobs.gold_revenue_leakage_job,
    core_jobs.report_leakage_summary_job,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_python_or_cartesian_operators(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_item_filter_reaches_the_scan(spark):
    inputs = core_jobs.Inputs(spark, data_dir("sf0.01"))
    text = inputs.items()._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id)]" in text


def test_rfm_ranks_without_a_single_partition_window(spark):
    inputs = core_jobs.Inputs(spark, data_dir("sf0.01"))
    text = plan_text(rfm_scores(customer_order_metrics(inputs.items()), inputs.as_of))
    # The only windows number partitions (one row each), never customer rows.
    windows = [line for line in text.splitlines() if line.strip().startswith(("Window", "+- Window"))]
    assert windows and all("_part" in line for line in windows)
    assert "TakeOrderedAndProject" in plan_text(top_customers_by_margin(inputs.customer_360()))
