"""Approximate jobs checked against exact brute-force answers within their error bounds."""

import math

import pytest

from marginwatch.plans import analytics_jobs as jobs
from marginwatch.plans import sqltext as q
from tests.support import data_dir, duck_rows

SCALES = ["sf0.01", "odd"]


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distinct_orders_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r["order_date"]: r for r in jobs.approx_daily_distinct_orders_job(spark, folder).collect()}
    _, exact = duck_rows(folder, f"WITH {q.silver_items_cte()} {q.revenue_summary_select()}")
    assert len(got) == len(exact)
    for row in exact:
        g = got[row[0]]
        assert _within(g["approx_orders"], row[1])
        assert g["total_items"] == row[2]
        assert g["items_sold_below_cost"] == row[6]
        assert (g["total_revenue"] is None) == (row[3] is None)
        if row[3] is not None:
            assert math.isclose(g["total_revenue"], row[3], abs_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distinct_buyers_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r["order_date"]: r for r in jobs.approx_daily_distinct_buyers_job(spark, folder).collect()}
    _, exact = duck_rows(
        folder,
        f"SELECT {q.utc_day('created_at')}, count(DISTINCT user_id), count(*) FROM order_items "
        "WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, buyers, rows in exact:
        assert _within(got[day]["approx_buyers"], buyers)
        assert got[day]["item_rows"] == rows


def _accepts(values, v, frac):
    n = len(values)
    target = math.ceil(frac * n)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= target + 0.01 * n and at_or_below >= target - 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_accepted(spark, scale):
    folder = data_dir(scale)
    got = jobs.approx_price_quantiles_by_category_job(spark, folder).collect()
    _, rows = duck_rows(
        folder, f"WITH {q.silver_items_cte()} SELECT category, sale_price FROM silver_items WHERE sale_price IS NOT NULL"
    )
    by_cat = {}
    for cat, price in rows:
        by_cat.setdefault(cat, []).append(price)
    assert len(got) == len(by_cat)
    for r in got:
        values = by_cat[r["category"]]
        assert r["item_rows"] == len(values)
        assert _accepts(values, r["p50"], 0.5)
        assert _accepts(values, r["p90"], 0.9)


def test_spend_deciles_accepted(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_customer_spend_quantiles_job(spark, folder).collect()
    from marginwatch.plans.core_jobs import GOLD_CUSTOMER_360_SQL

    cols, rows = duck_rows(folder, GOLD_CUSTOMER_360_SQL)
    ci, si, ti = cols.index("country"), cols.index("ltv_segment"), cols.index("total_spent")
    groups = {}
    for row in rows:
        groups.setdefault((row[ci], row[si]), []).append(row[ti])
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["country"], r["ltv_segment"])]
        assert r["customers"] == len(values)
        assert len(r["deciles"]) == 9
        for k, v in enumerate(r["deciles"], start=1):
            assert _accepts(values, v, k / 10)


def test_sample_is_reproducible_and_near_one_percent(spark):
    folder = data_dir("sf0.01")
    first = sorted(map(tuple, jobs.sampled_margin_audit_job(spark, folder).collect()), key=str)
    second = sorted(map(tuple, jobs.sampled_margin_audit_job(spark, folder).collect()), key=str)
    assert first == second
    _, total = duck_rows(folder, "SELECT count(*) FROM order_items oi LEFT JOIN products p ON oi.product_id = p.id "
                                 "WHERE oi.id IS NOT NULL")
    kept = sum(r[1] for r in first)
    expected = 0.01 * total[0][0]
    assert abs(kept - expected) < 5 * math.sqrt(expected)
