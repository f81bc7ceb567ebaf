"""Runnable analytics jobs over the shop extracts, with their reference SQL.

Each job takes a SparkSession and the folder holding the raw extracts and
returns a DataFrame; see the operator modules for what each computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.operators import customers as cust
from marginwatch.operators import approx, households, integrity, products, revenue
from marginwatch.operators.buyers import buyers_any_period, daily_buyers
from marginwatch.operators.current_state import latest_versions
from marginwatch.operators.gold import customer_order_metrics, gold_revenue_summary
from marginwatch.operators.lapses import churned_high_value_outcomes
from marginwatch.operators.overstatement import leakage_overstatement, newest_items
from marginwatch.operators.persons import person_360
from marginwatch.plans import sqltext as q
from marginwatch.plans.core_jobs import AS_OF, Inputs
from marginwatch.sources.raw import RAW_TABLES

# ---------------------------------------------------------------- customers


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_cohort_retention(Inputs(spark, data_dir).raw("order_items"))


def order_gap_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.order_gap_days(Inputs(spark, data_dir).raw("order_items"))


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return cust.rfm_scores(customer_order_metrics(inputs.items()), inputs.as_of)


def customer_email_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_email_duplicates(Inputs(spark, data_dir).raw("users"))


def top_customers_by_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.top_customers_by_margin(Inputs(spark, data_dir).customer_360())


def customer_category_preference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_category_preference(Inputs(spark, data_dir).items())


def spend_anomaly_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.spend_anomaly_customers(Inputs(spark, data_dir).raw("order_items"))


def invalid_age_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.invalid_age_by_country(Inputs(spark, data_dir).customers())


def revenue_by_traffic_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return cust.revenue_by_traffic_source(inputs.items(), inputs.customers())


def churn_backfill_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return revenue.churn_backfill_monthly(inputs.customers(), inputs.items())


# ---------------------------------------------------------------- revenue


def weekly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.weekly_revenue(Inputs(spark, data_dir).items())


def revenue_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_running_total(gold_revenue_summary(Inputs(spark, data_dir).items()))


def margin_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.margin_by_brand(Inputs(spark, data_dir).items())


def price_tier_revenue_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.price_tier_revenue_mix(Inputs(spark, data_dir).items())


def revenue_rollup_department_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return revenue.revenue_rollup_department_category(inputs.raw("order_items"), inputs.raw("products"))


def basket_size_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.basket_size_by_month(Inputs(spark, data_dir).raw("order_items"))


def revenue_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    items = inputs.stored_items()
    summary = gold_revenue_summary(items)
    return revenue.revenue_reconciliation(summary, inputs.customer_360(items), items, inputs.customers())


def net_revenue_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, returned, cancelled and net revenue per order month."""
    return revenue.net_revenue_by_month(Inputs(spark, data_dir).items())


def leakage_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Below-cost incidents, loss and incident rate per brand."""
    return revenue.leakage_by_brand(Inputs(spark, data_dir).items())


def leakage_by_category_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.leakage_by_category_month(Inputs(spark, data_dir).items())


def leakage_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    leakage = inputs.leakage()
    return revenue.leakage_by_country(leakage, inputs.store.read("gold", "customer_360"))


def fulfillment_latency_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.fulfillment_latency_by_month(Inputs(spark, data_dir).raw("shop_orders"))


# ---------------------------------------------------------------- products


def return_rate_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.return_rate_by_product(Inputs(spark, data_dir).items())


def return_rate_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return products.return_rate_by_category(inputs.raw("order_items"), inputs.raw("products"))


def return_latency_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    current = latest_versions(inputs.raw("order_items"), "id")
    return products.return_latency_by_category(current, inputs.raw("products"))


def top_products_by_below_cost_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_below_cost_loss(Inputs(spark, data_dir).items())


def price_anomaly_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_anomaly_items(Inputs(spark, data_dir).raw("order_items"))


def product_pair_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_pair_affinity(Inputs(spark, data_dir).raw("order_items"))


def duplicate_product_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return products.duplicate_product_ids(inputs.raw("products"), inputs.raw("order_items"))


# ---------------------------------------------------------------- integrity


def _raw_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {name: inputs.raw(name) for name in RAW_TABLES}


def referential_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.referential_integrity_report(_raw_tables(Inputs(spark, data_dir)))


def order_item_count_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return integrity.order_item_count_reconciliation(inputs.raw("shop_orders"), inputs.raw("order_items"))


def dedupe_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(Inputs(spark, data_dir).raw("order_items"), "id")


def expected_vs_realised_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.expected_vs_realised_margin(Inputs(spark, data_dir).items())


def buyers_any_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's buyers and answer all periods from these."""
    inputs = Inputs(spark, data_dir)
    return buyers_any_period(inputs.store.write(daily_buyers(inputs.raw("order_items")), "gold", "daily_buyers"))


def earned_revenue_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return revenue.earned_revenue_by_day(newest_items(inputs.raw("order_items")), inputs.as_of)


def leakage_overstatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return leakage_overstatement(inputs.raw("users"), inputs.raw("order_items"), inputs.raw("products"), inputs.as_of)


def person_360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.store.write(person_360(inputs.raw("users"), inputs.items(), inputs.as_of), "gold", "person_360")


def status_mismatch_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return integrity.status_mismatch_items(
        latest_versions(inputs.raw("order_items"), "id"), latest_versions(inputs.raw("shop_orders"), "order_id")
    )


def quarantine_bad_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table's bad rows with their reason to the quarantine layer and
    count them per table and reason."""
    inputs = Inputs(spark, data_dir)
    tables = _raw_tables(inputs)
    rules = integrity.quarantine_rules(tables)
    counts = []
    for name in RAW_TABLES:
        stored = inputs.store.write(integrity.quarantined_rows(tables[name], rules[name]), "quarantine", name)
        counts.append(stored.groupBy("reason").agg(F.count(F.lit(1)).alias("bad_rows")).select(
            F.lit(name).alias("table_name"), "reason", "bad_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    parts = [integrity.column_profile(name, inputs.raw(name)) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- households and approximate summaries


def churned_high_value_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many churned high-value customers of each month came back, and what they spent."""
    inputs = Inputs(spark, data_dir)
    return churned_high_value_outcomes(inputs.raw("order_items"), inputs.as_of)


def customer_household_linking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.customer_household_linking(Inputs(spark, data_dir).raw("users"))


def approx_daily_distinct_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_orders(Inputs(spark, data_dir).items())


def approx_daily_distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_buyers(Inputs(spark, data_dir).raw("order_items"))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(Inputs(spark, data_dir).raw("order_items"))


def approx_customer_spend_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_spend_quantiles(Inputs(spark, data_dir).customer_360())


def approx_price_quantiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(Inputs(spark, data_dir).items())


def sampled_margin_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_margin_audit(Inputs(spark, data_dir).items())


# ---------------------------------------------------------------- reference SQL (DuckDB, for tests)

_ITEMS = f"WITH {q.silver_items_cte()}"
_C360 = (
    f"WITH {q.silver_items_cte()}, {q.silver_customers_cte()}, "
    f"{q.customer_metrics_cte()}, {q.customer_360_cte(AS_OF)}"
)
_DATED = "order_items WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL"


def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', {q.utc_day(ts)}) AS DATE)"


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, {_month('created_at')} AS month FROM {_DATED}),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
act AS (
    SELECT c.cohort_month,
           CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
               AS months_since,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (user_id) GROUP BY 1, 2)
SELECT CAST(act.cohort_month AS DATE) AS cohort_month, months_since, cohort_size, active_customers,
       {q.round_div('CAST(active_customers AS HUGEINT) * 10000', 'cohort_size', 4)} AS retention
FROM act JOIN sizes USING (cohort_month)"""

ORDER_GAP_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, {q.utc_day('created_at')} AS d FROM {_DATED}),
gaps AS (SELECT user_id, d, date_diff('day', lag(d) OVER (PARTITION BY user_id ORDER BY d), d) AS gap FROM days)
SELECT user_id, CAST(count(*) AS BIGINT) AS order_days, CAST(min(gap) AS INTEGER) AS min_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, CAST(median(gap) AS DOUBLE) AS median_gap
FROM gaps GROUP BY user_id HAVING count(*) >= 2"""

RFM_SCORES_SQL = f"""
{_ITEMS}, {q.customer_metrics_cte()},
base AS (
    SELECT customer_id, CAST(date_diff('day', last_order_date, DATE '{AS_OF}') AS BIGINT) AS recency_days,
           CAST(total_orders AS BIGINT) AS frequency, coalesce(total_spent, 0.0) AS monetary
    FROM customer_metrics WHERE customer_id IS NOT NULL AND last_order_date IS NOT NULL),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days DESC, customer_id) AS rr,
           row_number() OVER (ORDER BY frequency, customer_id) AS fr,
           row_number() OVER (ORDER BY monetary, customer_id) AS mr
    FROM base)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (fr - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (mr - 1)) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * (rr - 1)) // n AS VARCHAR) || CAST(1 + (5 * (fr - 1)) // n AS VARCHAR)
           || CAST(1 + (5 * (mr - 1)) // n AS VARCHAR) AS rfm
FROM ranked"""

CUSTOMER_EMAIL_DUPLICATES_SQL = """
WITH keyed AS (SELECT DISTINCT id, lower(trim(email)) AS email_key FROM users
               WHERE id IS NOT NULL AND email IS NOT NULL AND trim(email) <> '')
SELECT email_key, count(*) AS id_count, list_sort(list(id)) AS customer_ids
FROM keyed GROUP BY email_key HAVING count(*) >= 2"""

TOP_CUSTOMERS_BY_MARGIN_SQL = f"""
{_C360},
one AS (SELECT customer_id, full_name, total_margin_generated, total_spent, total_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY full_name NULLS LAST) AS rn FROM c360)
    WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY total_margin_generated DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, full_name, total_margin_generated, total_spent, total_orders
FROM one ORDER BY total_margin_generated DESC, customer_id LIMIT 100"""

CUSTOMER_CATEGORY_PREFERENCE_SQL = f"""
{_ITEMS},
spend AS (
    SELECT customer_id, category, sum({q.dec('sale_price')}) AS spend FROM silver_items
    WHERE customer_id IS NOT NULL AND category IS NOT NULL AND sale_price IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, category) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS category_count
    FROM spend)
SELECT customer_id, category AS top_category, {q.r2('spend')} AS top_spend, category_count
FROM ranked WHERE rn = 1"""

SPEND_ANOMALY_CUSTOMERS_SQL = f"""
WITH monthly AS (
    SELECT user_id, {_month('created_at')} AS month, sum({q.dec('sale_price')}) AS spend
    FROM order_items
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY 1, 2),
marked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month DESC) AS rn,
                  count(*) OVER (PARTITION BY user_id) AS months FROM monthly),
hist AS (
    SELECT user_id, avg(CAST(spend AS DOUBLE)) AS m, stddev_pop(CAST(spend AS DOUBLE)) AS sd,
           sum(spend) AS s, count(*) AS k, min(spend) AS lo, max(spend) AS hi
    FROM marked WHERE rn > 1 GROUP BY user_id),
last AS (SELECT user_id, month, spend FROM marked WHERE rn = 1 AND months >= 6)
SELECT l.user_id, CAST(l.month AS DATE) AS last_month, {q.r2('l.spend')} AS last_spend,
       {q.round_div('CAST(h.s * 1000000 AS HUGEINT)', 'h.k * 10000', 2)} AS history_mean
FROM last l JOIN hist h USING (user_id)
WHERE h.lo < h.hi AND CAST(l.spend AS DOUBLE) > h.m + 3 * h.sd"""

INVALID_AGE_BY_COUNTRY_SQL = f"""
WITH {q.silver_customers_cte()}
SELECT country, count(*) AS customers, count(*) FILTER (WHERE is_invalid_age) AS invalid_age,
       count(*) FILTER (WHERE is_missing_email) AS missing_email,
       count(*) FILTER (WHERE email IS NOT NULL AND trim(email) = '') AS empty_email
FROM silver_customers GROUP BY country"""

REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""
{_ITEMS}, {q.silver_customers_cte()},
profiles AS (SELECT DISTINCT customer_id, traffic_source, CAST(year(signup_date) AS INTEGER) AS signup_year
             FROM silver_customers)
SELECT p.traffic_source, p.signup_year, count(DISTINCT i.customer_id) AS buyers, count(*) AS item_rows,
       {q.r2(f"sum({q.dec('i.sale_price')})")} AS revenue, {q.r2(f"sum({q.dec('i.gross_margin')})")} AS margin
FROM silver_items i LEFT JOIN profiles p ON i.customer_id = p.customer_id
GROUP BY 1, 2"""

CHURN_BACKFILL_MONTHLY_SQL = f"""
{_ITEMS}, {q.silver_customers_cte()},
dates AS (SELECT CAST(d AS DATE) AS as_of
          FROM generate_series(DATE '2019-04-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
m AS (
    SELECT d.as_of, i.customer_id, count(DISTINCT i.order_id) AS total_orders,
           {q.r2(f"sum({q.dec('i.sale_price')})")} AS total_spent, max(i.order_date) AS last_order_date
    FROM dates d JOIN silver_items i ON i.order_date < d.as_of AND i.customer_id IS NOT NULL
    GROUP BY 1, 2),
c AS (
    SELECT d.as_of, coalesce(m.total_orders, 0) AS total_orders, coalesce(m.total_spent, 0.0) AS total_spent,
           coalesce(date_diff('day', m.last_order_date, d.as_of) > 90, false) AS is_churned
    FROM dates d JOIN silver_customers s ON true
    LEFT JOIN m ON m.as_of = d.as_of AND m.customer_id = s.customer_id)
SELECT as_of, count(*) AS customers, count(*) FILTER (WHERE total_orders > 0) AS buyers,
       count(*) FILTER (WHERE is_churned) AS churned,
       count(*) FILTER (WHERE is_churned AND total_spent > 500) AS churned_high_value,
       {q.r2(f"coalesce(sum({q.dec('total_spent')}) FILTER (WHERE is_churned AND total_spent > 500), 0)")}
           AS spend_at_risk
FROM c GROUP BY as_of"""

WEEKLY_REVENUE_SQL = f"""
{_ITEMS}
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(DISTINCT order_id) AS orders,
       count(*) AS item_rows, {q.r2(f"sum({q.dec('sale_price')})")} AS revenue,
       {q.r2(f"coalesce(sum(abs({q.dec('gross_margin')})) FILTER (WHERE is_sold_below_cost), 0)")} AS leakage
FROM silver_items WHERE order_date IS NOT NULL GROUP BY 1"""

REVENUE_RUNNING_TOTAL_SQL = f"""
{_ITEMS}, summary AS ({q.revenue_summary_select()}),
daily AS (SELECT order_date, coalesce(total_revenue, 0.0) AS daily_revenue,
                 {q.hundredths('coalesce(total_revenue, 0.0)')} AS h FROM summary WHERE order_date IS NOT NULL)
SELECT order_date, daily_revenue,
       CAST(sum(h) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0
           AS cumulative_revenue,
       {q.round_div("sum(h) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)", "7", 2)}
           AS avg_7d
FROM daily"""

MARGIN_BY_BRAND_SQL = f"""
{_ITEMS}
SELECT brand, count(*) AS item_rows, {q.r2(f"sum({q.dec('sale_price')})")} AS revenue,
       {q.r2(f"sum({q.dec('gross_margin')})")} AS margin,
       {q.round_div(
           f"sum(({q.micros('sale_price')}) - ({q.micros('cost')})) FILTER (WHERE sale_price IS NOT NULL AND cost IS NOT NULL) * 10000",
           f"sum({q.micros('sale_price')}) FILTER (WHERE sale_price IS NOT NULL AND cost IS NOT NULL)", 2)} AS margin_pct
FROM silver_items GROUP BY brand"""

_LIST_MARGIN = q.r2(f"{q.dec('retail_price')} - {q.dec('cost')}")

EXPECTED_VS_REALISED_MARGIN_SQL = f"""
{_ITEMS},
t AS (SELECT product_id, count(*) AS item_rows, sum(CAST({_LIST_MARGIN} AS DECIMAL(18,2))) AS listed,
             sum(CAST(gross_margin AS DECIMAL(18,2))) AS realised
      FROM silver_items WHERE sale_price IS NOT NULL AND cost IS NOT NULL AND retail_price IS NOT NULL GROUP BY product_id)
SELECT product_id, item_rows, CAST(listed AS DOUBLE) AS expected_margin, CAST(realised AS DOUBLE) AS realised_margin,
       CAST(listed - realised AS DOUBLE) AS lost_margin,
       CASE WHEN listed > 0 THEN {q.round_div(
           "CAST((listed - realised) * 1000000 AS HUGEINT)", "CAST(listed * 100 AS HUGEINT)", 2)} END AS lost_pct
FROM t"""

PRICE_TIER_REVENUE_MIX_SQL = f"""
{_ITEMS},
t AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CASE WHEN retail_price >= 200 THEN 'premium' WHEN retail_price >= 50 THEN 'mid_range'
                WHEN retail_price IS NOT NULL THEN 'budget' ELSE 'unknown' END AS price_tier,
           sum({q.micros('sale_price')}) AS us
    FROM silver_items WHERE order_date IS NOT NULL AND sale_price IS NOT NULL GROUP BY 1, 2)
SELECT order_month, price_tier, {q.round_div('us', '10000', 2)} AS revenue,
       {q.round_div('us * 10000', 'sum(us) OVER (PARTITION BY order_month)', 4)} AS share
FROM t"""

REVENUE_ROLLUP_DEPARTMENT_CATEGORY_SQL = f"""
WITH j AS (
    SELECT p.department, p.category, oi.sale_price,
           round({q.dec('oi.sale_price')} - {q.dec('p.cost')}, 2) AS m
    FROM order_items oi LEFT JOIN products p ON oi.product_id = p.id WHERE oi.id IS NOT NULL)
SELECT CASE grouping(department, category) WHEN 0 THEN 'category' WHEN 1 THEN 'department' ELSE 'total' END
           AS level,
       department, category, count(*) AS item_rows, {q.r2(f"sum({q.dec('sale_price')})")} AS revenue,
       {q.r2('sum(m)')} AS margin
FROM j GROUP BY ROLLUP (department, category)"""

BASKET_SIZE_BY_MONTH_SQL = f"""
WITH v AS (
    SELECT order_id, id, sale_price, min(created_at) AS first_at FROM order_items
    WHERE id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2, 3),
b AS (
    SELECT order_id, min(first_at) AS first_at, count(DISTINCT id) AS basket_items,
           sum(coalesce({q.micros('sale_price')}, 0)) AS us
    FROM v GROUP BY order_id)
SELECT {_month('first_at')} AS order_month, count(*) AS orders, avg(basket_items) AS avg_items,
       {q.round_div('sum(us)', 'count(*) * 10000', 2)} AS avg_value
FROM b GROUP BY 1"""

REVENUE_RECONCILIATION_SQL = f"""
{_C360}, summary AS ({q.revenue_summary_select()}),
per_customer AS (SELECT customer_id, count(*) AS k, min(total_spent) AS spent FROM c360 GROUP BY customer_id)
SELECT {q.r2(f"coalesce((SELECT sum({q.dec('total_revenue')}) FROM summary), 0)")} AS summary_revenue,
       {q.r2(f"coalesce((SELECT sum({q.dec('total_spent')}) FROM c360), 0)")} AS customer_revenue,
       {q.r2(f"coalesce((SELECT sum({q.dec('sale_price')}) FROM silver_items i WHERE NOT EXISTS "
             f"(SELECT 1 FROM silver_customers s WHERE s.customer_id = i.customer_id)), 0)")}
           AS unknown_customer_revenue,
       {q.r2(f"coalesce((SELECT sum((k - 1) * {q.dec('spent')}) FROM per_customer), 0)")}
           AS repeated_customer_revenue,
       {q.r2(f"coalesce((SELECT sum({q.dec('total_revenue')}) FROM summary), 0) - "
             f"coalesce((SELECT sum({q.dec('total_spent')}) FROM c360), 0)")} AS gap"""

LEAKAGE_BY_CATEGORY_MONTH_SQL = f"""
{_ITEMS}
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS incidents,
       {q.r2(f"sum(abs({q.dec('gross_margin')}))")} AS leakage
FROM silver_items WHERE is_sold_below_cost GROUP BY 1, 2"""

LEAKAGE_BY_COUNTRY_SQL = f"""
{_C360}, {q.leakage_cte()},
countries AS (SELECT CAST(customer_id AS VARCHAR) AS entity_id, min(country) AS country FROM c360 GROUP BY 1)
SELECT c.country, l.leakage_type, count(*) AS incidents, {q.r2(f"sum({q.dec('l.leakage_amount')})")} AS leakage
FROM leakage l LEFT JOIN countries c USING (entity_id)
WHERE l.leakage_type IN ('high_return_customer', 'churned_high_value')
GROUP BY 1, 2"""

FULFILLMENT_LATENCY_BY_MONTH_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
d AS (SELECT {_month('created_at')} AS order_month, order_id,
             epoch_us(shipped_at) - epoch_us(created_at) AS s, epoch_us(delivered_at) - epoch_us(created_at) AS dl
      FROM o)
SELECT CAST(order_month AS DATE) AS order_month, count(DISTINCT order_id) AS orders, count(s) AS shipped_orders,
       CAST(sum(s) AS DOUBLE) / (CAST(count(s) AS DOUBLE) * 3600000000.0) AS avg_ship_hours,
       CAST(sum(dl) AS DOUBLE) / (CAST(count(dl) AS DOUBLE) * 3600000000.0) AS avg_delivery_hours,
       CAST(max(s) AS DOUBLE) / 3600000000.0 AS max_ship_hours
FROM d GROUP BY 1"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
{_ITEMS}
SELECT product_id, min(product_name) AS product_name, count(*) AS item_rows,
       count(*) FILTER (WHERE status = 'Returned') AS returned_rows,
       {q.round_div("CAST(count(*) FILTER (WHERE status = 'Returned') AS HUGEINT) * 10000", 'count(*)', 4)}
           AS return_rate
FROM silver_items WHERE product_id IS NOT NULL GROUP BY product_id"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH j AS (SELECT p.department, p.category, oi.status, oi.sale_price
           FROM order_items oi LEFT JOIN products p ON oi.product_id = p.id WHERE oi.id IS NOT NULL)
SELECT department, category, count(*) AS item_rows, count(*) FILTER (WHERE status = 'Returned') AS returned_rows,
       {q.round_div("CAST(count(*) FILTER (WHERE status = 'Returned') AS HUGEINT) * 10000", 'count(*)', 4)}
           AS return_rate,
       {q.r2(f"coalesce(sum({q.dec('sale_price')}) FILTER (WHERE status = 'Returned'), 0)")} AS returned_revenue
FROM j GROUP BY 1, 2"""

_DEDUPED_ITEMS = """deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY greatest(created_at, shipped_at, delivered_at, returned_at) DESC NULLS LAST,
                     CASE status WHEN 'Processing' THEN 1 WHEN 'Shipped' THEN 2 WHEN 'Complete' THEN 3
                                 WHEN 'Returned' THEN 4 WHEN 'Cancelled' THEN 5 ELSE 6 END DESC,
                     id DESC NULLS LAST, order_id DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST, inventory_item_id DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, returned_at DESC NULLS LAST, sale_price DESC NULLS LAST) AS rn
        FROM order_items WHERE id IS NOT NULL) WHERE rn = 1)"""

_DEDUPED_ORDERS = """deduped_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY greatest(created_at, shipped_at, delivered_at, returned_at) DESC NULLS LAST,
                     CASE status WHEN 'Processing' THEN 1 WHEN 'Shipped' THEN 2 WHEN 'Complete' THEN 3
                                 WHEN 'Returned' THEN 4 WHEN 'Cancelled' THEN 5 ELSE 6 END DESC,
                     order_id DESC NULLS LAST, user_id DESC NULLS LAST, status DESC NULLS LAST, gender DESC NULLS LAST, created_at DESC NULLS LAST, returned_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, num_of_item DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1)"""

RETURN_LATENCY_BY_CATEGORY_SQL = f"""
WITH {_DEDUPED_ITEMS},
cats AS (SELECT DISTINCT id AS pid, category FROM products),
j AS (SELECT c.category, epoch_us(d.returned_at) - epoch_us(d.delivered_at) AS us
      FROM deduped d LEFT JOIN cats c ON d.product_id = c.pid
      WHERE d.returned_at IS NOT NULL AND d.delivered_at IS NOT NULL)
SELECT category, count(*) AS returned_items,
       CAST(sum(us) AS DOUBLE) / (CAST(count(us) AS DOUBLE) * 86400000000.0) AS avg_days,
       CAST(max(us) AS DOUBLE) / 86400000000.0 AS max_days,
       count(*) FILTER (WHERE us > 30 * 86400000000) AS late_returns
FROM j GROUP BY category"""

TOP_PRODUCTS_BY_BELOW_COST_LOSS_SQL = f"""
{_ITEMS},
p AS (SELECT product_id, min(product_name) AS product_name, count(*) AS incidents,
             {q.r2(f"sum(abs({q.dec('gross_margin')}))")} AS loss
      FROM silver_items WHERE is_sold_below_cost AND product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY loss DESC, product_id) AS INTEGER) AS rank_no, product_id, product_name,
       incidents, loss
FROM p ORDER BY loss DESC, product_id LIMIT 20"""

PRICE_ANOMALY_ITEMS_SQL = f"""
WITH r AS (SELECT id, product_id, sale_price FROM order_items
           WHERE id IS NOT NULL AND product_id IS NOT NULL AND sale_price IS NOT NULL),
s AS (SELECT product_id, count(*) AS n, CAST(sum({q.dec('sale_price')}) AS DOUBLE) AS s,
             CAST(sum({q.dec('sale_price')} * {q.dec('sale_price')}) AS DOUBLE) AS q
      FROM r GROUP BY product_id),
st AS (SELECT product_id, s / n AS product_mean, sqrt(greatest((q - s * s / n) / n, 0.0)) AS sd
       FROM s WHERE n >= 30)
SELECT r.id, r.product_id, r.sale_price, st.product_mean, (r.sale_price - st.product_mean) / st.sd AS z_score
FROM r JOIN st USING (product_id)
WHERE st.sd > 0 AND abs((r.sale_price - st.product_mean) / st.sd) > 3"""

PRODUCT_PAIR_AFFINITY_SQL = """
WITH n AS (SELECT count(DISTINCT order_id) AS n FROM order_items WHERE order_id IS NOT NULL),
bp AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pc AS (SELECT product_id, count(*) AS c FROM bp GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
          FROM bp a JOIN bp b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, pair_orders,
       pair_orders / CAST(n.n AS DOUBLE) AS support,
       pair_orders / CAST(ca.c AS DOUBLE) AS confidence_ab,
       (pair_orders / CAST(n.n AS DOUBLE)) / ((ca.c / CAST(n.n AS DOUBLE)) * (cb.c / CAST(n.n AS DOUBLE))) AS lift
FROM pairs JOIN pc ca ON ca.product_id = product_a JOIN pc cb ON cb.product_id = product_b, n"""

DUPLICATE_PRODUCT_IDS_SQL = """
WITH d AS (SELECT id AS product_id, count(*) AS listings, count(DISTINCT cost) AS distinct_costs
           FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
i AS (SELECT product_id, count(*) AS item_rows FROM order_items WHERE id IS NOT NULL GROUP BY product_id)
SELECT d.product_id, d.listings, d.distinct_costs, coalesce(i.item_rows, 0) AS item_rows
FROM d LEFT JOIN i USING (product_id)"""


def _relation_sql(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"""SELECT '{name}' AS relation,
       (SELECT count(*) FROM {child} c WHERE c.{ccol} IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})) AS orphan_rows,
       (SELECT count(*) FROM {child} WHERE {ccol} IS NULL) AS null_reference_rows,
       (SELECT count(DISTINCT p.{pcol}) FROM {parent} p WHERE p.{pcol} IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{ccol} = p.{pcol})) AS unreferenced_parents"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_relation_sql(*r) for r in integrity.RELATIONS)

ORDER_ITEM_COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders WHERE order_id IS NOT NULL),
a AS (SELECT order_id, count(DISTINCT id) AS actual_items FROM order_items
      WHERE order_id IS NOT NULL AND id IS NOT NULL GROUP BY order_id)
SELECT r.order_id, r.num_of_item AS recorded_items, coalesce(a.actual_items, 0) AS actual_items
FROM r LEFT JOIN a USING (order_id)
WHERE r.num_of_item IS NULL OR r.num_of_item <> coalesce(a.actual_items, 0)"""

STATUS_MISMATCH_ITEMS_SQL = f"""
WITH {_DEDUPED_ITEMS}, {_DEDUPED_ORDERS}
SELECT i.id, i.order_id, i.status AS item_status, o.status AS order_status
FROM deduped i JOIN deduped_orders o ON i.order_id = o.order_id
WHERE i.status IS DISTINCT FROM o.status"""

QUARANTINE_BAD_ROWS_SQL = """
SELECT 'users' AS table_name, 'null_id' AS reason, count(*) AS bad_rows FROM users WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'products', 'null_id', count(*) FROM products WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'products', 'null_cost', count(*) FROM products WHERE cost IS NULL HAVING count(*) > 0
UNION ALL SELECT 'products', 'null_retail_price', count(*) FROM products WHERE retail_price IS NULL
    HAVING count(*) > 0
UNION ALL SELECT 'shop_orders', 'null_id', count(*) FROM shop_orders WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'shop_orders', 'invalid_status', count(*) FROM shop_orders
    WHERE status NOT IN ('Complete', 'Cancelled', 'Returned', 'Processing', 'Shipped') HAVING count(*) > 0
UNION ALL SELECT 'order_items', 'null_id', count(*) FROM order_items WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'order_items', 'unknown_product', count(*) FROM order_items oi
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = oi.product_id)
    HAVING count(*) > 0"""

DEDUPE_ORDER_ITEMS_SQL = f"""
WITH {_DEDUPED_ITEMS}
SELECT * FROM deduped"""

ORDERS_UPSERT_SQL = f"""
WITH {_DEDUPED_ORDERS}
SELECT * FROM deduped_orders"""

CUSTOMER_HOUSEHOLD_LINKING_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL),
keys AS (
    SELECT DISTINCT id, 'e:' || lower(trim(email)) AS k FROM users
    WHERE id IS NOT NULL AND email IS NOT NULL AND trim(email) <> ''
    UNION
    SELECT DISTINCT id, 'a:' || street_address || chr(1) || postal_code FROM users
    WHERE id IS NOT NULL AND street_address IS NOT NULL AND postal_code IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT id AS customer_id, min(other) AS household_id, count(DISTINCT other) AS household_size
FROM reach GROUP BY id"""

APPROX_TOP_PRODUCTS_SQL = """
WITH r AS (SELECT product_id FROM order_items WHERE product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS est_items FROM r GROUP BY product_id)
SELECT product_id, est_items FROM c
WHERE est_items >= 0.005 * (SELECT count(*) FROM r)
ORDER BY est_items DESC, product_id LIMIT 50"""

NET_REVENUE_BY_MONTH_SQL = f"""
{_ITEMS}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       {q.r2(f"coalesce(sum({q.dec('sale_price')}), 0)")} AS gross_revenue,
       {q.r2(f"coalesce(sum({q.dec('sale_price')}) FILTER (WHERE status = 'Returned'), 0)")} AS returned_revenue,
       {q.r2(f"coalesce(sum({q.dec('sale_price')}) FILTER (WHERE status = 'Cancelled'), 0)")} AS cancelled_revenue,
       {q.r2(f"coalesce(sum({q.dec('sale_price')}) FILTER (WHERE status IS NULL OR status NOT IN ('Returned', 'Cancelled')), 0)")}
           AS net_revenue,
       count(*) FILTER (WHERE status IN ('Returned', 'Cancelled')) AS lost_items
FROM silver_items WHERE order_date IS NOT NULL GROUP BY 1"""

LEAKAGE_BY_BRAND_SQL = f"""
{_ITEMS}
SELECT brand, count(*) AS item_rows, count(*) FILTER (WHERE is_sold_below_cost) AS incidents,
       {q.r2(f"coalesce(sum(abs({q.dec('gross_margin')})) FILTER (WHERE is_sold_below_cost), 0)")} AS leakage,
       {q.round_div("CAST(count(*) FILTER (WHERE is_sold_below_cost) AS HUGEINT) * 10000", "count(*)", 4)}
           AS incident_rate
FROM silver_items GROUP BY brand HAVING count(*) FILTER (WHERE is_sold_below_cost) > 0"""

CHURNED_HIGH_VALUE_OUTCOMES_SQL = f"""
WITH day AS (
    SELECT user_id, {q.utc_day('created_at')} AS d, sum({q.dec('sale_price')}) AS sale FROM order_items
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
run AS (SELECT *, sum(sale) OVER w AS spent, lead(d) OVER w AS next_day FROM day WINDOW w AS (PARTITION BY user_id ORDER BY d)),
lapse AS (
    SELECT user_id, d, d + 91 AS alert, round(spent, 2) AS spent,
           coalesce(lead(d) OVER (PARTITION BY user_id ORDER BY d), DATE '9999-01-01') AS next_lapse
    FROM run WHERE round(spent, 2) > 500 AND d + 91 <= DATE '2025-01-01' AND (next_day IS NULL OR next_day > d + 91)),
outcome AS (
    SELECT l.alert, l.spent, count(day.d) AS days, sum(day.sale) AS sale
    FROM lapse l LEFT JOIN day ON day.user_id = l.user_id AND day.d > l.d AND day.d <= l.next_lapse AND day.d < DATE '2025-01-01'
    GROUP BY l.user_id, l.d, l.alert, l.spent)
SELECT CAST(date_trunc('month', alert) AS DATE) AS lapse_month, count(*) AS lapses, {q.r2('sum(spent)')} AS spend_at_risk,
       count(*) FILTER (WHERE days > 0) AS returned, {q.r2('coalesce(sum(sale), 0)')} AS returned_spend
FROM outcome GROUP BY 1"""
