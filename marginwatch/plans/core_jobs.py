"""Runnable jobs of the leakage pipeline, one per table or report.

Every job takes a SparkSession and the folder holding the raw extracts
(``users``, ``products``, ``shop_orders``, ``order_items``), builds its result
with the operators, writes the tables its step owns into the warehouse (see
:mod:`marginwatch.sources.store`) and returns a DataFrame.

Jobs use the run date ``RUN_DATE`` unless given another; the library functions
themselves default to today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.operators.gold import customer_order_metrics, gold_customer_360, gold_revenue_summary
from marginwatch.operators.leakage import (
    gold_revenue_leakage,
    leakage_churned_high_value,
    leakage_high_return,
    leakage_sold_below_cost,
)
from marginwatch.operators.quality import failed_checks, quality_checks
from marginwatch.operators.reports import leakage_report, print_lines, report_leakage_summary, report_top_churned
from marginwatch.operators.silver import silver_customers, silver_order_items, silver_orders, silver_products
from marginwatch.plans import sqltext as q
from marginwatch.plans.refresh import bronze_ingest, refresh_leakage_summary, rerun_after_stop
from marginwatch.sources.raw import RAW_TABLES, read_raw, schema_report
from marginwatch.sources.store import TableStore, dataset_root

RUN_DATE = dt.date(2025, 1, 1)


class Inputs:
    """Raw extracts of one folder plus the warehouse those jobs write to."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.store = TableStore(spark, dataset_root(spark, data_dir))

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def customers(self) -> DataFrame:
        return silver_customers(self.raw("users"))

    def items(self) -> DataFrame:
        return silver_order_items(self.raw("order_items"), self.raw("products"))

    def stored_items(self) -> DataFrame:
        """Enriched items written once, so several gold tables scan them cheaply."""
        return self.store.write(self.items(), "silver", "order_items")

    def customer_360(self, items: DataFrame | None = None) -> DataFrame:
        """Customer 360, written to gold and read back (it feeds two signals)."""
        items = self.items() if items is None else items
        return self.store.write(gold_customer_360(self.customers(), items, self.as_of), "gold", "customer_360")

    def leakage(self) -> DataFrame:
        items = self.stored_items()
        c360 = self.customer_360(items)
        return self.store.write(gold_revenue_leakage(items, c360), "gold", "revenue_leakage")


# ---------------------------------------------------------------- bronze

def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the raw extracts into bronze; one row per table with its row count."""
    inputs = Inputs(spark, data_dir)
    stored = bronze_ingest(spark, data_dir, inputs.store)
    rows = [(name, int(stored[name].count())) for name in RAW_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _bronze_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.store.write(read_raw(spark, data_dir, name), "bronze", name)


def bronze_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users extract snapshotted unchanged into bronze."""
    return _bronze_table(spark, data_dir, "users")


def bronze_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products extract snapshotted unchanged into bronze."""
    return _bronze_table(spark, data_dir, "products")


def bronze_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders extract snapshotted unchanged into bronze."""
    return _bronze_table(spark, data_dir, "shop_orders")


def bronze_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order items extract snapshotted unchanged into bronze."""
    return _bronze_table(spark, data_dir, "order_items")


def raw_schema_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns of each raw extract, expected against found type."""
    return schema_report(spark, data_dir)


# ---------------------------------------------------------------- silver

def silver_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.store.write(inputs.customers(), "silver", "customers")


def silver_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.store.write(silver_orders(inputs.raw("shop_orders")), "silver", "orders")


def silver_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stored_items()


def silver_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.store.write(silver_products(inputs.raw("products")), "silver", "products")


# ---------------------------------------------------------------- gold

def gold_revenue_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    stored = inputs.store.write(gold_revenue_summary(inputs.items()), "gold", "revenue_summary")
    return stored.orderBy(F.col("order_date").desc_nulls_last())


def customer_order_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_metrics(Inputs(spark, data_dir).items())


def gold_customer_360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).customer_360()


# ---------------------------------------------------------------- leakage

def leakage_sold_below_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage_sold_below_cost(Inputs(spark, data_dir).items())


def leakage_high_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return leakage_high_return(gold_customer_360(inputs.customers(), inputs.items(), inputs.as_of))


def leakage_churned_high_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return leakage_churned_high_value(gold_customer_360(inputs.customers(), inputs.items(), inputs.as_of))


def gold_revenue_leakage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).leakage()


def report_leakage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_leakage_summary(Inputs(spark, data_dir).leakage())


def report_top_churned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return report_top_churned(gold_customer_360(inputs.customers(), inputs.items(), inputs.as_of))


def leakage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the report that ends a refresh; one row per line."""
    inputs = Inputs(spark, data_dir)
    leakage = inputs.leakage()
    report = inputs.store.write(leakage_report(leakage, inputs.store.read("gold", "customer_360")), "report", "leakage_report")
    print_lines(report)
    return report


# ---------------------------------------------------------------- quality

def _check_results(inputs: Inputs) -> DataFrame:
    """The four checks over the silver and gold tables of this input.

    Enriched items and customer 360 feed several tables, so they are stored
    once and scanned from storage; the checked tables themselves are counted
    straight from their plans in one job.
    """
    items = inputs.stored_items()
    c360 = inputs.customer_360(items)
    return quality_checks(
        {
            "silver_customers": inputs.customers(),
            "silver_orders": silver_orders(inputs.raw("shop_orders")),
            "gold_revenue_summary": gold_revenue_summary(items),
            "gold_revenue_leakage": gold_revenue_leakage(items, c360),
        }
    )


def quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four rule results with observed counts and verdicts."""
    return _check_results(Inputs(spark, data_dir))


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed checks after all were evaluated (empty when the gate opens).

    :func:`~marginwatch.operators.quality.enforce_quality` raises on the same
    results; this job returns them so a scheduler can show what blocked the run.
    """
    return failed_checks(_check_results(Inputs(spark, data_dir)))


# ---------------------------------------------------------------- refresh

def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return refresh_leakage_summary(spark, data_dir, inputs.store, inputs.as_of)


def full_refresh_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return rerun_after_stop(spark, data_dir, inputs.store, inputs.as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB, for tests)

AS_OF = RUN_DATE.isoformat()

SILVER_CUSTOMERS_SQL = f"""
WITH {q.silver_customers_cte()}
SELECT customer_id, first_name, last_name, full_name, email, gender, age, city, state, country, signup_date,
       traffic_source, is_invalid_age, is_missing_email
FROM silver_customers"""

SILVER_ORDERS_SQL = f"""
SELECT order_id, user_id AS customer_id, status, {q.utc_day('created_at')} AS order_date,
       {q.utc_day('returned_at')} AS returned_date, {q.utc_day('shipped_at')} AS shipped_date, num_of_item,
       coalesce(status NOT IN ('Complete', 'Cancelled', 'Returned', 'Processing', 'Shipped'), false)
           AS is_invalid_status,
       returned_at IS NOT NULL AS is_returned
FROM shop_orders WHERE order_id IS NOT NULL"""

SILVER_ORDER_ITEMS_SQL = f"""
WITH {q.silver_items_cte()}
SELECT * FROM silver_items"""

SILVER_PRODUCTS_SQL = f"""
SELECT id AS product_id, name AS product_name, category, brand, department,
       {q.r2(q.dec('cost'))} AS cost, {q.r2(q.dec('retail_price'))} AS retail_price,
       {q.r2(q.dec('retail_price') + ' - ' + q.dec('cost'))} AS expected_margin,
       {q.round_div(f"(({q.micros('retail_price')}) - ({q.micros('cost')})) * 10000", q.micros('retail_price'), 2)}
           AS expected_margin_pct,
       CASE WHEN retail_price >= 200 THEN 'premium' WHEN retail_price >= 50 THEN 'mid_range' ELSE 'budget' END
           AS price_tier
FROM products WHERE id IS NOT NULL AND cost IS NOT NULL AND retail_price IS NOT NULL"""

GOLD_REVENUE_SUMMARY_SQL = f"""
WITH {q.silver_items_cte()}
{q.revenue_summary_select()}
ORDER BY order_date DESC NULLS LAST"""

CUSTOMER_ORDER_METRICS_SQL = f"""
WITH {q.silver_items_cte()}, {q.customer_metrics_cte()}
SELECT * FROM customer_metrics"""

_C360_WITH = (
    f"WITH {q.silver_items_cte()}, {q.silver_customers_cte()}, "
    f"{q.customer_metrics_cte()}, {q.customer_360_cte(AS_OF)}"
)

GOLD_CUSTOMER_360_SQL = f"""
{_C360_WITH}
SELECT * FROM c360"""

_LEAKAGE_WITH = f"{_C360_WITH}, {q.leakage_cte()}"

LEAKAGE_SOLD_BELOW_COST_SQL = f"""
{_LEAKAGE_WITH}
SELECT * FROM leakage WHERE leakage_type = 'sold_below_cost'"""

LEAKAGE_HIGH_RETURN_SQL = f"""
{_LEAKAGE_WITH}
SELECT * FROM leakage WHERE leakage_type = 'high_return_customer'"""

LEAKAGE_CHURNED_HIGH_VALUE_SQL = f"""
{_LEAKAGE_WITH}
SELECT * FROM leakage WHERE leakage_type = 'churned_high_value'"""

GOLD_REVENUE_LEAKAGE_SQL = f"""
{_LEAKAGE_WITH}
SELECT * FROM leakage"""

LEAKAGE_SUMMARY_SQL = f"""
{_LEAKAGE_WITH}
SELECT leakage_type, count(*) AS total_incidents, {q.r2(f"sum({q.dec('leakage_amount')})")} AS total_leakage
FROM leakage GROUP BY leakage_type
ORDER BY total_leakage DESC, leakage_type"""

TOP_CHURNED_SQL = f"""
{_C360_WITH}
SELECT full_name, total_spent, days_since_last_order FROM c360
WHERE is_churned AND ltv_segment = 'high_value'
ORDER BY total_spent DESC, customer_id, full_name
LIMIT 5"""

QUALITY_CHECKS_SQL = f"""
{_LEAKAGE_WITH},
summary AS ({q.revenue_summary_select()}),
observed AS (
    SELECT 1 AS pos, 'silver_customers_no_nulls' AS check_name, 'eq' AS rule, 0 AS expected,
           (SELECT count(*) FROM silver_customers WHERE customer_id IS NULL) AS observed
    UNION ALL
    SELECT 2, 'silver_orders_valid_status', 'eq', 0,
           (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL
                AND status NOT IN ('Complete', 'Cancelled', 'Returned', 'Processing', 'Shipped'))
    UNION ALL
    SELECT 3, 'gold_revenue_summary_has_data', 'min', 1, (SELECT count(*) FROM summary)
    UNION ALL
    SELECT 4, 'gold_leakage_has_signals', 'min', 1, (SELECT count(*) FROM leakage))
SELECT check_name, rule, CAST(expected AS BIGINT) AS expected, CAST(observed AS BIGINT) AS observed,
       CASE WHEN rule = 'eq' THEN observed = expected ELSE observed >= expected END AS passed
FROM observed ORDER BY pos"""

QUALITY_GATE_SQL = f"""
SELECT * FROM ({QUALITY_CHECKS_SQL}) WHERE NOT passed"""

BRONZE_USERS_SQL = "SELECT * FROM users"
BRONZE_PRODUCTS_SQL = "SELECT * FROM products"
BRONZE_ORDERS_SQL = "SELECT * FROM shop_orders"
BRONZE_ORDER_ITEMS_SQL = "SELECT * FROM order_items"

BRONZE_INGEST_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items"""

FULL_REFRESH_RERUN_SQL = f"""
{_LEAKAGE_WITH},
summary AS ({q.revenue_summary_select()})
SELECT * FROM (
    SELECT 'bronze' AS layer, 'users' AS table_name, (SELECT count(*) FROM users) AS row_count
    UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM products)
    UNION ALL SELECT 'bronze', 'shop_orders', (SELECT count(*) FROM shop_orders)
    UNION ALL SELECT 'bronze', 'order_items', (SELECT count(*) FROM order_items)
    UNION ALL SELECT 'silver', 'customers', (SELECT count(*) FROM silver_customers)
    UNION ALL SELECT 'silver', 'orders', (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'silver', 'order_items', (SELECT count(*) FROM silver_items)
    UNION ALL SELECT 'silver', 'products',
        (SELECT count(*) FROM products WHERE id IS NOT NULL AND cost IS NOT NULL AND retail_price IS NOT NULL)
    UNION ALL SELECT 'gold', 'revenue_summary', (SELECT count(*) FROM summary)
    UNION ALL SELECT 'gold', 'customer_360', (SELECT count(*) FROM c360)
    UNION ALL SELECT 'gold', 'revenue_leakage', (SELECT count(*) FROM leakage))"""
