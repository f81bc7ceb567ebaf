"""Text fragments for the DuckDB reference SQL that tests compare each job with.

DuckDB divides decimals into doubles, so exact quotients are computed on
integers: money in millionths (``micros``) and ``round_div`` rounding an integer
quotient half away from zero. None of this is used by the Spark jobs.
"""

from __future__ import annotations


def utc_day(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,6))"


def micros(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(18,6)) * 1000000 AS HUGEINT)"


def r2(x: str) -> str:
    """Round an exact decimal expression to 2 places, as double."""
    return f"CAST(round({x}, 2) AS DOUBLE)"


def round_div(n: str, d: str, places: int) -> str:
    """n / d (integers) rounded half away from zero to ``places``, as double;
    NULL when d is 0 or NULL."""
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)))"
    return f"CAST({q} AS DOUBLE) / {10 ** places}.0"


def hundredths(x: str) -> str:
    """A double holding a 2-place value, as an integer count of hundredths."""
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def silver_items_cte() -> str:
    su = micros("oi.sale_price")
    cu = micros("p.cost")
    return f"""silver_items AS (
    SELECT oi.id AS order_item_id, oi.order_id, oi.user_id AS customer_id, oi.product_id, oi.status,
           {utc_day('oi.created_at')} AS order_date,
           oi.sale_price, p.cost, p.category, p.brand, p.name AS product_name, p.retail_price,
           {r2(dec('oi.sale_price') + ' - ' + dec('p.cost'))} AS gross_margin,
           {round_div(f'(({su}) - ({cu})) * 10000', su, 2)} AS margin_pct,
           coalesce(oi.sale_price < p.cost, false) AS is_sold_below_cost
    FROM order_items oi LEFT JOIN products p ON oi.product_id = p.id
    WHERE oi.id IS NOT NULL)"""


def silver_customers_cte() -> str:
    return f"""silver_customers AS (
    SELECT id AS customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
           lower(gender) AS gender, age, city, state, country, {utc_day('created_at')} AS signup_date,
           traffic_source, coalesce(age < 18 OR age > 100, false) AS is_invalid_age,
           email IS NULL AS is_missing_email
    FROM users WHERE id IS NOT NULL)"""


def customer_metrics_cte(items: str = "silver_items", name: str = "customer_metrics") -> str:
    return f"""{name} AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           {r2(f"sum({dec('sale_price')})")} AS total_spent,
           {round_div(f"sum({micros('sale_price')})", f"count(sale_price) * 10000", 2)} AS avg_order_value,
           max(order_date) AS last_order_date,
           min(order_date) AS first_order_date,
           CAST(date_diff('day', min(order_date), max(order_date)) AS BIGINT) AS customer_lifespan_days,
           count(*) FILTER (WHERE status = 'Returned') AS total_returns,
           {r2(f"sum({dec('gross_margin')})")} AS total_margin_generated
    FROM {items} GROUP BY customer_id)"""


def customer_360_cte(as_of: str, customers: str = "silver_customers", metrics: str = "customer_metrics",
                     name: str = "c360") -> str:
    spent = "coalesce(m.total_spent, 0.0)"
    days = f"CAST(date_diff('day', m.last_order_date, DATE '{as_of}') AS BIGINT)"
    return f"""{name} AS (
    SELECT c.customer_id, c.full_name, c.email, c.gender, c.age, c.city, c.state, c.country, c.signup_date,
           c.traffic_source,
           coalesce(m.total_orders, 0) AS total_orders,
           {spent} AS total_spent,
           coalesce(m.avg_order_value, 0.0) AS avg_order_value,
           m.last_order_date, m.first_order_date,
           coalesce(m.customer_lifespan_days, 0) AS customer_lifespan_days,
           coalesce(m.total_returns, 0) AS total_returns,
           coalesce(m.total_margin_generated, 0.0) AS total_margin_generated,
           {days} AS days_since_last_order,
           coalesce({days} > 90, false) AS is_churned,
           CASE WHEN {spent} > 500 THEN 'high_value' WHEN {spent} > 200 THEN 'mid_value' ELSE 'low_value' END
               AS ltv_segment
    FROM {customers} c LEFT JOIN {metrics} m ON c.customer_id = m.customer_id)"""


def number_text(x: str) -> str:
    return f"regexp_replace(CAST({dec(x)} AS VARCHAR), '\\.?0+$', '')"


def leakage_cte(items: str = "silver_items", c360: str = "c360", name: str = "leakage") -> str:
    return f"""{name} AS (
    SELECT 'sold_below_cost' AS leakage_type, CAST(order_item_id AS VARCHAR) AS entity_id, order_date,
           category, brand, product_name, sale_price, cost,
           {r2(f"abs({dec('gross_margin')})")} AS leakage_amount,
           'Item sold at ' || {number_text('sale_price')} || ' below cost of ' || {number_text('cost')}
               AS leakage_reason
    FROM {items} WHERE is_sold_below_cost
    UNION ALL
    SELECT 'high_return_customer', CAST(customer_id AS VARCHAR), last_order_date, CAST(NULL AS VARCHAR),
           CAST(NULL AS VARCHAR), full_name, total_spent, CAST(NULL AS DOUBLE),
           {r2(f"CAST(total_returns AS DECIMAL(20,0)) * {dec('avg_order_value')}")},
           'Customer has ' || CAST(total_returns AS VARCHAR) || ' returns out of '
               || CAST(total_orders AS VARCHAR) || ' orders'
    FROM {c360} WHERE total_orders > 0 AND total_returns * 10 > total_orders * 3
    UNION ALL
    SELECT 'churned_high_value', CAST(customer_id AS VARCHAR), last_order_date, CAST(NULL AS VARCHAR),
           CAST(NULL AS VARCHAR), full_name, total_spent, CAST(NULL AS DOUBLE), total_spent,
           'High value customer inactive for ' || CAST(days_since_last_order AS VARCHAR) || ' days'
    FROM {c360} WHERE is_churned AND ltv_segment = 'high_value')"""


def revenue_summary_select(items: str = "silver_items") -> str:
    return f"""SELECT order_date,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_items,
       {r2(f"sum({dec('sale_price')})")} AS total_revenue,
       {r2(f"sum({dec('gross_margin')})")} AS total_margin,
       {round_div(f"sum({hundredths('margin_pct')})", "count(margin_pct)", 2)} AS avg_margin_pct,
       count(*) FILTER (WHERE is_sold_below_cost) AS items_sold_below_cost,
       {r2(f"coalesce(sum(abs({dec('gross_margin')})) FILTER (WHERE is_sold_below_cost), 0)")}
           AS revenue_leakage_amount
FROM {items} GROUP BY order_date"""
