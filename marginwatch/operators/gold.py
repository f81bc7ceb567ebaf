"""Gold layer: daily revenue summary, per-customer metrics and customer 360.

All sums run over exact decimals (six places), so totals do not depend on how
rows are partitioned; each result is rounded half away from zero once.
Aggregations are plain ``groupBy().agg()``: Spark combines partial aggregates
map-side, so a hot customer or a peak day costs one row per partition in the
shuffle, and the exact distinct-order count is planned as a two-level
aggregation keyed by (group, order id) first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.columns import flag, money, r2, safe_ratio


def exact_mean(c: str | Column) -> Column:
    """Mean of non-NULL values as an exact decimal quotient; NULL when none."""
    m = money(c)
    return safe_ratio(F.sum(m), F.count(m))


def leakage_of(is_flagged: str | Column, margin: str | Column) -> Column:
    """Sum of absolute margins of flagged rows, rounded; 0 when none."""
    flagged = F.col(is_flagged) if isinstance(is_flagged, str) else is_flagged
    return r2(F.coalesce(F.sum(F.when(flagged, F.abs(money(margin)))), F.lit(0).cast("decimal(18,6)")))


def daily_measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        r2(F.sum(money("sale_price"))).alias("total_revenue"),
        r2(F.sum(money("gross_margin"))).alias("total_margin"),
        r2(exact_mean("margin_pct")).alias("avg_margin_pct"),
        F.count_if(F.col("is_sold_below_cost")).alias("items_sold_below_cost"),
        leakage_of("is_sold_below_cost", "gross_margin").alias("revenue_leakage_amount"),
    ]


def gold_revenue_summary(items: DataFrame) -> DataFrame:
    """One row per item date (NULL date its own row): distinct orders, items,
    revenue, margin, mean margin percentage and below-cost loss; newest first."""
    return items.groupBy("order_date").agg(*daily_measures()).orderBy(F.col("order_date").desc_nulls_last())


def customer_measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("total_orders"),
        r2(F.sum(money("sale_price"))).alias("total_spent"),
        r2(exact_mean("sale_price")).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        F.datediff(F.max("order_date"), F.min("order_date")).cast("bigint").alias("customer_lifespan_days"),
        F.count_if(F.col("status") == F.lit("Returned")).alias("total_returns"),
        r2(F.sum(money("gross_margin"))).alias("total_margin_generated"),
    ]


def customer_order_metrics(items: DataFrame) -> DataFrame:
    """Lifetime purchase measures per customer id (NULL id its own row).

    ``avg_order_value`` is the mean price per item row, and ``total_returns``
    counts returned items, not orders.
    """
    return items.groupBy("customer_id").agg(*customer_measures())


PROFILE_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "gender",
    "age",
    "city",
    "state",
    "country",
    "signup_date",
    "traffic_source",
]

# Measures that are 0 for a customer without items; the order dates stay NULL.
ZERO_FILLED = {
    "total_orders": "bigint",
    "total_spent": "double",
    "avg_order_value": "double",
    "customer_lifespan_days": "bigint",
    "total_returns": "bigint",
    "total_margin_generated": "double",
}


def zero_filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast(ZERO_FILLED[name])).alias(name)


def as_of_column(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def customer_360_from_metrics(
    customers: DataFrame,
    metrics: DataFrame,
    as_of: dt.date | str | None = None,
    churn_days: int = 90,
    high_value: float = 500,
    mid_value: float = 200,
) -> DataFrame:
    """Join profiles to precomputed metrics and derive recency, churn and segment."""
    joined = customers.select(*PROFILE_COLUMNS).join(metrics, "customer_id", "left")
    days = F.datediff(as_of_column(as_of), F.col("last_order_date")).cast("bigint")
    spent = F.coalesce(F.col("total_spent"), F.lit(0.0))
    return joined.select(
        *PROFILE_COLUMNS,
        zero_filled("total_orders"),
        spent.alias("total_spent"),
        zero_filled("avg_order_value"),
        "last_order_date",
        "first_order_date",
        zero_filled("customer_lifespan_days"),
        zero_filled("total_returns"),
        zero_filled("total_margin_generated"),
        days.alias("days_since_last_order"),
        flag(days > churn_days).alias("is_churned"),
        F.when(spent > high_value, F.lit("high_value"))
        .when(spent > mid_value, F.lit("mid_value"))
        .otherwise(F.lit("low_value"))
        .alias("ltv_segment"),
    )


def gold_customer_360(
    customers: DataFrame,
    items: DataFrame,
    as_of: dt.date | str | None = None,
    churn_days: int = 90,
    high_value: float = 500,
    mid_value: float = 200,
) -> DataFrame:
    """One row per silver customer row: profile, lifetime measures (0 for a
    customer who never bought), days since the last item, churn flag (strictly
    more than ``churn_days``) and value segment (strictly above the bounds).

    ``as_of`` replaces "today"; it does not filter later items, so a future
    item gives a negative recency.
    """
    metrics = customer_order_metrics(items.where(F.col("customer_id").isNotNull()))
    return customer_360_from_metrics(customers, metrics, as_of, churn_days, high_value, mid_value)
