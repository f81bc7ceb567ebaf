"""Revenue-leakage signals and the combined incident table.

Three signals share one ten-column incident schema:

* ``sold_below_cost``: an enriched item sold under its product's cost;
* ``high_return_customer``: a customer whose returned items exceed a share of
  their orders, valued at returns times the average item price;
* ``churned_high_value``: a lapsed high-value customer, valued at lifetime spend.

Customer rows reuse columns: ``entity_id`` holds the customer id,
``product_name`` the person's name and ``sale_price`` the lifetime spend.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.columns import money, number_text, r2

INCIDENT_SCHEMA = (
    "leakage_type string, entity_id string, order_date date, category string, brand string, "
    "product_name string, sale_price double, cost double, leakage_amount double, leakage_reason string"
)
INCIDENT_COLUMNS = [c.strip().split(" ")[0] for c in INCIDENT_SCHEMA.split(",")]


def leakage_sold_below_cost(items: DataFrame) -> DataFrame:
    """One incident per enriched item row flagged as sold below cost."""
    return items.where(F.col("is_sold_below_cost")).select(
        F.lit("sold_below_cost").alias("leakage_type"),
        F.col("order_item_id").cast("string").alias("entity_id"),
        "order_date",
        "category",
        "brand",
        "product_name",
        "sale_price",
        "cost",
        r2(F.abs(money("gross_margin"))).alias("leakage_amount"),
        F.concat(
            F.lit("Item sold at "), number_text("sale_price"), F.lit(" below cost of "), number_text("cost")
        ).alias("leakage_reason"),
    )


def _customer_incident(c360: DataFrame, kind: str, amount, reason) -> DataFrame:
    return c360.select(
        F.lit(kind).alias("leakage_type"),
        F.col("customer_id").cast("string").alias("entity_id"),
        F.col("last_order_date").alias("order_date"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("brand"),
        F.col("full_name").alias("product_name"),
        F.col("total_spent").alias("sale_price"),
        F.lit(None).cast("double").alias("cost"),
        amount.alias("leakage_amount"),
        reason.alias("leakage_reason"),
    )


def leakage_high_return(c360: DataFrame, max_rate: float = 0.3) -> DataFrame:
    """Customers whose returned items exceed ``max_rate`` of their orders.

    The comparison is exact (``returns > orders * rate`` in decimals), so a rate
    of exactly ``max_rate`` does not qualify; the rate may exceed 1.
    """
    rate = F.lit(Decimal(str(max_rate)))
    qualifying = c360.where((F.col("total_orders") > 0) & (F.col("total_returns") > F.col("total_orders") * rate))
    return _customer_incident(
        qualifying,
        "high_return_customer",
        r2(F.col("total_returns").cast("decimal(20,0)") * money("avg_order_value")),
        F.concat(
            F.lit("Customer has "),
            F.col("total_returns").cast("string"),
            F.lit(" returns out of "),
            F.col("total_orders").cast("string"),
            F.lit(" orders"),
        ),
    )


def leakage_churned_high_value(c360: DataFrame) -> DataFrame:
    """Churned customers in the high-value segment, valued at lifetime spend."""
    qualifying = c360.where(F.col("is_churned") & (F.col("ltv_segment") == F.lit("high_value")))
    return _customer_incident(
        qualifying,
        "churned_high_value",
        F.col("total_spent"),
        F.concat(
            F.lit("High value customer inactive for "),
            F.col("days_since_last_order").cast("string"),
            F.lit(" days"),
        ),
    )


def gold_revenue_leakage(items: DataFrame, c360: DataFrame, max_rate: float = 0.3) -> DataFrame:
    """All three signals in one table, duplicates kept."""
    return (
        leakage_sold_below_cost(items)
        .unionByName(leakage_high_return(c360, max_rate))
        .unionByName(leakage_churned_high_value(c360))
    )
