"""Invariants that tie the pipeline's tables together on the sample shop."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from marginwatch.operators.gold import gold_customer_360, gold_revenue_summary
from marginwatch.operators.leakage import (
    gold_revenue_leakage,
    leakage_churned_high_value,
    leakage_high_return,
    leakage_sold_below_cost,
)
from marginwatch.operators.silver import silver_customers, silver_order_items, silver_orders
from marginwatch.sources.raw import read_raw
from tests.support import data_dir

AS_OF = "2025-01-01"


def _tables(spark, folder):
    raw = {n: read_raw(spark, folder, n) for n in ("users", "products", "shop_orders", "order_items")}
    items = silver_order_items(raw["order_items"], raw["products"])
    customers = silver_customers(raw["users"])
    return raw, items, customers, gold_customer_360(customers, items, AS_OF)


def test_totals_add_up(spark):
    raw, items, customers, c360 = _tables(spark, data_dir("sf0.01"))
    summary = gold_revenue_summary(items)
    totals = summary.agg(
        F.sum("total_items"), F.sum("items_sold_below_cost"), F.sum(F.col("revenue_leakage_amount").cast("decimal(18,2)"))
    ).first()
    below = leakage_sold_below_cost(items)
    below_totals = below.agg(F.count(F.lit(1)), F.sum(F.col("leakage_amount").cast("decimal(18,2)"))).first()
    assert totals[0] == items.count()
    assert totals[1] == below_totals[0]
    assert Decimal(totals[2]) == Decimal(below_totals[1])
    assert c360.count() == customers.count()
    parts = [leakage_sold_below_cost(items), leakage_high_return(c360), leakage_churned_high_value(c360)]
    assert gold_revenue_leakage(items, c360).count() == sum(p.count() for p in parts)


def test_flags_are_never_null(spark):
    raw, items, customers, c360 = _tables(spark, data_dir("odd"))
    checks = [
        (customers, ["is_invalid_age", "is_missing_email"]),
        (silver_orders(raw["shop_orders"]), ["is_invalid_status", "is_returned"]),
        (items, ["is_sold_below_cost"]),
        (c360, ["is_churned", "ltv_segment"]),
    ]
    for df, cols in checks:
        assert df.where(" OR ".join(f"{c} IS NULL" for c in cols)).count() == 0


def test_repartitioned_input_gives_the_same_summary(spark):
    raw, items, _, _ = _tables(spark, data_dir("sf0.01"))
    shuffled = silver_order_items(raw["order_items"].repartition(37), raw["products"].repartition(3))
    a = sorted(map(tuple, gold_revenue_summary(items).collect()), key=repr)
    b = sorted(map(tuple, gold_revenue_summary(shuffled).collect()), key=repr)
    assert a == b
