"""A hand-worked shop (all rows invented for the test) pins the edge rules:
NULL keys, inclusive and strict bounds, half-cent rounding, zero prices,
unknown products and customers who never bought."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginwatch.operators.gold import gold_customer_360, gold_revenue_summary
from marginwatch.operators.leakage import gold_revenue_leakage
from marginwatch.operators.silver import silver_customers, silver_order_items, silver_orders, silver_products

AS_OF = dt.date(2024, 6, 30)
T = dt.datetime


def ts(day, *hms):
    return T.fromisoformat(day).replace(tzinfo=dt.timezone.utc) if not hms else T(*hms, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    users = spark.createDataFrame(
        [
            (1, "Ada", "One", "a@example.com", "F", 18),
            (2, "Bo", "Two", None, "M", 17),
            (3, "Cy", None, "c@example.com", "M", 100),
            (4, "Di", "Four", "", "F", 101),
            (5, "Ed", "Five", "e@example.com", None, None),
            (None, "No", "Key", "n@example.com", "F", 30),
        ],
        "id bigint, first_name string, last_name string, email string, gender string, age bigint",
    ).select(
        "*",
        F.lit("X").alias("city"),
        F.lit("Y").alias("state"),
        F.lit("Z").alias("country"),
        F.lit(ts("2024-01-01T00:00:00")).alias("created_at"),
        F.lit("Search").alias("traffic_source"),
    )
    products = spark.createDataFrame(
        [
            (10, "Coat", 120.0, 200.0),
            (11, "Shirt", 20.0, 50.0),
            (12, "Cap", 10.005, 49.996),
            (13, "Gift", 5.0, 0.0),
            (14, "Belt", None, 30.0),
            (15, "Sock", 1.0, None),
            (None, "Ghost", 1.0, 2.0),
        ],
        "id bigint, name string, cost double, retail_price double",
    ).select("*", F.lit("C").alias("category"), F.lit("B").alias("brand"), F.lit("D").alias("department"))
    orders = spark.createDataFrame(
        [
            (100, 1, "Returned", ts("2024-03-31T23:59:59"), ts("2024-04-05T00:00:00"), ts("2024-04-01T00:00:00"), 2),
            (101, 2, "Complete", ts("2024-04-01T00:00:00"), None, ts("2024-04-02T00:00:00"), 1),
            (102, 3, "Returned", ts("2024-06-01T00:00:00"), None, ts("2024-06-02T00:00:00"), 2),
            (103, 4, "Cancelled", ts("2024-06-01T00:00:00"), None, None, 2),
            (104, 4, None, ts("2024-06-02T00:00:00"), None, None, 1),
            (105, 5, "Shipped", ts("2024-06-03T00:00:00"), None, ts("2024-06-04T00:00:00"), 1),
            (None, 1, "Lost", ts("2024-06-03T00:00:00"), None, None, 1),
        ],
        "order_id bigint, user_id bigint, status string, created_at timestamp, returned_at timestamp, "
        "shipped_at timestamp, num_of_item bigint",
    )
    items = spark.createDataFrame(
        [
            (1, 100, 1, 10, "Returned", ts("2024-03-31T23:59:59"), 300.0),
            (2, 100, 1, 10, "Returned", ts("2024-03-31T23:59:59"), 200.01),
            (3, 101, 2, 10, "Complete", ts("2024-04-01T00:00:00"), 500.0),
            (4, 102, 3, 12, "Returned", ts("2024-06-01T00:00:00"), 9.0),
            (5, 102, 3, 13, "Complete", ts("2024-06-01T00:00:00"), 0.0),
            (6, 103, 4, 14, "Cancelled", ts("2024-06-01T00:00:00"), 180.0),
            (7, 103, 4, 11, "Cancelled", ts("2024-06-01T00:00:00"), 20.0),
            (8, 104, 4, 99, "Processing", ts("2024-06-02T00:00:00"), None),
            (None, 101, 2, 10, "Complete", ts("2024-04-01T00:00:00"), 999.0),
        ],
        "id bigint, order_id bigint, user_id bigint, product_id bigint, status string, created_at timestamp, "
        "sale_price double",
    )
    customers = silver_customers(users)
    enriched = silver_order_items(items, products)
    c360 = gold_customer_360(customers, enriched, AS_OF)
    return {
        "users": users,
        "products": products,
        "orders": orders,
        "items": items,
        "customers": customers,
        "enriched": enriched,
        "c360": c360,
    }


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_customers(shop):
    assert rows(shop["customers"], "customer_id", "full_name", "gender", "is_invalid_age", "is_missing_email") == sorted(
        [
            (1, "Ada One", "f", False, False),
            (2, "Bo Two", "m", True, True),
            (3, None, "m", False, False),
            (4, "Di Four", "f", True, False),
            (5, "Ed Five", None, False, False),
        ],
        key=repr,
    )


def test_silver_products_round_from_unrounded_prices(shop):
    got = rows(
        silver_products(shop["products"]),
        "product_id", "cost", "retail_price", "expected_margin", "expected_margin_pct", "price_tier",
    )
    assert got == sorted(
        [
            (10, 120.0, 200.0, 80.0, 40.0, "premium"),
            (11, 20.0, 50.0, 30.0, 60.0, "mid_range"),
            (12, 10.01, 50.0, 39.99, 79.99, "budget"),
            (13, 5.0, 0.0, -5.0, None, "budget"),
        ],
        key=repr,
    )


def test_silver_orders_flags(shop):
    got = rows(silver_orders(shop["orders"]), "order_id", "order_date", "is_invalid_status", "is_returned")
    assert got[0] == (100, dt.date(2024, 3, 31), False, True)
    assert [r[2] for r in got] == [False] * 6


def test_enriched_items(shop):
    got = rows(shop["enriched"], "order_item_id", "product_name", "gross_margin", "margin_pct", "is_sold_below_cost")
    assert got == sorted(
        [
            (1, "Coat", 180.0, 60.0, False),
            (2, "Coat", 80.01, 40.0, False),
            (3, "Coat", 380.0, 76.0, False),
            (4, "Cap", -1.01, -11.17, True),
            (5, "Gift", -5.0, None, True),
            (6, "Belt", None, None, False),
            (7, "Shirt", 0.0, 0.0, False),
            (8, None, None, None, False),
        ],
        key=repr,
    )


def test_revenue_summary_newest_first(shop):
    got = [tuple(r) for r in gold_revenue_summary(shop["enriched"]).collect()]
    assert got == [
        (dt.date(2024, 6, 2), 1, 1, None, None, None, 0, 0.0),
        (dt.date(2024, 6, 1), 2, 4, 209.0, -6.01, -5.59, 2, 6.01),
        (dt.date(2024, 4, 1), 1, 1, 500.0, 380.0, 76.0, 0, 0.0),
        (dt.date(2024, 3, 31), 1, 2, 500.01, 260.01, 50.0, 0, 0.0),
    ]


def test_customer_360_bounds(shop):
    got = rows(
        shop["c360"],
        "customer_id", "total_orders", "total_spent", "avg_order_value", "customer_lifespan_days",
        "total_returns", "total_margin_generated", "days_since_last_order", "is_churned", "ltv_segment",
    )
    assert got == sorted(
        [
            (1, 1, 500.01, 250.01, 0, 2, 260.01, 91, True, "high_value"),
            (2, 1, 500.0, 500.0, 0, 0, 380.0, 90, False, "mid_value"),
            (3, 1, 9.0, 4.5, 0, 1, -6.01, 29, False, "low_value"),
            (4, 2, 200.0, 100.0, 1, 0, 0.0, 28, False, "low_value"),
            (5, 0, 0.0, 0.0, 0, 0, 0.0, None, False, "low_value"),
        ],
        key=repr,
    )


def test_duplicate_product_doubles_its_items_not_its_orders(spark, shop):
    twice = shop["products"].unionByName(shop["products"].where("id = 10"))
    enriched = silver_order_items(shop["items"], twice)
    assert enriched.where("product_id = 10").count() == 6
    day = {r["order_date"]: r for r in gold_revenue_summary(enriched).collect()}[dt.date(2024, 3, 31)]
    assert (day["total_orders"], day["total_items"], day["total_revenue"]) == (1, 4, 1000.02)


def test_item_after_the_run_date_gives_negative_recency(spark, shop):
    late = spark.createDataFrame(
        [(9, 105, 5, 11, "Complete", ts("2024-07-10T00:00:00"), 30.0)], shop["items"].schema
    )
    c360 = gold_customer_360(shop["customers"], silver_order_items(shop["items"].unionByName(late), shop["products"]), AS_OF)
    row = c360.where("customer_id = 5").first()
    assert (row["days_since_last_order"], row["is_churned"]) == (-10, False)


def test_return_share_must_exceed_thirty_percent(spark, shop):
    def customer_with_returns(returned):
        rows = [
            (1000 + k, 500 + k, 1, 11, "Returned" if k < returned else "Complete", ts("2024-06-10T00:00:00"), 40.0)
            for k in range(10)
        ]
        items = spark.createDataFrame(rows, shop["items"].schema)
        c360 = gold_customer_360(shop["customers"], silver_order_items(items, shop["products"]), AS_OF)
        leakage = gold_revenue_leakage(silver_order_items(items, shop["products"]), c360)
        return leakage.where("leakage_type = 'high_return_customer'").count()

    assert customer_with_returns(3) == 0
    assert customer_with_returns(4) == 1


def test_moving_an_item_splits_its_order_over_two_days(spark, shop):
    moved = shop["items"].withColumn(
        "created_at", F.when(F.col("id") == 2, F.lit(ts("2024-04-01T00:00:00"))).otherwise(F.col("created_at"))
    )
    enriched = silver_order_items(moved, shop["products"])
    days = {r["order_date"]: r["total_orders"] for r in gold_revenue_summary(enriched).collect()}
    assert days[dt.date(2024, 3, 31)] == 1 and days[dt.date(2024, 4, 1)] == 2
    ada = gold_customer_360(shop["customers"], enriched, AS_OF).where("customer_id = 1").first()
    assert (ada["days_since_last_order"], ada["is_churned"]) == (90, False)


def test_item_without_a_date_forms_its_own_day(spark, shop):
    undated = spark.createDataFrame([(9, 105, 5, 11, "Complete", None, 30.0)], shop["items"].schema)
    enriched = silver_order_items(shop["items"].unionByName(undated), shop["products"])
    rows = [tuple(r) for r in gold_revenue_summary(enriched).collect()]
    assert rows[-1][:3] == (None, 1, 1)
