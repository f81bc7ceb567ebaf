"""Silver layer: cleaned customers, orders, products and enriched order items.

Each function is a pure DataFrame transformation of built-in expressions. None
deduplicates: repeated source rows stay repeated, as the shop's reports expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.columns import (
    flag,
    is_invalid_status,
    money,
    r2,
    safe_ratio,
    utc_date,
)



def hundred():
    """100 as a narrow decimal, so percentage quotients keep 15 decimal places."""
    return F.lit(100).cast("decimal(3,0)")


def silver_customers(users: DataFrame, min_age: int = 18, max_age: int = 100) -> DataFrame:
    """Users with an id, a full name, lower-case gender and two quality flags.

    ``is_invalid_age`` is true outside ``min_age..max_age`` (inclusive) and false
    for an unknown age; ``is_missing_email`` is true only for a NULL address.
    """
    return users.where(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("customer_id"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        F.lower("gender").alias("gender"),
        F.col("age").cast("bigint").alias("age"),
        "city",
        "state",
        "country",
        utc_date("created_at").alias("signup_date"),
        "traffic_source",
        flag(~F.col("age").between(min_age, max_age)).alias("is_invalid_age"),
        F.col("email").isNull().alias("is_missing_email"),
    )


def silver_orders(orders: DataFrame) -> DataFrame:
    """Orders with an id, calendar dates and flags for unknown status and returns."""
    return orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("customer_id"),
        "status",
        utc_date("created_at").alias("order_date"),
        utc_date("returned_at").alias("returned_date"),
        utc_date("shipped_at").alias("shipped_date"),
        F.col("num_of_item").cast("bigint").alias("num_of_item"),
        is_invalid_status("status").alias("is_invalid_status"),
        F.col("returned_at").isNotNull().alias("is_returned"),
    )


def product_lookup(products: DataFrame) -> DataFrame:
    """Every raw catalogue row keyed by product id, incomplete rows included."""
    return products.select(
        F.col("id").alias("_product_key"),
        "cost",
        "category",
        "brand",
        F.col("name").alias("product_name"),
        "retail_price",
    )


def silver_order_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with an id, enriched with their product's cost, realised margin and
    a below-cost flag.

    Items join the raw catalogue (left outer), so a product id listed twice
    doubles its items and unmatched items keep NULL product columns. Margins are
    exact decimals rounded half away from zero; the flag compares unrounded
    prices.
    """
    items = order_items.where(F.col("id").isNotNull())
    joined = items.join(product_lookup(products), items["product_id"] == F.col("_product_key"), "left")
    sale = money("sale_price")
    cost = money("cost")
    return joined.select(
        F.col("id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        "status",
        utc_date("created_at").alias("order_date"),
        F.col("sale_price").cast("double").alias("sale_price"),
        F.col("cost").cast("double").alias("cost"),
        "category",
        "brand",
        "product_name",
        F.col("retail_price").cast("double").alias("retail_price"),
        r2(sale - cost).alias("gross_margin"),
        r2(safe_ratio((sale - cost) * hundred(), sale)).alias("margin_pct"),
        flag(F.col("sale_price") < F.col("cost")).alias("is_sold_below_cost"),
    )


def price_tier(retail_price, premium: float = 200, mid_range: float = 50):
    """``premium`` at ``premium`` or more, ``mid_range`` at ``mid_range`` or more,
    else ``budget``; NULL for an unknown price."""
    return (
        F.when(retail_price >= premium, F.lit("premium"))
        .when(retail_price >= mid_range, F.lit("mid_range"))
        .when(retail_price.isNotNull(), F.lit("budget"))
    )


def silver_products(products: DataFrame, premium: float = 200, mid_range: float = 50) -> DataFrame:
    """Complete catalogue rows with rounded prices, expected list margin and tier.

    Margin and tier are computed from the unrounded prices in the same select,
    so rounding the output columns never feeds back into them.
    """
    complete = products.where(
        F.col("id").isNotNull() & F.col("cost").isNotNull() & F.col("retail_price").isNotNull()
    )
    cost = money("cost")
    retail = money("retail_price")
    return complete.select(
        F.col("id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        "brand",
        "department",
        r2(cost).alias("cost"),
        r2(retail).alias("retail_price"),
        r2(retail - cost).alias("expected_margin"),
        r2(safe_ratio((retail - cost) * hundred(), retail)).alias("expected_margin_pct"),
        price_tier(F.col("retail_price"), premium, mid_range).alias("price_tier"),
    )
