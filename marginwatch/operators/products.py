"""Product analytics: returns, below-cost losses, price anomalies, pair affinity
and duplicate catalogue ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.functions.columns import MICROS_PER_DAY, micros_between, money, r2, round_to

RETURNED = "Returned"


def _rate(part: str, whole: str):
    return round_to(F.col(part).cast("decimal(20,0)") / F.col(whole), 4)


def return_rate_by_product(items: DataFrame) -> DataFrame:
    """Share of item rows returned per product id, with the product's name."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("product_name").alias("product_name"),
            F.count(F.lit(1)).alias("item_rows"),
            F.count_if(F.col("status") == F.lit(RETURNED)).alias("returned_rows"),
        )
        .select("product_id", "product_name", "item_rows", "returned_rows", _rate("returned_rows", "item_rows").alias("return_rate"))
    )


def return_rate_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Returned items, return rate and returned revenue per department and category.

    Items join every raw catalogue row of their product, as the enriched item
    table does.
    """
    items = order_items.where(F.col("id").isNotNull())
    catalogue = products.select(F.col("id").alias("_pid"), "department", "category")
    joined = items.join(catalogue, items["product_id"] == F.col("_pid"), "left")
    returned = F.col("status") == F.lit(RETURNED)
    return (
        joined.groupBy("department", "category")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.count_if(returned).alias("returned_rows"),
            F.coalesce(F.sum(F.when(returned, money("sale_price"))), F.lit(0).cast("decimal(18,6)")).alias("_rev"),
        )
        .select(
            "department",
            "category",
            "item_rows",
            "returned_rows",
            _rate("returned_rows", "item_rows").alias("return_rate"),
            r2("_rev").alias("returned_revenue"),
        )
    )


def return_latency_by_category(current_items: DataFrame, products: DataFrame, late_days: float = 30) -> DataFrame:
    """Days from delivery to return of returned items, per product category.

    ``current_items`` holds one row per item id (see
    :func:`marginwatch.operators.current_state.latest_versions`).
    """
    returned = current_items.where(F.col("returned_at").isNotNull() & F.col("delivered_at").isNotNull())
    categories = products.select(F.col("id").alias("_pid"), "category").distinct()
    joined = returned.join(categories, returned["product_id"] == F.col("_pid"), "left")
    us = micros_between("returned_at", "delivered_at")
    return (
        joined.select("category", us.alias("_us"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("returned_items"),
            (F.sum("_us").cast("double") / (F.count("_us").cast("double") * MICROS_PER_DAY)).alias("avg_days"),
            (F.max("_us").cast("double") / MICROS_PER_DAY).alias("max_days"),
            F.count_if(F.col("_us") > late_days * MICROS_PER_DAY).alias("late_returns"),
        )
    )


def top_products_by_below_cost_loss(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products losing most through below-cost sales."""
    per_product = (
        items.where(F.col("is_sold_below_cost") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("product_name").alias("product_name"),
            F.count(F.lit(1)).alias("incidents"),
            r2(F.sum(F.abs(money("gross_margin")))).alias("loss"),
        )
    )
    order = [F.col("loss").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "product_id",
        "product_name",
        "incidents",
        "loss",
    )


def price_anomaly_items(order_items: DataFrame, min_rows: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Item rows priced more than ``z_limit`` deviations from their product's mean.

    Per-product mean and population deviation come from exact sums of prices
    and squared prices (one partial aggregate per product), then every row is
    compared with its product's figures.
    """
    rows = order_items.where(
        F.col("id").isNotNull() & F.col("product_id").isNotNull() & F.col("sale_price").isNotNull()
    )
    price = money("sale_price")
    stats = rows.groupBy(F.col("product_id").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(price).cast("double").alias("_s"),
        F.sum(price * price).cast("double").alias("_q"),
    )
    mean = F.col("_s") / F.col("_n")
    var = (F.col("_q") - F.col("_s") * F.col("_s") / F.col("_n")) / F.col("_n")
    stats = stats.where(F.col("_n") >= min_rows).select(
        "_pid", mean.alias("product_mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("_std")
    ).where(F.col("_std") > 0)
    joined = rows.join(stats, rows["product_id"] == F.col("_pid"))
    z = (F.col("sale_price") - F.col("product_mean")) / F.col("_std")
    return joined.select("id", "product_id", "sale_price", "product_mean", z.alias("z_score")).where(
        F.abs(F.col("z_score")) > z_limit
    )


def product_pair_affinity(order_items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    support, confidence and lift.

    Only products that are themselves in ``min_orders`` baskets can form such a
    pair, so baskets are pruned to those products before they are paired.
    """
    keyed = order_items.where(F.col("order_id").isNotNull())
    n_baskets = keyed.select("order_id").distinct().count()
    basket_items = keyed.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    product_baskets = basket_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = product_baskets.where(F.col("baskets") >= min_orders)
    pruned = basket_items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = pruned.select("order_id", F.col("product_id").alias("product_a"))
    b = pruned.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("_ba"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("_bb"))
    n = F.lit(float(n_baskets))
    support = F.col("pair_orders") / n
    return (
        pairs.join(fa, "product_a")
        .join(fb, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            support.alias("support"),
            (F.col("pair_orders") / F.col("_ba")).alias("confidence_ab"),
            (support / ((F.col("_ba") / n) * (F.col("_bb") / n))).alias("lift"),
        )
    )


def duplicate_product_ids(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once, with their distinct costs and the
    item rows each listing multiplies."""
    dupes = (
        products.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("cost").alias("distinct_costs"))
        .where(F.col("listings") > 1)
    )
    item_rows = (
        order_items.where(F.col("id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("item_rows"))
    )
    return dupes.join(item_rows, "product_id", "left").select(
        "product_id", "listings", "distinct_costs", F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows")
    )
