"""Approximate summaries: sketches and samples instead of exact passes.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary (``percentile_approx``); both merge partial sketches
map-side, so memory per group is bounded however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.functions.columns import money, r2, utc_date

DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def approx_daily_distinct_orders(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The daily summary with the distinct order count estimated by HLL++."""
    return items.groupBy("order_date").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"),
        F.count(F.lit(1)).alias("total_items"),
        r2(F.sum(money("sale_price"))).alias("total_revenue"),
        F.count_if(F.col("is_sold_below_cost")).alias("items_sold_below_cost"),
    )


def approx_daily_distinct_buyers(order_items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers and exact item rows per UTC day."""
    return (
        order_items.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("order_date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_buyers"),
            F.count(F.lit(1)).alias("item_rows"),
        )
    )


def approx_top_products(order_items: DataFrame, k: int = 50, min_share: float = 0.005) -> DataFrame:
    """The most sold products with their item counts.

    Counts are combined per task before the shuffle (hash aggregation that
    spills to disk), so memory stays bounded; only products holding at least
    ``min_share`` of all item rows are reported, at most ``k`` of them.
    """
    rows = order_items.where(F.col("product_id").isNotNull())
    n = rows.count()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items"))
    return (
        counts.where(F.col("est_items") >= F.lit(min_share * n))
        .orderBy(F.col("est_items").desc(), F.col("product_id"))
        .limit(k)
    )


def approx_customer_spend_quantiles(c360: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of lifetime spend per country and value segment."""
    return c360.groupBy("country", "ltv_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("total_spent", DECILES, accuracy).alias("deciles"),
    )


def approx_price_quantiles_by_category(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of sale price per category."""
    q = F.percentile_approx("sale_price", [0.5, 0.9], accuracy)
    return (
        items.where(F.col("sale_price").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("item_rows"), q.alias("_q"))
        .select("category", "item_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def sampled_margin_audit(items: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Revenue and below-cost loss per status, estimated from a Bernoulli sample.

    Each row is kept with probability ``fraction``, decided by a hash of the
    seed, the row's values and its number among equal rows. The same seed over
    the same rows gives the same sample, however they are split into files and
    partitions. Sums are scaled by ``1 / fraction``.
    """
    scale = F.lit(1 / fraction)
    rows = items.select("status", "sale_price", "gross_margin", "is_sold_below_cost", F.xxhash64(*items.columns).alias("_row"))
    numbered = rows.withColumn("_nth", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_row", "_nth"), F.lit(1_000_000))
    sample = numbered.where(draw < round(fraction * 1_000_000))
    return sample.groupBy("status").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum(money("sale_price")), F.lit(0)).cast("double") * scale).alias("est_revenue"),
        (
            F.coalesce(F.sum(F.when(F.col("is_sold_below_cost"), F.abs(money("gross_margin")))), F.lit(0)).cast(
                "double"
            )
            * scale
        ).alias("est_leakage"),
    )
