"""Lapses of high-value customers, and what became of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.functions.columns import money, month_start, r2, utc_date


def daily_spend(items: DataFrame) -> DataFrame:
    """Amount (``_sale``) per customer and day of raw items that have an id, a buyer and a date."""
    return (
        items.where("id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(F.col("user_id").alias("customer_id"), utc_date("created_at").alias("order_date"))
        .agg(F.sum(money("sale_price")).alias("_sale"))
    )


def churn_alerts(
    spend: DataFrame, as_of: dt.date | str | None = None, churn_days: int = 90, high_value: float = 500
) -> DataFrame:
    """One alert for each time a customer who had spent more than ``high_value``
    went more than ``churn_days`` days without an item, up to the run date.

    ``spend`` has amounts per customer and day. A customer who came back later
    keeps the alert of the lapse. Items dated after the run date raise none.
    """
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    days = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        spend.groupBy("customer_id", "order_date")
        .agg(F.sum("_sale").alias("_sale"))
        .select(
            "customer_id",
            F.col("order_date").alias("last_order_date"),
            r2(F.sum("_sale").over(days)).alias("total_spent"),
            F.date_add("order_date", churn_days + 1).alias("alert_date"),
            F.lead("order_date").over(days).alias("_next"),
        )
        .where((F.col("total_spent") > high_value) & (F.col("alert_date") <= today))
        .where(F.col("_next").isNull() | (F.col("_next") > F.col("alert_date")))
        .drop("_next")
    )


def churned_high_value_outcomes(
    items: DataFrame, as_of: dt.date | str, churn_days: int = 90, high_value: float = 500
) -> DataFrame:
    """Per month of lapse: customers reported as churned, their spend at risk, and what came back.

    An item bought before ``as_of`` belongs to the latest lapse before it, so a customer who lapses
    again counts once more and no item counts twice. Days, not items, are sorted per customer.
    """
    spend = daily_spend(items)
    lapses = churn_alerts(spend, as_of, churn_days, high_value)
    lapse = F.struct("last_order_date", "alert_date", "total_spent")
    bought = spend.where(F.col("order_date") < F.lit(str(as_of)).cast("date"))
    # A lapse sorts after the purchase it begins with, and so applies to later days only.
    events = bought.withColumn("after", F.lit(0)).unionByName(
        lapses.select("customer_id", F.col("last_order_date").alias("order_date"), F.lit(1).alias("after"), lapse.alias("lapse")),
        allowMissingColumns=True,
    )
    so_far = Window.partitionBy("customer_id").orderBy("order_date", "after").rowsBetween(Window.unboundedPreceding, 0)
    per_lapse = (
        events.withColumn("lapse", F.last("lapse", ignorenulls=True).over(so_far))
        .where("lapse IS NOT NULL")
        .groupBy("customer_id", "lapse")
        .agg(F.count_if(F.col("after") == 0).alias("days"), F.sum("_sale").alias("spent"))
    )
    return per_lapse.groupBy(month_start("lapse.alert_date").alias("lapse_month")).agg(
        F.count(F.lit(1)).alias("lapses"),
        r2(F.sum(money("lapse.total_spent"))).alias("spend_at_risk"),
        F.count_if(F.col("days") > 0).alias("returned"),
        r2(F.coalesce(F.sum("spent"), F.lit(0).cast("decimal(28,6)"))).alias("returned_spend"),
    )
