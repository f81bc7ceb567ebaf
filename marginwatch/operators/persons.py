"""Customer 360 per person: customer ids that share an email address belong together.

A lapsed account need not be a lost customer: people who register again keep buying under
another id. Measured per person, such churn incidents clear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.columns import flag, money, r2
from marginwatch.operators.customers import email_key
from marginwatch.operators.gold import as_of_column
from marginwatch.operators.households import connected_labels, shared_keys


def person_360(
    users: DataFrame,
    items: DataFrame,
    as_of: dt.date | str | None = None,
    churn_days: int = 90,
    high_value: float = 500,
    mid_value: float = 200,
) -> DataFrame:
    """One row per person: ids, lifetime measures over all of them, churn flag, value segment, and
    ``cleared_incidents``, the ids that count as churned high-value customers although the person still buys.

    Emails are compared without case and surrounding spaces, and links count transitively. Items
    are summed per customer and order first, so that a busy account moves few rows.
    """
    ids = users.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("customer_id")).distinct()
    persons = connected_labels(ids, shared_keys(users, F.array(email_key(F.col("email")))).checkpoint())
    orders = items.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.sum(money("sale_price")).alias("spent"),
        F.count_if(F.col("status") == "Returned").alias("returns"),
        F.max("order_date").alias("last"),
    )
    run_date = as_of_column(as_of)
    lapsed = F.datediff(run_date, F.max("last")) > churn_days
    accounts = orders.groupBy("customer_id").agg((lapsed & (r2(F.sum("spent")) > high_value)).alias("lost"))
    flagged = persons.join(accounts, "customer_id", "left").groupBy("label").agg(
        F.count(F.lit(1)).alias("id_count"), F.count_if("lost").alias("lost")
    )
    totals = persons.join(orders, "customer_id").groupBy("label").agg(
        F.count_distinct("order_id").alias("total_orders"),
        r2(F.sum("spent")).alias("total_spent"),
        F.sum("returns").alias("total_returns"),
        F.max("last").alias("last_order_date"),
    )
    churned = flag(F.datediff(run_date, F.col("last_order_date")) > churn_days)
    spent = F.coalesce("total_spent", F.lit(0.0))
    segment = F.when(spent > high_value, "high_value").when(spent > mid_value, "mid_value").otherwise("low_value")
    return flagged.join(totals, "label", "left").select(
        F.col("label").alias("person_id"),
        "id_count",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        spent.alias("total_spent"),
        F.coalesce("total_returns", F.lit(0)).cast("bigint").alias("total_returns"),
        "last_order_date",
        churned.alias("is_churned"),
        segment.alias("ltv_segment"),
        F.when(churned, 0).otherwise(F.col("lost")).cast("bigint").alias("cleared_incidents"),
    )
