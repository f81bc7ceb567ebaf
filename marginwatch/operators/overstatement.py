"""How much reported leakage comes from untidy extracts rather than from losses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.functions.columns import r2
from marginwatch.operators.current_state import version_order
from marginwatch.operators.gold import gold_customer_360
from marginwatch.operators.leakage import gold_revenue_leakage
from marginwatch.operators.reports import report_leakage_summary
from marginwatch.operators.silver import silver_customers, silver_order_items

TYPES = ["sold_below_cost", "high_return_customer", "churned_high_value"]


def _first(df: DataFrame, key: str, *order) -> DataFrame:
    """The first row of each non-NULL key."""
    ranked = df.where(F.col(key).isNotNull()).withColumn("_nth", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where("_nth = 1").drop("_nth")


def newest_items(order_items: DataFrame) -> DataFrame:
    """The newest version of each item; of several, the one with the smallest values."""
    values = ("created_at", "order_id", "user_id", "product_id", "sale_price", "delivered_at", "returned_at")
    return _first(order_items, "id", version_order().desc(), *[F.col(c).asc_nulls_last() for c in values])


def cleaned(users: DataFrame, order_items: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One row per customer, the newest version of each item, and each product once with its lowest cost.

    Ties between versions go to the smallest values, so repeated rows never change the result.
    """
    return (
        users.dropDuplicates(["id"]).where(F.col("id").isNotNull()),
        newest_items(order_items),
        _first(products, "id", F.col("cost").asc_nulls_last()),
    )


def leakage_overstatement(users: DataFrame, order_items: DataFrame, products: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Incidents and loss per leakage type over the extracts as they are and over cleaned ones, and the difference."""

    def report(users: DataFrame, order_items: DataFrame, products: DataFrame, name: str) -> DataFrame:
        items = silver_order_items(order_items, products)
        leakage = gold_revenue_leakage(items, gold_customer_360(silver_customers(users), items, as_of))
        summary = report_leakage_summary(leakage)
        return summary.select("leakage_type", F.col("total_incidents").alias(f"{name}_incidents"), F.col("total_leakage").alias(f"{name}_leakage"))

    types = users.sparkSession.createDataFrame([(t,) for t in TYPES], "leakage_type string")
    both = types.join(report(users, order_items, products, "reported"), "leakage_type", "left").join(
        report(*cleaned(users, order_items, products), "clean"), "leakage_type", "left"
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("reported_incidents", "clean_incidents")}
    amounts = {c: F.coalesce(c, F.lit(0.0)) for c in ("reported_leakage", "clean_leakage")}
    more = r2(amounts["reported_leakage"].cast("decimal(28,2)") - amounts["clean_leakage"].cast("decimal(28,2)"))
    return both.select("leakage_type", *[c.alias(n) for n, c in (counts | amounts).items()], more.alias("overstated_leakage"))
