"""Distinct buyers of any period, from one stored summary a day.

A buyer active on several days counts once in a period, so daily counts can't be added up. Daily
sketches can be merged: they answer every period without reading the items again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.columns import utc_date, week_start

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 %, in at most 16 KB a day.
PRECISION = 14


def daily_buyers(order_items: DataFrame) -> DataFrame:
    """Per UTC day of ``created_at``: a sketch of its buyers and its rows. Rows without buyer or time are left out."""
    known = order_items.where("user_id IS NOT NULL AND created_at IS NOT NULL")
    return known.groupBy(utc_date("created_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("buyers"), F.count(F.lit(1)).alias("item_rows")
    )


def merge_days(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Daily summaries of two sets of items together; days that only one of them has stay as they are."""
    return stored.unionByName(arrived).groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"), F.sum("item_rows").alias("item_rows"))


def buyers_any_period(days: DataFrame) -> DataFrame:
    """Approximate buyers and exact rows per week, month and year, and for the 30 days up to each day with rows."""
    day = F.col("day")

    def period(kind: str, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("period_type"), end.alias("period_end"))

    calendar = F.array(
        period("week", F.date_add(week_start(day), 6)),
        period("month", F.last_day(day)),
        period("year", F.make_date(F.year(day), F.lit(12), F.lit(31))),
    )
    ahead = F.transform(F.sequence(day, F.date_add(day, 29)), lambda end: period("trailing_30_days", end))
    spread = days.select(F.inline(F.concat(calendar, ahead)), "buyers", "item_rows")
    active = days.select(day.alias("period_end"))
    trailing = spread.where("period_type = 'trailing_30_days'").join(active, "period_end", "left_semi")
    return (
        spread.where("period_type <> 'trailing_30_days'")
        .unionByName(trailing)
        .groupBy("period_type", "period_end")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"), F.sum("item_rows").alias("item_rows"))
    )
