"""Customer analytics: cohorts, purchase rhythm, RFM, duplicates, households,
preferences and spend anomalies.

Per-customer work is first reduced to one row per (customer, day) or
(customer, month), whose count per customer is bounded by the calendar, so a
reseller account holding a large share of all items costs no more than any
other customer after the map-side pre-aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.functions.columns import money, month_start, r2, round_to, utc_date
from marginwatch.operators.gold import as_of_column
from marginwatch.operators.ranking import global_row_number, quantile_bucket


def _dated_items(order_items: DataFrame) -> DataFrame:
    return order_items.where(
        F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    )


def customer_cohort_retention(order_items: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who are active k months later.

    One row per (cohort_month, months_since) with at least one active customer;
    ``retention`` = active / cohort size, four places.
    """
    active = _dated_items(order_items).select(
        "user_id", month_start(utc_date("created_at")).alias("month")
    ).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    activity = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        round_to(F.col("active_customers").cast("decimal(20,0)") / F.col("cohort_size"), 4).alias("retention"),
    )


def order_gap_days(order_items: DataFrame) -> DataFrame:
    """Days between a customer's successive order days: count, min, max, median.

    Dates are gathered per customer as a sorted array (at most one entry per
    calendar day), and gaps are computed with array functions in the JVM.
    """
    days = (
        _dated_items(order_items)
        .select("user_id", utc_date("created_at").alias("d"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("d")).alias("days"))
        .where(F.size("days") >= 2)
    )
    gaps = F.array_sort(
        F.transform(
            F.sequence(F.lit(1), F.size("days") - 1),
            lambda i: F.datediff(F.element_at("days", i + 1), F.element_at("days", i)),
        )
    )
    n = F.size("g")
    mid_low = F.element_at("g", F.floor((n + 1) / 2).cast("int"))
    mid_high = F.element_at("g", F.floor(n / 2).cast("int") + 1)
    return days.select("user_id", F.size("days").cast("bigint").alias("order_days"), gaps.alias("g")).select(
        "user_id",
        "order_days",
        F.element_at("g", 1).cast("int").alias("min_gap"),
        F.element_at("g", -1).cast("int").alias("max_gap"),
        ((mid_low + mid_high) / F.lit(2.0)).alias("median_gap"),
    )


def rfm_scores(metrics: DataFrame, as_of: dt.date | str | None = None, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores of buying customers.

    Each score splits the customers into equal-count buckets by global rank
    (ties by customer id); recent, frequent and big spenders get the top score.
    """
    base = metrics.where(F.col("customer_id").isNotNull() & F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.datediff(as_of_column(as_of), F.col("last_order_date")).cast("bigint").alias("recency_days"),
        F.col("total_orders").cast("bigint").alias("frequency"),
        F.coalesce(F.col("total_spent"), F.lit(0.0)).alias("monetary"),
    )
    ranked = global_row_number(base, [F.col("recency_days").desc(), F.col("customer_id")], "_r")
    ranked = global_row_number(ranked, [F.col("frequency"), F.col("customer_id")], "_f")
    ranked = global_row_number(ranked, [F.col("monetary"), F.col("customer_id")], "_m")
    scored = ranked.withColumn("_n", F.lit(ranked.count()))
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        quantile_bucket(F.col("_r"), F.col("_n"), buckets).alias("r_score"),
        quantile_bucket(F.col("_f"), F.col("_n"), buckets).alias("f_score"),
        quantile_bucket(F.col("_m"), F.col("_n"), buckets).alias("m_score"),
    ).withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def email_key(email: Column) -> Column:
    """An address compared without case or surrounding spaces."""
    return F.lower(F.trim(email))


def customer_email_duplicates(users: DataFrame) -> DataFrame:
    """Email keys shared by two or more distinct customer ids, with the ids."""
    keyed = users.where(F.col("id").isNotNull()).select("id", email_key(F.col("email")).alias("email_key"))
    return (
        keyed.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_set("id")).alias("customer_ids"))
        .where(F.size("customer_ids") >= 2)
        .select("email_key", F.size("customer_ids").cast("bigint").alias("id_count"), "customer_ids")
    )


def top_customers_by_margin(c360: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest margin (one row per customer id).

    Planned as a distributed top-k after one row per customer is kept.
    """
    # Rows of a repeated id carry the same measures; keep the one with the
    # smallest name so the choice is reproducible.
    pick = F.min_by(
        F.struct("full_name", "total_margin_generated", "total_spent", "total_orders"),
        F.struct(F.col("full_name").isNull(), F.col("full_name")),
    )
    per_customer = c360.groupBy("customer_id").agg(pick.alias("_r")).select("customer_id", "_r.*")
    top = per_customer.orderBy(
        F.col("total_margin_generated").desc_nulls_last(), F.col("customer_id").asc_nulls_last()
    ).limit(k)
    # At most k rows remain, so numbering them in one task is cheap.
    w = Window.orderBy(F.col("total_margin_generated").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "customer_id",
        "full_name",
        "total_margin_generated",
        "total_spent",
        "total_orders",
    )


def customer_category_preference(items: DataFrame) -> DataFrame:
    """Each customer's top category by spend (ties to the smaller name), its
    spend and the number of categories bought."""
    spend = (
        items.where(F.col("customer_id").isNotNull() & F.col("category").isNotNull() & F.col("sale_price").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum(money("sale_price")).alias("spend"))
    )
    best = F.min_by(F.struct("category", "spend"), F.struct((-F.col("spend")).alias("neg"), F.col("category")))
    return spend.groupBy("customer_id").agg(best.alias("top"), F.count(F.lit(1)).alias("category_count")).select(
        "customer_id",
        F.col("top.category").alias("top_category"),
        r2(F.col("top.spend")).alias("top_spend"),
        F.col("category_count").cast("bigint").alias("category_count"),
    )


def spend_anomaly_customers(order_items: DataFrame, min_months: int = 6, sigmas: float = 3.0) -> DataFrame:
    """Customers whose latest month of spend is far above their earlier months.

    Monthly spend is summed exactly; the earlier months' mean and population
    deviation come from sums of values and squares, so no per-customer list is
    ever gathered. A customer whose earlier months are all equal has no
    deviation and is never flagged.
    """
    monthly = (
        order_items.where(
            F.col("id").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("created_at").isNotNull()
            & F.col("sale_price").isNotNull()
        )
        .groupBy("user_id", month_start(utc_date("created_at")).alias("month"))
        .agg(F.sum(money("sale_price")).alias("spend"))
    )
    last_month = F.max("month").over(Window.partitionBy("user_id"))
    earlier = monthly.withColumn("earlier", F.when(F.col("month") < last_month, F.col("spend")))
    per_user = earlier.groupBy("user_id").agg(
        (F.max("earlier") > F.min("earlier")).alias("varies"),
        F.count(F.lit(1)).alias("months"),
        F.max("month").alias("last_month"),
        F.max_by("spend", "month").alias("last_spend"),
        F.sum("spend").alias("total"),
        F.sum(F.col("spend") * F.col("spend")).alias("total_sq"),
    )
    hist_n = F.col("months") - 1
    hist_sum = F.col("total") - F.col("last_spend")
    hist_sq = F.col("total_sq") - F.col("last_spend") * F.col("last_spend")
    mean = hist_sum / hist_n
    var = (hist_sq.cast("double") - hist_sum.cast("double") * hist_sum.cast("double") / hist_n) / hist_n
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    flagged = per_user.where((F.col("months") >= min_months) & F.col("varies")).select(
        "user_id", "last_month", "last_spend", mean.alias("history_mean"), std.alias("history_std")
    )
    return flagged.where(
        F.col("last_spend").cast("double") > F.col("history_mean").cast("double") + sigmas * F.col("history_std")
    ).select("user_id", "last_month", r2("last_spend").alias("last_spend"), r2("history_mean").alias("history_mean"))


def invalid_age_by_country(customers: DataFrame) -> DataFrame:
    """Customer rows, invalid ages, missing and empty emails per country."""
    return customers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_invalid_age")).alias("invalid_age"),
        F.count_if(F.col("is_missing_email")).alias("missing_email"),
        F.count_if(F.col("email").isNotNull() & (F.trim(F.col("email")) == "")).alias("empty_email"),
    )


def revenue_by_traffic_source(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, items, revenue and margin per acquisition source and signup year.

    An item matches every distinct (source, signup year) profile of its
    customer id; an item without a known customer has NULL source and year.
    Items are summed per customer before the join, so that a customer with very
    many of them weighs no more than others.
    """
    profiles = customers.select(
        F.col("customer_id").alias("_cid"), "traffic_source", F.year("signup_date").cast("int").alias("signup_year")
    ).distinct()
    buyers = items.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(money("sale_price")).alias("_sale"),
        F.sum(money("gross_margin")).alias("_gm"),
    )
    joined = buyers.join(profiles, buyers["customer_id"] == F.col("_cid"), "left")
    return joined.groupBy("traffic_source", "signup_year").agg(
        F.count("customer_id").alias("buyers"),
        F.sum("_rows").alias("item_rows"),
        r2(F.sum("_sale")).alias("revenue"),
        r2(F.sum("_gm")).alias("margin"),
    )
