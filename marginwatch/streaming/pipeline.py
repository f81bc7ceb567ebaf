"""Structured Streaming versions of the pipeline over arriving order items.

Every stream keeps its progress in a checkpoint folder and is started with an
``availableNow`` trigger: it processes what has arrived and stops, and the next
run resumes after the last committed micro-batch.

The summaries hold no state in Spark. Each micro-batch is reduced to additive
measures, stored once (see :mod:`marginwatch.sources.batches`), and the result
is their sum. Late items therefore count however late they come, and a replayed
micro-batch changes nothing. Run :func:`compact_partials` now and then to merge
the measures of many small micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from marginwatch.functions.columns import MONEY, is_invalid_status, money, r2
from marginwatch.operators.gold import customer_360_from_metrics
from marginwatch.operators.lapses import churn_alerts, daily_spend
from marginwatch.operators.leakage import (
    leakage_churned_high_value,
    leakage_high_return,
    leakage_sold_below_cost,
)
from marginwatch.operators.lookups import join_lookup
from marginwatch.operators.silver import silver_order_items
from marginwatch.plans.maintenance import ID_BLOCK, read_current, upsert_current
from marginwatch.sources.batches import BATCH, compact_batches, publish_batch, published_rows
from marginwatch.sources.partitioned import PART, key_block, merge_into_partitions, read_partitioned
from marginwatch.streaming.state import run_available

DAY_PARTIALS = (
    "order_date date, order_id bigint, _rows bigint, _sale decimal(28,6), _gm decimal(28,6), "
    "_mp decimal(28,6), _mp_n bigint, _below bigint, _leak decimal(28,6)"
)
CUSTOMER_PARTIALS = (
    "customer_id bigint, order_id bigint, _rows bigint, _sale decimal(28,6), _sale_n bigint, _last date, "
    "_first date, _returns bigint, _gm decimal(28,6), _below bigint, _leak decimal(28,6)"
)
HOUR_PARTIALS = "window_start timestamp, _rows bigint, _sale decimal(28,6)"
SPEND_PARTIALS = "customer_id bigint, order_date date, _sale decimal(28,6)"

# ---------------------------------------------------------------- partial measures


def day_order_partials() -> list[Column]:
    """Additive measures of one (order date, order id): enough to rebuild the
    daily summary exactly, distinct order counts included."""
    below = F.col("is_sold_below_cost")
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.sum(money("sale_price")).alias("_sale"),
        F.sum(money("gross_margin")).alias("_gm"),
        F.sum(money("margin_pct")).alias("_mp"),
        F.count("margin_pct").alias("_mp_n"),
        F.count_if(below).alias("_below"),
        F.sum(F.when(below, F.abs(money("gross_margin")))).alias("_leak"),
    ]


def customer_order_partials() -> list[Column]:
    """Additive measures of one (customer, order id) for lifetime metrics and
    the below-cost signal."""
    below = F.col("is_sold_below_cost")
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.sum(money("sale_price")).alias("_sale"),
        F.count("sale_price").alias("_sale_n"),
        F.max("order_date").alias("_last"),
        F.min("order_date").alias("_first"),
        F.count_if(F.col("status") == F.lit("Returned")).alias("_returns"),
        F.sum(money("gross_margin")).alias("_gm"),
        F.count_if(below).alias("_below"),
        F.sum(F.when(below, F.abs(money("gross_margin")))).alias("_leak"),
    ]


def _narrow(total: Column) -> Column:
    """A re-summed decimal back at 28 digits, so that dividing it keeps 16
    decimal places and the final rounding to cents is exact."""
    return total.cast("decimal(28,6)")


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """Daily revenue summary from the (order date, order id) partials of all batches."""
    return partials.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_rows").alias("total_items"),
        r2(F.sum("_sale")).alias("total_revenue"),
        r2(F.sum("_gm")).alias("total_margin"),
        r2(F.try_divide(_narrow(F.sum("_mp")), F.sum("_mp_n"))).alias("avg_margin_pct"),
        F.sum("_below").alias("items_sold_below_cost"),
        r2(F.coalesce(F.sum("_leak"), F.lit(0).cast(MONEY))).alias("revenue_leakage_amount"),
    )


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    """Customer lifetime metrics from the (customer, order id) partials of all batches."""
    return partials.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        r2(F.sum("_sale")).alias("total_spent"),
        r2(F.try_divide(_narrow(F.sum("_sale")), F.sum("_sale_n"))).alias("avg_order_value"),
        F.max("_last").alias("last_order_date"),
        F.min("_first").alias("first_order_date"),
        F.datediff(F.max("_last"), F.min("_first")).cast("bigint").alias("customer_lifespan_days"),
        F.sum("_returns").alias("total_returns"),
        r2(F.sum("_gm")).alias("total_margin_generated"),
    )


# ---------------------------------------------------------------- running tables


def compact_partials(spark: SparkSession, state: str, schema: str, keys: list[str]) -> None:
    """Merge the stored measures of all micro-batches so far into one row per key.

    The log of restated days needs the single micro-batches, so leave its
    measures uncompacted.
    """
    merge = {"_last": F.max, "_first": F.min}

    def combine(partials: DataFrame) -> DataFrame:
        fields = [f for f in partials.schema if f.name not in (*keys, BATCH)]
        sums = [merge.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in fields]
        return partials.groupBy(*keys).agg(*sums)

    compact_batches(spark, state, schema, combine)


def run_day_partials(item_stream: DataFrame, products: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Store the (order date, order id) measures of arriving items; returns all stored ones."""

    def store(items: DataFrame, batch_id: int) -> None:
        enriched = silver_order_items(items, products)
        publish_batch(enriched.groupBy("order_date", "order_id").agg(*day_order_partials()), state, batch_id)

    run_available(item_stream.writeStream.foreachBatch(store), checkpoint)
    return published_rows(item_stream.sparkSession, state, DAY_PARTIALS)


def run_customer_partials(
    item_stream: DataFrame, products: DataFrame, state: str, checkpoint: str, on_batch=None
) -> DataFrame:
    """Store the (customer, order id) measures of arriving items; returns all stored ones.

    ``on_batch(items, batch_id)`` runs after each micro-batch is stored, e.g. to
    refresh the customers it touches.
    """

    def store(items: DataFrame, batch_id: int) -> None:
        enriched = silver_order_items(items, products)
        publish_batch(enriched.groupBy("customer_id", "order_id").agg(*customer_order_partials()), state, batch_id)
        if on_batch is not None:
            on_batch(items, batch_id)

    run_available(item_stream.writeStream.foreachBatch(store), checkpoint)
    return published_rows(item_stream.sparkSession, state, CUSTOMER_PARTIALS)


def stream_revenue_summary(item_stream: DataFrame, products: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """The daily revenue summary kept current by the item stream."""
    return summary_from_partials(run_day_partials(item_stream, products, state, checkpoint))


def stream_customer_metrics(item_stream: DataFrame, products: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Customer lifetime metrics kept current by the item stream."""
    return metrics_from_partials(run_customer_partials(item_stream, products, state, checkpoint))


def stream_hourly_revenue(item_stream: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Items and revenue per one-hour event-time window, late rows included."""

    def store(items: DataFrame, batch_id: int) -> None:
        hourly = (
            items.where(F.col("created_at").isNotNull())
            .groupBy(F.window("created_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum(money("sale_price")).alias("_sale"))
        )
        publish_batch(hourly, state, batch_id)

    run_available(item_stream.writeStream.foreachBatch(store), checkpoint)
    stored = published_rows(item_stream.sparkSession, state, HOUR_PARTIALS)
    return stored.groupBy("window_start").agg(F.sum("_rows").alias("item_rows"), r2(F.sum("_sale")).alias("revenue"))


def stream_below_cost_alerts(item_stream: DataFrame, products: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append one leakage incident per arriving below-cost item to a Parquet
    sink; the sink's commit log makes each alert land exactly once."""
    alerts = leakage_sold_below_cost(silver_order_items(item_stream, products))
    run_available(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return item_stream.sparkSession.read.schema(alerts.schema).parquet(sink)


def stream_dedupe_items(item_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drop rows equal in every column to an earlier row; keep all others.

    Rows are stored in folders of consecutive item ids. Equal rows share their id and ids rise with
    time, so a micro-batch reads and rewrites only the folders of its own ids, mostly the newest, and
    Spark keeps no state.
    """

    def store(items: DataFrame, _: int) -> None:
        merge_into_partitions(table, items, key_block("id", ID_BLOCK), lambda stored, new: stored.unionByName(new).distinct())

    run_available(item_stream.writeStream.foreachBatch(store), checkpoint)
    schema = StructType([*item_stream.schema.fields, StructField(PART, LongType())])
    return read_partitioned(item_stream.sparkSession, table, schema).drop(PART)


def stream_order_items_upsert(item_stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Merge each micro-batch by item id into a current-state table; only the
    id blocks a micro-batch touches are rewritten."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current(path, batch, "id")

    run_available(item_stream.writeStream.foreachBatch(merge), checkpoint)
    return read_current(item_stream.sparkSession, path, item_stream.schema)


# ---------------------------------------------------------------- quality monitor

ITEM_RULES = ["null_id", "null_created_at", "null_sale_price", "unknown_product"]
ORDER_RULES = ["null_id", "invalid_status"]


def stream_quality_monitor(
    item_stream: DataFrame, order_stream: DataFrame, products: DataFrame, store, checkpoint: str
) -> DataFrame:
    """Running counts of bad rows per rule over the item and order streams."""
    spark = item_stream.sparkSession
    known = products.where(F.col("id").isNotNull()).select(F.col("id").alias("_known")).distinct()
    items = item_stream.join(known, item_stream["product_id"] == F.col("_known"), "left")
    item_flags = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("created_at").isNull(), F.lit("null_created_at")),
        F.when(F.col("sale_price").isNull(), F.lit("null_sale_price")),
        F.when(F.col("product_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_product")),
    )
    order_flags = F.array(
        F.when(F.col("order_id").isNull(), F.lit("null_id")),
        F.when(is_invalid_status("status"), F.lit("invalid_status")),
    )
    broken = items.select(F.lit("order_items").alias("table_name"), F.explode(item_flags).alias("rule")).unionByName(
        order_stream.select(F.lit("shop_orders").alias("table_name"), F.explode(order_flags).alias("rule"))
    )
    counts = broken.where(F.col("rule").isNotNull()).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("bad_rows")
    )

    def publish(result: DataFrame, batch_id: int) -> None:
        store.write(result, "monitor", "quality_counts")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    rules = spark.createDataFrame(
        [("order_items", r) for r in ITEM_RULES] + [("shop_orders", r) for r in ORDER_RULES],
        "table_name string, rule string",
    )
    current = (
        store.read("monitor", "quality_counts")
        if store.exists("monitor", "quality_counts")
        else spark.createDataFrame([], "table_name string, rule string, bad_rows bigint")
    )
    return rules.join(current, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")
    )


# ---------------------------------------------------------------- leakage summary


def partials_of(partials: DataFrame, touched: DataFrame) -> DataFrame:
    """The (customer, order id) partials of the ``touched`` customers. Those of one customer may
    lie in many tasks, as a reseller's orders don't fit one."""
    flagged = touched.withColumn("_touched", F.lit(True))
    return join_lookup(partials, flagged, "customer_id", ["order_id"]).where("_touched").drop("_touched")


def stream_leakage_summary(
    item_stream: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    state: str,
    incidents: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Running incidents and loss per leakage type as items arrive.

    Below-cost incidents add up from the (customer, order) partials. The
    customer signals of every customer a micro-batch touches are computed
    anew from all partials; a customer's latest ones count.
    """
    spark = item_stream.sparkSession

    def refresh_customers(items: DataFrame, batch_id: int) -> None:
        touched = items.where("id IS NOT NULL AND user_id IS NOT NULL").select(F.col("user_id").alias("customer_id"))
        touched = touched.distinct()
        partials = partials_of(published_rows(spark, state, CUSTOMER_PARTIALS), touched)
        profiles = customers.join(touched, "customer_id", "left_semi")
        c360 = customer_360_from_metrics(profiles, metrics_from_partials(partials), as_of)
        rows = (
            leakage_high_return(c360)
            .unionByName(leakage_churned_high_value(c360))
            .select(F.col("entity_id").cast("bigint").alias("customer_id"), "leakage_type", "leakage_amount")
        )
        # One empty row for every touched customer clears incidents it had before.
        cleared = touched.select(
            "customer_id",
            F.lit(None).cast("string").alias("leakage_type"),
            F.lit(None).cast("double").alias("leakage_amount"),
        )
        publish_batch(rows.unionByName(cleared), incidents, batch_id)

    partials = run_customer_partials(item_stream, products, state, checkpoint, on_batch=refresh_customers)
    below = partials.agg(
        F.sum("_below").alias("total_incidents"), r2(F.coalesce(F.sum("_leak"), F.lit(0).cast(MONEY))).alias("total_leakage")
    ).where(F.col("total_incidents") > 0).select(
        F.lit("sold_below_cost").alias("leakage_type"), "total_incidents", "total_leakage"
    )
    stored = published_rows(spark, incidents, "customer_id bigint, leakage_type string, leakage_amount double")
    latest = F.max(BATCH).over(Window.partitionBy("customer_id"))
    customer_types = (
        stored.withColumn("_latest", latest)
        .where((F.col(BATCH) == F.col("_latest")) & F.col("leakage_type").isNotNull())
        .groupBy("leakage_type")
        .agg(F.count(F.lit(1)).alias("total_incidents"), r2(F.sum(money("leakage_amount"))).alias("total_leakage"))
    )
    return below.unionByName(customer_types).orderBy(F.col("total_leakage").desc(), "leakage_type")


# ---------------------------------------------------------------- restatements


def restated_days(partials: DataFrame) -> DataFrame:
    """Days whose figures a later micro-batch changed: one row per day and such
    micro-batch, with the figures before and after it.

    "Before" is the sum of all earlier micro-batches, so the rows depend only
    on what was stored, not on when or how often a micro-batch ran.
    """
    first_seen = F.min(BATCH).over(Window.partitionBy("order_date", "order_id"))
    daily = (
        partials.withColumn("_first_seen", first_seen)
        .groupBy("order_date", BATCH)
        .agg(
            F.count(F.when(F.col(BATCH) == F.col("_first_seen"), F.col("order_id"))).alias("total_orders"),
            F.sum("_rows").alias("total_items"),
            F.sum("_sale").alias("total_revenue"),
            F.sum("_gm").alias("total_margin"),
            F.coalesce(F.sum("_leak"), F.lit(0).cast(MONEY)).alias("revenue_leakage_amount"),
        )
    )
    counts = ["total_orders", "total_items"]
    amounts = ["total_revenue", "total_margin", "revenue_leakage_amount"]
    by_batch = Window.partitionBy("order_date").orderBy(BATCH)
    upto = {f"restated_{c}": F.sum(c).over(by_batch) for c in counts}
    upto |= {f"restated_{c}": r2(F.sum(c).over(by_batch)) for c in amounts}
    before = {f"previous_{c}": F.lag(f"restated_{c}").over(by_batch) for c in counts + amounts}
    return (
        daily.withColumns(upto)
        .withColumns(before)
        .where(F.col("previous_total_items").isNotNull())
        .select("order_date", *before, *upto, F.col(BATCH).alias("batch_id"))
    )


def stream_late_item_restatement(item_stream: DataFrame, products: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Log of published days that late items restated, from :func:`restated_days`."""
    return restated_days(run_day_partials(item_stream, products, state, checkpoint))


# ---------------------------------------------------------------- churn alerts


def stream_churn_alerts(
    item_stream: DataFrame,
    state: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
    churn_days: int = 90,
    high_value: float = 500,
) -> DataFrame:
    """The alerts of :func:`churn_alerts` over all items that have arrived.

    Late items count whenever they come: one that fills a gap takes back its alert.
    """

    def store(items: DataFrame, batch_id: int) -> None:
        publish_batch(daily_spend(items), state, batch_id)

    run_available(item_stream.writeStream.foreachBatch(store), checkpoint)
    return churn_alerts(published_rows(item_stream.sparkSession, state, SPEND_PARTIALS), as_of, churn_days, high_value)
