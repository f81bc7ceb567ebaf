"""Runnable stream jobs over a folder of raw extracts, with their reference SQL.

Each job watches the extract's files, processes what has arrived (resuming
from its checkpoint) and returns the current result. Checkpoints, state and
sinks live under the warehouse folder of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwatch.plans import analytics_jobs, core_jobs
from marginwatch.plans.core_jobs import Inputs
from marginwatch.streaming import pipeline
from marginwatch.streaming.state import raw_stream, stream_path


# Bumped whenever a stream's state or sink layout changes, so a new layout
# starts from a fresh checkpoint instead of resuming an incompatible one.
STATE_LAYOUT = 2


class StreamFolders:
    """Checkpoint, state and sink folders of one stream over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = Inputs(spark, data_dir)
        base = f"{self.inputs.store.root}/streams/{name}-layout{STATE_LAYOUT}"
        self.checkpoint = f"{base}/checkpoint"
        self.state = f"{base}/state"
        self.sink = f"{base}/sink"
        self.incidents = f"{base}/incidents"

    def stream(self, name: str = "order_items") -> DataFrame:
        return raw_stream(self.spark, stream_path(self.spark, self.data_dir, name), name)


def stream_revenue_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "revenue_summary")
    return pipeline.stream_revenue_summary(f.stream(), f.inputs.raw("products"), f.state, f.checkpoint)


def stream_customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "customer_metrics")
    return pipeline.stream_customer_metrics(f.stream(), f.inputs.raw("products"), f.state, f.checkpoint)


def stream_hourly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "hourly_revenue")
    return pipeline.stream_hourly_revenue(f.stream(), f.state, f.checkpoint)


def stream_below_cost_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "below_cost_alerts")
    return pipeline.stream_below_cost_alerts(f.stream(), f.inputs.raw("products"), f.sink, f.checkpoint)


def stream_dedupe_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "dedupe_items")
    return pipeline.stream_dedupe_items(f.stream(), f.sink, f.checkpoint)


def stream_order_items_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "order_items_upsert")
    return pipeline.stream_order_items_upsert(f.stream(), f.state, f.checkpoint)


def stream_quality_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "quality_monitor")
    return pipeline.stream_quality_monitor(
        f.stream("order_items"), f.stream("shop_orders"), f.inputs.raw("products"), f.inputs.store, f.checkpoint
    )


def stream_leakage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "leakage_summary")
    return pipeline.stream_leakage_summary(
        f.stream(),
        f.inputs.raw("products"),
        f.inputs.customers(),
        f.state,
        f.incidents,
        f.checkpoint,
        f.inputs.as_of,
    )


def stream_churn_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "churn_alerts")
    return pipeline.stream_churn_alerts(f.stream(), f.state, f.checkpoint, f.inputs.as_of)


def stream_late_item_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = StreamFolders(spark, data_dir, "late_item_restatement")
    return pipeline.stream_late_item_restatement(f.stream(), f.inputs.raw("products"), f.state, f.checkpoint)


# ---------------------------------------------------------------- reference SQL (DuckDB, for tests)

STREAM_REVENUE_SUMMARY_SQL = core_jobs.GOLD_REVENUE_SUMMARY_SQL
STREAM_CUSTOMER_METRICS_SQL = core_jobs.CUSTOMER_ORDER_METRICS_SQL
STREAM_BELOW_COST_ALERTS_SQL = core_jobs.LEAKAGE_SOLD_BELOW_COST_SQL
STREAM_ORDER_ITEMS_UPSERT_SQL = analytics_jobs.DEDUPE_ORDER_ITEMS_SQL
STREAM_LEAKAGE_SUMMARY_SQL = core_jobs.LEAKAGE_SUMMARY_SQL

STREAM_DEDUPE_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

STREAM_HOURLY_REVENUE_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(*) AS item_rows, CAST(round(sum(CAST(sale_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue
FROM order_items WHERE created_at IS NOT NULL GROUP BY 1"""

STREAM_QUALITY_MONITOR_SQL = """
SELECT 'order_items' AS table_name, 'null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS bad_rows FROM order_items
UNION ALL SELECT 'order_items', 'null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'null_sale_price', count(*) FILTER (WHERE sale_price IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'unknown_product', count(*) FROM order_items oi
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = oi.product_id)
UNION ALL SELECT 'shop_orders', 'null_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'invalid_status',
    count(*) FILTER (WHERE status NOT IN ('Complete', 'Cancelled', 'Returned', 'Processing', 'Shipped'))
    FROM shop_orders"""
