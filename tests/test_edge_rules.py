"""Hand-worked cases for rules that broad comparisons on sample tables can miss."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marginwatch.__main__ import main
from marginwatch.operators.approx import sampled_margin_audit
from marginwatch.operators.customers import spend_anomaly_customers
from marginwatch.plans.refresh import full_refresh
from marginwatch.sources.store import TableStore


def test_constant_history_is_no_anomaly(spark):
    rows = []
    for user, history in ((1, [33.33] * 8), (2, [30.0, 31.0] * 4)):
        for month, price in enumerate([*history, 500.0], 1):
            rows.append((100 * user + month, user, dt.datetime(2024, month, 5), price))
    items = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp, sale_price double")
    assert [r.user_id for r in spend_anomaly_customers(items).collect()] == [2]


def test_sample_does_not_depend_on_partitions(spark):
    items = spark.range(5000).select(
        "id", F.lit("Complete").alias("status"), F.lit(2.0).alias("sale_price"), F.lit(-1.0).alias("gross_margin"),
        F.lit(True).alias("is_sold_below_cost"),
    )
    once, again = (sampled_margin_audit(items.repartition(n), 0.1).first() for n in (2, 7))
    assert once == again and 400 < once.sampled_rows < 600


def test_partial_refresh_stops_after_the_named_table(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/partial")
    full_refresh(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), store, "2025-01-01", until="bronze.users")
    assert store.tables() == [("bronze", "users")]


def test_failed_gate_gives_a_failing_exit_code(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["job", "quality_gate", data_dir, "--out", f"{scratch_dir}/gate"]) == 2
