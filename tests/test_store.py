"""Whole-table replacement: failed writes never become current, and a raw
extract without a required column stops the ingest before anything is written."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marginwatch.plans.refresh import bronze_ingest
from marginwatch.sources.raw import SchemaError, raw_path
from marginwatch.sources.store import TableStore
from tests.support import data_dir


def _store(spark):
    return TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))


def test_a_write_that_fails_midway_leaves_the_previous_version_current(spark):
    store = _store(spark)
    store.write(spark.range(5), "silver", "numbers")
    failing = spark.range(100).select(
        F.when(F.col("id") == 77, F.raise_error(F.lit("disk lost"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        store.write(failing.repartition(4), "silver", "numbers")
    assert sorted(r["id"] for r in store.read("silver", "numbers").collect()) == [0, 1, 2, 3, 4]
    store.write(spark.range(3), "silver", "numbers")
    assert store.read("silver", "numbers").count() == 3


def test_missing_required_column_stops_before_bronze(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = data_dir("sf0.001")
    for name in ("users", "products", "shop_orders", "order_items"):
        df = spark.read.parquet(raw_path(source, name))
        if name == "products":
            df = df.drop("cost")
        df.write.parquet(raw_path(folder, name))
    store = _store(spark)
    with pytest.raises(SchemaError, match="products.cost is missing"):
        bronze_ingest(spark, folder, store)
    assert store.tables() == []
