import pytest
from pyspark.sql import functions as F
from marginwatch.operators.lookups import join_lookup
from marginwatch.streaming.pipeline import partials_of


@pytest.fixture
def as_if_large(spark):
    """Small tables are joined and dealt as large ones are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_share(df) -> float:
    """The share of the rows that lies in the fullest partition."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_frequent_keys_join_as_any_other(spark):
    keys = [1] * 50 + [2] * 40 + [3, 4, 4, None, None, 5]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k long")
    lookup = spark.createDataFrame([(1, "a", None), (3, "c", 3), (4, None, 4), (None, "n", 0)], "k long, name string, size int")
    got = join_lookup(rows, lookup, "k", ["id"], frequent=10)
    expected = rows.join(lookup, "k", "left").select("id", "k", "name", "size")
    assert got.columns == expected.columns
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str) and got.count() == len(keys)


def test_orders_of_a_reseller_are_spread_when_customers_are_refreshed(spark, as_if_large):
    partials = spark.range(300_000).selectExpr("IF(id % 10 < 8, 7, id) AS customer_id", "id AS order_id")
    touched = spark.createDataFrame([(7,), (9,), (18,), (400_000,)], "customer_id long")
    found = partials_of(partials, touched)
    assert found.columns == partials.columns and found.count() == 240_002
    assert largest_share(found) < 0.3
