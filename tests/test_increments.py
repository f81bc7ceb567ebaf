import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from marginwatch.sources.raw import RAW_TABLES
from marginwatch.sources.store import ReleaseStore
from tests.support import data_dir

LAST = dt.date(2025, 1, 1)


def differing_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).count() + b.select(*a.columns).exceptAll(a).count()


@pytest.fixture(scope="module")
def parts(spark, scratch_dir):
    """The extracts dealt into three parts by row hash, so late rows, split orders and repeated rows fall into all of them."""
    root = f"{scratch_dir}/parts-{uuid.uuid4().hex}"
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(20))
        for k, (low, high) in enumerate([(0, 17), (17, 19), (19, 20)]):
            some = rows if name == "products" else rows.where((part >= low) & (part < high))
            some.write.parquet(f"{root}/{k}/{name}.parquet")
    return root


def test_new_rows_need_the_columns_of_the_table(spark, scratch_dir):
    store = ReleaseStore(spark, f"{scratch_dir}/columns-{uuid.uuid4().hex}")
    store.append(spark.range(2), "bronze", "t")
    assert store.append(spark.createDataFrame([(5,)], "id int"), "bronze", "t").schema["id"].dataType.typeName() == "long"
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == [0, 1, 5]
    with pytest.raises(ValueError, match="extra"):
        store.append(spark.range(1).withColumn("extra", F.lit(1)), "bronze", "t")
