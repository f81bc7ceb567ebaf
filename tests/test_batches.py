"""Batches count once, whole or not at all."""

import os
import tempfile

import pytest

from marginwatch.sources import batches
from marginwatch.sources.batches import compact_batches, publish_batch, published_rows


def values(spark, path):
    return sorted(tuple(r) for r in published_rows(spark, path, "x bigint").collect())


def test_replayed_stopped_and_compacted_batches(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "log")
    assert values(spark, path) == []
    publish_batch(spark.range(2).toDF("x"), path, 0)
    publish_batch(spark.range(2).toDF("x"), path, 0)
    assert values(spark, path) == [(0, 0), (1, 0)]

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(batches._Fs, "touch", stop)
        with pytest.raises(InterruptedError):
            publish_batch(spark.range(5, 6).toDF("x"), path, 1)
    assert values(spark, path) == [(0, 0), (1, 0)]
    publish_batch(spark.range(5, 6).toDF("x"), path, 1)
    assert values(spark, path) == [(0, 0), (1, 0), (5, 1)]

    compact_batches(spark, path, "x bigint", lambda rows: rows.groupBy().sum("x").toDF("x"))
    assert values(spark, path) == [(6, 1)]
    # A batch that the compacted one covers is not stored again; later ones are added.
    publish_batch(spark.range(5, 6).toDF("x"), path, 1)
    publish_batch(spark.range(7, 8).toDF("x"), path, 2)
    assert values(spark, path) == [(6, 1), (7, 2)]
