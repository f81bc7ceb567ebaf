"""Rows of arriving batches, each stored once and never rewritten.

A batch is written to a new folder and counts from the moment a marker file
``_commits/<first>-<last>-<version>`` names it. A write that stops half-way
leaves a folder that nobody reads, and running the batch again stores it whole;
a batch that already counts is skipped. :func:`compact_batches` replaces many
small batches by one, published the same way.

Batch numbers come from the stream's checkpoint, so a checkpoint and the
batches stored with it belong together: start both afresh or neither.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.sources.store import _Fs

BATCH = "_batch"


def _published(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """First batch, last batch and version of the folders to read. Where a
    compacted folder covers others, it is read in their place."""
    names = (name.split("-") for name in _Fs(spark).list_names(f"{path}/_commits") if not name.startswith("."))
    found, covered = [], -1
    for first, last, version in sorted(((int(a), int(b), v) for a, b, v in names), key=lambda m: (m[0], -m[1], m[2])):
        if first > covered:
            found.append((first, last, version))
            covered = last
    return found


def _publish(rows: DataFrame, path: str, first: int, last: int) -> None:
    version = uuid.uuid4().hex
    rows.write.parquet(f"{path}/data/{version}")
    _Fs(rows.sparkSession).touch(f"{path}/_commits/{first}-{last}-{version}")


def publish_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch unless that batch is stored already."""
    if not any(first <= batch_id <= last for first, last, _ in _published(rows.sparkSession, path)):
        _publish(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path, batch_id, batch_id)


def published_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all stored batches, with the number of their batch in ``_batch``."""
    full = f"{schema}, {BATCH} bigint"
    folders = [f"{path}/data/{version}" for _, _, version in _published(spark, path)]
    return spark.read.schema(full).parquet(*folders) if folders else spark.createDataFrame([], full)


def compact_batches(spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the batches stored so far by ``combine`` of their rows, as one
    batch that carries the last number. The small folders stay in place unread."""
    folders = _published(spark, path)
    if len(folders) > 1:
        last = folders[-1][1]
        rows = combine(published_rows(spark, path, schema)).withColumn(BATCH, F.lit(last).cast("bigint"))
        _publish(rows, path, folders[0][0], last)
