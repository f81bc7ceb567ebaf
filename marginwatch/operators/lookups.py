"""Joins to a lookup table that stay even when a few keys hold many of the rows,
as the account of a reseller or the id of a best seller does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more rows than this is spread over tasks.
FREQUENT_ROWS = 100_000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread: list[str], frequent: int = FREQUENT_ROWS) -> DataFrame:
    """``rows`` left-joined to ``lookup``, which holds at most one row for each ``key``, a bigint.

    Keys with over ``frequent`` rows can only be few, so their lookup rows are broadcast. Their own
    rows, and those without a key, are dealt by the columns ``spread`` instead of the key.
    """
    values = [c for c in lookup.columns if c != key]
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > frequent).select(key)
    found = lookup.join(F.broadcast(hot), key, "left_semi").select(key, F.struct(*values).alias("_hot"))
    known = hot.join(F.broadcast(found), key, "left").withColumn("_dealt", F.lit(True))
    dealt = rows.join(F.broadcast(known), key, "left").withColumn("_dealt", F.coalesce("_dealt", F.col(key).isNull()))
    dealt = dealt.withColumn("_key", F.when(F.col("_dealt"), F.xxhash64(*spread)).otherwise(F.col(key)))
    rest = lookup.select(F.col(key).alias("_rest_key"), F.struct(*values).alias("_rest"))
    # A hash that happens to be a key must not match it.
    joined = dealt.join(rest, (F.col("_key") == F.col("_rest_key")) & ~F.col("_dealt"), "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_hot.{c}", f"_rest.{c}").alias(c) for c in values])
