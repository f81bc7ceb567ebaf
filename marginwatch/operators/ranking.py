"""Distributed global ranking.

A window without ``partitionBy`` pulls every row into one task. Ranking here
range-partitions the rows by the sort key instead, numbers them inside each
partition, and adds the row count of all earlier partitions. Only one count per
partition (a table with as many rows as partitions) travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` across the whole DataFrame.

    ``order`` must be a total order (end with a unique key) so that the numbering
    is the same whenever it is recomputed. The numbered rows are checkpointed to
    the cluster's checkpoint folder so both passes read the same positions.
    """
    positioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_pos") - F.shiftleft(part, _LOCAL_BITS)
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pos", "_part", "_offset")
    )


def quantile_bucket(rank: Column, n: Column, buckets: int) -> Column:
    """1 + floor(buckets * (rank - 1) / n): equal-count buckets by rank."""
    return (F.lit(1) + F.floor(F.lit(buckets) * (rank - 1) / n)).cast("int")
