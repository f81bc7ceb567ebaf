"""Current state of versioned rows: keep the newest version of each key.

A row's change time is its latest stage time; among versions changed at the
same instant the one furthest along the life cycle wins (see
:func:`marginwatch.functions.columns.status_rank`). ``max_by`` picks the winner
with partial aggregation, so even a key with very many versions is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.functions.columns import change_time, status_rank

STAGE_COLUMNS = ("created_at", "shipped_at", "delivered_at", "returned_at")


def version_order(stage_columns=STAGE_COLUMNS, status: str = "status"):
    """Ordering of versions: change time (NULL lowest), then life-cycle rank."""
    return F.struct(change_time(*stage_columns).alias("t"), status_rank(status).alias("r"))


def latest_versions(df: DataFrame, key: str, stage_columns=STAGE_COLUMNS) -> DataFrame:
    """One row per non-NULL ``key``: its newest version, all columns unchanged.

    The row's own values come last in the ordering, so that even full ties resolve the same way on
    every run. They are sorted by as they are: packed into a struct, they would be shuffled twice.
    """
    columns = df.columns
    newest_first = Window.partitionBy(key).orderBy(version_order(stage_columns).desc(), *[F.col(c).desc() for c in columns])
    keyed = df.where(F.col(key).isNotNull())
    return keyed.withColumn("_version", F.row_number().over(newest_first)).where("_version = 1").select(*columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, stage_columns=STAGE_COLUMNS) -> DataFrame:
    """Merge a batch into a keyed current-state table.

    A batch row replaces the stored row only when it is a newer version, so
    applying a batch twice, or an older batch after a newer one, changes
    nothing. Rows without a key are not merged.
    """
    batch = batch.select(*(current.columns if current is not None else batch.columns))
    combined = batch if current is None else current.unionByName(batch)
    return latest_versions(combined, key, stage_columns)
