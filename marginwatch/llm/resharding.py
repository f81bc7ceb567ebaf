"""Moves documents from old shards to new ones so that sizes are even and few bytes move.

Old shard sizes and new capacities form a transport network in which leaving bytes where they
are is free and moving them costs their number. A minimum-cost flow says how many bytes go from
each old shard to each new one. The flow is carried out with blocks of documents, so a new shard
may miss its capacity by about a block. Then the shards that change are written anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from marginwatch.llm.common import bytes_crc32, stored

#: Largest block, and the blocks that an even shard has at least.
BLOCK_BYTES = 64 * 1024 * 1024
BLOCKS_PER_SHARD = 500


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units sent from each supplier to each receiver at the least total cost.

    Sends along the cheapest open path, found with reduced costs, until the supply is used up;
    ``capacity`` must hold it. Costs must not be negative.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    height = [0] * (n + m)
    while any(left):
        far = [float("inf")] * (n + m)
        via = [-1] * (n + m)
        queue = [(0, i) for i in range(n) if left[i]]
        for _, i in queue:
            far[i] = 0
        heapq.heapify(queue)
        while queue:
            d, at = heapq.heappop(queue)
            if d > far[at]:
                continue
            if at < n:
                steps = [(n + j, cost[at][j]) for j in range(m)]
            else:
                steps = [(i, -cost[i][at - n]) for i in range(n) if flow[i][at - n]]
            for to, price in steps:
                reach = d + price + height[at] - height[to]
                if reach < far[to]:
                    far[to], via[to] = reach, at
                    heapq.heappush(queue, (reach, to))
        end = min((j for j in range(m) if room[j]), key=lambda j: far[n + j] + height[n + j])
        height = [h + min(d, far[n + end]) for h, d in zip(height, far, strict=True)]
        path = [n + end]
        while via[path[-1]] >= 0:
            path.append(via[path[-1]])
        path.reverse()
        back = [flow[path[k + 1]][path[k] - n] for k in range(1, len(path) - 1, 2)]
        units = min(left[path[0]], room[end], *back)
        for a, b in zip(path, path[1:], strict=False):
            if a < n:
                flow[a][b - n] += units
            else:
                flow[b][a - n] -= units
        left[path[0]] -= units
        room[end] -= units
    return flow


def reshard(docs: DataFrame, old_shard: Column, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal size.

    ``old_shard`` gives the shard (0, 1, ...) a row lies in now. A row's size is that of its text
    in UTF-8 plus 1, so null and empty texts have size 1. Equal texts of an old shard stay
    together, unless all copies of a text outgrow a new shard. Returns one row per document: ``doc_id``, ``size``,
    ``text_crc32``, ``old_shard``, ``shard`` and ``slot`` (its place in the shard, from 0 without
    gaps). Repeated rows each have a slot. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            bytes_crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            old_shard.cast("int").alias("old_shard"),
        ),
        "sizes",
    )
    # One number for each old shard.
    old = {r["old_shard"]: r["n"] for r in rows.groupBy("old_shard").agg(F.sum("size").alias("n")).collect()}
    names, total = sorted(old), sum(old.values())
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    cost = [[int(i != j) for j in range(shards)] for i in names]
    flow = cheapest_flow([old[i] for i in names], capacity, cost)
    cuts = []
    for i, sent in zip(names, flow, strict=True):
        begin = 0
        for j in sorted(range(shards), key=lambda j, i=i: (j != i, j)):
            if sent[j]:
                cuts.append((i, j, begin, begin + sent[j]))
                begin += sent[j]
    cuts = docs.sparkSession.createDataFrame(cuts, "old_shard int, shard int, begin long, end long")

    block_bytes = max(1, min(BLOCK_BYTES, total // (shards * BLOCKS_PER_SHARD)))
    # Fewer texts than there are shards can be larger than one.
    huge = rows.groupBy("text_hash").agg(F.sum("size").alias("n")).where(F.col("n") > total // shards).select("text_hash", F.lit(True).alias("huge"))
    key = F.when(F.col("huge"), F.xxhash64("doc_id", "text_hash")).otherwise(F.col("text_hash"))
    texts = rows.join(F.broadcast(huge), "text_hash", "left").withColumn("group", F.pmod(key, F.lit(max(1, total // block_bytes)))).drop("huge")
    large = (
        texts.groupBy("old_shard", "group")
        .agg(F.ceil(F.sum("size") / (2 * block_bytes)).alias("parts"))
        .where("parts > 1")
    )
    part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.coalesce("parts", F.lit(1)))
    block = ["old_shard", "group", "part"]
    blocked = texts.join(large, ["old_shard", "group"], "left").withColumn("part", part).drop("parts")
    sizes = blocked.groupBy(*block).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    # A group moves as a whole. The largest come first, so that a cut falls between small ones.
    groups = sizes.groupBy("old_shard", "group").agg(F.sum("bytes").alias("bytes"))
    upto = F.sum("bytes").over(Window.partitionBy("old_shard").orderBy(F.desc("bytes"), "group"))
    middle = groups.withColumn("middle", F.floor(upto - F.col("bytes") / 2))
    inside = (middle["old_shard"] == cuts["old_shard"]) & (F.col("middle") >= F.col("begin")) & (F.col("middle") < F.col("end"))
    to = middle.join(F.broadcast(cuts), inside).select(middle["old_shard"], "group", "shard")
    moved = sizes.join(to, ["old_shard", "group"]).select(*block, "n", "shard")
    first = F.sum("n").over(Window.partitionBy("shard").orderBy(*block)) - F.col("n")
    place = F.row_number().over(Window.partitionBy(*block).orderBy("text_hash", "doc_id")) - 1
    return (
        blocked.withColumn("place", place)
        .join(moved.select(*block, "shard", first.alias("first")), block)
        .select("doc_id", "size", "text_crc32", "old_shard", "shard", (F.col("first") + F.col("place")).alias("slot"), "text_hash")
    )


def write_changed_shards(docs: DataFrame, placed: DataFrame, path: str) -> list[int]:
    """Write the shards that gain or lose documents to ``path/shard=N``; the others can stay.

    Each document is written with its ``slot`` and ``old_shard``, which replace columns of these names.
    Returns the numbers of the shards written. Old shards left without documents are not among them, see
    :func:`emptied_shards`.
    """
    moves = placed.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    changed = sorted(r["shard"] for r in moves.join(placed.select("shard").distinct(), "shard").collect())
    key = ["id_hash", "text_hash"]
    # Repeated rows share a key, and each takes one of its places. Texts are shuffled once.
    places = placed.groupBy(F.xxhash64("doc_id").alias("id_hash"), "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot", "old_shard"))).alias("places")
    )
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("shard", "slot", "old_shard")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id").alias("id_hash"), F.xxhash64(text).alias("text_hash"))
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("text_hash"))
    to = rows.withColumn("nth", nth).join(places, key).select("doc", F.expr("places[nth - 1]").alias("to"))
    to.where(F.col("to.shard").isin(changed)).select(*kept, "to.*").write.partitionBy("shard").parquet(path)
    return changed


def emptied_shards(placed: DataFrame) -> list[int]:
    """Old shards that hold no document any more, so that their files can be removed."""
    left = placed.select("old_shard").distinct().join(placed.select(F.col("shard").alias("old_shard")).distinct(), "old_shard", "left_anti")
    return sorted(r["old_shard"] for r in left.collect())


def rewrite_shards(docs: DataFrame, placed: DataFrame, path: str) -> DataFrame:
    """Carry out the moves of :func:`reshard` and return where every document lies then.

    The changed shards are written to ``path``, and the ``size`` and ``text_crc32`` of their documents are
    taken from the files written. Documents of the other shards keep their row of ``placed``.
    """
    columns = ["doc_id", "size", "text_crc32", "old_shard", "shard", "slot"]
    placed = stored(placed, "places")
    changed = write_changed_shards(docs, placed, path)
    read = StructType([docs.schema["doc_id"], docs.schema["text"], *[placed.schema[c] for c in columns[3:]]])
    text = F.coalesce("text", F.lit(""))
    written = docs.sparkSession.read.schema(read).parquet(path)
    sizes = written.withColumn("size", (F.octet_length(text) + 1).cast("long")).withColumn("text_crc32", bytes_crc32(text))
    return sizes.select(*columns).unionByName(placed.where(~F.col("shard").isin(changed)).select(*columns))
