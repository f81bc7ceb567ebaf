"""A prefix trie over conversations: which ones begin alike, and what sharing their beginnings saves.

Tasks build the trie in shards of a bounded number of turns. A shard indexes each turn by its
position in a bitmap of the conversations that have it there. Starting from the root, a node's
bitmap is intersected with those of the turns that follow, which yields its children; the bits
set are its conversations. Nodes of different shards are one if the digests of their paths agree,
so a beginning shared by any number of conversations costs one row per shard.

Totals over subtrees double their reach in each round: a node adds what its descendants at
distance 1, 2, 4, ... have summed so far. This takes as many rounds as the depth has binary digits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.common import stored

#: Turns of a shard. Bounds the memory of a task, not the result.
SHARD_TURNS = 50_000
#: At most this many nodes are sent to every task, as parents of a large share of all nodes.
CROWDED = 10_000
NODE = "path binary, depth int, up array<binary>, conv_id long, n_convs long, bytes long, ends array<long>"


def shard_trie(conversations: list[tuple[int, list]]) -> Iterator[tuple]:
    """Rows of ``NODE`` for conversations given as id and turns, each a digest and its bytes.

    ``up`` holds the paths of the ancestors 1, 2, 4, ... levels above, and ``ends`` the
    conversations that end at the node.
    """
    conversations.sort(key=lambda c: c[0])  # the lowest bit is then the smallest id
    postings, ended = defaultdict(int), defaultdict(int)
    for n, (_, turns) in enumerate(conversations):
        ended[len(turns)] |= 1 << n
        for at, turn in enumerate(turns):
            postings[at, turn["digest"]] |= 1 << n
    trail, waiting = [], [((1 << len(conversations)) - 1, 0, b"", 0)]
    while waiting:
        members, depth, path, size = waiting.pop()
        trail[depth:] = [path]
        up = [trail[depth - (1 << k)] for k in range(depth.bit_length())]
        here = members & ended[depth]
        yield path, depth, up, conversations[lowest(members)][0], members.bit_count(), size, [conversations[n][0] for n in bits(here)]
        rest = members ^ here
        while rest:
            turn = conversations[lowest(rest)][1][depth]
            child = rest & postings[depth, turn["digest"]]
            waiting.append((child, depth + 1, md5(path + turn["digest"]).digest(), turn["bytes"]))
            rest ^= child


def lowest(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield lowest(bitmap)
        bitmap &= bitmap - 1


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard, turns = [], 0
    for batch in batches:
        for conversation in zip(batch["conv_id"].tolist(), batch["turns"], strict=True):
            shard.append(conversation)
            turns += 1 + len(conversation[1])
            if turns >= SHARD_TURNS:
                yield pd.DataFrame(shard_trie(shard), columns=[c.split()[0] for c in NODE.split(", ")])
                shard, turns = [], 0
    if shard:
        yield pd.DataFrame(shard_trie(shard), columns=[c.split()[0] for c in NODE.split(", ")])


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where conversations end.

    ``conv_ids`` may name further conversations, which have no turns. Turns are taken by number,
    unnumbered ones first; equal numbers by a digest of role and text. Two turns are the same if
    role and text agree; null counts as empty. Turns without ``conv_id`` belong to no conversation
    and are left out. Other columns are ignored.

    Nodes: ``path`` (names the node), ``depth``, ``conv_id`` (smallest member), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes`` (text that members need not store
    again, summed over the subtree). The second result has ``path`` and ``conv_id`` of every
    conversation. Without conversations both are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conv_ids is not None:
        further = conv_ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn"))
        known = known.unionByName(further)
    conversations = known.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t.dropFields("turn")).alias("turns"))
    shards = stored(conversations.mapInPandas(_shards, NODE), "trie-shards")
    merged = shards.groupBy("path").agg(
        F.first("depth").alias("depth"),
        F.first("up").alias("up"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.first("bytes").alias("bytes"),
    )
    nodes = stored(merged, "trie")
    children = nodes.where("depth > 0").groupBy(F.get("up", F.lit(0)).alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "path", "left").select(
        *["path", "depth", "up", "conv_id", "n_convs"],
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    )
    nodes = with_parents(_sum_subtrees(stored(nodes, "trie")))
    return nodes, shards.select("path", F.explode("ends").alias("conv_id"))


def _sum_subtrees(nodes: DataFrame) -> DataFrame:
    """Replaces ``n_leaves`` and ``saved_bytes`` by their totals over each node's subtree."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for k in range(deepest.bit_length()):
        below = nodes.where(F.col("depth") >= 1 << k).groupBy(F.get("up", F.lit(k)).alias("path"))
        below = below.agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_bytes").alias("_saved"))
        grown = nodes.join(below, "path", "left").withColumns(
            {
                "n_leaves": F.col("n_leaves") + F.coalesce("_leaves", F.lit(0)),
                "saved_bytes": F.col("saved_bytes") + F.coalesce("_saved", F.lit(0)),
            }
        )
        nodes = stored(grown.select(*nodes.columns), "trie")
    return nodes


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds each parent's ``conv_id``. Parents with very many children reach them by broadcast, the others by a shuffle."""
    many = nodes.count() // CROWDED + 1  # fewer than CROWDED nodes can have more children than this
    parents = nodes.where("n_children > 0").select(F.col("path").alias("_parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded, others = (parents.where(c).drop("n_children") for c in (F.col("n_children") > many, F.col("n_children") <= many))
    below = nodes.withColumn("_parent", F.get("up", F.lit(0)))
    found = below.join(F.broadcast(crowded), "_parent").unionByName(
        below.join(F.broadcast(crowded), "_parent", "left_anti").join(others, "_parent", "left")
    )
    return found.select("path", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
