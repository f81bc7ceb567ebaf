"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found with a hierarchical index. Its top
level is distributed: a fingerprint is cut into blocks, and two that are close agree in some
pair of blocks, so fingerprints are dealt out by every masked pair of blocks. Below it, the
fingerprints of one masked pattern are sorted by Gray rank, which puts similar ones side by
side, and packed into a tree. Each tree node keeps the bits that all its members share. Two
nodes whose shared bits already differ too much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.common import as_doc, stored
from marginwatch.llm.components import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Members of a tree node.
FAN = 8
#: Fingerprints of one masked pattern that are compared in one task; larger groups are tiled.
TILE = 4096
#: Node pairs looked at together; bounds the memory of a task.
FRONTIER = 1_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over the shingles of ``text``, as a signed integer; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
        digest = xxhash.xxh64_intdigest
        pairs = zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=False)
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in pairs), np.uint64, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def gray_rank(prints: Column) -> Column:
    """Position of a fingerprint in Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints.bitwiseXOR(F.shiftrightunsigned(prints, shift))
    return prints


def block_masks(max_bits: int) -> list[int]:
    """Masks over pairs of blocks, one of which holds no differing bit if at most ``max_bits`` differ."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(single, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class _Tree:
    """Gray-ordered fingerprints of many groups, in nodes of up to ``FAN`` members."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.levels = [(prints, np.zeros(len(prints), np.uint64), np.arange(len(prints)), np.ones(len(prints), np.int64))]
        while True:
            first = np.ones(len(group), bool)
            first[1:] = group[1:] != group[:-1]
            if first.all() and len(self.levels) > 1:
                return
            begin = np.flatnonzero(first)
            place = np.arange(len(group)) - np.repeat(begin, np.diff(np.append(begin, len(group))))
            starts = np.flatnonzero(place % FAN == 0)
            bits, varied, _, _ = self.levels[-1]
            shared = np.bitwise_and.reduceat(bits, starts)
            varied = np.bitwise_or.reduceat(varied, starts) | (np.bitwise_or.reduceat(bits, starts) ^ shared)
            self.levels.append((shared, varied, starts, np.diff(np.append(starts, len(group)))))
            group = group[starts]

    def close_pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs of one group that differ in at most ``max_bits`` bits."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        todo = [(top, roots, roots)]
        while todo:
            level, left, right = todo.pop()
            if len(left) > FRONTIER // FAN**2 and level:
                half = len(left) // 2
                todo += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
                continue
            if level == 0:
                apart = left != right
                yield left[apart], right[apart]
                continue
            _, _, starts, sizes = self.levels[level]
            n = sizes[left] * sizes[right]
            pair = np.repeat(np.arange(len(left)), n)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
            a = starts[left][pair] + nth // sizes[right][pair]
            b = starts[right][pair] + nth % sizes[right][pair]
            bits, varied, _, _ = self.levels[level - 1]
            differ = np.bitwise_count((bits[a] ^ bits[b]) & ~(varied[a] | varied[b]))
            near = (a <= b) & (differ <= max_bits)
            if near.any():
                todo.append((level - 1, a[near], b[near]))


def _tie(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair (a, b); every entry of ``roots`` points to its set's smallest index."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(above := roots[roots], roots):
            roots = above


def _links(prints: np.ndarray, group: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that join all close fingerprints of each group; fewer than there are fingerprints."""
    roots = np.arange(len(prints))
    for a, b in _Tree(prints, group).close_pairs(max_bits):
        roots = _tie(roots, a, b)
    tied = np.flatnonzero(roots != np.arange(len(roots)))
    ends = [pa.array(prints[x].view(np.int64)) for x in (tied, roots[tied])]
    return pa.RecordBatch.from_arrays(ends, names=["a", "b"])


def close_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints ``print`` so that any two within
    ``max_bits`` bits are connected."""
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(max_bits)])
    dealt = prints.select("print", F.posexplode(masks).alias("mask", "bits")).select(
        "print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("bits"))).alias("pattern")
    )
    sizes = dealt.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    groups = (
        dealt.join(sizes, "pattern")
        .select("print", "pattern", tiles.alias("tiles"))
        .select("print", "pattern", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("print", F.xxhash64("pattern", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_prints, rest_group = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            rest_prints = np.concatenate([rest_prints, new[0].view(np.uint64)])
            rest_group = np.concatenate([rest_group, new[1]])
            whole = int(np.searchsorted(rest_group, rest_group[-1])) if len(rest_group) else 0
            if whole:
                yield _links(rest_prints[:whole], rest_group[:whole], max_bits)
                rest_prints, rest_group = rest_prints[whole:], rest_group[whole:]
        if len(rest_prints):
            yield _links(rest_prints, rest_group, max_bits)

    return (
        groups.repartition("tile")
        .sortWithinPartitions("tile", gray_rank(F.col("print")))
        .select("print", "tile")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or over others.

    Returns ``doc_id``, ``text_hash``, ``print`` (signed), ``root`` (a fingerprint that tells the
    group) and ``component_id``, the smallest ``doc_id`` of the group. Words are compared without regard to A-Z case. A null, empty or
    blank text has the fingerprint 0 and is linked like any other; repeated rows stay rows of
    their own; a group of rows without ``doc_id`` has no ``component_id``. An empty table gives
    an empty result.
    """
    prints = stored(
        docs.select(
            "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), fingerprint_column(F.col("text"), shingle).alias("print")
        ),
        "fingerprints",
    )
    least = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_links(least, max_bits))
    linked = least.join(roots, least["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    groups = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = linked.join(groups, "root").select(F.col("print").alias("of"), "root", "component_id")
    return prints.join(labels, F.col("print") == F.col("of")).drop("of")


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents table with one row of each group: the one with the smallest ``doc_id``.

    Of rows with that ``doc_id``, or of a group without any, the one with the smallest text hash
    stays, once. Texts without words form a group like any other.
    """
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("least")
    first = near_duplicates(docs, shingle, max_bits).groupBy("root").agg(least)
    stay = first.select(F.xxhash64("least.doc_id").alias("id_hash"), "least.text_hash")
    rows = docs.select(
        as_doc(docs), F.xxhash64("doc_id").alias("id_hash"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    )
    kept = rows.join(stay, ["id_hash", "text_hash"], "left_semi")
    # Repeats of a row agree in everything that decided, so any one of them may stay.
    return kept.groupBy("id_hash", "text_hash").agg(F.first("doc").alias("doc")).select("doc.*")
