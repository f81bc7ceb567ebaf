"""Removes every byte that lies in a passage occurring more than once in the corpus.

A passage is any string of ``length`` bytes. Sorting all suffixes of a corpus would be far too
much, so the text is first cut down to what can repeat, without losing a passage:

1. Each passage is represented by its *anchor*, the sampled short string in it with the least
   hash. Equal passages have equal anchors in the same place. Neighbouring passages mostly share
   an anchor, so a document becomes a short list of (anchor, slice of text).
2. Slices whose anchor occurs once can't repeat. Equal slices need to be looked at only once.

What is left is indexed in buckets of equal anchors. Slices are dealt to shards, each with its
own Burrows-Wheeler transform over half-passage symbols. The transforms are merged by refining
their interleaving symbol by symbol; after each step, suffixes that agree so far form intervals,
and intervals of whole passages with more than one member are the repeated passages.

A common sentence can be the anchor of very many different slices. An anchor with more passages
than a bucket should hold isn't indexed; its slices are cut again by longer anchors, at last by
anchors as long as a passage, when only equal slices are left together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.common import as_doc, stored

#: Bytes of a document that are sampled at once.
SEGMENT = 1 << 20
#: Passages in one bucket and in one shard of it.
BUCKET_PASSAGES, SHARD_PASSAGES = 500_000, 100_000
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, and a random number for each byte value."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(SEGMENT + 4096, x, np.uint64) for x in (_BASE, inverse))
    up[0] = down[0] = 1
    numbers = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
    return np.cumprod(up), np.cumprod(down), numbers


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    up, down, numbers = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers[data] * up[: len(data)], out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * down[: len(data) - length + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def anchors(data: bytes, length: int, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages that share an anchor of ``sample`` bytes: first and last start of a passage, anchor hash."""
    window = length - sample + 1
    found = []
    for begin in range(0, len(data) - length + 1, SEGMENT):
        hashes = string_hashes(np.frombuffer(data[begin : begin + SEGMENT + length - 1], np.uint8), sample)
        # Least hash in each window; the place in the low bits breaks ties to the left.
        least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((first + begin, last + begin, hashes[place[first]].view(np.int64)))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class ShardTransform:
    """Burrows-Wheeler transform of passages taken as strings of two symbols.

    ``symbols[0]`` precedes the empty suffixes, ``symbols[1]`` the one-symbol suffixes in sorted
    order; ``order`` lists the whole passages in sorted order.
    """

    def __init__(self, front: np.ndarray, back: np.ndarray):
        by_back = np.argsort(back, kind="stable")
        self.symbols = back, front[by_back]
        self.order = by_back[np.argsort(self.symbols[1], kind="stable")]


def merged_intervals(shards: list[ShardTransform]) -> list[np.ndarray]:
    """For each shard, how often each of its passages occurs in all shards."""
    source = np.repeat(np.arange(len(shards)), [len(s.order) for s in shards])
    interval = np.zeros(len(source), np.int64)
    for step in range(2):
        symbols = np.empty(len(source), np.uint64)
        for number, shard in enumerate(shards):
            symbols[source == number] = shard.symbols[step]
        # Put each symbol before its suffix: by symbol, and within a symbol as interleaved so far.
        order = np.argsort(symbols, kind="stable")
        source, symbols, interval = source[order], symbols[order], interval[order]
        new = np.ones(len(order), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new) - 1
    times = np.bincount(interval)[interval] if len(interval) else interval
    counts = []
    for number, shard in enumerate(shards):
        own = np.empty(len(shard.order), np.int64)
        own[shard.order] = times[source == number]
        counts.append(own)
    return counts


def repeated_starts(slices: list[bytes], length: int) -> list[np.ndarray]:
    """For each slice, which of its passages occur more than once in all slices."""
    half = length // 2
    shards, fronts, backs, held = [], [], [], 0
    sizes = [len(s) - length + 1 for s in slices]
    for text, size in zip(slices, sizes, strict=True):
        data = np.frombuffer(text, np.uint8)
        fronts.append(string_hashes(data, half)[:size])
        backs.append(string_hashes(data, length - half)[half : half + size])
        held += size
        if held >= SHARD_PASSAGES:
            shards.append(ShardTransform(np.concatenate(fronts), np.concatenate(backs)))
            fronts, backs, held = [], [], 0
    if held:
        shards.append(ShardTransform(np.concatenate(fronts), np.concatenate(backs)))
    times = np.concatenate(merged_intervals(shards)) if shards else np.empty(0, np.int64)
    return np.split(times > 1, np.cumsum(sizes)[:-1])


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return [{"a": a, "b": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def repeated_spans(docs: DataFrame, length: int = 400, anchor_bytes: int | None = None) -> DataFrame:
    """Repeated passages of each document as ``spans``, an array of (first, last) passage starts.

    Rows are told apart by ``row_key``, given with the whole ``text`` (string or binary). Documents
    without repeated passages are left out. Anchors have a fifth of a passage's length by default.
    """
    anchor_bytes = anchor_bytes or max(1, length // 5)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.empty(0, np.int64)] * 5]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_buffer().to_pybytes()
                first, last, anchor = anchors(data, length, anchor_bytes)
                ends = zip(first.tolist(), (last + length).tolist(), strict=True)
                slices = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in ends), np.uint64, len(first))
                found.append([np.full(len(first), key), anchor, slices.view(np.int64), first, last])
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row_key", "anchor", "slice", "first", "last"]
    sampled = stored(docs.select("row_key", "text").mapInArrow(sample, ", ".join(f"{n} long" for n in names)), "anchors")
    slices = sampled.groupBy("anchor", "slice").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row_key", "first", "last")).alias("at")
    )
    held = F.sum(F.col("at.last") - F.col("at.first") + 1)
    anchor = slices.groupBy("anchor").agg(F.count(F.lit(1)).alias("slices"), F.sum("times").alias("total"), held.alias("held"))
    slices = stored(slices.join(anchor.where("total > 1"), "anchor").drop("total"), "slices")

    # One occurrence of each slice that has others to be compared with is read from its document.
    wanted = slices.where("slices > 1").withColumn("crowded", F.col("held") > BUCKET_PASSAGES)
    passages, crowded = wanted.agg(held, F.max("crowded")).first()
    per_doc = wanted.groupBy(F.col("at.row_key").alias("row_key")).agg(
        F.collect_list(F.struct("anchor", "slice", "crowded", "at.first", "at.last")).alias("wanted")
    )
    texts = docs.select("row_key", "text").join(per_doc, "row_key").select("text", F.explode("wanted").alias("w"))
    size = (F.col("w.last") - F.col("w.first")).cast("int") + length
    texts = texts.select("w.*", F.substring(F.col("text").cast("binary"), F.col("w.first").cast("int") + 1, size).alias("part"))
    buckets = F.lit((passages or 0) // BUCKET_PASSAGES + 1)
    parts = texts.where("NOT crowded").select(F.pmod(F.xxhash64("anchor"), buckets).alias("bucket"), "anchor", "slice", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.DataFrame()
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pd.concat([held, batch.to_pandas()], ignore_index=True)
                whole = held["bucket"] != held["bucket"].iloc[-1] if len(held) else []
            else:
                whole = np.ones(len(held), bool)
            if len(held) and np.any(whole):
                for _, bucket in held[whole].groupby("bucket"):
                    spans = [_runs(f) for f in repeated_starts(bucket["part"].tolist(), length)]
                    table = pa.table({"anchor": bucket["anchor"], "slice": bucket["slice"], "runs": pa.array(spans, _RUNS)})
                    yield from table.to_batches()
                held = held[~np.asarray(whole)].reset_index(drop=True)

    compared = stored(
        parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "anchor long, slice long, runs array<struct<a: long, b: long>>"),
        "compared",
    )
    if crowded:
        key = F.xxhash64("anchor", "slice")
        longer = length if 2 * anchor_bytes > length else (anchor_bytes + length) // 2
        again = repeated_spans(texts.where("crowded").select(key.alias("row_key"), F.col("part").alias("text")), length, longer)
        keyed = wanted.where("crowded").select("anchor", "slice", key.alias("row_key"))
        compared = compared.unionByName(keyed.join(again, "row_key").select("anchor", "slice", F.col("spans").alias("runs")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), (F.col("at.last") - F.col("at.first")).alias("b")))
    verdicts = slices.where("times > 1").select("anchor", "slice", whole.alias("runs")).unionByName(
        compared.where(F.size("runs") > 0).join(slices.where("times = 1"), ["anchor", "slice"], "left_semi")
    )
    span = F.transform("runs", lambda r: F.struct((r["a"] + F.col("first")).alias("a"), (r["b"] + F.col("first")).alias("b")))
    found = sampled.join(verdicts, ["anchor", "slice"]).select("row_key", span.alias("spans"))
    return found.groupBy("row_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


_RUNS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def removed_ranges(first: np.ndarray, last: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes, as (begin, end), from runs of passage starts."""
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate(last[order] + length)
    new = np.flatnonzero(begin[1:] > end[:-1]) + 1
    return list(zip(begin[[0, *new]].tolist(), end[[*(new - 1), -1]].tolist(), strict=True))


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Occurrences are counted over all texts as they come, in other documents or in the same one,
    and may overlap; all of them go. Returns ``doc`` (the input columns), ``kept`` (the bytes
    left, which may end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    runs of removed bytes). A null text is an empty one. Repeated rows are copies of each other.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    # Equal rows share a key, so each distinct text is sampled as often as it occurs.
    keyed = docs.select(as_doc(docs), F.xxhash64("doc_id", text, F.lit(0)).alias("row_key"), text.alias("text"))
    spans = repeated_spans(keyed, length)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, first, last, strict=True):
            data = text.encode()
            ranges = [] if a is None else removed_ranges(a, b, length)
            edges = [0, *(x for r in ranges for x in r), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept, len(data) - len(kept), len(ranges)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    joined = keyed.select("doc", "row_key").join(spans, "row_key", "left")
    done = joined.select("doc", cut(F.coalesce("doc.text", F.lit("")), "spans.a", "spans.b").alias("cut"))
    n_bytes = F.octet_length(F.coalesce("doc.text", F.lit(""))).cast("long")
    return done.select("doc", "cut.kept", n_bytes.alias("n_bytes"), "cut.n_removed", "cut.n_spans")
