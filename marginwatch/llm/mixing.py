"""Mixes sources to target weights by temperature, and orders the mixture in blocks.

A source with share ``s`` of all tokens gets a weight in proportion to ``s ** a``. The exponent
``a`` is bisected between 0 (all sources equal) and 1 (as they come) until the mixture has the
wanted entropy, or as far as the repetition limit allows. The budget is the smallest at which no
source is cut, so every document is used at least once and small sources are repeated.

The weights are realised block by block: each pass over a source is a permutation of its own,
cut into blocks of about equal size, and the blocks of all sources are interleaved evenly. Any
stretch of the result then has close to the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.llm.common import as_doc, stored

#: Bytes of UTF-8 that make up a token where no counts are given.
BYTES_PER_TOKEN = 4


def entropy(weights: Mapping[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def tempered(tokens: Mapping[str, int], exponent: float) -> dict[str, float]:
    """Weights in proportion to the token shares raised to ``exponent``."""
    total = sum(tokens.values())
    raised = {k: (n / total) ** exponent for k, n in tokens.items()}
    scale = sum(raised.values())
    return {k: w / scale for k, w in raised.items()}


def passes(tokens: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, float]:
    """How often each source is read: 1 for the one with the least weight per token."""
    per_token = {k: weights[k] / n for k, n in tokens.items()}
    least = min(per_token.values())
    return {k: x / least for k, x in per_token.items()}


def find_exponent(tokens: Mapping[str, int], max_passes: float, target_entropy: float | None = None) -> float:
    """The exponent that reaches ``target_entropy`` (None: as even as possible) without reading
    any source more than ``max_passes`` times."""

    def too_flat(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        over = target_entropy is not None and entropy(weights) > target_entropy
        return over or max(passes(tokens, weights).values()) > max_passes

    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def schedule(
    docs: DataFrame,
    max_passes: float = 1.5,
    target_entropy: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The order in which documents are read so that sources have their target weights.

    One row per document and pass: ``doc_id``, ``source``, ``id_hash`` and ``text_hash`` (which
    tell the document), ``n_tokens`` (at least 1), ``pass`` from 0, ``block``, ``turn``
    (place of the block in the mixture, 0 to 1) and ``place`` in the block. The last pass over a
    source ends with the document that reaches its budget.

    ``tokens`` counts the tokens of a row. Without it they are estimated from the bytes of ``text``,
    which needs no tokenizer and, unlike words, measures scripts without spaces too.

    A null source is a source of its own. Repeated rows count as one document whose size is that
    of all of them. Null and empty texts count as one token. Sources are assumed to be few enough
    for one number each on the driver. An empty table gives an empty result.
    """
    if tokens is None:
        tokens = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN)
    sized = stored(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("source"),
            F.xxhash64("doc_id").alias("id_hash"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
            F.greatest(tokens, F.lit(1)).cast("long").alias("n"),
        )
        .groupBy("doc_id", "source", "id_hash", "text_hash")
        .agg(F.sum("n").alias("n_tokens")),
        "sized",
    )
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    weights = tempered(sizes, find_exponent(sizes, max_passes, target_entropy)) if sizes else {}
    times = passes(sizes, weights) if sizes else {}
    plan = docs.sparkSession.createDataFrame(
        [(s, n, float(times[s]), max(1, math.ceil(n / block_tokens))) for s, n in sizes.items()],
        "source string, total long, times double, blocks long",
    )

    bits = 1 << 40
    each = sized.join(F.broadcast(plan), "source").withColumn("pass", F.explode(F.sequence(F.lit(0), (F.ceil("times") - 1).cast("int"))))
    shuffled = F.pmod(F.xxhash64("id_hash", "text_hash", "pass", F.lit(seed)), F.lit(bits))
    each = each.withColumn("shuffled", shuffled).withColumn("block", F.floor(F.col("shuffled") * F.col("blocks") / bits))
    block = ["source", "pass", "block"]
    sums = each.groupBy(*block).agg(F.sum("n_tokens").alias("in_block"))
    earlier = F.sum("in_block").over(Window.partitionBy("source", "pass").orderBy("block")) - F.col("in_block")
    order = Window.partitionBy(*block).orderBy("shuffled", "id_hash", "text_hash")
    placed = each.withColumns(
        {"place": F.row_number().over(order), "inside": F.sum("n_tokens").over(order) - F.col("n_tokens")}
    ).join(sums.select(*block, earlier.alias("earlier")), block)
    budget = F.col("total") * (F.col("times") - F.col("pass"))
    return placed.where(F.col("earlier") + F.col("inside") < F.round(budget)).select(
        "doc_id",
        "source",
        "id_hash",
        "text_hash",
        "n_tokens",
        "pass",
        "block",
        # Half a step in, so that sources of any size start and end together.
        ((F.col("pass") * F.col("blocks") + F.col("block") + 0.5) / (F.col("times") * F.col("blocks"))).alias("turn"),
        "place",
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order of :func:`schedule`, repeated as planned, columns unchanged."""
    order = schedule(docs, **options).select("id_hash", "text_hash", F.col("source").alias("of"), "turn", "place")
    rows = docs.select(
        as_doc(docs),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.coalesce("source", F.lit("")).alias("of"),
    )
    mixed = rows.join(order, ["id_hash", "text_hash", "of"])
    return mixed.repartitionByRange("turn", "of").sortWithinPartitions("turn", "of", "place").select("doc.*")
