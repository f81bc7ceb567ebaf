"""Removes lines that many documents share, keeping each in one document.

The lines seen so far live in *levelled sorted runs*: tables of (line hash, number of
documents, largest document id) sorted by hash. Documents arrive in batches. A batch is
merge-anti-joined with the runs, so lines that are already known to be common, and whose
keeper cannot change, are not stored again; what is left becomes a run of its own. When a
level holds ``fanout`` runs they are compacted into one run of the next level, so a line is
rewritten only a logarithmic number of times. All work is done with DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.common import BLANKS, as_doc, stored, with_text

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without surrounding blanks and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


class LineRuns:
    """Levelled sorted runs of line hashes (``h1``, ``h2``) with ``n_docs`` and ``keeper``."""

    def __init__(self, min_docs: int, fanout: int = 4):
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def merged(self) -> DataFrame | None:
        """One row per line over all runs."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return (
            reduce(DataFrame.unionByName, runs)
            .groupBy("h1", "h2")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
        )

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (``h1``, ``h2``, ``doc_id``); a document lies in one batch only."""
        fresh = (
            lines.select("h1", "h2", "doc_id")
            .distinct()
            .groupBy("h1", "h2")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        )
        known = self.merged()
        if known is not None:
            settled = known.where(F.col("n_docs") >= self.min_docs).alias("known")
            batch = fresh.alias("batch")
            final = F.col("batch.keeper").isNull() | (F.col("known.keeper") >= F.col("batch.keeper"))
            same = (F.col("batch.h1") == F.col("known.h1")) & (F.col("batch.h2") == F.col("known.h2"))
            fresh = batch.join(settled.hint("merge"), same & final, "left_anti")
        self._push(fresh, 0)

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("h1", "h2"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._push(self._merge(full), level + 1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the positions in ``dropped``, joined again; linear in the number of lines."""

    def join(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), dropped)
        return F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")

    # The outer transform over one element binds the split lines, so they are split only once.
    return F.get(F.transform(F.array(lines), join), F.lit(0))


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fanout: int = 4
) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that at least ``min_docs`` documents hold.

    Lines are compared by :func:`line_key`. Such a line stays only in the document with the
    largest ``doc_id`` among those that hold it (all its copies there stay); every other line
    stays as it is. Returns ``doc`` (the input columns with the new text), ``n_lines`` (before)
    and ``n_dropped``.

    A null or empty text is one empty line. Repeated rows of a document count as one document
    and lose the same lines. Rows without ``doc_id`` count as one document that comes before
    all others. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.split(text, "\n", -1).alias("lines"))
    lines = (
        keyed.select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("line", line_key(F.col("line")))
        .where(F.length("line") >= min_chars)
        .select(
            "doc_id",
            "text_hash",
            "pos",
            F.xxhash64("line").alias("h1"),
            F.xxhash64(F.lit(1), "line").alias("h2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch"),
        )
    )
    lines = stored(lines, "lines")
    runs = LineRuns(min_docs, fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = runs.merged().where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper")

    dropped = (
        lines.join(common, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("pos").alias("dropped"))
        .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"), "dropped")
    )
    rows = docs.select(as_doc(docs), F.xxhash64(text).alias("text_hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash"))
    old = F.coalesce(F.col("doc.text"), F.lit(""))
    parts = F.split(old, "\n", -1)
    new = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(_without(parts, F.col("dropped")))
    return rows.join(dropped, same, "left").select(
        with_text(docs, new).alias("doc"),
        F.size(parts).cast("long").alias("n_lines"),
        F.size(F.coalesce("dropped", F.array())).cast("long").alias("n_dropped"),
    )
