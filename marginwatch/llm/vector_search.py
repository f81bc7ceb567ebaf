"""Exact top-k search by inner product over sharded postings, with MaxScore pruning.

Each vector component is a term: it is posted under its dimension and sign, with its size as
weight. A query only gains from postings of its own signs, and the largest weight of a list
bounds what the list can add. Once k good scores are known, the lists whose bounds together
can't reach the k-th of them are non-essential: a vector found only there can't win. So only the
essential lists are traversed, the other components are probed for vectors that are still
competitive, and the winners of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.llm.common import stored

#: Vectors in one shard.
SHARD_ROWS = 4096
#: Lists traversed before the first scores are taken.
LEADING = 8


class PostingShard:
    """Postings of up to a few thousand vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.postings = {}
        for sign in (1, -1):
            for dim, column in enumerate((sign * self.vectors).T):
                rows = np.flatnonzero(column > 0)
                if len(rows):
                    self.postings[dim, sign] = rows, column[rows], int(column[rows].max())

    def search(self, query_id: int | None, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors under another id than the query's; ties to the smaller id."""
        own = self.ids == query_id if query_id is not None else np.zeros(len(self.ids), bool)
        terms = []
        for dim in np.flatnonzero(query[: self.vectors.shape[1]]).tolist():
            weight = int(abs(query[dim]))
            found = self.postings.get((dim, 1 if query[dim] > 0 else -1))
            if found:
                terms.append((weight * found[2], weight, found[0], found[1]))
        terms.sort(key=lambda t: -t[0])
        bounds = np.array([t[0] for t in terms] + [0], np.int64)[::-1].cumsum()[::-1]  # of the lists from here on
        gained = np.zeros(len(self.ids), np.int64)
        at, least = 0, None
        while at < len(terms) and (least is None or bounds[at] >= least):
            _, weight, rows, sizes = terms[at]
            gained[rows] += weight * sizes
            at += 1
            if at == LEADING:
                least = self._kth_score(query, np.where(own, -1, gained), k)
        rest = bounds[at]
        if least is None:
            open_rows = np.flatnonzero(~own)
        else:
            open_rows = np.flatnonzero(~own & (gained + rest >= least))
        scores = self._scores(query, open_rows)
        best = np.lexsort((open_rows, -scores))[:k]
        return self.ids[open_rows[best]], scores[best]

    def _scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        width = min(len(query), self.vectors.shape[1])
        return self.vectors[rows, :width] @ query[:width]

    def _kth_score(self, query: np.ndarray, gained: np.ndarray, k: int) -> int | None:
        """A score that at least k vectors reach, from those that lead so far."""
        leading = np.argpartition(gained, -min(4 * k, len(gained)))[-4 * k :]
        leading = leading[gained[leading] >= 0]
        if len(leading) < k:
            return None
        return int(np.sort(self._scores(query, leading))[-k])


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows; missing components are zero."""
    made = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(made, vectors, strict=True):
        row[: len(vector)] = vector
    return made


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` the k rows of ``vectors`` with the highest inner product.

    Both have ``vec_id`` and ``vector`` (whole numbers). A row never finds rows of its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Repeated rows count once; rows that share an id but not the vector stay apart. Vectors of
    another length than the query's are taken as if the missing components were zero. Null
    vectors take no part. Without vectors or queries the result is empty.
    """
    vectors = stored(vectors.where("vector IS NOT NULL").select("vec_id", "vector").distinct(), "vectors")
    shards = vectors.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = queries.where("vector IS NOT NULL").select("vec_id", "vector").distinct()
    rows = vectors.select(shard.alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector").unionByName(
        asked.select(everywhere.alias("shard"), F.lit(1).alias("asks"), "vec_id", "vector")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, vectors before queries."""
        held: list[tuple[int | None, np.ndarray]] = []
        current, index = None, None
        for batch in batches:
            found: list[tuple] = []
            columns = [batch.column(i) for i in range(4)]
            values, offsets = columns[3].flatten().to_numpy(), columns[3].offsets.to_numpy()
            offsets = offsets - offsets[0]
            for at, (number, asks, vec_id) in enumerate(zip(*(c.to_pylist() for c in columns[:3]), strict=True)):
                vector = values[offsets[at] : offsets[at + 1]]
                if number != current:
                    current, index, held = number, None, []
                if not asks:
                    held.append((vec_id, vector.copy()))
                    continue
                if index is None and held:
                    known = [(i, v) for i, v in held if i is not None]
                    index = PostingShard(np.array([i for i, _ in known], np.int64), _matrix([v for _, v in known]))
                if index is not None and len(index.ids):
                    ids, scores = index.search(vec_id, vector, k)
                    tag = hash(vector.tobytes())
                    found += [(vec_id, tag, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
            if found:
                arrays = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "tag", "vec_id", "score"])

    best = (
        rows.repartition("shard")
        .sortWithinPartitions("shard", "asks")
        .mapInArrow(search, "query_id long, tag long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` = floor(scale * x) of every component; rows with a null or
    non-finite component, or without a vector, are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = embeddings.select("vec_id", x.alias("x")).where(F.col("x").isNotNull() & finite)
    return usable.select("vec_id", F.transform("x", lambda v: F.floor(scale * v).cast("long")).alias("vector"))
