import math
import random

from pyspark.sql import functions as F

from marginwatch.llm.vector_search import quantized, top_k


def expected(rows, k=5):
    vectors = {}
    for vec_id, x in rows:
        if vec_id is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            vectors[vec_id] = [math.floor(256 * v) for v in x]
    result = []
    for query_id, q in vectors.items():
        if query_id % 50 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v, strict=False)), i) for i, v in vectors.items() if i != query_id]
            result += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr("marginwatch.llm.vector_search.SHARD_ROWS", 150)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.2) for _ in range(24)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 5]]) for i in range(700)]
    rows += [(i, rows[50][1]) for i in range(1000, 1060)]  # many equal vectors
    rows += [(2000, [-9.0] * 24), (2050, [0.0] * 24), (2001, None), (2100, [None] * 24), (2150, [math.nan] * 24)]
    rows += [(2200, [math.inf] * 24), (2250, [0.1] * 9), (2300, []), (None, [5.0] * 24), rows[100]]
    table = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    # Components are stored as 32-bit floats, so the expected values start from them.
    stored = [(r[0], r[1]) for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>").collect()]
    got = top_k(table, table.where(F.col("vec_id") % 50 == 0))
    assert sorted(tuple(r) for r in got.collect()) == expected(stored)
    assert top_k(table.limit(0), table.limit(0)).count() == 0
    assert top_k(table.where("vec_id IN (0, 1)"), table.where("vec_id = 0")).count() == 1
