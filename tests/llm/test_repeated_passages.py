import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginwatch.llm.repeated_passages import ShardTransform, merged_intervals, remove_repeated


def expected(pairs, length):
    texts = [(t or "").encode() for _, t in pairs]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for (doc_id, _), t in zip(pairs, texts, strict=True):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        result.append((doc_id, len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return sorted(result, key=str)


def test_merged_transforms_count_equal_passages():
    rng = np.random.default_rng(1)
    parts = [(rng.integers(0, 5, n).astype(np.uint64), rng.integers(0, 5, n).astype(np.uint64)) for n in (40, 1, 25)]
    times = merged_intervals([ShardTransform(*p) for p in parts])
    seen = Counter(pair for a, b in parts for pair in zip(a.tolist(), b.tolist(), strict=True))
    assert [t.tolist() for t in times] == [[seen[p] for p in zip(a.tolist(), b.tolist(), strict=True)] for a, b in parts]


# With small buckets, anchors are crowded and their slices are cut again by longer anchors.
@pytest.mark.parametrize(("length", "bucket"), [(20, 900), (33, 900), (33, 40)])
def test_equals_looking_at_every_passage(docs_of, monkeypatch, length, bucket):
    monkeypatch.setattr("marginwatch.llm.repeated_passages.BUCKET_PASSAGES", bucket)
    monkeypatch.setattr("marginwatch.llm.repeated_passages.SHARD_PASSAGES", 100)
    rng = random.Random(length)

    def text(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    shared = [text(n) for n in (15, 25, 40, 90)]
    pairs = [(i, text(rng.randrange(0, 60)) + rng.choice(shared)[rng.randrange(9) :] + text(30)) for i in range(60)]
    pairs += [(100, "ab" * 80), (101, "a" * 150), (102, None), (103, ""), (104, "x" * length), (105, shared[3] * 3)]
    near = text(200)
    pairs += [(200 + i, near[:i] + "#" + near[i + 1 :]) for i in range(0, 200, 17)] + [(None, near), (3, pairs[3][1])]
    docs = docs_of(pairs).withColumn("spans", F.lit("mine"))
    rows = remove_repeated(docs, length).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted([(*r[:4], bytes(r.kept)) for r in rows], key=str) == expected(pairs, length)


def test_empty_table(docs_of):
    assert remove_repeated(docs_of([])).count() == 0
