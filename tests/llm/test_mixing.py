import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marginwatch.llm.mixing import entropy, find_exponent, mix, passes, schedule, tempered

TOKENS = {"a": 9000, "b": 900, "c": 100}


def test_exponent_meets_entropy_or_repetition_limit():
    exponent = find_exponent(TOKENS, math.inf, target_entropy=0.8)
    assert entropy(tempered(TOKENS, exponent)) == pytest.approx(0.8)
    limited = tempered(TOKENS, find_exponent(TOKENS, 4))
    assert max(passes(TOKENS, limited).values()) == pytest.approx(4)
    assert min(passes(TOKENS, limited).values()) == 1
    assert find_exponent({"a": 5, "b": 5}, 1.5) == 0


def test_weights_hold_over_the_whole_and_in_parts(docs_of):
    sizes = {"a": 600, "b": 200, "c": 100}
    docs = None
    for at, (source, n) in enumerate(sizes.items()):
        rows = docs_of([(1000 * at + i, "word " * (5 + i % 11)) for i in range(n)], source=source)
        docs = rows if docs is None else docs.unionByName(rows)
    rows = schedule(docs, max_passes=2.5, block_tokens=300).orderBy("turn", "source", "place").collect()
    tokens = defaultdict(int)
    for r in rows:
        if r["pass"] == 0:
            tokens[r.source] += r.n_tokens
    target = tempered(tokens, find_exponent(tokens, 2.5))
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    assert Counter(r.source for r in rows if r["pass"] == 0) == sizes
    for part, slack in ((rows, 0.01), (rows[: len(rows) // 2], 0.06), (rows[len(rows) // 2 :], 0.06)):
        got = Counter()
        for r in part:
            got[r.source] += r.n_tokens
        total = sum(got.values())
        assert all(abs(got[s] / total - w) < slack for s, w in target.items())


def test_scripts_without_spaces_weigh_as_much_as_others(docs_of):
    # Invented texts of equal bytes: one long run of characters, and words.
    docs = docs_of([(i, "字" * 400) for i in range(20)], source="zh").unionByName(docs_of([(i, "word " * 240) for i in range(20, 40)], source="en"))
    rows = schedule(docs).collect()
    assert {r.n_tokens for r in rows} == {300} and {r["pass"] for r in rows} == {0} and len(rows) == 40
    counted = schedule(docs, tokens=F.length("text")).collect()
    assert {(r.source, r.n_tokens) for r in counted} == {("zh", 400), ("en", 1200)}


def test_odd_rows_are_used_at_least_once(docs_of):
    pairs = [(1, None), (2, ""), (2, ""), (None, "x"), *((i, f"t {i}") for i in range(3, 20))]
    docs = docs_of(pairs).unionByName(docs_of([(50, "other")], source=None)).withColumn("turn", F.lit("mine"))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    found = Counter(r.doc_id for r in mixed.collect())
    assert set(found) == {r[0] for r in pairs} | {50}
    assert found[2] % 2 == 0
    assert mix(docs_of([])).count() == 0
