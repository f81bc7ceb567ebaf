import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marginwatch.llm.quality_rules import ALLOWED, CUTOFFS, binomial_tail, choose_setting, keep_good, measure_text, propose

CLEAN = " ".join(f"word{i} and" for i in range(60))
SHOUT = " ".join(f"WORD{i}!! AND" for i in range(60))


def plain_measures(text):
    text = text or ""
    low = "".join(" " if c in "\t\x0b\x0c\r" else c for c in text)
    words = [w for w in low.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    earlier = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), earlier, len(covered)


def test_measures_of_odd_texts():
    texts = [None, "", " \n\t\n", "a a a a", "x\nx\n x\nx", "é#é* b\xa0c <&>\n\n", "a b c a b c d", "one", CLEAN + "\n" + CLEAN]
    assert [measure_text(t)[:5] for t in texts] == [plain_measures(t) for t in texts]


def test_binomial_tail_is_exact():
    for n, p in ((1, 0.3), (20, 0.01), (300, 0.05)):
        exact = np.cumsum([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
        assert np.allclose(binomial_tail(np.arange(n + 1), n, p), np.minimum(exact, 1))


def test_all_rules_together_rarely_break_their_promise():
    rng = np.random.default_rng(1)
    broken, useful = 0, 0
    for _ in range(300):
        # Rates of five rules: one tells bad documents, the others only cost good ones.
        good, bad = rng.exponential(0.12, (5, 1800)), rng.exponential([[1.0]] + [[0.15]] * 4, (5, 400))

        def counts(rates, cutoffs):
            return np.bincount((rates[:, None] > np.array(cutoffs)).sum(axis=1), minlength=len(cutoffs) + 1)

        series = [propose(counts(g[:900], CUTOFFS), counts(b[:200], CUTOFFS), 0.05) for g, b in zip(good, bad, strict=True)]
        assert all(s == sorted(s, reverse=True) for s in series)
        joint = [np.max([(x[k:, None] > np.array(s)).sum(axis=1) for x, s in zip(v, series, strict=True)], axis=0) for v, k in ((good, 900), (bad, 200))]
        setting = choose_setting(*[np.bincount(n, minlength=len(ALLOWED) + 1) for n in joint], max_rejected=0.05, error=0.05)
        if setting is not None:
            kept = math.prod(1 - math.exp(-s[setting] / 0.12) for s in series)
            broken += 1 - kept > 0.05
            useful += series[0][setting] < 0.8
    assert broken <= 300 * 0.05 + 3 * math.sqrt(300 * 0.05 * 0.95)
    assert useful > 250


def test_rejects_junk_and_keeps_clean_documents(spark, docs_of):
    pairs = [(i, f"{CLEAN} {i}") for i in range(1500)] + [(i, f"{SHOUT} {i}") for i in range(2000, 2200)]
    pairs += [(3000, None), (3001, ""), (3002, "too short"), (None, CLEAN), (3003, "same three words " * 40), (5, f"{CLEAN} 5")]
    docs = docs_of(pairs).withColumns({"cutoffs": F.lit(1), "measures": F.lit("mine"), "stratum": F.lit("x")})
    labels = spark.range(2200).select(F.col("id").alias("doc_id"), (F.col("id") < 2000).cast("int").alias("quality"))
    kept = keep_good(docs, labels.unionByName(labels.limit(9)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == sorted([-1, 5, *range(1500)])
    assert keep_good(docs_of([]), labels).count() == 0
    assert keep_good(docs, labels.limit(0)).count() == 1702
