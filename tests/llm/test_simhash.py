import random

import xxhash
from pyspark.sql import functions as F

from marginwatch.llm.simhash import close_links, fingerprint, near_duplicates, one_of_each_group

BLANKS = " \t\n\x0b\x0c\r"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in BLANKS:
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    """Smallest index reachable from each index, over links found by comparing all."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprint_of_odd_texts():
    texts = [None, "", " \n", "One", "one two THREE four", "a b c d e f a b c d", "É x\xa0y z w v", "w " * 3000]
    assert [fingerprint(t) & (2**64 - 1) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr("marginwatch.llm.simhash.TILE", 40)
    rng = random.Random(3)
    prints = {0, 1, 2**64 - 1}
    for _ in range(6):  # clusters of many close fingerprints, some chained
        at = rng.getrandbits(64)
        for _ in range(35):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 4, 5])))
    prints = sorted(prints)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    root = list(range(len(prints)))
    where = {p: i for i, p in enumerate(signed)}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in close_links(rows).collect():
        x, y = sorted((find(where[a]), find(where[b])))
        root[y] = x
    assert [find(i) for i in range(len(prints))] == plain_components(prints)


def test_groups_and_survivors(docs_of):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choices(words, k=300) for _ in range(5)]
    pairs = []
    for i, text in enumerate(base):
        pairs += [(10 * i + 3, " ".join(text)), (10 * i + 4, " ".join(text).upper()), (10 * i + 5, " ".join([*text[:-1], "x"]))]
    pairs += [(90, None), (91, " "), (90, None), (None, "no id at all"), (3, " ".join(base[0]))]
    got = near_duplicates(docs_of(pairs).withColumn("print", F.lit("clash"))).collect()
    order = sorted({(i if i is not None else 10**9, t) for i, t in pairs}, key=lambda x: (x[0], str(x[1])))
    roots = plain_components([plain_fingerprint(t) for _, t in order])
    expected = {i: order[r][0] for (i, _), r in zip(order, roots, strict=True)}
    assert len(got) == len(pairs)
    assert all(r.component_id == (expected[r.doc_id] if r.doc_id is not None else None) for r in got)
    kept = one_of_each_group(docs_of(pairs)).select("doc_id").collect()
    assert sorted(r.doc_id or -1 for r in kept) == sorted(-1 if x == 10**9 else x for x in set(expected.values()))
    assert near_duplicates(docs_of([])).count() == 0


def test_different_texts_stay_without_or_under_one_id(docs_of):
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=50)) for _ in range(5)]
    pairs = [(None, texts[0]), (None, texts[1]), (None, texts[1].upper()), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4])]
    kept = one_of_each_group(docs_of(pairs)).select("doc_id", "text").collect()
    assert sorted(r.text.lower() for r in kept) == sorted(texts)
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 7, 7, 9]
