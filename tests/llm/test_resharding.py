import random
from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

from pyspark.sql import functions as F

from marginwatch.llm.jobs import resharding_job
from marginwatch.llm.resharding import cheapest_flow, emptied_shards, reshard, rewrite_shards, write_changed_shards


def test_flow_costs_no_more_than_any_other():
    rng = random.Random(1)
    for _ in range(60):
        supply = [rng.randrange(0, 4) for _ in range(2)]
        capacity = [rng.randrange(0, 4) for _ in range(2)] + [sum(supply)]
        cost = [[rng.randrange(0, 6) for _ in capacity] for _ in supply]
        flow = cheapest_flow(supply, capacity, cost)
        assert [sum(row) for row in flow] == supply
        assert all(sum(col) <= c for col, c in zip(zip(*flow, strict=True), capacity, strict=True))
        got = sum(f * c for row, prices in zip(flow, cost, strict=True) for f, c in zip(row, prices, strict=True))
        rows = [[s for s in product(range(n + 1), repeat=3) if sum(s) == n] for n in supply]
        fits = [x for x in product(*rows) if all(a + b <= c for a, b, c in zip(*x, capacity, strict=True))]
        assert got == min(sum(f * c for r, p in zip(x, cost, strict=True) for f, c in zip(r, p, strict=True)) for x in fits)


def test_shards_are_even_and_few_bytes_move(docs_of, scratch_dir):
    rng = random.Random(2)
    pairs = [(i, "é" * rng.randrange(1, 200)) for i in range(4000)] + [(i, "same text") for i in range(5000, 7000)]
    pairs += [(1, None), (None, ""), (7, pairs[7][1]), (7, pairs[7][1])]
    docs = docs_of(pairs)
    old = F.when(F.col("doc_id") < 2500, 0).when(F.col("doc_id") < 5000, F.col("doc_id") % 4).otherwise(9)
    placed = reshard(docs, F.coalesce(old, F.lit(1)), shards=4).cache()
    rows = placed.collect()
    expected = Counter((i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in pairs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    sizes, slots, before = Counter(), defaultdict(list), Counter()
    for r in rows:
        sizes[r.shard] += r.size
        before[r.old_shard] += r.size
        slots[r.shard].append(r.slot)
    even = sum(sizes.values()) / 4
    assert all(abs(n - even) < 0.02 * even for n in sizes.values()) and len(sizes) == 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    least = sum(before.values()) - sum(min(before[j], even) for j in range(4))
    assert sum(r.size for r in rows if r.old_shard != r.shard) < 1.05 * least
    changed = write_changed_shards(docs, placed, f"{scratch_dir}/shards")
    written = docs.sparkSession.read.parquet(f"{scratch_dir}/shards").groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in written} == {j: len(slots[j]) for j in changed}
    assert reshard(docs_of([]), F.lit(0)).count() == 0


def test_equal_texts_stay_together(docs_of):
    rng = random.Random(3)
    texts = ["word " * rng.randrange(1, 50) + str(i) for i in range(1500)]
    pairs = [(i, texts[i % 1500]) for i in range(4000)] + [(i, "a text with many copies " * 4) for i in range(5000, 5600)]
    docs = docs_of(pairs)
    rows = reshard(docs, F.pmod(F.xxhash64("text"), F.lit(3)), shards=4).collect()
    shards, sizes = defaultdict(set), Counter()
    for r in rows:
        shards[r.text_hash].add(r.shard)
        sizes[r.shard] += r.size
    assert len(rows) == len(pairs) and all(len(found) == 1 for found in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 4
    # Copies that outgrow a shard are spread over all of them.
    hot = reshard(docs.limit(100).unionByName(docs_of([(i, "hot text " * 300) for i in range(9000, 9900)])), F.lit(0), shards=4).collect()
    sizes = Counter()
    for r in hot:
        sizes[r.shard] += r.size
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 4


def test_changed_shards_are_rewritten_and_the_result_is_read_from_them(docs_of, spark, scratch_dir):
    pairs = [(i, f"text {i} " + "ü" * (i % 90)) for i in range(900)] + [(900, None), (3, "text 3 üüü"), (3, "text 3 üüü")]
    docs = docs_of(pairs)
    placed = reshard(docs, F.when(F.col("doc_id") < 300, 0).otherwise(7), shards=3)
    rows = rewrite_shards(docs, placed, f"{scratch_dir}/rewritten").collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in pairs
    )
    files = spark.read.parquet(f"{scratch_dir}/rewritten").collect()
    assert Counter((r.doc_id, r.text) for r in files) == Counter(pairs)
    assert {(r.doc_id, r.shard, r.slot) for r in files} == {(r.doc_id, r.shard, r.slot) for r in rows}
    assert len({(r.shard, r.slot) for r in rows}) == len(pairs)
    assert emptied_shards(placed) == [7]
    # Nothing moves, so nothing is written and the places stay as they are.
    still = reshard(docs, F.lit(0), shards=1)
    assert rewrite_shards(docs, still, f"{scratch_dir}/still").count() == len(pairs)
    assert spark.read.schema(docs.schema).parquet(f"{scratch_dir}/still").count() == 0


def test_the_job_rewrites_its_shards(spark, docs_of, scratch_dir):
    folder = f"{scratch_dir}/to_reshard"
    docs_of([(i, f"document {i}") for i in range(400)]).write.parquet(f"{folder}/documents.parquet")
    rows = resharding_job(spark, folder)
    assert rows.count() == 400 and all("/corpus/shards-" in f or "/corpus/places-" in f for f in rows.inputFiles())
    assert any("/corpus/shards-" in f for f in rows.inputFiles())
