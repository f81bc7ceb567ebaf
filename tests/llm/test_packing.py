import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginwatch.llm import packing
from marginwatch.llm.packing import WordIds, cut_pieces, fullest, pack_sequences, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_is_the_best_combination():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(0, 60)
        sums = {sum(k * n for k, n in zip(counts, ns, strict=True)) for ns in product(*(range(n + 1) for n in counts.values()))}
        used = fullest(counts, room)
        assert all(used[k] <= counts[k] for k in used)
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)


def test_plan_is_near_the_lower_bound():
    rng = random.Random(3)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(30_000))
    plan = plan_sequences(counts, 2048)
    ends = np.append(np.where(plan[1:, 0] == plan[:-1, 0], plan[1:, 1], [counts[k] for k in plan[:-1, 0]]), counts[plan[-1, 0]])
    fill = Counter()
    for (length, rank, per, sequence, _), end in zip(plan.tolist(), ends.tolist(), strict=True):
        for nth in range(end - rank):
            fill[sequence + nth // per] += length
    total = sum(k * n for k, n in counts.items())
    assert sum(fill.values()) == total and max(fill.values()) <= 2048
    assert len(fill) <= -(-total // 2048) + 1


def test_documents_come_back_from_their_sequences(docs_of):
    rng = random.Random(4)
    reference = Tokenizer.from_file(VOCABULARY)
    # Made-up odd texts: accents to be composed, other white space, special strings.
    words = ["Straße", "été", "ΣΟΦΟΣ", "a\xa0b", "x\x1cy", "don't", "12,5", "<|endoftext|>", "\t", "", "🙂!!", "word", "Word.,", "WORD'", "ΣΑΣ!", "x_y_", "½%", "é́!", "a''s", "İ?"]
    pairs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 400)))) for i in range(150)]
    pairs += [(200, None), (201, ""), (202, "long " * 5000 + "end"), (None, "no id\nat all"), (3, pairs[3][1]), (203, "x" * 5000)]
    sequences = pack_sequences(docs_of(pairs).withColumn("ids", F.lit("mine")), VOCABULARY).collect()
    found = defaultdict(list)
    for row in sequences:
        ids, end = bytes(row.ids), 0
        for p in row.pieces:
            assert p.offset == end and p.start == 2048 * p.piece
            end += p.length
            found[p.doc_id].append((p.start, ids[4 * p.offset : 4 * end]))
        assert len(ids) == 4 * end == 4 * row.length <= 4 * 2048
    expected = defaultdict(list)
    for doc_id, text in pairs:
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        expected[doc_id] += [(at // 4, ids[at : at + 8192]) for at in range(0, len(ids), 8192)]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    bins = []  # first fit, longest first
    for length in sorted((p.length for row in sequences for p in row.pieces), reverse=True):
        at = next((i for i, room in enumerate(bins) if room >= length), None)
        if at is None:
            bins.append(2048 - length)
        else:
            bins[at] -= length
    assert len({row.sequence_id for row in sequences}) == len(sequences) <= len(bins)
    assert pack_sequences(docs_of([]), VOCABULARY).count() == 0


def test_a_word_is_looked_up_once_for_many_texts():
    class Counted(WordIds):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    with open(VOCABULARY, encoding="utf-8") as file:
        words = Counted(file.read())
    docs = pa.record_batch({"doc_id": range(500), "text": ["one two\nthree " * 20] * 500})
    assert len(list(cut_pieces(words, iter([docs]), 2048, 0))) == 500
    assert words.asked < 10


def test_ids_do_not_depend_on_how_texts_are_grouped(monkeypatch):
    reference = Tokenizer.from_file(VOCABULARY)
    letters = [chr(c) for c in range(0xC0, 0x250)]
    texts = [None, "", "\n", " a  b ", *[f"{x} a{x}b! {x.upper()}o" for x in letters], "", "long " * 100, None]
    expected = [np.array([*reference.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in texts]
    docs = pa.record_batch({"doc_id": range(len(texts) + 1), "text": ["before", *texts]}).slice(1)
    for size in (1, 50, 8_000_000):
        monkeypatch.setattr(packing, "GROUP_BYTES", size)
        with open(VOCABULARY, encoding="utf-8") as file:
            pieces = list(cut_pieces(WordIds(file.read()), iter([docs, docs.slice(0, 0)]), 2048, 0))
        assert [(p[0], p[4]) for p in pieces] == list(enumerate(expected, 1))


def test_tasks_fill_sequences_and_share_what_is_left(docs_of):
    rng = random.Random(6)
    docs = docs_of([(i, "word " * min(4000, int(rng.lognormvariate(6, 1)))) for i in range(6000)])
    sequences = pack_sequences(docs.repartition(3), VOCABULARY).select("length").collect()
    assert len(sequences) <= -(-sum(r.length for r in sequences) // 2048) + 1
