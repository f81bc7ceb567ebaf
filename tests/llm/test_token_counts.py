import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginwatch.llm.token_counts import TokenCounter, parse_merges, token_count

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up odd texts: white space runs, contractions, scripts, special strings, long runs.
ODD = [
    "", " ", "  ", "a  b", "a\n\n b\t\tc ", "it's we'll I'D", "x<|endoftext|>y <|endoftext|><|endoftext|>", "aaaaaaa" * 99,
    "日本語のテキスト 12345 ½ ²", "é" * 50, "  x​ y\x1cz\x85w", "👩‍👩‍👧 ok!!!???", "<|endoftext", "\x00\x01\x1f", "ab" * 3000,
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(VOCABULARY)


def test_counts_equal_the_tokenizer(reference):
    rng = random.Random(5)
    letters = "abcde ABC  \n\t'.,!1234é漢🙂ñß́ "
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 300))) for _ in range(500)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x3000), 32])) for _ in range(300)) for _ in range(200)]
    expected = [len(e.ids) for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(parse_merges(Path(VOCABULARY).read_text())).count(texts) == expected


def test_column_handles_null_and_empty_tables(docs_of, reference):
    docs = docs_of([(1, None), (2, "Some words, twice. Some words."), (2, "Some words, twice. Some words."), (None, "")])
    got = docs.select("doc_id", token_count(F.col("text"), VOCABULARY).alias("n")).collect()
    n = len(reference.encode("Some words, twice. Some words.").ids)
    assert sorted((r.doc_id or 0, r.n) for r in got) == [(0, 0), (1, 0), (2, n), (2, n)]
    assert docs_of([]).select(token_count(F.col("text"), VOCABULARY)).count() == 0
