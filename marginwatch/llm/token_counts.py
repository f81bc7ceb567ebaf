"""Counts byte-level BPE tokens without building them one text at a time.

Texts are split into pre-tokens. Those that a task hasn't met yet are held together as one
ragged array of symbols, and all of them are merged in step: in each round every sequence
applies its own lowest-ranked pair, wherever that pair stands in it. The number of symbols
left is the number of tokens. Counts are remembered per pre-token, so the merging works on
new pre-tokens only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies: contractions, words, numbers, symbols, white space.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pre-tokens remembered by one task before it starts afresh; bounds the memory, not the result.
REMEMBERED = 500_000
#: Characters of text whose pre-tokens are merged together.
GROUP_CHARS = 1_000_000
#: Pre-tokens longer than this are counted but not remembered.
LONG_PRE_TOKEN = 200
_NO_RANK = np.iinfo(np.int64).max


@dataclass
class MergeTable:
    """Merge rules as arrays sorted by pair: ``pairs`` = left << 32 | right, with rank and result."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    special: tuple[str, ...]


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the others from 256 on."""
    letters, spare = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


def parse_merges(text: str) -> MergeTable:
    """The merge rules in the text of a ``.json`` vocabulary with byte-level BPE."""
    spec = json.loads(text)
    vocab = spec["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    results = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
    return MergeTable(
        byte_ids=np.array([vocab[x] for x in byte_letters()], dtype=np.int64),
        pairs=pairs[order],
        ranks=order.astype(np.int64),
        results=results[order],
        special=tuple(t["content"] for t in spec.get("added_tokens", [])),
    )


def merged_lengths(table: MergeTable, pre_tokens: list[bytes]) -> np.ndarray:
    """Tokens that each non-empty pre-token ends up with."""
    lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
    done = lengths.copy()
    owner = np.flatnonzero(lengths > 1)
    symbols = table.byte_ids[np.frombuffer(b"".join(p for p in pre_tokens if len(p) > 1), np.uint8)]
    lengths = lengths[owner]
    while len(owner):
        starts = np.cumsum(lengths) - lengths
        pairs = np.empty(len(symbols), np.int64)
        pairs[:-1] = symbols[:-1] << 32 | symbols[1:]
        pairs[starts + lengths - 1] = -1  # no pair begins at a sequence's last symbol
        at = np.minimum(np.searchsorted(table.pairs, pairs), len(table.pairs) - 1)
        ranks = np.where(table.pairs[at] == pairs, table.ranks[at], _NO_RANK)
        lowest = np.minimum.reduceat(ranks, starts)
        here = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != _NO_RANK))
        # In a run such as "aaa" the pairs overlap: take every other one, from the left.
        first = np.ones(len(here), bool)
        first[1:] = here[1:] != here[:-1] + 1
        place = np.arange(len(here))
        here = here[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
        symbols[here] = table.results[at[here]]
        sequence = np.searchsorted(starts, here, side="right") - 1
        lengths = lengths - np.bincount(sequence, minlength=len(owner))
        done[owner] = lengths
        stay = np.ones(len(symbols), bool)
        stay[here + 1] = False
        symbols = symbols[stay]
        active = (lowest != _NO_RANK) & (lengths > 1)
        symbols = symbols[np.repeat(active, lengths)]
        owner, lengths = owner[active], lengths[active]
    return done


class TokenCounter:
    """Counts the tokens of batches of texts, remembering the pre-tokens it has merged."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; texts are merged together in groups of about ``GROUP_CHARS``."""
        counts: list[int] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                counts += self._count(group)
                group, size = [], 0
        return counts + self._count(group)

    def _count(self, texts: list[str]) -> list[int]:
        found, counts = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            counts.append(len(parts) - 1)
            found.append([p for part in parts for p in PRE_TOKEN.findall(part)] if len(parts) > 1 else PRE_TOKEN.findall(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*found).difference(self.known))
        self.known.update(zip(fresh, merged_lengths(self.table, [p.encode() for p in fresh]).tolist(), strict=True))
        counts = [n + sum(map(self.known.__getitem__, pre_tokens)) for n, pre_tokens in zip(counts, found, strict=True)]
        for long in [p for p in fresh if len(p) > LONG_PRE_TOKEN]:
            del self.known[long]
        return counts


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of ``text`` under the byte-level BPE file ``vocabulary``.

    Equal to what the vocabulary's own tokenizer returns without added begin or end tokens:
    special strings inside a text count as one token each, and nothing is truncated. A null or
    empty text has no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(parse_merges(spec))
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    return count(text)
