"""Packs tokenized documents into training sequences of a fixed capacity.

Packing is planned on lengths alone: how many pieces there are of each length is a table of at
most ``capacity`` numbers, whatever the size of the corpus. For each new sequence the longest
piece left is placed, and a subset-sum over bitsets finds the combination of the other lengths
that leaves the least slack. The combination is then used as often as the pieces last, which
ends after a few thousand combinations. Pieces find their place by their rank among pieces of
equal length.

Tasks plan for groups of the pieces they hold and write the sequences that come out full. With a few
thousand pieces to choose from, few others are left; those of all tasks are packed together. So
hardly any token ids are moved between machines, and no group ends in a half-empty sequence.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from marginwatch.llm.common import stored
from marginwatch.llm.token_counts import byte_letters

#: Words remembered by one task with their ids; bounds the memory, not the result.
REMEMBERED = 500_000
#: Bytes of text whose words are looked up together.
GROUP_BYTES = 8_000_000
#: A word in Latin letters (without U+0130, whose lower case ends in a mark) and the symbols
#: after it, between which tokens always end.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")
_BYTE_LETTERS = dict(enumerate(byte_letters()))
#: Pieces numbered by one task of the ranking.
RANK_ROWS = 100_000
#: Tokens of a group that one task plans for, and sequences handed on at a time; they bound its memory.
GROUP_TOKENS, SLICE = 2_000_000, 250


class WordIds(dict[str, bytes]):
    """Ids of words as little-endian unsigned 32-bit numbers, worked out when first asked for.

    For vocabularies that drop white space, so that a text has the ids of its words.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        found = _WORD.fullmatch(word)
        if not found:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif (letters := found[1].lower()) != word:
            ids = self[letters] + self[found[2]]
        else:
            # Lower-case letters are their own normal form, so the model takes them as they are.
            plain = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [t.id for t in self.tokenize(plain)]).tobytes()
        self[word] = ids
        return ids

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text. A word is looked up once for all texts, however often it stands in them."""
        if len(self) > REMEMBERED:
            self.clear()
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        found = pa.array([self[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary())
        ids = found.take(coded.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        return (data[a:b].to_pybytes() if b > a else b"" for a, b in pairwise(bounds))


def cut_pieces(words: WordIds, docs: Iterator[pa.RecordBatch], capacity: int, end_id: int) -> Iterator[tuple]:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of each piece of at most ``capacity`` tokens."""
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch in docs:
        size = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        groups = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // GROUP_BYTES, prepend=-1))
        for first, last in pairwise([*groups.tolist(), len(batch)]):
            rows = batch.slice(first, last - first)
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), words.of(rows["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    yield doc_id, piece, at // 4, len(part) // 4, part


def fullest(counts: dict[int, int], room: int) -> Counter:
    """Lengths (each used at most ``counts`` times) whose sum comes closest to ``room`` from below."""
    within = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            times = min(times, left)  # 1, 2, 4, ... copies stand for every number of copies
            steps.append((length, times, reach))
            reach |= reach << length * times & within
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] += times
            total -= length * times
    return used


def longest_first(counts: dict[int, int], room: int) -> Counter:
    """Lengths taken from the longest down as long as they fit."""
    used = Counter()
    for length in sorted(counts, reverse=True):
        if n := min(counts[length], room // length):
            used[length] = n
            room -= n * length
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, per sequence, first sequence, first offset), sorted by the first two.

    Pieces of a length from the first rank on lie ``per sequence`` to a sequence, side by side.
    Filling each sequence as far as possible can use up short pieces too early when there are few
    of them, so the plan is also made with the longest pieces first, and the shorter one is taken.
    """
    return min((_plan(counts, capacity, fill) for fill in (fullest, longest_first)), key=lambda p: p[0])[1]


def _plan(counts: dict[int, int], capacity: int, fill: Callable[[dict[int, int], int], Counter]) -> tuple[int, np.ndarray]:
    """Number of sequences, and the plan, when ``fill`` completes each sequence."""
    left = {length: n for length, n in counts.items() if n}
    ranks, plan, sequence = Counter(), [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        used = fill({k: n for k, n in rest.items() if n}, capacity - longest)
        used[longest] += 1
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            plan.append((length, ranks[length], n, sequence, offset))
            offset += length * n
            ranks[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return sequence, np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def locate(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, from its length and its rank among pieces of that length."""
    row = plan[np.searchsorted(plan[:, 0] << 48 | plan[:, 1], length << 48 | rank, side="right") - 1]
    nth = rank - row[:, 1]
    return row[:, 3] + nth // row[:, 2], row[:, 4] + length * (nth % row[:, 2])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` also needs ``doc_id`` and ``piece``; its other columns are carried along. Equal
    lengths are told apart by document and piece; equal rows may change places with each other.
    An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces", compression="zstd")  # token ids take a third less than with snappy
    # One number for each length: at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    salts = max([1, *(n // RANK_ROWS + 1 for n in counts.values())])
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    sizes = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "length", "_salt", (F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_place", place).join(before, ["length", "_salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def located(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = locate(plan, length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("_at", located(F.col("length"), F.col("_place") + F.col("_before")))
    return placed.select(*[F.col(c) for c in pieces.columns], "_at.sequence_id", "_at.offset")


def assemble(packed: DataFrame) -> DataFrame:
    """The sequences themselves, one row each, from pieces that :func:`pack` has placed.

    Returns ``sequence_id``, ``length`` (tokens), ``ids`` (the packed ids of its pieces in order)
    and ``pieces``, an array of ``offset``, ``length``, ``doc_id``, ``piece`` and ``start``.
    """
    # Dealt out first, so that ids are gathered once and not before the shuffle as well.
    dealt = packed.select("sequence_id", F.struct("offset", "length", "doc_id", "piece", "start", "ids").alias("part")).repartition("sequence_id")
    parts = dealt.groupBy("sequence_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    last = F.element_at("parts", -1)
    return parts.select(
        "sequence_id",
        (last["offset"] + last["length"]).alias("length"),
        F.aggregate("parts", F.lit(b"").cast("binary"), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"),
    )


def fill_group(pieces: list[tuple], capacity: int, first_id: int, id_type: pa.DataType) -> pa.RecordBatch:
    """Full sequences, numbered from ``first_id``; a piece that fits into none has a row without ``sequence_id``."""
    length = np.array([p[3] for p in pieces])
    order = np.argsort(length, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
    sequence, offset = locate(_plan(Counter(length.tolist()), capacity, fullest)[1], length, ranks)
    loose = np.bincount(sequence, length)[sequence] < capacity
    sequence[loose] = sequence.max() + 1 + np.arange(loose.sum())  # each on its own, after all others
    offset[loose] = 0
    order = np.lexsort((offset, sequence))
    starts = np.flatnonzero(np.diff(sequence[order], prepend=-1))
    bounds = np.append(starts, len(order))
    tokens = np.append(0, np.cumsum(length[order]))[bounds]
    doc_id, piece, start, _, ids = zip(*(pieces[i] for i in order), strict=True)
    parts = {"offset": offset[order], "length": length[order], "doc_id": pa.array(doc_id, id_type), "piece": pa.array(piece, pa.int32()), "start": start}
    buffers = [None, pa.py_buffer((4 * tokens).astype("<i4")), pa.py_buffer(b"".join(ids))]
    return pa.record_batch(
        {
            "sequence_id": pa.array(first_id + np.arange(len(starts)), mask=loose[order][starts]),
            "length": np.diff(tokens),
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(map(pa.array, parts.values()), list(parts))),
        }
    )


def pack_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every text of ``docs``, as :func:`assemble` describes them.

    A text's ids are followed by ``end_id``; a null or empty text has that alone. Texts longer than
    a sequence are cut into pieces. ``vocabulary`` is a ``.json`` file for lower case whose
    pre-tokenizer drops white space and parts letters from symbols, so that a text has the ids of
    its words. Repeated rows are packed again, other columns are left out, and an empty table
    gives an empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, group, tokens, id_type = TaskContext.get().partitionId() << 40, [], 0, None

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch["doc_id"].type
                yield batch

        for piece in chain(cut_pieces(WordIds(spec), seen(), capacity, end_id), [None]):
            if piece:
                group.append(piece)
                tokens += piece[3]
            if tokens >= GROUP_TOKENS or (tokens and not piece):
                filled = fill_group(group, capacity, next_id, id_type)
                next_id, group, tokens = next_id + len(filled), [], 0
                yield from (filled.slice(at, SLICE) for at in range(0, len(filled), SLICE))

    part = f"struct<offset: long, length: long, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, piece: int, start: long>"
    schema = f"sequence_id long, length long, ids binary, pieces array<{part}>"
    filled = stored(docs.select("doc_id", "text").mapInArrow(fill, schema), "sequences", compression="zstd")
    loose = filled.where("sequence_id IS NULL").select(F.col("pieces")[0].alias("p"), "ids").select("p.doc_id", "p.piece", "p.start", "p.length", "ids")
    rest = assemble(pack(loose, capacity))
    return filled.where("sequence_id IS NOT NULL").unionByName(rest.withColumn("sequence_id", -1 - F.col("sequence_id")))
