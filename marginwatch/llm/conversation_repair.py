"""Finds faults in conversations and repairs them with the cheapest edits.

A sound conversation is a user turn and an assistant turn, any number of times, with at most
one system turn before them; an empty one is sound too. Turns are aligned to every feasible
length of that pattern by edit distance. The best alignment so far bounds the next ones, so that
each fills only a band of its table. Of equally cheap repairs the one whose audit (the initials
of its edits) comes first in ASCII order is taken.

Only a letter for each turn reaches Python. Long conversations are aligned in blocks, from the
last to the first: what follows a block depends on nothing but the role that it ends with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginwatch.llm.common import BLANKS, stored

#: Price of an edit. A turn that breaks off costs ``BROKEN`` more unless it is deleted.
DELETE, RENAME, INSERT, BROKEN = 2, 1, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Turns that are aligned at once.
BLOCK = 16
NEVER = float("inf")


def turn_price(turn: str, wanted: str) -> tuple[str, float]:
    """Edit (K keeps, R gives another role) and price of writing a turn where ``wanted`` is due.

    Turns are the initials s, u, a, x for any other role, in capitals if they break off, and - if they must go.
    """
    price = BROKEN if turn.isupper() else 0
    if turn.lower() == wanted:
        return "K", price
    return "R", NEVER if turn == "-" or wanted == "s" else price + RENAME


def align(turns: str, target: str, limit: float) -> tuple[float, str] | None:
    """Least price, and the first audit of that price, for making ``turns`` read ``target``; None if above ``limit``."""
    n, m = len(turns), len(target)

    def edits(i: int, j: int) -> Iterator[tuple[str, float, tuple[int, int]]]:
        if i < n:
            yield "D", DELETE, (i + 1, j)
        if j < m and target[j] != "s":
            yield "I", INSERT, (i, j + 1)
        if i < n and j < m:
            yield *turn_price(turns[i], target[j]), (i + 1, j + 1)

    def drift(by: int) -> int:
        return by * INSERT if by > 0 else -by * DELETE

    band = [k for k in range(m, -n - 1, -1) if drift(k) + drift(m - n - k) <= limit]
    left = {(n, m): 0.0}
    for i in range(n, -1, -1):
        for j in (i + k for k in band if 0 <= i + k <= m):
            if (i, j) != (n, m):
                left[i, j] = min((price + left.get(to, NEVER) for _, price, to in edits(i, j)), default=NEVER)
    if left.get((0, 0), NEVER) > min(limit, 1e9):
        return None
    at, audit = (0, 0), ""
    while at != (n, m):
        edit, at = next((e, to) for e, price, to in edits(*at) if price + left.get(to, NEVER) == left[at])
        audit += edit
    return left[0, 0], audit


def patterns(last: str, length: int) -> list[str]:
    """What ``length`` turns may read after one with the initial ``last`` (empty at the start)."""
    pairs = "ua" * (length // 2 + 1)
    if last == "u":
        return [pairs[1 : length + 1]]
    return [pairs[:length]] + (["s" + pairs[: length - 1]] if last == "" and length else [])


def cheapest(turns: str, last: str, ends: dict[str, tuple[float, str]]) -> tuple[float, str] | None:
    """Cheapest repair of a block after ``last``, with that of all later blocks by the role it ends with."""
    best = None
    for length in sorted(range(2 * len(turns) + 6), key=lambda m: abs(m - len(turns))):
        for target in patterns(last, length):
            after = ends.get(target[-1] if target else last)
            if after and (found := align(turns, target, best[0] - after[0] if best else NEVER)):
                whole = found[0] + after[0], found[1] + after[1]
                best = min(best or whole, whole)
    return best


@lru_cache(maxsize=50_000)
def repair(turns: str) -> tuple[int, str]:
    """Price and audit of the cheapest repair of a whole conversation."""
    ends = {"": (0.0, ""), "a": (0.0, "")}
    for start in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        starts = ("", "s", "u", "a") if start else ("",)
        found = {last: cheapest(turns[start : start + BLOCK], last, ends) for last in starts}
        ends = {last: best for last, best in found.items() if best}
    return int(ends[""][0]), ends[""][1]


def written_turns(turns: str, audit: str) -> tuple[list[int], list[str | None]]:
    """Per turn of the repaired conversation: its place in the old one (0: inserted) and its new role (None: kept)."""
    places, roles, place, last = [], [], 0, ""
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            last = turns[place - 1].lower() if edit == "K" else "a" if last == "u" else "u"
            places.append(0 if edit == "I" else place)
            roles.append(None if edit == "K" else ROLES[last])
    return places, roles


def _repaired(letters: str) -> Column:
    @F.pandas_udf("cost long, audit string, places array<int>, roles array<string>")
    def of(conversations: pd.Series) -> pd.DataFrame:
        rows = [(*found, *written_turns(c, found[1])) for c in conversations for found in [repair(c)]]
        return pd.DataFrame(rows, columns=["cost", "audit", "places", "roles"])

    return of(letters)


def _faults(turns: DataFrame) -> DataFrame:
    """All turns in order, with ``place`` (from 1), ``fault`` and ``illegal`` (may not follow the turn before)."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    ordered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"place": F.row_number().over(order), "before": F.lag(F.left("role", F.lit(1))).over(order), "earlier": F.lag("turn").over(order)})
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    return ordered.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "place",
        fault.alias("fault"),
        (~F.concat("before", F.left("role", F.lit(1))).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("earlier"))).alias("new_turn"),
    )


def _letter() -> Column:
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, unnumbered ones first, then by role and text. A null role or text
    counts as empty, and a null ``conv_id`` as a conversation of its own. Other columns are left out.

    The first result has a row per conversation: ``gaps`` (missing turn numbers), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns (the first that applies) and of ``illegal``
    successions of roles, then ``cost`` and ``audit`` of the repair: K keep, R give another role,
    D delete, I insert. The second has the repaired turns: ``conv_id``, ``step``, ``role``, ``text``.
    """
    checked = stored(_faults(turns), "turns", compression="zstd")
    letters = F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter"))))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counted = checked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(letters["letter"], "").alias("letters"),
    )
    audits = stored(counted.withColumn("repair", _repaired("letters")).select("*", "repair.*").drop("repair", "letters"), "audits")
    steps = audits.select(F.col("conv_id").alias("_conv"), F.posexplode(F.arrays_zip("places", "roles")).alias("step", "to"))
    old = checked.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    same_turn = F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("to.places") == F.col("place"))
    repaired = steps.join(old, same_turn, "left").select(
        F.col("_conv").alias("conv_id"), "step", F.coalesce("to.roles", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return audits.drop("places", "roles"), repaired
