import random
from functools import cache

from pyspark.sql import functions as F

from marginwatch.llm.common import joined_sha256
from marginwatch.llm.conversation_repair import repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """Least price and first audit by trying every edit at every turn."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        steps = [(2, "D", i + 1, last, 0)] if i < len(turns) else []
        for role in follows[last]:
            if role != "s" and inserted < 3:
                steps.append((5, "I", i, role, inserted + 1))
            if i < len(turns) and turns[i] != "-":
                kept = turns[i].lower() == role
                if kept or role != "s":
                    steps.append(((not kept) + 5 * turns[i].isupper(), "K" if kept else "R", i + 1, role, 0))
        for price, edit, *to in steps:
            rest = best(*to)
            if rest:
                found.append((price + rest[0], edit + rest[1]))
        return min(found, default=None)

    return best(0, "", 0)


def test_cheapest_repair_of_random_conversations():
    random.seed(3)
    for size in [*range(9)] * 20 + [16, 17, 33, 60, 100] * 3:
        damage = random.choice((0.1, 0.5, 1))
        turns = "".join(random.choice("suaxSUAX-") if random.random() < damage else "ua"[i % 2] for i in range(size))
        assert repair(turns) == plain_repair(turns), turns


def test_faults_and_repaired_turns(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 4, "user", "Why"),
        (2, 0, "assistant", "Well?"), (2, 1, "assistant", "Yes."),
        (3, None, None, None), (3, 5, "user", " \n"),
        (None, 1, "user", "Who?"), (None, 0, "user", "Me."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"place": F.lit(9), "fault": F.lit("mine"), "_conv": F.lit(0), "letters": F.lit("")})
    audits, repaired = repair_conversations(turns)
    assert sorted(map(tuple, audits.collect()), key=str) == [
        (1, 1, 0, 1, 1, 1, 4, "KKKDD"),
        (2, 0, 0, 0, 0, 1, 1, "RK"),
        (3, 0, 2, 0, 0, 1, 4, "DD"),
        (None, 0, 0, 0, 0, 1, 1, "KR"),
    ]
    assert sorted(map(tuple, repaired.collect()), key=str) == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Well?"), (2, 1, "assistant", "Yes."),
        (None, 0, "user", "Me."), (None, 1, "assistant", "Who?"),
    ]
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert [df.count() for df in empty] == [0, 0]


def test_one_very_long_conversation(spark):
    rows = spark.range(20_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"),
    )
    audits, repaired = repair_conversations(rows.where("turn <> 777"))
    found = audits.first()
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 2, 19_999) and repaired.count() == 19_998


def test_digest_of_joined_pieces(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (None, 1, None), (2, 1, "x")], "key long, place int, piece string")
    expected = rows.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("piece", F.lit("")).alias("p")))).alias("a"))
    expected = expected.select("key", F.sha2(F.array_join("a.p", ", "), 256).alias("digest"))
    assert sorted(map(str, joined_sha256(rows, ", ").collect())) == sorted(map(str, expected.collect()))
    assert joined_sha256(rows.limit(0), "").count() == 0
