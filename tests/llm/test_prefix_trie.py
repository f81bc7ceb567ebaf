import random

from pyspark.sql import functions as F

from marginwatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def plain_trie(conversations):
    """The same rows from sets of members; ``conversations`` maps ids to tuples of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], set()).add(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        rows.append((len(path), min(ids), parent, len(ids), len(children), leaves, saved))
    return sorted(rows, key=str)


def found(turns, conv_ids=None):
    nodes, ends = prefix_trie(turns, conv_ids)
    return sorted(map(tuple, nodes.select(*COLUMNS).collect()), key=str), nodes, ends


def test_equals_a_plain_trie(spark):
    random.seed(5)
    # Short made-up turns, so that many conversations begin alike; one beginning is shared by half of them.
    hot = (("user", "Hello é"), ("assistant", "Hi"))
    conversations = {}
    for i in range(150):
        tail = tuple((random.choice(("user", "assistant")), random.choice(("a", "b", ""))) for _ in range(random.randrange(6)))
        conversations[i] = hot + tail if i % 2 else tail
    conversations[200] = conversations[7]
    conversations[201] = tuple(("user", str(n)) for n in range(70))
    rows = [(i, n, *turn) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"path": F.lit("mine"), "up": F.lit(1), "turns": F.lit(2)})
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    rows, nodes, ends = found(turns.repartition(7), ids)
    assert rows == plain_trie(conversations)
    ending = ends.join(nodes.select("path", "depth"), "path").select("conv_id", "depth").collect()
    assert sorted(map(tuple, ending)) == sorted((i, len(turns)) for i, turns in conversations.items())


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, 0, "", ""), (2, 3, "user", "x"), (2, 3, "user", "x"), (None, 0, "user", "lost")]
    assert found(spark.createDataFrame(rows, SCHEMA))[0] == plain_trie(
        {1: (("", ""), ("user", "x")), 2: (("", ""), ("user", "x"), ("user", "x"))}
    )
    assert found(spark.createDataFrame([], SCHEMA))[0] == []


def test_very_long_text_is_counted_whole(spark):
    turns = spark.range(2).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.repeat(F.lit("é"), F.lit(500_000)).alias("text"))
    assert found(turns)[0][0][-1] == 1_000_000
