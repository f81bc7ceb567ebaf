from collections import defaultdict

from pyspark.sql import functions as F

from marginwatch.llm.line_dedup import drop_common_lines

LONG = "This line is a licence note of more than forty characters"
BLANKS = " \t\n\x0b\x0c\r"


def expected(pairs):
    def key(line):
        stripped = line.strip(BLANKS)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)

    holders = defaultdict(set)
    for doc_id, text in pairs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text in pairs:
        lines = (text or "").split("\n")
        mine = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == mine]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def run(docs):
    rows = drop_common_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.coalesce("doc.text", F.lit("")))
    return sorted([tuple(r) for r in rows.collect()], key=str)


def test_matches_a_plain_count(docs_of):
    pairs = [(i, f"own line {i}\n{'  ' if i % 2 else ''}{LONG.upper() if i % 3 else LONG}\nend\n") for i in range(9)]
    pairs += [(20, f"{LONG}\n{LONG}\n\n"), (21, None), (22, ""), (None, f"{LONG}\nx"), (3, pairs[3][1])]
    pairs += [(30 + i, "é" * 40) for i in range(4)] + [(40 + i, "ß" * 39 + "\n" + "ñ" * 41) for i in range(5)]
    assert run(docs_of(pairs)) == expected(pairs)


def test_empty_table_and_clashing_columns(docs_of):
    assert run(docs_of([])) == []
    docs = docs_of([(i, LONG) for i in range(6)]).withColumns({"h1": F.lit(7), "dropped": F.lit("a"), "pos": F.lit(1)})
    got = drop_common_lines(docs).select("doc.*").orderBy("doc_id").collect()
    assert [r.text for r in got] == [""] * 5 + [LONG]
    assert {(r.h1, r.dropped, r.pos) for r in got} == {(7, "a", 1)}
    assert got[0].n_chars == 0


def test_counts_do_not_depend_on_ansi_mode(spark, docs_of):
    docs = docs_of([(1, "one line\nand another"), (2, None)])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r.n_dropped for r in drop_common_lines(docs).select("n_dropped").collect()] == [0, 0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
