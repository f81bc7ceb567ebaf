"""Current-state selection on the odd tables, where different rows of one id can
tie on change time and status (either row is then acceptable). A row without
any stage time ranks below every dated version."""

import datetime as dt

from marginwatch.operators.current_state import latest_versions
from marginwatch.plans import analytics_jobs as jobs
from tests.support import _norm, data_dir, duck_rows

RANK = """CASE status WHEN 'Processing' THEN 1 WHEN 'Shipped' THEN 2 WHEN 'Complete' THEN 3
               WHEN 'Returned' THEN 4 WHEN 'Cancelled' THEN 5 ELSE 6 END"""


def test_dedupe_keeps_a_newest_version_of_every_id(spark):
    folder = data_dir("odd")
    got = jobs.dedupe_order_items_job(spark, folder).collect()
    _, ranked = duck_rows(
        folder,
        f"""SELECT *, greatest(created_at, shipped_at, delivered_at, returned_at) AS t, {RANK} AS r,
                   max(struct_pack(t := coalesce(greatest(created_at, shipped_at, delivered_at, returned_at),
                                                  TIMESTAMPTZ '0001-01-01 00:00:00+00'), r := {RANK}))
                       OVER (PARTITION BY id) AS best
            FROM order_items WHERE id IS NOT NULL""",
    )
    winners = {}
    for row in ranked:
        *cols, t, r, best = row
        if (t, r) == (best["t"], best["r"]) or (t is None and best["t"].year == 1 and r == best["r"]):
            winners.setdefault(cols[0], set()).add(tuple(_norm(x) for x in cols))
    assert len(got) == len(winners) == len({r["id"] for r in got})
    for row in got:
        assert tuple(_norm(x) for x in row) in winners[row["id"]]


def test_ties_are_settled_by_the_row_itself_and_rows_are_shuffled_once(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    columns = "id bigint, status string, created_at timestamp, note string, price double"
    # Versions made up for the test; those of ids 1 to 4 tie on change time and status.
    rows = [
        (1, "Shipped", day, None, 9.0),
        (1, "Shipped", day, "a", None),
        (2, "Shipped", day, "b", None),
        (2, "Shipped", day, "b", -1.0),
        (3, "Shipped", day, "c", 1.0),
        (3, "Shipped", day, "c", 1.0),
        (4, None, None, None, None),
        (4, "odd", None, None, None),
        (5, "Cancelled", None, "z", 5.0),
        (5, "Processing", day, None, None),
        (None, "Shipped", day, "d", 1.0),
    ]
    latest = latest_versions(spark.createDataFrame(rows, columns).repartition(3), "id", ("created_at", "created_at"))
    expected = {rows[1], rows[3], rows[4], rows[7], rows[9]}
    assert sorted(r["id"] for r in latest.collect()) == [1, 2, 3, 4, 5]
    assert {(r["id"], r["status"], r["note"], r["price"]) for r in latest.collect()} == {(i, s, n, p) for i, s, _, n, p in expected}
    # Beside the five columns, only the change time and rank are added to the rows.
    assert "struct(id, " not in latest._jdf.queryExecution().executedPlan().toString()
