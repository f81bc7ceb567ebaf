"""Streams over items arriving in several files and micro-batches, stopped and
resumed from their checkpoint, end equal to the batch jobs."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from marginwatch.operators.gold import customer_order_metrics, gold_revenue_summary
from marginwatch.operators.leakage import leakage_sold_below_cost
from marginwatch.operators.silver import silver_order_items
from marginwatch.sources.raw import DECLARED_SCHEMAS, read_raw
from marginwatch.sources.batches import published_rows
from marginwatch.streaming import pipeline
from marginwatch.streaming.state import raw_stream
from tests.support import data_dir


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def arrivals():
    """The odd item table cut into five arrival files, plus a folder to grow."""
    source = os.path.join(data_dir("odd"), "order_items.parquet")
    table = pq.read_table(source)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = os.path.join(root, "parts")
    os.makedirs(parts)
    n = table.num_rows
    bounds = [round(n * k / 5) for k in range(6)]
    paths = []
    for k in range(5):
        path = os.path.join(parts, f"part-{k}.parquet")
        pq.write_table(table.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        paths.append(path)
    return root, paths


def _grow(folder, paths, upto):
    os.makedirs(folder, exist_ok=True)
    for path in paths[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            with open(path, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def test_revenue_summary_resumes_without_double_counting(spark, arrivals):
    root, paths = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    products = read_raw(spark, data_dir("odd"), "products")
    _grow(inbox, paths, 2)
    def run():
        return pipeline.stream_revenue_summary(
            raw_stream(spark, inbox, "order_items", max_files_per_trigger=1),
            products,
            os.path.join(work, "state"),
            os.path.join(work, "checkpoint"),
        )
    run()
    _grow(inbox, paths, 5)
    result = run()
    run()
    items = read_raw(spark, data_dir("odd"), "order_items")
    expected = gold_revenue_summary(silver_order_items(items, products))
    assert _sorted(run()) == _sorted(expected)
    assert _sorted(result) == _sorted(expected)
    state = os.path.join(work, "state")
    pipeline.compact_partials(spark, state, pipeline.DAY_PARTIALS, ["order_date", "order_id"])
    compacted = published_rows(spark, state, pipeline.DAY_PARTIALS)
    assert compacted.count() == compacted.select("order_date", "order_id").distinct().count()
    assert _sorted(run()) == _sorted(expected)


def test_customer_metrics_match_batch(spark, arrivals):
    root, paths = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    _grow(inbox, paths, 5)
    products = read_raw(spark, data_dir("odd"), "products")
    got = pipeline.stream_customer_metrics(
        raw_stream(spark, inbox, "order_items", max_files_per_trigger=2),
        products,
        os.path.join(work, "state"),
        os.path.join(work, "checkpoint"),
    )
    items = read_raw(spark, data_dir("odd"), "order_items")
    assert _sorted(got) == _sorted(customer_order_metrics(silver_order_items(items, products)))


def test_alerts_and_dedupe_emit_each_row_once_across_restarts(spark, arrivals):
    root, paths = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    products = read_raw(spark, data_dir("odd"), "products")
    for upto in (1, 3, 5, 5):
        _grow(inbox, paths, upto)
        alerts = pipeline.stream_below_cost_alerts(
            raw_stream(spark, inbox, "order_items", max_files_per_trigger=1),
            products,
            os.path.join(work, "alerts"),
            os.path.join(work, "alerts_cp"),
        )
        distinct_rows = pipeline.stream_dedupe_items(
            raw_stream(spark, inbox, "order_items", max_files_per_trigger=1),
            os.path.join(work, "dedupe"),
            os.path.join(work, "dedupe_cp"),
        )
    items = read_raw(spark, data_dir("odd"), "order_items")
    assert _sorted(alerts) == _sorted(leakage_sold_below_cost(silver_order_items(items, products)))
    assert _sorted(distinct_rows) == _sorted(items.distinct())


def test_late_items_restate_published_days(spark, arrivals):
    root, paths = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    products = read_raw(spark, data_dir("odd"), "products")

    def run():
        return pipeline.stream_late_item_restatement(
            raw_stream(spark, inbox, "order_items", max_files_per_trigger=1),
            products,
            os.path.join(work, "state"),
            os.path.join(work, "checkpoint"),
        )

    _grow(inbox, paths, 1)
    assert run().count() == 0
    _grow(inbox, paths, 5)
    log = run()
    # Every restated day was published by an earlier batch and changed.
    assert log.count() > 0
    assert log.where("previous_total_items >= restated_total_items").count() == 0
    # The last figures of a restated day are those of the daily summary.
    summary = gold_revenue_summary(silver_order_items(read_raw(spark, data_dir("odd"), "order_items"), products))
    final = {r["order_date"]: (r["total_orders"], r["total_items"], r["total_revenue"]) for r in summary.collect()}
    last = {r["order_date"]: r for r in log.orderBy("batch_id").collect()}
    for day, r in last.items():
        assert (r["restated_total_orders"], r["restated_total_items"], r["restated_total_revenue"]) == final[day]


def _item(id_, user, day, price):
    """An invented item row of the raw extract."""
    created = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return (id_, id_, user, 1, None, "Complete", created, None, None, None, price)


def test_churn_alerts_do_not_depend_on_how_items_arrive(spark):
    rows = [
        # A date far ahead from a wrong clock, which must not silence anyone.
        _item(1, 1, "2025-03-05", 20.0),
        # Spent 900, lapsed and never came back.
        _item(2, 2, "2024-01-10", 900.0),
        # Lapsed for four years, came back, and lapsed again.
        _item(3, 3, "2019-05-01", 900.0),
        _item(4, 3, "2023-05-01", 50.0),
        # Passed 500 only with the second item; its 91st day is the run date.
        _item(5, 4, "2024-09-20", 400.0),
        _item(6, 4, "2024-10-02", 200.0),
        # One day short of a lapse, and too little spent.
        _item(7, 5, "2024-10-03", 900.0),
        _item(8, 6, "2020-01-01", 500.0),
        # Bought again on the 91st day.
        _item(9, 7, "2024-09-01", 900.0),
        _item(10, 7, "2024-12-01", 1.0),
    ]
    expected = {
        (2, dt.date(2024, 1, 10), 900.0, dt.date(2024, 4, 10)),
        (3, dt.date(2019, 5, 1), 900.0, dt.date(2019, 7, 31)),
        (3, dt.date(2023, 5, 1), 950.0, dt.date(2023, 7, 31)),
        (4, dt.date(2024, 10, 2), 600.0, dt.date(2025, 1, 1)),
    }
    for order in (rows, rows[::-1]):
        for size in (3, 10):
            work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            inbox = os.path.join(work, "inbox")
            for start in range(0, len(order), size):
                arrived = spark.createDataFrame(order[start : start + size], DECLARED_SCHEMAS["order_items"])
                arrived.coalesce(1).write.mode("append").parquet(inbox)
                alerts = pipeline.stream_churn_alerts(
                    raw_stream(spark, inbox, "order_items"), f"{work}/state", f"{work}/cp", "2025-01-01"
                )
            assert {tuple(r) for r in alerts.collect()} == expected


def test_quality_monitor_counts_every_rule_across_batches(spark, arrivals):
    from marginwatch.sources.store import TableStore
    from marginwatch.streaming.jobs import STREAM_QUALITY_MONITOR_SQL
    from tests.support import duck_rows

    root, paths = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    orders_inbox = os.path.join(work, "orders")
    os.makedirs(orders_inbox)
    orders = pq.read_table(os.path.join(data_dir("odd"), "shop_orders.parquet"))
    half = orders.num_rows // 2
    pq.write_table(orders.slice(0, half), os.path.join(orders_inbox, "a.parquet"))
    pq.write_table(orders.slice(half), os.path.join(orders_inbox, "b.parquet"))
    _grow(inbox, paths, 5)
    got = pipeline.stream_quality_monitor(
        raw_stream(spark, inbox, "order_items", max_files_per_trigger=2),
        raw_stream(spark, orders_inbox, "shop_orders", max_files_per_trigger=1),
        read_raw(spark, data_dir("odd"), "products"),
        TableStore(spark, os.path.join(work, "wh")),
        os.path.join(work, "checkpoint"),
    )
    _, expected = duck_rows(data_dir("odd"), STREAM_QUALITY_MONITOR_SQL)
    assert _sorted(got) == sorted((tuple(r) for r in expected), key=repr)


def test_hourly_windows_count_late_rows_across_batches(spark, arrivals):
    from marginwatch.streaming.jobs import STREAM_HOURLY_REVENUE_SQL
    from tests.support import _norm, duck_rows

    root, paths = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    for upto in (2, 5):
        _grow(inbox, paths, upto)
        got = pipeline.stream_hourly_revenue(
            raw_stream(spark, inbox, "order_items", max_files_per_trigger=1),
            os.path.join(work, "state"),
            os.path.join(work, "checkpoint"),
        )
    _, expected = duck_rows(data_dir("odd"), STREAM_HOURLY_REVENUE_SQL)
    assert _sorted(got) == sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
