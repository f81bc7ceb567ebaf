import datetime as dt
import math

from pyspark.sql import functions as F
from marginwatch.operators.approx import sampled_margin_audit
from marginwatch.operators.buyers import buyers_any_period, daily_buyers, merge_days
from tests.support import data_dir

MONDAY = dt.date(2024, 12, 30)


def test_buyers_of_a_period_from_merged_days(spark):
    def items(first, last, day):
        return spark.range(first, last).select(F.col("id").alias("user_id"), F.lit(dt.datetime(2024, 12, day, 12)).alias("created_at"))

    early, late = items(0, 3000, 30), items(1000, 4000, 31).unionByName(items(2999, 3010, 30))
    merged = merge_days(daily_buyers(early), daily_buyers(late.unionByName(items(0, 1, 31).select(F.lit(None).alias("user_id"), "created_at"))))
    got = {(r.period_type, r.period_end): (r.approx_buyers, r.item_rows) for r in buyers_any_period(merged).collect()}
    assert got.keys() == {("week", dt.date(2025, 1, 5)), *((k, dt.date(2024, 12, 31)) for k in ("month", "year", "trailing_30_days")), ("trailing_30_days", MONDAY)}
    for (kind, end), (buyers, rows) in got.items():
        exact = (3010, 3011) if end == MONDAY else (4000, 6011)
        assert rows == exact[1] and abs(buyers - exact[0]) <= 0.05 * exact[0], kind


def test_equal_rows_are_sampled_one_by_one(spark):
    row = ("Complete", 10.0, 1.0, False)
    items = spark.range(30_000).select(*[F.lit(v).alias(c) for v, c in zip(row, ("status", "sale_price", "gross_margin", "is_sold_below_cost"), strict=True)])
    kept = [sampled_margin_audit(items, seed=seed).first()["sampled_rows"] for seed in (1, 2, 2)]
    assert all(abs(n - 300) < 5 * math.sqrt(300) for n in kept) and kept[0] != kept[1] == kept[2]
