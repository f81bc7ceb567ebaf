"""Column profile against brute-force DuckDB counts for every raw column."""

import pytest

from marginwatch.plans import analytics_jobs as jobs
from tests.support import data_dir, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_and_ranges_match_a_full_scan(spark, scale):
    folder = data_dir(scale)
    got = {(r["table_name"], r["column_name"]): r for r in jobs.column_profile_job(spark, folder).collect()}
    for table in ("users", "products", "shop_orders", "order_items"):
        cols, types = zip(*[(c, t) for c, t, *_ in duck_rows(folder, f"DESCRIBE {table}")[1]])
        for col, typ in zip(cols, types):
            row = got[(table, col)]
            is_text = typ == "VARCHAR"
            blank = f"count(*) FILTER (WHERE regexp_matches({col}, '^\\s*$'))" if is_text else "0"
            _, ((total, nulls, blanks, distinct, lo, hi),) = duck_rows(
                folder,
                f"SELECT count(*), count(*) FILTER (WHERE {col} IS NULL), {blank}, count(DISTINCT {col}), "
                f"min({col}), max({col}) FROM {table}",
            )
            assert (row["total_rows"], row["null_rows"], row["blank_rows"], row["distinct_values"]) == (
                total, nulls, blanks, distinct,
            ), (table, col)
            if is_text or typ == "BIGINT":
                assert (row["min_value"], row["max_value"]) == (
                    None if lo is None else str(lo),
                    None if hi is None else str(hi),
                ), (table, col)
