"""The daily refresh: bronze snapshots, silver, gold, quality gate, reports.

Every table is built from the *stored* table before it and written whole
through the :class:`~marginwatch.sources.store.TableStore`, so a refresh that
stops part-way is repaired by running it again: each rerun writes fresh versions
and nothing half-written ever becomes current. The run date is fixed once per
run. Gold is written before the checks, so a failing check leaves the tables in
place and only withholds the reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.operators.gold import gold_customer_360, gold_revenue_summary
from marginwatch.operators.leakage import gold_revenue_leakage
from marginwatch.operators.quality import QualityGateError, enforce_quality, quality_checks
from marginwatch.operators.reports import report_leakage_summary, report_top_churned
from marginwatch.operators.silver import silver_customers, silver_order_items, silver_orders, silver_products
from marginwatch.plans.erasure import REQUESTS, forget
from marginwatch.sources.raw import RAW_TABLES, read_raw
from marginwatch.sources.store import ReleaseStore, TableStore

# Stored tables of one refresh, in build order.
REFRESH_TABLES = [
    ("bronze", "users"),
    ("bronze", "products"),
    ("bronze", "shop_orders"),
    ("bronze", "order_items"),
    ("silver", "customers"),
    ("silver", "orders"),
    ("silver", "order_items"),
    ("silver", "products"),
    ("gold", "revenue_summary"),
    ("gold", "customer_360"),
    ("gold", "revenue_leakage"),
]


def bronze_ingest(
    spark: SparkSession, data_dir: str, store: TableStore, until: str | None = None
) -> dict[str, DataFrame]:
    """Snapshot the four raw extracts unchanged (all rows, all columns), without the personal data of erased customers.

    Each source is checked for its required columns first; a missing one stops
    the ingest before anything is written. ``until`` names the last table to write.
    """
    sources = {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    if store.exists(*REQUESTS):
        sources["users"] = forget(sources["users"], store.read(*REQUESTS), "id")
    written = {}
    for name, df in sources.items():
        written[name] = store.write(df, "bronze", name)
        if name == until:
            break
    return written


def table_row_counts(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """(layer, table_name, row_count) of stored tables, one small job per table."""
    rows = [(layer, name, int(df.count())) for (layer, name), df in tables.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def _stages(as_of: dt.date) -> list[tuple[str, str, Callable[[dict], DataFrame]]]:
    return [
        ("silver", "customers", lambda s: silver_customers(s[("bronze", "users")])),
        ("silver", "orders", lambda s: silver_orders(s[("bronze", "shop_orders")])),
        (
            "silver",
            "order_items",
            lambda s: silver_order_items(s[("bronze", "order_items")], s[("bronze", "products")]),
        ),
        ("silver", "products", lambda s: silver_products(s[("bronze", "products")])),
        ("gold", "revenue_summary", lambda s: gold_revenue_summary(s[("silver", "order_items")])),
        (
            "gold",
            "customer_360",
            lambda s: gold_customer_360(s[("silver", "customers")], s[("silver", "order_items")], as_of),
        ),
        (
            "gold",
            "revenue_leakage",
            lambda s: gold_revenue_leakage(s[("silver", "order_items")], s[("gold", "customer_360")]),
        ),
    ]


@dataclass
class RefreshResult:
    as_of: dt.date
    tables: dict[tuple[str, str], DataFrame]
    checks: DataFrame | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)
    complete: bool = False


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    as_of: dt.date | str | None = None,
    until: str | None = None,
) -> RefreshResult:
    """Rebuild all eleven tables, run the quality gate, then build the reports.

    ``until`` ("layer.name") ends the run right after that table is written, for
    partial rebuilds; the next full run replaces every table again. Raises
    :class:`QualityGateError` after gold is written when a check fails; the
    reports are written (to the ``report`` layer) only when every check passes.
    """
    run_date = resolve_as_of(as_of)
    stored: dict[tuple[str, str], DataFrame] = {}
    last = until.removeprefix("bronze.") if until else None
    for name, df in bronze_ingest(spark, data_dir, store, last).items():
        stored[("bronze", name)] = df
        if until == f"bronze.{name}":
            return RefreshResult(run_date, stored)
    for layer, name, build in _stages(run_date):
        stored[(layer, name)] = store.write(build(stored), layer, name)
        if until == f"{layer}.{name}":
            return RefreshResult(run_date, stored)
    return check_and_report(store, RefreshResult(run_date, stored))


def check_and_report(store: TableStore, result: RefreshResult, arrived: dict[tuple[str, str], DataFrame] | None = None) -> RefreshResult:
    """Run the quality gate on the tables of ``result`` and write the reports if every check passes.

    ``arrived`` has new rows of silver tables, to be checked in place of the whole tables.
    """
    checked = result.tables | (arrived or {})
    result.checks = quality_checks(
        {
            "silver_customers": checked[("silver", "customers")],
            "silver_orders": checked[("silver", "orders")],
            "gold_revenue_summary": checked[("gold", "revenue_summary")],
            "gold_revenue_leakage": checked[("gold", "revenue_leakage")],
        }
    )
    enforce_quality(result.checks)
    leakage, c360 = result.tables[("gold", "revenue_leakage")], result.tables[("gold", "customer_360")]
    result.reports = {
        "leakage_summary": store.write(report_leakage_summary(leakage), "report", "leakage_summary"),
        "top_churned": store.write(report_top_churned(c360), "report", "top_churned"),
    }
    result.complete = True
    return result


def published_refresh(
    spark: SparkSession, data_dir: str, root: str, as_of: dt.date | str | None = None, until: str | None = None
) -> RefreshResult:
    """A :func:`full_refresh` whose tables reach the readers of ``root`` all at once, when it ends.

    Readers open a :class:`ReleaseStore`. A refresh that stops part-way, or at ``until``, leaves
    them on the one before. A failed quality check withholds the reports, not the tables, and is raised.
    """
    store = ReleaseStore(spark, root)
    try:
        result = full_refresh(spark, data_dir, store, as_of, until)
    except QualityGateError:
        store.publish()
        raise
    if until is None:
        store.publish()
    return result


def refresh_leakage_summary(
    spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.date | str | None = None
) -> DataFrame:
    """Run the refresh and return the leakage summary of the stored leakage table.

    When the gate fails, the tables stay written and the summary of the stored
    leakage table is still returned for review, but the ``report`` layer is not
    written; call :func:`full_refresh` directly to have the failure raised.
    """
    try:
        full_refresh(spark, data_dir, store, as_of)
    except QualityGateError:
        pass
    return report_leakage_summary(store.read("gold", "revenue_leakage"))


def rerun_after_stop(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    as_of: dt.date | str | None = None,
    stopped_after: str = "silver.order_items",
) -> DataFrame:
    """Refresh that was stopped after ``stopped_after`` and then run again.

    Returns (layer, table_name, row_count) of every stored refresh table after
    the rerun; the counts equal those of one uninterrupted run.
    """
    full_refresh(spark, data_dir, store, as_of, until=stopped_after)
    try:
        full_refresh(spark, data_dir, store, as_of)
    except QualityGateError:
        pass
    current = {(layer, name): store.read(layer, name) for layer, name in REFRESH_TABLES}
    return table_row_counts(spark, current).orderBy(
        F.array_position(F.array(*[F.lit(x) for x in ("bronze", "silver", "gold")]), F.col("layer")), "table_name"
    )
