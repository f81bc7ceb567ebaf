"""Command line: run the daily refresh or one job.

    python -m marginwatch refresh DATA_DIR --warehouse PATH [--as-of YYYY-MM-DD]
    python -m marginwatch job NAME DATA_DIR --out PATH

``refresh`` rebuilds every table and exits with status 2 when a quality check
fails (tables stay written, reports are withheld), so a scheduler can retry or
alert. ``job`` runs ``NAME`` (any ``<name>_job`` of the job modules) and
writes its result as Parquet to ``--out``; the job ``quality_gate`` also exits
with status 2 when a check failed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from marginwatch.operators.quality import QualityGateError
from marginwatch.operators.reports import leakage_report, print_lines
from marginwatch.plans.refresh import full_refresh
from marginwatch.session import build_session
from marginwatch.sources.store import TableStore

JOB_MODULES = (
    "marginwatch.plans.core_jobs",
    "marginwatch.plans.analytics_jobs",
    "marginwatch.plans.maintenance_jobs",
    "marginwatch.streaming.jobs",
    "marginwatch.models.jobs",
)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(module), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marginwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold, check, report")
    refresh.add_argument("data_dir")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--as-of", default=None)
    one = sub.add_parser("job", help="run one job and store its result")
    one.add_argument("name")
    one.add_argument("data_dir")
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        store = TableStore(spark, args.warehouse)
        try:
            result = full_refresh(spark, args.data_dir, store, args.as_of)
        except QualityGateError as failure:
            print(failure, file=sys.stderr)
            return 2
        print_lines(leakage_report(result.tables[("gold", "revenue_leakage")], result.tables[("gold", "customer_360")]))
        return 0
    find_job(args.name)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    if args.name == "quality_gate":
        failed = [row["check_name"] for row in spark.read.parquet(args.out).collect()]
        if failed:
            print("failed checks: " + ", ".join(failed), file=sys.stderr)
            return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
