"""The command line runs a job to Parquet and reports a failed gate by exit status."""

import os
import tempfile

from marginwatch.__main__ import main
from tests.support import data_dir


def test_job_writes_its_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "weekly")
    assert main(["job", "weekly_revenue", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh_exits_2_when_a_check_fails(spark):
    # The sample orders carry statuses outside the valid five, so the gate fails.
    warehouse = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh")
    assert main(["refresh", data_dir("sf0.001"), "--warehouse", warehouse, "--as-of", "2025-01-01"]) == 2
    assert os.path.isdir(os.path.join(warehouse, "gold", "revenue_leakage"))
