"""The command line lists the entry points and writes a query's result."""

import os
import tempfile

from tests.helpers import assert_same_rows, duck, sf_dir, spark_rows
from wagerwatch.__main__ import entry_points, main
from wagerwatch.jobs import totals


def test_entry_points_cover_the_jobs():
    points = entry_points()
    for name in ("lifetime_totals", "since_withdrawal_totals", "risk_alerts", "totals_lookup_service",
                 "risk_service_entry", "stream_alerts", "topic_ingest_job"):
        assert name in points


def test_run_writes_result(spark):
    tables = sf_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "monthly")
    assert main(["monthly_totals", tables, "--as-of", "2026-08-20", "--out", out]) == 0
    assert_same_rows(spark_rows(spark.read.parquet(out)), duck(tables).execute(totals.MONTHLY_TOTALS_SQL).fetchall())
