"""Table-writing jobs: re-runs add no duplicates and delete nothing."""

import tempfile

from tests.helpers import assert_same_rows, duck, sf_dir, spark_rows
from wagerwatch.jobs import alerts, pipelines, totals, withdrawals
from wagerwatch.sources import store


def test_rerun_adds_no_duplicates(spark):
    tables = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    first = spark_rows(pipelines.risk_alerts_job(spark, tables, out_dir=out))
    again = spark_rows(pipelines.risk_alerts_job(spark, tables, out_dir=out))
    expected = duck(tables).execute(alerts.RISK_ALERTS_SQL).fetchall()
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)


def test_lifetime_job_writes_versions_rejects_and_alerts(spark):
    tables = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    for _ in range(2):
        result = pipelines.lifetime_risk_job(spark, tables, out_dir=out)
        assert_same_rows(spark_rows(result), duck(tables).execute(totals.LIFETIME_TOTALS_SQL).fetchall())
    assert store.complete_versions(spark, f"{out}/lifetime_totals") == [0, 1]
    rejects = store.read_appended(spark, f"{out}/rejects")
    expected = duck(tables).execute(totals.INVALID_BET_EVENTS_SQL).fetchall()
    assert rejects.count() == len(expected)
    assert rejects.where("reason is null").count() == 0
    assert_same_rows(spark_rows(store.read_appended(spark, f"{out}/alerts")),
                     duck(tables).execute(alerts.ALERTS_LIFETIME_SQL).fetchall())


def test_combined_job_writes_the_table_of_each_scope(spark):
    tables = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    result = pipelines.risk_service_entry(spark, tables, out_dir=out)
    con = duck(tables)
    assert_same_rows(spark_rows(result), con.execute(pipelines.RISK_SERVICE_ENTRY_SQL).fetchall())
    for scope, sql in (("lifetime", totals.LIFETIME_TOTALS_SQL), ("monthly", totals.MONTHLY_TOTALS_SQL),
                       ("daily", totals.DAILY_TOTALS_SQL),
                       ("since_withdrawal", withdrawals.SINCE_WITHDRAWAL_TOTALS_SQL)):
        assert_same_rows(spark_rows(store.read_snapshot(spark, f"{out}/{scope}_totals")), con.execute(sql).fetchall())
    assert_same_rows(spark_rows(store.read_appended(spark, f"{out}/alerts")),
                     con.execute(alerts.RISK_ALERTS_SQL).fetchall())
    assert store.read_appended(spark, f"{out}/rejects").count() == len(con.execute(totals.INVALID_BET_EVENTS_SQL).fetchall())
