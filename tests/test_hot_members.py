"""Ordered per-member queries with a low per-task bound, so the busiest members take the
split (hot-member) path end to end, compared with the SQL statements of their results."""

import pytest

from tests.helpers import assert_same_rows, duck, sf_dir, spark_rows
from wagerwatch.config import CHUNK_ROWS_CONF
from wagerwatch.jobs import alerts, reports, totals, withdrawals

CASES = [
    (totals.running_totals, totals.RUNNING_TOTALS_SQL),
    (withdrawals.effective_resets, withdrawals.EFFECTIVE_RESETS_SQL),
    (withdrawals.since_withdrawal_totals, withdrawals.SINCE_WITHDRAWAL_TOTALS_SQL),
    (withdrawals.since_withdrawal_drop_ties, withdrawals.SINCE_WITHDRAWAL_DROP_TIES_SQL),
    (withdrawals.running_since_withdrawal, withdrawals.RUNNING_SINCE_WITHDRAWAL_SQL),
    (withdrawals.totals_per_withdrawal_cycle, withdrawals.TOTALS_PER_WITHDRAWAL_CYCLE_SQL),
    (withdrawals.turnover_before_withdrawal, withdrawals.TURNOVER_BEFORE_WITHDRAWAL_SQL),
    (alerts.risk_alerts, alerts.RISK_ALERTS_SQL),
    (reports.member_risk_profile, reports.MEMBER_RISK_PROFILE_SQL),
]


@pytest.fixture
def low_bound(spark):
    spark.conf.set(CHUNK_ROWS_CONF, "150")
    yield spark
    spark.conf.unset(CHUNK_ROWS_CONF)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hot_path_matches_sql(low_bound, query, sql):
    tables = sf_dir("sf0.01")
    assert_same_rows(spark_rows(query(low_bound, tables)), duck(tables).execute(sql).fetchall())


@pytest.mark.parametrize("query", [withdrawals.running_since_withdrawal, withdrawals.totals_per_withdrawal_cycle,
                                   withdrawals.turnover_before_withdrawal], ids=lambda q: q.__name__)
def test_hot_members_do_not_multiply_reads(low_bound, query):
    plan = query(low_bound, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "settle_diff" in line for line in plan.splitlines()) <= 4
