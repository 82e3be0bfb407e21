"""Physical-plan checks: no Python in batch plans, pushdown, pruning, broadcast, shuffles."""

import pytest

from tests.helpers import sf_dir
from wagerwatch.functions import deltas as D
from wagerwatch.jobs import alerts, lookups, reports, totals, withdrawals
from wagerwatch.operators.prefix import plan_chunking
from wagerwatch.plans import ledger
from wagerwatch.sources.tables import RiskTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [totals.lifetime_totals, totals.running_totals, totals.monthly_totals, totals.totals_by_day,
         withdrawals.since_withdrawal_totals, withdrawals.running_since_withdrawal,
         alerts.alerts_lifetime, alerts.threshold_as_of, reports.member_risk_profile,
         reports.top_winners_by_month, lookups.totals_lookup_service]


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_batch_plans_stay_in_the_jvm(spark, query):
    plan = plan_of(query(spark, sf_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scope_filter_reaches_the_scan(spark):
    plan = plan_of(totals.monthly_totals(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(settle_time), GreaterThan(settle_time" in plan


def test_columns_are_pruned(spark):
    plan = plan_of(totals.lifetime_totals(spark, sf_dir("sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("bet_no", "platform_code", "game_code", "bet_time", "record_ts"):
        assert unused not in scan


def test_threshold_versions_are_broadcast(spark):
    plan = plan_of(alerts.threshold_as_of(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "_day" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_chunked_scan_shuffles_the_events_once(spark):
    """Hot members' events are shuffled once, on (username, chunk), after a broadcast
    join with the bounded hot-member table; the carry-in join reuses that partitioning."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deltas = D.kept_deltas(RiskTables(spark, sf_dir("sf0.01")).bet_events())
        narrow = plan_chunking(deltas, "seq", target_rows=500)
        lines = plan_of(ledger.running_totals(deltas, narrow)).splitlines()
        join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
        indent = lines[join].index("+-")
        event_side = []
        for line in lines[join + 1:]:
            if len(line) <= indent + 3 or line[indent + 3] != ":":
                break
            event_side.append(line)
        shuffles = [line for line in event_side if "Exchange hashpartitioning" in line]
        assert len(shuffles) == 1 and "username" in shuffles[0] and "_chunk" in shuffles[0]
        assert any("BroadcastExchange" in line for line in event_side)
        assert any("FileScan parquet" in line for line in event_side)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_backtest_compares_counts_with_the_candidates(spark):
    plan = reports.threshold_backtest_job(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    compared = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert compared and not any("settle" in line for line in compared)  # not every event's ratio
