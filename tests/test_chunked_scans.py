"""The skew-safe operators split hot members across many arrival chunks; results must not change.

No member of the test tables is large enough to be split, so these tests lower the
per-task bound to a few dozen rows and compare with the plain-window answer.
"""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.functions import deltas as D
from wagerwatch.operators.prefix import Chunking, Scan, plan_chunking, prefix_scan
from wagerwatch.plans import alerts as A
from wagerwatch.plans import ledger
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W
from wagerwatch.sources.tables import RiskTables

ONE_CHUNK = Chunking(("username",))


@pytest.fixture(scope="module")
def tables(spark):
    return RiskTables(spark, sf_dir("sf0.001"))


@pytest.fixture(scope="module")
def narrow(tables):
    return plan_chunking(tables.bet_events(), "seq", target_rows=37)


@pytest.fixture(scope="module")
def everyone_hot(spark, tables):
    """Every member treated as hot but kept in one chunk: the carry-in path with no split."""
    hot = (tables.bet_events().where("username is not null").groupBy("username")
           .agg(F.min("seq").alias("_chunk_low")).withColumn("_chunk_width", F.lit(1 << 62)))
    return Chunking(("username",), hot)


def test_plan_chunking_bounds_chunks(tables, narrow):
    counts = (narrow.with_chunk(tables.bet_events().where("username is not null"), "seq")
              .groupBy("username", "_chunk").count().collect())
    assert narrow.hot.count() > 5
    assert max(r["count"] for r in counts) <= 37 * 2
    assert len({r["username"] for r in counts if r["_chunk"] > 0}) == narrow.hot.count()


def test_prefix_scan_matches_window(spark, tables, narrow, everyone_hot):
    deltas = D.kept_deltas(tables.bet_events())
    scans = [Scan("s", F.col("d_stake"), "sum", True, "decimal(28,4)"),
             Scan("p", F.col("d_payout"), "sum", False, "decimal(28,4)"),
             Scan("m", F.col("d_payout"), "max", False)]
    wide = prefix_scan(deltas, ["username"], "seq", scans, ONE_CHUNK).select("seq", "s", "p", "m")
    split = prefix_scan(deltas, ["username"], "seq", scans, narrow).select("seq", "s", "p", "m")
    carried = prefix_scan(deltas, ["username"], "seq", scans, everyone_hot).select("seq", "s", "p", "m")
    assert_same_rows(spark_rows(split), spark_rows(wide))
    assert_same_rows(spark_rows(carried), spark_rows(wide))


def test_running_totals_chunked(tables, narrow):
    deltas = D.kept_deltas(tables.bet_events())
    assert_same_rows(spark_rows(ledger.running_totals(deltas, narrow)),
                     spark_rows(ledger.running_totals(deltas, ONE_CHUNK)))


def test_since_withdrawal_chunked(tables, narrow, everyone_hot):
    bets, wds = tables.bet_events(), tables.withdrawals()
    for drop in (False, True):
        assert_same_rows(spark_rows(W.since_withdrawal_totals(bets, wds, drop, narrow)),
                         spark_rows(W.since_withdrawal_totals(bets, wds, drop, ONE_CHUNK)))
        assert_same_rows(spark_rows(W.since_withdrawal_totals(bets, wds, drop, everyone_hot)),
                         spark_rows(W.since_withdrawal_totals(bets, wds, drop, ONE_CHUNK)))
    assert_same_rows(spark_rows(W.running_since_withdrawal(bets, wds, narrow)),
                     spark_rows(W.running_since_withdrawal(bets, wds, ONE_CHUNK)))
    assert_same_rows(spark_rows(W.totals_per_withdrawal_cycle(bets, wds, narrow)),
                     spark_rows(W.totals_per_withdrawal_cycle(bets, wds, ONE_CHUNK)))
    assert_same_rows(spark_rows(W.effective_resets(wds, plan_chunking(wds, "seq", target_rows=5))),
                     spark_rows(W.effective_resets(wds, ONE_CHUNK)))


def test_alerts_chunked(tables, narrow):
    history = T.threshold_history(tables.risk_config(), T.default_threshold(tables.risk_defaults()))
    bets = tables.bet_events()
    assert_same_rows(spark_rows(A.scope_alerts(bets, history, "lifetime", narrow)),
                     spark_rows(A.scope_alerts(bets, history, "lifetime", ONE_CHUNK)))


def test_last_running_row_equals_total(tables):
    deltas = D.kept_deltas(tables.bet_events())
    running = ledger.running_totals(deltas)
    last = (running.groupBy("username").agg(F.max_by(F.struct("valid_bet_amount", "settle", "win_loss"), "seq")
                                            .alias("t"))
            .select("username", "t.*"))
    assert_same_rows(spark_rows(last), spark_rows(ledger.lifetime_totals(tables.bet_events())))


def test_grouping_sets_equal_separate_totals(tables):
    from wagerwatch.plans import periods
    bets = tables.bet_events()
    lifetime, by_month, by_day = periods.lifetime_month_day_totals(bets)
    assert_same_rows(spark_rows(lifetime), spark_rows(ledger.lifetime_totals(bets)))
    assert_same_rows(spark_rows(by_month), spark_rows(periods.totals_by_month(bets)))
    assert_same_rows(spark_rows(by_day), spark_rows(periods.totals_by_day(bets)))
