"""Empty inputs give empty results (or the default threshold), never errors."""

import datetime as _dt

from tests.builders import bets_df, config_df, defaults_df, withdrawals_df
from wagerwatch.plans import alerts as A
from wagerwatch.plans import ledger, periods, reports
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W


def test_empty_tables(spark):
    bets, wds, config = bets_df(spark, []), withdrawals_df(spark, []), config_df(spark, [])
    default = T.default_threshold(defaults_df(spark))
    history = T.threshold_history(config, default)
    as_of = _dt.date(2026, 8, 20)
    assert ledger.lifetime_totals(bets).count() == 0
    assert ledger.running_totals(ledger.bet_deltas(bets)).count() == 0
    assert periods.totals_by_day(bets).count() == 0
    assert W.since_withdrawal_totals(bets, wds).count() == 0
    assert W.running_since_withdrawal(bets, wds).count() == 0
    assert W.totals_per_withdrawal_cycle(bets, wds).count() == 0
    assert A.all_scope_alerts(bets, history, periods.month_filter(as_of), periods.day_filter(as_of)).count() == 0
    assert reports.top_winners_by_month(periods.totals_by_month(bets)).count() == 0
    assert [tuple(r) for r in T.latest_threshold(config, default).collect()] == [(3, None)]
    assert [(r["seq"], r["reward_bet"]) for r in history.collect()] == [(None, 3)]
