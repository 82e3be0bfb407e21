"""Hand-computed cases for deltas, periods, alerts and resets (rows made up for the tests)."""

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import bets_df, config_df, defaults_df, withdrawals_df
from wagerwatch.plans import alerts as A
from wagerwatch.plans import ledger, periods
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W

AS_OF = _dt.date(2024, 2, 10)

BETS = [
    (1, "ann", "BET_SETTLED", 100, 50, -50, None, "2024-01-31 23:59:59"),
    (2, "ann", "BET_SETTLED", 10, 400, 390, None, "2024-02-01 00:00:00"),
    (3, "ann", "BET_UPDATE_SETTLE", None, None, None, -200, "2024-02-10 09:00:00"),
    (4, "ann", "BET_SETTLED", 20, None, -20, None, "2024-02-10 10:00:00"),
    (5, "ann", "BET_CANCELED", 10, 400, 390, None, "2024-02-09 12:00:00"),
    (6, "bob", "OTHER", 5, 5, 0, None, None),
    (7, "cat", "BET_SETTLED", 200000, 599999, 399999, None, "2024-02-10 11:00:00"),
    (8, "cat", "BET_UPDATE_SETTLE", None, None, None, None, "2024-02-10 12:00:00"),
    (9, "dan", "BET_SETTLED", 10000000, "29999949.9999", "19999949.9999", None, "2024-02-10 13:00:00"),
    (10, "eve", "BET_CANCELED", 10, 40, 30, None, "2024-02-10 14:00:00"),
    # odd rows: no member, misspelt or padded types, a settlement and a cancellation missing amounts
    (11, None, "BET_SETTLED", 1, 1, 0, None, "2024-02-10 15:00:00"),
    (12, "ann", "bet_settled", 1000, 1000, 0, None, "2024-02-10 15:00:00"),
    (13, "ann", " BET_CANCELED", 1000, 1000, 0, None, "2024-02-10 15:00:00"),
    (14, "ann", "BET_SETTLED", None, 5, 5, None, "2024-02-10 15:00:00"),
    (15, "bob", "BET_CANCELED", 5, None, 0, None, "2024-02-10 15:00:00"),
]


@pytest.fixture(scope="module")
def bets(spark):
    return bets_df(spark, BETS)


@pytest.fixture(scope="module")
def history(spark):
    empty = config_df(spark, [])
    return T.threshold_history(empty, T.default_threshold(defaults_df(spark)))


def totals_of(df):
    return {r["username"]: (r["valid_bet_amount"], r["settle"], r["win_loss"]) for r in df.collect()}


def test_lifetime_totals(bets):
    got = totals_of(ledger.lifetime_totals(bets))
    assert set(got) == {"ann", "bob", "cat", "dan", "eve"}
    assert got["ann"] == (Decimal(120), Decimal(-150), Decimal(-70))
    assert got["bob"] == (0, 0, 0)


def test_rejects_and_skips(bets):
    invalid = {r["seq"] for r in ledger.invalid_bet_events(bets).collect()}
    assert invalid == {14, 15}
    kept = {r["seq"] for r in ledger.bet_deltas(bets).collect()}
    assert kept == set(range(1, 11)) | {12, 13}


def test_month_and_day_scopes(bets):
    month = totals_of(periods.monthly_totals(bets, AS_OF))
    assert month["ann"] == (Decimal(10), Decimal(-600), Decimal(-410))
    assert set(month) == {"ann", "cat", "dan", "eve"}
    day = totals_of(periods.daily_totals(bets, AS_OF))
    assert day["ann"] == (Decimal(20), Decimal(-200), Decimal(-20))
    previous = totals_of(periods.daily_totals(bets, AS_OF, day_offset=-1))
    assert previous == {"ann": (Decimal(-10), Decimal(-400), Decimal(-390))}
    with_start = totals_of(periods.monthly_totals(bets, AS_OF, include_start=True))
    assert with_start["ann"] == (Decimal(20), Decimal(-200), Decimal(-20))


def test_alerts(bets, history):
    life = [r["seq"] for r in A.scope_alerts(bets, history, "lifetime").orderBy("seq").collect()]
    assert life == [2, 7, 8, 10]
    month = [r["seq"] for r in A.scope_alerts(bets.where(periods.month_filter(AS_OF)), history, "monthly")
             .orderBy("seq").collect()]
    assert month == [7, 8, 10]
    prev = [r["seq"] for r in A.scope_alerts(bets.where(periods.day_filter(AS_OF, -1)), history, "daily").collect()]
    assert prev == [5]


def test_threshold_versions(spark):
    config = config_df(spark, [
        (1, "2024-02-01 00:00:00", 2, 4),
        (2, "2024-02-05 00:00:00", 0, None),
        (3, "2024-02-07 00:00:00", 1, 6),
        (4, "2024-02-07 00:00:00", 1, 7),
    ])
    history = T.threshold_history(config, 3).orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [(r["seq"], r["reward_bet"]) for r in history] == [(None, 3), (1, 4), (2, 3), (4, 7)]
    latest = T.latest_threshold(config, 3).first()
    assert (latest["reward_bet"], latest["seq"]) == (7, 4)
    assert T.latest_threshold(config.limit(0), 3).first()["reward_bet"] == 3


RESET_BETS = [
    (1, "fay", "BET_SETTLED", 100, 80, 0, None, None, 1),
    (3, "fay", "BET_SETTLED", 30, 10, 0, None, None, 3),
    (7, "fay", "BET_CANCELED", 100, 80, 0, None, None, 7),
    (9, "fay", "BET_SETTLED", 5, 15, 0, None, None, 8),
]
RESET_WITHDRAWALS = [
    (2, "fay", "2024-02-05 00:00:00", 2),
    (4, "fay", "2024-02-05 00:00:00", 4),
    (5, "fay", "2024-02-03 00:00:00", 5),
    (6, "fay", None, 6),
    (8, "fay", "2024-02-08 00:00:00", 8),
    (10, "gus", "2024-02-09 00:00:00", 9),
    (11, None, "2024-02-09 00:00:00", 10),
]
EXPECTED_STATES = {
    1: (100, 80, None), 2: (0, 0, "2024-02-05"), 3: (30, 10, "2024-02-05"), 4: (30, 10, "2024-02-05"),
    5: (30, 10, "2024-02-05"), 6: (30, 10, "2024-02-05"), 7: (-70, -70, "2024-02-05"),
    8: (0, 0, "2024-02-08"), 9: (5, 15, "2024-02-08"), 10: (0, 0, "2024-02-09"),
}


def _day(text):
    return None if text is None else _dt.datetime.fromisoformat(text)


def test_running_since_withdrawal(spark):
    bets, wds = bets_df(spark, RESET_BETS), withdrawals_df(spark, RESET_WITHDRAWALS)
    got = {r["seq"]: (r["valid_bet_amount"], r["settle"], r["last_withdraw"])
           for r in W.running_since_withdrawal(bets, wds).collect()}
    assert got == {k: (Decimal(a), Decimal(b), _day(c)) for k, (a, b, c) in EXPECTED_STATES.items()}


def test_resets_and_since_totals(spark):
    bets, wds = bets_df(spark, RESET_BETS), withdrawals_df(spark, RESET_WITHDRAWALS)
    resets = {r["seq"]: r["is_reset"] for r in W.effective_resets(wds).collect()}
    assert resets == {2: True, 4: False, 5: False, 6: False, 8: True, 10: True}
    since = {r["username"]: (r["valid_bet_amount"], r["settle"], r["last_withdraw"])
             for r in W.since_withdrawal_totals(bets, wds).collect()}
    assert since == {"fay": (Decimal(5), Decimal(15), _day("2024-02-08")), "gus": (0, 0, _day("2024-02-09"))}
    dropped = {r["username"]: (r["valid_bet_amount"], r["settle"])
               for r in W.since_withdrawal_totals(bets, wds, drop_ties=True).collect()}
    assert dropped == {"fay": (0, 0), "gus": (0, 0)}
    cycles = {(r["username"], r["cycle"]): (r["valid_bet_amount"], r["settle"], r["bets"])
              for r in W.totals_per_withdrawal_cycle(bets, wds).collect()}
    assert cycles == {("fay", 0): (100, 80, 1), ("fay", 1): (-70, -70, 2), ("fay", 2): (5, 15, 1),
                      ("gus", 1): (0, 0, 0)}
