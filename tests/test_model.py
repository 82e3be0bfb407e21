"""Spark plans against a row-by-row Python model of the per-member folds (rows made up)."""

import datetime as _dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import bets_df, config_df, defaults_df, withdrawals_df
from tests.helpers import assert_same_rows, spark_rows
from wagerwatch.operators.prefix import plan_chunking
from wagerwatch.plans import alerts as A
from wagerwatch.plans import ledger
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W

TYPES = ["BET_SETTLED", "BET_UPDATE_SETTLE", "BET_CANCELED", "OTHER", None, "bet_settled"]
USERS = ["ann", "Ann", "bob", "bob ", "cát"]


def deltas(et, v, s, w, d):
    if et == "BET_SETTLED":
        return v, s or Decimal(0), w
    if et == "BET_UPDATE_SETTLE":
        return Decimal(0), d or Decimal(0), Decimal(0)
    if et == "BET_CANCELED":
        return -v, -s, -w
    return Decimal(0), Decimal(0), Decimal(0)


def rejected(et, v, s, w):
    return (et == "BET_SETTLED" and (v is None or w is None)) or \
        (et == "BET_CANCELED" and (v is None or s is None or w is None))


def model(events, threshold):
    """events: ('bet', seq, user, et, v, s, w, d) or ('wd', seq, user, finished_time), by seq."""
    life, since, alerts, running_since = {}, {}, [], {}
    for e in sorted(events, key=lambda e: e[1]):
        if e[0] == "wd":
            _, seq, user, ft = e
            if user is None:
                continue
            stake, payout, last = since.get(user, (Decimal(0), Decimal(0), None))
            if ft is not None and (last is None or ft > last):
                stake, payout, last = Decimal(0), Decimal(0), ft
            since[user] = (stake, payout, last)
            running_since[seq] = (user, stake, payout, last)
            continue
        _, seq, user, et, v, s, w, d = e
        if user is None or rejected(et, v, s, w):
            continue
        dv, ds, dw = deltas(et, v, s, w, d)
        lv, ls, lw = life.get(user, (Decimal(0),) * 3)
        life[user] = (lv + dv, ls + ds, lw + dw)
        sv, ss, last = since.get(user, (Decimal(0), Decimal(0), None))
        since[user] = (sv + dv, ss + ds, last)
        running_since[seq] = (user, sv + dv, ss + ds, last)
        v_now, s_now = life[user][0], life[user][1]
        if v_now != 0 and (s_now / v_now).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP) >= threshold:
            alerts.append(("lifetime", user, seq, v_now, s_now, threshold))
    return life, since, alerts, running_since


money = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2, allow_nan=False,
                                         allow_infinity=False))
bet = st.tuples(st.sampled_from(USERS + [None]), st.sampled_from(TYPES), money, money, money, money)
day = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
withdrawal = st.tuples(st.sampled_from(USERS + [None]), day)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(bet.map(lambda b: ("bet", b)), withdrawal.map(lambda w: ("wd", w))),
                min_size=1, max_size=40), st.integers(min_value=-1, max_value=4))
def test_folds_match_model(spark, rows, threshold):
    events, bet_rows, wd_rows = [], [], []
    for seq, (kind, r) in enumerate(rows, start=1):
        if kind == "bet":
            user, et, v, s, w, d = r
            events.append(("bet", seq, user, et, v, s, w, d))
            bet_rows.append((seq, user, et, v, s, w, d, "2024-02-10 10:00:00"))
        else:
            user, dd = r
            ft = None if dd is None else _dt.datetime(2024, 2, dd)
            events.append(("wd", seq, user, ft))
            wd_rows.append((seq, user, None if ft is None else ft.isoformat(" ")))
    life, since, alerts, running = model(events, threshold)
    bets = bets_df(spark, bet_rows or [(0, None, None, None, None, None, None, None)])
    wds = withdrawals_df(spark, wd_rows or [(0, None, None)])

    assert_same_rows(spark_rows(ledger.lifetime_totals(bets)), [(u, *t) for u, t in life.items()])
    members = bets.select("seq", "username").unionByName(wds.select("seq", "username"))
    narrow = plan_chunking(members.where("username is not null"), "seq", target_rows=2)
    for chunking in (None, narrow):
        assert_same_rows(spark_rows(W.since_withdrawal_totals(bets, wds, chunking=chunking)),
                         [(u, v, s, 0, last) for u, (v, s, last) in since.items()])
        assert_same_rows(spark_rows(W.running_since_withdrawal(bets, wds, chunking)),
                         [(seq, u, v, s, last) for seq, (u, v, s, last) in running.items()])
    history = T.threshold_history(config_df(spark, []), T.default_threshold(defaults_df(spark, [(0, threshold)])))
    for chunking in (None, narrow):
        assert_same_rows(spark_rows(A.scope_alerts(bets, history, "lifetime", chunking)), alerts)


def test_row_order_and_netting(spark):
    rows = [(i, "ann" if i % 3 else "bob", "BET_SETTLED", 10 + i, 7 * i, i - 5, None, "2024-02-10 10:00:00")
            for i in range(1, 30)]
    cancels = [(100 + i, u, "BET_CANCELED", v, s, w, None, st_) for i, u, _, v, s, w, _, st_ in rows]
    forward = bets_df(spark, rows + cancels)
    backward = bets_df(spark, list(reversed(rows + cancels))).repartition(7)
    totals = spark_rows(ledger.lifetime_totals(forward))
    assert_same_rows(spark_rows(ledger.lifetime_totals(backward)), totals)
    assert all(v == 0 and s == 0 and w == 0 for _, v, s, w in totals)
