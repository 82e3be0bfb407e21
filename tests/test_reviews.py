"""Reviews after the fact, on small tables whose members and amounts are made up."""

import datetime as dt
import os
from decimal import Decimal

from tests.builders import bets_df, config_df, defaults_df, withdrawals_df
from wagerwatch.config import CHUNK_ROWS_CONF
from wagerwatch.plans import alerts, reviews, stored_totals
from wagerwatch.plans import thresholds as T

DAY = "2024-01-01 10:00:00"


def _history(spark, changes=()):
    return T.threshold_history(config_df(spark, list(changes)), T.default_threshold(defaults_df(spark)))


def _settled(seq, user, stake, payout, ms=None):
    return seq, user, "BET_SETTLED", stake, payout, 0, None, DAY, seq if ms is None else ms


def _lifetime(rows):
    return sorted((r for r in rows if r.scope == "lifetime"), key=lambda r: r.first_seq)


def test_an_event_without_alert_ends_an_episode(spark):
    bets = bets_df(spark, [_settled(1, "a", 10, 40), _settled(2, "b", 10, 0), _settled(3, "a", 10, 50),
                           _settled(4, "a", 100, 0), _settled(5, "a", 0, 900)])
    first, second = _lifetime(reviews.alert_episodes(bets, _history(spark)).collect())
    assert first[2:] == ("a", 1, 3, 4, 2, Decimal("4.50000"))
    assert second[2:] == ("a", 5, 5, None, 1, Decimal("8.25000"))


def test_episodes_of_a_member_split_into_chunks(spark):
    rows = [_settled(i, "a", 10, 200 if i % 7 == 0 else 5) for i in range(1, 60)]
    whole = reviews.alert_episodes(bets_df(spark, rows), _history(spark)).collect()
    spark.conf.set(CHUNK_ROWS_CONF, "10")
    try:
        split = reviews.alert_episodes(bets_df(spark, rows), _history(spark)).collect()
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    assert sorted(map(str, whole)) == sorted(map(str, split)) and len(whole) > 2


def test_periods_of_a_busy_member_are_split(spark):
    deltas = reviews.D.kept_deltas(bets_df(spark, [_settled(i, "busy" if i % 8 else "b", 1, 1) for i in range(64)]), "settle_time")
    spark.conf.set(CHUNK_ROWS_CONF, "10")
    try:
        split = alerts.plan_period_chunking(deltas).with_chunk(alerts.in_every_scope(deltas), "seq")
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    sizes = split.groupBy(*alerts.SCAN_KEYS, "_chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 10 and sum(r["count"] for r in sizes) == 3 * 64
    assert {r.scope for r in sizes if r["_chunk"] > 0} == {"lifetime", "monthly", "daily"}


def test_only_alerts_and_what_ends_them_are_grouped_into_episodes(spark):
    found = reviews.alert_episodes(bets_df(spark, [_settled(1, "a", 1, 1)]), _history(spark))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter (fired" in plan[plan.index("Aggregate"):plan.index("Window")]


def test_game_payouts_count_members_once_per_level(spark):
    codes = [("P", "G"), ("P", "H"), ("P", None), (None, "G"), (None, None), ("P", "G")]
    bets = bets_df(spark, [_settled(i, "b" if i == 5 else "a", 10, 5) for i in range(6)])
    named = spark.createDataFrame([(i, *pair) for i, pair in enumerate(codes)], "seq long, platform_code string, game_code string")
    report = reviews.game_payouts(bets.drop("platform_code", "game_code").join(named, "seq"))
    found = {(r.level, r.platform_code, r.game_code): (r.members, int(r.valid_bet_amount)) for r in report.collect()}
    assert found == {("game", "P", "G"): (2, 20), ("game", "P", "H"): (1, 10), ("game", "P", None): (1, 10),
                     ("game", None, "G"): (1, 10), ("game", None, None): (1, 10), ("platform", "P", None): (2, 40),
                     ("platform", None, None): (1, 20), ("all", None, None): (2, 60)}
    # Rows are repeated for the levels only after they were summed by game.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Expand" in line and "username" in line for line in plan.splitlines())


def _tickets(spark, rows):
    """(seq, type, ticket, stake, payout) of one member."""
    bets = bets_df(spark, [(seq, "a", kind, stake, payout, 0, None, DAY) for seq, kind, _, stake, payout in rows])
    names = spark.createDataFrame([(row[0], row[2]) for row in rows], "seq long, bet_no string")
    return bets.drop("bet_no").join(names, "seq")


def test_settling_again_after_a_cancellation_is_no_repeat(spark):
    bets = _tickets(spark, [(1, "BET_SETTLED", "t", 1, 1), (2, "BET_SETTLED", "t", 1, 1), (3, "BET_CANCELED", "t", 1, 1),
                            (4, "BET_SETTLED", "t", 1, 1), (5, "BET_SETTLED", None, 1, 1), (6, "BET_SETTLED", None, 1, 1)])
    flagged = reviews.with_repeat_flag(reviews.D.kept_deltas(bets, "bet_no"))
    assert [r.seq for r in flagged.where("repeat").collect()] == [2]


def test_an_alert_only_because_of_a_repeat(spark):
    bets = _tickets(spark, [(1, "BET_SETTLED", "x", 100, 0), (2, "BET_SETTLED", "t", 10, 250), (3, "BET_SETTLED", "t", 10, 250)])
    found = [r for r in reviews.alert_corrections(bets, _history(spark)).collect() if r.scope == "lifetime"]
    assert [r[3:] for r in found] == [(3, True, Decimal(120), Decimal(500), Decimal(110), Decimal(250), 3)]


def test_members_that_a_lower_threshold_reaches(spark):
    # Thresholds: 3 at first, 5 from 10 s on, 2 from 20 s on and 1 from 30 s on.
    history = _history(spark, [(100, "2024-01-01T00:00:10", 1, 5), (101, "2024-01-01T00:00:20", 1, 2),
                               (102, "2024-01-01T00:00:30", 1, 1)])
    bets = bets_df(spark, [_settled(1, "high", 10, 40, 5_000), _settled(2, "later", 10, 40, 20_000),
                           _settled(3, "low", 10, 15, 1_000), _settled(4, "none", 10, 5, 1_000),
                           _settled(5, "high", 90, 60, 25_000), _settled(6, "higher", 1, 9, 1_000)])
    found = reviews.members_newly_over(bets, history).collect()
    assert sorted((r.seq, r.username, int(r.valid_bet_amount), r.old_reward_bet, r.reward_bet) for r in found) == [
        (101, "high", 10, 5, 2), (102, "high", 100, 2, 1), (102, "low", 10, 2, 1)]


def test_misspelt_names_need_one_member_they_can_mean(spark):
    bets = bets_df(spark, [_settled(1, "Straße", 1, 1), _settled(2, "Bo", 1, 1), _settled(3, "bo", 1, 1),
                           _settled(9, "Straße", 7, 1)])
    paid = "2024-01-01 12:00:00"
    withdrawals = withdrawals_df(spark, [(4, "　STRASSE\n", paid), (5, "BO", paid), (6, "zoe", paid), (7, None, paid)])
    names = reviews.misspelt_members(bets, withdrawals)
    assert [tuple(r) for r in names.collect()] == [("　STRASSE\n", "Straße")]
    repaired, = reviews.repaired_since_withdrawal(bets, withdrawals, names).collect()
    assert tuple(repaired) == ("Straße", 1, Decimal(8), Decimal(2), None, Decimal(7), Decimal(1),
                               dt.datetime(2024, 1, 1, 12))


def test_reviews_of_empty_tables(spark):
    bets, withdrawals, history = bets_df(spark, []), withdrawals_df(spark, []), _history(spark)
    for found in (reviews.alert_episodes(bets, history), reviews.alert_corrections(bets, history),
                  reviews.members_newly_over(bets, history), reviews.game_payouts(bets),
                  reviews.repaired_since_withdrawal(bets, withdrawals, reviews.misspelt_members(bets, withdrawals))):
        assert found.collect() == []


def test_a_member_lookup_opens_only_its_own_parts(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert stored_totals.member_totals(spark, out, "m7").collect() == []
    bets = bets_df(spark, [_settled(i, f"m{i % 50}", 2, 1) for i in range(200)])
    stored_totals.load_events(bets, withdrawals_df(spark, []), out, 0)
    found = stored_totals.member_totals(spark, out, "m7")
    assert sorted((r.scope, int(r.valid_bet_amount)) for r in found.collect()) == [
        ("daily", 8), ("lifetime", 8), ("monthly", 8), ("since_withdrawal", 8)]
    stored = sum(name.endswith(".parquet") and "/parts/" in folder for folder, _, files in os.walk(out) for name in files)
    assert len(found.inputFiles()) * 4 <= stored
    assert stored_totals.member_totals(spark, out, "M7").collect() == []
