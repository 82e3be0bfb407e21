"""Reviews after the fact: alert episodes and corrections, threshold changes, misspelt withdrawals, game payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwatch.jobs.alerts import _HISTORY_SQL, _RATIO, RUNNING_IN_PERIODS_SQL
from wagerwatch.jobs.reports import ORPHAN_WITHDRAWALS_SQL
from wagerwatch.jobs.totals import KEPT_DELTAS_SQL
from wagerwatch.jobs.withdrawals import SINCE_WITHDRAWAL_TOTALS_SQL
from wagerwatch.plans import reviews
from wagerwatch.plans import thresholds as T
from wagerwatch.session import new_run_dir
from wagerwatch.sources import store
from wagerwatch.sources.tables import RiskTables


def _history(t: RiskTables) -> DataFrame:
    return T.threshold_history(t.risk_config(), T.default_threshold(t.risk_defaults()))


def alert_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch that a member spends at or above the threshold, reported once."""
    t = RiskTables(spark, tables_dir)
    return reviews.alert_episodes(t.bet_events(), _history(t))


def alert_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that fired, or failed to fire, only because a settlement was counted more than once."""
    t = RiskTables(spark, tables_dir)
    return reviews.alert_corrections(t.bet_events(), _history(t))


def threshold_change_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whom each threshold change newly puts at or above the threshold."""
    t = RiskTables(spark, tables_dir)
    return reviews.members_newly_over(t.bet_events(), _history(t))


def withdrawal_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Since-withdrawal totals of members whose withdrawals were booked under a misspelt name."""
    out = out_dir or new_run_dir(spark, "withdrawal_repair_job")
    t = RiskTables(spark, tables_dir)
    misspelt = store.write_new_version(reviews.misspelt_members(t.bet_events(), t.withdrawals()), f"{out}/misspelt_members")
    return reviews.repaired_since_withdrawal(t.bet_events(), t.withdrawals(), misspelt)


def game_payout_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payout report per game, per platform and overall."""
    return reviews.game_payouts(RiskTables(spark, tables_dir).bet_events())


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.

_QUOTIENT = f"TRY({_RATIO})"  # null without a stake
_IN_FORCE = "(h.valid_from IS NULL OR r.record_ts >= h.valid_from) AND (h.valid_to IS NULL OR r.record_ts < h.valid_to)"

ALERT_EPISODES_SQL = RUNNING_IN_PERIODS_SQL + _HISTORY_SQL + f"""
, tested AS (
  SELECT r.*, {_QUOTIENT} AS ratio,
    coalesce(valid_bet_amount <> 0 AND {_QUOTIENT} >= CAST(h.reward_bet AS HUGEINT) * 100000, FALSE) AS fired
  FROM run r JOIN history h ON {_IN_FORCE}
)
, following AS (
  SELECT *, min(seq) FILTER (NOT fired) OVER (PARTITION BY scope, period_start, username ORDER BY seq
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cleared_seq
  FROM tested
)
SELECT scope, period_start, username, min(seq), max(seq), cleared_seq, count(*),
  CAST(CAST(max(ratio) AS DECIMAL(32,0)) * 0.00001 AS DECIMAL(38,5)) AS peak_ratio
FROM following WHERE fired GROUP BY scope, period_start, username, cleared_seq
"""

_TWICE_RUNNING_SQL = RUNNING_IN_PERIODS_SQL + _HISTORY_SQL + """
, repeats AS (
  SELECT k.seq FROM kept k JOIN bet_events b ON b.seq = k.seq
  WHERE k.event_type = 'BET_SETTLED' AND EXISTS (
    SELECT 1 FROM kept e JOIN bet_events eb ON eb.seq = e.seq
    WHERE e.username = k.username AND eb.bet_no = b.bet_no AND e.seq < k.seq AND e.event_type = 'BET_SETTLED'
      AND NOT EXISTS (
        SELECT 1 FROM kept c JOIN bet_events cb ON cb.seq = c.seq
        WHERE c.username = k.username AND cb.bet_no = b.bet_no AND c.event_type = 'BET_CANCELED'
          AND c.seq > e.seq AND c.seq < k.seq))
)
, twice AS (
  SELECT r.*, h.reward_bet,
    r.valid_bet_amount - coalesce(sum(d_stake) FILTER (p.seq IS NOT NULL) OVER w, 0) AS corrected_valid_bet_amount,
    r.settle - coalesce(sum(d_payout) FILTER (p.seq IS NOT NULL) OVER w, 0) AS corrected_settle
  FROM run r JOIN kept k ON k.seq = r.seq LEFT JOIN repeats p ON p.seq = r.seq
"""

ALERT_CORRECTION_SQL = _TWICE_RUNNING_SQL + f"""
  JOIN history h ON {_IN_FORCE}
  WINDOW w AS (PARTITION BY r.scope, r.period_start, r.username ORDER BY r.seq ROWS UNBOUNDED PRECEDING)
)
, both_tests AS (
  SELECT *,
    coalesce(valid_bet_amount <> 0 AND {_QUOTIENT} >= CAST(reward_bet AS HUGEINT) * 100000, FALSE) AS fired,
    coalesce(corrected_valid_bet_amount <> 0
      AND {_QUOTIENT.replace("settle", "corrected_settle").replace("valid_bet_amount", "corrected_valid_bet_amount")}
        >= CAST(reward_bet AS HUGEINT) * 100000, FALSE) AS corrected_fired
  FROM twice
)
SELECT scope, period_start, username, seq, fired, valid_bet_amount, settle,
  corrected_valid_bet_amount, corrected_settle, reward_bet
FROM both_tests WHERE fired <> corrected_fired
"""

THRESHOLD_CHANGE_REVIEW_SQL = KEPT_DELTAS_SQL + _HISTORY_SQL + f"""
, changes AS (
  SELECT c.seq, c.valid_from, o.reward_bet AS old_reward_bet, c.reward_bet
  FROM history c JOIN history o ON o.valid_to = c.valid_from WHERE c.seq IS NOT NULL
)
, at_change AS (
  SELECT c.seq, k.username, sum(d_stake) AS valid_bet_amount, sum(d_payout) AS settle, old_reward_bet, reward_bet
  FROM changes c JOIN kept k ON k.record_ts < c.valid_from GROUP BY ALL
)
SELECT * FROM at_change
WHERE valid_bet_amount <> 0 AND {_QUOTIENT} >= CAST(reward_bet AS HUGEINT) * 100000
  AND {_QUOTIENT} < CAST(old_reward_bet AS HUGEINT) * 100000
"""

#: Characters with the Unicode property White_Space, by code point.
_WHITE_SPACE_SQL = """(SELECT string_agg(chr(CAST(c AS INTEGER)), '') FROM (
  SELECT unnest(range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS c))"""

WITHDRAWAL_REPAIR_SQL = f"""
WITH bettors AS (
  SELECT DISTINCT username, upper(trim(username, {_WHITE_SPACE_SQL})) AS alike FROM bet_events WHERE username IS NOT NULL
)
, misspelt AS (
  SELECT o.seq, min(b.username) AS member FROM ({ORPHAN_WITHDRAWALS_SQL}) o
  JOIN bettors b ON b.alike = upper(trim(o.username, {_WHITE_SPACE_SQL}))
  GROUP BY o.seq HAVING count(*) = 1
)
, repaired AS (
  SELECT w.* REPLACE (coalesce(m.member, w.username) AS username) FROM withdrawals w LEFT JOIN misspelt m ON m.seq = w.seq
)
SELECT m.member, count(*), any_value(b.valid_bet_amount), any_value(b.settle), any_value(b.last_withdraw),
  any_value(a.valid_bet_amount), any_value(a.settle), any_value(a.last_withdraw)
FROM misspelt m LEFT JOIN ({SINCE_WITHDRAWAL_TOTALS_SQL}) b ON b.username = m.member
JOIN ({SINCE_WITHDRAWAL_TOTALS_SQL.replace("withdrawals", "repaired")}) a ON a.username = m.member
GROUP BY m.member
"""

GAME_PAYOUT_REPORT_SQL = KEPT_DELTAS_SQL + f"""
, monthly AS (
  SELECT CAST(date_trunc('month', k.settle_time) AS DATE) AS period_start, platform_code, game_code, k.*
  FROM kept k JOIN bet_events b ON b.seq = k.seq WHERE k.settle_time <> date_trunc('month', k.settle_time)
)
, grouped AS (
  SELECT period_start, CASE grouping(platform_code, game_code) WHEN 0 THEN 'game' WHEN 1 THEN 'platform' ELSE 'all' END AS level,
    platform_code, game_code, count(DISTINCT username) AS members,
    sum(d_stake) AS valid_bet_amount, sum(d_payout) AS settle, sum(d_win_loss) AS win_loss
  FROM monthly
  GROUP BY GROUPING SETS ((period_start, platform_code, game_code), (period_start, platform_code), (period_start))
)
SELECT *, CASE WHEN valid_bet_amount <> 0 THEN CAST(CAST({_QUOTIENT} AS DECIMAL(32,0)) * 0.00001 AS DECIMAL(38,5)) END FROM grouped
"""
