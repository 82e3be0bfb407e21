"""Withdrawal markers, resets and since-withdrawal totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwatch.jobs.totals import KEPT_DELTAS_SQL
from wagerwatch.plans import withdrawals as W
from wagerwatch.sources.tables import RiskTables


def withdrawal_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each completed withdrawal as a reset marker keyed by its member."""
    return W.withdrawal_markers(RiskTables(spark, tables_dir).withdrawals())


def member_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept bets and withdrawal markers interleaved by arrival order."""
    t = RiskTables(spark, tables_dir)
    return W.member_timeline(t.bet_events(), t.withdrawals())


def bet_withdrawal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets and withdrawals of one member sharing a millisecond record time."""
    t = RiskTables(spark, tables_dir)
    return W.bet_withdrawal_pairs(t.bet_events(), t.withdrawals())


def effective_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each withdrawal resets its member's since-withdrawal totals."""
    return W.effective_resets(RiskTables(spark, tables_dir).withdrawals())


def last_withdraw_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest completed-withdrawal time per member."""
    return W.last_withdraw_per_member(RiskTables(spark, tables_dir).withdrawals())


def since_withdrawal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stake and payout since each member's last completed withdrawal."""
    t = RiskTables(spark, tables_dir)
    return W.since_withdrawal_totals(t.bet_events(), t.withdrawals())


def since_withdrawal_drop_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since-withdrawal totals losing bets tied with an earlier-arriving withdrawal."""
    t = RiskTables(spark, tables_dir)
    return W.since_withdrawal_totals(t.bet_events(), t.withdrawals(), drop_ties=True)


def running_since_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since-withdrawal state after every bet and withdrawal."""
    t = RiskTables(spark, tables_dir)
    return W.running_since_withdrawal(t.bet_events(), t.withdrawals())


def totals_per_withdrawal_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stake and payout between consecutive resetting withdrawals."""
    t = RiskTables(spark, tables_dir)
    return W.totals_per_withdrawal_cycle(t.bet_events(), t.withdrawals())


def turnover_before_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stake and payout of the cycle each resetting withdrawal closes, with its amount."""
    t = RiskTables(spark, tables_dir)
    return W.turnover_before_withdrawal(t.bet_events(), t.withdrawals())


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.

WITHDRAWAL_MARKERS_SQL = """
SELECT seq, username, record_ts, finished_time AS last_withdraw
FROM withdrawals WHERE username IS NOT NULL
"""

MEMBER_TIMELINE_SQL = KEPT_DELTAS_SQL + """
SELECT seq, username, 'bet' AS kind, event_type, CAST(NULL AS TIMESTAMP) AS last_withdraw FROM kept
UNION ALL
SELECT seq, username, 'withdrawal', NULL, finished_time FROM withdrawals WHERE username IS NOT NULL
"""

BET_WITHDRAWAL_PAIRS_SQL = """
SELECT b.seq AS bet_seq, w.seq AS withdrawal_seq, b.username, b.record_ts
FROM bet_events b JOIN withdrawals w ON b.username = w.username AND b.record_ts = w.record_ts
"""

EFFECTIVE_RESETS_SQL = """
SELECT seq, username, finished_time,
  finished_time IS NOT NULL AND (prev IS NULL OR finished_time > prev) AS is_reset
FROM (
  SELECT seq, username, finished_time,
    max(finished_time) OVER (PARTITION BY username ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM withdrawals WHERE username IS NOT NULL
)
"""

LAST_WITHDRAW_PER_MEMBER_SQL = """
SELECT username, max(finished_time) AS last_withdraw
FROM withdrawals WHERE username IS NOT NULL GROUP BY username
"""

_LAST_RESET_SQL = """
, top AS (
  SELECT username, max(finished_time) AS f FROM withdrawals
  WHERE username IS NOT NULL AND finished_time IS NOT NULL GROUP BY username
)
, r AS (
  SELECT w.username, min(w.seq) AS reset_seq, top.f AS last_withdraw
  FROM withdrawals w JOIN top ON w.username = top.username AND w.finished_time = top.f
  GROUP BY w.username, top.f
)
, members AS (
  SELECT username FROM kept UNION SELECT username FROM withdrawals WHERE username IS NOT NULL
)
"""

SINCE_WITHDRAWAL_TOTALS_SQL = KEPT_DELTAS_SQL + _LAST_RESET_SQL + """
SELECT m.username,
  CAST(coalesce(sum(k.d_stake), 0) AS DECIMAL(28,4)) AS valid_bet_amount,
  CAST(coalesce(sum(k.d_payout), 0) AS DECIMAL(28,4)) AS settle,
  CAST(0 AS DECIMAL(28,4)) AS win_loss,
  r.last_withdraw
FROM members m
LEFT JOIN r ON r.username = m.username
LEFT JOIN kept k ON k.username = m.username AND (r.reset_seq IS NULL OR k.seq > r.reset_seq)
GROUP BY m.username, r.last_withdraw
"""

SINCE_WITHDRAWAL_DROP_TIES_SQL = KEPT_DELTAS_SQL + _LAST_RESET_SQL + """
, survivors AS (
  SELECT * FROM kept k WHERE NOT EXISTS (
    SELECT 1 FROM withdrawals w
    WHERE w.username = k.username AND w.record_ts = k.record_ts AND w.seq < k.seq)
)
SELECT m.username,
  CAST(coalesce(sum(k.d_stake), 0) AS DECIMAL(28,4)) AS valid_bet_amount,
  CAST(coalesce(sum(k.d_payout), 0) AS DECIMAL(28,4)) AS settle,
  CAST(0 AS DECIMAL(28,4)) AS win_loss,
  r.last_withdraw
FROM members m
LEFT JOIN r ON r.username = m.username
LEFT JOIN survivors k ON k.username = m.username AND (r.reset_seq IS NULL OR k.seq > r.reset_seq)
GROUP BY m.username, r.last_withdraw
"""

_EPOCHS_SQL = """
, tl AS (
  SELECT seq, username, 'bet' AS kind, d_stake, d_payout, CAST(NULL AS TIMESTAMP) AS ft,
         CAST(NULL AS DECIMAL(18,4)) AS amount FROM kept
  UNION ALL
  SELECT seq, username, 'withdrawal', 0, 0, finished_time, amount FROM withdrawals WHERE username IS NOT NULL
)
, f AS (
  SELECT *,
    max(ft) OVER (PARTITION BY username ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    max(ft) OVER (PARTITION BY username ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cur
  FROM tl
)
, g AS (
  SELECT *, CASE WHEN kind = 'withdrawal' AND ft IS NOT NULL AND (prev IS NULL OR ft > prev)
                 THEN 1 ELSE 0 END AS is_reset
  FROM f
)
, h AS (
  SELECT *, sum(is_reset) OVER (PARTITION BY username ORDER BY seq ROWS UNBOUNDED PRECEDING) AS epoch FROM g
)
"""

RUNNING_SINCE_WITHDRAWAL_SQL = KEPT_DELTAS_SQL + _EPOCHS_SQL + """
SELECT seq, username,
  CAST(sum(d_stake) OVER (PARTITION BY username, epoch ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,4))
    AS valid_bet_amount,
  CAST(sum(d_payout) OVER (PARTITION BY username, epoch ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,4))
    AS settle,
  cur AS last_withdraw
FROM h
"""

TOTALS_PER_WITHDRAWAL_CYCLE_SQL = KEPT_DELTAS_SQL + _EPOCHS_SQL + """
SELECT username, CAST(epoch AS INTEGER) AS cycle,
  max(CASE WHEN is_reset = 1 THEN ft END) AS started_at,
  CAST(coalesce(sum(CASE WHEN kind = 'bet' THEN d_stake END), 0) AS DECIMAL(28,4)) AS valid_bet_amount,
  CAST(coalesce(sum(CASE WHEN kind = 'bet' THEN d_payout END), 0) AS DECIMAL(28,4)) AS settle,
  count(CASE WHEN kind = 'bet' THEN 1 END) AS bets
FROM h
GROUP BY username, epoch
HAVING count(CASE WHEN kind = 'bet' THEN 1 END) > 0 OR max(CASE WHEN is_reset = 1 THEN ft END) IS NOT NULL
"""

TURNOVER_BEFORE_WITHDRAWAL_SQL = KEPT_DELTAS_SQL + _EPOCHS_SQL + """
, cycles AS (
  SELECT username, epoch,
    CAST(coalesce(sum(CASE WHEN kind = 'bet' THEN d_stake END), 0) AS DECIMAL(28,4)) AS valid_bet_amount,
    CAST(coalesce(sum(CASE WHEN kind = 'bet' THEN d_payout END), 0) AS DECIMAL(28,4)) AS settle,
    count(CASE WHEN kind = 'bet' THEN 1 END) AS bets
  FROM h GROUP BY username, epoch
)
SELECT r.seq, r.username, r.ft AS finished_time, r.amount, CAST(r.epoch - 1 AS INTEGER) AS closed_cycle,
  coalesce(c.valid_bet_amount, 0) AS valid_bet_amount, coalesce(c.settle, 0) AS settle, coalesce(c.bets, 0) AS bets
FROM h r LEFT JOIN cycles c ON c.username = r.username AND c.epoch = r.epoch - 1
WHERE r.is_reset = 1
"""
