"""Risk reports over the totals, resets and alerts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.jobs import alerts as alert_jobs
from wagerwatch.jobs.alerts import (_HISTORY_SQL, _RATIO, ALERTS_LIFETIME_SQL, RISK_ALERTS_SQL,
                                    RUNNING_IN_PERIODS_SQL)
from wagerwatch.jobs.totals import (DAILY_TOTALS_SQL, KEPT_DELTAS_SQL, LIFETIME_TOTALS_SQL, MONTHLY_TOTALS_SQL,
                                    TOTALS_BY_MONTH_SQL)
from wagerwatch.jobs.withdrawals import SINCE_WITHDRAWAL_TOTALS_SQL
from wagerwatch.config import SCOPE_LIFETIME
from wagerwatch.operators.prefix import plan_chunking
from wagerwatch.plans import alerts as A
from wagerwatch.plans import periods, reports
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W
from wagerwatch.session import resolve_as_of
from wagerwatch.sources.tables import RiskTables


def member_risk_profile(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Lifetime, month, day and since-withdrawal figures and lifetime alert count per member."""
    t = RiskTables(spark, tables_dir)
    bets = t.bet_events()
    chunking = plan_chunking(bets.select("seq", "username").where(F.col("username").isNotNull()), "seq")
    scopes = reports.scope_totals_one_pass(bets, resolve_as_of(spark, as_of))
    since = W.since_withdrawal_totals(bets, t.withdrawals(), chunking=chunking)
    history = T.MeasuredHistory(T.threshold_history(t.risk_config(), T.default_threshold(t.risk_defaults())))
    alerts = A.scope_alerts(bets, history, SCOPE_LIFETIME, chunking)
    return reports.member_risk_profile(scopes, since, alerts)


def first_breach_per_member(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """First alert and alert count of each member in each scope."""
    return reports.first_breach_per_member(alert_jobs.risk_alerts(spark, tables_dir, as_of))


def alert_counts_by_day(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Alerts and alerting members per scope and local day."""
    return reports.alert_counts_by_day(alert_jobs.risk_alerts(spark, tables_dir, as_of, detailed=True))


def threshold_version_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime alerts raised under each threshold version."""
    return reports.threshold_version_alerts(alert_jobs.alerts_lifetime(spark, tables_dir, detailed=True))


def platform_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide totals and playing members per local month."""
    return reports.platform_totals_by_month(periods.totals_by_month(RiskTables(spark, tables_dir).bet_events()))


def top_winners_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten members with the highest win/loss in each local month."""
    return reports.top_winners_by_month(periods.totals_by_month(RiskTables(spark, tables_dir).bet_events()))


def negative_since_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose since-withdrawal stake or payout is negative."""
    t = RiskTables(spark, tables_dir)
    return reports.negative_since_withdrawal(W.since_withdrawal_totals(t.bet_events(), t.withdrawals()))


def repeated_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bet tickets settled more than once."""
    return reports.repeated_settlements(RiskTables(spark, tables_dir).bet_events())


def orphan_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals naming no member of the bet events."""
    t = RiskTables(spark, tables_dir)
    return reports.orphan_withdrawals(t.bet_events(), t.withdrawals())


def daily_active_members_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct members with settled activity per local day."""
    return reports.daily_active_members_approx(RiskTables(spark, tables_dir).bet_events())


def daily_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' daily totals that changed after the day had ended, to correct reports already sent."""
    return reports.daily_restatement(RiskTables(spark, tables_dir).bet_events())


def cancellation_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled bets that still weigh on their member's totals."""
    return reports.cancellation_audit(RiskTables(spark, tables_dir).bet_events())


def threshold_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and members that each threshold ever configured would have raised over the whole history."""
    t = RiskTables(spark, tables_dir)
    candidates = t.risk_config().select("reward_bet").unionByName(t.risk_defaults().select("reward_bet"))
    return A.backtest_thresholds(t.bet_events(), candidates)


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.  The
# approximate daily count has none: its test compares it with the exact count.

MEMBER_RISK_PROFILE_SQL = f"""
SELECT lt.username, lt.valid_bet_amount AS lifetime_stake, lt.settle AS lifetime_payout,
  lt.win_loss AS lifetime_win_loss, mt.valid_bet_amount AS month_stake, mt.settle AS month_payout,
  dt.valid_bet_amount AS day_stake, dt.settle AS day_payout, sw.valid_bet_amount AS since_stake,
  sw.settle AS since_payout, sw.last_withdraw, coalesce(al.n, 0) AS lifetime_alerts
FROM ({LIFETIME_TOTALS_SQL}) lt
LEFT JOIN ({MONTHLY_TOTALS_SQL}) mt ON mt.username = lt.username
LEFT JOIN ({DAILY_TOTALS_SQL}) dt ON dt.username = lt.username
LEFT JOIN ({SINCE_WITHDRAWAL_TOTALS_SQL}) sw ON sw.username = lt.username
LEFT JOIN (SELECT username, count(*) AS n FROM ({ALERTS_LIFETIME_SQL}) GROUP BY username) al
  ON al.username = lt.username
"""

FIRST_BREACH_PER_MEMBER_SQL = f"""
SELECT scope, username, min(seq) AS seq, count(*) AS alerts FROM ({RISK_ALERTS_SQL}) GROUP BY scope, username
"""

ALERT_COUNTS_BY_DAY_SQL = f"""
SELECT a.scope, CAST(timezone('UTC', b.record_ts) + INTERVAL 7 HOUR AS DATE) AS alert_date,
  count(*) AS alerts, count(DISTINCT a.username) AS members
FROM ({RISK_ALERTS_SQL}) a JOIN bet_events b ON a.seq = b.seq
GROUP BY 1, 2
"""

THRESHOLD_VERSION_ALERTS_SQL = "WITH x AS (SELECT 1)" + _HISTORY_SQL + f"""
SELECT h.seq, h.reward_bet, count(*) AS alerts, count(DISTINCT a.username) AS members
FROM ({ALERTS_LIFETIME_SQL}) a JOIN bet_events b ON a.seq = b.seq
JOIN history h ON (h.valid_from IS NULL OR b.record_ts >= h.valid_from)
              AND (h.valid_to IS NULL OR b.record_ts < h.valid_to)
GROUP BY h.seq, h.reward_bet
"""

PLATFORM_TOTALS_BY_MONTH_SQL = f"""
SELECT period_start, count(*) AS members,
  CAST(sum(valid_bet_amount) AS DECIMAL(28,4)) AS valid_bet_amount,
  CAST(sum(settle) AS DECIMAL(28,4)) AS settle, CAST(sum(win_loss) AS DECIMAL(28,4)) AS win_loss
FROM ({TOTALS_BY_MONTH_SQL}) GROUP BY period_start
"""

TOP_WINNERS_BY_MONTH_SQL = f"""
SELECT period_start, CAST(rnk AS INTEGER) AS rank, username, win_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY win_loss DESC, username ASC) AS rnk
  FROM ({TOTALS_BY_MONTH_SQL}))
WHERE rnk <= 10
"""

NEGATIVE_SINCE_WITHDRAWAL_SQL = f"""
SELECT username, valid_bet_amount, settle, last_withdraw FROM ({SINCE_WITHDRAWAL_TOTALS_SQL})
WHERE valid_bet_amount < 0 OR settle < 0
"""

REPEATED_SETTLEMENTS_SQL = """
SELECT bet_no, username, count(*) AS deliveries, min(seq) AS first_seq FROM bet_events
WHERE username IS NOT NULL AND event_type = 'BET_SETTLED'
  AND valid_bet_amount IS NOT NULL AND win_loss IS NOT NULL
GROUP BY bet_no, username HAVING count(*) >= 2
"""

ORPHAN_WITHDRAWALS_SQL = """
SELECT seq, username, finished_time FROM withdrawals w
WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bet_events b WHERE b.username = w.username)
"""

DAILY_ACTIVE_MEMBERS_EXACT_SQL = """
SELECT CAST(settle_time AS DATE) AS day, CAST(count(DISTINCT username) AS DOUBLE) AS members
FROM bet_events
WHERE username IS NOT NULL AND settle_time IS NOT NULL AND settle_time <> date_trunc('day', settle_time)
GROUP BY 1
"""

DAILY_RESTATEMENT_SQL = KEPT_DELTAS_SQL + """
, late AS (
  SELECT *, CAST(settle_time AS DATE) AS period_start,
    timezone('UTC', record_ts) + INTERVAL 7 HOUR >= CAST(settle_time AS DATE) + INTERVAL 1 DAY AS is_late
  FROM kept WHERE settle_time <> date_trunc('day', settle_time)
)
SELECT username, period_start, sum(d_stake), sum(d_payout), sum(d_win_loss),
  coalesce(sum(d_stake) FILTER (is_late), 0) AS a, coalesce(sum(d_payout) FILTER (is_late), 0) AS b,
  coalesce(sum(d_win_loss) FILTER (is_late), 0) AS c
FROM late GROUP BY username, period_start HAVING a <> 0 OR b <> 0 OR c <> 0
"""

CANCELLATION_AUDIT_SQL = KEPT_DELTAS_SQL + """
SELECT k.username, b.bet_no, count(*) FILTER (k.event_type = 'BET_SETTLED'),
  count(*) FILTER (k.event_type = 'BET_CANCELED') AS cancellations,
  sum(d_stake) AS stake, sum(d_payout) AS payout, sum(d_win_loss) AS win_loss
FROM kept k JOIN bet_events b ON b.seq = k.seq WHERE b.bet_no IS NOT NULL
GROUP BY k.username, b.bet_no
HAVING cancellations > 0 AND (sum(d_stake) <> 0 OR sum(d_payout) <> 0 OR sum(d_win_loss) <> 0)
"""

THRESHOLD_BACKTEST_SQL = RUNNING_IN_PERIODS_SQL + f"""
, candidates AS (
  SELECT DISTINCT reward_bet FROM (
    SELECT reward_bet FROM risk_config UNION ALL SELECT reward_bet FROM risk_defaults) WHERE reward_bet IS NOT NULL
)
, fired AS (
  SELECT c.reward_bet, r.scope, r.username FROM run r JOIN candidates c
    ON valid_bet_amount <> 0 AND {_RATIO} >= CAST(c.reward_bet AS HUGEINT) * 100000
)
SELECT c.reward_bet, s.scope, count(f.username), count(DISTINCT f.username)
FROM candidates c CROSS JOIN (VALUES ('lifetime'), ('monthly'), ('daily')) s(scope)
LEFT JOIN fired f ON f.reward_bet = c.reward_bet AND f.scope = s.scope GROUP BY ALL
"""
