"""Threshold versions and payout-ratio alerts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.config import SCOPE_DAILY, SCOPE_LIFETIME, SCOPE_MONTHLY, SCOPE_YESTERDAY
from wagerwatch.functions import deltas as D
from wagerwatch.functions.ratio import breaches
from wagerwatch.operators.prefix import plan_chunking
from wagerwatch.plans import alerts as A
from wagerwatch.plans import periods
from wagerwatch.plans.ledger import lifetime_totals
from wagerwatch.plans import thresholds as T
from wagerwatch.jobs.totals import KEPT_DELTAS_SQL
from wagerwatch.session import resolve_as_of
from wagerwatch.sources.tables import RiskTables


def _history(t: RiskTables) -> DataFrame:
    return T.threshold_history(t.risk_config(), T.default_threshold(t.risk_defaults()))


def latest_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold in force after all changes were received."""
    t = RiskTables(spark, tables_dir)
    return T.latest_threshold(t.risk_config(), T.default_threshold(t.risk_defaults()))


def threshold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity ranges of every threshold version, default first."""
    return _history(RiskTables(spark, tables_dir))


def threshold_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold in force at each kept bet event's record time."""
    t = RiskTables(spark, tables_dir)
    events = t.bet_events().where(D.is_kept()).select("seq", "record_ts")
    return T.with_threshold(events, _history(t)).select("seq", "reward_bet")


def alerts_lifetime(spark: SparkSession, tables_dir: str, detailed: bool = False) -> DataFrame:
    """Alerts over lifetime running totals."""
    t = RiskTables(spark, tables_dir)
    return A.scope_alerts(t.bet_events(), _history(t), SCOPE_LIFETIME, detailed=detailed)


def alerts_monthly(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None,
                   detailed: bool = False) -> DataFrame:
    """Alerts over the as-of month's running totals."""
    t = RiskTables(spark, tables_dir)
    scoped = t.bet_events().where(periods.month_filter(resolve_as_of(spark, as_of)))
    return A.scope_alerts(scoped, _history(t), SCOPE_MONTHLY, detailed=detailed)


def alerts_daily(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None,
                 detailed: bool = False) -> DataFrame:
    """Alerts over the as-of local day's running totals."""
    t = RiskTables(spark, tables_dir)
    scoped = t.bet_events().where(periods.day_filter(resolve_as_of(spark, as_of)))
    return A.scope_alerts(scoped, _history(t), SCOPE_DAILY, detailed=detailed)


def alerts_yesterday(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Alerts over the running totals of the local day before the as-of date."""
    t = RiskTables(spark, tables_dir)
    scoped = t.bet_events().where(periods.day_filter(resolve_as_of(spark, as_of), day_offset=-1))
    return A.scope_alerts(scoped, _history(t), SCOPE_YESTERDAY)


def risk_alerts(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None,
                detailed: bool = False) -> DataFrame:
    """Alerts of the lifetime, monthly and daily scopes in one table.

    The three scopes come out of one ordered scan and share one threshold history.
    """
    as_of = resolve_as_of(spark, as_of)
    t = RiskTables(spark, tables_dir)
    bets, history = t.bet_events(), T.MeasuredHistory(_history(t))
    chunking = plan_chunking(bets.select("seq", "username").where(F.col("username").isNotNull()), "seq")
    return A.all_scope_alerts(bets, history, periods.month_filter(as_of), periods.day_filter(as_of),
                              chunking, detailed)


def members_over_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose lifetime ratio is at or above the threshold now in force."""
    t = RiskTables(spark, tables_dir)
    current = (T.latest_threshold(t.risk_config(), T.default_threshold(t.risk_defaults()))
               .select("reward_bet").scalar())
    totals = lifetime_totals(t.bet_events())
    return (totals.where(breaches(F.col("settle"), F.col("valid_bet_amount"), current))
            .select("username", "valid_bet_amount", "settle", current.cast("int").alias("reward_bet")))


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.

LATEST_THRESHOLD_SQL = """
SELECT CAST(coalesce((SELECT reward_bet FROM risk_config ORDER BY seq DESC LIMIT 1),
                     (SELECT reward_bet FROM risk_defaults WHERE type = 0)) AS INTEGER) AS reward_bet,
       (SELECT max(seq) FROM risk_config) AS seq
"""

_HISTORY_SQL = """
, dflt AS (SELECT reward_bet FROM risk_defaults WHERE type = 0)
, inst AS (
  SELECT seq, record_ts, reward_bet FROM (
    SELECT *, row_number() OVER (PARTITION BY record_ts ORDER BY seq DESC) AS rn FROM risk_config)
  WHERE rn = 1
)
, history AS (
  SELECT CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
         (SELECT min(record_ts) FROM risk_config) AS valid_to, (SELECT reward_bet FROM dflt) AS reward_bet
  UNION ALL
  SELECT seq, record_ts, lead(record_ts) OVER (ORDER BY record_ts),
         coalesce(reward_bet, (SELECT reward_bet FROM dflt))
  FROM inst
)
"""

THRESHOLD_HISTORY_SQL = "WITH x AS (SELECT 1)" + _HISTORY_SQL + "SELECT * FROM history"

THRESHOLD_AS_OF_SQL = KEPT_DELTAS_SQL + _HISTORY_SQL + """
SELECT k.seq, h.reward_bet FROM kept k JOIN history h
  ON (h.valid_from IS NULL OR k.record_ts >= h.valid_from) AND (h.valid_to IS NULL OR k.record_ts < h.valid_to)
"""

_RATIO = """sign(settle) * sign(valid_bet_amount)
   * ((2 * abs(CAST(settle * 10000 AS HUGEINT)) * 100000 + abs(CAST(valid_bet_amount * 10000 AS HUGEINT)))
      // (2 * abs(CAST(valid_bet_amount * 10000 AS HUGEINT))))"""


def _scope_alerts_sql(scope: str, where: str) -> str:
    return KEPT_DELTAS_SQL + _HISTORY_SQL + f"""
, run AS (
  SELECT seq, username, record_ts,
    CAST(sum(d_stake) OVER w AS DECIMAL(28,4)) AS valid_bet_amount,
    CAST(sum(d_payout) OVER w AS DECIMAL(28,4)) AS settle
  FROM kept WHERE {where}
  WINDOW w AS (PARTITION BY username ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT '{scope}' AS scope, r.username, r.seq, r.valid_bet_amount, r.settle, h.reward_bet
FROM run r JOIN history h
  ON (h.valid_from IS NULL OR r.record_ts >= h.valid_from) AND (h.valid_to IS NULL OR r.record_ts < h.valid_to)
WHERE r.valid_bet_amount <> 0
  AND {_RATIO.replace('settle', 'r.settle').replace('valid_bet_amount', 'r.valid_bet_amount')}
      >= CAST(h.reward_bet AS HUGEINT) * 100000
"""


ALERTS_LIFETIME_SQL = _scope_alerts_sql("lifetime", "TRUE")
ALERTS_MONTHLY_SQL = _scope_alerts_sql(
    "monthly", "settle_time > TIMESTAMP '2026-08-01 00:00:00' AND settle_time < TIMESTAMP '2026-09-01 00:00:00'")
ALERTS_DAILY_SQL = _scope_alerts_sql(
    "daily", "settle_time > TIMESTAMP '2026-08-20 00:00:00' AND settle_time < TIMESTAMP '2026-08-21 00:00:00'")
ALERTS_YESTERDAY_SQL = _scope_alerts_sql(
    "yesterday", "settle_time > TIMESTAMP '2026-08-19 00:00:00' AND settle_time < TIMESTAMP '2026-08-20 00:00:00'")
RISK_ALERTS_SQL = (f"SELECT * FROM ({ALERTS_LIFETIME_SQL}) UNION ALL SELECT * FROM ({ALERTS_MONTHLY_SQL}) "
                   f"UNION ALL SELECT * FROM ({ALERTS_DAILY_SQL})")

MEMBERS_OVER_THRESHOLD_SQL = KEPT_DELTAS_SQL + """
, t AS (
  SELECT coalesce((SELECT reward_bet FROM risk_config ORDER BY seq DESC LIMIT 1),
                  (SELECT reward_bet FROM risk_defaults WHERE type = 0)) AS reward_bet
)
, tot AS (
  SELECT username, CAST(sum(d_stake) AS DECIMAL(28,4)) AS valid_bet_amount,
         CAST(sum(d_payout) AS DECIMAL(28,4)) AS settle
  FROM kept GROUP BY username
)
SELECT username, valid_bet_amount, settle, CAST(t.reward_bet AS INTEGER) AS reward_bet
FROM tot, t
WHERE valid_bet_amount <> 0 AND """ + _RATIO + """ >= CAST(t.reward_bet AS HUGEINT) * 100000
"""

RUNNING_IN_PERIODS_SQL = KEPT_DELTAS_SQL + """
, scoped AS (
  SELECT 'lifetime' AS scope, CAST(NULL AS DATE) AS period_start, * FROM kept
  UNION ALL
  SELECT 'monthly', CAST(date_trunc('month', settle_time) AS DATE), * FROM kept
  WHERE settle_time <> date_trunc('month', settle_time)
  UNION ALL
  SELECT 'daily', CAST(settle_time AS DATE), * FROM kept WHERE settle_time <> date_trunc('day', settle_time)
)
, run AS (
  SELECT scope, period_start, username, seq, record_ts,
    CAST(sum(d_stake) OVER w AS DECIMAL(28,4)) AS valid_bet_amount,
    CAST(sum(d_payout) OVER w AS DECIMAL(28,4)) AS settle
  FROM scoped WINDOW w AS (PARTITION BY scope, period_start, username ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
"""

ALERT_HISTORY_SQL = RUNNING_IN_PERIODS_SQL + _HISTORY_SQL + f"""
SELECT scope, period_start, username, r.seq, valid_bet_amount, settle, h.reward_bet
FROM run r JOIN history h
  ON (h.valid_from IS NULL OR r.record_ts >= h.valid_from) AND (h.valid_to IS NULL OR r.record_ts < h.valid_to)
WHERE valid_bet_amount <> 0 AND {_RATIO} >= CAST(h.reward_bet AS HUGEINT) * 100000
"""
