"""Deltas, lifetime/period totals and running totals of bet events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from wagerwatch.functions import deltas as D
from wagerwatch.plans import ledger, periods
from wagerwatch.session import resolve_as_of
from wagerwatch.sources.tables import RiskTables


def bet_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept bet event with its signed change of stake, payout and win/loss."""
    return ledger.bet_deltas(RiskTables(spark, tables_dir).bet_events())


def invalid_bet_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bet events left out of the totals for a missing amount, for repair."""
    return ledger.invalid_bet_events(RiskTables(spark, tables_dir).bet_events())


def lifetime_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's lifetime stake, payout and win/loss."""
    return ledger.lifetime_totals(RiskTables(spark, tables_dir).bet_events())


def payout_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's lifetime payout-to-stake ratio next to stake and payout."""
    totals = ledger.lifetime_totals(RiskTables(spark, tables_dir).bet_events())
    return ledger.with_payout_ratio(totals).select("username", "valid_bet_amount", "settle", "payout_ratio")


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals and payout ratio after every kept bet event."""
    bets = RiskTables(spark, tables_dir).bet_events()
    return ledger.running_totals(D.kept_deltas(bets))


def month_scope_events(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Kept bet events settled inside the as-of month."""
    bets = RiskTables(spark, tables_dir).bet_events()
    return periods.scope_events(bets, periods.month_filter(resolve_as_of(spark, as_of)))


def day_scope_events(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Kept bet events settled inside the as-of local day."""
    bets = RiskTables(spark, tables_dir).bet_events()
    return periods.scope_events(bets, periods.day_filter(resolve_as_of(spark, as_of)))


def monthly_totals(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Each member's totals for the month of the as-of date."""
    return periods.monthly_totals(RiskTables(spark, tables_dir).bet_events(), resolve_as_of(spark, as_of))


def daily_totals(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Each member's totals for the as-of local day."""
    return periods.daily_totals(RiskTables(spark, tables_dir).bet_events(), resolve_as_of(spark, as_of))


def yesterday_totals(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Each member's totals for the day before the as-of date."""
    return periods.daily_totals(RiskTables(spark, tables_dir).bet_events(), resolve_as_of(spark, as_of),
                                day_offset=-1)


def daily_totals_include_start(spark: SparkSession, tables_dir: str,
                               as_of: _dt.date | str | None = None) -> DataFrame:
    """Daily totals counting events exactly at midnight in the day."""
    return periods.daily_totals(RiskTables(spark, tables_dir).bet_events(), resolve_as_of(spark, as_of),
                                include_start=True)


def totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's totals for every local calendar month in the data."""
    return periods.totals_by_month(RiskTables(spark, tables_dir).bet_events())


def totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's totals for every local day in the data."""
    return periods.totals_by_day(RiskTables(spark, tables_dir).bet_events())


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date and month/day bounds of each lookup instant."""
    return periods.period_bounds(RiskTables(spark, tables_dir).lookup_requests())


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.

KEPT_DELTAS_SQL = """
WITH kept AS (
  SELECT seq, username, event_type, record_ts, settle_time,
    CAST(CASE WHEN event_type IS NOT DISTINCT FROM 'BET_SETTLED' THEN valid_bet_amount
              WHEN event_type IS NOT DISTINCT FROM 'BET_CANCELED' THEN -valid_bet_amount
              ELSE 0 END AS DECIMAL(18,4)) AS d_stake,
    CAST(CASE WHEN event_type IS NOT DISTINCT FROM 'BET_SETTLED' THEN coalesce(settle, 0)
              WHEN event_type IS NOT DISTINCT FROM 'BET_UPDATE_SETTLE' THEN coalesce(settle_diff, 0)
              WHEN event_type IS NOT DISTINCT FROM 'BET_CANCELED' THEN -settle
              ELSE 0 END AS DECIMAL(18,4)) AS d_payout,
    CAST(CASE WHEN event_type IS NOT DISTINCT FROM 'BET_SETTLED' THEN win_loss
              WHEN event_type IS NOT DISTINCT FROM 'BET_CANCELED' THEN -win_loss
              ELSE 0 END AS DECIMAL(18,4)) AS d_win_loss
  FROM bet_events
  WHERE username IS NOT NULL
    AND NOT (event_type IS NOT DISTINCT FROM 'BET_SETTLED'
             AND (valid_bet_amount IS NULL OR win_loss IS NULL))
    AND NOT (event_type IS NOT DISTINCT FROM 'BET_CANCELED'
             AND (valid_bet_amount IS NULL OR settle IS NULL OR win_loss IS NULL))
)
"""

BET_DELTAS_SQL = KEPT_DELTAS_SQL + """
SELECT seq, username, event_type, d_stake, d_payout, d_win_loss FROM kept
"""

INVALID_BET_EVENTS_SQL = """
SELECT seq, username, event_type FROM bet_events
WHERE username IS NOT NULL
  AND ((event_type IS NOT DISTINCT FROM 'BET_SETTLED' AND (valid_bet_amount IS NULL OR win_loss IS NULL))
    OR (event_type IS NOT DISTINCT FROM 'BET_CANCELED'
        AND (valid_bet_amount IS NULL OR settle IS NULL OR win_loss IS NULL)))
"""

_SUMS = """CAST(sum(d_stake) AS DECIMAL(28,4)) AS valid_bet_amount,
       CAST(sum(d_payout) AS DECIMAL(28,4)) AS settle,
       CAST(sum(d_win_loss) AS DECIMAL(28,4)) AS win_loss"""

LIFETIME_TOTALS_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, {_SUMS} FROM kept GROUP BY username
"""

MONTHLY_TOTALS_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, {_SUMS} FROM kept
WHERE settle_time > TIMESTAMP '2026-08-01 00:00:00' AND settle_time < TIMESTAMP '2026-09-01 00:00:00'
GROUP BY username
"""

DAILY_TOTALS_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, {_SUMS} FROM kept
WHERE settle_time > TIMESTAMP '2026-08-20 00:00:00' AND settle_time < TIMESTAMP '2026-08-21 00:00:00'
GROUP BY username
"""

YESTERDAY_TOTALS_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, {_SUMS} FROM kept
WHERE settle_time > TIMESTAMP '2026-08-19 00:00:00' AND settle_time < TIMESTAMP '2026-08-20 00:00:00'
GROUP BY username
"""

DAILY_TOTALS_INCLUDE_START_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, {_SUMS} FROM kept
WHERE settle_time >= TIMESTAMP '2026-08-20 00:00:00' AND settle_time < TIMESTAMP '2026-08-21 00:00:00'
GROUP BY username
"""

MONTH_SCOPE_EVENTS_SQL = KEPT_DELTAS_SQL + """
SELECT seq, username, settle_time FROM kept
WHERE settle_time > TIMESTAMP '2026-08-01 00:00:00' AND settle_time < TIMESTAMP '2026-09-01 00:00:00'
"""

DAY_SCOPE_EVENTS_SQL = KEPT_DELTAS_SQL + """
SELECT seq, username, settle_time FROM kept
WHERE settle_time > TIMESTAMP '2026-08-20 00:00:00' AND settle_time < TIMESTAMP '2026-08-21 00:00:00'
"""

TOTALS_BY_MONTH_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, CAST(date_trunc('month', settle_time) AS DATE) AS period_start, {_SUMS}
FROM kept
WHERE settle_time IS NOT NULL AND settle_time <> date_trunc('month', settle_time)
GROUP BY 1, 2
"""

TOTALS_BY_DAY_SQL = KEPT_DELTAS_SQL + f"""
SELECT username, CAST(settle_time AS DATE) AS period_start, {_SUMS}
FROM kept
WHERE settle_time IS NOT NULL AND settle_time <> date_trunc('day', settle_time)
GROUP BY 1, 2
"""

RUNNING_TOTALS_SQL = KEPT_DELTAS_SQL + """
, run AS (
  SELECT seq, username,
    CAST(sum(d_stake) OVER w AS DECIMAL(28,4)) AS valid_bet_amount,
    CAST(sum(d_payout) OVER w AS DECIMAL(28,4)) AS settle,
    CAST(sum(d_win_loss) OVER w AS DECIMAL(28,4)) AS win_loss
  FROM kept
  WINDOW w AS (PARTITION BY username ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, username, valid_bet_amount, settle, win_loss,
  CASE WHEN valid_bet_amount <> 0 THEN
    CAST(sign(settle) * sign(valid_bet_amount)
         * floor((2 * abs(CAST(settle * 10000 AS HUGEINT)) * 100000 + abs(CAST(valid_bet_amount * 10000 AS HUGEINT)))
                 // (2 * abs(CAST(valid_bet_amount * 10000 AS HUGEINT)))) / 100000 AS DECIMAL(38,5))
  END AS payout_ratio
FROM run
"""

PAYOUT_RATIO_SQL = KEPT_DELTAS_SQL + """
, tot AS (
  SELECT username, CAST(sum(d_stake) AS DECIMAL(28,4)) AS valid_bet_amount,
         CAST(sum(d_payout) AS DECIMAL(28,4)) AS settle
  FROM kept GROUP BY username
)
SELECT username, valid_bet_amount, settle,
  CASE WHEN valid_bet_amount <> 0 THEN
    CAST(sign(settle) * sign(valid_bet_amount)
         * ((2 * abs(CAST(settle * 10000 AS HUGEINT)) * 100000 + abs(CAST(valid_bet_amount * 10000 AS HUGEINT)))
            // (2 * abs(CAST(valid_bet_amount * 10000 AS HUGEINT)))) / 100000 AS DECIMAL(38,5))
  END AS payout_ratio
FROM tot
"""

PERIOD_BOUNDS_SQL = """
WITH d AS (
  SELECT DISTINCT requested_at,
    CAST(timezone('UTC', requested_at) + INTERVAL 7 HOUR AS DATE) AS local_date
  FROM lookup_requests
)
SELECT requested_at, local_date,
  CAST(date_trunc('month', local_date) AS TIMESTAMP) AS month_start,
  CAST(date_trunc('month', local_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end,
  CAST(local_date AS TIMESTAMP) AS day_start,
  CAST(local_date + INTERVAL 1 DAY AS TIMESTAMP) AS day_end
FROM d
"""
