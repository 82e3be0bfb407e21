"""Member lookups answered from the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.jobs.totals import KEPT_DELTAS_SQL, LIFETIME_TOTALS_SQL, TOTALS_BY_DAY_SQL, TOTALS_BY_MONTH_SQL
from wagerwatch.jobs.withdrawals import SINCE_WITHDRAWAL_TOTALS_SQL
from wagerwatch.plans import ledger, lookups, periods, replay, stored_totals
from wagerwatch.plans import withdrawals as W
from wagerwatch.session import new_run_dir
from wagerwatch.sources.tables import RiskTables

# First seq of the second load of stored_totals_job: arrivals from 2026-07-16 UTC on.
SECOND_LOAD = 178416000000000000


def lookup_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals for every lifetime request."""
    t = RiskTables(spark, tables_dir)
    requests = t.lookup_requests()
    bets = lookups.asked_for(t.bet_events(), requests, "lifetime")
    return lookups.lookup_lifetime(requests, ledger.lifetime_totals(bets))


def lookup_since_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since-withdrawal totals for every since-withdrawal request."""
    t = RiskTables(spark, tables_dir)
    requests = t.lookup_requests()
    bets, withdrawals = (lookups.asked_for(events, requests, "since_withdrawal")
                         for events in (t.bet_events(), t.withdrawals()))
    return lookups.lookup_since_withdrawal(requests, W.since_withdrawal_totals(bets, withdrawals))


def lookup_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the request's local month for every monthly request."""
    t = RiskTables(spark, tables_dir)
    requests = t.lookup_requests()
    bets = lookups.asked_for(t.bet_events(), requests, "monthly")
    return lookups.lookup_monthly(requests, periods.totals_by_month(bets))


def lookup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the request's local date for every daily request."""
    t = RiskTables(spark, tables_dir)
    requests = t.lookup_requests()
    bets = lookups.asked_for(t.bet_events(), requests, "daily")
    return lookups.lookup_daily(requests, periods.totals_by_day(bets))


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All members' daily totals for each local date a daily report was requested."""
    t = RiskTables(spark, tables_dir)
    return lookups.daily_report(t.lookup_requests(), periods.totals_by_day(t.bet_events()))


def totals_lookup_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup request answered from the store it names."""
    t = RiskTables(spark, tables_dir)
    bets = t.bet_events()
    lifetime, by_month, by_day = periods.lifetime_month_day_totals(bets)
    stores = lookups.store_table(lifetime, W.since_withdrawal_totals(bets, t.withdrawals()), by_month, by_day)
    return lookups.answer_requests(t.lookup_requests(), stores)


def lookup_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each past lookup request was answered when it was made."""
    t = RiskTables(spark, tables_dir)
    return replay.replay_lookups(t.lookup_requests(), t.bet_events(), t.withdrawals())


def stored_totals_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      second_load: int = SECOND_LOAD) -> DataFrame:
    """Loads the events in two steps into the stored totals tables, then answers all requests from those.

    The second load, of the events from seq `second_load` on, reads no event of the first.
    """
    out = out_dir or new_run_dir(spark, "stored_totals_job")
    t = RiskTables(spark, tables_dir)
    for load, part in enumerate((F.col("seq") < second_load, F.col("seq") >= second_load)):
        stored_totals.load_events(t.bet_events().where(part), t.withdrawals().where(part), out, load)
    return lookups.answer_requests(t.lookup_requests(), stored_totals.stored_tables(spark, out))


def member_lookup(spark: SparkSession, tables_dir: str, username: str = "lucky_dragon_888",
                  out_dir: str | None = None) -> DataFrame:
    """All stored totals of one member, leaving the parts that hold other members unread.

    `out_dir` is the folder of the stored totals tables; events are loaded into it once.
    """
    out = out_dir or new_run_dir(spark, "member_lookup")
    t = RiskTables(spark, tables_dir)
    stored_totals.load_events(t.bet_events(), t.withdrawals(), out, 0)
    return stored_totals.member_totals(spark, out, username)


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.

_LOCAL_DATE = "CAST(timezone('UTC', q.requested_at) + INTERVAL 7 HOUR AS DATE)"

LOOKUP_LIFETIME_SQL = f"""
SELECT q.request_id, q.username, t.valid_bet_amount, t.settle, t.win_loss
FROM lookup_requests q LEFT JOIN ({LIFETIME_TOTALS_SQL}) t ON t.username = q.username AND q.username <> ''
WHERE q.store = 'lifetime'
"""

LOOKUP_SINCE_WITHDRAWAL_SQL = f"""
SELECT q.request_id, q.username, t.valid_bet_amount, t.settle, t.last_withdraw
FROM lookup_requests q LEFT JOIN ({SINCE_WITHDRAWAL_TOTALS_SQL}) t ON t.username = q.username AND q.username <> ''
WHERE q.store = 'since_withdrawal'
"""

LOOKUP_MONTHLY_SQL = f"""
SELECT q.request_id, q.username, CAST(date_trunc('month', {_LOCAL_DATE}) AS DATE) AS period_start,
  t.valid_bet_amount, t.settle, t.win_loss
FROM lookup_requests q LEFT JOIN ({TOTALS_BY_MONTH_SQL}) t
  ON t.username = q.username AND q.username <> '' AND t.period_start = CAST(date_trunc('month', {_LOCAL_DATE}) AS DATE)
WHERE q.store = 'monthly'
"""

LOOKUP_DAILY_SQL = f"""
SELECT q.request_id, q.username, {_LOCAL_DATE} AS period_start, t.valid_bet_amount, t.settle, t.win_loss
FROM lookup_requests q LEFT JOIN ({TOTALS_BY_DAY_SQL}) t
  ON t.username = q.username AND q.username <> '' AND t.period_start = {_LOCAL_DATE}
WHERE q.store = 'daily'
"""

DAILY_REPORT_SQL = f"""
SELECT d.report_date, t.username, t.valid_bet_amount, t.settle, t.win_loss
FROM (SELECT DISTINCT {_LOCAL_DATE} AS report_date FROM lookup_requests q WHERE q.store = 'daily') d
JOIN ({TOTALS_BY_DAY_SQL}) t ON t.period_start = d.report_date
"""

TOTALS_LOOKUP_SERVICE_SQL = f"""
SELECT q.request_id, q.store, q.username,
  coalesce(l.valid_bet_amount, s.valid_bet_amount, m.valid_bet_amount, d.valid_bet_amount) AS valid_bet_amount,
  coalesce(l.settle, s.settle, m.settle, d.settle) AS settle,
  coalesce(l.win_loss, s.win_loss, m.win_loss, d.win_loss) AS win_loss,
  s.last_withdraw
FROM lookup_requests q
LEFT JOIN ({LIFETIME_TOTALS_SQL}) l ON q.store = 'lifetime' AND l.username = q.username AND q.username <> ''
LEFT JOIN ({SINCE_WITHDRAWAL_TOTALS_SQL}) s
  ON q.store = 'since_withdrawal' AND s.username = q.username AND q.username <> ''
LEFT JOIN ({TOTALS_BY_MONTH_SQL}) m ON q.store = 'monthly' AND m.username = q.username AND q.username <> ''
  AND m.period_start = CAST(date_trunc('month', {_LOCAL_DATE}) AS DATE)
LEFT JOIN ({TOTALS_BY_DAY_SQL}) d ON q.store = 'daily' AND d.username = q.username AND q.username <> ''
  AND d.period_start = {_LOCAL_DATE}
"""

MEMBER_LOOKUP_SQL = f"""
SELECT * FROM (
  SELECT 'lifetime', CAST(NULL AS DATE), username, valid_bet_amount, settle, win_loss, CAST(NULL AS TIMESTAMP)
  FROM ({LIFETIME_TOTALS_SQL})
  UNION ALL
  SELECT 'monthly', period_start, username, valid_bet_amount, settle, win_loss, NULL FROM ({TOTALS_BY_MONTH_SQL})
  UNION ALL
  SELECT 'daily', period_start, username, valid_bet_amount, settle, win_loss, NULL FROM ({TOTALS_BY_DAY_SQL})
  UNION ALL
  SELECT 'since_withdrawal', NULL, username, valid_bet_amount, settle, win_loss, last_withdraw
  FROM ({SINCE_WITHDRAWAL_TOTALS_SQL})
) WHERE username = 'lucky_dragon_888'
"""

LOOKUP_REPLAY_SQL = KEPT_DELTAS_SQL + f"""
, arrivals AS (SELECT seq, record_ts FROM bet_events UNION ALL SELECT seq, record_ts FROM withdrawals)
, asked AS (
  SELECT q.request_id, q.store, q.username, {_LOCAL_DATE} AS day, a.cutoff
  FROM lookup_requests q JOIN (
    SELECT i.requested_at, min(a.seq) AS cutoff FROM (SELECT DISTINCT requested_at FROM lookup_requests) i
    LEFT JOIN arrivals a ON a.record_ts > i.requested_at GROUP BY i.requested_at) a USING (requested_at)
)
, named AS (SELECT * FROM withdrawals WHERE username IS NOT NULL)
, reset AS (
  SELECT request_id, max(w.finished_time) AS last_withdraw, arg_min(w.seq, (-epoch_us(w.finished_time), w.seq)) AS seq
  FROM asked q JOIN named w ON w.username = q.username AND (cutoff IS NULL OR w.seq < cutoff)
  WHERE store = 'since_withdrawal' AND w.finished_time IS NOT NULL GROUP BY request_id
)
, known AS (
  SELECT DISTINCT request_id FROM asked q JOIN named w ON w.username = q.username AND (cutoff IS NULL OR w.seq < cutoff)
  WHERE store = 'since_withdrawal'
)
, sums AS (
  SELECT q.request_id, count(*) AS events,
    coalesce(sum(k.d_stake) FILTER (r.seq IS NULL OR k.seq > r.seq), 0) AS stake,
    coalesce(sum(k.d_payout) FILTER (r.seq IS NULL OR k.seq > r.seq), 0) AS payout, sum(k.d_win_loss) AS win_loss
  FROM asked q JOIN kept k ON k.username = q.username AND (cutoff IS NULL OR k.seq < cutoff)
  LEFT JOIN reset r ON r.request_id = q.request_id
  WHERE store IN ('lifetime', 'since_withdrawal')
    OR (store = 'daily' AND CAST(k.settle_time AS DATE) = day AND k.settle_time <> date_trunc('day', k.settle_time))
    OR (store = 'monthly' AND date_trunc('month', k.settle_time) = date_trunc('month', day)
        AND k.settle_time <> date_trunc('month', k.settle_time))
  GROUP BY q.request_id
)
SELECT q.request_id, q.store, q.username,
  CASE WHEN known.request_id IS NOT NULL THEN coalesce(stake, 0) ELSE stake END,
  CASE WHEN known.request_id IS NOT NULL THEN coalesce(payout, 0) ELSE payout END,
  CASE WHEN store <> 'since_withdrawal' THEN win_loss
       WHEN known.request_id IS NOT NULL OR events > 0 THEN 0 END,
  r.last_withdraw
FROM asked q LEFT JOIN sums USING (request_id) LEFT JOIN known USING (request_id) LEFT JOIN reset r USING (request_id)
"""
