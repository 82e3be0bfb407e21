"""Jobs that read the inputs and write the risk tables.

Each job writes under an output folder (default: a fresh run folder under the
session's shared work folder) and returns what it wrote, read back from storage:

    <out>/rejects/             rejected bet events with a reason (append, keyed by seq)
    <out>/<scope>_totals/      totals keyed by member, one complete version per run
    <out>/alerts/              append-only alerts keyed by (scope, seq)
    <out>/topic_*/             typed tables and rejects of the raw-topic ingestion

Totals are written as a new complete version from the whole input (older versions
stay; readers take the newest complete one) and alerts are appended only when their
(scope, seq) is not stored yet, so a job stopped midway is resumed by running it
again: nothing is lost, nothing is counted twice, and nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.config import (DEFAULT_CONFIG_TYPE, SCOPE_DAILY, SCOPE_LIFETIME, SCOPE_MONTHLY, SCOPE_SINCE_WITHDRAWAL)
from wagerwatch.functions import deltas as D
from wagerwatch.jobs.totals import DAILY_TOTALS_SQL, LIFETIME_TOTALS_SQL, MONTHLY_TOTALS_SQL
from wagerwatch.jobs.withdrawals import SINCE_WITHDRAWAL_TOTALS_SQL
from wagerwatch.operators.prefix import plan_chunking
from wagerwatch.plans import alerts as A
from wagerwatch.plans import ledger, periods, reports
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W
from wagerwatch.session import new_run_dir, resolve_as_of
from wagerwatch.sources import store, topics
from wagerwatch.sources.tables import RiskTables

ALERT_KEYS = ["scope", "seq"]


def _history(t: RiskTables) -> DataFrame:
    return T.threshold_history(t.risk_config(), T.default_threshold(t.risk_defaults()))


def _quarantine(bets: DataFrame, out: str) -> None:
    store.append_new(ledger.rejected_with_reason(bets), f"{out}/rejects", ["seq"])


def _scope_job(spark: SparkSession, tables_dir: str, scope: str, scope_filter, out_dir: str | None) -> DataFrame:
    out = out_dir or new_run_dir(spark, f"{scope}_risk_job")
    t = RiskTables(spark, tables_dir)
    bets = t.bet_events()
    _quarantine(bets, out)
    scoped = bets if scope_filter is None else bets.where(scope_filter)
    totals = store.write_new_version(ledger.sum_deltas(D.kept_deltas(scoped), ["username"]),
                                     f"{out}/{scope}_totals", "username")
    store.append_new(A.scope_alerts(scoped, _history(t), scope), f"{out}/alerts", ALERT_KEYS)
    return totals


def lifetime_risk_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes lifetime totals, lifetime alerts and rejects; returns the totals table."""
    return _scope_job(spark, tables_dir, SCOPE_LIFETIME, None, out_dir)


def monthly_risk_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     as_of: _dt.date | str | None = None) -> DataFrame:
    """Writes the as-of month's totals, monthly alerts and rejects; returns the totals."""
    return _scope_job(spark, tables_dir, SCOPE_MONTHLY, periods.month_filter(resolve_as_of(spark, as_of)), out_dir)


def daily_risk_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   as_of: _dt.date | str | None = None) -> DataFrame:
    """Writes the as-of day's totals, daily alerts and rejects; returns the totals."""
    return _scope_job(spark, tables_dir, SCOPE_DAILY, periods.day_filter(resolve_as_of(spark, as_of)), out_dir)


def since_withdrawal_risk_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes since-withdrawal totals (withdrawals re-keyed by the member they name)."""
    out = out_dir or new_run_dir(spark, "since_withdrawal_risk_job")
    t = RiskTables(spark, tables_dir)
    _quarantine(t.bet_events(), out)
    return store.write_new_version(W.since_withdrawal_totals(t.bet_events(), t.withdrawals()),
                                   f"{out}/since_withdrawal_totals", "username")


def threshold_listener_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps every received change as a versioned config table, default first; returns the latest.

    Changes are stored as received; which one is in force when follows from them on reading.
    """
    out = out_dir or new_run_dir(spark, "threshold_listener_job")
    t = RiskTables(spark, tables_dir)
    default = T.default_threshold(t.risk_defaults())
    changes = t.risk_config().select(F.col("seq").alias("version"), "seq", "record_ts", "type", "reward_bet")
    first = (t.risk_defaults().where(F.col("type") == DEFAULT_CONFIG_TYPE)
             .select(F.lit(-1).cast("long").alias("version"), F.lit(None).cast("long").alias("seq"),
                     F.lit(None).cast("timestamp").alias("record_ts"), "type", "reward_bet"))
    store.append_new(first.unionByName(changes), f"{out}/threshold_versions", ["version"])
    return T.latest_threshold(t.risk_config(), default)


def risk_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    as_of: _dt.date | str | None = None) -> DataFrame:
    """Appends lifetime, monthly and daily alerts to one table; re-runs add no duplicates."""
    out = out_dir or new_run_dir(spark, "risk_alerts_job")
    as_of = resolve_as_of(spark, as_of)
    t = RiskTables(spark, tables_dir)
    bets, history = t.bet_events(), T.MeasuredHistory(_history(t))
    chunking = plan_chunking(bets.select("seq", "username").where(F.col("username").isNotNull()), "seq")
    alerts = A.all_scope_alerts(bets, history, periods.month_filter(as_of), periods.day_filter(as_of), chunking)
    store.append_new(alerts, f"{out}/alerts", ALERT_KEYS)
    return store.read_appended(spark, f"{out}/alerts")


def alert_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Appends the alerts of all time and of every month and day; re-runs add no duplicates."""
    out = out_dir or new_run_dir(spark, "alert_history_job")
    t = RiskTables(spark, tables_dir)
    store.append_new(A.alerts_in_periods(t.bet_events(), _history(t)), f"{out}/alert_history", ALERT_KEYS)
    return store.read_appended(spark, f"{out}/alert_history")


def risk_service_entry(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       as_of: _dt.date | str | None = None) -> DataFrame:
    """Runs the four jobs over one read of the inputs; returns the four scopes in one table.

    The columns that the scopes need are copied to the run folder once.  Lifetime, month
    and day totals come out of one aggregation over that copy, and each scope gets the
    same totals table as from its own job.
    """
    out = out_dir or new_run_dir(spark, "risk_service_entry")
    as_of = resolve_as_of(spark, as_of)
    t = RiskTables(spark, tables_dir)
    bets = store.write_new_version(
        t.bet_events().select("seq", "username", "record_ts", "event_type", "valid_bet_amount", "settle",
                              "win_loss", "settle_diff", "settle_time"), f"{out}/bets_read")
    withdrawals = store.write_new_version(
        t.withdrawals().select("seq", "username", "record_ts", "finished_time"), f"{out}/withdrawals_read")
    _quarantine(bets, out)

    by_scope = store.write_new_version(reports.totals_by_scope(bets, as_of), f"{out}/bet_scope_totals")
    chunking = plan_chunking(bets.select("seq", "username").where(F.col("username").isNotNull()), "seq")
    totals = {scope: by_scope.where(F.col("scope") == scope).drop("scope")
              for scope in (SCOPE_LIFETIME, SCOPE_MONTHLY, SCOPE_DAILY)}
    totals[SCOPE_SINCE_WITHDRAWAL] = W.since_withdrawal_totals(bets, withdrawals, chunking=chunking)
    written = {scope: store.write_new_version(rows, f"{out}/{scope}_totals", "username")
               for scope, rows in totals.items()}

    history = T.MeasuredHistory(_history(t))
    alerts = A.all_scope_alerts(bets, history, periods.month_filter(as_of), periods.day_filter(as_of), chunking)
    store.append_new(alerts, f"{out}/alerts", ALERT_KEYS)
    labelled = [rows.select(F.lit(scope).alias("scope"), "*") for scope, rows in written.items()]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
    return combined.select("scope", "username", "valid_bet_amount", "settle", "win_loss", "last_withdraw")


def topic_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decodes raw topics into typed bet, withdrawal and config tables plus rejects.

    Tables are keyed by (topic, partition, offset) and appended only with unseen keys,
    so a message read twice is stored once.  Returns the status of every message.
    """
    out = out_dir or new_run_dir(spark, "topic_ingest_job")
    parsed = topics.parse_messages(RiskTables(spark, tables_dir).topic_messages())
    decoded = store.write_new_version(parsed, f"{out}/decoded")
    keys = ["topic", "partition", "offset"]
    for name, topic, rows in (("topic_bets", topics.BET_TOPIC, topics.decoded_bets(decoded)),
                              ("topic_withdrawals", topics.WITHDRAW_TOPIC, topics.decoded_withdrawals(decoded)),
                              ("topic_config", topics.CONFIG_TOPIC, topics.decoded_config(decoded))):
        store.append_new(rows.select(F.lit(topic).alias("topic"), "*"), f"{out}/{name}", keys)
    store.append_new(topics.rejected(decoded), f"{out}/topic_rejects", keys)
    return decoded.select("topic", "partition", "offset", "status")


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# combined job returns; the tests compare it with the job's output.

RISK_SERVICE_ENTRY_SQL = f"""
SELECT 'lifetime' AS scope, username, valid_bet_amount, settle, win_loss, CAST(NULL AS TIMESTAMP) AS last_withdraw
FROM ({LIFETIME_TOTALS_SQL})
UNION ALL
SELECT 'monthly', username, valid_bet_amount, settle, win_loss, NULL FROM ({MONTHLY_TOTALS_SQL})
UNION ALL
SELECT 'daily', username, valid_bet_amount, settle, win_loss, NULL FROM ({DAILY_TOTALS_SQL})
UNION ALL
SELECT 'since_withdrawal', username, valid_bet_amount, settle, win_loss, last_withdraw
FROM ({SINCE_WITHDRAWAL_TOTALS_SQL})
"""
