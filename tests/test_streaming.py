"""Streams fed in many micro-batches (staged files in seq order) must end equal to batch results."""

import datetime as _dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.jobs import alerts as alert_jobs
from wagerwatch.plans import ledger, periods
from wagerwatch.plans import withdrawals as W
from wagerwatch.sources import store, totals
from wagerwatch.sources.tables import RiskTables
from wagerwatch.streaming import jobs as streams
from wagerwatch.streaming.sources import table_stream

SOURCE = "sf0.001"
PIECES = 4


def _stage(spark, tables, folder, upto=PIECES):
    """Writes bets and withdrawals as one file per seq range, oldest first."""
    t = RiskTables(spark, tables)
    bounds = t.bet_events().agg(F.min("seq"), F.max("seq")).first()
    low, high = bounds[0], bounds[1] + 1
    step = (high - low) // PIECES + 1
    for name, table in (("bet_events", t.bet_events()), ("withdrawals", t.withdrawals())):
        for i in range(upto):
            lo, hi = low + i * step, low + (i + 1) * step
            if i == 0:
                lo = -(1 << 62)
            if i == PIECES - 1:
                hi = 1 << 62
            part = table.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1)
            part.write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def staged(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    _stage(spark, sf_dir(SOURCE), folder)
    return folder


def _bets(spark, folder):
    return table_stream(spark, folder, "bet_events", max_files_per_trigger=1)


def _withdrawals(spark, folder):
    return table_stream(spark, folder, "withdrawals", max_files_per_trigger=1)


def test_lifetime_and_period_totals(spark, staged):
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    streams._run(streams.start_lifetime_totals(_bets(spark, staged), out))
    assert len(store.complete_versions(spark, f"{out}/lifetime_totals")) >= PIECES
    bets = RiskTables(spark, sf_dir(SOURCE)).bet_events()
    assert_same_rows(spark_rows(totals.read(spark, f"{out}/lifetime_totals")),
                     spark_rows(ledger.lifetime_totals(bets)))
    streams._run(streams.start_period_totals(_bets(spark, staged), out))
    got = totals.read(spark, f"{out}/period_totals")
    expected = (periods.totals_by_month(bets).select(F.lit("month").alias("period"), "*")
                .unionByName(periods.totals_by_day(bets).select(F.lit("day").alias("period"), "*")))
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))


def test_since_withdrawal(spark, staged):
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    streams._run(streams.start_since_withdrawal(_bets(spark, staged), _withdrawals(spark, staged), out))
    t = RiskTables(spark, sf_dir(SOURCE))
    assert_same_rows(spark_rows(totals.read(spark, f"{out}/since_withdrawal_totals")),
                     spark_rows(W.since_withdrawal_totals(t.bet_events(), t.withdrawals())))


def test_alerts(spark, staged):
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    as_of = _dt.date(2026, 8, 20)
    streams._run(streams.start_alerts(_bets(spark, staged), sf_dir(SOURCE), out, as_of))
    assert_same_rows(spark_rows(store.read_batches(spark, f"{out}/alerts")),
                     spark_rows(alert_jobs.risk_alerts(spark, sf_dir(SOURCE), as_of)))


def test_restart_from_checkpoint(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    _stage(spark, sf_dir(SOURCE), folder, upto=2)
    streams._run(streams.start_lifetime_totals(_bets(spark, folder), out))
    streams._run(streams.start_since_withdrawal(_bets(spark, folder), _withdrawals(spark, folder), out))
    first = store.latest_version(spark, f"{out}/lifetime_totals")
    t = RiskTables(spark, sf_dir(SOURCE))
    for name, table in (("bet_events", t.bet_events()), ("withdrawals", t.withdrawals())):
        bounds = t.bet_events().agg(F.min("seq"), F.max("seq")).first()
        step = (bounds[1] + 1 - bounds[0]) // PIECES + 1
        rest = table.where(F.col("seq") >= bounds[0] + 2 * step).coalesce(1)
        rest.write.mode("append").parquet(f"{folder}/{name}.parquet")
    streams._run(streams.start_lifetime_totals(_bets(spark, folder), out))
    streams._run(streams.start_since_withdrawal(_bets(spark, folder), _withdrawals(spark, folder), out))
    assert store.latest_version(spark, f"{out}/lifetime_totals") > first
    assert_same_rows(spark_rows(totals.read(spark, f"{out}/lifetime_totals")),
                     spark_rows(ledger.lifetime_totals(t.bet_events())))
    assert_same_rows(spark_rows(totals.read(spark, f"{out}/since_withdrawal_totals")),
                     spark_rows(W.since_withdrawal_totals(t.bet_events(), t.withdrawals())))


def test_lookup_answers_equal_service(spark):
    from wagerwatch.jobs.lookups import totals_lookup_service
    tables = sf_dir(SOURCE)
    assert_same_rows(spark_rows(streams.stream_lookup_answers(spark, tables)),
                     spark_rows(totals_lookup_service(spark, tables)))


def test_decode_stream_counts_redelivered_messages_once(spark):
    """The raw topic arrives in two files in offset order; the second also redelivers
    part of the first."""
    from wagerwatch.jobs.ingest import message_status
    tables = sf_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    messages = RiskTables(spark, tables).topic_messages()
    middle = messages.agg(F.percentile_approx("offset", 0.5)).first()[0]
    first = messages.where(F.col("offset") < middle)
    redelivered = messages.where((F.col("offset") >= middle) | (F.col("offset") % 7 == 0))
    first.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    redelivered.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    streams._run(streams.start_decode(table_stream(spark, folder, "topic_messages", max_files_per_trigger=1), out))
    assert_same_rows(spark_rows(store.read_batches(spark, f"{out}/message_status")),
                     spark_rows(message_status(spark, tables)))


def test_decode_stream_keeps_late_messages(spark):
    """A file that arrives last holds offsets far below those already stored, some of them redelivered."""
    from wagerwatch.jobs.ingest import message_status
    tables = sf_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    messages = RiskTables(spark, tables).topic_messages()
    for part in (messages.where("offset % 5 <> 3"), messages.where("offset % 5 IN (2, 3)")):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    streams._run(streams.start_decode(table_stream(spark, folder, "topic_messages", max_files_per_trigger=1), out))
    assert_same_rows(spark_rows(store.read_batches(spark, f"{out}/message_status")),
                     spark_rows(message_status(spark, tables)))


def test_threshold_stream_in_several_batches(spark):
    from wagerwatch.jobs.alerts import latest_threshold
    from wagerwatch.plans import thresholds as T
    tables = sf_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    config = RiskTables(spark, tables).risk_config()
    for lo, hi in ((0, 10), (10, 20), (20, 1 << 40)):
        config.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append") \
            .parquet(f"{folder}/risk_config.parquet")
    streams._run(streams.start_threshold_updates(table_stream(spark, folder, "risk_config", 1), out))
    stored = store.read_batches(spark, f"{out}/config_versions")
    default = T.default_threshold(RiskTables(spark, tables).risk_defaults())
    assert_same_rows(spark_rows(T.latest_threshold(stored, default)), spark_rows(latest_threshold(spark, tables)))
    assert stored.count() == config.count()


def test_replayed_micro_batch_changes_nothing(spark):
    """Dropping the last commit of a checkpoint makes Spark run that batch again with
    the same batch id; the sinks must skip it."""
    tables = sf_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    t = RiskTables(spark, tables)
    messages, config = t.topic_messages(), t.risk_config()
    middle = messages.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for part in (messages.where(F.col("offset") < middle), messages.where(F.col("offset") >= middle)):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    for part in (config.where("seq < 20"), config.where("seq >= 20")):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/risk_config.parquet")

    def run():
        streams._run(streams.start_decode(table_stream(spark, folder, "topic_messages", 1), out))
        streams._run(streams.start_threshold_updates(table_stream(spark, folder, "risk_config", 1), out))

    run()
    status_before = spark_rows(store.read_batches(spark, f"{out}/message_status"))
    config_before = spark_rows(store.read_batches(spark, f"{out}/config_versions"))
    for name in ("decode", "config"):
        commits = f"{out}/_checkpoints/{name}/commits"
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for leftover in (f"{commits}/{last}", f"{commits}/.{last}.crc"):
            if os.path.exists(leftover):
                os.remove(leftover)
    run()
    assert_same_rows(spark_rows(store.read_batches(spark, f"{out}/message_status")), status_before)
    assert_same_rows(spark_rows(store.read_batches(spark, f"{out}/config_versions")), config_before)
    assert len(config_before) == config.count()


def test_lookup_service_in_one_batch_equals_batch_service(spark):
    from wagerwatch.jobs.lookups import totals_lookup_service
    tables = sf_dir("sf0.01")
    assert_same_rows(spark_rows(streams.stream_lookup_answers(spark, tables)),
                     spark_rows(totals_lookup_service(spark, tables)))


def test_lookup_service_over_many_batches(spark, staged):
    """Events arrive in several micro-batches; the stored totals must end equal to the
    batch results and every request gets exactly one answer."""
    from wagerwatch.streaming import service
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    t = RiskTables(spark, sf_dir(SOURCE))
    t.lookup_requests().coalesce(1).write.mode("append").parquet(f"{staged}/lookup_requests.parquet")
    events = service.envelope(_bets(spark, staged), _withdrawals(spark, staged),
                              table_stream(spark, staged, "lookup_requests", 1))
    streams._run(service.start_service(events, out))
    assert_same_rows(spark_rows(totals.read(spark, f"{out}/lifetime_totals")),
                     spark_rows(ledger.lifetime_totals(t.bet_events())))
    assert_same_rows(spark_rows(totals.read(spark, f"{out}/since_withdrawal_totals")),
                     spark_rows(W.since_withdrawal_totals(t.bet_events(), t.withdrawals())))
    bets = t.bet_events()
    expected = (periods.totals_by_month(bets).select(F.lit("month").alias("period"), "*")
                .unionByName(periods.totals_by_day(bets).select(F.lit("day").alias("period"), "*")))
    got = totals.read(spark, f"{out}/period_totals")
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    answers = store.read_batches(spark, f"{out}/lookup_answers")
    assert answers.count() == t.lookup_requests().count()
    assert answers.select("request_id").distinct().count() == answers.count()


def test_snapshots_do_not_grow_in_number_with_the_files(spark):
    folder, out = (tempfile.mkdtemp(prefix=p, dir=os.environ.get("TMPDIR", "/tmp")) for p in ("run-", "out-"))
    bets = RiskTables(spark, sf_dir(SOURCE)).bet_events()
    bets.repartitionByRange(20, "seq").write.parquet(f"{folder}/bet_events.parquet")
    assert_same_rows(spark_rows(streams.stream_snapshot_sink(spark, folder, out)), spark_rows(ledger.lifetime_totals(bets)))
    assert 2 <= len(store.complete_versions(spark, f"{out}/lifetime_totals")) <= streams.BACKLOG_SNAPSHOTS
