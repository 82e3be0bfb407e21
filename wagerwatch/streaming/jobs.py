"""Streaming jobs: start functions over a source folder, and (spark, tables_dir) runners.

A runner streams the tables of `tables_dir` to the end (``availableNow``), waits,
and returns the table the job maintains, read back from storage.  Outputs and
checkpoints go to a fresh run folder under the session's shared work folder unless
`out_dir` is given; reusing an `out_dir` resumes from its checkpoints.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagerwatch.config import SCOPE_SINCE_WITHDRAWAL
from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.jobs.totals import TOTALS_BY_DAY_SQL, TOTALS_BY_MONTH_SQL
from wagerwatch.plans import alerts as A
from wagerwatch.plans import stored_totals
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import periods as period_plans
from wagerwatch.plans import withdrawals as W
from wagerwatch.plans.alerts import all_scope_alerts
from wagerwatch.plans.ledger import sum_deltas
from wagerwatch.session import new_run_dir, resolve_as_of
from wagerwatch.sources import store, topics, totals
from wagerwatch.sources.schemas import WITHDRAWALS
from wagerwatch.sources.tables import RiskTables
from wagerwatch.streaming import service
from wagerwatch.streaming.sources import table_stream

PERIOD_KEYS = ["period", "period_start", "username"]

# Micro-batches in which a waiting backlog is read when each writes a complete snapshot.
BACKLOG_SNAPSHOTS = 8


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write(frame: DataFrame, checkpoint: str, sink, output_mode: str = "update",
           trigger: dict | None = None) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# -- start functions (any source folder, any trigger) ------------------------------------

def start_lifetime_totals(bets: DataFrame, out: str, trigger: dict | None = None,
                          upsert=totals.upsert) -> StreamingQuery:
    """Update-mode sums per member upserted into the stored totals `out`/lifetime_totals."""
    return _write(sum_deltas(D.kept_deltas(bets), ["username"]), f"{out}/_checkpoints/lifetime_totals",
                  lambda df, batch_id: upsert(df, f"{out}/lifetime_totals", batch_id), trigger=trigger)


def start_period_totals(bets: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Sums per (month or day, member) for every period, upserted into `out`/period_totals."""
    deltas = D.kept_deltas(bets, "settle_time")
    periods = F.array(
        F.struct(F.lit("month").alias("period"), P.settle_month(F.col("settle_time")).alias("period_start")),
        F.struct(F.lit("day").alias("period"), P.settle_day(F.col("settle_time")).alias("period_start")))
    keyed = (deltas.select("*", F.inline(periods))
             .where(F.col("period_start").isNotNull()))
    return _write(sum_deltas(keyed, PERIOD_KEYS), f"{out}/_checkpoints/period_totals",
                  lambda df, batch_id: totals.upsert(df, f"{out}/period_totals", batch_id, PERIOD_KEYS),
                  trigger=trigger)


def start_since_withdrawal(bets: DataFrame, withdrawals: DataFrame, out: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Since-withdrawal totals, folded per micro-batch into `out`/since_withdrawal_totals."""
    tagged = bets.select(F.struct("seq", "username", *D.EVENT_COLUMNS).alias("bet"),
                         F.lit(None).cast(WITHDRAWALS).alias("withdrawal")).unionByName(
        withdrawals.select(F.lit(None).alias("bet"), F.struct(*WITHDRAWALS.fieldNames()).alias("withdrawal")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        root = f"{out}/since_withdrawal_totals"
        if store.is_complete(batch.sparkSession, store.version_path(root, batch_id)):
            return
        events = _written(batch, f"{out}/_since_events", batch_id)
        stored_totals.fold_since_batch(events.where("bet is not null").select("bet.*"),
                                       events.where("withdrawal is not null").select("withdrawal.*"), root, batch_id)

    return _write(tagged, f"{out}/_checkpoints/since_withdrawal", sink, output_mode="append", trigger=trigger)


def start_bet_withdrawal_pairs(bets: DataFrame, withdrawals: DataFrame, out: str, trigger: dict | None = None,
                               lateness: str | None = None) -> StreamingQuery:
    """Pairs of a bet and a withdrawal of one member and millisecond, appended to `out`/pairs.

    Either may come first.  Both streams are kept until a partner could no longer come: for ever,
    or for `lateness` (such as "30 days") behind the latest record_ts, where later rows may be missed.
    """
    if lateness:
        bets, withdrawals = (s.withWatermark("record_ts", lateness) for s in (bets, withdrawals))
    return _write(W.bet_withdrawal_pairs(bets, withdrawals), f"{out}/_checkpoints/pairs",
                  lambda df, batch_id: store.append_batch(df, f"{out}/pairs", batch_id),
                  output_mode="append", trigger=trigger)


def _written(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The micro-batch written once and read back, so that its source is read once."""
    path = store.batch_path(root, batch_id)
    store.write_once(batch, path)
    return store.read_once(batch.sparkSession, path, batch.schema)


def start_alerts(bets: DataFrame, tables_dir: str, out: str, as_of: _dt.date,
                 trigger: dict | None = None) -> StreamingQuery:
    """Tests running lifetime/month/day totals after every event against the live threshold.

    Totals of all months and days are stored, so a restart with another `as_of` goes on from
    that period's own.  Each micro-batch adds its running sums to them, re-reads the threshold
    changes (a changing table) and appends the events that breach.
    """
    root = f"{out}/_alert_totals"
    ever = F.to_date(F.lit("1970-01-01"))

    def carried(before: DataFrame) -> DataFrame:
        now = {"life": ("lifetime", ever), "month": ("month", F.lit(as_of.replace(day=1))), "day": ("day", F.lit(as_of))}
        return before.groupBy("username").agg(*(
            F.max(F.when((F.col("period") == period) & (F.col("period_start") == start), F.col(amount)))
            .alias(f"{name}_{short}") for name, (period, start) in now.items()
            for short, amount in (("v", "valid_bet_amount"), ("s", "settle"))))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_complete(spark, store.version_path(root, batch_id)):
            return
        events = _written(batch, f"{out}/_alert_events", batch_id)
        starts = F.explode(F.array(ever, F.lit(as_of))).alias("period_start")
        previous = totals.read(spark, root, events.select("username", starts))
        t = RiskTables(spark, tables_dir)
        history = T.MeasuredHistory(T.threshold_history(t.risk_config(), T.default_threshold(t.risk_defaults())))
        fired = all_scope_alerts(events, history, period_plans.month_filter(as_of), period_plans.day_filter(as_of),
                                 carried=None if previous is None else carried(previous))
        store.append_batch(fired, f"{out}/alerts", batch_id)
        starts = F.array(*(F.struct(F.lit(period).alias("period"), start.alias("period_start")) for period, start in (
            ("lifetime", ever), ("month", P.settle_month(F.col("settle_time"))),
            ("day", P.settle_day(F.col("settle_time"))))))
        keyed = D.kept_deltas(events, "settle_time").select("*", F.inline(starts)).where("period_start is not null")
        stored_totals.add_batch(sum_deltas(keyed, PERIOD_KEYS), root, batch_id, PERIOD_KEYS)

    return _write(bets.select("seq", "username", "record_ts", "settle_time", *D.EVENT_COLUMNS),
                  f"{out}/_checkpoints/alerts", sink, output_mode="append", trigger=trigger)


def start_threshold_updates(config: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends every received threshold change to the versioned table `out`/config_versions."""
    return _write(config, f"{out}/_checkpoints/config",
                  lambda df, batch_id: store.append_batch(df, f"{out}/config_versions", batch_id),
                  output_mode="append", trigger=trigger)


def start_decode(messages: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Decodes raw messages per micro-batch into typed tables, rejects and statuses."""
    return _write(messages, f"{out}/_checkpoints/decode", lambda batch, batch_id: _decode(batch, out, batch_id),
                  output_mode="append", trigger=trigger)


def _decode(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Writes a micro-batch's typed tables, rejects and statuses; returns its new messages, decoded.

    A message above the highest offset stored for its (topic, partition) is new; that
    mark is one row per partition.  Only messages at or below it, redelivered or late,
    are looked up among the stored statuses, so a redelivered message is counted once,
    keeps the status it got first, and a late one is not lost.
    Outputs are written per batch id, so a replayed batch changes nothing.
    """
    spark = batch.sparkSession
    keys = ["topic", "partition"]
    marks_root, decoded_path = f"{out}/_offsets", store.batch_path(f"{out}/_decoded", batch_id)
    if store.is_complete(spark, store.version_path(marks_root, batch_id)):
        return store.read_once(spark, decoded_path)
    marks = store.read_snapshot(spark, marks_root)
    decoded = topics.parse_messages(batch)
    if marks is not None:
        marked = decoded.join(marks, keys, "left")
        below = F.coalesce(F.col("offset") <= F.col("max_offset"), F.lit(False))
        decoded, old = (marked.where(c).drop("max_offset") for c in (~below, below))
        if not old.isEmpty():
            known = store.read_batches(spark, f"{out}/message_status").select(*keys, "offset")
            decoded = decoded.unionByName(old.join(known, [*keys, "offset"], "left_anti"))
    store.write_once(decoded, decoded_path)
    fresh = store.read_once(spark, decoded_path)
    store.append_batch(fresh.select("topic", "partition", "offset", "status"), f"{out}/message_status", batch_id)
    store.append_batch(topics.decoded_bets(fresh), f"{out}/topic_bets", batch_id)
    store.append_batch(topics.decoded_withdrawals(fresh), f"{out}/topic_withdrawals", batch_id)
    store.append_batch(topics.decoded_config(fresh), f"{out}/topic_config", batch_id)
    store.append_batch(topics.rejected(fresh), f"{out}/topic_rejects", batch_id)
    seen = fresh.groupBy(*keys).agg(F.max("offset").alias("max_offset"))
    if marks is not None:
        seen = seen.unionByName(marks).groupBy(*keys).agg(F.max("max_offset").alias("max_offset"))
    store.write_snapshot(seen, marks_root, batch_id)
    return fresh


def _carried_on(spark: SparkSession, root: str, batch_id: int, make) -> DataFrame:
    """A small table's version of this batch, made once from the version before it (None at first)."""
    path = store.version_path(root, batch_id)
    if not store.is_complete(spark, path):
        store.write_snapshot(make(store.read_snapshot(spark, root)).coalesce(1), root, batch_id)
    return store.read_once(spark, path)


def _numbered(ordered: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The rows of an ordered micro-batch, written once, with `seq` going on from the batches before."""
    spark = ordered.sparkSession
    events = _written(ordered.withColumn("_at", F.monotonically_increasing_id()), f"{out}/_events", batch_id)
    task = F.shiftright("_at", 33)  # the id's upper bits name the task, the others count its rows

    def starts(before: DataFrame | None) -> DataFrame:
        last = 0 if before is None else before.agg(F.max("upto")).first()[0]
        rows = [(-1, last, last)]
        for r in events.groupBy(task.alias("task")).count().orderBy("task").collect():
            rows.append((r["task"], last, last := last + r["count"]))
        return spark.createDataFrame(rows, "_task long, start long, upto long")

    begun = F.broadcast(_carried_on(spark, f"{out}/_numbering", batch_id, starts))  # a row for each task
    return events.join(begun, task == F.col("_task")).withColumn(
        "seq", F.col("start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_task", "start", "upto")


def start_live_service(messages: DataFrame, defaults: DataFrame, out: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Decodes raw messages, keeps the totals of every scope and period, and raises alerts.

    Messages must first arrive in time order.  They are numbered by time, at one time threshold
    changes before bets before withdrawals, then by partition and offset; alerts carry the number
    of their bet.
    """
    totals_root, since_root = f"{out}/totals", f"{out}/since_withdrawal_totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_complete(spark, store.version_path(since_root, batch_id)):
            return
        events = _numbered(_decode(batch, out, batch_id).where(F.col("status") == topics.STATUS_OK).orderBy(
            "record_ts", F.col("topic") != topics.CONFIG_TOPIC, F.col("topic") != topics.BET_TOPIC, "partition", "offset")
            .select("topic", "username", "record_ts", "settle_time", "finished_time", "reward_bet", *D.EVENT_COLUMNS),
            out, batch_id)
        bets, withdrawals, received = (events.where(F.col("topic") == topic) for topic in (
            topics.BET_TOPIC, topics.WITHDRAW_TOPIC, topics.CONFIG_TOPIC))

        received = received.select("seq", "record_ts", "reward_bet")
        changes = _carried_on(spark, f"{out}/_threshold_changes", batch_id,
                              lambda before: received if before is None else before.unionByName(received))
        history = T.threshold_history(changes, T.default_threshold(defaults))
        sums = sum_deltas(A.in_every_scope(D.kept_deltas(bets, "settle_time")), A.PERIOD_KEYS)
        before = totals.read(spark, totals_root, sums)
        store.append_batch(A.alerts_in_periods(bets, history, before), f"{out}/alerts", batch_id)
        stored_totals.add_batch(sums, totals_root, batch_id, A.PERIOD_KEYS)
        stored_totals.fold_since_batch(bets, withdrawals, since_root, batch_id)

    return _write(messages, f"{out}/_checkpoints/live_service", sink, output_mode="append", trigger=trigger)


# -- runners over a tables folder ------------------------------------------------------------

def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, name)


def stream_lifetime_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifetime totals kept up to date from the bet stream."""
    out = _out(spark, "stream_lifetime_totals", out_dir)
    _run(start_lifetime_totals(table_stream(spark, tables_dir, "bet_events"), out))
    return totals.read(spark, f"{out}/lifetime_totals")


def stream_period_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly and daily totals of every period kept up to date from the bet stream."""
    out = _out(spark, "stream_period_totals", out_dir)
    _run(start_period_totals(table_stream(spark, tables_dir, "bet_events"), out))
    return totals.read(spark, f"{out}/period_totals").select(
        *PERIOD_KEYS, "valid_bet_amount", "settle", "win_loss")


def stream_since_withdrawal_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Since-withdrawal totals kept up to date from the bet and withdrawal streams."""
    out = _out(spark, "stream_since_withdrawal_totals", out_dir)
    _run(start_since_withdrawal(table_stream(spark, tables_dir, "bet_events"),
                                table_stream(spark, tables_dir, "withdrawals"), out))
    return totals.read(spark, f"{out}/since_withdrawal_totals")


def stream_bet_withdrawal_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bets and withdrawals of one member and millisecond, matched as both streams arrive."""
    out = _out(spark, "stream_bet_withdrawal_pairs", out_dir)
    _run(start_bet_withdrawal_pairs(table_stream(spark, tables_dir, "bet_events"),
                                    table_stream(spark, tables_dir, "withdrawals"), out))
    return store.read_batches(spark, f"{out}/pairs")


def stream_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  as_of: _dt.date | str | None = None) -> DataFrame:
    """Alerts after every streamed bet event, for lifetime, month and day scopes."""
    out = _out(spark, "stream_alerts", out_dir)
    _run(start_alerts(table_stream(spark, tables_dir, "bet_events"), tables_dir, out, resolve_as_of(spark, as_of)))
    return store.read_batches(spark, f"{out}/alerts")


def stream_threshold_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The threshold in force after following the threshold-change stream."""
    out = _out(spark, "stream_threshold_updates", out_dir)
    _run(start_threshold_updates(table_stream(spark, tables_dir, "risk_config"), out))
    t = RiskTables(spark, tables_dir)
    versions = store.read_batches(spark, f"{out}/config_versions")
    if versions is None:
        versions = t.risk_config().limit(0)
    return T.latest_threshold(versions, T.default_threshold(t.risk_defaults()))


def stream_snapshot_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest complete lifetime snapshot written by the streaming snapshot sink.

    Every micro-batch copies all members, so their number must not grow with the number of files.
    """
    out = _out(spark, "stream_snapshot_sink", out_dir)
    files = len(RiskTables(spark, tables_dir).bet_events().inputFiles())
    bets = table_stream(spark, tables_dir, "bet_events", max(1, math.ceil(files / BACKLOG_SNAPSHOTS)))
    _run(start_lifetime_totals(bets, out, upsert=store.upsert_snapshot))
    return store.read_snapshot(spark, f"{out}/lifetime_totals")


def stream_decode_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every distinct raw message decoded from the topic stream."""
    out = _out(spark, "stream_decode_messages", out_dir)
    _run(start_decode(table_stream(spark, tables_dir, "topic_messages"), out))
    return store.read_batches(spark, f"{out}/message_status")


def live_risk_service(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals of every scope and period after the whole raw topic stream has been served."""
    out = _out(spark, "live_risk_service", out_dir)
    _run(start_live_service(table_stream(spark, tables_dir, "topic_messages"),
                            RiskTables(spark, tables_dir).risk_defaults(), out))
    periods = A.without_ever(totals.read(spark, f"{out}/totals"))
    since = totals.read(spark, f"{out}/since_withdrawal_totals").withColumn(
        "scope", F.lit(SCOPE_SINCE_WITHDRAWAL))
    return periods.unionByName(since, allowMissingColumns=True).select(
        "scope", "period_start", "username", "valid_bet_amount", "settle", "win_loss", "last_withdraw")


def stream_lookup_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lookup requests answered in the same stream that keeps the totals up to date.

    Bets, withdrawals and requests stream together; each micro-batch updates the
    totals with its events and then answers its requests from them.
    """
    out = _out(spark, "stream_lookup_answers", out_dir)
    events = service.envelope(table_stream(spark, tables_dir, "bet_events"),
                              table_stream(spark, tables_dir, "withdrawals"),
                              table_stream(spark, tables_dir, "lookup_requests"))
    _run(service.start_service(events, out))
    return store.read_batches(spark, f"{out}/lookup_answers")


# SQL statement (DuckDB dialect) of the combined period table.
STREAM_PERIOD_TOTALS_SQL = f"""
SELECT 'month' AS period, period_start, username, valid_bet_amount, settle, win_loss FROM ({TOTALS_BY_MONTH_SQL})
UNION ALL
SELECT 'day', period_start, username, valid_bet_amount, settle, win_loss FROM ({TOTALS_BY_DAY_SQL})
"""
