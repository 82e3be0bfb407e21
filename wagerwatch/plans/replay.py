"""Answers that past lookup requests got at the time they were made.

Events count for a request when they arrived before the first event recorded after it.
Requests are placed into the arrival order of their member's events as rows that add
nothing, so the running totals at such a row are its answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.config import SCOPE_DAILY, SCOPE_LIFETIME, SCOPE_MONTHLY, SCOPE_SINCE_WITHDRAWAL
from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.operators.prefix import Scan, prefix_scan
from wagerwatch.plans import withdrawals as W
from wagerwatch.plans.alerts import EVER, in_every_scope
from wagerwatch.sources.schemas import TOTAL

_MINUTE_MICROS = 60_000_000
_KEYS = ["scope", "period_start", "username"]


def first_arrival_after(instants: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each distinct `at` of `instants`, the smallest seq of `arrivals` with a later record_ts.

    Arrivals are reduced to one row per record_ts and searched minute by minute; only the
    smallest seq of each minute takes part in the one ordered pass over all time.
    """
    merged = (arrivals.groupBy(F.col("record_ts").alias("at")).agg(F.min("seq").alias("seq"))
              .unionByName(instants.select("at", F.lit(None).cast("long").alias("seq")))
              .groupBy("at").agg(F.min("seq").alias("seq"))
              .withColumn("_minute", F.floor(F.unix_micros("at") / F.lit(float(_MINUTE_MICROS)))))

    def smallest_later(window) -> Column:
        return F.min("seq").over(window.rowsBetween(Window.unboundedPreceding, -1))

    later_minutes = merged.groupBy("_minute").agg(F.min("seq").alias("seq")).select(
        "_minute", smallest_later(Window.orderBy(F.col("_minute").desc())).alias("_later"))
    same_minute = merged.select("at", "_minute", smallest_later(
        Window.partitionBy("_minute").orderBy(F.col("at").desc())).alias("_same"))
    return (same_minute.join(instants.distinct(), "at", "left_semi").join(later_minutes, "_minute")
            .select("at", F.least("_same", "_later").alias("cutoff")))


def replay_lookups(requests: DataFrame, bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every request with the totals that its store held for its member when it was made."""
    arrivals = bets.select("record_ts", "seq").unionByName(withdrawals.select("record_ts", "seq"))
    cutoffs = first_arrival_after(requests.select(F.col("requested_at").alias("at")), arrivals)
    after_all = F.coalesce(arrivals.agg(F.max("seq") + 1).scalar(), F.lit(0))
    local = P.local_date(F.col("requested_at"))
    # Events take the even places in the order, so that requests fit between them.
    placed = (requests.join(cutoffs, requests["requested_at"] == cutoffs["at"], "left")
              .withColumn("place", F.coalesce("cutoff", after_all) * 2 - 1)
              .withColumn("period_start", F.when(F.col("store") == SCOPE_MONTHLY, P.month_start(local))
                          .when(F.col("store") == SCOPE_DAILY, local).otherwise(F.lit(EVER)))
              .select("request_id", F.col("store").alias("scope"), "username", "period_start", "place"))
    asked = placed.where(F.col("username") != "").select(*_KEYS, "place").distinct()
    answers = _bet_totals_at(asked, bets).unionByName(_since_withdrawal_at(asked, bets, withdrawals))
    return (placed.join(answers, [*_KEYS, "place"], "left")
            .select("request_id", F.col("scope").alias("store"), "username", "valid_bet_amount", "settle", "win_loss",
                    "last_withdraw"))


def _bet_totals_at(asked: DataFrame, bets: DataFrame) -> DataFrame:
    """Lifetime, monthly and daily totals at the places asked for; no row where there is no event yet."""
    asked = asked.where(F.col("scope").isin(SCOPE_LIFETIME, SCOPE_MONTHLY, SCOPE_DAILY))
    amounts = {"valid_bet_amount": "d_stake", "settle": "d_payout", "win_loss": "d_win_loss"}
    events = (in_every_scope(D.kept_deltas(bets, "settle_time"))
              .join(asked.select(_KEYS).distinct(), _KEYS, "left_semi")
              .select(*_KEYS, (F.col("seq") * 2).alias("place"), *amounts.values(), F.lit(1).alias("events")))
    scans = [Scan(name, F.col(delta), cast=TOTAL.simpleString()) for name, delta in amounts.items()]
    run = prefix_scan(events.unionByName(asked, allowMissingColumns=True), _KEYS, "place",
                      [*scans, Scan("_seen", F.col("events"))])
    return (run.where(F.col("events").isNull() & (F.col("_seen") > 0))
            .select(*_KEYS, "place", *amounts, F.lit(None).cast("timestamp_ntz").alias("last_withdraw")))


def _since_withdrawal_at(asked: DataFrame, bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Since-withdrawal totals at the places asked for; no row where the member is not known yet."""
    asked = asked.where(F.col("scope") == SCOPE_SINCE_WITHDRAWAL)
    members = asked.select("username").distinct()
    bets, withdrawals = (events.join(members, "username", "left_semi").withColumn("seq", F.col("seq") * 2)
                         for events in (bets, withdrawals))
    first = W.member_timeline(bets, withdrawals).groupBy("username").agg(F.min("seq").alias("_first"))
    # A request is a bet of no type, which changes no total.
    requests = asked.select("username", F.col("place").alias("seq"))
    states = W.running_since_withdrawal(bets.unionByName(requests, allowMissingColumns=True), withdrawals)
    return (states.where(F.col("seq") % 2 != 0).join(first, "username").where(F.col("_first") < F.col("seq"))
            .select(F.lit(SCOPE_SINCE_WITHDRAWAL).alias("scope"), F.lit(EVER).alias("period_start"), "username",
                    F.col("seq").alias("place"), "valid_bet_amount", "settle",
                    F.lit(0).cast(TOTAL).alias("win_loss"), "last_withdraw"))
