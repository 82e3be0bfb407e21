"""Reports built on the totals, resets and alerts."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.config import BET_SETTLED, SCOPE_DAILY, SCOPE_LIFETIME, SCOPE_MONTHLY
from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.plans.periods import day_filter, month_filter
from wagerwatch.sources.schemas import TOTAL


def scope_totals_one_pass(bets: DataFrame, as_of: _dt.date) -> DataFrame:
    """Lifetime, month and day totals per member from one scan and one shuffle.

    Conditional sums replace three separate aggregations; in_month / in_day tell
    whether the member had any kept event in that scope (zero-adding ones count).
    """
    deltas = D.kept_deltas(bets, "settle_time")
    in_month = month_filter(as_of)
    in_day = day_filter(as_of)

    def s(col: str, cond=None):
        value = F.col(col) if cond is None else F.when(cond, F.col(col))
        return F.sum(value).cast(TOTAL)

    return deltas.groupBy("username").agg(
        s("d_stake").alias("lifetime_stake"), s("d_payout").alias("lifetime_payout"),
        s("d_win_loss").alias("lifetime_win_loss"),
        s("d_stake", in_month).alias("month_stake"), s("d_payout", in_month).alias("month_payout"),
        s("d_win_loss", in_month).alias("month_win_loss"),
        s("d_stake", in_day).alias("day_stake"), s("d_payout", in_day).alias("day_payout"),
        s("d_win_loss", in_day).alias("day_win_loss"),
        F.max(F.coalesce(in_month, F.lit(False))).alias("in_month"),
        F.max(F.coalesce(in_day, F.lit(False))).alias("in_day"))


def totals_by_scope(bets: DataFrame, as_of: _dt.date) -> DataFrame:
    """Lifetime, month and day totals as rows (scope, username, ...), from one aggregation."""
    def row(scope: str, prefix: str, present: Column):
        return F.when(present, F.struct(
            F.lit(scope).alias("scope"), F.col(f"{prefix}_stake").alias("valid_bet_amount"),
            F.col(f"{prefix}_payout").alias("settle"), F.col(f"{prefix}_win_loss").alias("win_loss")))

    rows = F.array_compact(F.array(row(SCOPE_LIFETIME, "lifetime", F.lit(True)),
                                   row(SCOPE_MONTHLY, "month", F.col("in_month")),
                                   row(SCOPE_DAILY, "day", F.col("in_day"))))
    return (scope_totals_one_pass(bets, as_of).select("username", F.inline(rows))
            .select("scope", "username", "valid_bet_amount", "settle", "win_loss"))


def member_risk_profile(scopes: DataFrame, since: DataFrame, lifetime_alerts: DataFrame) -> DataFrame:
    """One row per member with lifetime, month, day and since-withdrawal figures."""
    alert_counts = lifetime_alerts.groupBy("username").agg(F.count(F.lit(1)).alias("lifetime_alerts"))
    return (scopes
            .join(since.select("username", F.col("valid_bet_amount").alias("since_stake"),
                               F.col("settle").alias("since_payout"), "last_withdraw"), "username", "left")
            .join(alert_counts, "username", "left")
            .select("username", "lifetime_stake", "lifetime_payout", "lifetime_win_loss",
                    F.when(F.col("in_month"), F.col("month_stake")).alias("month_stake"),
                    F.when(F.col("in_month"), F.col("month_payout")).alias("month_payout"),
                    F.when(F.col("in_day"), F.col("day_stake")).alias("day_stake"),
                    F.when(F.col("in_day"), F.col("day_payout")).alias("day_payout"),
                    "since_stake", "since_payout", "last_withdraw",
                    F.coalesce(F.col("lifetime_alerts"), F.lit(0)).cast("long").alias("lifetime_alerts")))


def first_breach_per_member(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("scope", "username").agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("alerts"))


def alert_counts_by_day(alerts_with_ts: DataFrame) -> DataFrame:
    return (alerts_with_ts.withColumn("alert_date", P.local_date(F.col("record_ts")))
            .groupBy("scope", "alert_date")
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("username").alias("members")))


def threshold_version_alerts(alerts_with_version: DataFrame) -> DataFrame:
    return (alerts_with_version.groupBy(F.col("version_seq").alias("seq"), "reward_bet")
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("username").alias("members")))


def platform_totals_by_month(by_month: DataFrame) -> DataFrame:
    return by_month.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("valid_bet_amount").cast(TOTAL).alias("valid_bet_amount"),
        F.sum("settle").cast(TOTAL).alias("settle"),
        F.sum("win_loss").cast(TOTAL).alias("win_loss"))


def top_winners_by_month(by_month: DataFrame, k: int = 10) -> DataFrame:
    """The k members who won most in each month; Spark cuts each partition to k rows before it shuffles."""
    best_first = Window.partitionBy("period_start").orderBy(F.col("win_loss").desc(), "username")
    return (by_month.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("period_start", "rank", "username", "win_loss"))


def negative_since_withdrawal(since: DataFrame) -> DataFrame:
    return (since.where((F.col("valid_bet_amount") < 0) | (F.col("settle") < 0))
            .select("username", "valid_bet_amount", "settle", "last_withdraw"))


def repeated_settlements(bets: DataFrame) -> DataFrame:
    """Bet tickets settled more than once for the same member."""
    settled = bets.where(D.is_kept() & (F.col("event_type") == F.lit(BET_SETTLED)))
    return (settled.groupBy("bet_no", "username")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"))
            .where(F.col("deliveries") >= 2))


def orphan_withdrawals(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Withdrawals naming a member that appears in no bet event (exact match)."""
    bettors = bets.where(F.col("username").isNotNull()).select("username").distinct()
    return (withdrawals.where(F.col("username").isNotNull())
            .join(bettors, "username", "left_anti")
            .select("seq", "username", "finished_time"))


def daily_active_members_approx(bets: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members settling on each local day."""
    day = P.settle_day(F.col("settle_time"))
    return (bets.where(F.col("username").isNotNull())
            .select(day.alias("day"), "username").where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.approx_count_distinct("username", relative_error).cast("double").alias("approx_members")))


def daily_restatement(bets: DataFrame) -> DataFrame:
    """Daily totals that events recorded after the day's end have changed, with those events' share."""
    day = P.settle_day(F.col("settle_time"))
    late = P.local_date(F.col("record_ts")) > F.col("period_start")
    amounts = {"valid_bet_amount": "d_stake", "settle": "d_payout", "win_loss": "d_win_loss"}
    changed = reduce(lambda a, b: a | b, (F.col(f"late_{name}") != 0 for name in amounts))
    return (D.kept_deltas(bets, "record_ts", "settle_time").withColumn("period_start", day)
            .where(F.col("period_start").isNotNull())
            .groupBy("username", "period_start").agg(
                *(F.sum(delta).cast(TOTAL).alias(name) for name, delta in amounts.items()),
                *(F.sum(F.when(late, F.col(delta)).otherwise(0)).cast(TOTAL).alias(f"late_{name}")
                  for name, delta in amounts.items()))
            .where(changed))


def cancellation_audit(bets: DataFrame) -> DataFrame:
    """Cancelled tickets whose events do not cancel out, with what they still add to the totals."""
    return (D.kept_deltas(bets, "bet_no").where(F.col("bet_no").isNotNull())
            .groupBy("username", "bet_no").agg(
                F.count_if(D.is_settled()).alias("settlements"), F.count_if(D.is_canceled()).alias("cancellations"),
                F.sum("d_stake").cast(TOTAL).alias("valid_bet_amount"),
                F.sum("d_payout").cast(TOTAL).alias("settle"),
                F.sum("d_win_loss").cast(TOTAL).alias("win_loss"))
            .where((F.col("cancellations") > 0) & (
                (F.col("valid_bet_amount") != 0) | (F.col("settle") != 0) | (F.col("win_loss") != 0))))
