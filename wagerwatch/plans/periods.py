"""Month and day scopes of the totals, for one as-of date or for every period.

Scopes hold settle_time strictly between two local midnights (an event exactly at
midnight belongs to no day, and on the 1st to no month) unless include_start is
set.  The scope filter is applied to the raw settle_time column so Parquet can skip
row groups outside it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.plans.ledger import sum_deltas


def month_filter(as_of: _dt.date, include_start: bool = False):
    start, end = P.month_bounds(as_of)
    return P.in_open_interval(F.col("settle_time"), start, end, include_start)


def day_filter(as_of: _dt.date, day_offset: int = 0, include_start: bool = False):
    start, end = P.day_bounds(as_of + _dt.timedelta(days=day_offset))
    return P.in_open_interval(F.col("settle_time"), start, end, include_start)


def scope_events(bets: DataFrame, scope) -> DataFrame:
    """Kept events inside a scope: seq, username, settle_time."""
    return bets.where(scope).where(D.is_kept()).select("seq", "username", "settle_time")


def scope_totals(bets: DataFrame, scope) -> DataFrame:
    return sum_deltas(D.kept_deltas(bets.where(scope)), ["username"])


def monthly_totals(bets: DataFrame, as_of: _dt.date, include_start: bool = False) -> DataFrame:
    return scope_totals(bets, month_filter(as_of, include_start))


def daily_totals(bets: DataFrame, as_of: _dt.date, day_offset: int = 0,
                 include_start: bool = False) -> DataFrame:
    return scope_totals(bets, day_filter(as_of, day_offset, include_start))


def totals_by_month(bets: DataFrame) -> DataFrame:
    """Totals per member and local month for every month in the data."""
    keyed = D.kept_deltas(bets, "settle_time").withColumn("period_start", P.settle_month(F.col("settle_time")))
    return (sum_deltas(keyed.where(F.col("period_start").isNotNull()), ["username", "period_start"])
            .select("username", "period_start", "valid_bet_amount", "settle", "win_loss"))


def totals_by_day(bets: DataFrame) -> DataFrame:
    """Totals per member and local day for every day in the data."""
    keyed = D.kept_deltas(bets, "settle_time").withColumn("period_start", P.settle_day(F.col("settle_time")))
    return (sum_deltas(keyed.where(F.col("period_start").isNotNull()), ["username", "period_start"])
            .select("username", "period_start", "valid_bet_amount", "settle", "win_loss"))


def period_bounds(requests: DataFrame) -> DataFrame:
    """Local date and month/day bounds of each distinct request instant."""
    d = P.local_date(F.col("requested_at"))
    return (requests.select("requested_at").distinct()
            .select("requested_at", d.alias("local_date"))
            .select("requested_at", "local_date",
                    F.trunc("local_date", "month").cast("timestamp_ntz").alias("month_start"),
                    F.add_months(F.trunc("local_date", "month"), 1).cast("timestamp_ntz").alias("month_end"),
                    F.col("local_date").cast("timestamp_ntz").alias("day_start"),
                    F.date_add("local_date", 1).cast("timestamp_ntz").alias("day_end")))


def lifetime_month_day_totals(bets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lifetime, per-month and per-day totals from one scan with grouping sets.

    One Expand feeds one aggregate (and one shuffle) for the three groupings, instead
    of three scans and three shuffles.  Period groups whose period is null (null or
    exactly-midnight settle times) are dropped; the lifetime grouping keeps every event.
    """
    keyed = D.kept_deltas(bets, "settle_time").select(
        "username", "d_stake", "d_payout", "d_win_loss",
        P.settle_month(F.col("settle_time")).alias("month"), P.settle_day(F.col("settle_time")).alias("day"))
    sums = [F.sum("d_stake").cast("decimal(28,4)").alias("valid_bet_amount"),
            F.sum("d_payout").cast("decimal(28,4)").alias("settle"),
            F.sum("d_win_loss").cast("decimal(28,4)").alias("win_loss")]
    grouped = (keyed.groupingSets([["username"], ["username", "month"], ["username", "day"]],
                                  "username", "month", "day")
               .agg(*sums, F.grouping_id().alias("_set")))
    # grouping_id bits: username, month, day (1 = rolled up)
    lifetime = grouped.where(F.col("_set") == 3).select("username", "valid_bet_amount", "settle", "win_loss")
    by_month = (grouped.where((F.col("_set") == 1) & F.col("month").isNotNull())
                .select("username", F.col("month").alias("period_start"), "valid_bet_amount", "settle", "win_loss"))
    by_day = (grouped.where((F.col("_set") == 2) & F.col("day").isNotNull())
              .select("username", F.col("day").alias("period_start"), "valid_bet_amount", "settle", "win_loss"))
    return lifetime, by_month, by_day
