"""Lookups on the stored totals, one answer row per request.

Usernames match exactly (no trimming or case folding).  A null, empty or unknown
member gets nulls, never zeros.  Requests are joined to member-level tables (one
row per key), so a member asked many times only skews the request side, which AQE
can split; the member tables themselves are aggregated with partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwatch.functions import periods as P
from wagerwatch.sources.schemas import TOTAL

STORES = ("lifetime", "since_withdrawal", "monthly", "daily")


def _requests(requests: DataFrame, store: str) -> DataFrame:
    return requests.where(F.col("store") == store)


def _answerable(username) -> F.Column:
    return username.isNotNull() & (username != "")


def lookup(requests: DataFrame, totals: DataFrame, value_cols: list[str],
           extra_keys: list[str] | None = None) -> DataFrame:
    """Left-joins requests to `totals` on username (and extra_keys) with exact matching."""
    keys = ["username", *(extra_keys or [])]
    right = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *value_cols)
    cond = _answerable(requests["username"])
    for k in keys:
        cond = cond & (requests[k] == right[f"_k_{k}"])
    return requests.join(right, cond, "left").drop(*[f"_k_{k}" for k in keys])


def asked_for(events: DataFrame, requests: DataFrame, store: str) -> DataFrame:
    """Only the events of members that requests of `store` name, so that only those are summed."""
    names = _requests(requests, store).where(_answerable(F.col("username"))).select("username").distinct()
    return events.join(names, "username", "left_semi")


def lookup_lifetime(requests: DataFrame, lifetime: DataFrame) -> DataFrame:
    return (lookup(_requests(requests, "lifetime"), lifetime, ["valid_bet_amount", "settle", "win_loss"])
            .select("request_id", "username", "valid_bet_amount", "settle", "win_loss"))


def lookup_since_withdrawal(requests: DataFrame, since: DataFrame) -> DataFrame:
    return (lookup(_requests(requests, "since_withdrawal"), since,
                   ["valid_bet_amount", "settle", "last_withdraw"])
            .select("request_id", "username", "valid_bet_amount", "settle", "last_withdraw"))


def lookup_monthly(requests: DataFrame, by_month: DataFrame) -> DataFrame:
    keyed = _requests(requests, "monthly").withColumn(
        "period_start", P.month_start(P.local_date(F.col("requested_at"))))
    return (lookup(keyed, by_month, ["valid_bet_amount", "settle", "win_loss"], ["period_start"])
            .select("request_id", "username", "period_start", "valid_bet_amount", "settle", "win_loss"))


def lookup_daily(requests: DataFrame, by_day: DataFrame) -> DataFrame:
    """The member's totals on the local date of each daily request."""
    keyed = _requests(requests, "daily").withColumn("period_start", P.local_date(F.col("requested_at")))
    return (lookup(keyed, by_day, ["valid_bet_amount", "settle", "win_loss"], ["period_start"])
            .select("request_id", "username", "period_start", "valid_bet_amount", "settle", "win_loss"))


def daily_report(requests: DataFrame, by_day: DataFrame) -> DataFrame:
    """Daily totals of all members for each local date a daily report was requested."""
    dates = (_requests(requests, "daily").select(P.local_date(F.col("requested_at")).alias("report_date"))
             .distinct())
    return (by_day.join(dates, by_day["period_start"] == dates["report_date"])
            .select("report_date", "username", "valid_bet_amount", "settle", "win_loss"))


def store_table(lifetime: DataFrame, since: DataFrame, by_month: DataFrame, by_day: DataFrame) -> DataFrame:
    """All four stores as one keyed table: (store, username, period_start) -> values."""
    none_date = F.lit(None).cast("date")
    none_ts = F.lit(None).cast("timestamp_ntz")
    cols = ["valid_bet_amount", "settle", "win_loss"]
    return (lifetime.select(F.lit("lifetime").alias("store"), "username", none_date.alias("period_start"),
                            *cols, none_ts.alias("last_withdraw"))
            .unionByName(since.select(F.lit("since_withdrawal").alias("store"), "username",
                                      none_date.alias("period_start"), *cols, "last_withdraw"))
            .unionByName(by_month.select(F.lit("monthly").alias("store"), "username", "period_start",
                                         *cols, none_ts.alias("last_withdraw")))
            .unionByName(by_day.select(F.lit("daily").alias("store"), "username", "period_start",
                                       *cols, none_ts.alias("last_withdraw"))))


def answer_requests(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Each request answered from its store (month/day picked by the request's local date)."""
    local = P.local_date(F.col("requested_at"))
    keyed = requests.withColumn("_period", F.when(F.col("store") == "monthly", P.month_start(local))
                                .when(F.col("store") == "daily", local))
    right = stores.select(F.col("store").alias("_s"), F.col("username").alias("_u"),
                          F.col("period_start").alias("_p"), "valid_bet_amount", "settle", "win_loss",
                          "last_withdraw")
    cond = (_answerable(keyed["username"]) & (keyed["store"] == right["_s"])
            & (keyed["username"] == right["_u"]) & keyed["_period"].eqNullSafe(right["_p"]))
    return (keyed.join(right, cond, "left")
            .select("request_id", "store", "username", F.col("valid_bet_amount").cast(TOTAL),
                    F.col("settle").cast(TOTAL), F.col("win_loss").cast(TOTAL), "last_withdraw"))
