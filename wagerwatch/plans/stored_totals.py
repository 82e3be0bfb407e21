"""Stored totals tables, brought up to date from new events and the stored rows alone.

* lifetime and period totals: previous row + the new events' sums, per member (and period);
* since-withdrawal totals: if the new events hold a withdrawal later than the stored
  last_withdraw, the member restarts from the bets after the last reset; otherwise the
  sums are added.

Events must be loaded in seq order per member, load by load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.functions import deltas as D
from wagerwatch.plans import ledger, lookups, periods
from wagerwatch.plans.withdrawals import last_resets
from wagerwatch.sources import store
from wagerwatch.sources import totals as stored
from wagerwatch.sources.schemas import TOTAL

_AMOUNTS = ["valid_bet_amount", "settle", "win_loss"]
_MEMBER_COLUMNS = (f"scope string, period_start date, username string, "
                   f"{', '.join(f'{c} {TOTAL.simpleString()}' for c in _AMOUNTS)}, last_withdraw timestamp_ntz")
_SUMS = {
    "lifetime": (ledger.lifetime_totals, ["username"]),
    "monthly": (periods.totals_by_month, ["period_start", "username"]),
    "daily": (periods.totals_by_day, ["period_start", "username"]),
}


def add_totals(previous: DataFrame | None, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `delta` with the previous totals of the same keys added."""
    if previous is None:
        return delta
    prev = previous.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in _AMOUNTS])
    joined = delta.join(prev, keys, "left")
    return joined.select(*keys, *[(F.coalesce(F.col(f"_p_{c}"), F.lit(0)) + F.col(c)).cast(TOTAL).alias(c)
                                  for c in _AMOUNTS])


def fold_since(previous: DataFrame | None, bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """New since-withdrawal rows of the members touched by this batch."""
    deltas = D.kept_deltas(bets).select("seq", "username", "d_stake", "d_payout")
    resets = last_resets(withdrawals)
    if previous is not None:
        prev = previous.select("username", F.col("valid_bet_amount").alias("_pv"), F.col("settle").alias("_ps"),
                               F.col("last_withdraw").alias("_pl"))
    else:
        prev = None
    touched = deltas.select("username").unionByName(
        withdrawals.where(F.col("username").isNotNull()).select("username")).distinct()
    batch = (touched.join(resets, "username", "left")
             .join(deltas.groupBy("username").agg(F.sum("d_stake").alias("_ts"), F.sum("d_payout").alias("_tp")),
                   "username", "left"))
    after = (deltas.join(resets.select("username", "reset_seq"), "username")
             .where(F.col("seq") > F.col("reset_seq"))
             .groupBy("username").agg(F.sum("d_stake").alias("_as"), F.sum("d_payout").alias("_ap")))
    batch = batch.join(after, "username", "left")
    if prev is not None:
        batch = batch.join(prev, "username", "left")
    else:
        batch = (batch.withColumn("_pv", F.lit(None).cast(TOTAL)).withColumn("_ps", F.lit(None).cast(TOTAL))
                 .withColumn("_pl", F.lit(None).cast("timestamp_ntz")))
    resets_now = F.col("last_withdraw").isNotNull() & (F.col("_pl").isNull() | (F.col("last_withdraw") > F.col("_pl")))
    zero = F.lit(0)
    return batch.select(
        "username",
        F.when(resets_now, F.coalesce("_as", zero))
         .otherwise(F.coalesce("_pv", zero) + F.coalesce("_ts", zero)).cast(TOTAL).alias("valid_bet_amount"),
        F.when(resets_now, F.coalesce("_ap", zero))
         .otherwise(F.coalesce("_ps", zero) + F.coalesce("_tp", zero)).cast(TOTAL).alias("settle"),
        F.lit(0).cast(TOTAL).alias("win_loss"),
        F.when(resets_now, F.col("last_withdraw")).otherwise(F.col("_pl")).alias("last_withdraw"))


def add_batch(sums: DataFrame, root: str, batch_id: int, keys: list[str]) -> None:
    """Adds a batch's sums to the stored totals at `root`, once."""
    if not store.is_complete(sums.sparkSession, store.version_path(root, batch_id)):
        sums = sums.persist()  # the parts to read are found before it is added
        stored.upsert(add_totals(stored.read(sums.sparkSession, root, sums), sums, keys), root, batch_id, keys)
        sums.unpersist()


def fold_since_batch(bets: DataFrame, withdrawals: DataFrame, root: str, batch_id: int) -> None:
    """Brings the stored since-withdrawal totals at `root` up to date with a batch's events, once."""
    if not store.is_complete(bets.sparkSession, store.version_path(root, batch_id)):
        members = bets.select("username").unionByName(withdrawals.select("username"))
        stored.upsert(fold_since(stored.read(bets.sparkSession, root, members), bets, withdrawals), root, batch_id)


def load_events(bets: DataFrame, withdrawals: DataFrame, out: str, load: int) -> None:
    """Adds new events to the four totals tables under `out`; repeating load number `load` changes nothing."""
    for name, (sums, keys) in _SUMS.items():
        add_batch(sums(bets), f"{out}/{name}_totals", load, keys)
    fold_since_batch(bets, withdrawals, f"{out}/since_withdrawal_totals", load)


def stored_tables(spark: SparkSession, out: str) -> DataFrame:
    """The four tables as one, keyed by store, username and period; a table not written yet has no rows."""
    amounts = ", ".join(f"{c} {TOTAL.simpleString()}" for c in _AMOUNTS)
    columns = {"lifetime": "", "since_withdrawal": ", last_withdraw timestamp_ntz",
               "monthly": ", period_start date", "daily": ", period_start date"}
    found = []
    for name, more in columns.items():
        table = stored.read(spark, f"{out}/{name}_totals")
        found.append(spark.createDataFrame([], f"username string, {amounts}{more}") if table is None else table)
    return lookups.store_table(*found)


def member_totals(spark: SparkSession, out: str, username: str) -> DataFrame:
    """All stored totals of one member: a row for each table, month and day that has any."""
    rows = spark.createDataFrame([], _MEMBER_COLUMNS)
    for name in ("lifetime", "monthly", "daily", "since_withdrawal"):
        own = stored.read_member(spark, f"{out}/{name}_totals", username)
        if own is not None:
            rows = rows.unionByName(own.withColumn("scope", F.lit(name)), allowMissingColumns=True)
    return rows
