"""Deltas, lifetime totals and running totals of bet events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwatch.functions import deltas as D
from wagerwatch.functions.ratio import payout_ratio
from wagerwatch.operators.prefix import Chunking, Scan, prefix_scan
from wagerwatch.sources.schemas import TOTAL

TOTAL_COLUMNS = ["valid_bet_amount", "settle", "win_loss"]


def bet_deltas(bets: DataFrame) -> DataFrame:
    """Every kept bet event with its signed deltas (zero-adding events included)."""
    return D.kept_deltas(bets)


def invalid_bet_events(bets: DataFrame) -> DataFrame:
    """Events naming a member whose amounts are too incomplete to apply."""
    return (bets.where(F.col("username").isNotNull() & D.is_rejected())
            .select("seq", "username", "event_type"))


def rejected_with_reason(bets: DataFrame) -> DataFrame:
    """Rejected events with all their columns and a reason, for quarantine and repair."""
    return (bets.where(F.col("username").isNotNull() & D.is_rejected())
            .withColumn("reason", D.reject_reason()))


def sum_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of d_stake, d_payout, d_win_loss per `keys` as the three total columns.

    A hash aggregate with map-side partial sums: a hot member is pre-summed in every
    input partition before the shuffle, so skew costs one row per partition.
    """
    return deltas.groupBy(*keys).agg(
        F.sum("d_stake").cast(TOTAL).alias("valid_bet_amount"),
        F.sum("d_payout").cast(TOTAL).alias("settle"),
        F.sum("d_win_loss").cast(TOTAL).alias("win_loss"))


def lifetime_totals(bets: DataFrame) -> DataFrame:
    return sum_deltas(bet_deltas(bets), ["username"])


def with_payout_ratio(totals: DataFrame) -> DataFrame:
    return totals.withColumn("payout_ratio", payout_ratio(F.col("settle"), F.col("valid_bet_amount")))


def running_scans(stake: str = "d_stake", payout: str = "d_payout",
                  win_loss: str | None = "d_win_loss") -> list[Scan]:
    scans = [Scan("valid_bet_amount", F.col(stake), "sum", True, "decimal(28,4)"),
             Scan("settle", F.col(payout), "sum", True, "decimal(28,4)")]
    if win_loss:
        scans.append(Scan("win_loss", F.col(win_loss), "sum", True, "decimal(28,4)"))
    return scans


def running_totals(deltas: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Member totals after every kept event, in seq order, with the payout ratio."""
    run = prefix_scan(deltas, ["username"], "seq", running_scans(), chunking)
    return (run.select("seq", "username", *TOTAL_COLUMNS)
            .withColumn("payout_ratio", payout_ratio(F.col("settle"), F.col("valid_bet_amount"))))
