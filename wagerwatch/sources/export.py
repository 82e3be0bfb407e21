"""Encodes member totals as keyed JSON messages for other services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_as_messages(totals: DataFrame) -> DataFrame:
    """key = username; value = JSON with validBetAmount, settle, winLoss, lastWithdraw.

    Amounts are written as JSON numbers; lastWithdraw is written even when null.
    """
    last = F.col("last_withdraw") if "last_withdraw" in totals.columns else F.lit(None).cast("timestamp_ntz")
    body = F.struct(F.col("valid_bet_amount").alias("validBetAmount"), F.col("settle").alias("settle"),
                    F.col("win_loss").alias("winLoss"), last.alias("lastWithdraw"))
    return totals.select(F.col("username").alias("key"),
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
