"""Payout-ratio threshold versions: the latest one, their validity ranges, as-of lookup.

Any change replaces the threshold whatever its config type; a change with a null
threshold falls back to the type-0 default.  "In force" is decided by record_ts
(ties to the higher seq), so replays give the same answer.  Threshold changes are
operator actions, so the version table is small; the as-of join still measures it
before broadcasting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.config import DEFAULT_CONFIG_TYPE
from wagerwatch.operators.asof import asof_join, measure_versions


def default_threshold(defaults: DataFrame) -> Column:
    """The type-0 default threshold as a scalar subquery (risk_defaults has one row per type).

    Kept in the plan rather than collected, so using it costs no extra job.
    """
    return defaults.where(F.col("type") == DEFAULT_CONFIG_TYPE).select(F.max("reward_bet")).scalar()


def _value(default: Column | int | None) -> Column:
    return (default if isinstance(default, Column) else F.lit(default)).cast("int")


def latest_threshold(config: DataFrame, default: Column | int | None) -> DataFrame:
    """One row: the threshold after every change was received, and that change's seq."""
    return config.agg(
        F.coalesce(F.max_by("reward_bet", "seq"), _value(default)).alias("reward_bet"),
        F.max("seq").alias("seq"))


def threshold_history(config: DataFrame, default: Column | int | None) -> DataFrame:
    """Validity ranges [valid_from, valid_to) of every version in force, default first.

    Per record_ts only the highest seq is ever in force; valid_to is the next
    greater record_ts.  The default runs until the first change (null for ever).
    """
    dflt = _value(default)
    per_instant = (config.groupBy("record_ts")
                   .agg(F.max_by(F.struct("seq", "reward_bet"), "seq").alias("v"))
                   .select(F.col("v.seq").alias("seq"), F.col("record_ts").alias("valid_from"),
                           F.coalesce(F.col("v.reward_bet"), dflt).alias("reward_bet")))
    ordered = Window.orderBy("valid_from")
    versions = per_instant.select("seq", "valid_from",
                                  F.lead("valid_from").over(ordered).alias("valid_to"), "reward_bet")
    first = config.agg(F.min("record_ts").alias("valid_to")).select(
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to", dflt.alias("reward_bet"))
    return first.unionByName(versions)


class MeasuredHistory:
    """Threshold versions with their size, day span and lowest threshold, measured once."""

    def __init__(self, history: DataFrame):
        self.history = history
        self.stats, (self.lowest,) = measure_versions(history, "valid_from", "valid_to", F.min("reward_bet"))


def with_threshold(events: DataFrame, history: DataFrame | MeasuredHistory, ts_col: str = "record_ts",
                   version_col: str | None = None) -> DataFrame:
    """Adds reward_bet in force at each event's ts_col (and the version's seq if asked)."""
    measured = history if isinstance(history, MeasuredHistory) else MeasuredHistory(history)
    cols = ["valid_from", "valid_to", "reward_bet"] + (["seq"] if version_col else [])
    versions = measured.history.select(*cols)
    if version_col:
        versions = versions.withColumnRenamed("seq", version_col)
    return asof_join(events, ts_col, versions, stats=measured.stats)
