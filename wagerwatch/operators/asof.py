"""As-of join: gives each event the version of a slowly changing value in force at its time.

Versions are half-open validity ranges [valid_from, valid_to) that tile the time
line (null valid_from is "since always", null valid_to "until further notice").
Spark has no as-of join, and a bare range condition would plan a nested-loop join.
Instead each version is copied into the UTC day buckets it overlaps, and events are
equi-joined on their day bucket with the range as a residual condition; each event
then meets only the few versions touching its day.  Events outside the versions'
span are clamped into the first or last bucket, where the open-ended versions live.

The version table is broadcast only when its row count, measured first, is at most
MAX_BROADCAST_VERSIONS; a larger one is joined with a shuffle on the bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwatch.config import MAX_BROADCAST_VERSIONS, MICROS_PER_DAY

_BUCKET = "_day"


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("long")


@dataclass(frozen=True)
class VersionStats:
    """Row count and first/last UTC day touched by a version table's bounds."""

    count: int
    first_day: int
    last_day: int


def measure_versions(versions: DataFrame, valid_from: str = "valid_from", valid_to: str = "valid_to",
                     *extra: Column) -> tuple[VersionStats, list]:
    """One small aggregate over the versions: their stats plus the `extra` aggregates."""
    vf, vt = _day(F.col(valid_from)), _day(F.col(valid_to))
    row = versions.agg(F.count(F.lit(1)), F.min(vf), F.max(vf), F.min(vt), F.max(vt), *extra).first()
    count = row[0] or 0
    days = [d for d in row[1:5] if d is not None]
    first_day = int(min(days)) if days else 0
    last_day = int(max(days)) if days else first_day
    extras = list(row[5:])
    return VersionStats(count, first_day, last_day), extras


def asof_join(events: DataFrame, ts_col: str, versions: DataFrame,
              valid_from: str = "valid_from", valid_to: str = "valid_to",
              max_broadcast: int = MAX_BROADCAST_VERSIONS, stats: VersionStats | None = None) -> DataFrame:
    """events left-joined to the version whose [valid_from, valid_to) contains ts_col.

    Columns of `versions` other than the bounds are appended to each event.
    """
    if stats is None:
        stats, _ = measure_versions(versions, valid_from, valid_to)
    lo = F.lit(stats.first_day).cast("long")
    hi = F.lit(stats.last_day).cast("long")
    start = F.greatest(F.coalesce(_day(F.col(valid_from)), lo), lo)
    # valid_to is exclusive: a range ending exactly at midnight does not reach that day
    last = F.floor((F.unix_micros(F.col(valid_to)) - 1) / F.lit(float(MICROS_PER_DAY))).cast("long")
    end = F.greatest(F.least(F.coalesce(last, hi), hi), start)
    spread = (versions
              .withColumn(_BUCKET, F.explode(F.sequence(start, end)))
              .withColumnRenamed(valid_from, "_vf").withColumnRenamed(valid_to, "_vt"))
    if stats.count <= max_broadcast:
        spread = F.broadcast(spread)

    keyed = events.withColumn(_BUCKET, F.least(F.greatest(_day(F.col(ts_col)), lo), hi))
    ts = keyed[ts_col]
    cond = ((keyed[_BUCKET] == spread[_BUCKET])
            & (spread["_vf"].isNull() | (ts >= spread["_vf"]))
            & (spread["_vt"].isNull() | (ts < spread["_vt"])))
    value_cols = [c for c in versions.columns if c not in (valid_from, valid_to)]
    return keyed.join(spread, cond, "left").select(
        *[keyed[c] for c in events.columns], *[spread[c] for c in value_cols])
