"""Skew-safe running aggregates per key in arrival order.

A plain ``sum(x).over(Window.partitionBy(key).orderBy(seq))`` sends every row of a
key to one task; a member holding a third of all events would then be sorted and
scanned by a single core.  If every key has at most CHUNK_TARGET_ROWS rows, that window
is used as it is.  Otherwise the hot keys (more rows than that) are cut into
arrival-order chunks, seq ranges of their own sized to about CHUNK_TARGET_ROWS of
their rows, and all rows are scanned in bounded steps:

1. per (hot key, chunk) totals: a hash aggregate with map-side partial aggregation;
2. carry-in per (hot key, chunk): a running aggregate over the chunk totals of a key
   (one row per chunk, so even the hottest key is small here);
3. the scan inside each (key, chunk), where an ordinary key is one chunk, joined to its
   carry-in on (key, chunk); the join reuses the scan's partitioning, so rows are shuffled once.

The hot-key table holds at most rows / CHUNK_TARGET_ROWS entries, so it is
broadcast with a proven size bound; it is checkpointed to the shared folder rather
than collected.  Sums combine by addition and maxima by ``greatest``, both
associative, which makes the split exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.config import CHUNK_ROWS_CONF, CHUNK_TARGET_ROWS
from wagerwatch.session import new_run_dir, work_root

CHUNK = "_chunk"
_LOW, _WIDTH = "_chunk_low", "_chunk_width"


@dataclass(frozen=True)
class Scan:
    """One running aggregate: `how` is "sum" or "max"; nulls in `expr` are skipped.

    inclusive=True aggregates rows up to and including the current one; False stops
    at the previous row.  A sum over no rows is 0, a max over no rows is null.
    """

    name: str
    expr: Column
    how: str = "sum"
    inclusive: bool = True
    cast: str | None = None


@dataclass(frozen=True)
class Chunking:
    """Hot keys with their chunk origin and width: chunk = (order - low) div width.

    `hot` is None when no key exceeds the per-task bound; then every scan is a
    plain window per key.
    """

    keys: tuple[str, ...]
    hot: DataFrame | None = None

    @property
    def single(self) -> bool:
        return self.hot is None

    def tag(self, df: DataFrame) -> DataFrame:
        """Adds the chunk origin and width of hot keys (null for ordinary keys)."""
        if self.hot is None:
            return df.withColumn(_LOW, F.lit(None).cast("long")).withColumn(_WIDTH, F.lit(None).cast("long"))
        return df.join(F.broadcast(self.hot), list(self.keys), "left")

    def stored(self, df: DataFrame) -> DataFrame:
        """`df` written once and read back when keys are split, as each split scan reads its input twice."""
        if self.single:
            return df
        path = new_run_dir(df.sparkSession, "scanned")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    @staticmethod
    def chunk_of(order_col: str) -> Column:
        """Chunk number of a tagged row (exact integer division); 0 for ordinary keys."""
        return F.when(F.col(_WIDTH).isNull(), F.lit(0).cast("long")).otherwise(
            F.expr(f"(`{order_col}` - {_LOW}) div {_WIDTH}"))

    def with_chunk(self, df: DataFrame, order_col: str, name: str = CHUNK) -> DataFrame:
        """Adds the chunk number of every row as `name`."""
        return self.tag(df).withColumn(name, self.chunk_of(order_col)).drop(_LOW, _WIDTH)


def plan_chunking(df: DataFrame, order_col: str, keys: list[str] | tuple[str, ...] = ("username",),
                  target_rows: int | None = None) -> Chunking:
    """Finds the keys with more than `target_rows` rows and sizes their chunks.

    `target_rows` defaults to the session setting CHUNK_ROWS_CONF, else CHUNK_TARGET_ROWS.

    One aggregate per key (partial aggregation, so skew-safe) finds the largest key;
    only when it exceeds the bound are the few hot keys checkpointed to the shared
    folder.  Each hot key's seq range is cut into
    ceil(rows / target_rows) equal ranges.
    """
    if target_rows is None:
        target_rows = int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, None) or CHUNK_TARGET_ROWS)
    keys = tuple(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_lo"),
                                    F.max(order_col).alias("_hi"))
    hot = per_key.where(F.col("_n") > target_rows).select(
        *keys, F.col("_lo").alias(_LOW),
        F.greatest(F.lit(1).cast("long"),
                   F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(target_rows)))
                   .cast("long")).alias(_WIDTH))
    largest = per_key.agg(F.max("_n")).first()[0]
    if largest is None or largest <= target_rows:
        return Chunking(keys)
    work_root(df.sparkSession)
    return Chunking(keys, hot.checkpoint(eager=True))


def _agg(how: str, col: Column) -> Column:
    if how == "sum":
        return F.sum(col)
    if how == "max":
        return F.max(col)
    raise ValueError(f"unsupported running aggregate {how!r}")


def _finish(value: Column, scan: Scan) -> Column:
    if scan.cast:
        value = value.cast(scan.cast)
    return value.alias(scan.name)


def _plain_scan(df: DataFrame, keys: list[str], order_col: str, scans: list[Scan]) -> DataFrame:
    """The scans as one window per key, for keys whose rows fit a task."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    outputs = []
    for s in scans:
        value = _agg(s.how, s.expr).over(window.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1))
        if s.how == "sum":
            value = F.coalesce(value, F.lit(0))
        outputs.append(_finish(value, s))
    return df.select(*df.columns, *outputs)


def _chunked_scan(df: DataFrame, keys: list[str], order_col: str, scans: list[Scan], chunking: Chunking) -> DataFrame:
    """The scans per key and chunk, plus what the earlier chunks of a hot key carry in."""
    values = [f"_v{i}" for i in range(len(scans))]
    base = chunking.tag(df).select(*df.columns, _WIDTH, chunking.chunk_of(order_col).alias(CHUNK),
                                   *[s.expr.alias(v) for s, v in zip(scans, values)])

    totals = base.where(F.col(_WIDTH).isNotNull()).groupBy(*keys, CHUNK).agg(
        *[_agg(s.how, F.col(v)).alias(f"_t{i}") for i, (s, v) in enumerate(zip(scans, values))])
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, CHUNK, *[
        _agg(s.how, F.col(f"_t{i}")).over(earlier).alias(f"_c{i}") for i, s in enumerate(scans)])

    inside = Window.partitionBy(*keys, CHUNK).orderBy(order_col)
    local = base.select(*df.columns, CHUNK, *[
        _agg(s.how, F.col(v)).over(
            inside.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)).alias(f"_l{i}")
        for i, (s, v) in enumerate(zip(scans, values))])
    joined = local.join(carry, [*keys, CHUNK], "left")

    outputs = []
    for i, s in enumerate(scans):
        carry_in, own = F.col(f"_c{i}"), F.col(f"_l{i}")
        if s.how == "sum":
            value = F.coalesce(carry_in, F.lit(0)) + F.coalesce(own, F.lit(0))
        else:
            value = F.greatest(carry_in, own)
        outputs.append(_finish(value, s))
    return joined.select(*df.columns, *outputs)


def prefix_scan(df: DataFrame, keys: list[str], order_col: str, scans: list[Scan],
                chunking: Chunking | None = None) -> DataFrame:
    """Adds one column per Scan: the running aggregate per `keys` in `order_col` order.

    `keys` must be non-null and `order_col` unique within a key.
    """
    if chunking is None:
        chunking = plan_chunking(df, order_col, keys)
    if chunking.single:
        return _plain_scan(df, keys, order_col, scans)
    return _chunked_scan(df, keys, order_col, scans, chunking)
