"""Stored totals, kept in parts so that a batch of changes rewrites only the parts it touches.

A part holds the members of one hash bucket and, in tables with periods, the periods that
begin in one month.  It is a Parquet folder sorted by member, so a lookup opens its member's part
and, by the names' bounds, few row groups of it.

Each batch writes the touched parts anew in one job and then a version of the table: a short
list of the folder that holds each part.  Readers follow the newest complete version, so they
never see half a batch, and a batch that stopped midway is applied again to what was before it.
The number of buckets is set when a table begins (``spark.wagerwatch.totalsBuckets``); choose it
so that a bucket is a file of a few hundred MB.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagerwatch.sources import store

BUCKETS_CONF = "spark.wagerwatch.totalsBuckets"
DEFAULT_BUCKETS = "8"
_LIST = "part string, folder string, buckets int, columns string"


class _Version:
    """The newest complete version of the table at `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        listed = store.read_snapshot(spark, root, _LIST)
        rows = listed.collect() if listed is not None else []
        self.folders = {r.part: r.folder for r in rows if r.part is not None}
        self.buckets = rows[0].buckets if rows else int(spark.conf.get(BUCKETS_CONF, DEFAULT_BUCKETS))
        self.schema = StructType.fromJson(json.loads(rows[0].columns)) if rows else None

    def part(self, columns: list[str]) -> Column:
        bucket = F.pmod(F.xxhash64("username"), F.lit(self.buckets))
        month = [F.date_format("period_start", "yyyy-MM")] if "period_start" in columns else []
        return F.concat_ws("-", *month, bucket)

    def touched(self, rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(self.part(rows.columns)).distinct().collect()]

    def read(self, parts: list[str]) -> DataFrame | None:
        if self.schema is None:
            return None
        folders = [f"{self.root}/parts/{self.folders[p]}" for p in parts if p in self.folders]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def read(spark: SparkSession, root: str, of: DataFrame | None = None) -> DataFrame | None:
    """The stored totals, or None while there are none.

    With `of`, rows that have the table's username and period_start columns, only the parts
    that those rows fall into are read.
    """
    version = _Version(spark, root)
    return version.read(list(version.folders) if of is None or version.schema is None else version.touched(of))


def read_member(spark: SparkSession, root: str, username: str) -> DataFrame | None:
    """The stored rows of one member, or None while there are no totals.

    Only the parts of the member's bucket are opened, and as they are sorted by member, only
    the row groups whose names lie around this one.
    """
    version = _Version(spark, root)
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(username)), F.lit(version.buckets))).first()[0]
    own = version.read([part for part in version.folders if part.rsplit("-", 1)[-1] == str(bucket)])
    return None if own is None else own.where(F.col("username") == username)


def upsert(rows: DataFrame, root: str, batch_id: int, keys: list[str] | None = None) -> bool:
    """Puts `rows` in the place of stored ones with the same `keys`; a batch that is stored is skipped."""
    spark, keys = rows.sparkSession, keys or ["username"]
    if store.is_complete(spark, store.version_path(root, batch_id)):
        return False
    version = _Version(spark, root)
    rows = rows.persist()  # used three times below
    touched = version.touched(rows)
    previous, merged = version.read(touched), rows
    if previous is not None:
        merged = previous.join(rows.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(rows)
    attempt = f"attempt={uuid.uuid4().hex}"
    (merged.withColumn("part", version.part(rows.columns)).hint("rebalance", "part")
     .sortWithinPartitions("part", "username").write.partitionBy("part").parquet(f"{version.root}/parts/{attempt}"))
    folders = version.folders | {part: f"{attempt}/part={part}" for part in touched}
    columns = (version.schema or rows.schema).json()
    listed = [(part, folder, version.buckets, columns) for part, folder in {None: None, **folders}.items()]
    store.write_snapshot(spark.createDataFrame(listed, _LIST).coalesce(1), root, batch_id)
    rows.unpersist()
    return True
