"""Tables written by the jobs: versioned snapshots and append-only logs on plain Parquet.

Nothing is ever deleted or overwritten.  Every write goes to a fresh
``attempt=<id>`` folder; Spark's file committer writes ``_SUCCESS`` there only after
all files of the attempt are in place, so a table part is complete when one of its
attempts has it, and readers use complete attempts only.  A crashed attempt is left
behind untouched and simply ignored.

* Snapshot tables keep one complete copy per version under ``<root>/v=<version>``;
  readers take the newest complete version.  A version that is complete is never
  written again, which makes a replayed micro-batch (same version number) a no-op.
* Per-batch tables keep each micro-batch under ``<root>/batch_id=<id>``, written once,
  so the cost of a batch does not grow with the table.
* ``append_new`` adds only rows whose key is not stored yet, for jobs re-run on the
  same input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_WIDTH = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory() and status.getPath().getName().startswith(prefix))


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The first attempt folder under `path` whose write finished, or None."""
    for name in _subdirs(spark, path, "attempt="):
        attempt = f"{path.rstrip('/')}/{name}"
        if exists(spark, attempt + "/_SUCCESS"):
            return attempt
    return None


def is_complete(spark: SparkSession, path: str) -> bool:
    return complete_attempt(spark, path) is not None


def write_once(df: DataFrame, path: str, sort_key: str | None = None) -> bool:
    """Writes `df` as the content of `path` unless it is complete already; never deletes."""
    if is_complete(df.sparkSession, path):
        return False
    out = df.sortWithinPartitions(sort_key) if sort_key else df
    out.write.parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")
    return True


def read_once(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    attempt = complete_attempt(spark, path)
    if attempt is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(attempt)


# -- snapshot tables ---------------------------------------------------------------------

def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:0{_VERSION_WIDTH}d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under `root` whose write finished, ascending."""
    return [int(name[2:]) for name in _subdirs(spark, root, "v=")
            if is_complete(spark, f"{root.rstrip('/')}/{name}")]


def latest_version(spark: SparkSession, root: str) -> int | None:
    for name in reversed(_subdirs(spark, root, "v=")):
        if is_complete(spark, f"{root.rstrip('/')}/{name}"):
            return int(name[2:])
    return None


def next_version(spark: SparkSession, root: str) -> int:
    latest = latest_version(spark, root)
    return 0 if latest is None else latest + 1


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest complete version of a snapshot table, or None when there is none."""
    version = latest_version(spark, root)
    return None if version is None else read_once(spark, version_path(root, version), schema)


def write_snapshot(df: DataFrame, root: str, version: int, sort_key: str | None = None) -> bool:
    """Writes `df` as version `version`; returns False when that version already exists."""
    return write_once(df, version_path(root, version), sort_key)


def write_new_version(df: DataFrame, root: str, sort_key: str | None = None) -> DataFrame:
    """Writes `df` as the next version of `root` and returns it read back from storage."""
    spark = df.sparkSession
    version = next_version(spark, root)
    write_snapshot(df, root, version, sort_key)
    return read_once(spark, version_path(root, version))


def upsert_snapshot(batch: DataFrame, root: str, version: int, key: str | list[str] = "username") -> bool:
    """New version = previous version with the batch's keys replaced by the batch rows.

    Rows are matched on `key` exactly; members absent from the batch keep their row.
    Sorting by key within files lets point lookups skip row groups by min/max.
    """
    spark = batch.sparkSession
    if is_complete(spark, version_path(root, version)):
        return False
    keys = [key] if isinstance(key, str) else list(key)
    previous = read_snapshot(spark, root)
    if previous is None:
        return write_snapshot(batch, root, version, keys[-1])
    batch = batch.persist()  # used twice below
    merged = previous.join(batch.select(*keys), keys, "left_anti").select(*batch.columns).unionByName(batch)
    written = write_snapshot(merged, root, version, keys[-1])
    batch.unpersist()
    return written


# -- per-batch and append-only tables ------------------------------------------------------

def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def append_batch(rows: DataFrame, root: str, batch_id: int) -> bool:
    """Writes one micro-batch's rows under ``root/batch_id=<id>``; a committed batch is skipped."""
    return write_once(rows, batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All committed micro-batches of a per-batch table."""
    attempts = [a for a in (complete_attempt(spark, f"{root.rstrip('/')}/{name}")
                            for name in _subdirs(spark, root, "batch_id=")) if a]
    if not attempts:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*attempts)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Appends rows whose `keys` are not in the table at `path` yet (creates it if absent).

    Every append is an attempt of its own, so one that stopped midway counts for nothing
    and the next run writes its rows again.
    """
    stored = read_appended(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select(*keys), keys, "left_anti").select(*rows.columns)
    rows.write.parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows that append_new() has finished writing to `path`, or None."""
    attempts = [f"{path.rstrip('/')}/{name}" for name in _subdirs(spark, path, "attempt=")]
    attempts = [attempt for attempt in attempts if exists(spark, attempt + "/_SUCCESS")]
    return spark.read.parquet(*attempts) if attempts else None
