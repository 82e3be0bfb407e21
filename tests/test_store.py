"""Snapshot versions, idempotent upserts and appends (rows made up for the tests)."""

import os
import tempfile
from decimal import Decimal

from wagerwatch.sources import store

SCHEMA = "username string, valid_bet_amount decimal(28,4)"


def _rows(df):
    return sorted((r[0], r[1]) for r in df.collect())


def test_upsert_replaces_by_member_and_skips_replays(spark):
    root = tempfile.mkdtemp(prefix="snap-", dir=os.environ.get("TMPDIR", "/tmp")) + "/t"
    base = spark.createDataFrame([("a", Decimal(1)), ("b", Decimal(2)), ("Ä", Decimal(3))], SCHEMA)
    assert store.write_snapshot(base, root, 0, "username")
    batch = spark.createDataFrame([("b", Decimal(20)), ("c", Decimal(30)), ("a ", Decimal(9))], SCHEMA)
    assert store.upsert_snapshot(batch, root, 1)
    after = _rows(store.read_snapshot(spark, root))
    assert after == [("a", 1), ("a ", 9), ("b", 20), ("c", 30), ("Ä", 3)]
    other = spark.createDataFrame([("a", Decimal(100))], SCHEMA)
    assert not store.upsert_snapshot(other, root, 1)
    assert _rows(store.read_snapshot(spark, root)) == after
    assert store.upsert_snapshot(batch, root, 2)
    assert _rows(store.read_snapshot(spark, root)) == after
    assert store.complete_versions(spark, root) == [0, 1, 2]


def test_readers_ignore_incomplete_versions(spark):
    root = tempfile.mkdtemp(prefix="snap-", dir="/tmp") + "/t"
    store.write_snapshot(spark.createDataFrame([("a", Decimal(1))], SCHEMA), root, 3)
    attempt = store.version_path(root, 7) + "/attempt=unfinished"
    os.makedirs(attempt)
    # a made-up, deliberately truncated file standing for a version still being written
    with open(attempt + "/part-0.parquet", "wb") as f:
        f.write(b"partial")
    assert store.latest_version(spark, root) == 3
    assert _rows(store.read_snapshot(spark, root)) == [("a", 1)]
    assert store.write_snapshot(spark.createDataFrame([("b", Decimal(2))], SCHEMA), root, 7)
    assert os.path.exists(attempt + "/part-0.parquet")
    assert _rows(store.read_snapshot(spark, root)) == [("b", 2)]


def test_append_new_adds_each_key_once(spark):
    path = tempfile.mkdtemp(prefix="log-", dir="/tmp") + "/alerts"
    rows = spark.createDataFrame([("lifetime", 1), ("monthly", 1), ("lifetime", 2)], "scope string, seq long")
    store.append_new(rows, path, ["scope", "seq"])
    store.append_new(rows, path, ["scope", "seq"])
    more = spark.createDataFrame([("lifetime", 2), ("daily", 5)], "scope string, seq long")
    store.append_new(more, path, ["scope", "seq"])
    assert sorted(tuple(r) for r in store.read_appended(spark, path).collect()) == [
        ("daily", 5), ("lifetime", 1), ("lifetime", 2), ("monthly", 1)]
