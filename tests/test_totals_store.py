"""Stored totals: batches rewrite only the parts they change (members and amounts are made up)."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

from wagerwatch.sources import store, totals

COLUMNS = "username string, period_start date, valid_bet_amount decimal(28,4)"
KEYS = ["period_start", "username"]


def _rows(spark, values):
    return spark.createDataFrame([(name, dt.date(2026, month, 1), Decimal(v)) for name, month, v in values], COLUMNS)


def _stored(table):
    return sorted((r.username, r.period_start.month, int(r.valid_bet_amount)) for r in table.collect())


def test_a_batch_rewrites_the_parts_of_its_members(spark, tmp_path):
    root = str(tmp_path / "t")
    first = [(f"m{i}", month, i) for i in range(200) for month in (6, 7)]
    assert totals.read(spark, root) is None
    assert totals.upsert(_rows(spark, first), root, 0, KEYS)
    before = {os.path.join(folder, f) for folder, _, files in os.walk(f"{root}/parts") for f in files}
    assert totals.upsert(_rows(spark, [("m7", 7, 1000)]), root, 1, KEYS)
    new = {os.path.join(folder, f) for folder, _, files in os.walk(f"{root}/parts") for f in files} - before
    assert len({os.path.dirname(f) for f in new if f.endswith(".parquet")}) == 1
    expected = sorted([r for r in first if r[:2] != ("m7", 7)] + [("m7", 7, 1000)])
    assert _stored(totals.read(spark, root)) == expected
    assert not totals.upsert(_rows(spark, [("m7", 7, 5)]), root, 1, KEYS)
    assert totals.upsert(_rows(spark, []), root, 2, KEYS)
    assert _stored(totals.read(spark, root)) == expected


def test_a_write_that_stopped_midway_is_applied_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    totals.upsert(_rows(spark, [("a", 6, 1), ("b", 6, 2)]), root, 0, KEYS)

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(totals.store, "write_snapshot", stopped)
        try:
            totals.upsert(_rows(spark, [("a", 6, 10)]), root, 1, KEYS)
        except InterruptedError:
            pass
    assert _stored(totals.read(spark, root)) == [("a", 6, 1), ("b", 6, 2)]
    assert totals.upsert(_rows(spark, [("a", 6, 10)]), root, 1, KEYS)
    assert _stored(totals.read(spark, root)) == [("a", 6, 10), ("b", 6, 2)]
    assert store.complete_versions(spark, root) == [0, 1]


def test_a_lookup_opens_its_members_part_only(spark, tmp_path):
    root = str(tmp_path / "t")
    totals.upsert(_rows(spark, [(f"m{i}", month, i) for i in range(500) for month in (6, 7)]), root, 0, KEYS)
    asked = spark.createDataFrame([("m42", dt.date(2026, 7, 1))], "username string, period_start date")
    found = totals.read(spark, root, asked)
    files = found.inputFiles()
    assert len(files) == 1 < len(totals.read(spark, root).inputFiles())
    assert _stored(found.where("username = 'm42'")) == [("m42", 7, 42)]
    names = pq.read_table(files[0].removeprefix("file://"), partitioning=None)["username"].to_pylist()
    assert names == sorted(names)
