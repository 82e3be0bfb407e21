"""Jobs and streams that stop midway and go on; the events here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.jobs import pipelines
from wagerwatch.sources import store, topics, totals
from wagerwatch.streaming import jobs as streams


def test_append_goes_on_after_a_stopped_write(spark, tmp_path):
    path = f"{tmp_path}/table"
    os.makedirs(f"{path}/_temporary/0")
    rows = spark.range(5)
    rows.write.parquet(f"{path}/attempt=stopped")
    os.remove(f"{path}/attempt=stopped/_SUCCESS")
    for _ in range(2):
        store.append_new(rows, path, ["id"])
    assert sorted(r["id"] for r in store.read_appended(spark, path).collect()) == [0, 1, 2, 3, 4]


def test_every_threshold_change_is_kept(spark, tmp_path):
    tables = sf_dir("sf0.001")
    changes = spark.read.parquet(f"{tables}/risk_config.parquet")
    for _ in range(2):
        pipelines.threshold_listener_job(spark, tables, str(tmp_path))
    kept = store.read_appended(spark, f"{tmp_path}/threshold_versions")
    assert_same_rows(spark_rows(kept.where("seq is not null").select(changes.columns)), spark_rows(changes))
    assert kept.where("version = -1").count() == 1


def test_alerts_go_on_with_another_day_and_month(spark, tmp_path):
    tables = sf_dir("sf0.001")
    bets = spark.read.parquet(f"{tables}/bet_events.parquet")
    middle = bets.agg(F.percentile_approx("seq", 0.8)).first()[0]
    source, out = f"{tmp_path}/bets", f"{tmp_path}/out"
    days = dt.date(2026, 7, 20), dt.date(2026, 8, 15)
    for day, part in zip(days, ("seq <= {}", "seq > {}")):
        bets.where(part.format(middle)).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(bets.schema).parquet(source)
        streams.start_alerts(stream, tables, out, day).awaitTermination()
    found = store.read_batches(spark, f"{out}/alerts").where(F.col("seq") > middle)
    expected = pipelines.risk_alerts_job(spark, tables, f"{tmp_path}/batch", days[1]).where(F.col("seq") > middle)
    assert expected.where("scope = 'monthly'").count() > 0
    assert_same_rows(spark_rows(found.select(expected.columns)), spark_rows(expected))


def test_stream_totals_beyond_64_bit_units(spark, tmp_path):
    tables = sf_dir("sf0.001")
    schema = spark.read.parquet(f"{tables}/bet_events.parquet").schema
    big = {"username": "m", "event_type": "BET_SETTLED", "valid_bet_amount": "99999999999999.0000",
           "settle": "1.0000", "win_loss": "0.0000"}
    bets = spark.range(12).select(*(
        (F.col("id") if f.name == "seq" else F.lit(big.get(f.name))).cast(f.dataType).alias(f.name) for f in schema))
    bets.write.parquet(f"{tmp_path}/bets")
    withdrawals = spark.read.parquet(f"{tables}/withdrawals.parquet").limit(0)
    withdrawals.write.parquet(f"{tmp_path}/withdrawals")
    read = spark.readStream.schema(schema).parquet(f"{tmp_path}/bets")
    other = spark.readStream.schema(withdrawals.schema).parquet(f"{tmp_path}/withdrawals")
    streams.start_since_withdrawal(read, other, f"{tmp_path}/out").awaitTermination()
    (row,) = totals.read(spark, f"{tmp_path}/out/since_withdrawal_totals").collect()
    assert str(row["valid_bet_amount"]) == "1199999999999988.0000"


def test_only_whole_json_objects_with_fitting_amounts_decode(spark):
    good = '{"eventType":"BET_SETTLED","validBetAmount":1,"winLoss":2,"settle":3}'
    values = [good, good + "xyz", good + good, good.replace("3}", "3,\"settle\":4}"), good.replace("3}", "3e20}"),
              "[1]", good[:-1], good + ",{}"]
    rows = [("bet_record", 0, i, dt.datetime(2026, 7, 1), b"m", v.encode()) for i, v in enumerate(values)]
    parsed = topics.parse_messages(spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"))
    assert sorted(r["offset"] for r in parsed.where("status = 'ok'").collect()) == [0, 3]
