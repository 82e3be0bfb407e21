"""The live service on staged raw messages, compared with batch plans over the same messages."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.plans import alerts, ledger, periods
from wagerwatch.plans import thresholds as T
from wagerwatch.plans import withdrawals as W
from wagerwatch.sources import store, topics
from wagerwatch.sources.tables import RiskTables
from wagerwatch.streaming import jobs as streams

ALERT_COLUMNS = ["scope", "seq", "period_start", "username", "valid_bet_amount", "settle", "reward_bet"]


def _batch_results(tables):
    decoded = topics.parse_messages(tables.topic_messages()).where("status = 'ok'")
    arrival = Window.orderBy("record_ts", F.col("topic") != "risk_config", F.col("topic") != "bet_record",
                             "partition", "offset")
    events = decoded.withColumn("seq", F.row_number().over(arrival).cast("long")).persist()
    bets, withdrawals, config = (events.where(F.col("topic") == name) for name in ("bet_record", "withdraw", "risk_config"))
    found = [ledger.lifetime_totals(bets).withColumn("scope", F.lit("lifetime")),
             periods.totals_by_month(bets).withColumn("scope", F.lit("monthly")),
             periods.totals_by_day(bets).withColumn("scope", F.lit("daily")),
             W.since_withdrawal_totals(bets, withdrawals).withColumn("scope", F.lit("since_withdrawal"))]
    totals = found[1].unionByName(found[0], True).unionByName(found[2], True).unionByName(found[3], True)
    history = T.threshold_history(config, T.default_threshold(tables.risk_defaults()))
    return totals, alerts.alerts_in_periods(bets, history)


def test_three_batches_with_copies_and_a_rerun(spark, tmp_path):
    source = RiskTables(spark, sf_dir("sf0.01"))
    messages = source.topic_messages()
    cuts = messages.select(F.percentile(F.unix_micros("timestamp"), [0.3, 0.7])).first()[0]
    at = F.unix_micros("timestamp")
    staged, out = str(tmp_path / "tables"), str(tmp_path / "out")
    source.risk_defaults().write.parquet(f"{staged}/risk_defaults.parquet")
    copies = messages.where((at < cuts[0]) & (F.col("offset") % 5 == 0))
    for part in (messages.where(at < cuts[0]), messages.where((at >= cuts[0]) & (at < cuts[1])).unionByName(copies),
                 messages.where(at >= cuts[1])):
        part.coalesce(1).write.mode("append").parquet(f"{staged}/topic_messages.parquet")
        served = streams.live_risk_service(spark, staged, out)
    again = streams.live_risk_service(spark, staged, out)

    totals, fired = _batch_results(source)
    assert fired.count() > 0
    assert_same_rows(spark_rows(served), spark_rows(totals.select(served.columns)))
    assert_same_rows(spark_rows(again), spark_rows(served))
    raised = store.read_batches(spark, f"{out}/alerts")
    assert_same_rows(spark_rows(raised.select(ALERT_COLUMNS)), spark_rows(fired.select(ALERT_COLUMNS)))
