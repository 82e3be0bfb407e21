"""Bets and withdrawals matched as streams; the withdrawals are made from bets, so that many match."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.plans import withdrawals as W
from wagerwatch.sources import schemas
from wagerwatch.sources.tables import RiskTables
from wagerwatch.streaming import jobs as streams


def test_partners_meet_whichever_comes_first_and_after_a_restart(spark, tmp_path):
    bets = RiskTables(spark, sf_dir("sf0.001")).bet_events().where("seq % 3 = 0")
    made = bets.where("seq % 5 = 0").select((-F.col("seq")).alias("seq"), "username", "record_ts")
    made = made.unionByName(made.where("seq % 2 = 0").withColumn("seq", F.col("seq") - 1))
    withdrawals = made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                for f in schemas.WITHDRAWALS.fields))
    expected = spark_rows(W.bet_withdrawal_pairs(bets, withdrawals))
    assert len(expected) > 50
    half = F.abs(F.col("seq")) > bets.agg(F.percentile("seq", 0.5)).first()[0]
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for early, late in ((half, ~half), (~half, half)):  # the sides arrive in opposite order
        bets.where(early).coalesce(1).write.mode("append").parquet(f"{tables}/bet_events.parquet")
        withdrawals.where(late).coalesce(1).write.mode("append").parquet(f"{tables}/withdrawals.parquet")
        pairs = streams.stream_bet_withdrawal_pairs(spark, tables, out)
    assert_same_rows(spark_rows(pairs), expected)
