"""Raw topic ingestion (typed tables, statuses, rejects) and the totals export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwatch.plans import ledger
from wagerwatch.sources import topics
from wagerwatch.sources.export import totals_as_messages
from wagerwatch.sources.tables import RiskTables


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.parse_messages(RiskTables(spark, tables_dir).topic_messages())


def decode_bet_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bet rows from the raw bet topic."""
    return topics.decoded_bets(_parsed(spark, tables_dir))


def decode_withdraw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed withdrawal rows keyed by the member named in the payload."""
    return topics.decoded_withdrawals(_parsed(spark, tables_dir))


def decode_config_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold-change versions from the raw config topic."""
    return topics.decoded_config(_parsed(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable messages and bets breaking the amount rule, with raw bytes."""
    return topics.rejected(_parsed(spark, tables_dir)).drop("reason")


def message_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct raw message: ok, rejected or skipped."""
    return _parsed(spark, tables_dir).select("topic", "partition", "offset", "status")


def export_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals as keyed JSON messages."""
    return totals_as_messages(ledger.lifetime_totals(RiskTables(spark, tables_dir).bet_events()))
