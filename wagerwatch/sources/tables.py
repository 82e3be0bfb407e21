"""Reads the input tables with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwatch.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame with its declared schema.

    Column pruning and filters of the caller reach the Parquet scan, so reading the
    full declared schema here costs nothing for columns a plan does not use.
    """
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class RiskTables:
    """Lazily reads the six input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def bet_events(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "bet_events")

    def withdrawals(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "withdrawals")

    def topic_messages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "topic_messages")

    def lookup_requests(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "lookup_requests")

    def risk_config(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "risk_config")

    def risk_defaults(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "risk_defaults")
