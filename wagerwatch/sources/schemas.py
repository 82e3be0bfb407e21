"""Declared schemas of the input tables and of the raw-topic JSON payloads."""

from pyspark.sql.types import (BinaryType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

MONEY = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)

BET_EVENTS = StructType([
    StructField("seq", LongType()),
    StructField("username", StringType()),
    StructField("record_ts", TimestampType()),
    StructField("event_type", StringType()),
    StructField("bet_no", StringType()),
    StructField("platform_code", StringType()),
    StructField("game_code", StringType()),
    StructField("bet_amount", MONEY),
    StructField("valid_bet_amount", MONEY),
    StructField("settle", MONEY),
    StructField("win_loss", MONEY),
    StructField("settle_diff", MONEY),
    StructField("bet_time", TimestampNTZType()),
    StructField("settle_time", TimestampNTZType()),
])

WITHDRAWALS = StructType([
    StructField("seq", LongType()),
    StructField("username", StringType()),
    StructField("record_ts", TimestampType()),
    StructField("withdraw_no", StringType()),
    StructField("amount", MONEY),
    StructField("finished_time", TimestampNTZType()),
])

TOPIC_MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

LOOKUP_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("store", StringType()),
    StructField("username", StringType()),
])

RISK_CONFIG = StructType([
    StructField("seq", LongType()),
    StructField("record_ts", TimestampType()),
    StructField("type", IntegerType()),
    StructField("reward_bet", IntegerType()),
])

RISK_DEFAULTS = StructType([
    StructField("type", IntegerType()),
    StructField("reward_bet", IntegerType()),
])

TABLE_SCHEMAS = {
    "bet_events": BET_EVENTS,
    "withdrawals": WITHDRAWALS,
    "topic_messages": TOPIC_MESSAGES,
    "lookup_requests": LOOKUP_REQUESTS,
    "risk_config": RISK_CONFIG,
    "risk_defaults": RISK_DEFAULTS,
}

# Expected JSON field types of each raw topic: "string", "number", "time" or "integer".
# Fields not listed are ignored; a listed field that is present with another type
# makes the message undecodable.
BET_FIELDS = {
    "betNo": "string", "username": "string", "eventType": "string",
    "betAmount": "number", "validBetAmount": "number", "settle": "number",
    "winLoss": "number", "settleDiff": "number",
    "betTime": "time", "settleTime": "time",
}
WITHDRAW_FIELDS = {
    "withdrawNo": "string", "username": "string", "amount": "number", "finishedTime": "time",
}
CONFIG_FIELDS = {"type": "integer", "rewardBet": "integer", "id": "integer"}

TOPIC_FIELDS = {"bet_record": BET_FIELDS, "withdraw": WITHDRAW_FIELDS, "risk_config": CONFIG_FIELDS}
