"""Decoding of raw topic messages (Kafka-shaped rows: topic, partition, offset, key, value).

A message is one (topic, partition, offset); redelivered copies count once.  A value
is accepted when it is non-null, valid UTF-8 (one leading byte-order mark ignored)
JSON object text whose known fields have the expected types: numbers for amounts,
ISO-8601 local date-time text for times, text for strings, whole numbers for config
integers.  Null or missing fields are null; unknown fields are ignored.  Amounts are
rounded half-up to 4 decimals and time digits past microseconds are dropped.

Parsing uses Spark's VARIANT type (``try_parse_json``), so it stays in the JVM and
the type of every field can be checked without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwatch.functions import deltas as D
from wagerwatch.sources.schemas import TOPIC_FIELDS

BET_TOPIC = "bet_record"
WITHDRAW_TOPIC = "withdraw"
CONFIG_TOPIC = "risk_config"

STATUS_OK = "ok"
STATUS_REJECTED = "rejected"
STATUS_SKIPPED = "skipped"

# ISO-8601 local date-time: date, 'T', hours and minutes, optional seconds and fraction.
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"
_BOM = bytes.fromhex("efbbbf")


def _strict_json(text: Column) -> Column:
    """The parsed value, or null unless the text is exactly one JSON value.

    The parser stops after the first value; text after it breaks one of the two wrappers.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(whole, F.try_parse_json(text))


def _type_ok(doc: Column, field: str, kind: str) -> Column:
    t = F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))
    absent = t.isNull() | (t == "VOID")
    if kind == "string":
        ok = t == "STRING"
    elif kind == "number":
        ok = ((t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"))
              & F.try_variant_get(doc, f"$.{field}", "decimal(18,4)").isNotNull())
    elif kind == "integer":
        ok = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") & F.try_variant_get(doc, f"$.{field}", "int").isNotNull()
    elif kind == "time":
        text = F.try_variant_get(doc, f"$.{field}", "string")
        ok = (t == "STRING") & text.rlike(_ISO_LOCAL) & _to_local_time(text).isNotNull()
    else:
        raise ValueError(kind)
    return absent | ok


def _to_local_time(text: Column) -> Column:
    """ISO local date-time text as timestamp_ntz; digits past microseconds are dropped."""
    trimmed = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+$", "$1")
    return trimmed.try_cast("timestamp_ntz")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded: typed fields of all topics, accepted, status and reason.

    Each step is its own column so the JSON is parsed once per message, and copies of
    a message are removed only after decoding: the deduplicating aggregate is a
    barrier the optimizer cannot push the status filters of callers through, so the
    parse is never re-inlined into a filter.
    """
    # A field that is given twice counts with its last value.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.col("_doc")
    staged = (messages
              .withColumn("_body", F.when(F.substring("value", 1, 3) == F.lit(_BOM), F.expr("substring(value, 4)"))
                          .otherwise(F.col("value")))
              .withColumn("_text", F.col("_body").cast("string"))
              .withColumn("_json", F.when(F.is_valid_utf8(F.col("_text")), _strict_json(F.col("_text"))))
              .withColumn("_doc", F.when(F.schema_of_variant(F.col("_json")).startswith("OBJECT"), F.col("_json")))
              .drop("_body", "_text", "_json"))
    accepted = F.lit(False)
    for topic, fields in TOPIC_FIELDS.items():
        ok = doc.isNotNull()
        for field, kind in fields.items():
            ok = ok & _type_ok(doc, field, kind)
        accepted = F.when(F.col("topic") == topic, ok).otherwise(accepted)
    is_bet = F.col("topic") == BET_TOPIC
    is_withdraw = F.col("topic") == WITHDRAW_TOPIC
    typed = staged.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.when(is_bet, F.col("key").cast("string")).when(is_withdraw, _get("username", "string")).alias("username"),
        F.col("timestamp").alias("record_ts"),
        _get("eventType", "string").alias("event_type"),
        _money("validBetAmount").alias("valid_bet_amount"),
        _money("settle").alias("settle"),
        _money("winLoss").alias("win_loss"),
        _money("settleDiff").alias("settle_diff"),
        _time("settleTime").alias("settle_time"),
        _get("betNo", "string").alias("bet_no"),
        _money("betAmount").alias("bet_amount"),
        _time("betTime").alias("bet_time"),
        _get("withdrawNo", "string").alias("withdraw_no"),
        _money("amount").alias("amount"),
        _time("finishedTime").alias("finished_time"),
        _get("type", "int").alias("type"),
        _get("rewardBet", "int").alias("reward_bet"))
    breaks_rule = is_bet & F.col("accepted") & D.is_rejected()
    config_reset = (F.col("topic") == CONFIG_TOPIC) & F.col("value").isNull()
    no_member = (is_bet | is_withdraw) & F.col("username").isNull()
    reason = (F.when(config_reset, F.lit(None).cast("string"))
              .when(~F.col("accepted"), F.lit("undecodable"))
              .when(breaks_rule, F.lit("missing amount")))
    with_status = (typed.withColumn("reason", reason)
                   .withColumn("status", F.when(F.col("reason").isNotNull(), F.lit(STATUS_REJECTED))
                               .when(no_member & ~config_reset, F.lit(STATUS_SKIPPED))
                               .otherwise(F.lit(STATUS_OK))))
    # Raw bytes are kept only where the rejects table needs them, so the
    # deduplicating shuffle does not carry every message body.
    slim = with_status.select(
        *[c for c in with_status.columns if c not in ("timestamp", "key", "value")],
        F.when(F.col("status") == STATUS_REJECTED, F.col("value")).alias("value"))
    return slim.dropDuplicates(["topic", "partition", "offset"])


def _get(field: str, type_: str) -> Column:
    return F.try_variant_get(F.col("_doc"), f"$.{field}", type_)


def _money(field: str) -> Column:
    return _get(field, "decimal(18,4)")


def _time(field: str) -> Column:
    return _to_local_time(_get(field, "string"))


def decoded_bets(parsed: DataFrame) -> DataFrame:
    """Bet rows keyed by member that keep the amount rule."""
    return (parsed.where((F.col("topic") == BET_TOPIC) & (F.col("status") == STATUS_OK))
            .select("partition", "offset", "username", "record_ts", "event_type", "valid_bet_amount",
                    "settle", "win_loss", "settle_diff", "settle_time", "bet_no"))


def decoded_withdrawals(parsed: DataFrame) -> DataFrame:
    """Withdrawal rows keyed by the member named in the payload."""
    return (parsed.where((F.col("topic") == WITHDRAW_TOPIC) & (F.col("status") == STATUS_OK))
            .select("partition", "offset", "username", "record_ts", "withdraw_no", "amount", "finished_time"))


def decoded_config(parsed: DataFrame) -> DataFrame:
    """Config versions; a null message value gives null type and threshold (back to default)."""
    return (parsed.where((F.col("topic") == CONFIG_TOPIC) & (F.col("status") == STATUS_OK))
            .select("partition", "offset", "record_ts", "type", "reward_bet"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their raw bytes, unchanged, and the reason."""
    return (parsed.where(F.col("status") == STATUS_REJECTED)
            .select("topic", "partition", "offset", "value", "reason"))
