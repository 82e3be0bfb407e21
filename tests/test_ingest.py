"""Raw topic decoding compared with a row-by-row Python decoder of the same rules."""

import datetime as _dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.jobs import ingest, pipelines
from wagerwatch.jobs.totals import lifetime_totals
from wagerwatch.sources import schemas
from wagerwatch.streaming import jobs as streams

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
FOUR = Decimal("0.0001")


def _time(text):
    if text is None:
        return None
    head, _, frac = text.partition(".")
    if len(head) == 16:
        head += ":00"
    value = _dt.datetime.fromisoformat(head)
    return value.replace(microsecond=int((frac + "000000")[:6])) if frac else value


def _type_ok(value, kind):
    if value is None:
        return True
    if kind == "string":
        return isinstance(value, str)
    if kind == "number":
        return isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)
    if kind == "integer":
        return isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31
    if kind == "time":
        if not (isinstance(value, str) and ISO.match(value)):
            return False
        try:
            _time(value)
            return True
        except ValueError:
            return False
    raise ValueError(kind)


def _amount(v):
    return None if v is None else Decimal(str(v)).quantize(FOUR, rounding=ROUND_HALF_UP)


def decode(tables):
    table = pq.read_table(f"{tables}/topic_messages.parquet").to_pylist()
    seen, out = set(), {}
    for m in table:
        key = (m["topic"], m["partition"], m["offset"])
        if key in seen:
            continue
        seen.add(key)
        doc, value = None, m["value"]
        if value is not None:
            body = value[3:] if value.startswith(b"\xef\xbb\xbf") else value
            try:
                parsed = json.loads(body.decode("utf-8"), parse_float=Decimal)
                doc = parsed if isinstance(parsed, dict) else None
            except (UnicodeDecodeError, ValueError):
                doc = None
        fields = schemas.TOPIC_FIELDS.get(m["topic"], {})
        accepted = doc is not None and all(_type_ok(doc.get(f), k) for f, k in fields.items())
        if m["topic"] == "risk_config" and value is None:
            out[key] = ("ok", (m["partition"], m["offset"], m["timestamp"], None, None))
            continue
        if not accepted:
            out[key] = ("rejected", None)
            continue
        if m["topic"] == "bet_record":
            et = doc.get("eventType")
            vba, st, wl = (_amount(doc.get(f)) for f in ("validBetAmount", "settle", "winLoss"))
            if (et == "BET_SETTLED" and (vba is None or wl is None)) or \
                    (et == "BET_CANCELED" and (vba is None or st is None or wl is None)):
                out[key] = ("rejected", None)
            elif m["key"] is None:
                out[key] = ("skipped", None)
            else:
                out[key] = ("ok", (m["partition"], m["offset"], m["key"].decode("utf-8"), m["timestamp"], et, vba, st,
                                   wl, _amount(doc.get("settleDiff")), _time(doc.get("settleTime")),
                                   doc.get("betNo")))
        elif m["topic"] == "withdraw":
            if doc.get("username") is None:
                out[key] = ("skipped", None)
            else:
                out[key] = ("ok", (m["partition"], m["offset"], doc["username"], m["timestamp"],
                                   doc.get("withdrawNo"), _amount(doc.get("amount")),
                                   _time(doc.get("finishedTime"))))
        else:
            out[key] = ("ok", (m["partition"], m["offset"], m["timestamp"], doc.get("type"), doc.get("rewardBet")))
    return out, {k: m["value"] for m in table for k in [(m["topic"], m["partition"], m["offset"])]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    tables = sf_dir(request.param)
    return tables, *decode(tables)


def test_status(spark, case):
    tables, expected, _ = case
    assert_same_rows(spark_rows(ingest.message_status(spark, tables)),
                     [(*k, s) for k, (s, _) in expected.items()])
    assert_same_rows(spark_rows(pipelines.topic_ingest_job(spark, tables)),
                     [(*k, s) for k, (s, _) in expected.items()])


def test_stream_status(spark, case):
    tables, expected, _ = case
    assert_same_rows(spark_rows(streams.stream_decode_messages(spark, tables)),
                     [(*k, s) for k, (s, _) in expected.items()])


@pytest.mark.parametrize("topic,query", [("bet_record", ingest.decode_bet_messages),
                                         ("withdraw", ingest.decode_withdraw_messages),
                                         ("risk_config", ingest.decode_config_messages)])
def test_typed_rows(spark, case, topic, query):
    tables, expected, _ = case
    want = [row for (t, _, _), (s, row) in expected.items() if t == topic and s == "ok"]
    assert_same_rows(spark_rows(query(spark, tables)), want)


def test_rejects_keep_bytes(spark, case):
    tables, expected, raw = case
    want = [(*k, raw[k]) for k, (s, _) in expected.items() if s == "rejected"]
    assert_same_rows(spark_rows(ingest.rejected_messages(spark, tables)), want)


def test_export_round_trip(spark):
    tables = sf_dir("sf0.01")
    totals = {r["username"]: (r["valid_bet_amount"], r["settle"], r["win_loss"])
              for r in lifetime_totals(spark, tables).collect()}
    messages = ingest.export_totals(spark, tables).collect()
    assert len(messages) == len(totals)
    for m in messages:
        body = json.loads(m["value"], parse_float=Decimal)
        assert "lastWithdraw" in body and body["lastWithdraw"] is None
        assert (body["validBetAmount"], body["settle"], body["winLoss"]) == totals[m["key"]]
