"""Small input tables built inside the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from wagerwatch.sources import schemas

EPOCH = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def dec(v):
    return None if v is None or v == "" else Decimal(str(v))


def ntz(v):
    return None if v in (None, "") else _dt.datetime.fromisoformat(v)


def bets_df(spark, rows):
    """rows: (seq, username, event_type, valid, settle, win_loss, settle_diff, settle_time[, ms])."""
    out = []
    for r in rows:
        seq, user, et, valid, settle, wl, diff, st = r[:8]
        ms = r[8] if len(r) > 8 else seq
        out.append((seq, user, EPOCH + _dt.timedelta(milliseconds=ms), et, f"T{seq}", "P", "G",
                    dec(valid), dec(valid), dec(settle), dec(wl), dec(diff), ntz(st), ntz(st)))
    return spark.createDataFrame(out, schemas.BET_EVENTS)


def withdrawals_df(spark, rows):
    """rows: (seq, username, finished_time[, ms])."""
    out = []
    for r in rows:
        seq, user, ft = r[:3]
        ms = r[3] if len(r) > 3 else seq
        out.append((seq, user, EPOCH + _dt.timedelta(milliseconds=ms), f"W{seq}", Decimal("1.0000"), ntz(ft)))
    return spark.createDataFrame(out, schemas.WITHDRAWALS)


def config_df(spark, rows):
    """rows: (seq, record_ts as ISO text in UTC, type, reward_bet)."""
    out = [(s, _dt.datetime.fromisoformat(ts).replace(tzinfo=_dt.timezone.utc), t, rb) for s, ts, t, rb in rows]
    return spark.createDataFrame(out, schemas.RISK_CONFIG)


def defaults_df(spark, rows=((0, 3), (1, 5))):
    return spark.createDataFrame(list(rows), schemas.RISK_DEFAULTS)
