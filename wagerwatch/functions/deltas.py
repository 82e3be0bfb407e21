"""Signed changes of stake, payout and win/loss carried by one bet event.

| event type          | stake   | payout                  | win/loss |
| BET_SETTLED         | +valid  | +settle (null as 0)     | +win_loss |
| BET_UPDATE_SETTLE   | 0       | +settle_diff (null as 0)| 0        |
| BET_CANCELED        | -valid  | -settle                 | -win_loss |
| anything else, null | 0       | 0                       | 0        |

A settlement without stake or win/loss, or a cancellation missing any of its three
amounts, is rejected rather than silently changing the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwatch.config import BET_CANCELED, BET_SETTLED, BET_UPDATE_SETTLE
from wagerwatch.sources.schemas import MONEY


#: What the deltas of an event are made from.
EVENT_COLUMNS = ("event_type", "valid_bet_amount", "settle", "win_loss", "settle_diff")


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_settled(event_type: Column | str = "event_type") -> Column:
    return F.coalesce(_c(event_type) == F.lit(BET_SETTLED), F.lit(False))


def is_update(event_type: Column | str = "event_type") -> Column:
    return F.coalesce(_c(event_type) == F.lit(BET_UPDATE_SETTLE), F.lit(False))


def is_canceled(event_type: Column | str = "event_type") -> Column:
    return F.coalesce(_c(event_type) == F.lit(BET_CANCELED), F.lit(False))


def is_rejected(event_type: Column | str = "event_type",
                valid_bet_amount: Column | str = "valid_bet_amount",
                settle: Column | str = "settle",
                win_loss: Column | str = "win_loss") -> Column:
    """True for an event whose amounts are too incomplete to apply."""
    valid_bet_amount, settle, win_loss = _c(valid_bet_amount), _c(settle), _c(win_loss)
    settled_missing = is_settled(event_type) & (valid_bet_amount.isNull() | win_loss.isNull())
    canceled_missing = is_canceled(event_type) & (
        valid_bet_amount.isNull() | settle.isNull() | win_loss.isNull())
    return settled_missing | canceled_missing


def reject_reason(event_type: Column | str = "event_type") -> Column:
    """Why an event was rejected (null when it was not)."""
    return (F.when(is_rejected() & is_settled(event_type), F.lit("settlement missing stake or win/loss"))
            .when(is_rejected() & is_canceled(event_type), F.lit("cancellation missing an amount")))


def is_kept(username: Column | str = "username") -> Column:
    """Event that enters the totals: a member is named and the amounts are complete."""
    return _c(username).isNotNull() & ~is_rejected()


def d_stake(event_type: Column | str = "event_type",
            valid_bet_amount: Column | str = "valid_bet_amount") -> Column:
    valid_bet_amount = _c(valid_bet_amount)
    return (F.when(is_settled(event_type), valid_bet_amount)
            .when(is_canceled(event_type), -valid_bet_amount)
            .otherwise(_zero()).cast(MONEY))


def d_payout(event_type: Column | str = "event_type",
             settle: Column | str = "settle",
             settle_diff: Column | str = "settle_diff") -> Column:
    settle, settle_diff = _c(settle), _c(settle_diff)
    return (F.when(is_settled(event_type), F.coalesce(settle, _zero()))
            .when(is_update(event_type), F.coalesce(settle_diff, _zero()))
            .when(is_canceled(event_type), -settle)
            .otherwise(_zero()).cast(MONEY))


def d_win_loss(event_type: Column | str = "event_type",
               win_loss: Column | str = "win_loss") -> Column:
    win_loss = _c(win_loss)
    return (F.when(is_settled(event_type), win_loss)
            .when(is_canceled(event_type), -win_loss)
            .otherwise(_zero()).cast(MONEY))


def kept_deltas(bets: DataFrame, *extra: str) -> DataFrame:
    """Kept bet events projected to seq, username, event_type, the deltas and `extra` columns."""
    return (bets.where(is_kept())
            .select("seq", "username", "event_type", *extra,
                    d_stake().alias("d_stake"), d_payout().alias("d_payout"),
                    d_win_loss().alias("d_win_loss")))
