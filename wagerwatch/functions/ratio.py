"""Payout-to-stake ratio, rounded half-up to 5 places exactly, and the alert test.

Spark's decimal division rounds the quotient to a fixed scale first, so
``round(s / v, 5)`` rounds twice and can be wrong at the boundary.  Both functions
here work on exact integers instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerwatch.config import RATIO_SCALE

_INT = "decimal(38,0)"
_STEP = 10 ** RATIO_SCALE          # units of the last kept decimal place
_HALF_STEPS = 2 * _STEP            # twice that, to test "at least half a unit"


def _units(amount: Column) -> Column:
    """A decimal(*,4) amount as an exact integer number of 1/10000 units."""
    return (amount * F.lit(10000)).cast(_INT)


def payout_ratio(settle: Column, stake: Column) -> Column:
    """settle / stake rounded half-up (away from zero) to 5 places; null when stake is 0.

    With S = |settle| and V = |stake| as integers, the rounded magnitude in units of
    1e-5 is floor((2 * S * 1e5 + V) / (2 * V)), computed with an exact remainder.
    """
    s = F.abs(_units(settle))
    v = F.abs(_units(stake))
    num = (s * F.lit(_HALF_STEPS) + v).cast(_INT)
    den = (v * F.lit(2)).cast(_INT)
    whole = ((num - F.pmod(num, den)) / den).cast(_INT)
    negative = (settle < 0) != (stake < 0)
    signed = F.when(negative & (settle != 0), -whole).otherwise(whole)
    return F.when(stake != 0, (signed / F.lit(_STEP)).cast("decimal(38,5)"))


def breaches(settle: Column, stake: Column, threshold: Column) -> Column:
    """True when stake != 0 and settle / stake rounded half-up to 5 places >= threshold.

    Rounding half away from zero means round(q) >= T exactly when
    q >= T - 5e-6 for T > 0 and q > T - 5e-6 for T <= 0.  Multiplying by
    200000 * |stake| keeps everything in exact decimals:
    L = 200000 * (settle if stake > 0 else -settle), R = |stake| * (200000 * T - 1).
    """
    t = threshold.cast("decimal(12,0)")
    left = F.when(stake > 0, settle).otherwise(-settle) * F.lit(2 * _STEP)
    right = F.abs(stake) * (t * F.lit(2 * _STEP) - F.lit(1))
    return ((stake != 0) & threshold.isNotNull()
            & F.when(t > 0, left >= right).otherwise(left > right))
