"""Exact payout ratio and alert test against Python's Decimal at the rounding boundary."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagerwatch.functions.ratio import breaches, payout_ratio

STEP = Decimal("0.00001")


def _exact(s: Decimal, v: Decimal) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        return (s / v).quantize(STEP, rounding=ROUND_HALF_UP)


def boundary_cases():
    cases = []
    for t in (-2, 0, 1, 2, 3, 5):
        for v in (Decimal("200000"), Decimal("10000000"), Decimal("-3"), Decimal("7.0001"), Decimal("0.0003")):
            centre = (Decimal(t) - Decimal("0.000005")) * v
            for delta in (Decimal("-0.0001"), Decimal("0"), Decimal("0.0001")):
                s = (centre + delta).quantize(Decimal("0.0001"))
                cases.append((s, v, t))
    cases += [(Decimal("29999949.9999"), Decimal("10000000"), 3), (Decimal("599999"), Decimal("200000"), 3),
              (Decimal("-40"), Decimal("-10"), 3), (Decimal("5"), Decimal("0"), 1), (Decimal("0"), Decimal("4"), 0)]
    return cases


def _check(spark, cases):
    df = spark.createDataFrame([(s, v, t) for s, v, t in cases], "s decimal(28,4), v decimal(28,4), t int")
    rows = df.select("s", "v", "t", payout_ratio(F.col("s"), F.col("v")).alias("r"),
                     breaches(F.col("s"), F.col("v"), F.col("t")).alias("b")).collect()
    for r in rows:
        want = None if r["v"] == 0 else _exact(r["s"], r["v"])
        assert r["r"] == want, (r["s"], r["v"], r["r"], want)
        assert r["b"] == (want is not None and want >= r["t"]), (r["s"], r["v"], r["t"], want)


def test_boundaries(spark):
    _check(spark, boundary_cases())


amounts = st.decimals(min_value=Decimal("-1000000"), max_value=Decimal("1000000"), places=4,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(amounts, amounts, st.integers(min_value=-3, max_value=8)), min_size=1, max_size=40))
def test_random(spark, cases):
    _check(spark, cases)
