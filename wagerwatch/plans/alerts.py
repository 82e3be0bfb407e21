"""Payout-ratio alerts: after every scope event, test the running totals.

An alert fires after an event when the running stake v is not 0 and s / v rounded
half-up to 5 places is at least the threshold in force at the event's record_ts.
It fires again on every later event while the ratio stays high (no-op events
included), and two negative totals can fire.  A threshold change alone fires
nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.config import SCOPE_DAILY, SCOPE_LIFETIME, SCOPE_MONTHLY
from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.functions.ratio import breaches, payout_ratio
from wagerwatch.operators.prefix import Chunking, Scan, plan_chunking, prefix_scan
from wagerwatch.plans.thresholds import MeasuredHistory, with_threshold

ALERT_COLUMNS = ["scope", "username", "seq", "valid_bet_amount", "settle", "reward_bet"]


def scope_running(bets_in_scope: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Running stake and payout after each kept event of a scope, with its record_ts."""
    deltas = D.kept_deltas(bets_in_scope, "record_ts")
    return prefix_scan(deltas, ["username"], "seq", [
        Scan("valid_bet_amount", F.col("d_stake"), "sum", True, "decimal(28,4)"),
        Scan("settle", F.col("d_payout"), "sum", True, "decimal(28,4)"),
    ], chunking).select("seq", "username", "record_ts", "valid_bet_amount", "settle")


def alerts_from_running(running: DataFrame, history: DataFrame | MeasuredHistory, scope: str | None,
                        version_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tests running totals against the threshold in force; `keep` names further columns to return.

    Breaching is monotone in the threshold, so events that cannot breach even the
    lowest threshold of any version are dropped before the as-of join.
    """
    measured = history if isinstance(history, MeasuredHistory) else MeasuredHistory(history)
    if measured.lowest is not None:
        running = running.where(breaches(F.col("settle"), F.col("valid_bet_amount"), F.lit(measured.lowest)))
    tested = with_threshold(running, measured, "record_ts", version_col)
    fired = tested.where(breaches(F.col("settle"), F.col("valid_bet_amount"), F.col("reward_bet")))
    extra = [version_col, *keep] if version_col else [*keep]
    label = F.col("scope") if scope is None else F.lit(scope)
    return fired.select(label.alias("scope"), "username", "seq", "valid_bet_amount",
                        "settle", "reward_bet", "record_ts", *extra)


def scope_alerts(bets_in_scope: DataFrame, history: DataFrame | MeasuredHistory, scope: str,
                 chunking: Chunking | None = None, detailed: bool = False) -> DataFrame:
    """Alerts of one scope; `detailed` keeps record_ts and the version's seq (version_seq)."""
    running = scope_running(bets_in_scope, chunking)
    fired = alerts_from_running(running, history, scope, "version_seq" if detailed else None)
    return fired if detailed else fired.select(*ALERT_COLUMNS)


def all_scope_alerts(bets: DataFrame, history: DataFrame | MeasuredHistory, month_scope, day_scope,
                     chunking: Chunking | None = None, detailed: bool = False,
                     carried: DataFrame | None = None) -> DataFrame:
    """Lifetime, monthly and daily alerts from one ordered scan over the events.

    A scope's running totals at one of its events equal the running sums, over all
    of the member's events, of the deltas masked to that scope; so a single scan
    carries the three scopes, and each event is then tested once per scope it
    belongs to.  `carried` holds what members had before these events: a row per username
    with life_v, life_s, month_v, month_s, day_v and day_s.
    """
    deltas = (D.kept_deltas(bets, "record_ts", "settle_time")
              .withColumn("_in_month", F.coalesce(month_scope, F.lit(False)))
              .withColumn("_in_day", F.coalesce(day_scope, F.lit(False))))
    masked = [("life", F.lit(True)), ("month", F.col("_in_month")), ("day", F.col("_in_day"))]
    scans = []
    for name, inside in masked:
        scans.append(Scan(f"{name}_v", F.when(inside, F.col("d_stake")), "sum", True, "decimal(28,4)"))
        scans.append(Scan(f"{name}_s", F.when(inside, F.col("d_payout")), "sum", True, "decimal(28,4)"))
    run = prefix_scan(deltas, ["username"], "seq", scans, chunking)
    if carried is not None:
        before = carried.select("username", *(F.col(s.name).alias(f"_{s.name}") for s in scans))
        run = run.join(before, "username", "left").withColumns({s.name: (
            F.coalesce(s.name, F.lit(0)) + F.coalesce(f"_{s.name}", F.lit(0))).cast("decimal(28,4)") for s in scans})
    per_scope = F.array(*[
        F.struct(F.lit(label).alias("scope"), F.col(f"{name}_v").alias("valid_bet_amount"),
                 F.col(f"{name}_s").alias("settle"), inside.alias("_inside"))
        for label, (name, inside) in zip(("lifetime", "monthly", "daily"), masked)])
    running = (run.select("seq", "username", "record_ts", F.inline(per_scope))
               .where(F.col("_inside")).drop("_inside"))
    fired = alerts_from_running(running, history, None, "version_seq" if detailed else None)
    return fired if detailed else fired.select(*ALERT_COLUMNS)


# -- every month and day ---------------------------------------------------------------------

PERIOD_KEYS = ["scope", "period_start", "username"]

# The same keys for scans: rows are sorted faster by names, which differ most, than by scope.
SCAN_KEYS = PERIOD_KEYS[::-1]

# Stands for the lifetime scope's missing period, as keys of scans and joins can't be null.
EVER = _dt.date(1970, 1, 1)


def in_every_scope(events: DataFrame) -> DataFrame:
    """A row for each scope and period that counts an event, by its settle_time."""
    scopes = F.array(
        F.struct(F.lit(SCOPE_LIFETIME).alias("scope"), F.lit(EVER).alias("period_start")),
        F.struct(F.lit(SCOPE_MONTHLY).alias("scope"), P.settle_month(F.col("settle_time")).alias("period_start")),
        F.struct(F.lit(SCOPE_DAILY).alias("scope"), P.settle_day(F.col("settle_time")).alias("period_start")))
    return events.select(*events.columns, F.inline(scopes)).where(F.col("period_start").isNotNull())


def without_ever(rows: DataFrame) -> DataFrame:
    """`rows` with a null period_start in the lifetime scope."""
    return rows.withColumn("period_start", F.when(F.col("scope") != SCOPE_LIFETIME, F.col("period_start")))


def plan_period_chunking(deltas: DataFrame) -> Chunking:
    """The chunks of in_every_scope(`deltas`), for scans by SCAN_KEYS.

    No period of a member has more events than the member, so only busy members' periods are counted.
    """
    busy = plan_chunking(deltas, "seq")
    if busy.single:
        return Chunking(tuple(SCAN_KEYS))
    own = deltas.join(F.broadcast(busy.hot.select("username")), "username", "left_semi")
    return plan_chunking(in_every_scope(own), "seq", SCAN_KEYS)


def running_in_periods(bets: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Running stake and payout of each member, scope and period after each of its kept events.

    `carried` holds the totals from before these events, by PERIOD_KEYS.
    """
    deltas = D.kept_deltas(bets, "record_ts", "settle_time").drop("event_type", "d_win_loss")
    run = prefix_scan(in_every_scope(deltas).drop("settle_time"), SCAN_KEYS, "seq", [
        Scan("valid_bet_amount", F.col("d_stake"), "sum", True, "decimal(28,4)"),
        Scan("settle", F.col("d_payout"), "sum", True, "decimal(28,4)")], plan_period_chunking(deltas))
    if carried is not None:
        amounts = ["valid_bet_amount", "settle"]
        before = carried.select(*PERIOD_KEYS, *(F.col(c).alias(f"_{c}") for c in amounts))
        run = run.join(before, PERIOD_KEYS, "left").withColumns({
            c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("decimal(28,4)") for c in amounts})
    return run.select(*PERIOD_KEYS, "seq", "record_ts", "valid_bet_amount", "settle")


def alerts_in_periods(bets: DataFrame, history: DataFrame | MeasuredHistory,
                      carried: DataFrame | None = None) -> DataFrame:
    """Lifetime alerts and those of every month and day, as a service running throughout raises them."""
    fired = alerts_from_running(running_in_periods(bets, carried), history, None, keep=("period_start",))
    return without_ever(fired).select("scope", "period_start", "username", "seq", "valid_bet_amount", "settle",
                                      "reward_bet")


def backtest_thresholds(bets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Alerts and alerting members per candidate threshold and scope, had it always been in force.

    A ratio that reaches a candidate reaches every lower one too, and candidates are whole
    numbers.  So the events that reach the lowest one are counted by the whole part of their
    ratio, each count goes to the number of candidates it reaches, and the counts are summed from
    the top.  The candidates are a column of distinct `reward_bet` values, a few per threshold change.
    """
    ladder = candidates.agg(F.array_sort(F.collect_set("reward_bet"))).scalar()
    lowest, highest = (candidates.agg(bound("reward_bet")).scalar() for bound in (F.min, F.max))
    whole = F.least(F.floor(payout_ratio(F.col("settle"), F.col("valid_bet_amount"))), highest).cast("int")
    reached = F.size(F.filter(F.col("_ladder"), lambda candidate: candidate <= F.col("whole")))
    per_member = (running_in_periods(bets).where(breaches(F.col("settle"), F.col("valid_bet_amount"), lowest))
                  .groupBy("scope", "username", whole.alias("whole")).agg(F.count(F.lit(1)).alias("alerts"))
                  .withColumn("_ladder", ladder)
                  .groupBy("scope", "username", reached.alias("step")).agg(F.sum("alerts").alias("alerts")))
    top = Window.partitionBy("scope", "username").orderBy(F.col("step").desc())
    per_step = (per_member.withColumn("_first", (F.row_number().over(top) == 1).cast("long"))
                .groupBy("scope", "step").agg(F.sum("alerts").alias("alerts"), F.sum("_first").alias("members")))
    scopes = F.array(*(F.lit(scope) for scope in (SCOPE_LIFETIME, SCOPE_MONTHLY, SCOPE_DAILY)))
    steps = (candidates.agg(F.array_sort(F.collect_set("reward_bet")).alias("_ladder"))
             .select(F.posexplode("_ladder").alias("_at", "reward_bet"))
             .select("reward_bet", (F.col("_at") + 1).alias("step"), F.explode(scopes).alias("scope")))
    from_top = Window.partitionBy("scope").orderBy(F.col("step").desc())
    return steps.join(per_step, ["scope", "step"], "left").select(
        F.col("reward_bet").cast("int"), "scope",
        *(F.coalesce(F.sum(c).over(from_top), F.lit(0)).cast("long").alias(c) for c in ("alerts", "members")))
