"""Withdrawal resets and the totals since the last completed withdrawal.

A withdrawal resets its member when its finished_time is non-null and strictly
later than the finished_time of every earlier withdrawal (by seq) of that member.
Resets follow arrival order, not bet times, so cancelling a bet placed before a
reset can leave negative totals; nothing is clamped.

Consequence used throughout: the member's last reset is the first-arriving
withdrawal carrying the member's greatest finished_time, so final totals need only
aggregates, never a per-member ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwatch.functions import deltas as D
from wagerwatch.operators.prefix import CHUNK, Chunking, Scan, plan_chunking, prefix_scan
from wagerwatch.sources.schemas import MONEY, TOTAL


def withdrawal_markers(withdrawals: DataFrame) -> DataFrame:
    """Each withdrawal naming a member, as a reset marker keyed by that member."""
    return (withdrawals.where(F.col("username").isNotNull())
            .select("seq", "username", "record_ts", F.col("finished_time").alias("last_withdraw")))


def member_timeline(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Kept bets and withdrawal markers in one table; seq orders both."""
    return _timeline(bets, withdrawals).select("seq", "username", "kind", "event_type", "last_withdraw")


def _timeline(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The member timeline with d_stake and d_payout (0 for withdrawals)."""
    zero = F.lit(0).cast(MONEY)
    bet_rows = D.kept_deltas(bets).select(
        "seq", "username", F.lit("bet").alias("kind"), "event_type",
        F.lit(None).cast("timestamp_ntz").alias("last_withdraw"), "d_stake", "d_payout")
    marker_rows = withdrawals.where(F.col("username").isNotNull()).select(
        "seq", "username", F.lit("withdrawal").alias("kind"), F.lit(None).cast("string").alias("event_type"),
        F.col("finished_time").alias("last_withdraw"), zero.alias("d_stake"), zero.alias("d_payout"))
    return bet_rows.unionByName(marker_rows)


def _with_reset_flag(withdrawals: DataFrame, chunking: Chunking | None) -> DataFrame:
    """Withdrawals naming a member, with is_reset; no bet is needed to tell."""
    named = withdrawals.where(F.col("username").isNotNull())
    scanned = prefix_scan(named, ["username"], "seq",
                          [Scan("_prev_max", F.col("finished_time"), "max", inclusive=False)], chunking)
    is_reset = F.col("finished_time").isNotNull() & (
        F.col("_prev_max").isNull() | (F.col("finished_time") > F.col("_prev_max")))
    return scanned.withColumn("is_reset", is_reset).drop("_prev_max")


def _reset_timeline(bets: DataFrame, flagged: DataFrame) -> DataFrame:
    """The timeline in which only resets keep their last_withdraw."""
    finished = F.when(F.col("is_reset"), F.col("finished_time"))
    return _timeline(bets, flagged.withColumn("finished_time", finished))


def effective_resets(withdrawals: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Every withdrawal naming a member, flagged with whether it resets the totals."""
    return _with_reset_flag(withdrawals, chunking).select("seq", "username", "finished_time", "is_reset")


def last_withdraw_per_member(withdrawals: DataFrame) -> DataFrame:
    return (withdrawals.where(F.col("username").isNotNull())
            .groupBy("username").agg(F.max("finished_time").alias("last_withdraw")))


def last_resets(withdrawals: DataFrame) -> DataFrame:
    """Per member, the last reset: first arrival of the greatest finished_time."""
    best = F.max(F.struct(F.col("finished_time"), (-F.col("seq")).alias("neg_seq")))
    return (withdrawals.where(F.col("username").isNotNull() & F.col("finished_time").isNotNull())
            .groupBy("username").agg(best.alias("_r"))
            .select("username", (-F.col("_r.neg_seq")).alias("reset_seq"),
                    F.col("_r.finished_time").alias("last_withdraw")))


def drop_tied_bets(deltas: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Removes kept bets tied (same member, same record_ts) with an earlier-arriving withdrawal.

    This is the literal effect of interleaving the two streams with a zero-width
    outer join: such a bet is replaced by the withdrawal and lost.  `deltas` must
    carry record_ts.
    """
    w = withdrawals.where(F.col("username").isNotNull()).select(
        F.col("username").alias("w_user"), F.col("record_ts").alias("w_ts"), F.col("seq").alias("w_seq"))
    cond = ((deltas["username"] == w["w_user"]) & (deltas["record_ts"] == w["w_ts"])
            & (w["w_seq"] < deltas["seq"]))
    return deltas.join(w, cond, "left_anti")


def since_withdrawal_totals(bets: DataFrame, withdrawals: DataFrame, drop_ties: bool = False,
                            chunking: Chunking | None = None) -> DataFrame:
    """Stake and payout of kept bets arriving after each member's last reset.

    Skew-safe without an ordered scan: bets are pre-summed per (member, arrival
    chunk), where only members too large for one task have more than one chunk;
    whole chunks after the reset's chunk contribute their sums, and only the rows of
    the reset's own chunk are compared with the reset seq row by row.
    """
    all_deltas = D.kept_deltas(bets, "record_ts").select("seq", "username", "record_ts", "d_stake", "d_payout")
    deltas = drop_tied_bets(all_deltas, withdrawals) if drop_ties else all_deltas
    if chunking is None:
        chunking = plan_chunking(all_deltas, "seq")
    resets = last_resets(withdrawals)
    # Members present through their bets come out of the sums below; only members
    # known from withdrawals alone (or whose bets were all dropped as ties) need adding.
    members = withdrawals.where(F.col("username").isNotNull()).select("username")
    if drop_ties:
        members = members.unionByName(all_deltas.select("username"))
    none = F.lit(None).cast("decimal(38,4)")
    presence = members.select("username", none.alias("s"), none.alias("p"))
    if chunking.single:
        after = deltas.join(resets.select("username", "reset_seq"), "username", "left").where(
            F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
        sums = (after.select("username", F.col("d_stake").cast("decimal(38,4)").alias("s"),
                             F.col("d_payout").cast("decimal(38,4)").alias("p"))
                .unionByName(presence)
                .groupBy("username").agg(F.sum("s").alias("s"), F.sum("p").alias("p")))
        return _since_result(sums, resets)

    chunked = chunking.with_chunk(deltas, "seq")
    resets = chunking.with_chunk(resets, "reset_seq", "reset_chunk")
    chunk_sums = chunked.groupBy("username", CHUNK).agg(
        F.sum("d_stake").alias("s"), F.sum("d_payout").alias("p"))
    after = F.col("reset_seq").isNull() | (F.col(CHUNK) > F.col("reset_chunk"))
    whole_chunks = chunk_sums.join(resets.select("username", "reset_seq", "reset_chunk"), "username", "left").select(
        "username", F.when(after, F.col("s")).alias("s"), F.when(after, F.col("p")).alias("p"))
    boundary = (chunked.join(resets.select("username", F.col("reset_chunk").alias(CHUNK), "reset_seq"),
                             ["username", CHUNK])
                .where(F.col("seq") > F.col("reset_seq"))
                .groupBy("username").agg(F.sum("d_stake").alias("s"), F.sum("d_payout").alias("p")))
    sums = (whole_chunks.unionByName(boundary).unionByName(presence)
            .groupBy("username").agg(F.sum("s").alias("s"), F.sum("p").alias("p")))
    return _since_result(sums, resets)


def _since_result(sums: DataFrame, resets: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(TOTAL)
    return (sums.join(resets.select("username", "last_withdraw"), "username", "left")
            .select("username",
                    F.coalesce(F.col("s"), zero).cast(TOTAL).alias("valid_bet_amount"),
                    F.coalesce(F.col("p"), zero).cast(TOTAL).alias("settle"),
                    zero.alias("win_loss"), "last_withdraw"))


def running_since_withdrawal(bets: DataFrame, withdrawals: DataFrame,
                             chunking: Chunking | None = None) -> DataFrame:
    """State after every timeline row: stake and payout since the last reset, and its time.

    With running sums S over the timeline, the state after a row is S(row) minus S
    at the member's latest reset so far; that reset is found by a running max over
    (seq, S) marked at reset rows.  Both passes use the skew-safe prefix scan; when
    members are split, the sums are written once between them.
    """
    if chunking is None:
        chunking = plan_chunking(_timeline(bets, withdrawals), "seq")
    timeline = _reset_timeline(bets, _with_reset_flag(withdrawals, chunking))
    summed = chunking.stored(prefix_scan(timeline, ["username"], "seq", [
        Scan("_s", F.col("d_stake"), "sum", True, "decimal(38,4)"),
        Scan("_p", F.col("d_payout"), "sum", True, "decimal(38,4)")], chunking))
    mark = F.when(F.col("last_withdraw").isNotNull(), F.struct(
        F.col("seq"), F.col("_s").alias("s"), F.col("_p").alias("p"), F.col("last_withdraw").alias("at")))
    at_reset = prefix_scan(summed, ["username"], "seq", [Scan("_r", mark, "max", True)], chunking)
    zero = F.lit(0).cast("decimal(38,4)")
    return at_reset.select(
        "seq", "username",
        (F.col("_s") - F.coalesce(F.col("_r.s"), zero)).cast(TOTAL).alias("valid_bet_amount"),
        (F.col("_p") - F.coalesce(F.col("_r.p"), zero)).cast(TOTAL).alias("settle"),
        F.col("_r.at").alias("last_withdraw"))


def _with_cycle(rows: DataFrame, is_reset: Column, chunking: Chunking) -> DataFrame:
    """Adds cycle: the number of the member's resets up to and including the row."""
    return prefix_scan(rows, ["username"], "seq", [Scan("cycle", is_reset.cast("int"), "sum", True, "int")], chunking)


def _cycle_sums(bets: DataFrame, flagged: DataFrame, chunking: Chunking) -> DataFrame:
    cycled = _with_cycle(_reset_timeline(bets, flagged), F.col("last_withdraw").isNotNull(), chunking)
    is_bet = F.col("kind") == "bet"
    zero = F.lit(0).cast(TOTAL)
    return (cycled.groupBy("username", "cycle").agg(
        F.max("last_withdraw").alias("started_at"),
        F.sum(F.when(is_bet, F.col("d_stake"))).alias("s"),
        F.sum(F.when(is_bet, F.col("d_payout"))).alias("p"),
        F.count(F.when(is_bet, F.lit(1))).alias("bets"))
        .select("username", "cycle", "started_at",
                F.coalesce(F.col("s"), zero).cast(TOTAL).alias("valid_bet_amount"),
                F.coalesce(F.col("p"), zero).cast(TOTAL).alias("settle"),
                F.col("bets").cast("long").alias("bets")))


def totals_per_withdrawal_cycle(bets: DataFrame, withdrawals: DataFrame,
                                chunking: Chunking | None = None) -> DataFrame:
    """Stake, payout and bet count of each member between consecutive resets."""
    if chunking is None:
        chunking = plan_chunking(_timeline(bets, withdrawals), "seq")
    sums = _cycle_sums(bets, _with_reset_flag(withdrawals, chunking), chunking)
    return sums.where((F.col("bets") > 0) | F.col("started_at").isNotNull())


def turnover_before_withdrawal(bets: DataFrame, withdrawals: DataFrame,
                               chunking: Chunking | None = None) -> DataFrame:
    """For each resetting withdrawal, the stake and payout of the cycle it closes.

    Turnover checks compare what a member staked since the previous payout with the
    amount now being paid out; the closed cycle is the one just before the reset.
    """
    if chunking is None:
        chunking = plan_chunking(_timeline(bets, withdrawals), "seq")
    flagged = _with_reset_flag(withdrawals, chunking)
    closed = _cycle_sums(bets, flagged, chunking).select(
        "username", F.col("cycle").alias("closed_cycle"), "valid_bet_amount", "settle", "bets")
    resets = _with_cycle(flagged, F.col("is_reset"), chunking).where("is_reset").select(
        "username", "seq", "finished_time", "amount", (F.col("cycle") - 1).alias("closed_cycle"))
    zero = F.lit(0).cast(TOTAL)
    return (resets.join(closed, ["username", "closed_cycle"], "left")
            .select("seq", "username", "finished_time", "amount", F.col("closed_cycle").cast("int"),
                    F.coalesce("valid_bet_amount", zero).alias("valid_bet_amount"),
                    F.coalesce("settle", zero).alias("settle"),
                    F.coalesce("bets", F.lit(0).cast("long")).alias("bets")))


def bet_withdrawal_pairs(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Bets and withdrawals of the same member sharing a millisecond record time."""
    b = bets.where(F.col("username").isNotNull()).select(
        F.col("seq").alias("bet_seq"), "username", "record_ts")
    w = withdrawals.where(F.col("username").isNotNull()).select(
        F.col("seq").alias("withdrawal_seq"), "username", "record_ts")
    return b.join(w, ["username", "record_ts"]).select("bet_seq", "withdrawal_seq", "username", "record_ts")
