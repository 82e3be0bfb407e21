"""Reviews of alerts, thresholds and withdrawals after the fact, for the people who act on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.functions.ratio import breaches, payout_ratio
from wagerwatch.operators.asof import asof_join
from wagerwatch.operators.prefix import Scan, prefix_scan
from wagerwatch.plans.alerts import PERIOD_KEYS, SCAN_KEYS, in_every_scope, plan_period_chunking, without_ever
from wagerwatch.plans.reports import orphan_withdrawals
from wagerwatch.plans.thresholds import with_threshold
from wagerwatch.plans.withdrawals import since_withdrawal_totals
from wagerwatch.sources.schemas import MONEY, TOTAL


def _fires(settle: str, stake: str) -> Column:
    return F.coalesce(breaches(F.col(settle), F.col(stake), F.col("reward_bet")), F.lit(False))


def alert_episodes(bets: DataFrame, history: DataFrame) -> DataFrame:
    """Each unbroken run of alerts of a member, scope and period as one row.

    The last event before that fired nothing names the run: the alerts since then share it, and
    so does the event that ends them.  Other events that fire nothing are left out before grouping.
    """
    deltas = D.kept_deltas(bets, "record_ts", "settle_time").select(
        "seq", "username", "record_ts", "settle_time", "d_stake", "d_payout")
    tested = in_every_scope(with_threshold(deltas, history)).drop("record_ts", "settle_time")
    chunking = plan_period_chunking(deltas)
    running = prefix_scan(tested, SCAN_KEYS, "seq", [
        Scan("valid_bet_amount", F.col("d_stake"), "sum", True, "decimal(28,4)"),
        Scan("settle", F.col("d_payout"), "sum", True, "decimal(28,4)")], chunking)
    marked = chunking.stored(running.select(*PERIOD_KEYS, "seq", "valid_bet_amount", "settle",
                                            _fires("settle", "valid_bet_amount").alias("fired")))
    alert_seq, quiet_seq = F.when(F.col("fired"), F.col("seq")), F.when(~F.col("fired"), F.col("seq"))
    placed = prefix_scan(marked, SCAN_KEYS, "seq", [
        Scan("last_alert", alert_seq, "max", False), Scan("last_quiet", quiet_seq, "max", False)], chunking)
    ends_run = F.col("last_alert").isNotNull() & (
        F.col("last_quiet").isNull() | (F.col("last_alert") > F.col("last_quiet")))
    ratio = payout_ratio(F.col("settle"), F.col("valid_bet_amount"))
    episodes = placed.where(F.col("fired") | ends_run).groupBy(*PERIOD_KEYS, "last_quiet").agg(
        F.min(alert_seq).alias("first_seq"), F.max(alert_seq).alias("last_seq"), F.max(quiet_seq).alias("cleared_seq"),
        F.count(alert_seq).alias("alerts"), F.max(F.when(F.col("fired"), ratio)).alias("peak_ratio"))
    return without_ever(episodes).select(
        *PERIOD_KEYS, "first_seq", "last_seq", "cleared_seq", "alerts", "peak_ratio")


def with_repeat_flag(deltas: DataFrame) -> DataFrame:
    """Adds `repeat`: a settlement whose ticket was settled before and not cancelled since.

    Only a ticket's settlements and cancellations are put in order; it is a repeat if the
    one just before it is a settlement too.
    """
    in_ticket = F.col("bet_no").isNotNull() & (D.is_settled() | D.is_canceled())
    before = prefix_scan(deltas.where(in_ticket), ["username", "bet_no"], "seq", [
        Scan("_before", F.struct("seq", D.is_settled().alias("settled")), "max", False)])
    repeat = D.is_settled() & F.coalesce(F.col("_before.settled"), F.lit(False))
    return (before.withColumn("repeat", repeat).drop("_before")
            .unionByName(deltas.where(~in_ticket).withColumn("repeat", F.lit(False))))


def alert_corrections(bets: DataFrame, history: DataFrame) -> DataFrame:
    """Events whose alert depends on settlements that were counted more than once.

    Two pairs of running totals go through one scan, with and without the repeats, and
    each event is tested against the threshold with both.
    """
    deltas = D.kept_deltas(bets, "bet_no", "record_ts", "settle_time").drop("d_win_loss")
    once = {f"once_{c}": F.when(F.col("repeat"), F.lit(0)).otherwise(F.col(c)).cast(MONEY) for c in ("d_stake", "d_payout")}
    flagged = with_threshold(with_repeat_flag(deltas).withColumns(once).drop("bet_no", "event_type", "repeat"), history)
    sums = {"valid_bet_amount": "d_stake", "settle": "d_payout",
            "corrected_valid_bet_amount": "once_d_stake", "corrected_settle": "once_d_payout"}
    running = prefix_scan(in_every_scope(flagged).drop("record_ts", "settle_time"), SCAN_KEYS, "seq", [
        Scan(name, F.col(delta), "sum", True, "decimal(28,4)") for name, delta in sums.items()], plan_period_chunking(deltas))
    tested = running.withColumns({"fired": _fires("settle", "valid_bet_amount"),
                                  "_corrected": _fires("corrected_settle", "corrected_valid_bet_amount")})
    return without_ever(tested.where(F.col("fired") != F.col("_corrected"))).select(
        *PERIOD_KEYS, "seq", "fired", *sums, "reward_bet")


def members_newly_over(bets: DataFrame, history: DataFrame) -> DataFrame:
    """Members whom a lowered threshold puts at or above it, with their totals at that time.

    Bets are summed per member and threshold version first, so a member has a row for each
    version at most.  Its totals stay the same until its next such row, and are tested at
    the changes in between.  The changes, a few a month, go along as one array.
    """
    in_order = Window.orderBy(F.col("valid_from").asc_nulls_first())
    versions = history.withColumns({"version": F.row_number().over(in_order),
                                    "old_reward_bet": F.lag("reward_bet").over(in_order)})
    lowered = (versions.where(F.col("seq").isNotNull() & (F.col("reward_bet") < F.col("old_reward_bet")))
               .agg(F.collect_list(F.struct("version", "seq", "old_reward_bet", "reward_bet"))).scalar())
    deltas = D.kept_deltas(bets, "record_ts").select("username", "record_ts", "d_stake", "d_payout")
    sums = (asof_join(deltas, "record_ts", versions.select("valid_from", "valid_to", "version"))
            .groupBy("username", "version").agg(F.sum("d_stake").alias("v"), F.sum("d_payout").alias("s")))
    member = Window.partitionBy("username").orderBy("version")
    totals = sums.select(
        "username", "version", F.lead("version").over(member).alias("until"),
        F.sum("v").over(member).cast(TOTAL).alias("valid_bet_amount"), F.sum("s").over(member).cast(TOTAL).alias("settle"))
    ratio = payout_ratio(F.col("settle"), F.col("valid_bet_amount"))
    changes = F.filter("_lowered", lambda c: (
        (c.version > F.col("version")) & (F.col("until").isNull() | (c.version <= F.col("until")))
        & (F.col("_ratio") >= c.reward_bet) & (F.col("_ratio") < c.old_reward_bet)))
    return (totals.where(F.col("valid_bet_amount") != 0).withColumns({"_ratio": ratio, "_lowered": lowered})
            .select("username", "valid_bet_amount", "settle", F.explode(changes).alias("change"))
            .select("change.seq", "username", "valid_bet_amount", "settle",
                    F.col("change.old_reward_bet").cast("int").alias("old_reward_bet"),
                    F.col("change.reward_bet").cast("int").alias("reward_bet")))


def misspelt_members(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """(username, member): names of withdrawals without bets, and the one member they can mean.

    Names mean a member if they differ in case and in white space at their ends only.
    """
    alike = F.upper(F.regexp_replace("username", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))
    members = (bets.where(F.col("username").isNotNull()).select("username").distinct()
               .groupBy(alike.alias("_alike")).agg(F.count(F.lit(1)).alias("_n"), F.min("username").alias("member"))
               .where(F.col("_n") == 1))
    names = orphan_withdrawals(bets, withdrawals).select("username").distinct()
    return names.withColumn("_alike", alike).join(members, "_alike").select("username", "member")


def repaired_since_withdrawal(bets: DataFrame, withdrawals: DataFrame, misspelt: DataFrame) -> DataFrame:
    """Since-withdrawal totals of the members in `misspelt`, as they are and with those withdrawals theirs."""
    members = misspelt.select(F.col("member").alias("username")).distinct()
    own_bets = bets.join(members, "username", "left_semi")
    own = withdrawals.join(members, "username", "left_semi")
    found = withdrawals.join(misspelt, "username").drop("username").withColumnRenamed("member", "username")
    values = ["valid_bet_amount", "settle", "last_withdraw"]
    before = since_withdrawal_totals(own_bets, own).select("username", *values)
    after = since_withdrawal_totals(own_bets, own.unionByName(found)).select(
        "username", *(F.col(c).alias(f"repaired_{c}") for c in values))
    repaired = found.groupBy("username").agg(F.count(F.lit(1)).alias("repaired"))
    return (repaired.join(before, "username", "left").join(after, "username")
            .select("username", "repaired", *values, *(f"repaired_{c}" for c in values)))


def game_payouts(bets: DataFrame) -> DataFrame:
    """Monthly totals, members and payout ratio of each game, of each platform and of all games.

    A member counts for a platform and for the month at the first of its games there.  So members
    are summed by game like the amounts, and the upper levels are made from those few rows.
    """
    keys = ["period_start", "platform_code", "game_code"]
    amounts = {"valid_bet_amount": "d_stake", "settle": "d_payout", "win_loss": "d_win_loss"}
    deltas = (D.kept_deltas(bets, "platform_code", "game_code", "settle_time")
              .withColumn("period_start", P.settle_month(F.col("settle_time"))).where(F.col("period_start").isNotNull()))
    in_month = Window.partitionBy("period_start", "username").orderBy("platform_code", "game_code")
    in_platform = Window.partitionBy("period_start", "username", "platform_code").orderBy("game_code")
    members = (deltas.select(*keys, "username").distinct()
               .select(*keys, (F.row_number().over(in_platform) == 1).alias("_platform"),
                       (F.row_number().over(in_month) == 1).alias("_all"))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("_game"), F.count_if("_platform").alias("_platform"),
                                   F.count_if("_all").alias("_all")))
    sums = deltas.groupBy(*keys).agg(*(F.sum(delta).cast(TOTAL).alias(name) for name, delta in amounts.items()))
    grouped = (members.unionByName(sums, allowMissingColumns=True)
               .groupingSets([keys, keys[:2], keys[:1]], *keys)
               .agg(F.grouping_id().alias("_level"), *(F.sum(c).alias(c) for c in ("_game", "_platform", "_all")),
                    *(F.sum(name).cast(TOTAL).alias(name) for name in amounts)))

    def by_level(game: Column, platform: Column, every: Column) -> Column:
        return F.when(F.col("_level") == 0, game).when(F.col("_level") == 1, platform).otherwise(every)

    return grouped.select("period_start", by_level(*map(F.lit, ("game", "platform", "all"))).alias("level"),
                          "platform_code", "game_code",
                          by_level(F.col("_game"), F.col("_platform"), F.col("_all")).alias("members"), *amounts,
                          payout_ratio(F.col("settle"), F.col("valid_bet_amount")).alias("payout_ratio"))
