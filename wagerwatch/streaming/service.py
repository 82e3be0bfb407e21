"""Lookup service as one stream: events update the stored totals, then requests are answered.

Bets, withdrawals and lookup requests arrive in one streaming query.  Each
micro-batch first folds its events into the stored totals, then answers its
requests from the updated tables, so every answer reflects the totals as they stand
when its micro-batch is processed.  The fold is expressed with batch plans
(aggregates and joins) over the micro-batch and the previous snapshot:

lifetime, period and since-withdrawal totals as in plans/stored_totals.py.

Events must reach the stream in seq order per member, micro-batch by micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagerwatch.functions import deltas as D
from wagerwatch.functions import periods as P
from wagerwatch.plans import lookups
from wagerwatch.plans.ledger import sum_deltas
from wagerwatch.plans.stored_totals import add_batch, fold_since_batch
from wagerwatch.sources import schemas, store, totals

PERIOD_KEYS = ["period", "period_start", "username"]


def envelope(bets: DataFrame, withdrawals: DataFrame, requests: DataFrame) -> DataFrame:
    """The three streams as one, each row tagged with its kind and carrying its own fields."""
    bet_fields = F.struct(*[F.col(c) for c in schemas.BET_EVENTS.fieldNames()])
    wd_fields = F.struct(*[F.col(c) for c in schemas.WITHDRAWALS.fieldNames()])
    rq_fields = F.struct(*[F.col(c) for c in schemas.LOOKUP_REQUESTS.fieldNames()])
    none = {"bet": F.lit(None).cast(schemas.BET_EVENTS), "withdrawal": F.lit(None).cast(schemas.WITHDRAWALS),
            "request": F.lit(None).cast(schemas.LOOKUP_REQUESTS)}
    return (bets.select(F.lit("bet").alias("kind"), bet_fields.alias("bet"), none["withdrawal"].alias("withdrawal"),
                        none["request"].alias("request"))
            .unionByName(withdrawals.select(F.lit("withdrawal").alias("kind"), none["bet"].alias("bet"),
                                            wd_fields.alias("withdrawal"), none["request"].alias("request")))
            .unionByName(requests.select(F.lit("request").alias("kind"), none["bet"].alias("bet"),
                                         none["withdrawal"].alias("withdrawal"), rq_fields.alias("request"))))


def start_service(events: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Runs the service over an `envelope` stream; answers go to `out`/lookup_answers."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_complete(spark, store.batch_path(f"{out}/lookup_answers", batch_id)):
            return
        batch = store.write_new_version(batch, f"{out}/_events/batch_id={batch_id}")
        bets = batch.where(F.col("kind") == "bet").select("bet.*")
        withdrawals = batch.where(F.col("kind") == "withdrawal").select("withdrawal.*")
        requests = batch.where(F.col("kind") == "request").select("request.*")

        roots = [f"{out}/{name}_totals" for name in ("lifetime", "period", "since_withdrawal")]
        add_batch(sum_deltas(D.kept_deltas(bets), ["username"]), roots[0], batch_id, ["username"])
        keyed = D.kept_deltas(bets, "settle_time").select("*", F.inline(F.array(
            F.struct(F.lit("month").alias("period"), P.settle_month(F.col("settle_time")).alias("period_start")),
            F.struct(F.lit("day").alias("period"), P.settle_day(F.col("settle_time")).alias("period_start")))))
        add_batch(sum_deltas(keyed.where(F.col("period_start").isNotNull()), PERIOD_KEYS), roots[1], batch_id, PERIOD_KEYS)
        fold_since_batch(bets, withdrawals, roots[2], batch_id)

        lifetime, periods, since = (totals.read(spark, root) for root in roots)
        stores = lookups.store_table(lifetime, since,
                                     periods.where(F.col("period") == "month").drop("period"),
                                     periods.where(F.col("period") == "day").drop("period"))
        store.append_batch(lookups.answer_requests(requests, stores), f"{out}/lookup_answers", batch_id)

    writer = (events.writeStream.outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoints/service").foreachBatch(sink))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
