"""wagerwatch: per-member wagering risk totals, payout-ratio alerts and lookups on Spark.

From bet and withdrawal events the library keeps each member's stake, payout and
win/loss over four scopes (lifetime, month, day, since the last completed
withdrawal), raises alerts when payout / stake reaches a threshold that can change
at run time, and answers lookups on the stored totals.  Everything is expressed as
DataFrame plans (batch) or Structured Streaming queries (streams).

Layout:
    functions/  column expressions (deltas, exact ratio test, local periods)
    operators/  reusable skew-safe operators (chunked prefix scan, as-of join)
    sources/    declared schemas, table readers, topic decoding, snapshot store
    plans/      DataFrame -> DataFrame building blocks per area
    jobs/       entry points of the form (spark, tables_dir) -> DataFrame
    streaming/  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
