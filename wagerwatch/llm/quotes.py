"""Conversations in reply order, linked by what their messages quote.

Quoted lines begin with one > for each level.  Every quoted line and passage is hashed after
normalising case, punctuation and white space, and joined to the latest earlier message
of the same conversation that says it itself.  The nearest quote names the message that is answered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwatch.llm.common import checkpointed

MARKS = re.compile(r"\s*((?:>\s?)+)(.*)", re.DOTALL)
NOISE = re.compile(r"[\W_]+")
PASSAGES = pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int32()), ("hash", pa.int64()),
                               ("size", pa.int32())]))


def quote_levels(text: str) -> list[tuple[int, str]]:
    """(level, passage) in order; level 0 is the author's own text, a passage may have several lines."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        quoted = MARKS.match(line)
        level, line = (quoted[1].count(">"), quoted[2]) if quoted else (0, line)
        if found and found[-1][0] == level:
            found[-1][1].append(line)
        else:
            found.append((level, [line]))
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_hashes(passage: str) -> dict[int, int]:
    """Hashes and lengths of a passage as a whole and of each line, so that quotes may be parts or wrapped anew."""
    texts = {NOISE.sub(" ", part.lower()).strip() for part in [passage, *passage.split("\n")]}
    return {xxhash.xxh64_intdigest(t.encode()) - (1 << 63): len(t) for t in texts if t}


def reply_ordered(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turn, role, text, parent_turn, thread, depth), one row per message.

    text is the message without its quotes; parent_turn the turn it answers, null if it quotes
    none; thread the turn that began the exchange; depth the number of answers in between.
    Ordering by conv_id, thread and turn puts every message after the one it answers.

    Null texts count as empty.  Messages with a null conversation or turn link to none, and
    rows that repeat a turn share its links.  An empty table gives an empty result; further
    columns are ignored.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, passages = [], []
            for text in batch.column(3).to_pylist():
                levels = quote_levels(text or "")
                own.append("\n".join(p for level, p in levels if not level).strip())
                passages.append([{"level": level, "passage": i, "hash": h, "size": size}
                                 for i, (level, p) in enumerate(levels) for h, size in passage_hashes(p).items()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(own, pa.string()), pa.array(passages, PASSAGES)],
                ["conv_id", "turn", "role", "text", "passages"])

    rows = messages.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                           F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)
    parsed = checkpointed(rows.mapInArrow(
        parse, f"conv_id {kind['conv_id']}, turn bigint, role {kind['role']}, text string, "
               "passages array<struct<level:int,passage:int,hash:bigint,size:int>>"))
    passages = parsed.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.*")
    quoted = passages.where("level > 0")
    said = passages.where("level = 0").join(quoted.select("conv_id", "hash").distinct(), ["conv_id", "hash"], "left_semi")
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    parent = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    # The longest part of a passage that was said tells whose it is: short lines are often said again.
    links = checkpointed(
        said.unionByName(quoted).withColumn("parent", parent).where("level > 0 and parent < turn")
        .groupBy("conv_id", "turn", "level", "passage")
        .agg(F.min(F.struct((-F.col("size")).alias("shorter"), (-F.col("parent")).alias("later"))).alias("part"))
        .groupBy("conv_id", "turn").agg(F.min(F.struct("level", "part.later")).alias("best"))
        .select("conv_id", "turn", (-F.col("best.later")).alias("parent")))

    # Each round doubles how far a message sees up its thread.
    ups = links.select("conv_id", "turn", F.col("parent").alias("thread"), F.lit(1).cast("bigint").alias("depth"))
    while True:
        above = ups.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("up"),
                           F.col("depth").alias("more"))
        seen = checkpointed(ups.join(above, ["conv_id", "thread"], "left"))
        ups = seen.select("conv_id", "turn", F.coalesce("up", "thread").alias("thread"),
                          (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if seen.where("up is not null").isEmpty():
            break
    threads = links.join(ups, ["conv_id", "turn"])
    return (parsed.drop("passages").join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", F.col("parent").alias("parent_turn"),
                    F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth")))
