"""Phrases whose words stand together more often than chance, mined with relations.

The texts become a relation of word occurrences in the order of their places, written once.
Phrases grow by a word at a time: the relation of a length is merge-joined with itself on
piece and adjacent place, the groups that come out are counted over all texts, and a semi-join
keeps the occurrences of frequent groups only, which is the relation to grow next.

Occurrences are kept in blocks, each with the texts that one task read in a go, so places that
are adjacent always share a block and joining them moves nothing.  The relations are stored in
buckets of blocks, so the semi-join does not move them either; they are compressed, since a block
is a single row and executors hold several copies of a row while they sort and write it.  Only the counts of a block's
different phrases are shuffled, so a phrase that is everywhere costs a count for each block.  Most
phrases are rare, so these counts are by far the largest thing moved; they travel compressed, dealt
into parts by phrase.  Each part names its frequent phrases once and answers each block in the order
of the counts that it got from there, so a frequent phrase is not repeated for all its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagerwatch.llm.common import Buckets, RangeHasher, checkpointed, chunks, mixed, read_table, word_ranges

MIN_COUNT = 100
MAX_WORDS = 5
#: A candidate goes if a longer one around it has so many hundredths of its count.
COVERED_PERCENT = 100
TOP = 2000

BLOCK_BYTES = 1 << 23
#: A task holds the blocks of one bucket at a time, so buckets follow the texts' size.
TEXT_BYTES_A_BUCKET = 1 << 22
MOST_BUCKETS = 100_000  # what Spark allows; more blocks share a bucket then
ROWS_AT_ONCE = 1000  # texts turned into Python's bytes together
#: An item's number within its block takes so many bits, and the block's within its task the next.
ITEM_BITS, BLOCK_BITS = 31, 12
#: A frequent phrase's number within its part takes so many bits of its id, and the part's the next.
NUMBER_BITS = 32

PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09]] = True

#: places: of each of the `size` occurrences, which of the block's ids it has, and whether it starts one
#: word after the occurrence before it, in the same piece.
RELATION = pa.schema([("block", pa.int64()), ("size", pa.int64()), ("ids", pa.list_(pa.int64())), ("places", pa.binary())])
WORDS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("size", pa.int64()), ("words", pa.list_(pa.string())),
                   ("counts", pa.list_(pa.int64())), ("places", pa.binary())])
#: groups: first, rest and n of `size` phrases of a block.
GROUPS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("size", pa.int64()), ("groups", pa.binary())])
#: numbers: of each phrase that the block (in `place`, with the part) has in the part, its number there and whether it
#: is frequent.  The lists have each frequent phrase of the part, in one of its rows only.
FREQUENT = pa.schema([("place", pa.int64()), ("numbers", pa.binary()),
                      *((name, pa.list_(pa.int64())) for name in ("id", "first", "rest", "f"))])


def packed(items: np.ndarray, adjacent: np.ndarray) -> bytes:
    """Lowest bytes of all numbers first: the higher ones are mostly zeros, which pack well."""
    planes = items.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes + np.packbits(adjacent).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The items and the adjacency that packed() got, `size` of each."""
    data = np.frombuffer(pa.decompress(data, 4 * size + (size + 7) // 8, "zstd", asbytes=True), np.uint8)
    items = data[:4 * size].reshape(4, size).T.copy().view("<u4").reshape(-1).astype(np.int64)
    return items, np.unpackbits(data[4 * size:], count=size).astype(bool)


def compressed(columns: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, those of the same weight among their bytes together."""
    return pa.compress(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def decompressed(data: bytes, rows: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, rows * size * 8, "zstd", asbytes=True), np.uint8)
    return planes.reshape(rows, 8, size).transpose(0, 2, 1).copy().view(np.int64).reshape(rows, size)


def block_of_words(texts: list[bytes], hasher: RangeHasher) -> tuple:
    """(words, counts, item of each occurrence, whether it directly follows the one before)."""
    parts = []
    for lo, hi in chunks(texts):
        data = b"\n".join(texts[lo:hi]).lower()
        buffer = np.frombuffer(data, np.uint8)
        ends_piece = PIECE_END[buffer]
        starts, ends = word_ranges(~(ends_piece | SPACE[buffer]))
        hasher.load(buffer)
        piece = np.cumsum(ends_piece, dtype=np.int32)[starts]
        follows = np.append(False, piece[1:] == piece[:-1])[:len(starts)]
        parts.append((hasher.ranges(starts, ends), follows, starts.astype(np.int32), ends.astype(np.int32), data))
    hashes, adjacent, starts, ends = map(np.concatenate, list(zip(*parts))[:4])
    _, first, items, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    whose = np.searchsorted(np.cumsum([len(p[0]) for p in parts]), first, "right").tolist()
    words = [parts[k][4][a:b].decode() for k, a, b in zip(whose, starts[first].tolist(), ends[first].tolist())]
    return words, counts, items, adjacent


def grown(items: np.ndarray, adjacent: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins each occurrence with the one a word later.

    Returns the different pairs of items as one number each, the pair of every joined
    occurrence, and whether it directly follows the joined occurrence before it.
    """
    second = np.flatnonzero(adjacent)
    pairs, joined = np.unique(items[second - 1] * n_ids + items[second], return_inverse=True)
    return pairs, joined, np.append(False, np.diff(second) == 1)[:len(second)]


def word_relation(documents: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting, size, number = RangeHasher(), {}, 0, TaskContext.get().partitionId() << BLOCK_BITS

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal size, number
            for lang, texts in waiting.items():
                words, counts, items, adjacent = block_of_words(texts, hasher)
                row = number, lang, len(items), words, counts, packed(items, adjacent)
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, WORDS.types)], schema=WORDS)
                number += 1
            waiting.clear()
            size = 0

        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, len(whole), ROWS_AT_ONCE)):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                waiting.setdefault(lang, []).append(text)
                size += len(text) + 1
                if size >= BLOCK_BYTES:
                    yield from blocks()
        yield from blocks()

    return (documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                                         F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(read, from_arrow_schema(WORDS)))


def frequent(groups: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """The rows of `groups` whose key reaches `min_count` over all blocks, with its count f and an id.

    The id is the least place (block and item) that has the key.
    """
    same = Window.partitionBy(*key)
    return checkpointed(groups.withColumns({"f": F.sum("n").over(same), "id": F.min("place").over(same)})
                        .where(F.col("f") >= min_count).drop("n"))


def dealt(pairs: np.ndarray, ids: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """Deals the pairs of grown() into parts by what they stand for.

    Returns the first and the second id of each pair, the pairs in the order of their parts,
    the parts that have any, and where each of these starts and stops in that order.
    """
    first, rest = ids[pairs // len(ids)], ids[pairs % len(ids)]
    part = mixed(mixed(first.view(np.uint64)) + rest.view(np.uint64)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return first, rest, order, found.astype(np.int64), starts, np.append(starts[1:], len(part))[:len(starts)]


def semi_joined(relation: DataFrame, found: DataFrame, buckets: int, grow: bool) -> DataFrame:
    """The occurrences in `relation` of what is frequent, after they have grown by a word if `grow`.

    `found` has the place (block and item) and id of what is frequent; if `grow`, the place (block
    and part) and numbers of frequent_groups(), for as many parts as there are buckets.
    """
    def keep(blocks: pa.Table, kept: pa.Table) -> pa.Table:
        if not len(kept):
            return RELATION.empty_table()
        block, size, places = (blocks.column(c)[0].as_py() for c in ("block", "size", "places"))
        items, adjacent = unpacked(places, size)
        if grow:
            pairs, items, adjacent = grown(items, adjacent, len(blocks.column("ids")[0]))
            _, _, order, parts, starts, stops = dealt(pairs, blocks.column("ids")[0].values.to_numpy(), buckets)
            ids = np.full(len(pairs), -1)
            for part, data in zip(kept.column("item").to_pylist(), kept.column("numbers").to_pylist()):
                at = np.searchsorted(parts, part)
                own = order[starts[at]:stops[at]]
                numbers, often = unpacked(data, len(own))
                ids[own[often]] = (part << NUMBER_BITS) + numbers[often]
        else:
            ids = np.full(items.max() + 1, -1)
            ids[kept.column("item").to_numpy()] = kept.column("id").to_numpy()
        stay = np.flatnonzero(ids[items] >= 0)
        follows = adjacent[stay] & np.append(False, np.diff(stay) == 1)[:len(stay)]
        new = np.cumsum(ids >= 0) - 1
        row = block, len(stay), ids[ids >= 0], packed(new[items[stay]], follows)
        return pa.Table.from_arrays([pa.array([v], kind) for v, kind in zip(row, RELATION.types)], schema=RELATION)

    item = F.col("place").bitwiseAND((1 << ITEM_BITS) - 1)
    kept = (found.withColumns({"block": F.shiftright("place", ITEM_BITS), "item": item}).drop("place")
            .repartition(buckets, "block"))
    columns = ["block", "size", "places", *(["ids"] if grow else [])]
    return (relation.select(*columns).groupBy("block").cogroup(kept.groupBy("block"))
            .applyInArrow(keep, from_arrow_schema(RELATION)))


def grown_groups(relation: DataFrame, parts: int) -> DataFrame:
    """The different phrases of each block that are a word longer, with their counts there, dealt into parts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, size, ids, places = (batch.column(i)[row] for i in range(4))
                pairs, joined, _ = grown(*unpacked(places.as_py(), size.as_py()), len(ids))
                if len(pairs):
                    first, rest, order, part, starts, stops = dealt(pairs, ids.values.to_numpy(), parts)
                    columns = np.stack([first, rest, np.bincount(joined)])[:, order]
                    data = [compressed(np.ascontiguousarray(columns[:, a:b])) for a, b in zip(starts, stops)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part.astype(np.int32)), pa.array(np.full(len(starts), block.as_py())),
                         pa.array(stops - starts), pa.array(data, pa.binary())], schema=GROUPS)
    return relation.mapInArrow(count, from_arrow_schema(GROUPS))


def frequent_groups(groups: DataFrame, min_count: int) -> DataFrame:
    """The phrases of grown_groups() that reach `min_count` over all blocks, and which of them each block has."""
    def count(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        blocks, sizes, data = (table.column(c).to_pylist() for c in ("block", "size", "groups"))
        first, rest, n = np.concatenate([decompressed(d, 3, size) for d, size in zip(data, sizes)], axis=1)
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        new = np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))
        starts = np.flatnonzero(new)
        f = np.add.reduceat(n[order], starts)
        often = f >= min_count
        phrase = np.empty(len(order), np.int64)
        phrase[order] = np.cumsum(new) - 1
        numbers, starts = np.where(often, np.cumsum(often) - 1, 0), starts[often]
        lists = [(part << NUMBER_BITS) + np.arange(len(starts)), first[starts], rest[starts], f[often]]
        rows = []
        for block, own in zip(blocks, np.split(phrase, np.cumsum(sizes)[:-1])):
            if often[own].any():
                rows.append((block << ITEM_BITS | part, packed(numbers[own], often[own]), *lists))
                lists = [None] * 4
        return pa.Table.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), FREQUENT.types)],
                                    schema=FREQUENT) if rows else FREQUENT.empty_table()
    return checkpointed(groups.groupBy("part").applyInArrow(count, from_arrow_schema(FREQUENT)))


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases that occur `min_count` times in a language, and how many words it has.

    Returns (lang, words, f) for phrases of 1 to `max_words` words, and (lang, n).
    """
    size = documents.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    buckets = min(size // TEXT_BYTES_A_BUCKET + 1, MOST_BUCKETS)
    words = Buckets(word_relation(documents, text_col, lang_col), "block", buckets)
    totals = checkpointed(words.rows.groupBy("lang").agg(F.sum("size").alias("n")))
    place = F.shiftleft("block", ITEM_BITS) + F.col("item")
    groups = words.rows.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("item", "word")).select(
        "lang", "word.words", place.alias("place"), F.col("word.counts").alias("n"))
    found = frequent(groups, ["lang", "words"], min_count)
    level = found.groupBy("id").agg(F.first("lang").alias("lang"), F.array(F.first("words")).alias("words"),
                                    F.first("f").alias("f"))
    levels = [level := checkpointed(level)]
    relation = Buckets(semi_joined(words.rows, found.select("place", "id"), buckets, grow=False), "block", buckets)
    words.drop()
    for length in range(2, max_words + 1):
        found = frequent_groups(grown_groups(relation.rows, buckets), min_count)
        head = level.select(F.col("id").alias("first"), "lang", "words")
        tail = level.select(F.col("id").alias("rest"), F.element_at("words", -1).alias("last"))
        level = checkpointed(found.select(F.inline(F.arrays_zip("id", "first", "rest", "f"))).join(head, "first").join(tail, "rest")
                             .select("id", "lang", F.array_append("words", F.col("last")).alias("words"), "f"))
        levels.append(level)
        shorter = relation
        if length < max_words:
            answers = found.select("place", "numbers")
            relation = Buckets(semi_joined(shorter.rows, answers, buckets, grow=True), "block", buckets)
        shorter.drop()
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.drop("id"), totals


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of two words or more.

    Texts are cut into pieces at .,;:!? and line ends, and pieces into words at spaces and tabs;
    A-Z are lower-cased.  a is how often a phrase occurs within pieces, overlaps included, and
    at least `min_count`; n counts the language's words.  Cut in two, a phrase has parts that
    occur l and r times, and its score is 1000 a n / (l r), rounded down; of all cuts the lowest
    score counts, then the first.  A phrase inside a longer one that has `covered_percent` of
    its occurrences is left out.

    Null texts count as empty, null languages as `und`; repeated rows count each; an empty table
    gives an empty result; further columns are ignored.  Equal scores are ordered by a, then
    by the phrase's bytes.
    """
    phrases, totals = frequent_phrases(documents, min_count, max_words, text_col, lang_col)
    longer = phrases.where(F.size("words") > 1)

    def part(start, length):
        return F.slice("words", start, length)

    inside = longer.where(F.size("words") > 2).select("lang", "f", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), "
        "i -> slice(words, i, k))))")).alias("words"))
    covering = inside.groupBy("lang", "words").agg(F.max("f").alias("most"))
    left = longer.join(covering, ["lang", "words"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < covered_percent * F.col("f"))).select(
        "lang", "words", F.col("f").alias("a"))

    cuts = left.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    counts = phrases.where(F.size("words") < max_words)
    cuts = cuts.withColumns({"head": part(F.lit(1), F.col("cut")), "tail": part(F.col("cut") + 1, F.size("words"))})
    cuts = cuts.join(counts.select("lang", F.col("words").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("words").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    score = F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0)))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = (cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "words", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def documents_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
