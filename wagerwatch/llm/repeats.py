"""Removal of long passages that repeat anywhere in a corpus.

Every byte covered by a `length`-byte string that also starts somewhere else goes.  The
work has three steps, each a Spark job over all documents:

1. Anchors.  Each `length`-byte window picks the smallest hash among its short substrings,
   so equal windows pick equal anchors at the same offset.  Neighbouring windows mostly
   share one; an anchor with its run of windows is a row.  An anchor seen once in the
   corpus has no repeated window.
2. Runs of windows that are equal as a whole repeat, and are done.  The others, mostly the
   borders of repeated passages, become short stretches of text, each kept once.
3. Stretches that share an anchor meet in one run-length index: a run-compressed
   Burrows-Wheeler transform with samples at its run ends.  Streaming the stretches past
   the samples gives every position's longest match elsewhere, and matches of `length`
   bytes are marked.

An anchor may have more distinct stretches than one index should hold, such as the border of
a passage that a third of all documents quote.  Equal windows also share half of their other
bytes, either before or after the anchor, so such stretches are cut there into two and grouped
by those bytes too, and again by half of the rest, until a group fits one index.  Most groups
are a single stretch after a round or two and drop out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import (RangeHasher, checkpointed, chunks, read_table, same_row, text_rows)

LENGTH = 200
ANCHOR_BYTES = 32
INDEX_BYTES = 1 << 20
#: So many distinct stretches fit one index.
INDEX_STRETCHES = 7000

ANCHORS = "anchor bigint, digest bigint, doc_id bigint, version bigint, start int, windows int"
STRETCHES = ("bucket int, doc_id bigint, version bigint, start int, windows int, stretch binary")
PARTS = ("key bigint, digest bigint, doc_id bigint, version bigint, start int, shared int, windows int, "
         "stretch binary")
SPANS = "doc_id bigint, version bigint, start int, stop int"
RANGES = "array<struct<start:int,size:int>>"


def anchor_runs(text: bytes, hasher: RangeHasher, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(anchor hash, first window, number of windows) of each run of windows with one anchor."""
    n = len(text) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    hasher.load(np.frombuffer(text, np.uint8))
    width = min(ANCHOR_BYTES, length)
    hashes = hasher.windows(width)
    # High half: the hash; low half: the position, so that the leftmost of equals wins.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - width + 1, 1
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[:-(span - reach)], low[span - reach:])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return hashes[place[first]], first, np.diff(np.append(first, n))


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of short texts, with samples at its run ends.

    Every text has its own end mark.  Only the run heads and tails keep their text position
    and the length of the match with their neighbour in suffix order; inside a run, the match
    at a position is one byte shorter than at the position before it.
    """

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.array([len(t) + 1 for t in texts], np.int32)
        ends = np.cumsum(lengths, dtype=np.int32) - 1
        codes = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + np.int16(1)
        codes[ends] = 0
        self.size = size = len(codes)
        places = np.arange(size, dtype=np.int32)
        self.left = left = np.repeat(ends, lengths) - places  # bytes up to the end mark

        key = codes.astype(np.int64)
        for step in range(1, 7):
            key *= 257
            key[:-step] += codes[step:] * (left[:-step] >= step)  # nothing beyond a text's end mark
        order = np.argsort(key).astype(np.int32)
        # A rank is the first place of the suffixes that look alike so far.
        key = key[order]
        first = np.append(True, key[1:] != key[:-1])
        del key
        rank = np.empty(size, np.int32)
        rank[order] = np.maximum.accumulate(np.where(first, places, 0))
        del places
        levels, step = [(7, rank.copy())], 7
        while step <= lengths.max():
            tied = np.flatnonzero(~(first & np.append(first[1:], True))).astype(np.int32)
            some = order[tied]
            key = rank[some].astype(np.int64) * (size + 1)
            key += np.where(left[some] >= step, rank[np.minimum(some + step, size - 1)] + 1, 0)
            step *= 2
            moved = np.argsort(key)
            order[tied], key = some[moved], key[moved]
            new = np.append(True, key[1:] != key[:-1])[:len(key)]
            del some, moved, key
            first[tied] = new
            rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
            levels.append((step, rank.copy()))
        # Suffixes alike up to their end marks stand in the order of those marks.
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        some = order[tied]
        order[tied] = some[np.lexsort((some, rank[some]))]
        # `order` is now the suffix array.
        before = codes[order - 1]
        head = np.concatenate(([True], (before[1:] != before[:-1]) | (before[1:] == 0)))
        heads = np.flatnonzero(head)
        tails = np.append(heads[1:], size) - 1
        heads, tails = heads[heads > 0], tails[tails < size - 1]
        self.runs = int(head.sum())
        self.samples = [(order[heads], self._match(order[heads], order[heads - 1], codes, levels)),
                        (order[tails], self._match(order[tails], order[tails + 1], codes, levels))]

    def _match(self, a: np.ndarray, b: np.ndarray, codes: np.ndarray, levels: list) -> np.ndarray:
        """Common prefix of the suffixes at a and b, within their texts."""
        a, b = a.copy(), b.copy()
        start, room = a.copy(), np.minimum(self.left[a], self.left[b])
        for step, rank in reversed(levels):
            same = (rank[a] == rank[b]) & (a - start + step <= room)
            a[same] += step
            b[same] += step
        for _ in range(6):
            same = (codes[a] == codes[b]) & (a - start < room)
            a[same] += 1
            b[same] += 1
        return a - start

    def matching_statistics(self) -> np.ndarray:
        """For each text position, the length of the longest match that starts elsewhere."""
        best = np.zeros(self.size, np.int32)
        for place, match in self.samples:
            reach = np.zeros(self.size, np.int32)
            reach[place] = place + match
            np.maximum.accumulate(reach, out=reach)
            reach -= np.arange(self.size, dtype=np.int32)
            np.maximum(best, reach, out=best)
        return best


def spans_of(marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes that the windows starting at the sorted positions `marked` cover."""
    if not len(marked):
        return marked, marked
    new = np.flatnonzero(np.concatenate(([True], marked[1:] > marked[:-1] + length)))
    return marked[new], marked[np.append(new[1:], len(marked)) - 1] + length


def _table(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) if isinstance(c, list) else
         (c if isinstance(c, pa.Array) else pa.array(c)).cast(kinds[kind])
         for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def split_groups(stretches: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Stretches with too many others under their anchor, in groups that fit an index.

    Returns the windows found to repeat on the way (doc_id, version, start, windows), and the
    distinct stretches still to be indexed, with the key of their group.
    """
    digest = xxhash.xxh3_64_intdigest

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds each stretch's anchor again: the first of the least hashes."""
        hasher = RangeHasher()
        for batch in batches:
            places = []
            for text in batch["stretch"].to_pylist():
                hasher.load(np.frombuffer(text, np.uint8))
                places.append(int((hasher.windows(min(ANCHOR_BYTES, length)) >> np.uint64(32)).argmin()))
            none = np.zeros(len(batch), np.int64)
            yield _table(PARTS, none, none, batch["doc_id"], batch["version"], batch["start"], places,
                         batch["windows"], batch["stretch"])

    def halved(size: int):
        """Cuts stretches whose windows share `size` bytes by where half of the others are."""
        more = (length - size + 1) // 2

        def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for _, _, doc_id, version, start, shared, windows, text in zip(*(c.to_pylist() for c in batch.columns)):
                    before = min(max(shared - more + 1, 0), windows)  # these windows have `more` bytes before
                    for first, stop, left, right in ((0, before, shared - more, shared + size),
                                                     (before, windows, shared, shared + size + more)):
                        if first < stop:
                            part, side = text[first:stop + length - 1], b"<" if first < before else b">"
                            keys = (digest(side + text[left:right]), digest(part))
                            out.append((*np.array(keys, np.uint64).view(np.int64).tolist(), doc_id, version,
                                        start + first, left - first, stop - first, part))
                if out:
                    yield _table(PARTS, *map(list, zip(*out)))
        return halve

    covered, fitting, size = [], [], min(ANCHOR_BYTES, length)
    rows = stretches.mapInArrow(placed, PARTS)
    while size < length:
        rows = checkpointed(rows.mapInArrow(halved(size), PARTS))
        size += (length - size + 1) // 2
        place = F.struct("doc_id", "version", "start", "shared", "windows", "stretch")
        texts = checkpointed(rows.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min(place).alias("at")))
        covered.append(rows.join(texts.where("n > 1").select("key", "digest"), ["key", "digest"])
                       .select("doc_id", "version", "start", "windows"))
        groups = checkpointed(texts.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"))
        texts = texts.join(groups, "key").select("key", "digest", "at.*", "texts")
        fitting.append(texts.where(F.col("texts") <= INDEX_STRETCHES).drop("texts", "digest", "shared"))
        rows = texts.where(F.col("texts") > INDEX_STRETCHES).drop("texts")
        if rows.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, covered), functools.reduce(DataFrame.unionByName, fitting)


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, version, start, stop): byte ranges covered by repeated `length`-byte strings.

    `rows` comes from text_rows().  Ranges of one document may overlap.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, digest = RangeHasher(), xxhash.xxh3_64_intdigest
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            ids, versions = batch.column(0), batch.column(1)
            for lo, hi in chunks(texts):
                found, whose = [], []
                for i in range(lo, hi):
                    anchor, first, windows = anchor_runs(texts[i], hasher, length)
                    if len(first):
                        view = memoryview(texts[i])
                        sums = [digest(view[a:b]) for a, b in
                                zip(first.tolist(), (first + windows + length - 1).tolist())]
                        found.append((anchor, np.array(sums, np.uint64), first, windows))
                        whose.append(np.full(len(first), i))
                if found:
                    anchor, sums, first, windows = map(np.concatenate, zip(*found))
                    take = pa.array(np.concatenate(whose))
                    yield _table(ANCHORS, anchor.view(np.int64), sums.view(np.int64), ids.take(take),
                                 versions.take(take), first, windows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, version, text, runs in zip(*(batch.column(i).to_pylist() for i in range(4))):
                text = text.encode()
                out += [(r["bucket"], doc_id, version, r["start"], r["windows"],
                         text[r["start"]:r["start"] + r["windows"] + length - 1]) for r in runs]
            if out:
                yield _table(STRETCHES, *map(list, zip(*out)))

    def index(table: pa.Table) -> pa.Table:
        stretches = table.column("stretch").to_pylist()
        matches = RunLengthIndex(stretches).matching_statistics()
        begins = np.cumsum([0] + [len(s) + 1 for s in stretches])
        first, stop = spans_of(np.flatnonzero(matches >= length), length)
        owner = np.searchsorted(begins, first, "right") - 1
        shift = table.column("start").to_numpy()[owner] - begins[owner]
        ids, versions = (table.column(c).combine_chunks().take(pa.array(owner)) for c in ("doc_id", "version"))
        return pa.Table.from_batches([_table(SPANS, ids, versions, first + shift, stop + shift)])

    def covered(df: DataFrame) -> DataFrame:
        return df.select("doc_id", "version", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))

    # Both sides of the join are written first, so that Spark can split a very common anchor.
    found = checkpointed(rows.mapInArrow(anchors, ANCHORS))
    repeated = checkpointed(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"),
                                                        F.max("digest").alias("high"))
                            .where("n > 1").select("anchor", F.expr("low = high").alias("alike")))
    found = checkpointed(found.join(repeated, "anchor"))
    whole = found.where("alike")

    # One entry for each distinct run of windows under an anchor whose runs differ.
    place = F.struct("doc_id", "version", "start", "windows")
    runs = checkpointed(found.where("not alike").groupBy("anchor", "digest")
                        .agg(F.count("*").alias("n"), F.min(place).alias("at")))
    hot = checkpointed(runs.groupBy("anchor").agg((F.count("*") > INDEX_STRETCHES).alias("hot")).where("hot"))
    copies = found.where("not alike").join(runs.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])

    volume = runs.agg(F.coalesce(F.sum(F.col("at.windows") + length), F.lit(0))).first()[0]
    buckets = int(volume // INDEX_BYTES) + 1
    bucket = F.when(F.col("hot"), -1).otherwise(F.pmod(F.hash("anchor"), F.lit(buckets)))
    wanted = (runs.join(hot, "anchor", "left").select("at.*", bucket.alias("bucket")).groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("bucket", "start", "windows")).alias("runs")))
    stretches = checkpointed(rows.join(wanted, same_row(rows, wanted))
                             .select(rows["doc_id"], rows["version"], "text", "runs").mapInArrow(cut, STRETCHES))
    crowded, found_covered = stretches.where("bucket < 0"), covered(whole).unionByName(covered(copies))
    if not crowded.isEmpty():
        again, fitting = split_groups(crowded, length)
        found_covered = found_covered.unionByName(covered(again))
        bucket = F.pmod(F.hash("key"), F.lit(buckets)).alias("bucket")
        stretches = stretches.unionByName(fitting.select(bucket, "doc_id", "version", "start", "windows", "stretch"))
    return found_covered.unionByName(stretches.where("bucket >= 0").groupBy("bucket").applyInArrow(index, SPANS))


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH) -> DataFrame:
    """`documents` with `removed` (byte ranges that repeat) and `kept` (the other bytes, joined).

    Texts are compared as UTF-8 bytes and matches never cross documents.  A string that
    occurs twice goes in both places, also inside one document, and whole rows that repeat
    lose everything when they have `length` bytes or more.  Null and shorter texts keep all
    they have (null: no bytes); null ids are allowed; columns named removed or kept are
    replaced; an empty table gives an empty result.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for spans in batch.column(2).to_pylist():
                gone, rest, stop = [], [], 0
                for span in sorted((s["start"], s["stop"]) for s in spans):
                    if span[0] > stop or not gone:
                        if span[0] > stop:
                            rest.append({"start": stop, "size": span[0] - stop})
                        gone.append({"start": span[0], "size": 0})
                    stop = max(stop, span[1])
                    gone[-1]["size"] = stop - gone[-1]["start"]
                removed.append(gone)
                kept.append(rest + [{"start": stop, "size": 2**31 - 1}])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, kind), pa.array(kept, kind)],
                ["doc_id", "version", "removed", "rest"])

    spans = (repeated_spans(text_rows(documents, id_col, text_col), length).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
             .mapInArrow(merge, f"doc_id bigint, version bigint, removed {RANGES}, rest {RANGES}"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"),
                            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("version"))
    joined = rows.join(spans, same_row(rows, spans), "left").select("row", "removed", "rest")
    data = F.coalesce(F.col("row").getField(text_col), F.lit("")).cast("binary")
    kept = F.when(F.col("rest").isNull(), data).otherwise(F.aggregate(
        "rest", F.lit(b""), lambda done, r: F.concat(done, F.substring(data, r["start"] + 1, r["size"]))))
    return (joined.select("row", F.coalesce("removed", F.array().cast(RANGES)).alias("removed"), kept.alias("kept"))
            .select(*(F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("removed", "kept")),
                    "removed", "kept"))


def without_ranges(text: str, removed: list[dict]) -> str:
    """`text` without byte ranges of its UTF-8 form; a character cut in two goes whole."""
    data, kept, at = text.encode(), [], 0
    for span in removed:
        start, stop = span["start"], span["start"] + span["size"]
        while start > at and data[start] & 0xC0 == 0x80:
            start -= 1
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        kept.append(data[at:start])
        at = stop
    return b"".join([*kept, data[at:]]).decode()


def with_repeats_cut(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     length: int = LENGTH) -> DataFrame:
    """`documents` with the passages that repeat cut out of their texts.

    A character cut in two goes whole.  Every row and column stays: null texts stay null, texts of
    which nothing is left are empty, and an empty table gives an empty result.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array([without_ranges(text, spans) if spans else text for text, spans in
                         zip(texts.to_pylist(), removed.to_pylist())], pa.string())

    others = [c for c in documents.columns if c != text_col]
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                            F.struct(F.lit(0).alias(text_col), *others).alias("row"))
    found = without_repeats(rows, length=length).select("row", cut("text", "removed").alias("text"))
    return found.select(*(F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                          for c in documents.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every stored document, and a digest of what stays."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["size"])
    return without_repeats(documents).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
