"""Log-probabilities of documents under a bigram model kept in a Bloom filter.

The filter holds quantised counts: a pair seen c times is entered once for each step of a
logarithmic scale up to c.  Asking for step after step until one is missing gives the count
back, and no pair is stored.  Pairs in the filter get a discounted relative frequency; what
the discounts leave of each history's probability goes to all words by their own frequency.

Every pair of the training texts is in the filter, however rare.  The filter is a written
table of segments with about equally many pairs each.  Documents are scored by sending their
pairs to the segments, so no task and no broadcast holds more than a segment.  Only words and
pairs that make up at least a fixed share of all tokens, of which no more than 1/share can
exist, are known to every task: they would otherwise crowd single segments and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import RangeHasher, checkpointed, chunks, fold, mixed, read_table, word_ranges

#: Words, and histories and pairs, whose share of all tokens is at least one in so many are known to every task.
FREQUENT_WORDS = 1 << 22
COMMON = 1 << 14
STEP = 1.5
DISCOUNT = 0.75
BITS_PER_ENTRY, PROBES = 10, 5
PAIRS_PER_SEGMENT = 1 << 21
FLUSH = 1 << 21
TOKENS_PER_PART = 1 << 20
#: A pair is the upper bits of its history's hash and so many upper bits of its word's.
WORD_BITS = np.uint64(30)
END = np.uint64(0x656E64)
HOLD_OUT = 7, 2  # folds, and the fold that is held out

NO_SPACE = np.ones(256, bool)
NO_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def token_hashes(texts: list[bytes], hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, an END after each text; tokens per text."""
    buffer = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    starts, ends = word_ranges(NO_SPACE[buffer])
    hasher.load(buffer)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    words = np.bincount(np.searchsorted(begins, starts, "right") - 1, minlength=len(texts))
    return np.insert(hasher.ranges(starts, ends), np.cumsum(words), END), words + 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class Tally:
    """Counts of keys that are handed on whenever there are many."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append(summed(keys, np.ones(len(keys), np.int64)))
        self.size += len(self.parts[-1][0])
        if self.size >= FLUSH:
            self.parts = [summed(*map(np.concatenate, zip(*self.parts)))]
            self.size = len(self.parts[0][0])
            if self.size >= FLUSH // 2:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.size:
            yield summed(*map(np.concatenate, zip(*self.parts)))
        self.parts, self.size = [], 0


def places(pairs: np.ndarray, step: int, size: int) -> Iterator[np.ndarray]:
    """Filter bits of pairs at a step of the scale, one array a probe."""
    h = mixed(pairs * np.uint64(RangeHasher.BASE) + np.uint64(step))
    low, high = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32) | np.uint64(1)
    for probe in range(PROBES):
        yield ((low + np.uint64(probe) * high) % np.uint64(size)).astype(np.int64)


def find(wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each wanted value in the sorted known ones, -1 for others."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def pairs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token with the one before it; a text's first token follows the complement of its own hash."""
    before, first = np.roll(words, 1), np.cumsum(sizes) - sizes
    before[first] = ~words[first]
    return before >> WORD_BITS << WORD_BITS | words >> np.uint64(64) - WORD_BITS


def segment_of(pairs: np.ndarray, common: np.ndarray, segments: int) -> np.ndarray:
    """Pairs of one history share a segment, but those of the common histories are spread over all."""
    history = pairs >> WORD_BITS
    return (mixed(np.where(find(history, common) >= 0, pairs, history)) % np.uint64(segments)).astype(np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes first: small numbers are mostly zeros then, which pack well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).reshape(-1)


def scale(top: int) -> np.ndarray:
    """Counts at which the steps of the logarithmic scale begin."""
    steps = [1]
    while steps[-1] <= top:
        steps.append(max(steps[-1] + 1, int(steps[-1] * STEP)))
    return np.array(steps)


class Segment:
    """Filter bits, and the histories whose pairs they hold: count, and what the discounts leave."""

    def __init__(self, steps: np.ndarray, common: tuple, data: list[bytes] | None = None) -> None:
        self.steps, self.bits = steps, np.frombuffer(data[0] if data else bytes(8), np.uint8)
        own = [np.frombuffer(d, kind) for d, kind in zip(data[1:], (np.uint64, np.int64, float))] if data else []
        columns = [np.concatenate(c) for c in zip(common, own)] if own else common
        order = np.argsort(columns[0])
        self.histories, self.counts, self.left = (c[order] for c in columns)

    def shares(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each pair: its discounted relative frequency, and the share that its history leaves."""
        whose = find(pairs >> WORD_BITS, self.histories)
        seen, left = np.zeros(len(pairs)), np.ones(len(pairs))
        at = np.flatnonzero(whose >= 0)
        left[at] = self.left[whose[at]]
        for s, least in enumerate(self.steps):
            there = np.ones(len(at), bool)
            for place in places(pairs[at], s, len(self.bits) * 8):
                there &= (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
            at = at[there]
            if not len(at):
                break
            seen[at] = np.minimum((least - DISCOUNT) / self.counts[whose[at]], 1)
        return seen, left


def text_log_probabilities(documents: DataFrame, training: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per document.

    Tokens are runs of characters other than white space, A-Z lower-cased, and an end after
    each text.  base_score is the log10 probability under add-one word frequencies, score that
    of the bigram model.  Null and empty texts are an end alone; null and repeated ids keep a
    row each; `training` may be empty; further columns are ignored.
    """
    session = documents.sparkSession

    def texts_of(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hasher = RangeHasher()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for lo, hi in chunks(texts):
                yield batch.column(0)[lo:hi], *token_hashes(texts[lo:hi], hasher)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: Iterator) -> Iterator[pa.RecordBatch]:
            for keys, counts in found:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])
        tally = Tally()
        for _, hashes, _ in tokens(batches):
            yield from rows(tally.add(hashes))
        yield from rows(tally.rest())

    counts = checkpointed(texts_of(training).mapInArrow(count, "word bigint, n bigint")
                          .groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct, most = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.max("n")).first()
    frequent = F.col("n") * FREQUENT_WORDS >= total
    words = counts.where(frequent).toArrow()  # at most FREQUENT_WORDS rows
    hashes, found = words["word"].to_numpy().view(np.uint64), words["n"].to_numpy()
    order = np.argsort(hashes)
    known = session.sparkContext.broadcast((hashes[order], found[order]))
    often = np.unique(hashes[found * COMMON >= total] >> WORD_BITS)
    least_common = total / COMMON
    steps = scale(most or 1)
    segments = total // PAIRS_PER_SEGMENT + 1
    everything = float(total + distinct + 1)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: Iterator) -> Iterator[pa.RecordBatch]:
            for keys, counts in found:
                segment = segment_of(keys, often, segments)
                order = np.argsort(segment, kind="stable")
                cuts = np.searchsorted(segment[order], np.arange(segments + 1))
                for b, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    if hi > lo:
                        data = [packed(np.diff(keys[order[lo:hi]], prepend=np.uint64(0))), packed(counts[order[lo:hi]])]
                        yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([data])],
                                                         ["segment", "pairs"])
        tally = Tally()
        for _, hashes, sizes in tokens(batches):
            pairs = pairs_of(hashes, sizes)
            yield from rows(tally.add(np.delete(pairs, np.cumsum(sizes) - sizes)))
        yield from rows(tally.rest())

    def build(key: tuple, table: pa.Table) -> pa.Table:
        data = table["pairs"].to_pylist()
        keys, n = summed(np.concatenate([np.cumsum(unpacked(d[0], np.uint64), dtype=np.uint64) for d in data]),
                         np.concatenate([unpacked(d[1], np.int64) for d in data]))
        step = np.searchsorted(steps, n, "right") - 1
        bits = np.zeros(int((step + 1).sum()) * BITS_PER_ENTRY // 8 * 8 + 64, bool)
        for s in range(int(step.max(initial=-1)) + 1):
            for place in places(keys[step >= s], s, len(bits)):
                bits[place] = True
        histories, whose = np.unique(keys >> WORD_BITS, return_inverse=True)
        seen = np.bincount(whose, n, len(histories)).astype(np.int64)
        held = np.bincount(whose, steps[step] - DISCOUNT, len(histories))
        spread = find(histories, often) >= 0
        own, top = ~spread, n >= least_common
        return pa.table({
            "segment": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([-1], pa.int64()),
            "data": [[np.packbits(bits).tobytes(), histories[own].tobytes(), seen[own].tobytes(),
                      (1 - held[own] / seen[own]).tobytes()]],
            "histories": [[{"history": h, "n": c, "held": x} for h, c, x in zip(
                histories[spread].astype(np.int64).tolist(), seen[spread].tolist(), held[spread].tolist())]],
            "pairs": [[{"pair": k, "least": c} for k, c in zip(
                keys[top].view(np.int64).tolist(), steps[step[top]].tolist())]],
        }, schema=pa.schema([
            ("segment", pa.int32()), ("part", pa.int64()), ("data", pa.list_(pa.binary())),
            ("histories", pa.list_(pa.struct([("history", pa.int64()), ("n", pa.int64()), ("held", pa.float64())]))),
            ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("least", pa.int64())])))]))

    model = checkpointed(texts_of(training).mapInArrow(count_pairs, "segment int, pairs array<binary>")
                         .groupBy("segment").applyInArrow(build, (
                             "segment int, part bigint, data array<binary>, "
                             "histories array<struct<history: bigint, n: bigint, held: double>>, "
                             "pairs array<struct<pair: bigint, least: bigint>>")))
    # At most COMMON rows each.
    spread = (model.select(F.inline("histories")).groupBy("history").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
              .orderBy("history").toArrow())
    top = model.select(F.inline("pairs")).toArrow()
    n = spread["n"].to_numpy()
    histories = spread["history"].to_numpy().astype(np.uint64), n, 1 - spread["held"].to_numpy() / n
    pairs, least = top["pair"].to_numpy().view(np.uint64), top["least"].to_numpy()
    order = np.argsort(pairs)
    common = session.sparkContext.broadcast((histories, pairs[order], least[order]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens by segment, and a row with the texts themselves, for every part of the documents."""
        vocabulary, counts = known.value
        own = np.append(counts + 1.0, 1)  # last: words that are not frequent
        (names, totals, left), top, least = common.value
        part = TaskContext.get().partitionId() << 40

        def row(segment: int, data: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([part], pa.int64()), pa.array([data])],
                ["segment", "part", "data"])

        def rows(ids: list, hashes: list, lengths: list) -> Iterator[pa.RecordBatch]:
            ids, hashes, lengths = pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(lengths)
            n, word, pairs = len(lengths), find(hashes, vocabulary), pairs_of(hashes, lengths)
            owner = np.repeat(np.arange(n, dtype=np.uint32), lengths)
            which = find(pairs, top)
            at = np.flatnonzero(which >= 0)
            whose = find(pairs[at] >> WORD_BITS, names)
            share = (least[which[at]] - DISCOUNT) / totals[whose] + left[whose] * own[word[at]] / everything
            yield row(segments + part % segments, [
                ids.fill_null(0).to_numpy().tobytes(), ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
                lengths.astype(np.int64).tobytes(), np.bincount(owner, word >= 0, n).astype(np.int64).tobytes(),
                np.bincount(owner, np.log10(own)[word], n).tobytes(),
                np.bincount(owner[at], np.log10(share), n).tobytes()])
            at = np.flatnonzero(which < 0)
            segment, rare = segment_of(pairs[at], names, segments), word[at] < 0
            # By segment, the frequent words first, then by history.
            order = np.argsort((segment * 2 + rare).astype(np.uint64) << np.uint64(34) | pairs[at] >> WORD_BITS)
            at, segment = at[order], segment[order]
            cuts = np.searchsorted(segment, np.arange(segments + 1))
            for b, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                if hi > lo:
                    here = at[lo:hi]
                    words = word[here]
                    yield row(b, [packed(np.diff(pairs[here] >> WORD_BITS, prepend=np.uint64(0))), packed(owner[here]),
                                  packed(words[words >= 0].astype(np.uint32)), hashes[here[words < 0]].tobytes()])

        waiting, size = [], 0
        for found in tokens(batches):
            waiting.append(found)
            size += len(found[1])
            if size >= TOKENS_PER_PART:
                yield from rows(*zip(*waiting))
                part += sum(len(w[2]) for w in waiting)
                waiting, size = [], 0
        if waiting:
            yield from rows(*zip(*waiting))

    rare_word = pa.struct([("row", pa.int64()), ("word", pa.int64()), ("seen", pa.float64()), ("left", pa.float64())])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums for the texts of each part; tokens whose word is not frequent still need its count."""
        vocabulary, counts = known.value
        loaded, segment = -1, None
        for batch in batches:
            for i in range(len(batch)):
                number, part, data = (batch.column(c)[i].as_py() for c in range(3))
                rare = pa.array([[]], pa.list_(rare_word))
                if number < segments:
                    if number != loaded:
                        loaded, segment = number, Segment(steps, common.value[0], data if part < 0 else None)
                    if part < 0:
                        continue
                    owner, word = unpacked(data[1], np.uint32), unpacked(data[2], np.uint32)
                    others = np.frombuffer(data[3], np.uint64)
                    history = np.cumsum(unpacked(data[0], np.uint64), dtype=np.uint64)
                    hashes = np.concatenate((vocabulary[word], others))
                    seen, left = segment.shares(history << WORD_BITS | hashes >> np.uint64(64) - WORD_BITS)
                    n = len(word)
                    gain = np.bincount(owner[:n], np.log10(seen[:n] + left[:n] * (counts[word] + 1) / everything))
                    texts = np.flatnonzero(gain)
                    data = [texts.astype(np.uint32).tobytes(), gain[texts].tobytes()]
                    rows = pa.StructArray.from_arrays(
                        [pa.array(part + owner[n:].astype(np.int64)), pa.array(others.view(np.int64)),
                         pa.array(seen[n:]), pa.array(left[n:])], fields=list(rare_word))
                    rare = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([data], pa.list_(pa.binary())),
                                                  rare], ["part", "data", "rare"])

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        data = table["data"].to_pylist()
        texts = next(d for d in data if len(d) == 6)
        ids, valid, lengths, known, base, better = (
            np.frombuffer(d, kind) for d, kind in zip(texts, (np.int64, bool, np.int64, np.int64, float, float)))
        better = better.copy()
        for d in data:
            if len(d) == 2:
                better[np.frombuffer(d[0], np.uint32)] += np.frombuffer(d[1])
        return pa.table({"row": key[0].as_py() + np.arange(len(ids)), "doc_id": pa.array(ids, mask=~valid),
                         "n_tokens": lengths, "known": known, "base": base - lengths * np.log10(everything),
                         "better": better})

    asked = texts_of(documents).mapInArrow(ask, "segment int, part bigint, data array<binary>")
    answers = checkpointed(
        model.select("segment", "part", "data").union(asked).repartition("segment")
        .sortWithinPartitions("segment", "part").mapInArrow(answer, (
            "part bigint, data array<binary>, rare array<struct<row: bigint, word: bigint, seen: double, left: double>>")))
    scored = answers.select("part", "data").groupBy("part").applyInArrow(
        add_up, "row bigint, doc_id bigint, n_tokens bigint, known bigint, base double, better double")
    n = F.coalesce("n", F.lit(0)) + 1
    rare = (answers.select(F.inline("rare")).join(counts.where(~frequent), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(n)).alias("base_gain"),
                                F.sum(F.log10(F.col("seen") + F.col("left") * n / everything)).alias("gain")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_gain", F.lit(0.0))).alias("base_score"),
        (F.col("better") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def documents_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every stored document; a seventh of them is held out from counting."""
    folds, held_out = HOLD_OUT
    documents = read_table(spark, tables_dir, "documents")
    held = fold(F.col("doc_id"), folds) == held_out
    scored = text_log_probabilities(documents, documents.where(~held))
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])
