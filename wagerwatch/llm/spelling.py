"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by one gain, one loss
or both.  Words of one length are therefore kept in k-d trees over their letter counts, and a
word only visits the boxes that such a change can reach; what it finds there is compared
letter by letter.

A small tree, fitted on a sample of the words, deals every length's words out to tasks: each
word stands in one cell and visits the cells that an edit can reach, where a tree of all the
cell's words answers it.  The sample decides how even the cells are, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwatch.llm.common import checkpointed

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word's form occurs at least so many times as often.
FORM_RATIO = 10

#: Letters fall into 32 classes by their code point, and counts above 4 are taken as 4.
CLASSES, LEVELS = 32, 4
LEAF_WORDS = 48
CELL_WORDS = 1 << 15
SAMPLE_WORDS = 1 << 17
PAIRS_AT_ONCE = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The longest runs of Latin letters in a text with `min_length` letters or more, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, LOWER))


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def count_codes(points: np.ndarray) -> np.ndarray:
    """Letter counts in unary, so that differing bits are letters gained or lost: two numbers a word."""
    counts = np.zeros((len(points), CLASSES), np.uint8)
    rows = np.arange(len(points))
    for column in points.T:
        counts[rows, column % CLASSES] += counts[rows, column % CLASSES] < LEVELS
    reached = counts[:, None, :] >= np.arange(1, LEVELS + 1)[None, :, None]
    return np.packbits(reached.reshape(len(points), -1), axis=1).view(np.uint64)


class LetterTree:
    """k-d tree over letter counts; every inner node asks whether a word has a letter so many times."""

    def __init__(self, codes: np.ndarray, leaf_size: int) -> None:
        self.bits: list[int] = []  # the question of each node, -1 at leaves
        self.below: list[tuple[int, int]] = []  # the nodes for no and yes
        self.leaves: dict[int, np.ndarray] = {}
        self._grow(np.unpackbits(codes.view(np.uint8), axis=1), np.arange(len(codes)), leaf_size)

    def _grow(self, having: np.ndarray, rows: np.ndarray, leaf_size: int) -> int:
        node = len(self.bits)
        self.bits.append(-1)
        self.below.append((-1, -1))
        if len(rows) > leaf_size:
            share = having[rows].mean(axis=0)
            bit = int(np.abs(share - 0.5).argmin())
            if 0 < share[bit] < 1:
                yes = having[rows, bit].astype(bool)
                self.bits[node] = bit
                self.below[node] = tuple(self._grow(having, part, leaf_size) for part in (rows[~yes], rows[yes]))
                return node
        self.leaves[node] = rows
        return node

    def reached(self, codes: np.ndarray, gains: int, losses: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of `codes` that can get there by so many gained and lost letters."""
        having = np.unpackbits(codes.view(np.uint8), axis=1)
        n = len(codes)
        todo = [(0, np.arange(n), np.full(n, gains, np.int8), np.full(n, losses, np.int8))]
        while todo:
            node, rows, more, less = todo.pop()
            if self.bits[node] < 0:
                yield node, rows
                continue
            yes = having[rows, self.bits[node]]
            no_side, yes_side = less - yes, more - (1 - yes)
            for child, left, gain in ((self.below[node][0], no_side, False), (self.below[node][1], yes_side, True)):
                stay = np.flatnonzero(left >= 0)
                if len(stay):
                    todo.append((child, rows[stay], (left if gain else more)[stay], (less if gain else left)[stay]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in a and b, row by row, differ by one letter; b's are as long or one longer."""
    size = a.shape[1]
    same = a == b[:, :size]
    if b.shape[1] == size:
        return same.sum(axis=1) == size - 1
    alike = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return alike + from_end >= size


def near_pairs(own: list[str], visitors: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(own, visitor) places of words one edit apart; visitors are all as long as own words, or one longer."""
    here, there = letters(own), letters(visitors)
    codes, asking = count_codes(here), count_codes(there)
    longer = there.shape[1] > here.shape[1]
    tree = LetterTree(codes, LEAF_WORDS)
    for leaf, rows in tree.reached(asking, gains=0 if longer else 1, losses=1):
        held = tree.leaves[leaf]
        step = max(1, PAIRS_AT_ONCE // len(held))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            apart = sum(np.bitwise_count(codes[held, None, k] ^ asking[None, some, k]) for k in range(codes.shape[1]))
            i, j = np.nonzero(apart <= (1 if longer else 2))
            i, j = held[i], some[j]
            for lo in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[lo:lo + PAIRS_AT_ONCE], j[lo:lo + PAIRS_AT_ONCE]
                close = one_edit(here[a], there[b])
                yield a[close], b[close]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): for each word those one edit away, with how often those occur.

    `words` has distinct non-null words and their counts: word string, n bigint.
    """
    spark = words.sparkSession
    sized = words.withColumn("size", F.length("word"))
    total = sized.agg(F.count("*")).first()[0]
    picked = F.pmod(F.xxhash64("word"), F.lit(total // SAMPLE_WORDS + 1)) == 0
    cell = max(1, CELL_WORDS // (total // SAMPLE_WORDS + 1))
    trees = {}
    for size, sample in sized.where(picked).groupBy("size").agg(F.collect_list("word")).toLocalIterator():
        trees[size] = LetterTree(count_codes(letters(sample)), cell)
        trees[size].leaves = {}
    known = spark.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = LetterTree(np.zeros((0, 2), np.uint64), 1)  # for lengths without a sampled word
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                codes = count_codes(letters(some["word"].to_pylist()))
                for room, visits, gains, losses in ((size, False, 0, 0), (size, True, 1, 1), (size - 1, True, 0, 1)):
                    for leaf, rows in known.value.get(room, whole).reached(codes, gains, losses):
                        found, n = some.take(pa.array(rows)), len(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, room, np.int32)), pa.array(np.full(n, leaf, np.int32)),
                             pa.array(np.full(n, visits)), found["word"], found["n"]],
                            ["room", "cell", "visits", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        room, visits = table["room"][0].as_py(), table["visits"].to_numpy()
        size = pa.array(np.char.str_len(np.array(table["word"].to_pylist())))
        own = table.filter(pa.array(~visits))
        parts = []
        for length in (room, room + 1):
            guests = table.filter(pa.array(visits & (size.to_numpy() == length)))
            if not len(own) or not len(guests):
                continue
            pairs = [np.concatenate(p) for p in zip(*near_pairs(own["word"].to_pylist(), guests["word"].to_pylist()))]
            if pairs:
                a, b = (t.take(pa.array(p)) for t, p in zip((own, guests), pairs))
                parts.append((b["word"], a["word"], a["n"]))
                if length > room:  # words of one length find each other from both sides
                    parts.append((a["word"], b["word"], b["n"]))
        tables = [pa.table(p, ["word", "near", "n"]) for p in parts]
        return pa.concat_tables(tables) if tables else pa.table(
            [pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64())], ["word", "near", "n"])

    dealt = sized.select("word", "n", "size").mapInArrow(
        deal, "room int, cell int, visits boolean, word string, n bigint")
    return dealt.groupBy("room", "cell").applyInArrow(search, "word string, near string, n bigint")


def roots_of(forms: DataFrame) -> DataFrame:
    """(word, root): from each word of `forms` (word, form) along the forms to the last one.

    Every form occurs FORM_RATIO times as often as its word, so chains are short; each round
    doubles the steps that a row has taken.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(roots.join(onward, "root", "left")
                               .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if not further.where("moved").limit(1).count():
            return roots


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row for each word that occurs often enough.

    `occurrences` has a row for each place where a word stands; null and shorter words and
    further columns are ignored, and an empty table gives an empty result.  n counts a word's
    rows, n_near the words one edit away.  form is the most frequent of those (of equally
    frequent ones the first in code-point order) if it occurs FORM_RATIO times as often as the
    word, else null; root is the last word along the forms, which is the word itself without one.
    """
    words = checkpointed(occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
                         .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    close = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(close, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(close, -F.col("best.less")).alias("form_n")))
    roots = roots_of(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(documents: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(word): every place of a word in the documents' texts; null texts have none."""
    return documents.select(F.explode(word_runs(F.col(text_col), min_length)).alias("word"))
