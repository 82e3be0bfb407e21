"""Benchmark items inside documents, by MinHash containment search.

An item is contained in a document when the document has at least `threshold` of the item's
distinct word shingles.  A plain MinHash comparison fails for a short item in a long document,
so the search goes by the item's size: items are partitioned by their number of shingles, and
each keeps as sketch its smallest shingle hashes, one more than an item of its partition may
miss.  A document that contains the item then has at least one of them, whatever its own
length.  Every hit is verified by exact shingle containment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import RangeHasher, chunks, mixed, read_table, word_ranges

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Items travel to the executors in blocks of about this much text.
BLOCK_BYTES = 16 << 20

#: Words are runs of lower-case ASCII letters, digits and non-ASCII characters.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
FOUND = "doc_id bigint, item_id bigint, shared int, shingles int, containment double"


def shingles(words: list[bytes], width: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(width))))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` word hashes."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(RangeHasher.BASE) + words[i:i + n]
    return mixed(total)


def sketch_items(items: list[tuple[int, str]], threshold: float) -> tuple[list, dict]:
    """Items with words, and their sketches as sorted hashes with owners, by shingle width.

    Items under SHINGLE_WORDS words are one shingle of their own width.
    """
    kept, by_width, hasher = [], {}, RangeHasher()
    for item_id, text in items:
        data = text.lower().encode()
        words = WORD.findall(data)
        if not words:
            continue
        width = min(SHINGLE_WORDS, len(words))
        codes = np.frombuffer(data, np.uint8)
        hasher.load(codes)
        hashes = np.unique(shingle_hashes(hasher.ranges(*word_ranges(IS_WORD[codes])), width))
        # Partition by size: the sketch length follows from the largest item of a size class.
        largest = 1 << (len(hashes) - 1).bit_length()
        sketch = hashes[:int((1 - threshold) * largest + 1e-9) + 1]
        by_width.setdefault(width, []).append((sketch, np.full(len(sketch), len(kept))))
        kept.append((item_id, width, shingles(words, width)))
    tables = {}
    for width, found in by_width.items():
        hashes, owners = map(np.concatenate, zip(*found))
        order = np.argsort(hashes)
        tables[width] = hashes[order], owners[order]
    return kept, tables


def search_items(texts: list[str | None], items: list, tables: dict,
                 threshold: float) -> Iterator[tuple[int, int, int, int]]:
    """(text number, item id, shared shingles, the item's shingles) for every contained item."""
    marks = {width: np.zeros(1 << 22, bool) for width in tables}
    for width, (hashes, _) in tables.items():
        marks[width][hashes >> np.uint64(42)] = True
    hasher, data = RangeHasher(), [(t or "").lower().encode() for t in texts]
    for lo, hi in chunks(data):
        buffer = np.frombuffer(b"\n".join(data[lo:hi]), np.uint8)
        starts, ends = word_ranges(IS_WORD[buffer])
        hasher.load(buffer)
        words = hasher.ranges(starts, ends)
        begins = np.cumsum([0] + [len(d) + 1 for d in data[lo:hi - 1]])
        for width, (hashes, owners) in tables.items():
            rolling = shingle_hashes(words, width)
            at = np.flatnonzero(marks[width][rolling >> np.uint64(42)])
            first, last = (np.searchsorted(hashes, rolling[at], side) for side in ("left", "right"))
            whose = np.searchsorted(begins, starts[at], "right") - 1
            hit = np.flatnonzero(last > first)
            pairs = {(text, owner) for text, a, b in zip(whose[hit].tolist(), first[hit], last[hit])
                     for owner in owners[a:b].tolist()}
            current, held = -1, set()
            for text, owner in sorted(pairs):
                if text != current:
                    current, held = text, shingles(WORD.findall(data[lo + text]), width)
                item_id, _, wanted = items[owner]
                shared = len(wanted & held)
                if shared >= threshold * len(wanted):
                    yield lo + text, item_id, shared, len(wanted)


def sketch_blocks(benchmark: DataFrame, item_col: str, text_col: str, threshold: float) -> list[Broadcast]:
    """The items' sketches in blocks of about BLOCK_BYTES of text, ready for the executors."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    parts = (items.where(F.pmod(F.hash("item_id", "text"), F.lit(blocks)) == b).collect() for b in range(blocks))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(sketch_items([(r["item_id"], r["text"]) for r in part], threshold)) for part in parts]


def contained_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, shared, shingles, containment) for every item that a document contains.

    Case and punctuation don't matter.  Items under five words count as one shingle, items
    without words are never found.  Null texts count as empty; null ids are allowed; repeated
    rows are searched and reported one by one; either table may be empty; further columns are
    ignored.  Documents are read once for each block of items and never shuffled.
    """
    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def searched(sketches: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(search_items(batch.column(1).to_pylist(), *sketches.value, threshold))
                if found:
                    text, item, shared, total = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)), pa.array(item, pa.int64()),
                         pa.array(shared, pa.int32()), pa.array(total, pa.int32()),
                         pa.array(np.array(shared) / np.array(total))],
                        ["doc_id", "item_id", "shared", "shingles", "containment"])

        return rows.mapInArrow(search, FOUND)

    return reduce(DataFrame.unionByName,
                  [searched(block) for block in sketch_blocks(benchmark, item_col, item_text_col, threshold)])


def without_items(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` that contain no benchmark item, as contained_items() finds them."""
    def clean(sketches: Broadcast) -> Column:
        def search(texts: pd.Series) -> pd.Series:
            out = np.ones(len(texts), bool)
            out[[found[0] for found in search_items(texts.tolist(), *sketches.value, threshold)]] = False
            return pd.Series(out)
        return F.pandas_udf(search, "boolean", F.PandasUDFType.SCALAR)(F.col(text_col))

    return reduce(lambda rows, block: rows.where(clean(block)),
                  sketch_blocks(benchmark, item_col, item_text_col, threshold), documents)


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a stored document contains."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
