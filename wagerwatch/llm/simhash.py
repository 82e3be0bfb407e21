"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits; each is the majority over the hashes of the text's word
shingles.  Two documents are linked when their fingerprints differ in at most `radius`
bits, and linked documents form components.

The search uses 2**(radius + 1) - 1 bit masks.  Every bit position carries a non-zero
vector of radius + 1 bits, and the mask of a vector v keeps the positions whose vector has
odd parity with v.  Any `radius` positions leave some v with even parity to all of them, so
whichever bits a pair within the radius differs in, one mask ignores them all and the pair
meets in that table: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import checkpointed, read_table, same_row
from wagerwatch.llm.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of the text's lower-cased words (no word: zero)."""
    words = text.lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.frombuffer(b"".join([digest(join(s), 42) for s in shingles]), np.uint8)
    bits = np.unpackbits(hashes).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Signed 64-bit masks such that any `radius` bit positions are all zero in one of them."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        kept = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(kept - (1 << BITS) if kept >> (BITS - 1) else kept)
    return masks


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is its group's first index."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]


def bucket_links(table: np.ndarray, key: np.ndarray, prints: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, inside each bucket (table, key), all fingerprints joined by steps within `radius`.

    Rows are compared with the rows 1, 2, ... places further in their bucket, so memory is
    linear; at most one link a row comes back.
    """
    order = np.lexsort((prints, key, table))
    table, key, prints = table[order], key[order], prints[order]
    bucket = np.concatenate(([0], np.cumsum((table[1:] != table[:-1]) | (key[1:] != key[:-1]))))
    label, here, step = np.arange(len(prints)), np.arange(len(prints)), 1
    while True:
        here = here[here + step < len(prints)]
        here = here[bucket[here] == bucket[here + step]]
        if not len(here):
            break
        near = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= radius]
        if len(near):
            label = _merge(label, near, near + step)
        step += 1
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of `documents`.

    component_id is the smallest doc_id that links reach.  Null texts count as empty, and
    documents without words share fingerprint zero.  A null doc_id takes part like any
    other, but is never a component's id unless the component has no other.  Rows that
    repeat a doc_id each keep a row; an empty table gives an empty result; further
    columns are ignored.

    Rows with one fingerprint meet as one entry, so groups of exact copies cost nothing in
    the search, whatever their size.
    """
    return _grouped(documents, id_col, text_col, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    """(print, doc_id, version, root, component_id): version is a hash of the text, root tells components apart."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts],
                                           pa.int64()), batch.column(2)], ["doc_id", "print", "version"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches]
        if columns:
            a, b = bucket_links(*(np.concatenate(c) for c in zip(*columns)), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                            _version(text_col))
    prints_of = checkpointed(rows.mapInArrow(prints, "doc_id bigint, print bigint, version bigint"))
    distinct = prints_of.groupBy("print").agg(F.min("doc_id").alias("first_id"))

    keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(covering_masks(radius))))
    tables = distinct.select(F.explode(keys).alias("k"), "print").select("k.table", "k.key", "print")
    links = tables.repartition("table", "key").mapInArrow(link, "a bigint, b bigint")

    roots = connected_components(links)
    member = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    component = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(component, "root").select("print", "root", "component_id")
    return prints_of.join(named, "print")


def _version(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("version")


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`documents` with one row of each near-duplicate group: one with the id that names the group."""
    groups = _grouped(documents, id_col, text_col, shingle_words, radius)
    stays = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("root", "doc_id").agg(F.min("version").alias("version")))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"),
                            _version(text_col))
    kept = rows.join(stays, same_row(rows, stays), "left_semi")
    return kept.dropDuplicates(["doc_id", "version"]).select("row.*")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every stored document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
