"""Reading tables, stable row keys and checkpoints shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.session import new_run_dir

CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written once to the cluster's shared work folder and read from there."""
    return written(df, new_run_dir(df.sparkSession, "intermediate"))


def written(df: DataFrame, path: str) -> DataFrame:
    """`df` written to `path` and read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Buckets:
    """A relation written once in `count` buckets of `key`.

    Joins with rows repartitioned by the key into as many parts never shuffle it again.
    The table lies in a fresh run folder of the cluster's shared work folder.
    """

    def __init__(self, df: DataFrame, key: str, count: int) -> None:
        self.spark = df.sparkSession
        self.path = new_run_dir(self.spark, "buckets")
        self.name = "buckets_" + self.path.rsplit("-", 1)[1]
        df.write.bucketBy(count, key).sortBy(key).option("path", self.path).saveAsTable(self.name, format="parquet")
        self.rows = self.spark.table(self.name)

    def drop(self) -> None:
        """Removes the table and its files, which nothing may need any more."""
        self.spark.sql(f"DROP TABLE {self.name}")
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo `folds` (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def text_rows(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, version, text): the id as bigint, null text as empty, and a 64-bit hash of the text.

    doc_id and version together name a row's content, so rows that repeat an id with
    another text stay apart, and rows that repeat both get the same result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).cast("bigint").alias("doc_id"),
                            F.xxhash64(text).alias("version"), text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (doc_id, version) that also matches null ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["version"] == right["version"])


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about `limit` bytes together, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (finalizer of a multiplicative hash)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHasher:
    """64-bit hashes of byte ranges of a buffer, from prefix sums of a polynomial.

    Equal ranges hash equally wherever they stand.  Powers are kept between buffers.
    """

    BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def load(self, codes: np.ndarray) -> None:
        """codes: uint8 values of the buffer."""
        n = len(codes) + 1
        if n > len(self.powers):
            for name, base in (("powers", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self.powers[:n - 1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                     + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every range of `width` bytes."""
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def word_ranges(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], is_word, [False])).view(np.int8)))
    return edges[0::2], edges[1::2]
