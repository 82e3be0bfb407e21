"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its lower-cased words and their five-letter beginnings, each hashed to
32 bits.  The machine has a weight and a short vector for each term; the product of two
vectors is the weight of the pair, so it learns that terms mean more together than each alone.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import fold, read_table

#: The machine is fitted on about this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Terms that tell the classes apart best; the others would only add noise.
# A term's lift is its share of toxic texts over that of all texts.
MAX_TERMS = 2048
MIN_CHI_SQUARE = 8.0
MIN_LIFT = 1.5
#: A term that is toxic only at times may bring others that decide when.  They must tell its own
#: texts apart this clearly, as many are tried.
MAX_LEADERS = 200
MIN_COMPANION_CHI_SQUARE = 40.0
FACTORS = 8
THRESHOLD = 0.7
PREFIX = 5
CACHED_WORDS = 300_000
WORD = re.compile(r"[^\W\d_]+")
HOLD_OUT = 3, 1  # folds, and the fold that is held out


class Terms:
    """Hashed terms of texts; remembers the hashes of words it has seen."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def of(self, text: str) -> np.ndarray:
        words = set(WORD.findall(text.lower()))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found: set[int] = set()
        for word in words:
            terms = self.known.get(word)
            if terms is None:
                terms = self.known[word] = crc32(word.encode()), crc32(b"^" + word[:PREFIX].encode())
            found.update(terms)
        return np.fromiter(found, np.uint32, len(found))


def chi_square(total: np.ndarray, toxic: np.ndarray, n: int, positive: float) -> np.ndarray:
    """How clearly each term tells `n` texts apart, `positive` of them toxic: it is in `total` texts, `toxic` of them toxic."""
    expected = total * positive / max(n, 1)
    spread = expected * (1 - positive / max(n, 1)) * (1 - total / max(n, 1))
    return np.where(total > 1, (toxic - expected) ** 2 / np.maximum(spread, 1e-9), 0) * (spread > 1e-9)


def companions(leaders: np.ndarray, labels: np.ndarray, terms: list[np.ndarray], n_terms: int) -> np.ndarray:
    """Terms that decide whether texts with a leader are toxic, such as a group's name beside an insult.

    `terms` holds each text's terms as numbers below `n_terms`.
    """
    found = [np.zeros(0, np.int64)]
    holding: dict[int, list[int]] = {leader: [] for leader in leaders.tolist()}
    for row, own in enumerate(terms):
        for leader in own[np.isin(own, leaders)].tolist():
            holding[leader].append(row)
    for leader, rows in holding.items():
        inside = np.concatenate([terms[r] for r in rows])
        marks = np.repeat(labels[rows], [len(terms[r]) for r in rows])
        clear = chi_square(np.bincount(inside, minlength=n_terms), np.bincount(inside, marks, n_terms),
                           len(rows), labels[rows].sum()) >= MIN_COMPANION_CHI_SQUARE
        found.append(np.append(np.flatnonzero(clear), leader) if clear.any() else found[0])
    return np.unique(np.concatenate(found))


class FactorizationMachine:
    """Logistic factorization machine over sets of terms."""

    def __init__(self, terms: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray) -> None:
        self.terms, self.bias, self.weights, self.vectors = terms, bias, weights, vectors

    @classmethod
    def fit(cls, labels: np.ndarray, terms: list[np.ndarray], steps: int = 300, rate: float = 0.1,
            decay: float = 1e-4) -> FactorizationMachine:
        """Fit by gradient descent with per-parameter step sizes over all rows at once."""
        # Numbers of 32 bits and no sorting order kept: long texts have hundreds of terms each.
        owner = np.repeat(np.arange(len(terms), dtype=np.int32), [len(t) for t in terms])
        every = np.unique(np.concatenate([np.zeros(0, np.uint32), *terms]))
        column = np.concatenate([np.zeros(0, np.int32), *(np.searchsorted(every, t).astype(np.int32) for t in terms)])
        total, toxic = np.bincount(column, minlength=len(every)), np.bincount(column, labels[owner], len(every))
        n, positive = len(labels), labels.sum()
        expected = total * positive / max(n, 1)
        lift = (toxic + 0.5) / (expected + 0.5)
        score = chi_square(total, toxic, n, positive)
        score[(lift < MIN_LIFT) & (lift > 1 / MIN_LIFT)] = 0
        best = np.argsort(-score, kind="stable")
        best = best[score[best] >= MIN_CHI_SQUARE]
        leaders = best[(lift[best] >= MIN_LIFT) & (toxic[best] < 0.9 * total[best])][:MAX_LEADERS]
        with_others = companions(leaders, labels, np.split(column, np.cumsum([len(t) for t in terms])[:-1]), len(every))
        chosen = np.union1d(best[:MAX_TERMS], with_others)

        place = np.full(len(every), -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[column] >= 0
        owner, column = owner[kept], place[column[kept]]
        rng = np.random.default_rng(0)
        rate_of = (positive + 1) / (n + 2)
        params = [np.array([np.log(rate_of / (1 - rate_of))]), np.zeros(len(chosen)),
                  rng.normal(0, 0.05, (len(chosen), FACTORS))]
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        for step in range(1, steps + 1):
            bias, weights, vectors = params
            rows = vectors[column]
            sums = np.stack([np.bincount(owner, rows[:, f], n) for f in range(FACTORS)], 1)
            squares = np.bincount(owner, (rows ** 2).sum(1), n)
            margin = bias[0] + np.bincount(owner, weights[column], n) + 0.5 * ((sums ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / max(n, 1)
            pull = error[owner]
            pairs = pull[:, None] * (sums[owner] - rows)
            gradients = [np.array([error.sum()]), np.bincount(column, pull, len(chosen)) + decay * weights / 10,
                         np.stack([np.bincount(column, pairs[:, f], len(chosen)) for f in range(FACTORS)], 1)
                         + decay * vectors]
            for p, g, m, v in zip(params, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
        return cls(every[chosen], float(params[0][0]), params[1], params[2])

    def score(self, terms: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        margin = self.bias
        if len(self.terms) and len(terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            at = at[self.terms[at] == terms]
            vectors = self.vectors[at]
            margin += self.weights[at].sum() + 0.5 * ((vectors.sum(0) ** 2).sum() - (vectors ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, terms=self.terms, bias=self.bias, weights=self.weights, vectors=self.vectors)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FactorizationMachine:
        saved = np.load(io.BytesIO(data))
        return cls(saved["terms"], float(saved["bias"]), saved["weights"], saved["vectors"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> FactorizationMachine:
    """A machine fitted on about TRAINING_DOCUMENTS of the labelled documents.

    Null labels and labels without a document are left out; of repeated labels the highest
    counts.  Without any labels the machine gives every text the same score.
    """
    known = (labels.select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label")).dropna()
             .groupBy("labelled").agg(F.max("label").cast("double").alias("label")))
    share = TRAINING_DOCUMENTS / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (documents.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "labelled").select("label", "text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = Terms()
        for batch in batches:
            found = [hashed.of(t or "").view(np.int32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             ["label", "terms"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, found = [np.zeros(0)], []
        for batch in batches:
            labels.append(batch.column(0).to_numpy())
            found += [np.asarray(t.values, np.int32).view(np.uint32) for t in batch.column(1)]
        model = FactorizationMachine.fit(np.concatenate(labels), found)
        yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()])], ["model"])

    fitted = (rows.mapInArrow(terms, "label double, terms array<int>").repartition(1)
              .mapInArrow(fit, "model binary").first())
    return FactorizationMachine.from_bytes(bytes(fitted["model"]))


def toxicity(model: FactorizationMachine, text_col: str = "text") -> Column:
    """Probability that a text is toxic; null and empty texts count as without known terms."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashed = Terms()
        for texts in batches:
            yield pd.Series([model.score(hashed.of(t or "")) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)(F.col(text_col))


def score_toxicity(documents: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score), one row per document, also for null texts and null or repeated ids.

    An empty table gives an empty result; further columns are ignored.
    """
    return documents.select(F.col(id_col).alias("doc_id"), toxicity(model, text_col).alias("score"))


def without_toxic(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The rows of `documents` that a machine fitted on `labels` scores under THRESHOLD.

    Null and empty texts score as texts without known terms, so they stay unless most labels are
    toxic; repeated rows share their score; an empty table gives an empty result.
    """
    return documents.where(toxicity(fit_toxicity(documents, labels, id_col, text_col), text_col) < THRESHOLD)


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document; a third of the labels is held out from fitting."""
    folds, held_out = HOLD_OUT
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(fold(F.col("doc_id"), folds) != held_out))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
