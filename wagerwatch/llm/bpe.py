"""Byte-pair encoding and decoding of documents with a given tokenizer vocabulary.

Words are encoded together: an index maps every pair of neighbouring symbols that the
vocabulary merges to all its positions in the words at hand.  Merge ranks are applied in
ascending order, each to all its positions at once, and the lists of the neighbours a merge
changes are updated.  A word is encoded once however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import read_table

CACHED_WORDS = 400_000
# For texts of these characters alone, a plain pattern finds the same words much faster.
OTHER = re.compile(r"[^\x00-\x1b\x20-\x7e\xc0-\xff]")
WESTERN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
WORD_END = "</w>"

#: Code points that the vocabulary's word pattern takes for symbols, where this Python's `regex` sees letters or digits.
SYMBOLS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
#: Capitals that newer Unicode versions have added, with their lower-case letters.
NEW_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
    0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
SYMBOL = re.compile("[" + "".join("-".join(chr(int(c, 16)) for c in r.split("-")) for r in SYMBOLS.split()) + "]")
RECENT = re.compile(SYMBOL.pattern[:-1] + "".join(map(chr, NEW_CAPITALS)) + "]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encoder for a vocabulary file whose words end in a marked symbol and carry no spaces."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**vocab, **self.special}.items()}
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pairs = keys
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        (split,) = (p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.ids: dict[str, bytes] = {}
        self.shown: dict[str, str] = {}

    def split(self, text: str) -> list[str]:
        """Normalised words of a text; special tokens in it stay whole."""
        parts = self.marks.split(text) if "<|" in text else [text]
        words: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                words.append(part)
            elif not OTHER.search(part):
                words += WESTERN_WORDS.findall(part.lower())
            else:
                # Capital sigma has one lower-case form here, whatever its place in a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if RECENT.search(part):
                    part = part.translate(NEW_CAPITALS)
                    words += [part[slice(*found.span())] for found in self.words.finditer(SYMBOL.sub("§", part))]
                else:
                    words += self.words.findall(part)
        return words

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the vocabulary has none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Token ids of all words (no special tokens) in one array, and where each word's end."""
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data], np.int64)
        stops = np.cumsum(lengths)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbol = self.inner[raw]
        symbol[stops - 1] = self.final[raw[stops - 1]]
        size = len(symbol)
        word = np.repeat(np.arange(len(words)), lengths)
        # Neighbours in the same word; `size` stands for none, and its symbol fits no pair.
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[stops - 1] = size
        before[stops - lengths] = size
        symbol, after = np.append(symbol, -1), np.append(after, size)
        before = np.append(before, size)

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            at = at[(at < size)]
            at = at[after[at] < size]
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            cuts = [0, *cuts.tolist(), len(at)]
            for first, last in zip(cuts, cuts[1:]):
                r, found = int(rank[first]), at[first:last]
                if r in places:
                    places[r].append(found)
                else:
                    places[r] = [found]
                    heapq.heappush(active, r)

        enter(np.arange(size))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.sort(lists[0])
            left, right = int(self.pairs[rank]) >> 32, int(self.pairs[rank]) & 0xFFFFFFFF
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if len(at) > 1:
                # One merge a word and turn, the leftmost; it may open a pair of lower rank.
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                if not first.all():
                    places[rank] = [at[~first]]
                    heapq.heappush(active, rank)
                    at = at[first]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            enter(np.concatenate((before[at], at)))
        kept = np.flatnonzero(symbol[:size] >= 0)
        counts = np.bincount(word[kept], minlength=len(words))
        return symbol[kept], np.cumsum(counts).tolist()

    def learn(self, words: set[str]) -> None:
        """Make sure that the cache holds these words."""
        new = {word for word in words if word not in self.ids}
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids.clear()
            self.shown.clear()
            new = words
        for word in new & self.special.keys():
            self.ids[word], self.shown[word] = self.special[word].to_bytes(4, "little"), word
        plain = list(new - self.special.keys())
        if plain:
            ids, stops = self.encode_words(plain)
            data, names = ids.astype("<u4").tobytes(), list(map(self.tokens.__getitem__, ids.tolist()))
            start = 0
            for word, stop in zip(plain, stops):
                self.ids[word], self.shown[word] = data[4 * start:4 * stop], " ".join(names[start:stop])
                start = stop

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """(ids as little-endian unsigned 32-bit integers, decoded text) of each text."""
        split: list[list[str]] = []
        known: set[str] = set()
        for i, text in enumerate(texts):
            split.append(self.split(text))
            known.update(split[-1])
            if len(known) > CACHED_WORDS // 4 or i == len(texts) - 1:
                self.learn(known)
                for words in split:
                    yield b"".join(map(self.ids.__getitem__, words)), " ".join(map(self.shown.__getitem__, words))
                split, known = [], set()


def encode_documents(documents: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, ids binary, decoded): token ids and the text they decode to.

    `vocabulary` is the path of a tokenizer file that executors can read too.  ids holds
    little-endian unsigned 32-bit integers.  Decoding joins the tokens' strings by a space.
    Null and empty texts have no ids and decode to an empty text; every row keeps its row,
    also with a null or repeated id; further columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairIndexEncoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = list(encoder.encode([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([f[0] for f in found], pa.binary()),
                     pa.array([f[1] for f in found], pa.string())], ["doc_id", "ids", "decoded"])

    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, ids binary, decoded string")


def documents_encoded(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every stored document, with digests of its ids and of the decoded text.

    `vocabulary` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), path)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
