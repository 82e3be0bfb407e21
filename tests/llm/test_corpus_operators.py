"""Operators over documents against plain single-machine versions of what they compute."""

import collections
import math
import os
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import corpus, documents
from wagerwatch.llm import bpe, decontaminate, language_model, licenses, quality, repeats, simhash, toxicity
from wagerwatch.llm.common import text_rows

TEXTS = [(r[0], r[1] or "") for r in corpus()]


def by_content(df, *columns):
    return collections.Counter(tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect())


def without_repeats(texts, length):
    seen = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        yield bytes(np.frombuffer(text, np.uint8)[~gone])


def test_only_characters_cut_in_two_go_with_a_repeat(spark):
    # Made up: the letters around the passage share a byte, and one text holds a replacement character.
    passage = " ".join(map(str, range(100)))
    rows = [(1, f"one \ufffd é{passage}é end"), (2, f"two ĩ{passage}è stop"), (3, "no repeat \ufffd"), (4, None)]
    docs = documents(spark, [(i, t, None, None, 7, None, None) for i, t in rows])
    found = sorted((r["doc_id"], r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect())
    assert found == [(1, "one \ufffd  end", 10), (2, "two  stop", 9), (3, "no repeat \ufffd", 7), (4, None, 7)]


@pytest.mark.parametrize("hot", [False, True])
def test_repeated_passages(spark, monkeypatch, hot):
    if hot:  # every anchor with more than one run takes the way meant for very common borders
        monkeypatch.setattr(repeats, "INDEX_STRETCHES", 1)
    found = by_content(repeats.without_repeats(documents(spark), length=60), "kept")
    kept = without_repeats([t.encode() for _, t in TEXTS], 60)
    assert found == collections.Counter((i, k) for (i, _), k in zip(TEXTS, kept))


def test_documents_keep_columns_named_like_the_results(spark):
    passage = " ".join(map(str, range(100)))
    rows = spark.createDataFrame([(1, "a " + passage, 5, "x"), (2, passage, 6, "y"), (None, None, 7, "z")],
                                 "doc_id long, text string, kept int, removed string")
    cut = repeats.with_repeats_cut(rows)
    assert cut.columns == rows.columns
    assert sorted(map(tuple, cut.collect()), key=str) == [(1, "a ", 5, "x"), (2, "", 6, "y"), (None, None, 7, "z")]


def test_more_borders_of_a_passage_than_an_index_holds(spark, monkeypatch):
    # Made up: each text goes on differently after a passage they share; a few go on alike for a while.
    passage = "".join(chr(97 + i * i % 23) for i in range(90))
    texts = [passage + (f"{i % 3000:07b}" * 3 if i % 2 else f"#{i * 7919:o}" * 5)[:60] for i in range(9000)]
    made = []
    original = repeats.checkpointed
    monkeypatch.setattr(repeats, "checkpointed", lambda df: made.append(original(df)) or made[-1])
    found = by_content(repeats.without_repeats(documents(spark, [(i, t, *[None] * 5) for i, t in enumerate(texts)]),
                                               length=60), "kept")
    kept = without_repeats([t.encode() for t in texts], 60)
    assert found == collections.Counter((i, k) for i, k in enumerate(kept))
    assert max(df.count() for df in made) < 0.2 * sum(len(t) - 59 for t in texts)


def test_many_texts_without_ids_stay_apart(spark):
    texts = spark.range(300_000).select(F.lit(None).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert text_rows(texts, "doc_id", "text").select("version").distinct().count() == 300_000


def test_run_length_index_gives_longest_matches():
    rng = np.random.default_rng(0)
    texts = [bytes(rng.choice(list(b"ab"), rng.integers(1, 60)).tolist()) for _ in range(30)] + [b"abab", b"abab", b"a"]
    found = repeats.RunLengthIndex(texts).matching_statistics()
    at = 0
    for n, text in enumerate(texts):
        for i in range(len(text)):
            best = max(len(os.path.commonprefix([text[i:], other[j:]])) for m, other in enumerate(texts)
                       for j in range(len(other)) if (m, j) != (n, i))
            assert found[at + i] == best
        at += len(text) + 1


def test_run_length_index_memory():
    rng = np.random.default_rng(2)
    source = rng.bytes(30_000)  # made up: overlapping cuts of one text, so that most suffixes are tied
    texts = [source[a:a + 300] for a in rng.integers(0, 29_700, 1000).tolist()]
    tracemalloc.start()
    try:
        size = len(repeats.RunLengthIndex(texts).matching_statistics())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 75 * size


def test_near_duplicates(spark):
    def fingerprint(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [fingerprint(t) for _, t in TEXTS]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    names = {g: min((i for (i, _), h in zip(TEXTS, group) if h == g and i is not None), default=None) for g in group}
    expected = collections.Counter((i, f"{p:016x}", names[g]) for (i, _), p, g in zip(TEXTS, prints, group))
    assert by_content(simhash.near_duplicate_groups(documents(spark)), "fingerprint", "component_id") == expected
    kept = simhash.one_of_each_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert kept.count() == len(set(group))


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    long, other = (" ".join(f"{w}{i}" for i in range(400)) for w in "ab")
    rows = [(1, long), (1, long + " more"), (1, long), (None, other), (None, other + " more"), (None, long + " end"),
            (None, "short one"), (None, None), (None, "")]
    kept = simhash.one_of_each_group(documents(spark, [(i, t, *[None] * 5) for i, t in rows])).collect()
    assert sorted((str(r["doc_id"]), (r["text"] or "")[:2]) for r in kept) == [
        ("1", "a0"), ("None", ""), ("None", "b0"), ("None", "sh")]


def test_masks_cover_every_pair_within_the_radius():
    rng = np.random.default_rng(0)
    masks = simhash.covering_masks(3)
    for _ in range(2000):
        flipped = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(mask & flipped == 0 for mask in masks)


def test_quality_counts(spark):
    rows = quality.quality_verdicts(documents(spark)).collect()
    expected = collections.Counter()
    for doc_id, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected[doc_id, len(words), sum(map(len, words)), len(again),
                 len(words) < 50 or 2 * len(again) > len(words)] += 1
    assert collections.Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"], r["base_failed"])
                               for r in rows) == expected
    assert all(r["kept"] is False for r in rows if r["base_failed"])


def test_license_phrases_and_longer_templates(spark):
    notice = "Permission to use, copy, modify, and/or distribute this software for any purpose WITH fee is hereby granted"
    rows = [(1, "a cc by-nc b, under the MIT license", *[None] * 5), (2, notice, *[None] * 5), (2, notice, *[None] * 5),
            (3, None, *[None] * 5), (None, "Apache License, Version 2.0", *[None] * 5)]
    found = by_content(licenses.license_labels(documents(spark, rows)), "n_words", "n_base", "first_word", "last_word",
                       "base_labels", "labels")
    assert found == collections.Counter({
        (1, 9, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit"): 1, (2, 18, 0, None, None, "", "isc"): 2,
        (3, 0, 0, None, None, "", ""): 1, (None, 5, 1, 0, 0, "apache-2", "apache-2"): 1})


def test_log_probabilities(spark):
    training = [t.encode().lower().split() + [None] for _, t in TEXTS]
    counts = collections.Counter(w for text in training for w in text)
    total = sum(counts.values())
    rows = language_model.text_log_probabilities(documents(spark), documents(spark)).collect()
    found = sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows)
    assert found == sorted((len(t), len(t), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1))
                                                      for w in t), 6)) for t in training)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


@pytest.mark.parametrize("frequent, common, segment", [(1 << 22, 1 << 14, 1 << 21), (60, 30, 500), (0.5, 0.5, 300)])
def test_every_pair_counts_whatever_the_size(spark, monkeypatch, frequent, common, segment):
    # Small shares stand for a large corpus: most words and pairs are then below them.
    # The wide filter takes next to no pair for a more frequent one.
    for name, value in (("FREQUENT_WORDS", frequent), ("COMMON", common), ("PAIRS_PER_SEGMENT", segment),
                        ("BITS_PER_ENTRY", 80)):
        monkeypatch.setattr(language_model, name, value)
    training = [(t or "").encode().lower().split() + [None] for _, t in TEXTS[::2]]
    words = collections.Counter(w for text in training for w in text)
    pairs = collections.Counter(p for text in training for p in zip(text, text[1:]))
    followers = collections.defaultdict(list)
    steps = language_model.scale(max(words.values()))
    step = {pair: int(steps[steps <= n].max()) - language_model.DISCOUNT for pair, n in pairs.items()}
    for (history, _), held in step.items():
        followers[history].append(held)

    def score(text):
        total = 0
        for before, word in zip([0, *text], text):
            own = (words[word] + 1) / (sum(words.values()) + len(words) + 1)
            left = 1 - sum(followers[before]) / words[before] if before in followers else 1
            total += math.log10(step.get((before, word), 0) / max(words[before], 1) + left * own)
        return total

    expected = sorted(score((t or "").encode().lower().split() + [None]) for _, t in TEXTS)
    rows = language_model.text_log_probabilities(documents(spark), documents(spark, corpus()[::2])).collect()
    assert sorted(r["score"] for r in rows) == pytest.approx(expected)


def test_encoding_matches_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["aaaaaaa aaaa", "ΑΣ ΟΔΟΣ don't", "<|endoftext|>x<|startoftext|>", "a\x1cb\x85c", "été 日本 ½", "x" * 3000]
    rows = [(i, t, *[None] * 5) for i, t in TEXTS + list(enumerate(odd))]
    expected = collections.Counter()
    for row in rows:
        ids = library.encode(row[1], add_special_tokens=False).ids
        expected[row[0], np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert by_content(bpe.encode_documents(documents(spark, rows), path), "ids", "decoded") == expected


def test_every_character_of_two_planes_encodes_as_in_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.PairIndexEncoder(path)
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c}1{c}{c}." for c in characters]
    expected = (e.ids for e in library.encode_batch(texts, add_special_tokens=False))
    differ = [hex(ord(c)) for c, (ids, _), wanted in zip(characters, encoder.encode(texts), expected)
              if np.frombuffer(ids, "<u4").tolist() != wanted]
    assert not differ


def test_benchmark_items(spark):
    items = [(1, TEXTS[4][1][:150]), (2, "not in any text at all"), (3, None), (4, "one"), (5, TEXTS[9][1].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text, width):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())
        return set(zip(*(words[i:] for i in range(min(width, 5)))))

    expected = collections.Counter()
    for item, text in items:
        width = len(re.findall(r"\w+", text or ""))
        wanted = shingles(text, width) if width else set()
        for doc_id, other in TEXTS:
            if wanted and len(wanted & shingles(other, width)) >= 0.8 * len(wanted):
                expected[doc_id, item] += 1
    assert expected
    assert by_content(decontaminate.contained_items(documents(spark), benchmark), "item_id") == expected
    clean = decontaminate.without_items(documents(spark), benchmark)
    assert clean.count() == len(TEXTS) - sum(expected.values()) + sum(n > 1 for n in collections.Counter(
        d for d, _ in expected.elements()).values())


def test_factorization_machine_learns_pairs():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 6)) < 0.3
    labels = (rows[:, 0] & rows[:, 1]).astype(float)  # toxic only when both terms stand together
    terms = [np.flatnonzero(r).astype(np.uint32) for r in rows]
    model = toxicity.FactorizationMachine.fit(labels[:2000], terms[:2000])
    scores = np.array([model.score(t) for t in terms[2000:]])
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.97


def test_a_group_name_counts_only_beside_an_insult():
    # Made up: terms 0 and 1 are an insult and a group's name, 2 to 6 are toxic always, the rest is noise.
    rng = np.random.default_rng(1)
    noise = rng.integers(10, 3000, (20_000, 30))
    insult, group = rng.random(20_000) < 0.05, rng.random(20_000) < 0.15
    group |= insult & (rng.random(20_000) < 0.3)
    always = rng.random(20_000) < 0.04
    labels = (always | insult & group).astype(float)
    terms = [np.unique(np.concatenate([row, [0] * i, [1] * g, [2 + k % 5] * a])).astype(np.uint32)
             for k, (row, i, g, a) in enumerate(zip(noise, *(x.astype(int) for x in (insult, group, always))))]
    model = toxicity.FactorizationMachine.fit(labels, terms)
    alone, both, name, worst = (model.score(np.array(t, np.uint32)) for t in ([0, 50], [0, 1, 50], [1, 50], [3, 50]))
    assert both > toxicity.THRESHOLD and worst > toxicity.THRESHOLD
    assert alone < 0.3 and name < 0.3


def test_empty_tables(spark):
    empty = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (repeats.without_repeats(empty), simhash.near_duplicate_groups(empty), quality.quality_verdicts(empty),
                   licenses.license_labels(empty), language_model.text_log_probabilities(empty, empty),
                   bpe.encode_documents(empty, path),
                   decontaminate.contained_items(empty, spark.createDataFrame([], "item_id long, text string")),
                   toxicity.without_toxic(empty, spark.createDataFrame([], "doc_id long, toxic int"))):
        assert result.count() == 0
