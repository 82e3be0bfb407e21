"""Collocations against counting every phrase in plain Python; the texts are made up."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.llm.rows import corpus, documents
from wagerwatch.llm import collocations


def by_counting_all(rows, min_count, max_words, top, percent=100):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, max_words + 1)
                          for i in range(len(words) - k + 1))
    found = {p: n for p, n in counts.items() if n >= min_count and len(p) > 2}
    covered = {(p[0], *p[i:i + k]) for p, n in found.items() for k in range(2, len(p) - 1)
               for i in range(1, len(p) - k + 1) if 100 * n >= percent * counts[(p[0], *p[i:i + k])]}
    rated = collections.defaultdict(list)
    for p, a in found.items():
        if p not in covered:
            n, cuts = totals[p[0]], [(counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rated[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r, n))
    return [(lang, rank, phrase.decode(), -a, l, r, n, -score) for lang, rows in rated.items()
            for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:top], 1)]


def texts():
    rng = random.Random(5)
    words = ["The", "cat", "sat", "on", "Ünder", "über", "x" * 40, "a-b", "\x1c", "日本"]
    made = [(rng.choice(["en", "de", None]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", "\r\n  "])
                     for _ in range(rng.randint(0, 60))) + rng.choice(["", " on the cat sat on the mat"]))
            for _ in range(150)]
    return [*made, ("en", None), (None, ""), ("fr", "la la la la la la. la la"), ("en", "the cat " * 3000), made[0], made[0]]


@pytest.mark.parametrize("block, top, min_count, percent", [(1 << 24, 2000, 4, 100), (500, 20, 7, 100), (2000, 50, 4, 60)])
def test_phrases_of_made_up_texts(spark, monkeypatch, block, top, min_count, percent):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    rows = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in texts()],
                                 "lang string, text string, n int, words string")
    found = collocations.collocations(rows, min_count, top=top, covered_percent=percent).collect()
    assert sorted(map(tuple, found)) == sorted(by_counting_all(texts(), min_count, 5, top, percent))


def test_phrases_of_odd_documents(spark):
    found = collocations.collocations(documents(spark), 3).collect()
    assert sorted(map(tuple, found)) == sorted(by_counting_all([(r[2], r[1]) for r in corpus()], 3, 5, 2000))
    assert collocations.collocations(documents(spark, [])).count() == 0


def test_counts_of_a_block_travel_small():
    rng = np.random.default_rng(1)  # made up: ids and counts like those of a block's pairs
    size = 1000
    columns = np.stack([np.sort(rng.integers(0, 1 << 17, size)), rng.integers(0, 1 << 17, size),
                        np.cumsum(rng.integers(1, 200, size)), rng.geometric(0.8, size)])
    data = collocations.compressed(columns)
    assert (collocations.decompressed(data, 4, size) == columns).all()
    assert len(data) < 9 * size


def test_occurrences_of_a_block_are_stored_small():
    rng = np.random.default_rng(2)  # made up: few frequent words, many rare ones, as in texts
    for size in (0, 1, 100_003):
        items, adjacent = np.minimum(rng.zipf(1.3, size), 1 << 17), rng.random(size) < 0.9
        data = collocations.packed(items, adjacent)
        found = collocations.unpacked(data, size)
        assert (found[0] == items).all() and (found[1] == adjacent).all()
    assert len(data) < 2 * size


def test_frequent_items_are_not_gathered_into_one_row(spark):
    found = spark.createDataFrame([(3, 0), (5, 0)], "place long, id long")
    relation = spark.createDataFrame([(0, 0, [], b"")], from_arrow_schema(collocations.RELATION))
    plan = collocations.semi_joined(relation, found, 2, grow=True)._jdf.queryExecution().toString()
    assert "collect_list" not in plan


def test_frequent_phrases_are_not_repeated_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(collocations, "TEXT_BYTES_A_BUCKET", 20000)
    counting, rows = collocations.frequent_groups, []

    def counted(groups, min_count):
        found = counting(groups, min_count)
        rows.append((groups.count(), found.count()))
        return found

    monkeypatch.setattr(collocations, "frequent_groups", counted)
    rng = random.Random(7)  # made up: any two of twenty words stand together somewhere, most in many blocks
    made = [("en", " ".join(f"w{rng.randrange(20)}" for _ in range(300))) for _ in range(80)]
    found = collocations.collocations(spark.createDataFrame(made, "lang string, text string"), 5).collect()
    assert sorted(map(tuple, found)) == sorted(by_counting_all(made, 5, 5, 2000))
    assert len(rows) == 4 and all(answers <= asked for asked, answers in rows)
