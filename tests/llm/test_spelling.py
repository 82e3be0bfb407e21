"""Spelling variants against comparing all words with each other; the words are made up."""

import collections
import random

import pytest

from tests.llm.rows import documents
from wagerwatch.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(occurrences, min_length=7, min_count=2):
    counts = {w: n for w, n in collections.Counter(occurrences).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))


def made_up_words():
    """Words of few letters with many neighbours, in counts that chain, tie and fall short."""
    rng = random.Random(3)
    found = []
    for _ in range(60):
        word = "".join(rng.choices("abéÿ", k=rng.randint(6, 11)))
        found += [word] * rng.choice([1, 2, 3, 30, 300])
        for _ in range(6):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bz", "é"]) + word[at + rng.randint(0, 1):]
            found += [word] * rng.choice([1, 2, 2, 20])
    chain = ["mississippi"] * 400 + ["missisippi"] * 40 + ["misisippi"] * 4
    return [*found, *chain, None, "", *["aaaaaaaaaa"] * 4, *["aaaaaaaaa"] * 40, *["x" * 50_000] * 2, *["x" * 49_999] * 20]


@pytest.mark.parametrize("cell, sample, leaf", [(1 << 15, 1 << 17, 48), (20, 1 << 17, 3), (40, 50, 5)])
def test_variants_of_made_up_words(spark, monkeypatch, cell, sample, leaf):
    for name, value in (("CELL_WORDS", cell), ("SAMPLE_WORDS", sample), ("LEAF_WORDS", leaf), ("PAIRS_AT_ONCE", 97)):
        monkeypatch.setattr(spelling, name, value)
    words = made_up_words()
    rows = spark.createDataFrame([(w, 1, "clash") for w in words], "word string, n int, form string")
    found = [tuple(r) for r in spelling.spelling_variants(rows).collect()]
    expected = sorted(by_comparing_all(words))
    assert sorted(found) == expected
    assert any(form != root for _, form, root, *_ in found if form)


def test_words_of_documents(spark):
    texts = ["Straße STRASSEN Übermut×xxxxxx, abcdefg-hijklmn 1234567 ĀBCDEFGH", None, "", "ABCDEFGHabcdefg"]
    found = spelling.document_words(documents(spark, [(1, t, *[None] * 5) for t in texts])).collect()
    assert sorted(r["word"] for r in found) == sorted(
        ["strassen", "Übermut×xxxxxx", "abcdefg", "hijklmn", "bcdefgh", "abcdefghabcdefg"])


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
