"""Small document tables for the operator tests; every text here is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, score string"


def corpus(seed=1):
    """Plain texts, copies, near copies, shared passages, and odd rows: nulls, empties, repeated rows."""
    rng = random.Random(seed)
    vocabulary = [rng.choice("abcdefgß") + str(i) for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts += [texts[0], texts[1] + " more", texts[2][:-3]]
    texts += [" ".join(rng.choices(vocabulary, k=30)) + " " + passage + " " + str(i) for i in range(8)]
    texts += ["x" * 900, "ab" * 300, "", " \n\t ", None, "one", "Ünder THE mit License. under the MIT license"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id here"), (3, texts[3]), (5, "other text, same id")]
    return [(i, t, "en" if (i or 0) % 2 else None, "s", len(t or ""), "clash", "clash") for i, t in rows]


def documents(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, SCHEMA)
