"""License texts inside documents, found by voting on diagonals.

All rolling word k-grams of a document are hashed and joined to the positions of the same
k-grams in license templates.  A match at document word d and template word t votes for the
diagonal d - t.  Votes on one diagonal that follow each other make a run; runs on neighbouring
diagonals, which insertions and deletions cause, merge into one span.  A span counts when
it holds enough of its template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerwatch.llm.common import read_table, same_row, text_rows

K = 3
#: Diagonals this far apart may belong to one span: words inserted or left out in a row.
MAX_SHIFT = 8
#: Share of a template's k-grams that a span must hold.
MIN_SHARE = 0.6

#: Short phrases that name a license; they count wherever all their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Longer license statements, found also when some words differ.
TEMPLATES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is "
    "distributed on an as is basis without warranties or conditions of any kind": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def with_grams(df: DataFrame, place: str) -> DataFrame:
    """A row for every rolling k-gram of the array `words`: its position and its hash `h`."""
    size = F.greatest(F.size("words"), F.lit(1))
    rolling = F.arrays_zip(*(F.slice("words", i + 1, size).alias(f"w{i}") for i in range(K)))
    rest = [c for c in df.columns if c != "words"]
    return (df.select(*rest, F.posexplode(rolling).alias(place, "gram")).where(f"gram.w{K - 1} is not null")
            .select(*rest, place, F.xxhash64(*(f"gram.w{i}" for i in range(K))).alias("h")))


def template_table(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """(template, label, is_phrase, words, n_grams); the templates are arguments, so few."""
    rows = [(i, label, exact, text.split()) for i, (text, label, exact) in enumerate(
        [(t, n, True) for t, n in phrases.items()] + [(t, n, False) for t, n in templates.items()])]
    if any(len(r[3]) < K for r in rows):
        raise ValueError(f"a template needs {K} words or more")
    return spark.createDataFrame(rows, "template int, label string, is_phrase boolean, words array<string>")


def license_spans(rows: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(doc_id, version, label, is_phrase, first_word, share) of every license statement in `rows`.

    `rows` has doc_id, version and a word array.  share is the part of the template's k-grams
    that the span holds, 1 for phrases.
    """
    table = template_table(rows.sparkSession, phrases, templates)
    known = F.broadcast(with_grams(table.withColumn("n_grams", F.size("words") - (K - 1)), "t"))
    votes = with_grams(rows.select("doc_id", "version", "words"), "d").join(known, "h")
    votes = votes.withColumn("diagonal", F.col("d") - F.col("t"))
    one = ["doc_id", "version", "template", "label", "is_phrase", "n_grams"]
    diagonals = votes.groupBy(*one, "diagonal").agg(F.collect_set("t").alias("held"))
    exact = (diagonals.where(F.col("is_phrase") & (F.size("held") == F.col("n_grams")))
             .select("doc_id", "version", "label", "is_phrase", F.col("diagonal").alias("first_word"),
                     F.lit(1.0).alias("share")))
    # A diagonal further than MAX_SHIFT from the one before it starts a new span.
    order = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT).cast("int"), F.lit(1))
    near = (diagonals.where(~F.col("is_phrase")).withColumn("new", new)
            .withColumn("span", F.sum("new").over(order))
            .groupBy(*one, "span").agg(F.min(F.col("diagonal") + F.array_min("held")).alias("first_word"),
                                       F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("n"))
            .withColumn("share", F.col("n") / F.col("n_grams")).where(F.col("share") >= MIN_SHARE)
            .select("doc_id", "version", "label", "is_phrase", "first_word", "share"))
    return exact.unionByName(near)


def license_labels(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: its word count, phrase places, labels and a score.

    n_base, first_word, last_word and base_labels tell of the exact phrases; labels adds those
    of the longer templates; score is the largest share of a template found (0: none).  Null
    texts count as empty; null ids are allowed and repeated rows each keep a row; an empty
    table gives an empty result; further columns are ignored.
    """
    rows = text_rows(documents, id_col, text_col).select("doc_id", "version", words_of(F.col("text")).alias("words"))
    spans = license_spans(rows, phrases, templates)
    base = F.when(F.col("is_phrase"), F.col("first_word"))
    found = spans.distinct().groupBy("doc_id", "version").agg(
        F.count(base).alias("n_base"), F.min(base).cast("bigint").alias("first_word"),
        F.max(base).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    counted = rows.select("doc_id", "version", F.size("words").cast("bigint").alias("n_words"))
    return (counted.join(found, same_row(counted, found), "left")
            .select(counted["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word",
                    "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def documents_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every stored document."""
    return license_labels(read_table(spark, tables_dir, "documents"))
