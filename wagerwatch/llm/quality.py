"""Quality rules whose limits adapt to each language and source.

Every document gets a few ratios.  Quantile sketches of the ratios are built per language and
source, in one pass, and merge into sketches per language and for the whole corpus.  A ratio
is out of line when it lies further from its group's middle half than `SPREAD` times that
half's width.  Only built-in Spark functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import checkpointed, read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Groups with fewer documents use the merged sketch of their language, then of all.
MIN_GROUP = 100
SPREAD = 3.0
#: ratio: (count, unit, least width of the middle half, whether low values are odd too).
#: The least width keeps groups without any spread from failing a document for one symbol.
RATIOS = {
    "word_length": ("word_chars", "n_words", 1.0, True),
    "symbols": ("n_symbols", "n_words", 0.03, False),
    "repeated_lines": ("n_dup_lines", "n_words", 0.01, False),
    "repeated_words": ("n_repeat_words", "n_words", 0.12, False),
}


def text_counts(text: Column) -> dict[str, Column]:
    """Word, symbol, line and repetition counts of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return {
        "words": F.array_remove(F.split(text, "[ \t-\r]+"), ""),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit("[ \t-\r]"))).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }


def with_repeated_words(df: DataFrame) -> DataFrame:
    """`df` with n_repeat_words in place of its word array `words`.

    It counts the words inside 3-word windows that occur twice or more.  Sorting a text's
    windows makes equal ones neighbours; each step is a column of its own, so that Spark
    computes it once.
    """
    size = F.size("words")
    windows = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(size, F.lit(1))).alias("b"),
                           F.slice("words", 3, F.greatest(size, F.lit(1))).alias("c"),
                           F.sequence(F.lit(0), size).alias("i"))
    neighbours = F.arrays_zip(F.col("windows").alias("p"), F.slice("windows", 2, F.size("windows")).alias("q"))
    equal = F.filter(neighbours, lambda x: (x["p"]["c"] == x["q"]["c"]) & (x["p"]["b"] == x["q"]["b"])
                     & (x["p"]["a"] == x["q"]["a"]))
    at = F.array_distinct(F.concat(F.col("equal.p.i"), F.col("equal.q.i")))
    covered = F.concat("at", F.transform("at", lambda i: i + 1), F.transform("at", lambda i: i + 2))
    return (df.withColumn("windows", F.sort_array(windows)).drop("words").withColumn("equal", equal).drop("windows")
            .withColumn("at", at).drop("equal")
            .withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("bigint")).drop("at"))


def quality_verdicts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its counts, base_failed, failed_rules and kept.

    base_failed marks texts under MIN_WORDS words or with over MAX_REPEATED_PERCENT percent
    of their words in repeated 3-word windows.  kept is false for those, and for texts with a
    ratio out of line with their language and source.  Thresholds are learnt from the
    documents that pass the base rules.  Null texts count as empty; a null language or source
    is a group of its own; rows with repeated ids are judged one by one; an empty table gives
    an empty result; other columns are ignored.
    """
    text = documents.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                            F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    counted = with_repeated_words(
        text.select("doc_id", "lang", "source",
                    *(c.alias(name) for name, c in text_counts(F.col("text")).items()))
        .withColumn("n_words", F.size("words").cast("bigint")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    counted = checkpointed(counted.withColumn("base_failed", failed))

    ratio = {name: F.try_divide(count, unit) for name, (count, unit, _, _) in RATIOS.items()}
    groups = (counted.where(~F.col("base_failed")).groupBy("lang", "source")
              .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(name) for name, r in ratio.items())))
    groups = checkpointed(groups)

    def merged(*by: str) -> DataFrame:
        level = "_".join(by) or "all"
        return groups.groupBy(*by).agg(F.sum("n").alias(f"n_{level}"), *(
            F.kll_merge_agg_double(name).alias(f"{name}_{level}") for name in RATIOS))

    limits = groups.join(merged("lang").withColumnRenamed("lang", "of_lang"),
                         F.col("lang").eqNullSafe(F.col("of_lang")))
    overall = merged().first()  # one sketch a ratio

    def limit(name: str) -> list[Column]:
        sketch = (F.when(F.col("n") >= MIN_GROUP, F.col(name))
                  .when(F.col("n_lang") >= MIN_GROUP, F.col(f"{name}_lang")).otherwise(F.lit(overall[f"{name}_all"])))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = SPREAD * F.greatest(high - low, F.lit(RATIOS[name][2]))
        return [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]

    limits = limits.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"),
                           *(c for name in RATIOS for c in limit(name)))
    judged = counted.join(limits, F.col("lang").eqNullSafe(F.col("for_lang"))
                          & F.col("source").eqNullSafe(F.col("for_source")), "left")
    broken = F.array_compact(F.array(*(
        F.when((ratio[name] > F.col(f"{name}_high"))
               | (F.lit(both) & (ratio[name] < F.col(f"{name}_low"))), F.lit(name))
        for name, (_, _, _, both) in RATIOS.items())))
    return (judged.withColumn("failed_rules", broken)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
