"""Allows or blocks web addresses by the longest rule that fits.

A rule names a host, which stands for its subdomains too, and how the path begins.  Rules are
kept in a trie over host labels, last label first, and then path segments, so that judging an
address costs as much as it is long, however many rules there are.  The trie goes to every
task; longer rule lists than one trie may hold are applied part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import checkpointed, read_table

RULES_PER_TRIE = 1 << 20


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

#: Fields in order of precedence: of two rules that fit, the one with the greater values wins.
FOUND = "struct<labels:int,path_chars:int,blocks:boolean,rule:string>"


class Node:
    """Rules that share their host labels and whole path segments so far."""

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.beginnings: dict[str, dict] = {}  # how the next path segment begins -> the rule


class RuleTrie:
    def __init__(self, rules: list[Rule]) -> None:
        self.root = Node()
        for rule in rules:
            labels = rule.host.split(".")[::-1] if rule.host else []
            *whole, beginning = rule.path.split("/")
            node = self.root
            for label in labels:
                node = node.labels.setdefault(label, Node())
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            found = {"labels": len(labels), "path_chars": len(rule.path), "blocks": rule.verdict == "block",
                     "rule": rule.host + rule.path}
            if found["blocks"] or beginning not in node.beginnings:
                node.beginnings[beginning] = found

    def longest(self, host: str, path: str) -> dict | None:
        """The fitting rule with most host labels, then the longest path; a block wins a tie."""
        node, segments, best = self.root, path.split("/"), None
        for label in [None, *reversed(host.split("."))]:
            node = node if label is None else node.labels.get(label)
            if node is None:
                break
            best = self._longest_path(node, segments) or best
        return best

    @staticmethod
    def _longest_path(node: Node, segments: list[str]) -> dict | None:
        best = None
        for segment in segments:
            fitting = [b for b in node.beginnings if segment.startswith(b)]
            if fitting:
                best = node.beginnings[max(fitting, key=len)]
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def judged_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url_col: str = "url") -> DataFrame:
    """`pages` with the host, path, rule and verdict of each address.

    The host is what stands between the first :// and the next /, ? or #, with A-Z
    lower-cased; the path follows, up to ? or #.  Both are empty for null addresses and those
    without ://.  Addresses that no rule fits have a null rule and the `default` verdict.
    Repeated rows each keep a row; columns named like the new ones are replaced.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    found = pages.select(
        *(c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "_best")),
        F.translate(F.regexp_extract(url, parts, 1), upper, lower).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"), F.lit(None).cast(FOUND).alias("_best"))

    def judge(trie) -> F.Column:
        @F.arrow_udf(FOUND)
        def longest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            kind = pa.struct([("labels", pa.int32()), ("path_chars", pa.int32()), ("blocks", pa.bool_()),
                              ("rule", pa.string())])
            for hosts, paths in batches:
                yield pa.array(map(trie.value.longest, hosts.to_pylist(), paths.to_pylist()), kind)
        return longest("host", "path")

    for start in range(0, len(rules), RULES_PER_TRIE):
        if start:
            found = checkpointed(found)  # one trie at a time
        trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules[start:start + RULES_PER_TRIE]))
        found = found.withColumn("_best", F.greatest("_best", judge(trie)))
    verdict = F.when(F.col("_best.blocks"), "block").when(F.col("_best").isNotNull(), "allow").otherwise(default)
    return found.select(*(c for c in found.columns if c != "_best"), F.col("_best.rule").alias("rule"),
                        verdict.alias("verdict"))


def pages_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every stored page's address."""
    return judged_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), RULES).drop("url")
