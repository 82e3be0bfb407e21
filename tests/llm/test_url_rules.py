"""URL verdicts against trying every rule in turn; the addresses and rules are made up."""

import itertools
import random

import pytest

from wagerwatch.llm import url_rules
from wagerwatch.llm.url_rules import RULES, Rule, judged_urls

SCHEMA = "page_id long, url string, host string, rule int"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    cut = rest.find("/")
    host, path = (rest, "") if cut < 0 else (rest[:cut], rest[cut:])
    return "".join(c.lower() if c.isascii() else c for c in host), path


def by_trying_all(url, rules):
    host, path = parts(url)
    fitting = [r for r in rules if path.startswith(r.path) and (not r.host or f".{host}".endswith(f".{r.host}"))]
    best = max(fitting, default=None, key=lambda r: (r.host.count(".") + bool(r.host), len(r.path), r.verdict == "block"))
    return (host, path, best and best.host + best.path, best.verdict if best else "allow")


def urls():
    rng = random.Random(0)
    hosts = ["org", "example.org", "a.Example.ORG", "anexample.org", "b.com", "", "x..org", "org.", "É.org", "u@h.com:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/19/x", "//en/1", "/fr/ü", "/de/" + "long/" * 5000]
    ends = ["", "?a=/de/", "#/es/://b", "?x#y"]
    made = ["".join(p) for p in itertools.product(["http://", "X://"], hosts, paths, ends)]
    return [*made, None, "", "no scheme/org/", "://", "a\nb://org/\n", *rng.choices(made, k=20)]


@pytest.mark.parametrize("per_trie", [1 << 20, 2])
def test_longest_rule_wins(spark, monkeypatch, per_trie):
    monkeypatch.setattr(url_rules, "RULES_PER_TRIE", per_trie)
    more = [Rule("block", "", "/en"), Rule("allow", "com", ""), Rule("allow", "a.example.org", "/e"),
            Rule("block", "a.example.org", "/e"), Rule("allow", "example.org", "/en/19/")]
    for rules in (RULES, RULES + more, []):
        rows = [(i, url, "clash", 1) for i, url in enumerate(urls())]
        found = judged_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()
        assert {r["page_id"]: tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in found} == {
            i: by_trying_all(url, rules) for i, url, *_ in rows}
        assert len(found) == len(rows)
    assert judged_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
