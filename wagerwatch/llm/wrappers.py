"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over a host's page structure: tags, text
slots, optional groups and repeated groups.  A page starts as its own wrapper, with runs of
equal blocks folded into repeated groups.  Aligning two wrappers keeps what they share and
turns what only one has into an optional group.  Every task merges the pages it reads, then
the tasks' wrappers of a host are merged, so a host's size does not matter.

The slots of the wrapper that lie in the host's article, and not in a menu, advert or the like
inside it, are the ones whose text is extracted.  A page with none of them has another layout:
either its article lies in an element named for the sidebar beside it, or the slot that usually
holds most text counts, and what stands in the same element.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwatch.llm.common import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")

#: Elements inside a line of text: they neither end a block nor say where a text belongs.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that often stay unclosed, or hold no text: a text's place doesn't depend on them.
LOOSE = INLINE | frozenset("p li dt dd tr td th tbody thead tfoot option br hr img input meta link source col area "
                           "base embed param track html".split())
#: Elements and words of class, id or role names that mark text outside the article.
OUTSIDE = frozenset("head nav footer aside form menu dialog".split())
OUTSIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                          "comments consent cookie cookies disqus footer login masthead menu nav navbar navigation "
                          "newsletter notice popup promo promotion related search share sharing sidebar signup social "
                          "sponsor sponsored subscribe toolbar widget".split())
#: Those of the words that also name layouts, in elements around the article ("has-sidebar").
LAYOUT_WORDS = frozenset("banner menu nav navbar search sidebar toolbar widget".split())
ARTICLE, ARTICLE_WORDS = ("article", "main"), frozenset("article main".split())
LONGEST_BLOCK = 40
TEXT = "#"


def parts(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """(tag or TEXT, text, enclosing elements) in page order; an element is its name and name words."""
    stack: list[str] = []
    place, start = (), 0
    for found in TOKEN.finditer(page):
        if found.start() > start:
            yield TEXT, page[start:found.start()], place
        start = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if name not in LOOSE:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].split(".", 1)[0] == name:
                        del stack[i:]
                        place = tuple(stack)
                        break
            yield "/" + name, "", place
            continue
        rest = found["rest"]
        words = sorted({w for n in NAMED.findall(rest) for w in NAME_WORD.findall(n.lower())}) if "=" in rest else []
        tag = ".".join([name, *words])
        if name not in LOOSE and not rest.endswith("/"):
            stack.append(tag)
            place = tuple(stack)
        yield tag, "", place
    if start < len(page):
        yield TEXT, page[start:], place


def outside(element: str, in_article: bool) -> bool:
    name, *words = element.split(".")
    return name in OUTSIDE or (name == "header" and not in_article) or (
        name not in ("body", *ARTICLE) and not OUTSIDE_WORDS.isdisjoint(words))


def fold(items: list) -> tuple:
    """Items with runs of equal neighbouring blocks turned into repeated groups ("+", block)."""
    out: list = []
    for item in items:
        out.append(item)
        changed = True
        while changed:
            changed = False
            for size in range(1, min(LONGEST_BLOCK, len(out) - 1) + 1):
                block = out[-size:]
                if size > 1 and out[-size - 1] == ("+", tuple(block)):
                    del out[-size:]
                elif size > 1 and len(out) >= 2 * size and out[-size - 1] == block[-1] and \
                        out[-2 * size:-size] == block and block[0][0] not in "/#":
                    out[-2 * size:] = [("+", tuple(block))]
                elif size == 1 and out[-2] == item and isinstance(item, tuple):
                    del out[-1:]
                else:
                    continue
                changed = True
                break
            item = out[-1]
    return tuple(out)


def repeated(wrapper: tuple) -> set[tuple]:
    """Blocks that a wrapper knows as repeated, also inside its groups."""
    groups = [item for item in wrapper if isinstance(item, tuple)]
    return {block for kind, block in groups if kind == "+"}.union(*(repeated(block) for _, block in groups))


def regroup(wrapper: tuple, blocks: list[tuple]) -> tuple:
    """`wrapper` with single occurrences of the blocks written as repeated groups."""
    out = [(i[0], regroup(i[1], blocks)) if isinstance(i, tuple) and i[0] == "?" else i for i in wrapper]
    for block in blocks:
        size, i = len(block), 0
        while i + size <= len(out):
            if tuple(out[i:i + size]) == block:
                out[i:i + size] = [("+", block)]
            i += 1
    return tuple(out)


def align(a: tuple, b: tuple) -> tuple:
    """The wrapper of all pages that either wrapper fits."""
    if a == b:
        return a
    blocks = sorted(repeated(a) | repeated(b), key=len)
    a, b = regroup(a, blocks), regroup(b, blocks)
    # An optional group and its plain content are the same block once optional.
    plain = {i[1] for w in (a, b) for i in w if isinstance(i, tuple) and i[0] == "?"}
    for block in sorted(plain, key=len, reverse=True):
        a, b = (_optional(w, block) for w in (a, b))
    out: list = []

    def add(items: tuple) -> None:
        loose = []
        for item in [*items, None]:
            if item is None or (isinstance(item, tuple) and item[0] == "?"):
                if loose and ("?", tuple(loose)) not in out[-2:]:
                    out.append(("?", tuple(loose)))
                loose = []
                if item and item not in out[-2:]:
                    out.append(item)
            else:
                loose.append(item)

    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += a[i:j]
        else:
            add(a[i:j])
            add(b[k:m])
    return tuple(out)


def _optional(wrapper: tuple, block: tuple) -> tuple:
    out, size, i = list(wrapper), len(block), 0
    while i + size <= len(out):
        if tuple(out[i:i + size]) == block:
            out[i:i + size] = [("?", block)]
        i += 1
    return tuple(out)


def slots(wrapper: tuple) -> Iterator[tuple[str, ...]]:
    """Enclosing elements of every text slot."""
    for item in wrapper:
        if isinstance(item, tuple):
            yield from slots(item[1])
        elif item.startswith(TEXT):
            yield tuple(item[1:].split(" ")) if len(item) > 1 else ()


def is_article(element: str) -> bool:
    name, *words = element.split(".")
    return name in ARTICLE or not ARTICLE_WORDS.isdisjoint(words)


def article_root(place: tuple[str, ...]) -> int:
    """Number of elements down to the article, 0 outside of one."""
    return next((i + 1 for i, element in enumerate(place) if is_article(element)), 0)


def clean(place: tuple[str, ...], root: int = 0) -> bool:
    return not any(outside(e, 0 < root <= i) for i, e in enumerate(place))


def framed(place: tuple[str, ...]) -> bool:
    """Whether a text stands in an article, be the elements around it named for the sidebar or menu beside it."""
    root = max((i for i, element in enumerate(place) if is_article(element)), default=None)
    if root is None:
        return False
    around = (".".join([name, *(w for w in words if w not in LAYOUT_WORDS)])
              for name, *words in (element.split(".") for element in place[:root]))
    return not any(outside(e, True) for e in (*around, *place[root:]))


def article_slots(wrapper: tuple) -> list[str]:
    """The slots inside an article element."""
    places = dict.fromkeys(slots(wrapper))
    return [" ".join(p) for p in places if article_root(p) and clean(p, article_root(p))]


def usual_sizes(wrapper: tuple, sizes: dict[str, int], pages: dict[str, int]) -> dict[str, float]:
    """Mean text length of the slots outside articles that several pages share."""
    found = {" ".join(p) for p in slots(wrapper) if clean(p)}
    return {slot: sizes[slot] / pages[slot] for slot in found if pages.get(slot, 0) > 1}


def main_slots(own: dict[str, int], article: frozenset[str], usual: dict[str, float]) -> set[str]:
    """The slots to read on a page, given the text length of each of its own."""
    found = own.keys() & article
    if found:
        return found
    places = {slot: tuple(slot.split()) for slot in own}
    rest = {slot: place for slot, place in places.items() if clean(place)}
    inside = {slot for slot, place in places.items() if framed(place)}
    if sum(own[slot] for slot in inside) > sum(own[slot] for slot in rest):
        return inside
    if not rest:
        return set()
    top = rest[max(rest, key=lambda slot: usual.get(slot, own[slot]))]
    return {slot for slot, place in rest.items() if place[:len(top)] == top}


def page_wrapper(page: str) -> tuple[tuple, Counter]:
    """A page as a wrapper, and the amount of text in each of its slots."""
    items, sizes = [], Counter()
    for tag, text, place in parts(page):
        if tag != TEXT:
            if tag.split(".", 1)[0].lstrip("/") not in INLINE:
                items.append(tag)
        elif not text.isspace():
            slot = " ".join(place)
            sizes[slot] += len(text)
            if not items or items[-1] != TEXT + slot:
                items.append(TEXT + slot)
    return fold(items), sizes


def extract(page: str, article: frozenset[str], usual: dict[str, float]) -> str:
    """Text of the page's main slots: references decoded, white space as single spaces."""
    found = [(tag, text, " ".join(place) if tag == TEXT else "") for tag, text, place in parts(page)]
    own: Counter = Counter()
    for tag, text, slot in found:
        if tag == TEXT and not text.isspace():
            own[slot] += len(text)
    wanted = main_slots(own, article, usual)
    out: list[str] = []
    for tag, text, slot in found:
        if tag == TEXT:
            if slot in wanted:
                out.append(html.unescape(text))
        elif tag.split(".", 1)[0].lstrip("/") not in INLINE:
            out.append(" ")
    return " ".join("".join(out).split())


def _tuples(value):
    return tuple(_tuples(v) for v in value) if isinstance(value, list) else value


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text), one row per page; text is empty if all of it is menus, adverts and the like.

    Null html counts as empty, and pages without a url share a wrapper.  Null and repeated ids
    keep a row each; an empty table gives an empty result; further columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def merged(found: Iterator[tuple[str, tuple, dict, dict]]) -> dict[str, tuple[tuple, Counter, Counter]]:
        wrappers: dict[str, tuple] = {}
        seen: set[tuple] = set()
        sizes: dict[str, tuple[Counter, Counter]] = {}
        for name, wrapper, *counts in found:
            for total, more in zip(sizes.setdefault(name, (Counter(), Counter())), counts):
                total.update(more)
            if (name, wrapper) not in seen:
                seen.add((name, wrapper))
                wrappers[name] = align(wrappers[name], wrapper) if name in wrappers else wrapper
        return {name: (wrapper, *sizes[name]) for name, wrapper in wrappers.items()}

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[tuple[str, tuple, dict, dict]]:
            for batch in batches:
                for name, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    wrapper, sizes = page_wrapper(page)
                    yield name, wrapper, sizes, dict.fromkeys(sizes, 1)
        found = merged(pages())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())],
            ["host", "wrapper"])

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        name = key[0].as_py()
        loaded = (json.loads(w) for w in table["wrapper"].to_pylist())
        (wrapper, *sizes), = merged((name, _tuples(w), *s) for w, *s in loaded).values()
        return pa.table({"host": [name], "slots": [json.dumps([article_slots(wrapper), usual_sizes(wrapper, *sizes)])]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(256)
        def loaded(slots: str) -> tuple[frozenset[str], dict[str, float]]:
            article, usual = json.loads(slots)
            return frozenset(article), usual

        for batch in batches:
            texts = [extract(page, *loaded(slots)) for page, slots in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    wrappers = (rows.select("host", "html").mapInArrow(infer, "host string, wrapper string").groupBy("host")
                .applyInArrow(choose, "host string, slots string"))
    kind = dict(rows.dtypes)["page_id"]
    return (rows.join(wrappers, "host", "left").select("page_id", "url", "html", "slots")
            .mapInArrow(read, f"page_id {kind}, url string, text string"))


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
