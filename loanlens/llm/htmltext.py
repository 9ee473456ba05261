"""Main text of web pages by wrapper induction.

The pages of a host share a template. Their element trees are aligned by simple
tree matching and merged. Each text is then counted at its place in the merged
tree: one that a fair share of the different pages have there belongs to the
template, the others are content. Menus, adverts, comment sections and the
like, known by tag, role, class or id, are no main text either.
"""

from __future__ import annotations

import html
import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Set
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlens.llm.common import read_table, stored

#: Pages with different main texts that must have a text at the same place for it to count as template, and the
#: share of all such pages of the host.
CONSTANT_PAGES = 5
CONSTANT_SHARE = 0.25
PARTS = 32
#: Elements below this level count to the place of the one around them.
DEEPEST_PLACE = 100
#: Rows kept at least of the table that aligns two rows of siblings; others are worked out again when needed.
KEPT_ROWS = 200
#: Stands for the page itself among its texts.
PAGE = 0

BLOCK_TAGS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot"
    " thead tr ul".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup.
RAW_TAGS = set("iframe noembed noframes script style textarea title xmp".split())
#: Never main text.
SKIPPED_TAGS = RAW_TAGS | set(
    "aside audio button canvas datalist dialog footer head map menu nav noscript object search select svg template video".split()
)
SKIPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that mark menus, notices, adverts, comments and other surroundings of an article. Like
#: forms, elements so marked are still main text if they hold most of what the page has of its own.
MARKED_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices"
    " notification popup promo promotion recommended related replies reply respond share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, marks of what readers write below an article, which may be longer than it.
REPLY_WORDS = set("comment comments disqus replies reply respond".split())
ARTICLE_TAGS = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Tags that end an open element of the same kind.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Place:
    """A row of sibling elements of one kind in a page's tree, or in the merged tree of a host."""

    __slots__ = ("label", "children", "number")

    def __init__(self, label: str) -> None:
        self.label = label
        self.children: list[Place] = []
        self.number = -1  # in the merged tree, from the root down

    def child(self, label: str) -> Place:
        if not self.children or self.children[-1].label != label:
            self.children.append(Place(label))
        return self.children[-1]

    def dump(self) -> list:
        return [self.label, [c.dump() for c in self.children]]

    @classmethod
    def load(cls, parts: list) -> Place:
        place = cls(parts[0])
        place.children = [cls.load(c) for c in parts[1]]
        return place

    def numbered(self) -> Place:
        rest, number = [self], 0
        while rest:
            place = rest.pop()
            place.number, number = number, number + 1
            rest += place.children
        return self


class Element:
    """An open or closed element of a page."""

    __slots__ = ("place", "parent", "skipped", "article", "marks")

    def __init__(self, place: Place, parent: Element | None = None, skipped: bool = False, marked: bool = False, article: bool = False) -> None:
        self.place, self.parent = place, parent
        self.marks: tuple[Element, ...] = parent.marks if parent else ()  # marked elements around the text
        if marked and len(self.marks) < DEEPEST_PLACE:
            self.marks += (self,)
        self.skipped = skipped or parent is not None and parent.skipped
        self.article: Element | None = parent and parent.article or (self if article else None)  # the outermost one around the text


def _label(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """An element's kind, whether its text is skipped, and whether it is marked as surroundings."""
    found = {a.lower(): html.unescape(x or y or z) for a, x, y, z in _ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
    names = f"{found.get('id', '')} {found.get('class', '')}"
    words = {w.lower() for w in _WORD.findall(names)} if names != " " else set()
    role = found.get("role", "").lower()
    skipped = tag in SKIPPED_TAGS or tag == "header" and not in_article or role in SKIPPED_ROLES or "hidden" in found
    # The header of an article has its headline.
    marks = words & MARKED_WORDS - ({"header"} if in_article else set())
    marked = tag == "form" or role == "form" or bool(marks) and tag not in ("html", "body")
    return " ".join([tag, *sorted(words)]), skipped, marked


def parse(page: str) -> tuple[Place, list[tuple[Element, str]], list[Element]]:
    """The tree of places of a page, its text blocks in page order with their elements, and its outermost articles."""
    root = Place("")
    stack: list[tuple[str, Element]] = [("", Element(root))]
    blocks: list[tuple[Element, str]] = []
    articles: list[Element] = []
    text: list[str] = []

    def end_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append((stack[-1][1], block))

    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        text.append(page[at : found.start() if found else size])
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        tag = name.lower()
        if closing:
            if any(open_tag == tag for open_tag, _ in reversed(stack)):
                end_block()
                while stack.pop()[0] != tag:
                    pass
            continue
        label, skipped, marked = _label(tag, attributes, stack[-1][1].article is not None)
        if tag in RAW_TAGS:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag in ("br", "td", "th"):
            text.append(" ")
        if tag not in BLOCK_TAGS and not ((skipped or marked) and tag not in VOID_TAGS):
            continue
        end_block()
        if tag in VOID_TAGS:
            continue
        ended = ENDED_BY.get(tag, set()) | ({"p"} if tag in BLOCK_TAGS else set())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ended:
                del stack[depth:]
            elif stack[depth][0] not in ("p", "li", "dt", "dd", "tr"):
                break
        parent = stack[-1][1]
        place = parent.place.child(label) if len(stack) <= DEEPEST_PLACE else parent.place
        element = Element(place, parent, skipped, marked, tag in ARTICLE_TAGS and not skipped)
        stack.append((tag, element))
        if element.article is element and not element.skipped:
            articles.append(element)
    end_block()
    return root, blocks, articles


def matched(a: Place, b: Place) -> int:
    """Size of the largest common top-down, ordered match of two trees (simple tree matching)."""
    if a.label != b.label:
        return 0
    if not a.children or not b.children:
        return 1
    for best in _match(a.children, b.children, np.zeros(len(b.children) + 1, np.int64)):
        pass
    return 1 + int(best[-1])


def _shape(place: Place) -> tuple:
    return place.label, *map(_shape, place.children)


def _match(a: list[Place], b: list[Place], best: np.ndarray) -> Iterator[np.ndarray]:
    """For each of the siblings ``a``, the size of the best match up to it with every first part of ``b``.

    ``best`` has these sizes for the siblings before ``a``.
    """
    numbers: dict[tuple, int] = {}
    kinds = [numbers.setdefault(_shape(y), len(numbers)) for y in b]
    different = list(dict(zip(kinds, b, strict=True)).values())
    known: dict[tuple, np.ndarray] = {}
    for x in a:
        shape = _shape(x)
        if shape not in known:
            if len(known) >= KEPT_ROWS:
                known.clear()
            known[shape] = np.array([matched(x, y) for y in different], np.int64)[kinds]
        row = np.zeros_like(best)
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + known[shape]), out=row[1:])
        best = row
        yield best


def aligned(a: list[Place], b: list[Place]) -> list[tuple[Place | None, Place | None]]:
    """Siblings of two trees side by side; those without a partner stand alone."""
    if [x.label for x in a] == [y.label for y in b]:
        return list(zip(a, b, strict=True))
    if not a or not b:
        return [(x, None) for x in a] + [(None, y) for y in b]
    # The whole table of a long row would not fit in memory, so one row of each part is kept on the way down.
    size = max(KEPT_ROWS, math.isqrt(len(a)))
    above = [np.zeros(len(b) + 1, np.int64)]
    for start in range(0, len(a) - size, size):
        for best in _match(a[start : start + size], b, above[-1]):
            pass
        above.append(best)
    i, j, pairs = len(a), len(b), []
    while above:
        start = size * (len(above) - 1)
        first = above.pop()
        table = [first, *_match(a[start:i], b, first)]
        while i > start:
            best, before = table[i - start], table[i - start - 1]
            if j and a[i - 1].label == b[j - 1].label and best[j] == before[j - 1] + matched(a[i - 1], b[j - 1]):
                i, j = i - 1, j - 1
                pairs.append((a[i], b[j]))
            elif best[j] == before[j]:
                i -= 1
                pairs.append((a[i], None))
            else:
                j -= 1
                pairs.append((None, b[j]))
    return [*((None, y) for y in b[:j]), *pairs[::-1]]


def merge(a: Place, b: Place) -> None:
    """Take the places of ``b`` into the tree ``a``."""
    children = []
    for x, y in aligned(a.children, b.children):
        if x and y:
            merge(x, y)
        children.append(x or y)
    a.children = children


def _merged(rows: Iterator[tuple[str, Place]]) -> dict[str, Place]:
    trees: dict[str, Place] = {}
    for host, tree in rows:
        if host in trees:
            merge(trees[host], tree)
        else:
            trees[host] = tree
    return trees


def placed_texts(root: Place, blocks: list[tuple[Element, str]], tree: Place) -> list[int]:
    """A number for each block that stands for its text and its place in the numbered ``tree`` of the host.

    Elements of one kind below the same place of the tree count as one place,
    whatever stands between them.
    """
    numbers = {id(root): tree.number}
    level = [(root, tree)]
    while level:
        mine, shared = level.pop()
        pairs = [(x, y) for x, y in aligned(mine.children, shared.children) if x and y]
        numbers.update((id(x), y.number) for x, y in pairs)
        level += pairs
    found = []
    for element, block in blocks:
        above = numbers.get(id(element.parent.place), -1) if element.parent else -1
        number = xxhash.xxh3_64_intdigest(f"{element.place.label}\n{block}".encode("utf-8", "replace"), above + 1)
        found.append(number - (number >> 63 << 64))
    return found


def surroundings(texts: list[tuple[Element, str]], articles: list[Element]) -> set[Element]:
    """The marked elements that do not hold the main text, given the texts of a page and its outermost articles.

    An element holds it if it has over half of the text. That does not go for
    elements beside the only article of a page, nor for replies that follow
    other text than headings.
    """
    lone = sum(not a.marks for a in articles) == 1
    held: dict[Element, int] = {}
    found: set[Element] = set()
    before: set[tuple[Element, ...]] = set()  # marks around the texts so far
    for element, block in texts:
        for mark in element.marks:
            if mark not in held:
                replies = not REPLY_WORDS.isdisjoint(mark.place.label.split())
                if lone and not mark.article or replies and any(mark.marks[: len(m)] == m for m in before):
                    found.add(mark)
            held[mark] = held.get(mark, 0) + len(block)
        if element.place.label.split(" ")[0] not in HEADINGS:
            before.add(element.marks)
    total = sum(len(block) for _, block in texts)
    return found | {mark for mark, size in held.items() if 2 * size <= total}


def main_text(page: str, tree: Place | None = None, constant: Set[int] = frozenset()) -> str:
    """The main text of a page: blocks that are neither template nor surroundings, one a line.

    ``constant`` has the ``placed_texts`` of the host's template. If an article
    holds over half of the other text, only text within articles counts.
    """
    root, blocks, articles = parse(page)
    texts = placed_texts(root, blocks, tree) if tree and constant else [PAGE] * len(blocks)
    main = [(element, block, text) for (element, block), text in zip(blocks, texts, strict=True) if not element.skipped]
    main = [x for x in main if x[2] not in constant]
    around = surroundings([x[:2] for x in main], articles)
    main = [x for x in main if around.isdisjoint(x[0].marks)]
    held = Counter()
    for element, block, _ in main:
        held[element.article] += len(block)
    if any(article and 2 * size > held.total() for article, size in held.items()):
        main = [x for x in main if x[0].article]
    return "\n".join(block for _, block, _ in main)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def host_trees(pages: DataFrame) -> DataFrame:
    """``(host, tree)`` merged from all ``pages(host, html)``.

    Each task merges the pages it reads; equal results are counted rather than
    sent again, and the rest is merged in parts and then by host.
    """

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(_merged((h.as_py(), parse(p.as_py() or "")[0]) for h, p in zip(batch.column(0), batch.column(1), strict=True)))

    def from_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Place] = {}
        for batch in batches:
            for host, tree in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if trees and host not in trees:  # sorted by host
                    yield rows(trees)
                    trees = {}
                place = Place.load(json.loads(tree))
                trees = _merged(iter([*trees.items(), (host, place)]))
        if trees:
            yield rows(trees)

    def rows(trees: dict[str, Place]) -> pa.RecordBatch:
        texts = [json.dumps(t.dump(), separators=(",", ":")) for t in trees.values()]
        return pa.RecordBatch.from_arrays([pa.array(trees, pa.string()), pa.array(texts, pa.string())], names=["host", "tree"])

    schema = "host string, tree string"
    found = pages.select("host", "html").mapInArrow(from_pages, schema)
    parts = found.repartition("host", F.pmod(F.xxhash64("tree"), F.lit(PARTS))).sortWithinPartitions("host")
    found = parts.mapInArrow(from_trees, schema)
    return found.repartition("host").sortWithinPartitions("host").mapInArrow(from_trees, schema)


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)`` of ``pages(host, html)``: the merged tree and the texts that belong to the template, as JSON.

    Pages with the same main text count as one, whatever surrounds it.
    """
    trees = stored(host_trees(pages), "page-trees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Place] = {}
        for batch in batches:
            contents, found = [], []
            for page, tree in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                root, blocks, articles = parse(page.as_py() or "")
                blocks = [x for x in blocks if not x[0].skipped]
                around = surroundings(blocks, articles)
                main = "\n".join(block for element, block in blocks if around.isdisjoint(element.marks))
                contents.append(xxhash.xxh3_128_digest(main.encode("utf-8", "replace")))
                found.append(list(dict.fromkeys([PAGE, *placed_texts(root, blocks, _known(known, tree, lambda t: Place.load(t).numbered()))])))
            columns = [batch.column(0), pa.array(contents, pa.binary()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "content", "texts"])

    schema = "host string, content binary, texts array<bigint>"
    texts = pages.join(trees, "host").select("host", "html", "tree").mapInArrow(run, schema)
    texts = texts.groupBy("host", "content").agg(F.min("texts").alias("texts"))
    counts = texts.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= CONSTANT_PAGES), "page-text-counts")
    totals = counts.where(F.col("text") == PAGE).select("host", F.col("n").alias("pages"))
    constant = counts.where(F.col("text") != PAGE).join(totals, "host").where(F.col("n") >= CONSTANT_SHARE * F.col("pages"))
    constant = constant.groupBy("host").agg(F.to_json(F.array_sort(F.collect_list("text"))).alias("texts"))
    template = F.concat(F.lit("["), "tree", F.lit(","), F.coalesce("texts", F.lit("[]")), F.lit("]"))
    return trees.join(constant, "host", "left").select("host", template.alias("template"))


def _known(known: dict, key: str, load: Callable) -> Any:
    """``key`` as JSON, loaded once for many rows."""
    if key not in known:
        if len(known) >= 1000:
            known.clear()
        known[key] = load(json.loads(key))
    return known[key]


def extract_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages(url, html, ...)`` with the main text as ``text``, never null.

    Null pages have an empty text; pages without a usable URL share one
    template. Repeated rows return each time but count as one page for the
    template; an empty table stays empty. Pages may nest elements to any depth.
    A caller's column ``text`` is replaced.
    """
    pages = pages.drop("text")
    hosted = pages.select(host_of(F.col("url")).alias("host"), "html")
    templates = stored(host_templates(hosted), "page-templates").withColumnsRenamed({"host": "__host", "template": "__template"})
    names = pages.columns
    at = names.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[Place, Set[int]]] = {}
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                tree, constant = _known(known, template.as_py(), lambda t: (Place.load(t[0]).numbered(), frozenset(t[1])))
                texts.append(main_text(page.as_py() or "", tree, constant))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*names, "text"])

    joined = pages.join(templates, host_of(F.col("url")) == F.col("__host"), "left").select(*names, "__template")
    return joined.mapInArrow(run, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
