"""Main text of web pages through wrappers induced from pages of the same host.

A few pages of each host are aligned by simple tree matching.  The innermost container that holds all
varying text outside menus, headers, footers, forms and the like is the content slot.  Text that stays
the same on all of them, before the first or behind the last text that varies, belongs to the site's
template; between varying texts, as a common subheading, it is part of the article.  Every page of the
host is then read by its wrapper: the blocks of the slot without the template's at either end and
without such side parts.
"""

from __future__ import annotations

import itertools
import json
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.url_filter import host_and_path
from cabflow.session import fresh_path
from cabflow.sources.tables import read_table

SAMPLE_PAGES = 6  # pages aligned per host
MIN_CONSTANT_PAGES = 4  # fewer different pages don't show what is template
COPY_SHARE = 0.7  # two pages with so much of their words in common count as one
MAX_DEPTH = 100  # what is nested deeper hangs from the element at this depth, in page order
ENDS = 30  # differing children that are aligned from either end of an element

VOID = set("area base br col embed hr img input link meta source track wbr".split())
SIDE_TAGS = set("head title nav footer aside form script style noscript template button select textarea iframe svg object dialog menu".split())
CONTAINERS = set("html body main article section div td".split())
BLOCKS = CONTAINERS | set("address blockquote br caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr li ol p pre "
                          "summary table tbody tfoot th thead tr ul".split())
PARAGRAPH_ENDS = BLOCKS - {"br", "td"}  # elements that close an open paragraph
SIDE_WORDS = re.compile(r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
                        r"sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|comments?|disqus|replies|respond|share|social|related)($|[\s_-])", re.I)


@dataclass
class Node:
    """An element, or a piece of text (tag ``#text``)."""

    tag: str
    side: bool = False
    text: str = ""
    children: list[Node] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.open = [self.root]
        self.held = Counter()  # open elements by tag

    def add(self, node: Node) -> None:
        """Put a node into the open element; below the greatest depth, into the last one above it."""
        if len(self.open) > MAX_DEPTH:
            node.side = node.side or self.open[-1].side
        self.open[:MAX_DEPTH][-1].children.append(node)

    def handle_starttag(self, tag, attrs):
        if tag in PARAGRAPH_ENDS:
            self.close_to("p", CONTAINERS)
        if tag == "li":
            self.close_to("li", {"ul", "ol"})
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        inside = self.held["article"] + self.held["main"] > 0 if tag == "header" else True
        node = Node(tag, tag in SIDE_TAGS or not inside or tag not in ("html", "body", "article", "main") and bool(SIDE_WORDS.search(names)))
        self.add(node)
        if tag not in VOID:
            self.open.append(node)
            self.held[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.close_to(tag, set())

    def close_to(self, tag, walls):
        if not self.held[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.held.subtract(x.tag for x in self.open[i:])
                deep = any(x.tag in BLOCKS for x in self.open[max(i, MAX_DEPTH):])
                del self.open[i:]
                if deep:  # its text lies beside it, so the end of the block needs a mark
                    self.add(Node("br"))
                return
            if self.open[i].tag in walls:
                return

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.add(Node("#text", text=data))


def tree(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def clean(text: str) -> str:
    return " ".join(text.split())


def matched(a: Node, b: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: the most nodes that can be paired in order, level by level.

    Equal children are paired from both ends first; of those between, the outer ones are matched.
    With ``pairs`` the pairs of text nodes of that matching are collected.
    """
    if a.tag != b.tag:
        return 0
    if a.tag == "#text":
        if pairs is not None:
            pairs.append((a, b))
        return 2 if a.text == b.text else 1
    one, two, same = a.children, b.children, 0
    for step in (1, -1):
        equal = sum(1 for _ in itertools.takewhile(lambda x: x[0] == x[1], zip(one[::step], two[::step], strict=False)))
        for x, y in zip(one[::step][:equal], two[::step][:equal], strict=True):
            same += matched(x, y, pairs)
        one, two = (x[equal:] if step > 0 else x[:len(x) - equal] for x in (one, two))
    one, two = (x if len(x) <= 2 * ENDS else x[:ENDS] + x[-ENDS:] for x in (one, two))
    weight = [[matched(x, y) for y in two] for x in one] if pairs is None or len(one) * len(two) > 1 else [[1] * len(two)] * len(one)
    best = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one)):
        for j in range(len(two)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
    if pairs is not None:
        i, j = len(one), len(two)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matched(one[i], two[j], pairs)
    return 1 + same + best[-1][-1]


def visible(node: Node) -> Node:
    """The tree without side parts."""
    return Node(node.tag, node.side, node.text, [visible(x) for x in node.children if not x.side])


def words_of(node: Node) -> set[str]:
    """The words outside side parts."""
    return set() if node.side else set(node.text.split()).union(*map(words_of, node.children))


def different(trees: list[Node]) -> list[Node]:
    """The pages without near copies of an earlier one, whose common text is no template."""
    kept: list[tuple[Node, set[str]]] = []
    for page in trees:
        words = words_of(page)
        if all(len(words & seen) < COPY_SHARE * len(words | seen) for _, seen in kept):
            kept.append((page, words))
    return [page for page, _ in kept]


def blocks(page: Node, slot: str) -> list[list[Node]]:
    """The text nodes of each block inside the slot, in page order; an empty slot is the whole page."""
    found: list[list[Node]] = [[]]

    def walk(node: Node, path: str, inside: bool) -> None:
        if node.side:
            return
        here = path if inside else f"{path}/{node.tag}"
        inside = inside or here == slot or not slot
        if node.tag == "#text":
            if inside:
                found[-1].append(node)
            return
        if node.tag in BLOCKS:
            found.append([])
        for child in node.children:
            walk(child, here, inside)
        if node.tag in BLOCKS:
            found.append([])

    walk(page, "", False)
    return [x for x in found if text_of(x)]


def text_of(block: list[Node]) -> str:
    return clean("".join(x.text for x in block))


def induce(pages: list[str]) -> dict:
    """The wrapper of a host: path of the content slot, and the template's blocks before and behind the content."""
    trees = [visible(tree(x)) for x in dict.fromkeys(pages)]
    apart = different(trees) or trees[:1]
    constant: set[int] | None = None
    for other in apart[1:]:
        pairs: list[tuple[Node, Node]] = []
        matched(apart[0], other, pairs)
        same = {id(a) for a, b in pairs if clean(a.text) == clean(b.text)}
        constant = same if constant is None else constant & same
    constant = constant if constant and len(apart) >= MIN_CONSTANT_PAGES else set()

    def is_template(block: list[Node]) -> bool:
        return all(id(x) in constant for x in block if clean(x.text))

    every = blocks(apart[0], "")
    before = [text_of(x) for x in itertools.takewhile(is_template, every)]
    behind = [text_of(x) for x in itertools.takewhile(is_template, every[::-1])]
    template = {*before, *behind}
    mass: dict[str, int] = {}

    def weigh(node: Node, path: str) -> int:
        here = f"{path}/{node.tag}"
        total = len(clean(node.text)) * (clean(node.text) not in template) + sum(weigh(x, here) for x in node.children)
        if node.tag in CONTAINERS:
            mass[here] = mass.get(here, 0) + total
        return total

    whole = sum(weigh(x, "") for x in trees)
    slots = [path for path, held in mass.items() if held == whole and whole]
    return {"slot": max(slots, key=len, default=""), "before": before, "behind": behind}


def main_text(html: str, wrapper: dict) -> str:
    """The blocks of the wrapper's slot, one per line; of the whole page if it has no such slot."""
    page = tree(html)

    def content(slot: str) -> list[str]:
        found = [text_of(x) for x in blocks(page, slot)]
        first, last = 0, len(found)
        while first < last and found[first] in wrapper["before"]:
            first += 1
        while first < last and found[last - 1] in wrapper["behind"]:
            last -= 1
        return found[first:last]

    return "\n".join(content(wrapper["slot"]) or content(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for each host of (page_id, url, html), from ``SAMPLE_PAGES`` pages drawn by hash."""
    host = host_and_path(F.col("url"))[0]
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("page_id", "url"), "page_id", "url"))
    drawn = pages.select("page_id", "url", host.alias("host")).withColumn("rank", rank).where(F.col("rank") <= SAMPLE_PAGES)
    chosen = drawn.select("page_id", "url", "host").distinct()
    sample = pages.where("html is not null").join(chosen, ["page_id", "url"]).select("host", "html")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(induce(sorted(rows["html"])[:4 * SAMPLE_PAGES]))]})

    return sample.groupBy("host").applyInPandas(learn, "host string, wrapper string")


def extracted(pages: DataFrame) -> DataFrame:
    """Add text (empty if there is none) and n_chars to (page_id, url, html); a null html is empty.

    Pages without a host, or whose host has no sample, are read without a wrapper.
    """
    path = fresh_path(pages.sparkSession, "wrappers")
    wrappers(pages).write.parquet(path)
    known = pages.sparkSession.read.parquet(path)  # a stored table has a size, by which Spark chooses the join
    joined = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host")).join(known, "host", "left")

    @F.pandas_udf("string")
    def read(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        plain = {"slot": "", "before": [], "behind": []}
        return pd.Series([main_text(x or "", json.loads(w) if w else plain) for x, w in zip(html, wrapper, strict=True)])

    return joined.select("page_id", "url", read("html", "wrapper").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, base_dir, "pages"))
