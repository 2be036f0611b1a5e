"""The main text of web pages, found by consensus among the pages of a host.

Each page's containers are scored by the running text in them. The best one is often only
the longest part of an article, so it is widened to what holds headline, introduction and
other sections too. The widened container's path - tags and first classes from the root on, with digits generalised - is the
page's vote, weighted by its score, and the path with the most votes wins the host.
All pages are then extracted anew from the containers on their host's winning path;
a page that has none keeps its own main container.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out wherever they stand, as told by tag, role or class.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.llm.batches import slices
from riskcast.llm.url_filter import host_and_path
from riskcast.session import new_work_dir

# A comment; an element whose content is not markup; any other tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*\"[^\"]*+\"|=\s*'[^']*+'|=)*+)>|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body div main section td".split())
LEFT_OUT = frozenset("aside button dialog footer form head menu nav object".split())
ROLES_LEFT_OUT = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar "
                           "navigation search toolbar".split())
_CLASS_LEFT_OUT = re.compile(
    r"(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr"
    r"|login|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|recommended|related"
    r"|repl(?:y|ies)|respond|search|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_\d].*)?"
    r"|(?!has-|with-|no-).*[-_](?:ads?|advert|banner|comments?|cookies?|footer|menu|nav|notice|sidebar)", re.I)
_CLOSED_BY_ITSELF = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
                     "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# A left-out element that spans so much of a page may be a wrapper of all of it, such as one form around
# the page or a class that tells an open menu; these never are.
WRAPPER_FROM = 0.6
_NO_WRAPPER = re.compile(r"comment|disqus|repl|respond|cookie|consent|gdpr", re.I)
RUNNING_FROM = 80  # characters outside links; shorter blocks are captions, dates or labels


@dataclass
class Element:
    tag: str
    path: str
    parent: "Element | None" = None
    skipped: bool = False
    in_header: bool = False
    score: float = 0.0
    bonus: float = 1.0
    blocks: list[int] = field(default_factory=list)  # first and past-last block inside
    wraps_from: int = -1  # where a left-out element starts that may be a wrapper


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _open(tag: str, attributes: str, parent: Element, at: int, wrappers: frozenset[int]) -> Element:
    found = _attributes(attributes) if attributes.strip() else {}
    classes = found.get("class", "").split()
    path = parent.path
    if tag not in INLINE:
        path += f">{tag}" + (f".{re.sub(r'[0-9]+', '#', classes[0])}" if classes else "")
    own = tag not in ("html", "body", "main", "article") and any(
        _CLASS_LEFT_OUT.fullmatch(x) for x in [*classes, found.get("id", "")] if x)
    may_wrap = (tag == "form" or own) and not _NO_WRAPPER.search(" ".join([*classes, found.get("id", "")]))
    skipped = (parent.skipped or (at not in wrappers and (tag in LEFT_OUT or own)) or "hidden" in found
               or found.get("aria-hidden") == "true" or found.get("role", "").lower() in ROLES_LEFT_OUT
               or "display:none" in found.get("style", "").replace(" ", "").lower())
    return Element(tag, path, parent, skipped, parent.in_header or tag == "header",
                   bonus=1.5 if tag in ("article", "main") else 1.0,
                   wraps_from=at if skipped and may_wrap and not parent.skipped else -1)


def parse(page: str) -> tuple[list[str], list[Element], list[bool]]:
    """The page's text blocks in order, its elements that can hold the main text, each with
    the range of its blocks, and which blocks are headings or running text.

    An element that is usually left out stays where nearly all running text is inside it."""
    *found, wrappers = _parse(page, frozenset())
    if wrappers:
        *whole, _ = _parse(page, wrappers)
        size = lambda parts: sum(len(block) for block, running in zip(parts[0], parts[2]) if running)
        if size(whole) > 5 * size(found):
            return tuple(whole)
    return tuple(found)


def _parse(page: str, kept: frozenset[int]):
    """As ``parse``, without leaving out the elements that start at ``kept``; also gives the starts of those
    left out that span most of the page."""
    wrappers: set[int] = set()
    blocks: list[str] = []
    running: list[bool] = []
    root = Element("", "")
    stack, containers, text = [root], [root], []
    root.blocks = [0]
    links = [0, 0]  # characters of the open block, and those inside links

    def end_block() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block:
                blocks.append(block)
                worth = len(block) * (1 - links[1] / max(links[0], 1))
                running.append(worth >= RUNNING_FROM or any(x.tag in HEADINGS for x in stack))
                near = [x for x in reversed(stack) if x.tag in CONTAINERS or not x.tag][:2]
                for element, part in zip(near, (1.0, 0.5)):
                    element.score += worth * part * element.bonus
        links[:] = [0, 0]

    def close(down_to: int) -> None:
        if any(x.tag not in INLINE for x in stack[down_to:]):
            end_block()
        for element in stack[down_to:]:
            element.blocks.append(len(blocks))
            if element.wraps_from >= 0 and at - element.wraps_from > WRAPPER_FROM * len(page):
                wrappers.add(element.wraps_from)
        del stack[down_to:]

    def heard(piece: str) -> None:
        top = stack[-1]
        if piece and not top.skipped and (
                not top.in_header or any(x.tag in HEADINGS for x in stack)):
            text.append(piece)
            links[0] += len(piece)
            links[1] += len(piece) * any(x.tag == "a" for x in reversed(stack))

    at = 0
    for m in _MARKUP.finditer(page):
        heard(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in ("br", "hr"):
            heard(" ")
        if not tag or tag in VOID:
            continue
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    close(k)
                    break
                if tag in INLINE and stack[k].tag not in INLINE:
                    break
            continue
        if tag not in INLINE:
            end_block()
            closes = _CLOSED_BY_ITSELF.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in closes:
                    close(k)
                    break
                if stack[k].tag not in INLINE and stack[k].tag not in HEADINGS:
                    break
        element = _open(tag, m[4], stack[-1], m.start(), kept)
        element.blocks = [len(blocks)]
        stack.append(element)
        if tag in CONTAINERS and not element.skipped:
            containers.append(element)
    heard(page[at:])
    at = len(page)
    close(0)
    return blocks, containers, running, frozenset(wrappers)


def main_container(blocks: list[str], containers: list[Element], running: list[bool]) -> tuple[Element, float]:
    """The container that holds the whole main text, and the score of its best part.

    That is the article, or else the main element, around the best container. Without
    either, it is the widest element below the body that adds mostly headings and
    running text at each step.
    """
    best = max(containers, key=lambda x: x.score)  # the first of equals
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        for element in around:
            if element.tag == tag:
                return element, best.score
    chosen = best
    for element in around[1:]:
        if element.tag in ("", "html", "body"):
            break
        first, last = chosen.blocks
        added = [*range(element.blocks[0], first), *range(last, element.blocks[1])]
        if element.tag in CONTAINERS and added:
            if 2 * sum(len(blocks[k]) for k in added if running[k]) <= sum(len(blocks[k]) for k in added):
                break
            chosen = element
    return chosen, best.score


def text_at(page: str, path: str | None) -> str:
    """The text in the page's containers on ``path``, or in its own main one if it has none."""
    blocks, containers, running = parse(page)
    chosen = [x for x in containers if x.path == path and x.blocks[0] < x.blocks[1]]
    found, done = [], 0
    for element in chosen or [main_container(blocks, containers, running)[0]]:
        found += blocks[max(done, element.blocks[0]):element.blocks[1]]
        done = max(done, element.blocks[1])
    return "\n".join(found)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path that holds the main text on most of a host's pages (url, html)."""
    def vote(batches):
        for batch in slices(batches, "html"):
            best = [main_container(*parse(x or "")) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([x.path for x, _ in best], pa.string()),
                 pa.array([score for _, score in best], pa.float64())], names=["host", "path", "score"])

    votes = pages.select(host_and_path(F.col("url"))[0].alias("host"), "html").mapInArrow(
        vote, "host string, path string, score double")
    totals = votes.where("score > 0").groupBy("host", "path").agg(
        F.sum(F.col("score").cast("decimal(28,3)")).alias("votes"))
    return totals.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to ``pages`` (url, html, ...), replacing a column of this name.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line feeds. A missing or empty page, or one without
    text, gives an empty text. Pages without an address form a host of their own.
    All rows and other columns are kept.
    """
    spark = pages.sparkSession
    stored = new_work_dir(spark, "host-paths")
    host_paths(pages).write.parquet(stored)
    # Read back, the table's size is known, so Spark sends it to all tasks only if small.
    winners = spark.read.schema("host string, path string").parquet(stored).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"))
    kept = pages.drop("text")
    schema = kept.withColumn("text", F.lit("")).schema

    def read(batches):
        for batch in slices(batches, "html"):
            texts = [text_at(page or "", path) for page, path in
                     zip(batch.column("html").to_pylist(), batch.column("_path").to_pylist())]
            columns = [batch.column(k) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=schema.names)

    host = host_and_path(kept["url"])[0]
    return kept.join(winners, host == F.col("_host"), "left").drop("_host").mapInArrow(read, schema)
