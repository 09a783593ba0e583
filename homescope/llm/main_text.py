"""The main text of web pages, by scores that paragraphs pass up the page's tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""")
MARKUP = re.compile(r"<!--|<(?=[a-zA-Z/!?])")
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
SPACE = re.compile(r"\s+")

#: Elements whose content is text, not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text. All others end the block that they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of the main text.
SKIPPED = frozenset("head nav footer aside form script style noscript template button select option textarea iframe svg math canvas dialog menu object audio video title".split())
#: Words in class, id or role that mark such parts.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo masthead "
    "comment comments respond disqus replies share sharing social related recommended newsletter subscribe signup login search pagination pager toolbar widget hidden".split()
)
#: An open element of the first kind ends where one of the second kind begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Siblings of the best container stay if they have this share of its score.
SIBLING_SHARE = 0.2
#: Siblings with a smaller share of their text in links stay too.
LINK_SHARE = 0.25


class Node:
    """A block element. ``parts`` are its blocks of text and child nodes in page order."""

    __slots__ = ("tag", "parent", "skipped", "parts", "score", "chars", "link_chars")

    def __init__(self, tag: str, parent: Node | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[str | Node] = []
        self.score, self.chars, self.link_chars = 0.0, 0, 0


def _skips(tag: str, attributes: str, parent: Node) -> bool:
    if parent.skipped or tag in SKIPPED:
        return True
    if tag == "header" and not _within(parent, ("article", "main")):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" and not value or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role") and not SKIPPED_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", value)):
            return True
    return False


def _within(node: Node | None, tags: tuple[str, ...]) -> Node | None:
    while node is not None and node.tag not in tags:
        node = node.parent
    return node


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree of block elements, and its nodes in page order."""
    root = node = Node("", None, False)
    nodes, line, at, links, link_chars, skipped_inline = [root], [], 0, 0, 0, []

    def end_block() -> None:
        nonlocal link_chars
        if line:
            text = SPACE.sub(" ", html.unescape("".join(line))).strip()
            if text and not node.skipped:
                node.parts.append(text)
                node.chars += len(text)
                node.link_chars += min(link_chars, len(text))
            line.clear()
        link_chars = 0

    def text(part: str) -> None:
        nonlocal link_chars
        if part and not node.skipped and not skipped_inline:
            line.append(part)
            if links:
                link_chars += len(part)

    while found := MARKUP.search(page, at):
        text(page[at : found.start()])
        at = found.start()
        if found[0] == "<!--":
            end = page.find("-->", at + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = TAG.match(page, at)
        if not tag:
            if page[at + 1].isalpha() or page[at + 1] == "/" and page[at + 2 : at + 3].isalpha():
                at = len(page)  # a tag that never ends
                break
            end = page.find(">", at)
            at = end + 1 if end >= 0 else len(page)
            continue
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in INLINE:
            if name == "br":
                text(" ")
            elif name == "a":
                links = 0 if closing else 1
            if skipped_inline and name == skipped_inline[0]:
                skipped_inline += [name] if not closing else []
                if closing:
                    skipped_inline.pop()
            elif not closing and not skipped_inline and name not in VOID and attributes.strip() and _skips(name, attributes, node):
                skipped_inline.append(name)
            continue
        end_block()
        links = 0
        skipped_inline.clear()
        if closing:
            if open_ := _within(node, (name,)):
                node = open_.parent
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in VOID:
            continue
        if node.tag == "p" or node.tag in CLOSED_BY and name in CLOSED_BY[node.tag]:
            node = node.parent
        child = Node(name, node, _skips(name, attributes, node))
        node.parts.append(child)
        nodes.append(node := child)
    text(page[at:])
    end_block()
    return root, nodes


def main_text(page: str | None) -> str:
    """The blocks of the page's main text, one on each line; empty if it has none.

    Each block with text gives points for itself, its commas and its length to its
    parent and, in falling shares, to the ancestors above, less the share of its
    text in links. The ancestor with most points is the container; an article or
    main element around it takes its place. Siblings with a fair share of its points
    or with few links stay with it, and so does text that stands between them.
    """
    if not page:
        return ""
    root, nodes = parse(page)
    for node in nodes:
        if node.chars:
            commas = sum(p.count(",") for p in node.parts if isinstance(p, str))
            points = (1 + commas + min(node.chars / 100, 3)) * (1 - node.link_chars / node.chars)
            parent, share = (node.parent, 1.0) if node.tag not in ("article", "main", "div", "section", "body", "") else (node, 1.0)
            while parent is not None:
                parent.score += points * share
                parent, share = parent.parent, share / 3
    best = max(nodes, key=lambda node: node.score)
    if not best.score:
        return ""
    if around := _within(best, ("article", "main")):
        return "\n".join(_texts(around))
    if best.parent is None:
        return "\n".join(_texts(best))
    blocks: list[str] = []
    for part in best.parent.parts:
        if part is best:
            blocks += _texts(best)
        elif isinstance(part, str):
            blocks += [part] if best.parent.link_chars < LINK_SHARE * best.parent.chars else []
        elif not part.skipped and (part.score >= SIBLING_SHARE * best.score or _has_few_links(part)):
            blocks += _texts(part)
    return "\n".join(blocks)


def _has_few_links(top: Node) -> bool:
    chars, link_chars, waiting = 0, 0, [top]
    while waiting:
        node = waiting.pop()
        if not node.skipped:
            chars, link_chars = chars + node.chars, link_chars + node.link_chars
            waiting += (part for part in node.parts if isinstance(part, Node))
    return link_chars < LINK_SHARE * chars


def _texts(top: Node) -> Iterator[str]:
    waiting: list[str | Node] = [top]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield part
        elif not part.skipped:
            waiting += reversed(part.parts)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text and n_chars (its code points).

    ``pages`` has page_id, url and html; other columns are ignored. A null, empty or
    text-free page has an empty text. Repeated rows give repeated results. Broken
    markup never fails: open elements end with their parents, and a tag that the page
    does not finish is no text.
    """
    texts = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    texts = texts.mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
