"""Main text of web pages, with site templates removed.

Pages of one site repeat their menus, notices and teasers. Every element's
subtree is hashed, Spark counts on how many pages of a host each hash occurs,
and subtrees that recur on many of them are deleted. What a page's own markup
names as something else than the article (navigation, footers, forms, adverts,
reader comments and the like) goes too, as such parts may differ on every page.

Menus and adverts often have new words on every page but keep their structure.
Boxes are therefore hashed a second time without their words. On pages that don't
mark their article, boxes whose structure recurs lose all but their paragraphs and
headings; the part with most of the page's own prose stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.buckets import broadcast_if_short
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text runs on with the text around them; all others are blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold text of the article.
DROPPED = frozenset("head script style noscript template iframe object svg canvas nav aside footer form button select "
                    "textarea dialog menu".split())
# An open element of these closes when another one starts or a block around it ends.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Names in a class, id or role that mark a part as something else than the article. A name counts as a
# whole, with words that only say where or what kind of box it is: "site-footer", but not "no-sidebar".
_OTHERS = r"comments?|disqus|replies|respond|related|recommended"
_PARTS = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|newsletter|"
          r"subscribe|signup|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|share|sharing|social|complementary|"
          r"contentinfo|search|pagination|pager|skip|toolbar|masthead|" + _OTHERS)
_PLACES = (r"site|page|main|global|primary|secondary|top|bottom|left|right|inner|outer|header|sub|mobile|desktop|post|posts|"
           r"article|articles|entry|stories|story|user|reader|list|area|wrap|wrapper|container|section|box|bar|block|row|item|"
           r"items|widgets?|links?|buttons?|icons?|form|slot|unit|thread|trail|text|body|title|message|gdpr|js|\d+")
MARKED = re.compile(rf"(?:(?:{_PLACES})[_-]+)*(?:{_PARTS})(?:[_-]+(?:{_PARTS}|{_PLACES}))*", re.IGNORECASE)
# Marked parts that may hold articles of their own: readers' comments and teasers.
OTHERS = re.compile(rf"(?:^|[_-])(?:{_OTHERS})(?:$|[_-])", re.IGNORECASE)
# A tag that the end of the page cuts off.
CUT_OFF = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
CONTENT = frozenset("article main".split())
# Elements that frame a whole page; a class on them says nothing about its parts.
FRAME = frozenset("html body main".split())
# Elements that are deleted inside an article if they recur, and what stays of them: sites
# publish a text on several pages.
BOXES = frozenset("div section ul".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
# How templates apply in a part of the page: to all elements, to boxes only or not at all;
# in a deleted box only prose is left, in an emptied one only prose that doesn't recur.
ALL, SOME, NONE, DELETED, EMPTIED = range(5)


@lru_cache(4096)
def _mark(said: str) -> int:
    """What the names of an element make it: 0 nothing special, 1 not the article, 2 a place of other articles."""
    marked = [name for name in said.split() if MARKED.fullmatch(name)]
    return 2 if any(map(OTHERS.search, marked)) else int(bool(marked))


class Node:
    """An element with its children: nodes and texts. ``marked`` is as from ``_mark``, 2 if hidden."""
    __slots__ = ("tag", "marked", "children", "digest", "shape", "size")

    def __init__(self, tag: str, marked: int = 0):
        self.tag, self.marked, self.children = tag, marked, []
        self.digest, self.shape, self.size = 0, 0, 0


class _Tree(HTMLParser):
    """Builds the element tree of markup that may be cut off or badly nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self.open[-1].tag
        if top in CLOSED_BY and tag not in INLINE and (CLOSED_BY[top] is None or tag in CLOSED_BY[top]):
            self.open.pop()
        elif tag not in INLINE and any(n.tag == "p" for n in self.open) and self.open[-1].tag in INLINE:
            while self.open.pop().tag != "p":
                pass
        said = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        node = Node(tag, 2 if hidden else _mark(said) if said else 0)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parsed(html: str) -> Node:
    """The root of a page's tree, with two digests of every subtree: of its tags and words, and of its structure.

    In the structure a run of like children counts once, and formatted text is text.
    """
    tree = _Tree()
    tree.feed(CUT_OFF.sub("", html))
    tree.close()
    root = tree.open[0]
    order, at = [root], 0
    while at < len(order):
        order += [c for c in order[at].children if isinstance(c, Node)]
        at += 1
    for node in reversed(order):
        parts, shapes = [node.tag], [node.tag]
        for child in node.children:
            shape = ""
            if isinstance(child, Node):
                parts.append(f"<{child.digest:x}>")
                node.size += child.size
                if child.size:
                    shape = "text" if child.tag in INLINE and child.tag != "a" else f"<{child.shape:x}>"
            elif words := child.split():
                parts += words
                node.size += len(words)
                shape = "text"
            if shape and shape != shapes[-1]:
                shapes.append(shape)
        node.digest = xxhash.xxh64_intdigest(" ".join(parts)) >> 1
        node.shape = xxhash.xxh64_intdigest(" ".join(shapes), seed=1) >> 1
    return root


def _own_part(root: Node, templates: frozenset[int]) -> list[Node]:
    """The elements around the part with most of a page's own prose, from the root on, and that part.

    Links, templates and parts that never hold the article don't count as prose. The
    part is an element that holds prose itself, not only in boxes; a frame of the page
    is left for a box in it that holds more.
    """
    order, at = [root], 0
    while at < len(order):
        order += [c for c in order[at].children if isinstance(c, Node) and c.tag not in DROPPED and c.tag != "a"
                  and (c.tag in FRAME or not c.marked and c.digest not in templates)]
        at += 1
    prose: dict[Node, int] = {}
    for node in reversed(order):
        prose[node] = sum(prose.get(c, 0) if isinstance(c, Node) else len(c.split()) for c in node.children)
    path, node = [root], root
    while boxes := [c for c in node.children if c in prose and c.tag not in INLINE and c.tag not in PROSE]:
        largest = max(boxes, key=prose.__getitem__)
        direct = prose[node] - sum(map(prose.__getitem__, boxes))
        if direct and (node.tag and node.tag not in FRAME or direct >= prose[largest]):
            break
        node = largest
        path.append(node)
    return path


def _recurring_boxes(path: list[Node], templates: frozenset[int]) -> set[Node]:
    """Boxes outside the page's own part, as from ``_own_part``, whose structure recurs on the site."""
    around = set(path)
    whole = path[-1] if path[-1].tag and path[-1].tag not in FRAME else None
    found, stack = set(), path[:1]
    while stack:
        node = stack.pop()
        if node.tag in BOXES and node.shape in templates and node not in around:
            found.add(node)
        elif node is not whole:
            stack += [c for c in node.children if isinstance(c, Node)]
    return found


def _blocks(root: Node, templates: frozenset[int], forms: bool = False,
            own: Node | None = None, emptied: Set[Node] = frozenset()) -> list[str]:
    """The text of each block in page order, without dropped parts and templates.

    Inside an article only recurring boxes go, without their headings and paragraphs.
    An article or main element that recurs as a whole is a text published on several
    pages and stays as it is. ``forms`` keeps what forms hold. ``own`` is treated
    like an article; of ``emptied`` elements only paragraphs and headings stay.
    """
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool, int]] = [(root, False, ALL)]
    while stack:
        item, inside, rule = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            if rule not in (DELETED, EMPTIED):
                blocks[-1].append(item)
        else:
            if item is not root and (item.tag in DROPPED and not (forms and item.tag == "form")
                                     or item.marked and item.tag not in FRAME):
                continue
            if item.tag == "header" and not inside:
                continue
            if rule == ALL and (item.tag == "article" or item is own and item.tag not in FRAME and item is not root):
                rule = SOME
            if item in emptied:
                rule = EMPTIED
            elif rule == EMPTIED and item.tag in PROSE:
                rule = ALL
            if item.digest in templates:
                if item.tag in CONTENT and rule != DELETED:
                    rule = NONE
                elif rule in (ALL, EMPTIED) and item.tag not in FRAME:
                    continue
                elif rule == SOME and item.tag in BOXES:
                    rule = DELETED
            if rule == DELETED and item.tag in PROSE:
                rule = NONE
            inside = inside or item.tag in CONTENT
            if item.tag == "br":
                blocks[-1].append(" ")
            block = item.tag not in INLINE
            if block:
                blocks.append([])
                stack.append((None, inside, rule))
            stack += [(child, inside, rule) for child in reversed(item.children)]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def _articles(root: Node) -> tuple[list[Node], list[Node]]:
    """The outermost article elements, or else the main element, or the root; and articles among others' parts.

    Articles in marked parts count only if there are none elsewhere: then the mark is
    on something around the article. Forms may frame a whole page.
    """
    found: tuple[list[Node], ...] = ([], [], [])
    main: list[Node] = []
    stack = [(root, 0)]
    while stack:
        node, mark = stack.pop()
        if node.tag in DROPPED and node.tag != "form":
            continue
        if node.tag not in FRAME:
            mark = max(mark, node.marked)
        if node.tag == "article":
            found[mark].append(node)
            continue
        if node.tag == "main":
            main.append(node)
        stack += [(c, mark) for c in reversed(node.children) if isinstance(c, Node)]
    return found[0] or found[1] or main[:1] or [root], found[2]


def main_text(html: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The article's text, one line for each block; empty for null and empty pages.

    ``templates`` are digests of subtrees that recur on the page's site.
    """
    if not html:
        return ""
    root = parsed(html)
    articles, others = _articles(root)
    if templates and articles[0] is root:
        path = _own_part(root, templates)
        blocks = _blocks(root, templates, own=path[-1], emptied=_recurring_boxes(path, templates))
    else:
        blocks = [block for node in articles for block in _blocks(node, templates)]
    if not blocks and articles[0].tag != "article":
        # The whole text is in a part that is usually something else.
        blocks = ([block for node in others for block in _blocks(node, templates)]
                  or _blocks(articles[0], templates, forms=True))
    return "\n".join(blocks)


def host(url: Column) -> Column:
    """The lower-case host of an address; empty for null and for addresses without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))


def subtree_digests(html: Column) -> Column:
    """The distinct digests of all subtrees with text in a page, and those of its boxes' structure."""
    @F.arrow_udf("array<bigint>")
    def digests(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages:
            seen, stack = set(), [parsed(page.as_py() or "")]
            while stack:
                node = stack.pop()
                if node.size and (node.tag not in DROPPED or node.tag == "form"):
                    seen.add(node.digest)
                    if node.tag in BOXES:
                        seen.add(node.shape)
                    stack += [c for c in node.children if isinstance(c, Node)]
            found.append(sorted(seen))
        return pa.array(found, pa.list_(pa.int64()))

    return digests(html)


def site_templates(pages: DataFrame, least_pages: int = 5, share: float = 0.1) -> DataFrame:
    """Digests of the subtrees that recur on many pages of a host, as ``host`` and ``templates``.

    A subtree is a template if it is on ``least_pages`` pages at least and on
    ``share`` of the host's pages. As a page has a limited number of subtrees, few
    can have such a share, whatever the host's size. Counts are combined in every
    task first, so a host with very many pages is no burden to one.
    """
    parts = pages.select(host(F.col("url")).alias("host"), subtree_digests(F.col("html")).alias("digests"))
    counted = (parts.select("host", F.explode(F.array_append("digests", F.lit(-1).cast("bigint"))).alias("digest"))
               .groupBy("host", "digest").agg(F.count(F.lit(1)).alias("pages")))
    # The digest -1 is on every page: its count is the host's number of pages.
    counted = computed_once(counted.where((F.col("digest") == -1) | (F.col("pages") >= least_pages)))
    total = counted.where("digest = -1").select(F.col("host").alias("_host"), F.col("pages").alias("_all"))
    often = counted.where("digest >= 0")
    return (often.join(broadcast_if_small(total), F.col("host") == F.col("_host"))
            .where(F.col("pages") >= share * F.col("_all"))
            .groupBy("host").agg(F.collect_set("digest").alias("templates")))


def page_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html`` without the host's templates.

    A column ``text`` of ``pages`` is replaced.
    """
    @F.arrow_udf("string")
    def texts(html: pa.Array, digests: pa.Array) -> pa.Array:
        sets: dict[int, frozenset[int]] = {}
        found = []
        for page, known in zip(html, digests):
            known = known.as_py() or []
            key = hash(tuple(known))
            if key not in sets:
                sets[key] = frozenset(known)
            found.append(main_text(page.as_py(), sets[key]))
        return pa.array(found, pa.string())

    known = templates.select(F.col("host").alias("_host"), F.col("templates").alias("_templates"))
    return (pages.drop("text").join(broadcast_if_short(known, "_templates"), host(F.col("url")) == F.col("_host"), "left")
            .withColumn("text", texts("html", "_templates")).drop("_host", "_templates"))
