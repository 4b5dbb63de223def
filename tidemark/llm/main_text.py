"""Main text of web pages by a minimum cut between article and boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.batches import with_made_columns

#: What follows the "<" of a tag, and the characters that end it or hide its end.
TAG = re.compile(r"(/?)([a-zA-Z][^\s/<>]*)")
TAG_STOP = re.compile("[>\"']")
#: Elements whose content is no text, with their end tags. Without one, those of RAW run to the end of the page.
SILENT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "script style noscript template textarea select svg math iframe object title button".split()
}
RAW = frozenset(["script", "style", "textarea", "title"])
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|aria-hidden\s*=\s*[\"']?true|(?:^|\s)hidden(?:\s|=|$)", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that run inside a block of text; all others begin and end one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}

#: Evidence that an element holds boilerplate (positive) or the article (negative), by tag and by word of its class, id or role.
BY_TAG = {"nav": 8.0, "aside": 8.0, "footer": 8.0, "form": 8.0, "dialog": 8.0, "menu": 8.0, "header": 5.0, "article": -4.0, "main": -3.0}
BY_NAME = dict.fromkeys(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification "
    "pagination pager popup promo promotion recommended related reply replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags toolbar topbar widget".split(), 8.0,
) | dict.fromkeys("article body content entry main post story text".split(), -1.5)
PLAIN_TEXT, LINKED_TEXT, ADJACENT, SAME_PARENT = 1.0, 3.0, 0.5, 0.5
#: Text of so many characters is a paragraph: it speaks for the article, and weighs one unit more for each doubling.
PARAGRAPH = 80


class Region:
    """Consecutive text blocks of one container; a node of the graph."""

    def __init__(self, element: int, container: int, parent: int):
        self.element, self.container, self.parent = element, container, parent
        self.evidence = 0.0
        self.blocks: list[str] = []
        self.chars = self.linked = 0

    def cost(self) -> float:
        """Positive for boilerplate: markup evidence, more for links, less for plain text, times the weight of the text.

        The weight grows with the text's length, while the edges to its neighbours do
        not: a few words follow what stands around them, long text speaks for itself.
        """
        plain, share = self.chars - self.linked, self.linked / max(1, self.chars)
        leaning = self.evidence + LINKED_TEXT * (share > 0.5) - PLAIN_TEXT * min(1.0, plain / PARAGRAPH)
        return leaning * (1.0 + log2(1.0 + self.chars / PARAGRAPH))


class Tags:
    """The markup of a page from front to back, in time that grows with its length whatever it holds."""

    def __init__(self, html: str):
        self.html = html
        #: Whether tags may hide a ">" in quotes; not so once a quote has not closed before the end of the page.
        self.quotes = True

    def end_of(self, at: int) -> int:
        """Place of the ">" that ends the tag around ``at``, or -1."""
        stop = TAG_STOP.search(self.html, at) if self.quotes else None
        while stop:
            if stop[0] == ">":
                return stop.start()
            closed = self.html.find(stop[0], stop.end())
            stop = TAG_STOP.search(self.html, closed + 1) if closed >= 0 else None
        self.quotes = False
        return self.html.find(">", at)

    def __iter__(self) -> Iterator[tuple[str, bool, str]]:
        """Pieces of text (as a tag without name) and tags: name, whether it ends an element, and attributes or text."""
        html, begun, at = self.html, 0, self.html.find("<")
        #: Elements without text that have no end tag in the rest of the page.
        endless: set[str] = set()
        while at >= 0:
            tag = TAG.match(html, at + 1)
            if html.startswith("<!--", at):
                end = html.find("-->", at + 4)
                end = end + 2 if end >= 0 else len(html) - 1
            elif tag or html.startswith(("<!", "<?"), at):
                end = self.end_of(tag.end()) if tag else html.find(">", at)
                if end < 0:  # as in browsers, a tag that the page breaks off in is no text
                    yield "", False, html[begun:at]
                    return
            else:
                at = html.find("<", at + 1)
                continue
            yield "", False, html[begun:at]
            begun = end + 1
            if tag:
                name, ends, attributes = tag[2].lower(), bool(tag[1]), html[tag.end() : end]
                silent = name in SILENT and not ends
                if silent and not (name in ("svg", "math") and attributes.endswith("/")):
                    closing = None if name in endless else SILENT[name].search(html, begun)
                    if closing or name in RAW:
                        end = html.find(">", closing.end()) if closing else -1
                        begun = end + 1 if end >= 0 else len(html)
                    else:
                        endless.add(name)
                        silent = False
                if not silent:
                    yield name, ends, attributes
            at = html.find("<", begun)
        yield "", False, html[begun:]


def element_evidence(tag: str, attributes: str, inside_article: bool) -> float:
    """Evidence of one element; headers and footers of the article itself are part of it or not by their names."""
    found = 0.0 if inside_article and tag == "header" else BY_TAG.get(tag, 0.0)
    if attributes:
        names = {p.lower() for m in NAMES.finditer(attributes) for p in NAME_PART.findall(m[1] or m[2] or m[3] or "")}
        weights = [BY_NAME.get(n, 0.0) for n in names]
        found += max([0.0, *weights]) or min([0.0, *weights])
        if HIDDEN.search(attributes):
            found += 8.0
    return found


def inherited_evidence(parents: list[int], own: list[float], sizes: list[int]) -> list[float]:
    """Evidence of each element and all around it; elements are numbered as they begin.

    An element that holds most of the page's text is a wrapper if nothing stands
    outside it, or if it holds one marked as the article that is in no boilerplate
    of its own. That a wrapper looks like boilerplate says nothing about its text.
    """
    own, held, whole = list(own), list(sizes), sum(sizes)
    has_article = [e < 0 for e in own]
    for n in range(len(own) - 1, 0, -1):
        if own[n] > 0 and 2 * held[n] > whole and (has_article[n] or held[n] == whole):
            own[n] = 0.0
        held[parents[n]] += held[n]
        has_article[parents[n]] |= has_article[n] and own[n] <= 0
    for n in range(1, len(own)):
        own[n] += own[parents[n]]
    return own


def regions(html: str) -> list[Region]:
    """The text blocks of a page, grouped by the container they stand in."""
    found: list[Region] = []
    #: Open elements: tag, number, inside an article, and the container of their text with the one around it.
    path: list[tuple[str, int, bool, int, int]] = [("", 0, False, 0, 0)]
    open_tags: Counter[str] = Counter()
    #: Of each element so far: the one around it, its own evidence, and the characters directly in it.
    parents, own, sizes = [0], [0.0], [0]
    pieces: list[str] = []
    linked = link_depth = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            _, element, _, container, around = path[-1]
            if not found or found[-1].container != container:
                found.append(Region(element, container, around))
            region = found[-1]
            region.blocks.append(text)
            region.chars += len(text)
            sizes[element] += len(text)
            region.linked += min(linked, len(text))
        linked = 0

    for tag, ends, attributes in Tags(html):
        if not tag:
            text = unescape(attributes)
            pieces.append(text)
            if link_depth:
                linked += len(text)
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link_depth = 0 if ends else 1
            continue
        close_block()
        if ends:
            link_depth = 0
            while open_tags[tag]:
                closed = path.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID:
            if tag in ENDED_BY.get(path[-1][0], ()):
                open_tags[path.pop()[0]] -= 1
            _, around, inside, container, outer = path[-1]
            number, evidence = len(parents), element_evidence(tag, attributes, inside)
            parents.append(around)
            own.append(evidence)
            sizes.append(0)
            # A paragraph's own element says nothing; what counts is where it stands.
            if evidence or tag in ("div", "section", "td"):
                container, outer = number, around
            path.append((tag, number, inside or tag in ("article", "main"), container, outer))
            open_tags[tag] += 1
    close_block()
    evidence = inherited_evidence(parents, own, sizes)
    for region in found:
        region.evidence = evidence[region.element]
    return found


def minimum_cut(to_source: list[float], to_sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it stays with the source in a minimum cut.

    Each round sorts the nodes by their distance from the source and then sends flow
    along all shortest paths, so there are as many rounds as lengths of paths. What the
    source still reaches in the end is its side.
    """
    n = len(to_source)
    source, sink = n, n + 1
    #: Arcs in pairs: arc k leads to ``head[k]`` with ``room[k]`` left, arc k ^ 1 leads back.
    head: list[int] = []
    room: list[float] = []
    arcs: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        arcs[a].append(len(head))
        arcs[b].append(len(head) + 1)
        head.extend((b, a))
        room.extend((there, back))

    for v in range(n):
        direct = min(to_source[v], to_sink[v])
        if to_source[v] > direct:
            connect(source, v, to_source[v] - direct, 0.0)
        elif to_sink[v] > direct:
            connect(v, sink, to_sink[v] - direct, 0.0)
    for a, b, capacity in edges:
        connect(a, b, capacity, capacity)
    while True:
        distance = [-1] * (n + 2)
        distance[source], reached = 0, [source]
        for u in reached:
            for k in arcs[u]:
                if room[k] > 1e-9 and distance[head[k]] < 0:
                    distance[head[k]] = distance[u] + 1
                    reached.append(head[k])
        if distance[sink] < 0:
            return [d >= 0 for d in distance[:n]]
        #: Arcs of each node that may still lead on in this round.
        left = [list(a) for a in arcs]
        way: list[int] = []
        while True:
            u = head[way[-1]] if way else source
            if u == sink:
                amount = min(room[k] for k in way)
                for k in way:
                    room[k] -= amount
                    room[k ^ 1] += amount
                del way[next(i for i, k in enumerate(way) if room[k] <= 1e-9) :]
                continue
            while left[u] and not (room[left[u][-1]] > 1e-9 and distance[head[left[u][-1]]] == distance[u] + 1):
                left[u].pop()
            if left[u]:
                way.append(left[u][-1])
            elif way:
                left[head[way.pop() ^ 1]].pop()
            else:
                break


def main_text(html: str) -> str:
    """Blocks of the article of a page, joined by line feeds."""
    nodes = regions(html)
    costs = [r.cost() for r in nodes]
    edges = [(i, i + 1, ADJACENT) for i in range(len(nodes) - 1)]
    latest: dict[int, int] = {}
    for i, node in enumerate(nodes):
        if node.parent in latest:
            edges.append((latest[node.parent], i, SAME_PARENT))
        latest[node.parent] = i
    stays = minimum_cut([max(0.0, -c) for c in costs], [max(0.0, c) for c in costs], edges)
    return "\n".join(b for node, kept in zip(nodes, stays) if kept for b in node.blocks)


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page: its article without menus, notices, forms, adverts and comments.

    Each container of text is a node. What its markup, length and links say is its
    capacity towards article or boilerplate; neighbours on the page and in the
    document tree are tied by edges, and the minimum cut labels all of them at
    once. White space in a block, character references decoded, becomes one space.
    A null or empty page has the empty text. Other columns are kept; one with the
    name of the new column, in any letter case, is replaced.
    """

    def extract(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(p) for p in pages.to_pylist()], pa.string())]

    return with_made_columns(df, html, f"`{text}` string", lambda: extract)
