"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text becomes a line. Text lengths summed over a sliding window of
lines surge where dense text begins and fall to nothing where it ends; the text reaches from the first of these
stretches to the last. Outside articles, text within links counts for nothing, so menus lie in the dips of the
curve, whatever their markup. Of the regions that a page marks as articles, the one that holds most of the dense
text is taken whole. Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out where
their markup names them.

A page is read once, tag by tag, so broken markup takes no longer than other text.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3  # lines summed
DENSE = 80  # characters in a window from which its lines are dense text

# Elements whose content is text of another kind up to their end tag.
RAW = {"script", "style", "textarea", "title"}
# Elements within a line whose content is never part of an article.
EMBEDDED = {"noscript", "template", "svg", "math", "iframe", "object", "canvas", "video", "audio", "button", "select"}
# Blocks that surround the text, unless they hold most of the page.
SURROUNDING = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# Those that stand around a page's text, not within it; they leave empty lines.
AROUND = {"nav", "header", "footer", "menu"}
# Words of which the classes, ids and roles of page furniture consist.
FURNITURE = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
             "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav",
             "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related",
             "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
             "widget", "complementary", "contentinfo", "search", "alert"}
# Words that say nothing of an element's purpose beside those.
NEUTRAL = {"area", "bar", "block", "bottom", "box", "buttons", "container", "content", "global", "icons", "inner", "item",
           "left", "links", "list", "main", "page", "post", "posts", "primary", "right", "secondary", "section", "site",
           "top", "wrap", "wrapper"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end where one of the same kind begins. A paragraph ends where any block begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}

# A quote opens a value only after "=". What is never closed reaches to the page's end.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z))", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}


class Line(NamedTuple):
    text: str  # empty where an element of AROUND begins
    unlinked: int  # characters outside links; all of a heading's
    zone: int


class Region(NamedTuple):
    """An article or <main>, or the whole page, which comes first."""
    name: str
    parent: int
    zone: int
    furniture: bool


class Page:
    """The lines of a page, with the regions and the zones of page furniture that they lie in.

    Zone 0 is what lies in no furniture; each other zone has a parent with a smaller number.
    """

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.parents = [0]
        self.around = {0: False}  # whether a zone is an element of AROUND
        self.regions = [Region("", 0, 0, False)]
        self.spans = [[0, 0]]  # first and last line of each region
        self._open = [("", 0, 0)]  # name, zone and region of the blocks around
        self._opened: dict[str, int] = {}
        self._text: list[str] = []
        self._linked, self._in_link, self._heading = 0, False, False
        self._read(page)
        self._end_line()
        while len(self._open) > 1:
            self._close()
        self.spans[0][1] = len(self.lines)

    def _end_line(self) -> None:
        if self._text:
            line = " ".join(html.unescape("".join(self._text)).split())
            if line:
                self.lines.append(Line(line, len(line) if self._heading else max(0, len(line) - self._linked), self._open[-1][1]))
            self._text.clear()
        self._linked, self._in_link, self._heading = 0, False, False

    def _close(self) -> None:
        name, _, region = self._open.pop()
        self._opened[name] -= 1
        if region != self._open[-1][2]:
            self.spans[region][1] = len(self.lines)

    def _close_named(self, name: str) -> None:
        if self._opened.get(name):
            while self._open[-1][0] != name:
                self._close()
            self._close()

    def _begin(self, name: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in ENDED_BY.get(name, ()):
            self._close()
        _, zone, region = self._open[-1]
        titled = name == "header" and region  # the header of an article holds its title
        furniture = (name in SURROUNDING and not titled) or (name not in ("html", "body", "main") and _is_furniture(attributes))
        if furniture:
            self.parents.append(zone)
            zone = len(self.parents) - 1
            self.around[zone] = name in AROUND
            if name in AROUND and not region:
                self.lines.append(Line("", 0, zone))
        if name in ("article", "main"):
            self.regions.append(Region(name, region, zone, furniture))
            self.spans.append([len(self.lines), len(self.lines)])
            region = len(self.regions) - 1
        self._open.append((name, zone, region))
        self._opened[name] = self._opened.get(name, 0) + 1
        self._heading = name in HEADINGS

    def _read(self, page: str) -> None:
        at = 0
        skipped, depth, level = "", 0, 0  # the element left out, how often it is open, and the blocks around it
        while found := _MARKUP.search(page, at):
            if not skipped:
                self._add(page[at:found.start()])
            at = found.end()
            if not found[2]:
                continue
            closing, name, attributes = found[1], found[2].lower(), found[3]
            if name in RAW:
                if not closing:
                    end = _RAW_ENDS[name].search(page, at)
                    at = end.start() if end else len(page)
                continue
            empty = name in VOID or attributes.endswith("/")
            if name == skipped:
                depth += -1 if closing else not empty
                if not depth:
                    skipped = ""
                    while len(self._open) > level:
                        self._close()
            elif name in INLINE or name in EMBEDDED:
                if skipped:
                    continue
                if name == "br":
                    self._text.append(" ")
                elif name == "a":
                    self._in_link = not closing
                if not closing and not empty and (name in EMBEDDED or _is_furniture(attributes)):
                    skipped, depth, level = name, 1, len(self._open)
            elif skipped:
                if not closing and not empty:
                    self._open.append((name, *self._open[-1][1:]))
                    self._opened[name] = self._opened.get(name, 0) + 1
                elif closing and self._opened.get(name):
                    while len(self._open) > level and self._open[-1][0] != name:
                        self._close()
                    if len(self._open) > level:
                        self._close()
                    else:  # never closed: it ends with the block around it
                        skipped = ""
                        self._end_line()
                        self._close_named(name)
            else:
                self._end_line()
                if closing:
                    self._close_named(name)
                elif not empty:
                    self._begin(name, attributes)
        if not skipped:
            self._add(page[at:])

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            if self._in_link:
                self._linked += len(text)

    def dropped_zones(self) -> list[bool]:
        """Which zones are left out: all but those around <main> and the longest article.

        On pages without either, zones that hold most of the text stay, except those of AROUND.
        """
        length = [0, *accumulate(len(line.text) for line in self.lines)]
        marked = [(length[end] - length[begin], r) for (begin, end), r in zip(self.spans[1:], self.regions[1:])]
        articles = [m for m in marked if m[1].name == "article"]
        articles = [m for m in articles if not m[1].furniture] or articles
        held = [r for _, r in marked if r.name == "main"]
        if articles:
            held.append(max(articles, key=lambda m: m[0])[1])
        kept = [True] + [False] * (len(self.parents) - 1)
        for region in held:
            zone = region.zone
            while not kept[zone]:
                kept[zone] = True
                zone = self.parents[zone]
        if not held:
            size = [0] * len(kept)
            for line in self.lines:
                size[line.zone] += len(line.text)
            for zone in range(len(size) - 1, 0, -1):
                size[self.parents[zone]] += size[zone]
            kept = [2 * s > length[-1] and not self.around[zone] for zone, s in enumerate(size)]
        dropped = [False] * len(kept)
        for zone in range(1, len(kept)):
            dropped[zone] = dropped[self.parents[zone]] or not kept[zone]
        return dropped


def _is_furniture(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    for name in " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & FURNITURE and words <= FURNITURE | NEUTRAL:
            return True
    return False


def _windows(weights: list[int]) -> list[int]:
    """The sum of the weights of each line and those after it in its window."""
    total = [0, *accumulate(weights)]
    return [total[min(i + WINDOW, len(weights))] - total[i] for i in range(len(weights))]


def _stretches(weights: list[int]) -> list[tuple[int, int, int, int]]:
    """(start, end, weight, weight of the densest window) of the stretches between windows without text."""
    found, start, total, most = [], None, 0, 0
    for i, window in enumerate([*_windows(weights), 0]):
        # From the surge on, text goes on until a whole window of lines has none.
        if start is None and i < len(weights) and weights[i]:
            start, total, most = i, 0, 0
        if start is not None:
            if not window:
                found.append((start, i, total, most))
                start = None
            else:
                total, most = total + weights[i], max(most, window)
    return found


def _densest_region(page: Page, lengths: list[int]) -> int:
    """The innermost region with at least half of the page's dense text; articles are not searched for inner ones."""
    windows = _windows(lengths)
    dense = [n if max(windows[max(0, i - WINDOW + 1):i + 1]) >= DENSE else 0 for i, n in enumerate(lengths)]
    total = [0, *accumulate(dense if any(dense) else lengths)]
    mass = [total[end] - total[begin] for begin, end in page.spans]
    fullest: dict[int, int] = {}
    for i, region in enumerate(page.regions[1:], 1):
        if region.parent not in fullest or mass[i] > mass[fullest[region.parent]]:
            fullest[region.parent] = i
    at = 0
    while page.regions[at].name != "article" and at in fullest and 0 < mass[0] <= 2 * mass[fullest[at]]:
        at = fullest[at]
    return at


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line feeds; empty if there is none."""
    read = Page(page or "")
    dropped = read.dropped_zones()
    region = _densest_region(read, [0 if dropped[line.zone] else len(line.text) for line in read.lines])
    begin, end = read.spans[region]
    whole = read.regions[region].name == "article"
    texts, weights = [], []
    for line in read.lines[begin:end]:
        if not dropped[line.zone]:
            if line.text:
                texts.append(line.text)
                weights.append(len(line.text) if whole else line.unlinked)
        elif not line.text:
            texts += [""] * WINDOW
            weights += [0] * WINDOW
    found = _stretches(weights)
    longest = max(found, key=lambda s: s[2], default=None)
    dense = [s for s in found if s[3] >= DENSE or s is longest]
    return "\n".join(t for t in texts[dense[0][0]:dense[-1][1]] if t) if dense else ""


def extracted(page: Column) -> Column:
    """The main text of each page; empty for null pages and pages without text."""
    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return run(page)
