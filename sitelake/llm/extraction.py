"""Main texts of web pages, by boosted trees over the elements of each page.

The trees say for each block element how likely it belongs to the main text.
The choice for a page then respects its hierarchy: an element can enter the
main text and one inside can leave it again, but nothing comes back within
what was left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelake.llm import boosting, layouts

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees.
UNSEEN = frozenset("head script style template noscript title textarea select svg".split())
#: Elements that can stand in a head; any other ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that end where another of the same kind starts.
REPEATED = frozenset("li dt dd tr td th option p".split())
GOOD = frozenset("article main content post entry story body text blog news".split())
BAD = frozenset("nav menu header footer sidebar aside ad ads advert advertisement banner promo sponsor cookie notice popup modal "
                "form comment comments reply discussion related links share social newsletter subscribe breadcrumb widget "
                "login search button".split())
#: Made-up pages that the trees learn from.
TRAINING_PAGES = 1000


#: Elements that hold text alone, up to their own end tag.
RAW = frozenset("script style textarea title".split())
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_UNQUOTED = re.compile(r"""[^'">]*+""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def _tag_end(html: str, at: int) -> int:
    """Where the tag that starts before ``at`` ends: at the next ``>`` outside quotes, or else at the very next one."""
    first = html.find(">", at)
    while True:
        at = _UNQUOTED.match(html, at).end()
        if at >= len(html):
            return first
        if html[at] == ">":
            return at
        if html[at - 1] in "= \t\n\r\f":
            closing = html.find(html[at], at + 1)
            if closing < 0:
                return first
            at = closing
        at += 1


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """The parts of a page in order: ``text``, ``start`` and ``end`` tags with their name, and text or attributes.

    Every step moves past what it read, so broken pages take no longer than
    others. A ``<`` that starts no tag is text, and so is the rest of a page
    after one that nothing closes, unless it is a tag that was cut off.
    """
    at, last = 0, html.rfind(">")
    while at < len(html):
        tag = html.find("<", at)
        if tag < 0:
            yield "text", "", html[at:]
            return
        if tag > at:
            yield "text", "", html[at:tag]
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        closes = html.startswith("</", tag)
        name = _NAME.match(html, tag + 1 + closes)
        if name is None and html[tag + 1:tag + 2] not in ("", "/", "!", "?"):
            yield "text", "", "<"
            at = tag + 1
        elif tag > last:
            rest = html[tag:]
            if len(rest.split(None, 1)) > 1 and "=" not in rest:
                yield "text", "", rest
            return
        elif name is None:
            at = html.find(">", tag) + 1
        else:
            end = _tag_end(html, name.end()) if not closes else html.find(">", tag)
            at, tag_name = end + 1, name[0].lower()
            yield "end" if closes else "start", tag_name, html[name.end():end]
            if not closes and tag_name in RAW:
                raw = re.compile(f"</{tag_name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = raw.start() if raw else len(html)


class Page:
    """The block elements of a page and its runs of text, in page order."""

    def __init__(self, html: str) -> None:
        self.parent, self.tags, self.names, self.kept, self.unseen = [-1], ["#page"], [()], [0], [False]
        self.open, self.runs, self.links, self.fresh = [0], [], 0, True
        self.opened: Counter = Counter()
        self.body = False
        for kind, tag, content in markup(html):
            if kind == "text":
                self.handle_data(unescape(content))
            elif kind == "end":
                self.handle_endtag(tag)
            else:
                self.handle_starttag(tag, content)

    def start_body(self) -> None:
        """Open the elements that pages may leave out before their first content."""
        if self.opened["html"] == 0:
            self.handle_starttag("html", "")
        self.handle_starttag("body", "")

    def handle_starttag(self, tag: str, content: str) -> None:
        if tag == "body" or self.tags[self.open[-1]] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if not self.body and tag not in IN_HEAD and tag not in ("html", "head", "body"):
            self.start_body()
        self.body |= tag == "body"
        if tag in INLINE:
            self.links += tag == "a"
        elif tag == "br" or tag == "wbr":
            self.handle_data(" " if tag == "br" else "")
        elif tag not in VOID:
            if self.tags[self.open[-1]] == "p" or tag in REPEATED and self.tags[self.open[-1]] == tag:
                self.opened[self.tags[self.open.pop()]] -= 1
            attrs = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(content)}
            names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
            self.kept.append(int(attrs.get("data-kept") or self.kept[self.open[-1]]) if attrs.get("data-kept") in ("0", "1")
                             else self.kept[self.open[-1]])
            self.unseen.append(self.unseen[self.open[-1]] or tag in UNSEEN)
            self.parent.append(self.open[-1])
            self.tags.append(tag)
            self.names.append((tag, *re.findall("[a-z]+", names)))
            self.open.append(len(self.tags) - 1)
            self.opened[tag] += 1
            self.links, self.fresh = 0, True

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif tag not in VOID and self.opened[tag]:
            ended = None
            while ended != tag:
                ended = self.tags[self.open.pop()]
                self.opened[ended] -= 1
            self.links, self.fresh = 0, True

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self.handle_endtag("head")
        if self.unseen[self.open[-1]]:
            return
        if not self.body and data.strip():
            self.start_body()
        node = self.open[-1]
        if self.fresh:
            self.runs.append((node, [], [0]))
            self.fresh = False
        self.runs[-1][1].append(data)
        self.runs[-1][2][0] += len(data) * (self.links > 0)

    def features(self) -> np.ndarray:
        """Per element: depth, text density of its subtree, attribute words, and how it compares with its siblings."""
        n = len(self.tags)
        own, linked, elements, paragraphs, children = (np.zeros(n) for _ in range(5))
        for node, parts, links in self.runs:
            own[node] += sum(len(p) for p in parts)
            linked[node] += links[0]
        chars = own.copy()
        elements += 1
        paragraphs += [t == "p" for t in self.tags]
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            chars[up] += chars[k]
            linked[up] += linked[k]
            elements[up] += elements[k]
            paragraphs[up] += paragraphs[k]
            children[up] += 1
        parent = np.array(self.parent)
        depth, good, bad, above_good, above_bad = (np.zeros(n) for _ in range(5))
        for k in range(1, n):
            up = parent[k]
            good[k], bad[k] = (sum(w in words for w in self.names[k]) for words in (GOOD, BAD))
            if self.tags[k] == "body":
                good[k] = 0
            depth[k] = depth[up] + 1
            above_good[k] = good[k] > 0 or above_good[up]
            above_bad[k] = bad[k] > 0 or above_bad[up]
        most = np.zeros(n)
        np.maximum.at(most, parent[1:], chars[1:])
        total = max(chars[0], 1)
        return np.stack([
            depth, np.log1p(chars), chars / elements, linked / np.maximum(chars, 1), np.log1p(paragraphs), children, good, bad,
            above_good, above_bad, chars / total, chars / np.maximum(chars[parent], 1), chars / np.maximum(most[parent], 1),
            children[parent], np.log1p(paragraphs[parent]), np.log1p(own)], axis=1)

    def text(self, margins: np.ndarray) -> str:
        """The runs of the most likely consistent choice of elements, joined by blank lines."""
        n = len(self.tags)
        margins = np.clip(margins, -8, 8).tolist()
        outside, inside, left = [0.0] * n, margins[:], [0.0] * n
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            outside[up] += max(outside[k], inside[k])
            inside[up] += max(inside[k], left[k])
            left[up] += left[k]
        state = [0] * n
        for k in range(1, n):
            above = state[self.parent[k]]
            state[k] = 2 if above == 2 else (1 if inside[k] > left[k] else 2) if above else int(inside[k] > outside[k])
        blocks = (" ".join("".join(parts).split()) for node, parts, _ in self.runs if state[node] == 1)
        return "\n\n".join(b for b in blocks if b)


@lru_cache(maxsize=1)
def trained(pages: int = TRAINING_PAGES) -> boosting.Trees:
    """Trees trained on made-up layouts, whose main text is known."""
    rng = Random(0)
    made = [Page(layouts.page(rng)) for _ in range(pages)]
    return boosting.fit(np.concatenate([p.features() for p in made]), np.concatenate([p.kept for p in made]).astype(float))


def main_texts(htmls: Iterable[str | None], trees: boosting.Trees) -> list[str]:
    pages = [Page(h or "") for h in htmls]
    if not pages:
        return []
    margins = trees.margins(np.concatenate([p.features() for p in pages]))
    ends = np.cumsum([len(p.tags) for p in pages])[:-1]
    return [p.text(m) for p, m in zip(pages, np.split(margins, ends))]


def main_text(html: Column, trees: boosting.Trees | None = None) -> Column:
    """The main text of a page: its blocks in page order, with blank lines between them.

    Character references are decoded and white space in a block becomes one
    space. NULL, empty and broken pages give what text they have, or none.
    """
    trees = trees or trained()

    @F.pandas_udf("string")
    def texts(htmls: pd.Series) -> pd.Series:
        return pd.Series([t for at in range(0, len(htmls), 256) for t in main_texts(htmls.iloc[at:at + 256], trees)], dtype=object)

    return texts(html)
