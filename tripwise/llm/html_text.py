"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block elements. The first pass decides each block by its share
of linked text, its length and its share of stop words; short blocks stay undecided. Standing in
an article or in an element named like one speaks for a block, but does not decide it. The second
pass decides the others by their neighbours. Blocks in menus, page headers, footers, side bars,
notices, adverts, forms and reader comments do not belong to the text.

Forms and names such as ``has-sidebar`` can also stand around a whole article. Their blocks are
therefore kept apart by how many such wrappers they stand in, and the text is taken from the
outermost depth that holds main content.

A class such as ``comments`` always speaks against an element. One that only contains such a word,
as ``ad-free`` does, gives way to a class that names the text, such as ``entry-content``, and to a
page without any other text.

Null and empty pages give the empty text. A comment or tag that never ends takes the rest of the
page. Pages are split over tasks by Spark; each is parsed on its own, in time that grows with its
length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset(
    "aside button dialog footer head iframe menu nav noscript object option script select "
    "style svg template textarea title".split())
MAIN_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DROPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split())
#: Words of class names and ids that mark what is around an article.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted recommended related search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar widget"
    .split())
#: Those that also name the layout around an article.
LAYOUT_NAMES = frozenset("ads banner nav navbar sidebar".split())
MAIN_NAMES = frozenset("article articlebody content entry main post story".split())
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from had has have he her his in is it its not of on or she "
    "that the their they this to was were which with you "
    "auf das dem den der des die ein eine für im ist mit nicht sich sie sind und von zu "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con del el es ella las lo los más no para por se su una y".split())

LINKED_SHARE = 0.5
SHORT_CHARS = 70
LONG_CHARS = 200
STOP_LOW, STOP_HIGH = 0.15, 0.30
#: With a smaller share on the whole page its language is taken as unknown, and length decides.
STOP_KNOWN = 0.03

GOOD, BAD, OPEN = 1, 0, None
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORDS = re.compile(r"[^\W\d_]+")
_TAG_START = re.compile("<[A-Za-z/!?]")


def _kind(tag: str, attrs: list, in_main: bool) -> str | None:
    """What an element holds.

    ``drop``: nothing of the text; ``apart``: nothing, unless an article stands in it; ``doubt``:
    the same, unless no other text is found; ``wrap``: nothing, unless the page has no text outside;
    ``article``, ``main`` or ``named``: the text.
    """
    if tag in DROPPED_TAGS or (tag == "header" and not in_main):
        return "drop"
    found = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
    role = found.get("role", "").lower()
    if "hidden" in found or role in DROPPED_ROLES and not (tag == role == "form"):
        return "drop"
    if tag in MAIN_TAGS or role == "main":
        return "article" if tag == "article" and role != "main" else "main"
    if tag in ("body", "html"):
        return None
    classes = [{p.lower() for p in _NAME_PARTS.findall(c)}
               for c in f"{found.get('class', '')} {found.get('id', '')}".split()]
    names = set().union(*classes)
    may_name = tag in ("div", "section", "td")
    if names & DROPPED_NAMES:
        whole = any(len(c) == 1 and c & DROPPED_NAMES for c in classes)
        if may_name and not whole and any(
                c & MAIN_NAMES and not c & DROPPED_NAMES for c in classes):
            return "named"
        if tag in BLOCK_TAGS and not names & DROPPED_NAMES - LAYOUT_NAMES:
            return "wrap"
        return "apart" if whole else "doubt"
    if tag == "form":
        return "wrap"
    return "named" if may_name and names & MAIN_NAMES else None


class _Place(NamedTuple):
    """Where a text stands. ``in_main`` counts from the innermost wrapper on."""

    dropped: bool = False
    apart: bool = False
    doubt: bool = False
    in_main: bool = False
    depth: int = 0
    link: bool = False
    heading: bool = False

    def inside(self, tag: str, kind: str | None) -> _Place:
        if kind == "drop":
            return self._replace(dropped=True)
        if kind in ("apart", "doubt", "wrap"):
            return self._replace(apart=self.apart or kind == "apart", in_main=False,
                                 doubt=self.doubt or kind == "doubt", depth=self.depth + 1)
        if kind == "main":
            return self._replace(apart=False, doubt=False, in_main=True, depth=0)
        if kind == "article":
            return self._replace(apart=False, doubt=False, in_main=True)
        if kind == "named":
            return self._replace(in_main=True)
        if tag == "a":
            return self._replace(link=True)
        return self._replace(heading=True) if tag in HEADING_TAGS else self


class _Blocks(HTMLParser):
    """Collects (text, linked characters, is in main, is heading, depth) of every block to judge.

    Blocks in elements of a doubtful name are collected apart from the others. Open elements are
    counted by name, and open blocks listed, so that no tag searches all open elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool, int]] = []
        self.doubtful: list[tuple[str, int, bool, bool, int]] = []
        self.stack: list[tuple[str, _Place]] = []
        self.open: Counter[str] = Counter()
        self.open_blocks: list[str] = []
        self.place = _Place()
        self.parts: list[str] = []
        self.linked = 0

    def flush(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                blocks = self.doubtful if self.place.doubt else self.blocks
                blocks.append((text, self.linked, self.place.in_main, self.place.heading,
                               self.place.depth))
            self.parts = []
        self.linked = 0

    def _close(self, tag: str):
        while self.stack:
            name, self.place = self.stack.pop()
            self.open[name] -= 1
            if name in BLOCK_TAGS:
                self.open_blocks.pop()
            if name == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in BLOCK_TAGS:
            self.flush()
            if implied := self._implied(tag):
                self._close(implied)
        if tag not in VOID_TAGS:
            self.stack.append((tag, self.place))
            self.open[tag] += 1
            if tag in BLOCK_TAGS:
                self.open_blocks.append(tag)
            self.place = self.place.inside(tag, _kind(tag, attrs, self.place.in_main))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _implied(self, tag: str) -> str | None:
        """The element that this start tag ends: an open paragraph, or the item before it."""
        if tag == "body":
            return "head" if self.open["head"] else None
        last = self.open_blocks[-1] if self.open_blocks else None
        ends = last == "p" or (last == tag and tag in ("li", "dt", "dd", "tr", "td", "th"))
        return last if ends else None

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        if self.open[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not (self.place.dropped or self.place.apart):
            self.parts.append(data)
            if self.place.link:
                self.linked += len(data.strip())

    def close(self):
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""
        super().close()
        self.flush()


def _stop_words(text: str) -> tuple[int, int]:
    """How many words are stop words, and how many there are."""
    words = _WORDS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def _first_label(text: str, linked: int, in_main: bool, heading: bool, share: float):
    if linked > LINKED_SHARE * len(text):
        return BAD
    if heading or len(text) < SHORT_CHARS:
        return OPEN
    if share >= STOP_HIGH or (share >= STOP_LOW and len(text) >= LONG_CHARS):
        return GOOD
    if share >= STOP_LOW or len(text) >= LONG_CHARS:
        return GOOD if in_main else OPEN
    return OPEN if in_main else BAD


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    html = html or ""
    unended = _TAG_START.search(html, html.rfind(">") + 1)
    parser = _Blocks()
    parser.feed(html[:unended.start()] if unended else html)
    parser.close()
    blocks, labels = _judged(parser.blocks)
    if parser.doubtful and not any(label == GOOD or b[2] for label, b in zip(labels, blocks)):
        doubtful = _judged(parser.doubtful)
        if GOOD in doubtful[1]:
            blocks, labels = doubtful
    depth = _text_depth(labels, blocks)
    labels = [label for label, b in zip(labels, blocks) if b[4] <= depth]
    blocks = [b for b in blocks if b[4] <= depth]
    return "\n".join(b[0] for b, keep in zip(blocks, _settle(labels, blocks)) if keep)


def _judged(blocks: list) -> tuple[list, list]:
    """``blocks`` and their labels of the first pass."""
    counts = [_stop_words(b[0]) for b in blocks]
    known = sum(c[0] for c in counts) >= STOP_KNOWN * sum(c[1] for c in counts)
    return blocks, [_first_label(*b[:4], stops / max(1, words) if known else STOP_LOW)
                    for b, (stops, words) in zip(blocks, counts)]


def _text_depth(labels: list, blocks: list) -> int:
    """In how many wrappers the main text stands.

    That is the least depth with good text in an article, unless there is more good text outside;
    without good text, the least depth with an article or else with anything but links.
    """
    good, in_main = Counter(), Counter()
    for label, (text, _, main, _, depth) in zip(labels, blocks):
        if label == GOOD:
            good[depth] += len(text)
            in_main[depth] += len(text) * main
    if good:
        first = min(good)
        marked = min((d for d, n in in_main.items() if n), default=first)
        return marked if in_main[marked] > sum(
            n for d, n in good.items() if d < marked) else first
    left = [b for label, b in zip(labels, blocks) if label != BAD]
    return min((b[4] for b in left if b[2]), default=min((b[4] for b in left), default=0))


def _nearest(labels: list, counts: list[bool]) -> tuple[list, list]:
    """For each block the places of the nearest decided blocks above and below that count."""
    n = len(labels)
    before, after = [None] * n, [None] * n
    for out, places in ((before, range(n)), (after, reversed(range(n)))):
        last = None
        for i in places:
            out[i] = last
            last = i if labels[i] is not None and counts[i] else last
    return before, after


def _settle(labels: list, blocks: list) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided neighbours.

    If they differ, the nearer one counts; at equal distance the one above, and for a
    heading the one below.
    A page without any decided block keeps what is undecided.

    Where an article holds good text, its undecided blocks go only if they stand between two bad
    ones, and those outside it, except headings, have only neighbours outside; without any, they go.
    An article without good text keeps what is undecided.
    """
    marked = any(b[2] and label == GOOD for b, label in zip(blocks, labels))
    everywhere = _nearest(labels, [True] * len(labels))
    outside = _nearest(labels, [not b[2] for b in blocks]) if marked else everywhere
    out = []
    for i, label in enumerate(labels):
        if label is None and blocks[i][2]:
            label = BAD if marked and labels[max(0, i - 1):i + 2] == [BAD, OPEN, BAD] else GOOD
        elif label is None:
            before, after = everywhere if blocks[i][3] else outside
            a, b = before[i], after[i]
            if a is None and b is None:
                label = BAD if marked else GOOD
            elif a is None or b is None:
                label = labels[b if a is None else a]
            else:
                label = labels[b] if blocks[i][3] or b - i < i - a else labels[a]
        out.append(bool(label))
    return out


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text``; an existing column of that name is replaced."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)

    return pages.withColumn(text, extract(F.col(html)))
