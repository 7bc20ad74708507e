"""License notices in texts, exact and with small edits.

Exact notices are places where the words of a phrase stand next to each other. The fuzzy search
looks for longer notices with up to ``k`` edits: a notice cut into ``k + 1`` parts keeps one part
whole, so exact searches for the parts find every candidate place, and bounded-error matching
around each candidate checks the edits and gives the span. The word that names the license bears
no edits, since short names turn into each other by a few. Some notices still differ by no more
than ``k`` edits, so of different licenses found at one place only the closest counts.

Texts are lower-cased in A-Z and read as words of ASCII letters and digits and any other
characters beyond ASCII; null and empty texts have no words and no notices.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose exact occurrences count, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Longer notices that the fuzzy search looks for, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license": "mpl",
    "licensed under the bsd license": "bsd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
#: Words that name a license and must stand in the text as they are.
NAMES = frozenset("apache bsd gnu mit mozilla nc sa".split())
EDITS = 3

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122
                  else 32 for c in range(256))

SCHEMA = ("struct<n_words:bigint, exact:array<struct<label:string,first:int,words:int>>, "
          "fuzzy:array<struct<label:string,first:int,last:int,edits:int>>>")


def seeds_of(notice: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` parts of about the same length with their offsets."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


def _bounded(notice: str, edits: int) -> regex.Pattern:
    """The notice with up to ``edits`` edits before its name, and as many after it."""
    parts, held = [], ""
    for word in regex.split("( )", notice):
        if word in NAMES:
            parts += [held, word]
            held = ""
        else:
            held += word
    return regex.compile("(?b)" + "".join(
        f"(?<![^ ]){p}(?![^ ])" if p in NAMES else f"(?:{regex.escape(p)}){{e<={edits}}}"
        for p in [*parts, held] if p))


class NoticeFinder:
    def __init__(self, phrases=None, notices=None, edits: int = EDITS):
        self.phrases = [(p.split(), label) for p, label in (phrases or PHRASES).items()]
        self.edits = edits
        self.fuzzy = [(n, label, seeds_of(n, edits), _bounded(n, edits)) for n, label in
                      (NOTICES if notices is None else notices).items()]

    def scan(self, text: str | None) -> tuple:
        words = (text or "").encode("utf-8").translate(_TO_WORDS).split()
        joined = b" ".join(words).decode("utf-8")
        return len(words), self._exact(joined), self._fuzzy(joined)

    def _exact(self, joined: str) -> list[tuple]:
        found, padded = [], f" {joined} "
        for words, label in self.phrases:
            phrase = f" {' '.join(words)} "
            at, counted, before = padded.find(phrase), 0, 0
            while at >= 0:
                before += padded.count(" ", counted, at)
                counted = at
                found.append((label, before, len(words)))
                at = padded.find(phrase, at + 1)
        return sorted(found, key=lambda x: (x[1], x[0]))

    def _fuzzy(self, joined: str) -> list[tuple]:
        found = []
        for notice, label, seeds, pattern in self.fuzzy:
            done = -1
            for low in sorted({max(0, at - offset - self.edits) for offset, seed in seeds
                               for at in _places(joined, seed)}):
                if low < done:
                    continue
                high = low + len(notice) + 3 * self.edits
                m = pattern.search(joined, low, high)
                if m and sum(m.fuzzy_counts) <= self.edits:
                    found.append((sum(m.fuzzy_counts), m.start(), m.end(), label, notice))
                    done = m.end() - self.edits
        places = {(label, joined.count(" ", 0, start + 1), joined.count(" ", 0, end - 1), edits)
                  for edits, start, end, label, _ in self._closest(joined, found)}
        return sorted(places, key=lambda x: (x[1], x[0], x[2], x[3]))

    def _closest(self, joined: str, found: list[tuple]) -> list[tuple]:
        """``found`` without matches where another license matches with fewer edits.

        An exact phrase rules out the notices of other licenses that do not contain it. Matches
        that share no more letters than edits can add stand at different places.
        """
        if not any(x[0] for x in found):
            return found
        phrases = [(at, at + len(phrase), label, phrase) for phrase, label in (
            (" ".join(words), label) for words, label in self.phrases)
            for at in _places(f" {joined} ", f" {phrase} ")]
        kept = []
        for match in sorted(found):
            edits, start, end, label, notice = match
            others = [(a, b) for fewer, a, b, other, _ in kept if fewer < edits and other != label]
            others += [(a, b) for a, b, other, phrase in phrases
                       if edits and other != label and phrase not in notice]
            if all(min(b, end) - max(a, start) <= self.edits for a, b in others):
                kept.append(match)
        return kept


def _places(text: str, part: str) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_licenses(docs: DataFrame, text: str = "text", found: str = "licenses") -> DataFrame:
    """``docs`` with a struct of the word count, exact notices and fuzzy notices.

    Places are word numbers from 0. An existing column of that name is replaced.
    """

    @F.pandas_udf(SCHEMA)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder()
        for texts in batches:
            yield pd.DataFrame([finder.scan(t) for t in texts],
                               columns=["n_words", "exact", "fuzzy"])

    return docs.withColumn(found, scan(F.col(text)))
