"""Toxicity scores from weak supervision.

Labelled texts give a lexicon: beginnings of words that stand in many more toxic texts than
others. Each entry is a voter, and so are patterns over the whole text. With the given labels as
strong evidence, a label model estimates how reliable the voters are and which say the same thing,
and a linear classifier of what the text votes is trained on its posterior labels. Scores use the text only.

The voters and the classifier are fitted on a bounded sample of labelled texts (``TRAIN_ROWS``);
every text is scored. Null and empty texts get the score of a text without any hit. Without
labelled texts of both kinds nothing is toxic and every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.label_model import ABSTAIN, YES, fit_label_model, fit_linear, sigmoid
from tripwise.llm.storage import stored

TRAIN_ROWS = 20_000
LEXICON = 256
#: How often a given label is right. The voters can overrule one only together.
LABEL_RELIABILITY = 0.9999
LEAST_TEXTS = 4
#: Texts whose entries are counted at a time, to bound memory.
COUNTED_TEXTS = 500
STARTS = (4, 5, 6)
_GAPS = re.compile(r"[\W\d_]+")


def normalised(text: str | None) -> str:
    """Lower-case letters in words, each after one space and before another."""
    return f" {_GAPS.sub(' ', (text or '').lower()).strip()} "


def entries_of(text: str | None) -> set[str]:
    """The whole words of a text and the beginnings of its words, each after a space."""
    words = set(normalised(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STARTS if len(w) >= n}


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with the weights of the linear classifier: the bias first, then one for
    each entry, then one for each pattern of :func:`patterns_of`."""

    entries: tuple[str, ...]
    weights: tuple[float, ...]


def patterns_of(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Patterns over a whole text: two entries or more, and entries beyond one in 200 words."""
    n = hits.sum(axis=1)
    return np.column_stack([n >= 2, n * 200 > words]).astype(np.int8)


class _Hits:
    def __init__(self, entries: tuple[str, ...]):
        self.size = len(entries)
        self.automaton = ahocorasick.Automaton()
        for i, entry in enumerate(entries):
            self.automaton.add_word(entry, i)
        self.automaton.make_automaton()

    def __call__(self, texts) -> tuple[np.ndarray, np.ndarray]:
        hits, words = np.zeros((len(texts), self.size), np.int8), np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            text = normalised(text)
            words[row] = text.count(" ") - 1
            for _, i in self.automaton.iter(text):
                hits[row, i] = 1
        return hits, words


def _count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (b.iloc[at:at + COUNTED_TEXTS] for b in batches
                  for at in range(0, len(b), COUNTED_TEXTS)):
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(entries_of(text))
        names = list(counts[1])
        rest = list(counts[0].keys() - counts[1].keys())
        yield pd.DataFrame({"entry": names + rest,
                            "toxic": [counts[1][x] for x in names + rest],
                            "clean": [counts[0][x] for x in names + rest]})


def mine_lexicon(train: DataFrame, toxic: int, clean: int) -> tuple[str, ...]:
    """The entries that tell toxic texts best, an entry and its own beginning counted once."""
    rate = F.log((F.col("t") + 0.5) / (toxic + 1.0)) - F.log((F.col("c") + 0.5) / (clean + 1.0))
    counts = train.mapInPandas(_count_entries, "entry string, toxic long, clean long").groupBy(
        "entry").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    best = counts.where(F.col("t") >= LEAST_TEXTS).withColumn("rate", rate).where(
        "rate > 2").withColumn("score", F.col("rate") * F.col("t")).orderBy(
        F.desc("score"), F.length("entry"), "entry").limit(4 * LEXICON).collect()
    kept: dict[str, int] = {}
    for row in best:
        nested = (k for k in kept if k.startswith(row["entry"].rstrip())
                  or row["entry"].startswith(k.rstrip()))
        if len(kept) < LEXICON and not any(kept[k] >= row["t"] for k in nested):
            kept[row["entry"]] = row["t"]
    return tuple(kept)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel | None:
    """Fit on ``labelled`` (``text, toxic``), which is read several times.

    None if only one of the two labels occurs.
    """
    train = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select(
        "text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    entries = mine_lexicon(train, sizes[1], sizes[0])
    if not entries:
        return None
    votes, given, counts = _vote_patterns(train, entries)
    ballots = np.where(votes == 1, YES, ABSTAIN)
    known = np.where(given, 1, -1) * np.log(LABEL_RELIABILITY / (1 - LABEL_RELIABILITY))
    label_model = fit_label_model(ballots, counts, start=sigmoid(known), known=known)
    return ToxicityModel(entries, tuple(float(x) for x in fit_linear(
        votes.astype(float), sigmoid(label_model.log_odds(ballots) + known), counts, ridge=0.3)))


def _vote_patterns(train: DataFrame, entries: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Distinct votes over the bounded training rows, with the given labels and their counts."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = _Hits(entries)
        for batch in batches:
            hits, words = find(batch["text"])
            packed = np.packbits(np.column_stack([hits, patterns_of(hits, words)]), axis=1)
            yield pd.DataFrame({"votes": [x.tobytes() for x in packed],
                                "toxic": batch["toxic"]})

    rows = train.mapInPandas(vote, "votes binary, toxic int").groupBy(
        "votes", "toxic").count().collect()
    packed = np.stack([np.frombuffer(bytes(r["votes"]), np.uint8) for r in rows])
    return (np.unpackbits(packed, axis=1)[:, : len(entries) + 2],
            np.array([r["toxic"] == 1 for r in rows]),
            np.array([r["count"] for r in rows], float))


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Probability that a text is toxic."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find, weights = _Hits(model.entries), np.array(model.weights)
        for texts in batches:
            hits, words = find(texts)
            yield pd.Series(sigmoid(weights[0] + np.column_stack(
                [hits, patterns_of(hits, words)]) @ weights[1:]))

    return score(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of about ``rows`` labelled documents, stored; all if fewer.

    The sample is drawn from the labels alone, by hash of the id, so its size is bounded however
    many there are, and it meets the texts by a broadcast. Of repeated labels the highest counts.
    """
    one = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    cut = int(min(1.0, rows / max(one.count(), 1)) * 1_000_000)
    drawn = one.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < cut)
    return stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"),
                  "labelled-texts")
