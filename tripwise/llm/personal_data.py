"""Personal data in texts by weak supervision.

Strict patterns find e-mail and IP addresses, card and phone numbers; what they find always
counts. A wide pattern proposes more candidates: secrets, loosely written numbers and addresses.
Labelers vote on those by their form, by lists of cue words and by the characters around them;
expectation-maximisation estimates the labelers' reliabilities, and a linear classifier trained on
the posterior accepts or drops each candidate. Everything runs as DataFrame functions; only the
table of distinct vote patterns comes to the driver.

Places count code points, ends are exclusive. Null and empty texts have no spans. The patterns use
possessive repeats and start only where a run starts, and no step copies what earlier steps found,
so that long texts full of numbers do not slow down.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.label_model import ABSTAIN, NO, YES, fit_label_model, fit_linear, sigmoid
from tripwise.llm.storage import stored
from tripwise.llm.text import text_of

KINDS = ("email", "ip", "card", "phone")
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_SINGLE = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
PATTERNS = {
    "email": f"(?:\\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\\.{_LABEL}++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
#: Cue words before personal data and credentials.
CUES = ("token password passwd secret key login contact phone tel mobile fax email mail card "
        "account iban address call").split()
_NUMBERS = "[0-9A-Fa-f]{12,}+|\\(?[0-9]{3}\\)?[ .-][0-9]{3}[ .-][0-9]{4}"
_SPELLED = "[A-Za-z0-9._-]{1,64}+ ?[(\\[]at[)\\]] ?[A-Za-z0-9.-]{1,64}+"
WIDE, WIDE_NUMBERS = (f"(?<![A-Za-z0-9])(?:{p})(?![A-Za-z0-9])" for p in (
    f"{_NUMBERS}|{_SPELLED}", _NUMBERS))
_SPAN = "array<struct<start:int,end:int,match:string,before:string>>"
CONTEXT = 24
#: Values that running totals add up at a time, and characters in a piece of text.
STEP = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number the result of combining it with all before it, from 0 on.

    An array grows by copying, so the values are taken in short stretches, each of which starts
    from the last result of the one before.
    """

    def last(a):
        return F.element_at(a, -1)

    def stretch(done, values, at):
        return F.array_append(done, F.aggregate(
            F.slice(values, at, STEP), F.array(last(last(done))),
            lambda a, x: F.array_append(a, combine(last(a), x))))

    stretches = _with(values, lambda v: F.aggregate(
        F.sequence(F.lit(1), F.size(v), F.lit(STEP)), F.array(F.array(F.lit(0))),
        lambda done, at: stretch(done, v, at)))
    return F.flatten(F.transform(stretches, lambda a: F.slice(a, 2, STEP)))


def _located(matches: Column, gaps: Column) -> Column:
    """The places of matches, from the texts between them."""

    def spans(gaps, ends):
        return F.transform(matches, lambda match, i: F.struct(
            (F.get(ends, i) - F.length(match)).alias("start"), F.get(ends, i).alias("end"),
            match.alias("match"), F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before")))

    def located(gaps):
        lengths = F.transform(matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
        return _with(_running(lengths, lambda a, x: a + x), lambda ends: spans(gaps, ends))

    return F.when(F.size(matches) > 0, _with(gaps, located)).otherwise(F.array().cast(_SPAN))


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(f"^0*{_SINGLE}(?:\\.0*{_SINGLE}){{3}}$")
    if kind == "card":
        digits = F.regexp_replace(match, "[ -]", "")
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    """The valid matches of one strict pattern as ``start, kind, end``."""
    valid = F.filter(f"_s_{kind}", lambda s: _valid(kind, s["match"]))
    return F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def _matches(kind: str, pattern: str, t: Column) -> Column:
    """All matches; slow patterns run only where the text has a sign that they cannot do without."""
    found = F.regexp_extract_all(t, F.lit(pattern), F.lit(0))
    if kind in ("email", "phone"):
        sign = F.lit("@" if kind == "email" else "+")
        return F.when(F.contains(t, sign), found).otherwise(F.array().cast("array<string>"))
    if kind == "wide":
        spelled = F.contains(t, F.lit("(at")) | F.contains(t, F.lit("[at"))
        return F.when(spelled, found).otherwise(
            F.regexp_extract_all(t, F.lit(WIDE_NUMBERS), F.lit(0)))
    return found


def _apart(spans: Column, base: Column) -> Column:
    """``spans`` that overlap none of ``base``, which is in order of the starts."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(30))])

    def free(span, base, reach):
        before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            F.get(base, n + step - 1)["start"] < span["end"], n + step).otherwise(n))
        return F.coalesce(F.get(reach, before - 1) <= span["start"], F.lit(True))

    def kept(base):
        return _with(_running(F.transform(base, lambda b: b["end"]), F.greatest),
                     lambda reach: F.filter(spans, lambda s: free(s, base, reach)))

    return F.when((F.size(base) > 0) & (F.size(spans) > 0), _with(base, kept)).otherwise(spans)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_base`` (valid strict spans with ``kind``, in order) and ``_wide``."""
    t = text_of(text)
    patterns = {**PATTERNS, "wide": WIDE}
    out = docs.select("*", *[_matches(k, p, t).alias(f"_m_{k}") for k, p in patterns.items()])
    out = out.select("*", *[F.when(F.size(f"_m_{k}") > 0, F.split(t, p, -1)).alias(f"_g_{k}")
                            for k, p in patterns.items()])
    out = out.select("*", *[_located(F.col(f"_m_{k}"), F.col(f"_g_{k}")).alias(f"_s_{k}")
                            for k in patterns])
    out = out.withColumn("_base", F.array_sort(F.concat(*[_checked(k) for k in KINDS])))
    return out.withColumn("_wide", _apart(F.col("_s_wide"), F.col("_base"))).drop(*[f"_{x}_{k}" for k in patterns for x in "mgs"])


def votes_on(span: Column) -> list[Column]:
    """Votes of the labelers on one wide candidate."""
    match, before = span["match"], F.lower(span["before"])
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    cue = before.rlike("(?:^|[^a-z])(?:" + "|".join(CUES) + ")[^a-z]*$")
    yes, no, none = F.lit(YES), F.lit(NO), F.lit(ABSTAIN)
    return [
        F.when(match.rlike("[(\\[]at[)\\]]") | match.rlike("[ .-]"), yes).when(
            match.rlike("^[0-9]+$") | match.rlike("^[A-Za-z]+$"), no).otherwise(none),
        F.when(cue, yes).otherwise(no),
        F.when(before.rlike("[=:\"']\\s*$"), yes).when(before.rlike("[a-z,.] $"), no).otherwise(
            none),
        F.when(match.rlike("^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{16,}$"), yes).when(
            digits == 0, no).otherwise(none),
    ]


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds of a wide candidate: the bias, then a weight for each labeler's yes and no."""

    weights: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        odds = F.lit(self.weights[0])
        for i, vote in enumerate(votes_on(span)):
            odds = odds + F.when(vote == YES, self.weights[1 + 2 * i]).when(
                vote == NO, self.weights[2 + 2 * i]).otherwise(0.0)
        return odds > 0


def fit_spans(candidates: DataFrame) -> SpanClassifier:
    """Fit on all wide candidates of all texts; without any, the classifier accepts none."""
    rows = candidates.select(F.explode("_wide").alias("s")).groupBy(
        *[v.alias(f"v{i}") for i, v in enumerate(votes_on(F.col("s")))]).count().collect()
    if not rows:
        return SpanClassifier((-1.0,) + (0.0,) * 8)
    votes = np.array([r[:4] for r in rows], int)
    counts = np.array([r["count"] for r in rows], float)
    model = fit_label_model(votes, counts)
    features = np.stack([votes == YES, votes == NO], axis=2).reshape(len(votes), -1).astype(float)
    return SpanClassifier(tuple(float(w) for w in fit_linear(
        features, sigmoid(model.log_odds(votes)), counts)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, as :func:`judge_candidates` gives them."""
    return judge_candidates(stored(find_candidates(docs, text), "personal-data"))


def judge_candidates(candidates: DataFrame) -> DataFrame:
    """Rows of :func:`find_candidates` with ``spans``: ``start, kind, end`` in order, kinds by name.

    Kinds are those of ``KINDS`` and ``other`` for what the classifier adds. The candidates are
    read twice, to fit and to judge: store them first, so that the patterns run over the texts once.
    """
    model = fit_spans(candidates)
    extra = F.transform(F.filter("_wide", model.accepts), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), s["end"].alias("end")))
    names = F.array(*[F.lit(k) for k in (*KINDS, "other")])
    return candidates.withColumn("spans", F.transform(
        F.array_sort(F.concat("_base", extra)), lambda s: F.struct(
            s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"),
            s["end"].alias("end")))).drop("_base", "_wide")


def redacted(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in angle brackets; overlaps once."""
    t, spans = text_of(text), F.col(spans)

    def cut(pieces, start, end):
        first = F.floor(start / STEP).cast("int")
        held = F.slice(pieces, first + 1, F.ceil(end / STEP).cast("int") - first)
        return F.substring(F.array_join(held, ""), start - first * STEP + 1, end - start)

    def named(pieces, reach):
        def one(span, i):
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(span["start"] >= done, F.concat(
                F.when(span["start"] > done, cut(pieces, done, span["start"])).otherwise(""),
                F.lit("<"), span["kind"], F.lit(">"))).otherwise("")

        rest = F.substring(t, F.element_at(reach, -1) + 1, F.length(t))
        return F.concat(F.array_join(F.transform(spans, one), ""), rest)

    pieces = F.regexp_extract_all(t, F.lit(f"(?s).{{1,{STEP}}}+"), F.lit(0))
    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, _with(pieces, lambda p: _with(
        reach, lambda r: named(p, r)))).otherwise(F.col(text))
